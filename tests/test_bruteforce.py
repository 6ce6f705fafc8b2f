"""Jobs without a SQL statement, checked against plain Python over the same rows."""

from __future__ import annotations

import math
import os
import tempfile
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from trailmark.plans import logs, reports, warehouse


def _washed_rows(duck):
    from trailmark.plans import reference_sql as R
    return duck.execute(R.WASH_APP_LOG).fetchdf()


def test_device_identity_graph_is_union_find(spark, root, duck):
    got = {r["device_id"]: r for r in warehouse.device_identity_graph(spark, root).collect()}
    w = _washed_rows(duck)
    b = duck.execute("SELECT device_id, account FROM device_bindings").fetchall()
    edges = list(b) + [(d, a) for d, a in zip(w["device_id"], w["account"])
                       if a is not None and a.strip() != "" and not all(c.isspace() for c in a)]
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    devices = set(w["device_id"]) | {d for d, _ in b}
    for d in devices:
        find(("d", d))
    for d, a in edges:
        parent[find(("d", d))] = find(("a", a))
    comp = defaultdict(lambda: [set(), set()])
    for node in list(parent):
        kind, v = node
        comp[find(node)][0 if kind == "d" else 1].add(v)
    assert set(got) == devices
    for d in devices:
        ds, acc = comp[find(("d", d))]
        assert got[d]["component_id"] == min(ds)
        assert got[d]["devices"] == len(ds) and got[d]["accounts"] == len(acc)


def _fold(text):
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split()) or None


def test_search_keyword_top_folds_and_ranks(spark, root, duck):
    w = _washed_rows(duck)
    w = w[w["event_id"] == "search"]
    counts = defaultdict(Counter)
    devices = defaultdict(set)
    for dt, dev, props in zip(w["dt"], w["device_id"], w["properties"]):
        kw = dict(props).get("keyWord") if props is not None else None
        k = _fold(kw) if kw is not None else None
        if k:
            counts[dt][k] += 1
            devices[(dt, k)].add(dev)
    want = set()
    for dt, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        want |= {(dt, i + 1, k, n, len(devices[(dt, k)])) for i, (k, n) in enumerate(ranked)}
    got = {tuple(r) for r in reports.search_keyword_top(spark, root).collect()}
    assert got == want


def test_approximate_queries_meet_their_bounds(spark, root):
    detail = warehouse.resolve_identity(spark, root)
    exact = {(r["dt"], r["province"]): r for r in detail.groupBy("dt", "province").agg(
        F.count_distinct("device_id").alias("d"), F.count_distinct("guid").alias("u")).collect()}
    for r in reports.approx_daily_uniques(spark, root).collect():
        e = exact[(r["dt"], r["province"])]
        for est, true in ((r["devices_est"], e["d"]), (r["users_est"], e["u"])):
            assert abs(est - true) <= (2 if true < 40 else 0.05 * true)
    wide = warehouse.page_view_wide(spark, root).where(F.col("stay_long").isNotNull())
    values = defaultdict(list)
    for r in wide.select("url", "stay_long").collect():
        values[r[0]].append(r[1])
    for r in reports.approx_dwell_percentiles(spark, root).collect():
        vs = sorted(values[r["url"]])
        n = len(vs)
        assert r["views"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target, tol = math.ceil(q * n), max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol
    views = (warehouse.wash_app_log(spark, root).where(F.col("event_id") == "pageView")
             .select(F.col("properties")["url"].alias("url")).where(F.col("url").isNotNull()))
    c = Counter(r[0] for r in views.collect())
    total = sum(c.values())
    top = {r["url"]: r["est_views"] for r in reports.approx_top_pages(spark, root).collect()}
    assert all(u in top for u, n in c.items() if n >= 0.001 * total)
    assert all(c[u] >= 0.0005 * total and abs(est - c[u]) <= 0.0005 * total for u, est in top.items())


def test_route_events_is_balanced_and_repeatable(spark, root):
    a = {(r[0], r[1], r[2]): r[4] for r in logs.route_events(spark, root).collect()}
    b = {(r[0], r[1], r[2]): r[4] for r in logs.route_events(spark, root).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "1") / len(a)
    assert 0.45 <= share <= 0.55


def test_page_forest_distributed_fold_equals_in_task_fold(spark, root):
    """Folding every tree of more than two views by distributed rounds gives
    the same forest as folding whole trees inside tasks."""
    from tests.conftest import spark_rows
    from trailmark.operators import pages
    from trailmark.plans.common import detail
    views = pages.page_views(detail(spark, root))
    assert spark_rows(pages.page_forest(views)) == spark_rows(pages.page_forest(views, max_tree_rows=2))
