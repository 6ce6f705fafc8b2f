"""User profiles, related products, lost lines, the traffic cube and repaired days."""

import random
from collections import Counter, defaultdict

import pytest

from tests.conftest import TABLES, assert_same, data_dir, duck_rows, spark_rows
from trailmark.functions.text import _fold_keyword
from trailmark.operators.logs import lost_line_ranges
from trailmark.plans import logs, profiles, reference_sql

CASES = [(logs, "lost_line_ranges"), (profiles, "related_products"), (profiles, "traffic_cube"), (profiles, "repair_event_days")]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, root, duck, module, name):
    assert_same(getattr(module, name)(spark, root), duck, getattr(reference_sql, name.upper()))


@pytest.mark.parametrize("bucket", [1, 4, 1 << 16])
def test_lost_lines_equal_brute_force(spark, bucket):
    r, rows, reports, want = random.Random(bucket), [], [("h99", "app.log", "2026-03-01", 3), ("h99", "app.log", "2026-03-02", 0)], []
    for i in range(12):
        path = f"/v{i}/app.log.2026-03-0{i % 3 + 1}" if i % 4 else f"/v{i}/undated"
        dated = ("app.log", f"2026-03-0{i % 3 + 1}") if i % 4 else (None, None)
        landed = {n for n in range(1, 30) if r.random() < (0.2, 0.9)[i % 2]} or {5}
        told = r.choice([None, 0, 10, 40])
        if told is not None and i % 4:
            reports += [(f"h{i}", *dated, told), (f"h{i}", *dated, min(told, 7))]
        rows += [(f"h{i}", path, n) for n in [*landed, min(landed)]]
        last = max(max(landed), told or 0) if i % 4 else max(landed)
        lost = [n for n in range(1, last + 1) if n not in landed]
        starts = [n for n in lost if n - 1 not in lost]
        ends = [n for n in lost if n + 1 not in lost]
        want += [(f"h{i}", path, *dated, a, b, b - a + 1) for a, b in zip(starts, ends, strict=True)]
    lines = spark.createDataFrame(rows, "host string, path string, line_no long")
    told = spark.createDataFrame(reports, "log_server_name string, log_type string, log_date string, line_cnt long")
    got = lost_line_ranges(lines, told, bucket=bucket)
    assert spark_rows(got) == Counter([*want, ("h99", None, "app.log", "2026-03-01", 1, 3, 3)])
    assert lost_line_ranges(lines.where("false"), told.where("false")).isEmpty()


def test_large_baskets_are_counted_in_blocks(spark):
    r = random.Random(2)
    baskets = {b: set(r.sample(range(60), 50 if b < 3 else r.randint(1, 4))) for b in range(40)}
    rows = spark.createDataFrame([(b, f"p{p}") for b, held in baskets.items() for p in held], "basket int, product_id string")
    together = defaultdict(Counter)
    for held in baskets.values():
        for p in held:
            together[f"p{p}"].update(f"p{q}" for q in held if q != p)
    want = {}
    for p, others in together.items():
        n = sum(int(p[1:]) in held for held in baskets.values())
        for i, (q, k) in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0]))[:10]):
            want[p, i + 1] = (q, k, k / n)
    got = profiles.products_seen_together(rows, block=7).collect()
    assert {(x.product_id, x.rank): (x.related_id, x.together, x.share) for x in got} == want


def test_user_profiles_equal_brute_force(spark):
    """Made-up events with ties, missing values and differently spelt searches."""
    r = random.Random(5)
    rows = [(r.randrange(6), r.randrange(10**9), r.choice(["search", "submitOrder", "x"]), r.choice(["未知", "a", "b"]),
             r.choice(["c", "d"]), r.choice([None, "IOS", "ios", "Android"]),
             {"productId": r.choice(["p1", "p2"]), "keyWord": r.choice([" Ａ b", "a  B", "z", " "])} if r.random() < 0.8 else {})
            for _ in range(60)] + [(9, 5, "x", "未知", "c", None, None)]
    got = profiles.user_profiles(spark.createDataFrame(
        rows, "guid long, ts long, event_id string, province string, city string, os_name string, properties map<string,string>"))

    def top(values):
        counts = Counter(v for v in values if v is not None)
        return min(counts, key=lambda v: (-counts[v], v)) if counts else None

    want = Counter()
    for guid in {x[0] for x in rows}:
        mine = [x for x in rows if x[0] == guid]
        area = top((x[3], x[4]) if x[3] != "未知" else None for x in mine) or (None, None)
        orders = [x[1] for x in mine if x[2] == "submitOrder"]
        want[guid, *area, top(x[5] and x[5].lower() for x in mine), top(x[1] // 3_600_000 % 24 for x in mine),
             top((x[6] or {}).get("productId") for x in mine),
             top(_fold_keyword((x[6] or {}).get("keyWord")) for x in mine if x[2] == "search"),
             max(x[1] for x in mine), len(orders), max(orders, default=None)] += 1
    assert spark_rows(got) == want


def test_odd_rows(spark):
    """NULLs, repeated rows and repeated keys in the tables."""
    import duckdb
    root, con = data_dir("odd"), duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    for module, name in CASES:
        assert spark_rows(getattr(module, name)(spark, root)) == duck_rows(con, getattr(reference_sql, name.upper())), name
    assert profiles.user_profile(spark, root).count()


def test_rows_are_dealt_to_tasks_of_bounded_size(spark):
    dealt = profiles.in_tasks_of(100, spark.range(1000), "id")
    assert dealt.rdd.getNumPartitions() == 11 and dealt.count() == 1000
