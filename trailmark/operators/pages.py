"""Page journeys: the navigation forest of each session and the daily
page-view wide table (dwell time, entry/exit, referrer type, new users)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.operators.scan import SCAN_BUCKET_MS, running, time_bucket
from trailmark.session import materialize

# Referrer labels: direct visit, internal jump, external link.
DIRECT = "直接访问"
INTERNAL = "站内跳转"
EXTERNAL = "外链访问"
# Search-engine hosts whose referrals are labelled with the host itself.
SEARCH_HOSTS = ("www.baidu.com", "www.sogou.com", "www.biying.com", "so.360.com",
                "search.example.com", "find.example.net", "www.seekr.example", "so.example.org")

_POS_BUCKET = 1 << 16


def page_views(detail: DataFrame) -> DataFrame:
    """Page-view events with ``url`` and ``ref_url`` lifted out of the map."""
    return (detail.where(F.col("event_id") == F.lit("pageView"))
            .select("dt", "session_id", "guid", "ts",
                    F.col("properties")["url"].alias("url"),
                    F.col("properties")["refUrl"].alias("ref_url")))


def number_views(views: DataFrame, session_col: str = "session_id") -> DataFrame:
    """Add ``pos`` (from 1, by ts, url, ref_url with NULLs first, then guid), the root
    flag and ``tree_id`` (roots at or before the view).

    A root is the first view, a view without referrer or one whose referrer
    starts with ``http://``.  Both counters come from one bucketed scan.
    """
    base = F.col("ref_url").isNull() | F.col("ref_url").startswith("http://")
    # guid last: views tied on (ts, url, ref_url) from different users get a
    # fixed order instead of an arbitrary one.
    order = [F.col("ts").asc(), F.col("url").asc_nulls_first(), F.col("ref_url").asc_nulls_first(),
             F.col("guid").asc_nulls_first()]
    x = running(views.withColumn("_base", base), ["dt", session_col], time_bucket("ts", SCAN_BUCKET_MS),
                order, sums={"pos": F.lit(1), "_roots": F.col("_base").cast("int")}, firsts=True)
    return (x.withColumn("pos", F.col("pos").cast("int"))
            .withColumn("is_root", F.col("_base") | (F.col("pos") == 1))
            .withColumn("tree_id", (F.col("_roots") + F.lit(1) - F.col("_roots_first")).cast("int"))
            .drop("_base", "_roots", "_roots_first"))


def link_parents(numbered: DataFrame, session_col: str = "session_id",
                 keep_orphans: bool = False) -> DataFrame:
    """Add ``parent_pos`` and ``linked`` (the view has a parent or is a root).

    A non-root view whose referrer starts with ``/`` takes as parent the
    latest view of its tree at or before itself whose url equals the
    referrer, else the previous view.  This is an as-of self-match: each view
    contributes a row keyed by its url and, when it needs a parent, a row
    keyed by its referrer; over (session, tree, key) ordered by position
    with url rows first, the running maximum of url-row positions is the
    parent.  Other non-roots get no parent.  With ``keep_orphans`` such views
    become roots and a view never matches itself.
    """
    keys = ["dt", session_col, "tree_id"]
    seeks = (~F.col("is_root")) & F.col("ref_url").startswith("/")
    url_rows = numbered.where(F.col("url").isNotNull()).select(
        *keys, F.col("url").alias("_key"), "pos", F.lit(0).alias("_kind"))
    ref_rows = numbered.where(seeks).select(
        *keys, F.col("ref_url").alias("_key"), "pos", F.lit(1).alias("_kind"))
    stacked = url_rows.unionByName(ref_rows)
    kind_order = F.col("_kind").desc() if keep_orphans else F.col("_kind").asc()
    matched = running(
        stacked, [*keys, "_key"], F.floor(F.col("pos") / F.lit(_POS_BUCKET)).cast("long"),
        [F.col("pos").asc(), kind_order],
        maxes={"_match": F.when(F.col("_kind") == 0, F.col("pos"))})
    found = (matched.where(F.col("_kind") == 1)
             .select(*keys, "pos", F.col("_match").alias("_found")))
    x = numbered.join(found, on=[*keys, "pos"], how="left")
    root = F.col("is_root") | (F.lit(keep_orphans) & ~seeks)
    parent = F.when(root, F.lit(None)).when(seeks, F.coalesce(F.col("_found"), F.col("pos") - 1))
    return (x.withColumn("is_root", root)
            .withColumn("parent_pos", parent.cast("int"))
            .drop("_found"))


_TREE_KEY = ["dt", "session_id", "tree_id"]
_FOLD_SCHEMA = "dt string, session_id string, tree_id int, pos int, kept boolean, follow_pv int"


def _fold_sorted(pdf: pd.DataFrame) -> pd.DataFrame:
    """Reachability and descendant counts of whole trees, rows sorted by
    (dt, session_id, tree_id, pos).

    Parents always come earlier in their tree.  A view is kept when its
    parent chain ends at a root; the chain tops come from pointer jumping.
    Descendant counts are the sum over d >= 1 of pushing a one from every
    kept view d steps up its chain, evaluated as (I + P)(I + P^2)(I + P^4)...
    applied to P.1 with P the push to the parent.  Both are whole-array numpy
    steps, logarithmic in the tree depth, with no per-row Python.
    """
    n = len(pdf)
    pos = pdf["pos"].to_numpy(dtype=np.int64)
    root = pdf["is_root"].to_numpy(dtype=bool)
    want = pdf["parent_pos"].to_numpy(dtype="float64")
    # Rows are sorted by tree, so a tree starts wherever a key column changes.
    start = np.zeros(n, dtype=bool)
    if n:
        start[0] = True
    for c in _TREE_KEY:
        v = pdf[c].to_numpy()
        start[1:] |= v[1:] != v[:-1]
    tree = np.cumsum(start) - 1
    # (tree, pos) as one ascending integer key; parents are found by binary search.
    key = tree * (1 << 32) + pos
    has = ~root & ~np.isnan(want)
    pkey = tree * (1 << 32) + np.nan_to_num(want, nan=-1).astype(np.int64)
    idx = np.minimum(np.searchsorted(key, pkey), max(n - 1, 0))
    rows = np.arange(n)
    ok = has & (key[idx] == pkey) & (idx < rows)
    par = np.where(ok, idx, -1)
    top = np.where(ok, par, rows)
    while True:
        nxt = top[top]
        if np.array_equal(nxt, top):
            break
        top = nxt
    kept = root[top]
    jump = np.where(ok & kept, par, -1)
    size = np.bincount(jump[jump >= 0], minlength=n).astype(np.float64)
    while True:
        live = jump >= 0
        if not live.any():
            break
        size = size + np.bincount(jump[live], weights=size[live], minlength=n)
        jump = np.where(live, jump[np.where(live, jump, 0)], -1)
    out = pdf.loc[:, [*_TREE_KEY, "pos"]].copy()
    out["kept"] = kept
    out["follow_pv"] = np.rint(size).astype(np.int32)
    return out


def _fold_partitions(batches):
    """Fold a partition's sorted Arrow batches; a tree cut by a batch
    boundary is carried into the next batch, so memory is bounded by the
    batch size plus one tree."""
    carry = None
    for pdf in batches:
        if carry is not None and len(carry):
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if not len(pdf):
            continue
        last = pdf.iloc[-1]
        tail = ((pdf["dt"] == last["dt"]) & (pdf["session_id"] == last["session_id"])
                & (pdf["tree_id"] == last["tree_id"]))
        carry = pdf[tail]
        done = pdf[~tail]
        if len(done):
            yield _fold_sorted(done.reset_index(drop=True))
    if carry is not None and len(carry):
        yield _fold_sorted(carry.reset_index(drop=True))


# Trees with more views than this are folded by distributed rounds instead
# of inside one pandas task, so a single giant tree never has to fit one task.
MAX_TREE_ROWS = 1_000_000


def _fold_distributed(linked: DataFrame) -> DataFrame:
    """The same reachability and descendant fold as ``_fold_sorted``, as
    Spark joins and aggregations over (tree, pos) keys.

    Pointer jumping finds each view's chain top (kept when it is a root);
    descendant counts apply (I + P)(I + P^2)(I + P^4)... to P.1, one round
    per doubling, so the number of rounds is logarithmic in the depth.  Each
    round's result is stored before the next, keeping plans short.
    """
    key = list(_TREE_KEY)
    v = linked.select(*key, "pos", "is_root", "parent_pos")
    targets = v.select(*key, F.col("pos").alias("parent_pos"), F.lit(True).alias("_exists"))
    nodes = (v.join(targets, on=[*key, "parent_pos"], how="left")
             .select(*key, "pos", "is_root",
                     F.when(~F.col("is_root") & F.col("_exists") & (F.col("parent_pos") < F.col("pos")),
                            F.col("parent_pos")).alias("par")))
    nodes = materialize(nodes)

    def follow(df: DataFrame, ptr: str) -> DataFrame:
        # Replace each pointer by the pointer of the view it points to.
        hop = df.select(*key, F.col("pos").alias(ptr), F.col(ptr).alias("_next"))
        return (df.join(hop, on=[*key, ptr], how="left")
                .withColumn(ptr, F.col("_next")).drop("_next"))

    top = nodes.select(*key, "pos", F.coalesce(F.col("par"), F.col("pos")).alias("top"))
    while True:
        hop = top.select(*key, F.col("pos").alias("top"), F.col("top").alias("_next"))
        step = materialize(top.join(hop, on=[*key, "top"], how="left")
                           .select(*key, "pos", "top", F.coalesce("_next", "top").alias("_next")))
        if step.where(F.col("_next") != F.col("top")).limit(1).count() == 0:
            break
        top = step.select(*key, "pos", F.col("_next").alias("top"))
    roots = nodes.select(*key, F.col("pos").alias("top"), F.col("is_root").alias("kept"))
    state = (top.join(roots, on=[*key, "top"], how="left").drop("top")
             .join(nodes, on=[*key, "pos"], how="inner"))
    state = state.select(*key, "pos", "kept",
                         F.when(F.col("kept"), F.col("par")).alias("jump"))
    children = (state.where(F.col("jump").isNotNull())
                .groupBy(*key, F.col("jump").alias("pos")).agg(F.count(F.lit(1)).alias("_c")))
    state = materialize(state.join(children, on=[*key, "pos"], how="left")
                        .withColumn("size", F.coalesce(F.col("_c"), F.lit(0))).drop("_c"))
    while state.where(F.col("jump").isNotNull()).limit(1).count():
        pushed = (state.where(F.col("jump").isNotNull())
                  .groupBy(*key, F.col("jump").alias("pos")).agg(F.sum("size").alias("_add")))
        grown = (state.join(pushed, on=[*key, "pos"], how="left")
                 .withColumn("size", F.col("size") + F.coalesce(F.col("_add"), F.lit(0))).drop("_add"))
        state = materialize(follow(grown, "jump"))
    return state.select(*key, "pos", "kept", F.col("size").cast("int").alias("follow_pv"))


def page_forest(views: DataFrame, keep_orphans: bool = False,
                max_tree_rows: int = MAX_TREE_ROWS) -> DataFrame:
    """Each session's navigation forest: one row per kept view with
    ``pos``, ``tree_id``, ``parent_pos`` and ``follow_pv`` (kept views whose
    parent chain passes through it).

    Numbering and parent search are bucketed Spark scans.  The reachability
    and subtree-size folds of ordinary trees run in one Arrow-batched
    ``mapInPandas`` pass over partitions sorted by tree, shipping only the key
    and three small columns; trees with more than ``max_tree_rows`` views are
    folded by distributed rounds, so no tree has to fit in one task.
    """
    from trailmark.operators.joins import sized_broadcast
    # The views feed several scans and joins; each stage is computed once.
    numbered = materialize(number_views(materialize(views)))
    linked = materialize(link_parents(numbered, keep_orphans=keep_orphans))
    slim = linked.select(*_TREE_KEY, "pos", "is_root", "parent_pos")
    # At most rows / max_tree_rows trees qualify; the list is size-checked
    # before it is broadcast.
    big = sized_broadcast(slim.groupBy(*_TREE_KEY).count()
                          .where(F.col("count") > F.lit(max_tree_rows)).select(*_TREE_KEY), 1_000_000)
    folded = (slim.join(big, on=_TREE_KEY, how="left_anti")
              .repartition(*_TREE_KEY).sortWithinPartitions(*_TREE_KEY, "pos")
              .mapInPandas(_fold_partitions, _FOLD_SCHEMA))
    if big.limit(1).count():
        folded = folded.unionByName(_fold_distributed(slim.join(big, on=_TREE_KEY, how="left_semi")))
    kept = folded.where(F.col("kept")).select("dt", "session_id", "pos", "follow_pv")
    return (linked.join(kept, on=["dt", "session_id", "pos"], how="inner")
            .select("dt", "session_id", "pos", "ts", "url", "ref_url", "tree_id", "parent_pos",
                    "follow_pv", "guid"))


def referrer_type(ref_url: str = "ref_url", hosts: tuple[str, ...] = SEARCH_HOSTS) -> F.Column:
    """Direct, internal, a listed search host, or external."""
    ref = F.col(ref_url)
    # A pattern, not a URL parser: referrers may hold unescaped spaces.
    host = F.regexp_extract(ref, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1)
    return (F.when(ref.isNull(), F.lit(DIRECT))
            .when(ref.startswith("/"), F.lit(INTERNAL))
            .when(host.isin(*hosts), host)
            .otherwise(F.lit(EXTERNAL)))


def page_view_wide(forest: DataFrame, session_ends: DataFrame, daily_users: DataFrame,
                   hosts: tuple[str, ...] = SEARCH_HOSTS) -> DataFrame:
    """The page-view wide table from the kept views of ``page_forest``.

    Kept views are ranked per (dt, session) with a bucketed scan; the next
    kept view is found by an equi-join on (dt, session, rank + 1), which has
    no hot key, instead of a ``lead`` over a whole session.  Dwell time is the
    next view's ts minus ts, or the session end for the last view.
    """
    ranked = materialize(running(materialize(forest), ["dt", "session_id"], time_bucket("ts", SCAN_BUCKET_MS),
                                 [F.col("pos").asc()], sums={"_rank": F.lit(1)}))
    nxt = ranked.select("dt", "session_id", (F.col("_rank") - 1).alias("_rank"),
                        F.col("ts").alias("_next_ts"))
    x = ranked.join(nxt, on=["dt", "session_id", "_rank"], how="left")
    ends = session_ends.select("session_id", "dt", "ses_end")
    x = x.join(ends, on=["session_id", "dt"], how="left")
    new = (daily_users.where(F.col("is_new") == 1).select("guid", "dt", F.lit(1).alias("_new")))
    x = x.join(new, on=["guid", "dt"], how="left")
    return x.select(
        "url", "session_id", "guid",
        (F.coalesce(F.col("_next_ts"), F.col("ses_end")) - F.col("ts")).alias("stay_long"),
        "ref_url", "ts",
        F.coalesce(F.col("_new"), F.lit(0)).cast("int").alias("is_new"),
        F.col("follow_pv").cast("int").alias("follow_pv"),
        F.col("_next_ts").isNull().cast("int").alias("is_exit"),
        (F.col("_rank") == 1).cast("int").alias("is_enter"),
        referrer_type("ref_url", hosts).alias("ref_type"),
        "dt")
