"""Shards of near equal size by a k-d tree over text metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmark.llm.storage import stored

# Key ranges per node whose byte counts come to the driver at once.
BUCKETS = 4096
# What the tree may split on: whole numbers below 2**31 that follow from the
# text alone, so equal texts lie at the same point.
DIMENSIONS = {
    "length": F.octet_length,
    "lines": lambda text: F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))),
    "wide_letters": lambda text: F.octet_length(text) - F.char_length(text),
}


def _of_node(values: dict[int, int]) -> Column:
    """The value of each row's node; null for nodes without one."""
    pairs = [F.lit(x).cast("long") for pair in values.items() for x in pair]
    return F.create_map(*pairs)[F.col("node")] if pairs else F.lit(None).cast("long")


def _medians(rows: DataFrame, ranges: dict[int, tuple[int, int]], goal: dict[int, int],
             slack: int) -> dict[int, tuple[int, int, int, int]]:
    """Where ``goal`` bytes are reached in the order of ``key``, for each node.

    Bytes are summed by key range.  The range that holds the weighted median
    is divided again until it is one key or at most ``slack`` bytes.  Returns
    its first and last key, its bytes, and how many of them are still due.
    """
    done, ranges, goal = {}, dict(ranges), dict(goal)
    while ranges:
        low, high = ({n: r[i] for n, r in ranges.items()} for i in (0, 1))
        step = {n: (high[n] - low[n]) // BUCKETS + 1 for n in ranges}
        sums = (rows.withColumns({"low": _of_node(low), "high": _of_node(high), "step": _of_node(step)})
                .where("key between low and high")
                .groupBy("node", F.expr("(key - low) div step").alias("bucket")).agg(F.sum("size").alias("size")))
        for node, bucket, size in sorted(map(tuple, sums.collect())):
            if node not in ranges or ranges[node] != (low[node], high[node]):
                continue
            if size < goal[node]:
                goal[node] -= size
                continue
            first = low[node] + bucket * step[node]
            last = min(high[node], first + step[node] - 1)
            if first == last or size <= slack:
                done[node] = (first, last, size, goal[node])
                del ranges[node]
            else:
                ranges[node] = (first, last)
    return done


def shard_by_size(docs: DataFrame, shards: int = 8, slack: float = 0.01, rows_per_slot_range: int = 4000) -> DataFrame:
    """Every document in a shard of near equal bytes, with its place there.

    Starting with all documents, a node that is to become several shards is
    cut at the weighted median of its widest dimension (see ``DIMENSIONS``),
    so both sides get bytes in proportion to their shards, down to leaves of
    the target size.  Equal texts stay in one shard unless the cut meets a
    group of more than ``slack`` of a shard's bytes; such a group is divided
    by document, so no group is too large to balance.

    Returns doc_id, size (bytes of the text plus 1), text_crc32, shard and slot
    (0, 1, ... in each shard).  Null texts count as empty.  Each row of a
    repeated id has its own slot.  Shards may stay empty when there are fewer
    documents than shards; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    low_hash = F.xxhash64("text").bitwiseAND(F.lit(0xFFFFFFFF))
    keys = [(F.shiftleft(make(F.col("text")).cast("long"), 32) + low_hash).alias(name) for name, make in DIMENSIONS.items()]
    rows = stored(docs.select("doc_id", text.alias("text"))
                  .select("doc_id", (F.octet_length("text") + 1).cast("long").alias("size"),
                          F.crc32("text").alias("text_crc32"), *keys,
                          F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).alias("tie")), "shard-keys")
    total, n_rows = rows.agg(F.sum("size"), F.count("*")).first()
    allowed = int((total or 0) / shards * slack)
    placed, width, full = rows.withColumn("node", F.lit(0).cast("long")), {0: shards}, None
    while any(w > 1 for w in width.values()):
        spans = {r["node"]: r for r in placed.groupBy("node").agg(
            F.sum("size").alias("size"), *[f(k).alias(f"{f.__name__}_{k}") for k in DIMENSIONS for f in (F.min, F.max)]
        ).collect()}
        coords = {n: [(r[f"min_{k}"] >> 32, r[f"max_{k}"] >> 32) for k in DIMENSIONS] for n, r in spans.items()}
        # Widths are compared as shares of the whole table's width.
        full = full or [max(1, hi - lo) for lo, hi in coords.get(0, [(0, 0)] * len(DIMENSIONS))]
        splits = {n: width[n] // 2 for n in spans if width[n] > 1}
        widest = {n: max(range(len(full)), key=lambda i, c=coords[n]: (c[i][1] - c[i][0]) / full[i]) for n in splits}
        keyed = placed.withColumn("key", F.array(*DIMENSIONS)[_of_node(widest).cast("int")])
        ranges = {n: (coords[n][d][0] << 32, (coords[n][d][1] + 1 << 32) - 1) for n, d in widest.items()}
        goal = {n: spans[n]["size"] * half // width[n] for n, half in splits.items()}
        found = _medians(keyed, ranges, goal, allowed)
        hot = {n: (first, due) for n, (first, last, size, due) in found.items() if first == last and size > allowed}
        # Up to this key rows go left; a small range at the median goes where it leaves less error.
        cut = {n: first - 1 if n in hot or 2 * due < size else last for n, (first, last, size, due) in found.items()}
        inside = {}
        if hot:
            members = (keyed.where(F.col("key") == _of_node({n: k for n, (k, _) in hot.items()})).drop("key")
                       .withColumnRenamed("tie", "key"))
            inside = {n: last for n, (_, last, _, _) in _medians(
                members, {n: (0, 2**63 - 1) for n in hot}, {n: due for n, (_, due) in hot.items()}, 0).items()}
        in_hot = F.coalesce(F.col("key") == _of_node({n: k for n, (k, _) in hot.items()}), F.lit(False))
        right = F.when(in_hot, F.col("tie") > _of_node(inside)).otherwise(F.col("key") > _of_node(cut))
        placed = keyed.withColumn("node", F.col("node") + F.when(right, _of_node(splits)).otherwise(0)).drop("key")
        width = {m: w for n, all_ in width.items()
                 for m, w in ([(n, all_ // 2), (n + all_ // 2, all_ - all_ // 2)] if all_ > 1 else [(n, 1)])}
    # Slots: rows are numbered inside ranges of the tie hash, after all rows of earlier ranges.
    parts = min(10_000, max(1, n_rows // (shards * rows_per_slot_range)))
    out = placed.select("doc_id", "size", "text_crc32", "tie", F.col("node").cast("int").alias("shard"),
                        F.pmod("tie", F.lit(parts)).alias("part"))
    counts = out.groupBy("shard", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside_part = F.row_number().over(Window.partitionBy("shard", "part").orderBy("tie", "doc_id"))
    return (out.withColumn("at", inside_part).join(F.broadcast(counts), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("at") - 1).alias("slot")))
