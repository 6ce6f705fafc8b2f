"""Ordered running aggregates that stay parallel inside one hot group.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends a whole group to one
task, and one session, device or user may hold a large share of all rows.
Here each group is cut into buckets (``bucket`` must not decrease along
``order``, for example ``floor(ts / width)``): the running aggregate is
computed inside each (group, bucket) window, and the aggregate of earlier
buckets comes from a per-bucket summary that is tiny next to the rows.  The
rows are shuffled once, by (group, bucket); only the summary is regrouped by
the whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_scan_bucket"

# Default bucket width of the time-ordered scans over sessions and users: one
# minute, so a group holding a large share of all rows is cut into up to
# 1,440 window partitions per day, while the per-bucket summary (a few longs
# per group and minute) stays far narrower than the rows.
SCAN_BUCKET_MS = 60_000


def time_bucket(ts: str | Column, width_ms: int) -> Column:
    """Bucket number of an epoch-millisecond time, ``floor(ts / width)``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(c / F.lit(width_ms)).cast("long")


def running(df: DataFrame, keys: list[str], bucket: Column, order: list[Column],
            sums: dict[str, Column] | None = None, maxes: dict[str, Column] | None = None,
            *, frame: str = "rows", totals: bool = False, firsts: bool = False) -> DataFrame:
    """Add running sums and running maxima over each group in ``order``.

    ``frame='rows'`` aggregates up to and including the current row;
    ``frame='range'`` also includes later rows with equal ``order`` values
    (their bucket is the same, because ``bucket`` follows ``order``).  With
    ``totals`` a ``<name>_total`` column holds each sum over the whole group;
    with ``firsts`` a ``<name>_first`` column holds the sum at the group's
    first row (sum expressions must then be non-negative).  Keys must be
    non-null.
    """
    sums = sums or {}
    maxes = maxes or {}
    x = df.withColumn(BUCKET, bucket)
    for name, expr in sums.items():
        x = x.withColumn(f"_v_{name}", expr.cast("long"))
    for name, expr in maxes.items():
        x = x.withColumn(f"_v_{name}", expr)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    w = (w.rowsBetween(Window.unboundedPreceding, Window.currentRow) if frame == "rows"
         else w.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    for name in sums:
        x = x.withColumn(f"_l_{name}", F.sum(f"_v_{name}").over(w))
    for name in maxes:
        x = x.withColumn(f"_l_{name}", F.max(f"_v_{name}").over(w))

    aggs = [F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums]
    aggs += [F.max(f"_v_{n}").alias(f"_t_{n}") for n in maxes]
    if firsts:
        aggs += [F.min(f"_l_{n}").alias(f"_m_{n}") for n in sums]
    summary = x.groupBy(*keys, BUCKET).agg(*aggs)
    before = (Window.partitionBy(*keys).orderBy(BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy(*keys)
    cols: list[Column | str] = [*keys, BUCKET]
    for name in sums:
        cols.append(F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_o_{name}"))
        if totals:
            cols.append(F.sum(f"_t_{name}").over(whole).alias(f"{name}_total"))
        if firsts:
            cols.append(F.min_by(f"_m_{name}", BUCKET).over(whole).alias(f"{name}_first"))
    for name in maxes:
        cols.append(F.max(f"_t_{name}").over(before).alias(f"_o_{name}"))
    summary = summary.select(*cols)

    out = x.join(summary, on=[*keys, BUCKET], how="inner")
    for name in sums:
        out = out.withColumn(name, F.col(f"_o_{name}") + F.col(f"_l_{name}"))
    for name in maxes:
        out = out.withColumn(name, F.greatest(F.col(f"_o_{name}"), F.col(f"_l_{name}")))
    drop = [BUCKET] + [f"_{p}_{n}" for n in [*sums, *maxes] for p in ("v", "l", "o")]
    return out.drop(*drop)
