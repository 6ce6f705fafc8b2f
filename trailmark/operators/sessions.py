"""Session splitting and per-session summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmark.operators.scan import BUCKET, SCAN_BUCKET_MS, time_bucket

SESSION_GAP_MS = 1_800_000


def split_sessions(washed: DataFrame, gap_ms: int = SESSION_GAP_MS,
                   session_col: str = "session_id", bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """Add ``new_session_id`` = ``session_id-N`` to each washed row.

    Within one (dt, session_id), a distinct ts value whose nearest smaller ts
    is more than ``gap_ms`` earlier starts a new segment; N counts such split
    points at or before the row, so the first segment is ``-0``, a gap of
    exactly ``gap_ms`` does not split and equal ts values share the id.

    A bucket of time is never wider than the gap, so a session can only split
    between buckets.  The gaps are found on one row per session and bucket
    (first and last ts, combined before the shuffle), and only buckets after a
    split are joined back: rows of unsplit sessions need no partner, and one
    long session spreads over its buckets.
    """
    keys, bucket = ["dt", session_col], time_bucket("ts", min(bucket_ms, gap_ms))
    spans = (washed.groupBy(*keys, bucket.alias(BUCKET))
             .agg(F.min("ts").alias("_min"), F.max("ts").alias("_max")))
    order = Window.partitionBy(*keys).orderBy(BUCKET)
    splits = (F.col("_min") - F.lag("_max").over(order) > F.lit(gap_ms)).cast("long")
    # Sums run over all buckets up to the current one; the first has no gap before it.
    later = (spans.withColumn("_splits", F.coalesce(splits, F.lit(0)))
             .select(*keys, BUCKET, F.sum("_splits").over(order).alias("_n")).where("_n > 0"))
    out = washed.withColumn(BUCKET, bucket).join(later, on=[*keys, BUCKET], how="left")
    name = F.concat_ws("-", F.col(session_col), F.coalesce("_n", F.lit(0)).cast("string"))
    return out.select(*[c for c in washed.columns if c != "dt"], name.alias("new_session_id"), "dt")


def session_stats(split: DataFrame) -> DataFrame:
    """One row per (dt, new_session_id) with who, when, length and counts.

    A plain hash aggregation with map-side partial aggregation; the distinct
    page count is the only non-combinable part.
    """
    is_view = F.col("event_id") == F.lit("pageView")
    url = F.col("properties")["url"]
    return (split.groupBy("dt", "new_session_id").agg(
        F.min("device_id").alias("device_id"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(is_view, F.lit(1))).alias("page_views"),
        F.count_distinct(F.when(is_view, url)).alias("distinct_pages"),
        F.max(F.when(F.col("event_id") == F.lit("submitOrder"), F.lit(1)).otherwise(F.lit(0))).alias("has_order"),
    ).select("dt", "new_session_id", "device_id", "start_ts", "end_ts",
             (F.col("end_ts") - F.col("start_ts")).alias("duration_ms"),
             "events", "page_views", "distinct_pages", F.col("has_order").cast("int").alias("has_order")))


def session_ends(washed: DataFrame) -> DataFrame:
    """Per (dt, session_id): first and last event time and the event count."""
    return (washed.groupBy("dt", "session_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("ses_end"), F.count(F.lit(1)).alias("events"))
        .select("session_id", "first_ts", "ses_end", "events", "dt"))
