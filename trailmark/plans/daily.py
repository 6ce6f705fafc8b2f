"""The stored daily chain: each stage written as its own day-partitioned
table, idempotent reruns, and a resumable backfill over a range of days."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.operators import clean, geo, identity, logs, sessions
from trailmark.schemas import DETAIL_COLUMNS, LOCATED_COLUMNS, SPLIT_COLUMNS, WASHED_COLUMNS
from trailmark.sources.tables import day_filter, exists, read_table, save_dimension, write_days

def _path(warehouse: str, table: str) -> str:
    return os.path.join(warehouse, table)


def geo_dictionary_table(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """The stored geohash dictionary, built from the areas only when absent."""
    path = _path(warehouse, "ref_geo")
    if not exists(spark, path):
        save_dimension(geo.build_geo_dictionary(read_table(spark, root, "areas")), path)
    return spark.read.parquet(path)


def store_days(df: DataFrame, warehouse: str, table: str, days: list[str] | None,
               sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` into the stored ``table`` and read the same days back.

    ``days`` are replaced as a whole, also those without rows; None replaces
    the days that have rows.  Reading back cuts the lineage between steps.
    """
    path = _path(warehouse, table)
    write_days(df, path, sort_within=sort_within, days=days)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    return out if days is None else out.where(F.col("dt").isin(*days))


def build_located(raw: DataFrame, dictionary: DataFrame, ip_ranges: DataFrame, warehouse: str,
                  days: list[str] | None) -> tuple[DataFrame, DataFrame]:
    """Store the washed, session-split and located rows of ``days``; returns washed and located."""
    store_days(clean.wash_rejects(raw), warehouse, "wash_rejects", days)
    washed = store_days(clean.wash(raw).select(*WASHED_COLUMNS), warehouse, "washed", days)
    split = store_days(sessions.split_sessions(washed).select(*SPLIT_COLUMNS), warehouse, "split", days)
    located = geo.enrich_location(split, dictionary, ip_ranges).select(*LOCATED_COLUMNS)
    return washed, store_days(located, warehouse, "located", days)


def build_detail(located: DataFrame, bindings: DataFrame, registry: DataFrame, tmpids: DataFrame,
                 warehouse: str, days: list[str] | None) -> DataFrame:
    """Store the identified rows of ``days``, and the dropped ones with their reasons."""
    # Two passes over the stored rows; the second reads only the seven columns that rejects keep.
    store_days(identity.identity_rejects(located, bindings, registry, tmpids), warehouse, "identity_rejects", days)
    resolved = identity.resolve_identity(located, bindings, registry, tmpids).select(*DETAIL_COLUMNS)
    return store_days(resolved, warehouse, "detail", days)


def build_from_raw(spark: SparkSession, raw: DataFrame, root: str, warehouse: str,
                   days: list[str] | None) -> DataFrame:
    """Run wash, split, locate and identity over raw rows, storing each stage.

    ``days`` names the days to build: exactly their partitions are replaced
    in every table, so a rerun leaves one copy, and no old rows where a day
    has none any more.  None builds the days that ``raw`` holds.
    """
    dictionary = geo_dictionary_table(spark, root, warehouse)
    _, located = build_located(raw, dictionary, read_table(spark, root, "ip_ranges"), warehouse, days)
    bindings = read_table(spark, root, "device_bindings")
    if days is not None:
        bindings = bindings.where(F.col("dt").isin(*days))
    return build_detail(located, bindings, read_table(spark, root, "user_registry"),
                        read_table(spark, root, "device_tmpids"), warehouse, days)


def _warehouse(spark: SparkSession, warehouse: str | None, name: str) -> str:
    if warehouse:
        return warehouse
    from trailmark.streaming.sinks import run_folder
    return run_folder(spark, name)


def daily_detail_build(spark: SparkSession, root: str, warehouse: str | None = None,
                       d: str | None = None) -> DataFrame:
    """Build and store every stage for day d (every day when None).

    Without ``warehouse`` the tables go to a new folder of this run.
    """
    warehouse = _warehouse(spark, warehouse, "daily_detail")
    raw = read_table(spark, root, "app_log").where(day_filter(d))
    return build_from_raw(spark, raw, root, warehouse, [d] if d else None)


def ingest_to_daily_detail(spark: SparkSession, root: str, warehouse: str | None = None,
                           d: str | None = None) -> DataFrame:
    """Land collector lines, then run the stored chain on the parsed rows.

    Rejected lines are stored in ``line_rejects``; the parsed rows keep their
    raw column names and take ``dt`` from their own event time.
    """
    warehouse = _warehouse(spark, warehouse, "ingest_detail")
    events, rejects = logs.ingest(read_table(spark, root, "log_lines"))
    rejects.write.mode("overwrite").parquet(_path(warehouse, "line_rejects"))
    raw = events.drop("host", "path", "line_no").where(day_filter(d))
    days = [d] if d else None
    return build_from_raw(spark, store_days(raw, warehouse, "raw_from_lines", days), root, warehouse, days)


def completed_days(spark: SparkSession, warehouse: str) -> set[str]:
    """Days the backfill has finished (one small marker row per day)."""
    path = _path(warehouse, "completed_days")
    if not exists(spark, path):
        return set()
    return {r[0] for r in spark.read.parquet(path).select("dt").distinct().collect()}


def daily_backfill_range(spark: SparkSession, root: str, warehouse: str | None = None,
                         d1: str | None = None, d2: str | None = None, days_at_once: int = 1) -> DataFrame:
    """Run the stored chain for each day of [d1, d2], skipping finished days.

    Up to ``days_at_once`` days go through each step together, so that the
    lookup tables are sent to the tasks once for all of them; fewer bound the
    work that a stop can undo.  Days are marked complete only after all their
    stages are stored; a stop midway leaves them unmarked, and their rerun
    overwrites whatever partitions were written, so no table ends up
    duplicated or partial.
    """
    warehouse = _warehouse(spark, warehouse, "backfill")
    raw_days = read_table(spark, root, "app_log").select("dt")
    if d1 is None or d2 is None:
        lo, hi = raw_days.agg(F.min("dt"), F.max("dt")).first()
        d1, d2 = d1 or lo, d2 or hi
    done = completed_days(spark, warehouse)
    days = [r[0] for r in raw_days.where(F.col("dt").between(d1, d2)).distinct().orderBy("dt").collect() if r[0] not in done]
    for i in range(0, len(days), days_at_once):
        some = days[i:i + days_at_once]
        build_from_raw(spark, read_table(spark, root, "app_log").where(F.col("dt").isin(*some)), root, warehouse, some)
        (spark.createDataFrame([(d,) for d in some], "dt string").coalesce(1).write.mode("append")
         .parquet(_path(warehouse, "completed_days")))
    from trailmark.schemas import DETAIL_COLUMNS as cols
    detail = spark.read.parquet(_path(warehouse, "detail")).where(F.col("dt").between(d1, d2))
    return detail.select(*cols)
