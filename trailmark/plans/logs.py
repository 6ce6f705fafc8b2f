"""Jobs over landed collector lines and the hosts' line-count reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.operators import logs
from trailmark.sources.tables import read_table


def ingest_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw event rows parsed from the landed lines, with event time and day."""
    events, _ = logs.ingest(read_table(spark, root, "log_lines"))
    return events


def log_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines that are not a single JSON object."""
    _, rejects = logs.ingest(read_table(spark, root, "log_lines"))
    return rejects


def route_events(spark: SparkSession, root: str) -> DataFrame:
    """Delivery lane ('0' or '1') of every parsed line, from its text."""
    lines = read_table(spark, root, "log_lines")
    parsed = logs.parse_lines(lines).where(F.col("_is_object"))
    day = logs.utc_day(logs.event_time(F.col("_v")))
    return parsed.select("host", "path", "line_no", day.alias("dt"), logs.lane(F.col("line")).alias("state"))


def line_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines per host, log type and log date."""
    return logs.line_counts(read_table(spark, root, "log_lines"))


def daily_line_total(spark: SparkSession, root: str, d: str) -> DataFrame:
    """Total reported lines of one date (0 when nothing was reported)."""
    reports = read_table(spark, root, "line_reports")
    total = reports.where(F.col("log_date") == F.lit(d)).agg(
        F.coalesce(F.sum("line_cnt"), F.lit(0)).cast("long").alias("total"))
    return total.select(F.lit(d).alias("log_date"), "total")


def daily_line_total_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Total reported lines per date and log type."""
    reports = read_table(spark, root, "line_reports")
    return reports.groupBy("log_date", "log_type").agg(F.sum("line_cnt").cast("long").alias("total"))


def line_count_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Reported against landed line counts per server, type and date."""
    return logs.reconcile(read_table(spark, root, "line_reports"),
                          logs.line_counts(read_table(spark, root, "log_lines")))


def lost_line_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Line ranges of the collector hosts' files that never landed, to be sent again."""
    return logs.lost_line_ranges(read_table(spark, root, "log_lines"), read_table(spark, root, "line_reports"))
