"""The whole warehouse, day after day: every day builds on the bindings,
temporary ids and user lists that the day before left."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark.operators import identity, pages, sessions
from trailmark.plans.daily import (_path, _warehouse, build_detail, build_located, geo_dictionary_table, store_days)
from trailmark.schemas import PAGE_VIEW_WIDE_COLUMNS
from trailmark.sources.tables import read_table
from trailmark.sources.versions import read_version, save_version


def next_day(d: str, days: int = 1) -> str:
    return (date.fromisoformat(d) + timedelta(days)).isoformat()


def _days(d1: str, d2: str) -> list[str]:
    return [next_day(d1, i) for i in range((date.fromisoformat(d2) - date.fromisoformat(d1)).days + 1)]


def finished_days(spark: SparkSession, warehouse: str) -> tuple[str, str] | None:
    """First and last day of the unbroken chain of days that ``warehouse`` holds."""
    progress = read_version(spark, _path(warehouse, "progress"))
    return tuple(progress.select("first", "last").first()) if progress is not None else None


class _State:
    """What the days before ``day`` left: the stored days since ``first``, and the
    given tables for the time before ``first``."""

    def __init__(self, spark: SparkSession, root: str, warehouse: str, first: str, day: str):
        self.spark, self.root, self.warehouse, self.first, self.day = spark, root, warehouse, first, day

    def _stored(self, table: str) -> DataFrame:
        return self.spark.read.parquet(_path(self.warehouse, table)).where(F.col("dt") < self.day)

    def bindings(self) -> DataFrame:
        """The binding snapshot of the day before."""
        begins = self.day == self.first
        rows = read_table(self.spark, self.root, "device_bindings") if begins else self._stored("bindings")
        return rows.where(F.col("dt") == next_day(self.day, -1))

    def temporary_ids(self) -> DataFrame:
        """Every id handed out so far."""
        ids = read_table(self.spark, self.root, "device_tmpids").select("device_id", "user_id")
        return ids if self.day == self.first else ids.unionByName(self._stored("tmpids").select(*ids.columns))

    def known_users(self) -> DataFrame:
        """Users with a row before the day.  A stored user is new on one day only, so
        those rows name each once, however long the history."""
        users = read_table(self.spark, self.root, "daily_users").where(F.col("dt") < self.first).select("guid")
        return users if self.day == self.first else users.unionByName(self._stored("daily_users").where("is_new = 1").select("guid"))


def daily_users(detail: DataFrame, known: DataFrame) -> DataFrame:
    """Active users per day (guid, is_new, dt); new on their first day unless ``known`` before."""
    active = detail.select("guid", "dt").distinct()
    first = F.min("dt").over(Window.partitionBy("guid"))  # one row per user and day
    seen = known.distinct().withColumn("_seen", F.lit(True))
    return (active.withColumn("_first", first).join(seen, "guid", "left")
            .select("guid", (F.col("_seen").isNull() & (F.col("dt") == F.col("_first"))).cast("int").alias("is_new"), "dt"))


def build_days(spark: SparkSession, root: str, warehouse: str, first: str, days: list[str]) -> None:
    """Build and store every table of the consecutive ``days`` from the raw log and the state before them."""
    state = _State(spark, root, warehouse, first, days[0])
    raw = read_table(spark, root, "app_log").where(F.col("dt").isin(*days))
    washed, located = build_located(raw, geo_dictionary_table(spark, root, warehouse),
                                    read_table(spark, root, "ip_ranges"), warehouse, days)
    bindings = store_days(identity.roll_bindings(state.bindings(), washed, days), warehouse, "bindings", days)
    # A device has no rows before the day it gets its id, so ids of later days change nothing earlier.
    known = state.temporary_ids()
    fresh = store_days(identity.new_temp_ids(spark, washed, known), warehouse, "tmpids", days)
    detail = build_detail(located, bindings, read_table(spark, root, "user_registry"),
                          known.unionByName(fresh.select(*known.columns)), warehouse, days)
    ends = store_days(sessions.session_ends(washed), warehouse, "session_ends", days)
    users = store_days(daily_users(detail, state.known_users()), warehouse, "daily_users", days)
    wide = pages.page_view_wide(pages.page_forest(pages.page_views(detail)), ends, users)
    store_days(wide.select(*PAGE_VIEW_WIDE_COLUMNS), warehouse, "page_view_wide", days, sort_within=["ts"])


def warehouse_daily_run(spark: SparkSession, root: str, warehouse: str | None = None, d1: str | None = None,
                        d2: str | None = None, days_at_once: int = 31) -> DataFrame:
    """Build the days d1 to d2, each on the state the day before left, and return their page-view wide rows.

    Defaults: from the day after the last finished one (or the first of the
    log) to the last day of the log.  Days without rows are built too, as the
    binding snapshot goes on through them.  Before the first day the given
    device_bindings, device_tmpids and daily_users hold; after it, what each
    day stored: bindings, tmpids, session_ends and daily_users, beside the
    tables of the detail chain and page_view_wide, whose files are sorted by ts.

    Up to ``days_at_once`` days go through each step together, with the same
    result as one by one; fewer bound the work that a stop can undo.  Days
    count as finished once all their tables are stored.  Finished days are
    returned as stored and never built again, so an id once given stays.  A
    run that was stopped goes on with the first unfinished day and replaces
    what was stored of it.  The days of a warehouse follow each other without
    a gap; a range that would leave one, or begin before the first, is refused.
    Without ``warehouse`` the tables go to a new folder of this run.
    """
    warehouse = _warehouse(spark, warehouse, "warehouse")
    done = finished_days(spark, warehouse)
    if d1 is None or d2 is None:
        low, high = read_table(spark, root, "app_log").agg(F.min("dt"), F.max("dt")).first()
        d1, d2 = d1 or (next_day(done[1]) if done else low), d2 or high
    if done and not done[0] <= d1 <= next_day(done[1]):
        raise ValueError(f"the warehouse holds {done[0]} to {done[1]}; {d1} does not continue it")
    first, d = (done[0], max(d1, next_day(done[1]))) if done else (d1, d1)
    while d <= d2:
        last = min(d2, next_day(d, days_at_once - 1))
        build_days(spark, root, warehouse, first, _days(d, last))
        save_version(spark.createDataFrame([(first, last)], "first string, last string"), _path(warehouse, "progress"))
        d = next_day(last)
    wide = spark.read.parquet(_path(warehouse, "page_view_wide"))
    return wide.where(F.col("dt").between(d1, d2)).select(*PAGE_VIEW_WIDE_COLUMNS)
