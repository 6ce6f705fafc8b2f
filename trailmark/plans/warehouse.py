"""The warehouse steps as jobs over a table root.

Every function takes the Spark session and the folder holding the tables.
Day-parameterised steps take ``d``; ``None`` runs every day at once (each
day is still judged on its own, because every grouping key includes ``dt``).
Steps whose result has no ``dt`` column take the day to report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.operators import attribution, clean, geo, identity, pages, sessions
from trailmark.operators.scan import SCAN_BUCKET_MS, running, time_bucket
from trailmark.plans.common import (detail, geo_dictionary, located, raw_log,
                                    resolved, split, washed)
from trailmark.schemas import (DETAIL_COLUMNS, LOCATED_COLUMNS, SPLIT_COLUMNS,
                               WASHED_COLUMNS)
from trailmark.sources.tables import day_filter, read_table


def wash_app_log(spark: SparkSession, root: str, d: str | None = None) -> DataFrame:
    """Washed rows: renamed columns, blank accounts NULL, incomplete rows and
    rows outside their day dropped."""
    return washed(spark, root, d).select(*WASHED_COLUMNS)


def wash_rejects(spark: SparkSession, root: str, d: str | None = None) -> DataFrame:
    """Raw rows washing drops, each with the first failing reason."""
    return clean.wash_rejects(raw_log(spark, root, d)).drop("dt")


def split_sessions(spark: SparkSession, root: str, d: str | None = None) -> DataFrame:
    """Washed rows with ``new_session_id`` after a 30-minute idle gap."""
    return split(spark, root, d).select(*SPLIT_COLUMNS)


def build_geo_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Geohash cell -> (province, city, region) tuples from the area tree."""
    return geo_dictionary(spark, root)


def enrich_location(spark: SparkSession, root: str, d: str | None = None) -> DataFrame:
    """Session-split rows with province, city and district."""
    return located(spark, root, d).select(*LOCATED_COLUMNS)


def locate_by_ip(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct client address of the log resolved through the ranges."""
    ips = read_table(spark, root, "app_log").where(F.col("ip").isNotNull()).select("ip").distinct()
    out = geo.locate_ips(ips, read_table(spark, root, "ip_ranges"), "ip")
    return out.select("ip", "ip_value", "matched", F.col("ip_province").alias("province"),
                      F.col("ip_city").alias("city"))


def best_device_account(spark: SparkSession, root: str) -> DataFrame:
    """Per device and snapshot day, its most strongly bound account."""
    return identity.best_bindings(read_table(spark, root, "device_bindings"))


def resolve_identity(spark: SparkSession, root: str, d: str | None = None) -> DataFrame:
    """Located rows with one global user id (the detail table)."""
    return detail(spark, root, d).select(*DETAIL_COLUMNS)


def identity_rejects(spark: SparkSession, root: str, d: str | None = None) -> DataFrame:
    """Located rows that identity resolution drops, with the reason."""
    r = resolved(spark, root, d)
    return (r.where(F.col("reason").isNotNull())
            .select("device_id", "session_id", "ts", "event_id", "account", "backfilled", "reason"))


def _views(spark: SparkSession, root: str, d: str | None) -> DataFrame:
    return pages.page_views(detail(spark, root, d))


def page_forest(spark: SparkSession, root: str, d: str) -> DataFrame:
    """Navigation forest of each session's page views for one day."""
    f = pages.page_forest(_views(spark, root, d))
    return f.select("session_id", "pos", "ts", "url", "ref_url", "tree_id", "parent_pos", "follow_pv")


def page_view_wide(spark: SparkSession, root: str, d: str | None = None) -> DataFrame:
    """The page-view wide table (every day when ``d`` is None)."""
    forest = pages.page_forest(_views(spark, root, d))
    ends = read_table(spark, root, "session_ends").where(day_filter(d))
    users = read_table(spark, root, "daily_users").where(day_filter(d))
    return pages.page_view_wide(forest, ends, users)


def _attr_events(spark: SparkSession, root: str, d: str | None) -> DataFrame:
    return read_table(spark, root, "attr_events").where(day_filter(d))


def attribute_conversions(spark: SparkSession, root: str, d: str) -> DataFrame:
    """Credits of the touches before each conversion, four models, one day."""
    sel = attribution.select_events(_attr_events(spark, root, d))
    return attribution.credit(attribution.conversion_touches(sel)).drop("dt")


def attribute_conversions_range(spark: SparkSession, root: str, d1: str | None = None,
                                d2: str | None = None) -> DataFrame:
    """Attribution with a look-back over the days d1..d2 (default: all)."""
    ev = read_table(spark, root, "attr_events")
    if d1 is not None:
        ev = ev.where(F.col("dt") >= F.lit(d1))
    if d2 is not None:
        ev = ev.where(F.col("dt") <= F.lit(d2))
    sel = attribution.select_events(ev).withColumn("dt", F.lit("range"))
    return attribution.credit(attribution.conversion_touches(sel)).drop("dt")


def conversion_paths(spark: SparkSession, root: str, d: str) -> DataFrame:
    """The touch sequences leading to each conversion of one day."""
    return _paths(spark, root, d).drop("dt")


def _paths(spark: SparkSession, root: str, d: str | None) -> DataFrame:
    sel = attribution.select_events(_attr_events(spark, root, d))
    touches = attribution.conversion_touches(sel)
    goals = attribution.goal_times(sel)
    p = attribution.conversion_paths(touches, goals)
    # Non-empty paths are numbered by a bucketed running count in goal order
    # (goal times rise with the path index), so a user with very many
    # conversions is not ranked inside one window partition.
    p = running(p, ["guid", "dt"], time_bucket("goal_ts", SCAN_BUCKET_MS), [F.col("path").asc()],
                sums={"path_no": F.lit(1)})
    return p.select("guid", F.col("path_no").cast("int").alias("path_no"), "touches",
                    F.col("n").cast("int").alias("n"), "goal_ts", "dt")


def attribution_credit_totals(spark: SparkSession, root: str, d: str) -> DataFrame:
    """Total credit per model and touch event over one day."""
    credits = attribute_conversions(spark, root, d)
    return (credits.groupBy("attr_alg", "attr_event")
            .agg(F.sum("attr_weight").alias("credit"), F.count(F.lit(1)).alias("touches")))


def path_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Conversion paths per path length and day."""
    p = _paths(spark, root, None)
    return (p.groupBy("dt", "n").agg(F.count(F.lit(1)).alias("paths"),
                                     F.count_distinct("guid").alias("users")))


def build_session_ends(spark: SparkSession, root: str, d: str | None = None) -> DataFrame:
    """Per session of the washed day: first and last event time and count."""
    return sessions.session_ends(washed(spark, root, d))


def build_daily_users(spark: SparkSession, root: str, d: str | None = None) -> DataFrame:
    """The day's active users with a new-user flag against earlier days.

    ``is_new`` is 1 when the user has no row in the stored list before the
    day.  A per-user minimum over the list is joined to the active users.
    """
    active = detail(spark, root, d).select("guid", "dt").distinct()
    first_seen = (read_table(spark, root, "daily_users").groupBy("guid")
                  .agg(F.min("dt").alias("_first")))
    x = active.join(first_seen, on="guid", how="left")
    is_new = (F.col("_first").isNull() | (F.col("_first") >= F.col("dt"))).cast("int")
    return x.select("guid", is_new.alias("is_new"), "dt")


def update_device_bindings(spark: SparkSession, root: str, d: str | None = None) -> DataFrame:
    """Binding snapshot rolled forward from the day's washed logins."""
    old = read_table(spark, root, "device_bindings")
    if d is not None:
        prev = F.date_format(F.date_sub(F.to_date(F.lit(d)), 1), "yyyy-MM-dd")
        old = old.where(F.col("dt") == prev)
    return identity.update_bindings(old, washed(spark, root, d), d)


def assign_temp_ids(spark: SparkSession, root: str, d: str) -> DataFrame:
    """Temporary ids for the day's devices that have none."""
    return identity.new_temp_ids(spark, washed(spark, root, d), read_table(spark, root, "device_tmpids")).drop("dt")


def device_identity_graph(spark: SparkSession, root: str) -> DataFrame:
    """Devices linked through shared accounts, grouped into clusters."""
    edges, devices = identity.identity_edges(read_table(spark, root, "device_bindings"),
                                             washed(spark, root, None))
    return identity.identity_components(edges, devices)
