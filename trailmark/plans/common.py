"""Shared pieces of the jobs: the daily chain up to the detail table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.operators import clean, geo, identity, sessions
from trailmark.sources.tables import day_filter, read_table


def raw_log(spark: SparkSession, root: str, d: str | None = None) -> DataFrame:
    return read_table(spark, root, "app_log").where(day_filter(d))


def washed(spark: SparkSession, root: str, d: str | None = None) -> DataFrame:
    return clean.wash(raw_log(spark, root, d))


def split(spark: SparkSession, root: str, d: str | None = None) -> DataFrame:
    return sessions.split_sessions(washed(spark, root, d))


def geo_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return geo.build_geo_dictionary(read_table(spark, root, "areas"))


def located(spark: SparkSession, root: str, d: str | None = None,
            split_rows: DataFrame | None = None) -> DataFrame:
    """Session-split rows with province, city, region and ``gps_located``."""
    rows = split(spark, root, d) if split_rows is None else split_rows
    return geo.enrich_location(rows, geo_dictionary(spark, root), read_table(spark, root, "ip_ranges"))


def resolved(spark: SparkSession, root: str, d: str | None = None,
             located_rows: DataFrame | None = None) -> DataFrame:
    """Located rows with guid, backfilled account and the drop reason."""
    loc = located(spark, root, d) if located_rows is None else located_rows
    loc = loc.drop("gps_located")
    bindings = read_table(spark, root, "device_bindings").where(day_filter(d))
    return identity.resolve_with_reasons(loc, bindings, read_table(spark, root, "user_registry"),
                                         read_table(spark, root, "device_tmpids"))


def detail(spark: SparkSession, root: str, d: str | None = None) -> DataFrame:
    """The user-identified detail rows (resolve_identity output)."""
    return resolved(spark, root, d).where(F.col("reason").isNull()).drop("backfilled", "reason")
