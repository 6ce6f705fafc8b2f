"""Locating events: the geohash dictionary from the area hierarchy, GPS cell
lookup and the IPv4 range fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.functions.geohash import valid_position, with_geohash
from trailmark.functions.ip import ipv4_value, label_location
from trailmark.operators.joins import sized_broadcast

UNKNOWN = "未知"  # "unknown": the label of every location field that cannot be resolved


def area_points(areas: DataFrame) -> DataFrame:
    """Coordinates of level-4 and level-3 areas with their ancestors' names.

    A level-4 area with parent b, grandparent c and great-grandparent e gives
    (its coordinates, e, c, b) as (province, city, region); a level-3 area b
    with parent c and grandparent e gives (b's coordinates, e, c, b).  Broken
    chains give nothing.  The hierarchy is a fixed-size dimension, so the
    self-joins are cheap.
    """
    a = areas.select("id", "parentid", "level", "areaname", "bd09_lat", "bd09_lng")
    names = a.select(F.col("id").alias("pid"), F.col("parentid").alias("pparent"),
                     F.col("areaname").alias("pname"))

    def up(df: DataFrame, child_parent: str, prefix: str) -> DataFrame:
        n = names.select(F.col("pid").alias(f"{prefix}_id"),
                         F.col("pparent").alias(f"{prefix}_parent"),
                         F.col("pname").alias(f"{prefix}_name"))
        return df.join(n, df[child_parent] == n[f"{prefix}_id"], "inner")

    lvl4 = a.where(F.col("level") == 4)
    lvl4 = up(lvl4, "parentid", "b")
    lvl4 = up(lvl4, "b_parent", "c")
    lvl4 = up(lvl4, "c_parent", "e")
    p4 = lvl4.select("bd09_lat", "bd09_lng", F.col("e_name").alias("province"),
                     F.col("c_name").alias("city"), F.col("b_name").alias("region"))

    lvl3 = a.where(F.col("level") == 3)
    lvl3 = up(lvl3, "parentid", "c")
    lvl3 = up(lvl3, "c_parent", "e")
    p3 = lvl3.select("bd09_lat", "bd09_lng", F.col("e_name").alias("province"),
                     F.col("c_name").alias("city"), F.col("areaname").alias("region"))
    return p4.unionByName(p3)


def build_geo_dictionary(areas: DataFrame) -> DataFrame:
    """Distinct (geohash, province, city, region) tuples of the area points."""
    pts = area_points(areas).where(F.col("bd09_lat").isNotNull() & F.col("bd09_lng").isNotNull())
    return (with_geohash(pts, "bd09_lat", "bd09_lng", "geohash")
            .select("geohash", "province", "city", "region").distinct())


def cell_lookup(dictionary: DataFrame) -> DataFrame:
    """One row per cell: the least complete (province, city, region) tuple."""
    complete = dictionary.where(F.col("province").isNotNull() & F.col("city").isNotNull()
                                & F.col("region").isNotNull())
    best = F.min(F.struct("province", "city", "region")).alias("best")
    return (complete.groupBy("geohash").agg(best)
            .select("geohash", F.col("best.province").alias("gps_province"),
                    F.col("best.city").alias("gps_city"), F.col("best.region").alias("gps_region")))


def ip_prefix_ranges(ip_ranges: DataFrame, prefix_bits: int = 16) -> DataFrame:
    """IP ranges exploded over the address prefixes they cover.

    An equality key on the prefix turns the range lookup into a hash join with
    a ``between`` filter instead of a nested-loop join.  Ranges do not
    overlap, so the row count stays below ranges + 2^prefix_bits.
    """
    shift = 32 - prefix_bits
    return (ip_ranges.select("start_ip", "end_ip", "label")
            .withColumn("ip_prefix", F.explode(F.sequence(F.shiftright("start_ip", shift),
                                                          F.shiftright("end_ip", shift)))))


def locate_ips(df: DataFrame, ip_ranges: DataFrame, ip_col: str = "ip",
               max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Left range lookup: add ``ip_value``, ``matched``, ``ip_province``, ``ip_city``.

    Never adds rows.  The exploded range table is broadcast when its checked
    row count is under ``max_broadcast_rows``; otherwise both sides shuffle
    on the prefix.  Labels are taken apart once per range, not per row.
    """
    province, city = label_location("label")
    ranges = sized_broadcast(ip_prefix_ranges(ip_ranges).select(
        "ip_prefix", "start_ip", "end_ip", F.col("label").isNotNull().alias("_labelled"),
        province.alias("_province"), city.alias("_city")), max_broadcast_rows)
    x = df.withColumn("ip_value", ipv4_value(ip_col)).withColumn(
        "_ip_prefix", F.shiftright(F.col("ip_value"), 16))
    cond = ((x["_ip_prefix"] == ranges["ip_prefix"])
            & (x["ip_value"] >= ranges["start_ip"]) & (x["ip_value"] <= ranges["end_ip"]))
    joined = x.join(ranges, cond, "left")
    return (joined.withColumn("matched", F.coalesce("_labelled", F.lit(False)))
            .withColumn("ip_province", F.when(F.col("matched"), F.col("_province")).otherwise(F.lit(UNKNOWN)))
            .withColumn("ip_city", F.when(F.col("matched"), F.col("_city")).otherwise(F.lit(UNKNOWN)))
            .drop("_ip_prefix", "ip_prefix", "start_ip", "end_ip", "_labelled", "_province", "_city"))


def enrich_location(split: DataFrame, dictionary: DataFrame, ip_ranges: DataFrame,
                    max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Add province, city and region: GPS cell first, IP range otherwise.

    GPS applies when the coordinates are valid and their cell is in the
    dictionary; the IP fallback fills province and city from a usable label
    and leaves region unknown.  Also adds ``gps_located``.  Both lookups are
    left joins against dimension tables, broadcast after a size check, so the
    event rows are never shuffled and the row count is kept.
    """
    cells = sized_broadcast(cell_lookup(dictionary), max_broadcast_rows)
    x = with_geohash(split, "latitude", "longitude", "_cell",
                     when=valid_position("latitude", "longitude"))
    x = x.join(cells, x["_cell"] == cells["geohash"], "left").drop("geohash")
    x = x.withColumn("gps_located", F.col("gps_province").isNotNull())
    # Only rows the GPS lookup missed need an address; the others get a NULL
    # address so they skip the range probe.
    x = x.withColumn("_probe_ip", F.when(~F.col("gps_located"), F.col("ip")))
    x = locate_ips(x, ip_ranges, "_probe_ip", max_broadcast_rows)
    return x.select(
        *[c for c in split.columns if c != "dt"],
        F.when(F.col("gps_located"), F.col("gps_province")).otherwise(F.col("ip_province")).alias("province"),
        F.when(F.col("gps_located"), F.col("gps_city")).otherwise(F.col("ip_city")).alias("city"),
        F.when(F.col("gps_located"), F.col("gps_region")).otherwise(F.lit(UNKNOWN)).alias("region"),
        "dt", "gps_located",
    )
