"""Stored tables about users and products: profiles, related products, the
traffic cube, and the washed log put right by event day."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark.functions.text import fold_keyword, has_text
from trailmark.operators.clean import normalize_log
from trailmark.operators.geo import UNKNOWN
from trailmark.operators.logs import utc_day
from trailmark.plans.common import detail, split
from trailmark.plans.daily import _path, _warehouse, store_days
from trailmark.schemas import WASHED_COLUMNS
from trailmark.session import materialize
from trailmark.sources.tables import read_table
from trailmark.sources.versions import read_version, save_version

CUBE = {"province": "province", "os": "lower(os_name)", "channel": "release_channel", "app_version": "app_version"}
SESSIONS_PER_TASK = 10_000


def most_frequent(rows: DataFrame, key: str, tags: dict[str, F.Column]) -> DataFrame:
    """Per ``key``, the most frequent non-null value of each tag; ties go to the smallest.

    Values are counted by (key, tag, value), which combines before the
    shuffle, so a key with very many rows arrives as its few distinct values.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("tag"), value.alias("value")) for name, value in tags.items()])
    counts = rows.select(key, F.inline(pairs)).where("value IS NOT NULL").groupBy(key, "tag", "value").agg(F.count("*").alias("n"))
    return counts.groupBy(key).agg(*[F.min(F.when(F.col("tag") == name, F.struct(-F.col("n"), "value")))["value"].alias(name)
                                     for name in tags])


def user_profiles(rows: DataFrame) -> DataFrame:
    """One row per user of the identified ``rows``: where, on what and when the user
    is most active, the favourite product and search, and the order history."""
    rows = rows.select("guid", "ts", "event_id", "province", "city", "os_name", F.col("properties")["productId"].alias("product"),
                       F.when(F.col("event_id") == "search", F.col("properties")["keyWord"]).alias("keyword"))
    # The folding of keywords runs in Python, so each distinct spelling is folded once.
    spelt = rows.select("keyword").where("keyword IS NOT NULL").distinct().withColumn("folded", fold_keyword("keyword"))
    one = lambda c: F.when(c.isNotNull(), F.array(c))
    hour = F.pmod(F.floor(F.col("ts") / 3_600_000), F.lit(24))
    tags = most_frequent(rows.join(spelt, "keyword", "left"), "guid", {
        "area": F.when(F.col("province") != UNKNOWN, F.array("province", "city")),
        "os": one(F.lower("os_name")), "active_hour": one(F.lpad(hour.cast("string"), 2, "0")),
        "product_id": one(F.col("product")), "keyword": one(F.col("folded"))})
    order = F.col("event_id") == "submitOrder"
    sums = rows.groupBy("guid").agg(F.max("ts").alias("last_ts"), F.count_if(order).alias("orders"),
                                    F.max(F.when(order, F.col("ts"))).alias("last_order_ts"))
    return sums.join(tags, "guid", "left").select(
        "guid", F.col("area")[0].alias("province"), F.col("area")[1].alias("city"), F.col("os")[0].alias("os"),
        F.col("active_hour")[0].cast("int").alias("active_hour"), F.col("product_id")[0].alias("product_id"),
        F.col("keyword")[0].alias("keyword"), "last_ts", "orders", "last_order_ts")


def user_profile(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the stored profile table from the identified log, and return it."""
    path = _path(_warehouse(spark, warehouse, "profiles"), "user_profile")
    save_version(user_profiles(materialize(detail(spark, root))), path)
    return read_version(spark, path)


def products_seen_together(baskets: DataFrame, k: int = 10, block: int = 1000) -> DataFrame:
    """The ``k`` products that share most baskets with each product.

    ``baskets`` holds distinct (basket, product_id) rows.  A basket of more
    than ``block`` products is cut into blocks, and each pair of blocks is
    joined apart from the others, so no task gets all pairs of a large basket.
    """
    sizes = baskets.groupBy("basket").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1")
    dealt = baskets.join(sizes, "basket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = materialize(dealt.withColumn("block", F.pmod(F.xxhash64("product_id"), "blocks").cast("int")))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("basket", "product_id", F.col("block").alias("_left"), others.alias("_right"))
    right = dealt.select("basket", F.col("product_id").alias("related_id"), others.alias("_left"), F.col("block").alias("_right"))
    together = (left.join(right, ["basket", "_left", "_right"]).where("product_id <> related_id")
                .groupBy("product_id", "related_id").agg(F.count("*").alias("together")))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("together"), "related_id"))
    held = baskets.groupBy("product_id").agg(F.count("*").alias("held"))
    return (together.withColumn("rank", rank).where(F.col("rank") <= k).join(held, "product_id")
            .select("product_id", "rank", "related_id", "together", (F.col("together") / F.col("held")).alias("share")))


def related_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten products most often viewed or put in the cart in the same session, per product."""
    seen = split(spark, root).where(F.col("event_id").isin("productView", "addCart"))
    seen = seen.select(F.struct("dt", "new_session_id").alias("basket"), F.col("properties")["productId"].alias("product_id"))
    return products_seen_together(seen.where("product_id IS NOT NULL").distinct())


def in_tasks_of(size: int, rows: DataFrame, *keys: str) -> DataFrame:
    """The stored ``rows`` dealt out by ``keys`` to as many tasks as give each about ``size`` rows."""
    return rows.repartition(rows.count() // size + 1, *keys)


def traffic_cube(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Daily users, sessions and orders for every combination of province, system,
    channel and app version, with all subtotals; stored by day.

    ``dims`` names the dimensions of a row; the others are NULL.  Events are
    summed per session first, so the sixteen groupings multiply sessions, not
    events.  Each session counts towards 48 distinct values, so tasks get a
    fixed number of sessions, which bounds their memory.
    """
    is_event = lambda name: F.count_if(F.col("event_id") == name)
    per_session = materialize(
        detail(spark, root).groupBy("dt", *[F.expr(e).alias(c) for c, e in CUBE.items()], "guid", "device_id", "new_session_id")
        .agg(F.count("*").alias("events"), is_event("pageView").alias("page_views"), is_event("submitOrder").alias("orders")))
    per_session = in_tasks_of(SESSIONS_PER_TASK, per_session, "dt", "new_session_id")
    groupings = [["dt", *some] for n in range(len(CUBE) + 1) for some in combinations(CUBE, n)]
    dims = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE])
    cube = per_session.groupingSets([[F.col(c) for c in g] for g in groupings], "dt", *CUBE).agg(
        dims.alias("dims"), *[F.count_distinct(c).alias(name) for c, name in
                              (("guid", "users"), ("device_id", "devices"), ("new_session_id", "sessions"))],
        *[F.sum(c).alias(c) for c in ("events", "page_views", "orders")])
    cube = cube.select("dims", *CUBE, "users", "devices", "sessions", "events", "page_views", "orders", "dt")
    return store_days(cube, _warehouse(spark, warehouse, "cube"), "traffic_cube", None).select("dt", *cube.columns[:-1])


def repair_event_days(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The washed log by true event day, each redelivered event once; stored by day.

    Rows that are equal in all but the day they were filed under are
    deliveries of one event: ``deliveries`` counts them and ``filed_dt`` is
    the first such day.
    """
    raw = read_table(spark, root, "app_log").where(
        has_text("eventid") & has_text("sessionid") & has_text("deviceid")
        & F.col("properties").isNotNull() & F.col("timestamp").isNotNull())
    same = [c for c in raw.columns if c not in ("dt", "properties")]
    # Maps cannot be grouped; their sorted entries can.
    entries = F.array_sort(F.map_entries("properties")).alias("entries")
    once = raw.groupBy(*same, entries).agg(F.min("dt").alias("filed_dt"), F.count("*").alias("deliveries"))
    once = once.withColumn("properties", F.map_from_entries("entries")).withColumn("dt", utc_day(F.col("timestamp")))
    keys = ["filed_dt", "deliveries"]
    repaired = normalize_log(once, keys).select(*WASHED_COLUMNS[:-1], *keys, "dt")
    return store_days(repaired, _warehouse(spark, warehouse, "repaired"), "repaired", None).select(*WASHED_COLUMNS, *keys)
