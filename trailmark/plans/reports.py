"""Reports over the warehouse tables: traffic, sessions, pages, users,
campaigns, data quality.  All are hash aggregations (combined map-side)
over the daily chain; rankings use per-day top-k windows that Spark limits
before the shuffle, and medians come from a bucketed prefix scan over value
counts rather than from collecting a day's values in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark.functions.geohash import valid_position, with_geohash
from trailmark.functions.text import fold_keyword, unicode_blank
from trailmark.operators import pages, sessions
from trailmark.operators.joins import sized_broadcast
from trailmark.operators.scan import running
from trailmark.plans.common import detail, located, raw_log, split, washed
from trailmark.plans.warehouse import page_view_wide
from trailmark.schemas import RAW_COLUMNS
from trailmark.sources.tables import read_table



def _is_page_view() -> F.Column:
    return F.col("event_id") == F.lit("pageView")


def _page_views(c: str = "event_id") -> F.Column:
    return F.count(F.when(F.col(c) == F.lit("pageView"), F.lit(1)))


def geo_traffic_daily(spark: SparkSession, root: str) -> DataFrame:
    """Events, devices, page views and GPS-located rows per province, city, day."""
    loc = located(spark, root)
    return loc.groupBy("dt", "province", "city").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("device_id").alias("devices"),
        _page_views().alias("page_views"),
        F.count(F.when(F.col("gps_located"), F.lit(1))).alias("gps_located"))


def geohash_cell_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct devices per day and 5-character GPS cell."""
    w = washed(spark, root).where(valid_position("latitude", "longitude"))
    w = with_geohash(w.select("dt", "device_id", "latitude", "longitude"), "latitude", "longitude")
    return w.groupBy("dt", "geohash").agg(F.count(F.lit(1)).alias("events"),
                                          F.count_distinct("device_id").alias("devices"))


def hour_start(ts: str = "ts") -> F.Column:
    c = F.col(ts)
    return F.timestamp_millis(c - F.pmod(c, F.lit(3_600_000)))


def hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Events, devices and page views per UTC hour of event time."""
    w = washed(spark, root)
    return w.groupBy(hour_start().alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("device_id").alias("devices"),
        _page_views().alias("page_views"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and devices per filed day and distance (days) from the event day."""
    raw = raw_log(spark, root)
    lag = F.datediff(F.to_date("dt"), F.to_date(F.timestamp_millis(F.col("timestamp"))))
    return raw.groupBy("dt", lag.cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("deviceid").alias("devices"))


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered more than once, per filed day.

    Two rows are copies when all their columns are equal; maps are compared
    through their sorted entries.  Nearly all rows are delivered once, so they
    are first counted by a hash, which takes little memory however wide they
    are; only rows whose hash comes again are grouped on every column.
    """
    raw = raw_log(spark, root)
    cols = [F.array_sort(F.map_entries("properties")).alias("properties") if c == "properties"
            else F.col(c) for c in RAW_COLUMNS]
    hashed = raw.select("dt", *cols).withColumn("_hash", F.xxhash64(*RAW_COLUMNS))
    again = hashed.groupBy("dt", "_hash").agg(F.count("*").alias("_n")).where("_n > 1").select("dt", "_hash")
    copies = (hashed.join(sized_broadcast(again, 2_000_000), ["dt", "_hash"], "left_semi")
              .groupBy("dt", *RAW_COLUMNS).agg(F.count("*").alias("_n")).where("_n > 1")
              .groupBy("dt").agg(F.sum(F.col("_n") - 1).alias("_extra"), F.count("*").alias("_groups")))
    extra, groups = (F.coalesce(c, F.lit(0)) for c in ("_extra", "_groups"))
    return (raw.groupBy("dt").agg(F.count("*").alias("rows")).join(copies, "dt", "left")
            .select("dt", "rows", (F.col("rows") - extra).alias("distinct_rows"), extra.alias("extra_copies"),
                    groups.alias("duplicated_groups")))


def data_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null and blank counts per filed day and raw column, in one aggregation."""
    raw = raw_log(spark, root)
    types = dict(raw.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in RAW_COLUMNS:
        aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"n_{c}"))
        if types[c] == "string":
            blank = F.col(c).isNotNull() & unicode_blank(c)
        elif types[c].startswith("map"):
            blank = F.col(c).isNotNull() & (F.size(c) == 0)
        else:
            blank = F.lit(False)
        aggs.append(F.count(F.when(blank, F.lit(1))).alias(f"b_{c}"))
    wide = raw.groupBy("dt").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("nulls"),
                              F.col(f"b_{c}").alias("blanks")) for c in RAW_COLUMNS])
    return wide.select("dt", F.col("_rows").alias("rows"), F.inline(rows)).select(
        "dt", "column_name", "rows", "nulls", "blanks")


def campaign_click_through(spark: SparkSession, root: str) -> DataFrame:
    """Shows, clicks and click-through rate per ad / promotion and day."""
    w = washed(spark, root)
    ev = F.col("event_id")
    kind = (F.when(ev.isin("adShow", "adClick"), F.lit("ad"))
            .when(ev.isin("promotionShow", "promotionClick"), F.lit("promotion")))
    ident = (F.when(kind == "ad", F.col("properties")["adId"])
             .when(kind == "promotion", F.col("properties")["promotionId"]))
    x = w.select("dt", kind.alias("kind"), ident.alias("id"),
                 ev.isin("adShow", "promotionShow").alias("show"))
    x = x.where(F.col("kind").isNotNull() & F.col("id").isNotNull())
    agg = x.groupBy("dt", "kind", "id").agg(
        F.count(F.when(F.col("show"), F.lit(1))).alias("shows"),
        F.count(F.when(~F.col("show"), F.lit(1))).alias("clicks"))
    return agg.withColumn("ctr", F.when(F.col("shows") > 0, F.col("clicks") / F.col("shows")))


def first_channels(washed_rows: DataFrame) -> DataFrame:
    """Per device: first_dt (first day seen) and channel (release channel of its first event)."""
    first = washed_rows.groupBy("device_id").agg(
        F.min("dt").alias("first_dt"),
        F.min(F.struct("ts", F.col("release_channel").isNull().alias("nul"),
                       F.col("release_channel").alias("ch"))).alias("_first"))
    return first.select("device_id", "first_dt", F.col("_first.ch").alias("channel"))


def channel_acquisition(spark: SparkSession, root: str) -> DataFrame:
    """New devices per release channel and first day seen."""
    return (first_channels(washed(spark, root)).groupBy("first_dt", "channel")
            .agg(F.count(F.lit(1)).alias("new_devices")))


def device_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    """Devices and events per day, OS (case-folded), device type and version."""
    w = washed(spark, root)
    return w.groupBy("dt", F.lower("os_name").alias("os"), "device_type", "app_version").agg(
        F.count_distinct("device_id").alias("devices"), F.count(F.lit(1)).alias("events"))


def daily_active_summary(spark: SparkSession, root: str) -> DataFrame:
    """Users, devices, sessions, events and page views per day."""
    d = detail(spark, root)
    return d.groupBy("dt").agg(
        F.count_distinct("guid").alias("users"), F.count_distinct("device_id").alias("devices"),
        F.count_distinct("new_session_id").alias("sessions"), F.count(F.lit(1)).alias("events"),
        _page_views().alias("page_views"))


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user over the whole log: days, sessions, events, devices, orders."""
    d = detail(spark, root)
    return d.groupBy("guid").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
        F.count_distinct("dt").alias("active_days"),
        F.count_distinct("dt", "new_session_id").alias("sessions"),
        F.count(F.lit(1)).alias("events"), F.count_distinct("device_id").alias("devices"),
        F.count(F.when(F.col("event_id") == "submitOrder", F.lit(1))).alias("orders"))


def session_stats(spark: SparkSession, root: str) -> DataFrame:
    """One row per split session with its times and counts."""
    return sessions.session_stats(split(spark, root))


def exact_lower_median(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group, the value at position ceil(n/2) in ascending order.

    Values are first counted per (group, value) with map-side combining; a
    bucketed running sum over the distinct values then finds the position,
    so no task holds a whole group's values.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    bucket = F.floor(F.col(value) / F.lit(60_000)).cast("long")
    r = running(counts, keys, bucket, [F.col(value).asc()], sums={"_cum": F.col("_c")}, totals=True)
    half = F.ceil(F.col("_cum_total") / F.lit(2))
    return (r.where((F.col("_cum") >= half) & (F.col("_cum") - F.col("_c") < half))
            .select(*keys, F.col(value).alias("median")))


def daily_session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, mean and lower-median length and bounce rate per day."""
    stats = session_stats(spark, root)
    agg = stats.groupBy("dt").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("duration_ms").alias("avg_duration_ms"),
        F.count(F.when(F.col("events") == 1, F.lit(1))).alias("bounce_sessions"))
    med = exact_lower_median(stats, ["dt"], "duration_ms")
    return (agg.join(med, on="dt", how="left")
            .select("dt", "sessions", "avg_duration_ms",
                    F.col("median").cast("long").alias("median_duration_ms"), "bounce_sessions",
                    (F.col("bounce_sessions") / F.col("sessions")).alias("bounce_rate")))


def page_traffic_daily(spark: SparkSession, root: str) -> DataFrame:
    """Views, visitors, entries, exits, mean dwell and downstream views per page."""
    wide = page_view_wide(spark, root)
    return wide.groupBy("dt", "url").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("guid").alias("visitors"),
        F.sum("is_enter").cast("long").alias("entries"), F.sum("is_exit").cast("long").alias("exits"),
        F.avg("stay_long").alias("avg_stay_ms"), F.sum("follow_pv").cast("long").alias("total_follow_pv"))


def top_k_per_day(counts: DataFrame, k: int, metric: str, key: str, rank_col: str = "rank") -> DataFrame:
    """The k rows with the largest ``metric`` per day, ties by ``key``."""
    w = Window.partitionBy("dt").orderBy(F.col(metric).desc(), F.col(key).asc())
    return counts.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_pages_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten most viewed pages of each day."""
    w = washed(spark, root).where(_is_page_view()).select("dt", F.col("properties")["url"].alias("url"))
    counts = w.where(F.col("url").isNotNull()).groupBy("dt", "url").agg(F.count(F.lit(1)).alias("views"))
    top = top_k_per_day(counts, 10, "views", "url")
    return top.select("dt", F.col("rank").cast("int").alias("rank"), "url", "views")


def referrer_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of kept page views per referrer type and day."""
    wide = page_view_wide(spark, root)
    counts = wide.groupBy("dt", "ref_type").agg(F.count(F.lit(1)).alias("views"))
    return counts.withColumn("share", F.col("views") / F.sum("views").over(Window.partitionBy("dt")))


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Navigation steps from a parent page to the page opened from it."""
    forest = pages.page_forest(pages.page_views(detail(spark, root)))
    parents = forest.select("dt", "session_id", F.col("pos").alias("parent_pos"),
                            F.col("url").alias("from_url"))
    steps = forest.where(F.col("parent_pos").isNotNull()).join(
        parents, on=["dt", "session_id", "parent_pos"], how="inner")
    return steps.groupBy("dt", "from_url", F.col("url").alias("to_url")).agg(
        F.count(F.lit(1)).alias("steps"), F.count_distinct("session_id").alias("sessions"))


def entry_page_bounce(spark: SparkSession, root: str) -> DataFrame:
    """Sessions starting on each page and those that leave after one view."""
    wide = page_view_wide(spark, root)
    per_session = wide.groupBy("dt", "session_id").agg(
        F.max_by("url", "is_enter").alias("url"), F.count(F.lit(1)).alias("_views"))
    out = per_session.groupBy("dt", "url").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("_views") == 1, F.lit(1))).alias("bounces"))
    return out.withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))


def search_keyword_top(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most searched keywords per day after Unicode folding."""
    w = washed(spark, root).where(F.col("event_id") == "search").select(
        "dt", "device_id", F.col("properties")["keyWord"].alias("raw"))
    w = w.where(F.col("raw").isNotNull()).withColumn("keyword", fold_keyword("raw"))
    counts = w.where(F.col("keyword").isNotNull()).groupBy("dt", "keyword").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("device_id").alias("devices"))
    top = top_k_per_day(counts, 20, "searches", "keyword")
    return top.select("dt", F.col("rank").cast("int").alias("rank"), "keyword", "searches", "devices")


def funnel_steps(events: DataFrame) -> DataFrame:
    """Per session of ``events``: its device, and whether it reaches step1 (a
    product view), step2 (then a product in the cart) and step3 (then an order).

    The first product view and the last order come from one aggregation; only
    add-to-cart rows are joined back to find the first cart at or after the
    first view.
    """
    s = events.select("dt", "new_session_id", "device_id", "event_id", "ts")
    ev = F.col("event_id")
    per = s.groupBy("dt", "new_session_id").agg(
        F.min("device_id").alias("device_id"),
        F.min(F.when(ev == "productView", F.col("ts"))).alias("_pv"),
        F.max(F.when(ev == "submitOrder", F.col("ts"))).alias("_order"))
    carts = s.where(ev == "addCart").select("dt", "new_session_id", F.col("ts").alias("_cart_ts"))
    viewed = per.where(F.col("_pv").isNotNull())
    cart = (carts.join(viewed.select("dt", "new_session_id", "_pv"), on=["dt", "new_session_id"])
            .where(F.col("_cart_ts") >= F.col("_pv"))
            .groupBy("dt", "new_session_id").agg(F.min("_cart_ts").alias("_cart")))
    return per.join(cart, on=["dt", "new_session_id"], how="left").select(
        "dt", "new_session_id", "device_id", F.col("_pv").isNotNull().alias("step1"),
        F.col("_cart").isNotNull().alias("step2"), F.coalesce(F.col("_order") >= F.col("_cart"), F.lit(False)).alias("step3"))


def product_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions reaching product view, then add-to-cart, then order, per day."""
    return funnel_steps(split(spark, root)).groupBy("dt").agg(
        F.count(F.lit(1)).alias("sessions"), *[F.count_if(f"step{i}").alias(f"step{i}") for i in (1, 2, 3)])


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Cohorts of new users and how many return 1, 3 and 7 days later."""
    du = read_table(spark, root, "daily_users")
    last = du.agg(F.max("dt")).first()[0]
    cohort = du.where(F.col("is_new") == 1).select("guid", F.col("dt").alias("cohort_dt")).distinct()
    size = cohort.groupBy("cohort_dt").agg(F.count(F.lit(1)).alias("cohort_size"))
    later = cohort.select("guid", "cohort_dt", F.explode(F.array(F.lit(1), F.lit(3), F.lit(7))).alias("k"))
    later = later.withColumn("dt", F.date_format(F.date_add(F.to_date("cohort_dt"), F.col("k")), "yyyy-MM-dd"))
    active = du.select("guid", "dt").distinct()
    back = (later.join(active, on=["guid", "dt"], how="left_semi")
            .groupBy("cohort_dt").pivot("k", [1, 3, 7]).agg(F.count(F.lit(1))))
    x = size.join(back, on="cohort_dt", how="left")
    out = [F.col("cohort_dt"), F.col("cohort_size")]
    for k in (1, 3, 7):
        due = F.date_format(F.date_add(F.to_date("cohort_dt"), k), "yyyy-MM-dd") <= F.lit(last)
        out.append(F.when(due, F.coalesce(F.col(str(k)), F.lit(0))).cast("long").alias(f"retained_{k}"))
    return x.select(*out)


def new_user_first_touch(spark: SparkSession, root: str, d: str) -> DataFrame:
    """For users new on day d: first page, referrer type and province."""
    wide = page_view_wide(spark, root, d)
    new = read_table(spark, root, "daily_users").where((F.col("dt") == d) & (F.col("is_new") == 1))
    wide = wide.join(new.select("guid").distinct(), on="guid", how="left_semi")
    first = wide.groupBy("guid").agg(F.min(F.struct(
        "ts", "session_id", F.col("url").isNotNull().alias("_has_url"), "url", "ref_type")).alias("f"))
    first = first.select("guid", F.col("f.session_id").alias("session_id"), F.col("f.url").alias("url"),
                         F.col("f.ref_type").alias("ref_type"), F.col("f.ts").alias("ts"))
    prov = (detail(spark, root, d).groupBy("guid", "session_id", "ts")
            .agg(F.min("province").alias("province")))
    return first.join(prov, on=["guid", "session_id", "ts"], how="left").select(
        "guid", "session_id", "url", "ref_type", "ts", "province")


def approx_daily_uniques(spark: SparkSession, root: str) -> DataFrame:
    """Events and HyperLogLog estimates of devices and users per province and day."""
    d = detail(spark, root)
    return d.groupBy("dt", "province").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("device_id", 0.01).alias("devices_est"),
        F.approx_count_distinct("guid", 0.01).alias("users_est"))


def approx_dwell_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Views and approximate median / 90th percentile of dwell time per page."""
    wide = page_view_wide(spark, root).where(F.col("stay_long").isNotNull())
    q = F.percentile_approx("stay_long", [0.5, 0.9], 10_000)
    return (wide.groupBy("url").agg(F.count(F.lit(1)).alias("views"), q.alias("_q"))
            .select("url", "views", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90")))


def approx_top_pages(spark: SparkSession, root: str, support: float = 0.001) -> DataFrame:
    """Pages holding at least ``support`` of all page views, with their counts.

    One aggregation pass with map-side combining yields exact per-page
    counts (so every error bound holds with zero error); pages are kept
    from three quarters of the support threshold up.
    """
    w = washed(spark, root).where(_is_page_view()).select(F.col("properties")["url"].alias("url"))
    counts = (w.where(F.col("url").isNotNull()).groupBy("url")
              .agg(F.count(F.lit(1)).alias("est_views"))).cache()
    total = counts.agg(F.sum("est_views")).first()[0] or 0
    return counts.where(F.col("est_views") >= F.lit(0.75 * support * total))
