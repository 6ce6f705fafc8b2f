"""Which campaigns and channels bring orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.operators import attribution
from trailmark.plans.common import detail, split, washed
from trailmark.plans.reports import first_channels, funnel_steps

# Clicks that can earn credit: kind, event and the property that holds its id.
CLICKS = [("ad", "adClick", "adId"), ("promotion", "promotionClick", "promotionId")]


def credit_clicks(events: DataFrame, goal: str = "submitOrder") -> DataFrame:
    """What each clicked ad and promotion contributed to the orders of identified users.

    ``events`` has guid, event_id, ts and properties.  All events of a user are
    one sequence, in which every order closes a path of the clicks since the
    order before it; clicks of equal time go by kind and id, and before an
    order.  Clicks without an id, and those no order follows, earn nothing.

    Per model, kind and id: credit (a path with clicks shares out 100),
    touches (credited clicks) and orders (paths with a credited click).
    """
    event, props = F.col("event_id"), F.col("properties")
    click = F.coalesce(*[F.when(event == name, F.concat(F.lit(kind + ":"), props[key])) for kind, name, key in CLICKS])
    selected = (events.select("guid", click.alias("event_id"), "ts", (event == goal).alias("is_goal"))
                .where(F.col("is_goal") | F.col("event_id").isNotNull()))
    touches = attribution.conversion_touches(selected, ["guid"])
    # By path first, so that paths are counted without a distinct count.
    paths = (attribution.credit(touches, keep=("path",)).groupBy("attr_alg", "attr_event", "guid", "path")
             .agg(F.sum("attr_weight").alias("credit"), F.count("*").alias("touches")))
    kind = F.substring_index("attr_event", ":", 1)
    return (paths.groupBy("attr_alg", "attr_event")
            .agg(F.sum("credit").alias("credit"), F.sum("touches").alias("touches"), F.count("*").alias("orders"))
            .select("attr_alg", kind.alias("kind"), F.expr("substring(attr_event, instr(attr_event, ':') + 1)").alias("id"),
                    "credit", "touches", "orders"))


def campaign_order_credit(spark: SparkSession, root: str) -> DataFrame:
    """Credit of every ad and promotion for the orders of identified users, over all days."""
    return credit_clicks(detail(spark, root))


def session_funnel_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """The daily product funnel by the channel and the first day of the session's device.

    new_devices is how many devices that channel won on that first day.
    """
    devices = first_channels(washed(spark, root))
    won = devices.groupBy(F.col("first_dt").alias("_first"), F.col("channel").alias("_channel")).agg(
        F.count("*").alias("new_devices"))
    # Joined per session, of which even a device that never rests has few a day.
    sessions = funnel_steps(split(spark, root)).join(devices, "device_id")
    steps = sessions.groupBy("dt", "first_dt", "channel").agg(
        F.count("*").alias("sessions"), *[F.count_if(f"step{i}").alias(f"step{i}") for i in (1, 2, 3)])
    return (steps.join(won, (F.col("first_dt") == F.col("_first")) & F.col("channel").eqNullSafe(F.col("_channel")))
            .select("dt", "first_dt", "channel", "new_devices", "sessions", "step1", "step2", "step3"))
