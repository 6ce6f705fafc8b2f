"""Washing the raw event log: rename, blank accounts to NULL, drop incomplete
rows and rows whose event time lies outside their day partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions.text import has_text, space_blank
from trailmark.schemas import WASH_RENAMES

DAY_MS = 86_400_000


def day_start_ms(dt: str | Column) -> Column:
    """Epoch milliseconds of UTC midnight of a ``yyyy-MM-dd`` day."""
    c = F.col(dt) if isinstance(dt, str) else dt
    return F.unix_timestamp(F.to_timestamp(c, "yyyy-MM-dd")).cast("long") * 1000


def normalize_log(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rename raw keys to warehouse names; an all-space account becomes NULL.

    Other accounts stay untouched (no trimming), so a tab survives.  ``keep``
    names further columns to pass on.
    """
    cols = []
    for src, dst in WASH_RENAMES.items():
        c = F.col(src)
        if src == "account":
            c = F.when(~space_blank(c), c)
        cols.append(c.alias(dst))
    return raw.select(*cols, "dt", *(keep or []))


def wash_reason(raw: DataFrame) -> Column:
    """First reason a raw row fails washing, or NULL when it is kept."""
    start = day_start_ms("dt")
    ts = F.col("timestamp")
    return (F.when(~has_text("eventid"), F.lit("no_event"))
            .when(~has_text("sessionid"), F.lit("no_session"))
            .when(~has_text("deviceid"), F.lit("no_device"))
            .when(F.col("properties").isNull(), F.lit("no_properties"))
            .when(ts.isNull(), F.lit("no_time"))
            .when((ts < start) | (ts >= start + F.lit(DAY_MS)), F.lit("other_day")))


def wash(raw: DataFrame) -> DataFrame:
    """Washed rows of the given raw rows, each judged against its own ``dt``.

    Keeps rows with non-blank event, session and device ids, a non-null
    properties map (an empty map passes) and an event time inside the UTC day
    named by ``dt``.  Repeated rows stay repeated.  A pure filter and
    projection: no shuffle, and the ``dt`` filter of the caller prunes
    partitions at the scan.
    """
    start = day_start_ms("dt")
    keep = (has_text("eventid") & has_text("sessionid") & has_text("deviceid")
            & F.col("properties").isNotNull()
            & (F.col("timestamp") >= start) & (F.col("timestamp") < start + F.lit(DAY_MS)))
    return normalize_log(raw.where(keep))


def wash_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows washing drops, with the first reason each one fails."""
    return (raw.withColumn("reason", wash_reason(raw))
            .where(F.col("reason").isNotNull())
            .select("deviceid", "sessionid", "eventid", "timestamp", "reason", "dt"))
