"""Device sessions of an event stream, each written once it is closed.

A session ends when its device is silent for longer than the gap.  Sessions
that can still grow are kept as a small versioned table; closed ones are
appended to ``changes``, partitioned by batch and by the day they ended.  An
event that arrives after its session was closed takes the session back (a row
with ``n = -1``) and a corrected one follows, so no event is lost however late
it is.  A batch reads the open sessions and the closed ones that ended since
its earliest event, so its cost follows how late events are, not how long the
stream has been running.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailmark.functions.text import has_non_space
from trailmark.sources.versions import read_version, save_version
from trailmark.streaming.sinks import _exists

MINUTE_MS, DAY_MS = 60_000, 86_400_000
SESSION = ["device_id", "start", "end", "events"]
_CHANGES = "device_id string, start long, end long, events long, n long, batch_id long, day long"


def _merged(spans: DataFrame, gap_ms: int) -> DataFrame:
    """Spans of a device that lie at most ``gap_ms`` apart, made one."""
    order = Window.partitionBy("device_id").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    number = F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (spans.withColumn("_new", F.when(F.col("start") - reached <= gap_ms, 0).otherwise(1))
            .withColumn("_number", number).groupBy("device_id", "_number")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("events").alias("events"))
            .select(*SESSION))


def _closed(spark: SparkSession, store: str, which: Column | str = "true") -> DataFrame | None:
    """Closed sessions as last corrected, from the changes that ``which`` holds for."""
    path = f"{store}/changes"
    if not _exists(spark, path):
        return None
    return (spark.read.schema(_CHANGES).parquet(path).where(which)
            .groupBy(*SESSION).agg(F.sum("n").alias("n")).where("n > 0").select(*SESSION))


def add_events(events: DataFrame, batch_id: int, store: str, gap_ms: int = 1_800_000, delay_ms: int = 3_600_000) -> None:
    """Add one micro-batch of (device_id, ts) to the sessions under ``store``.

    A session is closed when the newest event of all devices is more than the
    gap and ``delay_ms`` past its end.  Repeating the last batch, as after a
    failure, changes nothing.  An event dated far in the future closes sessions
    early; they are corrected if they go on.
    """
    spark = events.sparkSession
    last = read_version(spark, f"{store}/open")
    if last is not None and not last.where(F.col("batch_id") >= batch_id).isEmpty():
        return
    # Events of a minute belong together, so a device has at most 1,440 rows a day from here on.
    minutes = events.groupBy("device_id", F.floor(F.col("ts") / MINUTE_MS).alias("minute")).agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.count("*").alias("events"))
    new = _merged(minutes, gap_ms).persist()
    held = [new]
    try:
        first = new.agg(F.min("start")).first()[0]
        if first is None:
            return
        spans = new if last is None else new.unionByName(last.select(*SESSION))
        closed = _closed(spark, store, (F.col("batch_id") < batch_id) & (F.col("day") >= (first - gap_ms) // DAY_MS))
        changes = None
        if closed is not None:
            near = new.select(F.col("device_id").alias("_device"), (F.col("start") - gap_ms).alias("_from"),
                              (F.col("end") + gap_ms).alias("_to"))
            reopened = closed.join(near, (F.col("device_id") == F.col("_device")) & (F.col("end") >= F.col("_from"))
                                   & (F.col("start") <= F.col("_to")), "left_semi").persist()
            held.append(reopened)
            spans, changes = spans.unionByName(reopened), reopened.withColumn("n", F.lit(-1).cast("long"))
        now = _merged(spans, gap_ms).persist()
        held.append(now)
        newest = now.agg(F.max("end")).first()[0]
        done = F.col("end") + (gap_ms + delay_ms) < newest
        ended = now.where(done).withColumn("n", F.lit(1).cast("long"))
        ended = ended if changes is None else ended.unionByName(changes)
        (ended.withColumns({"batch_id": F.lit(batch_id).cast("long"), "day": F.floor(F.col("end") / DAY_MS)})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", "day")
         .parquet(f"{store}/changes"))
        # Saved last: from here on the batch counts as added.
        save_version(now.where(~done).withColumn("batch_id", F.lit(batch_id).cast("long")), f"{store}/open")
    finally:
        for df in held:
            df.unpersist()


def sessionize(raw: DataFrame, store: str, checkpoint: str, available_now: bool = True, **limits: int) -> StreamingQuery:
    """Keep the device sessions of the raw event stream under ``store``.

    Events without a device or a time take no part.  ``store`` and
    ``checkpoint`` belong together; ``limits`` go to ``add_events``.
    """
    events = (raw.where(F.col("timestamp").isNotNull() & has_non_space("deviceid"))
              .select(F.col("deviceid").alias("device_id"), F.col("timestamp").alias("ts")))
    stream = (events.writeStream.foreachBatch(lambda batch, n: add_events(batch, n, store, **limits))
              .option("checkpointLocation", checkpoint).queryName("device_sessions"))
    return (stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="30 seconds")).start()


def read_sessions(spark: SparkSession, store: str, closed_only: bool = False) -> DataFrame:
    """Sessions under ``store``: device_id, session_start, session_end and events."""
    out = _closed(spark, store)
    if out is None:
        out = spark.createDataFrame([], _CHANGES).select(*SESSION)
    still_open = None if closed_only else read_version(spark, f"{store}/open")
    if still_open is not None:
        out = out.unionByName(still_open.select(*SESSION))
    return out.select("device_id", F.timestamp_millis("start").alias("session_start"),
                      F.timestamp_millis("end").alias("session_end"), F.col("events").cast("long").alias("events"))
