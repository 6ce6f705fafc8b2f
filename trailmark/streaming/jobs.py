"""Streaming jobs: log collection, topic transport and event-time counts.

Every job is a checkpointed Structured Streaming query.  Counts that must
hold whatever the lateness of a row are kept as per-batch partial results
(``batch_overwrite``) and summed when read, instead of relying on a
watermark that would drop late rows; per-record outputs pass through
``consumed.once``, so replayed records land once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailmark.functions.text import has_non_space
from trailmark.operators import logs
from trailmark.schemas import TOPIC_EVENT_SCHEMA
from trailmark.sources.versions import read_version
from trailmark.streaming.consumed import RECORD, after_offsets, once, upsert_offsets
from trailmark.streaming.sinks import batch_overwrite, read_sink, write_batch
from trailmark.streaming.topics import file_topic_writer

LANDING_SCHEMA = "value string, host string, log_path string"


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool, name: str | None = None,
           mode: str = "append") -> StreamingQuery:
    w = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def _per_batch(summarise, store: str):
    """foreachBatch function storing a stateless summary of each micro-batch.

    Aggregating inside the batch (not in the streaming plan) keeps no state
    in the stream: each batch contributes its own partial result, which a
    re-run of the batch overwrites.
    """
    write = batch_overwrite(store)

    def run(batch: DataFrame, batch_id: int) -> None:
        write(summarise(batch), batch_id)
    return run


# --- log collection -------------------------------------------------------

def landed_lines(spark: SparkSession, landing: str, bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream of (host, path, file, split, line) from closed files under ``landing``.

    Files are laid out as ``host=<host>/log_path=<path>/<file>``.  The file
    source lists each file once (its log is in the checkpoint) and reads large
    files in splits; ``split`` is the byte at which a line's split starts.
    Rotated files must be complete before they appear; appended bytes are not
    followed.  ``bytes_per_trigger`` bounds a micro-batch by
    size, so many small files need no more batches than a few large ones.
    """
    reader = (spark.readStream.format("text").schema(LANDING_SCHEMA).option("pathGlobFilter", "*.txt")
              .option("lineSep", "\n"))
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    return reader.load(landing).select(
        "host", F.col("log_path").alias("path"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"))


def number_lines(batch: DataFrame) -> DataFrame:
    """(host, path, line_no, line) of one micro-batch of ``landed_lines``.

    A split is read in order by one task, so a line's number is its place in
    the split plus the line counts of the file's earlier splits.
    """
    rows = batch.withColumn("_id", F.monotonically_increasing_id())
    splits = rows.groupBy("file", "split").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "split", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift"))
    # One row per split, of which the scan itself keeps a list on the driver.
    return (rows.join(F.broadcast(splits), ["file", "split"])
            .select("host", "path", (F.col("_id") + F.col("_shift")).alias("line_no"), "line"))


def collect_logs(spark: SparkSession, landing: str, out: str, rejects: str, checkpoint: str,
                 available_now: bool = True, bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Ingest landed files into the raw table by event day, with delivery lane.

    Parsed rows go to ``out`` partitioned by ``dt``; lines that are not one
    JSON object go to ``rejects``.  Both are written by one query per
    micro-batch, each batch overwriting its own output on a retry, so a stop
    and restart neither loses nor repeats a line.
    """
    lines = landed_lines(spark, landing, bytes_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = logs.parse_lines(number_lines(batch))
        rows = (logs.raw_events(parsed, ["host", "path", "line_no", "line"])
                .withColumn("state", logs.lane(F.col("line"))).drop("line"))
        bad = parsed.where(~F.col("_is_object")).select("host", "path", "line_no", "line")
        spark_ = batch.sparkSession
        spark_.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        (rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").partitionBy("batch_id", "dt").parquet(out))
        batch_overwrite(rejects)(bad, batch_id)

    return _start(lines, write, checkpoint, available_now, "collect_logs")


def publish_lines(lines: DataFrame, topic_path: str, topic: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Publish every line with a non-white-space character, unchanged, unkeyed."""
    out = lines.where(has_non_space("line")).select(F.lit(None).cast("string").alias("key"),
                                                     F.col("line").alias("value"))
    return _start(out, file_topic_writer(topic_path, topic), checkpoint, available_now, "publish_lines")


# --- topic transport ------------------------------------------------------

def extract_topic_events(records: DataFrame) -> DataFrame:
    """Four event fields of JSON-object records plus ``parsed`` (false for
    NULL or non-object values).  ``timestamp`` keeps the record time as
    ``record_ts``; the event's own time is a JSON integer or digit string."""
    logs.allow_repeated_keys(records.sparkSession)
    v, is_obj = logs.parsed_object("value")
    cols = [F.try_variant_get(v, f"$.{f.name}", "string").alias(f.name)
            for f in TOPIC_EVENT_SCHEMA.fields if f.name != "timestamp"]
    return records.select(
        "topic", "partition", "offset", *cols,
        logs.event_time(v, otherwise=None).alias("timestamp"),
        F.col("timestamp").alias("record_ts"), is_obj.alias("parsed"))


def topic_to_table(records: DataFrame, table: str, rejected: str, consumed: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Insert the extracted fields of each record once, keyed by its
    (topic, partition, offset).  ``rejected`` counts the unparseable records,
    each once, and ``consumed`` records what was read (see ``consumed.once``)."""
    def write(fresh: DataFrame, batch: str) -> None:
        ex = extract_topic_events(fresh)
        write_batch(ex.where(F.col("parsed")).drop("parsed"), table, batch)
        write_batch(ex.where(~F.col("parsed")).agg(F.count(F.lit(1)).alias("unparseable")), rejected, batch)

    return _start(records, once(consumed, write), checkpoint, available_now, "topic_to_table")


def uppercase_topic(records: DataFrame, dest: str, consumed: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Copy each source record once to the destination, value upper-cased
    (full Unicode mapping), unkeyed, keyed in the sink by source position."""
    def write(fresh: DataFrame, batch: str) -> None:
        write_batch(fresh.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                                 F.lit(None).cast("string").alias("key"), F.upper("value").alias("value")), dest, batch)

    return _start(records, once(consumed, write), checkpoint, available_now, "uppercase_topic")


def track_offsets(records: DataFrame, offsets: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Keep one row per topic partition in ``offsets``: the largest offset consumed."""
    return _start(after_offsets(records, read_offsets(records.sparkSession, offsets)),
                  lambda batch, _: upsert_offsets(batch, offsets), checkpoint, available_now, "track_offsets")


def read_offsets(spark: SparkSession, offsets: str) -> DataFrame | None:
    """The stored offsets table (topic_partition, offset); None before the first batch."""
    return read_version(spark, offsets)


def topic_event_counts(records: DataFrame, store: str, consumed: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Store each parsed record once with its 10-minute window of record time."""
    win = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("record_ts")) / 600) * 600)

    def write(fresh: DataFrame, batch: str) -> None:
        write_batch(extract_topic_events(fresh).where(F.col("parsed"))
                    .select(*RECORD, "eventid", "deviceid", win.alias("window_start")), store, batch)

    return _start(records, once(consumed, write), checkpoint, available_now, "topic_event_counts")


def read_topic_event_counts(spark: SparkSession, store: str) -> DataFrame:
    """Records and distinct devices per (window_start, eventid)."""
    return (read_sink(spark, store).groupBy("window_start", "eventid")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("deviceid").alias("devices")))


# --- event-time counts over the raw log -----------------------------------

def event_counts_per_minute(raw: DataFrame, store: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Per micro-batch: events per (UTC minute, eventid); summed on read."""
    rows = raw.where(F.col("timestamp").isNotNull() & F.col("eventid").isNotNull())
    minute = F.timestamp_millis(F.col("timestamp") - F.pmod("timestamp", F.lit(60_000)))
    return _start(rows, _per_batch(lambda b: b.groupBy(minute.alias("window_start"), "eventid")
                                   .agg(F.count(F.lit(1)).alias("events")), store),
                  checkpoint, available_now, "event_counts")


def read_event_counts(spark: SparkSession, store: str) -> DataFrame:
    return (read_sink(spark, store).groupBy("window_start", "eventid")
            .agg(F.sum("events").cast("long").alias("events")))


def active_devices_hourly(raw: DataFrame, store: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Per micro-batch: (hour, device) pairs with their event counts.

    Exact distinct devices need the pairs, not per-batch counts; the pairs
    are summed and counted on read.
    """
    rows = raw.where(F.col("timestamp").isNotNull() & has_non_space("deviceid"))
    hour = F.timestamp_millis(F.col("timestamp") - F.pmod("timestamp", F.lit(3_600_000)))
    return _start(rows, _per_batch(lambda b: b.groupBy(hour.alias("hour_start"), "deviceid")
                                   .agg(F.count(F.lit(1)).alias("events")), store),
                  checkpoint, available_now, "active_devices")


def read_active_devices(spark: SparkSession, store: str) -> DataFrame:
    return (read_sink(spark, store).groupBy("hour_start")
            .agg(F.count_distinct("deviceid").alias("devices"), F.sum("events").cast("long").alias("events")))


# --- continuously maintained detail table ---------------------------------

def maintain_daily_detail(spark: SparkSession, landing: str, root: str, warehouse: str,
                          checkpoint: str, available_now: bool = True,
                          bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the user-identified detail table current as log files land.

    Each micro-batch parses its lines into the stored raw table (partitioned
    by event day, the batch overwriting its own rows on a retry), then
    rebuilds the stored chain (wash, split, locate, identity) for exactly the
    days the batch touched.  Session splits and identity depend on a whole
    day, so a touched day is recomputed from all its stored raw rows rather
    than patched; untouched days are left alone.
    """
    import os

    from trailmark.plans.daily import build_from_raw
    lines = landed_lines(spark, landing, bytes_per_trigger)
    raw_path = os.path.join(warehouse, "raw_from_lines")
    rejects = os.path.join(warehouse, "line_rejects")

    def write(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        parsed = logs.parse_lines(number_lines(batch))
        rows = logs.raw_events(parsed, ["host", "path", "line_no"]).drop("host", "path", "line_no")
        batch_overwrite(rejects)(parsed.where(~F.col("_is_object"))
                                 .select("host", "path", "line_no", "line"), batch_id)
        s.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        (rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").partitionBy("batch_id", "dt").parquet(raw_path))
        days = [r[0] for r in s.read.parquet(raw_path).where(F.col("batch_id") == batch_id)
                .select("dt").distinct().collect()]
        if not days:
            return
        stored = (s.read.schema(rows.schema.add("batch_id", "long")).parquet(raw_path)
                  .where(F.col("dt").isin(days)).drop("batch_id"))
        build_from_raw(s, stored, root, warehouse, days)

    return _start(lines, write, checkpoint, available_now, "maintain_daily_detail")
