"""Which records of a topic a job has consumed, so that each counts once.

A record is known by (topic, partition, offset).  Instead of all keys a job
keeps spans of consecutive offsets, a handful of rows per topic partition, in
a table that changes at once with every batch.  So the cost of a batch follows
the batch, not the stored history, also when old records are replayed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark.sources.versions import read_version, save_version

RECORD = ["topic", "partition", "offset"]
_BUCKET = 1 << 16


def offset_spans(records: DataFrame) -> DataFrame:
    """(topic, partition, first, last) of unbroken runs of offsets; a run ends at every 65,536th."""
    bucket = F.floor(F.col("offset") / _BUCKET)
    order = Window.partitionBy("topic", "partition", bucket).orderBy("offset")
    run = F.col("offset") - F.dense_rank().over(order)  # constant while offsets follow each other
    return (records.select(*RECORD).withColumns({"_bucket": bucket, "_run": run})
            .groupBy("topic", "partition", "_bucket", "_run").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
            .drop("_bucket", "_run"))


def merge_spans(spans: DataFrame) -> DataFrame:
    """The same offsets in the fewest spans: overlapping and adjoining ones become one."""
    order = Window.partitionBy("topic", "partition").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce((F.col("first") > reached + 1).cast("int"), F.lit(0))
    return (spans.withColumn("_starts", starts).withColumn("_n", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("topic", "partition", "_n").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_n"))


def once(consumed: str, handle: Callable[[DataFrame, str], None]) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that gives ``handle`` every record once.

    ``handle`` gets the records that no earlier batch had, one copy of each,
    and a name of the batch, under which it must replace what an earlier
    attempt at the same batch stored.  The consumed spans are saved last, with
    that name: a batch repeated after a stop is either done, and skipped, or
    sees the same records as before.  The name holds the query's id, so
    another query may go on with the same tables.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId') or 'batch'}-{batch_id}"
        seen, fresh = read_version(spark, consumed), batch.dropDuplicates(RECORD)
        if seen is not None:
            if not seen.where(F.col("batch") == name).isEmpty():
                return
            spans = seen.select(F.col("topic").alias("_t"), F.col("partition").alias("_p"), "first", "last")
            fresh = fresh.join(spans, (F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p"))
                               & F.col("offset").between(F.col("first"), F.col("last")), "left_anti")
        handle(fresh, name)
        spans = offset_spans(batch)
        merged = merge_spans(spans if seen is None else spans.unionByName(seen.drop("batch")))
        save_version(merged.withColumn("batch", F.lit(name)).coalesce(1), consumed)
    return write


def last_offsets(spark: SparkSession, consumed: str) -> DataFrame:
    """The offsets table of a job that uses ``once``: topic_partition and its last consumed offset."""
    return (read_version(spark, consumed).groupBy(F.concat_ws("-", "topic", "partition").alias("topic_partition"))
            .agg(F.max("last").alias("offset")))


def upsert_offsets(batch: DataFrame, offsets: str) -> None:
    """Raise the stored last offset of the topic partitions in ``batch``; a replay never lowers one."""
    rows = batch.select(F.concat_ws("-", "topic", "partition").alias("topic_partition"), "offset")
    stored = read_version(batch.sparkSession, offsets)
    rows = rows.groupBy("topic_partition").agg(F.max("offset").alias("offset"))
    if stored is not None:
        rows = rows.unionByName(stored).groupBy("topic_partition").agg(F.max("offset").alias("offset"))
    save_version(rows.coalesce(1), offsets)


def after_offsets(records: DataFrame, offsets: DataFrame | None) -> DataFrame:
    """Stream ``records`` beyond the stored ``offsets``, to go on without the old checkpoint.

    For topics whose offsets arrive in order.  A message broker skips consumed
    records itself: give it ``topics.starting_offsets_json(offsets)``.
    """
    read = {r["topic_partition"]: r["offset"] for r in offsets.collect()} if offsets is not None else {}
    if not read:
        return records
    # One entry per topic partition, fixed now: the table changes while the stream runs.
    last = F.create_map(*[F.lit(x) for entry in read.items() for x in entry])
    return records.where(F.col("offset") > F.coalesce(last[F.concat_ws("-", "topic", "partition")], F.lit(-1)))
