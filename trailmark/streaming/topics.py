"""Message topics as streaming sources and sinks.

Two backends share the record columns ``topic, partition, offset, key,
value, timestamp``: Kafka (through Spark's Kafka connector, which must be
on the classpath) and a file-backed topic (Parquet files in a folder), used
where no broker is available.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.streaming.sinks import write_batch

RECORD_SCHEMA = ("topic string, partition int, offset bigint, key string, value string, "
                 "timestamp timestamp")


def read_file_topic(spark: SparkSession, path: str, topic: str | None = None,
                    bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream the records of a file-backed topic (optionally one topic), in
    micro-batches of up to ``bytes_per_trigger``."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    df = reader.parquet(path)
    return df.where(F.col("topic") == F.lit(topic)) if topic else df


def read_kafka_topic(spark: SparkSession, bootstrap: str, topic: str,
                     starting_offsets: str = "earliest") -> DataFrame:
    """Stream a Kafka topic with the same record columns."""
    df = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
          .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return df.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                     F.col("value").cast("string").alias("value"), "timestamp")


def starting_offsets_json(offsets: DataFrame) -> str:
    """Kafka ``startingOffsets`` JSON from a stored (topic_partition, offset) table.

    Resumes after the last consumed offset of each partition; the table is one
    row per topic partition, so collecting it is bounded.
    """
    import json
    spec: dict[str, dict[str, int]] = {}
    for row in offsets.collect():
        topic, _, part = row["topic_partition"].rpartition("-")
        spec.setdefault(topic, {})[part] = int(row["offset"]) + 1
    return json.dumps(spec)


def file_topic_writer(path: str, topic: str, partitions: int = 8) -> Callable[[DataFrame, int], None]:
    """foreachBatch function publishing ``key``/``value`` rows to a file topic.

    The topic assigns the partition (a hash of the key, or of the value when
    the key is NULL) and an offset that rises with the batch number within
    each partition.  A re-run batch overwrites its own records.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        part_key = F.coalesce(F.col("key"), F.col("value"), F.lit(""))
        out = (df.select("key", "value")
               .withColumn("partition", F.pmod(F.xxhash64(part_key), F.lit(partitions)).cast("int"))
               .withColumn("offset", F.lit(batch_id).cast("long") * F.lit(1 << 40)
                           + F.monotonically_increasing_id())
               .select(F.lit(topic).alias("topic"), "partition", "offset", "key", "value",
                       F.current_timestamp().alias("timestamp")))
        write_batch(out, path, batch_id)
    return write


def kafka_topic_sink(df: DataFrame, bootstrap: str, topic: str, checkpoint: str):
    """Publish ``key``/``value`` rows to Kafka.  Delivery is at least once: a batch
    that is repeated after a failure publishes its records again."""
    return (df.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
            .writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
            .option("topic", topic).option("checkpointLocation", checkpoint).start())
