"""Micro-batch sinks with exactly-once results on top of at-least-once
delivery.

Structured Streaming may re-run a micro-batch after a failure.  Each
micro-batch is stored under its own ``batch_id`` partition and overwritten
when it is re-run, so a retry replaces rather than repeats.  Records that a
topic replays later are left out by ``streaming.consumed.once``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.session import _conf, warehouse_root


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_batch(df: DataFrame, path: str, batch_id: int | str) -> None:
    """Store ``df`` as the rows of one batch, replacing an earlier attempt at it."""
    df.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    (df.withColumn("batch_id", F.lit(batch_id))
       .write.mode("overwrite").partitionBy("batch_id").parquet(path))


def batch_overwrite(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function storing each micro-batch idempotently."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)
    return write


def read_sink(spark: SparkSession, path: str, drop_batch: bool = True) -> DataFrame:
    """The rows stored by a micro-batch sink."""
    df = spark.read.parquet(path)
    return df.drop("batch_id") if drop_batch else df


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's stream state and outputs.

    It lies under ``spark.checkpoint.dir`` (a shared folder on a cluster),
    or under the warehouse folder when no checkpoint folder is configured.
    """
    base = _conf(spark, "spark.checkpoint.dir") or warehouse_root(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "streams", f"{name}-{uuid.uuid4().hex[:12]}")
