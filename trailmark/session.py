"""Spark session construction and the shared folders jobs write into."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC day boundaries, adaptive execution with
# skew-join splitting (one robot device or session may hold a large share of
# all rows) and Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Day partitions are yyyy-MM-dd strings; keep them strings when read back.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

WAREHOUSE_CONF = "trailmark.warehouse.dir"


def build_session(master: str | None = None, app_name: str = "trailmark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode",
                "spark.sql.sources.partitionColumnTypeInference.enabled"):
        spark.conf.set(key, DEFAULT_CONF[key])
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path; it is read from the
    session and never invented here.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    spark.sparkContext.setCheckpointDir(root)
    return root


def warehouse_root(spark: SparkSession) -> str:
    """Folder that holds the warehouse tables the daily jobs store.

    ``trailmark.warehouse.dir`` wins; otherwise Spark's own
    ``spark.sql.warehouse.dir`` is used.
    """
    root = _conf(spark, WAREHOUSE_CONF) or _conf(spark, "spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/") or os.sep


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage before it is reused.

    With ``spark.checkpoint.dir`` set the rows are checkpointed into that
    shared folder (they survive executor loss and the plan of later steps
    stays small); without it they are persisted to memory and local disk, so
    a lost block is recomputed from lineage.
    """
    spark = df.sparkSession
    if _conf(spark, "spark.checkpoint.dir"):
        checkpoint_root(spark)
        return df.checkpoint(eager=True)
    from pyspark import StorageLevel
    return df.persist(StorageLevel.MEMORY_AND_DISK)
