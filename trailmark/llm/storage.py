"""Reading corpus tables and storing intermediate results on shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.session import checkpoint_root

_made: list[str] = []
# What the innermost ``stored_alone`` of this thread may delete.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)
# Spark then deletes the shuffle files of a query as soon as it ends.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under ``root``, on any file system Spark reads."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def new_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``, which all executors share."""
    path = f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    _made.append(path)
    if (steps := _steps.get()) is not None:
        steps.append(path)
    return path


def stored(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` to shared storage once and read it back.

    Later steps read compressed columns instead of recomputing the plan, and a
    lost executor costs only its running tasks.  The shuffle files go at once,
    as nothing reads them again.
    """
    spark = df.sparkSession
    path, before = new_folder(spark, label), spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(spark: SparkSession, build: Callable[[], DataFrame], label: str) -> DataFrame:
    """Store what ``build`` returns and delete the folders that it stored on the way."""
    steps: list[str] = []
    outer = _steps.set(steps)
    try:
        df = build()
    finally:
        _steps.reset(outer)
    out = stored(df, label)
    _delete(spark, steps)
    return out


def _delete(spark: SparkSession, paths: list[str]) -> int:
    """Delete folders of ``_made``."""
    jvm, n = spark.sparkContext._jvm, 0
    for p in paths:
        _made.remove(p)
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        n += bool(fs.delete(path, True))
    return n


def release_stored(spark: SparkSession) -> int:
    """Delete the folders that this process stored; call it after results are written."""
    return _delete(spark, list(_made))


def broadcast_if_small(table: DataFrame, max_rows: int) -> DataFrame:
    """Mark a stored ``table`` for broadcast when it is counted to hold at most
    ``max_rows`` rows; otherwise the planner joins it by shuffle."""
    return F.broadcast(table) if table.count() <= max_rows else table
