"""Warehouse table access: read a table or one day of it, write day partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``, on any file system Spark reads.

    A table is either ``root/name.parquet`` or a folder ``root/name``
    (optionally partitioned by ``dt``).
    """
    folder = f"{root.rstrip('/')}/{name}"
    single = f"{folder}.parquet"
    return single if exists(spark, single) else folder


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a whole table; projections and filters applied later reach the scan."""
    return spark.read.parquet(table_path(spark, root, name))


def day_filter(d: str | None, col: str = "dt") -> Column:
    """``dt = d``, or always true when ``d`` is None (every day)."""
    return F.lit(True) if d is None else (F.col(col) == F.lit(d))


def read_day(spark: SparkSession, root: str, name: str, d: str | None) -> DataFrame:
    """Read one ``dt`` partition (all of them when ``d`` is None)."""
    return read_table(spark, root, name).where(day_filter(d))


def read_days(spark: SparkSession, root: str, name: str, d1: str, d2: str) -> DataFrame:
    """Read the ``dt`` partitions between ``d1`` and ``d2`` inclusive."""
    return read_table(spark, root, name).where(F.col("dt").between(d1, d2))


def write_days(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
               partition_by: str = "dt", sort_within: list[str] | None = None,
               compression: str = "snappy", days: list[str] | None = None) -> None:
    """Write ``df`` partitioned by day, each file ordered by ``sort_within``.

    ``overwrite`` replaces only the day partitions present in ``df`` (dynamic
    partition overwrite: new files are staged and swapped in when complete),
    so rerunning a day is idempotent and leaves other days untouched;
    ``append`` adds rows.

    ``days`` names the days to replace.  Rows of other days are left out, and
    a named day without rows ends up empty instead of keeping its old rows.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    filled = None
    if days is not None:
        # The days that get rows are noted while they are written, not in a second pass.
        filled = Observation()
        df = df.where(F.col(partition_by).isin(*days)).observe(filled, F.collect_set(partition_by).alias("days"))
    # No shuffle by day: a day can be terabytes, so every task writes its own
    # file per day.  Sorting by the partition column first keeps one open
    # writer per task; ``sort_within`` orders rows inside each file.
    out = df.sortWithinPartitions(partition_by, *(sort_within or []))
    (out.write.mode(mode).format(fmt).option("compression", compression)
        .partitionBy(partition_by).save(path))
    if filled is not None and mode == "overwrite":
        nothing = spark.createDataFrame([], df.drop(partition_by).schema)
        for day in sorted(set(days) - set(filled.get["days"])):
            nothing.write.mode("overwrite").format(fmt).save(f"{path}/{partition_by}={day}")


def save_dimension(df: DataFrame, path: str, fmt: str = "parquet", overwrite: bool = False) -> None:
    """Store an unpartitioned table; by default fail when it already exists."""
    df.write.mode("overwrite" if overwrite else "errorifexists").format(fmt).save(path)


def exists(spark: SparkSession, path: str) -> bool:
    """True when a stored table exists at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
