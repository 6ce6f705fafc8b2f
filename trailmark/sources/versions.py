"""Small tables that are replaced as a whole: job progress, consumed offsets.

Every save writes a new numbered folder.  Spark puts a ``_SUCCESS`` file into
a folder once all its rows are there, and readers take the newest folder that
has one.  So a reader sees the table before or after a save, never in between,
and a save cut off by a crash changes nothing.  One writer at a time; readers
should be done before the table is saved twice more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Folders that this process wrote; only these are deleted once replaced.
_written: set[str] = set()


def _versions(spark: SparkSession, path: str) -> tuple[object, dict[int, bool]]:
    """The table's file system, and whether each numbered folder is complete."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return fs, {int(p.getName()[1:]): bool(fs.exists(hadoop.Path(p, "_SUCCESS")))
                for p in found if p.getName()[:1] == "v" and p.getName()[1:].isdigit()}


def read_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The table as last saved under ``path``; None before the first save."""
    _, versions = _versions(spark, path)
    complete = [n for n, ok in versions.items() if ok]
    return spark.read.parquet(f"{path}/v{max(complete)}") if complete else None


def save_version(df: DataFrame, path: str) -> None:
    """Replace the table under ``path`` by ``df``, which may read its last version."""
    spark = df.sparkSession
    fs, versions = _versions(spark, path)
    new = f"{path}/v{max(versions, default=0) + 1}"
    df.write.parquet(new)
    _written.add(new)
    for n in sorted(versions)[:-1]:  # the last one may still be read
        old = f"{path}/v{n}"
        if old in _written:
            fs.delete(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old), True)
            _written.discard(old)
