"""Landed log files: JSON-lines text files read straight into raw event rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.operators.logs import parse_lines, raw_events


def read_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Every line of the text files under ``path`` with the file it came from.

    ``spark.read.text`` splits large files across tasks, so a single huge
    log file is still read in parallel; ``path`` holds the file's location.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    return reader.text(path).select(F.col("_metadata.file_path").alias("path"),
                                    F.col("value").alias("line"))


def read_app_log(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(raw event rows, rejected lines) of the JSON-lines log files under ``path``.

    Blank lines are skipped.  Lines that are one JSON object become rows of
    the raw log columns with ``dt`` from their event time; other lines are
    set aside with their file, never dropped silently.
    """
    parsed = parse_lines(read_lines(spark, path))
    events = raw_events(parsed, ["path"])
    rejects = parsed.where(~F.col("_is_object")).select("path", "line")
    return events, rejects
