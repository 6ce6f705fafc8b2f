"""Collector lines: parsing JSON log lines into raw events, delivery lanes,
line counts and their reconciliation with the hosts' own reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark.functions.text import unicode_blank

_STRING_KEYS = ["account", "appid", "appversion", "carrier", "deviceid", "devicetype", "eventid",
                "ip", "nettype", "osname", "osversion", "releasechannel", "resolution", "sessionid"]


def _field(v: Column, key: str, type_: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", type_)


def parsed_object(text: Column | str) -> tuple[Column, Column]:
    """(value, is_object) of a JSON text: whether it is exactly one object.

    The variant parser stops after the first value, so the text must also
    be braced and count as one element when put into an array.
    """
    text = F.col(text) if isinstance(text, str) else text
    v = F.try_parse_json(text)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return v, F.coalesce(F.schema_of_variant(v).startswith("OBJECT") & text.rlike(r"(?s)^\s*\{.*\}\s*$") & alone,
                         F.lit(False))


def allow_repeated_keys(spark: SparkSession) -> None:
    """Parse objects that repeat a key instead of rejecting them."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse non-blank lines as JSON; add ``_v`` (the parsed value) and
    ``_is_object`` (the line is exactly one JSON object, surrounding
    white space allowed).

    Parsing uses Spark's variant type, which validates the whole text.
    """
    x = lines.where(F.col(line_col).isNotNull() & ~unicode_blank(line_col))
    allow_repeated_keys(lines.sparkSession)
    v, is_object = parsed_object(line_col)
    return x.withColumns({"_v": v, "_is_object": is_object})


def event_time(v: Column, otherwise: int | None = 0) -> Column:
    """``timestamp`` when it is a JSON integer or a string of digits, else ``otherwise``."""
    text = _field(v, "timestamp", "string")
    kind = F.schema_of_variant(F.try_variant_get(v, "$.timestamp", "variant"))
    number = F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), text.try_cast("long"))
    number = number.when((kind == "STRING") & text.rlike(r"^[0-9]+\z"), text.try_cast("long"))
    return F.coalesce(number, F.lit(otherwise).cast("long"))


def utc_day(ms: Column) -> Column:
    """UTC day of epoch milliseconds, whatever the session's time zone; null beyond the year 9999."""
    day = F.when(F.abs(ms) < 253_402_300_800_000, F.floor(ms / 86_400_000).cast("int"))
    return F.date_add(F.lit("1970-01-01").cast("date"), day).cast("string")


def raw_events(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Raw event columns of parsed object lines, plus ``dt`` from the event time."""
    v = F.col("_v")
    ts = event_time(v)
    cols = [F.col(c) for c in keep]
    cols += [_field(v, k, "string").alias(k) for k in _STRING_KEYS[:8]]
    cols += [_field(v, "latitude", "double").alias("latitude"),
             _field(v, "longitude", "double").alias("longitude")]
    cols += [_field(v, k, "string").alias(k) for k in _STRING_KEYS[8:11]]
    cols += [_field(v, "properties", "map<string,string>").alias("properties")]
    cols += [_field(v, k, "string").alias(k) for k in _STRING_KEYS[11:]]
    cols += [ts.alias("timestamp"),
             utc_day(ts).alias("dt")]
    return parsed.where(F.col("_is_object")).select(*cols)


def ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(raw event rows, rejected lines) of landed collector lines."""
    parsed = parse_lines(lines)
    keep = ["host", "path", "line_no"]
    events = raw_events(parsed, keep)
    rejects = parsed.where(~F.col("_is_object")).select(*keep, "line")
    return events, rejects


def lane(text: Column, lanes: int = 2) -> Column:
    """Delivery lane of a line: a hash of its text, so retries agree."""
    return F.pmod(F.xxhash64(text), F.lit(lanes)).cast("string")


def file_type_and_date(path: Column) -> tuple[Column, Column]:
    """(log type, log date) from a ``.../TYPE.yyyy-MM-dd`` path."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    m = r"^(.*)\.([0-9]{4}-[0-9]{2}-[0-9]{2})$"
    dated = name.rlike(m)
    return (F.when(dated, F.regexp_extract(name, m, 1)).otherwise(name),
            F.when(dated, F.regexp_extract(name, m, 2)))


def line_counts(lines: DataFrame) -> DataFrame:
    """Landed lines per host, log type and log date (all lines count)."""
    t, d = file_type_and_date(F.col("path"))
    return (lines.groupBy(F.col("host").alias("log_server_name"), t.alias("log_type"), d.alias("log_date"))
            .agg(F.count(F.lit(1)).alias("line_cnt")))


def lost_line_ranges(lines: DataFrame, reports: DataFrame, bucket: int = 1 << 16) -> DataFrame:
    """Runs of line numbers of each file that never landed.

    A file goes from line 1 to its largest landed number, or to the largest
    count its host reports for the same type and date if that is more.  A
    reported type and date without any file is missing as a whole (path NULL).

    Line numbers are cut into buckets: gaps inside a bucket come from
    neighbouring lines there, gaps between buckets from one row per bucket, so
    a file of any length spreads over tasks.
    """
    log_type, log_date = file_type_and_date(F.col("path"))
    log_type = F.when(log_date.isNotNull(), log_type)
    file, at = ["host", "path"], F.floor(F.col("line_no") / F.lit(bucket))
    rows = lines.select(*file, "line_no", at.alias("_at")).where("line_no > 0")
    before = F.lag("line_no").over(Window.partitionBy(*file, "_at").orderBy("line_no"))
    inside = rows.withColumn("_before", before).where("line_no > _before + 1")
    inside = inside.select(*file, (F.col("_before") + 1).alias("from_line"), (F.col("line_no") - 1).alias("to_line"))

    named = ["host", "log_type", "log_date"]
    told = (reports.groupBy(F.col("log_server_name").alias("host"), "log_type", "log_date")
            .agg(F.max("line_cnt").alias("told")))
    files = (lines.groupBy(*file).agg(F.max("line_no").alias("landed"))
             .withColumns({"log_type": log_type, "log_date": log_date}))
    # One row per bucket with lines, and one behind the last line of a file that goes on beyond them.
    ends = rows.groupBy(*file, "_at").agg(F.min("line_no").alias("_low"), F.max("line_no").alias("_high"))
    cut = files.join(told, named).where("told > 0 AND told > landed")
    ends = ends.unionByName(cut.select(*file, F.lit(None).cast("long").alias("_at"), (F.col("told") + 1).alias("_low"),
                                       F.lit(0).cast("long").alias("_high")))
    reached = F.max("_high").over(Window.partitionBy(*file).orderBy("_low", "_high").rowsBetween(Window.unboundedPreceding, -1))
    between = ends.select(*file, (F.coalesce(reached, F.lit(0)) + 1).alias("from_line"), (F.col("_low") - 1).alias("to_line"))
    found = (inside.unionByName(between.where("from_line <= to_line"))
             .join(files.select(*file, "log_type", "log_date"), file))
    unseen = (told.where("told > 0").join(files, named, "left_anti")
              .select(*named, F.lit(None).cast("string").alias("path"), F.lit(1).cast("long").alias("from_line"),
                      F.col("told").alias("to_line")))
    return found.unionByName(unseen).select("host", "path", "log_type", "log_date", "from_line", "to_line",
                                            (F.col("to_line") - F.col("from_line") + 1).alias("lines"))


def reconcile(reports: DataFrame, landed: DataFrame) -> DataFrame:
    """Reported (largest report) against landed counts per server, type, date."""
    keys = ["log_server_name", "log_type", "log_date"]
    rep = reports.groupBy(*keys).agg(F.max("line_cnt").alias("reported"))
    got = landed.select(*keys, F.col("line_cnt").alias("landed"))
    x = rep.join(got, on=[rep[k].eqNullSafe(got[k]) for k in keys], how="full")
    x = x.select(*[F.coalesce(rep[k], got[k]).alias(k) for k in keys], "reported", "landed")
    x = x.withColumn("landed", F.coalesce(F.col("landed"), F.lit(0)).cast("long"))
    diff = F.col("reported") - F.col("landed")
    return x.select(*keys, "reported", "landed", diff.alias("diff"),
                    F.when(F.col("reported").isNull(), F.lit("unreported"))
                    .when(diff == 0, F.lit("ok")).when(diff > 0, F.lit("missing_lines"))
                    .otherwise(F.lit("extra_lines")).alias("status"))
