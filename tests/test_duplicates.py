"""Copies of log rows."""

from trailmark.plans import reports
from trailmark.schemas import RAW_COLUMNS

TYPES = {"latitude": "double", "longitude": "double", "timestamp": "long", "properties": "map<string,string>"}


def test_copies_are_counted_without_grouping_every_wide_row(spark, tmp_path):
    def row(day, **values):
        return (*[values.get(c) for c in RAW_COLUMNS], day)

    one = {"deviceid": "d", "latitude": float("nan"), "properties": {"a": "1", "b": None}}
    rows = [row("1", **one), row("1", **{**one, "properties": {"b": None, "a": "1"}}), row("1", **one), row("2", **one),
            row("1", account="x"), row("1", appid="x"), row("3", latitude=0.0), row("3", latitude=-0.0), row("3"), row("3")]
    schema = ", ".join(f"`{c}` {TYPES.get(c, 'string')}" for c in RAW_COLUMNS) + ", dt string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/app_log.parquet")
    out = reports.duplicate_event_report(spark, str(tmp_path))
    assert sorted(map(tuple, out.collect())) == [("1", 5, 3, 2, 1), ("2", 1, 1, 0, 0), ("3", 4, 2, 2, 2)]
    # Only rows whose hash comes again reach the grouping on all columns.
    assert "LeftSemi" in out._jdf.queryExecution().optimizedPlan().toString()
