"""File and console sources on small files the test writes."""

from __future__ import annotations

import os
import tempfile

from trailmark.sources.console import ordered_preview, preview
from trailmark.sources.files import read_app_log
from trailmark.sources.tables import read_day, read_table, write_days


def test_read_app_log_splits_events_and_rejects(spark, capsys):
    folder = tempfile.mkdtemp(prefix="trailmark-lines-")
    day = os.path.join(folder, "host1")
    os.makedirs(day)
    # Made-up log lines for the test: two events, a blank line, a broken line
    # and a line with trailing text after the object.
    with open(os.path.join(day, "app.access.log.2022-02-11"), "w", encoding="utf-8") as f:
        f.write('{"timestamp":1644586253881,"eventid":"pageView","deviceid":"d1",'
                '"properties":{"url":"/a"},"latitude":30.5}\n')
        f.write("   \n")
        f.write("{broken\n")
        f.write('{"timestamp":"1644586253999","eventid":"click","deviceid":"d2"}\n')
        f.write('{"eventid":"x"} trailing\n')
    events, rejects = read_app_log(spark, folder)
    rows = sorted(events.collect(), key=lambda r: r["deviceid"])
    assert [(r["deviceid"], r["eventid"], r["timestamp"], r["dt"]) for r in rows] == [
        ("d1", "pageView", 1644586253881, "2022-02-11"),
        ("d2", "click", 1644586253999, "2022-02-11"),
    ]
    assert rows[0]["properties"] == {"url": "/a"} and rows[0]["latitude"] == 30.5
    assert all(r["path"].endswith("app.access.log.2022-02-11") for r in rows)
    assert sorted(r["line"] for r in rejects.collect()) == ['{"eventid":"x"} trailing', "{broken"]

    preview(events.select("deviceid"), 1)
    ordered_preview(events.select("deviceid"), ["deviceid"], 1)
    out = capsys.readouterr().out
    assert out.count("deviceid") == 2 and "d1" in out


def test_tables_are_read_as_folders_and_as_files_under_a_scheme(spark, tmp_path):
    rows = spark.createDataFrame([(1, "2022-02-11"), (2, "2022-02-12")], "n int, dt string")
    root = f"file://{tmp_path}"
    write_days(rows, f"{root}/by_day")
    rows.write.parquet(f"{root}/single.parquet")
    for at in (root, str(tmp_path), f"{root}/"):
        assert [r.n for r in read_day(spark, at, "by_day", "2022-02-12").collect()] == [2]
        assert sorted(r.n for r in read_table(spark, at, "single").collect()) == [1, 2]
