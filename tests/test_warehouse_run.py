"""Stored days: exact replacement, restart, and the run that carries state from day to day.

The raw rows are made up: a few devices over five days, one of them without any row.
"""

import glob
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import spark_rows
from trailmark.operators import identity, pages, sessions
from trailmark.plans import common, daily, warehouse_run
from trailmark.schemas import RAW_COLUMNS, RAW_STRING_KEYS
from trailmark.sources.tables import read_table, write_days
from trailmark.sources.versions import read_version, save_version

DAYS = [f"2026-05-0{i}" for i in range(1, 6)]
START = 1777593600000  # midnight of the first day
TABLES = ["washed", "wash_rejects", "split", "located", "detail", "identity_rejects", "bindings", "session_ends",
          "daily_users", "page_view_wide"]


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """A folder of input tables."""
    root, r, rows = str(tmp_path_factory.mktemp("small")), random.Random(3), []
    for i in range(600):
        day = r.choice([0, 1, 2, 4])
        device = r.randrange(1 + 4 * (day + 1))  # new devices turn up every day
        raw = dict.fromkeys(RAW_STRING_KEYS, "x") | {
            "account": r.choice([None, " ", f"u{device % 7}"]), "deviceid": f"dev{device}", "sessionid": f"s{device}",
            "eventid": r.choice(["pageView", "pageView", "launch", ""]), "ip": "1.2.3.4", "latitude": None, "longitude": None,
            "properties": {"url": f"/p{r.randrange(4)}", "refUrl": r.choice(["/p1", "/p2", "http://www.so.example/"])},
            "timestamp": START + day * 86_400_000 + r.randrange(80_000_000)}
        rows.append((*[raw[c] for c in RAW_COLUMNS], DAYS[day]))
    spark.createDataFrame(rows, ", ".join(
        f"{c} {'double' if c in ('latitude', 'longitude') else 'map<string,string>' if c == 'properties' else 'bigint' if c == 'timestamp' else 'string'}"
        for c in RAW_COLUMNS) + ", dt string").write.parquet(f"{root}/app_log.parquet")
    for name, schema, data in [
            ("areas", "id long, parentid long, level int, areaname string, bd09_lat double, bd09_lng double", []),
            ("ip_ranges", "start_ip long, end_ip long, label string", [(16909056, 16909311, "c|0|p|q|i")]),
            ("device_bindings", "device_id string, account string, weight double, last_login long, dt string",
             [("dev1", "u3", 0.1, 5, "2026-04-30"), ("old", "u1", 2.0, 7, "2026-04-30"), ("dev2", "u4", 9.0, 7, "2026-05-02")]),
            ("user_registry", "account string, user_id long", [(f"u{i}", i + 1) for i in range(6)]),
            ("device_tmpids", "device_id string, user_id long", [("dev0", 1000), ("old", 1001)]),
            ("daily_users", "guid long, is_new int, dt string", [(2, 1, "2026-04-30"), (3, 0, "2026-05-02")])]:
        spark.createDataFrame(data, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def stored(spark, folder, tables):
    return {t: spark_rows(spark.read.parquet(f"{folder}/{t}")) for t in tables}


def one_by_one(spark, root):
    """The same warehouse from the single-day operators, with the state kept in plain variables."""
    bindings, tmpids = read_table(spark, root, "device_bindings").where(F.col("dt") == "2026-04-30"), read_table(spark, root, "device_tmpids")
    known, out = {2}, Counter()
    for d in DAYS:
        bindings = identity.update_bindings(bindings, common.washed(spark, root, d), d).checkpoint()
        washed = common.washed(spark, root, d)
        tmpids = tmpids.unionByName(identity.new_temp_ids(spark, washed, tmpids).drop("dt")).checkpoint()
        detail = identity.resolve_identity(common.located(spark, root, d), bindings, read_table(spark, root, "user_registry"), tmpids)
        active = {r.guid for r in detail.select("guid").distinct().collect()}
        users = spark.createDataFrame([(g, int(g not in known), d) for g in active], "guid long, is_new int, dt string")
        known |= active
        out += spark_rows(pages.page_view_wide(pages.page_forest(pages.page_views(detail)), sessions.session_ends(washed), users))
    return out


def test_any_split_of_the_days_gives_the_same_warehouse(spark, small, tmp_path, monkeypatch):
    """Also that the files of the wide table are sorted by time."""
    run = lambda folder, *days, **more: warehouse_run.warehouse_daily_run(spark, small, f"{tmp_path}/{folder}", *days, **more)
    whole = spark_rows(run("whole", DAYS[0], DAYS[-1]))
    assert whole == one_by_one(spark, small) and len({r[-1] for r in whole}) == 4
    want = stored(spark, f"{tmp_path}/whole", [*TABLES, "tmpids"])
    assert {r[-1] for r in want["bindings"]} == set(DAYS)  # also the day without rows
    assert spark_rows(run("whole", DAYS[0], DAYS[-1])) == whole  # a rerun returns what is stored

    # Split ranges, stopped once in the middle of a day and started again.
    run("split", DAYS[0], DAYS[1], days_at_once=1)
    with monkeypatch.context() as m:
        m.setattr(warehouse_run, "daily_users", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run("split", d2=DAYS[-1])
    assert warehouse_run.finished_days(spark, f"{tmp_path}/split") == (DAYS[0], DAYS[1])
    assert spark_rows(run("split", d2=DAYS[-1])) == Counter({r: n for r, n in whole.items() if r[-1] > DAYS[1]})
    assert stored(spark, f"{tmp_path}/split", [*TABLES, "tmpids"]) == want
    for wrong in ("2026-04-30", "2026-05-09"):
        with pytest.raises(ValueError, match="does not continue"):
            run("split", wrong, "2026-05-10")
    files = [pq.ParquetFile(f).read(["ts"])["ts"].to_pylist() for f in glob.glob(f"{tmp_path}/whole/page_view_wide/dt=*/*.parquet")]
    assert max(map(len, files)) > 5 and all(times == sorted(times) for times in files)


def test_a_rerun_leaves_no_old_rows(spark, tmp_path):
    path = f"{tmp_path}/t"
    rows = spark.createDataFrame([(i, DAYS[i % 3]) for i in range(9)], "x long, dt string")
    write_days(rows, path)
    write_days(rows.where("x = 0 or x = 2"), path, days=DAYS[:2])  # x = 2 lies on a day that is not named
    assert spark_rows(spark.read.parquet(path)) == Counter([(0, DAYS[0]), *[(i, DAYS[2]) for i in (2, 5, 8)]])
    write_days(rows.where("false"), f"{tmp_path}/new", days=[DAYS[0]])
    assert spark.read.parquet(f"{tmp_path}/new").columns == ["x", "dt"]


def test_stored_chain_reruns_and_resumes(spark, small, tmp_path, monkeypatch):
    tables = ["washed", "wash_rejects", "split", "located", "detail", "identity_rejects"]
    run = lambda folder: daily.daily_backfill_range(spark, small, f"{tmp_path}/{folder}", DAYS[0], DAYS[2])
    run("clean")
    want = stored(spark, f"{tmp_path}/clean", tables)
    # Stopped on the third day, after some of its tables were stored.
    build, calls = daily.build_detail, []
    with monkeypatch.context() as m:
        m.setattr(daily, "build_detail", lambda *a: calls.append(1) or (build(*a) if len(calls) < 3 else 1 / 0))
        with pytest.raises(ZeroDivisionError):
            run("stopped")
        m.setattr(daily, "build_detail", lambda *a: calls.append(2) or build(*a))
        run("stopped")
    assert calls == [1, 1, 1, 2]  # finished days are not built again
    assert stored(spark, f"{tmp_path}/stopped", tables) == want
    # The log of one day is gone: its rows go from every table, other days stay.
    empty = read_table(spark, small, "app_log").where("false")
    daily.build_from_raw(spark, empty, small, f"{tmp_path}/clean", [DAYS[1]])
    assert stored(spark, f"{tmp_path}/clean", tables) == {
        t: Counter({r: n for r, n in rows.items() if r[-1] != DAYS[1]}) for t, rows in want.items()}


def test_versioned_table_changes_at_once(spark, tmp_path):
    path, table = f"{tmp_path}/offsets", lambda n: spark.createDataFrame([(n,)], "n long")
    assert read_version(spark, path) is None
    save_version(table(1), path)
    table(9).write.parquet(f"{path}/v2")
    (tmp_path / "offsets/v2/_SUCCESS").unlink()  # as if the writer had died
    assert read_version(spark, path).first().n == 1
    save_version(read_version(spark, path).selectExpr("n + 1 AS n"), path)
    assert read_version(spark, path).first().n == 2


def test_backfill_takes_days_together(spark, small, tmp_path, monkeypatch):
    tables = ["washed", "wash_rejects", "split", "located", "detail", "identity_rejects"]
    build, calls = daily.build_detail, []
    monkeypatch.setattr(daily, "build_detail", lambda *a: calls.append(a[-1]) or build(*a))
    for n in (1, 2):
        daily.daily_backfill_range(spark, small, f"{tmp_path}/{n}", DAYS[0], DAYS[1], days_at_once=n)
        assert daily.completed_days(spark, f"{tmp_path}/{n}") == set(DAYS[:2])
    assert calls == [DAYS[:1], DAYS[1:2], DAYS[:2]]
    assert stored(spark, f"{tmp_path}/2", tables) == stored(spark, f"{tmp_path}/1", tables)
