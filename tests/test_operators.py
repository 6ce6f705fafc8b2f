"""Operators on small hand-built rows, including odd ones."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F

from trailmark.functions.geohash import GEOHASH_ALPHABET, valid_position, with_geohash
from trailmark.functions.ip import ipv4_value, label_location
from trailmark.operators import attribution, clean, geo, identity, logs, pages, sessions
from trailmark.operators.scan import running, time_bucket
from trailmark.plans.reports import exact_lower_median

DAY = "2026-03-01"
MIDNIGHT = 1772323200000  # 2026-03-01T00:00:00Z in epoch milliseconds


def _bisect_geohash(lat: float, lng: float, chars: int = 5) -> str:
    lat_lo, lat_hi, lng_lo, lng_hi = -90.0, 90.0, -180.0, 180.0
    bits, even, out, code = 0, True, [], 0
    while len(out) < chars:
        if even:
            mid = (lng_lo + lng_hi) / 2
            bit = 1 if lng >= mid else 0
            lng_lo, lng_hi = (mid, lng_hi) if bit else (lng_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bit = 1 if lat >= mid else 0
            lat_lo, lat_hi = (mid, lat_hi) if bit else (lat_lo, mid)
        code = code * 2 + bit
        bits += 1
        even = not even
        if bits == 5:
            out.append(GEOHASH_ALPHABET[code])
            bits, code = 0, 0
    return "".join(out)


def test_geohash_known_cells(spark):
    rows = [(57.64911, 10.40744), (0.0, 0.0), (90.0, 180.0), (33.67212139493158, 113.44904971771612),
            (None, 10.0), (95.0, 10.0)]
    df = spark.createDataFrame(rows, "lat double, lng double")
    got = [r["geohash"] for r in with_geohash(df, "lat", "lng").collect()]
    assert got[:4] == ["u4pru", "s0000", "zzzzz", "wtbxt"]
    assert got[4] is None
    valid = [r[0] for r in df.select(valid_position("lat", "lng")).collect()]
    assert valid == [True, True, True, True, False, False]


def test_geohash_matches_bisection_on_random_and_boundary_points(spark):
    rnd = random.Random(5)
    pts = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(1500)]
    cell = 45.0 / 1024.0
    pts += [(-90 + k * cell, -180 + k * cell) for k in range(0, 4096, 37)]
    df = spark.createDataFrame(pts, "lat double, lng double")
    got = [(r["lat"], r["lng"], r["geohash"]) for r in with_geohash(df, "lat", "lng").collect()]
    for lat, lng, gh in got:
        assert gh == _bisect_geohash(lat, lng), (lat, lng)


def test_ipv4_parsing_and_labels(spark):
    df = spark.createDataFrame([("1.2.3.4",), ("255.255.255.255",), ("256.1.1.1",), (" 1.2.3.4",),
                                ("1.2.3",), ("a.b.c.d",), (None,), ("1.2.3.4.5",)], "ip string")
    got = [r[0] for r in df.select(ipv4_value("ip")).collect()]
    assert got == [16909060, 4294967295, None, None, None, None, None, None]
    labels = spark.createDataFrame([("中国|0|上海|上海市|电信",), ("中国|0|x|内网IP|y",), ("a|b|c",)], "label string")
    prov, city = label_location("label")
    assert [tuple(r) for r in labels.select(prov, city).collect()] == [
        ("上海", "上海市"), ("未知", "未知"), ("未知", "未知")]


def test_labels_are_taken_apart_once_per_range(spark):
    ips = spark.createDataFrame([("0.0.0.5",), ("0.0.0.15",), ("0.0.0.25",), ("0.0.0.35",), (None,)], "ip string")
    ranges = spark.createDataFrame([(0, 9, "中国|0|上海|上海市|电信"), (10, 19, "中国|0|x|内网IP|y"), (20, 29, None)],
                                   "start_ip long, end_ip long, label string")
    out = geo.locate_ips(ips, ranges)
    assert {r.ip: (r.matched, r.ip_province, r.ip_city) for r in out.collect()} == {
        "0.0.0.5": (True, "上海", "上海市"), "0.0.0.15": (True, "未知", "未知"), "0.0.0.25": (False, "未知", "未知"),
        "0.0.0.35": (False, "未知", "未知"), None: (False, "未知", "未知")}
    # The stored ranges bring the names, so no row of the log splits a label.
    assert "split(label" not in out._jdf.queryExecution().optimizedPlan().toString()


def _raw(spark, rows):
    schema = ("account string, appid string, appversion string, carrier string, deviceid string, "
              "devicetype string, eventid string, ip string, latitude double, longitude double, "
              "nettype string, osname string, osversion string, properties map<string,string>, "
              "releasechannel string, resolution string, sessionid string, timestamp bigint, dt string")
    return spark.createDataFrame(rows, schema)


def _event(account="a", device="d1", event="launch", session="s1", ts=MIDNIGHT, props=None, dt=DAY):
    return (account, "app", "1", "c", device, "t", event, "1.2.3.4", None, None, "wifi", "ios", "1",
            {} if props is None else props, "ch", "1*1", session, ts, dt)


def test_wash_accounts_fields_and_day_bounds(spark):
    rows = [
        _event(account=""), _event(account="  "), _event(account=" a "), _event(account="\t"),
        _event(props=None) if False else _event(),
        _event(device=" "), _event(event=None), _event(session=""),
        _event(ts=MIDNIGHT + 86_400_000 - 1), _event(ts=MIDNIGHT + 86_400_000), _event(ts=MIDNIGHT - 1),
    ]
    raw = _raw(spark, rows)
    raw = raw.union(_raw(spark, [_event()]).withColumn("properties", F.lit(None).cast("map<string,string>")))
    kept = clean.wash(raw).collect()
    assert [r["account"] for r in kept] == [None, None, " a ", "\t", "a", "a"]
    reasons = sorted(r["reason"] for r in clean.wash_rejects(raw).collect())
    assert reasons == ["no_device", "no_event", "no_properties", "no_session", "other_day", "other_day"]
    assert len(kept) + len(reasons) == raw.count()


def test_split_sessions_gaps(spark):
    rows = [(DAY, "s", 0), (DAY, "s", 1_800_000), (DAY, "s", 3_600_001), (DAY, "s", 3_600_001),
            (DAY, "t", 5), (DAY, "s", 3_600_001 + 7_200_000)]
    df = spark.createDataFrame(rows, "dt string, session_id string, ts bigint")
    got = sorted((r["session_id"], r["ts"], r["new_session_id"])
                 for r in sessions.split_sessions(df, bucket_ms=1_000_000).collect())
    assert got == [("s", 0, "s-0"), ("s", 1_800_000, "s-0"), ("s", 3_600_001, "s-1"),
                   ("s", 3_600_001, "s-1"), ("s", 10_800_001, "s-2"), ("t", 5, "t-0")]


def test_running_matches_sequential_sums(spark):
    rnd = random.Random(3)
    rows = [("k%d" % rnd.randint(0, 3), rnd.randint(0, 50_000), rnd.randint(0, 3)) for _ in range(800)]
    df = spark.createDataFrame(rows, "k string, ts bigint, v int")
    out = running(df, ["k"], time_bucket("ts", 997), [F.col("ts").asc()], sums={"s": F.col("v")},
                  frame="range", totals=True, firsts=True).collect()
    for r in out:
        same = [x for x in rows if x[0] == r["k"]]
        assert r["s"] == sum(x[2] for x in same if x[1] <= r["ts"])
        assert r["s_total"] == sum(x[2] for x in same)
        first_ts = min(x[1] for x in same)
        assert r["s_first"] == sum(x[2] for x in same if x[1] == first_ts)


def _views(spark, session, pairs, ts0=1):
    rows = [(DAY, session, 7, ts0 + i, url, ref) for i, (url, ref) in enumerate(pairs)]
    return rows


def _forest(spark, rows, max_tree_rows=pages.MAX_TREE_ROWS):
    df = spark.createDataFrame(rows, "dt string, session_id string, guid bigint, ts bigint, url string, ref_url string")
    return {(r["session_id"], r["pos"]): r for r in pages.page_forest(df, max_tree_rows=max_tree_rows).collect()}


@pytest.mark.parametrize("max_tree_rows", [pages.MAX_TREE_ROWS, 0], ids=["in-task", "distributed"])
def test_page_forest_worked_cases(spark, max_tree_rows):
    nine = [("/a", None), ("/b", "/a"), ("/c", "/b"), ("/x", "/b"),
            ("/d", "http://www.baidu.com/search?kkk=yyy"), ("/e", "/d"), ("/f", "/d"), ("/w", "/f"), ("/m", "/f")]
    revisit = [("/a", None), ("/b", "/a"), ("/c", "/a"), ("/d", "/b"), ("/a", "/b"), ("/e", "/a")]
    unknown = [("/a", "/zz"), ("/b", "/yy"), ("/c", "/xx")]
    https = [("/a", None), ("/b", "https://www.baidu.com/s"), ("/c", "/b"), ("/d", "/a")]
    reload = [("/a", None), ("/b", "/a"), ("/b", "/b"), ("/c", "/b"), ("/d", "/a")]
    rows = (_views(spark, "nine", nine) + _views(spark, "revisit", revisit) + _views(spark, "unknown", unknown)
            + _views(spark, "https", https) + _views(spark, "reload", reload))
    f = _forest(spark, rows, max_tree_rows)

    def counts(session, n):
        return [f[(session, p)]["follow_pv"] if (session, p) in f else None for p in range(1, n + 1)]

    assert counts("nine", 9) == [3, 2, 0, 0, 4, 0, 2, 0, 0]
    assert counts("revisit", 6) == [5, 3, 0, 0, 1, 0]
    assert counts("unknown", 3) == [2, 1, 0]
    assert counts("https", 4) == [1, None, None, 0]
    assert counts("reload", 5) == [2, 0, None, None, 0]
    assert f[("nine", 5)]["tree_id"] == 2 and f[("nine", 5)]["parent_pos"] is None


def test_page_view_wide_dwell_entry_exit(spark):
    nine = [("/a", None), ("/b", "/a"), ("/c", "/b"), ("/x", "/b"),
            ("/d", "http://search.example.com/s?q=1"), ("/e", "/d"), ("/f", "/d"), ("/w", "/f"), ("/m", "/f")]
    views = spark.createDataFrame(_views(spark, "nine", nine),
                                  "dt string, session_id string, guid bigint, ts bigint, url string, ref_url string")
    ends = spark.createDataFrame([("nine", 20, DAY)], "session_id string, ses_end bigint, dt string")
    users = spark.createDataFrame([(7, 1, DAY)], "guid bigint, is_new int, dt string")
    wide = sorted(pages.page_view_wide(pages.page_forest(views), ends, users).collect(), key=lambda r: r["ts"])
    assert [r["stay_long"] for r in wide] == [1] * 8 + [11]
    assert [r["is_enter"] for r in wide] == [1] + [0] * 8
    assert [r["is_exit"] for r in wide] == [0] * 8 + [1]
    assert wide[4]["ref_type"] == "search.example.com" and wide[0]["ref_type"] == pages.DIRECT
    assert all(r["is_new"] == 1 for r in wide)


def _attr(spark, rows):
    return spark.createDataFrame(rows, "guid bigint, event_id string, ts bigint, properties map<string,string>, dt string")


def test_attribution_worked_case_and_odd_paths(spark):
    g = {"p5": "v2"}
    rows = [(1, "e1", 1, None, DAY), (1, "e4", 2, {}, DAY), (1, "e3", 4, {}, DAY), (1, "e5", 5, g, DAY),
            (1, "e4", 7, {}, DAY), (1, "e3", 9, {}, DAY), (1, "e1", 9, {}, DAY), (1, "e3", 9, {}, DAY),
            # a goal with no touch before it, then two goals in a row around a repeated touch
            (2, "e5", 1, g, DAY), (2, "e2", 2, {}, DAY), (2, "e2", 2, {}, DAY), (2, "e5", 3, g, DAY),
            (2, "e5", 4, g, DAY),
            # a goal with another p5 value does not convert; a user who never converts
            (3, "e1", 1, {}, DAY), (3, "e5", 2, {"p5": "V2"}, DAY), (4, "e1", 1, {}, DAY)]
    sel = attribution.select_events(_attr(spark, rows))
    credits = attribution.credit(attribution.conversion_touches(sel)).collect()
    by = {}
    for r in credits:
        by.setdefault((r["guid"], r["attr_alg"]), []).append((r["attr_event"], round(r["attr_weight"], 6)))
    assert sorted(by[(1, attribution.FIRST_TOUCH)]) == [("e1", 100.0)]
    assert sorted(by[(1, attribution.LAST_TOUCH)]) == [("e4", 100.0)]
    assert sorted(by[(1, attribution.LINEAR)]) == [("e1", 50.0), ("e4", 50.0)]
    assert sorted(by[(1, attribution.TIME_DECAY)]) == [("e1", round(100 / 3, 6)), ("e4", round(200 / 3, 6))]
    assert sorted(by[(2, attribution.LINEAR)]) == [("e2", 50.0), ("e2", 50.0)]
    assert not any(g_ in (3, 4) for g_, _ in by)
    for key, vals in by.items():
        assert abs(sum(v for _, v in vals) - 100.0) < 1e-9


def test_best_binding_and_identity_branches(spark):
    b = spark.createDataFrame([("d", "a", 5.0, 9, DAY), ("d", "b", 7.0, 1, DAY), ("d", "c", 7.0, 2, DAY),
                               ("e", "x", 1.0, 1, DAY)],
                              "device_id string, account string, weight double, last_login bigint, dt string")
    assert [r["account"] for r in identity.best_bindings(b).where("device_id = 'd'").collect()] == ["c"]
    located = spark.createDataFrame(
        [("own", "dev1", DAY), (None, "d", DAY), (None, "t1", DAY), ("unreg", "t1", DAY), (None, "nobody", DAY),
         (None, "e", DAY)],
        "account string, device_id string, dt string")
    reg = spark.createDataFrame([("own", 1), ("c", 3)], "account string, user_id bigint")
    tmp = spark.createDataFrame([("t1", 1000), ("e", 2000)], "device_id string, user_id bigint")
    r = {(x["account"], x["device_id"]): x for x in identity.resolve_with_reasons(located, b, reg, tmp).collect()}
    assert r[("own", "dev1")]["guid"] == 1
    assert r[("c", "d")]["guid"] == 3 and r[("c", "d")]["backfilled"]
    assert r[(None, "t1")]["guid"] == 1000
    assert r[("unreg", "t1")]["reason"] == "unregistered_account"
    assert r[(None, "nobody")]["reason"] == "no_temp_id"
    # bound to an unregistered account: dropped, no fallback to the device's temporary id
    assert r[("x", "e")]["reason"] == "unregistered_account"


def test_log_line_parsing(spark):
    lines = spark.createDataFrame([
        ("h", "/p/app.access.log.2026-03-01", 1, '{"timestamp":1644586253881,"eventid":"x"}  '),
        ("h", "/p/app.access.log.2026-03-01", 2, "{}"),
        ("h", "/p/app.access.log.2026-03-01", 3, "{bad"),
        ("h", "/p/app.access.log.2026-03-01", 4, "   "),
        ("h", "/p/app.access.log.2026-03-01", 5, '{"timestamp":"123"} x'),
        ("h", "/p/app.access.log.2026-03-01", 6, '{"timestamp":"42","ts":7}'),
    ], "host string, path string, line_no bigint, line string")
    events, rejects = logs.ingest(lines)
    got = {r["line_no"]: (r["timestamp"], r["dt"]) for r in events.collect()}
    assert got == {1: (1644586253881, "2022-02-11"), 2: (0, "1970-01-01"), 6: (42, "1970-01-01")}
    assert sorted(r["line_no"] for r in rejects.collect()) == [3, 5]
    counts = logs.line_counts(lines).collect()
    assert [(r["log_type"], r["log_date"], r["line_cnt"]) for r in counts] == [("app.access.log", "2026-03-01", 6)]


def test_lower_median_is_exact(spark):
    rnd = random.Random(11)
    rows = [("d%d" % (i % 3), rnd.randint(0, 10_000_000)) for i in range(301)]
    df = spark.createDataFrame(rows, "dt string, v bigint")
    got = {r["dt"]: r["median"] for r in exact_lower_median(df, ["dt"], "v").collect()}
    for d in got:
        vals = sorted(v for k, v in rows if k == d)
        assert got[d] == vals[-(-len(vals) // 2) - 1]


def test_tree_fold_matches_recursive_walk():
    """The vectorised reachability and descendant fold equals a direct walk
    of each tree, including self-parents, missing parents and deep chains."""
    import numpy as np
    import pandas as pd

    from trailmark.operators.pages import _fold_sorted

    rng = np.random.default_rng(7)
    for _ in range(200):
        rows = []
        for t in range(int(rng.integers(0, 5))):
            poss = np.sort(rng.choice(np.arange(1, 120), size=int(rng.integers(1, 30)), replace=False))
            for j, p in enumerate(poss):
                r = rng.random()
                if j == 0 or r < 0.1:
                    rows.append(("d1", "s", t, int(p), True, np.nan))
                elif r < 0.2:
                    rows.append(("d1", "s", t, int(p), False, np.nan))
                elif r < 0.3:
                    rows.append(("d1", "s", t, int(p), False, float(rng.integers(0, 150))))
                elif r < 0.35:
                    rows.append(("d1", "s", t, int(p), False, float(p)))
                else:
                    rows.append(("d1", "s", t, int(p), False, float(poss[rng.integers(0, j)])))
        pdf = pd.DataFrame(rows, columns=["dt", "session_id", "tree_id", "pos", "is_root", "parent_pos"])
        got = _fold_sorted(pdf)

        def parent_of(i):
            r = pdf.iloc[i]
            if r["is_root"] or np.isnan(r["parent_pos"]):
                return None
            m = pdf[(pdf["tree_id"] == r["tree_id"]) & (pdf["pos"] == int(r["parent_pos"]))]
            return int(m.index[0]) if len(m) and int(r["parent_pos"]) < r["pos"] else None

        parents = [parent_of(i) for i in range(len(pdf))]

        def kept(i):
            while not pdf.iloc[i]["is_root"]:
                if parents[i] is None:
                    return False
                i = parents[i]
            return True

        want_kept = [kept(i) for i in range(len(pdf))]
        want_size = [0] * len(pdf)
        for i in range(len(pdf)):
            if want_kept[i]:
                j = parents[i]
                while j is not None:
                    want_size[j] += 1
                    j = parents[j]
        assert got["kept"].tolist() == want_kept
        assert got["follow_pv"].tolist() == want_size

    n = 50_000
    chain = pd.DataFrame({"dt": "d1", "session_id": "s", "tree_id": 1, "pos": np.arange(1, n + 1),
                          "is_root": np.r_[True, np.zeros(n - 1, bool)],
                          "parent_pos": np.r_[np.nan, np.arange(1, n)].astype(float)})
    out = _fold_sorted(chain)
    assert out["follow_pv"].tolist() == list(range(n - 1, -1, -1))
    assert out["kept"].all()


def test_new_temp_ids_number_across_many_partitions(spark):
    rnd = random.Random(5)
    devices = sorted({f"dev{rnd.randrange(10_000):05d}" for _ in range(3_000)} | {"Ä-device", "a", "B"})
    washed = spark.createDataFrame([(d, "2026-03-04") for d in devices for _ in range(2)], "device_id string, dt string")
    known = devices[::7]
    tmpids = spark.createDataFrame([(d, 100 + i) for i, d in enumerate(known)], "device_id string, user_id bigint")
    conf = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        got = identity.new_temp_ids(spark, washed.repartition(5), tmpids).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", conf)
    start = 100 + len(known) - 1
    fresh = sorted(set(devices) - set(known), key=lambda s: s.encode("utf-8"))
    assert sorted((r["device_id"], r["user_id"]) for r in got) == sorted(
        (d, start + i + 1) for i, d in enumerate(fresh))


def test_only_single_objects_are_events(spark):
    """Lines made up for the test: trailing values, repeated keys and odd times."""
    from trailmark.operators import logs
    lines = {1: '{"a":1}{"timestamp":5}', 2: '{"timestamp":7} junk}', 3: '{"eventid":"x","eventid":"y"}',
             4: '{"timestamp":-5}', 5: '{"timestamp":"12\\n"}', 6: '{"timestamp":1772000000000000000}',
             7: '{"timestamp":"1772582400000"}  ', 8: "[1]"}
    df = spark.createDataFrame([("h", "p", n, x) for n, x in lines.items()], "host string, path string, line_no long, line string")
    events, rejects = logs.ingest(df)
    assert {r.line_no for r in rejects.collect()} == {1, 2, 8}
    got = {r.line_no: (r.timestamp, r.dt) for r in events.collect()}
    assert got == {3: (0, "1970-01-01"), 4: (-5, "1969-12-31"), 5: (0, "1970-01-01"),
                   6: (1772000000000000000, None), 7: (1772582400000, "2026-03-04")}


def test_search_host_with_unescaped_space(spark):
    from trailmark.operators.pages import SEARCH_HOSTS, referrer_type
    url = f"http://{SEARCH_HOSTS[0]}/s?q=a b"
    df = spark.createDataFrame([(url,)], "ref_url string").select(referrer_type().alias("t"))
    assert df.first().t == SEARCH_HOSTS[0]


def test_bindings_survive_a_day_without_logins(spark):
    from trailmark.operators.identity import update_bindings
    old = spark.createDataFrame([("d1", "a1", 2.0, 5, "2026-03-03")],
                                "device_id string, account string, weight double, last_login long, dt string")
    none = spark.createDataFrame([], "device_id string, account string, session_id string, ts long, dt string")
    assert [tuple(r) for r in update_bindings(old, none, "2026-03-04").collect()] == [("d1", "a1", 2.0, 5, "2026-03-04")]
