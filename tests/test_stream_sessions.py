"""Streamed device sessions equal sessions cut over all events at once."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from trailmark.sources.versions import read_version
from trailmark.streaming import sessions

GAP, HOUR = 1_800_000, 3_600_000


def cut(events):
    out, by_device = set(), defaultdict(list)
    for device, ts in events:
        by_device[device].append(ts)
    for device, times in by_device.items():
        times.sort()
        begin = 0
        for i in range(1, len(times) + 1):
            if i == len(times) or times[i] - times[i - 1] > GAP:
                out.add((device, times[begin], times[i - 1], i - begin))
                begin = i
    return out


def stored(spark, store, **kw):
    rows = sessions.read_sessions(spark, store, **kw).select(
        "device_id", F.unix_millis("session_start"), F.unix_millis("session_end"), "events").collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def test_late_events_and_retries(spark, tmp_path, monkeypatch):
    """Made-up events in four batches, some of them days late; one batch fails before it is saved."""
    r, store, events = random.Random(4), f"{tmp_path}/sessions", []
    save = sessions.save_version
    for n in range(4):
        late = lambda: r.choice([0, 0, 0, 20 * HOUR, 60 * HOUR])
        rows = [(r.choice("aaab") + str(r.randrange(3)), 10**12 + n * 24 * HOUR + r.randrange(48) * GAP // 2 - late())
                for _ in range(150)]
        rows += [("a0", events[0][1] + GAP), ("a0", events[0][1] + 2 * GAP + 1)] if events else []
        events += rows
        batch = spark.createDataFrame(rows, "device_id string, ts long")
        if n == 2:
            def fail(*_):
                raise OSError("stopped before the save")
            monkeypatch.setattr(sessions, "save_version", fail)
            with pytest.raises(OSError, match="stopped"):
                sessions.add_events(batch, n, store)
            monkeypatch.setattr(sessions, "save_version", save)
        sessions.add_events(batch, n, store)
        sessions.add_events(batch, n, store)  # repeated after the save
        want = cut(events)
        assert stored(spark, store) == want
        newest = max(ts for _, ts in events)
        over = {s for s in want if s[2] + GAP + HOUR < newest}
        assert stored(spark, store, closed_only=True) == over and over
        assert read_version(spark, f"{store}/open").count() == len(want) - len(over)


def test_events_without_device_or_time(spark, tmp_path):
    schema = "deviceid string, timestamp long, other string"
    rows = [(None, 5, "x"), ("  ", 5, "x"), ("a", None, "x"), ("a", 7, None), ("a", 7, None)]
    source = f"{tmp_path}/in"
    for part in ([], rows):
        spark.createDataFrame(part, schema).write.mode("append").parquet(source)
        sessions.sessionize(spark.readStream.schema(schema).parquet(source), f"{tmp_path}/out",
                            f"{tmp_path}/checkpoint").awaitTermination()
        assert stored(spark, f"{tmp_path}/out") == ({("a", 7, 7, 2)} if part else set())
