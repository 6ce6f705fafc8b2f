"""Topic records count once across micro-batches, replays, retries and new checkpoints."""

import random

import pytest
from pyspark.sql import functions as F

from trailmark.streaming import consumed, jobs
from trailmark.streaming.sinks import read_sink, write_batch
from trailmark.streaming.topics import RECORD_SCHEMA, read_file_topic, starting_offsets_json

SCHEMA = "topic string, partition int, offset long, value string"


def test_once_hands_out_each_record_once(spark, tmp_path):
    """Random batches with copies and replays, some of them repeated after a failure before or after the save."""
    r, out, seen, want = random.Random(1), f"{tmp_path}/out", f"{tmp_path}/seen", set()
    fail = []

    def store(fresh, name):
        write_batch(fresh, out, name)
        if fail:
            raise OSError(fail.pop())

    write = consumed.once(seen, store)
    for n in range(6):
        keys = [("a", r.randrange(2), r.choice([r.randrange(60), 65_530 + r.randrange(12), 10**12])) for _ in range(40)]
        want |= set(keys)
        batch = spark.createDataFrame([(*k, str(k)) for k in keys], SCHEMA)
        if n % 3 == 1:
            fail.append("stopped after storing the rows")
            with pytest.raises(OSError, match="stopped"):
                write(batch, n)
        write(batch, n)
        if n % 3 == 2:
            write(batch, n)
    got = [tuple(x) for x in read_sink(spark, out).select(*consumed.RECORD).collect()]
    assert len(got) == len(want) and set(got) == want
    spans = consumed.read_version(spark, seen).orderBy("partition", "first").collect()
    covered = [("a", s.partition, o) for s in spans for o in range(s.first, s.last + 1)]
    assert sorted(covered) == sorted(want)
    assert all(x.partition != y.partition or y.first > x.last + 1 for x, y in zip(spans, spans[1:], strict=False))
    last = {f"a-{p}": max(o for _, q, o in want if q == p) for p in (0, 1)}
    assert dict(map(tuple, consumed.last_offsets(spark, seen).collect())) == last


def test_rejects_count_once_and_offsets_resume(spark, tmp_path):
    source, out = f"{tmp_path}/source", f"{tmp_path}/out"
    values = ['{"deviceid": "d"}', "cut {", None]
    rows = spark.range(30).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
                                  F.lit(None).cast("string").alias("key"),
                                  F.get(F.array(*map(F.lit, values)), (F.col("id") % 3).cast("int")).alias("value"),
                                  F.timestamp_seconds("id").alias("timestamp"))
    assert spark.createDataFrame([], RECORD_SCHEMA).columns == rows.columns
    for wave in (rows.where("offset < 20"), rows.where("offset >= 10")):  # ten records come again
        wave.coalesce(1).write.mode("append").parquet(source)
        jobs.topic_to_table(read_file_topic(spark, source), out, f"{out}-bad", f"{out}-consumed", f"{tmp_path}/c1").awaitTermination()
    assert read_sink(spark, out).count() == 10
    assert read_sink(spark, f"{out}-bad").agg(F.sum("unparseable")).first()[0] == 20

    offsets = f"{tmp_path}/offsets"
    jobs.track_offsets(read_file_topic(spark, source), offsets, f"{tmp_path}/c2").awaitTermination()
    stored = jobs.read_offsets(spark, offsets)
    assert [tuple(r) for r in stored.collect()] == [("t-0", 29)]
    assert starting_offsets_json(stored) == '{"t": {"0": 30}}'
    # A new query without the old checkpoint reads on from the stored offsets.
    rows.withColumn("offset", F.col("offset") + 25).write.mode("append").parquet(source)
    taken = []
    stream = consumed.after_offsets(read_file_topic(spark, source), stored)
    (stream.writeStream.foreachBatch(lambda b, _: taken.extend(r.offset for r in b.collect())).trigger(availableNow=True)
     .option("checkpointLocation", f"{tmp_path}/c3").start().awaitTermination())
    assert sorted(taken) == list(range(30, 55))
    consumed.upsert_offsets(rows.where("offset < 5"), offsets)
    assert [tuple(r) for r in jobs.read_offsets(spark, offsets).collect()] == [("t-0", 29)]
