"""Line numbers of log files that are read in several splits."""

from __future__ import annotations

from trailmark.streaming.jobs import landed_lines, number_lines


def test_lines_of_a_split_file_are_numbered(spark, tmp_path):
    want = {}
    for host, n in (("a", 5000), ("b", 3), ("c", 700)):
        folder = tmp_path / "landing" / f"host={host}" / "log_path=x"
        folder.mkdir(parents=True)
        lines = ["" if i % 7 == 0 else f"{host} {i} " + "é" * (i % 50) for i in range(n)]
        (folder / "part.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
        want |= {(host, "x", i + 1): line for i, line in enumerate(lines)}
    got, splits = {}, set()

    def take(batch, _):
        splits.update((r.file, r.split) for r in batch.select("file", "split").distinct().collect())
        got.update({(r.host, r.path, r.line_no): r.line for r in number_lines(batch).collect()})

    small = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "1000"}
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        (landed_lines(spark, str(tmp_path / "landing")).writeStream.foreachBatch(take).trigger(availableNow=True)
         .option("checkpointLocation", str(tmp_path / "checkpoint")).start().awaitTermination())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(splits) > 5 and got == want


def test_many_small_files_are_one_batch(spark, tmp_path):
    for i in range(12):
        folder = tmp_path / "landing" / f"host={i}" / "log_path=x"
        folder.mkdir(parents=True)
        (folder / "part.txt").write_text("line\n" * 10)

    def batches(limit: int) -> list[int]:
        sizes = []
        (landed_lines(spark, str(tmp_path / "landing"), bytes_per_trigger=limit).writeStream
         .foreachBatch(lambda batch, _: sizes.append(batch.count())).trigger(availableNow=True)
         .option("checkpointLocation", str(tmp_path / f"checkpoint-{limit}")).start().awaitTermination())
        return sizes

    assert batches(10_000) == [120]
    assert batches(200) == [40, 40, 40]
