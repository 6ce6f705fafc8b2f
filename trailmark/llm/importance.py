"""Drawing documents that resemble a target text, by importance weights and a distributed radix sort."""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmark.llm.storage import stored

# Bytes as they count in words: A-Z in lower case; ASCII other than letters and digits parts words.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
DIGIT_BITS = 16


def features(docs: DataFrame, longest: int, buckets: int, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every row, n_words, and the bucket of each feature of its text.

    Features are all runs of one to ``longest`` words, joined by a space; the
    bucket is the crc32 of a feature modulo ``buckets``.  Buckets are stored as
    little-endian integers of the least size that holds them.
    """
    kind = np.min_scalar_type(buckets - 1).newbyteorder("<")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for text in batch.column("text").to_pylist():
                words = (text or "").encode().translate(FOLDED).split()
                hashes = [crc32(w) for w in words]
                for n in range(2, longest + 1):
                    hashes += [crc32(b" ".join(words[i:i + n])) for i in range(len(words) - n + 1)]
                counts.append(len(words))
                found.append((np.array(hashes, np.uint32) % buckets).astype(kind).tobytes())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], pa.array(counts, pa.int64()),
                                              pa.array(found, pa.binary())], names=[*keep, "n_words", "features"])

    rows = docs.select(*keep, "text")
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in keep]
    return rows.mapInArrow(hashed, ", ".join([*types, "n_words long", "features binary"]))


def bucket_counts(rows: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all ``rows`` lie in each bucket; each task sends one row per bucket at most."""
    kind = np.min_scalar_type(buckets - 1).newbyteorder("<")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in batch.column("features").to_pylist():
                total += np.bincount(np.frombuffer(part, kind), minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in (rows.select("features").mapInArrow(count, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log ratio of its smoothed share in the target and in the corpus, floored."""
    s_all, t_all, buckets = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + buckets) / ((s + 1.0) * (t_all + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weighed(rows: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight: the floored mean gain of the row's features, 0 without any."""
    kind = np.min_scalar_type(len(gain) - 1).newbyteorder("<")
    shared = rows.sparkSession.sparkContext.broadcast(gain)  # one number per bucket

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            found = [np.frombuffer(part, kind) for part in batch.column("features").to_pylist()]
            weights = [int(table[f].sum()) // len(f) if len(f) else 0 for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(map(len, found), pa.int64()),
                 pa.array(weights, pa.int64())], names=["doc_id", "n_words", "n_features", "weight"])

    kind_of_id = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(weigh, f"doc_id {kind_of_id}, n_words long, n_features long, weight long")


def _digits(key: str, low: int, high: int) -> list[Column]:
    """Digits of an integer column from the last to the first; their order is that of the values, nulls first."""
    out, shift = [], 0
    while (high >> shift) - (low >> shift) >= 1 << DIGIT_BITS:
        out.append(F.shiftright(key, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)))
        shift += DIGIT_BITS
    out.append(F.shiftright(key, shift) - F.lit(low >> shift) + 1)
    return [F.coalesce(d, F.lit(0)).cast("int") for d in out]


def radix_places(rows: DataFrame, keys: list[str], block_rows: int = 1 << 20) -> DataFrame:
    """``rows`` plus ``place``: their position from 0 when sorted by the long columns ``keys``.

    One stable counting sort per digit, from the last digit of the last key to
    the first of the first.  Rows are counted by digit and block of current
    places; prefix sums over these counts say where the rows of each digit and
    block go.  At most ``block_rows`` rows meet in one group, however many
    share a digit.  Every pass is stored, so a lost executor repeats only its
    own tasks.  Rows with equal keys keep the order in which they were stored.
    """
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()), "radix")
    bounds = rows.agg(*[f(k).alias(f"{f.__name__}_{k}") for k in keys for f in (F.min, F.max)]).first()
    columns = [c for c in rows.columns if c != "place"]
    for key in reversed(keys):
        low, high = bounds[f"min_{key}"], bounds[f"max_{key}"]
        for digit in _digits(key, low, high) if low is not None else []:
            dealt = rows.withColumns({"digit": digit, "block": F.floor(F.col("place") / block_rows)})
            counts = stored(dealt.groupBy("digit", "block").agg(F.count("*").alias("n")), "radix-counts")
            # At most 2^16 + 1 digits, so their running sum fits one task and a broadcast.
            sums = counts.groupBy("digit").agg(F.sum("n").alias("all"))
            smaller = sums.select("digit", (F.sum("all").over(Window.orderBy("digit")) - F.col("all")).alias("smaller"))
            earlier = F.sum("n").over(Window.partitionBy("digit").orderBy("block")) - F.col("n")
            starts = (counts.withColumn("earlier", earlier).join(F.broadcast(smaller), "digit")
                      .select("digit", "block", (F.col("smaller") + F.col("earlier")).alias("start")))
            within = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place")) - 1
            rows = stored(dealt.join(starts, ["digit", "block"])
                          .select(*columns, (F.col("start") + within).alias("place")), "radix")
    return rows


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
                     buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Weight, score and rank of every document when ``percent`` of them are drawn to resemble ``target``.

    ``weight`` compares how often a document's features occur in the texts of
    ``target`` and of ``docs``.  ``score`` adds Gumbel noise that follows from
    ``seed`` and doc_id, so taking the highest scores draws without
    replacement in proportion to the weights.  Documents of at least
    ``min_words`` words take part; the drawn ones have ranks from 1, ties going
    to the smaller doc_id, all others have none.

    Null texts have no words.  Rows that share a doc_id are ranked each; rows
    without doc_id come before equal scores with one.
    """
    rows = stored(features(docs, longest, buckets, ["doc_id"]), "features")
    wanted = features(target, longest, buckets, [])
    scored = weighed(rows, gains(bucket_counts(rows, buckets), bucket_counts(wanted, buckets)))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(scored.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "scores")
    enough = F.col("n_words") >= min_words
    sorted_rows = radix_places(scored.where(enough).withColumn("down", -F.col("score")), ["down", "doc_id"])
    drawn = sorted_rows.count() * percent // 100
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    columns = ["doc_id", "n_features", "weight", "score"]
    return (sorted_rows.select(*columns, rank.alias("rank"))
            .unionByName(scored.where(~enough).select(*columns, F.lit(None).cast("long").alias("rank"))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, **options) -> DataFrame:
    """The rows of ``docs`` that ``importance_ranks`` draws; options are passed on to it."""
    drawn = importance_ranks(docs, target, percent, **options).where("rank is not null").select(F.col("doc_id").alias("drawn"))
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["drawn"]), "left_semi")
