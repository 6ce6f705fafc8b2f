"""Token-id files: frequency-ranked ids in byte-aligned variable-length code."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark.llm.pieces import piece_ids

# Lengths in bytes of the four values that a control byte describes, two bits each.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1
_PLACES = np.arange(4, dtype=np.uint8)


def pack_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = np.ascontiguousarray(values, "<u4")
    size = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    data = values.view(np.uint8).reshape(-1, 4)[_PLACES < size[:, None]]
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[:len(values)] = size - 1
    codes = codes.reshape(-1, 4)
    return (codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6).tobytes(), data.tobytes()


def unpack_values(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values of ``pack_values``, by one table lookup per control byte."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[_PLACES < size[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def _block(docs: list, parts: list[bytes], part: int, start: int) -> dict:
    ids = np.frombuffer(b"".join(parts), "<u4")
    seen = np.bincount(ids)
    table = np.argsort(-seen, kind="stable")[:np.count_nonzero(seen)]
    rank = np.zeros(len(seen), np.uint32)
    rank[table] = np.arange(len(table))
    control, data = pack_values(rank[ids])
    return {"part": part, "start": start, "doc_ids": docs, "lengths": [len(p) // 4 for p in parts],
            "n_ids": len(ids), "ranked": table.astype("<u4").tobytes(), "control": control, "data": data}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, block_ids: int = 2_000_000) -> None:
    """Tokenise every text and write the ids in ascending doc_id order under ``path``.

    Rows are range-partitioned and sorted by doc_id, then each task writes one
    file of blocks.  A block holds whole documents of about ``block_ids`` ids:
    the doc_ids and lengths, the block's distinct ids from most to least
    frequent, and each id's rank there in one to four bytes, with the byte
    counts apart in control bytes.  The container is Parquet, so files appear
    only when complete and can live on any file system Spark writes.  Null
    and empty texts have only ``end_id``; rows without doc_id come first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, part = piece_ids(shared.value).encode, TaskContext.get().partitionId()
        doc_ids, parts, held, start = [], [], 0, 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                doc_ids.append(None if pd.isna(doc) else int(doc))
                parts.append(ids(text) + end)
                held += len(parts[-1]) // 4
                if held >= block_ids:
                    yield pd.DataFrame([_block(doc_ids, parts, part, start)])
                    doc_ids, parts, held, start = [], [], 0, start + held
        if parts:
            yield pd.DataFrame([_block(doc_ids, parts, part, start)])

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(encode, "part int, start long, doc_ids array<long>, lengths array<long>, n_ids long, "
                          "ranked binary, control binary, data binary")
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents decoded from the files under ``path``.

    Per document: doc_id, start (ids of all documents before it), n_tokens,
    ids_crc32 (of its ids as little-endian uint32 bytes) and, ``with_ids``,
    those bytes.
    """
    blocks = spark.read.parquet(path)
    # One row per file: its number of ids, and from that the ids of all files before it.
    files = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    files = files.select("part", before.alias("before"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples(index=False):
                ranks = unpack_values(b.control, b.data, b.n_ids)
                ids = np.frombuffer(b.ranked, "<u4")[ranks].tobytes()
                ends = np.cumsum(b.lengths)
                starts = ends - b.lengths
                for i in range(0, len(ends), 1000):
                    s, e = starts[i:i + 1000], ends[i:i + 1000]
                    parts = [ids[4 * x:4 * y] for x, y in zip(s, e, strict=True)]
                    out = {"doc_id": pd.array(b.doc_ids[i:i + 1000], "Int64"), "start": b.start + b.before + s,
                           "n_tokens": e - s, "ids_crc32": [zlib.crc32(p) for p in parts]}
                    yield pd.DataFrame(out | ({"ids": parts} if with_ids else {}))

    return (blocks.join(F.broadcast(files), "part")
            .mapInPandas(decode, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids))
