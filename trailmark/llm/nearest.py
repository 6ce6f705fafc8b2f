"""Nearest neighbours by a block matrix join with int8 tiles."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, their scale, and the length of what rounding lost, per unit vector."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def _first_copies(vectors: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Row numbers without those copies of a vector that have ``most`` smaller ids before them."""
    order = np.lexsort((ids, np.unique(vectors, axis=0, return_inverse=True)[1].reshape(-1)))
    same = np.zeros(len(ids), bool)
    same[most:] = (vectors[order[most:]] == vectors[order[:len(ids) - most]]).all(axis=1) if len(ids) > most else False
    return order[~same]


def tile_nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query: ids and exact cosines of its ``k`` nearest vectors of one tile.

    The product of the int8 codes gives every cosine within a known error;
    only pairs that may still be among the ``k`` best are computed in double
    precision.
    """
    keep = _first_copies(vectors, ids, k + 1)  # ties go to smaller ids, and one of them may be the query
    vectors, ids = vectors[keep], ids[keep]
    q_norm, norm = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    qc, qs, qe = _quantised(queries / q_norm[:, None])
    vc, vs, ve = _quantised(vectors / norm[:, None])
    # Whole numbers below 2**24 (up to 1040 dimensions) are exact in float32.
    kind = np.float32 if queries.shape[1] <= 1040 else np.float64
    near = (qc.astype(kind) @ vc.astype(kind).T) * qs[:, None] * vs
    error = qe[:, None] + (1 + qe[:, None]) * ve + 1e-6
    low = np.where(query_ids[:, None] == ids, -np.inf, near - error)
    at = max(0, len(ids) - k)
    bar = np.partition(low, at, axis=1)[:, at]
    for i, q in enumerate(query_ids):
        rows = np.flatnonzero((near[i] + error[i] >= bar[i]) & (ids != q))
        score = (vectors[rows] * queries[i]).sum(axis=1) / (norm[rows] * q_norm[i])
        best = np.lexsort((ids[rows], -score))[:k]
        yield int(q), ids[rows][best], score[best]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, tile: int = 4096, block: int = 1024,
                    id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest cosine for every query row: query_id, rank, vec_id, score.

    Candidates are all other vectors of the same length; ties go to the
    smaller id.  Vectors that are null, empty, zero or hold null or
    non-finite components, and rows without id, take no part.  Rows that
    share an id count once (with the smallest vector).  An empty table gives
    no rows.

    Candidates are dealt into tiles and queries into blocks, by id.  Each
    block meets each tile in one task, which returns at most ``k`` rows per
    query; heaps merge them.  This is a stated set of queries against all
    rows, so the work is their product, in tasks of bounded size.
    """
    ok = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"),
                           is_query.alias("q"))
            .where(F.col("id").isNotNull() & F.forall("v", ok) & F.exists("v", lambda x: x != 0))
            .groupBy("id").agg(F.min("v").alias("v"), F.max("q").alias("q")).withColumn("dim", F.size("v")))
    n, asked = rows.agg(F.count("*"), F.count_if("q")).first()
    tiles, blocks = max(1, -(-n // tile)), max(1, -(-asked // block))
    deal = lambda parts, salt: F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = rows.where("q").withColumn("block", deal(blocks, "query")).withColumn("tile", every(tiles))
    right = rows.withColumn("tile", deal(tiles, "row")).withColumn("block", every(blocks))

    def compare(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        out = [] if q.empty or c.empty else list(
            tile_nearest(np.stack(q["v"]), q["id"].to_numpy(), np.stack(c["v"]), c["id"].to_numpy(), k))
        if not out:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pd.DataFrame({"query_id": np.repeat([x[0] for x in out], [len(x[1]) for x in out]),
                             "vec_id": np.concatenate([x[1] for x in out]),
                             "score": np.concatenate([x[2] for x in out])})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heaps: dict[int, list] = {}
        for b in batches:
            for q, v, s in zip(b["query_id"].tolist(), b["vec_id"].tolist(), b["score"].tolist(), strict=True):
                heap = heaps.setdefault(q, [])
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (s, -v))
        yield pd.DataFrame([(q, i, -v, s) for q, heap in heaps.items()
                            for i, (s, v) in enumerate(sorted(heap, reverse=True), 1)],
                           columns=["query_id", "rank", "vec_id", "score"])

    keys = ["dim", "block", "tile"]
    return (left.groupBy(*keys).cogroup(right.groupBy(*keys))
            .applyInPandas(compare, "query_id long, vec_id long, score double")
            .repartition("query_id").mapInPandas(merge, "query_id long, rank int, vec_id long, score double"))
