"""Comparing the rows of one key in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that are compared in one piece.
BLOCK = 512


def shared_keys(rows: DataFrame, key: str, node: str, documents: tuple[str, str] | None = None) -> DataFrame:
    """``rows`` (key, node; distinct) whose key several nodes share, dealt into blocks.

    ``documents`` names the columns with the first and last document of each
    node; keys that stay inside one document are then left out.

    A key of up to ``BLOCK`` nodes is one group (i = j = 0).  A larger one is
    cut into blocks by node, and each node goes to the groups (i, j) of its
    block with every block, so all its pairs meet in groups of bounded size.
    """
    first, last = documents or (F.lit(0), F.lit(1))
    sizes = (rows.groupBy(key).agg(F.count("*").alias("size"), F.min(first).alias("_first"), F.max(last).alias("_last"))
             .where("size > 1 and _first < _last").select(key, "size"))
    return (rows.join(sizes, key).withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
            .withColumn("block", F.pmod(F.xxhash64(node), "blocks").cast("int"))
            .select(node, key, "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .select(node, key, "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))


def sorted_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, list[tuple[int, int]]]]:
    """Rows that come sorted by ``keys``, with the first and the end position of each whole group."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        if len(batch):
            values = [batch[k].to_numpy() for k in keys]
            new = np.any([v[1:] != v[:-1] for v in values], axis=0)
            starts = [0, *(np.flatnonzero(new) + 1).tolist()]
            rest = batch.iloc[starts[-1]:]  # this group may go on in the next batch
            yield batch, list(zip(starts, starts[1:], strict=False))
    if rest is not None:
        yield rest, [(0, len(rest))]
