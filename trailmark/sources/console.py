"""Console output of results for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 100) -> None:
    """Print the first ``n`` result rows untruncated (an inspection aid; the
    limit is the feature)."""
    df.limit(n).show(n, truncate=False)


def ordered_preview(df: DataFrame, order: list[str], n: int = 100) -> None:
    """Print the ``n`` smallest rows by ``order``; Spark keeps a top-``n`` per
    task before merging, so no full sort runs."""
    df.orderBy(*[F.col(c) for c in order]).limit(n).show(n, truncate=False)
