"""Join helpers: broadcast only after the side's size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sized_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The side is computed once (checkpointed or persisted) and counted; the
    join then reads the stored rows instead of recomputing them.  Above the limit the
    frame is returned unmarked and the planner picks a shuffled join, so a
    dimension that outgrows memory degrades to a slower plan rather than
    failing executors.
    """
    from trailmark.session import materialize
    side = materialize(df)
    if side.count() <= max_rows:
        return F.broadcast(side)
    return side
