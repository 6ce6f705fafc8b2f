"""Key lookups that stay even when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(rows: DataFrame, table: DataFrame, keys: list[str], values: list[str], weight: str,
           spread: Column, parts: int = 1000) -> DataFrame:
    """``rows`` with ``values`` of the ``table`` row of the same keys (inner join).

    ``table`` is stored, has unique non-null long keys and in ``weight`` the
    number of rows with each key.  Keys holding over 1/``parts`` of all rows
    number at most ``parts``; that proven bound lets them be broadcast.  Their
    rows then travel under ``spread`` (any evenly spread long) instead of the
    key, so they do not meet in one task of the shuffled join for the others.
    """
    total = table.agg(F.sum(weight)).first()[0] or 0
    heavy = F.col(weight) * parts > total
    packed = F.struct(*values)
    hot = table.where(heavy).select(*keys, packed.alias("_hot"))
    cold = table.where(~heavy).select(*[F.col(k).alias(f"_{k}") for k in keys], packed.alias("_cold"),
                                      F.lit(0).alias("_side"))
    found = rows.join(F.broadcast(hot), keys, "left")
    is_hot = F.col("_hot").isNotNull()
    found = found.withColumns({"_meet": F.when(is_hot, spread).otherwise(F.col(keys[0])),
                               "_apart": F.when(is_hot, 1).otherwise(0)})
    same = (F.col("_meet") == F.col(f"_{keys[0]}")) & (F.col("_apart") == F.col("_side"))
    for k in keys[1:]:
        same &= F.col(k) == F.col(f"_{k}")
    found = found.join(cold, same, "left").withColumn("_value", F.coalesce("_hot", "_cold"))
    return found.where(F.col("_value").isNotNull()).select(*rows.columns, "_value.*")
