"""Dropping lines that other documents hold as well."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trailmark.llm.skew import lookup
from trailmark.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A-Z only; other letters stay."""
    return F.translate(text, UPPER, LOWER)


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


@F.pandas_udf(StringType())
def _without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    out = []
    for text, at in zip(texts, dropped, strict=True):
        if at is not None and len(at):
            gone = set(at)
            text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
        out.append(text)
    return pd.Series(out, dtype=object)


def _named(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _cleaned(docs: DataFrame, min_docs: int, min_chars: int) -> DataFrame:
    """Columns text (cleaned), n_lines, n_dropped and rest, a struct of the other columns."""
    if min_docs < 2:
        raise ValueError("a repeated line is in at least two documents")
    row = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    key = F.btrim("_line", F.lit(" \t\n\v\f\r"))
    lines = (docs.where(F.col("doc_id").isNotNull())
             .select("doc_id", "text", row.alias("_row"))  # hashed first, so that no line carries its text
             .select("doc_id", "_row", F.posexplode(_lines("text")).alias("_at", "_line"))
             .withColumn("_key", ascii_lower(key)).where(F.char_length("_key") >= min_chars)
             .select("doc_id", "_row", "_at", F.xxhash64("_key").alias("_h1"),
                     F.xxhash64(F.lit("line"), "_key").alias("_h2")))
    seen = lines.groupBy("_h1", "_h2")
    if min_docs == 2:  # two different documents: no distinct count needed
        groups = (seen.agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"), F.count("*").alias("_n"))
                  .where("_first < _last"))
    else:
        groups = (lines.groupBy("_h1", "_h2", "doc_id").count().groupBy("_h1", "_h2")
                  .agg(F.min("doc_id").alias("_first"), F.sum("count").alias("_n"), F.count("*").alias("_docs"))
                  .where(F.col("_docs") >= min_docs))
    groups = stored(groups.select("_h1", "_h2", "_first", "_n"), "repeated-lines")
    dropped = (lookup(lines, groups, ["_h1", "_h2"], ["_first"], "_n", F.xxhash64("doc_id", "_at"))
               .where(F.col("doc_id") > F.col("_first"))
               .groupBy("doc_id", "_row").agg(F.collect_set("_at").alias("_dropped"))
               .withColumnsRenamed({"doc_id": "_doc"}))
    # The other columns travel in a struct, where their names meet no others.
    rest = F.struct(*[_named(c) for c in docs.columns if c != "text"])
    out = (docs.select(rest.alias("rest"), "text", F.col("doc_id").alias("_id"), row.alias("_of"))
           .join(dropped, (F.col("_id") == F.col("_doc")) & (F.col("_of") == F.col("_row")), "left"))
    return out.select("rest", _without(F.coalesce(F.col("text"), F.lit("")), "_dropped").alias("text"),
                      F.size(_lines("text")).cast("long").alias("n_lines"),
                      F.greatest(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def _columns(names: list[str]) -> list[Column]:
    return [F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in names]


def drop_repeated_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 10) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus n_lines and n_dropped.

    Lines are compared without white space around them and with A-Z in lower
    case.  A line of at least ``min_chars`` characters found in at least
    ``min_docs`` documents stays only in the smallest doc_id that holds it;
    shorter lines always stay.  Each line becomes a row of two 64-bit hashes;
    counting combines on the map side and only repeated lines are looked up.

    A null or empty text is one empty line (the text becomes empty).  A line
    repeated inside one document only is not repeated.  Rows without doc_id
    keep all lines and count for nobody.  Rows that share a doc_id are one
    document for counting and each returned.  Other columns pass through, but
    columns named n_lines or n_dropped are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    return _cleaned(docs, min_docs, min_chars).select(*_columns(kept), "n_lines", "n_dropped")


def without_repeated_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 10) -> DataFrame:
    """``docs`` with only ``text`` changed, as ``drop_repeated_lines`` changes it."""
    return _cleaned(docs, min_docs, min_chars).select(*_columns(docs.columns))
