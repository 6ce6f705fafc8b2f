"""Text tests and normalisation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def space_blank(col: str | Column) -> Column:
    """True when the value is empty after trimming U+0020 spaces only.

    A tab is not blank.  NULL input gives NULL.
    """
    return F.trim(_c(col)) == F.lit("")


def has_text(col: str | Column) -> Column:
    """Non-null and not blank (U+0020 spaces only count as blank)."""
    c = _c(col)
    return c.isNotNull() & ~space_blank(c)


def unicode_blank(col: str | Column) -> Column:
    """True when the value holds only Unicode white space (tabs included)."""
    return _c(col).rlike(r"(?U)^\s*$")


def has_non_space(col: str | Column) -> Column:
    """Non-null and holding at least one non-white-space character."""
    c = _c(col)
    return c.isNotNull() & ~unicode_blank(c)


def _fold_keyword(value: str | None) -> str | None:
    if value is None:
        return None
    folded = unicodedata.normalize("NFKC", value).casefold()
    folded = " ".join(folded.split())
    return folded or None


@F.pandas_udf(T.StringType())
def fold_keyword(values: pd.Series) -> pd.Series:
    """NFKC, full case folding and white-space collapsing of search keywords.

    Spark has no NFKC or case-folding function, so this runs as an
    Arrow-batched pandas UDF; empty results become NULL.
    """
    return values.map(_fold_keyword, na_action="ignore")
