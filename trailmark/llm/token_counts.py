"""Token counts per document by the whole-token shortcut."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trailmark.llm.pieces import PLAIN, WORD_RULE, PieceIds

_WORD_END = "</w>"


def whole_tokens(tokenizer: str) -> frozenset[str]:
    """Vocabulary strings that, encoded alone, are proven to be one token."""
    tk = Tokenizer.from_str(tokenizer)
    words = [t.removesuffix(_WORD_END) for t in tk.get_vocab() if t.endswith(_WORD_END)]
    words = [w for w in words if w and w.isascii()]
    encoded = tk.encode_batch(words, add_special_tokens=False)
    return frozenset(w for w, e in zip(words, encoded, strict=True) if len(e.ids) == 1)


class WordCounts(dict):
    """Memo from a white-space separated word to its number of tokens.

    It starts with the proven whole tokens, so a word among them is counted
    without any merging.  Any other word is cut into pre-tokens: whole tokens
    count one and only the rest is merged.  The memo is cut back to the whole
    tokens when it is full.
    """

    def __init__(self, tokenizer: str, whole: frozenset[str], limit: int = 500_000):
        super().__init__(dict.fromkeys(whole, 1))
        self.known, self.limit = whole, limit + len(whole)
        self.pieces = PieceIds(tokenizer, limit)

    def __missing__(self, word: str) -> int:
        if PLAIN.fullmatch(word) and "<|" not in word:
            merge = self.pieces.words
            n = sum([1 if p in self.known else len(merge[p]) // 4 for p in WORD_RULE.findall(word.lower())])
        else:
            n = len(self.pieces.whole(word)) // 4
        if len(self) >= self.limit:
            self.clear()
            self.update(dict.fromkeys(self.known, 1))
        self[word] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        # str.split() also cuts at these four, which the tokenizer keeps as symbols.
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return len(self.pieces.whole(text)) // 4
        return sum(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def _word_counts(tokenizer: str, whole: frozenset[str]) -> WordCounts:
    return WordCounts(tokenizer, whole)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, text: str = "text",
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns plus n_bytes, n_tokens and over_limit (n_tokens > limit).

    ``tokenizer`` is the content of a word BPE tokenizer file (lower case,
    white space dropped).  Null and empty texts have zero tokens; each input
    row gives one output row, repeated ids included.  One pass, no shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, whole_tokens(tokenizer)))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = _word_counts(*shared.value)
        for texts in batches:
            yield pd.Series([counts.count(t) for t in texts], dtype="int64")

    return (docs.select(*keep, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                        n_tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
