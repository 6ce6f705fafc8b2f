"""Toxicity scores of text restored from disguised spelling."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.llm.storage import stored

# Letters that each look-alike symbol may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "*": "abcdefghijklmnopqrstuvwxyz"}
# Log probabilities of what the writer did to a letter.
SWAPPED, MASKED, PARTED, REPEATED = math.log(0.3), math.log(0.02), math.log(0.3), math.log(0.3)
TABLE = 1 << 20  # counters of the language model, so its size is fixed
# A term tells something when it is about 50 times as frequent in toxic documents.
MIN_WEIGHT = 3.9
_EDGE = "\n"
LONGEST = 200  # characters of a written word; what is longer without white space is a row of words
_LEFT = re.compile(r"[^\w@$!|+(*]+")
_TAIL = re.compile(r"[@$!|+(*]+")  # symbols right after a word, which may be letters of it
_DISGUISED = re.compile(r"[^\W\d_][\d@$!|+(*._\-'~]+[^\W\d_]|^[\d@$!|+(*]+[^\W\d_]|[^\W\d_]\d+$|([^\W\d_])\1\1")
_DOUBLED = re.compile(r"([^\W\d_])\1+")
_RUN = re.compile(r"(.)\1{2,}", re.DOTALL)  # no word has three equal characters in a row


def _trim(piece: str) -> tuple[str, str]:
    """A word without the symbols around it, and those after it."""
    end = len(piece)
    while end and not piece[end - 1].isalnum():
        end -= 1
    start = found.end() if (found := _LEFT.match(piece, 0, end)) else 0
    return piece[start:end], piece[end:]

def _slots(a, b, c, d) -> list:
    """Table slots of a character with three, and with one, before it, and of both contexts.

    Takes 64-bit arrays, or plain integers, which are much faster one by one.
    """
    low = (1 << 64) - 1
    one = isinstance(a, int)
    number, cut = (int, lambda k: k & low) if one else (np.uint64, lambda k: k)
    wide = cut((a * number(1000003) + b) * number(1000003) + c)
    keys = [wide * number(1000003) + d, wide + number(0x5BD1E995), c * number(8191) + d + number(77 << 40),
            c + number(99 << 40)]
    return [cut(k * number(0x9E3779B97F4A7C15)) >> number(44) for k in keys]


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen: Counter = Counter()
    held = 0
    for batch in batches:
        for text in batch["text"]:
            seen.update((text or "").lower().split())
            held += len(text or "")
            if len(seen) > 500_000 or held > 50_000_000:  # the words of scripts without spaces are long
                yield _trimmed(seen)
                seen.clear()
                held = 0
    yield _trimmed(seen)


def _trimmed(seen: Counter) -> pd.DataFrame:
    out: Counter = Counter()
    for word, n in seen.items():
        word = _trim(word)[0]
        if word.isalpha():
            out[word] += n
    return pd.DataFrame(list(out.items()), columns=["word", "n"])


def _gram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    table = np.zeros(TABLE)
    for batch in batches:
        if len(batch):
            text = np.frombuffer((_EDGE + _EDGE.join(batch["word"]) + _EDGE).encode("utf-32-le"), np.uint32)
            n = np.repeat(batch["n"].to_numpy(float), batch["word"].str.len().to_numpy() + 1)
            edge = ord(_EDGE)
            c = text[:-1]
            b = np.where(c == edge, edge, np.roll(text, 1)[:-1])
            a = np.where(b == edge, edge, np.roll(text, 2)[:-1])
            for slot in _slots(*[x.astype(np.uint64) for x in (a, b, c, text[1:])]):
                table += np.bincount(slot.astype(np.int64), n, TABLE)
    at = np.flatnonzero(table)
    yield pd.DataFrame({"slot": at, "n": table[at]})


def character_model(docs: DataFrame) -> np.ndarray:
    """Character counts over every word of the corpus, in a table of fixed size.

    Words are counted across all documents first; the counts of up to four
    characters in a row then follow from the distinct words.
    """
    words = (docs.select("text").mapInPandas(_word_counts, "word string, n long")
             .groupBy("word").agg(F.sum("n").alias("n")))
    slots = words.mapInPandas(_gram_counts, "slot long, n double").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(TABLE, np.float32)
    table[slots["slot"].to_numpy(int)] = slots["n"]
    return table


@dataclass
class Model:
    """What scoring needs on a worker: the character counts and the weight of each term."""

    table: np.ndarray
    weights: dict[str, float] = field(default_factory=dict)
    bias: float = 0.0
    stems: set[tuple[str, int]] = field(default_factory=set)  # known words without their last letters, and how many
    _terms: dict = field(default_factory=dict)
    _steps: dict = field(default_factory=dict)
    _found: dict = field(default_factory=dict)

    def learn(self, weights: dict[str, float]) -> None:
        """Take over the known terms and their weights."""
        self.weights = weights
        self.stems = {(t[:-n], n) for t in weights if t[-1] != "-" for n in range(1, len(t) - 1)}

    def step(self, before: str, char: str) -> float:
        """Log probability of ``char`` after three characters."""
        key = before + char
        if key not in self._steps:
            if len(self._steps) > 300_000:
                self._steps.clear()
            wide, context, pair, last = (float(self.table[s]) for s in _slots(*map(ord, key)))
            self._steps[key] = math.log((wide + 5 * (pair + 0.01) / (last + 1)) / (context + 5))
        return self._steps[key]

    def restore(self, word: str, last: int = 0) -> str:
        """The likeliest plain spelling of a disguised word.

        Viterbi over a lattice in which every symbol may be itself, a letter
        it looks like, a parting mark or a repetition; a state is the last
        three letters written.  Each of the ``last`` symbols stands for a letter.
        """
        best = {_EDGE * 3: (0.0, None)}  # state -> score, (letter, earlier path)
        for i, symbol in enumerate(word, last - len(word)):
            options = [(c, MASKED if symbol == "*" else SWAPPED) for c in LOOKALIKES.get(symbol, "")]
            if symbol.isalpha():
                options.append((symbol, 0.0))
            new: dict = {}
            for state, (score, path) in best.items():
                moves = [(state[1:] + c, score + cost + self.step(state, c), (c, path)) for c, cost in options]
                if i < 0 and not symbol.isalnum():
                    moves.append((state, score + PARTED, path))
                if symbol == state[-1] or not moves or symbol.isdigit():
                    moves.append((state, score + (REPEATED if symbol == state[-1] else 4 * PARTED), path))
                for to, s, p in moves:
                    if to not in new or s > new[to][0]:
                        new[to] = (s, p)
            best = new
        path = max(((s + self.step(state, _EDGE), p) for state, (s, p) in best.items()), key=lambda x: x[0])[1]
        letters = []
        while path:
            letters.append(path[0])
            path = path[1]
        return "".join(reversed(letters))

    def terms(self, piece: str) -> tuple[str, ...]:
        """A word, as written and restored, and its beginnings of four to six letters.

        A doubled letter is a repetition when the word is unknown as written
        but known without it.  Symbols after a word are letters when a known
        word lacks just as many.
        """
        piece = piece.lower()
        if len(piece) > LONGEST:
            piece = _RUN.sub(r"\1\1", piece)
        if len(piece) > LONGEST:
            return tuple({t for part in re.split(r"[\W_]+", piece) for t in self._beginnings([part])})
        word, after = _trim(piece)
        words = [word]
        if _DISGUISED.search(word):
            words.append(self.restore(word))
        elif self.weights and word not in self.weights and _DOUBLED.search(word) and _DOUBLED.sub(r"\1", word) in self.weights:
            words.append(self.restore(word))
        if after and self.stems and (found := _TAIL.match(after)):
            symbols, spelt = _RUN.sub(r"\1\1", found[0]), words[-1]
            words += [self.restore(word + symbols[:n], n) for n in range(1, len(symbols) + 1) if (spelt, n) in self.stems]
        return self._beginnings(words)

    def noted_terms(self, piece: str) -> tuple[str, ...]:
        """``terms``, remembered for words that come again."""
        if len(piece) > LONGEST:  # rarely comes again, and may be a whole text
            return self.terms(piece)
        if piece not in self._terms:
            if len(self._terms) > 100_000:
                self._terms.clear()
            self._terms[piece] = self.terms(piece)
        return self._terms[piece]

    @staticmethod
    def _beginnings(words: list[str]) -> tuple[str, ...]:
        return tuple({t for w in words if w for t in (w, *(w[:k] + "-" for k in (4, 5, 6) if len(w) > k))})

    def pieces(self, text: str | None) -> set[str]:
        """Distinct words of a text, and the known terms (or all) of letters written apart."""
        parts = (text or "").split()
        out = set(parts)
        for run in re.finditer(b"\x01{3,}", bytes(map((1).__eq__, map(len, parts)))):
            letters = "".join(parts[run.start():run.end()]).lower()
            known = {letters[i:i + n] for i in range(len(letters)) for n in range(4, 21) if letters[i:i + n] in self.weights}
            out |= known or {letters}
        return out

    def strongest(self, piece: str) -> tuple[str, float] | None:
        """The weightiest known term of a word."""
        if piece in self._found:
            return self._found[piece]
        known = [(self.weights[t], t) for t in self.terms(piece) if t in self.weights]
        best = max(known)[::-1] if known else None
        if len(piece) <= LONGEST:
            if len(self._found) > 300_000:
                self._found.clear()
            self._found[piece] = best
        return best

    def forget(self) -> None:
        """Empty the memos, so that they take no memory from later tasks."""
        for memo in (self._terms, self._steps, self._found):
            memo.clear()

    def score(self, text: str | None) -> float:
        """Probability of toxicity from the distinct terms found."""
        found = {x for x in map(self.strongest, self.pieces(text)) if x}
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.bias + sum(w for _, w in found)))))


def train(docs: DataFrame, labels: DataFrame, max_labels: int = 200_000) -> Model:
    """Fit the model on labelled documents whose crc32(doc_id as text) mod 5 is not 0.

    The character model covers all of ``docs``.  Term weights come from at
    most about ``max_labels`` labelled documents (a hash sample beyond that),
    each distinct text once.  A term counts when it marks toxic documents far
    more often than chance would over all terms tried; they come from the
    labelled documents only, which bounds their number.  Without toxic examples
    nothing is predicted toxic.
    """
    spark = docs.sparkSession
    model = Model(character_model(docs))
    seen = (labels.where("doc_id is not null and toxic is not null")
            .where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
            .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    share = max_labels / max(max_labels, seen.count())
    seen = seen.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # Bounded by max_labels (within sampling error), so broadcasting is safe.
    texts = (docs.select("doc_id", F.xxhash64("text").alias("h")).join(F.broadcast(seen), "doc_id")
             .groupBy("h").agg(F.min_by("toxic", "doc_id").alias("toxic"), F.min("doc_id").alias("doc_id")))
    chosen = stored(texts.select("doc_id", "toxic"), "training-texts")
    n_toxic, n_clean = chosen.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not n_toxic or not n_clean:
        model.bias = -5.0
        return model
    shared = spark.sparkContext.broadcast(model)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m, seen = shared.value, (Counter(), Counter())
        rows = lambda: pd.DataFrame([(t, seen[1][t], seen[0][t]) for t in seen[0].keys() | seen[1].keys()],
                                    columns=["term", "toxic", "clean"])
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                seen[int(toxic)].update({t for p in m.pieces(text) for t in m.noted_terms(p)})
            if len(seen[0]) + len(seen[1]) > 1_000_000:
                yield rows()
                for c in seen:
                    c.clear()
        yield rows()
        m.forget()

    terms = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
                   .mapInPandas(count, "term string, toxic long, clean long")
                   .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "terms")
    base = n_toxic / (n_toxic + n_clean)
    n = F.col("toxic") + F.col("clean")
    p = F.col("toxic") / n
    # Evidence against chance: documents times the divergence of the term's toxic share from the overall one.
    gain = n * (p * F.log(p / base) + F.when(p < 1, (1 - p) * F.log((1 - p) / (1 - base))).otherwise(0))
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    sure = math.log(max(2, terms.count()))
    best = (terms.where("toxic > 0").where((p > base) & (gain > sure) & (weight > MIN_WEIGHT))
            .select("term", weight.alias("w")).collect())
    model.learn({r["term"]: r["w"] for r in best})
    # The prior, and what one term found by chance may weigh.
    model.bias = math.log(n_toxic / n_clean) - 5.0
    return model


def toxicity(docs: DataFrame, model: Model) -> Column:
    """Score of column ``text``: 0 to 1, from the whole text alone.

    Null and empty texts get the score of a text without any known term.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m = shared.value
        for texts in batches:
            yield pd.Series([m.score(t) for t in texts], dtype=float)
        m.forget()

    return score("text")


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` plus score (0 to 1) and predicted (1 if score is 0.5 or more);
    columns of these names are replaced."""
    return docs.withColumn("score", toxicity(docs, model)).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, all columns as they were."""
    return docs.where(toxicity(docs, model) < 0.5)
