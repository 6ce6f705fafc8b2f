"""Passages that several documents share: near copies of paragraphs, and equal runs of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.llm.near_dedup import free_memory, hashes_of_words, mix, near_duplicates
from trailmark.llm.skew import lookup
from trailmark.llm.storage import broadcast_if_small, stored, stored_alone

SHINGLE = 5
# Five bands of two minima: 99.4 % of paragraph pairs of similarity 0.8 share a band.
BANDS, ROWS = 5, 2
# Longer lines are also compared in overlapping parts, cut where the words themselves say so.
LONG, CUT = 100, 64
# Equal runs of RUN words are found wherever they start: each holds a seed of
# SEED words that the run alone chooses, so only runs with a shared seed are compared.
RUN, SEED = 25, 12
WORDS_AT_ONCE = 200_000  # bounds a task's memory
MAX_BROADCAST_ROWS = 500_000
_SEEDS = np.random.default_rng(2).integers(1, 2**63, BANDS * ROWS).astype(np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _shingles(h: np.ndarray, k: int) -> np.ndarray:
    out = np.full(max(len(h) - k + 1, 0), k, np.uint64)
    for i in range(k):
        out = mix((out + _STEP) ^ h[i:i + len(out)])
    return out


def _least_of(pairs: np.ndarray, reach: int) -> np.ndarray:
    """For every ``reach`` places in a row the one with the least pair of words."""
    windows = sliding_window_view(pairs, reach)
    return windows.argmin(axis=1) + np.arange(len(windows))


def _seed_of_runs(h: np.ndarray) -> np.ndarray:
    """Where the seed of each run of ``RUN`` words starts."""
    # Pairs, as single words repeat too often to choose by.
    return _least_of(_shingles(h, 2)[:len(h) - SEED + 1], RUN - SEED + 1) if len(h) >= RUN else np.zeros(0, np.int64)


def _equal_runs(shingles: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` words that starts at ``at``, from the shingles that cover it."""
    out = np.full(len(at), length, np.uint64)
    for i in [*range(0, length - SHINGLE, SHINGLE), length - SHINGLE]:
        out = mix((out + _STEP) ^ shingles[at + i])
    return out.view(np.int64)


def _hashed(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a text, A-Z in lower case, and the number of words of each line."""
    lines = [line.split() for line in (text or "").encode().lower().split(b"\n")]
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    return np.fromiter((hashes_of_words[w] for line in lines for w in line), np.uint64, sizes.sum()), sizes


def paragraphs(h: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of the paragraphs of a text.

    These are its lines, the blocks of lines that blank lines part, and
    overlapping parts of lines of over ``LONG`` words.
    """
    ends = np.cumsum(sizes)
    full = np.flatnonzero(sizes)
    first, last = [ends[full] - sizes[full]], [ends[full]]
    block = np.cumsum(sizes == 0)[full]
    new = np.flatnonzero(np.diff(block)) + 1
    if len(new):
        starts, stops = np.r_[0, new], np.r_[new, len(full)] - 1
        several = stops > starts
        first.append(first[0][starts[several]])
        last.append(last[0][stops[several]])
    if sizes.max() > LONG:
        cuts = np.unique(_least_of(_shingles(h, 2), CUT))
        a, b = cuts[:-2], cuts[2:]
        line = np.searchsorted(ends, a, "right")
        inside = (sizes[line] > LONG) & (b <= ends[line])
        first.append(a[inside])
        last.append(b[inside])
    start = np.concatenate(first)
    length = np.concatenate(last) - start
    return start[length >= SHINGLE], length[length >= SHINGLE]


def _over(f: np.ufunc, values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``f`` over the shingles of each paragraph; ``values`` has one more at its end."""
    return f.reduceat(values, np.column_stack([start, start + length - SHINGLE + 1]).ravel())[::2]


def _names(shingles: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """One hash per paragraph."""
    return mix(_over(np.add, np.append(shingles, _STEP), start, length) + length.astype(np.uint64)).view(np.int64)


def _described(docs: list, texts: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """Paragraphs, with one key per band, and seeds, without any, of some documents."""
    offset = np.cumsum([0, *(len(h) for h, _ in texts)])[:-1]
    shingles = _shingles(np.concatenate([h for h, _ in texts]), SHINGLE)
    parts = [paragraphs(*t) for t in texts]
    number = [len(s) for s, _ in parts]
    start, length = (np.concatenate(x) for x in zip(*parts, strict=True))
    at = start + np.repeat(offset, number)
    keys = np.zeros((len(at), BANDS), np.int64)
    if len(at):
        least = [_over(np.minimum, np.append(mix(shingles ^ s), _STEP), at, length) for s in _SEEDS]
        for b in range(BANDS):
            key = np.full(len(at), b, np.uint64)
            for x in least[b * ROWS:(b + 1) * ROWS]:
                key = mix((key + _STEP) ^ x)
            keys[:, b] = key.view(np.int64)
    near = pd.DataFrame({"doc_id": np.repeat(docs, number), "start": start, "length": length,
                         "node": _names(shingles, at, length) if len(at) else start, "bands": list(keys)})
    seeds = [np.unique(_seed_of_runs(h)) for h, _ in texts]
    number = [len(s) for s in seeds]
    start = np.concatenate(seeds)
    equal = pd.DataFrame({"doc_id": np.repeat(docs, number), "start": start, "length": SEED,
                          "node": _equal_runs(shingles, start + np.repeat(offset, number), SEED), "bands": None})
    return pd.concat([x for x in (near, equal) if len(x)]) if len(near) + len(equal) else near


def _units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    docs, texts, held = [], [], 0
    for batch in batches:
        for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
            h, sizes = _hashed(text)
            if len(h) >= SHINGLE:
                docs.append(doc)
                texts.append((h, sizes))
                held += len(h)
            if held > WORDS_AT_ONCE:
                yield _described(docs, texts)
                docs, texts, held = [], [], 0
    if docs:
        yield _described(docs, texts)
    free_memory()


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of chosen paragraphs."""
    for batch in batches:
        out = []
        for text, chosen in zip(batch["text"], batch["chosen"], strict=True):
            words, shingles = text.encode().lower().split(), _shingles(_hashed(text)[0], SHINGLE)
            for c in chosen:
                start, length = np.array([c["start"]]), np.array([c["length"]])
                # Another row of the same doc_id may hold other words there.
                if c["start"] + c["length"] <= len(words) and _names(shingles, start, length)[0] == c["node"]:
                    out.append((c["node"], b" ".join(words[c["start"]:c["start"] + c["length"]]).decode()))
        yield pd.DataFrame(out, columns=["doc_id", "text"])
    free_memory()


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each shared seed the runs of ``RUN`` words around it, which start at places in a row."""
    for batch in batches:
        docs, texts, held = [], [], 0
        for doc, text, seeds in zip(batch["doc_id"], batch["text"], batch["seeds"], strict=True):
            h = _hashed(text)[0]
            seed = _seed_of_runs(h)
            start = np.flatnonzero(np.isin(seed, seeds))
            if len(start):
                docs.append(doc)
                texts.append((h, start, seed[start]))
                held += len(h)
            if held > WORDS_AT_ONCE:
                yield _around_seeds(docs, texts)
                docs, texts, held = [], [], 0
        if docs:
            yield _around_seeds(docs, texts)
    free_memory()


def _around_seeds(docs: list, texts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """The windows of some documents, given their words, the starts of runs and the seed of each run."""
    offset = np.cumsum([0, *(len(h) for h, _, _ in texts)])[:-1]
    number = [len(s) for _, s, _ in texts]
    shingles = _shingles(np.concatenate([h for h, _, _ in texts]), SHINGLE)
    start, seed = (np.concatenate([t[i] for t in texts]) for i in (1, 2))
    at = np.repeat(offset, number)
    runs = _equal_runs(shingles, start + at, RUN)
    first = np.flatnonzero(np.r_[True, np.diff(seed + at) != 0])
    number = np.diff(np.r_[first, len(start)])
    place = (np.arange(len(start)) - np.repeat(first, number)).astype(np.uint64)
    node = mix(np.add.reduceat(mix(runs.view(np.uint64) + place * _STEP), first) + number.astype(np.uint64))
    return pd.DataFrame({
        "doc_id": np.repeat(docs, [len(s) for _, s, _ in texts])[first], "start": start[first], "node": node.view(np.int64),
        "seed": _equal_runs(shingles, seed[first] + at[first], SEED), "runs": np.split(runs, first[1:])})


def _joined(start: np.ndarray, length: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int]]:
    """Spans with those that overlap made one, under the least of their ``first``."""
    if not len(start):
        return []
    order = np.argsort(start, kind="stable")
    start, first = start[order], first[order]
    end = np.maximum.accumulate(start + length[order])
    new = np.r_[0, np.flatnonzero(start[1:] >= end[:-1]) + 1]
    last = np.r_[new[1:], len(start)] - 1
    return list(zip(start[new].tolist(), (end[last] - start[new]).tolist(), np.minimum.reduceat(first, new).tolist(), strict=True))


def _passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc, start, length, first in batch[["doc_id", "start", "length", "first"]].itertuples(index=False):
            # What stays here and what can go may overlap, but is never joined.
            gone, here = (_joined(start[x], length[x], first[x]) for x in (first != doc, first == doc))
            out.append((doc, len(gone) + len(here), len(gone),
                        [dict(zip(("start", "length", "first_doc_id"), p, strict=True)) for p in sorted(gone + here)]))
        yield pd.DataFrame(out, columns=["doc_id", "n_repeated", "n_removable", "passages"])


def _matched(rows: DataFrame, table: DataFrame, key: str, value: str, spread: Column) -> DataFrame:
    """``rows`` with ``value`` of the stored ``table`` (unique ``key``, n rows each)."""
    if table.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table.select(key, value)), key).select(*rows.columns, value)
    return lookup(rows, table, [key], [value], "n", spread)


def _in_several(rows: DataFrame, label: str) -> DataFrame:
    """Nodes found in two or more documents: node, n and first."""
    return stored(rows.groupBy("node").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                  .where("first < last").drop("last"), label)


def _repeated_paragraphs(docs: DataFrame, found: DataFrame, least: float) -> DataFrame:
    """Paragraphs that equal or nearly equal one of another document: node, n and first."""
    nodes = stored(found.groupBy("node").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "length")).alias("at"), F.max("doc_id").alias("last"),
        F.first("bands").alias("bands")), "distinct-paragraphs").withColumn("first", F.col("at.doc_id"))
    keys = nodes.select("node", "first", "last", F.explode("bands").alias("band"))
    shared = stored(keys.groupBy("band").agg(F.count("*").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
                    .where("n > 1 and first < last").select("band", "n"), "shared-bands")
    near = stored(_matched(keys.select("node", "band"), shared, "band", "n", F.col("node")).select("node").distinct(), "band-members")
    chosen = stored(nodes.join(broadcast_if_small(near, MAX_BROADCAST_ROWS), "node").groupBy("first")
                    .agg(F.collect_list(F.struct("node", "at.start", "at.length")).alias("chosen"))
                    .withColumnRenamed("first", "doc_id"), "compared-paragraphs")
    texts = stored(docs.join(broadcast_if_small(chosen, MAX_BROADCAST_ROWS // 10), "doc_id").select("text", "chosen")
                   .mapInPandas(_texts, "doc_id long, text string"), "paragraph-texts")
    groups = stored(near_duplicates(texts, least).select(F.col("doc_id").alias("node"), "component_id").distinct(), "near-paragraphs")
    names = nodes.select("node", "n", "first", "last").join(groups, "node", "left")
    linked = names.where("component_id is not null")
    several = (linked.groupBy("component_id").agg(F.min("first").alias("least"), F.max("last").alias("most"))
               .where("least < most").select("component_id", "least"))
    return (names.where("component_id is null and first < last").select("node", "n", "first")
            .union(linked.join(several, "component_id").select("node", "n", "least")))


def _equal_spans(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Where documents hold equal runs of ``RUN`` words or more: doc_id, start, length and first.

    Copies mostly agree in all runs around a seed, so the runs are compared
    once for each distinct window of them, not once for each copy.
    """
    spread = F.xxhash64("doc_id", "start")
    seeds = stored(lookup(seeds, _in_several(seeds, "shared-seeds"), ["node"], ["first"], "n", spread)
                   .groupBy("doc_id").agg(F.collect_set("start").alias("seeds")), "seeds")
    found = stored(docs.join(seeds, "doc_id").mapInPandas(_windows, "doc_id long, start long, node long, seed long, runs array<long>"), "windows")
    windows = stored(found.groupBy("node").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                               F.first("seed").alias("seed"), F.first("runs").alias("runs")), "distinct-windows")
    # Equal runs have equal seeds, so the only window of a seed is one span as a whole.
    by_seed = stored(windows.groupBy("seed").agg(
        F.count("*").alias("n"), F.min("node").alias("node"), F.sum("n").alias("places"), F.min("first").alias("first"),
        F.max("last").alias("last"), F.max(F.size("runs")).alias("size")), "window-seeds")
    whole = by_seed.where("n = 1 and first < last").select(
        "node", F.array(F.struct(F.lit(0).alias("skip"), (F.col("size") - 1).alias("end"), "first")).alias("spans"), F.col("places").alias("n"))
    several = by_seed.where("n > 1").select("seed", "n", F.lit(True).alias("several"))
    runs = _matched(windows, several, "seed", "several", F.col("node")).select(F.col("node").alias("window"), "first", "last", F.posexplode("runs").alias("place", "node"))
    shared = stored(runs.groupBy("node").agg(F.count("*").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
                    .where("first < last").drop("last"), "shared-runs")
    # Runs of one window overlap, so those with the same first document are one span.
    spans = (_matched(runs.select("window", "place", "node"), shared, "node", "first", F.xxhash64("window", "place"))
             .groupBy("window", "first").agg(F.min("place").alias("skip"), F.max("place").alias("end"))
             .groupBy("window").agg(F.collect_list(F.struct("skip", "end", "first")).alias("spans")))
    spans = spans.withColumnRenamed("window", "node").join(windows.select("node", "n"), "node")
    spans = stored(spans.unionByName(whole), "window-spans")
    return (lookup(found.select("doc_id", "start", "node"), spans, ["node"], ["spans"], "n", spread)
            .select("doc_id", "start", F.explode("spans").alias("s"))
            .select("doc_id", (F.col("start") + F.col("s.skip")).alias("start"),
                    (F.col("s.end") - F.col("s.skip") + RUN).cast("long").alias("length"), "s.first"))


def repeated_passages(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per document that holds passages of other documents.

    Two kinds of passages are found; line breaks inside them do not matter and
    A-Z count as lower case:

    * Paragraphs of five words or more whose sets of five-word shingles have a
      Jaccard similarity of ``least`` or more.  Paragraphs are lines, blocks
      of lines between blank ones, and overlapping parts of long lines.
      Those that share a MinHash band are compared on their full sets.
    * Equal runs of 25 words or more, wherever they start, in full length.

    The document of smallest doc_id keeps a passage, from the others it can be
    removed.  Passages that overlap are reported as one.

    Columns: doc_id, n_repeated and n_removable (passages), and passages, an
    array of (start, length, first_doc_id) in words of the text; first_doc_id
    is the smallest document that holds some of the passage.  Documents without
    repeated passages or without doc_id give no row; rows of one doc_id count
    as one document.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    found = stored(docs.mapInPandas(_units, "doc_id long, start long, length long, node long, bands array<long>"), "paragraphs")
    lines, seeds = found.where("bands is not null"), found.where("bands is null").select("doc_id", "start", "node")
    paragraphs = stored_alone(spark, lambda: _repeated_paragraphs(docs, lines, least), "repeated-paragraphs")
    near = _matched(lines.select("doc_id", "start", "length", "node"), paragraphs, "node", "first", F.xxhash64("doc_id", "start"))
    near = stored(near.drop("node"), "near-spans")
    equal = stored_alone(spark, lambda: _equal_spans(docs, seeds), "equal-spans")
    spans = near.unionByName(equal).groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "first")).alias("s"))
    return spans.select("doc_id", "s.start", "s.length", "s.first").mapInPandas(
        _passages, "doc_id long, n_repeated long, n_removable long, "
                   "passages array<struct<start: long, length: long, first_doc_id: long>>")
