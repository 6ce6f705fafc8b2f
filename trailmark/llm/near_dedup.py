"""Near-duplicate documents by HyperMinHash sketches, banding and exact confirmation."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.llm.blocks import shared_keys, sorted_groups
from trailmark.llm.components import connected_components
from trailmark.llm.pieces import piece_ids
from trailmark.llm.skew import lookup
from trailmark.llm.storage import broadcast_if_small, stored

# 32 bands of 6 registers: two texts of similarity 0.85 share no band once in
# 4 million pairs, two of similarity 0.5 share one in four out of ten.
BANDS, ROWS = 32, 6
BUCKETS = BANDS * ROWS
VALUE_BITS, MANTISSA = 40, 10
# Chance that two different minima have equal zero counts and mantissas.
COLLISION = sum((math.exp(-2.0**k) - math.exp(-2.0**(k + 1)))**2 for k in range(-60, 10)) / 2**MANTISSA
SAMPLE = 1024  # hashes by which a larger set is judged before its text is read
MAX_BROADCAST_ROWS = 500_000
PAIRS_AT_ONCE = 10_000  # bounds a task's memory
WORDS_AT_ONCE = 50_000  # as well; also keeps (text, bucket) within 24 bits
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        h = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:  # longer ones rarely come again
            if len(self) >= 100_000:
                self.clear()
            self[word] = h
        return h


hashes_of_words = _WordHashes()


def free_memory() -> None:
    """Give back what this and earlier tasks of the worker remembered; the next may be another operator's."""
    hashes_of_words.clear()
    piece_ids.cache_clear()
    pa.default_memory_pool().release_unused()


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _ODD[1]
    x = (x ^ (x >> np.uint64(27))) * _ODD[2]
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words of a text, A-Z in lower case."""
    words = (text or "").encode().lower().split()
    return np.fromiter(map(hashes_of_words.__getitem__, words), np.uint64, len(words))


def _runs(h: np.ndarray, k: int) -> np.ndarray:
    """One 64-bit hash per run of ``k`` words."""
    out = np.full(len(h) - k + 1, k, np.uint64)
    for i in range(k):
        out = mix((out + _ODD[0]) ^ h[i:i + len(out)])
    return out


def shingles(text: str | None, k: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``k`` words, A-Z in lower case.

    A text of fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    h = word_hashes(text)
    return np.unique(_runs(h, min(k, len(h)))) if len(h) else h


def registers(hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Sketches of ``n`` texts; ``text`` says whose each hash is.

    One 16-bit register per bucket: leading zeros and first mantissa bits of
    the least value that fell there, plus 1; 0 where none did.
    """
    x = mix(hashes + _ODD[0])
    place = text.astype(np.uint64) * np.uint64(BUCKETS) + (x >> np.uint64(VALUE_BITS)) % np.uint64(BUCKETS)
    value = np.sort(place << np.uint64(VALUE_BITS) | x & np.uint64(2**VALUE_BITS - 1))
    place = value >> np.uint64(VALUE_BITS)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    least = (value[first] & np.uint64(2**VALUE_BITS - 1)).astype(np.int64)
    length = np.frexp(least.astype(float))[1]
    mantissa = np.where(length > MANTISSA, least >> np.maximum(length - 1 - MANTISSA, 0), least) & (2**MANTISSA - 1)
    out = np.zeros(n * BUCKETS, np.uint16)
    out[place[first].astype(np.int64)] = ((VALUE_BITS - length) << MANTISSA | mantissa) + 1
    return out.reshape(n, BUCKETS)


@lru_cache(maxsize=1)
def _donors() -> np.ndarray:
    """For each bucket, all buckets in a fixed random order."""
    rng = np.random.default_rng(1)
    return np.stack([rng.permutation(BUCKETS) for _ in range(BUCKETS)])


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit key per sketch and band.  Empty registers first borrow from the
    bucket's first filled donor, so short texts do not collide through emptiness."""
    full = sketches.copy()
    row, bucket = np.nonzero(sketches == 0)
    for donor in _donors().T:
        if not len(row):
            break
        lent = sketches[row, donor[bucket]]
        full[row, bucket] = lent
        row, bucket = row[lent == 0], bucket[lent == 0]
    out = np.tile(np.arange(BANDS, dtype=np.uint64), (len(full), 1))
    for column in np.moveaxis(full.astype(np.uint64).reshape(-1, BANDS, ROWS), 2, 0):
        out = mix((out + _ODD[0]) ^ column)
    return out.view(np.int64)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sketches (last axis), corrected for chance collisions."""
    used = np.maximum(((a != 0) | (b != 0)).sum(axis=-1), 1)
    same = ((a == b) & (a != 0)).sum(axis=-1) / used
    return (same - COLLISION) / (1 - COLLISION)


def _sketches(words: list[np.ndarray], k: int = 5) -> pd.DataFrame:
    """Set size, two check sums, band keys and registers of texts, given the hashes of their words."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    runs, start = _runs(np.concatenate([*words, np.zeros(k, np.uint64)]), k), np.cumsum(size) - size
    sets = [np.unique(runs[a:a + n - k + 1]) if n >= k else _runs(h, n)
            for h, a, n in zip(words, start.tolist(), size.tolist(), strict=True)]
    size = np.fromiter(map(len, sets), np.int64, len(sets))
    every, start = np.concatenate(sets), np.cumsum(size) - size
    sketches = registers(every, np.repeat(np.arange(len(sets)), size), len(sets))
    return pd.DataFrame({"n_shingles": size, "s1": np.add.reduceat(every, start).view(np.int64),
                         "s2": np.add.reduceat(mix(every ^ _ODD[1]), start).view(np.int64),
                         "bands": list(band_keys(sketches)), "registers": [r.tobytes() for r in sketches]})


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    free_memory()
    for batch in batches:
        docs, words, held, empty = [], [], 0, []
        for doc, text in zip(batch["doc_id"].array, batch["text"], strict=True):
            h = word_hashes(text)
            if not len(h):
                empty.append(doc)
                continue
            docs.append(doc)
            words.append(h)
            held += len(h)
            if held > WORDS_AT_ONCE:
                yield _sketches(words).assign(doc_id=pd.array(docs, batch["doc_id"].dtype))
                docs, words, held = [], [], 0
        if docs:
            yield _sketches(words).assign(doc_id=pd.array(docs, batch["doc_id"].dtype))
        if empty:
            yield pd.DataFrame({"n_shingles": 0, "s1": 0, "s2": 0, "bands": [[] for _ in empty], "registers": b"",
                                "doc_id": pd.array(empty, batch["doc_id"].dtype)})
    free_memory()


def _candidates(rows: pd.DataFrame, end: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows before ``end`` that may reach ``least`` by their sketches, as positions.

    ``rows`` come sorted by (band, i, j) group.  The first of a pair has the
    larger id; its partners follow each other, the most similar first.  Pairs
    are not connected yet and share no earlier band, so each is judged in one
    group only.  All groups are compared at once, as most hold few rows.
    """
    node, label, block, band, i, j = (rows[c].to_numpy() for c in ("node", "label", "block", "band", "i", "j"))
    regs = np.frombuffer(b"".join(rows["registers"]), np.uint16).reshape(-1, BUCKETS)
    bands = np.stack(rows["bands"])
    earlier = np.arange(BANDS) < (bands == band[:, None]).argmax(axis=1)[:, None]
    # Four standard deviations below the wanted similarity.
    floor = least - 4 * math.sqrt(least * (1 - least) / BUCKETS)
    found, at, step = [], np.arange(end), 0
    while len(at):
        step += 1
        at = at[at + step < end]
        to = at + step
        same = (band[at] == band[to]) & (i[at] == i[to]) & (j[at] == j[to])
        at, to = at[same], to[same]
        new = (label[at] != label[to]) & ((block[at] != block[to]) | (i[at] == j[at]))
        a, b = at[new], to[new]
        x, y = np.where(node[a] > node[b], a, b), np.where(node[a] > node[b], b, a)
        for k in range(0, len(x), PAIRS_AT_ONCE):
            p, q = x[k:k + PAIRS_AT_ONCE], y[k:k + PAIRS_AT_ONCE]
            first = ~((bands[p] == bands[q]) & earlier[p]).any(axis=1)
            p, q = p[first], q[first]
            near = estimate(regs[p], regs[q])
            found.append((p[near >= floor], q[near >= floor], near[near >= floor]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    x, y, near = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.lexsort((-node[y], -near, x))
    return x[order], y[order]


def _closest(rows: pd.DataFrame, end: int, least: float) -> list[tuple[int, int]]:
    """Each row's most similar partner."""
    x, y = _candidates(rows, end, least)
    x, first = np.unique(x, return_index=True)
    node = rows["node"].to_numpy()
    return list(zip(node[x].tolist(), node[y[first]].tolist(), strict=True))


def _open(rows: pd.DataFrame, end: int, least: float) -> list[tuple[int]]:
    """Rows that still have partners they are not connected with."""
    seen = np.concatenate(_candidates(rows, end, least))
    return [(n,) for n in np.unique(rows["node"].to_numpy()[seen]).tolist()]


def _may_link(s: np.ndarray, t: np.ndarray, least: float) -> bool:
    """Whether two sets, of which at least one is known by its ``SAMPLE`` least hashes, may reach ``least``."""
    end = min(x[-1] for x in (s, t) if len(x) == SAMPLE)
    s, t = s[s <= end], t[t <= end]
    both = len(np.intersect1d(s, t, assume_unique=True))
    either = len(s) + len(t) - both
    return both >= (least - 4 * math.sqrt(least * (1 - least) / either)) * either


def _common(s: np.ndarray, t: np.ndarray) -> int:
    """How many values two sorted arrays of distinct values share."""
    at = np.searchsorted(t, s)
    return int(np.count_nonzero(t[np.minimum(at, len(t) - 1)] == s))


def _missing(rows: pd.DataFrame, end: int, least: float) -> list[tuple[int, int]]:
    """Pairs that connect what is linked in a group but not connected yet.

    Whole sets are compared here, so of linked groups only a spanning tree
    leaves the task; pairs with a sampled set leave it when they may be links.
    """
    node, label, hashes = (rows[c].tolist() for c in ("node", "label", "hashes"))
    root = {x: x for x in label}
    hundredths = round(least * 100)

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    out = []
    for x, y in zip(*(c.tolist() for c in _candidates(rows, end, least)), strict=True):
        one, other = find(label[x]), find(label[y])
        if one == other:
            continue
        s, t = np.frombuffer(hashes[x], np.uint64), np.frombuffer(hashes[y], np.uint64)
        if max(len(s), len(t)) == SAMPLE:
            if _may_link(s, t, least):
                out.append((node[x], node[y]))
            continue
        both = _common(s, t)
        if 100 * both >= hundredths * (len(s) + len(t) - both):
            root[one] = other
            out.append((node[x], node[y]))
    return out


def _by_group(members: DataFrame, work: Callable[[pd.DataFrame, int, float], list[tuple]], least: float, schema: str) -> DataFrame:
    """Distinct results of ``work`` on the (band, i, j) groups."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, groups in sorted_groups(batches, ["band", "i", "j"]):
            if groups:
                yield pd.DataFrame(work(rows, groups[-1][1], least), columns=names)

    return (members.repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")
            .mapInPandas(run, schema).distinct())


def _hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"node": batch["doc_id"], "hashes": [shingles(t)[:SAMPLE].tobytes() for t in batch["text"]]})
    free_memory()


def _linked(least: float) -> Column:
    hundredths = round(least * 100)

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b, strict=True):
            s, t = shingles(x), shingles(y)
            both = len(np.intersect1d(s, t, assume_unique=True))
            out.append(100 * both >= hundredths * (len(s) + len(t) - both))
        return pd.Series(out, dtype=bool)

    return linked("text_a", "text_b")


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of ``least`` or more (in hundredths).  component_id is the
    smallest doc_id that links lead to; kept marks the document that bears it.

    Equal sets are one node from the start.  Nodes that share a band key are
    compared by their sketches inside tasks, which return only the closest
    partner of each node.  These pairs are confirmed on the full sets and
    connected.  Nodes with partners outside their component are then compared
    set by set inside tasks, which return what is missing to connect them.  So
    a large group of near copies takes about as many pairs as it has members.

    Texts without words have no shingles and are linked with nothing.  Rows
    of one doc_id with different texts are compared each; rows without doc_id
    take part, but never give a component its name.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    sketches = stored(docs.select("doc_id", "text").mapInPandas(
        _sketch, f"doc_id {kind}, n_shingles long, s1 long, s2 long, bands array<long>, registers binary"), "sketches")
    nodes = stored(sketches.where("n_shingles > 0").groupBy("s1", "s2").agg(
        F.min("doc_id").cast("long").alias("node"), F.count("*").alias("n"), F.first("bands").alias("bands"),
        F.first("registers").alias("registers")), "shingle-sets")
    keys = nodes.where("node is not null").select("node", F.explode("bands").alias("band"))
    members = shared_keys(keys, "band", "node")
    members = stored(members.join(nodes.select("node", "registers", "bands"), "node"), "band-members")
    by_id = docs.select(F.col("doc_id").cast("long"), "text")

    def texts_of(ids: DataFrame) -> DataFrame:
        return by_id.join(broadcast_if_small(ids, MAX_BROADCAST_ROWS), "doc_id", "left_semi")

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "candidate-pairs")
        texts = texts_of(stored(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "candidates"))
        return stored(pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
                      .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
                      .where(_linked(least)).select("a", "b"), "links")

    links = confirmed(_by_group(members.withColumn("label", F.col("node")), _closest, least, "a long, b long"))
    labels = stored(connected_components(links), "components")
    now = members.join(labels, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")
    still = stored(_by_group(now, _open, least, "doc_id long"), "unconnected")
    if not still.isEmpty():
        sets = stored(texts_of(still).mapInPandas(_hashes, "node long, hashes binary"), "compared-sets")
        more = confirmed(_by_group(now.join(sets, "node"), _missing, least, "a long, b long"))
        labels = stored(connected_components(links.union(more)), "components")
    names = nodes.select("s1", "s2", "n", "node")
    names = names.join(labels, "node", "left").select("s1", "s2", "n", F.coalesce("component", "node").alias("component_id"))
    names = stored(names, "set-names")
    rows = sketches.select("doc_id", "n_shingles", "s1", "s2")
    out = lookup(rows.where("n_shingles > 0"), names, ["s1", "s2"], ["component_id"], "n", F.xxhash64("doc_id"))
    alone = rows.where("n_shingles = 0").withColumn("component_id", F.col("doc_id").cast("long"))
    return (out.unionByName(alone).select("doc_id", "n_shingles", "component_id")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one of smallest doc_id.

    A doc_id that comes several times stays once.  Rows without doc_id stay.
    """
    marks = stored(near_duplicates(docs, least).where("doc_id is not null").select("doc_id", "kept"), "near-duplicates")
    gone = broadcast_if_small(stored(marks.where(~F.col("kept")).select("doc_id").distinct(), "copies"), MAX_BROADCAST_ROWS)
    out = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    if marks.groupBy("doc_id").count().where("count > 1").isEmpty():
        return out
    return out.where("doc_id is not null").dropDuplicates(["doc_id"]).union(out.where("doc_id is null"))
