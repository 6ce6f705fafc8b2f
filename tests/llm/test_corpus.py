"""Corpus operators against brute-force versions, on rows made up for the tests."""

import collections
import random
import re
import time
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from trailmark.llm import near_dedup, passages, storage
from trailmark.llm.decontamination import contamination_report, without_contaminated
from trailmark.llm.line_dedup import drop_repeated_lines, without_repeated_lines
from trailmark.llm.near_dedup import near_duplicates, without_near_duplicates
from trailmark.llm.nearest import nearest_vectors
from trailmark.llm.packing import Limits, pack_documents, pack_vectors
from trailmark.llm.passages import repeated_passages
from trailmark.llm.pieces import PieceIds, piece_ids, tokenizer_text
from trailmark.llm.sharding import shard_by_size
from trailmark.llm.storage import new_folder
from trailmark.llm.token_counts import count_tokens
from trailmark.llm.token_files import pack_values, read_token_files, unpack_values, write_token_files
from trailmark.llm.toxicity import score_toxicity, train, without_toxic

SCHEMA = "doc_id long, text string, lang string, _row string"  # one name clashes with a helper column


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base, passage, item = prose(1, 120), prose(2, 60), prose(3, 20)
    texts = [None, "", "   \n", "One", "Zwei Wörter", base, base, base.replace(" ", "  ", 3) + " end", base.upper(),
             prose(4, 40) + " " + passage + " " + prose(5, 40), prose(6, 30) + " " + passage, prose(7, 50) + " " + item,
             "a shared line here\n" + prose(8, 20), prose(9, 5) + "\n A Shared Line here \nx", prose(10, 9000),
             "<|endoftext|> a\x1cb don't  stop\t42½ İ中😀"]
    out = [(i, t, None if i % 3 else "en", "x") for i, t in enumerate(texts)]
    return out + [out[5], (None, "no id", None, None)], item


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows[0], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def encoded(name, text):
    return Tokenizer.from_str(tokenizer_text(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_equal_the_library(name):
    r, ids, whole = random.Random(5), PieceIds(tokenizer_text(name), limit=50), Tokenizer.from_str(tokenizer_text(name))
    parts = ["a", "the", "'s", "'RE", " ", "  ", "\n", "\n\n", "\t", "1", "²", "!", "É", "<|endoftext|>", "<|", "\xa0",
             "　", "\x1c", "́", "中", "😀", ".", "_", "\r\n", "µ"]
    for _ in range(3000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 12)))
        assert ids.encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_token_counts(docs, rows, empty):
    got = count_tokens(docs, tokenizer_text("word_bpe_49k.json")).collect()
    want = [(d, len((t or "").encode()), len(encoded("word_bpe_49k.json", t))) for d, t, *_ in rows[0]]
    assert collections.Counter(tuple(r)[:3] for r in got) == collections.Counter(want)
    assert all(r.over_limit == (r.n_tokens > 2048) for r in got)
    assert count_tokens(empty, tokenizer_text("word_bpe_49k.json")).isEmpty()


def test_token_files_round_trip(spark, docs, rows):
    values = np.array([0, 1, 255, 256, 65535, 65536, 2**24, 2**32 - 1] * 3 + [7], np.uint32)
    assert (unpack_values(*pack_values(values), len(values)) == values).all()
    path = new_folder(spark, "test-tokens")
    write_token_files(docs, path, tokenizer_text("byte_bpe_50k.json"), end_id=0, block_ids=500)
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    start, known = 0, collections.Counter()
    for r in got:
        assert r.start == start and r.ids_crc32 == zlib.crc32(r.ids)
        start += r.n_tokens
        known[r.doc_id, bytes(r.ids)] += 1
    assert known == collections.Counter(
        (d, np.array([*encoded("byte_bpe_50k.json", t), 0], "<u4").tobytes()) for d, t, *_ in rows[0])
    order = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert order == sorted(order)


def test_packing_obeys_all_limits(docs, rows):
    r = np.random.default_rng(3)
    n = r.integers(0, 400, 300)
    prompts, limits = r.integers(0, 200, 300), Limits(tokens=256, segments=5, loss_tokens=200)
    seen = collections.defaultdict(list)
    for seq in pack_vectors(n, prompts, limits):
        assert sum(x[2] for x in seq) <= 256 and len(seq) <= 5
        assert sum(max(0, s + k - max(s, prompts[i])) for i, s, k in seq) <= 200
        for i, s, k in seq:
            seen[i].append((s, k))
    for i, pieces in seen.items():
        ends = np.cumsum([k for _, k in sorted(pieces)])
        assert [s for s, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] == n[i]
    assert len(seen) == np.count_nonzero(n)
    start = time.time()  # very many short examples fill their sequences, and quickly
    short = np.repeat([1, 4], 50_000)
    packed = list(pack_vectors(short, np.zeros(len(short), int), Limits(segments=2048)))
    assert len(packed) == -(-short.sum() // 2048) and time.time() - start < 10
    out = pack_documents(docs, tokenizer_text("word_bpe_49k.json"), end_id=1, window=3000).toPandas()
    ids = {d: np.array([*encoded("word_bpe_49k.json", t), 1], "<u4") for d, t, *_ in rows[0] if d is not None}
    for p in out[out["doc_id"].notna()].itertuples():
        whole = ids[int(p.doc_id)]
        assert p.doc_tokens == len(whole) and p.ids_crc32 == zlib.crc32(whole[p.start:p.start + p.length].tobytes())
    assert out["length"].sum() == sum(len(encoded("word_bpe_49k.json", t)) + 1 for _, t, *_ in rows[0])
    for _, g in out.sort_values("offset").groupby("sequence_id"):
        assert (g["offset"] == g["length"].cumsum() - g["length"]).all() and g["length"].sum() <= 2048


def test_line_dedup(docs, empty):
    got = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert got[12].n_dropped == 0 and (got[13].n_lines, got[13].n_dropped) == (3, 1)
    assert "Shared" not in got[13].text and got[13].text.endswith("\nx")
    assert (got[0].text, got[0].n_lines) == ("", 1) and got[6].text == "" and got[5].text
    assert drop_repeated_lines(docs).columns == [*docs.columns, "n_lines", "n_dropped"]
    assert drop_repeated_lines(empty).isEmpty()


def test_line_dedup_equals_brute_force(spark):
    """Lines made up from few words, so that many repeat within and across documents."""
    r = random.Random(21)
    line = lambda: r.choice(["", " ", "\t"]) + " ".join(r.choice(["Red", "red", "blue", "É"]) for _ in range(r.randint(0, 5)))
    texts = [(i, "\n".join(line() for _ in range(r.randint(0, 12)))) for i in range(80)] + [(80, None)]
    key = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\n\v\f\r"))
    holders = collections.defaultdict(set)
    for i, t in texts:
        for x in (t or "").split("\n"):
            holders[key(x)].add(i)
    want = {}
    for i, t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    got = drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {x.doc_id: (x.text, x.n_lines, x.n_dropped) for x in got} == want


def test_columns_named_like_helper_columns_pass_through(spark):
    names = ["_row", "_doc", "_dropped", "_of", "_id", "rest", "row", "n_lines", "_t1", "_t2", "a.b"]
    odd = spark.createDataFrame([(i, "one shared line\nthen " + "abc"[i], *(f"{c}{i}" for c in names)) for i in range(3)],
                                ["doc_id", "text", *names])
    want = {(i, *(f"{c}{i}" for c in names)) for i in range(3)}
    bench = spark.createDataFrame([("x", "never seen")], "item_id string, text string")
    for out in (without_repeated_lines(odd), without_contaminated(odd, bench)):
        assert out.columns == odd.columns and {(r[0], *r[2:]) for r in out.collect()} == want
    assert sorted(r.text for r in without_repeated_lines(odd).collect()) == ["one shared line\nthen a", "then b", "then c"]
    assert {r.n_lines for r in drop_repeated_lines(odd).collect()} == {2}


def test_near_duplicates(docs, empty):
    got = {r.doc_id: r for r in near_duplicates(docs, 0.85).collect()}
    assert [got[i].component_id for i in (5, 6, 7, 8)] == [5] * 4
    assert all(got[i].component_id == i for i in got if i not in (None, 6, 7, 8))
    assert got[0].n_shingles == got[2].n_shingles == 0 and got[3].n_shingles == 1
    left = collections.Counter(r.doc_id for r in without_near_duplicates(docs).collect())
    assert left == collections.Counter([None, *(i for i in range(16) if i not in (6, 7, 8))])
    assert near_duplicates(empty).isEmpty()


def test_near_copies_around_the_threshold_equal_brute_force(spark):
    """Short texts are compared whole inside tasks, the long ones (made up here) by a sample first."""
    rng, texts = random.Random(5), []
    for length, copies in ((120, 60), (1500, 25)):
        base = [f"w{rng.randrange(10**6)}" for _ in range(length)]
        for _ in range(copies):
            changed = set(rng.sample(range(length), rng.randrange(length // 30)))
            texts.append(" ".join("x" + str(rng.random()) if i in changed else w for i, w in enumerate(base)))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    want = list(range(len(texts)))
    for x in range(len(texts)):
        for y in range(x):
            if 100 * len(sets[x] & sets[y]) >= 85 * len(sets[x] | sets[y]):
                low, high = sorted((want[x], want[y]))
                want = [low if c == high else c for c in want]
    assert 2 < len(set(want)) < len(texts)
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 0.85)
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(want))


def test_large_group_of_near_copies_is_connected(spark):
    """1,200 copies with one word changed each are compared in several blocks."""
    words = prose(11, 200).split()
    copies = [(i, " ".join([*words[:i % 199], f"new{i}", *words[i % 199 + 1:]])) for i in range(1200)]
    got = near_duplicates(spark.createDataFrame(copies, "doc_id long, text string"), 0.85)
    assert [r[0] for r in got.select("component_id").distinct().collect()] == [0]


def test_shared_passages(docs, empty):
    got = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert set(got) == {5, 6, 7, 8, 9, 10}
    assert got[9].n_removable == 0 and got[10].n_removable > 0 and got[10].passages[0].first_doc_id == 9
    assert repeated_passages(empty).isEmpty()


def test_near_copied_and_short_paragraphs_are_found(spark):
    """Every paragraph of 8 to 60 words comes again, those from 50 words on with one word changed."""
    texts = []
    for i in range(60):
        words = prose(100 + i, (8, 20, 30, 50, 55, 60)[i % 6]).split()
        copy = [*words[:len(words) // 2], "new", *words[len(words) // 2 + 1:]] if len(words) >= 50 else words
        texts += [(i, prose(200 + i, 30) + "\n" + " ".join(words)), (1000 + i, " ".join(copy) + "\n" + prose(300 + i, 30))]
    got = {r.doc_id: r for r in repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    for i in range(60):
        assert [tuple(p) for p in got[1000 + i].passages] == [(0, (8, 20, 30, 50, 55, 60)[i % 6], i)]


def test_equal_runs_are_reported_in_full_length(spark):
    """Shared runs of 25 words or more inside other lines, and none of 24."""
    sizes = [24, 25, 26, 37, 50]
    texts = []
    for i, n in enumerate(sizes):
        passage = prose(400 + i, n)
        texts += [(i, f"a{i} {prose(500 + i, 20 + i)} b{i} {passage} c{i} {prose(600 + i, 9)}"),
                  (100 + i, f"{prose(700 + i, 30)} d{i} {passage} e{i} {prose(800 + i, 9)}")]
    long = prose(410, 200)  # parts of long lines are near copies as a whole, so a few words around may count
    texts += [(50, f"{prose(510, 30)} {long} {prose(610, 40)}"), (150, f"{prose(710, 60)} {long} {prose(810, 50)}")]
    got = {r.doc_id: [tuple(p) for p in r.passages]
           for r in repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    (start, length, first), = got.pop(150)
    assert 50 <= start <= 60 and 260 <= start + length <= 270 and first == 50
    del got[50]
    assert got == {i: [(22 + i, n, i)] for i, n in enumerate(sizes) if n > 24} | {
        100 + i: [(31, n, i)] for i, n in enumerate(sizes) if n > 24}


def test_shared_passages_delete_their_steps(spark, monkeypatch):
    """Of the many stored steps only the spans stay, and the shuffle files of a step go with it."""
    made = []
    monkeypatch.setattr(storage, "_made", made)
    passage = prose(40, 60)
    texts = [(i, f"{prose(900 + i, 30)} {passage} {prose(950 + i, 30)}\n{prose(41, 20)} w{i}") for i in range(6)]
    got = repeated_passages(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted(p.rsplit("/", 1)[1].rsplit("-", 1)[0] for p in made) == [
        "equal-spans", "near-spans", "paragraphs", "repeated-paragraphs"]
    assert got.count() == 6


def test_runs_are_not_compared_where_all_copies_agree(spark, monkeypatch):
    """Whole copies agree around every seed, so none of their runs has to be looked up."""
    rows = {}

    def stored(df, label):
        out = storage.stored(df, label)
        rows[label] = out.count()
        return out

    monkeypatch.setattr(passages, "stored", stored)
    texts = [(i, prose(46, 200)) for i in range(3)]
    got = {r.doc_id: [tuple(p) for p in r.passages]
           for r in repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == {i: [(0, 200, 0)] for i in range(3)}
    assert rows["window-spans"] > 0 and rows["shared-runs"] == 0


def test_sketching_frees_what_the_worker_remembered():
    """A tokenizer and its memo from an earlier step of the same worker do not stay in memory."""
    piece_ids(tokenizer_text("word_bpe_49k.json")).encode(prose(47, 100))
    batch = pd.DataFrame({"doc_id": [1, 2, 3], "text": [prose(48, 50), None, "two words"]})
    out = pd.concat(near_dedup._sketch(iter([batch]))).set_index("doc_id")
    assert out["n_shingles"].to_dict() == {1: 46, 2: 0, 3: 1}
    assert piece_ids.cache_info().currsize == 0 and not near_dedup.hashes_of_words


def test_equal_runs_around_one_seed_name_the_least_document(spark):
    """Documents 1 and 2 agree in more words than 0 has, whose part of the passage is still its own."""
    passage = prose(42, 40).split()
    texts = [(0, " ".join([*prose(43, 30).split(), *passage[:30], *prose(44, 30).split()])),
             *((i, " ".join([*prose(45 + i, 30 + i).split(), *passage, *prose(55 + i, 30).split()])) for i in (1, 2))]
    got = {r.doc_id: [tuple(p) for p in r.passages]
           for r in repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got[0] == [(30, 30, 0)] and got[2] == [(32, 40, 0)]


def test_decontamination(spark, docs, rows, empty):
    item = rows[1]
    bench = spark.createDataFrame([("b", item), ("a", "zwei wörter"), ("n", None), ("e", "!?")], "item_id string, text string")
    got = {r.doc_id: r for r in contamination_report(docs, bench).collect()}
    assert (got[11].n_words, got[11].n_hit, got[11].items, got[11].contaminated) == (70, 20, ["b"], True)
    # "WÖRTER" would differ: only A-Z are put in lower case.
    assert (got[4].n_hit, got[4].items) == (2, ["a"])
    assert sum(r.n_hit for r in got.values()) == 22 and got[0].n_words == 0
    assert {r.doc_id for r in docs.join(without_contaminated(docs, bench), "doc_id", "left_anti").collect()} == {4, 11, None}
    assert contamination_report(empty, bench).isEmpty()


def test_decontamination_equals_brute_force(spark):
    r = random.Random(12)
    text = lambda n: " ".join(r.choice("ab") for _ in range(n))
    docs, items = [(i, text(60)) for i in range(60)], [(i, text(r.choice([3, 13, 16]))) for i in range(6)]
    got = contamination_report(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string")).collect()
    words = lambda t: re.findall(r"[a-z]+", t)
    for row in got:
        w, hit, found = words(dict(docs)[row.doc_id]), set(), set()
        for i, t in items:
            v = words(t)
            n = min(13, len(v))
            for p in range(len(w) - n + 1):
                if any(w[p:p + n] == v[q:q + n] for q in range(len(v) - n + 1)):
                    hit |= set(range(p, p + n))
                    found.add(str(i))
        assert (row.n_hit, row.items) == (len(hit), sorted(found))


def test_shards_are_near_equal(spark, docs, empty):
    many = spark.createDataFrame([(i, prose(i % 700, 5 + i % 60)) for i in range(4000)] +
                                 [(i, "one text that a third of all rows hold " * 3) for i in range(4000, 6000)],
                                 "doc_id long, text string")
    got = shard_by_size(many, 8, rows_per_slot_range=100).toPandas()
    size = got.groupby("shard")["size"].sum()
    assert len(size) == 8 and size.max() < 1.03 * size.min()
    for _, g in got.groupby("shard"):
        assert sorted(g["slot"]) == list(range(len(g)))
    assert shard_by_size(docs, 3).count() == docs.count()
    assert shard_by_size(empty).isEmpty()


def test_nearest_vectors(spark):
    r = np.random.default_rng(4)
    v = r.normal(size=(600, 8)).tolist() + [[1.0] * 8] * 300
    rows = [(i, x) for i, x in enumerate(v)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (None, v[0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = collections.defaultdict(list)
    for x in nearest_vectors(df, F.col("vec_id") % 50 == 0, k=5, tile=100, block=7).orderBy("query_id", "rank").collect():
        got[x.query_id].append(x.vec_id)
    m = np.array(v, np.float32).astype(float)
    for q in range(0, 900, 50):
        score = (m * m[q]).sum(axis=1) / (np.linalg.norm(m, axis=1) * np.linalg.norm(m[q]))
        assert got[q] == [i for i in np.lexsort((range(900), -score)) if i != q][:5]
    assert nearest_vectors(df.where("false"), F.col("vec_id") % 50 == 0).isEmpty()


def test_toxicity_on_held_out_and_disguised_text(spark):
    """Insults stand for any words that labels single out."""
    bad = ["idiot", "moron", "loser"]
    texts = [(i, prose(i, 30) + (" " + " ".join(random.Random(i).sample(bad, 2)) if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*texts, (1000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = train(docs, labels)
    held = [r for r in score_toxicity(docs, model).collect() if r.doc_id < 400 and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in held)
    assert model.score("you 1d10t and m0r0n") > 0.5 and model.score("i d i o t l o s e r") > 0.5
    assert all(model.score(f"you {a} and {b}") > 0.5 for a, b in [("idio+", "m0r0n"), ("idiiot", "moroon"), ("idio+!,", "looser")])
    assert model.score(None) == model.score("") < 0.5
    start = time.time()  # very long words take time in proportion to their length
    for word in ("a" + "-" * 50_000 + "b" + "-" * 50_000 + "c", "idiot" + "@$" * 50_000, "a-+" * 33_000 + "b", "ab" * 50_000):
        assert model.score(word) < 0.5 or "idiot" in word
    assert time.time() - start < 2
    clashing = docs.withColumns({"score": F.lit("mine"), "predicted": F.lit(7)})
    kept = without_toxic(clashing, model)
    assert kept.columns == clashing.columns and {(r.score, r.predicted) for r in kept.collect()} == {("mine", 7)}
    assert not score_toxicity(docs, train(docs, labels.where("false"))).where("predicted = 1").count()


def test_pipeline_runs_on_odd_rows(spark, docs, rows, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b", rows[1])], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(5, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {0, 3, 5, 9, 14} <= got and not got & {11}
