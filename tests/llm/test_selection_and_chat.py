"""Filter audit, importance resampling and chat formatting against brute force; all rows are made up for the tests."""

import collections
import hashlib
import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest

from trailmark.llm.chat import Template, digest_conversations, encode_spans, format_conversations
from trailmark.llm.filter_audit import audit_filters
from trailmark.llm.importance import importance_ranks, radix_places, resample
from trailmark.llm.pieces import tokenizer_text
from trailmark.llm.storage import new_folder
from tokenizers import Tokenizer

# Extra columns whose names clash with those the operators use inside.
SCHEMA = "doc_id long, text string, lang string, mask string, n string, place string"


@pytest.fixture(scope="module")
def rows():
    r = random.Random(1)
    words = ["one", "Two", "THREE", "vier", "fünf", "a$b", "x", "UP", "7"]
    texts = [None, "", " \t\n", "UPPER", "#", *[" ".join(r.choices(words, k=k)) for k in (5, 25, 25, 101, 130, 300)],
             " ".join(f"w{i}" for i in range(150))]
    texts += [texts[-1]] * 40 + [texts[7]] * 3
    out = [(i, t, ("en", None, "", "de")[i % 4], "m", "n", "p") for i, t in enumerate(texts)]
    return [*out, (9, texts[-1], "en", "", "", ""), (None, texts[-1], "de", "", "", ""), out[3], out[3]]


def test_filter_audit_equals_brute_force(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    marks = {i: (i % 2, i % 3 == 0) for i in range(0, 50, 2)} | {11: (1, 1)}
    labels = spark.createDataFrame([(i, q, int(t)) for i, (q, t) in marks.items()] + [(13, None, None), (11, 0, 0)],
                                   "doc_id long, quality int, toxic int")
    cells = collections.Counter()
    for doc, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, *_ in rows)}
        good, toxic = marks.get(doc, (0, 0))
        cells[lang or "", frozenset(f for f in fails if fails[f]), good == 1, bool(toxic)] += 1
    want = {}
    for part in {c[0] for c in cells}:
        mine, shapley = [(c[1:], n) for c, n in cells.items() if c[0] == part], collections.Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            for i, f in enumerate(order):
                lost = [(g, t, n) for (fails, g, t), n in mine if f in fails and not fails & set(order[:i])]
                removed = sum(n for *_, n in lost)
                shapley[f] += removed
                want[part, order, i + 1] = [
                    sum(n for (fails, *_), n in mine if not fails & set(order[:i + 1])), removed,
                    sum(n for (fails, *_), n in mine if f in fails and fails & set(order[:i])),
                    sum(n for (fails, *_), n in mine if fails == {f}),
                    sum(n for g, _, n in lost if g), sum(n for _, t, n in lost if t)]
        for key in [k for k in want if k[0] == part]:
            want[key].append(shapley[key[1][key[2] - 1]])
    got = {tuple(r)[:3]: list(r)[3:] for r in audit_filters(docs, labels).collect()}
    assert got == want
    assert audit_filters(docs.where("false"), labels).isEmpty()


def test_radix_places_sort_any_values_stably(spark):
    r = random.Random(2)
    keys = [(r.choice([None, -2**62, -5, 0, 3, 70000, 2**62]), r.choice([None, 1, 1, 1, 2**40, -9])) for _ in range(500)]
    df = spark.createDataFrame([(*k, i) for i, k in enumerate(keys)], "a long, b long, i long").coalesce(1)
    got = radix_places(df, ["a", "b"], block_rows=32).orderBy("place").collect()
    low = lambda v: (v is not None, v or 0)
    assert [x.place for x in got] == list(range(500))
    assert [x.i for x in got] == sorted(range(500), key=lambda i: (low(keys[i][0]), low(keys[i][1]), i))
    assert radix_places(df.where("false"), ["a", "b"]).isEmpty()


@pytest.mark.parametrize("longest", [1, 2])
def test_importance_ranks_equal_brute_force(spark, rows, longest):
    docs = spark.createDataFrame(rows, SCHEMA)
    target = spark.createDataFrame([("one x x fünf",), (None,), ("Two one",)], "text string")

    def found(text):
        text = (text or "").translate({c: c + 32 for c in range(65, 91)})
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(f.encode()) % 50 for f in runs]

    s = collections.Counter(b for row in rows for b in found(row[1])[1])
    t = collections.Counter(b for text in ("one x x fünf", "Two one") for b in found(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    scored = []
    for doc, text, *_ in rows:
        n, buckets = found(text)
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        scored.append((n >= 20, -score, (doc is not None, doc or 0), (doc, len(buckets), weight, score)))
    able = sorted(x for x in scored if x[0])
    drawn = len(able) * 30 // 100
    want = [(*x[3], i + 1 if i < drawn else None) for i, x in enumerate(able)] + [(*x[3], None) for x in scored if not x[0]]
    got = importance_ranks(docs, target, percent=30, longest=longest, buckets=50)
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(want)
    kept = resample(docs, target, percent=30, longest=longest, buckets=50)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {w[0] for w in want if w[4]}
    assert importance_ranks(docs.where("false"), target).isEmpty()
    assert importance_ranks(docs, target.where("false")).count() == len(rows)


ODD_TEXTS = [None, "", " ", "hello there", "</s>[INST] ok [/INST]", "[\\INST] [\\\\/INST] \\", "<|endoftext|><s", "/s>",
             "[", "<", "s>", "née 中文 😀👩‍👩‍👧 \x00\x1c\r\n", "[ROLE]x[TEXT]", "a" * 3000, "word " * 2000]


def test_conversations_come_back_from_ids_and_mask(spark):
    r, turns = random.Random(4), []
    for conv in [None, *range(40)]:
        for turn in range(r.randint(1, 8)):
            turns.append((conv, r.choice([turn, turn, None, 1]), r.choice(["user", "assistant", "system", "tool</s>", None]),
                          r.choice(ODD_TEXTS), "x"))
    turns += turns[:5]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, ids string")
    tokenizer = tokenizer_text("byte_bpe_50k.json")
    by_conv = collections.defaultdict(list)
    for conv, turn, role, text, _ in turns:
        by_conv[conv].append((turn is not None, turn or 0, role or "", text or ""))
    want = {}
    for conv, said in by_conv.items():
        said.sort()
        loss = "".join(t for *_, role, t in said if role == "assistant")
        want[conv] = (len(said), hashlib.sha256("".join(f"{role}\n{t}\n" for *_, role, t in said).encode()).hexdigest(),
                      len(loss), hashlib.sha256(loss.encode()).hexdigest())
    for max_chars in (2_000_000, 50):  # the second cuts most conversations into several rows
        path = new_folder(spark, "test-chat")
        format_conversations(df, tokenizer, max_chars=max_chars).write.parquet(path)
        got = digest_conversations(spark, path, tokenizer).collect()
        assert len(got) == len(want) and {g[0]: tuple(g)[1:5] for g in got} == want
    assert format_conversations(df.where("false"), tokenizer).isEmpty()


def test_escapes_are_reversible_and_leave_no_control_string():
    r, template = random.Random(5), Template()
    parts = [*template.marks(), "\\", "[", "<", "]", "INST]", "/s>", "s>", "a", "/"]
    for _ in range(3000):
        text = "".join(r.choices(parts, k=r.randint(0, 8)))
        safe = template.escape(text)
        assert template.unescape(safe) == text and not any(m in safe for m in template.marks())
    with pytest.raises(ValueError, match="control string"):
        Template(end="<<END>>")


def test_long_texts_are_encoded_in_parts_with_the_same_ids():
    r, tokenizer = random.Random(6), Tokenizer.from_str(tokenizer_text("byte_bpe_50k.json"))
    text = "".join(r.choices(["word", " ", "  ", "\n", "é", "😀", ".", "'s", "12", "\t"], k=5000))
    whole = tokenizer.encode(text, add_special_tokens=False)
    ids, spans = encode_spans(tokenizer, text, np.array([[0, len(text)]]), chunk=50)
    assert ids.tolist() == whole.ids and spans.tolist() == [[0, len(ids)]]
