"""Conversations as token ids with a loss mask over the assistant's texts."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Places where no token of byte-level BPE crosses: a space or line break after other text.
_GAP = re.compile(r"(?<=\S)(?=[ \n])")


@dataclass(frozen=True)
class Template:
    """Control strings around turns, and how the same strings inside texts are escaped.

    A turn is the mark of its role, its text and ``end``.  A role without a
    mark follows ``other`` by name, up to ``body``.  Every control string
    starts with < or [ and holds no second one, so no text can form one
    together with a mark beside it.  Inside texts a backslash after the first
    character breaks a control string; one that is broken already gets
    another backslash, which makes the escape reversible.
    """

    roles: dict[str, str] = field(default_factory=lambda: {"system": "[SYS]", "user": "[INST]", "assistant": "[/INST]"})
    other: str = "[ROLE]"
    body: str = "[TEXT]"
    end: str = "</s>"
    learned: str = "assistant"
    reserved: tuple[str, ...] = ("<s>", "<|endoftext|>")  # what else the tokenizer or its users treat as control

    def __post_init__(self) -> None:
        marks = self.marks()
        if any(m[0] not in "<[" or re.search(r"[<\[\\]", m[1:]) for m in marks):
            raise ValueError("a control string starts with < or [ and holds no other of them and no backslash")
        slashed = lambda repeat: re.compile("|".join(re.escape(m[0]) + r"\\" + repeat + re.escape(m[1:]) for m in marks))
        object.__setattr__(self, "_plain", slashed("*"))
        object.__setattr__(self, "_escaped", slashed("+"))
        object.__setattr__(self, "_turn", re.compile("|".join(map(re.escape, [*self.roles.values(), self.other, self.body, self.end]))))

    def marks(self) -> list[str]:
        return [*self.roles.values(), self.other, self.body, self.end, *self.reserved]

    def escape(self, text: str) -> str:
        return self._plain.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda m: m[0][0] + m[0][2:], text)

    def opening(self, role: str) -> str:
        return self.roles.get(role) or self.other + self.escape(role) + self.body

    def turns(self, rendered: str) -> Iterator[tuple[str, str]]:
        """Roles and texts of whole rendered turns."""
        names, at, role = {mark: role for role, mark in self.roles.items()}, 0, ""
        for mark in self._turn.finditer(rendered):
            if mark[0] in names:
                role = names[mark[0]]
            elif mark[0] == self.body:
                role = self.unescape(rendered[at:mark.start()])
            elif mark[0] == self.end:
                yield role, self.unescape(rendered[at:mark.start()])
            at = mark.end()


@lru_cache(maxsize=4)
def _tokenizer(content: str, marks: tuple[str, ...]) -> Tokenizer:
    tokenizer = Tokenizer.from_str(content)
    tokenizer.add_special_tokens(list(marks))
    return tokenizer


def encode_spans(tokenizer: Tokenizer, text: str, spans: np.ndarray, chunk: int = 1_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of ``text``, and the first and end token of each character span.

    Token spans and character spans are both sorted, so binary search finds
    the tokens that lie inside a span.  Texts over ``chunk`` characters are
    encoded in parts that no token crosses, which bounds memory.
    """
    ids, starts, ends, at = [], [], [], 0
    while at < len(text) or not ids:
        gap = _GAP.search(text, at + chunk) if at + chunk < len(text) else None
        end = gap.start() if gap else len(text)
        part = tokenizer.encode(text[at:end], add_special_tokens=False)
        offsets = np.array(part.offsets, np.int64).reshape(-1, 2) + at
        ids.append(np.array(part.ids, np.int32))
        starts.append(offsets[:, 0])
        ends.append(offsets[:, 1])
        at = end
        if not text:
            break
    first = np.searchsorted(np.concatenate(starts), spans[:, 0], "left")
    last = np.searchsorted(np.concatenate(ends), spans[:, 1], "right")
    return np.concatenate(ids), np.stack([first, np.maximum(first, last)], 1)


def format_conversations(turns: DataFrame, tokenizer: str, template: Template | None = None,
                         max_chars: int = 2_000_000) -> DataFrame:
    """Token ids of every conversation, and which of them the loss covers.

    ``turns`` has conv_id, turn, role and text.  Turns go by ``turn``, then
    role and text; a null turn comes first.  Null roles and texts count as
    empty, repeated rows stay, rows without conv_id form one conversation.

    A row is a conversation (conv_id, part, piece, n_turns, ids, learned);
    ``learned`` lists the first and end token of each assistant text, which no
    token crosses because control strings are tokens of their own.  Rows are
    dealt by ranges of turns, so a conversation with very many turns spreads
    over tasks: it then has several rows, in order of (part, piece), as has one
    of over ``max_chars`` characters.
    """
    template = template or Template()
    shared = turns.sparkSession.sparkContext.broadcast(tokenizer)
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("piece", pa.int32()), ("n_turns", pa.int32()),
                        ("ids", pa.list_(pa.int32())), ("learned", pa.list_(pa.int32()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _tokenizer(shared.value, tuple(template.marks())), TaskContext.get().partitionId()
        conversation, rendered, spans, size, count, piece, out = None, [], [], 0, 0, 0, []

        def close() -> None:
            nonlocal rendered, spans, size, count, piece
            if count:
                ids, learned = encode_spans(encoder, "".join(rendered), np.array(spans, np.int64).reshape(-1, 2))
                out.append((conversation, part, piece, count, ids, learned.reshape(-1)))
                piece += 1
            rendered, spans, size, count = [], [], 0, 0

        def rows() -> pa.RecordBatch:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for batch in batches:
            for conv_id, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text")], strict=True):
                if conv_id != conversation or size > max_chars:
                    close()
                    conversation = conv_id
                    if len(out) >= 1000 or (out and len(out[-1][4]) > 100_000):
                        yield rows()
                opening, body = template.opening(role), template.escape(text)
                if role == template.learned:
                    spans.append((size + len(opening), size + len(opening) + len(body)))
                rendered += [opening, body, template.end]
                size += len(opening) + len(body) + len(template.end)
                count += 1
        close()
        if out:
            yield rows()

    # Beginnings of long strings are enough to cut ranges, and agree with the full order.
    order = ["conv_id", "turn", F.substring("role", 1, 50), F.substring("text", 1, 50)]
    return (turns.select(F.col("conv_id").cast("long"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
            .repartitionByRange(*order).sortWithinPartitions(*order, "role", "text").select("conv_id", "role", "text")
            .mapInArrow(encode, "conv_id long, part int, piece int, n_turns int, ids array<int>, learned array<int>"))


def digest_conversations(spark: SparkSession, path: str, tokenizer: str, template: Template | None = None) -> DataFrame:
    """Check sums of formatted conversations stored under ``path``, decoded from their token ids.

    Per conversation: conv_id, n_turns, turns_sha256 (role, line break, text
    and line break of every turn), loss_chars and loss_sha256 (characters and
    digest of the text under the loss mask), formatted_chars.  The rows of a
    conversation are read one after another, so its length does not matter.
    """
    template = template or Template()
    shared = spark.sparkContext.broadcast(tokenizer)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _tokenizer(shared.value, tuple(template.marks()))
        decode = lambda ids: decoder.decode(ids, skip_special_tokens=False)
        state, out = None, []

        def close() -> None:
            if state:
                conv_id, n, turns, chars, loss, size = state
                out.append((conv_id, n, turns.hexdigest(), chars, loss.hexdigest(), size))

        for batch in batches:
            for row in batch.to_pylist():
                if state is None or state[0] != row["conv_id"]:
                    close()
                    state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = decode(row["ids"])
                state[5] += len(text)
                for role, said in template.turns(text):
                    state[1] += 1
                    state[2].update(f"{role}\n{said}\n".encode())
                for first, end in zip(row["learned"][::2], row["learned"][1::2], strict=True):
                    said = template.unescape(decode(row["ids"][first:end]))
                    state[3] += len(said)
                    state[4].update(said.encode())
            if out:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in out])
                out.clear()
        close()
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in out])

    rows = spark.read.parquet(path).select("conv_id", "part", "piece", "ids", "learned")
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece")
            .mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                "formatted_chars long"))
