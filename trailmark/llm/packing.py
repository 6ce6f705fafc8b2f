"""Vector bin packing of tokenised examples into training sequences."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from trailmark.llm.pieces import piece_ids


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold at the same time."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


# Examples are cut only into pieces of at least this many tokens, unless shorter themselves.
MIN_CUT = 16


def pack_vectors(tokens: np.ndarray, prompts: np.ndarray, limits: Limits) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (example, start, length), together covering every token once.

    Each example asks for tokens, one segment and loss-bearing tokens (those
    after its prompt).  The open sequence takes the example whose demand has
    the largest dot product with the room left, among those that fit whole.
    When none fits, the longest one is cut to fill the rest; examples longer
    than a sequence first fill sequences of their own.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("every limit must be at least 1")
    start, left = np.zeros(len(tokens), np.int64), tokens.astype(np.int64)
    loss = left - np.minimum(prompts, tokens)
    size = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    # Examples of equal demand are interchangeable, so each demand is scored once.
    demands, kind = np.unique(np.stack([left, loss]), axis=1, return_inverse=True)
    n, m = demands
    order = np.argsort(kind.reshape(-1), kind="stable")
    waiting = [x.tolist()[::-1] for x in np.split(order, np.cumsum(np.bincount(kind.reshape(-1), minlength=len(n)))[:-1])]
    known = {d: i for i, d in enumerate(zip(n.tolist(), m.tolist(), strict=True))}
    open_ = n > 0
    while open_.any():
        room, loss_room, seats, seq = limits.tokens, limits.loss_tokens, limits.segments, []
        while room and seats and open_.any():
            fits = open_ & (n <= room) & (m <= loss_room)
            long = int(np.argmax(np.where(open_, n, -1)))
            if fits.any() and (seq or n[long] <= limits.tokens):
                w = np.array([room, seats, loss_room]) / size / size
                at = int(np.argmax(np.where(fits, n * w[0] + w[1] + m * w[2], -1.0)))
                take = int(n[at])
            else:
                at = long
                # Prompt tokens are free of loss; after them the loss limit holds.
                take = min(room, int(n[at]), int(n[at] - m[at]) + loss_room)
                if take < MIN_CUT and seq:
                    break
            i = waiting[at].pop()
            open_[at] = bool(waiting[at])
            seq.append((i, int(start[i]), take))
            bearing = max(0, take - max(0, int(n[at] - m[at])))
            start[i] += take
            rest = (int(n[at]) - take, int(m[at]) - bearing)
            room, seats, loss_room = room - take, seats - 1, loss_room - bearing
            if rest[0]:
                if rest not in known:
                    known[rest] = len(waiting)
                    waiting.append([])
                    n, m, open_ = np.append(n, rest[0]), np.append(m, rest[1]), np.append(open_, False)
                waiting[known[rest]].append(i)
                open_[known[rest]] = True
        yield seq


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(),
                   prompt: str | None = None, with_ids: bool = True, window: int = 2_000_000) -> DataFrame:
    """One row per piece of a document: where it lies in which training sequence.

    A document's ids are those of its text (after those of column ``prompt``,
    which bear no loss) and ``end_id``; null texts count as empty, so each
    document has at least one id.  Every task packs what it reads, about
    ``window`` tokens at a time, without a shuffle; the last sequence of a
    window is reopened in the next one, so at most one sequence per task ends
    short for want of examples.  Columns: doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset and, ``with_ids``, the ids as
    little-endian uint32 bytes.  Repeated rows are packed each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def flush(items: list, last: bool, seq: int) -> tuple[list, list, int]:
        n = np.array([len(x[1]) // 4 for x in items])
        done = np.array([x[3] for x in items])
        packed = list(pack_vectors(n - done, np.array([max(0, x[2] - x[3]) for x in items]), limits))
        rows, rest = [], []
        for k, pieces in enumerate(packed):
            if not last and k == len(packed) - 1:
                # Reopen: what this sequence held goes back, each document once, from its first piece here.
                first: dict[int, int] = {}
                for i, s, _ in pieces:
                    first[i] = min(s, first.get(i, s))
                rest = [(*items[i][:3], int(done[i]) + s) for i, s in first.items()]
                break
            offset = 0
            for i, s, length in pieces:
                doc, ids, _, _ = items[i]
                s += int(done[i])
                part = ids[4 * s:4 * (s + length)]
                rows.append((doc, s, length, zlib.crc32(part), len(ids) // 4, seq, offset, part))
                offset += length
            seq += 1
        return rows, rest, seq

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = piece_ids(shared.value).encode
        seq = TaskContext.get().partitionId() << 33
        items, held = [], 0
        frame = lambda rows: pd.DataFrame(rows, columns=columns).iloc[:, :8 if with_ids else 7]
        for batch in batches:
            asked = batch["prompt"] if prompt else [None] * len(batch)
            for doc, text, ask in zip(batch["doc_id"], batch["text"], asked, strict=True):
                before = encode(ask)
                ids = before + encode(text) + end
                items.append((doc, ids, len(before) // 4, 0))
                held += len(ids) // 4
                if held >= window:
                    rows, items, seq = flush(items, False, seq)
                    held = sum(len(x[1]) // 4 - x[3] for x in items)
                    yield frame(rows)
        if items:
            yield frame(flush(items, True, seq)[0])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
              "offset long" + ", ids binary" * with_ids)
    return docs.select("doc_id", "text", *([docs[prompt].alias("prompt")] if prompt else [])).mapInPandas(pack, schema)
