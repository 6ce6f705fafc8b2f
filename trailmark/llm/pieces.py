"""Fast exact token ids: a text is cut where no token can cross, and each
distinct piece is encoded by the tokenizer library once per worker."""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# White space as the tokenizer library's patterns see it (Unicode White_Space).
SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
_RARE = [c for c in SPACE if c not in " \n"]
_CUT = re.compile(f"(?<=[^{SPACE}])(?=[ \n])")


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """Content of tokenizer file ``name``; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


# Letters and digits of Latin-1; within printable Latin-1 text the tokenizers'
# split patterns come down to these two classes.
LETTERS = "a-zA-Z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff"
DIGITS = "0-9\xb2\xb3\xb9\xbc-\xbe"
PLAIN = re.compile("\n?[!-~\xa1-\xff]+")
_SHORT = "'(?:s|t|re|ve|m|ll|d)"
WORD_RULE = re.compile(f"[{LETTERS}]+|{_SHORT}|[{DIGITS}]|[^{LETTERS}{DIGITS}\\s]+")
_BYTE_RULE = re.compile(f" ?[{LETTERS}]+|{_SHORT}| ?[{DIGITS}]+| ?[^{LETTERS}{DIGITS}\\s]+|\n")


def _byte_symbols() -> dict[int, str]:
    """Latin-1 characters as byte-level BPE writes their UTF-8 bytes: printable
    bytes stand for themselves, the others are numbered from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = (b for b in range(256) if b not in shown)
    symbol = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return {c: "".join(symbol[b] for b in chr(c).encode()) for c in range(256)}


class PreTokens(dict):
    """Memo from a pre-token in Latin-1 to its token ids, merged by the library's model."""

    def __init__(self, tokenizer: Tokenizer, limit: int = 500_000):
        super().__init__()
        self.model, self.limit = tokenizer.model, limit
        self.symbols = _byte_symbols()
        self.packed = [struct.pack("<I", i) for i in range(tokenizer.get_vocab_size())]

    def __missing__(self, word: str) -> bytes:
        packed = self.packed
        ids = b"".join([packed[t.id] for t in self.model.tokenize(word.translate(self.symbols))])
        if len(self) >= self.limit:
            self.clear()
        self[word] = ids
        return ids


class PieceIds(dict):
    """Memo from a piece of text to its token ids (little-endian uint32 bytes).

    A piece starts at a space or line break that follows other text.  No
    pre-token of the supported tokenizers (byte-level BPE that puts a space in
    front of a word, and word BPE that drops white space) crosses such a
    point, so the ids of a text are those of its pieces in order.  A piece of
    printable Latin-1 is cut into pre-tokens here; any other piece goes to the
    library whole.  A memo is emptied when it holds ``limit`` entries; that
    changes speed, not results.
    """

    def __init__(self, tokenizer: str, limit: int = 500_000):
        super().__init__()
        self.tokenizer, self.limit = Tokenizer.from_str(tokenizer), limit
        self.words = PreTokens(self.tokenizer, limit // 2)
        self.by_word = bool(self.tokenizer.model.end_of_word_suffix)
        self.packed, self.space = self.words.packed, self.words.symbols[32]
        self.tokenize = self.words.model.tokenize

    def whole(self, text: str) -> bytes:
        """Ids of a text as the library gives them."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        # Pieces are keyed without their leading space; a line break stays.
        text = piece if piece[:1] == "\n" else " " + piece
        if not self.by_word and piece.isascii() and piece.isalpha():  # one pre-token, by far the most frequent case
            ids = b"".join([self.packed[t.id] for t in self.tokenize(self.space + piece)])
        elif PLAIN.fullmatch(piece) is None or "<|" in piece:
            ids = self.whole(text)
        elif self.by_word:
            ids = b"".join([self.words[w] for w in WORD_RULE.findall(text.lower())])
        else:
            ids = b"".join([self.words[w] for w in _BYTE_RULE.findall(text)])
        if len(self) >= self.limit:
            self.clear()
        self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; null and empty texts have none."""
        if not text:
            return b""
        if ("  " in text or "\n " in text or " \n" in text or "\n\n" in text
                or text[0] in " \n" or any(c in text for c in _RARE)):
            # Runs of white space: keep each run with the word that follows.
            first, *rest = _CUT.split(text)
            return self.whole(first) + b"".join(
                [self[p[1:]] if p[0] == " " and p[1:2] != "\n" else
                 self[p] if p[0] == "\n" else self.whole(p) for p in rest])
        first, *rest = text.replace("\n", " \n").split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=4)
def piece_ids(tokenizer: str) -> PieceIds:
    """The worker's memo for this tokenizer, kept between tasks."""
    return PieceIds(tokenizer)
