"""Encoding whole texts with a public tokenizer file, fast enough for a corpus.

Both kinds of tokenizer supported here (byte-level BPE that keeps a leading
space, and word BPE that drops white space) never merge across the start of a
white-space character that stands alone between two words, nor from a word's
letters into the ASCII punctuation behind them.  A text is cut at those places
and each distinct piece is encoded once and remembered by the Python worker.
Texts with runs of white space, with the name of a special token, or with a
letter that falls apart when lower-cased are encoded in one go.  So every text gets
exactly the ids that the tokenizers library gives for the whole of it.

A piece is named by its text without the space before it.  ``\\0`` marks a piece
that has no white space before it, and a line end stays in the name.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

_SPACES = re.compile(r"\s\s")
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_LOOSE = re.compile(r"[,.](?<![^\W\d_].)")  # a comma or full stop that no letter comes before
_LINES = 50  # words encoded at a time: the library takes longer per word for long texts


def _text(piece: str) -> str:
    """The text that the name of a piece stands for."""
    return piece[1:] if piece[:1] == "\0" else piece if piece[:1] == "\n" else " " + piece


class PieceEncoder(dict):
    """Maps a piece of text to its ids as little-endian bytes, filling itself."""

    def __init__(self, spec: str, max_words: int = 1_000_000, batch_chars: int = 3_000_000):
        """``spec`` is the content of a tokenizers JSON file.  When more than
        ``max_words`` pieces are remembered, the memory is emptied; texts are
        cut and joined again ``batch_chars`` at a time."""
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)", re.IGNORECASE)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.max_words, self.batch_chars = max_words, batch_chars
        self.folds = self._ids(" A") == self._ids("a")  # neither case nor a leading space matters

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def __missing__(self, piece: str) -> bytes:
        self[piece] = ids = self._ids(_text(piece))
        return ids

    def _cut(self, text: str) -> list[str] | None:
        """Names of the pieces of a text; None if it must be encoded in one go."""
        if "\0" in text or "\u0130" in text or _SPACES.search(text) or self.special.search(text):
            return None
        text = text.replace("\n", " \n")
        if not _LOOSE.search(text):  # words are then remembered without them
            text = text.replace(",", " \0,").replace(".", " \0.")
        return ("\0" + text).split(" ")

    def _learn_words(self, words: list[str]) -> None:
        """Encode distinct words, one per line."""
        ids, owner = [], []
        for at in range(0, len(words), _LINES):
            lines = "\n".join([*map(_text, words[at : at + _LINES]), ""])
            got = self.tokenizer.encode(lines, add_special_tokens=False)
            ids += got.ids
            owner += got.word_ids
        ends = [*(np.flatnonzero(np.diff(np.array(owner, np.int64))) + 1).tolist(), len(ids)]
        if len(ends) == 2 * len(words):  # line ends have ids of their own
            starts, ends = [0, *ends[1:-1:2]], ends[::2]
        else:
            starts = [0, *ends[:-1]]
        if len(ends) == len(words):
            raw, size = np.array(ids, self.dtype).tobytes(), self.dtype.itemsize
            self.update((w, raw[a * size : b * size]) for w, a, b in zip(words, starts, ends))
        # otherwise each word is encoded when it is looked up

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces, most of them a word with marks behind it."""
        cut, names, ends = [], [], []
        plain = set() if self.folds else set(filter(str.isalpha, pieces))
        for piece in pieces:
            if piece in plain:
                continue
            body = piece.lstrip("\0\n")
            word = body.rstrip(_MARKS)
            if word.isalpha():
                cut.append(piece)
                ends.append("\0" + body[len(word) :])
                if self.folds:
                    names.append(word.lower() if word.isascii() else word)
                else:
                    names.append(word if body is piece else "\0" + word)
        self._learn_words(sorted(plain.union(name for name in names if name not in self)))
        for piece, name, marks in zip(cut, names, ends):
            if piece != name:
                ids = self[name] + self[marks]
                self[piece] = self["\n"] + ids if piece[0] == "\n" else ids

    def _batch(self, texts: list[str], end: bytes) -> Iterator[np.ndarray]:
        if len(self) > self.max_words:
            self.clear()
        cut = [self._cut(t) for t in texts]
        self._learn([piece for piece in set().union(*filter(None, cut)) if piece not in self])
        for text, pieces in zip(texts, cut):
            got = self._ids(text) if pieces is None else b"".join(map(self.__getitem__, pieces))
            yield np.frombuffer(got + end, self.dtype)

    def encode(self, texts: Iterable[str | None], end_id: int) -> Iterator[np.ndarray]:
        """For each whole text (null: empty) its ids, then ``end_id``."""
        end = np.array([end_id], self.dtype).tobytes()
        batch: list[str] = []
        chars = 0
        for text in texts:
            batch.append(text or "")
            chars += len(batch[-1])
            if chars >= self.batch_chars:
                yield from self._batch(batch, end)
                batch, chars = [], 0
        yield from self._batch(batch, end)


@lru_cache(maxsize=2)
def encoder(spec: str) -> PieceEncoder:
    """The worker's encoder for this tokenizer, kept between tasks."""
    return PieceEncoder(spec)


def read_spec(path: str) -> str:
    """Content of a tokenizers JSON file, to be sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
