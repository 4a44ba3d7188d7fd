"""Vectorised work on the UTF-8 bytes of many texts at once.

Arrow hands a batch of texts to Python as one run of bytes.  Words and
substrings are hashed straight from it, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C55  # odd, so it has an inverse modulo 2**64
_powers = np.ones((2, 1), np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def _powers_to(n: int) -> np.ndarray:
    """Powers of the base and of its inverse, from 0 to ``n``."""
    global _powers
    if _powers.shape[1] <= n:
        size = max(n + 1, 1 << 20)
        _powers = np.ones((2, size), np.uint64)
        _powers[0, 1:], _powers[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
        np.cumprod(_powers, axis=1, out=_powers)
    return _powers


class Texts:
    """Consecutive texts as one byte array; text i is data[bounds[i]:bounds[i+1]]."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> Texts:
        """The same with A-Z lower-cased."""
        return Texts(LOWER[self.data], self.bounds)

    def words(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of bytes for which ``inside`` holds: start, end and text of each."""
        flags = np.zeros(len(self.data) + 1, bool)
        flags[1:] = inside[self.data]
        change = flags[1:] & ~flags[:-1]
        cuts = self.bounds[:-1][self.bounds[:-1] < len(self.data)]
        change[cuts] = flags[1:][cuts]
        start = np.flatnonzero(change)
        closes = np.append(~flags[1:], True)  # the first byte behind a run ends it, and so does a text's end
        closes[self.bounds] = True
        closing = np.flatnonzero(closes)
        end = closing[np.searchsorted(closing, start, side="right")]
        return start, end, np.searchsorted(self.bounds, start, side="right") - 1

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the substrings [start, end)."""
        powers = _powers_to(len(self.data))
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[0, : len(self.data)], out=self._sums[1:])
        return mix((self._sums[end] - self._sums[start]) * powers[1, start])

    def gram_hashes(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``n`` bytes from each position on, and whether they lie in one text."""
        count = max(0, len(self.data) - n + 1)
        at = np.arange(count)
        valid = np.ones(count, bool)
        for back in range(1, n):
            cut = self.bounds[1:] - back
            valid[cut[(cut >= 0) & (cut < count)]] = False
        return self.hashes(at, at + n), valid

    def sums(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Per text the sum of ``values``, whose positions ``at`` ascend."""
        total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
        return np.diff(total[np.searchsorted(at, self.bounds)])


def texts_of(column: pa.Array) -> Texts:
    """The bytes of an Arrow string column; nulls are empty."""
    column = column.fill_null("") if column.null_count else column
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(raw[bounds[0] : bounds[-1]], bounds - bounds[0])


def slices(batch: pa.RecordBatch, text: str = "text", max_bytes: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts of at most ``max_bytes`` of text, or one longer text."""
    ends = texts_of(batch[text]).bounds
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + max_bytes, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def by_slice(work: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    """A function for ``mapInArrow`` that applies ``work`` to parts of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield work(part)

    return run
