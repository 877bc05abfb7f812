"""64-bit hashes of words and word sequences, for whole Arrow batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed together; a longer text is hashed alone.
BLOCK = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def blocks_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``BLOCK`` bytes, so that what is made of a slice stays small."""
    for batch in batches:
        rows = max(1, len(batch) * BLOCK // max(batch.nbytes, 1))
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def _byte_values(lower: bool) -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class WordHasher:
    """Hashes the words (runs of bytes without ASCII white space) of texts.

    A word's hash is a polynomial in its bytes, read off a running sum over
    the whole block, so the work per byte is a few vector operations.
    """

    def __init__(self, lower: bool = False):
        self.values, self.size = _VALUES[lower], 0

    def _grow(self, n: int) -> None:
        if n > self.size:
            self.size = max(n, 2 * BLOCK)
            self.up, self.down = _powers(_BASE, self.size), _powers(_BACK, self.size)

    def blocks(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(first text, word hashes, bounds)``: words of text ``first + i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""
        if not len(texts):
            return
        raw = texts.cast(pa.large_binary())
        at = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
        data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(raw):
            last = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK, "right")) - 1)
            yield first, *self._words(data[at[first] : at[last]], at[first : last + 1] - at[first])
            first = last

    def _words(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(data)
        if not n:
            return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
        self._grow(n)
        word = ~_SPACE[data]
        starts, ends = word.copy(), word.copy()
        starts[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        edges = at[(at > 0) & (at < n)]  # a word never runs on into the next text
        starts[edges] = word[edges]
        ends[edges - 1] = word[edges - 1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[:n], out=total[1:])
        return mix((total[ends + 1] - total[starts]) * self.down[starts]), np.searchsorted(starts, at)


def sequences(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words, by doubling: ``result[i]`` covers ``words[i:i + width]``."""
    if len(words) < width:
        return words[:0]
    have, done = mix(words), 1
    while done < width:
        step = min(done, width - done)  # the halves may overlap; both lengths are fixed by the width
        have = mix(have[: len(have) - step] * np.uint64(0xD6E8FEB86659FD93) + have[step:])
        done += step
    return have
