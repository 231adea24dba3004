"""Words of whole texts as NumPy arrays, for work inside Spark tasks.

A word is a run of characters other than the six ASCII white-space ones. Texts
arrive as Arrow string columns; their UTF-8 bytes are scanned in place, so no
Python string is made per word. A word is known by a 64-bit hash of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one step works on; a longer document makes a step alone.
STEP_BYTES = 2 << 20
#: Words of more bytes get a cryptographic hash.
LONG_WORD = 64
_SLICE = 1 << 16

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Bytes between words made of letters and digits alone; for ``find_words``.
MARKS = np.array([x < 128 and not chr(x).isalnum() for x in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that every bit depends on every bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _SLICE + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _SLICE + 1)


@dataclass
class Words:
    """The words of several documents, one after another.

    ``starts`` and ``ends`` are byte places in ``data``; document ``i`` has the
    words from ``first[i]`` up to ``first[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def documents(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` takes A-Z as a-z."""
        codes = _CODES[_LOWER] if lower else _CODES
        out = np.empty(len(self.starts), np.uint64)
        i = 0
        while i < len(out):
            at = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, at + _SLICE, "right")))
            up, down, size = _UP, _DOWN, int(self.ends[j - 1] - at)
            if size > _SLICE:  # one very long word
                up, down = _powers(_BASE, size + 1), _powers(pow(_BASE, -1, 1 << 64), size + 1)
            total = np.zeros(size + 1, np.uint64)
            np.cumsum(codes[self.data[at : at + size]] * up[:size], out=total[1:])
            a, b = self.starts[i:j] - at, self.ends[i:j] - at
            out[i:j] = (total[b] - total[a]) * down[a]
            i = j
        out = mix(out)
        # Sums of powers can agree for long words that repeat a pattern.
        for i in np.flatnonzero(self.ends - self.starts > LONG_WORD).tolist():
            word = self.data[self.starts[i] : self.ends[i]]
            out[i] = int.from_bytes(blake2b(_LOWER[word] if lower else word, digest_size=8).digest(), "little")
        return out

    def texts(self, lower: bool = False) -> pa.Array:
        """The words as strings; ``lower`` takes A-Z as a-z."""
        edges = np.zeros(len(self.data) + 1, np.int8)
        edges[self.starts] += 1
        edges[self.ends] -= 1
        data = self.data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]
        bounds = np.append(0, np.cumsum(self.ends - self.starts)).astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(self.starts), [None, pa.py_buffer(bounds), pa.py_buffer(_LOWER[data] if lower else data)])


def find_words(texts: pa.Array, breaks: np.ndarray = _SPACE) -> Words:
    """The words of each text; a null text has none. ``breaks`` says which
    bytes lie between words."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if not len(offsets) or offsets[-1] == offsets[0]:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), none, none, np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    inside = ~breaks[data]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    start[edges] |= inside[edges]
    end[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def steps(batch: pa.RecordBatch, column: str, most: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece has at most ``most`` bytes of text, or
    one document."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    i, before = 0, 0
    while i < len(sizes):
        j = max(i + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield batch.slice(i, j - i)
        i, before = j, int(sizes[j - 1])


def runs_hash(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of every ``k`` consecutive words."""
    n = max(0, len(hashes) - k + 1)
    out = np.zeros(n, np.uint64)
    for j in range(k):
        out *= _STEP
        out += hashes[j : j + n]
    return mix(out)


def inside_documents(first: np.ndarray, k: int) -> np.ndarray:
    """For every run of ``k`` consecutive words, whether one document has it."""
    total = int(first[-1])
    ok = np.ones(max(0, total - k + 1), bool)
    marks = np.zeros(total + 1, np.int64)
    np.add.at(marks, first[1:-1], 1)
    before = np.cumsum(marks)  # documents that end at or before each word
    if len(ok):
        ok = before[: len(ok)] == before[k - 1 : k - 1 + len(ok)]
    return ok


def binary_rows(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary values that lie one after another in ``data``."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
