"""Words, hashes and shingles of whole Arrow text columns in numpy.

Python loops over blocks of texts, never over words.  A word is a run of
bytes outside the ASCII white space ``[\\x20\\x09-\\x0D]``; UTF-8 keeps those
bytes out of longer characters, so byte runs are character runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 1 << 15

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C55
_U = np.uint64
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))
#: Low bits of a shingle value that hold its hash; the others hold its text.
HASH_BITS = 48


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, n or more."""
    global _powers
    if len(_powers[0]) <= n:
        size = 1 << int(n).bit_length()
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            made.append(np.cumprod(p, dtype=np.uint64))
        _powers = (made[0], made[1])
    return _powers


@dataclass
class Texts:
    """Some texts as one byte array with their offsets."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(LOWER[self.data], self.offsets)

    @cached_property
    def _prefix(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + _U(1)) * _tables(len(self.data))[0][: len(self.data)], out=sums[1:])
        return sums

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte ranges, equal for equal bytes."""
        return mixed((self._prefix[ends] - self._prefix[starts]) * _tables(len(self.data))[1][starts])

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every word, in order."""
        inside = ~SPACE[self.data]
        first, last = self.offsets[:-1], self.offsets[1:]
        full = last > first
        before = np.zeros(len(inside) + 1, bool)
        before[1:] = inside
        before[first[full]] = False
        after = np.zeros(len(inside) + 1, bool)
        after[:-1] = inside
        after[last[full]] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        return starts, ends, np.searchsorted(self.offsets, starts, "right") - 1

    def total(self, marks: np.ndarray) -> np.ndarray:
        """Sum of per-byte ``marks`` over each text."""
        sums = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(marks, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut a text column (null: empty) into blocks of about ``limit`` bytes;
    a longer text is a block of its own."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), first + BLOCK_TEXTS, n)
        yield Texts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def shingles(texts: Texts, size: int) -> np.ndarray:
    """The distinct ``size``-word shingles of each text as sorted values
    ``text number << 48 | 48-bit hash``.

    A text of fewer words has its whole word sequence as one shingle, one
    without words none.
    """
    starts, ends, owner = texts.words
    h = texts.hashes(starts, ends)
    n = len(h)
    counts = np.bincount(owner, minlength=len(texts))
    firsts = np.zeros(len(texts), np.int64)
    np.cumsum(counts[:-1], out=firsts[1:])
    q = [_U(pow(_BASE, 3 * k + 1, 1 << 64)) for k in range(size)]
    whole = np.zeros(0, np.int64)
    rolled = np.zeros(0, np.uint64)
    if n >= size:
        whole = np.flatnonzero(owner[: n - size + 1] == owner[size - 1 :])
        rolled = sum(h[k : n - size + 1 + k] * q[k] for k in range(size))[whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        padded = np.concatenate([h, np.zeros(size, np.uint64)])
        parts = [np.where(k < counts[short], padded[firsts[short] + k] * q[k], _U(0)) for k in range(size - 1)]
        rolled = np.concatenate([rolled, sum(parts) + counts[short].astype(np.uint64)])
    texts_of = np.concatenate([owner[whole], short]).astype(np.uint64)
    values = (texts_of << _U(HASH_BITS)) | (mixed(rolled) >> _U(64 - HASH_BITS))
    values.sort()
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of the integer column ``key``, from batches
    sorted by it.  Only one run is held at a time."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if held and keys[a] != current:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            current = keys[a]
    if held:
        yield pa.Table.from_batches(held)


def lowest_labels(linked: np.ndarray) -> np.ndarray:
    """For a symmetric link matrix, each row's smallest reachable row."""
    n = len(linked)
    labels = np.arange(n)
    while True:
        new = np.minimum(labels, np.where(linked, labels[None, :], n).min(axis=1, initial=n))
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def shared_counts(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many elements every two of ``n`` sets share, off the diagonal.

    ``values`` are the sets' elements and ``owner`` their sets.  Counts come
    from products of 0/1 matrices over a slice of the elements at a time.
    """
    _, element, times = np.unique(values, return_inverse=True, return_counts=True)
    common = times[element] > 1
    rank = np.cumsum(times > 1) - 1
    element, owner = rank[element[common]], owner[common]
    order = np.argsort(element, kind="stable")
    element, owner = element[order], owner[order]
    shared = np.zeros((n, n), np.float64)
    most = int(element[-1]) + 1 if len(element) else 0
    width = min(4096, most)
    for first in range(0, most, 4096):
        a, b = np.searchsorted(element, (first, first + width))
        marks = np.zeros((n, width), np.float32)
        marks[owner[a:b], element[a:b] - first] = 1
        shared += marks @ marks.T
    return shared
