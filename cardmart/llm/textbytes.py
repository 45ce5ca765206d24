"""Vectorised hashing of UTF-8 text held in Arrow columns.

A polynomial hash whose multiplier is odd has an inverse modulo 2^64, so one running sum
over a stretch of bytes gives the hash of every substring in two array steps. Equal
substrings have equal hashes wherever they lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MULTIPLIER = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 20
_WHITE_SPACE = b"\t\n\v\f\r "


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the multiplier and of its inverse, extended to the longest text seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            size = 1 << int(count - 1).bit_length()
            self.up = _powers(MULTIPLIER, size)
            self.down = _powers(pow(MULTIPLIER, -1, 1 << 64), size)
        return self.up, self.down


_TABLE = _PowerTable()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, starts, member): the order that sorts the keys, where each distinct key starts in it, and each entry's group."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    member = np.empty(len(keys), np.int64)
    member[order] = np.cumsum(new) - 1
    return order, np.flatnonzero(new), member


class SubstringHash:
    """Hashes of any substrings of one array of bytes, or of any runs of an array of 64-bit values."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = _TABLE.upto(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every substring of ``size`` bytes, by its start."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:n]) * self.down[:n])


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text column; a null reads as empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs [first, last) of whole texts of at most ``limit`` bytes together, or one longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def _byte_table(lower: bool) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(_WHITE_SPACE)] = 32
    return table


_LOWER, _PLAIN = _byte_table(True), _byte_table(False)


class Words:
    """The words of some texts: runs of bytes other than ASCII white space, A-Z in lower case.

    ``start`` and ``end`` give each word's bytes in ``data``; ``text`` the text it is in;
    ``first`` the index of each text's first word, with the number of words at its end.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> None:
        self.data = (_LOWER if lower else _PLAIN)[data]
        inner = self.data != 32
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inner
        cuts = offsets[:-1][offsets[:-1] < len(data)]
        starts = inner & ~before[:-1]
        starts[cuts] = inner[cuts]
        ends = ~before[1:]
        ends = before[:-1] & ends
        ends[cuts] = before[:-1][cuts]
        self.start = np.flatnonzero(starts)
        self.end = np.flatnonzero(np.append(ends, before[-1]))
        self.first = np.searchsorted(self.start, offsets)
        self.sums = SubstringHash(self.data)

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        return self.sums.of(self.start, self.end)


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words that lies in one text, and each text's first index.

    A text of fewer words, but at least one, has one shingle of all its words.
    """
    counts = np.diff(first)
    total = np.zeros(len(words), np.uint64)
    weight = 1
    for k in range(size):
        # beyond the text's end nothing is added, so a short text hashes the words that it has
        part = words[k:] * np.uint64(weight)
        if k and len(first) > 1:
            left = np.repeat(first[1:], counts)[: len(part)] - np.arange(len(part))
            part = np.where(left > k, part, np.uint64(0))
        total[: len(part)] += part
        weight = weight * MULTIPLIER % (1 << 64)
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.arange(len(words)) - np.repeat(first[:-1], counts)
    return mix(total[at < np.repeat(kept, counts)]), np.concatenate([[0], np.cumsum(kept)])
