"""Removal of passages that an earlier document has too, exact to the byte.

This is deduplication by a suffix array, built block by block: suffixes that start alike for
``WINDOW`` bytes lie side by side in it, and the earliest document of such a run keeps the passage.
Sorting every suffix of a corpus would move many times its size, so a cover sample comes first:
of the places in any window, the one whose next bytes have the least hash is its anchor. Equal
windows have equal anchors, at the same distance, wherever they lie.

1. Anchors whose bytes only one document has rule out all their windows.
2. All windows of one anchor form a stretch of text. Stretches are ranked by the earliest document
   that has them, which settles long ties: every copy of a whole passage is decided here.
3. Only around the ends of shared passages do stretches of one anchor differ. The suffixes there
   are sorted bucket by bucket, window by window.

A bucket is the share of all keys that one task sorts, so memory stays bounded, and text that many
documents have is one key from each block of documents.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardmart.llm.blocks import BLOCK_BYTES, Blocks, text_bytes
from cardmart.llm.textbytes import SubstringHash, column_bytes, groups, slices

WINDOW = 50
ANCHOR = 20
_PLACES = WINDOW - ANCHOR + 1
_LAST = np.iinfo(np.int64).max
_POSITION = np.uint64(0xFFFFFFFF)
_ODD = np.uint64(1)
_RANK = np.dtype([("doc", "<i8"), ("various", "?")])


def _running_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


@dataclass
class _Stretches:
    """Runs of windows that share an anchor: the starts of their first and last window in the block's
    bytes, their document, and hashes of the anchor's bytes and of the whole stretch."""

    first: np.ndarray
    last: np.ndarray
    doc: np.ndarray
    anchor: np.ndarray
    whole: np.ndarray

    def pick(self, some: np.ndarray) -> _Stretches:
        return _Stretches(*(x[some] for x in (self.first, self.last, self.doc, self.anchor, self.whole)))


class _Texts:
    """A block's texts as bytes."""

    def __init__(self, documents: pa.Table) -> None:
        self.data, self.offsets = column_bytes(documents["text"])
        self.ids = documents["doc_id"].fill_null(_LAST).to_numpy()

    def stretches(self) -> _Stretches:
        parts = []
        for a, b in slices(self.offsets):
            low, high = self.offsets[a], self.offsets[b]
            if high - low < WINDOW:
                continue
            hashes = SubstringHash(self.data[low:high])
            grams = (hashes.windows(ANCHOR) & ~_POSITION) | np.arange(high - low - ANCHOR + 1, dtype=np.uint64)
            least = _running_least(grams, _PLACES)
            inside = np.ones(len(least) + WINDOW, bool)
            for k in np.flatnonzero(np.diff(self.offsets[a : b + 1])) + a:
                end = self.offsets[k + 1] - low
                inside[max(self.offsets[k] - low, end - WINDOW + 1) : end] = False
            start = np.flatnonzero(inside[: len(least)])
            if not len(start):
                continue
            anchor = (least[start] & _POSITION).astype(np.int64)
            new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
            first, last, anchor = start[new], start[np.append(new[1:], len(start)) - 1], anchor[new]
            doc = self.ids[np.searchsorted(self.offsets, first + low, "right") - 1]
            parts.append((first + low, last + low, doc, hashes.of(anchor, anchor + ANCHOR), hashes.of(first, last + WINDOW)))
        if not parts:
            none = np.zeros(0, np.int64)
            return _Stretches(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
        return _Stretches(*(np.concatenate(x) for x in zip(*parts)))

    def windows(self, some: _Stretches) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, document, hash) of every window of these stretches."""
        counts = some.last - some.first + 1
        start = np.arange(counts.sum()) + np.repeat(some.first - (np.cumsum(counts) - counts), counts)
        hashes = [np.zeros(0, np.uint64)]
        for a, b in slices(self.offsets):
            low, high = self.offsets[a], self.offsets[b]
            here = start[np.searchsorted(start, low) : np.searchsorted(start, high)] - low
            if len(here):
                hashes.append(SubstringHash(self.data[low:high]).of(here, here + WINDOW))
        return start, np.repeat(some.doc, counts), np.concatenate(hashes)


def _anchors(found: _Stretches) -> tuple[np.ndarray, np.ndarray]:
    """(keys, the key of each stretch): the block's anchors, odd where several of its documents have one."""
    order, starts, member = groups(found.anchor | _ODD)
    if not len(order):
        return found.anchor, member
    doc = found.doc[order]
    several = np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts)
    return (found.anchor[order][starts] & ~_ODD) | several, member


def _is_shared(keys: np.ndarray, _: np.ndarray) -> np.ndarray:
    _, starts, member = groups(keys | _ODD)
    counts = np.diff(np.append(starts, len(keys)))
    return (counts[member] > 1) | (keys & _ODD).astype(bool)


def _ranked(anchor: np.ndarray, whole: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, starts, member) of the distinct stretches, sorted by anchor and stretch; each starts with its earliest document."""
    order = np.lexsort((doc, whole, anchor))
    new = np.ones(len(order), bool)
    new[1:] = (anchor[order][1:] != anchor[order][:-1]) | (whole[order][1:] != whole[order][:-1])
    member = np.empty(len(order), np.int64)
    member[order] = np.cumsum(new) - 1
    return order, np.flatnonzero(new), member


def _rank(keys: np.ndarray, facts: np.ndarray) -> np.ndarray:
    """Each stretch's earliest document, and whether its anchor has other stretches too."""
    order, starts, member = _ranked(keys, facts[:, 0], facts[:, 1])
    out = np.empty(len(keys), _RANK)
    out["doc"] = facts[order[starts], 1][member]
    _, first, anchor = groups(keys[order[starts]])
    out["various"] = (np.diff(np.append(first, len(starts))) > 1)[anchor][member]
    return out


def _earliest(keys: np.ndarray, facts: np.ndarray) -> np.ndarray:
    order, starts, member = groups(keys)
    return np.minimum.reduceat(facts[order, 0], starts)[member]


class _Search:
    """What one block knows after each round of replies."""

    def __init__(self, documents: pa.Table, replies: list[np.ndarray]) -> None:
        self.texts = _Texts(documents)
        self.found = self.texts.stretches()
        self.anchors, member = _anchors(self.found)
        if replies:
            self.found = self.found.pick(replies[0].astype(bool)[member])
            found = self.found
            order, starts, member = _ranked(found.anchor, found.whole.view(np.int64), found.doc)
            one = order[starts]
            self.stretches = found.anchor[one], np.stack([found.whole[one].view(np.int64), found.doc[one]], axis=1)
        if len(replies) > 1:
            rank = replies[1][member]
            self.copied = found.pick(rank["doc"] < found.doc)
            self.start, self.doc, hashes = self.texts.windows(found.pick((rank["doc"] == found.doc) & rank["various"]))
            order, starts, self.member = groups(hashes)
            earliest = np.minimum.reduceat(self.doc[order], starts) if len(order) else self.doc
            self.windows = hashes[order][starts], earliest[:, None]

    def covered(self, reply: np.ndarray) -> np.ndarray:
        """Which of the block's bytes lie in a window that an earlier document has."""
        single = self.start[reply[self.member] < self.doc]
        size = len(self.texts.data) + 1
        opened = np.bincount(np.concatenate([self.copied.first, single]), minlength=size)
        closed = np.bincount(np.concatenate([self.copied.last, single]) + WINDOW, minlength=size)
        return np.cumsum(opened - closed)[:-1] > 0


def _searched(documents: DataFrame, block_bytes: int) -> Blocks:
    blocks = Blocks(documents, text_bytes(documents), block_bytes=block_bytes)

    def anchors(table: pa.Table, replies: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        keys = _Search(table, replies).anchors
        return keys, np.zeros((len(keys), 0), np.int64)

    blocks.ask(anchors, _is_shared, "bool", 0)
    blocks.ask(lambda table, replies: _Search(table, replies).stretches, _rank, _RANK, 2)
    blocks.ask(lambda table, replies: _Search(table, replies).windows, _earliest, "int64", 1)
    return blocks


def _kept(table: pa.Table, replies: list[np.ndarray]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """For each text: the bytes that stay, how many go, and in how many runs."""
    search = _Search(table, replies[:2])
    gone, offsets = search.covered(replies[2]), search.texts.offsets
    starts = gone.copy()
    starts[1:] &= ~gone[:-1]
    edges = offsets[:-1][offsets[:-1] < len(gone)]
    starts[edges] = gone[edges]
    removed, runs = (np.append(0, np.cumsum(x)) for x in (gone, starts))
    left = search.texts.data[~gone].tobytes()
    bounds = (offsets - removed[offsets]).tolist()
    return [left[a:b] for a, b in zip(bounds, bounds[1:])], np.diff(removed[offsets]), np.diff(runs[offsets])


def repeated_passage_digests(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """What each document (doc_id long, text) keeps without the bytes that an earlier one has too.

    A byte goes if it is in a run of WINDOW bytes of UTF-8 that also starts in a document with a
    smaller doc_id, whatever that one keeps itself. Returns doc_id, n_bytes, n_removed, n_spans (the
    maximal runs removed) and kept_sha256 (of the rest). A null text reads as empty. Rows that repeat
    a doc_id are one document; rows without an id come last and don't count against each other.
    """

    def work(table: pa.Table, replies: list[np.ndarray]) -> pa.Table:
        kept, removed, runs = _kept(table, replies)
        return pa.table({
            "doc_id": table["doc_id"], "n_bytes": pa.array(removed + [len(k) for k in kept], pa.int64()), "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(runs, pa.int64()), "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
        })

    blocks = _searched(documents.select("doc_id", "text"), block_bytes)
    return blocks.finish(work, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def deduplicate_passages(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All columns and rows of ``documents``, their texts without the passages that an earlier one has.

    A character of which some bytes go goes whole. A null text stays null.
    """
    names = documents.columns

    def work(table: pa.Table, replies: list[np.ndarray]) -> pa.Table:
        kept, removed, _ = _kept(table, replies)
        known = table["text"].is_valid().to_pylist()
        texts = [k.decode("utf-8", "ignore") if there else None for k, there in zip(kept, known)]
        return table.select(names).set_column(names.index("text"), "text", pa.array(texts, pa.string()))

    return _searched(documents, block_bytes).finish(work, documents.schema)
