"""Stretches of text that repeat themselves with a fixed period, found by words.

A run is a stretch whose words recur ``period`` words later, at least LEAST_ROUNDS times round, and that
no neighbouring word prolongs. Every run has a repeated unit that is a Lyndon word: the least of its
rotations, in one of two opposite orders of the words. So the longest Lyndon word from each word on
gives all candidates. Each is extended in both directions by longest common extensions, which take
constant time: Ukkonen's suffix trees of the text and of its reversal are walked once, and the common
extension of two suffixes is the least depth between their leaves.

Building trees is slow here, so they are built only for those parts of a text that can hold a run. In a
run every word but the first few has come up within the last ``period`` words, and that is quickly seen.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardmart.llm.textbytes import Words, column_bytes, groups, mix, slices

LEAST_ROUNDS, LEAST_WORDS = 4, 6
_NONE = np.zeros((0, 3), np.int64)


class SuffixTree:
    """The suffix tree of a sequence of positive numbers, which an added 0 ends."""

    def __init__(self, symbols: list[int]) -> None:
        text = [*symbols, 0]
        self.size = size = len(text)
        self.width = width = max(text) + 1
        self.go: dict[int, int] = {}
        # nodes in order of creation; a leaf's edge reaches the end of the text
        self.start, self.end, self.link, self.leaf = [0], [0], [0], [-1]
        go, start, end, link, leaf = self.go, self.start, self.end, self.link, self.leaf
        node = edge = length = leaves = 0
        for at, symbol in enumerate(text):
            waiting = 0  # an inner node whose suffix link is still unknown
            while leaves <= at:
                if not length:
                    edge = at
                key = node * width + text[edge]
                child = go.get(key)
                if child is None:
                    go[key] = len(start)
                    start.append(at)
                    end.append(size)
                    link.append(0)
                    leaf.append(leaves)
                    if waiting:
                        link[waiting] = node
                        waiting = 0
                else:
                    first = start[child]
                    along = end[child] - first
                    if length >= along:
                        edge += along
                        length -= along
                        node = child
                        continue
                    if text[first + length] == symbol:
                        length += 1
                        if waiting:
                            link[waiting] = node
                        break
                    inner = len(start)
                    go[key] = inner
                    go[inner * width + text[first + length]] = child
                    go[inner * width + symbol] = inner + 1
                    start += (first, at)
                    end += (first + length, size)
                    link += (0, 0)
                    leaf += (-1, leaves)
                    start[child] = first + length
                    if waiting:
                        link[waiting] = inner
                    waiting = inner
                leaves += 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = leaves

    def _children(self) -> tuple[list[int], list[int]]:
        """All nodes but the root by parent and first word, and where each parent's begin."""
        keys = np.fromiter(self.go.keys(), np.int64, len(self.go))
        nodes = np.fromiter(self.go.values(), np.int64, len(self.go))
        order = np.argsort(keys)
        return nodes[order].tolist(), np.searchsorted(keys[order] // self.width, np.arange(len(self.start) + 1)).tolist()

    def tour(self, both: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """(leaves in order, depth of the node between each and the one before, leaves in the opposite order).

        In the opposite order of words, too, a text comes before those that it begins.
        """
        children, begin = self._children()
        start, end, leaf = self.start, self.end, self.leaf
        order, between = [], []
        stack, turn = [(0, 0, 0)], 0
        while stack:
            node, above, turned = stack.pop()
            if turned:
                turn = above
            suffix = leaf[node]
            if suffix >= 0:
                order.append(suffix)
                between.append(turn)
                continue
            depth = above + end[node] - start[node]
            own = children[begin[node] : begin[node + 1]]
            stack += [(child, depth, 1) for child in own[:0:-1]]
            stack.append((own[0], depth, 0))
        opposite = None
        if both:
            opposite, nodes = [], [0]
            while nodes:
                node = nodes.pop()
                if leaf[node] >= 0:
                    opposite.append(leaf[node])
                    continue
                own = children[begin[node] : begin[node + 1]]
                # the end of the text, a leaf whose edge is the added 0 alone, stays first
                if start[own[0]] == self.size - 1:
                    nodes += own[1:]
                    nodes.append(own[0])
                else:
                    nodes += own
            opposite = np.array(opposite)
        return np.array(order), np.array(between), opposite


class Extensions:
    """How far any two suffixes agree, from the depths between neighbouring leaves of a tour."""

    def __init__(self, order: np.ndarray, between: np.ndarray) -> None:
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        levels = [between.astype(np.int32)]
        while 2 << (len(levels) - 1) <= len(between):
            half = 1 << (len(levels) - 1)
            longer = levels[-1].copy()
            longer[:-half] = np.minimum(levels[-1][:-half], levels[-1][half:])
            levels.append(longer)
        self.least = np.array(levels)

    def of(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """The number of words that the different suffixes from ``one`` and ``other`` on have in common."""
        a, b = self.rank[one], self.rank[other]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        return np.minimum(self.least[level, low], self.least[level, high - (1 << level)])


def _next_smaller(order: np.ndarray) -> np.ndarray:
    """For each suffix, the next one that comes before it in ``order``: its longest Lyndon word ends there."""
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    ranks, after = rank.tolist(), [0] * len(order)
    open_ones: list[int] = []
    for k, r in enumerate(ranks):
        while open_ones and ranks[open_ones[-1]] > r:
            after[open_ones.pop()] = k
        open_ones.append(k)
    return np.array(after[:-1], np.int64)


def runs_of(words: np.ndarray) -> np.ndarray:
    """(start, length, period) of all runs of a sequence, by start and then period."""
    n = len(words)
    if n < LEAST_WORDS:
        return _NONE
    symbols = np.unique(words, return_inverse=True)[1] + 1
    order, between, opposite = SuffixTree(symbols.tolist()).tour(True)
    start = np.tile(np.arange(n), 2)
    end = np.concatenate([_next_smaller(order), _next_smaller(opposite)])
    ahead = Extensions(order, between).of(start, end)
    back = Extensions(*SuffixTree(symbols[::-1].tolist()).tour(False)[:2])
    # position k is n - 1 - k in the reversal, and what comes before 0 is its end
    behind = back.of(n - start, n - end)
    found = np.stack([start - behind, end + ahead - start + behind, end - start], axis=1)
    found = found[found[:, 1] >= np.maximum(LEAST_WORDS, LEAST_ROUNDS * found[:, 2])]
    return np.unique(found[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]] if len(found) else _NONE


def _parts_with_runs(words: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """Parts [start, end) of some texts' words outside which no run lies, each within one text.

    A run of period p has (LEAST_ROUNDS - 1) p words in a row that came up within the last p. Periods are
    tried by powers of two, and a part holds the word before and after its runs.
    """
    if not len(words):
        return []
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order, starts, _ = groups(words ^ mix(text.astype(np.uint64) + np.uint64(1)))
    since = np.full(len(words), len(words) + 1)
    since[order[1:]] = np.diff(order)
    since[order[starts]] = len(words) + 1
    found, most = [], 1
    while (LEAST_ROUNDS - 1) * (most // 2 + 1) <= int(np.diff(first).max()):
        near = np.zeros(len(words) + 2, np.int8)
        near[1:-1] = since <= most
        turns = np.diff(near)
        low, high = np.flatnonzero(turns > 0), np.flatnonzero(turns < 0)
        long = high - low >= max(LEAST_WORDS - most, (LEAST_ROUNDS - 1) * (most // 2 + 1))
        low, high = low[long], high[long]
        found.append(np.stack([np.maximum(low - most - 1, first[text[low]]), np.minimum(high + 1, first[text[low] + 1])], axis=1))
        most *= 2
    merged: list[tuple[int, int]] = []
    for low, high in sorted(map(tuple, np.concatenate(found).tolist())) if found else []:
        if merged and low < merged[-1][1] and text[low] == text[merged[-1][0]]:
            merged[-1] = merged[-1][0], max(high, merged[-1][1])
        else:
            merged.append((low, high))
    return merged


def text_runs(words: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """The runs of each text; ``words`` are hashes, ``first`` the index of each text's first word."""
    found: list[list[np.ndarray]] = [[] for _ in range(len(first) - 1)]
    for low, high in _parts_with_runs(words, first):
        text = int(np.searchsorted(first, low, "right")) - 1
        found[text].append(runs_of(words[low:high]) + [low - first[text], 0, 0])
    return [np.concatenate(f) if f else _NONE for f in found]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those that a run repeats."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [w for w, repeats in zip(words, np.cumsum(change).tolist()) if not repeats]
    return b" ".join(words)


_SCHEMA = "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"


def periodic_runs(documents: DataFrame) -> DataFrame:
    """What repeats itself in every document, as one row for each.

    Returns doc_id, n_runs, the longest run's start (in words), length, period and exponent_milli (a
    thousand times length by period, rounded down), runs_sha256 (over all runs as lines
    ``start,length,period``) and collapsed_sha256 (over the words that are left when each run keeps its
    first period only, joined by spaces). Of runs of equal length the first counts, then the one of the
    shorter period; without a run these four are null. Words are what ASCII white space separates, and
    equal if all their bytes are. A null text has none. Repeated rows and null ids stay as they are.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            for a, b in slices(offsets):
                part, cuts = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                words = Words(part, cuts, lower=False)
                raw, rows = part.tobytes(), []
                for runs, low, high in zip(text_runs(words.hashes(), words.first), cuts.tolist(), cuts[1:].tolist()):
                    longest = [None] * 4
                    if len(runs):
                        at, length, period = runs[np.lexsort((runs[:, 2], runs[:, 0], -runs[:, 1]))[0]].tolist()
                        longest = [at, length, period, 1000 * length // period]
                    listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs.tolist())
                    rows.append((len(runs), *longest, hashlib.sha256(listed.encode()).hexdigest(),
                                 hashlib.sha256(_collapsed(raw[low:high].split(), runs)).hexdigest()))
                columns = [pa.array(c, pa.int64() if k < 5 else pa.string()) for k, c in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *columns], ["doc_id", *[c.split()[0] for c in _SCHEMA.split(", ")]])

    return documents.select("doc_id", "text").mapInArrow(work, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {_SCHEMA}")
