"""Removal of lines that repeat an earlier line, long ones also if a word differs.

Two lines within one inserted, dropped or replaced word become equal when each loses at most one
word. So each line emits hashed keys of itself and of all its versions with one word left out;
equal keys are joined; and what the keys say of the words left out settles whether the lines are
one word apart. The earliest line, by doc_id and place, stays.

So many keys for each word of a corpus would outweigh the text. But lines one word apart also agree
in their first or last half, so a first round keeps from the join every line that shares neither
half with another line. No pairs are listed: each key only learns the earliest line that has it.
Short lines take part in the first round with their whole words alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.llm.blocks import BLOCK_BYTES, Blocks, replied, text_bytes
from cardmart.llm.textbytes import SubstringHash, Words, column_bytes, groups, mix, slices

LEAST_WORDS = 8
_LAST = np.iinfo(np.int64).max
_PLACE = np.dtype([("doc", "<i8"), ("line", "<i8")])
_ODD = np.uint64(1)


class _Lines:
    """The lines with words of a block's texts, as runs of word hashes; ``long`` are those that may differ in one."""

    def __init__(self, documents: pa.Table, least_words: int) -> None:
        data, offsets = column_bytes(documents["text"])
        ids = documents["doc_id"].fill_null(_LAST).to_numpy()
        hashes, first, text, line = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], [], []
        words_before = 0
        for a, b in slices(offsets):
            part, cuts = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            starts = np.sort(np.concatenate([cuts[:-1], np.flatnonzero(part == 10) + 1]))
            words = Words(part, np.append(starts, len(part)))
            hashes.append(words.hashes())
            first.append(words.first[1:] + words_before)
            words_before += len(hashes[-1])
            # an empty text starts where the next one does, and has one empty line
            counts = np.add.reduceat(np.append(part == 10, False).astype(np.int64), cuts[:-1]) * (np.diff(cuts) > 0) + 1
            text.append(np.repeat(np.arange(a, b), counts))
            line.append(np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))
        self.sums = SubstringHash(np.concatenate(hashes))
        bounds = np.concatenate(first)
        self.text, self.line = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (text, line))
        self.counts = np.bincount(self.text, minlength=len(documents))
        filled = np.diff(bounds) > 0
        self.start, self.end, self.text, self.line = bounds[:-1][filled], bounds[1:][filled], self.text[filled], self.line[filled]
        self.long = np.flatnonzero(self.end - self.start >= least_words)
        self.doc = ids[self.text] if len(ids) else self.text
        self.whole = self.sums.of(self.start, self.end)

    def halves(self) -> tuple[np.ndarray, np.ndarray]:
        """(keys, line): the first and last half of each long line, as long as for itself and for a line one word shorter."""
        start, end = self.start[self.long], self.end[self.long]
        keys, lines, length = [], [], end - start
        for half in (length // 2, (length - 1) // 2):
            sized = half.astype(np.uint64)
            keys += [mix(self.sums.of(start, start + half) + sized), mix(self.sums.of(end - half, end) + sized * np.uint64(3))]
            lines += [self.long] * 2
        return np.concatenate(keys) | _ODD, np.concatenate(lines)

    def variants(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(keys, line) of these lines. Keys come in pairs that differ in the last bit: whole lines ask with the
        even one, lines that lost a word with the odd one. Replaced words have keys of their own, even ones."""
        start, end = self.start[some], self.end[some]
        length = end - start
        line = np.repeat(np.arange(len(some)), length)
        word = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        a, b = start[line], end[line]
        sums, down = self.sums.sums, self.sums.down
        without = (sums[a + word] - sums[a]) * down[a] + (sums[b] - sums[a + word + 1]) * down[a + 1]
        whole = (sums[end] - sums[start]) * down[start]
        replaced = mix(mix(without) + word.astype(np.uint64) + _ODD) & ~_ODD
        return np.concatenate([mix(whole) & ~_ODD, mix(without) | _ODD, replaced]), some[np.concatenate([np.arange(len(some)), line, line])]


def _earliest(keys: np.ndarray, doc: np.ndarray, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in rising order, and the index of each key's entry that comes first by doc and line."""
    order = np.lexsort((line, doc, keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    return keys[order][new], order[new]


def _first_round(lines: _Lines) -> tuple[np.ndarray, np.ndarray]:
    """Whole lines, with their earliest place in the block, and halves, with the least and greatest line that has them."""
    whole, at = _earliest(lines.whole & ~_ODD, lines.doc, lines.line)
    halves, owner = lines.halves()
    order, starts, _ = groups(halves)
    values = lines.whole[owner].view(np.int64)[order]
    ends = np.stack([np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)], axis=1) if len(values) else np.zeros((0, 2), np.int64)
    keys = np.concatenate([whole, halves[order][starts]])
    facts = np.concatenate([np.stack([lines.doc[at], lines.line[at]], axis=1), ends])
    order = np.argsort(keys)
    return keys[order], facts[order]


def _first_answer(keys: np.ndarray, facts: np.ndarray) -> np.ndarray:
    """For a whole line: whether this is its earliest place. For a half: whether different lines have it."""
    order, starts, member = groups(keys)
    out = np.zeros(len(keys), bool)
    _, first = _earliest(keys, facts[:, 0], facts[:, 1])
    out[:] = (facts == facts[first][member]).all(axis=1)
    various = (np.minimum.reduceat(facts[order, 0], starts) != np.maximum.reduceat(facts[order, 1], starts))[member]
    return np.where(keys & _ODD, various, out)


def _open(lines: _Lines, reply: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(whether each line is the first of its equals, the lines among those that may be near another)."""
    asked, _ = _first_round(lines)
    whole = lines.whole & ~_ODD
    distinct, at = _earliest(whole, lines.doc, lines.line)
    earliest = at[np.searchsorted(distinct, whole)]
    first = (lines.doc == lines.doc[earliest]) & (lines.line == lines.line[earliest]) & replied(asked, reply, whole).astype(bool)
    halves, owner = lines.halves()
    near = np.zeros(len(whole), bool)
    near[owner[replied(asked, reply, halves).astype(bool)]] = True
    return first, np.flatnonzero(first & near)


def _second_round(lines: _Lines, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, owner = lines.variants(some)
    distinct, at = _earliest(keys, lines.doc[owner], lines.line[owner])
    return distinct, np.stack([lines.doc[owner[at]], lines.line[owner[at]]], axis=1)


def _second_answer(keys: np.ndarray, facts: np.ndarray) -> np.ndarray:
    """The earliest line that is one word at most from those that ask with this key."""
    out = np.empty(len(keys), _PLACE)
    even, at = _earliest(keys, facts[:, 0], facts[:, 1])
    pair = even ^ _ODD
    place = np.minimum(np.searchsorted(even, pair), len(even) - 1)
    partner = np.where(even[place] == pair, at[place], -1)
    member = np.searchsorted(even, keys)
    best, other = facts[at][member], partner[member]
    # two lines that each lost some word needn't be near: those hear only of whole lines
    odd = (keys & _ODD).astype(bool)
    best[odd] = _LAST
    told = np.where((other >= 0)[:, None], facts[other], _LAST)
    sooner = (told[:, 0] < best[:, 0]) | (told[:, 0] == best[:, 0]) & (told[:, 1] < best[:, 1])
    best[sooner] = told[sooner]
    out["doc"], out["line"] = best[:, 0], best[:, 1]
    return out


def deduplicate_lines(documents: DataFrame, least_words: int = LEAST_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents (doc_id long, text, any more columns) without lines that repeat an earlier one.

    Lines count as repeats if their words, split at white space and with A-Z in lower case, are equal.
    Lines of ``least_words`` words or more may differ in one inserted, dropped or replaced word; one word
    would be much of a shorter line. Lines without words stay. Every document stays, though its text may be empty. Columns
    ``lines`` and ``removed_lines`` are added, in place of any with these names. A null text stays
    null. Rows that repeat a doc_id are one document to others and don't remove each other's lines;
    rows without an id come last.
    """
    documents = documents.drop("lines", "removed_lines")
    blocks = Blocks(documents, text_bytes(documents), block_bytes=block_bytes)
    blocks.ask(lambda table, _: _first_round(_Lines(table, least_words)), _first_answer, "bool", 2)

    def variants(table: pa.Table, replies: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        lines = _Lines(table, least_words)
        return _second_round(lines, _open(lines, replies[0])[1])

    blocks.ask(variants, _second_answer, _PLACE, 2)
    names = documents.columns

    def finish(table: pa.Table, replies: list[np.ndarray]) -> pa.Table:
        lines = _Lines(table, least_words)
        first, some = _open(lines, replies[0])
        gone = ~first
        keys, owner = lines.variants(some)
        asked = _second_round(lines, some)[0]
        if len(keys):
            told = replied(asked, replies[1], keys)
            sooner = (told["doc"] < lines.doc[owner]) | (told["doc"] == lines.doc[owner]) & (told["line"] < lines.line[owner])
            gone[owner[sooner]] = True
        removed = np.bincount(lines.text[gone], minlength=len(table))
        texts = table["text"].to_pylist()
        for text in np.flatnonzero(removed):
            a, b = np.searchsorted(lines.text, (text, text + 1))
            drop = set(lines.line[a:b][gone[a:b]].tolist())
            texts[text] = "\n".join(x for k, x in enumerate(texts[text].split("\n")) if k not in drop)
        out = table.select(names).set_column(names.index("text"), "text", pa.array(texts, pa.string()))
        return out.append_column("lines", pa.array(lines.counts, pa.int64())).append_column("removed_lines", pa.array(removed, pa.int64()))

    schema = documents.withColumns({"lines": F.lit(0).cast("long"), "removed_lines": F.lit(0).cast("long")}).schema
    return blocks.finish(finish, schema)
