"""Packing of tokenised examples into training sequences under several limits at once.

A sequence may hold only so many tokens, so many segments and so many loss-bearing tokens. This
is vector bin packing: into the open sequence goes the example whose needs point most nearly the
way of the room that is left (the largest dot product, each limit counting as one), so that no
limit runs out long before the others.

Each partition packs its own examples, keeping a pool of a fixed size to choose from. Documents
may be cut: when nothing fits any more, the head of one document fills the sequence exactly. What
a partition has left at its end goes to sequences whose lengths are powers of two, which need no
padding either.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.llm.bytepair import ColumnEncoder, encode_column, merge_list

POOL = 128
END_OF_DOCUMENT = 1


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


def fill(tokens: np.ndarray, loss: np.ndarray, limits: Limits, cut: bool) -> list[tuple[int, int]]:
    """(index, tokens taken) of the examples of one sequence, in their order in it.

    With ``cut``, the last may be taken in part; its taken tokens then all count as loss-bearing.
    An example that exceeds a limit by itself and can't be cut gets a sequence of its own.
    """
    room = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.float64)
    whole = room.copy()
    free, taken = np.ones(len(tokens), bool), []
    while room[0] >= 1 and room[1] >= 1:
        fits = free & (tokens <= room[0]) & (loss <= room[2])
        if fits.any():
            worth = tokens * (room[0] / whole[0] ** 2) + loss * (room[2] / whole[2] ** 2)
            best = int(np.argmax(np.where(fits, worth, -1.0)))
            taken.append((best, int(tokens[best])))
            room -= (tokens[best], 1, loss[best])
            free[best] = False
            continue
        if cut and free.any() and min(room[0], room[2]) >= 1:
            best = int(np.argmax(np.where(free, tokens, -1)))
            taken.append((best, int(min(room[0], room[2], tokens[best]))))
        break
    return taken or [(0, int(tokens[0]))]


@functools.lru_cache(maxsize=2)
def library_encoder(path: str) -> ColumnEncoder:
    """An encoder that leaves the merging of distinct pieces to the tiktoken library."""
    import tiktoken

    known = merge_list(path)
    # that library takes a merge's rank as its result's id, so ranks are turned into the file's ids afterwards
    order = [*known.byte_ids, *dict.fromkeys(merged for _, merged in sorted(known.merges.values()))]
    ranks = {known.strings[number]: rank for rank, number in enumerate(order)}
    library = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode_pieces(pieces: list[bytes]) -> list[list[int]]:
        return [[order[rank] for rank in library.encode_ordinary(piece.decode())] for piece in pieces]

    return ColumnEncoder(known.special, encode_pieces)


class _Pool:
    """Documents, or what is left of them, that wait for a sequence."""

    def __init__(self, limits: Limits, partition: int) -> None:
        self.limits, self.next, self.waiting, self.rows = limits, partition << 33, [], []

    def _write(self, parts: list[tuple[int, int]]) -> None:
        at = 0
        for index, taken in parts:
            key, ids, start = self.waiting[index]
            part = ids[start : start + taken]
            self.rows.append((key, start, taken, zlib.crc32(part.tobytes()), len(ids), self.next, at))
            self.waiting[index] = (key, ids, start + taken)
            at += taken
        self.next += 1
        self.waiting = [w for w in self.waiting if w[2] < len(w[1])]

    def add(self, key: object, ids: np.ndarray) -> None:
        self.waiting.append((key, ids, 0))
        full = min(self.limits.tokens, self.limits.loss_tokens)
        while len(ids) - self.waiting[-1][2] >= full:
            self._write([(len(self.waiting) - 1, full)])
            if not self.waiting or self.waiting[-1][1] is not ids:
                break

    def pack(self, down_to: int) -> None:
        while len(self.waiting) > down_to:
            left = np.array([len(ids) - start for _, ids, start in self.waiting])
            if down_to == 0 and left.sum() < self.limits.tokens:
                return self._finish()
            self._write(fill(left, left, self.limits, cut=True))

    def _finish(self) -> None:
        while self.waiting:
            left = [len(ids) - start for _, ids, start in self.waiting]
            room = 1 << (min(sum(left), self.limits.loss_tokens).bit_length() - 1)
            parts = []
            for index, n in enumerate(left[: self.limits.segments]):
                if room:
                    parts.append((index, min(n, room)))
                    room -= parts[-1][1]
            self._write(parts)

    def batch(self) -> pa.RecordBatch:
        columns, self.rows = list(zip(*self.rows)) or [()] * 7, []
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def pack_documents(documents: DataFrame, tokenizer: str, limits: Limits = Limits()) -> DataFrame:
    """Cut and pack every document (doc_id long, text) into sequences of ``limits``.

    A document's ids are those of its text and then END_OF_DOCUMENT; a null text reads as empty.
    Returns a row a piece: doc_id, start and length in the document's ids, ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers), doc_tokens, sequence_id, and offset in the sequence.
    Repeated rows are packed as often as they come. Every token of a document bears loss.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pool = library_encoder(tokenizer), None
        for batch in batches:
            if not len(batch):
                continue
            pool = pool or _Pool(limits, batch.column(2)[0].as_py())
            keys = batch.column(0).to_pylist()
            for first, _, ids, at in encode_column(batch.column(1), encoder):
                for k, (a, b) in enumerate(zip(at.tolist(), at[1:].tolist())):
                    pool.add(keys[first + k], np.append(ids[a:b], END_OF_DOCUMENT).astype("<u4"))
                    if len(pool.waiting) >= 2 * POOL:
                        pool.pack(POOL)
            yield pool.batch()
        if pool:
            pool.pack(0)
            yield pool.batch()

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return documents.select("doc_id", "text", F.spark_partition_id()).mapInArrow(work, schema)


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Pack whole instruction examples (example_id long, n_tokens, n_loss) without cutting any.

    Returns example_id, n_tokens, n_loss, sequence_id and offset. Null counts read as 0. An example
    that exceeds a limit by itself gets a sequence of its own.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool, sequence = np.zeros((0, 3), np.int64), 0
        known: list[object] = []

        def pack(down_to: int) -> pa.RecordBatch:
            nonlocal pool, sequence
            rows = []
            while len(pool) > down_to:
                at, taken = 0, fill(pool[:, 1], pool[:, 2], limits, cut=False)
                for index, n in taken:
                    rows.append((known[pool[index, 0]], n, int(pool[index, 2]), sequence, at))
                    at += n
                pool, sequence = np.delete(pool, [i for i, _ in taken], axis=0), sequence + 1
            columns = list(zip(*rows)) or [()] * 5
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["example_id", "n_tokens", "n_loss", "sequence_id", "offset"])

        for batch in batches:
            if not len(batch):
                continue
            sequence = sequence or batch.column(3)[0].as_py() << 33
            for first in range(0, len(batch), POOL):
                part = batch.slice(first, POOL)
                number = np.arange(len(known), len(known) + len(part))
                known.extend(part.column(0).to_pylist())
                pool = np.concatenate([pool, np.stack([number, part.column(1).to_numpy(), part.column(2).to_numpy()], axis=1)])
                yield pack(POOL)
        yield pack(0)

    counts = [F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(c) for c in ("n_tokens", "n_loss")]
    schema = "example_id long, n_tokens long, n_loss long, sequence_id long, offset long"
    return examples.select(F.col("example_id").cast("long"), *counts, F.spark_partition_id()).mapInArrow(work, schema)
