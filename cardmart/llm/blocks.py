"""Blocks of documents that put questions to a corpus-wide table split into shards.

Many corpus jobs need, for every document, a fact about each of its pieces that only the
whole corpus knows: how often a word occurs, or which document had a passage first. One row
a piece would make the shuffle many times larger than the text. Here documents are dealt
into blocks of a bounded size, each block names every distinct piece once, as a sorted array
of 64-bit keys cut into shards, and each shard sends back one value a key, in the same order.
A piece that half of the corpus holds is one key a block, so no shard gets more than its share.

The text is shuffled once, however many rounds of questions are put: all rounds read the same
exchange.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
_ASKED = "shard int, block int, keys binary, facts binary"
_REPLIES = "block int, round int, shard int, reply binary"

Questions = Callable[[pa.Table, list[np.ndarray]], tuple[np.ndarray, np.ndarray]]
Answer = Callable[[np.ndarray, np.ndarray], np.ndarray]


def to_planes(values: np.ndarray) -> bytes:
    """An array's bytes, first those of all values, then all second ones, and so on: compression finds what
    small numbers and sorted keys have in common."""
    return np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(values.size, values.itemsize).T).tobytes()


def from_planes(raw: bytes, dtype: np.dtype | type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T).reshape(-1).view(dtype)


def text_bytes(documents: DataFrame, text: str = "text") -> int:
    """UTF-8 bytes of all texts together."""
    return documents.agg(F.sum(F.octet_length(text))).first()[0] or 0


def shard_slices(keys: np.ndarray, shards: int) -> list[tuple[int, int, int]]:
    """(shard, first, last) of each shard that has some of these sorted 64-bit keys."""
    bounds = np.array([(s << 64) // shards for s in range(1, shards)], np.uint64)
    cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
    return [(s, a, b) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]


class Blocks:
    """Documents in blocks, with the replies to the questions put so far.

    ``questions(documents, replies)`` returns a block's keys in rising order, as few as it can,
    and an array of int64 facts, one row a key. ``answer(keys, facts)`` gets all that reached one
    shard, and returns one value for each entry.
    """

    def __init__(self, documents: DataFrame, size: int, key: str = "doc_id", block_bytes: int = BLOCK_BYTES) -> None:
        self.count = max(1, math.ceil(size / block_bytes))
        self.name = "block"
        while self.name in documents.columns:
            self.name += "_"
        self.documents = documents.withColumn(self.name, F.pmod(F.xxhash64(key), F.lit(self.count)).cast("int"))
        self.replies: DataFrame | None = None
        self.rounds: list[np.dtype] = []

    def _each(self, work: Callable[[pa.Table, list[np.ndarray]], pa.Table], schema: str) -> DataFrame:
        by_block = self.documents.groupBy(self.name)
        if self.replies is None:
            return by_block.applyInArrow(lambda table: work(table, []), schema)
        dtypes = list(self.rounds)

        def with_replies(table: pa.Table, sent: pa.Table) -> pa.Table:
            sent = sent.sort_by([("round", "ascending"), ("shard", "ascending")])
            rounds = sent["round"].to_numpy()
            parts = sent["reply"].to_pylist()
            return work(table, [np.concatenate([np.zeros(0, dtype), *(from_planes(p, dtype) for p, r in zip(parts, rounds) if r == k)]) for k, dtype in enumerate(dtypes)])

        return by_block.cogroup(self.replies.groupBy("block")).applyInArrow(with_replies, schema)

    def ask(self, questions: Questions, answer: Answer, dtype: str, width: int = 1, table: DataFrame | None = None) -> None:
        """Put one round of questions. ``width``: facts a key; ``table``: further entries in the form of questions, of block -1,
        with keys and facts as ``to_planes`` gives them."""
        shards, number, name = self.count, len(self.rounds), self.name

        def put(documents: pa.Table, replies: list[np.ndarray]) -> pa.Table:
            keys, facts = questions(documents, replies)
            facts = np.ascontiguousarray(facts, np.int64).reshape(len(keys), width)
            cut = shard_slices(keys, shards)
            block = documents[name][0].as_py() if len(documents) else -1
            return pa.table({
                "shard": pa.array([s for s, _, _ in cut], pa.int32()),
                "block": pa.array([block] * len(cut), pa.int32()),
                "keys": pa.array([to_planes(keys[a:b]) for _, a, b in cut], pa.binary()),
                "facts": pa.array([to_planes(facts[a:b].T) for _, a, b in cut], pa.binary()),
            })

        def reply(asked: pa.Table) -> pa.Table:
            keys = [from_planes(x, np.uint64) for x in asked["keys"].to_pylist()]
            facts = [from_planes(x, np.int64).reshape(width, len(k)).T for x, k in zip(asked["facts"].to_pylist(), keys)]
            said = np.asarray(answer(np.concatenate(keys), np.concatenate(facts)), dtype)
            ends = np.cumsum([len(k) for k in keys])
            rows = [(b, to_planes(said[e - len(k) : e])) for b, k, e in zip(asked["block"].to_pylist(), keys, ends) if b >= 0]
            return pa.table({
                "block": pa.array([b for b, _ in rows], pa.int32()),
                "round": pa.array([number] * len(rows), pa.int32()),
                "shard": pa.array([asked["shard"][0].as_py()] * len(rows), pa.int32()),
                "reply": pa.array([x for _, x in rows], pa.binary()),
            })

        asked = self._each(put, _ASKED)
        asked = asked if table is None else asked.unionByName(table)
        replies = asked.groupBy("shard").applyInArrow(reply, _REPLIES)
        self.replies = replies if self.replies is None else self.replies.unionByName(replies)
        self.rounds.append(np.dtype(dtype))

    def finish(self, work: Callable[[pa.Table, list[np.ndarray]], pa.Table], schema: str) -> DataFrame:
        """Rows that each block makes from its documents and all replies."""
        return self._each(work, schema)


def replied(asked: np.ndarray, reply: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The reply to each of ``keys``, all of which are among the distinct keys ``asked``."""
    return reply[np.searchsorted(asked, keys)]
