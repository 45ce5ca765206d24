"""Text quality by the perplexity of an interpolated, modified Kneser-Ney model of trusted text.

The model predicts each byte from the ORDER - 1 before it. Trusted documents give the counts of runs
of ORDER bytes; shorter runs count by how many different bytes come before them; and what three
discounts take from the counts goes to the shorter run's probability. Runs are packed into integers,
so counts, histories and shorter runs meet in joins, sharded like any other, and no table passes the
driver. Documents, in blocks, ask for the probability of each distinct run they hold.

A document is kept if its perplexity is at most a quantile of that of its language's trusted ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.llm.blocks import BLOCK_BYTES, Blocks, shard_slices, text_bytes, to_planes
from cardmart.llm.textbytes import column_bytes, groups, mix, slices
from cardmart.session import ensure_checkpoint_dir

ORDER = 4
QUANTILE = 0.98
BROADCAST_BITMAPS = 8_192
_SPACE = 32


def byte_runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte, the run of ORDER bytes that ends there, as an integer; before a text lie spaces."""
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    runs = data.astype(np.int64)
    for k in range(1, ORDER):
        earlier = np.full(len(data), _SPACE, np.int64)
        earlier[k:] = data[: max(0, len(data) - k)]
        earlier[place < k] = _SPACE
        runs |= earlier << (8 * k)
    return runs


def _block_runs(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = column_bytes(texts)
    for a, b in slices(offsets):
        at = offsets[a : b + 1] - offsets[a]
        yield a, b, byte_runs(data[offsets[a] : offsets[b]], at), at


def run_counts(documents: DataFrame) -> DataFrame:
    """(run, n) of every run in documents (text, trusted): how often trusted ones have it, maybe never."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            trusted = batch.column(1).to_numpy(zero_copy_only=False)
            for a, b, runs, at in _block_runs(batch.column(0)):
                distinct, member = np.unique(runs, return_inverse=True)
                met = np.bincount(member[np.repeat(trusted[a:b], np.diff(at))], minlength=len(distinct))
                keys, member = np.unique(np.concatenate([keys, distinct]), return_inverse=True)
                counts = np.bincount(member, np.concatenate([counts, met]), len(keys)).astype(np.int64)
            if len(keys) > 2_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["run", "n"])
                keys, counts = keys[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["run", "n"])

    return documents.select("text", "trusted").mapInArrow(read, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """What runs met once, twice and more often give up, from how many runs are met one to four times."""
    if not n1 or not n2:
        return 0.5, 0.5, 0.5
    share = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3 if n3 else 0.5)
    return tuple(min(max(d, 0.1), k + 0.9) for k, d in enumerate(raw))


def _probabilities(wanted: DataFrame, counts: DataFrame, order: int) -> DataFrame:
    """(run, p): the probability of the last byte of each wanted run of ``order`` bytes after the others.

    ``counts`` has (run, n), n above 0, of the runs of this order.
    """
    if order == 0:
        return wanted.select("run", F.lit(1 / 256).alias("p"))
    shorter = F.col("run").bitwiseAND((1 << 8 * (order - 1)) - 1)
    lower = _probabilities(wanted.select(shorter.alias("run")).distinct(), counts.groupBy(shorter.alias("run")).agg(F.count(F.lit(1)).alias("n")), order - 1)
    met = [F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]
    once, twice, more = discounts(*counts.agg(*met).first())
    given: Column = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
    history = F.shiftright("run", 8)
    histories = counts.groupBy(history.alias("history")).agg(F.sum("n").alias("total"), F.sum(given).alias("free"))
    joined = (wanted.select("run", history.alias("history"), shorter.alias("shorter")).join(counts.select("run", "n"), "run", "left")
              .join(histories, "history", "left").join(lower.select(F.col("run").alias("shorter"), F.col("p").alias("lower")), "shorter"))
    own = F.coalesce((F.col("n") - given) / F.col("total"), F.lit(0.0))
    return joined.select("run", (own + F.coalesce(F.col("free") / F.col("total"), F.lit(1.0)) * F.col("lower")).alias("p"))


def run_probabilities(counts: DataFrame) -> DataFrame:
    """(run, p) of every run in ``counts`` (run, n)."""
    return _probabilities(counts.select("run"), counts.where("n > 0"), ORDER)


def perplexities(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, lang, trusted, perplexity) of every document (doc_id, text, lang, trusted boolean), per byte.

    A text without bytes has perplexity 1; a null text reads as empty.
    """
    size = text_bytes(documents)
    blocks = Blocks(documents.select("doc_id", "text", "lang", "trusted"), size, block_bytes=block_bytes)
    shards = blocks.count

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = mix(batch.column(0).to_numpy().view(np.uint64))
            order = np.argsort(keys)
            keys, bits = keys[order], -np.log2(batch.column(1).to_numpy()[order])
            cut = shard_slices(keys, shards)
            yield pa.RecordBatch.from_arrays([
                pa.array([s for s, _, _ in cut], pa.int32()), pa.array([-1] * len(cut), pa.int32()),
                pa.array([to_planes(keys[a:b]) for _, a, b in cut], pa.binary()), pa.array([to_planes(bits[a:b]) for _, a, b in cut], pa.binary()),
            ], ["shard", "block", "keys", "facts"])

    table = run_probabilities(run_counts(documents).checkpoint()).mapInArrow(send, "shard int, block int, keys binary, facts binary")

    def asked(documents: pa.Table) -> np.ndarray:
        parts = [np.unique(runs) for _, _, runs, _ in _block_runs(documents["text"])]
        return np.sort(mix(np.unique(np.concatenate([np.zeros(0, np.int64), *parts])).view(np.uint64)))

    def questions(documents: pa.Table, _: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        keys = asked(documents)
        return keys, np.full(len(keys), -1, np.int64)

    def answer(keys: np.ndarray, facts: np.ndarray) -> np.ndarray:
        order, starts, member = groups(keys)
        return np.maximum.reduceat(facts[order, 0], starts)[member].view(np.float64)

    def finish(documents: pa.Table, replies: list[np.ndarray]) -> pa.Table:
        keys, out = asked(documents), np.zeros(len(documents))
        for a, b, runs, at in _block_runs(documents["text"]):
            distinct, member = np.unique(runs, return_inverse=True)
            bits = np.append(0, np.cumsum(replies[0][np.searchsorted(keys, mix(distinct.view(np.uint64)))][member]))
            out[a:b] = (bits[at[1:]] - bits[at[:-1]]) / np.maximum(np.diff(at), 1)
        return documents.select(["doc_id", "lang", "trusted"]).append_column("perplexity", pa.array(np.exp2(out)))

    blocks.ask(questions, answer, "float64", 1, table)
    return blocks.finish(finish, documents.select("doc_id", "lang", "trusted", F.lit(0.0).alias("perplexity")).schema)


def mark_trusted(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """``documents`` with ``trusted``: whether their doc_id is among those of ``trusted`` (doc_id, none null).

    The ids travel as bitmaps of 32,768 neighbouring ids, 4 KB each. Up to BROADCAST_BITMAPS of them go to
    every task, so the texts stay where they are; more are joined like any table.
    """
    at = F.bitmap_bit_position("doc_id")
    bitmaps = trusted.groupBy(F.bitmap_bucket_number("doc_id").alias("__bucket")).agg(F.bitmap_construct_agg(at).alias("__bits"))
    few = trusted.select(F.bitmap_bucket_number("doc_id")).distinct().count() <= BROADCAST_BITMAPS
    byte = F.conv(F.hex(F.substring("__bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    met = F.getbit(byte, (at % 8).cast("int")) == 1
    keyed = documents.withColumn("__bucket", F.bitmap_bucket_number("doc_id"))
    joined = keyed.join(F.broadcast(bitmaps) if few else bitmaps, "__bucket", "left")
    return joined.select(*documents.columns, F.coalesce(met, F.lit(False)).alias("trusted"))


def judge_quality(documents: DataFrame, trusted: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """(doc_id, lang, perplexity, threshold, keep) of every document (doc_id, text, lang).

    ``trusted`` has the doc_id of documents known to be good; the model learns from all of them. The
    threshold is the ``quantile`` of the perplexity of all trusted documents of a language; a language
    without any, and a null one, takes that of all trusted documents. With none at all, every document is kept.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    trusted = trusted.select("doc_id").where("doc_id is not null").distinct()
    marked = mark_trusted(documents.select("doc_id", "text", "lang"), trusted)
    scored = perplexities(marked).drop("trusted").checkpoint()
    limit = F.percentile_approx("perplexity", quantile, 10_000).alias("threshold")
    good = scored.join(trusted, "doc_id", "left_semi")
    overall = good.agg(limit).first()[0]
    threshold = F.coalesce("threshold", F.lit(overall if overall is not None else float("inf")))
    return scored.join(good.groupBy("lang").agg(limit), "lang", "left").select("doc_id", "lang", "perplexity", threshold.alias("threshold"), (F.col("perplexity") <= threshold).alias("keep"))
