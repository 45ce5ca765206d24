"""Threshold-scaled fingerprints: a text keeps every shingle hash below a fixed fraction of all.

Since the threshold is the same for every text, fingerprints of the parts of a corpus merge by
union, and a short text can be looked for in a far longer one: both keep the same hashes of what
they share. A short text, of which too few would remain to compare it, also keeps its least hashes
up to a fixed number; comparing then reads both fingerprints up to the hash where both are whole.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.llm.blocks import BLOCK_BYTES, text_bytes
from cardmart.llm.textbytes import Words, column_bytes, shingles, slices

SHINGLE_WORDS = 5
FRACTION = 1 / 8
LEAST_KEPT = 16
_CUT = np.uint64(int(FRACTION * 2**64))
_ALL = np.uint64(2**64 - 1)


def fingerprints(column: pa.Array) -> list[np.ndarray]:
    """The kept hashes of each text, distinct and in rising order. A text without words keeps none."""
    data, offsets = column_bytes(column)
    out: list[np.ndarray] = []
    for first, last in slices(offsets):
        words = Words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        hashes, at = shingles(words.hashes(), words.first, SHINGLE_WORDS)
        low = np.flatnonzero(hashes < _CUT)
        kept, bounds = hashes[low], np.searchsorted(low, at).tolist()
        for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
            some = np.unique(kept[a:b])
            if len(some) < LEAST_KEPT:
                some = np.unique(hashes[at[k] : at[k + 1]])[:LEAST_KEPT]
            out.append(some)
    return out


def _both_whole(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """Hashes of ``a``, of ``b`` and of both, up to where both fingerprints are whole.

    One of fewer than LEAST_KEPT hashes has all of its text's.
    """
    end = min(max(x[-1], _CUT) if len(x) >= LEAST_KEPT else _ALL for x in (a, b))
    a, b = a[: np.searchsorted(a, end, "right")], b[: np.searchsorted(b, end, "right")]
    return len(a), len(b), len(np.intersect1d(a, b, assume_unique=True))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of two texts' shingles that both have; 1 for two texts without words."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    in_a, in_b, shared = _both_whole(a, b)
    return shared / max(1, in_a + in_b - shared)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` has no words."""
    if not len(a) or not len(b):
        return float(not len(a))
    in_a, _, shared = _both_whole(a, b)
    return shared / max(1, in_a)


def written(fingerprint: np.ndarray) -> str:
    """A fingerprint as text: 16 hexadecimal digits a hash."""
    return fingerprint.astype(">u8").tobytes().hex()


def read(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u8").astype(np.uint64)


def fingerprint_documents(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every document; a null text reads as empty."""

    def work(batches):
        for batch in batches:
            prints = pa.array([written(f) for f in fingerprints(batch.column(1))], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["doc_id", "fingerprint"])

    return documents.select(key, text).mapInArrow(work, f"doc_id {documents.schema[key].dataType.simpleString()}, fingerprint string")


def _id_ranges(documents: DataFrame, count: int) -> DataFrame:
    """Documents by descending doc_id in ``count`` ranges of about as many rows, as ``range``. The first
    document of each range also goes, marked ``visits``, to the end of the range before it."""
    number = F.col("doc_id").cast("double")
    inner = sorted(set(documents.select(number.alias("n")).approxQuantile("n", [k / count for k in range(1, count)], 0.1 / count))) if count > 1 else []
    ranges = Bucketizer(splits=[-math.inf, *(inner or [0.0]), math.inf], inputCol="number", outputCol="range", handleInvalid="keep")
    dealt = ranges.transform(documents.select("doc_id", "text", number.alias("number"))).drop("number").withColumn("range", (-F.coalesce("range", F.lit(-1.0))).cast("int"))
    heads = dealt.groupBy("range").agg(F.max("doc_id").alias("head")).orderBy("range").collect()
    before = {row["head"]: heads[k - 1]["range"] for k, row in enumerate(heads)}
    if not before:
        return dealt.withColumn("visits", F.lit(False))
    names = dealt.sparkSession.createDataFrame([(h, r) for h, r in before.items()], "head long, earlier int")
    visitors = dealt.join(F.broadcast(names), dealt["doc_id"].eqNullSafe(names["head"])).select("doc_id", "text", F.col("earlier").alias("range"), F.lit(True).alias("visits"))
    return dealt.withColumn("visits", F.lit(False)).unionByName(visitors)


def compare_with_edits(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How well fingerprints tell an edited copy from another document, for every document.

    The edited copy has its last third of characters replaced by the start of the next document, by
    descending doc_id; after the last comes the first. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next: the likeness to the edited copy's
    fingerprint and to the next document's. A null text reads as empty; rows that repeat a doc_id
    follow each other by text; null ids come last.
    """

    def work(table: pa.Table) -> pa.Table:
        table = table.sort_by([("visits", "ascending"), ("doc_id", "descending"), ("text", "ascending")])
        n = len(table) - sum(table["visits"].to_pylist())
        table = table.slice(0, n + 1)
        texts = [t or "" for t in table["text"].to_pylist()]
        edited = [t[: len(t) - len(t) // 3] + following[: len(t) // 3] for t, following in zip(texts, texts[1:])][:n]
        own, changed = fingerprints(table["text"].combine_chunks()), fingerprints(pa.array(edited, pa.large_string()))
        return pa.table({
            "doc_id": table["doc_id"].slice(0, n), "n_chars": pa.array([len(t) for t in texts[:n]], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            "fingerprint": pa.array([written(f) for f in own[:n]], pa.string()),
            "edited_fingerprint": pa.array([written(f) for f in changed], pa.string()),
            "near_edited": pa.array([likeness(a, b) for a, b in zip(own, changed)], pa.float64()),
            "near_next": pa.array([likeness(a, b) for a, b in zip(own[:n], own[1:])], pa.float64()),
        })

    count = max(1, math.ceil(text_bytes(documents) / block_bytes))
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _id_ranges(documents, count).groupBy("range").applyInArrow(work, schema)
