"""Exact nearest neighbours of many queries by a blocked matrix product in 8-bit numbers.

Vectors are scaled to integers of -127 to 127, each with the exact length of its rounding error.
A tile of queries times a tile of candidates, in integers, then gives every distance within a known
bound: only candidates that could still be among a query's nearest are computed again from the
original vectors. Each tile keeps that many, and the short lists are merged by heaps.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE = 4096
QUERY_TILE = 1024
TILES_IN_GROUP = 4


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(integers, scale, error) by vector: vector = integers * scale, but for a remainder of length ``error``."""
    scale = np.maximum(np.abs(vectors).max(axis=1, initial=0.0) / 127, 1e-300)
    whole = np.rint(vectors / scale[:, None])
    error = np.sqrt(((vectors - whole * scale[:, None]) ** 2).sum(axis=1))
    return whole.astype(np.int8), scale, error * (1 + 1e-9) + 1e-12


def tile_neighbours(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
    """For each query its ``k`` nearest of these vectors but itself, as (distance, id) in rising order."""
    q, q_scale, q_error = quantised(queries)
    v, v_scale, v_error = quantised(vectors)
    # sums of up to 1,000 products of two 8-bit numbers are exact in 32-bit floats, whose product is far faster
    exact = np.float32 if q.shape[1] <= 1000 else np.float64
    product = (q.astype(exact) @ v.astype(exact).T).astype(np.float64) * q_scale[:, None] * v_scale
    lengths = [(w.astype(np.float64) ** 2).sum(axis=1) * s**2 for w, s in ((q, q_scale), (v, v_scale))]
    rough = np.sqrt(np.maximum(lengths[0][:, None] + lengths[1] - 2 * product, 0))
    slack = q_error[:, None] + v_error + 1e-7 * (np.sqrt(lengths[0])[:, None] + np.sqrt(lengths[1]))
    own = query_ids[:, None] == ids
    at_most = np.where(own, np.inf, rough + slack)
    bound = np.partition(at_most, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(queries), np.inf)
    near = (rough - slack <= bound[:, None]) & ~own
    out = []
    for row, some in enumerate(near):
        some = np.flatnonzero(some)
        distance = np.sqrt(((vectors[some] - queries[row]) ** 2).sum(axis=1))
        out.append(heapq.nsmallest(k, zip(distance.tolist(), ids[some].tolist())))
    return out


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has only finite components, not all 0, as doubles."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), values.alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def _tiles(rows: DataFrame, count: int, name: str) -> DataFrame:
    """Rows gathered into ``count`` tiles for each dimension, by a hash of their ids."""

    def gather(table: pa.Table) -> pa.Table:
        vectors = np.array(table["embedding"].combine_chunks().flatten(), np.float64)
        return pa.table({"dimension": pa.array([table["dimension"][0].as_py()], pa.int32()), name: pa.array([table["tile"][0].as_py()], pa.int32()),
                         f"{name}_ids": pa.array([np.array(table["vec_id"], np.int64).tobytes()], pa.binary()), f"{name}_vectors": pa.array([vectors.tobytes()], pa.binary())})

    dealt = rows.select("vec_id", "embedding", F.size("embedding").alias("dimension"), F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias("tile"))
    return dealt.groupBy("dimension", "tile").applyInArrow(gather, f"dimension int, {name} int, {name}_ids binary, {name}_vectors binary")


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 10, tile: int = TILE, query_tile: int = QUERY_TILE) -> DataFrame:
    """The ``k`` candidates of least Euclidean distance to each query, but the query's own id.

    Both tables have vec_id and embedding (an array of numbers). Returns query_id, rank from 1,
    vec_id and score, the distance in double precision; ties go to the smaller vec_id. Vectors that
    are null, all 0, or hold null or non-finite components take no part, nor do candidates of another
    dimension than the query's. With fewer candidates than ``k``, all are returned.
    """
    queries, candidates = _usable(queries), _usable(candidates)
    count = max(1, -(-candidates.count() // tile))
    # every query tile goes to every group of candidate tiles, and meets each tile there once
    spread = max(1, count // TILES_IN_GROUP)
    left = _tiles(queries, max(1, -(-queries.count() // query_tile)), "query").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    right = _tiles(candidates, count, "candidate").withColumn("part", F.col("candidate") % spread)
    pairs = left.join(right, ["dimension", "part"])

    def products(batches):
        for batch in batches:
            for row in batch.to_pylist():
                d = row["dimension"]
                ids = {n: np.frombuffer(row[f"{n}_ids"], np.int64) for n in ("query", "candidate")}
                vectors = {n: np.frombuffer(row[f"{n}_vectors"], np.float64).reshape(-1, d) for n in ("query", "candidate")}
                found = tile_neighbours(vectors["query"], ids["query"], vectors["candidate"], ids["candidate"], k)
                rows = [(q, v, s) for q, near in zip(ids["query"].tolist(), found) for s, v in near]
                q, v, s = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(q, pa.int64()), pa.array(v, pa.int64()), pa.array(s, pa.float64())], ["query_id", "vec_id", "score"])

    def merge(table: pa.Table) -> pa.Table:
        best = heapq.nsmallest(k, set(zip(table["score"].to_pylist(), table["vec_id"].to_pylist())))
        return pa.table({"query_id": table["query_id"].slice(0, 1).combine_chunks().take(pa.array([0] * len(best), pa.int32())), "rank": pa.array(range(1, len(best) + 1), pa.int32()),
                         "vec_id": pa.array([v for _, v in best], pa.int64()), "score": pa.array([s for s, _ in best], pa.float64())})

    lists = pairs.mapInArrow(products, "query_id long, vec_id long, score double")
    return lists.groupBy("query_id").applyInArrow(merge, "query_id long, rank int, vec_id long, score double")


def sampled_queries_nearest(vectors: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """The nearest neighbours, among all vectors, of those whose vec_id is divisible by ``every``."""
    return nearest(vectors.where(F.col("vec_id") % every == 0), vectors, k)
