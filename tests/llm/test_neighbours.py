import math
import random

from cardmart.llm.neighbours import nearest, sampled_queries_nearest


def brute_force(rows, queries, k):
    good = {i: v for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = []
    for q in sorted(q for q in queries if q in good):
        near = sorted((math.dist(good[q], v), i) for i, v in good.items() if i != q and len(v) == len(good[q]))[:k]
        out += [(q, rank + 1, i) for rank, (_, i) in enumerate(near)]
    return out


def test_same_as_brute_force_with_ties_and_odd_vectors(spark):
    draw = random.Random(2)
    rows = [(k, [float(draw.randint(-3, 3)) for _ in range(6)]) for k in range(400)]
    rows += [(500, rows[0][1]), (501, None), (502, [0.0] * 6), (503, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (504, [float("nan")] * 6), (505, [float("inf")] * 6), (600, [1.0, 2.0]), (None, [1.0] * 6)]
    rows += [(700 + k, [draw.gauss(0, 10.0**k) for _ in range(6)]) for k in range(-8, 9)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, rank int")
    got = sorted((r.query_id, r.rank, r.vec_id) for r in nearest(table.where("vec_id % 10 = 0"), table, 10, tile=64, query_tile=16).collect())
    assert got == brute_force(rows, [i for i, _ in rows if i is not None and i % 10 == 0], 10)
    few = table.where("vec_id < 4 or vec_id = 100")
    assert nearest(few.where("vec_id = 100"), few).count() == 4
    assert sampled_queries_nearest(table.limit(0)).count() == 0
