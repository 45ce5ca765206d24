"""Approximate jobs against exact answers, sampling, identity clusters against a
brute-force union-find, and the loan model on held-out feed applications."""

from __future__ import annotations

import pytest
import random
import math
from collections import defaultdict

from pyspark.sql import functions as F

from cardmart.functions import standard_type, year_month
from cardmart.operators import reports, approx, identity
from cardmart.plans import analysis
from cardmart.plans.inputs import holders, transactions


def test_approx_distinct_within_bounds(spark, data_dirs):
    t = transactions(spark, data_dirs["sf0.01"])
    exact = {r[0]: r[1] for r in t.filter(F.col("TIMEID").isNotNull()).groupBy(year_month(F.col("TIMEID")))
             .agg(F.countDistinct("CREDIT_CARD_NO")).collect()}
    est = {r[0]: r[1] for r in approx.approx_monthly_active_cards(t).collect()}
    assert set(exact) == set(est)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    exact_b = {r[0]: r[1] for r in t.filter(F.col("BRANCH_CODE").isNotNull()).groupBy("BRANCH_CODE")
               .agg(F.countDistinct("CREDIT_CARD_NO")).collect()}
    est_b = {r[0]: r[1] for r in approx.approx_distinct_cards_per_branch(t).collect()}
    assert all(abs(est_b[k] - v) <= max(0.10 * v, 2) for k, v in exact_b.items())


def test_quantiles_are_amounts_within_rank_error(spark, data_dirs):
    t = transactions(spark, data_dirs["sf0.01"]).filter(F.col("TRANSACTION_VALUE").isNotNull()) \
        .withColumn("TYPE", standard_type(F.col("TRANSACTION_TYPE"))).filter(F.col("TYPE").isNotNull())
    values = defaultdict(list)
    for r in t.select("TYPE", "TRANSACTION_VALUE").collect():
        values[r[0]].append(r[1])
    for r in approx.approx_spend_quantiles_by_type(transactions(spark, data_dirs["sf0.01"])).collect():
        vs = sorted(values[r["TYPE"]])
        n = len(vs)
        for q, col in [(0.5, "P50"), (0.9, "P90"), (0.99, "P99")]:
            v = r[col]
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_heavy_hitters_contract(spark, data_dirs):
    t = transactions(spark, data_dirs["sf0.01"])
    n = t.count()
    exact = {r[0]: r[1] for r in t.groupBy("CREDIT_CARD_NO").count().collect()}
    got = {r[0]: r[1] for r in approx.heavy_hitter_cards(t).collect()}
    assert all(c in got for c, k in exact.items() if k >= 0.01 * n)
    assert all(exact[c] >= 0.005 * n and abs(got[c] - exact[c]) <= 0.005 * n for c in got)


def test_sample_is_reproducible_and_sized(spark, data_dirs):
    t = transactions(spark, data_dirs["sf0.1"])
    a = approx.sample_by_type(t, seed=5)
    b = approx.sample_by_type(t.repartition(13), seed=5)
    assert sorted(r[0] for r in a.select("TRANSACTION_ID").collect()) == sorted(r[0] for r in b.select("TRANSACTION_ID").collect())
    sizes = {r[0]: r[1] for r in t.withColumn("TYPE", standard_type(F.col("TRANSACTION_TYPE")))
             .filter(F.col("TYPE").isNotNull()).groupBy("TYPE").count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy("TYPE").count().collect()}
    for ty, n in sizes.items():
        assert abs(kept.get(ty, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def brute_force_clusters(rows):
    parent = {r["CREDIT_CARD_NO"]: r["CREDIT_CARD_NO"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for r in rows:
        if r["SSN"] is not None:
            by_key["s", r["SSN"]].append(r["CREDIT_CARD_NO"])
        if r["CUST_EMAIL"] is not None:
            by_key["e", r["CUST_EMAIL"].strip().lower()].append(r["CREDIT_CARD_NO"])
        if r["CUST_PHONE"] is not None:
            by_key["p", r["CUST_PHONE"]].append(r["CREDIT_CARD_NO"])
    for cards in by_key.values():
        for c in cards[1:]:
            a, b = find(cards[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for c in parent:
        groups[find(c)].append(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_identity_clusters_match_union_find(spark, data_dirs):
    h = holders(spark, data_dirs["odd"])
    # Made-up chain: cards linked only transitively (SSN -> email -> phone), plus a key shared by many.
    extra = spark.createDataFrame(
        [(1, "0001", "x@chain.test", "(111)111-1111"), (1, "0002", "y@chain.test", None),
         (None, "0003", " Y@CHAIN.test", "(222)222-2222"), (2, "0004", None, "(222)222-2222")]
        + [(None, f"1{i:03d}", "hot@chain.test", None) for i in range(40)],
        "SSN int, CREDIT_CARD_NO string, CUST_EMAIL string, CUST_PHONE string")
    nodes = h.select("SSN", "CREDIT_CARD_NO", "CUST_EMAIL", "CUST_PHONE").unionByName(extra)
    got = {r[0]: (r[1], r[2]) for r in identity.identity_clusters(nodes).collect()}
    assert got == brute_force_clusters(nodes.collect())
    assert got["0004"] == ("0001", 4)


def test_loan_model_on_held_out_feed(spark, data_dirs):
    from cardmart.plans.streams import ingest_loan_feed
    d = data_dirs["sf0.1"]
    scored = analysis.loan_approval_model(spark, d)
    feed = ingest_loan_feed(spark, d).filter(F.col("APPLICATION_STATUS").isNotNull())
    j = scored.join(feed.select("APPLICATION_ID", "APPLICATION_STATUS"), "APPLICATION_ID").collect()
    assert scored.count() == ingest_loan_feed(spark, d).count()
    assert all(0.0 <= r["APPROVAL_PROBABILITY"] <= 1.0 for r in j)
    acc = sum(r["PREDICTED_STATUS"] == r["APPLICATION_STATUS"] for r in j) / len(j)
    pos = [r["APPROVAL_PROBABILITY"] for r in j if r["APPLICATION_STATUS"] == "Approved"]
    neg = [r["APPROVAL_PROBABILITY"] for r in j if r["APPLICATION_STATUS"] != "Approved"]
    import bisect
    neg_sorted = sorted(neg)
    auc = sum(bisect.bisect_left(neg_sorted, p) + 0.5 * (bisect.bisect_right(neg_sorted, p) - bisect.bisect_left(neg_sorted, p))
              for p in pos) / (len(pos) * len(neg))
    assert auc >= 0.80 and acc >= 0.72


@pytest.mark.parametrize("order", ["rising", "falling", "mixed"])
def test_identity_clusters_on_a_long_chain(spark, order):
    # Made-up chain of 300 cards: cards 2j and 2j+1 share a phone, cards 2j-1 and 2j an email.
    numbers = list(range(300))
    if order == "mixed":
        random.Random(1).shuffle(numbers)
    numbers = numbers[::-1] if order == "falling" else numbers
    rows = [(None, f"{n:05d}", f"u{(i + 1) // 2}@chain.test", f"({i // 2:03d})000-0000") for i, n in enumerate(numbers)]
    nodes = spark.createDataFrame(rows, "SSN int, CREDIT_CARD_NO string, CUST_EMAIL string, CUST_PHONE string")
    got = {r[0]: (r[1], r[2]) for r in identity.identity_clusters(nodes).collect()}
    assert got == brute_force_clusters(nodes.collect())
    assert set(got.values()) == {("00000", 300)}


def test_a_purchase_on_an_impossible_day_before_the_window_does_not_count(spark):
    holders = spark.createDataFrame([("c1", 1), ("c2", 2), ("c3", 3)], "CREDIT_CARD_NO string, SSN int")
    # Made-up days: 31 September, the window's first day, and none.
    txns = spark.createDataFrame([("c1", "20230931"), ("c2", "20231001")], "CREDIT_CARD_NO string, TIMEID string")
    got = reports.dormant_cards(holders, txns, "20231229", 90).collect()
    assert sorted(tuple(r) for r in got) == [("c1", 1, "20230931"), ("c3", 3, None)]
