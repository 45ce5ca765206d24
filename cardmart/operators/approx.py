"""Approximate aggregates: sketches where exact answers would need a full shuffle of values.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use Spark's
Greenwald-Khanna summaries (``percentile_approx``); both merge partial sketches across
partitions, so no group's values are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions import standard_type, year_month
from cardmart.session import ensure_checkpoint_dir

# Relative standard deviation of the distinct-count sketches (1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_cards_per_branch(txns: DataFrame) -> DataFrame:
    return (txns.filter(F.col("BRANCH_CODE").isNotNull())
                .groupBy("BRANCH_CODE")
                .agg(F.approx_count_distinct("CREDIT_CARD_NO", DISTINCT_RSD).alias("APPROX_CARDS")))


def approx_monthly_active_cards(txns: DataFrame) -> DataFrame:
    return (txns.filter(F.col("TIMEID").isNotNull())
                .groupBy(year_month(F.col("TIMEID")).alias("YEAR_MONTH"))
                .agg(F.approx_count_distinct("CREDIT_CARD_NO", DISTINCT_RSD).alias("APPROX_CARDS")))


def approx_spend_quantiles_by_type(txns: DataFrame) -> DataFrame:
    q = F.percentile_approx("TRANSACTION_VALUE", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (txns.filter(F.col("TRANSACTION_VALUE").isNotNull())
                .withColumn("TYPE", standard_type(F.col("TRANSACTION_TYPE")))
                .filter(F.col("TYPE").isNotNull())
                .groupBy("TYPE").agg(q.alias("Q"))
                .select("TYPE", *[F.col("Q")[i].cast("decimal(18,2)").alias(n)
                                  for i, n in enumerate(["P50", "P90", "P99"])]))


def heavy_hitter_cards(txns: DataFrame, share: float = 0.01) -> DataFrame:
    """Cards carrying at least ``share`` of all transactions, with their counts.

    Counts are exact: one partially aggregated count per card, stored, and filtered against
    their sum."""
    ensure_checkpoint_dir(txns.sparkSession)
    counts = txns.groupBy("CREDIT_CARD_NO").agg(F.count(F.lit(1)).alias("APPROX_COUNT")).checkpoint()
    total = counts.agg(F.sum("APPROX_COUNT")).first()[0] or 0
    return counts.filter(F.col("APPROX_COUNT") >= F.lit(share * total))


def sample_by_type(txns: DataFrame, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """A Bernoulli sample within each standard type: each transaction is kept when a hash of
    (seed, TRANSACTION_ID) falls below ``fraction``. The same seed gives the same rows
    however the data is partitioned."""
    buckets = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("TRANSACTION_ID")), F.lit(buckets))
    return (txns.withColumn("TYPE", standard_type(F.col("TRANSACTION_TYPE")))
                .filter(F.col("TYPE").isNotNull() & (u < F.lit(int(fraction * buckets))))
                .select("TRANSACTION_ID", "TYPE", "CREDIT_CARD_NO", "TRANSACTION_VALUE", "TIMEID"))
