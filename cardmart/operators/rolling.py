"""Active cards and typical amounts of any period, from one small summary a day.

A day's summary holds its number of transactions, a distinct-count sketch of its cards and a quantile
sketch of its amounts in cents. Summaries of several days merge into that of the whole period, so a
period is never answered from the transactions again. There are as many summaries as days, however
many transactions a day has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.dates import timeid_date

WINDOWS = (7, 30, 90)
# Distinct counts are off by 1.6% (one standard deviation), ranks of quantiles by less than 1%.
CARD_SKETCH_BITS = 12
AMOUNT_SKETCH_SIZE = 400


def daily_summaries(txns: DataFrame) -> DataFrame:
    """One row per day with transactions: DAY, TRANSACTIONS, CARDS (sketch), AMOUNTS (how many) and CENTS (sketch).

    Transactions on impossible days are left out."""
    cents = (F.col("TRANSACTION_VALUE") * 100).cast("long")
    return (txns.select(timeid_date(F.col("TIMEID")).alias("DAY"), "CREDIT_CARD_NO", cents.alias("VALUE")).where(F.col("DAY").isNotNull())
            .groupBy("DAY").agg(F.count(F.lit(1)).alias("TRANSACTIONS"), F.hll_sketch_agg("CREDIT_CARD_NO", CARD_SKETCH_BITS).alias("CARDS"),
                                F.count("VALUE").alias("AMOUNTS"), F.kll_sketch_agg_bigint("VALUE", AMOUNT_SKETCH_SIZE).alias("CENTS")))


def rolling_card_activity(summaries: DataFrame, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """For every calendar day from the first summary to the last, the activity of the last ``windows`` days.

    Days without transactions have rows too; a period without amounts has NULL quantiles."""
    span = summaries.agg(F.min("DAY").alias("FIRST"), F.max("DAY").alias("LAST")).first()
    if span["FIRST"] is None:
        ends = summaries.withColumn("WINDOW_DAYS", F.lit(0)).withColumn("END", F.col("DAY"))
    else:
        last = F.lit(span["LAST"])
        periods = F.array(*[F.struct(F.lit(days).alias("WINDOW_DAYS"), F.sequence("DAY", F.least(F.date_add("DAY", days - 1), last)).alias("ENDS")) for days in windows])
        ends = summaries.select("*", F.inline(periods)).select("*", F.explode("ENDS").alias("END")).drop("ENDS")
        calendar = summaries.sparkSession.range(1).select(F.explode(F.sequence(F.lit(span["FIRST"]), last)).alias("END"), F.array(*map(F.lit, windows)).alias("W"))
        blank = calendar.select("END", F.explode("W").alias("WINDOW_DAYS"), F.lit(0).cast("long").alias("TRANSACTIONS"), F.lit(0).cast("long").alias("AMOUNTS"))
        ends = ends.unionByName(blank, allowMissingColumns=True)
    merged = ends.groupBy("END", "WINDOW_DAYS").agg(
        F.sum("TRANSACTIONS").alias("TRANSACTION_COUNT"), F.hll_sketch_estimate(F.hll_union_agg("CARDS")).alias("APPROX_CARDS"),
        F.sum("AMOUNTS").alias("AMOUNTS"), F.kll_merge_agg_bigint("CENTS", AMOUNT_SKETCH_SIZE).alias("CENTS"))

    def amount(share: float):
        cents = F.when(F.col("AMOUNTS") > 0, F.kll_sketch_get_quantile_bigint("CENTS", F.lit(share)))
        return (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)")

    return merged.select(F.date_format("END", "yyyyMMdd").alias("TIMEID"), "WINDOW_DAYS", "TRANSACTION_COUNT", F.coalesce("APPROX_CARDS", F.lit(0)).cast("long").alias("APPROX_CARDS"),
                         amount(0.5).alias("P50_AMOUNT"), amount(0.9).alias("P90_AMOUNT"))
