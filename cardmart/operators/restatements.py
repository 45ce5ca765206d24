"""How reported monthly spend changed as late transactions and corrections landed.

A delivery counts from the month it landed in until the month a later delivery of the same
transaction replaces it. Written as one addition and one removal, deliveries add up to small
monthly changes, and running totals over these give what was known at the end of each month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions import year_month
from cardmart.functions.dates import utc_date
from cardmart.operators.cleaning import clean_transactions

_MONEY = "decimal(28,2)"


def monthly_spend_restatements(raw_txn: DataFrame) -> DataFrame:
    """One row per purchase month (YEAR_MONTH) and month in which any delivery landed (KNOWN_MONTH),
    if transactions of the one were known by the end of the other: their number, total amount and the
    total's change since the landing month before. Transactions without a day key are left out."""
    landed = F.date_format(utc_date(F.col("LOADED_AT")), "yyyyMM")
    deliveries = Window.partitionBy("TRANSACTION_ID").orderBy("LOADED_AT")
    versions = (raw_txn.withColumn("KNOWN_MONTH", landed)
                       .withColumn("REPLACED_MONTH", F.lead("KNOWN_MONTH").over(deliveries))
                       .filter("REPLACED_MONTH IS NULL OR REPLACED_MONTH > KNOWN_MONTH"))
    amount = F.coalesce(F.col("TRANSACTION_VALUE"), F.lit(0)).cast("decimal(18,2)")
    steps = F.array(F.struct(F.col("KNOWN_MONTH"), F.lit(1).alias("N"), amount.alias("AMOUNT")),
                    F.struct(F.col("REPLACED_MONTH").alias("KNOWN_MONTH"), F.lit(-1).alias("N"), (-amount).alias("AMOUNT")))
    changes = (clean_transactions(versions)
               .select(year_month(F.col("TIMEID")).alias("YEAR_MONTH"), F.inline(steps))
               .filter("KNOWN_MONTH IS NOT NULL")
               .groupBy("YEAR_MONTH", "KNOWN_MONTH").agg(F.sum("N").alias("N"), F.sum("AMOUNT").alias("AMOUNT")))

    # From here on there is at most one row for each pair of months.
    by_purchase = Window.partitionBy("YEAR_MONTH").orderBy("KNOWN_MONTH")
    known = changes.select(
        "YEAR_MONTH", "KNOWN_MONTH", F.lead("KNOWN_MONTH").over(by_purchase).alias("NEXT_MONTH"),
        F.sum("N").over(by_purchase).alias("TRANSACTION_COUNT"), F.sum("AMOUNT").over(by_purchase).cast(_MONEY).alias("TOTAL_AMOUNT"),
        F.collect_set("KNOWN_MONTH").over(Window.partitionBy()).alias("MONTHS"))
    holds = F.filter("MONTHS", lambda m: (m >= F.col("KNOWN_MONTH")) & (F.col("NEXT_MONTH").isNull() | (m < F.col("NEXT_MONTH"))))
    monthly = (known.filter("YEAR_MONTH IS NOT NULL")
                    .select("YEAR_MONTH", F.explode(holds).alias("KNOWN_MONTH"), "TRANSACTION_COUNT", "TOTAL_AMOUNT"))
    before = F.coalesce(F.lag("TOTAL_AMOUNT").over(by_purchase), F.lit(0).cast(_MONEY))
    return (monthly.withColumn("CHANGE_AMOUNT", (F.col("TOTAL_AMOUNT") - before).cast(_MONEY))
                   .filter("TRANSACTION_COUNT > 0"))
