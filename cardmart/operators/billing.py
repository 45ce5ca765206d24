"""Monthly bills: sums of a card's current transactions per SSN and billing month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.functions import year_month
from cardmart.operators.lookups import day_range_filter
from cardmart.operators.params import month_bounds


def money_sum(c: str | Column) -> Column:
    """Sum of non-NULL amounts as decimal(28,2); 0.00 when every amount is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")


def monthly_bill(txns: DataFrame, card_no: str, year, month) -> DataFrame:
    """One card's bill for one month, one row per CUST_SSN that used it (NULL its own row)."""
    lo, hi = month_bounds(year, month)
    return (txns.filter((F.col("CREDIT_CARD_NO") == F.lit(card_no)) & day_range_filter(txns, lo, hi))
                .groupBy("CREDIT_CARD_NO", "CUST_SSN")
                .agg(money_sum("TRANSACTION_VALUE").alias("BILL_AMOUNT"),
                     F.count(F.lit(1)).alias("TRANSACTION_COUNT")))


def card_monthly_bills(txns: DataFrame) -> DataFrame:
    """Every card's bill for every month, per SSN. Partial aggregation before the shuffle
    keeps a card with a huge share of all rows from overloading one task."""
    return (txns.filter(F.col("TIMEID").isNotNull())
                .groupBy("CREDIT_CARD_NO", "CUST_SSN", year_month(F.col("TIMEID")).alias("YEAR_MONTH"))
                .agg(money_sum("TRANSACTION_VALUE").alias("BILL_AMOUNT"),
                     F.count(F.lit(1)).alias("TRANSACTION_COUNT")))
