"""A key holding a third of all rows: joins are split by adaptive execution and
aggregations reduce it before the shuffle; results stay exact."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardmart.operators.billing import card_monthly_bills
from cardmart.plans.inputs import holders, transactions


def skewed(spark, data_dirs):
    h = holders(spark, data_dirs["sf0.01"])
    hot = h.filter(F.col("SSN").isNotNull()).orderBy("CREDIT_CARD_NO").first()
    # Made-up skew: every third transaction is moved to one holder's SSN and card.
    t = transactions(spark, data_dirs["sf0.01"])
    moved = F.pmod(F.col("TRANSACTION_ID"), F.lit(3)) == 0
    t = (t.withColumn("CUST_SSN", F.when(moved, F.lit(hot["SSN"]).cast("long")).otherwise(F.col("CUST_SSN")))
          .withColumn("CREDIT_CARD_NO", F.when(moved, F.lit(hot["CREDIT_CARD_NO"])).otherwise(F.col("CREDIT_CARD_NO"))))
    return h, t


def test_hot_card_bills_reduce_before_shuffle(spark, data_dirs):
    _, t = skewed(spark, data_dirs)
    bills = card_monthly_bills(t)
    plan = bills._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan
    total = bills.agg(F.sum("BILL_AMOUNT")).first()[0]
    assert total == t.filter(F.col("TIMEID").isNotNull()).agg(F.sum("TRANSACTION_VALUE")).first()[0]
