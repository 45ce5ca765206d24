"""Ranked and grouped reports over current holders and current transactions.

Where a report needs the holder of each transaction's card, transactions are first
reduced to one row per card (and month, where needed) with partial aggregation, and only
then joined to the holder table. The join therefore sees one row per card whatever the
card's share of all transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions import is_real_date, standard_type, timeid_date, year_month
from cardmart.operators.billing import money_sum
from cardmart.schemas import TRANSACTION_TYPES


def transaction_type_counts(txns: DataFrame) -> DataFrame:
    return (txns.filter(F.col("TRANSACTION_TYPE").isNotNull())
                .groupBy("TRANSACTION_TYPE").agg(F.count(F.lit(1)).alias("TRANSACTION_COUNT"))
                .orderBy(F.col("TRANSACTION_COUNT").desc(), "TRANSACTION_TYPE"))


def top_states_by_cardholders(holders: DataFrame, k: int = 10) -> DataFrame:
    """The k states with the most holder rows with a non-NULL SSN (not distinct)."""
    return (holders.filter(F.col("CUST_STATE").isNotNull())
                   .groupBy("CUST_STATE").agg(F.count("SSN").alias("CUSTOMER_COUNT"))
                   .orderBy(F.col("CUSTOMER_COUNT").desc(), "CUST_STATE").limit(k))


def top_spenders(holders: DataFrame, txns: DataFrame, k: int = 10) -> DataFrame:
    """The k (SSN, FIRST_NAME) groups of the holder-transaction join with the highest spend.

    Transactions are summed per SSN before the join; each holder row then contributes its
    SSN's sum once, exactly as the row-level join would."""
    per_ssn = (txns.filter(F.col("CUST_SSN").isNotNull())
                   .groupBy("CUST_SSN").agg(F.sum("TRANSACTION_VALUE").alias("S")))
    h = holders.filter(F.col("SSN").isNotNull() & F.col("FIRST_NAME").isNotNull()).select("SSN", "FIRST_NAME")
    joined = h.join(per_ssn, h["SSN"].cast("long") == per_ssn["CUST_SSN"])
    return (joined.groupBy("SSN", "FIRST_NAME").agg(money_sum("S").alias("TOTAL_AMOUNT"))
                  .orderBy(F.col("TOTAL_AMOUNT").desc(), "SSN", "FIRST_NAME").limit(k))


def _card_month_sums(txns: DataFrame) -> DataFrame:
    return (txns.filter(F.col("TIMEID").isNotNull())
                .groupBy("CREDIT_CARD_NO", year_month(F.col("TIMEID")).alias("YEAR_MONTH"))
                .agg(F.sum("TRANSACTION_VALUE").alias("S"), F.count(F.lit(1)).alias("N")))


def monthly_spend_by_state(holders: DataFrame, txns: DataFrame) -> DataFrame:
    cm = _card_month_sums(txns)
    h = holders.select("CREDIT_CARD_NO", "CUST_STATE")
    joined = cm.join(h, "CREDIT_CARD_NO", "left")
    return (joined.groupBy("CUST_STATE", "YEAR_MONTH")
                  .agg(money_sum("S").alias("TOTAL_AMOUNT"), F.sum("N").alias("TRANSACTION_COUNT"),
                       F.count(F.lit(1)).alias("CARD_COUNT")))


def _type_column(name: str) -> str:
    return name.upper().replace(" ", "_")


def type_month_pivot(txns: DataFrame) -> DataFrame:
    """Spend per month with one column per standard transaction type (0.00 when none)."""
    typed = (txns.filter(F.col("TIMEID").isNotNull())
                 .withColumn("TYPE", standard_type(F.col("TRANSACTION_TYPE")))
                 .filter(F.col("TYPE").isNotNull())
                 .withColumn("YEAR_MONTH", year_month(F.col("TIMEID"))))
    aggs = [money_sum(F.when(F.col("TYPE") == t, F.col("TRANSACTION_VALUE"))).alias(_type_column(t))
            for t in TRANSACTION_TYPES]
    return typed.groupBy("YEAR_MONTH").agg(*aggs)


def spend_rollup_state_city(holders: DataFrame, txns: DataFrame) -> DataFrame:
    """City totals with state subtotals and a grand total (a ROLLUP over state and city)."""
    per_card = (txns.groupBy("CREDIT_CARD_NO")
                    .agg(F.sum("TRANSACTION_VALUE").alias("S"), F.count(F.lit(1)).alias("N")))
    joined = per_card.join(holders.select("CREDIT_CARD_NO", "CUST_STATE", "CUST_CITY"), "CREDIT_CARD_NO")
    rolled = (joined.rollup("CUST_STATE", "CUST_CITY")
                    .agg(money_sum("S").alias("TOTAL_AMOUNT"),
                         F.coalesce(F.sum("N"), F.lit(0)).cast("long").alias("TRANSACTION_COUNT"),
                         F.grouping_id().alias("GID")))
    level = (F.when(F.col("GID") == 0, "city").when(F.col("GID") == 1, "state").otherwise("all"))
    return rolled.select(level.alias("LEVEL"), "CUST_STATE", "CUST_CITY", "TOTAL_AMOUNT", "TRANSACTION_COUNT")


def branch_monthly_activity(branches: DataFrame, txns: DataFrame) -> DataFrame:
    per = (txns.filter(F.col("TIMEID").isNotNull() & F.col("BRANCH_CODE").isNotNull())
               .groupBy("BRANCH_CODE", year_month(F.col("TIMEID")).alias("YEAR_MONTH"), "CREDIT_CARD_NO")
               .agg(F.sum("TRANSACTION_VALUE").alias("S"), F.count(F.lit(1)).alias("N")))
    b = branches.select("BRANCH_CODE", "BRANCH_STATE").dropDuplicates(["BRANCH_CODE"])
    return (per.join(b, "BRANCH_CODE")
               .groupBy("BRANCH_CODE", "BRANCH_STATE", "YEAR_MONTH")
               .agg(F.sum("N").alias("TRANSACTION_COUNT"), money_sum("S").alias("TOTAL_AMOUNT"),
                    F.count("CREDIT_CARD_NO").alias("CARD_COUNT"))
               .select("BRANCH_CODE", "BRANCH_STATE", "YEAR_MONTH", "TRANSACTION_COUNT", "TOTAL_AMOUNT", "CARD_COUNT"))


def card_totals(holders: DataFrame, txns: DataFrame) -> DataFrame:
    """Every holder card with its total spend (0.00 without transactions)."""
    per_card = txns.groupBy("CREDIT_CARD_NO").agg(F.sum("TRANSACTION_VALUE").alias("S"))
    return (holders.join(per_card, "CREDIT_CARD_NO", "left")
                   .withColumn("TOTAL_AMOUNT", F.coalesce(F.col("S"), F.lit(0)).cast("decimal(28,2)")))


def top_spenders_per_state(holders: DataFrame, txns: DataFrame, k: int = 3) -> DataFrame:
    """The k cards with the highest spend in each holder state. The rank filter lets Spark
    keep only each partition's local top k before the shuffle by state."""
    totals = card_totals(holders.filter(F.col("CUST_STATE").isNotNull()), txns)
    w = Window.partitionBy("CUST_STATE").orderBy(F.col("TOTAL_AMOUNT").desc(), "CREDIT_CARD_NO")
    return (totals.withColumn("RANK", F.row_number().over(w)).filter(F.col("RANK") <= k)
                  .select("CUST_STATE", "RANK", "CREDIT_CARD_NO", "SSN", "TOTAL_AMOUNT"))


def type_share_by_state(holders: DataFrame, txns: DataFrame) -> DataFrame:
    per = (txns.withColumn("TYPE", standard_type(F.col("TRANSACTION_TYPE")))
               .filter(F.col("TYPE").isNotNull())
               .groupBy("CREDIT_CARD_NO", "TYPE").agg(F.sum("TRANSACTION_VALUE").alias("S")))
    h = holders.filter(F.col("CUST_STATE").isNotNull()).select("CREDIT_CARD_NO", "CUST_STATE")
    st = (per.join(h, "CREDIT_CARD_NO").groupBy("CUST_STATE", "TYPE")
             .agg(money_sum("S").alias("TOTAL_AMOUNT")))
    state_total = F.sum("TOTAL_AMOUNT").over(Window.partitionBy("CUST_STATE"))
    return st.withColumn(
        "SHARE", F.when(state_total != 0, F.col("TOTAL_AMOUNT").cast("double") / state_total.cast("double")))


def weekday_spend_pattern(txns: DataFrame) -> DataFrame:
    d = timeid_date(F.col("TIMEID"))
    dow = ((F.dayofweek(d) + 5) % 7 + 1)
    return (txns.filter(is_real_date(F.col("TIMEID")))
                .groupBy(dow.cast("int").alias("DAY_OF_WEEK"))
                .agg(F.count(F.lit(1)).alias("TRANSACTION_COUNT"),
                     money_sum("TRANSACTION_VALUE").alias("TOTAL_AMOUNT"),
                     F.count("TRANSACTION_VALUE").alias("NV"))
                .withColumn("AVG_AMOUNT", F.when(F.col("NV") > 0, F.col("TOTAL_AMOUNT").cast("double") / F.col("NV")))
                .drop("NV"))


def customer_spend_summary(holders: DataFrame, txns: DataFrame) -> DataFrame:
    per_card = (txns.groupBy("CREDIT_CARD_NO")
                    .agg(F.count(F.lit(1)).alias("TRANSACTION_COUNT"),
                         F.sum("TRANSACTION_VALUE").alias("S"),
                         F.count("TRANSACTION_VALUE").alias("NV"),
                         F.min("TIMEID").alias("FIRST_TIMEID"),
                         F.max("TIMEID").alias("LAST_TIMEID"),
                         F.count_distinct(F.lower(F.trim(F.col("TRANSACTION_TYPE")))).alias("TYPE_COUNT")))
    j = holders.select("CREDIT_CARD_NO", "SSN").join(per_card, "CREDIT_CARD_NO", "left")
    total = F.coalesce(F.col("S"), F.lit(0)).cast("decimal(28,2)")
    return j.select(
        "CREDIT_CARD_NO", "SSN",
        F.coalesce(F.col("TRANSACTION_COUNT"), F.lit(0)).alias("TRANSACTION_COUNT"),
        total.alias("TOTAL_AMOUNT"),
        F.when(F.col("NV") > 0, total.cast("double") / F.col("NV")).alias("AVG_AMOUNT"),
        "FIRST_TIMEID", "LAST_TIMEID",
        F.coalesce(F.col("TYPE_COUNT"), F.lit(0)).alias("TYPE_COUNT"))


def _month_index(ym):
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 5, 2).cast("int")


def running_monthly_spend(txns: DataFrame) -> DataFrame:
    """Per card and month: the month's spend, the running total and the change from the
    calendar month before (0.00 when the card had no row then)."""
    cm = (_card_month_sums(txns).withColumn("MONTH_AMOUNT", F.coalesce(F.col("S"), F.lit(0)).cast("decimal(28,2)"))
          .withColumn("MI", _month_index(F.col("YEAR_MONTH"))))
    w = Window.partitionBy("CREDIT_CARD_NO").orderBy("YEAR_MONTH")
    prev_amt = F.lag("MONTH_AMOUNT").over(w)
    prev_mi = F.lag("MI").over(w)
    prev = F.when(prev_mi == F.col("MI") - 1, prev_amt).otherwise(F.lit(0).cast("decimal(28,2)"))
    out = (cm.withColumn("RUNNING_AMOUNT",
                         F.sum("MONTH_AMOUNT").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(38,2)"))
             .withColumn("PREV_MONTH_AMOUNT", prev.cast("decimal(28,2)")))
    return out.select("CREDIT_CARD_NO", "YEAR_MONTH", "MONTH_AMOUNT", "RUNNING_AMOUNT", "PREV_MONTH_AMOUNT",
                      (F.col("MONTH_AMOUNT") - F.col("PREV_MONTH_AMOUNT")).cast("decimal(29,2)").alias("MONTH_CHANGE"))


def dormant_cards(holders: DataFrame, txns: DataFrame, as_of: str = "20231231", days: int = 90) -> DataFrame:
    """Holder cards with no purchase in the ``days`` days up to ``as_of`` (yyyyMMdd)."""
    import datetime as dt
    end = dt.datetime.strptime(as_of, "%Y%m%d").date()
    first = (end - dt.timedelta(days=days - 1)).strftime("%Y%m%d")
    hi = end.strftime("%Y%m%d")
    per_card = (txns.filter(F.col("TIMEID") <= F.lit(hi))
                    .groupBy("CREDIT_CARD_NO")
                    .agg(F.max("TIMEID").alias("LAST_TIMEID"),
                         F.max(F.col("TIMEID") >= F.lit(first)).alias("ACTIVE")))
    j = holders.select("CREDIT_CARD_NO", "SSN").join(per_card, "CREDIT_CARD_NO", "left")
    return (j.filter(~F.coalesce(F.col("ACTIVE"), F.lit(False)))
             .select("CREDIT_CARD_NO", "SSN", "LAST_TIMEID"))


def spend_outliers(txns: DataFrame, min_count: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Transactions more than ``sigmas`` sample standard deviations above their card's mean."""
    t = txns.filter(F.col("TRANSACTION_VALUE").isNotNull())
    stats = (t.groupBy("CREDIT_CARD_NO")
              .agg(F.count(F.lit(1)).alias("N"),
                   F.avg(F.col("TRANSACTION_VALUE").cast("double")).alias("CARD_MEAN"),
                   F.stddev_samp(F.col("TRANSACTION_VALUE").cast("double")).alias("CARD_STDDEV"))
              .filter((F.col("N") >= min_count) & (F.col("CARD_STDDEV") > 0)))
    v = F.col("TRANSACTION_VALUE").cast("double")
    return (t.join(stats, "CREDIT_CARD_NO")
             .filter(v > F.col("CARD_MEAN") + F.lit(sigmas) * F.col("CARD_STDDEV"))
             .select("TRANSACTION_ID", "CREDIT_CARD_NO", "TRANSACTION_VALUE", "CARD_MEAN", "CARD_STDDEV",
                     ((v - F.col("CARD_MEAN")) / F.col("CARD_STDDEV")).alias("Z_SCORE")))


def cohort_retention(txns: DataFrame) -> DataFrame:
    cm = (txns.filter(F.col("TIMEID").isNotNull())
              .select("CREDIT_CARD_NO", year_month(F.col("TIMEID")).alias("YM")).distinct())
    first = cm.groupBy("CREDIT_CARD_NO").agg(F.min("YM").alias("COHORT_MONTH"))
    j = cm.join(first, "CREDIT_CARD_NO")
    since = (_month_index(F.col("YM")) - _month_index(F.col("COHORT_MONTH"))).cast("int")
    active = j.groupBy("COHORT_MONTH", since.alias("MONTHS_SINCE")).agg(F.count(F.lit(1)).alias("ACTIVE_CARDS"))
    size = first.groupBy("COHORT_MONTH").agg(F.count(F.lit(1)).alias("COHORT_SIZE"))
    return active.join(size, "COHORT_MONTH").select("COHORT_MONTH", "MONTHS_SINCE", "ACTIVE_CARDS", "COHORT_SIZE")


__all__ = [
    "branch_monthly_activity", "cohort_retention", "customer_spend_summary",
    "dormant_cards", "monthly_spend_by_state", "running_monthly_spend", "spend_outliers",
    "spend_rollup_state_city", "top_spenders", "top_spenders_per_state", "top_states_by_cardholders",
    "transaction_type_counts", "type_month_pivot", "type_share_by_state", "weekday_spend_pattern",
]


def branch_card_overlap(txns: DataFrame) -> DataFrame:
    """Cards used at two or more branches: per card and branch, its transactions, spend and
    share of the card's spend (NULL when the card's total is 0). Transactions are reduced
    to (card, branch) first, so the per-card window sees one row per branch."""
    per = (txns.filter(F.col("BRANCH_CODE").isNotNull())
               .groupBy("CREDIT_CARD_NO", "BRANCH_CODE")
               .agg(F.count(F.lit(1)).alias("TRANSACTION_COUNT"), money_sum("TRANSACTION_VALUE").alias("TOTAL_AMOUNT")))
    w = Window.partitionBy("CREDIT_CARD_NO")
    card_total = F.sum("TOTAL_AMOUNT").over(w)
    return (per.withColumn("BRANCH_COUNT", F.count(F.lit(1)).over(w))
               .filter(F.col("BRANCH_COUNT") >= 2)
               .withColumn("SPEND_SHARE", F.when(card_total != 0, F.col("TOTAL_AMOUNT").cast("double") / card_total.cast("double")))
               .select("CREDIT_CARD_NO", "BRANCH_CODE", "BRANCH_COUNT", "TRANSACTION_COUNT", "TOTAL_AMOUNT", "SPEND_SHARE"))
