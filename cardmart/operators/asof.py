"""As-of join of transactions to the holder record version valid on the purchase day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions import timeid_date, utc_date


def _version_struct_type(history: DataFrame) -> str:
    t = {f.name: f.dataType.simpleString() for f in history.schema.fields}
    return (f"struct<HOLDER_SSN:{t['SSN']},HOLDER_CITY:{t['CUST_CITY']},HOLDER_STATE:{t['CUST_STATE']},"
            f"HOLDER_ZIP:{t['CUST_ZIP']},VERSION_FROM:{t['VALID_FROM']}>")


def attach_holder_as_of(txns: DataFrame, history: DataFrame) -> DataFrame:
    """Each transaction with the version of its card's holder record valid at the end of
    the purchase day (NULL holder columns for a NULL or impossible day, or no version): the one
    with the latest VALID_FROM before midnight UTC after that day.

    Transactions and versions are merged into time-ordered sequences per card and month, and each
    transaction takes the last version seen before it (``last`` ignoring NULLs over a running
    frame); a version starting exactly at a day's end sorts after that day. Each month's
    sequence starts with a seed: the latest version of the card from earlier months,
    found from per-month summaries. The work is linear in transactions plus versions, the
    transactions move once, and a busy card is spread over its months."""
    vtype = _version_struct_type(history)
    d = timeid_date(F.col("TIMEID"))
    own = ["TRANSACTION_ID", "TIMEID", "TRANSACTION_VALUE"]
    none = [F.lit(None).cast(txns.schema[c].dataType).alias(c) for c in own]
    txn_rows = txns.select("CREDIT_CARD_NO", *own,
                           F.timestamp_seconds((F.unix_date(d).cast("long") + 1) * 86400).alias("T"),
                           (F.year(d) * 12 + F.month(d)).alias("M"),
                           F.lit(0).alias("KIND"), F.lit(None).cast(vtype).alias("V"))
    version = F.struct(F.col("SSN").alias("HOLDER_SSN"), F.col("CUST_CITY").alias("HOLDER_CITY"),
                       F.col("CUST_STATE").alias("HOLDER_STATE"), F.col("CUST_ZIP").alias("HOLDER_ZIP"),
                       F.col("VALID_FROM").alias("VERSION_FROM"))
    start_day = utc_date(F.col("VALID_FROM"))
    utc_month = F.year(start_day) * 12 + F.month(start_day)
    version_rows = history.filter(F.col("CREDIT_CARD_NO").isNotNull()) \
        .select("CREDIT_CARD_NO", *none, F.col("VALID_FROM").alias("T"), utc_month.alias("M"),
                F.lit(1).alias("KIND"), version.alias("V"))
    # Seeds: per card and month with transactions, the latest version of any earlier month.
    month_last = (version_rows.groupBy("CREDIT_CARD_NO", "M")
                              .agg(F.max_by("V", "T").alias("V"))
                              .select("CREDIT_CARD_NO", "M", F.lit(1).alias("KIND"), "V"))
    txn_months = txn_rows.select("CREDIT_CARD_NO", "M").filter(F.col("M").isNotNull()).distinct() \
        .select("CREDIT_CARD_NO", "M", F.lit(0).alias("KIND"), F.lit(None).cast(vtype).alias("V"))
    by_month = Window.partitionBy("CREDIT_CARD_NO").orderBy("M", "KIND") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seeds = (txn_months.unionByName(month_last)
                       .withColumn("SEED", F.last("V", ignorenulls=True).over(by_month))
                       .filter((F.col("KIND") == 0) & F.col("SEED").isNotNull())
                       .select("CREDIT_CARD_NO", *none, F.lit(None).cast("timestamp").alias("T"), "M",
                               F.lit(1).alias("KIND"), F.col("SEED").alias("V")))
    w = (Window.partitionBy("CREDIT_CARD_NO", "M").orderBy(F.col("T").asc_nulls_first(), "KIND")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = (txn_rows.unionByName(version_rows).unionByName(seeds)
                      .withColumn("LATEST", F.last("V", ignorenulls=True).over(w)))
    return merged.filter(F.col("KIND") == 0).select("TRANSACTION_ID", "CREDIT_CARD_NO", "TIMEID", "TRANSACTION_VALUE", "LATEST.*")
