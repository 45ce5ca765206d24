"""Data-quality checks: quarantine rules, corrections, orphans, card checks and profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions import (
    card_check_reason, is_real_date, lateness_days, purchase_date, timeid, to_cents,
)
from cardmart.schemas import TRANSACTION_TYPES

# Decimals of a double's shortest text: the fraction up to its last non-zero digit, less the
# exponent of a scientific form ('1.5E-3' has four).
_FRACTION = r"\.([0-9]*[1-9])?0*(E-?[0-9]+)?\z"
_EXPONENT = r"E(-?[0-9]+)\z"


def decimal_places(value):
    """Decimals in the shortest decimal text of a double (0 for whole numbers)."""
    text = value.cast("string")
    frac = F.length(F.regexp_extract(text, _FRACTION, 1))
    exp = F.coalesce(F.regexp_extract(text, _EXPONENT, 1).try_cast("int"), F.lit(0))
    return F.greatest(frac - exp, F.lit(0))


def transaction_rule_reasons(deliveries: DataFrame, branches: DataFrame) -> DataFrame:
    """Each winning raw delivery with REASONS: the sorted, distinct rules it breaks."""
    known = branches.select(F.col("BRANCH_CODE").alias("KNOWN_BRANCH")).dropDuplicates()
    d = deliveries.join(known, deliveries["BRANCH_CODE"] == known["KNOWN_BRANCH"], "left")
    tid = timeid(F.col("YEAR"), F.col("MONTH"), F.col("DAY"))
    checks = [
        ("missing_date", tid.isNull()),
        ("impossible_date", tid.isNotNull() & ~is_real_date(tid)),
        ("missing_amount", F.col("TRANSACTION_VALUE").isNull()),
        ("sub_cent_amount", F.coalesce(decimal_places(F.col("TRANSACTION_VALUE")) > 2, F.lit(False))),
        ("missing_type", F.col("TRANSACTION_TYPE").isNull()),
        ("nonstandard_type", F.col("TRANSACTION_TYPE").isNotNull()
         & ~F.col("TRANSACTION_TYPE").isin(*TRANSACTION_TYPES)),
        ("missing_ssn", F.col("CUST_SSN").isNull()),
        ("unknown_branch", F.col("KNOWN_BRANCH").isNull()),
    ]
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks])))
    return d.withColumn("REASONS", reasons).drop("KNOWN_BRANCH")


def transaction_corrections(raw_txn: DataFrame) -> DataFrame:
    """Transactions delivered at two or more distinct load times: first and winning amounts."""
    first = F.min(F.struct("LOADED_AT", "TRANSACTION_VALUE"))
    last = F.max(F.struct("LOADED_AT", "TRANSACTION_VALUE"))
    g = (raw_txn.groupBy("TRANSACTION_ID")
                .agg(F.count(F.lit(1)).alias("DELIVERY_COUNT"),
                     F.count_distinct("LOADED_AT").alias("LOADS"),
                     first.alias("F"), last.alias("L")))
    return (g.filter(F.col("LOADS") >= 2)
             .select("TRANSACTION_ID", "DELIVERY_COUNT",
                     F.col("F.LOADED_AT").alias("FIRST_LOADED_AT"),
                     F.col("L.LOADED_AT").alias("LATEST_LOADED_AT"),
                     to_cents(F.col("F.TRANSACTION_VALUE")).alias("FIRST_VALUE"),
                     to_cents(F.col("L.TRANSACTION_VALUE")).alias("LATEST_VALUE")))


def orphan_transactions(holders: DataFrame, txns: DataFrame) -> DataFrame:
    """Transactions whose SSN is NULL or held by no holder; CARD_KNOWN if the card is a holder's."""
    ssns = holders.filter(F.col("SSN").isNotNull()).select(F.col("SSN").cast("long").alias("H_SSN")).distinct()
    cards = holders.select(F.col("CREDIT_CARD_NO").alias("H_CARD")).distinct()
    orphans = txns.join(ssns, txns["CUST_SSN"] == ssns["H_SSN"], "left_anti")
    return (orphans.join(cards, orphans["CREDIT_CARD_NO"] == cards["H_CARD"], "left")
                   .select("TRANSACTION_ID", "CUST_SSN", "CREDIT_CARD_NO",
                           F.col("H_CARD").isNotNull().alias("CARD_KNOWN")))


def card_holder_mismatch(holders: DataFrame, txns: DataFrame) -> DataFrame:
    """Transactions on a holder's card under a different (non-NULL) SSN."""
    h = holders.filter(F.col("SSN").isNotNull()).select(F.col("CREDIT_CARD_NO").alias("H_CARD"),
                                                         F.col("SSN").alias("HOLDER_SSN"))
    t = txns.filter(F.col("CUST_SSN").isNotNull())
    return (t.join(h, (t["CREDIT_CARD_NO"] == h["H_CARD"]) & (t["CUST_SSN"] != h["HOLDER_SSN"].cast("long")))
             .select("TRANSACTION_ID", "CREDIT_CARD_NO", "CUST_SSN", "HOLDER_SSN"))


def shared_ssn_holders(holders: DataFrame) -> DataFrame:
    """SSNs holding two or more distinct cards, with the sorted card list."""
    g = (holders.filter(F.col("SSN").isNotNull())
                .groupBy("SSN").agg(F.array_sort(F.collect_set("CREDIT_CARD_NO")).alias("CARDS")))
    return (g.withColumn("CARD_COUNT", F.size("CARDS").cast("long")).filter(F.col("CARD_COUNT") >= 2)
             .select("SSN", "CARD_COUNT", "CARDS"))


def invalid_card_numbers(holders: DataFrame, txns: DataFrame) -> DataFrame:
    """Distinct card texts of holders and transactions that are malformed or fail Luhn."""
    cards = (holders.select("CREDIT_CARD_NO", F.lit("holder").alias("SOURCE"))
             .unionByName(txns.select("CREDIT_CARD_NO", F.lit("transaction").alias("SOURCE")))
             .filter(F.col("CREDIT_CARD_NO").isNotNull()).distinct())
    return (cards.withColumn("REASON", card_check_reason(F.col("CREDIT_CARD_NO")))
                 .filter(F.col("REASON").isNotNull()))


_PHONE = r"\A\([0-9]{3}\)[0-9]{3}-[0-9]{4}\z"


def email_ok(c):
    """No white space, exactly one '@' with text before it, and a '.' after it that is
    neither the first nor the last character of the domain."""
    domain = F.substring_index(c, "@", -1)
    inner = domain.substr(F.lit(2), F.greatest(F.length(domain) - 2, F.lit(0)))
    one_at = (F.length(c) - F.length(F.regexp_replace(c, "@", ""))) == 1
    return F.coalesce(~c.rlike(r"\s") & one_at & (F.instr(c, "@") > 1) & inner.contains("."),
                      F.lit(False))


def cardholder_contact_quality(holders: DataFrame) -> DataFrame:
    return holders.select(
        "CREDIT_CARD_NO",
        F.coalesce(F.col("CUST_ZIP").rlike(r"\A[0-9]{5}\z"), F.lit(False)).alias("ZIP_VALID"),
        F.coalesce(F.col("CUST_PHONE").rlike(_PHONE), F.lit(False)).alias("PHONE_VALID"),
        email_ok(F.col("CUST_EMAIL")).alias("EMAIL_VALID"),
        F.coalesce((F.trim(F.col("FIRST_NAME")) != "") & (F.trim(F.col("LAST_NAME")) != ""),
                   F.lit(False)).alias("NAME_VALID"))


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column.

    Each column is counted by its own values, so a task holds one column's values at a time, not a copy
    of every row for each column."""
    def profile(column: str) -> DataFrame:
        values = df.groupBy(F.col(column).alias("VALUE")).agg(F.count(F.lit(1)).alias("N"))
        none = F.lit(0).cast("long")
        return values.agg(F.coalesce(F.sum("N"), none).alias("ROW_COUNT"),
                          F.coalesce(F.sum(F.when(F.col("VALUE").isNull(), F.col("N"))), none).alias("NULL_COUNT"),
                          F.count("VALUE").alias("DISTINCT_COUNT")) \
            .select(F.lit(table_name).alias("TABLE_NAME"), F.lit(column).alias("COLUMN_NAME"), "ROW_COUNT", "NULL_COUNT", "DISTINCT_COUNT")

    return reduce(DataFrame.unionByName, [profile(c) for c in df.columns])


def late_arrival_report(raw_txn: DataFrame, late_days: int = 8) -> DataFrame:
    """Per purchase month: deliveries, deliveries landing ``late_days`` or more days late,
    and the largest lateness. Rows without a real purchase date are left out."""
    d = purchase_date(F.col("YEAR"), F.col("MONTH"), F.col("DAY"))
    t = (raw_txn.withColumn("PD", d).filter(F.col("PD").isNotNull())
                .withColumn("LATE", lateness_days(F.col("LOADED_AT"), F.col("PD"))))
    return (t.groupBy(F.date_format("PD", "yyyyMM").alias("YEAR_MONTH"))
             .agg(F.count(F.lit(1)).alias("DELIVERIES"),
                  F.count_if(F.col("LATE") >= late_days).alias("LATE_DELIVERIES"),
                  F.max("LATE").alias("MAX_LATENESS_DAYS")))

