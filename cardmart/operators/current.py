"""Current records: the latest version of each holder card and of each transaction.

Both reductions keep the first row of each key under a ``row_number()`` window and a
``= 1`` filter. Spark plans this with a map-side group limit before the shuffle, so a key
with very many versions is cut to one row per task before it moves and never lands whole
in one task, and the columns a caller does not use are pruned from the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.operators.cleaning import clean_cardholders, clean_transactions
from cardmart.schemas import HOLDER_COLUMNS

_RAW_TXN_COLUMNS = [
    "TRANSACTION_ID", "CUST_SSN", "CREDIT_CARD_NO", "BRANCH_CODE", "TRANSACTION_TYPE",
    "TRANSACTION_VALUE", "YEAR", "MONTH", "DAY", "LOADED_AT",
]


def latest_by(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per ``keys``: the row greatest by the ``order`` columns, compared in turn,
    NULL lowest."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).select(*columns)


def current_cardholders(raw_holders: DataFrame) -> DataFrame:
    """One cleaned row per CREDIT_CARD_NO (exact text): the latest LAST_UPDATED, NULL lowest;
    among different rows that tie, the greatest by all columns in order."""
    cleaned = clean_cardholders(raw_holders).select(*HOLDER_COLUMNS)
    tie_break = [c for c in HOLDER_COLUMNS if c != "CREDIT_CARD_NO"]
    return latest_by(cleaned, ["CREDIT_CARD_NO"], ["LAST_UPDATED", *tie_break], HOLDER_COLUMNS)


HISTORY_COLUMNS = [
    "CREDIT_CARD_NO", "VALID_FROM", "VALID_TO", "IS_CURRENT", "SSN", "FIRST_NAME", "LAST_NAME",
    "FULL_STREET_ADDRESS", "CUST_CITY", "CUST_STATE", "CUST_ZIP", "CUST_PHONE", "CUST_EMAIL",
]


def cardholder_history(raw_holders: DataFrame) -> DataFrame:
    """Validity intervals of each card's holder record: one row per (card, LAST_UPDATED),
    VALID_TO being the next version's start, NULL for the current one."""
    cleaned = clean_cardholders(raw_holders).select(*HOLDER_COLUMNS) \
        .filter(F.col("LAST_UPDATED").isNotNull())
    # Ties are broken by the history's own columns in its order, then the remaining ones.
    listed = [c for c in HISTORY_COLUMNS if c in HOLDER_COLUMNS and c != "CREDIT_CARD_NO"]
    tie_break = listed + [c for c in HOLDER_COLUMNS if c not in listed and c not in ("CREDIT_CARD_NO", "LAST_UPDATED")]
    versions = latest_by(cleaned, ["CREDIT_CARD_NO", "LAST_UPDATED"], tie_break, HOLDER_COLUMNS)
    w = Window.partitionBy("CREDIT_CARD_NO").orderBy("LAST_UPDATED")
    return (versions
            .withColumn("VALID_FROM", F.col("LAST_UPDATED"))
            .withColumn("VALID_TO", F.lead("LAST_UPDATED").over(w))
            .withColumn("IS_CURRENT", F.col("VALID_TO").isNull())
            .select(*HISTORY_COLUMNS))


def latest_deliveries(raw_txn: DataFrame) -> DataFrame:
    """The raw winning delivery of each TRANSACTION_ID (latest LOADED_AT)."""
    return latest_by(raw_txn.select(*_RAW_TXN_COLUMNS), ["TRANSACTION_ID"], ["LOADED_AT"], _RAW_TXN_COLUMNS)


def deliveries_of_matching(raw_txn: DataFrame, matches: Column) -> DataFrame:
    """All deliveries of the transactions that have a delivery for which ``matches`` holds.

    A latest delivery that matches is one of these, so a filter on the current transactions
    made from them finds the same rows as on all, and only they are deduplicated."""
    ids = raw_txn.filter(matches).select(F.col("TRANSACTION_ID").alias("MATCHING_ID")).distinct()
    return raw_txn.join(ids, F.col("TRANSACTION_ID").eqNullSafe(F.col("MATCHING_ID")), "left_semi")


def current_transactions(raw_txn: DataFrame) -> DataFrame:
    """One cleaned row per TRANSACTION_ID: its latest delivery. Deduplicating before cleaning
    gives the same rows as cleaning first, with less work."""
    return clean_transactions(latest_deliveries(raw_txn))


# Holder fields tracked by the change log, in output order.
TRACKED_FIELDS = ["SSN", "FIRST_NAME", "LAST_NAME", "FULL_STREET_ADDRESS", "CUST_CITY", "CUST_STATE", "CUST_ZIP",
                  "CUST_PHONE", "CUST_EMAIL"]


def holder_change_log(history: DataFrame) -> DataFrame:
    """One row per tracked field that differs (NULL-safe) between consecutive versions of a
    card's holder record: the new version's start, the field, and old and new values as
    text. A card's first version has no changes."""
    w = Window.partitionBy("CREDIT_CARD_NO").orderBy("VALID_FROM")
    prev = history.select("CREDIT_CARD_NO", "VALID_FROM", *TRACKED_FIELDS,
                          F.lag("VALID_FROM").over(w).alias("__prev_from"),
                          *[F.lag(c).over(w).alias(f"__prev_{c}") for c in TRACKED_FIELDS])
    changes = F.array(*[F.struct(F.lit(c).alias("FIELD"), F.col(f"__prev_{c}").cast("string").alias("OLD_VALUE"),
                                 F.col(c).cast("string").alias("NEW_VALUE"),
                                 (~F.col(c).eqNullSafe(F.col(f"__prev_{c}"))).alias("CHANGED"))
                        for c in TRACKED_FIELDS])
    return (prev.filter(F.col("__prev_from").isNotNull())
                .select("CREDIT_CARD_NO", F.col("VALID_FROM").alias("CHANGED_AT"), F.explode(changes).alias("C"))
                .filter("C.CHANGED")
                .select("CREDIT_CARD_NO", "CHANGED_AT", "C.FIELD", "C.OLD_VALUE", "C.NEW_VALUE"))
