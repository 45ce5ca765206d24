"""Cleaning of delivered holder, branch and transaction rows (one output row per input row)."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.functions import (
    format_phone, full_street_address, parse_instant, timeid, title_case, to_cents,
)
from cardmart.schemas import BRANCH_COLUMNS, HOLDER_COLUMNS, TXN_COLUMNS


def _with_extras(df: DataFrame, cols: list, named: list[str], consumed: set[str]) -> DataFrame:
    extra = [F.col(c) for c in df.columns if c not in set(named) | consumed]
    return df.select(*cols, *extra)


def clean_cardholders(raw: DataFrame) -> DataFrame:
    """SSN as int (NULL if it does not fit), names title-cased, middle name lower-cased,
    street and apartment joined, phone formatted, LAST_UPDATED parsed as an instant.
    Columns the mapping does not name pass through after the cleaned ones."""
    cleaned = {
        "SSN": F.col("SSN").try_cast("int"),
        "FIRST_NAME": title_case(F.col("FIRST_NAME")),
        "MIDDLE_NAME": F.lower(F.col("MIDDLE_NAME")),
        "LAST_NAME": title_case(F.col("LAST_NAME")),
        "CUST_PHONE": format_phone(F.col("CUST_PHONE")),
        "LAST_UPDATED": parse_instant(F.col("LAST_UPDATED")),
        "FULL_STREET_ADDRESS": full_street_address(F.col("STREET_NAME"), F.col("APT_NO")),
    }
    cols = [cleaned.get(c, F.col(c)).alias(c) for c in HOLDER_COLUMNS]
    return _with_extras(raw, cols, HOLDER_COLUMNS, {"STREET_NAME", "APT_NO"})


def clean_branches(raw: DataFrame) -> DataFrame:
    """BRANCH_ZIP as unpadded text with '99999' for NULL; BRANCH_PHONE formatted."""
    cleaned = {
        "BRANCH_ZIP": F.coalesce(F.col("BRANCH_ZIP").cast("string"), F.lit("99999")),
        "BRANCH_PHONE": format_phone(F.col("BRANCH_PHONE")),
    }
    cols = [cleaned.get(c, F.col(c)).alias(c) for c in BRANCH_COLUMNS]
    return _with_extras(raw, cols, BRANCH_COLUMNS, set())


def clean_transactions(raw: DataFrame) -> DataFrame:
    """TIMEID built from YEAR, MONTH and DAY (which are dropped); amount fixed to cents."""
    cleaned = {
        "TRANSACTION_VALUE": to_cents(F.col("TRANSACTION_VALUE")),
        "TIMEID": timeid(F.col("YEAR"), F.col("MONTH"), F.col("DAY")),
    }
    cols = [cleaned.get(c, F.col(c)).alias(c) for c in TXN_COLUMNS]
    return _with_extras(raw, cols, TXN_COLUMNS, {"YEAR", "MONTH", "DAY"})


# Cleaned columns that don't come from the source field of their own name.
_MADE_FROM = {"FULL_STREET_ADDRESS": ["STREET_NAME", "APT_NO"], "TIMEID": ["YEAR", "MONTH", "DAY"]}


def with_lost_values(raw: DataFrame, clean: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``clean(raw)`` with VALUES_LOST: how many of a row's cleaned values are NULL although a source
    field that they are made from is not."""
    marks = {c: f"__given_{c}" for c in raw.columns}
    cleaned = clean(raw.withColumns({mark: F.col(c).isNotNull() for c, mark in marks.items()}))
    columns = [c for c in cleaned.columns if c not in marks.values()]
    lost = [(F.col(c).isNull() & reduce(Column.__or__, [F.col(marks[s]) for s in _MADE_FROM.get(c, [c])])).cast("long") for c in columns]
    return cleaned.select(*columns, reduce(Column.__add__, lost).alias("VALUES_LOST"))
