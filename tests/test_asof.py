"""The as-of join at its boundaries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cardmart.operators.asof import attach_holder_as_of


def test_version_valid_at_end_of_purchase_day(spark):
    # Made-up versions of one card's holder record.
    hist = spark.createDataFrame([
        ("C1", dt.datetime(2022, 1, 1), dt.datetime(2022, 3, 4, 23, 59, 59), 1, "A", "NY", "00001"),
        ("C1", dt.datetime(2022, 3, 4, 23, 59, 59), dt.datetime(2022, 3, 5), 2, "B", "NY", "00002"),
        ("C1", dt.datetime(2022, 3, 5), None, 3, "C", "NY", "00003"),
    ], "CREDIT_CARD_NO string, VALID_FROM timestamp, VALID_TO timestamp, SSN int, CUST_CITY string, "
       "CUST_STATE string, CUST_ZIP string")
    txns = spark.createDataFrame([
        (1, "C1", "20220304", Decimal("1.00")), (2, "C1", "20220305", Decimal("2.00")),
        (3, "C1", "20211231", Decimal("3.00")), (4, "C1", "20220230", Decimal("4.00")),
        (5, "C1", None, Decimal("5.00")), (6, "C9", "20220304", Decimal("6.00")),
    ], "TRANSACTION_ID bigint, CREDIT_CARD_NO string, TIMEID string, TRANSACTION_VALUE decimal(18,2)")
    got = {r["TRANSACTION_ID"]: r["HOLDER_SSN"] for r in attach_holder_as_of(txns, hist).collect()}
    assert got == {1: 2, 2: 3, 3: None, 4: None, 5: None, 6: None}


def test_versions_near_month_ends_in_any_session_zone(spark):
    # Made-up versions starting late on the last day of March (UTC).
    hist = spark.createDataFrame([
        ("C1", dt.datetime(2022, 1, 1), dt.datetime(2022, 3, 31, 20), 1, "A", "NY", "00001"),
        ("C1", dt.datetime(2022, 3, 31, 20), None, 2, "B", "NY", "00002"),
    ], "CREDIT_CARD_NO string, VALID_FROM timestamp, VALID_TO timestamp, SSN int, CUST_CITY string, "
       "CUST_STATE string, CUST_ZIP string")
    txns = spark.createDataFrame([(1, "C1", "20220331", Decimal("1.00")), (2, "C1", "20220330", Decimal("2.00")),
                                  (3, "C1", "20220401", Decimal("3.00"))],
                                 "TRANSACTION_ID bigint, CREDIT_CARD_NO string, TIMEID string, TRANSACTION_VALUE decimal(18,2)")
    for zone in ["UTC", "Asia/Tokyo", "America/Los_Angeles"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = {r["TRANSACTION_ID"]: r["HOLDER_SSN"] for r in attach_holder_as_of(txns, hist).collect()}
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == {1: 2, 2: 1, 3: 2}, zone
