"""Reports and lookups on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from cardmart.operators import  quality, reports

T = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def txns(spark):
    rows = [
        (1, 10, "A", 1, "Fuel", D("10.00"), "20231002"),
        (2, 10, "A", 2, " fuel", D("-4.00"), "20230930"),
        (3, 20, "B", 1, "Travel", D("5.50"), "20230931"),
        (4, 20, "B", 1, "Dining", None, "20230102"),
        (5, 99, "X", 1, "Fuel", D("7.00"), "20230102"),
        (6, None, "C", None, None, D("1.25"), None),
    ]
    return spark.createDataFrame(rows, "TRANSACTION_ID bigint, CUST_SSN bigint, CREDIT_CARD_NO string, BRANCH_CODE bigint, "
                                       "TRANSACTION_TYPE string, TRANSACTION_VALUE decimal(18,2), TIMEID string")


@pytest.fixture(scope="module")
def holders(spark):
    rows = [(10, "A", "NY", "Town", "Ann"), (20, "B", "NY", None, "Bob"), (10, "C", None, "Town", "Ann"), (30, "D", "CA", "City", None)]
    return spark.createDataFrame(rows, "SSN int, CREDIT_CARD_NO string, CUST_STATE string, CUST_CITY string, FIRST_NAME string")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def expect(df, *wanted):
    assert rows(df) == sorted(wanted, key=repr)


def test_dormant_cards(holders, txns):
    # the window starts on 3 October; an impossible day before it is no purchase in it
    expect(reports.dormant_cards(holders, txns, as_of="20231231", days=90), ("A", 10, "20231002"), ("B", 20, "20230931"), ("C", 10, None), ("D", 30, None))
    expect(reports.dormant_cards(holders, txns, as_of="20231231", days=91), ("B", 20, "20230931"), ("C", 10, None), ("D", 30, None))


def test_spend_rollup(holders, txns):
    expect(reports.spend_rollup_state_city(holders, txns),
           ("city", "NY", "Town", D("6.00"), 2), ("city", "NY", None, D("5.50"), 2), ("city", None, "Town", D("1.25"), 1),
           ("state", "NY", None, D("11.50"), 4), ("state", None, None, D("1.25"), 1), ("all", None, None, D("12.75"), 5))


def test_type_share(holders, txns):
    expect(reports.type_share_by_state(holders, txns),
           ("NY", "Fuel", D("6.00"), 6 / 11.5), ("NY", "Travel", D("5.50"), 5.5 / 11.5), ("NY", "Dining", D("0.00"), 0.0))


def test_cohorts(txns):
    expect(reports.cohort_retention(txns), ("202309", 0, 1, 1), ("202309", 1, 1, 1), ("202301", 0, 2, 2), ("202301", 8, 1, 2))


def test_weekdays(txns):
    # 2 January and 2 October 2023 were Mondays, 30 September a Saturday; 31 September is no day
    expect(reports.weekday_spend_pattern(txns), (1, 3, D("17.00"), 8.5), (6, 1, D("-4.00"), -4.0))


def test_outliers(spark, txns):
    usual = [(k, "A", D("1.00")) for k in range(20)] + [(20, "A", D("100.00")), (21, "B", D("9.00"))]
    t = spark.createDataFrame(usual, "TRANSACTION_ID bigint, CREDIT_CARD_NO string, TRANSACTION_VALUE decimal(18,2)")
    [found] = reports.spend_outliers(t).collect()
    mean, deviation = 120 / 21, 99 / 21 ** 0.5
    assert found[:3] == (20, "A", D("100.00"))
    assert found[3:] == pytest.approx((mean, deviation, (100 - mean) / deviation))


def test_orphans_and_shared_numbers(holders, txns):
    expect(quality.orphan_transactions(holders, txns), (5, 99, "X", False), (6, None, "C", True))
    expect(quality.shared_ssn_holders(holders), (10, 2, ["A", "C"]))
