"""Restated months, households, carried-over card numbers and lapsing cards, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal as D

import pytest

from cardmart.operators import lapse_model
from cardmart.operators.households import household_profile
from cardmart.operators.restatements import monthly_spend_restatements
from cardmart.operators.updates import CardCollisionError, rekey_transactions

RAW = ("TRANSACTION_ID bigint, CUST_SSN bigint, CREDIT_CARD_NO string, BRANCH_CODE bigint, TRANSACTION_TYPE string, "
       "TRANSACTION_VALUE double, YEAR bigint, MONTH bigint, DAY bigint, LOADED_AT timestamp")
TXN = "TRANSACTION_ID bigint, CUST_SSN bigint, CREDIT_CARD_NO string, TRANSACTION_VALUE decimal(18,2), TIMEID string"
HOLDER = ("SSN int, FIRST_NAME string, MIDDLE_NAME string, LAST_NAME string, CREDIT_CARD_NO string, CUST_CITY string, "
          "CUST_STATE string, CUST_COUNTRY string, CUST_ZIP string, CUST_PHONE string, CUST_EMAIL string, "
          "LAST_UPDATED timestamp, FULL_STREET_ADDRESS string")


def at(month: int, day: int = 1, hour: int = 0) -> dt.datetime:
    return dt.datetime(2022, month, day, hour, tzinfo=dt.timezone.utc)


def holder(ssn, card, updated=None, email=None):
    return (ssn, "Ann", None, "Lee", card, None, None, None, None, None, email, updated, None)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_restated_months(spark):
    def delivery(number, value, month, landed):
        return (number, 1, "A", 1, "Fuel", value, 2022, month, 5, landed)

    raw = spark.createDataFrame([
        delivery(1, 10.0, 1, at(1, 31, 23)), delivery(1, 10.0, 1, at(1, 31, 23)),
        delivery(1, 12.0, 1, at(3, 1)), delivery(1, 12.5, 1, at(3, 2)),  # corrected twice in one month
        delivery(2, None, 1, at(2, 1)),                                  # late, without an amount
        delivery(3, 7.0, 2, at(2, 3)), delivery(3, 7.0, 3, at(5, 1)),    # moves to another month
        delivery(4, 1.0, None, at(6, 1)),                                # no day, yet June is a month of landings
    ], RAW)
    assert rows(monthly_spend_restatements(raw)) == sorted([
        ("202201", "202201", 1, D("10.00"), D("10.00")), ("202201", "202202", 2, D("10.00"), D("0.00")),
        ("202201", "202203", 2, D("12.50"), D("2.50")), ("202201", "202205", 2, D("12.50"), D("0.00")),
        ("202201", "202206", 2, D("12.50"), D("0.00")),
        ("202202", "202202", 1, D("7.00"), D("7.00")), ("202202", "202203", 1, D("7.00"), D("0.00")),
        ("202203", "202205", 1, D("7.00"), D("7.00")), ("202203", "202206", 1, D("7.00"), D("0.00")),
    ], key=repr)
    assert monthly_spend_restatements(raw.limit(0)).count() == 0


def test_households(spark):
    holders = spark.createDataFrame([holder(1, "A", at(1), "old"), holder(1, "C", at(2), "new"), holder(2, "B", at(2), "other"),
                                     holder(None, "D")], HOLDER)
    clusters = spark.createDataFrame([("A", "A"), ("B", "A"), ("C", "A"), ("D", "D")], "CREDIT_CARD_NO string, CLUSTER_ID string")
    txns = spark.createDataFrame([(1, 1, "A", D("1.50"), "20220101"), (2, 9, "B", None, "20220301"), (3, 1, "X", D("5.00"), "20220401")], TXN)
    loans = spark.createDataFrame([("L1", 1, "Approved"), ("L1", 1, "Approved"), ("L2", 2, "approved"), ("L3", 3, "Approved"), ("L4", None, "Approved")],
                                  "APPLICATION_ID string, CUST_SSN bigint, APPLICATION_STATUS string")
    assert rows(household_profile(clusters, holders, txns, loans)) == [
        ("A", 3, 2, "B", "other", None, None, 2, D("1.50"), "20220301", 2, 1),
        ("D", 1, 0, "D", None, None, None, 0, D("0.00"), None, 0, 0)]


def test_transactions_follow_edited_cards(spark):
    holders = spark.createDataFrame([holder(1, "A"), holder(2, "B"), holder(3, "C")], HOLDER)
    txns = spark.createDataFrame([(1, 1, "A", D("1.00"), "20220101"), (2, 5, "A", D("2.00"), None), (3, None, "A", None, None),
                                  (4, 2, "B", D("3.00"), None), (5, 3, "C", D("4.00"), None), (6, 1, "N", D("5.00"), None)], TXN)
    edits = spark.createDataFrame([(1, "A", "CREDIT_CARD_NO", "N"), (2, "A", "SSN", "11"), (3, "B", "CREDIT_CARD_NO", None), (4, "C", "SSN", "3")],
                                  "EDIT_SEQ bigint, CREDIT_CARD_NO string, FIELD string, NEW_VALUE string")
    assert rows(rekey_transactions(txns, holders, edits, at(1))) == [
        (1, "N", 11, D("1.00"), "20220101", True), (2, "N", 5, D("2.00"), None, True), (3, "N", None, None, None, True),
        (4, "B", 2, D("3.00"), None, False), (5, "C", 3, D("4.00"), None, False), (6, "N", 1, D("5.00"), None, False)]
    clash = edits.selectExpr("EDIT_SEQ", "CREDIT_CARD_NO", "FIELD", "'C' AS NEW_VALUE").filter("EDIT_SEQ = 1")
    with pytest.raises(CardCollisionError):
        rekey_transactions(txns, holders, clash, at(1))


def test_cards_that_lapse(spark):
    # cards S are used every 90 days, cards F every 4 days, each starting on its own day
    start = dt.date(2021, 1, 1)
    uses = [(f"{kind}{card}", (start + dt.timedelta(days=day)).strftime("%Y%m%d"))
            for kind, gap in (("S", 90), ("F", 4)) for card in range(15) for day in range(card * 5 % gap, 730, gap)]
    txns = spark.createDataFrame([*uses, ("S0", "20220931"), ("Z", None), ("Y", "20221215")], "CREDIT_CARD_NO string, TIMEID string")
    scores = []
    for some in (txns, txns.filter("TIMEID <= '20221101'")):
        activity = lapse_model.card_activity(some, "20221101")
        scores.append(dict(map(tuple, lapse_model.score(lapse_model.train(activity, "20221101"), activity, "20221101").collect())))
    assert scores[0].keys() == scores[1].keys() == {card for card, _ in uses}
    assert all(abs(p - scores[1][card]) < 1e-6 for card, p in scores[0].items())
    assert max(p for card, p in scores[0].items() if card[0] == "F") < 0.2 < sum(p for card, p in scores[0].items() if card[0] == "S") / 15
    scored = lapse_model.score(lapse_model.train(activity, "20221101"), activity, "20221101")
    assert "UDF" not in scored._jdf.queryExecution().executedPlan().toString()
    first = lapse_model.card_activity(txns, "20210101")
    [alone, *_] = lapse_model.score(lapse_model.train(first, "20210101"), first, "20210101").collect()
    assert alone["LAPSE_PROBABILITY"] == pytest.approx(math.exp(-1.5))
