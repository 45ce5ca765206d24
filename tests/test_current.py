"""Current holders and holder history: latest version, NULL lowest, ties broken by columns."""

from __future__ import annotations

import datetime as dt

from cardmart.operators.current import cardholder_history, current_cardholders
from cardmart.schemas import CARDHOLDER_RAW

TS = "2022-03-04T10:00:00Z"


def raw_rows(spark, rows):
    # Made-up deliveries of holder records.
    full = [(r.get("SSN", 1), r.get("FIRST_NAME", "ann"), None, "lee", r.get("CARD", "C1"), r.get("STREET", "Elm"),
             "1", r.get("CITY", "Town"), "NY", "US", "01000", 5551234567, "a@x.org", r.get("TS", TS)) for r in rows]
    return spark.createDataFrame(full, CARDHOLDER_RAW)


def test_latest_wins_and_null_time_ranks_lowest(spark):
    df = raw_rows(spark, [{"CITY": "Old", "TS": "2021-01-01 00:00:00"}, {"CITY": "New"}, {"CITY": "Null", "TS": "unknown"},
                          {"CARD": "C2", "CITY": "Only", "TS": None}])
    got = {r["CREDIT_CARD_NO"]: r["CUST_CITY"] for r in current_cardholders(df).collect()}
    assert got == {"C1": "New", "C2": "Only"}


def test_ties_follow_each_tables_column_order(spark):
    # Same card and time; one row has the greater address, the other the greater city.
    df = raw_rows(spark, [{"STREET": "Oak", "CITY": "Aaa"}, {"STREET": "Elm", "CITY": "Zzz"}, {"STREET": "Elm", "CITY": "Zzz"}])
    current = current_cardholders(df).collect()
    assert len(current) == 1 and current[0]["CUST_CITY"] == "Zzz"
    history = cardholder_history(df).collect()
    assert len(history) == 1 and history[0]["FULL_STREET_ADDRESS"] == "Oak,1"
    assert history[0]["VALID_FROM"] == dt.datetime(2022, 3, 4, 10) and history[0]["IS_CURRENT"]
