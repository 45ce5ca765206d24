"""Holder edits: single-field updates, card reassignment, batch edits and their audit."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardmart.operators import updates
from cardmart.schemas import HOLDER_COLUMNS

AS_OF = dt.datetime(2024, 1, 1)
T0 = dt.datetime(2020, 1, 1)


def holders(spark):
    # Made-up holders for the test.
    rows = [
        (101, "Ann", "b", "Lee", "1111", "Town", "NY", "US", "01000", "(555)123-4567", "ann@x.org", T0, "Elm,1"),
        (102, "Bob", None, "Ray", "2222", "City", "CA", "US", "90000", None, "bob@x.org", T0, "Oak,2"),
        (103, "Cy", None, "Fox", "3333", "Ville", "TX", "US", "70000", None, None, None, None),
    ]
    schema = ("SSN int, FIRST_NAME string, MIDDLE_NAME string, LAST_NAME string, CREDIT_CARD_NO string, "
              "CUST_CITY string, CUST_STATE string, CUST_COUNTRY string, CUST_ZIP string, CUST_PHONE string, "
              "CUST_EMAIL string, LAST_UPDATED timestamp, FULL_STREET_ADDRESS string")
    return spark.createDataFrame(rows, schema)


def by_card(df):
    return {r["CREDIT_CARD_NO"]: r for r in df.collect()}


def test_update_field_stamps_even_when_unchanged(spark):
    out = by_card(updates.update_cardholder_field(holders(spark), "1111", "FIRST_NAME", "aLEX", AS_OF))
    assert out["1111"]["FIRST_NAME"] == "aLEX" and out["1111"]["LAST_UPDATED"] == AS_OF
    assert out["2222"]["LAST_UPDATED"] == T0
    same = by_card(updates.update_cardholder_field(holders(spark), "2222", "CUST_CITY", "City", AS_OF))
    assert same["2222"]["LAST_UPDATED"] == AS_OF


def test_update_unknown_card_changes_nothing(spark):
    before = sorted(map(tuple, holders(spark).collect()), key=repr)
    after = sorted(map(tuple, updates.update_cardholder_field(holders(spark), "9999", "CUST_CITY", "X", AS_OF).collect()), key=repr)
    assert before == after


def test_update_rejects_unknown_field_and_bad_ssn(spark):
    with pytest.raises(ValueError):
        updates.update_cardholder_field(holders(spark), "1111", "first_name", "x", AS_OF)
    with pytest.raises(ValueError):
        updates.update_cardholder_field(holders(spark), "1111", "SSN", "12a", AS_OF)
    with pytest.raises(ValueError):
        updates.update_cardholder_field(holders(spark), "1111", "SSN", "3000000000", AS_OF)
    out = by_card(updates.update_cardholder_field(holders(spark), "1111", "SSN", "0123", AS_OF))
    assert out["1111"]["SSN"] == 123


def test_reassign_stamps_and_refuses_held_numbers(spark):
    out = by_card(updates.reassign_card_number(holders(spark), "1111", "4444", AS_OF))
    assert "1111" not in out and out["4444"]["LAST_UPDATED"] == AS_OF and out["4444"]["SSN"] == 101
    with pytest.raises(updates.CardCollisionError):
        updates.reassign_card_number(holders(spark), "1111", "2222", AS_OF)
    same = by_card(updates.reassign_card_number(holders(spark), "1111", "1111", AS_OF))
    assert same["1111"]["LAST_UPDATED"] == AS_OF


def edits(spark, rows):
    return spark.createDataFrame([(s, c, f, v, T0) for s, c, f, v in rows],
                                 "EDIT_SEQ bigint, CREDIT_CARD_NO string, FIELD string, NEW_VALUE string, EDITED_AT timestamp")


def test_batch_edits_last_wins_and_card_change_follows_holder(spark):
    e = edits(spark, [
        (1, "1111", "CUST_EMAIL", "old@x.org"),
        (2, "1111", "CREDIT_CARD_NO", "5555"),
        (3, "1111", "CUST_EMAIL", "new@x.org"),
        (4, "2222", "CUST_PHONE", None),
        (5, "2222", "SSN", "12x"),
        (6, "2222", "cust_city", "Nowhere"),
        (7, "9999", "CUST_CITY", "Nowhere"),
        (8, "3333", "SSN", "777"),
    ])
    out = by_card(updates.apply_cardholder_edits(holders(spark), e, AS_OF))
    assert set(out) == {"5555", "2222", "3333"}
    assert out["5555"]["CUST_EMAIL"] == "new@x.org" and out["5555"]["LAST_UPDATED"] == AS_OF
    assert out["5555"]["FIRST_NAME"] == "Ann"
    assert out["2222"]["CUST_PHONE"] is None and out["2222"]["CUST_CITY"] == "City" and out["2222"]["SSN"] == 102
    assert out["2222"]["LAST_UPDATED"] == AS_OF
    assert out["3333"]["SSN"] == 777
    audit = {r["EDIT_SEQ"]: r["OUTCOME"] for r in updates.cardholder_edit_audit(holders(spark), e).collect()}
    assert audit == {1: "superseded", 2: "applied", 3: "applied", 4: "applied", 5: "bad_value",
                     6: "unknown_field", 7: "unknown_card", 8: "applied"}


def test_batch_edits_refuse_card_collisions(spark):
    e = edits(spark, [(1, "1111", "CREDIT_CARD_NO", "2222")])
    with pytest.raises(updates.CardCollisionError):
        updates.apply_cardholder_edits(holders(spark), e, AS_OF)


def test_batch_edits_equal_single_edits_in_sequence(spark):
    e = edits(spark, [(1, "1111", "CUST_CITY", "A"), (2, "2222", "LAST_NAME", "B"), (3, "1111", "CUST_ZIP", "99999")])
    batch = updates.apply_cardholder_edits(holders(spark), e, AS_OF)
    seq = holders(spark)
    for card, field, value in [("1111", "CUST_CITY", "A"), ("2222", "LAST_NAME", "B"), ("1111", "CUST_ZIP", "99999")]:
        seq = updates.update_cardholder_field(seq, card, field, value, AS_OF)
    key = lambda df: sorted((tuple(r) for r in df.select(*HOLDER_COLUMNS).orderBy(F.col("CREDIT_CARD_NO")).collect()), key=repr)
    assert key(batch) == key(seq)
