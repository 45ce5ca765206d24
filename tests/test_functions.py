"""Column expressions on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardmart import functions as cf
from cardmart.operators.quality import decimal_places, email_ok


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_title_case_keeps_spaces_and_inner_marks(spark):
    got = one_col(spark, ["mARY ann o'NEIL-smith", "  jean  luc", "ÉMILE", None, ""], "string", cf.title_case)
    assert got == ["Mary Ann O'neil-smith", "  Jean  Luc", "Émile", None, ""]


def test_phone_formats_by_position(spark):
    got = one_col(spark, [5551234567, 5551234, None], "bigint", cf.format_phone)
    assert got == ["(555)123-4567", "(555)123-4", None]


def test_full_street_address_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("Elm St", "12"), ("Elm St", None)], "s string, a string")
    got = [r[0] for r in df.select(cf.full_street_address(F.col("s"), F.col("a"))).collect()]
    assert got == ["Elm St,12", None]


def test_parse_instant_offsets_zoneless_and_junk(spark):
    got = one_col(spark, ["2018-04-21T12:49:02.000-04:00", "2022-03-04 10:00:00", "2022-03-04T10:00:00Z",
                          "unknown", None, "2018-04-21T12:49:02+05"], "string", cf.parse_instant)
    assert got[0] == dt.datetime(2018, 4, 21, 16, 49, 2)
    assert got[1] == dt.datetime(2022, 3, 4, 10, 0, 0)
    assert got[2] == dt.datetime(2022, 3, 4, 10, 0, 0)
    assert got[3:5] == [None, None]
    assert got[5] == dt.datetime(2018, 4, 21, 7, 49, 2)


def test_parse_instant_reads_whole_text_only(spark):
    got = one_col(spark, ["2018-04-21", "2018-04-21 12:49", "2018-04-21T12:49-0400", "2018-04-21T12:49:02.5Z",
                          "2022", "12:30", "2022-03", "2018-04-21 junk", "2018-02-30"], "string", cf.parse_instant)
    assert got[:4] == [dt.datetime(2018, 4, 21), dt.datetime(2018, 4, 21, 12, 49), dt.datetime(2018, 4, 21, 16, 49),
                       dt.datetime(2018, 4, 21, 12, 49, 2, 500000)]
    assert got[4:] == [None] * 5


def test_parse_instant_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2022-03-04 10:00:00",)], "c string")
        got = df.select(F.unix_seconds(cf.parse_instant(F.col("c")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == int(dt.datetime(2022, 3, 4, 10, tzinfo=dt.timezone.utc).timestamp())


def test_timeid_without_calendar_check(spark):
    df = spark.createDataFrame([(2018, 2, 5), (2018, 2, 30), (2018, 12, 31), (2018, None, 1)], "y bigint, m bigint, d bigint")
    got = [r[0] for r in df.select(cf.timeid(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert got == ["20180205", "20180230", "20181231", None]


def test_real_date_rejects_impossible_days(spark):
    got = one_col(spark, ["20220228", "20220230", "2022023", None], "string", cf.is_real_date)
    assert got == [True, False, False, False]


def test_cents_round_half_away_from_zero_from_shortest_text(spark):
    got = one_col(spark, [12.345, -0.005, 2.675, 10.0, None, 1e-05], "double", cf.to_cents)
    assert got == [Decimal("12.35"), Decimal("-0.01"), Decimal("2.68"), Decimal("10.00"), None, Decimal("0.00")]


def test_decimal_places_of_shortest_text(spark):
    got = one_col(spark, [12.34, 12.345, 10.0, 1e-05, 1.5e-3, 12345678.9], "double", decimal_places)
    assert got == [2, 3, 0, 5, 4, 1]


def test_mask_keeps_length_and_last_four(spark):
    got = one_col(spark, ["4004741697208947", "4004 7416", "123", None], "string", cf.mask_card)
    assert got == ["************8947", "*****7416", "123", None]


def test_standard_type_folds_case_and_spaces(spark):
    got = one_col(spark, [" Fuel", "CASH ADVANCE ", "online", "Gas", None], "string", cf.standard_type)
    assert got == ["Fuel", "Cash Advance", "Online", None, None]


def test_email_rule(spark):
    got = one_col(spark, ["a.b@example.org", "a@b.c", "@example.org", "a@@example.org", "a b@example.org",
                          "a@.example", "a@example.", "a@example", None], "string", email_ok)
    assert got == [True, True, False, False, False, False, False, False, False]


def test_lateness_rounds_down(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 3, 5, 23, 59), dt.date(2022, 3, 1)),
                                (dt.datetime(2022, 2, 28, 12, 0), dt.date(2022, 3, 1))], "t timestamp, d date")
    got = [r[0] for r in df.select(cf.lateness_days(F.col("t"), F.col("d"))).collect()]
    assert got == [4, -1]
