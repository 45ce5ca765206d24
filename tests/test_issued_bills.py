"""Issued bills: late changes go on later bills, and a stop and restart issues none twice."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cardmart.schemas import CARD_TXN_RAW
from cardmart.sources.tables import read_raw
from cardmart.streaming.bills import postings, run_issued_bills, transaction_versions
from tests.test_streaming import FILES, land_in_parts, rows


def bill(spark, source, root, **options):
    return run_issued_bills(spark, str(source), str(root), 1, FILES, **options)


def test_worked_out_by_hand(spark, tmp_path):
    def delivery(number, card, amount, *landed):
        return (number, 5, card, 1, "Fuel", amount, 2023, 1, 1, dt.datetime(2023, *landed))

    # Made-up deliveries: a correction in the same month, one later, one that moves to another card, and an exact repeat.
    files = [[delivery(1, "A", 10.0, 1, 5), delivery(2, "A", 5.0, 1, 6)], [delivery(1, "A", 11.0, 1, 7)],
             [delivery(2, "A", 7.5, 3, 1), delivery(2, "A", 7.5, 3, 1), delivery(3, "B", None, 3, 2)], [delivery(1, "B", 11.0, 4, 1)]]
    for k, part in enumerate(files):
        spark.createDataFrame(part, CARD_TXN_RAW).coalesce(1).write.parquet(str(tmp_path / "in" / f"card_txn_{k}.parquet"))
    got = [(r[0], r[1], *map(float, r[2:])) for r in bill(spark, tmp_path / "in", tmp_path / "out").orderBy("CREDIT_CARD_NO", "BILL_MONTH").collect()]
    assert got == [
        ("A", "202301", 0, 2, 16, 0, 16), ("A", "202302", 16, 0, 0, 0, 16), ("A", "202303", 16, 0, 0, 2.5, 18.5), ("A", "202304", 18.5, 0, 0, -11, 7.5),
        ("B", "202303", 0, 1, 0, 0, 0), ("B", "202304", 0, 0, 0, 11, 11)]
    # what comes for a month already billed goes on the next bill
    spark.createDataFrame([delivery(1, "B", 12.0, 4, 9), delivery(9, "A", 1.0, 4, 9), delivery(8, "C", 2.0, 5, 1)], CARD_TXN_RAW).coalesce(1).write.parquet(str(tmp_path / "in" / "card_txn_9.parquet"))
    again = bill(spark, tmp_path / "in", tmp_path / "out")
    assert again.count() == len(got) + 3
    late = [(r[0], *map(float, r[2:])) for r in again.filter("BILL_MONTH = '202305'").orderBy("CREDIT_CARD_NO").collect()]
    assert late == [("A", 7.5, 1, 1, 0, 8.5), ("B", 11, 0, 0, 1, 12), ("C", 0, 1, 2, 0, 2)]


def test_a_restart_gives_the_bills_of_one_run(spark, data_dirs, tmp_path):
    raw = read_raw(spark, data_dirs["sf0.001"], "card_txn")
    whole, land, held = tmp_path / "whole", tmp_path / "land", tmp_path / "held"
    for folder in (whole, land, held):
        folder.mkdir()
    raw.coalesce(1).write.parquet(str(whole / "card_txn.parquet"))
    land_in_parts(raw, str(land), 3)
    os.rename(land / "card_txn_003.parquet", held / "card_txn_003.parquet")
    early = bill(spark, land, tmp_path / "store", input_ends=False)
    issued = rows(early)
    os.rename(held / "card_txn_003.parquet", land / "card_txn_003.parquet")
    final = bill(spark, land, tmp_path / "store")
    assert rows(final) == rows(bill(spark, whole, tmp_path / "other"))
    assert issued and rows(final.filter(F.col("BILL_MONTH") <= max(r[1] for r in issued))) == issued
    assert rows(bill(spark, land, tmp_path / "store")) == rows(final)


def test_a_delivery_posts_once(spark):
    # Made-up: one transaction delivered once, another corrected within its month and once more later.
    landed = [(1, "A", 1.0, dt.datetime(2023, 1, 5)), (2, "A", 2.0, dt.datetime(2023, 1, 5)), (2, "B", 3.0, dt.datetime(2023, 1, 6)), (2, "B", 4.0, dt.datetime(2023, 2, 1))]
    deliveries = spark.createDataFrame(landed, "TRANSACTION_ID bigint, CREDIT_CARD_NO string, TRANSACTION_VALUE double, LOADED_AT timestamp")
    got = sorted((r.CREDIT_CARD_NO, r.MONTH % 12 + 1, r.NEW_COUNT, float(r.CHANGE)) for r in postings(transaction_versions(deliveries)).select("P.*").collect())
    assert got == [("A", 1, 0, 0), ("A", 1, 1, 1), ("B", 1, 1, 3), ("B", 2, 0, -3), ("B", 2, 0, 4)]
