"""The holder master: the same table however changes are split into runs and ordered."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cardmart.operators import master
from cardmart.plans import jobs
from cardmart.plans.inputs import table_root
from cardmart.schemas import CARDHOLDER_EDIT, CARDHOLDER_RAW, HOLDER_COLUMNS
from cardmart.sources.snapshots import read_snapshot
from cardmart.sources.tables import read_raw


def record(card, city, updated, phone=5551234567):
    return (7, "ANN", "b", "lee", card, "Elm St", "1", city, "NY", "USA", "01000", phone, "a@x.org", updated)


def land(spark, folder, records, edits):
    spark.createDataFrame(records, CARDHOLDER_RAW).write.parquet(f"{folder}/cardholder.parquet")
    spark.createDataFrame(edits, CARDHOLDER_EDIT).write.parquet(f"{folder}/cardholder_edit.parquet")


def test_edits_last_and_later_changes_build_on_them(spark, tmp_path):
    day = [dt.datetime(2024, 1, d) for d in range(1, 10)]
    # Made-up deliveries: an edit of a card that comes later, one older than the record, a tie, and a swap of numbers.
    land(spark, tmp_path / "one", [record("1111", "Old", "2024-01-03"), record("2222", "Two", None)], [
        (1, "1111", "CUST_CITY", "Typed", day[1]), (2, "1111", "CUST_EMAIL", None, day[2]), (3, "3333", "FIRST_NAME", "eve", day[4]),
        (4, "2222", "CREDIT_CARD_NO", "1111", day[0]), (5, "2222", "SSN", "x1", day[8]), (6, "2222", "cust_city", "No", day[8])])
    got = {r.SOURCE_CARD_NO: r for r in jobs.cardholder_master(spark, str(tmp_path / "one"), "ours").collect()}
    assert set(got) == {"1111", "2222"}
    assert (got["1111"].CUST_CITY, got["1111"].CUST_EMAIL, got["1111"].LAST_UPDATED) == ("Old", None, day[2])
    assert (got["2222"].CREDIT_CARD_NO, got["2222"].SSN, got["2222"].LAST_UPDATED) == ("1111", 7, day[0])
    shared = read_snapshot(spark, table_root(spark, "shared_card_numbers"))
    assert sorted(map(tuple, shared.select("CREDIT_CARD_NO", "SOURCE_CARD_NO").collect())) == [("1111", "1111"), ("1111", "2222")]

    land(spark, tmp_path / "two", [record("3333", "Three", "2024-01-02", None), record("1111", "New", "2024-01-06")],
         [(7, "2222", "CREDIT_CARD_NO", "4444", day[5]), (8, "1111", "CUST_CITY", "Typed again", day[4])])
    got = {r.SOURCE_CARD_NO: r for r in jobs.cardholder_master(spark, str(tmp_path / "two"), "ours").collect()}
    assert (got["3333"].FIRST_NAME, got["3333"].LAST_NAME, got["3333"].LAST_UPDATED) == ("eve", "Lee", day[4])
    assert (got["1111"].CUST_CITY, got["1111"].CUST_EMAIL, got["2222"].CREDIT_CARD_NO) == ("New", "a@x.org", "4444")
    assert read_snapshot(spark, table_root(spark, "shared_card_numbers")).isEmpty()


def test_any_split_into_runs_gives_the_same_table(spark, data_dirs):
    folder = data_dirs["sf0.001"]
    records, edits = read_raw(spark, folder, "cardholder"), read_raw(spark, folder, "cardholder_edit")

    def table(memory):
        return sorted(map(str, master.delivered_holders(master.with_current_fields(memory)).collect()))

    whole = table(master.merged(master.record_changes(records), master.edit_changes(edits)))
    assert len(whole) == records.select("CREDIT_CARD_NO").distinct().count()
    for seed in range(3):
        runs = [records.withColumn("RUN", F.floor(F.rand(seed) * 4)).checkpoint(), edits.withColumn("RUN", F.floor(F.rand(seed + 9) * 4)).checkpoint()]
        memory = None
        for run in random.Random(seed).sample(range(4), 4):
            parts = [master.record_changes(runs[0].filter(F.col("RUN") == run)), master.edit_changes(runs[1].filter(F.col("RUN") == run))]
            memory = master.merged(*parts, *([memory] if memory else [])).checkpoint()
        assert table(memory) == whole


def test_columns(spark, data_dirs):
    assert jobs.cardholder_master(spark, data_dirs["sf0.001"]).columns == ["SOURCE_CARD_NO", *HOLDER_COLUMNS]
