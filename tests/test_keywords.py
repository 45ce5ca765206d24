"""Options of the jobs that leave their default result as it is."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cardmart.plans import jobs, streams
from cardmart.plans.inputs import raw


def test_edits_last_when_they_start_from_the_saved_table(spark, data_dirs):
    data, card = data_dirs["sf0.001"], jobs.EXAMPLE_CARD
    jobs.update_cardholder_field(spark, data, field="CUST_CITY", value="Newtown")
    both = jobs.update_cardholder_field(spark, data, field="CUST_STATE", value="ZZ", base="saved")
    assert both.filter(F.col("CREDIT_CARD_NO") == card).select("CUST_CITY", "CUST_STATE").first()[:] == ("Newtown", "ZZ")
    anew = jobs.update_cardholder_field(spark, data, field="CUST_STATE", value="ZZ")
    assert anew.filter(F.col("CREDIT_CARD_NO") == card).first()["CUST_CITY"] != "Newtown"
    with pytest.raises(ValueError):
        jobs.reassign_card_number(spark, data, base="other")


def test_json_loads_equal_parquet_loads(spark, data_dirs, tmp_path):
    for name, load in (("cardholder", jobs.load_cardholders), ("branch_office", jobs.load_branches), ("card_txn", jobs.load_card_transactions)):
        raw(spark, data_dirs["sf0.001"], name).write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(str(tmp_path / f"{name}.json"))
        from_json, from_parquet = load(spark, str(tmp_path), file_format="json_lines"), load(spark, data_dirs["sf0.001"])
        assert from_json.columns == from_parquet.columns and from_json.count() == from_parquet.count()
        assert from_json.exceptAll(from_parquet).isEmpty()


def test_json_arrays_load_whole(spark, data_dirs, tmp_path):
    branches = raw(spark, data_dirs["sf0.001"], "branch_office")
    (tmp_path / "branch_office.json").write_text(json.dumps([r.asDict() for r in branches.collect()], indent=2))
    from_json, from_parquet = jobs.load_branches(spark, str(tmp_path), file_format="json"), jobs.load_branches(spark, data_dirs["sf0.001"])
    assert from_json.count() == from_parquet.count() and from_json.exceptAll(from_parquet).isEmpty()
    with pytest.raises(ValueError):
        jobs.load_branches(spark, str(tmp_path), file_format="csv")


def test_feed_pages_can_be_fetched(spark, tmp_path):
    urls = spark.createDataFrame([("http://feed.test/1",), ("http://feed.test/2",)], "URL string")
    # Made-up pages of a feed: the second is down at first.
    page = lambda url: json.dumps([{"APPLICATION_ID": url[-1], "APPLICATION_STATUS": "Approved"}])
    down = streams.ingest_loan_feed(spark, str(tmp_path), urls, retries=0, fetch=lambda url, _: (200, page(url)) if url.endswith("1") else (503, "busy"))
    assert [r["APPLICATION_ID"] for r in down.collect()] == ["1"]
    up = streams.ingest_loan_feed(spark, str(tmp_path), urls, retries=0, fetch=lambda url, _: (200, page(url)))
    assert sorted(r["APPLICATION_ID"] for r in up.collect()) == ["1", "2"]
