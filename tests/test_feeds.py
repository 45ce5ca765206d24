"""Loading from JSON files with a reconciliation, and live requests of the loan feed."""

from __future__ import annotations

import json
import time

import pytest
from pyspark.sql import functions as F

from cardmart.plans import streams
from cardmart.schemas import LOAN_PAGE
from cardmart.sources.http import fetch_attempts


def deliver(folder, texts):
    for name, files in texts.items():
        (folder / f"{name}.json").mkdir(parents=True)
        for k, text in enumerate(files):
            (folder / f"{name}.json" / f"{k}.json").write_text(text if isinstance(text, str) else json.dumps(text, indent=1))


# Made-up deliveries: an SSN too long for an int, an unknown date, half an address and a month left out.
DELIVERY = {
    "cardholder": [[{"SSN": 99999999999, "CREDIT_CARD_NO": "1", "STREET_NAME": "Elm St", "LAST_UPDATED": "unknown"}, {"SSN": 5, "CREDIT_CARD_NO": "2"}], []],
    "branch_office": [[{"BRANCH_CODE": 1}]],
    "card_txn": [[{"TRANSACTION_ID": 1, "YEAR": 2023, "DAY": 3, "TRANSACTION_VALUE": 1.005, "LOADED_AT": "2024-01-02T03:04:05.678901Z"}]],
}


def test_a_row_for_each_attempt(spark):
    def made_up(url, timeout):
        if url == "slow":
            time.sleep(5)
        if url == "broken":
            raise ConnectionError("reset")
        return {"busy": (503, "wait"), "gone": (404, "no")}.get(url, (200, "[]"))

    urls = spark.createDataFrame([(u,) for u in ("slow", "broken", "busy", "gone", "fine")], "URL string")
    rows = fetch_attempts(urls, attempts=2, timeout=0.5, backoff=0.0, fetch=made_up, tasks=2).orderBy("URL", "ATTEMPT").collect()
    assert [(r.URL, r.ATTEMPT, r.HTTP_STATUS, r.BODY) for r in rows] == [
        ("broken", 1, None, None), ("broken", 2, None, None), ("busy", 1, 503, "wait"), ("busy", 2, 503, "wait"),
        ("fine", 1, 200, "[]"), ("gone", 1, 404, "no"), ("slow", 1, None, None), ("slow", 2, None, None)]
    assert all((r.ERROR is None) == (r.HTTP_STATUS is not None) for r in rows)
    assert all(a.FETCHED_AT < b.FETCHED_AT for a, b in zip(rows, rows[1:]) if a.URL == b.URL)


def test_landed_responses_are_ingested(spark, tmp_path):
    page = tmp_path / "page.json"
    page.write_text('[{"APPLICATION_ID": "A1", "LOAN_AMOUNT": 5}]')
    urls = [page.as_uri(), page.as_uri(), "no such scheme", "http://", (tmp_path / "none").as_uri()]
    spark.createDataFrame([(u, None, None, None, None) for u in urls], LOAN_PAGE).write.parquet(str(tmp_path / "loan_page.parquet"))
    attempts = streams.loan_feed_fetch(spark, str(tmp_path), attempts=3, backoff=0.0)
    got = {r.URL: (r.n, r.status) for r in attempts.groupBy("URL").agg(F.count("ATTEMPT").alias("n"), F.max("HTTP_STATUS").alias("status")).collect()}
    assert got == {page.as_uri(): (1, 200), "no such scheme": (3, None), "http://": (3, None), (tmp_path / "none").as_uri(): (3, None)}
    assert [r.APPLICATION_ID for r in streams.ingest_loan_feed(spark, str(tmp_path), landed=True).collect()] == ["A1"]


def test_known_pages_are_not_fetched_again(spark, tmp_path):
    log = tmp_path / "log"

    def made_up(url, timeout):
        with open(log, "a") as out:
            out.write(url + "\n")
        return 200, '[{"APPLICATION_ID": "%s"}]' % url

    for wanted in (["p1", "p2"], ["p1", "p2", "p3"]):
        urls = spark.createDataFrame([(u,) for u in wanted], "URL string")
        out = streams.ingest_loan_feed(spark, str(tmp_path), urls, fetch=made_up)
        assert sorted(r.APPLICATION_ID for r in out.collect()) == wanted
    assert sorted(log.read_text().split()) == ["p1", "p2", "p3"]
