"""Loan-feed parsing, quarantine and drift on made-up responses, and the ingest rerun."""

from __future__ import annotations

import datetime as dt
import os
from cardmart.plans.loan_feed import ingest_batch, ingest_new, loan_table, quarantine_table
from cardmart.sources.snapshots import write_once

T = dt.datetime(2023, 12, 1)
GOOD = ('[{"APPLICATION_ID": "A1", "CUST_SSN": 123, "APPLIED_AT": "2023-11-01T10:00:00Z", "LOAN_AMOUNT": "7600",'
        ' "TERM_MONTHS": 36, "PRIOR_DEFAULT": false, "APPLICATION_STATUS": "Approved", "CHANNEL": "web"},\n'
        ' {"APPLICATION_ID": "A2", "LOAN_AMOUNT": 100.5, "CREDIT_SCORE": "x"}]')


def pages(spark):
    # Made-up fetches of a paged feed: good, empty, truncated, error pages and a retry.
    rows = [
        ("u1", T, 200, GOOD, None),
        ("u2", T, 200, "[]", None),
        ("u3", T, 200, '[{"APPLICATION_ID": "A3"', None),
        ("u4", T, 503, "<html><body>Service Unavailable</body></html>", None),
        ("u4", T + dt.timedelta(hours=1), 200, '[{"APPLICATION_ID": "A4", "APPLICATION_STATUS": "Rejected"}]', None),
        ("u5", T, 404, '{"error": "page not found"}', None),
        ("u6", T, None, None, "connection reset by peer"),
        ("u7", T, 200, '[1, {"APPLICATION_ID": "A7"}]', None),
        ("u1", T + dt.timedelta(hours=2), 200, GOOD, None),
    ]
    return spark.createDataFrame(rows, "URL string, FETCHED_AT timestamp, HTTP_STATUS bigint, BODY string, ERROR string")


def test_ingest_rerun_appends_no_id_twice(spark, tmp_path):
    root = str(tmp_path / "feed")
    ingest_batch(spark, pages(spark), root, "b1")
    ingest_batch(spark, pages(spark), root, "b1")
    ingest_batch(spark, pages(spark), root, "b2")
    table = loan_table(spark, root)
    assert sorted(r[0] for r in table.select("APPLICATION_ID").collect()) == ["A1", "A2", "A4"]
    assert quarantine_table(spark, root).filter("BODY IS NOT NULL").count() >= 3


def test_each_run_takes_in_what_has_landed_since(spark, tmp_path):
    root, all_pages = str(tmp_path / "feed"), pages(spark)
    ingest_new(spark, all_pages.filter("URL < 'u4'"), root)
    assert sorted(r[0] for r in loan_table(spark, root).select("APPLICATION_ID").collect()) == ["A1", "A2"]
    # a run that stopped after archiving the first response of u4
    write_once(all_pages.filter("URL = 'u4' and HTTP_STATUS = 503"), f"{root}/raw_responses/batch=stopped")
    for _ in range(2):
        ingest_new(spark, all_pages, root)
        assert sorted(r[0] for r in loan_table(spark, root).select("APPLICATION_ID").collect()) == ["A1", "A2", "A4"]
        assert len(os.listdir(f"{root}/raw_responses")) == 3
    assert quarantine_table(spark, root).count() == 5


def test_fetch_then_ingest_skips_ingested_urls_on_rerun(spark, tmp_path):
    from cardmart.plans.loan_feed import fetch_and_ingest
    pages_dir = tmp_path / "pages"
    pages_dir.mkdir()
    (pages_dir / "p1.json").write_text(GOOD)
    (pages_dir / "p2.json").write_text('[{"APPLICATION_ID": "B1", "APPLICATION_STATUS": "Approved"}]')
    urls = spark.createDataFrame([((pages_dir / n).as_uri(),) for n in ("p1.json", "p2.json", "p3.json")], "URL string")
    root = str(tmp_path / "feed")
    fetch_and_ingest(spark, urls, root, "r1", retries=0, backoff=0.0)
    assert sorted(r[0] for r in loan_table(spark, root).select("APPLICATION_ID").collect()) == ["A1", "A2", "B1"]
    assert quarantine_table(spark, root).filter("REASON = 'transport_error'").count() == 1
    (pages_dir / "p3.json").write_text('[{"APPLICATION_ID": "C1"}]')
    fetch_and_ingest(spark, urls, root, "r2", retries=0, backoff=0.0)
    assert sorted(r[0] for r in loan_table(spark, root).select("APPLICATION_ID").collect()) == ["A1", "A2", "B1", "C1"]
    second = spark.read.parquet(f"{root}/raw_responses/batch=r2")
    assert [r[0] for r in second.select("URL").collect()] == [(pages_dir / "p3.json").as_uri()]
