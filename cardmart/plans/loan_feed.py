"""Ingesting the paged loan-application feed into the loan table.

One ingest run, for a set of fetched responses (``URL, FETCHED_AT, HTTP_STATUS, BODY,
ERROR``), does, in order:

1. skip responses of URLs already ingested from a good fetch;
2. archive the raw responses (``raw_responses/batch=<id>``), then parse from the archive,
   so parsing can always be replayed from stored bodies;
3. append bad fetches, with their reason and raw body, to ``quarantine``;
4. append the parsed applications whose ids are not yet in ``loan_application``;
5. record the good URLs in ``ingested_urls``.

Every write is keyed by the batch id and happens once: a rerun of a batch reuses what an
earlier attempt committed and writes only the missing steps, never duplicating or
rewriting stored files. A failure between steps 4 and 5 is also safe: the rerun parses
the URL again but appends no id twice.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from cardmart.operators import loans
from cardmart.schemas import LOAN_PAGE
from cardmart.sources.snapshots import committed_batches, read_committed, write_once


def _batch_path(root: str, table: str, batch_id: str) -> str:
    return f"{root}/{table}/batch={batch_id}"


def _read_table(spark: SparkSession, root: str, table: str, exclude_batch: str | None = None) -> DataFrame | None:
    """Rows of ``table`` from every committed batch except ``exclude_batch`` (the batch
    being written, whose earlier attempt must not count as prior state)."""
    folder = f"{root}/{table}"
    batches = committed_batches(spark, folder, "batch=")
    df = read_committed(spark, folder, [p for b, p in sorted(batches.items()) if b != exclude_batch])
    return None if df is None else df.drop("batch", "attempt")


def ingest_batch(spark: SparkSession, pages: DataFrame, root: str, batch_id: str) -> None:
    """Ingest one batch of fetched responses into the feed store at ``root``."""
    done = _read_table(spark, root, "ingested_urls", exclude_batch=batch_id)
    fresh = pages.select(*LOAN_PAGE.fieldNames())
    if done is not None:
        fresh = fresh.join(done.select("URL").distinct(), "URL", "left_anti")
    raw_path = write_once(fresh, _batch_path(root, "raw_responses", batch_id))
    archived = spark.read.schema(LOAN_PAGE).parquet(raw_path)

    write_once(loans.loan_feed_quarantine(archived), _batch_path(root, "quarantine", batch_id))

    apps = loans.ingest_loan_feed(archived)
    existing = _read_table(spark, root, "loan_application", exclude_batch=batch_id)
    if existing is not None:
        apps = apps.join(existing.select("APPLICATION_ID"), "APPLICATION_ID", "left_anti")
    write_once(apps, _batch_path(root, "loan_application", batch_id))

    good = loans.parse_pages(archived).filter("GOOD").select("URL").distinct()
    write_once(good, _batch_path(root, "ingested_urls", batch_id))


def ingest_new(spark: SparkSession, pages: DataFrame, root: str) -> None:
    """Ingest the fetched responses that the feed store at ``root`` doesn't have yet.

    Batches that an earlier run archived but didn't finish are finished first. A run that
    finds nothing new writes nothing, but for the first one, which makes the tables.
    """
    archived = committed_batches(spark, f"{root}/raw_responses", "batch=")
    finished = committed_batches(spark, f"{root}/ingested_urls", "batch=")
    for batch_id in sorted(archived.keys() - finished.keys()):
        ingest_batch(spark, pages, root, batch_id)
    known = _read_table(spark, root, "raw_responses")
    if known is not None:
        pages = pages.join(known.select("URL", "FETCHED_AT"), ["URL", "FETCHED_AT"], "left_anti")
        pages = pages.join(_read_table(spark, root, "ingested_urls").select("URL"), "URL", "left_anti")
        if pages.isEmpty():
            return
    ingest_batch(spark, pages, root, f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}")


def not_ingested(spark: SparkSession, urls: DataFrame, root: str) -> DataFrame:
    """The ``urls`` that the feed store at ``root`` has no good page of yet."""
    known = _read_table(spark, root, "ingested_urls")
    return urls if known is None else urls.join(known.select("URL"), "URL", "left_anti")


def loan_table(spark: SparkSession, root: str) -> DataFrame:
    """The loan applications ingested into the feed store so far."""
    df = _read_table(spark, root, "loan_application")
    if df is None:
        raise FileNotFoundError(f"no loan applications under {root}")
    return df


def quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    df = _read_table(spark, root, "quarantine")
    if df is None:
        raise FileNotFoundError(f"no quarantine under {root}")
    return df


def fetch_and_ingest(spark: SparkSession, urls: DataFrame, root: str, batch_id: str, **fetch_options) -> None:
    """Fetch every URL (timeout and bounded retries, on the executors), then ingest."""
    from cardmart.sources.http import fetch_payloads
    fetched = fetch_payloads(urls, **fetch_options)
    ingest_batch(spark, fetched, root, batch_id)
