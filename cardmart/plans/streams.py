"""Jobs that keep stores current from landed deliveries, run until caught up.

Each job keeps its store under the shared work folder, in a folder named for the job and
the source it reads; running a job again resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmart.plans.inputs import persist, store_root
from cardmart.plans.loan_feed import ingest_new, loan_table, not_ingested
from cardmart.schemas import LOAN_COLUMNS, LOAN_PAGE, TXN_COLUMNS
from cardmart.sources.http import fetch_attempts, fetch_payloads
from cardmart.sources.snapshots import append_table
from cardmart.sources.tables import read_raw
from cardmart.streaming import loan_feed as loan_stream
from cardmart.streaming import transactions as txn_stream
from cardmart.streaming.bills import run_issued_bills


# Landed deliveries: files, or folders of part files, named like the table, in the data folder.
TXN_FILES = "card_txn*.parquet"
PAGE_FILES = "loan_page*.parquet"


def _txn_source(data_dir: str) -> str:
    """The folder where transaction deliveries land."""
    return data_dir.rstrip("/")


def upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed transaction deliveries into the store; the latest delivery wins."""
    src = _txn_source(data_dir)
    store = txn_stream.run_upsert(spark, src, store_root(spark, "transaction_store", src + TXN_FILES),
                                  file_pattern=TXN_FILES)
    return store.current().select(*TXN_COLUMNS)


def stream_daily_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live per-day, per-type counts and spend; each batch writes the rows it changed."""
    src = _txn_source(data_dir)
    store = store_root(spark, "daily_type_counts", src + TXN_FILES)
    return txn_stream.run_daily_type_counts(spark, src, store, file_pattern=TXN_FILES)


def stream_card_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live month-to-date balance per card; each batch writes the balances it changed."""
    src = _txn_source(data_dir)
    store = store_root(spark, "card_balances", src + TXN_FILES)
    return txn_stream.run_card_balances(spark, src, store, file_pattern=TXN_FILES)


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts when a card reaches eight purchases on one day, emitted once each."""
    src = _txn_source(data_dir)
    store = store_root(spark, "velocity_alerts", src + TXN_FILES)
    return txn_stream.run_velocity_alerts(spark, src, store, file_pattern=TXN_FILES)


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries landing 30 or more days after the purchase day, diverted to a side table."""
    src = _txn_source(data_dir)
    store = store_root(spark, "late_rows", src + TXN_FILES)
    return txn_stream.run_late_rows(spark, src, store, file_pattern=TXN_FILES)


def stream_issued_bills(spark: SparkSession, data_dir: str, input_ends: bool = True) -> DataFrame:
    """Every card's monthly bills by month of delivery, issued once; later changes go on later bills.

    ``input_ends`` tells that no more deliveries of the last month will come, so it is billed too."""
    src = _txn_source(data_dir)
    return run_issued_bills(spark, src, store_root(spark, "issued_bills", src + TXN_FILES), file_pattern=TXN_FILES, input_ends=input_ends)


def stream_loan_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous loan-feed ingest with the same result as the batch ingest."""
    src = data_dir.rstrip("/")
    out = loan_stream.run_loan_feed_stream(spark, src, store_root(spark, "loan_feed_stream", src + PAGE_FILES),
                                           file_pattern=PAGE_FILES)
    return out.select(*LOAN_COLUMNS, "SOURCE_URL")


def loan_feed_fetch(spark: SparkSession, data_dir: str, attempts: int = 3, **fetch_options) -> DataFrame:
    """Request every page URL of the loan feed now and land each attempt's response for the ingest.

    ``fetch_options`` are those of ``fetch_attempts``. Returns the attempts of this run; the landing
    table gathers those of all runs."""
    urls = read_raw(spark, data_dir, "loan_page").select("URL").distinct()
    fetched = persist(spark, fetch_attempts(urls, attempts, **fetch_options), "loan_feed_attempts")
    append_table(fetched.select(*LOAN_PAGE.fieldNames()), _landing(spark, data_dir))
    return fetched


def _landing(spark: SparkSession, data_dir: str) -> str:
    return f"{store_root(spark, 'landed_loan_pages', data_dir.rstrip('/'))}/loan_page.parquet"


def ingest_loan_feed(spark: SparkSession, data_dir: str, urls: DataFrame | None = None, landed: bool = False, **fetch_options) -> DataFrame:
    """Ingest the fetched loan-feed responses that have come in since the last run (archive,
    quarantine, append new ids) and return the loan table of the feed store.

    With ``landed``, those are the responses that ``loan_feed_fetch`` has landed. With ``urls``, a table
    with a URL column, those pages are fetched now and ingested instead, but for pages already ingested;
    ``fetch_options`` are those of ``fetch_payloads``."""
    src = f"{data_dir.rstrip('/')}/loan_page.parquet"
    root = store_root(spark, "loan_feed", src)
    if urls is not None:
        # stored first, so that each page is fetched once however often the rows are read
        pages = persist(spark, fetch_payloads(not_ingested(spark, urls, root), **fetch_options), "fetched_loan_pages")
    elif landed:
        pages = spark.read.schema(LOAN_PAGE).parquet(_landing(spark, data_dir))
    else:
        pages = read_raw(spark, data_dir, "loan_page")
    ingest_new(spark, pages, root)
    return loan_table(spark, root).select(*LOAN_COLUMNS, "SOURCE_URL")
