"""Continuous ingest of loan-feed responses as fetches land.

Each micro-batch of fetched responses goes through the same ingest as the batch job
(archive, quarantine, append new application ids, record good URLs), keyed by the
micro-batch id, so the loan table ends the same as the batch ingest and restarts are safe.
A URL whose first fetch failed contributes its applications when a later fetch succeeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmart.plans.loan_feed import ingest_batch, loan_table
from cardmart.schemas import LOAN_PAGE
from cardmart.streaming.delivery_log import run_to_completion, stream_source


def run_loan_feed_stream(spark: SparkSession, source: str, store_root: str,
                         max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, store_root, f"stream-{batch_id:012d}")

    stream = stream_source(spark, source, LOAN_PAGE, max_files_per_trigger, file_pattern)
    run_to_completion(stream, handle, f"{store_root.rstrip('/')}/_checkpoint")
    return loan_table(spark, store_root)
