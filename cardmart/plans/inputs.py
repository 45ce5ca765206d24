"""Shared inputs of the jobs: raw tables and the current holder and transaction views."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession

from cardmart.operators.cleaning import clean_branches
from cardmart.operators.current import (
    current_cardholders, current_transactions, deliveries_of_matching, latest_deliveries,
)
from cardmart.schemas import HOLDER_COLUMNS
from cardmart.sources.snapshots import read_snapshot, write_snapshot
from cardmart.sources.tables import read_raw
from cardmart.session import work_root


def raw(spark: SparkSession, data_dir: str, name: str, keep_extra: bool = False, file_format: str = "parquet") -> DataFrame:
    """The raw table ``name`` with its declared schema (and, with ``keep_extra``, any columns
    the schema does not name, after the declared ones)."""
    return read_raw(spark, data_dir, name, keep_extra=keep_extra, file_format=file_format)


def holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current holders: one cleaned row per card."""
    return current_cardholders(raw(spark, data_dir, "cardholder"))


def saved_holders(spark: SparkSession) -> DataFrame:
    """The holder table as a job saved it last."""
    return read_snapshot(spark, table_root(spark, "current_cardholders")).select(*HOLDER_COLUMNS)


def transactions(spark: SparkSession, data_dir: str, matches: Column | None = None) -> DataFrame:
    """Current transactions: one cleaned row per TRANSACTION_ID, its latest delivery.

    With ``matches``, a condition on raw deliveries, only those with a delivery that meets it;
    filter the result again, as the latest delivery may not."""
    deliveries = raw(spark, data_dir, "card_txn")
    return current_transactions(deliveries if matches is None else deliveries_of_matching(deliveries, matches))


def stored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transactions, written once for a job that reads them several times."""
    return persist(spark, transactions(spark, data_dir), "current_transactions")


def winning_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_deliveries(raw(spark, data_dir, "card_txn"))


def branches(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_branches(raw(spark, data_dir, "branch_office"))


def table_root(spark: SparkSession, name: str) -> str:
    """Where the mart keeps its table ``name``: under the shared work folder."""
    return f"{work_root(spark)}/cardmart/tables/{name}"


def store_root(spark: SparkSession, job: str, source: str) -> str:
    """The folder of what a job keeps between runs for one source."""
    return f"{table_root(spark, job)}/{hashlib.sha1(source.encode()).hexdigest()[:12]}"


def persist(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new version of the mart table ``name``, replacing the previous
    one atomically for readers, and return the rows read back.

    Reading back cuts the lineage, so later steps start from stored files."""
    path = write_snapshot(df, table_root(spark, name), partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
