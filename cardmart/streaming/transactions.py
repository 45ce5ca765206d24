"""Streaming jobs over card-transaction deliveries.

All jobs share the same shape: each micro-batch of raw deliveries is appended to a
delivery log (keyed by batch id), and whatever the job maintains is derived from the log.
Nothing depends on arrival order beyond LOADED_AT: late rows update their own day however
old, a re-delivery replaces rather than adds, and a correction replaces the earlier amount.
State is kept for all time (no watermark), because a correction may arrive at any age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart.functions import lateness_days, purchase_date, timeid, year_month
from cardmart.operators.billing import money_sum
from cardmart.operators.cleaning import clean_transactions
from cardmart.operators.current import current_transactions, latest_deliveries
from cardmart.schemas import CARD_TXN_RAW
from cardmart.sources.snapshots import committed_batches, read_committed, write_once
from cardmart.streaming.delivery_log import DeliveryLog, run_to_completion, stream_source


def purchase_month():
    """The billing month ('yyyyMM') of a raw delivery, as the cleaned row will have it."""
    return year_month(timeid(F.col("YEAR"), F.col("MONTH"), F.col("DAY")))


class TransactionStore:
    """The current-transaction store: a delivery log, partitioned by purchase month so a
    batch's recomputation reads only the months it touched, plus views derived from it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = DeliveryLog(spark, f"{self.root}/deliveries", CARD_TXN_RAW, purchase_month())

    def current(self, before_batch: int | None = None, ids: DataFrame | None = None) -> DataFrame:
        """Current transactions: one cleaned row per id, its latest delivery; only of the
        ``ids`` given (deduplication is per id, so filtering first gives the same rows)."""
        log = self.log.read(before_batch)
        if ids is not None:
            log = log.join(ids, "TRANSACTION_ID", "left_semi")
        return current_transactions(log)

    def compact(self, upto_batch: int) -> None:
        """Write a compacted base of the log up to ``upto_batch``: per id its latest delivery
        (what current views need) and per (id, card, day) its earliest one (what first-landing
        times need). Both answers over the base equal those over the full log."""
        log = self.log.read(before_batch=upto_batch + 1)
        latest = latest_deliveries(log)
        first = Window.partitionBy("TRANSACTION_ID", "CREDIT_CARD_NO", "YEAR", "MONTH", "DAY").orderBy("LOADED_AT")
        earliest = log.withColumn("__rn", F.row_number().over(first)).filter("__rn = 1").drop("__rn")
        self.log.write_base(latest.unionByName(earliest).distinct(), upto_batch)

    def output_path(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/batch_id={batch_id:012d}"

    def write_output(self, df: DataFrame, table: str, batch_id: int) -> None:
        write_once(df, self.output_path(table, batch_id))

    def read_output(self, table: str, schema: str) -> DataFrame:
        root = f"{self.root}/{table}"
        paths = [p for _, p in sorted(committed_batches(self.spark, root, "batch_id=").items())]
        df = read_committed(self.spark, root, paths)
        if df is None:
            return self.spark.createDataFrame([], schema)
        return df.select(*[c.strip().split(" ")[0] for c in schema.split(",")])


def _affected_keys(store: TransactionStore, batch: DataFrame, batch_id: int, keys, with_keys) -> DataFrame:
    """Keys touched by a batch: those of its rows and those of the versions they replace."""
    new = with_keys(current_transactions(batch))
    ids = new.select("TRANSACTION_ID").distinct()
    old = with_keys(store.current(before_batch=batch_id, ids=ids))
    return new.select(*keys).unionByName(old.select(*keys)).dropna().distinct()


def daily_type_counts(current: DataFrame) -> DataFrame:
    return (current.filter(F.col("TIMEID").isNotNull() & F.col("TRANSACTION_TYPE").isNotNull())
                   .groupBy("TIMEID", "TRANSACTION_TYPE")
                   .agg(F.count(F.lit(1)).alias("TRANSACTION_COUNT"),
                        money_sum("TRANSACTION_VALUE").alias("TOTAL_AMOUNT")))


def card_balances(current: DataFrame) -> DataFrame:
    return (current.filter(F.col("TIMEID").isNotNull())
                   .groupBy("CREDIT_CARD_NO", year_month(F.col("TIMEID")).alias("YEAR_MONTH"))
                   .agg(money_sum("TRANSACTION_VALUE").alias("BALANCE"),
                        F.count(F.lit(1)).alias("TRANSACTION_COUNT"),
                        F.max("LOADED_AT").alias("LAST_LOADED_AT")))


def touched_month_rows(touched: DataFrame, keys) -> DataFrame:
    """The billing month of each touched key (from its day key or its month)."""
    if "YEAR_MONTH" in keys:
        return touched.select("YEAR_MONTH")
    return touched.select(year_month(F.col("TIMEID")).alias("YEAR_MONTH"))


def _emit_updates(store: TransactionStore, batch: DataFrame, batch_id: int, table: str, keys, aggregate,
                  with_keys=lambda df: df) -> None:
    """Recompute the aggregate for the keys the batch touched and write them as this
    batch's updated rows (a key whose rows all moved away is emitted with zero counts)."""
    if not store.log.has_batches_before(batch_id):
        # Nothing came before: the batch's own current rows are the whole state.
        store.write_output(aggregate(with_keys(current_transactions(batch))), table, batch_id)
        return
    touched = _affected_keys(store, batch, batch_id, keys, with_keys)
    # Ids whose current version can fall in a touched key: those with any delivery there.
    # Keys carry their day or month, so only the touched months of the log are read; the
    # list of months is small (one per calendar month of data at most).
    months = [r[0] for r in touched_month_rows(touched, keys).distinct().collect()]
    candidates = (with_keys(clean_transactions(store.log.read(parts=months))).join(touched, keys, "left_semi")
                  .select("TRANSACTION_ID").distinct())
    current = with_keys(store.current(ids=candidates)).join(touched, keys, "left_semi")
    rows = aggregate(current)
    gone = touched.join(rows.select(*keys), keys, "left_anti")
    zero = {c: F.lit(0).cast(rows.schema[c].dataType) for c in rows.columns
            if c not in keys and rows.schema[c].dataType.typeName() in ("long", "decimal")}
    gone_rows = gone.select(*keys, *[zero.get(c, F.lit(None).cast(rows.schema[c].dataType)).alias(c)
                                     for c in rows.columns if c not in keys])
    store.write_output(rows.unionByName(gone_rows), table, batch_id)


# Micro-batches between compactions of the delivery log.
COMPACT_EVERY = 50


def _handler(store: TransactionStore, extra=None, compact_every: int = COMPACT_EVERY):
    def handle(batch: DataFrame, batch_id: int) -> None:
        store.log.write(batch, batch_id)
        if extra is not None:
            extra(batch, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            store.compact(batch_id)
    return handle


def run_upsert(spark: SparkSession, source: str, store_root: str, max_files_per_trigger: int | None = None,
               extra=None, file_pattern: str | None = None, compact_every: int = COMPACT_EVERY) -> TransactionStore:
    """Consume transaction deliveries landing in the folder ``source`` (files matching
    ``file_pattern``) into the store at ``store_root``, compacting the log every
    ``compact_every`` micro-batches."""
    store = TransactionStore(spark, store_root)
    stream = stream_source(spark, source, CARD_TXN_RAW, max_files_per_trigger, file_pattern)
    run_to_completion(stream, _handler(store, extra, compact_every), f"{store.root}/_checkpoint")
    return store


def run_daily_type_counts(spark: SparkSession, source: str, store_root: str,
                          max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Keep per-day, per-type counts and spend; each batch writes the rows it changed."""
    store = TransactionStore(spark, store_root)
    keys = ["TIMEID", "TRANSACTION_TYPE"]

    def emit(batch, batch_id):
        _emit_updates(store, batch, batch_id, "daily_type_updates", keys, daily_type_counts)

    run_upsert(spark, source, store_root, max_files_per_trigger, emit, file_pattern)
    return daily_type_counts(store.current())


def run_card_balances(spark: SparkSession, source: str, store_root: str,
                      max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Keep month-to-date balances per card; each batch writes the balances it changed."""
    store = TransactionStore(spark, store_root)
    keys = ["CREDIT_CARD_NO", "YEAR_MONTH"]

    def emit(batch, batch_id):
        _emit_updates(store, batch, batch_id, "balance_updates", keys, card_balances,
                      lambda df: df.withColumn("YEAR_MONTH", year_month(F.col("TIMEID"))))

    run_upsert(spark, source, store_root, max_files_per_trigger, emit, file_pattern)
    return card_balances(store.current())


VELOCITY_THRESHOLD = 8


def velocity_alerts(deliveries: DataFrame, threshold: int = VELOCITY_THRESHOLD) -> DataFrame:
    """Per (card, day) with at least ``threshold`` distinct ids: the count and the time the
    threshold-th id first landed (each id counted at its earliest delivery).

    Deliveries are dealt out by card and day once; ids, ranks and counts all follow from that."""
    pair = ["CREDIT_CARD_NO", "TIMEID"]
    first = (deliveries.select("CREDIT_CARD_NO", timeid(F.col("YEAR"), F.col("MONTH"), F.col("DAY")).alias("TIMEID"), "TRANSACTION_ID", "LOADED_AT")
                       .filter(F.col("TIMEID").isNotNull() & F.col("CREDIT_CARD_NO").isNotNull())
                       .repartition(*pair)
                       .groupBy(*pair, "TRANSACTION_ID")
                       .agg(F.min("LOADED_AT").alias("FIRST_AT")))
    w = Window.partitionBy(*pair).orderBy("FIRST_AT", "TRANSACTION_ID")
    return (first.withColumn("N", F.row_number().over(w))
                 .groupBy(*pair).agg(F.count(F.lit(1)).alias("TXN_COUNT"), F.min(F.when(F.col("N") == threshold, F.col("FIRST_AT"))).alias("ALERT_AT"))
                 .filter(F.col("TXN_COUNT") >= threshold))


def run_velocity_alerts(spark: SparkSession, source: str, store_root: str,
                        max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Emit an alert once per (card, day), in the batch whose deliveries cross the threshold."""
    store = TransactionStore(spark, store_root)

    def emit(batch, batch_id):
        pair = ["CREDIT_CARD_NO", "TIMEID"]
        if not store.log.has_batches_before(batch_id):
            # Nothing came before: every alert of the batch is new.
            store.write_output(velocity_alerts(batch).select(*pair, "ALERT_AT"), "alerts", batch_id)
            return
        touched = batch.select("CREDIT_CARD_NO", timeid(F.col("YEAR"), F.col("MONTH"), F.col("DAY")).alias("TIMEID")) \
            .dropna().distinct()

        def pairs_of(log):
            keyed = log.withColumn("__t", timeid(F.col("YEAR"), F.col("MONTH"), F.col("DAY")))
            return keyed.join(touched.withColumnRenamed("TIMEID", "__t"), ["CREDIT_CARD_NO", "__t"], "left_semi").drop("__t")

        months = [r[0] for r in touched.select(year_month(F.col("TIMEID"))).distinct().collect()]
        after = velocity_alerts(pairs_of(store.log.read(before_batch=batch_id + 1, parts=months)))
        before = velocity_alerts(pairs_of(store.log.read(before_batch=batch_id, parts=months))).select(*pair)
        new = after.join(before, pair, "left_anti")
        store.write_output(new.select(*pair, "ALERT_AT"), "alerts", batch_id)

    run_upsert(spark, source, store_root, max_files_per_trigger, emit, file_pattern)
    return velocity_alerts(store.log.read())


LATE_DAYS = 30


def late_rows(deliveries: DataFrame, min_days: int = LATE_DAYS) -> DataFrame:
    d = purchase_date(F.col("YEAR"), F.col("MONTH"), F.col("DAY"))
    return (deliveries.withColumn("__d", d).filter(F.col("__d").isNotNull())
                      .withColumn("LATENESS_DAYS", lateness_days(F.col("LOADED_AT"), F.col("__d")))
                      .filter(F.col("LATENESS_DAYS") >= min_days)
                      .select("TRANSACTION_ID", "CREDIT_CARD_NO",
                              timeid(F.col("YEAR"), F.col("MONTH"), F.col("DAY")).alias("TIMEID"),
                              "LOADED_AT", "LATENESS_DAYS"))


def run_late_rows(spark: SparkSession, source: str, store_root: str,
                  max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Divert deliveries landing 30 or more days after the purchase day to a side table;
    every delivery still flows on to the main store."""
    store = TransactionStore(spark, store_root)

    def emit(batch, batch_id):
        store.write_output(late_rows(batch), "late_rows", batch_id)

    run_upsert(spark, source, store_root, max_files_per_trigger, emit, file_pattern)
    schema = "TRANSACTION_ID bigint, CREDIT_CARD_NO string, TIMEID string, LOADED_AT timestamp, LATENESS_DAYS int"
    return store.read_output("late_rows", schema)
