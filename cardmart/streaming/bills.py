"""Monthly bills that are issued once and never change.

A bill covers what landed in a month, whatever the purchase dates. Deliveries pass through Spark's keyed
state, which remembers the versions of each transaction. A batch therefore yields, without reading any
earlier delivery again, the amounts by which it changes each card's balance. A month's bills are issued
when a delivery of a later month has come. What lands for it after that goes on the next bill.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart.functions import to_cents, utc_date
from cardmart.schemas import CARD_TXN_RAW
from cardmart.sources.snapshots import committed_batches, read_committed, write_once
from cardmart.streaming.delivery_log import stream_source

BILL_SCHEMA = ("CREDIT_CARD_NO string, BILL_MONTH string, OPENING_BALANCE decimal(28,2), NEW_COUNT bigint, NEW_AMOUNT decimal(28,2), "
               "ADJUSTMENT_AMOUNT decimal(28,2), CLOSING_BALANCE decimal(28,2)")
# Without a count of all its rows, a store needn't look up each one that it writes.
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _month_text(month: Column) -> Column:
    """'yyyyMM' of a month counted from the year 0."""
    return (F.floor(month / 12) * 100 + month % 12 + 1).cast("string")


def transaction_versions(deliveries: DataFrame) -> DataFrame:
    """Each transaction's versions, those of earlier batches included when ``deliveries`` is a stream.

    ARRIVED is the batch's own time, the same for all its rows."""
    day = utc_date(F.col("LOADED_AT"))
    version = F.struct("LOADED_AT", (F.year(day) * 12 + F.month(day) - 1).alias("MONTH"), "CREDIT_CARD_NO",
                       F.coalesce(to_cents(F.col("TRANSACTION_VALUE")), F.lit(0).cast("decimal(18,2)")).alias("AMOUNT"), "ARRIVED")
    return deliveries.withColumn("ARRIVED", F.current_timestamp()).groupBy("TRANSACTION_ID").agg(F.collect_set(version).alias("VERSIONS"))


def _is_last(versions: Column, v: Column, k: Column) -> Column:
    """Whether the version at place ``k`` of sorted ones is the last to land in its month."""
    return F.coalesce((k == F.size(versions) - 1) | (v.MONTH != F.get(versions, k + 1).MONTH), F.lit(False))


def _posting(card: Column, month: Column, count: int, new: Column, change: Column) -> Column:
    return F.struct(card.alias("CREDIT_CARD_NO"), month.alias("MONTH"), F.lit(count).cast("long").alias("NEW_COUNT"),
                    new.cast("decimal(18,2)").alias("NEW_AMOUNT"), change.cast("decimal(18,2)").alias("CHANGE"))


def _postings(last: Column, back: bool = False) -> Column:
    """What a transaction posts to cards, month by month, from the last version to land in each; with ``back``, what takes that back.

    The first month's is new; later ones take back the amount before and post their own."""
    signed = (lambda amount: -amount) if back else (lambda amount: amount)

    def changes(v: Column, k: Column) -> Column:
        before = F.get(last, k - 1)
        first = F.array(_posting(v.CREDIT_CARD_NO, v.MONTH, -1 if back else 1, signed(v.AMOUNT), signed(v.AMOUNT)))
        return F.when(k == 0, first).otherwise(F.array(_posting(before.CREDIT_CARD_NO, v.MONTH, 0, F.lit(0), signed(-before.AMOUNT)),
                                                       _posting(v.CREDIT_CARD_NO, v.MONTH, 0, F.lit(0), signed(v.AMOUNT))))

    return F.flatten(F.transform(last, changes))


def postings(touched: DataFrame) -> DataFrame:
    """(FRESH, P): a row P for each change to a card's month that a batch makes, and whether its transaction is new altogether.

    Versions that others replaced within their month post zero, as their card is billed from then on."""
    now = F.array_max(F.transform("VERSIONS", lambda v: v.ARRIVED))
    ordered = touched.select(F.array_sort("VERSIONS").alias("VERSIONS"), now.alias("NOW"))
    ordered = ordered.select("VERSIONS", F.filter("VERSIONS", lambda v: v.ARRIVED < F.col("NOW")).alias("BEFORE"))
    split = ordered.select(
        (F.size("BEFORE") == 0).alias("FRESH"), F.filter("VERSIONS", lambda v, k: _is_last(F.col("VERSIONS"), v, k)).alias("LAST"),
        F.filter("BEFORE", lambda v, k: _is_last(F.col("BEFORE"), v, k)).alias("LAST_BEFORE"),
        F.filter("VERSIONS", lambda v, k: ~_is_last(F.col("VERSIONS"), v, k)).alias("REPLACED"))
    zeros = F.transform("REPLACED", lambda v: _posting(v.CREDIT_CARD_NO, v.MONTH, 0, F.lit(0), F.lit(0)))
    return split.select("FRESH", F.explode(F.concat(_postings(F.col("LAST")), _postings(F.col("LAST_BEFORE"), back=True), zeros)).alias("P"))


def balance_changes(touched: DataFrame, billed: int) -> DataFrame:
    """(CREDIT_CARD_NO, MONTH, NEW_COUNT, NEW_AMOUNT, CHANGE) by which a batch changes what was posted before.

    ``touched`` holds all versions of the transactions that the batch delivered. Changes to months up to
    ``billed`` go to the month after; only transactions that are new altogether are then new there."""
    counts = F.col("FRESH") | (F.col("P.MONTH") > billed)
    return (postings(touched).groupBy("P.CREDIT_CARD_NO", F.greatest("P.MONTH", F.lit(billed + 1)).alias("MONTH"))
                  .agg(F.sum(F.when(counts, F.col("P.NEW_COUNT")).otherwise(0)).alias("NEW_COUNT"),
                       F.sum(F.when(counts, F.col("P.NEW_AMOUNT")).otherwise(0)).cast("decimal(28,2)").alias("NEW_AMOUNT"),
                       F.sum("P.CHANGE").cast("decimal(28,2)").alias("CHANGE")))


def bills(opening: DataFrame, changes: DataFrame, upto: int) -> DataFrame:
    """The bills of every card for each month from its first, or from the last one billed, up to ``upto``.

    ``opening`` has the last bills' CREDIT_CARD_NO, MONTH and CLOSING_BALANCE."""
    monthly = changes.groupBy("CREDIT_CARD_NO", "MONTH").agg(*[F.sum(c).cast(changes.schema[c].dataType).alias(c) for c in ("NEW_COUNT", "NEW_AMOUNT", "CHANGE")])
    starts = opening.select("CREDIT_CARD_NO", (F.col("MONTH") + 1).alias("MONTH"), F.lit(1).alias("KNOWN")).unionByName(
        monthly.select("CREDIT_CARD_NO", "MONTH", F.lit(None).cast("int").alias("KNOWN")))
    first = starts.groupBy("CREDIT_CARD_NO").agg(F.coalesce(F.min(F.when(F.col("KNOWN") == 1, F.col("MONTH"))), F.min("MONTH")).alias("FIRST"))
    months = first.select("CREDIT_CARD_NO", F.explode(F.sequence("FIRST", F.lit(upto))).alias("MONTH"))
    carried = opening.select("CREDIT_CARD_NO", F.col("CLOSING_BALANCE").alias("CARRIED"))
    zero = F.lit(0).cast("decimal(28,2)")
    rows = months.join(monthly, ["CREDIT_CARD_NO", "MONTH"], "left").join(carried, "CREDIT_CARD_NO", "left")
    rows = rows.select("CREDIT_CARD_NO", "MONTH", F.coalesce("NEW_COUNT", F.lit(0)).alias("NEW_COUNT"), F.coalesce("NEW_AMOUNT", zero).alias("NEW_AMOUNT"),
                       F.coalesce("CHANGE", zero).alias("CHANGE"), F.coalesce("CARRIED", zero).alias("CARRIED"))
    so_far = F.sum("CHANGE").over(Window.partitionBy("CREDIT_CARD_NO").orderBy("MONTH"))
    closing = (F.col("CARRIED") + so_far).cast("decimal(28,2)")
    return rows.withColumn("CLOSING_BALANCE", closing).select(
        "CREDIT_CARD_NO", "MONTH", _month_text(F.col("MONTH")).alias("BILL_MONTH"), (F.col("CLOSING_BALANCE") - F.col("CHANGE")).cast("decimal(28,2)").alias("OPENING_BALANCE"),
        "NEW_COUNT", "NEW_AMOUNT", (F.col("CHANGE") - F.col("NEW_AMOUNT")).cast("decimal(28,2)").alias("ADJUSTMENT_AMOUNT"), "CLOSING_BALANCE")


class BillStore:
    """Balance changes by batch, and issued bills by the last month they cover. Both are written once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _issues(self) -> dict[int, str]:
        return {int(k): path for k, path in committed_batches(self.spark, f"{self.root}/bills", "upto=").items()}

    def billed(self) -> int:
        """The last month whose bills are out; -1 before the first."""
        return max(self._issues(), default=-1)

    def _changes(self) -> DataFrame | None:
        batches = committed_batches(self.spark, f"{self.root}/changes", "batch_id=")
        return read_committed(self.spark, f"{self.root}/changes", [path for _, path in sorted(batches.items())])

    def post(self, touched: DataFrame, batch_id: int) -> None:
        """Store a batch's changes, then issue the bills of all months that have ended."""
        write_once(balance_changes(touched, self.billed()), f"{self.root}/changes/batch_id={batch_id:012d}")
        self.issue(ended=True)

    def issue(self, ended: bool) -> None:
        """Issue the bills still due up to the last month that has deliveries, or with ``ended`` up to the one before."""
        changes, billed = self._changes(), self.billed()
        last = None if changes is None else changes.filter(F.col("MONTH") > billed).agg(F.max("MONTH")).first()[0]
        if last is None or last - ended <= billed or (ended and billed < 0 and changes.filter(F.col("MONTH") < last).isEmpty()):
            return
        opening = self.spark.createDataFrame([], "CREDIT_CARD_NO string, MONTH int, CLOSING_BALANCE decimal(28,2)")
        if billed >= 0:
            opening = self.spark.read.parquet(self._issues()[billed]).filter(F.col("MONTH") == billed).select(*opening.columns)
        due = changes.filter((F.col("MONTH") > billed) & (F.col("MONTH") <= last - ended))
        write_once(bills(opening, due, last - ended), f"{self.root}/bills/upto={last - ended:06d}")

    def read(self) -> DataFrame:
        """All issued bills."""
        empty = self.spark.createDataFrame([], BILL_SCHEMA)
        issued = read_committed(self.spark, f"{self.root}/bills", [path for _, path in sorted(self._issues().items())])
        return empty if issued is None else issued.select(*empty.columns)


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Streams started here keep their state in RocksDB, not in the executors' heap."""
    before = {key: spark.conf.get(key, None) for key in _STATE_CONF}
    for key, value in _STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_issued_bills(spark: SparkSession, source: str, store_root: str, max_files_per_trigger: int | None = None,
                     file_pattern: str | None = None, input_ends: bool = True) -> DataFrame:
    """Take in the deliveries that have landed in ``source``, in LOADED_AT order, issue the bills due, and return all.

    With ``input_ends`` the last month is billed too; a job that runs while a month is still under way sets it to False."""
    store = BillStore(spark, store_root)
    stream = transaction_versions(stream_source(spark, source, CARD_TXN_RAW, max_files_per_trigger, file_pattern))
    writer = stream.writeStream.outputMode("update").foreachBatch(store.post).option("checkpointLocation", f"{store.root}/_checkpoint").trigger(availableNow=True)
    with _state_on_disk(spark):
        writer.start().awaitTermination()
    if input_ends:
        store.issue(ended=False)
    return store.read()
