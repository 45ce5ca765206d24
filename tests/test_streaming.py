"""Streams over deliveries split into several files: results equal the batch answer, and a
stop and restart neither loses nor double-counts anything."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardmart.operators.current import current_transactions
from cardmart.sources.tables import read_raw
from cardmart.streaming import transactions as ts

FILES = "card_txn*.parquet"


def land_in_parts(raw, folder, parts):
    """Write deliveries as ``parts`` files in LOADED_AT order (part i holds the i-th slice)."""
    ordered = raw.withColumn("__slot", F.ntile(parts).over(Window.orderBy("LOADED_AT", "TRANSACTION_ID")))
    for i in range(1, parts + 1):
        ordered.filter(F.col("__slot") == i).drop("__slot").coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(folder, f"tmp{i}"))
        src = [f for f in os.listdir(os.path.join(folder, f"tmp{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"tmp{i}", src), os.path.join(folder, f"card_txn_{i:03d}.parquet"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def small_deliveries(spark, data_dirs):
    """A slice of sf0.001 deliveries plus made-up re-deliveries: a correction of an existing
    id that lands late, and an older copy that lands after it."""
    raw = read_raw(spark, data_dirs["sf0.001"], "card_txn")
    first = raw.orderBy("TRANSACTION_ID").first()
    late = dt.datetime(2025, 6, 1)
    extra = spark.createDataFrame([
        (first["TRANSACTION_ID"], first["CUST_SSN"], first["CREDIT_CARD_NO"], first["BRANCH_CODE"], first["TRANSACTION_TYPE"],
         999.99, first["YEAR"], first["MONTH"], first["DAY"], late),
    ], raw.schema)
    return raw.unionByName(extra)


def test_upsert_restart_matches_batch(spark, data_dirs, tmp_path):
    raw = small_deliveries(spark, data_dirs)
    land = tmp_path / "land"
    land.mkdir()
    land_in_parts(raw, str(land), 4)
    store_root = str(tmp_path / "store")
    moved = []
    for name in sorted(os.listdir(land))[2:]:
        if name.startswith("card_txn_"):
            os.rename(land / name, tmp_path / name)
            moved.append(name)
    ts.run_upsert(spark, str(land), store_root, max_files_per_trigger=1, file_pattern=FILES)
    for name in moved:
        os.rename(tmp_path / name, land / name)
    store = ts.run_upsert(spark, str(land), store_root, max_files_per_trigger=1, file_pattern=FILES)
    store = ts.run_upsert(spark, str(land), store_root, max_files_per_trigger=1, file_pattern=FILES)
    assert rows(store.current()) == rows(current_transactions(raw))
    winner = store.current().orderBy("TRANSACTION_ID").first()
    assert float(winner["TRANSACTION_VALUE"]) == 999.99


def test_daily_counts_and_balances_match_batch(spark, data_dirs, tmp_path):
    raw = small_deliveries(spark, data_dirs)
    land = tmp_path / "land"
    land.mkdir()
    land_in_parts(raw, str(land), 3)
    counts = ts.run_daily_type_counts(spark, str(land), str(tmp_path / "c"), 1, FILES)
    assert rows(counts) == rows(ts.daily_type_counts(current_transactions(raw)))
    updates = spark.read.parquet(str(tmp_path / "c" / "daily_type_updates"))
    assert updates.select("batch_id").distinct().count() == 3
    balances = ts.run_card_balances(spark, str(land), str(tmp_path / "b"), 1, FILES)
    assert rows(balances) == rows(ts.card_balances(current_transactions(raw)))


def test_velocity_alerts_emitted_once(spark, data_dirs, tmp_path):
    base = read_raw(spark, data_dirs["sf0.001"], "card_txn").limit(1).collect()[0]
    # Made-up burst: ten purchases on one card and day, each landing an hour apart, and a
    # re-delivery of the third one later.
    start = dt.datetime(2023, 5, 1, 8)
    burst = [(9_000_000 + i, base["CUST_SSN"], "4000000000000002", base["BRANCH_CODE"], "Fuel", 10.0 + i,
              2023, 5, 1, start + dt.timedelta(hours=i)) for i in range(10)]
    burst.append((9_000_002, base["CUST_SSN"], "4000000000000002", base["BRANCH_CODE"], "Fuel", 12.0, 2023, 5, 1,
                  start + dt.timedelta(days=3)))
    raw = spark.createDataFrame(burst, read_raw(spark, data_dirs["sf0.001"], "card_txn").schema)
    land = tmp_path / "land"
    land.mkdir()
    land_in_parts(raw, str(land), 4)
    out = ts.run_velocity_alerts(spark, str(land), str(tmp_path / "v"), 1, FILES).collect()
    assert len(out) == 1 and out[0]["TXN_COUNT"] == 10 and out[0]["ALERT_AT"] == start + dt.timedelta(hours=7)
    alerts = spark.read.parquet(str(tmp_path / "v" / "alerts")).collect()
    assert len(alerts) == 1


def test_failure_mid_batch_then_restart(spark, data_dirs, tmp_path):
    import pytest
    raw = small_deliveries(spark, data_dirs)
    land = tmp_path / "land"
    land.mkdir()
    land_in_parts(raw, str(land), 3)
    root = str(tmp_path / "store")

    def fail_on_second(batch, batch_id):
        if batch_id == 1:
            raise RuntimeError("simulated failure after the log write")

    with pytest.raises(Exception):
        ts.run_upsert(spark, str(land), root, max_files_per_trigger=1, extra=fail_on_second, file_pattern=FILES)
    store = ts.run_upsert(spark, str(land), root, max_files_per_trigger=1, file_pattern=FILES)
    assert store.log.batch_ids() == [0, 1, 2]
    assert rows(store.current()) == rows(current_transactions(raw))
    assert store.log.read().count() == raw.count()


def test_compacted_log_gives_the_same_answers(spark, data_dirs, tmp_path):
    raw = small_deliveries(spark, data_dirs)
    # Made-up early copy of one delivery on another day, so earliest and latest differ.
    first = raw.orderBy("TRANSACTION_ID").first()
    early = spark.createDataFrame([(first["TRANSACTION_ID"], first["CUST_SSN"], first["CREDIT_CARD_NO"], first["BRANCH_CODE"],
                                    first["TRANSACTION_TYPE"], 1.0, first["YEAR"], first["MONTH"], first["DAY"],
                                    first["LOADED_AT"] - dt.timedelta(hours=1))], raw.schema)
    raw = raw.unionByName(early)
    land = tmp_path / "land"
    land.mkdir()
    land_in_parts(raw, str(land), 5)
    store = ts.run_upsert(spark, str(land), str(tmp_path / "s"), 1, file_pattern=FILES, compact_every=2)
    assert os.path.isdir(tmp_path / "s" / "deliveries" / "_base")
    assert store.log.read().count() < raw.count()
    assert rows(store.current()) == rows(current_transactions(raw))
    assert rows(ts.velocity_alerts(store.log.read(), threshold=2)) == rows(ts.velocity_alerts(raw, threshold=2))


def test_a_table_in_part_files_streams_like_one_file(spark, data_dirs, tmp_path):
    raw = small_deliveries(spark, data_dirs)
    raw.repartition(3).write.parquet(str(tmp_path / "parts" / "card_txn.parquet"))
    (tmp_path / "one").mkdir()
    land_in_parts(raw, str(tmp_path / "one"), 1)
    stores = [ts.run_upsert(spark, str(tmp_path / n), str(tmp_path / f"{n}-store"), file_pattern=FILES) for n in ("parts", "one")]
    got, expected = (rows(s.current()) for s in stores)
    assert got == expected and got
