"""Physical-plan properties: no Cartesian products, no Python evaluation in the jobs,
pruned scans, map-side limits for current records, and top-k without a full sort."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from cardmart.plans import analysis, jobs, streams
from cardmart.plans.inputs import raw
from cardmart.streaming.transactions import velocity_alerts


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERY_JOBS = [
    jobs.zip_month_transactions, jobs.cardholder_transactions, jobs.card_monthly_bills, jobs.batch_card_statements,
    jobs.batch_zip_month_lookups, jobs.batch_monthly_bills, jobs.transactions_with_holder_as_of,
    jobs.top_spenders_per_state, jobs.spend_rollup_state_city, jobs.orphan_transactions, jobs.loan_applicant_card_activity,
    jobs.monthly_spend_by_state, jobs.running_monthly_spend, jobs.spend_outliers, jobs.cohort_retention,
    analysis.transaction_anomaly_scores, analysis.duplicate_person_candidates, jobs.loan_feed_schema_drift,
]


@pytest.mark.parametrize("job", QUERY_JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_product_or_python(spark, data_dirs, job):
    text = plan_text(job(spark, data_dirs["sf0.001"]))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_narrow_report_reads_only_needed_columns(spark, data_dirs):
    df = jobs.transaction_type_counts(spark, data_dirs["sf0.001"])
    text = plan_text(df)
    assert "WindowGroupLimit" in text
    assert "ReadSchema: struct<TRANSACTION_ID:bigint,TRANSACTION_TYPE:string,LOADED_AT:timestamp>" in \
        df._jdf.queryExecution().executedPlan().treeString()


def test_top_k_without_full_sort(spark, data_dirs):
    text = plan_text(jobs.top_spenders(spark, data_dirs["sf0.001"]))
    assert "TakeOrderedAndProject" in text


def test_narrow_lookups_deduplicate_only_what_can_match(spark, data_dirs):
    bill = jobs.monthly_bill(spark, data_dirs["sf0.001"])._jdf.queryExecution().executedPlan().treeString()
    assert "EqualTo(CREDIT_CARD_NO,5003253194392073)" in bill and "LeftSemi" in bill
    month = jobs.transactions_in_month(spark, data_dirs["sf0.001"])._jdf.queryExecution().executedPlan().treeString()
    assert "EqualTo(YEAR,2022)" in month and "EqualTo(MONTH,3)" in month


def test_stream_source_is_a_stream(spark, data_dirs):
    from cardmart.schemas import CARD_TXN_RAW
    from cardmart.streaming.delivery_log import stream_source
    assert stream_source(spark, data_dirs["sf0.001"], CARD_TXN_RAW, file_pattern="card_txn*.parquet").isStreaming
    assert raw(spark, data_dirs["sf0.001"], "card_txn").isStreaming is False
    assert callable(streams.upsert_transactions)


def test_delivery_log_reads_only_requested_months(spark, data_dirs, tmp_path):
    from cardmart.streaming.transactions import TransactionStore
    store = TransactionStore(spark, str(tmp_path / "store"))
    deliveries = raw(spark, data_dirs["sf0.001"], "card_txn")
    store.log.write(deliveries, 0)
    part = store.log.read(parts=["202203"])
    text = part._jdf.queryExecution().executedPlan().treeString()
    assert "PartitionFilters: [isnotnull(PART" in text and "p202203" in text
    want = deliveries.filter((F.col("YEAR") == 2022) & (F.col("MONTH") == 3) & F.col("DAY").isNotNull()).count()
    assert part.count() == want


def test_top_k_per_state_limits_before_the_shuffle(spark, data_dirs):
    df = jobs.top_spenders_per_state(spark, data_dirs["sf0.001"])
    tree = df._jdf.queryExecution().executedPlan().treeString()
    limits = [line for line in tree.splitlines() if "WindowGroupLimit [CUST_STATE" in line]
    assert any("Partial" in line for line in limits) and any("Final" in line for line in limits)


def test_transactions_meet_holder_versions_without_a_join(spark, data_dirs):
    assert "Join" not in plan_text(jobs.transactions_with_holder_as_of(spark, data_dirs["sf0.001"]))


def test_velocity_alerts_need_no_join(spark, data_dirs):
    assert "Join" not in plan_text(velocity_alerts(raw(spark, data_dirs["sf0.001"], "card_txn")))


def test_profile_copies_no_rows_for_distinct_counts(spark, data_dirs):
    text = plan_text(jobs.table_profile(spark, data_dirs["sf0.001"]))
    assert "Expand" not in text and "distinct" not in text


def test_anomaly_scores_count_days_without_moving_every_row_for_it(spark, data_dirs):
    assert "distinct" not in plan_text(analysis.transaction_anomaly_scores(spark, data_dirs["sf0.001"]))
