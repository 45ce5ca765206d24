"""The mart's whole run: load and clean the three card tables, ingest the loan feed, and
produce the three ranked reports. Each step writes its table; the run returns one row per
step with the rows it produced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.plans import jobs, streams
from cardmart.plans.inputs import persist


def card_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole mart build and return the rows each step produced."""
    steps = [
        ("load_cardholders", jobs.load_cardholders(spark, data_dir)),
        ("load_branches", jobs.load_branches(spark, data_dir)),
        ("load_card_transactions", jobs.load_card_transactions(spark, data_dir)),
        ("ingest_loan_feed", streams.ingest_loan_feed(spark, data_dir)),
        ("transaction_type_counts", persist(spark, jobs.transaction_type_counts(spark, data_dir), "report_transaction_types")),
        ("top_states_by_cardholders", persist(spark, jobs.top_states_by_cardholders(spark, data_dir), "report_top_states")),
        ("top_spenders", persist(spark, jobs.top_spenders(spark, data_dir), "report_top_spenders")),
    ]
    counts = [df.agg(F.count(F.lit(1)).alias("ROWS")).select(F.lit(i).alias("STEP_NO"), F.lit(name).alias("STEP"), "ROWS")
              for i, (name, df) in enumerate(steps, start=1)]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
