"""Jobs for approximate reports, sampling, identity resolution and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmart.operators import analytics, approx, households, identity, lapse_model, loan_model, rolling, sequences, similar
from cardmart.operators.loans import loan_app_snapshot
from cardmart.plans.inputs import holders, persist, raw, table_root, transactions


def approx_distinct_cards_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cards used at each branch (HyperLogLog++, 1% error)."""
    return approx.approx_distinct_cards_per_branch(transactions(spark, data_dir))


def approx_monthly_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active cards per month (HyperLogLog++, 1% error)."""
    return approx.approx_monthly_active_cards(transactions(spark, data_dir))


def approx_spend_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amounts per standard type."""
    return approx.approx_spend_quantiles_by_type(transactions(spark, data_dir))


def approx_heavy_hitter_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards carrying at least one percent of all transactions, with their counts."""
    return approx.heavy_hitter_cards(transactions(spark, data_dir))


def sample_transactions_by_type(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible one-percent sample of transactions within each standard type."""
    return approx.sample_by_type(transactions(spark, data_dir), seed=seed)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holder cards grouped by shared SSN, email or phone, transitively; written as a table."""
    return persist(spark, identity.identity_clusters(holders(spark, data_dir)), "identity_clusters")


def duplicate_person_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holder records with different SSNs that agree in name and in address, phone or email user."""
    return analytics.duplicate_person_candidates(holders(spark, data_dir))


def similar_holder_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of holders under different SSNs with nearly the same name or address, as after typing errors."""
    return similar.similar_holder_pairs(persist(spark, holders(spark, data_dir), "holders_to_compare"))


def frequent_purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds of purchases that at least 5% of the cards make one after another within 30 days."""
    return sequences.frequent_purchase_sequences(transactions(spark, data_dir))


def rolling_card_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, active cards and typical amounts of the last 7, 30 and 90 days, for every day, from saved daily summaries."""
    return rolling.rolling_card_activity(persist(spark, rolling.daily_summaries(transactions(spark, data_dir)), "daily_card_summaries"))


def spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending segments of holder cards (k-means on spend level, activity and type mix)."""
    features = persist(spark, analytics.card_spend_features(holders(spark, data_dir), transactions(spark, data_dir)),
                       "card_spend_features")
    return persist(spark, analytics.spend_segments(features), "spend_segments")


def spend_forecast_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's spend per standard type from the trend and seasonality of the history."""
    return analytics.spend_forecast_by_type(transactions(spark, data_dir))


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """An unusualness score for every current transaction, with its components."""
    scored = transactions(spark, data_dir).select("TRANSACTION_ID", "CREDIT_CARD_NO", "TIMEID", "BRANCH_CODE", "TRANSACTION_TYPE", "TRANSACTION_VALUE")
    return analytics.transaction_anomaly_scores(persist(spark, scored, "transactions_to_score"), raw(spark, data_dir, "branch_office"))


def loan_approval_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the landed loan table, save the model, and score the feed applications."""
    from cardmart.plans.streams import ingest_loan_feed
    model = loan_model.train(loan_app_snapshot(raw(spark, data_dir, "loan_app")))
    model.write().save(write_model_path(spark))
    scored = loan_model.score(model, ingest_loan_feed(spark, data_dir))
    return persist(spark, scored, "loan_approval_scores")


def household_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards, contact, card spend and loan applications of each household."""
    current = persist(spark, holders(spark, data_dir), "household_members")
    return households.household_profile(identity.identity_clusters(current), current, transactions(spark, data_dir), raw(spark, data_dir, "loan_app"))


def card_lapse_model(spark: SparkSession, data_dir: str, as_of: str = "20231201") -> DataFrame:
    """Train on the days before ``as_of``, save the model, and write every card's chance of going unused."""
    activity = persist(spark, lapse_model.card_activity(transactions(spark, data_dir), as_of), "card_activity")
    model = lapse_model.train(activity, as_of)
    if model is not None:
        model.write().save(write_model_path(spark, "card_lapse_model"))
    return persist(spark, lapse_model.score(model, activity, as_of), "card_lapse_scores")


def write_model_path(spark: SparkSession, name: str = "loan_approval_model") -> str:
    """A fresh versioned folder for a fitted model."""
    import time
    import uuid
    return f"{table_root(spark, name)}/v={time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"

