"""The mart's jobs over a folder of raw tables.

Parameterised lookups take their parameters as keyword arguments; the defaults are example
values (the busiest card, a common ZIP code, one month) so that every job can be run
as is.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.operators import billing, loans, lookups, master, quality, reports, requests, updates
from cardmart.operators.cleaning import clean_branches, clean_cardholders, clean_transactions
from cardmart.operators.current import cardholder_history as history_of
from cardmart.plans.inputs import holders, persist, raw, saved_holders, store_root, stored_transactions, transactions, winning_deliveries
from cardmart.schemas import RAW_SCHEMAS, TXN_COLUMNS
from cardmart.sources.snapshots import complete_versions, read_snapshot, write_snapshot

EXAMPLE_CARD = "5003253194392073"
EXAMPLE_ZIP = "01000"
EXAMPLE_YEAR = 2022
EXAMPLE_MONTH = 3
EXAMPLE_AS_OF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


# Current records and history ---------------------------------------------------------

def current_cardholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current cleaned record of each card, written as the holder table."""
    return persist(spark, holders(spark, data_dir), "current_cardholders")


def cardholder_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity history of each card's holder record, written as the history table."""
    return persist(spark, history_of(raw(spark, data_dir, "cardholder")), "cardholder_history")


def holder_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-level changes between consecutive versions of each card's holder record."""
    from cardmart.operators.current import holder_change_log as changes_of
    return changes_of(history_of(raw(spark, data_dir, "cardholder")))


def transactions_with_holder_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current transaction with the holder version valid on its purchase day."""
    from cardmart.operators.asof import attach_holder_as_of
    hist = history_of(raw(spark, data_dir, "cardholder"))
    return attach_holder_as_of(stored_transactions(spark, data_dir), hist)


# Loads ---------------------------------------------------------------------------------

def load_cardholders(spark: SparkSession, data_dir: str, file_format: str = "parquet") -> DataFrame:
    """Clean every delivered holder row, write the cleaned table and append it to the warehouse.

    ``file_format`` "json" or "json_lines" reads JSON files instead, here and in the other loads."""
    from cardmart.plans.loads import load_table
    return load_table(spark, clean_cardholders(raw(spark, data_dir, "cardholder", keep_extra=True, file_format=file_format)), "customer")


def load_branches(spark: SparkSession, data_dir: str, file_format: str = "parquet") -> DataFrame:
    """Clean every branch row (ZIP default, phone format), write it and append it to the warehouse."""
    from cardmart.plans.loads import load_table
    return load_table(spark, clean_branches(raw(spark, data_dir, "branch_office", keep_extra=True, file_format=file_format)), "branch")


def load_card_transactions(spark: SparkSession, data_dir: str, file_format: str = "parquet") -> DataFrame:
    """Clean every delivered transaction (day key, cents), write it and append it to the warehouse."""
    from cardmart.plans.loads import load_table
    return load_table(spark, clean_transactions(raw(spark, data_dir, "card_txn", keep_extra=True, file_format=file_format)), "credit_card")


def partitioned_transaction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transactions written partitioned by billing month (NULL months in their own
    partition), so month filters read only their month's files."""
    from cardmart.functions import year_month
    t = transactions(spark, data_dir).withColumn("YEAR_MONTH", year_month(F.col("TIMEID")))
    return persist(spark, t, "transactions_by_month", partition_by=["YEAR_MONTH"]) \
        .select(*TXN_COLUMNS, "YEAR_MONTH")


def masked_transaction_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transactions for analysts: card masked to its last four, no SSN; written as an export."""
    from cardmart.functions import mask_card
    t = transactions(spark, data_dir)
    out = t.select("TRANSACTION_ID", mask_card(F.col("CREDIT_CARD_NO")).alias("CARD_MASKED"),
                   "BRANCH_CODE", "TRANSACTION_TYPE", "TRANSACTION_VALUE", "TIMEID")
    return persist(spark, out, "masked_transaction_export")


# Lookups -------------------------------------------------------------------------------

def cardholder_details(spark: SparkSession, data_dir: str, card_no: str = EXAMPLE_CARD) -> DataFrame:
    """The current holder record of one card."""
    return lookups.cardholder_details(holders(spark, data_dir), card_no)


def zip_month_transactions(spark: SparkSession, data_dir: str, zip_code: str = EXAMPLE_ZIP,
                           year=EXAMPLE_YEAR, month=EXAMPLE_MONTH) -> DataFrame:
    """Transactions that holders living in one ZIP made in one month, newest day first."""
    return lookups.zip_month_transactions(holders(spark, data_dir),
                                          transactions(spark, data_dir, lookups.delivered_in_month(year, month)),
                                          zip_code, year, month)


def transactions_in_month(spark: SparkSession, data_dir: str, year=EXAMPLE_YEAR,
                          month=EXAMPLE_MONTH) -> DataFrame:
    """Current transactions of one calendar month (impossible days count in their stated month)."""
    delivered = transactions(spark, data_dir, lookups.delivered_in_month(year, month))
    return lookups.transactions_in_month(delivered, year, month)


def cardholder_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current holders joined to current transactions on SSN."""
    return lookups.cardholder_transactions(holders(spark, data_dir), transactions(spark, data_dir))


def card_statement(spark: SparkSession, data_dir: str, card_no: str = EXAMPLE_CARD,
                   date_from="20220101", date_to="20220331") -> DataFrame:
    """One card's transactions between two days, both included, newest first."""
    delivered = transactions(spark, data_dir, F.col("CREDIT_CARD_NO") == card_no)
    return lookups.card_statement(delivered, card_no, date_from, date_to)


# Bills ---------------------------------------------------------------------------------

def monthly_bill(spark: SparkSession, data_dir: str, card_no: str = EXAMPLE_CARD,
                 year=EXAMPLE_YEAR, month=EXAMPLE_MONTH) -> DataFrame:
    """One card's bill for one month, per SSN that used the card."""
    matches = (F.col("CREDIT_CARD_NO") == card_no) & lookups.delivered_in_month(year, month)
    return billing.monthly_bill(transactions(spark, data_dir, matches), card_no, year, month)


def card_monthly_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card's bill for every month, written as the bill table."""
    return persist(spark, billing.card_monthly_bills(transactions(spark, data_dir)), "card_monthly_bills")


# Requests ------------------------------------------------------------------------------

def validate_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formedness flags for every lookup request."""
    return requests.validate_lookup_requests(raw(spark, data_dir, "lookup_request"))


def batch_zip_month_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every well-formed ZIP-and-month request answered in one run."""
    return requests.batch_zip_month_lookups(raw(spark, data_dir, "lookup_request"),
                                            holders(spark, data_dir), transactions(spark, data_dir))


def batch_card_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every well-formed card-and-date-range request answered in one run."""
    return requests.batch_card_statements(raw(spark, data_dir, "lookup_request"), transactions(spark, data_dir))


def batch_monthly_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every well-formed monthly-bill request answered in one run."""
    return requests.batch_monthly_bills(raw(spark, data_dir, "lookup_request"), transactions(spark, data_dir))


# Updates -------------------------------------------------------------------------------

def _holders_to_edit(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    """The holders an edit starts from: "delivered" records, or the table "saved" last, with its edits."""
    sources = {"delivered": lambda: holders(spark, data_dir), "saved": lambda: saved_holders(spark)}
    if base not in sources:
        raise ValueError(f"base must be one of {sorted(sources)}, got {base!r}")
    return sources[base]()


def update_cardholder_field(spark: SparkSession, data_dir: str, card_no: str = EXAMPLE_CARD,
                            field: str = "CUST_CITY", value: str | None = "Springfield",
                            as_of=EXAMPLE_AS_OF, base: str = "delivered") -> DataFrame:
    """Set one field of one card's holder record, stamp it, and save a new holder snapshot."""
    out = updates.update_cardholder_field(_holders_to_edit(spark, data_dir, base), card_no, field, value, as_of)
    return persist(spark, out, "current_cardholders")


def reassign_card_number(spark: SparkSession, data_dir: str, old_card: str = EXAMPLE_CARD,
                         new_card: str = "5003253194392081", as_of=EXAMPLE_AS_OF, base: str = "delivered") -> DataFrame:
    """Give a holder a new card number (refusing numbers already held) and save a new snapshot."""
    out = updates.reassign_card_number(_holders_to_edit(spark, data_dir, base), old_card, new_card, as_of)
    return persist(spark, out, "current_cardholders")


def apply_cardholder_edits(spark: SparkSession, data_dir: str, as_of=EXAMPLE_AS_OF, base: str = "delivered") -> DataFrame:
    """Apply the edit batch; the edited table is stored once, checked for collisions and only then published."""
    edits = raw(spark, data_dir, "cardholder_edit")
    out = updates.apply_cardholder_edits(_holders_to_edit(spark, data_dir, base), edits, as_of, check=False)
    edited = persist(spark, out, "edited_cardholders")
    updates.check_card_collisions(edited)
    return persist(spark, edited, "current_cardholders")


def cardholder_master(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Merge this folder's holder records and edits into the saved holder master, and return its holders.

    The master ``name`` (by default one for each folder) starts from the table that its last run saved,
    so deliveries can come in many folders; merging a folder again changes nothing. Numbers that two
    holders end up sharing are written as the table ``shared_card_numbers``."""
    root = store_root(spark, "cardholder_master", name or data_dir.rstrip("/"))
    changes = [master.record_changes(raw(spark, data_dir, "cardholder")), master.edit_changes(raw(spark, data_dir, "cardholder_edit"))]
    if complete_versions(spark, root):
        changes.append(read_snapshot(spark, root))
    saved = spark.read.parquet(write_snapshot(master.with_current_fields(master.merged(*changes)), root))
    out = master.delivered_holders(saved)
    persist(spark, master.shared_card_numbers(out), "shared_card_numbers")
    return out


def cardholder_edit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every requested edit, whether the batch applied it and why not."""
    return updates.cardholder_edit_audit(holders(spark, data_dir), raw(spark, data_dir, "cardholder_edit"))


def rekey_transaction_history(spark: SparkSession, data_dir: str, as_of=EXAMPLE_AS_OF) -> DataFrame:
    """Current transactions under the card numbers and SSNs that their holders have after the edit
    batch, written as a table of their own."""
    out = updates.rekey_transactions(transactions(spark, data_dir), holders(spark, data_dir), raw(spark, data_dir, "cardholder_edit"), as_of)
    return persist(spark, out, "rekeyed_transactions")


# Quality -------------------------------------------------------------------------------

def quarantine_bad_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split current transactions into a quarantine table (with reasons) and a clean table."""
    checked = quality.transaction_rule_reasons(winning_deliveries(spark, data_dir), raw(spark, data_dir, "branch_office"))
    checked = persist(spark, checked, "transaction_rule_check")
    bad = checked.filter(F.size("REASONS") > 0)
    persist(spark, clean_transactions(checked.filter(F.size("REASONS") == 0).drop("REASONS")), "clean_transactions")
    return persist(spark, bad.select("TRANSACTION_ID", "REASONS"), "quarantined_transactions")


def transaction_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions delivered again with a change: first and winning amounts."""
    return quality.transaction_corrections(raw(spark, data_dir, "card_txn"))


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transactions whose SSN belongs to no current holder."""
    return quality.orphan_transactions(holders(spark, data_dir), transactions(spark, data_dir))


def card_holder_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transactions on a holder's card under another SSN."""
    return quality.card_holder_mismatch(holders(spark, data_dir), transactions(spark, data_dir))


def shared_ssn_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """SSNs that hold two or more cards."""
    return quality.shared_ssn_holders(holders(spark, data_dir))


def invalid_card_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card numbers, in holder records or transactions, that are malformed or fail Luhn."""
    return quality.invalid_card_numbers(holders(spark, data_dir), transactions(spark, data_dir))


def cardholder_contact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usability of each current holder's ZIP, phone, email and name."""
    return quality.cardholder_contact_quality(holders(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs and exact distinct values of every column of every raw table."""
    parts = [quality.profile_table(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"), name)
             for name in RAW_SCHEMAS]
    return reduce(DataFrame.unionByName, parts)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late deliveries land, per purchase month."""
    return quality.late_arrival_report(raw(spark, data_dir, "card_txn"))


# Reports -------------------------------------------------------------------------------

def transaction_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per type text, largest first."""
    return reports.transaction_type_counts(transactions(spark, data_dir))


def top_states_by_cardholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten states with the most holders."""
    return reports.top_states_by_cardholders(holders(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten (SSN, first name) groups with the highest spend."""
    return reports.top_spenders(holders(spark, data_dir), transactions(spark, data_dir))


def monthly_spend_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, transactions and active cards per holder state and month."""
    return reports.monthly_spend_by_state(holders(spark, data_dir), transactions(spark, data_dir))


def type_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per month with one column per standard type."""
    return reports.type_month_pivot(transactions(spark, data_dir))


def spend_rollup_state_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per holder city with state subtotals and a grand total."""
    return reports.spend_rollup_state_city(holders(spark, data_dir), transactions(spark, data_dir))


def branch_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, spend and active cards per branch and month."""
    return reports.branch_monthly_activity(raw(spark, data_dir, "branch_office"), transactions(spark, data_dir))


def branch_card_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards used at two or more branches, with each branch's share of the card's spend."""
    return reports.branch_card_overlap(transactions(spark, data_dir))


def top_spenders_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest-spending cards in each holder state."""
    return reports.top_spenders_per_state(holders(spark, data_dir), transactions(spark, data_dir))


def type_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each standard type's share of spend within each holder state."""
    return reports.type_share_by_state(holders(spark, data_dir), transactions(spark, data_dir))


def weekday_spend_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and transactions per ISO day of week."""
    return reports.weekday_spend_pattern(transactions(spark, data_dir))


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per holder card: counts, totals, average, first and last day, type variety."""
    return reports.customer_spend_summary(holders(spark, data_dir), transactions(spark, data_dir))


def running_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card and month: spend, running total and change from the previous month."""
    return reports.running_monthly_spend(transactions(spark, data_dir))


def monthly_spend_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase month's spend as known at the end of each month in which deliveries landed."""
    from cardmart.operators.restatements import monthly_spend_restatements as restatements_of
    return restatements_of(raw(spark, data_dir, "card_txn"))


def dormant_cards(spark: SparkSession, data_dir: str, as_of: str = "20231231", days: int = 90) -> DataFrame:
    """Holder cards with no purchase in the last N days before a reference day."""
    return reports.dormant_cards(holders(spark, data_dir), transactions(spark, data_dir), as_of, days)


def spend_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions more than three standard deviations above their card's mean."""
    return reports.spend_outliers(transactions(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active cards per month since each card's first purchase month."""
    return reports.cohort_retention(transactions(spark, data_dir))


# Loans ---------------------------------------------------------------------------------

def loan_app_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan table without repeats, written as a new snapshot."""
    return persist(spark, loans.loan_app_snapshot(raw(spark, data_dir, "loan_app")), "loan_application")


def loan_approval_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval counts and rates per loan purpose and credit-score band."""
    return loans.loan_approval_rates(raw(spark, data_dir, "loan_app"))


def loan_applicant_card_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card holders' loan applications with their card spend in the year before."""
    return loans.loan_applicant_card_activity(raw(spark, data_dir, "loan_app"), holders(spark, data_dir),
                                              transactions(spark, data_dir))


def loan_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan-feed fetches that gave no usable page, with the reason; written with raw bodies."""
    q = persist(spark, loans.loan_feed_quarantine(raw(spark, data_dir, "loan_page")), "loan_feed_quarantine")
    return q.select("URL", "FETCHED_AT", "HTTP_STATUS", "REASON", "RECOVERED")


def loan_feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan-feed fields that are missing, unexpected or of the wrong JSON type."""
    return loans.loan_feed_schema_drift(raw(spark, data_dir, "loan_page"))

