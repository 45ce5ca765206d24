"""Properties over generated rows: bills add up, and answers do not depend on how the
input is partitioned."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardmart.operators.billing import card_monthly_bills
from cardmart.operators.current import current_transactions
from cardmart.operators.reports import monthly_spend_by_state, running_monthly_spend
from cardmart.schemas import CARD_TXN_RAW

T0 = dt.datetime(2023, 1, 1)

# Generated deliveries: few ids (so repeats and corrections occur), odd days and NULLs.
delivery = st.tuples(
    st.integers(1, 30),
    st.one_of(st.none(), st.integers(100, 104)),
    st.sampled_from(["C1", "C2", "C3", "C 4"]),
    st.one_of(st.none(), st.integers(1, 3)),
    st.one_of(st.none(), st.sampled_from(["Fuel", " fuel", "Online"])),
    st.one_of(st.none(), st.floats(-500, 500, allow_nan=False).map(lambda v: round(v, 3))),
    st.sampled_from([2022, 2023]),
    st.one_of(st.none(), st.integers(1, 12)),
    st.one_of(st.none(), st.integers(1, 31)),
    st.integers(0, 400),
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def to_rows(rows):
    seen, out = {}, []
    for r in rows:
        key = (r[0], r[9])
        if key in seen:  # equal id and load time are copies of one delivery
            out.append(seen[key])
            continue
        row = (*r[:9], T0 + dt.timedelta(days=r[9]))
        seen[key] = row
        out.append(row)
    return out


@SETTINGS
@given(st.lists(delivery, min_size=1, max_size=40))
def test_bills_add_up_and_ignore_partitioning(spark, rows):
    raw = spark.createDataFrame(to_rows(rows), CARD_TXN_RAW)
    cur = current_transactions(raw)
    bills = card_monthly_bills(cur)
    total = cur.filter(F.col("TIMEID").isNotNull()).agg(F.sum("TRANSACTION_VALUE")).first()[0] or 0
    assert (bills.agg(F.sum("BILL_AMOUNT")).first()[0] or 0) == total
    again = card_monthly_bills(current_transactions(raw.repartition(5, "CREDIT_CARD_NO")))
    assert sorted(map(tuple, bills.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)


@SETTINGS
@given(st.lists(delivery, min_size=1, max_size=40))
def test_running_totals_end_at_card_totals(spark, rows):
    raw = spark.createDataFrame(to_rows(rows), CARD_TXN_RAW)
    cur = current_transactions(raw)
    run = running_monthly_spend(cur)
    last = {r["CREDIT_CARD_NO"]: r["RUNNING_AMOUNT"] for r in run.groupBy("CREDIT_CARD_NO")
            .agg(F.max_by("RUNNING_AMOUNT", "YEAR_MONTH").alias("RUNNING_AMOUNT")).collect()}
    totals = {r[0]: r[1] or 0 for r in cur.filter(F.col("TIMEID").isNotNull()).groupBy("CREDIT_CARD_NO")
              .agg(F.sum("TRANSACTION_VALUE")).collect()}
    assert last == totals


@SETTINGS
@given(st.lists(delivery, min_size=1, max_size=40))
def test_state_report_counts_every_transaction_once(spark, rows):
    raw = spark.createDataFrame(to_rows(rows), CARD_TXN_RAW)
    cur = current_transactions(raw)
    # Made-up holders for two of the cards.
    holders = spark.createDataFrame([("C1", "NY"), ("C2", None)], "CREDIT_CARD_NO string, CUST_STATE string")
    report = monthly_spend_by_state(holders, cur)
    n = cur.filter(F.col("TIMEID").isNotNull()).count()
    assert (report.agg(F.sum("TRANSACTION_COUNT")).first()[0] or 0) == n
