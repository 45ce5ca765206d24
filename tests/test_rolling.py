"""Activity of the last days, from daily summaries, against counts over the transactions themselves."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from cardmart.operators.rolling import daily_summaries, rolling_card_activity
from cardmart.plans.inputs import transactions

TXN = "CREDIT_CARD_NO string, TIMEID string, TRANSACTION_VALUE decimal(18,2)"


def test_by_hand(spark):
    rows = [("A", "20240228", D("1.00")), ("A", "20240228", D("3.00")), ("B", "20240301", None), ("A", "20240302", D("-2.55")), ("C", "20240230", D("9.00")), ("C", None, D("9.00"))]
    summaries = daily_summaries(spark.createDataFrame(rows, TXN))
    got = {r.TIMEID: tuple(r)[2:] for r in rolling_card_activity(summaries, (2,)).collect()}
    assert got == {"20240228": (2, 1, D("1.00"), D("3.00")), "20240229": (2, 1, D("1.00"), D("3.00")),
                   "20240301": (1, 1, None, None), "20240302": (2, 2, D("-2.55"), D("-2.55"))}
    assert rolling_card_activity(daily_summaries(spark.createDataFrame([], TXN))).count() == 0


def test_empty_periods(spark):
    rows = [("A", "20240101", D("1.00")), ("A", "20240110", D("1.00"))]
    got = {r.TIMEID: tuple(r)[2:] for r in rolling_card_activity(daily_summaries(spark.createDataFrame(rows, TXN)), (7,)).collect()}
    assert len(got) == 10 and got["20240107"][:2] == (1, 1) and got["20240108"] == (0, 0, None, None)


def test_errors_stay_within_bounds(spark, data_dirs):
    txns = transactions(spark, data_dirs["sf0.01"]).select("CREDIT_CARD_NO", "TIMEID", "TRANSACTION_VALUE").cache()
    got = rolling_card_activity(daily_summaries(txns)).collect()
    days: dict[dt.date, list] = {}
    for card, timeid, value in txns.collect():
        try:
            days.setdefault(dt.datetime.strptime(timeid or "", "%Y%m%d").date(), []).append((card, value))
        except ValueError:
            continue
    assert len(got) == 3 * ((max(days) - min(days)).days + 1)
    off = []
    for row in got:
        end = dt.datetime.strptime(row.TIMEID, "%Y%m%d").date()
        within = [t for k in range(row.WINDOW_DAYS) for t in days.get(end - dt.timedelta(k), [])]
        cards, amounts = len({c for c, _ in within}), [v for _, v in within if v is not None]
        assert row.TRANSACTION_COUNT == len(within)
        off.append(0 if abs(row.APPROX_CARDS - cards) <= 2 and cards < 20 else abs(row.APPROX_CARDS - cards) / max(1, cards))
        for q, x in ((0.5, row.P50_AMOUNT), (0.9, row.P90_AMOUNT)):
            assert (x in amounts and sum(v <= x for v in amounts) >= (q - 0.02) * len(amounts) and sum(v < x for v in amounts) <= (q + 0.02) * len(amounts)) if amounts else x is None
    assert max(off) <= 0.1 and sum(e <= 0.05 for e in off) >= 0.95 * len(off)
