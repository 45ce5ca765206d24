"""Kinds of purchases that many cards make one after another.

A card's purchases shrink to one row a day, so even the busiest card is a short calendar. Tasks go
through the calendars of their cards and pass on only how many cards show each sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions import standard_type
from cardmart.functions.dates import timeid_date
from cardmart.schemas import TRANSACTION_TYPES

LENGTHS = (2, 3, 4)


def shown_sequences(days: np.ndarray, types: np.ndarray, max_days: int) -> np.ndarray:
    """Which sequences of types a card shows: all of two types, then all of three and of four, in order.

    ``days`` rise; ``types`` says for each day and type whether there is a purchase. After each start the
    next purchase of a type is always the earliest one, as a later one can't end sooner.
    """
    n, kinds = types.shape
    own = np.where(types, np.arange(n)[:, None], n)
    following = np.full((n + 1, kinds), n)
    following[: n - 1] = np.minimum.accumulate(own[::-1])[::-1][1:]
    last_day = np.append(days, days[-1] + max_days + days[-1] - days[0] + 1)
    starts, ends, out = types.T.astype(np.float32), np.arange(n), []
    for _ in LENGTHS:
        ends = following[ends].reshape(n, -1)
        in_time = last_day[ends] - days[:, None] <= max_days
        out.append((starts @ in_time.astype(np.float32) > 0).ravel())
    return np.concatenate(out)


def frequent_purchase_sequences(txns: DataFrame, least_percent: int = 5, max_days: int = 30) -> DataFrame:
    """Sequences of two to four standard types that at least ``least_percent`` of the cards show.

    A card shows a sequence if it has such purchases on rising days, the last at most ``max_days`` after the
    first. Purchases on impossible days or of other types don't count, nor do cards with no others."""
    kinds = list(TRANSACTION_TYPES)
    names = [" > ".join(s) for length in LENGTHS for s in product(kinds, repeat=length)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cards, shown = 0, np.zeros(len(names), np.int64)
        for batch in batches:
            calendars = batch.column(0)
            at, entries = calendars.offsets.to_numpy(), calendars.values
            days, marks = (entries.field(k).to_numpy().astype(np.int64) for k in (0, 1))
            types = (marks[:, None] >> np.arange(len(kinds))) & 1 > 0
            for a, b in zip(at, at[1:]):
                shown += shown_sequences(days[a:b], types[a:b], max_days)
            cards += len(batch)
        yield pa.RecordBatch.from_arrays([pa.array([None, *names], pa.string()), pa.array([cards, *shown.tolist()], pa.int64())], ["SEQUENCE", "N"])

    kind = standard_type(F.col("TRANSACTION_TYPE"))
    mark = F.coalesce(*[F.when(kind == name, F.lit(1 << k)) for k, name in enumerate(kinds)])
    purchases = txns.select("CREDIT_CARD_NO", F.unix_date(timeid_date(F.col("TIMEID"))).alias("DAY"), mark.alias("MARK")).where("DAY is not null and MARK is not null")
    daily = purchases.groupBy("CREDIT_CARD_NO", "DAY").agg(F.bit_or("MARK").alias("MARKS"))
    calendars = daily.groupBy("CREDIT_CARD_NO").agg(F.sort_array(F.collect_list(F.struct("DAY", "MARKS"))).alias("CALENDAR")).select("CALENDAR")
    counts = calendars.mapInArrow(count, "SEQUENCE string, N long").groupBy("SEQUENCE").agg(F.sum("N").alias("CARD_COUNT"))
    # the row without a sequence counts all cards; there are never more rows than sequences, and one
    everyone = F.max(F.when(F.col("SEQUENCE").isNull(), F.col("CARD_COUNT"))).over(Window.partitionBy())
    return (counts.withColumn("CARDS", everyone)
            .where(F.col("SEQUENCE").isNotNull() & (F.col("CARD_COUNT") > 0) & (F.col("CARD_COUNT") * 100 >= F.col("CARDS") * least_percent))
            .select("SEQUENCE", "CARD_COUNT", (F.col("CARD_COUNT") / F.col("CARDS")).alias("SUPPORT")))
