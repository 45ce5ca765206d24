"""Similar holders and purchase sequences against plain loops over all pairs and all purchases."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations, product

import pytest

from cardmart.operators.sequences import frequent_purchase_sequences
from cardmart.plans.inputs import holders

HOLDER = "CREDIT_CARD_NO string, SSN int, FIRST_NAME string, LAST_NAME string, FULL_STREET_ADDRESS string, CUST_CITY string"


def similarity(a, b):
    sets = [{t[k : k + 3] for k in range(max(1, len(t) - 2))} if t else None for t in (a, b)]
    return None if None in sets else len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def all_pairs(people):
    def text(*parts):
        return None if None in parts else " ".join(" ".join(parts).lower().split())

    out = {}
    for a, b in combinations(sorted(people, key=lambda p: p[0]), 2):
        found = [similarity(text(*a[k : k + 2]), text(*b[k : k + 2])) for k in (2, 4)]
        if (a[1] is None or a[1] != b[1]) and any(s is not None and s >= 0.6 for s in found):
            out[a[0], b[0]] = tuple(found)
    return out


def found_pairs(df):
    rows = df.collect()
    out = {(r.CARD_A, r.CARD_B): (r.NAME_SIMILARITY, r.ADDRESS_SIMILARITY) for r in rows}
    assert len(out) == len(rows)
    return out


def shows(purchases, sequence, first=None, after=None):
    if not sequence:
        return True
    return any(kind == sequence[0] and (after is None or after < day <= first + dt.timedelta(30)) and shows(purchases, sequence[1:], first or day, day)
               for day, kind in purchases)


def test_purchase_sequences(spark):
    draw = random.Random(5)
    kinds, start = ["Fuel", "Dining", "Cash Advance"], dt.date(2023, 1, 20)
    cards = {str(c): [(start + dt.timedelta(draw.randrange(90)), draw.choice(kinds)) for _ in range(draw.randint(1, 9))] for c in range(40)}
    rows = [(c, f"{day:%Y%m%d}", f" {kind.upper()}") for c, bought in cards.items() for day, kind in bought]
    rows += [("0", "20230230", "Fuel"), ("x", None, "Fuel"), ("y", "20230101", "Other"), ("y", "20230102", None)]
    txns = spark.createDataFrame(rows, "CREDIT_CARD_NO string, TIMEID string, TRANSACTION_TYPE string")
    counts = {" > ".join(s): sum(shows(bought, s) for bought in cards.values()) for n in (2, 3, 4) for s in product(kinds, repeat=n)}
    got = {r.SEQUENCE: (r.CARD_COUNT, r.SUPPORT) for r in frequent_purchase_sequences(txns).collect()}
    assert got == {s: (n, n / 40) for s, n in counts.items() if n >= 2}
    assert frequent_purchase_sequences(txns.limit(0)).count() == 0
