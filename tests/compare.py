"""Row comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["cardholder", "branch_office", "card_txn", "loan_app", "loan_page", "cardholder_edit",
          "lookup_request"]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


class Approx(float):
    """A float that equals another within a relative 1e-9 (sums differ by addition order)."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-12)

    def __hash__(self):
        return 0

    def __repr__(self):
        return f"{float(self):.6g}"


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return Approx(v)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v.quantize(decimal.Decimal("0.01")) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def norm_rows(rows):
    return [tuple(norm(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)
