"""Every job that has reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from cardmart.plans import jobs, streams
from cardmart.plans.reference_sql import reference_sql
from tests.compare import duckdb_rows, norm_rows, sort_key

ORDERED = {"zip_month_transactions", "card_statement", "transaction_type_counts",
           "top_states_by_cardholders", "top_spenders"}

SQL = reference_sql()


def job(name):
    for module in (jobs, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dirs, name, folder):
    if folder not in data_dirs:
        pytest.skip(f"no {folder} tables")
    data_dir = data_dirs[folder]
    df = job(name)(spark, data_dir)
    got_cols = df.columns
    got = norm_rows([tuple(r) for r in df.collect()])
    want_cols, want = duckdb_rows(data_dir, SQL[name])
    want = norm_rows(want)
    assert got_cols == want_cols
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=sort_key) == sorted(want, key=sort_key)
