"""The command-line runner."""

from __future__ import annotations

import pytest

from cardmart.__main__ import find_job, main


def test_cli_writes_job_rows(spark, data_dirs, tmp_path):
    out = tmp_path / "states"
    assert main(["top_states_by_cardholders", data_dirs["sf0.001"], "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() <= 10


def test_cli_passes_parameters_and_rejects_unknown_jobs(spark, data_dirs, tmp_path):
    out = tmp_path / "bill"
    main(["monthly_bill", data_dirs["sf0.001"], "--param", "card_no=5003253194392073", "--param", "month=4",
          "--out", str(out)])
    assert spark.read.parquet(str(out)).columns == ["CREDIT_CARD_NO", "CUST_SSN", "BILL_AMOUNT", "TRANSACTION_COUNT"]
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("holders")
