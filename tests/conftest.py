"""Shared fixtures: one local Spark session per test run and the test-data folders.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 table folders.
"""

from __future__ import annotations

import os

import pytest

from cardmart.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("work")
    session = build_session(
        "cardmart-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": str(work),
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(work / "rdd"))
    yield session
    session.stop()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def data_dirs() -> dict[str, str]:
    root = data_root()
    out = {name: os.path.join(root, name) for name in ("sf0.001", "sf0.01", "sf0.1", "odd")}
    return {k: v for k, v in out.items() if os.path.isdir(v)}
