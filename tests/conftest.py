"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the sf0.001, sf0.01, sf0.1 and odd tables comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from aptirisk.session import build_session

TABLES = ("a_sittings", "b_sittings", "train_labels", "score_requests", "model_scores", "round_log")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="aptirisk-test-")
    s = build_session(master="local[4]", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck_for(path: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return con
