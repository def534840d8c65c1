"""Shared fixtures: one local Spark session, test-data folders and DuckDB reference views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tidyfeed.session import local_session

TABLES = ["series", "reading_batches", "readings", "feed_contracts", "feed_files", "feed_lines"]


def data_dir(name: str) -> str:
    """A folder of the test data (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidyfeed-tests-")
    session = local_session(4, app="tidyfeed-tests", shuffle_partitions=4,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder for one test's outputs."""
    return str(tmp_path)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per landed table of ``folder``."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
