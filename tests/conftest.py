"""Shared fixtures: one local Spark session with its own scratch folders, and the test data root."""

from __future__ import annotations

import os
import tempfile

import pytest

from trellis.session import build_session


@pytest.fixture(scope="session")
def scratch() -> str:
    """A fresh scratch folder for this test run (never reused, never removed by the tests)."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        master="local[*]",
        app_name="trellis-tests",
        shuffle_partitions=8,
        extra_conf={
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"]
