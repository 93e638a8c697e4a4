"""Shared fixtures: one local Spark session and the stored test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from shoplens.session import build_session

# The last day of the stored history.
AS_OF = "2025-11-30"

TABLES = ["event_messages", "fact_events", "dim_products", "dim_users", "fact_orders",
          "fact_order_items"]


def data_root(scale: str) -> str:
    """Folder of one scale of the stored test tables (``TEST_DATA_DIR`` must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shoplens-tests-")
    session = build_session(
        "shoplens-tests", master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
              "spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="shoplens-run-")


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.01")
