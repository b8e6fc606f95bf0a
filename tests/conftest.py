"""Shared fixtures: one local Spark session and the folder holding the sized test tables."""

from __future__ import annotations

import os
import sys
import tempfile
import time

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

os.environ["TZ"] = "UTC"
time.tzset()



def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, which must be set)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # Tests own their session, so they name a scratch checkpoint folder of their own.
    checkpoint = tempfile.mkdtemp(prefix="costlens-test-", dir="/tmp")
    from costlens.session import build_session

    session = build_session(
        "local[8]", "costlens-tests", 8, **{"spark.checkpoint.dir": checkpoint, "spark.driver.memory": "8g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")
