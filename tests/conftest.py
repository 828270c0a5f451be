"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import tempfile

import pytest

from martstar.session import local_session
from table_oracle import table_set


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="martstar-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="martstar-tests-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return table_set("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return table_set("odd")
