"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os

import pytest

from comparisons import data_root
from ledgerlake.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("ledgerlake-tests", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return os.path.join(data_root(), "sf0.01")
