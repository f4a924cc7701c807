"""Shared fixtures for the text operator tests."""

import pytest

from playtally.llm import tally
from tests.support import settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def small_blocks(monkeypatch):
    """Reduce block and bucket sizes so that even a small corpus spans many of each."""
    monkeypatch.setattr(tally, "BLOCK_BYTES", 3_000)
    monkeypatch.setattr(tally, "TEXT_BYTES_PER_BUCKET", 10_000)
