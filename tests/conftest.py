"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from playtally import Dataset, build_session
from playtally.operators import skew
from tests import datasets


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose expressions that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny stages, too short to benefit from the JVM's optimizing compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def scales() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def typical(spark, scales) -> Dataset:
    return Dataset(spark, str(scales / "sf0.01"))


@pytest.fixture(scope="session")
def large(spark, scales) -> Dataset:
    return Dataset(spark, str(scales / "sf0.1"))


@pytest.fixture(scope="session")
def small(spark, tmp_path_factory) -> Dataset:
    return datasets.write_dataset(
        spark, tmp_path_factory.mktemp("small"), datasets.SMALL_DATASET
    )


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Dataset:
    return datasets.write_dataset(
        spark, tmp_path_factory.mktemp("awkward"), datasets.awkward()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Dataset:
    return datasets.write_dataset(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def low_skew_limit(monkeypatch):
    """Lower the hot key threshold so that small datasets exercise skew handling."""
    monkeypatch.setattr(skew, "HEAVY_KEY_ROWS", 12)


@pytest.fixture
def no_broadcast(monkeypatch):
    """Treat every lookup table as too large to broadcast."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
