"""Test helpers for building DataFrames from Python values and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from playtally.schemas import DATE, MONEY, TIME, Table
from playtally.storage.versioned import VersionedTable

_TEXT_PARSERS = {DATE: date.fromisoformat, TIME: datetime.fromisoformat, MONEY: Decimal}


def to_arrow(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the schema of `table`. Dates, timestamps and money values may be strings."""

    def parse_value(value, data_type):
        return (
            _TEXT_PARSERS[data_type](value)
            if isinstance(value, str) and data_type in _TEXT_PARSERS
            else value
        )

    records = [
        dict(
            zip(table.columns, map(parse_value, row, table.types.values()), strict=True)
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame with the schema of `table`, converting the rows with `to_arrow`."""
    return spark.createDataFrame(to_arrow(table, rows), table.schema)


def plain(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in order as tuples, with dates, timestamps and decimals as strings for readable assertions."""
    rows = (df.select(*columns) if columns else df).collect()
    return [
        tuple(
            str(value) if isinstance(value, (date, Decimal)) else value for value in row
        )
        for row in rows
    ]


def _non_float_sort_key(row: Sequence) -> list[str]:
    return [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-10)
    return repr(actual) == repr(expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order. Floats must be close; other fields must match in value, type and scale."""

    def sort_key(row: Sequence):
        return _non_float_sort_key(row), [value is None for value in row]

    actual = sorted(map(tuple, actual), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        relation = connection.sql(query)
        return relation.columns, relation.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    columns, rows = run_sql(data_dir, query)
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan, including subqueries."""
    df.collect()
    plan_lines, skip_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_depth is None or depth < skip_depth:
            skip_depth = depth if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return "\n".join(plan_lines)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    previous = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under `directory`, to verify that a run changed nothing."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_while_writing(table_name: str) -> Iterator[None]:
    """Simulate a job failure after the named table's files are written but before they are committed."""
    original_write = VersionedTable._write

    def write_or_fail(
        table: VersionedTable, df: DataFrame, directory: str, *commit_args
    ) -> None:
        if table.path.endswith(f"/{table_name}"):
            df.write.parquet(directory)
            raise Stopped("stopped on purpose")
        original_write(table, df, directory, *commit_args)

    # Streaming queries wrap the failure in their own exception type, so match on the message.
    with patch.object(VersionedTable, "_write", write_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


@contextmanager
def opened_tables() -> Iterator[list[str]]:
    """Record the names of the versioned tables scanned within the block, once per version directory read."""
    original_scan = VersionedTable._scan
    table_names = []

    def record_scan(table: VersionedTable, versions: Sequence) -> DataFrame:
        table_names.extend([Path(table.path).name] * len(versions))
        return original_scan(table, versions)

    with patch.object(VersionedTable, "_scan", record_scan):
        yield table_names
