"""Load a dataset's tables by name and validate them against their declared schemas."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType, TimestampType

from playtally.schemas import (
    ARRIVAL,
    ASSIGNMENTS,
    DATE,
    DAY,
    EVENTS,
    FACT_TABLES,
    ID,
    INCOMING,
    PLAYERS,
    SESSIONS,
    DEFAULT_EXPORT_ID,
    STORED_TABLES,
    TIME,
    Table,
)
from playtally.storage import filesystem
from playtally.storage.versioned import VersionedTable


class SchemaMismatchError(ValueError):
    """Raised when a table's columns or types differ from its declared schema."""


def managed_table(spark: SparkSession, location: str, table: Table) -> VersionedTable:
    """Return the versioned table that jobs maintain under `location`."""
    partition_columns = [DAY] if table in FACT_TABLES else []
    key_columns = [*partition_columns, table.key] if table.key else []
    return VersionedTable(
        spark, f"{location}/{table.name}", key_columns, partition_by=partition_columns
    )


def published_nights(spark: SparkSession, location: str) -> VersionedTable:
    """Return the table of daily KPIs per nightly run. Its notes record the table versions last published."""
    schema = StructType().add("run_day", DATE).add(DAY, DATE).add("dau", ID)
    for name in ("purchases_sum", "deposits_sum", "revenue_sum", "arpdau"):
        schema.add(name, DecimalType(22, 2))
    return VersionedTable(spark, f"{location}/published_nights", schema=schema)


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files with timestamps as TIMESTAMP_NTZ, even if NTZ inference is disabled."""
    df = spark.read.parquet(path)
    if spark.conf.get("spark.sql.parquet.inferTimestampNTZ.enabled").lower() == "true":
        return df
    fields = [
        StructField(f.name, TIME if f.dataType == TimestampType() else f.dataType)
        for f in df.schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def _select_export(df: DataFrame, export_id: str) -> DataFrame:
    """Filter to a single export. IDs are scoped to an export, so exports must not be combined."""
    if (
        not export_id
        and not df.filter(F.col("export_id") != DEFAULT_EXPORT_ID).isEmpty()
    ):
        raise ValueError(
            "The location holds numbered exports; choose one with <location>/export_id=<id>"
        )
    return df.filter(F.col("export_id") == int(export_id or DEFAULT_EXPORT_ID)).drop(
        "export_id"
    )


def open_table(
    spark: SparkSession, location: str, table: Table, as_of: int | None = None
) -> DataFrame:
    """Read `<location>/<name>.parquet`, falling back to the managed table at `<location>/<name>`.

    To select one of several loaded exports, pass `<destination>/export_id=<id>` as the location.
    """
    location = filesystem.require_path(location, "location of the tables")
    parquet_path = f"{location}/{table.name}.parquet"
    if filesystem.exists(spark, parquet_path):
        df = _read_parquet(spark, parquet_path)
    else:
        base_path, _, export_id = location.partition("/export_id=")
        df = managed_table(spark, base_path, table).read(as_of).drop(ARRIVAL)
        if "export_id" in df.columns:
            df = _select_export(df, export_id)
    actual_types = {field.name: field.dataType for field in df.schema}
    optional_types = {DAY: DATE} if table in FACT_TABLES else {}
    if actual_types not in (table.types, table.types | optional_types):
        raise SchemaMismatchError(
            f"{table.name} is declared as {table.schema.simpleString()} "
            f"but stored as {df.schema.simpleString()}"
        )
    declared_order = list(table.types | actual_types)
    return df if df.columns == declared_order else df.select(*declared_order)


class Dataset:
    """Lazy access to the tables at one location. Each table is opened once, on first use.

    Tables that are updated nightly are read as a consistent snapshot from the same published run.
    """

    def __init__(self, spark: SparkSession, location: Location) -> None:
        self.spark = spark
        self.location: str = (
            location.location if isinstance(location, Dataset) else location
        )
        self._opened: dict[Table, DataFrame] = (
            dict(location._opened) if isinstance(location, Dataset) else {}
        )

    def with_tables(self, overrides: Mapping[Table, DataFrame]) -> Dataset:
        """Return a copy with the given tables overridden. Analyses accept it as their location."""
        dataset = Dataset(self.spark, self)
        dataset._opened |= overrides
        return dataset

    def table(self, table: Table) -> DataFrame:
        """Return the DataFrame for a declared table."""
        if table not in self._opened:
            self._opened[table] = open_table(
                self.spark, self.location, table, self._published.get(table.name)
            )
        return self._opened[table]

    @cached_property
    def _published(self) -> dict[str, int]:
        return published_nights(self.spark, self.location).notes()

    def fingerprint(self) -> str:
        """Return a hash of the location and the versions and file metadata of its stored tables."""
        base_path = self.location.partition("/export_id=")[0]
        parts = [self.location, self._published]
        parts += [
            managed_table(self.spark, base_path, table).live_versions()
            for table in STORED_TABLES
        ]
        paths = [f"{self.location}/{table.name}.parquet" for table in STORED_TABLES]
        if existing_paths := [
            path for path in paths if filesystem.exists(self.spark, path)
        ]:
            files_df = self.spark.read.load(
                existing_paths, format="binaryFile", recursiveFileLookup=True
            )
            parts.append(
                files_df.agg(
                    F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
                ).first()[0]
            )
        return hashlib.sha256(repr(parts).encode()).hexdigest()

    def incoming(self, table: Table) -> DataFrame:
        """Return the unvalidated incoming records for a stored table."""
        return self.table(INCOMING[table])

    @property
    def players(self) -> DataFrame:
        return self.table(PLAYERS)

    @property
    def sessions(self) -> DataFrame:
        return self.table(SESSIONS)

    @property
    def events(self) -> DataFrame:
        return self.table(EVENTS)

    @property
    def assignments(self) -> DataFrame:
        return self.table(ASSIGNMENTS)

    def create_views(self) -> None:
        """Register the four stored tables as temporary views for `spark.sql`."""
        for table in STORED_TABLES:
            self.table(table).createOrReplaceTempView(table.name)


Location = str | Dataset
