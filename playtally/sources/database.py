"""JDBC access to relational database tables."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager, suppress
from dataclasses import dataclass, field
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from playtally.functions.columns import any_null
from playtally.notices import logger
from playtally.schemas import DATE, ID, MONEY, PLAYERS, TEXT, TIME, Table
from playtally.storage.scratch import ScratchSpace

URL_SETTING = "spark.playtally.database.url"
URL_VARIABLE = "DATABASE_URL"
STAGING_ATTEMPTS = 3

_SQL_TYPES = {
    ID: "BIGINT",
    DATE: "DATE",
    TIME: "TIMESTAMP",
    MONEY: "NUMERIC(12,2)",
    TEXT: "TEXT",
}
# Derby has no TEXT type; this is its longest string type that supports comparison.
_VENDOR_TYPES = {"derby": {TEXT: "VARCHAR(32672)"}}
# Without this property, PostgreSQL rejects strings for date and timestamp columns.
_VENDOR_PROPERTIES = {"postgresql": {"stringtype": "unspecified"}}
# SQLSTATE class for integrity constraint violations.
_CONSTRAINT_VIOLATION_SQLSTATE_CLASS = "23"


class ConstraintViolationError(ValueError):
    """Raised when a load violates a table constraint. No rows are inserted."""


def _select_expression(column: StructField) -> str:
    name = f'"{column.name}"'
    return (
        f"CAST({name} AS VARCHAR(29)) AS {name}"
        if column.dataType in (DATE, TIME)
        else name
    )


@dataclass(frozen=True)
class Database:
    """A JDBC database that executors read and write in parallel, with concurrency capped by `connections`.

    Dates and timestamps are transferred as strings because JDBC's native types apply the JVM time zone.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_trip: int = 10_000

    @classmethod
    def from_configuration(cls, spark: SparkSession) -> Database:
        """Build from the JDBC or `postgresql://` URL in the Spark config, falling back to the environment."""
        configured_url = (
            spark.conf.get(URL_SETTING, None) or os.environ.get(URL_VARIABLE) or ""
        )
        if configured_url.startswith("jdbc:"):
            return cls(spark, configured_url)
        parts = urlsplit(configured_url)
        if parts.scheme.partition("+")[0] not in ("postgresql", "postgres"):
            raise ValueError(
                f"No database address: set {URL_SETTING} or {URL_VARIABLE} to a jdbc: or postgresql: URL"
            )
        # Pass credentials as connection properties to keep them out of query plans and logs.
        auth = {"user": parts.username, "password": parts.password}
        url = parts._replace(
            scheme="postgresql", netloc=parts.netloc.rpartition("@")[2] or "localhost"
        ).geturl()
        return cls(
            spark,
            f"jdbc:{url}",
            {name: unquote(value) for name, value in auth.items() if value is not None},
        )

    def has_table(self, name: str) -> bool:
        """Return whether the table exists in the connection's schema."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            identifier = name.upper() if metadata.storesUpperCaseIdentifiers() else name
            with closing(
                metadata.getTables(None, connection.getSchema(), identifier, None)
            ) as tables:
                return tables.next()

    def create_table(self, table: Table, foreign_key: bool = False) -> None:
        """Create the table if missing, with NOT NULL columns, its primary key and an optional players foreign key."""
        if self.has_table(table.name):
            return
        sql_types = _SQL_TYPES | _VENDOR_TYPES.get(self._vendor, {})
        definitions = [
            f"{name} {sql_types[data_type]} NOT NULL"
            for name, data_type in table.types.items()
        ]
        if table.key:
            definitions.append(f"PRIMARY KEY ({table.key})")
        if foreign_key and table.refers_to_players:
            definitions.append(
                f"FOREIGN KEY (user_id) REFERENCES {PLAYERS.name} ({PLAYERS.key})"
            )
        self._execute(f"CREATE TABLE {table.name} ({', '.join(definitions)})")

    def read(self, table_or_query: str, split_by: str | None = None) -> DataFrame:
        """Read a table or query result, lowercasing the column names.

        `split_by` is the integer column used to range-partition the read across connections. Prefer a
        unique key, which has no hot values to skew the partitions.
        """
        is_query = len(table_or_query.split()) > 1
        relation = (
            f"({table_or_query.strip().rstrip(';')}) selected"
            if is_query
            else table_or_query
        )
        schema = self._reader(relation).load().schema
        reader = self._reader(
            f"(SELECT {', '.join(map(_select_expression, schema))} FROM {relation}) as_text"
        )
        if split_by:
            partition_column = {name.lower(): name for name in schema.names}.get(
                split_by.lower(), split_by
            )
            bounds_query = f"(SELECT MIN({split_by}) AS low, MAX({split_by}) AS high FROM {relation}) bounds"
            low, high = self._reader(bounds_query).load().first()
            if low is not None:
                reader = reader.options(
                    partitionColumn=partition_column,
                    lowerBound=low,
                    upperBound=high,
                    numPartitions=self.connections,
                )
        df = reader.load()
        return df.select(
            *[
                df[column.name].cast(column.dataType).alias(column.name.lower())
                for column in schema
            ]
        )

    def append(
        self,
        df: DataFrame,
        table: Table,
        *,
        skip_existing: bool = True,
        extra_statements: Sequence[str] = (),
    ) -> None:
        """Append rows to an existing table and run `extra_statements` in the same transaction.

        A constraint violation raises `ConstraintViolationError` and inserts nothing. With `skip_existing`,
        rows identical to an existing row of a keyed table are skipped, making reruns idempotent.

        Spark tasks commit independently, so rows are written to a staging table and then copied atomically.
        """
        staging = Table(
            f"staging_{uuid4().hex}", {"row_no": ID} | table.types, key="row_no"
        )
        columns = ", ".join(table.columns)
        insert_sql = f"INSERT INTO {table.name} ({columns}) SELECT {columns} FROM {staging.name} sent"
        if (
            skip_existing
            and table.key
            and not self._reader(table.name).load().isEmpty()
        ):
            predicates = [f"held.{c} = sent.{c}" for c in table.columns]
            # Some databases ignore trailing spaces in string comparisons.
            predicates += [
                f"LENGTH(held.{c}) = LENGTH(sent.{c})"
                for c, dtype in table.types.items()
                if dtype == TEXT
            ]
            insert_sql += f" WHERE NOT EXISTS (SELECT 1 FROM {table.name} held WHERE {' AND '.join(predicates)})"

        with ScratchSpace() as scratch, ExitStack() as cleanup:
            numbered_df = df.select(
                F.monotonically_increasing_id().alias("row_no"), *table.columns
            )
            numbered_df = scratch.materialize(numbered_df, "numbered-rows")
            if not numbered_df.filter(any_null(table.columns)).isEmpty():
                raise ConstraintViolationError(f"{table.name} takes no NULL")
            self.create_table(staging)
            cleanup.callback(self._execute, f"DROP TABLE {staging.name}")
            self._stage(numbered_df, staging, scratch)
            self._execute(insert_sql, *extra_statements)

    def _stage(
        self, numbered_df: DataFrame, staging: Table, scratch: ScratchSpace
    ) -> None:
        """Load the staging table with retries. A task lost just after committing violates the primary key
        when Spark reruns it, so each new attempt inserts only the rows that are still missing.
        """
        missing_df = numbered_df
        for attempt in range(1, STAGING_ATTEMPTS + 1):
            # Sorted, disjoint key ranges avoid index page contention between connections.
            sorted_df = missing_df.repartitionByRange(
                self.connections, staging.key
            ).sortWithinPartitions(staging.key)
            try:
                self._insert(sorted_df, staging)
                return
            except Py4JJavaError:
                if attempt == STAGING_ATTEMPTS:
                    raise
            logger.warning(
                "Writing to the database failed; sending the rows that are still missing"
            )
            staged_keys_df = self.read(staging.name, split_by=staging.key).select(
                staging.key
            )
            missing_df = numbered_df.join(
                scratch.materialize(staged_keys_df, "staged-rows"),
                staging.key,
                "left_anti",
            )

    @property
    def _vendor(self) -> str:
        return self.url.split(":")[1]

    @property
    def _properties(self) -> dict[str, str]:
        return {**_VENDOR_PROPERTIES.get(self._vendor, {}), **self.properties}

    def _insert(self, df: DataFrame, table: Table) -> None:
        cast_df = df.withColumns(
            {name: df[name].cast(TEXT) for name in table.temporal_types}
        )
        column_mapping = {
            name.lower(): name for name in self._reader(table.name).load().columns
        }
        writer = cast_df.withColumnsRenamed(column_mapping).write
        writer = writer.options(
            batchsize=self.rows_per_trip, numPartitions=self.connections
        )
        writer.jdbc(self.url, table.name, mode="append", properties=self._properties)

    def _reader(self, relation: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **self._properties,
            url=self.url,
            dbtable=relation,
            fetchsize=self.rows_per_trip,
            preferTimestampNTZ=True,
        )

    def _connection(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _execute(self, *statements: str) -> None:
        """Execute statements in one transaction, for SQL that Spark's JDBC reader and writer cannot issue."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Py4JJavaError as error:
                connection.rollback()
                if (error.java_exception.getSQLState() or "").startswith(
                    _CONSTRAINT_VIOLATION_SQLSTATE_CLASS
                ):
                    raise ConstraintViolationError(
                        error.java_exception.getMessage()
                    ) from error
                raise


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Point the Spark config at a new in-memory Derby database and drop the database on exit.

    It needs no server and is visible only to this JVM, so it suits dry runs of a transfer in local mode.
    Derby cannot store timestamps in a DST gap of the JVM time zone, so the JVM is temporarily set to UTC.
    """
    java = spark._jvm.java
    url = f"jdbc:derby:memory:playtally_{uuid4().hex}"

    def drop_database() -> None:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")

    with ExitStack() as cleanup:
        # Prevent Derby from leaving a log file in the working directory.
        java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        cleanup.callback(java.util.TimeZone.setDefault, java.util.TimeZone.getDefault())
        java.util.TimeZone.setDefault(java.util.TimeZone.getTimeZone("UTC"))
        cleanup.callback(spark.conf.set, URL_SETTING, spark.conf.get(URL_SETTING, ""))
        spark.conf.set(URL_SETTING, f"{url};create=true")
        cleanup.callback(drop_database)
        yield Database.from_configuration(spark)
