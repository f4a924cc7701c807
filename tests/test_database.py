"""JDBC round-trip tests against a process-local, in-memory database."""

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from playtally.schemas import ASSIGNMENTS, EVENTS, PLAYERS, STORED_TABLES
from playtally.sources.database import (
    URL_VARIABLE,
    Database,
    ConstraintViolationError,
    embedded_database,
)
from tests.support import assert_same_rows, make_df, plain, settings


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


def test_database_url_is_required(spark, monkeypatch):
    monkeypatch.delenv(URL_VARIABLE, raising=False)
    with pytest.raises(ValueError, match="No database address"):
        Database.from_configuration(spark)


@pytest.mark.parametrize("scheme", ["postgresql", "postgresql+psycopg2"])
def test_postgresql_url_is_parsed_into_jdbc_url_and_credentials(
    spark, monkeypatch, scheme
):
    # The URL and password are dummy values; no connection is opened.
    monkeypatch.setenv(
        URL_VARIABLE,
        f"{scheme}://analyst:made%40up@db.example.com:5433/games?sslmode=require",
    )
    database = Database.from_configuration(spark)
    assert database.url == "jdbc:postgresql://db.example.com:5433/games?sslmode=require"
    assert database.properties == {"user": "analyst", "password": "made@up"}


def test_partitioned_read_preserves_schema_and_rows(database, awkward):
    for table in STORED_TABLES:
        database.create_table(table)
        database.append(awkward.table(table), table)
        actual_df = database.read(table.name, split_by="user_id")
        assert actual_df.dtypes == awkward.table(table).dtypes
        assert_same_rows(actual_df.collect(), awkward.table(table).collect())


@contextmanager
def jvm_in_new_york(spark):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("America/New_York"))
    try:
        yield
    finally:
        timezone_cls.setDefault(original_timezone)


def assert_timestamps_preserved(database, timestamps):
    database.create_table(EVENTS)
    database.append(
        make_df(
            database.spark,
            EVENTS,
            [(i, 1, ts, "", "0") for i, ts in enumerate(timestamps)],
        ),
        EVENTS,
    )
    stored_df = database.read(
        "SELECT event_time, HOUR(event_time) AS stored_hour FROM money_events"
    )
    assert sorted(plain(stored_df)) == [(ts, int(ts[11:13])) for ts in timestamps]


def test_jvm_timezone_does_not_shift_timestamps(spark, database):
    timestamps = [
        "0001-01-01 00:00:00",
        "2025-11-02 01:30:00",
        "2025-11-02 05:30:00",
        "9999-12-31 23:59:59.999999",
    ]
    with jvm_in_new_york(spark):
        assert_timestamps_preserved(database, timestamps)


def test_embedded_database_preserves_timestamp_in_dst_gap(spark):
    with jvm_in_new_york(spark), embedded_database(spark) as database:
        assert_timestamps_preserved(database, ["2025-03-09 02:30:00.000001"])


def test_query_is_pushed_down_to_database(database, small):
    database.create_table(EVENTS)
    database.append(small.events, EVENTS)
    query = "SELECT user_id, SUM(amount) AS total FROM money_events WHERE event_type = 'deposit' GROUP BY user_id;"
    assert sorted(
        plain(database.read(query, split_by="user_id"), "user_id", "total")
    ) == [(1, "50.00"), (2, "20.00")]


@pytest.mark.parametrize("table", [EVENTS, ASSIGNMENTS], ids=["keyed", "unkeyed"])
def test_task_retry_does_not_duplicate_committed_rows(
    database, awkward, monkeypatch, table
):
    original_insert, calls = Database._insert, []

    def insert_with_simulated_retry(self, df, target):
        calls.append(target)
        if len(calls) == 1:
            original_insert(self, df.filter("user_id = 3"), target)
        original_insert(self, df, target)

    monkeypatch.setattr(Database, "_insert", insert_with_simulated_retry)
    database.create_table(table)
    database.append(awkward.table(table), table)
    assert len(calls) > 1
    assert_same_rows(
        database.read(table.name).collect(), awkward.table(table).collect()
    )


def test_case_sensitive_session_handles_uppercase_column_names(database, small):
    with settings(small.spark, {"spark.sql.caseSensitive": "true"}):
        database.create_table(EVENTS)
        database.append(small.events, EVENTS)
        assert_same_rows(
            database.read(EVENTS.name, split_by=EVENTS.key).collect(),
            small.events.collect(),
        )


def test_append_is_idempotent_for_table_with_primary_key(database, small):
    database.create_table(EVENTS)
    for _ in range(2):
        database.append(small.events, EVENTS)
    assert_same_rows(database.read(EVENTS.name).collect(), small.events.collect())


def test_database_enforces_declared_constraints(database, small):
    database.create_table(PLAYERS)
    database.create_table(EVENTS, foreign_key=True)
    with pytest.raises(ConstraintViolationError, match="foreign key"):
        database.append(small.events, EVENTS)
    with pytest.raises(ConstraintViolationError, match="NULL"):
        database.append(
            small.players.withColumn("user_id", F.lit(None).cast("bigint")), PLAYERS
        )


def test_primary_key_conflict_fails_append_atomically(spark, database):
    stored_row = (1, 1, "2025-05-01 10:00:00", "purchase", "1.00")
    database.create_table(EVENTS)
    database.append(make_df(spark, EVENTS, [stored_row]), EVENTS)
    with pytest.raises(ConstraintViolationError, match="duplicate key"):
        database.append(
            make_df(
                spark,
                EVENTS,
                [(2, *stored_row[1:]), (*stored_row[:3], "purchase ", "1.00")],
            ),
            EVENTS,
        )
    assert plain(database.read(EVENTS.name)) == [stored_row]
