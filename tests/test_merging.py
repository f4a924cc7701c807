"""Tests for merge jobs: quarantine, idempotency and failure recovery. Invalid deliveries are synthetic."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from playtally import Dataset
from playtally.jobs import merging, nightly
from playtally.operators.kpis import daily_kpis
from playtally.schemas import EVENTS, INCOMING, PLAYERS, SESSIONS
from tests.datasets import SMALL_DATASET, write_dataset
from tests.support import (
    assert_same_rows,
    make_df,
    opened_tables,
    plain,
    stopped_while_writing,
)

EARLY = "2025-06-02 08:00:00"
BETWEEN = "2025-06-02 08:30:00"
LATE = "2025-06-02 09:00:00"
NOON = "2025-05-19 12:00:00"
ONE = "2025-05-19T13:00:00"


@pytest.fixture
def warehouse(small, tmp_path):
    return merging.Warehouse(small, str(tmp_path))


@pytest.fixture
def session_deliveries(spark):
    rows = [
        (1, EARLY, *SMALL_DATASET[SESSIONS][0]),
        # Moves session 6 out of the 17 May partition, leaving it empty.
        (2, LATE, 6, 2, NOON, ONE, "poker", "3.00"),
        (3, LATE, 9, 1, NOON, ONE, "outvoted by id", "1.00"),
        (4, LATE, 9, 1, NOON, ONE, "", "1.00"),
        (5, EARLY, 9, 1, NOON, ONE, "outvoted by time", "1.00"),
        (6, LATE, 9, 1, NOON, "soon", "unreadable", "1.00"),
        (7, LATE, 9, 99, NOON, ONE, "stranger", "1.00"),
        (8, LATE, 9, 99, NOON, "soon", None, "1.00"),
    ]
    return make_df(spark, INCOMING[SESSIONS], rows * 2)


def get_quarantine_reasons(warehouse, table):
    return sorted(plain(warehouse.quarantine(table).read(), "delivery_id", "reason"))


def changed(merged_df, *columns):
    return sorted(plain(merged_df.filter("merge_action != 'unchanged'"), *columns))


def test_session_upsert_recovers_from_failure_and_is_idempotent(
    small, warehouse, session_deliveries
):
    warehouse.table(SESSIONS)
    with stopped_while_writing(SESSIONS.name):
        merging.upsert_sessions(warehouse, session_deliveries)
    assert_same_rows(
        warehouse.current(SESSIONS).drop("day").collect(), small.sessions.collect()
    )

    merged_df = merging.upsert_sessions(warehouse, session_deliveries)
    actions = changed(merged_df, "session_id", "game_played", "merge_action")
    assert actions == [(6, "poker", "updated"), (9, "", "inserted")]

    assert changed(merging.upsert_sessions(warehouse, session_deliveries)) == []
    reloaded_df = Dataset(small.spark, warehouse.path).sessions
    assert_same_rows(
        reloaded_df.drop("day").collect(), merged_df.drop("merge_action").collect()
    )
    assert get_quarantine_reasons(warehouse, SESSIONS) == [
        (6, "bad_value"),
        (7, "unknown_user"),
        (8, "missing_value"),
    ]


def test_player_upsert_merges_per_column(spark, warehouse):
    rows = [
        (1, EARLY, 1, None, "AT", None, "tablet"),
        (2, LATE, 1, "2025-02-30", "", None, None),
        (3, EARLY, 6, "2025-06-01", "PT", None, None),
        (4, LATE, 6, None, None, "ads", "web"),
        (5, LATE, 7, "yesterday", "PT", "ads", "web"),
        (6, LATE, None, "2025-06-01", "PT", "ads", "web"),
    ]
    deliveries_df = make_df(spark, INCOMING[PLAYERS], rows * 2)
    assert changed(merging.upsert_players(warehouse, deliveries_df)) == [
        (1, "2025-05-01", "", "ads", "tablet", "updated"),
        (6, "2025-06-01", "PT", "ads", "web", "inserted"),
    ]
    assert changed(merging.upsert_players(warehouse, deliveries_df)) == []
    assert get_quarantine_reasons(warehouse, PLAYERS) == [
        (5, "incomplete_new_user"),
        (6, "missing_user_id"),
    ]


def test_events_are_appended_exactly_once(spark, small, warehouse):
    rows = [
        (1, LATE, 10, 1, NOON, "outvoted by time", "1.00"),
        (2, EARLY, 10, 1, "", "unreadable", "1.00"),
        (3, EARLY, 10, 1, NOON, "", "-1.00"),
        (4, EARLY, 10, 1, NOON, "outvoted by id", "1.00"),
        (5, EARLY, 1, 1, NOON, "already stored", "1.00"),
    ]
    deliveries_df = make_df(spark, INCOMING[EVENTS], rows * 2)
    warehouse.table(EVENTS)
    with stopped_while_writing(EVENTS.name):
        merging.append_events(warehouse, deliveries_df)

    assert plain(merging.append_events(warehouse, deliveries_df)) == [
        (10, 1, NOON, "", "-1.00", 3)
    ]
    assert plain(merging.append_events(warehouse, deliveries_df)) == []
    stored_events = plain(warehouse.current(EVENTS), *EVENTS.columns)
    assert sorted(stored_events) == [*plain(small.events), (10, 1, NOON, "", "-1.00")]
    assert get_quarantine_reasons(warehouse, EVENTS) == [(2, "bad_value")]


def test_kpi_refresh_rewrites_only_affected_days_and_recovers_from_failure(
    small, warehouse, session_deliveries
):
    merging.refresh_daily_kpis(warehouse, session_deliveries.filter("false"))
    with stopped_while_writing("daily_kpis"):
        merging.refresh_daily_kpis(warehouse, session_deliveries)

    refreshed_df = merging.refresh_daily_kpis(warehouse, session_deliveries)
    expected_df = daily_kpis(warehouse.current(SESSIONS), small.events)
    assert_same_rows(refreshed_df.drop("changed").collect(), expected_df.collect())
    assert plain(refreshed_df.filter("changed"), "day", "dau") == [("2025-05-19", 2)]
    kpi_table = warehouse.daily_kpis()
    last_write_df = small.spark.read.parquet(
        kpi_table.folder(kpi_table.live_versions()[-1])
    )
    assert sorted(plain(last_write_df, "day", "row_deleted")) == [
        ("2025-05-17", True),
        ("2025-05-19", False),
    ]

    rerun_df = merging.refresh_daily_kpis(warehouse, session_deliveries)
    assert_same_rows(
        rerun_df.collect(), [(*row, False) for row in expected_df.collect()]
    )


def test_kpi_refresh_includes_appended_events(spark, warehouse):
    empty_sessions_df = make_df(spark, INCOMING[SESSIONS], [])
    merging.refresh_daily_kpis(warehouse, empty_sessions_df)
    merging.append_events(
        warehouse,
        make_df(spark, INCOMING[EVENTS], [(1, LATE, 10, 1, NOON, "deposit", "7.00")]),
    )
    refreshed_df = merging.refresh_daily_kpis(warehouse, empty_sessions_df)
    assert plain(refreshed_df.filter("changed"), "day", "deposits_sum") == [
        ("2025-05-19", "7.00")
    ]


@pytest.mark.parametrize("order", [(0, 2, 1, 0), (2, 0, 1)])
def test_session_merge_keeps_latest_record_regardless_of_batch_order(
    spark, warehouse, order
):
    # The first and last deliveries have the same values; the second moves the session to another date.
    deliveries = [
        (1, EARLY, 9, 1, NOON, ONE, "poker", "1.00"),
        (2, BETWEEN, 9, 1, "2025-05-18 12:00:00", ONE, "poker", "2.00"),
        (3, LATE, 9, 1, NOON, ONE, "poker", "1.00"),
    ]
    for index in order:
        merging.merge_sessions(
            warehouse, make_df(spark, INCOMING[SESSIONS], [deliveries[index]])
        )
    assert plain(
        warehouse.current(SESSIONS).filter("session_id = 9"), "session_start", "revenue"
    ) == [(NOON, "1.00")]


@pytest.mark.parametrize("order", [(0, 2, 1, 0), (2, 1, 0)])
def test_player_merge_keeps_latest_attributes_regardless_of_batch_order(
    spark, warehouse, order
):
    batches = [
        [
            (1, EARLY, 1, None, "AT", None, "tablet"),
            (2, EARLY, 6, "2025-06-01", "ES", None, None),
        ],
        [
            (3, BETWEEN, 1, None, "CH", "mail", None),
            (4, BETWEEN, 6, None, "PT", "ads", None),
        ],
        [(5, LATE, 1, None, "AT", None, None), (6, LATE, 6, None, None, None, "web")],
    ]
    for index in order:
        merging.merge_players(
            warehouse, make_df(spark, INCOMING[PLAYERS], batches[index])
        )
    assert sorted(plain(warehouse.current(PLAYERS).filter("user_id IN (1, 6)"))) == [
        (1, "2025-05-01", "AT", "mail", "tablet"),
        (6, "2025-06-01", "PT", "ads", "web"),
    ]
    assert get_quarantine_reasons(warehouse, PLAYERS) == []


def test_kpi_update_reads_only_affected_session_partition_and_no_events(
    spark, warehouse, tmp_path
):
    warehouse.dataset()
    merging.update_daily_kpis(warehouse)
    start = "2025-05-02 12:00:00"
    merging.merge_sessions(
        warehouse,
        make_df(spark, INCOMING[SESSIONS], [(1, LATE, 9, 5, start, start, "", "1.00")]),
    )
    expected = daily_kpis(
        warehouse.current(SESSIONS), warehouse.current(EVENTS)
    ).collect()

    # Corrupt all other fact files so the update fails if it reads any of them.
    other_files = [
        path
        for path in (tmp_path / SESSIONS.name).rglob("*.parquet")
        if path.parent.name != "day=2025-05-02"
    ]
    for path in [*other_files, *(tmp_path / EVENTS.name).rglob("*.parquet")]:
        path.write_bytes(b"not parquet")
    merging.update_daily_kpis(warehouse)
    assert_same_rows(warehouse.daily_kpis().read().drop("events").collect(), expected)


def test_nightly_run_defers_rows_for_late_arriving_players_and_publishes_atomically(
    spark, warehouse
):
    def make_batch(players=(), sessions=(), events=()):
        rows = {PLAYERS: players, SESSIONS: sessions, EVENTS: events}
        return {table: make_df(spark, INCOMING[table], rows[table]) for table in rows}

    def count_visible_rows():
        return [
            Dataset(spark, warehouse.path).table(table).filter("user_id = 6").count()
            for table in INCOMING
        ]

    first_batch = make_batch(
        players=[(1, EARLY, 6, "2025-05-19", "PT", None, None)],
        sessions=[
            (1, EARLY, 9, 6, NOON, ONE, "poker", "1.00"),
            (2, EARLY, 10, 6, NOON, "soon", "poker", "1.00"),
        ],
        events=[(1, EARLY, 10, 6, NOON, "deposit", "7.00")],
    )
    second_batch = make_batch(
        players=[(2, "2025-06-03 08:00:00", 6, None, None, "ads", "web")]
    )
    nightly.run_night(warehouse, date(2025, 6, 2), first_batch)
    with stopped_while_writing("published_nights"):
        nightly.run_night(warehouse, date(2025, 6, 3), second_batch)
    assert count_visible_rows() == [0, 0, 0]

    nightly.run_night(warehouse, date(2025, 6, 3), second_batch)
    nightly.run_night(warehouse, date(2025, 6, 2), first_batch)
    assert count_visible_rows() == [1, 1, 1]
    published_df = nightly.read_published_kpis(warehouse).filter("day = '2025-05-19'")
    assert plain(published_df, "run_day", "dau", "deposits_sum") == [
        ("2025-06-03", 1, "7.00")
    ]
    assert [get_quarantine_reasons(warehouse, table) for table in INCOMING] == [
        [],
        [(2, "bad_value")],
        [],
    ]


def test_kpi_update_reads_appended_events_incrementally(spark, warehouse, tmp_path):
    warehouse.table(EVENTS)
    merging.update_daily_kpis(warehouse)
    processed_files = list((tmp_path / EVENTS.name).rglob("*.parquet"))
    for event_id in (10, 11):
        late_event_df = make_df(
            spark, EVENTS, [(event_id, 1, "2025-05-02 12:00:00", "purchase", "1.50")]
        )
        warehouse.table(EVENTS).append(merging.to_stored_schema(late_event_df, EVENTS))
    expected = daily_kpis(
        warehouse.current(SESSIONS), warehouse.current(EVENTS)
    ).collect()

    # Corrupt the already processed files so the update fails if it reads any of them.
    for path in processed_files:
        path.write_bytes(b"not parquet")
    with stopped_while_writing("daily_kpis"):
        merging.update_daily_kpis(warehouse)
    for _ in range(2):
        merging.update_daily_kpis(warehouse)
        assert_same_rows(
            warehouse.daily_kpis().read().drop("events").collect(), expected
        )


def test_kpi_update_recomputes_dates_after_non_append_event_changes(warehouse):
    events_table = warehouse.table(EVENTS)
    merging.update_daily_kpis(warehouse)
    events_table.upsert(
        events_table.read().filter("event_id IN (3, 7)"), delete_where=F.lit(True)
    )
    merging.update_daily_kpis(warehouse)
    expected_df = daily_kpis(warehouse.current(SESSIONS), warehouse.current(EVENTS))
    assert_same_rows(
        warehouse.daily_kpis().read().drop("events").collect(), expected_df.collect()
    )


def test_nightly_run_opens_players_table_once(spark, warehouse):
    with opened_tables() as table_names:
        nightly.run_night(
            warehouse,
            date(2025, 6, 2),
            {table: make_df(spark, INCOMING[table], []) for table in INCOMING},
        )
    assert table_names.count(PLAYERS.name) == 1


def test_backfill_scan_count_is_independent_of_backlog_length(spark, warehouse):
    backlog_df = make_df(
        spark,
        INCOMING[EVENTS],
        [(n, f"2025-06-0{n} 08:00:00", n, 1, NOON, "", "1.00") for n in range(1, 7)],
    )
    rows_read = spark.sparkContext.accumulator(0)
    runs = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with patch.object(
        nightly,
        "run_night",
        lambda _, day, incoming: runs.append((day, incoming[EVENTS].collect())),
    ):
        nightly.run_nightly_backfill(
            warehouse,
            {EVENTS: backlog_df.coalesce(1).mapInArrow(count_rows, backlog_df.schema)},
        )
    assert runs == [(row.received_at.date(), [row]) for row in backlog_df.collect()]
    # One scan to find the dates and one to partition the rows by date.
    assert rows_read.value == 2 * len(runs)


def test_nightly_run_preserves_stored_rows_with_nulls_or_duplicate_ids(spark, tmp_path):
    next_day = "2025-06-03 08:00:00"
    tables = {
        PLAYERS: [(1, None, None, None, None), (None, "2025-05-01", "DE", "ads", "ios")]
        * 2,
        SESSIONS: [
            (1, 1, NOON, ONE, None, "1.00"),
            (None, None, NOON, ONE, "", None),
            (2, 1, *[None] * 3, "4.00"),
        ]
        * 2,
        EVENTS: [(1, 1, NOON, "deposit", "1.00"), (None, None, None, "deposit", "2.00")]
        * 2,
        INCOMING[SESSIONS]: [
            (1, EARLY, 3, None, NOON, ONE, "", "9.00"),
            (2, next_day, 3, 1, NOON, ONE, "", "0.50"),
        ],
        INCOMING[EVENTS]: [(n, next_day, n, 1, NOON, "deposit", "5.00") for n in (1, 2)]
        * 2,
    }
    dataset = write_dataset(spark, tmp_path, tables)
    warehouse = merging.Warehouse(dataset, str(tmp_path / "warehouse"))
    for _ in range(2):
        nightly.run_nightly_backfill(
            warehouse, {table: dataset.incoming(table) for table in INCOMING}
        )
    published_df = nightly.read_published_kpis(warehouse).orderBy("run_day", "day")
    assert plain(
        published_df, "run_day", "day", "dau", "deposits_sum", "revenue_sum"
    ) == [
        ("2025-06-02", None, 1, "4.00", "8.00"),
        ("2025-06-02", "2025-05-19", 1, "2.00", "2.00"),
        ("2025-06-03", None, 1, "4.00", "8.00"),
        ("2025-06-03", "2025-05-19", 1, "7.00", "2.50"),
    ]
    assert get_quarantine_reasons(warehouse, SESSIONS) == [(1, "missing_value")]
