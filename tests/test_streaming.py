"""Tests that streaming results match a brute-force reference despite late data, failures and replays."""

from collections import defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import count, pairwise
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playtally import VersionedTable, streaming
from playtally.operators.experiments import participants
from playtally.operators.kpis import daily_kpis
from playtally.schemas import EVENTS, INCOMING, SESSIONS
from playtally.storage import filesystem
from playtally.storage.versioned import MAX_LIVE_FOLDERS
from tests.datasets import SMALL_DATASET
from tests.support import (
    Stopped,
    assert_same_rows,
    make_df,
    opened_tables,
    plain,
    settings,
    stopped_while_writing,
    to_arrow,
)

ZERO = Decimal("0.00")


class StreamingHarness:
    """Write Parquet input files to source directories and run a streaming job over them."""

    def __init__(self, folder: Path, job: streaming.StreamJob, tables, *static_dfs):
        self.folder = folder
        self.job = job
        self.tables = tables
        self.static = static_dfs
        self.file_numbers = count()

    def drop(self, table, rows):
        (self.folder / table.name).mkdir(exist_ok=True)
        pq.write_table(
            to_arrow(table, rows),
            self.folder / table.name / f"{next(self.file_numbers)}.parquet",
        )

    def run(self):
        streams = [
            streaming.read_stream(self.job.spark, str(self.folder / t.name), t, 1)
            for t in self.tables
        ]
        self.job.start(*streams, *self.static).awaitTermination()
        return self.job.result()


@pytest.fixture
def final_table(awkward, tmp_path, monkeypatch, low_skew_limit):
    """Run a job on the `awkward` dataset in four batches, failing it before one commit and after another."""

    def run_with_failures(job_type, tables, *static_dfs):
        job = job_type(awkward.spark, str(tmp_path / "out"))
        harness = StreamingHarness(tmp_path, job, tables, *static_dfs)
        rows_by_table = {table: awkward.table(table).collect() for table in tables}
        original_write = VersionedTable._write

        def write_input_batches(*batch_ids):
            for batch_id in batch_ids:
                for table in tables:
                    harness.drop(table, rows_by_table[table][batch_id::4])

        def write_then_fail(table, *args):
            original_write(table, *args)
            if table is job.table:
                raise Stopped

        assert job.result().collect() == []
        write_input_batches(0)
        harness.run()
        write_input_batches(1)
        with stopped_while_writing(job.name):
            harness.run()
        with (
            monkeypatch.context() as patcher,
            pytest.raises(StreamingQueryException, match="Stopped"),
        ):
            patcher.setattr(VersionedTable, "_write", write_then_fail)
            harness.run()
        write_input_batches(2, 3)
        harness.run()
        return job_type(awkward.spark, job.destination).result().collect()

    return run_with_failures


def group_rows(df, key_fn):
    groups = defaultdict(list)
    for row in df.collect():
        groups[key_fn(row)].append(row)
    return groups


def purchases_by_user(dataset):
    return group_rows(
        dataset.events.filter("event_type = 'purchase'"), lambda row: row.user_id
    )


def test_daily_kpis(awkward, final_table):
    result = final_table(streaming.DailyKpiStream, [SESSIONS, EVENTS])
    assert_same_rows(result, daily_kpis(awkward.sessions, awkward.events).collect())


def test_spend_alerts(awkward, final_table):
    expected = []
    for user_id, purchases in purchases_by_user(awkward).items():
        for day in {row.event_time.date() for row in purchases}:
            amounts = [
                row.amount
                for row in purchases
                if 0 <= (day - row.event_time.date()).days < 7
            ]
            if sum(amounts) > 100:
                expected.append((user_id, day, sum(amounts), len(amounts)))
    assert_same_rows(final_table(streaming.SpendAlertStream, [EVENTS]), expected)


def test_user_milestones(awkward, final_table):
    sessions = group_rows(awkward.sessions, lambda row: row.user_id)
    events = group_rows(awkward.events, lambda row: (row.user_id, row.event_type))
    expected = []
    for user_id, registration_date, *_ in awkward.players.collect():
        starts = sorted(row.session_start for row in sessions[user_id]) or [None]
        first_deposit = min(
            (row.event_time for row in events[user_id, "deposit"]), default=None
        )
        first_purchase = min(
            (row.event_time for row in events[user_id, "purchase"]), default=None
        )
        if starts[0] or first_deposit or first_purchase:
            days_to_purchase = (
                first_purchase and (first_purchase.date() - registration_date).days
            )
            expected.append(
                (
                    user_id,
                    starts[0],
                    starts[-1],
                    first_deposit,
                    first_purchase,
                    days_to_purchase,
                )
            )
    assert_same_rows(
        final_table(streaming.MilestoneStream, [SESSIONS, EVENTS], awkward.players),
        expected,
    )


def test_activity_spells(awkward, final_table):
    max_gap, spells = timedelta(14), []
    for user_id, sessions in group_rows(
        awkward.sessions, lambda row: row.user_id
    ).items():
        active_days = sorted({row.session_start.date() for row in sessions})
        first_days = [
            day
            for day in active_days
            if not any(day - max_gap <= other < day for other in active_days)
        ]
        last_days = [
            day
            for day in active_days
            if not any(day < other <= day + max_gap for other in active_days)
        ]
        for first_day, last_day in zip(first_days, last_days, strict=True):
            revenues = [
                row.revenue
                for row in sessions
                if first_day <= row.session_start.date() <= last_day
            ]
            spells.append((user_id, first_day, last_day, len(revenues), sum(revenues)))
    latest_day = max(spell[2] for spell in spells)
    expected = [(*spell, latest_day - spell[2] > max_gap) for spell in spells]
    assert_same_rows(final_table(streaming.ActivitySpellStream, [SESSIONS]), expected)


def test_ab_monitor(awkward, final_table):
    purchases = purchases_by_user(awkward)
    expected = []
    for arm, members in group_rows(
        participants(awkward.assignments), lambda row: (row.test_name, row.test_group)
    ).items():
        for day in range(14):
            purchases_to_date = [
                row
                for member in members
                for row in purchases[member.user_id]
                if 0 <= (row.event_time.date() - member.test_start_date).days <= day
            ]
            total = sum((row.amount for row in purchases_to_date), ZERO)
            mean = (total / len(members)).quantize(Decimal("0.00001"), ROUND_HALF_UP)
            expected.append(
                (
                    *arm,
                    day,
                    len(members),
                    len({row.user_id for row in purchases_to_date}),
                    total,
                    mean,
                )
            )
    assert_same_rows(
        final_table(streaming.AbMonitorStream, [EVENTS], awkward.assignments), expected
    )


@pytest.mark.parametrize(
    ("job_type", "table", "folders_per_batch"),
    [
        (streaming.AbMonitorStream, EVENTS, 1),
        (streaming.ActivitySpellStream, SESSIONS, 0),
    ],
)
def test_batch_does_not_rescan_previous_batches(
    small, tmp_path, job_type, table, folders_per_batch
):
    static_dfs = [small.assignments] if table is EVENTS else []
    harness = StreamingHarness(
        tmp_path, job_type(small.spark, str(tmp_path / "out")), [table], *static_dfs
    )
    for _ in range(4):
        harness.drop(table, SMALL_DATASET[table])
    with opened_tables() as table_reads:
        harness.run()
    # The first batch has no table to read yet, and the final result reads every live version directory.
    assert len(table_reads) == 3 * folders_per_batch + len(
        harness.job.table.live_versions()
    )


@pytest.mark.parametrize(
    ("job_type", "table", "static", "folders_per_batch"),
    [
        (streaming.AbMonitorStream, EVENTS, ["assignments"], 1),
        (streaming.ActivitySpellStream, SESSIONS, [], 0),
        (streaming.EventIntakeStream, INCOMING[EVENTS], ["players"], 0),
    ],
)
def test_io_per_batch_stays_constant(
    small, tmp_path, job_type, table, static, folders_per_batch
):
    job = job_type(small.spark, str(tmp_path / "out"))
    ts = "2025-05-07 12:00:00"
    harness = StreamingHarness(
        tmp_path, job, [table], *[getattr(small, name) for name in static]
    )
    for i in range(40):
        event = (i, i, ts, "purchase", "1.00")
        row_by_table = {
            EVENTS: event,
            SESSIONS: (i, i, ts, ts, "", "1.00"),
            INCOMING[EVENTS]: (i, ts, *event),
        }
        harness.drop(table, [row_by_table[table]])
    original_add, cumulative_io = job.table._add, []

    def add_and_record_io(*args):
        original_add(*args)
        cumulative_io.append((len(table_reads), resolve_spy.call_count))

    with (
        settings(small.spark, {"spark.sql.shuffle.partitions": "1"}),
        opened_tables() as table_reads,
        patch.object(filesystem, "_resolve", wraps=filesystem._resolve) as resolve_spy,
        patch.object(job.table, "_add", add_and_record_io),
    ):
        harness.run()

    io_per_batch = [
        (after[0] - before[0], after[1] - before[1])
        for before, after in pairwise(cumulative_io)
    ]
    # Exclude the one batch that also compacts the accumulated small writes.
    del io_per_batch[MAX_LIVE_FOLDERS - 1]
    assert io_per_batch == [(folders_per_batch, io_per_batch[0][1])] * 38
    assert len(job.table.live_versions()) <= 40 - MAX_LIVE_FOLDERS + 1


def test_late_refund_retracts_alert(spark, tmp_path):
    harness = StreamingHarness(
        tmp_path, streaming.SpendAlertStream(spark, str(tmp_path / "out")), [EVENTS]
    )
    harness.drop(EVENTS, [(1, 1, "2025-05-07", "purchase", "100.01")])
    assert plain(harness.run()) == [(1, "2025-05-07", "100.01", 1)]
    harness.drop(EVENTS, [(2, 1, "2025-05-01", "purchase", "-0.01")])
    assert plain(harness.run()) == []


def test_late_session_merges_two_activity_spells(spark, tmp_path):
    harness = StreamingHarness(
        tmp_path,
        streaming.ActivitySpellStream(spark, str(tmp_path / "out")),
        [SESSIONS],
    )
    harness.drop(
        SESSIONS,
        [
            (n, 1, day, day, "", "1.00")
            for n, day in enumerate(["2025-05-01", "2025-05-29"])
        ],
    )
    assert sorted(plain(harness.run(), "first_day", "churned")) == [
        ("2025-05-01", True),
        ("2025-05-29", False),
    ]
    harness.drop(SESSIONS, [(2, 1, "2025-05-15", "2025-05-15", "", "1.00")])
    assert plain(harness.run()) == [(1, "2025-05-01", "2025-05-29", 3, "3.00", False)]


def test_query_stays_active_with_trigger_interval(spark, tmp_path):
    job = streaming.SpendAlertStream(
        spark, str(tmp_path / "out"), interval="100 milliseconds"
    )
    (tmp_path / "inbox").mkdir()
    query = job.start(
        streaming.read_stream(spark, str(tmp_path / "inbox"), EVENTS),
        days=2,
        threshold=5,
    )
    try:
        for event_id, day in enumerate(["2025-05-02", "2025-05-01"]):
            batch_df = make_df(spark, EVENTS, [(event_id, 1, day, "purchase", "3.00")])
            batch_df.write.mode("append").parquet(str(tmp_path / "inbox"))
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert plain(job.result()) == [(1, "2025-05-02", "6.00", 2)]


def test_existing_table_without_checkpoint_raises(spark, tmp_path):
    harness = StreamingHarness(
        tmp_path, streaming.SpendAlertStream(spark, str(tmp_path / "out")), [EVENTS]
    )
    harness.job.table.replace(harness.job.result())
    harness.drop(EVENTS, [])
    with pytest.raises(FileNotFoundError, match="is gone"):
        harness.run()
