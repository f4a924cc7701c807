"""Nightly job that updates players, sessions, events and daily KPIs and publishes them atomically."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.dates import date_literal, day_of
from playtally.jobs.merging import (
    Warehouse,
    append_events,
    stage_deliveries,
    merge_players,
    merge_sessions,
    named_players,
    update_daily_kpis,
)
from playtally.operators.frames import union_frames
from playtally.outcomes import INCOMPLETE, INSERTED, UNKNOWN_USER
from playtally.parallel import run_concurrently
from playtally.schemas import EVENTS, INCOMING, PLAYERS, SESSIONS, Table
from playtally.sources.dataset import published_nights
from playtally.storage.scratch import ScratchSpace, scratch_folder

RECEIVED_ON = "received_on"
HELD_FOR = {PLAYERS: INCOMPLETE, SESSIONS: UNKNOWN_USER, EVENTS: UNKNOWN_USER}


def _publish_kpis(warehouse: Warehouse, kpis: DataFrame, number: int) -> None:
    """Append a run's KPIs and record the table versions visible to readers, in a single commit."""
    table_versions = {table.name: warehouse.last_write(table) for table in INCOMING}
    published_nights(warehouse.origin.spark, warehouse.path).append(
        kpis, number, notes=table_versions
    )


def run_night(
    warehouse: Warehouse, run_day: date, incoming: Mapping[Table, DataFrame]
) -> None:
    """Merge one date's player, session and event deliveries, and publish the KPIs as of that date.

    Rows for unknown users are quarantined and applied by the run in which the player arrives.
    Until a run is published, a `Dataset` on the warehouse reads the previous snapshot.
    Every step is idempotent, so an interrupted run can be retried. Dates must be processed in order:
    a date on or before the last published one is treated as complete and skipped.
    """
    spark = warehouse.origin.spark
    published_runs = published_nights(spark, warehouse.path)
    if run_day.toordinal() <= published_runs.latest_number():
        return
    if not published_runs.exists():
        warehouse.dataset()
        _publish_kpis(warehouse, published_runs.read_or_empty(), number=0)

    with ScratchSpace() as scratch:
        staged = {
            table: stage_deliveries(warehouse, incoming[table], table, reason, scratch)
            for table, reason in HELD_FOR.items()
        }
        existing_players = named_players(warehouse, staged.values(), scratch)
        new_players = merge_players(
            warehouse, staged[PLAYERS], existing_players
        ).filter(F.col("merge_action") == INSERTED)
        player_keys = union_frames(
            rows.select(PLAYERS.key) for rows in (existing_players, new_players)
        )
        merge_fns = {SESSIONS: merge_sessions, EVENTS: append_events}
        run_concurrently(
            spark,
            lambda table: merge_fns[table](
                warehouse, staged[table], players=player_keys
            ),
            merge_fns,
        )
    update_daily_kpis(warehouse)
    kpis = warehouse.daily_kpis().read().withColumn("run_day", date_literal(run_day))
    _publish_kpis(
        warehouse,
        kpis.select(*published_runs.schema.names).hint("rebalance"),
        run_day.toordinal(),
    )


def _partition_by_received_date(rows: DataFrame, start_date: date) -> DataFrame:
    """Stage deliveries from `start_date` onward, partitioned by `received_on` so each run reads one partition."""
    dated = rows.withColumn(RECEIVED_ON, day_of("received_at")).filter(
        F.col(RECEIVED_ON) >= date_literal(start_date)
    )
    staging_path = scratch_folder(rows.sparkSession, "backlog")
    dated.hint("rebalance", RECEIVED_ON).write.mode("append").partitionBy(
        RECEIVED_ON
    ).parquet(staging_path)
    return rows.sparkSession.read.schema(dated.schema).parquet(staging_path)


def run_nightly_backfill(
    warehouse: Warehouse, incoming: Mapping[Table, DataFrame]
) -> None:
    """Run the nightly job for each delivery date after the last published run, oldest first."""
    received_on = day_of("received_at")
    dates = union_frames(
        rows.select(received_on.alias("day")) for rows in incoming.values()
    ).distinct()
    last_published = published_nights(
        warehouse.origin.spark, warehouse.path
    ).latest_number()
    pending_dates = sorted(
        day for (day,) in dates.collect() if day.toordinal() > last_published
    )
    if not pending_dates:
        return
    backlog = {
        table: _partition_by_received_date(rows, pending_dates[0])
        for table, rows in incoming.items()
    }
    for day in pending_dates:
        date_filter = F.col(RECEIVED_ON) == date_literal(day)
        run_night(
            warehouse,
            day,
            {
                table: rows.filter(date_filter).drop(RECEIVED_ON)
                for table, rows in backlog.items()
            },
        )


def read_published_kpis(warehouse: Warehouse, run_day: date | None = None) -> DataFrame:
    """Return the daily KPIs published by all nightly runs, or only by the run for `run_day` if given."""
    history = published_nights(warehouse.origin.spark, warehouse.path).read_or_empty()
    return (
        history.filter(F.col("run_day") == date_literal(run_day))
        if run_day
        else history
    )
