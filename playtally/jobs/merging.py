"""Merge deliveries (incoming records) into the stored tables and incrementally update the daily KPIs.

Each job writes only the changed rows, in a single commit, and quarantines invalid deliveries.
Each stored value tracks the arrival of its source delivery, and only a later arrival overwrites it.
Session and player merges are therefore idempotent and independent of how the deliveries are
batched or ordered.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.dates import date_literal, day_of
from playtally.operators import deliveries, kpis
from playtally.operators.frames import union_frames
from playtally.operators.skew import LookupTable
from playtally.outcomes import ACCEPTED, INCOMPLETE, MISSING_USER_ID, UNCHANGED
from playtally.parallel import run_concurrently
from playtally.schemas import (
    ARRIVAL,
    DAY,
    EVENTS,
    FACT_TABLES,
    INCOMING,
    PLAYERS,
    SESSIONS,
    STORED_TABLES,
    TEXT,
    Table,
)
from playtally.sources.dataset import Dataset, managed_table
from playtally.storage.filesystem import require_path
from playtally.storage.scratch import ScratchSpace
from playtally.storage.versioned import WRITE_NUMBER, VersionedTable


@dataclass(frozen=True)
class Warehouse:
    """Writable copies of a read-only dataset's tables, stored under `path`.

    A table is copied on first write. Until then it is read from the source dataset. The fact table
    copies are partitioned by `day` to allow partition pruning.
    """

    origin: Dataset
    path: str

    def __post_init__(self) -> None:
        if require_path(self.path, "warehouse folder") == self.origin.location.rstrip(
            "/"
        ):
            raise ValueError(
                "The warehouse needs a folder of its own, apart from the dataset's"
            )

    def table(self, table: Table) -> VersionedTable:
        """Return the writable copy of a table, creating it if needed."""
        copy = managed_table(self.origin.spark, self.path, table)
        if not copy.exists():
            copy.replace(to_stored_schema(self.origin.table(table), table))
        return copy

    def current(self, table: Table, as_of: int | None = None) -> DataFrame:
        """Read a table's latest snapshot, or its snapshot at write number `as_of`."""
        copy = managed_table(self.origin.spark, self.path, table)
        return (
            copy.read(as_of).drop(ARRIVAL)
            if copy.exists()
            else self.origin.table(table)
        )

    def dataset(self) -> Dataset:
        """Copy any tables not yet in the warehouse and return it as a dataset for analysis."""
        run_concurrently(self.origin.spark, self.table, STORED_TABLES)
        return Dataset(self.origin.spark, self.path)

    def quarantine(self, table: Table) -> VersionedTable:
        """Return the quarantine table, which stores each rejected delivery once, in raw form, with its `reason`."""
        schema = INCOMING[table].schema.add("reason", TEXT)
        return VersionedTable(
            self.origin.spark,
            f"{self.path}/{table.name}_quarantine",
            ["delivery_id"],
            schema,
        )

    def last_write(self, table: Table) -> int:
        """Return a table's latest write number, or 0 if it has never been modified."""
        return max(
            managed_table(self.origin.spark, self.path, table).latest_number(), 0
        )

    def daily_kpis(self) -> VersionedTable:
        """Return the daily KPI table. Its `notes` metadata records the last processed write of each fact table."""
        return VersionedTable(self.origin.spark, f"{self.path}/daily_kpis", key=[DAY])


def to_stored_schema(df: DataFrame, table: Table) -> DataFrame:
    """Project rows to the warehouse schema. Rows that did not come from a delivery get a null arrival."""
    columns = [*table.columns]
    if table in deliveries.ARRIVAL_TYPES:
        null_arrival = F.lit(None).cast(deliveries.ARRIVAL_TYPES[table]).alias(ARRIVAL)
        columns.append(ARRIVAL if ARRIVAL in df.columns else null_arrival)
    if table in FACT_TABLES:
        columns.append(day_of(table.time_column).alias(DAY))
    return df.select(*columns)


def _union_with_quarantined(
    warehouse: Warehouse, incoming: DataFrame, table: Table, reason: str | None
) -> DataFrame:
    """Union and deduplicate new deliveries and those quarantined for `reason`, flagging the latter as `held`."""
    if "held" in incoming.columns:
        return incoming
    columns = INCOMING[table].columns
    quarantined = (
        warehouse.quarantine(table)
        .read_or_empty()
        .filter(F.col("reason") == F.lit(reason))
    )
    return (
        union_frames([incoming.select(*columns), quarantined])
        .groupBy(*columns)
        .agg((F.count("reason") > 0).alias("held"))
    )


def _update_quarantine(
    warehouse: Warehouse, validated: DataFrame, table: Table
) -> None:
    """Quarantine deliveries that have a rejection `reason` and remove quarantined ones that are now valid.

    Call this after the table's commit, so that an interruption between the two loses no quarantined delivery.
    """
    is_valid = F.isnull("reason")
    warehouse.quarantine(table).upsert(
        validated.filter(is_valid == F.col("held")), delete_where=is_valid
    )


def stage_deliveries(
    warehouse: Warehouse,
    incoming: DataFrame,
    table: Table,
    retry: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Materialize new deliveries and those quarantined with reason `retry`. Merges use the result as is."""
    return scratch.materialize(
        _union_with_quarantined(warehouse, incoming, table, retry), "offered"
    )


def named_players(
    warehouse: Warehouse, batches: Iterable[DataFrame], scratch: ScratchSpace
) -> DataFrame:
    """Return the stored players referenced by any delivery, using a single scan that several merges can share."""
    users = LookupTable(
        union_frames(df.select(PLAYERS.key) for df in batches).dropna().distinct(),
        [PLAYERS.key],
        scratch,
    )
    return scratch.materialize(
        warehouse.table(PLAYERS).read(only=users.matches_in), "named-players"
    )


def _validate_deliveries(
    warehouse: Warehouse,
    incoming: DataFrame,
    table: Table,
    retry: str | None,
    players: DataFrame | None,
) -> DataFrame:
    staged = _union_with_quarantined(warehouse, incoming, table, retry)
    return deliveries.check_deliveries(
        staged, table, warehouse.current(PLAYERS) if players is None else players
    )


def _to_quarantine_rows(validated: DataFrame, table: Table) -> DataFrame:
    raw_columns = {name: F.col(f"{name}_text") for name in table.temporal_types}
    return validated.withColumns(
        {**raw_columns, "reason": F.nullif("outcome", F.lit(ACCEPTED))}
    )


def _with_merge_actions(
    target: VersionedTable, changes: DataFrame, table: Table
) -> DataFrame:
    """Return the full table with each row's merge_action from the write of `changes`."""
    df = target.read_with_write_numbers()
    is_latest_write = F.col(WRITE_NUMBER) == target.latest_number()
    written = df.filter(is_latest_write).join(
        changes.select(table.key, "merge_action"), table.key
    )
    unchanged = df.filter(~is_latest_write).withColumn("merge_action", F.lit(UNCHANGED))
    return written.unionByName(unchanged).select(*table.columns, "merge_action")


def merge_sessions(
    warehouse: Warehouse,
    incoming: DataFrame,
    retry: str | None = None,
    players: DataFrame | None = None,
) -> DataFrame:
    """Upsert each session from its latest valid delivery and return the written rows with merge_action.

    Deliveries quarantined with reason `retry` are reprocessed. Passing `players` avoids a scan of the
    players table; it must include every player referenced by a delivery.
    """
    target = warehouse.table(SESSIONS)
    with ScratchSpace() as scratch:
        validated = scratch.materialize(
            _validate_deliveries(warehouse, incoming, SESSIONS, retry, players),
            "deliveries",
        )
        latest = LookupTable(
            deliveries.winning_deliveries(validated, SESSIONS, "latest"), [SESSIONS.key]
        )
        changes = deliveries.row_changes(
            latest.rows, target.read(only=latest.matches_in), SESSIONS
        )
        changes = scratch.keep(scratch.materialize(changes, "session-changes"))

        # The date is part of the stored key, so a session whose date changes must be deleted from its old partition.
        moved = changes.filter(
            day_of("session_start") != day_of("stored.session_start")
        ).select("stored.*")
        target.upsert(
            union_frames(to_stored_schema(df, SESSIONS) for df in (changes, moved)),
            delete_where=F.isnull(ARRIVAL),
        )
        _update_quarantine(
            warehouse, _to_quarantine_rows(validated, SESSIONS), SESSIONS
        )
    return changes


def upsert_sessions(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Run `merge_sessions` and return the full table with each row's merge_action."""
    changes = merge_sessions(warehouse, incoming)
    return _with_merge_actions(warehouse.table(SESSIONS), changes, SESSIONS)


def merge_players(
    warehouse: Warehouse, incoming: DataFrame, players: DataFrame | None = None
) -> DataFrame:
    """Merge profile updates column by column and return the written rows with merge_action.

    A null in a delivery leaves that attribute unchanged. A new user's deliveries stay quarantined
    until they provide all of the user's attributes, which may take several runs.
    Passing `players`, the result of `named_players`, avoids a scan of the players table.
    """
    target = warehouse.table(PLAYERS)
    staged = _union_with_quarantined(warehouse, incoming, PLAYERS, INCOMPLETE)
    updates = deliveries.latest_profile_values(staged)
    if players is None:
        lookup = LookupTable(updates, [PLAYERS.key])
        updates = lookup.rows
        players = target.read(only=lookup.matches_in)
    else:
        # Force a sort-merge join. Spark estimates size from the compressed files and would broadcast millions of rows.
        players = players.hint("merge")
    profiles = LookupTable(deliveries.profile_changes(updates, players), [PLAYERS.key])
    changes = profiles.rows.filter(F.col("merge_action") != INCOMPLETE)
    target.upsert(to_stored_schema(changes, PLAYERS))

    with_actions = profiles.attach(
        staged.select("user_id", F.struct("*").alias("sent")),
        "sent.delivery_id",
        "left",
    )
    reason = F.when(F.isnull("user_id"), MISSING_USER_ID).when(
        F.col("merge_action") == INCOMPLETE, INCOMPLETE
    )
    _update_quarantine(
        warehouse, with_actions.select("sent.*", reason.alias("reason")), PLAYERS
    )
    return changes


def upsert_players(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Run `merge_players` and return the full table with each row's merge_action."""
    changes = merge_players(warehouse, incoming)
    return _with_merge_actions(warehouse.table(PLAYERS), changes, PLAYERS)


def append_events(
    warehouse: Warehouse,
    incoming: DataFrame,
    retry: str | None = None,
    players: DataFrame | None = None,
) -> DataFrame:
    """Append each new event from its earliest valid delivery and return the new events with delivery_id.

    The events table is append-only: deliveries for existing events are ignored. Deliveries
    quarantined with reason `retry` are reprocessed. See `merge_sessions` for `players`.
    """
    target = warehouse.table(EVENTS)
    with ScratchSpace() as scratch:
        validated = scratch.materialize(
            _validate_deliveries(warehouse, incoming, EVENTS, retry, players),
            "deliveries",
        )
        earliest = LookupTable(
            deliveries.winning_deliveries(validated, EVENTS, "earliest"), [EVENTS.key]
        )
        new_events = earliest.rows.join(
            earliest.matches_in(target.read()), EVENTS.key, "left_anti"
        )
        new_events = scratch.keep(scratch.materialize(new_events, "new-events"))
        target.append(to_stored_schema(new_events, EVENTS))
        _update_quarantine(warehouse, _to_quarantine_rows(validated, EVENTS), EVENTS)
    return new_events.select(*EVENTS.columns, f"{ARRIVAL}.delivery_id")


def _is_stale(warehouse: Warehouse, table: Table, processed_version: int) -> Column:
    """Return a predicate matching each `day` whose fact rows have changed since `processed_version`."""
    if warehouse.last_write(table) == processed_version:
        return F.lit(False)
    changed_days = (
        warehouse.table(table)
        .keys_changed_since(processed_version)
        .select(DAY)
        .distinct()
    )
    return F.col(DAY).isin([date_literal(day) for (day,) in changed_days.collect()])


def update_daily_kpis(warehouse: Warehouse) -> None:
    """Create the KPI table, or recompute each fact table's metrics for the dates whose rows changed.

    The dates come from the fact tables' commit history, so rows written by another job or an interrupted
    run are also picked up. Unchanged fact tables are not read. Monetary metrics are additive, so
    append-only event changes are applied incrementally without rereading older events for those dates.
    """
    table = warehouse.daily_kpis()
    versions = {fact.name: warehouse.last_write(fact) for fact in FACT_TABLES}
    processed_versions = table.notes()
    event_count = F.coalesce(F.sum("events"), F.lit(0)).alias("events")
    aggregators = {SESSIONS: kpis.daily_play, EVENTS: kpis.daily_money}
    if not table.exists():
        partials = [
            aggregate(warehouse.current(fact, versions[fact.name]))
            for fact, aggregate in aggregators.items()
        ]
        table.replace(
            kpis.total_daily_kpis(union_frames(partials), extra=[event_count]),
            notes=versions,
        )
    elif processed_versions != versions:
        is_stale = {
            fact: _is_stale(warehouse, fact, processed_versions[fact.name])
            for fact in FACT_TABLES
        }
        previous = table.read().filter(is_stale[SESSIONS] | is_stale[EVENTS])
        retained, partials = previous, []
        for fact, metrics in {
            SESSIONS: kpis.SESSION_METRICS,
            EVENTS: kpis.EVENT_METRICS,
        }.items():
            since = processed_versions[fact.name]
            as_of = versions[fact.name]
            if since == as_of:
                continue
            fact_df = (
                warehouse.table(fact).appended_since(since, as_of)
                if fact is EVENTS
                else None
            )
            if fact_df is None:
                fact_df = warehouse.current(fact, as_of)
                retained = retained.withColumns(
                    {name: F.when(~is_stale[fact], F.col(name)) for name in metrics}
                )
            partials.append(aggregators[fact](fact_df.filter(is_stale[fact])))
        changes = kpis.total_daily_kpis(
            union_frames([retained, *partials]), extra=[event_count]
        ).subtract(previous)
        table.upsert(
            changes,
            delete_where=(F.col("dau") == 0) & (F.col("events") == 0),
            notes=versions,
        )


def refresh_daily_kpis(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Merge session deliveries and return the updated KPI table, with `changed` true for new or modified rows."""
    table = warehouse.daily_kpis()
    if not table.exists():
        update_daily_kpis(warehouse)
    previous = table.read().drop("events")
    merge_sessions(warehouse, incoming)
    update_daily_kpis(warehouse)

    row_struct = F.struct(*previous.columns)
    joined = table.read().join(
        previous.select(DAY, row_struct.alias("before")), DAY, "left"
    )
    return joined.select(
        *previous.columns, (~row_struct.eqNullSafe(F.col("before"))).alias("changed")
    )
