"""Incremental loads that merge the incoming tables into a warehouse copy of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.jobs import merging, nightly
from playtally.plans import sql
from playtally.schemas import EVENTS, INCOMING, PLAYERS, SESSIONS
from playtally.sources.dataset import Dataset
from playtally.storage.scratch import scratch_folder


def _create_warehouse(
    spark: SparkSession, location: str, output: str | None
) -> merging.Warehouse:
    return merging.Warehouse(
        Dataset(spark, location), output or scratch_folder(spark, "warehouse")
    )


def _valid_deliveries_sql(
    table: str, *timestamp_cols: str, users: str = "SEMI JOIN players"
) -> str:
    casts = ", ".join(
        f"{sql.try_parse(column, 'TIMESTAMP')} AS {column}" for column in timestamp_cols
    )
    return f"(FROM (SELECT * REPLACE ({casts}) FROM {table} {users} USING (user_id)) WHERE COLUMNS(*) IS NOT NULL)"


def _merge_action_sql(merged: str, stored: str, key: str) -> str:
    return f"""
    SELECT m.*, CASE WHEN s.{key} IS NULL THEN 'inserted' WHEN m = s THEN 'unchanged' ELSE 'updated' END
           AS merge_action
    FROM {merged} m LEFT JOIN {stored} s ON m.{key} = s.{key}
    """


def upsert_sessions(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected sessions, and return the table with each row's merge action."""
    warehouse = _create_warehouse(spark, location, output)
    return merging.upsert_sessions(warehouse, warehouse.origin.incoming(SESSIONS))


_MERGED_SESSIONS = f"""
(SELECT * EXCLUDE (delivery_id, received_at)
 FROM (FROM play_sessions
       UNION ALL BY NAME FROM {_valid_deliveries_sql("incoming_sessions", "session_start", "session_end")})
 QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC NULLS LAST, delivery_id DESC) = 1)
"""
UPSERT_SESSIONS_SQL = _merge_action_sql(_MERGED_SESSIONS, "play_sessions", "session_id")


def upsert_players(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Upsert registrations and partial profile updates, and return the table with each row's merge action."""
    warehouse = _create_warehouse(spark, location, output)
    return merging.upsert_players(warehouse, warehouse.origin.incoming(PLAYERS))


_MERGED_PLAYERS = f"""
(FROM (SELECT user_id, any_value(COLUMNS(['registration_date', 'country', 'source', 'device'])
                                 ORDER BY received_at DESC NULLS LAST, delivery_id DESC)
       FROM (FROM players UNION ALL BY NAME
             SELECT * REPLACE ({sql.try_parse("registration_date", "DATE")} AS registration_date)
             FROM incoming_players)
       GROUP BY user_id)
 WHERE COLUMNS(*) IS NOT NULL)
"""
UPSERT_PLAYERS_SQL = _merge_action_sql(_MERGED_PLAYERS, "players", "user_id")


def append_events(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Append new money events to the ledger exactly once, and return the inserted rows."""
    warehouse = _create_warehouse(spark, location, output)
    return merging.append_events(warehouse, warehouse.origin.incoming(EVENTS))


APPEND_EVENTS_SQL = f"""
SELECT event_id, user_id, event_time, event_type, amount, delivery_id
FROM {_valid_deliveries_sql("incoming_events", "event_time")} ANTI JOIN money_events USING (event_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, delivery_id) = 1
"""


def refresh_daily_kpis(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored daily KPIs, recomputing only the days affected by incoming sessions."""
    warehouse = _create_warehouse(spark, location, output)
    return merging.refresh_daily_kpis(warehouse, warehouse.origin.incoming(SESSIONS))


REFRESH_DAILY_KPIS_SQL = f"""
SELECT fresh.*, fresh IS DISTINCT FROM stale AS changed
FROM ({sql.daily_kpis(_MERGED_SESSIONS, "money_events")}) fresh
LEFT JOIN ({sql.daily_kpis("play_sessions", "money_events")}) stale ON fresh.day = stale.day
"""


def nightly_update(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Backfill all pending nightly batches, and return the daily KPI snapshot published by each run."""
    warehouse = _create_warehouse(spark, location, output)
    nightly.run_nightly_backfill(
        warehouse, {table: warehouse.origin.incoming(table) for table in INCOMING}
    )
    return nightly.read_published_kpis(warehouse)


NIGHTLY_UPDATE_SQL = f"""
WITH nights AS (
    SELECT DISTINCT received_at::DATE AS run_day
    FROM (FROM incoming_players UNION ALL BY NAME FROM incoming_sessions UNION ALL BY NAME FROM incoming_events)),
known AS (
    SELECT run_day, user_id FROM nights, players
    UNION
    SELECT run_day, user_id FROM nights JOIN incoming_players ON received_at::DATE <= run_day GROUP BY 1, 2
    HAVING least(count({sql.try_parse("registration_date", "DATE")}), count(country), count(source), count(device)) > 0),
sessions AS (
    FROM (FROM nights, play_sessions UNION ALL BY NAME
          FROM {_valid_deliveries_sql("incoming_sessions", "session_start", "session_end", users="JOIN known")}
          WHERE received_at::DATE <= run_day)
    QUALIFY row_number() OVER (
        PARTITION BY run_day, session_id ORDER BY received_at DESC NULLS LAST, delivery_id DESC) = 1),
added AS (
    SELECT * RENAME (run_day AS added_on)
    FROM {_valid_deliveries_sql("incoming_events", "event_time", users="JOIN known")}
    ANTI JOIN money_events USING (event_id) WHERE received_at::DATE <= run_day
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY run_day, received_at, delivery_id) = 1),
ledger AS (FROM nights, money_events UNION ALL BY NAME FROM nights JOIN added ON added_on <= run_day)
{sql.daily_kpis("sessions", "ledger", by="run_day,")}
"""
