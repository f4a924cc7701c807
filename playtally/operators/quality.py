"""Data quality checks for constraint violations and for valid but implausible rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.arithmetic import count_or_zero
from playtally.functions.dates import day_of
from playtally.operators.frames import union_frames, union_with_label
from playtally.operators.skew import (
    LookupTable,
    aggregate_high_cardinality,
    running_max,
)
from playtally.schemas import EVENT_TYPES, EVENTS, SESSIONS, Table
from playtally.storage.scratch import materialize


def count_duplicate_keys(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Count rows beyond the first for each non-null key, returning the `by` columns and violations."""
    return df.groupBy(*by).agg(
        (F.count(key) - F.count_distinct(key)).alias("violations")
    )


def count_orphan_rows(
    df: DataFrame, users: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows whose non-null user_id is not in `users`, returning the `by` columns and violations.

    The columns of `users` form the join key: user_id plus any `by` columns within which an id is valid.
    """
    user_row_counts = df.filter(F.isnotnull("user_id")).groupBy(*by, "user_id").count()
    orphan_counts = user_row_counts.join(users, users.columns, "left_anti")
    return orphan_counts.groupBy(*by).agg(
        count_or_zero(F.sum("count")).alias("violations")
    )


def validate_constraints(df: DataFrame, table: Table, users: DataFrame) -> DataFrame:
    """Check each constraint of `table`, returning rule, column_name and violations (0 if the check passes).

    `users` contains the distinct user ids that the foreign key may reference.
    """
    null_counts = df.agg(
        *[F.count_if(F.isnull(name)).alias(name) for name in table.columns]
    )
    checks = {
        "not_null": null_counts.unpivot([], table.columns, "column_name", "violations")
    }
    if table.key:
        checks["primary_key"] = count_duplicate_keys(df, table.key).withColumn(
            "column_name", F.lit(table.key)
        )
    if table.refers_to_players:
        checks["foreign_key"] = count_orphan_rows(df, users).withColumn(
            "column_name", F.lit("user_id")
        )
    return union_with_label(checks, "rule")


def _summarize_findings(counts: DataFrame) -> DataFrame:
    """Aggregate per-user counts (one column per finding) into rows of finding, row_count and users."""
    finding_cols = counts.drop("user_id").columns
    user_totals = counts.groupBy("user_id").agg(
        *[F.sum(name).alias(name) for name in finding_cols]
    )

    def build_summary(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("finding"),
            count_or_zero(F.sum(name)).alias("row_count"),
            F.count_if(F.col(name) > 0).alias("users"),
        )

    return user_totals.agg(
        F.array(*map(build_summary, finding_cols)).alias("totals")
    ).select(F.inline("totals"))


def _filter_before_registration(
    df: DataFrame, table: Table, players: DataFrame
) -> DataFrame:
    """Flag rows dated before registration. Only users whose earliest row predates it are checked row by row."""
    day = day_of(table.time_column)
    registration_date = F.col("registration_date")
    first_days = df.groupBy("user_id").agg(F.min(day).alias("first_day"))
    early_users = first_days.join(players.hint("merge"), "user_id").filter(
        F.col("first_day") < registration_date
    )
    joined = LookupTable(
        early_users.select("user_id", registration_date), ["user_id"]
    ).attach(df, spread_by=table.key)
    return joined.filter(day < registration_date).select(
        "user_id", F.lit(1).alias("before_registration")
    )


def _non_key_columns(table: Table) -> list[str]:
    return [name for name in table.columns if name != table.key]


def _session_findings(players: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return partial per-user counts of pre-registration, duplicate, negative-duration and overlapping sessions.

    Sessions are first aggregated by user and start time, collapsing any number of duplicates into
    one row. If an earlier session is still open, every session in the group overlaps it. Otherwise,
    the lowest id with a positive duration is the `opener`, and higher ids overlap that session.
    Only the few start times shared by multiple sessions are checked row by row.
    """
    start_keys = ["user_id", "session_start"]
    start = F.col("session_start")
    end = F.col("session_end")
    session_starts = aggregate_high_cardinality(
        sessions,
        start_keys,
        F.count("*").alias("count"),
        F.count_if(end < start).alias("ends_before_start"),
        F.min(F.when(end > start, F.col("session_id"))).alias("opener"),
        F.max(end).alias("session_end"),
    )
    session_starts = materialize(session_starts, "session-starts")

    shared_starts = LookupTable(
        session_starts.filter("count > 1").select(*start_keys, "opener"), start_keys
    )
    duplicates = (
        shared_starts.attach(sessions, spread_by="session_id")
        .groupBy(*_non_key_columns(SESSIONS))
        .agg(
            (F.count("*") - 1).alias("repeated"),
            F.count_if(F.col("session_id") > F.col("opener")).alias("after_opener"),
        )
    )
    duplicates = materialize(duplicates, "shared-starts")

    timeline = union_frames([session_starts, duplicates]).select(
        *start_keys, "session_end", "count", "after_opener"
    )
    overlap_count = F.when(F.col("running_max") > start, F.col("count")).otherwise(
        F.col("after_opener")
    )
    return union_frames(
        [
            _filter_before_registration(sessions, SESSIONS, players),
            duplicates.select("user_id", "repeated"),
            session_starts.filter("ends_before_start > 0").select(
                "user_id", "ends_before_start"
            ),
            running_max(timeline, *start_keys, "session_end", inclusive=False)
            .select("user_id", overlap_count.alias("overlaps"))
            .filter("overlaps > 0"),
        ]
    )


def _event_findings(players: DataFrame, events: DataFrame) -> DataFrame:
    """Return partial per-user counts of pre-registration, duplicate, negative-amount and unknown-type events."""
    duplicates = aggregate_high_cardinality(
        events, _non_key_columns(EVENTS), F.count("*").alias("count")
    ).filter("count > 1")
    is_negative = F.col("amount") < 0
    is_unknown_type = ~F.col("event_type").isin(*EVENT_TYPES)
    return union_frames(
        [
            _filter_before_registration(events, EVENTS, players),
            duplicates.select("user_id", (F.col("count") - 1).alias("repeated")),
            events.filter(is_negative | is_unknown_type).select(
                "user_id",
                is_negative.cast("int").alias("negative_amount"),
                is_unknown_type.cast("int").alias("unknown_type"),
            ),
        ]
    )


def plausibility_audit(
    players: DataFrame, sessions: DataFrame, events: DataFrame
) -> DataFrame:
    """Count the rows and users affected by each anomaly that passes the constraints but distorts metrics.

    Both tables are checked for rows dated before registration and duplicates with different ids;
    sessions for negative durations and overlaps; events for negative amounts and unknown types.
    """
    return union_with_label(
        {
            SESSIONS.name: _summarize_findings(_session_findings(players, sessions)),
            EVENTS.name: _summarize_findings(_event_findings(players, events)),
        }
    )
