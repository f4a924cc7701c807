"""Per-user aggregates shared by the analyses.

Each uses map-side aggregation to reduce a fact table before the shuffle and produces at most one
entry per user and calendar period. This removes data skew ahead of joins and windows: an account
with a third of all rows ends up no larger than any other regular player.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.dates import day_of
from playtally.schemas import BONUS, DAY, DEPOSIT, PURCHASE, REDEEM

Period = Callable[[str], Column]

MERGED_ROWS = "merged_rows"
SUMS_BY_TYPE = {
    "deposits_sum": DEPOSIT,
    "purchases_sum": PURCHASE,
    "bonuses_sum": BONUS,
    "redeems_sum": REDEEM,
}


def purchases(events: DataFrame) -> DataFrame:
    """Return the events whose type is exactly 'purchase'."""
    return events.filter(F.col("event_type") == PURCHASE)


def amount_if(event_type: str) -> Column:
    """Return the amount for events of the given type, and null for all others."""
    return F.when(F.col("event_type") == event_type, F.col("amount"))


def fact_day(facts: DataFrame, time_column: str) -> Column:
    """Return the date column to filter on, preferring the stored `day` so that Spark can skip files."""
    return F.col(DAY) if DAY in facts.columns else day_of(time_column)


def latest_date_subquery(df: DataFrame, time_column: str) -> Column:
    """Return the latest date in a column as a scalar subquery; null for an empty table."""
    return df.select(F.max(fact_day(df, time_column))).scalar()


def collect_latest_date(df: DataFrame, time_column: str) -> date | None:
    """Collect the latest date eagerly, for plans that would repeat `latest_date_subquery` many times."""
    return df.select(F.max(fact_day(df, time_column))).first()[0]


def sessions_by_user_day(sessions: DataFrame, by_game: bool = True) -> DataFrame:
    """Aggregate sessions by user, date and game: earliest start, latest end, total revenue and row count.

    The result can replace raw sessions in any analysis that needs neither session ids nor durations.
    If `by_game` is false, group by user and date only.
    """
    game_columns = ["game_played"] if by_game else []
    return sessions.groupBy(
        "user_id", day_of("session_start").alias(DAY), *game_columns
    ).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("revenue").alias("revenue"),
        F.count("*").alias(MERGED_ROWS),
    )


def events_by_user_day(events: DataFrame) -> DataFrame:
    """Aggregate events by user, date and type: earliest event time, total amount and row count."""
    return events.groupBy("user_id", day_of("event_time").alias(DAY), "event_type").agg(
        F.min("event_time").alias("event_time"),
        F.sum("amount").alias("amount"),
        F.count("*").alias(MERGED_ROWS),
    )


def row_weight(facts: DataFrame) -> Column:
    """Return the number of source rows that each row represents; 1 for unaggregated data."""
    return F.col(MERGED_ROWS) if MERGED_ROWS in facts.columns else F.lit(1)


def first_sessions(sessions: DataFrame) -> DataFrame:
    """Return each user's earliest session start. Columns: user_id, first_session."""
    return sessions.groupBy("user_id").agg(
        F.min("session_start").alias("first_session")
    )


def first_events(events: DataFrame, event_type: str) -> DataFrame:
    """Return each user's earliest event time for the given type. Columns: user_id, first_<event_type>."""
    matching_events = events.filter(F.col("event_type") == event_type)
    return matching_events.groupBy("user_id").agg(
        F.min("event_time").alias(f"first_{event_type}")
    )


def active_dates(sessions: DataFrame, period: Period = day_of) -> DataFrame:
    """Collect the distinct periods in which each user started a session. Columns: user_id, dates (unordered)."""
    return sessions.groupBy("user_id").agg(
        F.collect_set(period("session_start")).alias("dates")
    )


def active_ages(players: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add `ages`, each player's active dates as days since registration; null if they have no sessions."""
    ages = F.transform("dates", lambda day: F.datediff(day, "registration_date"))
    return (
        players.join(active_dates(sessions), "user_id", "left")
        .withColumn("ages", ages)
        .drop("dates")
    )


def visits(sessions: DataFrame, period: Period) -> DataFrame:
    """Return one row per user and active period.

    Columns: user_id, period, days_since_previous (null for a user's first active period).
    """
    sorted_dates = active_dates(sessions, period).withColumn(
        "dates", F.sort_array("dates")
    )
    exploded = sorted_dates.select(
        "user_id", "dates", F.posexplode("dates").alias("place", "period")
    )
    previous_period = F.get("dates", F.col("place") - 1)
    return exploded.select(
        "user_id",
        "period",
        F.datediff("period", previous_period).alias("days_since_previous"),
    )


def daily_purchases(events: DataFrame) -> DataFrame:
    """Sum purchases by user and date. Columns: user_id, day, amount."""
    by_day = purchases(events).groupBy("user_id", day_of("event_time").alias("day"))
    return by_day.agg(F.sum("amount").alias("amount"))


def user_activity(sessions: DataFrame, events: DataFrame, period: Period) -> DataFrame:
    """Aggregate sessions and purchases by user and period.

    Columns: user_id, period, played, revenue, purchased, purchase_amount.

    The two fact tables are unioned and aggregated together, which takes one shuffle instead of two
    aggregations and an outer join.
    """
    session_rows = sessions.select(
        "user_id", period("session_start").alias("period"), "revenue"
    )
    purchase_rows = purchases(events).select(
        "user_id", period("event_time").alias("period"), "amount"
    )
    combined = session_rows.withColumn("is_session", F.lit(True)).unionByName(
        purchase_rows.withColumn("is_session", F.lit(False)), allowMissingColumns=True
    )
    return combined.groupBy("user_id", "period").agg(
        F.max("is_session").alias("played"),
        F.sum("revenue").alias("revenue"),
        (~F.min("is_session")).alias("purchased"),
        F.sum("amount").alias("purchase_amount"),
    )
