"""Conversion funnels from registration to first session to first purchase.

By default, each step is its first occurrence for the player, regardless of order: purchasers with
no sessions are counted, and the time between steps may be negative. With `ordered`, each step is
the first occurrence at or after the previous step. Registration time is taken to be midnight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.arithmetic import count_or_zero, percent, ratio
from playtally.functions.dates import (
    MICROS_PER_MINUTE,
    day_of,
    micros_between,
    start_of_day,
)
from playtally.operators.activity import first_events, first_sessions, purchases
from playtally.operators.ranking import exact_quantiles
from playtally.operators.skew import salted_join
from playtally.schemas import PURCHASE
from playtally.storage.scratch import materialize


def _ordered_steps(
    players: DataFrame, sessions: DataFrame, events: DataFrame
) -> DataFrame:
    daily_first_sessions = sessions.groupBy(
        "user_id", day_of("session_start").alias("day")
    ).agg(F.min("session_start").alias("start"))
    eligible_start = F.when(F.col("day") >= F.col("registration_date"), F.col("start"))
    session_step = (
        players.join(daily_first_sessions, "user_id", "left")
        .groupBy(*players.columns)
        .agg(F.min(eligible_start).alias("first_session"))
    )
    session_step = materialize(session_step, "session-step")
    # The cutoff is a timestamp within a day, so purchases cannot be pre-aggregated before the join.
    purchase_events = purchases(events).select("user_id", "event_id", "event_time")
    purchase_step = (
        salted_join(
            purchase_events,
            session_step.select("user_id", "first_session"),
            ["user_id"],
            spread_by="event_id",
        )
        .filter(F.col("event_time") >= F.col("first_session"))
        .groupBy("user_id")
        .agg(F.min("event_time").alias("first_purchase"))
    )
    return session_step.join(purchase_step, "user_id", "left")


def funnel_steps(
    players: DataFrame, sessions: DataFrame, events: DataFrame, ordered: bool = False
) -> DataFrame:
    """Add `first_session` and `first_purchase` timestamps to players, null for steps not reached."""
    if ordered:
        return _ordered_steps(players, sessions, events)
    session_step = players.join(first_sessions(sessions), "user_id", "left")
    return session_step.join(first_events(events, PURCHASE), "user_id", "left")


def _with_step_rates(step_counts: DataFrame) -> DataFrame:
    return step_counts.withColumns(
        {
            "pct_to_session": percent("with_session", "registered"),
            "pct_to_purchase": percent("with_purchase", "with_session"),
        }
    )


def user_milestones(
    players: DataFrame, sessions: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each player's first session date, first purchase date and days from registration to first purchase."""
    purchase_date = day_of("first_purchase")
    return funnel_steps(players, sessions, events).select(
        "user_id",
        day_of("first_session").alias("first_session_date"),
        purchase_date.alias("first_purchase_date"),
        F.datediff(purchase_date, "registration_date").alias("days_to_first_purchase"),
    )


def funnel_by_source(
    players: DataFrame,
    sessions: DataFrame,
    events: DataFrame,
    by: str = "source",
    ordered: bool = False,
) -> DataFrame:
    """Return player counts per step and step-to-step conversion percentages, grouped by `by`."""
    step_counts = (
        funnel_steps(players, sessions, events, ordered)
        .groupBy(by)
        .agg(
            F.count("*").alias("registered"),
            F.count("first_session").alias("with_session"),
            F.count("first_purchase").alias("with_purchase"),
        )
    )
    return _with_step_rates(step_counts)


def activation_funnel(
    players: DataFrame,
    sessions: DataFrame,
    events: DataFrame,
    by: Sequence[str] = (),
    ordered: bool = False,
) -> DataFrame:
    """Return step counts, conversion percentages and exact median minutes between steps; one row if `by` is empty."""
    required_cols = dict.fromkeys(["user_id", "registration_date", *by])
    steps = funnel_steps(players.select(*required_cols), sessions, events, ordered)
    # Encode the two plain counts as constant measures so that one pass computes both counts and medians.
    measures = {
        "registered": F.lit(0),
        "purchased": F.when(F.isnotnull("first_purchase"), 0),
        "to_session": micros_between(
            start_of_day("registration_date"), "first_session"
        ),
        "to_purchase": micros_between("first_session", "first_purchase"),
    }
    unpivoted = steps.withColumns(measures).unpivot(
        list(by), list(measures), "measure", "micros"
    )
    summary = exact_quantiles(unpivoted, "micros", {"median": 0.5}, by=[*by, "measure"])

    def pivot_measure(column: str, measure: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(column)))

    funnel = summary.groupBy(*by).agg(
        count_or_zero(pivot_measure("value_count", "registered")).alias("registered"),
        count_or_zero(pivot_measure("value_count", "to_session")).alias("with_session"),
        count_or_zero(pivot_measure("value_count", "purchased")).alias("with_purchase"),
        pivot_measure("median", "to_session").alias("to_session"),
        pivot_measure("median", "to_purchase").alias("to_purchase"),
    )
    duration_cols = ["to_session", "to_purchase"]
    median_minutes = {
        f"median_minutes_{name}": ratio(name, F.lit(MICROS_PER_MINUTE), 2)
        for name in duration_cols
    }
    return _with_step_rates(funnel).withColumns(median_minutes).drop(*duration_cols)
