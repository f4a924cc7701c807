"""Session timeline analyses: peak concurrency and game-to-game transitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playtally.functions.arithmetic import ratio
from playtally.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    day_of,
    micros_between,
    start_of_day,
)
from playtally.operators.calendars import ordered_series_window
from playtally.operators.ranking import exact_quantiles
from playtally.operators.skew import running_max, with_next_row
from playtally.storage.scratch import materialize

_BOUNDARY_DELTAS = {"session_start": 1, "session_end": -1}


def _compute_concurrency_deltas(sessions: DataFrame) -> DataFrame:
    """Return the net change in open `sessions` and online `users` at each `time`."""
    by_start = sessions.filter(F.col("session_end") > F.col("session_start")).groupBy(
        "user_id", "session_start"
    )
    longest_sessions = materialize(
        by_start.agg(F.max("session_end").alias("session_end")), "longest-sessions"
    )
    # Trim overlap with the user's earlier sessions so that their online intervals are disjoint.
    with_prior_end = running_max(
        longest_sessions, "user_id", "session_start", "session_end", inclusive=False
    )
    trimmed = with_prior_end.withColumn(
        "session_start", F.greatest("session_start", "running_max")
    )

    def to_deltas(intervals: DataFrame, sessions: int, users: int) -> DataFrame:
        bounds = [
            F.struct(F.col(name).alias("time"), F.lit(sign).alias("sign"))
            for name, sign in _BOUNDARY_DELTAS.items()
        ]
        signed = intervals.filter(F.col("session_end") > F.col("session_start")).select(
            F.inline(F.array(*bounds))
        )
        return signed.select(
            "time",
            (signed.sign * sessions).alias("sessions"),
            (signed.sign * users).alias("users"),
        )

    deltas = to_deltas(sessions, sessions=1, users=0).unionByName(
        to_deltas(trimmed, sessions=0, users=1)
    )
    return deltas.groupBy("time").agg(
        F.sum("sessions").alias("sessions"), F.sum("users").alias("users")
    )


def _exclusive_running_sum(delta_col: str, window: WindowSpec) -> Column:
    return F.sum(delta_col).over(window) - F.col(delta_col)


def _roll_up_periods(periods: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll up consecutive periods to a coarser grain. Peaks are relative to the concurrency just before each period."""
    window = Window.partitionBy(*group_cols).orderBy("time")
    peaks = {
        f"peak_{name}": _exclusive_running_sum(name, window) + F.col(f"peak_{name}")
        for name in ("sessions", "users")
    }
    return (
        periods.withColumns(peaks)
        .groupBy(*group_cols)
        .agg(
            F.min("time").alias("time"),
            *[
                F.sum(name).alias(name)
                for name in ("sessions", "users", "micros_to_midnight")
            ],
            *[F.max(name).alias(name) for name in peaks],
            F.min(F.struct(-F.col("peak_users"), "peak_time")).peak_time.alias(
                "peak_time"
            ),
        )
    )


def peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Return peak_sessions, peak_users, peak_time and avg_users for each day with an open session.

    `peak_time` is the earliest time `peak_users` is reached. A session is the half-open interval
    [start, end) and counts on every date it covers. Deltas are rolled up by minute and then by day,
    so no window partition holds more than one minute of raw timestamps.
    """
    day, time = day_of("time"), F.col("time")
    micros_since_midnight = micros_between(start_of_day(day), time)
    deltas = _compute_concurrency_deltas(sessions).withColumns(
        {
            "day": day,
            "minute": F.floor(micros_since_midnight / MICROS_PER_MINUTE),
            "micros_to_midnight": F.col("users").cast("decimal(19,0)")
            * (MICROS_PER_DAY - micros_since_midnight),
            "peak_sessions": F.col("sessions"),
            "peak_users": F.col("users"),
            "peak_time": time,
        }
    )
    daily = _roll_up_periods(_roll_up_periods(deltas, ["day", "minute"]), ["day"])

    # Forward-fill days that have no deltas for as long as a session stays open.
    days_to_next = F.datediff(F.lead("day").over(ordered_series_window()), "day")
    gap_days = F.when(
        F.sum("sessions").over(ordered_series_window()) > 0, days_to_next - 1
    ).otherwise(0)
    opening_counts = {
        f"opening_{name}": _exclusive_running_sum(name, ordered_series_window())
        for name in ("sessions", "users")
    }
    daily = daily.withColumns({**opening_counts, "quiet_days": gap_days})
    daily = daily.withColumn("offset", F.explode(F.sequence(F.lit(0), "quiet_days")))
    is_gap_day = F.col("offset") > 0
    day = F.date_add("day", "offset")
    first_delta_after_midnight = time > start_of_day("day")

    def compute_peak(name: str) -> Column:
        relative_peak = F.greatest(
            f"peak_{name}", F.when(first_delta_after_midnight, 0)
        )
        return (
            F.col(f"opening_{name}")
            + F.when(is_gap_day, F.col(name)).otherwise(relative_peak)
        ).alias(f"peak_{name}")

    peaks_at_midnight = is_gap_day | (
        first_delta_after_midnight & (F.col("peak_users") <= 0)
    )
    opening_users = F.col("opening_users") + F.when(
        is_gap_day, F.col("users")
    ).otherwise(0)
    user_micros = opening_users.cast("decimal(19,0)") * MICROS_PER_DAY + F.when(
        is_gap_day, 0
    ).otherwise(daily.micros_to_midnight)
    return daily.select(
        day.alias("day"),
        compute_peak("sessions"),
        compute_peak("users"),
        F.when(peaks_at_midnight, start_of_day(day))
        .otherwise(F.col("peak_time"))
        .alias("peak_time"),
        (user_micros.cast("double") / MICROS_PER_DAY).alias("avg_users"),
    ).filter(F.col("peak_sessions") > 0)


def game_transitions(sessions: DataFrame) -> DataFrame:
    """Return transitions, users, share and median_minutes per pair of games in a user's consecutive sessions.

    `to_game` is null for a user's last session. Ties in start time are broken by session ID. `share`
    is the fraction of all `from_game` sessions, and minutes are measured between session starts.
    """
    session_starts = sessions.select(
        "user_id", "session_start", "session_id", "game_played"
    )
    transitions = with_next_row(
        session_starts, "user_id", ["session_start", "session_id"]
    ).select(
        "user_id",
        F.col("game_played").alias("from_game"),
        F.col("next.game_played").alias("to_game"),
        micros_between("session_start", "next.session_start").alias("micros"),
    )
    transitions = materialize(transitions, "transitions")
    key = ["from_game", "to_game"]
    counts = transitions.groupBy(*key).agg(
        F.count("*").alias("transitions"), F.count_distinct("user_id").alias("users")
    )
    medians = exact_quantiles(transitions, "micros", {"median": 0.5}, by=key)
    return counts.join(medians, key, "left").select(
        *counts.columns,
        ratio(
            "transitions", F.sum("transitions").over(Window.partitionBy("from_game")), 5
        ).alias("share"),
        (F.col("median").cast("double") / MICROS_PER_MINUTE).alias("median_minutes"),
    )
