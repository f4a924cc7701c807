"""Engagement metrics such as active users, stickiness, session duration and churn.

A user is active on each date on which one of their sessions starts, regardless of when it ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.arithmetic import count_or_zero, ratio
from playtally.functions.dates import (
    MICROS_PER_MINUTE,
    day_of,
    micros_between,
    month_of,
    week_of,
)
from playtally.operators.activity import latest_date_subquery, row_weight, visits
from playtally.operators.calendars import (
    ordered_series_window,
    fill_calendar,
    full_series_window,
)

CHURN_DAYS = 14
ACTIVE_USER_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def daily_registrations(players: DataFrame) -> DataFrame:
    """Count new users per registration date, newest first."""
    counts = players.groupBy("registration_date").agg(F.count("*").alias("new_users"))
    return counts.orderBy(F.desc("registration_date"))


def top_countries(players: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` countries by user count, breaking ties by ascending country name."""
    counts = players.groupBy("country").agg(F.count("*").alias("users"))
    return counts.orderBy(F.desc("users"), "country").limit(k)


def daily_activity(sessions: DataFrame) -> DataFrame:
    """Count active users (`dau`) and users active for the first time that month (`first_in_month`) per `day`.

    Each user's active days in a month are encoded as a bitmask, so a single shuffle of one row per
    user and month gives exact daily and monthly counts.
    """
    user_months = sessions.groupBy(
        month_of("session_start").alias("month"), "user_id"
    ).agg(F.expr("bit_or(shiftleft(1L, dayofmonth(date(session_start)) - 1)) AS days"))
    user_days = user_months.withColumn(
        "offset", F.expr("explode(sequence(0, 30))")
    ).filter("getbit(days, offset) = 1")
    is_first_active_day = F.expr("days % shiftleft(1L, offset) = 0")
    return user_days.groupBy(F.date_add("month", "offset").alias("day")).agg(
        F.count("*").alias("dau"),
        F.count_if(is_first_active_day).alias("first_in_month"),
    )


def dau(sessions: DataFrame) -> DataFrame:
    """Count distinct active users on each date that has a session."""
    return daily_activity(sessions).select("day", "dau").orderBy("day")


def mau(sessions: DataFrame) -> DataFrame:
    """Count distinct active users in each calendar month that has a session."""
    by_month = sessions.groupBy(month_of("session_start").alias("month"))
    return by_month.agg(F.count_distinct("user_id").alias("mau")).orderBy("month")


def stickiness(sessions: DataFrame) -> DataFrame:
    """Compute each month's mean DAU over dates with sessions, MAU, and stickiness (rounded mean DAU / MAU)."""
    by_month = daily_activity(sessions).groupBy(month_of("day").alias("month"))
    monthly = by_month.agg(
        ratio(F.sum("dau"), F.count("*"), 2).alias("avg_dau"),
        F.sum("first_in_month").alias("mau"),
    )
    return monthly.withColumn("stickiness", ratio("avg_dau", "mau", 5)).orderBy("month")


def avg_session_minutes(sessions: DataFrame, by: str = "game_played") -> DataFrame:
    """Compute mean session duration per value of `by`, longest first. Includes zero and negative durations."""
    minutes = F.avg(micros_between("session_start", "session_end")) / MICROS_PER_MINUTE
    return (
        sessions.groupBy(by)
        .agg(minutes.alias("avg_minutes"))
        .orderBy(F.desc("avg_minutes"), by)
    )


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Count monetary events by type and date, including undocumented types."""
    by_type_and_day = events.groupBy("event_type", day_of("event_time").alias("day"))
    return by_type_and_day.agg(F.sum(row_weight(events)).alias("events")).orderBy(
        "day", "event_type"
    )


def churned_users(sessions: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Return users whose last session is more than `days` days before the latest session in the data."""
    last_sessions = sessions.groupBy("user_id").agg(
        day_of(F.max("session_start")).alias("last_session")
    )
    return last_sessions.filter(
        F.datediff(latest_date_subquery(sessions, "session_start"), "last_session")
        > days
    ).orderBy("user_id")


def rolling_active_users(sessions: DataFrame) -> DataFrame:
    """Compute exact distinct users over trailing 1-, 7- and 30-day windows, and DAU / MAU, for every date.

    Each user is counted at their first visit in a window, and the gap since the previous visit
    determines the windows in which a visit is the first. Visits are therefore pre-aggregated by
    date and gap, and only that small aggregate is exploded across the windows.
    """
    max_window_days = max(ACTIVE_USER_WINDOWS.values())
    gap = F.least(
        F.coalesce("days_since_previous", F.lit(max_window_days)),
        F.lit(max_window_days),
    )
    visit_counts = (
        visits(sessions, day_of)
        .groupBy("period", gap.alias("gap"))
        .agg(F.count("*").alias("users"))
    )
    exploded = visit_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max_window_days - 1)))
    )

    def count_users_in_window(days: int) -> Column:
        first_in_window = (F.col("age") < days) & (F.col("age") + F.col("gap") >= days)
        return count_or_zero(F.sum(F.when(first_in_window, F.col("users"))))

    series = exploded.groupBy(F.date_add("period", "age").alias("day")).agg(
        *[
            count_users_in_window(days).alias(name)
            for name, days in ACTIVE_USER_WINDOWS.items()
        ]
    )
    last_active_day = F.max(F.when(F.col("dau") > 0, F.col("day"))).over(
        full_series_window()
    )
    observed = (
        fill_calendar(series)
        .withColumn("observed", F.col("day") <= last_active_day)
        .filter("observed")
    )
    return observed.select(
        "day", *ACTIVE_USER_WINDOWS, ratio("dau", "mau", 5).alias("stickiness")
    ).orderBy("day")


def weekly_user_flow(sessions: DataFrame) -> DataFrame:
    """Split each week's active users into new, retained and returned, and count lapsed users."""
    weekly = (
        visits(sessions, week_of)
        .groupBy(F.col("period").alias("week"))
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.isnull("days_since_previous")).alias("new_users"),
            F.count_if(F.col("days_since_previous") == 7).alias("retained_users"),
        )
    )
    active = F.col("active_users")
    retained = F.col("retained_users")
    flow_columns = {
        "returned_users": active - F.col("new_users") - retained,
        "lapsed_users": F.lag(active, default=0).over(ordered_series_window("week"))
        - retained,
    }
    return (
        fill_calendar(weekly, "week", step_days=7)
        .withColumns(flow_columns)
        .orderBy("week")
    )
