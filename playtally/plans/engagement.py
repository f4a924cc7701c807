"""Activity and churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import engagement, sketches
from playtally.plans import sql
from playtally.sources.dataset import Dataset, Location
from playtally.storage.scratch import scratch_folder
from playtally.storage.versioned import VersionedTable


def daily_registrations(spark: SparkSession, location: Location) -> DataFrame:
    """Count new users per registration date."""
    return engagement.daily_registrations(Dataset(spark, location).players)


DAILY_REGISTRATIONS_SQL = (
    "SELECT registration_date, count(*) AS new_users FROM players GROUP BY ALL"
)


def top_countries(spark: SparkSession, location: Location) -> DataFrame:
    """Return the top ten countries by user count."""
    return engagement.top_countries(Dataset(spark, location).players)


TOP_COUNTRIES_SQL = """
SELECT country, count(*) AS users FROM players GROUP BY ALL ORDER BY users DESC, country LIMIT 10
"""


def dau(spark: SparkSession, location: Location) -> DataFrame:
    """Count daily active users."""
    return engagement.dau(Dataset(spark, location).sessions)


DAU_SQL = f"SELECT day, count(DISTINCT user_id) AS dau FROM {sql.PLAYS} GROUP BY ALL"


def mau(spark: SparkSession, location: Location) -> DataFrame:
    """Count monthly active users."""
    return engagement.mau(Dataset(spark, location).sessions)


MAU_SQL = f"SELECT month, count(DISTINCT user_id) AS mau FROM {sql.PLAYS} GROUP BY ALL"


def stickiness(spark: SparkSession, location: Location) -> DataFrame:
    """Return the ratio of average DAU to MAU for each month."""
    return engagement.stickiness(Dataset(spark, location).sessions)


STICKINESS_SQL = f"""
SELECT *, {sql.ratio("avg_dau", "mau", 5)} AS stickiness
FROM (SELECT month, {sql.ratio("count(DISTINCT (day, user_id))", "count(DISTINCT day)", 2)} AS avg_dau,
             count(DISTINCT user_id) AS mau
      FROM {sql.PLAYS} GROUP BY month)
"""


def avg_session_minutes(spark: SparkSession, location: Location) -> DataFrame:
    """Return the average session duration in minutes for each game."""
    return engagement.avg_session_minutes(Dataset(spark, location).sessions)


AVG_SESSION_MINUTES_SQL = f"""
SELECT game_played, avg({sql.SESSION_MINUTES}) AS avg_minutes FROM play_sessions GROUP BY ALL
"""


def daily_event_counts(spark: SparkSession, location: Location) -> DataFrame:
    """Count monetary events by type and day."""
    return engagement.daily_event_counts(Dataset(spark, location).events)


DAILY_EVENT_COUNTS_SQL = (
    f"SELECT event_type, day, count(*) AS events FROM {sql.EVENTS} GROUP BY ALL"
)


def churned_users(spark: SparkSession, location: Location) -> DataFrame:
    """Return previously active users who have been inactive for more than 14 days."""
    return engagement.churned_users(Dataset(spark, location).sessions)


CHURNED_USERS_SQL = f"""
SELECT user_id, max(day) AS last_session FROM {sql.PLAYS} GROUP BY user_id
HAVING {sql.LAST_SESSION_DAY} - max(day) > 14
"""


def rolling_active_users(spark: SparkSession, location: Location) -> DataFrame:
    """Return exact daily, trailing 7-day and trailing 30-day active user counts for every date."""
    return engagement.rolling_active_users(Dataset(spark, location).sessions)


ROLLING_ACTIVE_USERS_SQL = f"""
SELECT *, {sql.ratio("dau", "mau", 5)} AS stickiness
FROM (SELECT c.day, count(DISTINCT user_id) FILTER (p.day = c.day) AS dau,
             count(DISTINCT user_id) FILTER (p.day > c.day - 7) AS wau, count(DISTINCT user_id) AS mau
      FROM {sql.SESSION_CALENDAR} c LEFT JOIN {sql.PLAYS} p ON p.day BETWEEN c.day - 29 AND c.day
      GROUP BY c.day)
"""


def weekly_user_flow(spark: SparkSession, location: Location) -> DataFrame:
    """Count new, retained, reactivated and lapsed users for each week."""
    return engagement.weekly_user_flow(Dataset(spark, location).sessions)


WEEKLY_USER_FLOW_SQL = f"""
WITH active AS (SELECT DISTINCT user_id, date_trunc('week', day)::DATE AS week FROM {sql.PLAYS}),
states AS (
    SELECT week, now, earlier, debut
    FROM (SELECT *, true AS now, week = min(week) OVER (PARTITION BY user_id) AS debut FROM active)
    FULL JOIN (SELECT user_id, week + 7 AS week, true AS earlier FROM active) USING (user_id, week))
SELECT week, count(now) AS active_users, count(*) FILTER (debut) AS new_users,
       count(*) FILTER (now AND earlier) AS retained_users,
       count(*) FILTER (now AND earlier IS NULL AND NOT debut) AS returned_users,
       count(*) FILTER (earlier AND now IS NULL) AS lapsed_users
FROM (SELECT DISTINCT date_trunc('week', day)::DATE AS week FROM {sql.SESSION_CALENDAR})
LEFT JOIN states USING (week) GROUP BY week
"""


def approx_active_users(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch per source and day, then estimate rolling active users from the stored sketches."""
    dataset = Dataset(spark, location)
    sketch_table = VersionedTable(
        spark, f"{output or scratch_folder(spark, 'sketches')}/daily_user_sketches"
    )
    sketch_table.replace(
        sketches.daily_user_sketches(dataset.players, dataset.sessions)
    )
    return sketches.active_users_from_sketches(sketch_table.read())
