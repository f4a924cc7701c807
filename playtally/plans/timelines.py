"""Session timeline analysis: concurrency and transitions between games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import timelines
from playtally.plans import sql
from playtally.sources.dataset import Dataset


def peak_concurrency(spark: SparkSession, location: str) -> DataFrame:
    """Return the daily peak and average number of concurrent users, and the time of the peak."""
    return timelines.peak_concurrency(Dataset(spark, location).sessions)


PEAK_CONCURRENCY_SQL = """
WITH parts AS (
    SELECT user_id, day::DATE AS day, greatest(session_start, day) AS opens,
           least(session_end, day + INTERVAL 1 DAY) AS closes
    FROM (SELECT *, unnest(range(date_trunc('day', session_start), session_end, INTERVAL 1 DAY)) AS day
          FROM play_sessions WHERE session_end > session_start)),
per_user AS (
    SELECT day, user_id, time, sum(sign) AS change, sum(sum(sign)) OVER (PARTITION BY day, user_id ORDER BY time) AS n
    FROM (SELECT day, user_id, unnest([opens, closes]) AS time, unnest([1, -1]) AS sign FROM parts) GROUP BY 1, 2, 3),
levels AS (
    SELECT day, time, sum(sum(change)) OVER so_far AS sessions,
           sum(sum((n > 0)::INT - (n > change)::INT)) OVER so_far AS users,
           epoch_us(lead(time) OVER so_far) - epoch_us(time) AS micros
    FROM per_user GROUP BY 1, 2 WINDOW so_far AS (PARTITION BY day ORDER BY time))
SELECT day, max(sessions)::BIGINT AS peak_sessions, max(users)::BIGINT AS peak_users,
       first(time ORDER BY users DESC, time) AS peak_time, sum(users * micros) / 864e8 AS avg_users
FROM levels GROUP BY day
"""


def game_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Return game-to-game transition counts and median intervals, including repeat plays and exits."""
    return timelines.game_transitions(Dataset(spark, location).sessions)


GAME_TRANSITIONS_SQL = f"""
SELECT from_game, to_game, count(*) AS transitions, count(DISTINCT user_id) AS users,
       {sql.ratio("count(*)", "any_value(of_game)", 5)} AS share, median(micros) / 6e7 AS median_minutes
FROM (SELECT user_id, game_played AS from_game, lead(game_played) OVER in_order AS to_game,
             epoch_us(lead(session_start) OVER in_order) - epoch_us(session_start) AS micros,
             count(*) OVER (PARTITION BY game_played) AS of_game
      FROM play_sessions WINDOW in_order AS (PARTITION BY user_id ORDER BY session_start, session_id))
GROUP BY 1, 2
"""
