"""Conversion funnel queries: registration to first session to first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.dates import month_of
from playtally.operators import funnels
from playtally.plans import sql
from playtally.sources.dataset import Dataset, Location

_FIRST_STEPS = f"""
(SELECT *, (SELECT min(session_start) FROM play_sessions WHERE user_id = p.user_id) AS played,
        (SELECT min(event_time) FROM {sql.PURCHASES} WHERE user_id = p.user_id) AS bought
 FROM players p)
"""
_STEP_COUNTS = f"""
count(*) AS registered, count(played) AS with_session, count(bought) AS with_purchase,
{sql.ratio("100 * count(played)", "count(*)", 2)} AS pct_to_session,
{sql.ratio("100 * count(bought)", "count(played)", 2)} AS pct_to_purchase
"""


def _median_minutes_sql(start_col: str, end_col: str) -> str:
    median_micros = f"quantile_cont((epoch_us({end_col}) - epoch_us({start_col}))::DECIMAL(30, 1), 0.5)"
    return sql.ratio(median_micros, "60000000::BIGINT", 2)


_STEP_MEDIANS = f"""
{_median_minutes_sql("registration_date", "played")} AS median_minutes_to_session,
{_median_minutes_sql("played", "bought")} AS median_minutes_to_purchase
"""


def activation_funnel(spark: SparkSession, location: Location) -> DataFrame:
    """Return one row with each step's conversion percentage and median time, without enforcing step order."""
    dataset = Dataset(spark, location)
    funnel = funnels.activation_funnel(
        dataset.players, dataset.sessions, dataset.events
    )
    return funnel.select(
        "median_minutes_to_session",
        "pct_to_session",
        "median_minutes_to_purchase",
        "pct_to_purchase",
    )


ACTIVATION_FUNNEL_SQL = f"""
SELECT median_minutes_to_session, pct_to_session, median_minutes_to_purchase, pct_to_purchase
FROM (SELECT {_STEP_COUNTS}, {_STEP_MEDIANS} FROM {_FIRST_STEPS})
"""


def activation_funnel_ordered(spark: SparkSession, location: Location) -> DataFrame:
    """Return the funnel per registration month, counting a step only if it follows the previous one."""
    dataset = Dataset(spark, location)
    players = dataset.players.withColumn("cohort_month", month_of("registration_date"))
    return funnels.activation_funnel(
        players, dataset.sessions, dataset.events, by=["cohort_month"], ordered=True
    )


ACTIVATION_FUNNEL_ORDERED_SQL = f"""
WITH second_step AS (
    SELECT *, (SELECT min(session_start) FROM {sql.PLAYS}
               WHERE user_id = p.user_id AND day >= p.registration_date) AS played
    FROM players p),
third_step AS (
    SELECT *, (SELECT min(event_time) FROM {sql.PURCHASES}
               WHERE user_id = p.user_id AND event_time >= p.played) AS bought
    FROM second_step p)
SELECT date_trunc('month', registration_date)::DATE AS cohort_month, {_STEP_COUNTS}, {_STEP_MEDIANS}
FROM third_step GROUP BY 1
"""


def funnel_by_source(spark: SparkSession, location: Location) -> DataFrame:
    """Return conversion from registration to session to purchase per acquisition source."""
    dataset = Dataset(spark, location)
    return funnels.funnel_by_source(dataset.players, dataset.sessions, dataset.events)


FUNNEL_BY_SOURCE_SQL = (
    f"SELECT source, {_STEP_COUNTS} FROM {_FIRST_STEPS} GROUP BY source"
)


def user_milestones(spark: SparkSession, location: Location) -> DataFrame:
    """Return each player's first session date, first purchase date and days to first purchase."""
    dataset = Dataset(spark, location)
    return funnels.user_milestones(dataset.players, dataset.sessions, dataset.events)


USER_MILESTONES_SQL = f"""
SELECT user_id, played::DATE AS first_session_date, bought::DATE AS first_purchase_date,
       (bought::DATE - registration_date)::INT AS days_to_first_purchase
FROM {_FIRST_STEPS}
"""
