"""Per-player RFM (recency, frequency, monetary) scores and lifetime summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import segments
from playtally.plans import sql
from playtally.sources.dataset import Dataset, Location

# As-of date for the standard reports. Pinning it keeps their scores reproducible.
REPORTING_DATE = date(2025, 11, 26)


def rfm_scores(
    spark: SparkSession, location: Location, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each player's RFM quintile scores, ranking null frequency and monetary values highest."""
    data = Dataset(spark, location)
    scores = segments.rfm_scores(data.players, data.sessions, data.events, as_of)
    return scores.drop("recency_days", "frequency", "monetary")


_RFM_METRICS = f"""
(SELECT user_id, recency_days, frequency, monetary FROM players
 LEFT JOIN (SELECT user_id, (DATE '{REPORTING_DATE}' - max(session_end)::DATE)::INT AS recency_days,
                   nullif(count(*) FILTER (DATE '{REPORTING_DATE}' - day <= 30), 0) AS frequency
            FROM {sql.PLAYS} GROUP BY 1) USING (user_id)
 LEFT JOIN (SELECT user_id, {sql.total("amount")} AS monetary FROM {sql.PURCHASES}
            WHERE DATE '{REPORTING_DATE}' - day <= 30 GROUP BY 1) USING (user_id))
"""
_QUINTILES = """
ntile(5) OVER (ORDER BY -recency_days NULLS FIRST, user_id)::INT AS r_score,
ntile(5) OVER (ORDER BY frequency NULLS LAST, user_id)::INT AS f_score,
ntile(5) OVER (ORDER BY monetary NULLS LAST, user_id)::INT AS m_score,
concat(r_score, f_score, m_score) AS rfm_score
"""
RFM_SCORES_SQL = f"SELECT user_id, {_QUINTILES} FROM {_RFM_METRICS}"


def rfm_scores_inactive_lowest(
    spark: SparkSession, location: Location, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return RFM metrics and quintile scores for targeting, treating missing activity as zero."""
    data = Dataset(spark, location)
    return segments.rfm_scores(
        data.players, data.sessions, data.events, as_of, inactive_lowest=True
    )


RFM_SCORES_INACTIVE_LOWEST_SQL = f"""
SELECT *, {_QUINTILES}
FROM (SELECT * REPLACE (coalesce(frequency, 0) AS frequency, coalesce(monetary, 0) AS monetary) FROM {_RFM_METRICS})
"""


def approx_rfm_scores(
    spark: SparkSession, location: Location, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return RFM scores based on approximate quintile boundaries; ties get the same score."""
    data = Dataset(spark, location)
    return segments.approx_rfm_scores(data.players, data.sessions, data.events, as_of)


def player_summary(spark: SparkSession, location: Location) -> DataFrame:
    """Return each player's lifetime activity, most played game, amounts by event type and churn status."""
    data = Dataset(spark, location)
    return segments.player_summary(data.players, data.sessions, data.events)


PLAYER_SUMMARY_SQL = f"""
WITH facts AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, game_played) AS plays FROM {sql.PLAYS}
    UNION ALL BY NAME FROM money_events)
SELECT user_id, country, source, device, count(session_id) AS sessions, count(DISTINCT day) AS active_days,
       max(day) AS last_session, first(game_played ORDER BY plays DESC NULLS LAST, game_played) AS top_game,
       {sql.total("revenue")} AS revenue,
       {sql.SUMS_BY_TYPE},
       {sql.LAST_SESSION_DAY} - max(day) > 14 AS churned
FROM players LEFT JOIN facts USING (user_id) GROUP BY 1, 2, 3, 4
"""
