"""Monetization queries: payers, conversion and revenue per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import monetization
from playtally.plans import sql
from playtally.plans.engagement import DAU_SQL
from playtally.sources.dataset import Dataset, Location


def top_games(spark: SparkSession, location: Location) -> DataFrame:
    """Return the five games with the highest net revenue."""
    return monetization.top_games(Dataset(spark, location).sessions)


TOP_GAMES_SQL = f"""
SELECT game_played, {sql.total("revenue")} AS revenue FROM play_sessions GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5
"""


def paying_users(spark: SparkSession, location: Location) -> DataFrame:
    """Count the distinct users with at least one deposit or purchase."""
    return monetization.paying_users(Dataset(spark, location).events)


PAYING_USERS_SQL = """
SELECT count(DISTINCT user_id) FILTER (event_type IN ('deposit', 'purchase')) AS payers FROM money_events
"""


def recent_spenders(spark: SparkSession, location: Location) -> DataFrame:
    """Return users whose purchases total at least 100 over the last eight days of data."""
    return monetization.recent_spenders(Dataset(spark, location).events)


RECENT_SPENDERS_SQL = f"""
SELECT user_id, {sql.total("p.amount")} AS amount FROM {sql.PURCHASES} p
WHERE {sql.LAST_EVENT_DAY} - day <= 7 GROUP BY user_id HAVING sum(p.amount) >= 100
"""


def recent_spenders_strict(spark: SparkSession, location: Location) -> DataFrame:
    """Return users whose purchases total more than 100 over the last seven days of data."""
    return monetization.recent_spenders(
        Dataset(spark, location).events, lookback_days=6, strict=True
    )


RECENT_SPENDERS_STRICT_SQL = f"""
SELECT user_id, {sql.total("p.amount")} AS amount FROM {sql.PURCHASES} p
WHERE {sql.LAST_EVENT_DAY} - day < 7 GROUP BY user_id HAVING sum(p.amount) > 100
"""


def first_deposit(spark: SparkSession, location: Location) -> DataFrame:
    """Return each player's first deposit date and the days from registration to that deposit."""
    dataset = Dataset(spark, location)
    return monetization.first_deposit(dataset.players, dataset.events)


FIRST_DEPOSIT_SQL = f"""
SELECT user_id, registration_date, min(day) FILTER (event_type = 'deposit') AS first_deposit_date,
       (first_deposit_date - registration_date)::INT AS days_to_deposit
FROM players LEFT JOIN {sql.EVENTS} USING (user_id) GROUP BY 1, 2
"""


def deposit_conversion(spark: SparkSession, location: Location) -> DataFrame:
    """Return the share of players who deposit within seven days, per acquisition source."""
    dataset = Dataset(spark, location)
    return monetization.deposit_conversion(dataset.players, dataset.events)


DEPOSIT_CONVERSION_SQL = f"""
SELECT *, {sql.ratio("converted", "users", 5)} AS conversion
FROM (SELECT source, count(*) AS users, nullif(count(*) FILTER (days_to_deposit < 7), 0) AS converted
      FROM players JOIN ({FIRST_DEPOSIT_SQL}) USING (user_id) GROUP BY source)
"""


def time_to_deposit(spark: SparkSession, location: Location) -> DataFrame:
    """Return each source's Kaplan-Meier deposit conversion by days since registration, allowing for censoring."""
    dataset = Dataset(spark, location)
    return monetization.time_to_deposit(dataset.players, dataset.events)


TIME_TO_DEPOSIT_SQL = f"""
WITH lives AS (
    SELECT source, days_to_deposit IS NOT NULL AS deposited,
           if(deposited, greatest(days_to_deposit, 0), {sql.LAST_EVENT_DAY} - registration_date)::INT AS life_day
    FROM players JOIN ({FIRST_DEPOSIT_SQL}) USING (user_id, registration_date))
SELECT *, 1 - product(1 - first_deposits / at_risk) OVER (PARTITION BY source ORDER BY life_day) AS conversion
FROM (SELECT source, d.life_day, count(*) AS at_risk,
             count(*) FILTER (deposited AND l.life_day = d.life_day) AS first_deposits
      FROM (SELECT DISTINCT source, life_day FROM lives WHERE deposited) d JOIN lives l USING (source)
      WHERE l.life_day >= d.life_day GROUP BY 1, 2)
"""


def payer_conversion(spark: SparkSession, location: Location) -> DataFrame:
    """Return the daily ratio of purchasers to active users."""
    dataset = Dataset(spark, location)
    return monetization.payer_conversion(dataset.sessions, dataset.events)


PAYER_CONVERSION_SQL = f"""
SELECT day, dau, nullif(count(DISTINCT user_id), 0) AS payers,
       {sql.ratio("count(DISTINCT user_id)", "dau", 5)} AS conversion
FROM ({DAU_SQL}) LEFT JOIN {sql.PURCHASES} USING (day) GROUP BY day, dau
"""


def payer_conversion_active(spark: SparkSession, location: Location) -> DataFrame:
    """Return the share of each day's active users who also purchased that day."""
    dataset = Dataset(spark, location)
    return monetization.payer_conversion(
        dataset.sessions, dataset.events, active_only=True
    )


PAYER_CONVERSION_ACTIVE_SQL = f"""
SELECT day, count(*) AS dau, count(paid) AS payers, {sql.ratio("count(paid)", "count(*)", 5)} AS conversion
FROM (SELECT DISTINCT day, user_id FROM {sql.PLAYS})
LEFT JOIN (SELECT DISTINCT day, user_id, true AS paid FROM {sql.PURCHASES}) USING (day, user_id) GROUP BY day
"""


def arppu(spark: SparkSession, location: Location) -> DataFrame:
    """Return the monthly purchase amount per paying user (ARPPU)."""
    return monetization.arppu(Dataset(spark, location).events)


_PAYER_METRICS = f"""
count(DISTINCT user_id) AS payers, {sql.total("amount")} AS purchase_amount,
{sql.ratio("sum(amount)", "count(DISTINCT user_id)", 5)} AS arppu
"""
ARPPU_SQL = f"SELECT month, {_PAYER_METRICS} FROM {sql.PURCHASES} GROUP BY month"


def arpdau(spark: SparkSession, location: Location) -> DataFrame:
    """Return the daily purchase amount per active user (ARPDAU)."""
    dataset = Dataset(spark, location)
    return monetization.arpdau(dataset.sessions, dataset.events)


ARPDAU_SQL = f"""
SELECT day, sum(amount)::DECIMAL(22, 2) AS purchase_amount, dau, {sql.ratio("sum(amount)", "dau", 2)} AS arpdau
FROM ({DAU_SQL}) LEFT JOIN {sql.PURCHASES} USING (day) GROUP BY day, dau
"""


def revenue_mix(spark: SparkSession, location: Location) -> DataFrame:
    """Return net revenue by source and device, with each segment's monthly and overall share."""
    dataset = Dataset(spark, location)
    return monetization.revenue_mix(dataset.players, dataset.sessions)


REVENUE_MIX_SQL = f"""
WITH cells AS (
    SELECT source, device, month, {sql.total("revenue")} AS revenue
    FROM {sql.PLAYS} LEFT JOIN players USING (user_id) GROUP BY 1, 2, 3),
totals AS (
    SELECT *, (SELECT sum(revenue) FROM cells) AS overall,
           (SELECT sum(revenue) FROM cells WHERE month = c.month) AS of_month,
           (SELECT sum(revenue) FROM cells WHERE source = c.source AND device = c.device) AS of_segment
    FROM cells c)
SELECT source, device, month, revenue, {sql.ratio("100 * revenue", "of_month", 2)} AS pct_of_month,
       {sql.ratio("100 * of_segment", "overall", 2)} AS pct_of_total
FROM totals
"""


def spend_concentration(spark: SparkSession, location: Location) -> DataFrame:
    """Return each purchaser decile's share of total spend."""
    return monetization.spend_concentration(Dataset(spark, location).events)


SPEND_CONCENTRATION_SQL = f"""
SELECT tier, count(*) AS payers, min(spend) AS lowest_spend, {sql.total("spend")} AS purchase_amount,
       {sql.ratio("100 * sum(spend)", "overall", 2)} AS pct_of_total
FROM (SELECT spend, ntile(10) OVER (ORDER BY spend DESC, user_id)::INT AS tier, sum(spend) OVER () AS overall
      FROM (SELECT user_id, {sql.total("amount")} AS spend FROM {sql.PURCHASES} GROUP BY user_id))
GROUP BY tier, overall
"""


def purchases_by_game(spark: SparkSession, location: Location) -> DataFrame:
    """Attribute purchases to the game being played, and return totals and ARPPU per game."""
    dataset = Dataset(spark, location)
    return monetization.purchases_by_game(dataset.sessions, dataset.events)


PURCHASES_BY_GAME_SQL = f"""
WITH starts AS (
    FROM play_sessions QUALIFY session_id = max(session_id) OVER (PARTITION BY user_id, session_start)),
attributed AS (
    SELECT p.user_id, amount, CASE WHEN session_end >= event_time THEN game_played END AS game_played
    FROM {sql.PURCHASES} p ASOF LEFT JOIN starts s ON p.user_id = s.user_id AND event_time >= session_start)
SELECT game_played, count(*) AS purchases, {_PAYER_METRICS} FROM attributed GROUP BY game_played
"""
