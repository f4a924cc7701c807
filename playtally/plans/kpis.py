"""KPI queries for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import kpis
from playtally.plans import sql
from playtally.sources.dataset import Dataset

_PLAYER_FACTS = f"players JOIN (FROM {sql.PLAYS} UNION ALL BY NAME FROM {sql.PURCHASES}) USING (user_id)"
_ACTIVE_USERS = "count(DISTINCT user_id) FILTER (session_id IS NOT NULL)"
_PAYERS = "count(DISTINCT user_id) FILTER (event_id IS NOT NULL)"


def daily_kpis(spark: SparkSession, location: str) -> DataFrame:
    """Return active users, purchases, deposits, net revenue and ARPDAU per day."""
    dataset = Dataset(spark, location)
    return kpis.daily_kpis(dataset.sessions, dataset.events).orderBy("day")


DAILY_KPIS_SQL = sql.daily_kpis("play_sessions", "money_events")


def daily_cash_flow(spark: SparkSession, location: str) -> DataFrame:
    """Return daily deposits, purchases, bonuses, withdrawals, net cash and the running player balance."""
    return kpis.daily_cash_flow(Dataset(spark, location).events)


DAILY_CASH_FLOW_SQL = f"""
SELECT *, (deposits_sum - redeems_sum)::DECIMAL(22, 2) AS net_cash,
       sum(deposits_sum + bonuses_sum - purchases_sum - redeems_sum) OVER (ORDER BY day)::DECIMAL(22, 2)
           AS player_balance
FROM (SELECT day, {sql.SUMS_BY_TYPE} FROM {sql.calendar(sql.EVENTS)} LEFT JOIN {sql.EVENTS} USING (day) GROUP BY day)
"""


def country_kpis(spark: SparkSession, location: str) -> DataFrame:
    """Return average daily active users, ARPDAU and payer conversion per country."""
    dataset = Dataset(spark, location)
    return kpis.country_kpis(dataset.players, dataset.sessions, dataset.events)


COUNTRY_KPIS_SQL = f"""
SELECT country, avg(dau) AS avg_dau, sum(spend)::DOUBLE / sum(dau) AS arpdau,
       sum(payers) / sum(dau) AS payer_conversion
FROM (SELECT country, day, {_ACTIVE_USERS} AS dau, {_PAYERS} AS payers, {sql.total("amount")} AS spend
      FROM {_PLAYER_FACTS} GROUP BY 1, 2)
WHERE dau > 0 GROUP BY country
"""


def segment_kpis(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly activity and revenue for every combination of country, source and device, with subtotals."""
    dataset = Dataset(spark, location)
    return kpis.segment_kpis(dataset.players, dataset.sessions, dataset.events)


SEGMENT_KPIS_SQL = f"""
SELECT month, country, source, device, {_ACTIVE_USERS} AS mau, {sql.total("revenue")} AS revenue,
       {_PAYERS} AS payers, {sql.total("amount")} AS purchase_amount,
       {sql.ratio("sum(amount)", _PAYERS, 5)} AS arppu
FROM {_PLAYER_FACTS} GROUP BY month, CUBE (country, source, device)
"""
