"""Rolling totals, trends and anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import timeseries
from playtally.plans import sql
from playtally.sources.dataset import Dataset, Location


def kpi_trends(spark: SparkSession, location: Location) -> DataFrame:
    """Return a gap-filled daily series of active users, revenue and rolling 7-day revenue."""
    return timeseries.kpi_trends(Dataset(spark, location).sessions)


KPI_TRENDS_SQL = f"""
SELECT c.day, count(DISTINCT user_id) FILTER (p.day = c.day) AS dau,
       {sql.total("p.revenue", "p.day = c.day")} AS revenue, {sql.total("p.revenue")} AS rolling_revenue
FROM {sql.SESSION_CALENDAR} c LEFT JOIN {sql.PLAYS} p ON p.day BETWEEN c.day - 6 AND c.day GROUP BY c.day
"""


def rolling_revenue(spark: SparkSession, location: Location) -> DataFrame:
    """Return the platform's rolling 7-day net revenue for every date."""
    return timeseries.rolling_revenue(Dataset(spark, location).sessions)


ROLLING_REVENUE_SQL = f"SELECT day, rolling_revenue FROM ({KPI_TRENDS_SQL})"


def rolling_user_purchases(spark: SparkSession, location: Location) -> DataFrame:
    """Return each buyer's rolling 7-day purchase total for every date from their first purchase to their last."""
    return timeseries.rolling_user_purchases(Dataset(spark, location).events)


ROLLING_USER_PURCHASES_SQL = f"""
SELECT c.user_id, c.day, {sql.total("amount")} AS rolling_amount
FROM (SELECT user_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
      FROM {sql.PURCHASES} GROUP BY user_id) c
LEFT JOIN {sql.PURCHASES} p ON p.user_id = c.user_id AND p.day BETWEEN c.day - 6 AND c.day GROUP BY 1, 2
"""


def revenue_anomalies(spark: SparkSession, location: Location) -> DataFrame:
    """Return days whose net revenue is at least three standard deviations from the mean."""
    return timeseries.revenue_anomalies(Dataset(spark, location).sessions)


REVENUE_ANOMALIES_SQL = f"""
SELECT *, avg(revenue) OVER ()::DOUBLE AS mean_revenue, stddev_pop(revenue) OVER () AS sigma,
       (revenue - mean_revenue) / sigma AS z_score
FROM (SELECT day, {sql.total("revenue")} AS revenue FROM {sql.PLAYS} GROUP BY day)
QUALIFY sigma > 0 AND abs(z_score) >= 3 - 1e-12
"""


def revenue_spikes(spark: SparkSession, location: Location) -> DataFrame:
    """Return days whose net revenue is at least three standard deviations above the mean."""
    return timeseries.revenue_anomalies(Dataset(spark, location).sessions, side="high")


REVENUE_SPIKES_SQL = f"FROM ({REVENUE_ANOMALIES_SQL}) WHERE z_score > 0"


def revenue_anomaly_drivers(spark: SparkSession, location: Location) -> DataFrame:
    """Return the contribution of each source, device, country and game to each daily revenue anomaly."""
    data = Dataset(spark, location)
    return timeseries.revenue_anomaly_drivers(data.players, data.sessions)


REVENUE_ANOMALY_DRIVERS_SQL = f"""
WITH segmented AS (
    SELECT day, revenue, unnest(['source', 'device', 'country', 'game_played']) AS dimension,
           unnest([source, device, country, game_played]) AS segment
    FROM {sql.PLAYS} LEFT JOIN players USING (user_id)),
cells AS (
    SELECT a.day, dimension, segment, a.revenue AS day_revenue, {sql.total("s.revenue", "s.day = a.day")} AS revenue,
           sum(s.revenue) AS total
    FROM ({REVENUE_ANOMALIES_SQL}) a, segmented s GROUP BY 1, 2, 3, 4)
SELECT day, dimension, segment, revenue, {sql.ratio("total", "n", 2)} AS usual_revenue,
       {sql.ratio("revenue * n - total", "n", 2)} AS excess,
       {sql.ratio("100 * (revenue * n - total)", "day_revenue * n - overall", 2)} AS pct_of_deviation
FROM cells, (SELECT count(DISTINCT day)::INT AS n, sum(revenue) AS overall FROM {sql.PLAYS})
"""


def revenue_anomalies_iterated(spark: SparkSession, location: Location) -> DataFrame:
    """Return each game's anomalous revenue days, repeating three-sigma clipping until no outliers remain."""
    return timeseries.revenue_anomalies_iterated(Dataset(spark, location).sessions)


REVENUE_ANOMALIES_ITERATED_SQL = f"""
WITH RECURSIVE passes AS (
    SELECT game_played, day, {sql.total("revenue")} AS revenue, 0 AS round_no, 0::DOUBLE AS z_score
    FROM {sql.PLAYS} GROUP BY 1, 2
    UNION ALL
    SELECT game_played, day, revenue, round_no + 1,
           (revenue - avg(revenue) OVER game) / nullif(stddev_pop(revenue) OVER game, 0)
    FROM (FROM passes QUALIFY round_no = 0 OR max(abs(z_score)) OVER (PARTITION BY game_played) >= 3 - 1e-12)
    WHERE abs(z_score) < 3 - 1e-12
    WINDOW game AS (PARTITION BY game_played))
FROM passes WHERE abs(z_score) >= 3 - 1e-12
"""
