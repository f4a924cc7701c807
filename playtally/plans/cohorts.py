"""Retention and lifetime value by registration cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import cohorts
from playtally.plans import sql
from playtally.sources.dataset import Dataset, Location
from playtally.storage.scratch import materialize


def cohort_retention(spark: SparkSession, location: Location) -> DataFrame:
    """Return day-1, day-7 and day-30 retention for each daily cohort."""
    dataset = Dataset(spark, location)
    return cohorts.cohort_retention(dataset.players, dataset.sessions).drop(
        "cohort_size"
    )


def _retention_rate_sql(day: int) -> str:
    retained_users = f"count(DISTINCT user_id) FILTER (day - registration_date = {day})"
    return sql.ratio(retained_users, "count(DISTINCT user_id)", 2)


COHORT_RETENTION_SQL = f"""
SELECT registration_date, {_retention_rate_sql(1)} AS d1, {_retention_rate_sql(7)} AS d7, {_retention_rate_sql(30)} AS d30
FROM players LEFT JOIN {sql.PLAYS} USING (user_id) GROUP BY registration_date
"""


def cohort_retention_mature(spark: SparkSession, location: Location) -> DataFrame:
    """Return daily cohort retention, with null instead of 0 for days not yet observed."""
    dataset = Dataset(spark, location)
    return cohorts.cohort_retention(
        dataset.players, dataset.sessions, mask_immature=True
    )


COHORT_RETENTION_MATURE_SQL = f"""
SELECT registration_date, cohort_size, CASE WHEN seen >= 1 THEN d1 END AS d1,
       CASE WHEN seen >= 7 THEN d7 END AS d7, CASE WHEN seen >= 30 THEN d30 END AS d30
FROM ({COHORT_RETENTION_SQL})
JOIN (SELECT registration_date, count(*) AS cohort_size, {sql.LAST_SESSION_DAY} - registration_date AS seen
      FROM players GROUP BY 1) USING (registration_date)
"""


def weekly_retention(spark: SparkSession, location: Location) -> DataFrame:
    """Return retention by registration week and weeks since registration, one row per heatmap cell."""
    dataset = Dataset(spark, location)
    return cohorts.weekly_retention(dataset.players, dataset.sessions)


_WEEKLY_COHORTS = "(SELECT *, date_trunc('week', registration_date)::DATE AS cohort_week FROM players)"
WEEKLY_RETENTION_SQL = f"""
SELECT cohort_week, ((day - registration_date) // 7)::INT AS life_week, cohort_size,
       count(DISTINCT user_id) AS active_users,
       {sql.ratio("count(DISTINCT user_id)", "cohort_size", 5)} AS retention
FROM (SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size FROM {_WEEKLY_COHORTS})
JOIN {sql.PLAYS} USING (user_id) WHERE day >= registration_date GROUP BY 1, 2, 3
"""


def weekly_retention_matrix(spark: SparkSession, location: Location) -> DataFrame:
    """Pivot retention for a heatmap: one row per registration week, one column per week since registration."""
    return cohorts.retention_matrix(
        materialize(weekly_retention(spark, location), "retention-cells")
    )


def cohort_ltv(spark: SparkSession, location: Location) -> DataFrame:
    """Return each daily cohort's 30-day purchase amount per paying user."""
    dataset = Dataset(spark, location)
    return cohorts.cohort_ltv(dataset.players, dataset.events)


COHORT_LTV_SQL = f"""
SELECT registration_date, {sql.total("amount")} AS purchase_amount, count(DISTINCT user_id) AS users,
       {sql.ratio("sum(amount)", "count(DISTINCT user_id)", 2)} AS ltv
FROM players JOIN {sql.PURCHASES} USING (user_id) WHERE day - registration_date < 30 GROUP BY 1
"""


def cohort_ltv_per_user(spark: SparkSession, location: Location) -> DataFrame:
    """Return each daily cohort's 30-day purchase amount per registered user (LTV per install)."""
    dataset = Dataset(spark, location)
    return cohorts.cohort_ltv(dataset.players, dataset.events, per="user")


COHORT_LTV_PER_USER_SQL = f"""
SELECT *, {sql.ratio("purchase_amount", "users", 2)} AS ltv
FROM (SELECT registration_date, {sql.total("amount", "day - registration_date < 30")} AS purchase_amount,
             count(DISTINCT user_id) AS users
      FROM players LEFT JOIN {sql.PURCHASES} USING (user_id) GROUP BY 1)
"""


def cohort_ltv_curve(spark: SparkSession, location: Location) -> DataFrame:
    """Return LTV per user at horizons of 7 to 90 days, by registration week and acquisition source."""
    dataset = Dataset(spark, location)
    return cohorts.cohort_ltv_curve(dataset.players, dataset.events)


COHORT_LTV_CURVE_SQL = f"""
SELECT *, {sql.ratio("purchase_amount", "users", 2)} AS ltv
FROM (SELECT cohort_week, source, horizon_days, count(DISTINCT user_id) AS users,
             count(DISTINCT user_id) FILTER (day - registration_date < horizon_days) AS payers,
             {sql.total("amount", "day - registration_date < horizon_days")} AS purchase_amount
      FROM (SELECT *, unnest([7, 14, 30, 60, 90]) AS horizon_days FROM {_WEEKLY_COHORTS})
      LEFT JOIN {sql.PURCHASES} USING (user_id)
      WHERE registration_date + horizon_days - 1 <= {sql.LAST_EVENT_DAY} GROUP BY 1, 2, 3)
"""


def retention_curve_fit(spark: SparkSession, location: Location) -> DataFrame:
    """Fit a power-law retention curve per acquisition source and project it to day 90."""
    dataset = Dataset(spark, location)
    return cohorts.retention_curve_fit(dataset.players, dataset.sessions)


RETENTION_CURVE_FIT_SQL = f"""
WITH curve AS (
    SELECT source, ln(n) AS x, ln(nullif(count(came), 0) / count(*)) AS y
    FROM (SELECT *, registration_date + n::INT AS day FROM players, range(1, 31) days(n))
    LEFT JOIN (SELECT DISTINCT user_id, day, true AS came FROM {sql.PLAYS}) USING (user_id, day)
    WHERE day <= {sql.LAST_SESSION_DAY} GROUP BY source, n),
fits AS (
    SELECT source, count(y)::INT AS points, regr_intercept(y, x) AS a, regr_slope(y, x) AS b
    FROM curve GROUP BY source HAVING points >= 3)
SELECT source, points, if(abs(a) < 1e-9, 0, a) AS intercept, if(abs(b) < 1e-9, 0, b) AS slope,
       exp(intercept + slope * ln(90)) AS projected_d90
FROM fits
"""
