"""Report suites, each run as a single restartable job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.jobs import reporting
from playtally.operators.activity import events_by_user_day, sessions_by_user_day
from playtally.operators.bootstrap import ITERATIONS
from playtally.operators.engagement import daily_activity
from playtally.operators.funnels import funnel_steps
from playtally.operators.monetization import with_first_deposit
from playtally.plans import (
    cohorts,
    engagement,
    experiments,
    funnels,
    monetization,
    profiling,
    segments,
    timeseries,
)
from playtally.plans.catalog import Plan, get_reference_sql
from playtally.plans.storage import SCAN_TABLE_SQL
from playtally.schemas import DEPOSIT, EVENTS, PLAYERS, PURCHASE, SESSIONS
from playtally.sources.dataset import Dataset
from playtally.storage.scratch import scratch_folder

# Reports in a suite are submitted in this order, so the slowest are listed first.
BASIC_REPORTS = (
    engagement.dau,
    engagement.mau,
    engagement.stickiness,
    engagement.avg_session_minutes,
    engagement.daily_event_counts,
    monetization.recent_spenders,
    monetization.paying_users,
    monetization.top_games,
    engagement.daily_registrations,
    engagement.top_countries,
)
COHORT_REPORTS = (
    segments.rfm_scores,
    funnels.activation_funnel,
    timeseries.rolling_user_purchases,
    cohorts.cohort_retention,
    monetization.payer_conversion,
    monetization.arpdau,
    monetization.first_deposit,
    monetization.deposit_conversion,
    monetization.arppu,
    timeseries.rolling_revenue,
)
ADVANCED_REPORTS = (
    monetization.revenue_mix,
    cohorts.cohort_ltv,
    engagement.churned_users,
    timeseries.revenue_anomalies,
)


class _Summaries(NamedTuple):
    """DataFrames that replace the three source tables in a suite, plus reused intermediate results in `further`."""

    players: DataFrame
    sessions: DataFrame
    events: DataFrame
    further: Sequence[DataFrame] = ()


def _summaries(data: Dataset) -> _Summaries:
    return _Summaries(
        data.players,
        sessions_by_user_day(data.sessions),
        events_by_user_day(data.events),
    )


def _cohort_summaries(data: Dataset) -> _Summaries:
    """Build the shared inputs for the cohort reports.

    Spark does not push filters or column pruning below a cache, so unused rows and columns are dropped here.
    First deposits are shared by two reports, and the funnel steps are scanned twice to compute exact medians.
    """
    players = data.players.select("user_id", "registration_date", "source")
    sessions = sessions_by_user_day(data.sessions, by_game=False)
    events = events_by_user_day(data.events).filter(
        F.col("event_type").isin(DEPOSIT, PURCHASE)
    )
    steps = funnel_steps(
        players.select("user_id", "registration_date"), sessions, events
    )
    return _Summaries(
        players, sessions, events, [players, with_first_deposit(players, events), steps]
    )


def _run_reports(
    spark: SparkSession,
    location: str,
    output: str | None,
    plans: Sequence[Plan],
    build_inputs: Callable[[Dataset], _Summaries] = _summaries,
) -> DataFrame:
    """Run the reports on one shared aggregate of each fact table.

    `avg_session_minutes` reads the raw sessions because the aggregate does not retain session durations.
    """
    data = Dataset(spark, location)
    players, sessions, events, intermediate_dfs = build_inputs(data)
    aggregated = data.with_tables(
        {PLAYERS: players, SESSIONS: sessions, EVENTS: events}
    )
    builders = {
        plan.__name__: partial(
            plan, spark, data if plan is engagement.avg_session_minutes else aggregated
        )
        for plan in plans
    }
    shared_dfs = [sessions, events, daily_activity(sessions), *intermediate_dfs]
    return reporting.run_reports(
        data, builders, output or scratch_folder(spark, "reports"), shared_dfs
    )


def _row_counts_sql(plans: Sequence[Plan]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{plan.__name__}' AS report, count(*) AS row_count FROM ({get_reference_sql(plan)})"
        for plan in plans
    )


def basic_reports_run(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the ten basic activity and payment reports, and return their row counts."""
    return _run_reports(spark, location, output, BASIC_REPORTS)


BASIC_REPORTS_RUN_SQL = _row_counts_sql(BASIC_REPORTS)


def cohort_reports_run(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the ten conversion, cohort, funnel and rolling reports, and return their row counts."""
    return _run_reports(spark, location, output, COHORT_REPORTS, _cohort_summaries)


COHORT_REPORTS_RUN_SQL = _row_counts_sql(COHORT_REPORTS)


def advanced_reports_run(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the anomaly, revenue mix, lifetime value and churn reports, and return their row counts."""
    return _run_reports(spark, location, output, ADVANCED_REPORTS)


ADVANCED_REPORTS_RUN_SQL = _row_counts_sql(ADVANCED_REPORTS)


def profile_dataset(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write a profile of the stored tables, and return each column's type, null count and statistics."""
    return reporting.profile_dataset(
        Dataset(spark, location), output or scratch_folder(spark, "profile")
    )


PROFILE_DATASET_SQL = f"""
SELECT table_name, column_name, data_type, s.value_count, row_count - s.value_count AS missing,
       d.* EXCLUDE (table_name, column_name, value_count)
FROM ({profiling.SCHEMA_REPORT_SQL}) s JOIN ({SCAN_TABLE_SQL}) USING (table_name)
LEFT JOIN ({profiling.DESCRIBE_COLUMN_SQL}) d USING (table_name, column_name)
"""


def ab_readout(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Write the full evaluation of every A/B test, and return one summary row per test."""
    return reporting.ab_readout(
        Dataset(spark, location), output or scratch_folder(spark, "readout"), iterations
    )


AB_READOUT_SQL = f"""
WITH guardrails AS ({experiments.AB_GUARDRAILS_SQL})
SELECT test_name, s.n_a, s.n_b, s.p_value AS srm_p_value, mean_a, mean_b, uplift_pct, w.p_value,
       r.value_a AS retention_a, r.value_b AS retention_b, m.value_a AS minutes_a, m.value_b AS minutes_b
FROM ({experiments.AB_SRM_SQL}) s
JOIN ({experiments.AB_UPLIFT_SQL}) u USING (test_name)
JOIN ({experiments.AB_TTEST_SQL}) w USING (test_name)
JOIN (FROM guardrails WHERE metric = 'retention_d7') r USING (test_name)
JOIN (FROM guardrails WHERE metric = 'session_minutes') m USING (test_name)
"""
