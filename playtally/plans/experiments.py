"""A/B test queries: sample ratio mismatch, purchase uplift, statistical significance and guardrails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import bootstrap, experiments
from playtally.plans import sql
from playtally.sources.dataset import Dataset

_ASSIGNMENTS = """
(SELECT *, count(*) OVER (PARTITION BY test_name, user_id) = 1 AS clear
 FROM (SELECT DISTINCT * FROM ab_assignments))
"""
PARTICIPANTS = f"(SELECT * EXCLUDE (clear) FROM {_ASSIGNMENTS} WHERE clear AND test_group IN ('A', 'B'))"


def _welch_test_sql(relation: str, value_expr: str, group_by: str) -> str:
    moments = ", ".join(
        f"{aggregate}({value_expr}) FILTER (test_group = '{group}') AS {name}_{arm}"
        for name, aggregate in (("n", "count"), ("mean", "avg"), ("var", "var_samp"))
        for arm, group in experiments.ARMS.items()
    )
    return f"""
    (SELECT *, {sql.p_value(f"2 * {sql.t_tail('t', 'df')}")} AS p_value
     FROM (SELECT *, mean_b - mean_a AS diff, 100 * diff / nullif(mean_a, 0) AS uplift_pct,
                  var_a / n_a AS a, var_b / n_b AS b, nullif(sqrt(a + b), 0) AS std_error, diff / std_error AS t,
                  pow(std_error, 4) / nullif(a * a / (n_a - 1) + b * b / (n_b - 1), 0) AS df
           FROM (SELECT {group_by}, {moments} FROM {relation} GROUP BY {group_by})))
    """


def ab_srm(spark: SparkSession, location: str) -> DataFrame:
    """Check each test for a sample ratio mismatch (SRM) against an even split."""
    return experiments.ab_srm(Dataset(spark, location).assignments)


AB_SRM_SQL = f"""
SELECT *, {sql.p_value(f"2 * {sql.normal_tail('sqrt(chi2)')}")} AS p_value
FROM (SELECT test_name, count(*) FILTER (clear AND test_group = 'A') AS n_a,
             count(*) FILTER (clear AND test_group = 'B') AS n_b, count(*) FILTER (clear) - n_a - n_b AS n_other,
             count(DISTINCT user_id) FILTER (NOT clear) AS n_conflicting,
             pow(n_a - n_b, 2) / nullif(n_a + n_b, 0) AS chi2
      FROM {_ASSIGNMENTS} GROUP BY test_name)
"""


def ab_user_metric(spark: SparkSession, location: str) -> DataFrame:
    """Sum each participant's purchases over the 14 days from their own test start date."""
    dataset = Dataset(spark, location)
    return experiments.ab_user_metric(dataset.assignments, dataset.events)


_SPEND = f"""
(SELECT test_name, user_id, test_group, {sql.total("amount", "day - test_start_date BETWEEN 0 AND 13")} AS metric,
        {sql.total("amount", "test_start_date - day BETWEEN 1 AND 14")} AS prior
 FROM {PARTICIPANTS} LEFT JOIN {sql.PURCHASES} USING (user_id) GROUP BY 1, 2, 3)
"""
AB_USER_METRIC_SQL = f"SELECT * EXCLUDE (prior) FROM {_SPEND}"


def ab_uplift(spark: SparkSession, location: str) -> DataFrame:
    """Return each test's mean and median 14-day spend per arm, with the mean difference and percent uplift."""
    return experiments.ab_uplift(ab_user_metric(spark, location))


AB_UPLIFT_SQL = f"""
SELECT test_name, n_a, n_b, mean_a, mean_b, median_a, median_b, diff, uplift_pct
FROM {_welch_test_sql(_SPEND, "metric", "test_name")}
JOIN (SELECT test_name, median(metric::DOUBLE) FILTER (test_group = 'A') AS median_a,
             median(metric::DOUBLE) FILTER (test_group = 'B') AS median_b
      FROM {_SPEND} GROUP BY test_name) USING (test_name)
"""


def ab_ttest(spark: SparkSession, location: str) -> DataFrame:
    """Run Welch's t-test on mean 14-day spend for each A/B test."""
    return experiments.ab_ttest(ab_user_metric(spark, location))


AB_TTEST_SQL = f"""
SELECT test_name, n_a, n_b, diff, std_error, t, df, p_value FROM {_welch_test_sql(_SPEND, "metric", "test_name")}
"""


def ab_sensitivity(spark: SparkSession, location: str) -> DataFrame:
    """Return each test's minimum detectable effect and the sample size needed to detect a 5% uplift."""
    return experiments.ab_sensitivity(ab_user_metric(spark, location))


# The factor is the sum of the normal quantiles at 97.5% (two-sided alpha of 0.05) and 80% (power).
AB_SENSITIVITY_SQL = f"""
SELECT test_name, n_a + n_b AS users, 2.8015852181129683 * std_error AS detectable_diff,
       100 * detectable_diff / nullif(abs(mean_a), 0) AS detectable_uplift_pct,
       ceil(users * pow(detectable_uplift_pct / 5, 2))::BIGINT AS users_needed
FROM {_welch_test_sql(_SPEND, "metric", "test_name")}
"""


def ab_bootstrap(
    spark: SparkSession, location: str, iterations: int = bootstrap.ITERATIONS
) -> DataFrame:
    """Return a 95% bootstrap confidence interval and p-value for each test's percent uplift."""
    return bootstrap.ab_bootstrap(ab_user_metric(spark, location), iterations)


def ab_guardrails(spark: SparkSession, location: str) -> DataFrame:
    """Check whether day-7 retention or session length degraded in each test's arm B."""
    dataset = Dataset(spark, location)
    return experiments.ab_guardrails(dataset.assignments, dataset.sessions)


AB_GUARDRAILS_SQL = f"""
WITH outcomes AS (
    SELECT test_name, test_group, user_id, (count(*) FILTER (day - test_start_date = 7) > 0)::INT AS retained,
           avg({sql.SESSION_MINUTES}) FILTER (day - test_start_date BETWEEN 0 AND 13) AS minutes
    FROM {PARTICIPANTS} LEFT JOIN {sql.PLAYS} USING (user_id) GROUP BY 1, 2, 3),
shares AS (
    SELECT *, (mean_a * n_a + mean_b * n_b) / (n_a + n_b) AS p,
           CASE WHEN n_a > 1 AND n_b > 1 THEN diff / nullif(sqrt(p * (1 - p) * (1 / n_a + 1 / n_b)), 0) END AS z
    FROM {_welch_test_sql("outcomes", "retained", "test_name")}),
tests AS (
    SELECT test_name, 'retention_d7' AS metric, mean_a AS value_a, mean_b AS value_b, diff, z AS statistic,
           {sql.normal_tail("z")} AS tail
    FROM shares
    UNION ALL
    SELECT test_name, 'session_minutes', mean_a, mean_b, diff, t, {sql.t_tail("t", "df")}
    FROM {_welch_test_sql("outcomes", "minutes", "test_name")})
SELECT * EXCLUDE (tail), {sql.p_value("if(statistic < 0, tail, 1 - tail)")} AS p_value,
       coalesce(p_value < 0.05, false) AS degraded
FROM tests
"""


def ab_segments(spark: SparkSession, location: str) -> DataFrame:
    """Return each test's treatment effect by device and by acquisition source."""
    return experiments.ab_segments(
        ab_user_metric(spark, location), Dataset(spark, location).players
    )


_SEGMENTED = f"""
(SELECT test_name, test_group, metric, unnest(['device', 'source']) AS dimension, unnest([device, source]) AS segment
 FROM {_SPEND} JOIN players USING (user_id))
"""
_SEGMENT_EFFECTS = _welch_test_sql(
    _SEGMENTED, "metric", "test_name, dimension, segment"
)
AB_SEGMENTS_SQL = f"""
SELECT test_name, dimension, segment, n_a, n_b, mean_a, mean_b, diff, uplift_pct, t, p_value FROM {_SEGMENT_EFFECTS}
"""


def ab_segment_differences(spark: SparkSession, location: str) -> DataFrame:
    """Check each test for heterogeneous treatment effects across devices and across acquisition sources."""
    return experiments.ab_segment_differences(
        ab_user_metric(spark, location), Dataset(spark, location).players
    )


AB_SEGMENT_DIFFERENCES_SQL = f"""
SELECT * EXCLUDE (c, doubt), {sql.p_value(sql.f_tail("f", "c", "df"))} AS p_value
FROM (SELECT *, q / (c + 2 * doubt - 6 * doubt / (c + 2)) AS f, c * (c + 2) / (3 * doubt) AS df
      FROM (SELECT test_name, dimension, count(w) AS segments, count(segment) - segments AS untestable_segments,
                   if(segments > 1, segments - 1, NULL) AS c, if(c > 0, sum(w * pow(diff - pooled, 2)), NULL) AS q,
                   sum(pow(w * (1 - w / total), 2) * (a * a / (n_a - 1) + b * b / (n_b - 1))) AS doubt
            FROM (SELECT *, 1 / nullif(a + b, 0) AS w, sum(w) OVER peers AS total,
                         sum(w * diff) OVER peers / total AS pooled
                  FROM (SELECT DISTINCT test_name, unnest(['device', 'source']) AS dimension FROM {PARTICIPANTS})
                  LEFT JOIN {_SEGMENT_EFFECTS} USING (test_name, dimension)
                  WINDOW peers AS (PARTITION BY test_name, dimension))
            GROUP BY 1, 2))
"""


def ab_adjusted_uplift(spark: SparkSession, location: str) -> DataFrame:
    """Estimate each test's effect on purchases, adjusting for pre-test spend to reduce variance (CUPED)."""
    dataset = Dataset(spark, location)
    return experiments.ab_adjusted_uplift(dataset.assignments, dataset.events)


def _mean_difference_sql(expr: str, prefix: str) -> str:
    a, b = (f"FILTER (test_group = '{group}')" for group in experiments.ARMS.values())
    return (
        f"avg({expr}) {b} - avg({expr}) {a} AS {prefix}diff, "
        f"sqrt(var_samp({expr}) {a} / count(*) {a} + var_samp({expr}) {b} / count(*) {b}) AS {prefix}std_error"
    )


AB_ADJUSTED_UPLIFT_SQL = f"""
WITH slopes AS (
    SELECT test_name, coalesce(covar_pop(prior, metric) / nullif(var_pop(prior), 0), 0) AS theta
    FROM {_SPEND} GROUP BY test_name
    HAVING count(*) FILTER (test_group = 'A') > 1 AND count(*) FILTER (test_group = 'B') > 1)
SELECT test_name, theta, {_mean_difference_sql("metric", "")}, {_mean_difference_sql("metric - theta * prior", "adjusted_")}
FROM {_SPEND} JOIN slopes USING (test_name) GROUP BY 1, 2
"""
