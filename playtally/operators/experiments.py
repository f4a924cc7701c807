"""A/B test analysis. Results are per test, the unit of analysis is the user, and arm A is the control.

All time windows are relative to each participant's own start date.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.arithmetic import count_or_zero, mean_from_total, money_sum
from playtally.functions.columns import ColumnOrName, as_column
from playtally.functions.dates import MICROS_PER_MINUTE, day_of, micros_between
from playtally.functions.statistics import (
    chi_square_upper_tail,
    f_upper_tail,
    normal_lower_tail,
    zero_negligible_p_value,
    sample_variance,
    t_lower_tail,
    t_two_sided,
)
from playtally.operators.activity import daily_purchases, fact_day
from playtally.operators.profiling import describe

CONTROL, TREATMENT = "A", "B"
ARMS = {"a": CONTROL, "b": TREATMENT}
DIMENSIONS = ("device", "source")
METRIC_DAYS = 14
RETENTION_DAY = 7
RETENTION_METRIC = f"retention_d{RETENTION_DAY}"
LENGTH_METRIC = "session_minutes"


def enrolments(assignments: DataFrame) -> DataFrame:
    """Return one row per test and user with test_group, test_start_date and any `exclusion` reason.

    Identical assignments are deduplicated. Users with multiple groups or start dates are marked
    'conflicting', and users in a group other than A or B 'other_group'; both get a null test_group.
    """
    group = F.col("test_group")
    has_single_start = F.min("test_start_date") == F.max("test_start_date")
    # Deriving the arm from boolean flags keeps strings out of the aggregation buffer,
    # so Spark can use hash aggregation instead of sort aggregation.
    arm = F.when(F.every(group == CONTROL), CONTROL).when(
        F.every(group == TREATMENT), TREATMENT
    )
    is_conflicting = ~has_single_start | (F.min(group) != F.max(group))
    return assignments.groupBy("test_name", "user_id").agg(
        F.when(has_single_start, arm).alias("test_group"),
        F.min("test_start_date").alias("test_start_date"),
        F.when(is_conflicting, "conflicting")
        .when(arm.isNull(), "other_group")
        .alias("exclusion"),
    )


def participants(assignments: DataFrame) -> DataFrame:
    """Return users with a valid assignment. Columns: test_name, user_id, test_group, test_start_date."""
    return enrolments(assignments).filter(F.isnotnull("test_group")).drop("exclusion")


def excluded_assignments(assignments: DataFrame) -> DataFrame:
    """Return the distinct assignments of excluded users, each with its exclusion `reason`."""
    reasons = enrolments(assignments).filter(F.isnotnull("exclusion"))
    reasons = reasons.select("test_name", "user_id", F.col("exclusion").alias("reason"))
    return assignments.distinct().join(reasons, ["test_name", "user_id"])


def filter_since_first_test(
    facts: DataFrame, time_column: str, assignments: DataFrame, lead_days: int = 0
) -> DataFrame:
    """Keep rows dated on or after the earliest test start date minus `lead_days`."""
    return facts.filter(
        fact_day(facts, time_column)
        >= assignments.select(F.min("test_start_date") - lead_days).scalar()
    )


def days_into_test() -> Column:
    """Return the number of days from the participant's start date to `day`."""
    return F.datediff("day", "test_start_date")


def aggregate_per_participant(
    participants_df: DataFrame, user_days: DataFrame, *aggregates: Column
) -> DataFrame:
    """Left join participants to `user_days` (one row per user_id and day) and aggregate per participant."""
    return (
        participants_df.join(user_days, "user_id", "left")
        .groupBy(*participants_df.columns)
        .agg(*aggregates)
    )


def spend_between(first_test_day: int, last_test_day: int) -> Column:
    """Sum daily purchases over an inclusive range of test days (0 if none), for `aggregate_per_participant`."""
    return money_sum(
        F.when(days_into_test().between(first_test_day, last_test_day), F.col("amount"))
    )


def ab_srm(assignments: DataFrame, control_share: float = 0.5) -> DataFrame:
    """Check each test for sample ratio mismatch (SRM) with a chi-square test, and count excluded users."""
    counts = (
        enrolments(assignments)
        .groupBy("test_name")
        .agg(
            *[
                F.count_if(F.col("test_group") == group).alias(f"n_{arm}")
                for arm, group in ARMS.items()
            ],
            F.count_if(F.col("exclusion") == "other_group").alias("n_other"),
            F.count_if(F.col("exclusion") == "conflicting").alias("n_conflicting"),
        )
    )
    n_total = F.col("n_a") + F.col("n_b")
    chi2 = F.try_divide(
        (F.col("n_a") - n_total * control_share) ** 2,
        n_total * control_share * (1 - control_share),
    )
    return counts.withColumn("chi2", chi2).withColumn(
        "p_value", zero_negligible_p_value(chi_square_upper_tail("chi2"))
    )


def ab_user_metric(
    assignments: DataFrame, events: DataFrame, days: int = METRIC_DAYS
) -> DataFrame:
    """Sum each participant's purchases over their first `days` days in the test; 0 for non-buyers."""
    spend = daily_purchases(filter_since_first_test(events, "event_time", assignments))
    metric = spend_between(0, days - 1).alias("metric")
    return aggregate_per_participant(participants(assignments), spend, metric).drop(
        "test_start_date"
    )


def _value_in_arm(arm: str, value: ColumnOrName) -> Column:
    return F.when(F.col("test_group") == ARMS[arm], as_column(value))


def _with_effect(means: DataFrame) -> DataFrame:
    diff = F.col("mean_b") - F.col("mean_a")
    return means.withColumns(
        {"diff": diff, "uplift_pct": F.try_divide(100 * diff, "mean_a")}
    )


def compare_arms(
    observations: DataFrame, value_column: str, by: Sequence[str]
) -> DataFrame:
    """Compare the arms' means of `value_column` with Welch's t-test, ignoring nulls.

    Columns: `by`, n_a, n_b, mean_a, mean_b, diff, uplift_pct, std_error, t, df and the two-sided
    p_value. The last four are null if an arm has fewer than two values or both have zero variance.
    """
    values = {arm: _value_in_arm(arm, value_column) for arm in ARMS}
    moments = observations.groupBy(*by).agg(
        *[F.count(x).alias(f"n_{arm}") for arm, x in values.items()],
        *[
            mean_from_total(F.sum(x), F.count(x)).alias(f"mean_{arm}")
            for arm, x in values.items()
        ],
        *[
            F.try_divide(sample_variance(x), F.count(x)).alias(f"noise_{arm}")
            for arm, x in values.items()
        ],
    )
    diff_variance = F.col("noise_a") + F.col("noise_b")
    is_testable = diff_variance > 0
    dof_denominator = sum(
        F.col(f"noise_{arm}") ** 2 / (F.col(f"n_{arm}") - 1) for arm in ARMS
    )
    results = _with_effect(moments).withColumns(
        {
            "std_error": F.when(is_testable, F.sqrt(diff_variance)),
            "t": F.when(is_testable, F.col("diff") / F.sqrt(diff_variance)),
            "df": F.when(is_testable, diff_variance**2 / dof_denominator),
        }
    )
    return results.withColumn(
        "p_value", zero_negligible_p_value(t_two_sided("t", "df"))
    ).drop("noise_a", "noise_b")


def ab_uplift(user_metrics: DataFrame) -> DataFrame:
    """Compute each arm's sample size, mean and exact median, with the difference and percent uplift of B over A."""
    arm_stats = describe(user_metrics, "metric", by=["test_name", "test_group"])
    return _with_effect(
        arm_stats.groupBy("test_name").agg(
            *[
                count_or_zero(F.max(_value_in_arm(arm, "value_count"))).alias(
                    f"n_{arm}"
                )
                for arm in ARMS
            ],
            *[F.max(_value_in_arm(arm, "mean")).alias(f"mean_{arm}") for arm in ARMS],
            *[F.max(_value_in_arm(arm, "p50")).alias(f"median_{arm}") for arm in ARMS],
        )
    )


def ab_ttest(user_metrics: DataFrame) -> DataFrame:
    """Run a two-sided Welch's t-test on the difference between the arms' means."""
    comparison = compare_arms(user_metrics, "metric", ["test_name"])
    return comparison.select(
        "test_name", "n_a", "n_b", "diff", "std_error", "t", "df", "p_value"
    )


def ab_sensitivity(
    user_metrics: DataFrame,
    target_pct: float = 5,
    alpha: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Compute each test's minimum detectable effect (MDE), to distinguish no effect from an underpowered test.

    `users_needed` is the total sample size required to detect an uplift of `target_pct` at the
    current allocation and variance.
    """
    mde_multiplier = NormalDist().inv_cdf(1 - alpha / 2) + NormalDist().inv_cdf(power)
    n_total = F.col("n_a") + F.col("n_b")
    mde = mde_multiplier * F.col("std_error")
    mde_pct = F.try_divide(100 * mde, F.abs("mean_a"))
    return compare_arms(user_metrics, "metric", ["test_name"]).select(
        "test_name",
        n_total.alias("users"),
        mde.alias("detectable_diff"),
        mde_pct.alias("detectable_uplift_pct"),
        F.ceil(n_total * (mde_pct / target_pct) ** 2).alias("users_needed"),
    )


def _compare_by_segment(users: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    unpivoted = users.unpivot(
        ["test_name", "test_group", "metric"], list(dimensions), "dimension", "segment"
    )
    return compare_arms(unpivoted, "metric", ["test_name", "dimension", "segment"])


def ab_segments(
    user_metrics: DataFrame, players: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Estimate the effect in each segment of each dimension. P-values are not adjusted for multiple comparisons."""
    return _compare_by_segment(user_metrics.join(players, "user_id"), dimensions).drop(
        "std_error", "df"
    )


def ab_segment_differences(
    user_metrics: DataFrame, players: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Run the Welch-James test for effect heterogeneity across each dimension's segments.

    A single p-value per test and dimension avoids multiple comparisons across segments. The test
    accounts for variances estimated from small samples (Johansen, Biometrika 1980), so `segments`
    includes every segment with a standard error. `q` is the heterogeneity statistic and `f` its
    scaled form, with `segments` - 1 and `df` degrees of freedom. With fewer than two such segments,
    `q`, `f`, `df` and `p_value` are null.
    """
    effects = _compare_by_segment(
        user_metrics.join(players, "user_id", "left"), dimensions
    )
    weight = F.when(F.isnotnull("segment"), F.col("std_error") ** -2)
    dimension_window = Window.partitionBy("test_name", "dimension")
    effects = effects.withColumns(
        {"weight": weight, "share": weight / F.sum(weight).over(dimension_window)}
    )
    effects = effects.withColumn(
        "pooled", F.sum(F.col("share") * F.col("diff")).over(dimension_window)
    )
    dimension_stats = effects.groupBy("test_name", "dimension").agg(
        F.count("weight").alias("segments"),
        (F.count("segment") - F.count("weight")).alias("untestable_segments"),
        F.when(
            F.count("weight") > 1,
            F.sum(F.col("weight") * (F.col("diff") - F.col("pooled")) ** 2),
        ).alias("q"),
        F.sum((1 - F.col("share")) ** 2 / F.col("df")).alias("doubt"),
    )
    num_contrasts = F.when(F.isnotnull("q"), F.col("segments") - 1)
    correction = F.col("doubt")
    f_statistic = F.col("q") / (
        num_contrasts + 2 * correction - 6 * correction / (num_contrasts + 2)
    )
    results = dimension_stats.withColumns(
        {
            "f": f_statistic,
            "df": F.try_divide(num_contrasts * (num_contrasts + 2), 3 * correction),
        }
    )
    return results.withColumn(
        "p_value", zero_negligible_p_value(f_upper_tail("f", num_contrasts, "df"))
    ).drop("doubt")


def ab_guardrails(
    assignments: DataFrame,
    sessions: DataFrame,
    days: int = METRIC_DAYS,
    alpha: float = 0.05,
) -> DataFrame:
    """Run one-sided tests for lower day-7 retention or session duration in arm B.

    Retention uses a pooled two-proportion z-test. Duration uses Welch's t-test on each active
    participant's mean, so users are weighted equally regardless of their session count.
    """
    filtered_sessions = filter_since_first_test(sessions, "session_start", assignments)
    user_days = filtered_sessions.groupBy(
        "user_id", day_of("session_start").alias("day")
    ).agg(
        F.count("*").alias("sessions"),
        F.sum(micros_between("session_start", "session_end").cast("double")).alias(
            "micros"
        ),
    )
    in_window = days_into_test().between(0, days - 1)
    mean_micros = F.sum(F.when(in_window, F.col("micros"))) / F.sum(
        F.when(in_window, F.col("sessions"))
    )
    outcomes = aggregate_per_participant(
        participants(assignments),
        user_days,
        F.count_if(days_into_test() == RETENTION_DAY)
        .cast("double")
        .alias(RETENTION_METRIC),
        (mean_micros / MICROS_PER_MINUTE).alias(LENGTH_METRIC),
    ).unpivot(
        ["test_name", "test_group"],
        [RETENTION_METRIC, LENGTH_METRIC],
        "metric",
        "value",
    )

    n_a, n_b = F.col("n_a"), F.col("n_b")
    pooled_rate = (F.col("mean_a") * n_a + F.col("mean_b") * n_b) / (n_a + n_b)
    pooled_std_error = F.sqrt(pooled_rate * (1 - pooled_rate) * (1 / n_a + 1 / n_b))
    z = F.when(F.least(n_a, n_b) >= 2, F.try_divide("diff", pooled_std_error))
    is_proportion = F.col("metric") == RETENTION_METRIC
    lower_tail = F.when(is_proportion, normal_lower_tail("statistic")).otherwise(
        t_lower_tail("statistic", "df")
    )
    return (
        compare_arms(outcomes, "value", ["test_name", "metric"])
        .withColumn("statistic", F.when(is_proportion, z).otherwise(F.col("t")))
        .select(
            "test_name",
            "metric",
            *[F.col(f"mean_{arm}").alias(f"value_{arm}") for arm in ARMS],
            "diff",
            "statistic",
            zero_negligible_p_value(lower_tail).alias("p_value"),
        )
        .withColumn("degraded", F.coalesce(F.col("p_value") < alpha, F.lit(False)))
    )


def ab_adjusted_uplift(
    assignments: DataFrame, events: DataFrame, days: int = METRIC_DAYS
) -> DataFrame:
    """Estimate the CUPED-adjusted effect on purchases, using pre-test spend as the covariate.

    Follows Deng, Xu, Kohavi and Walker (WSDM 2013). The variance of the adjusted value is expanded
    into each arm's moments, so participants are aggregated once and never joined back to theta.
    """
    spend = aggregate_per_participant(
        participants(assignments),
        daily_purchases(
            filter_since_first_test(events, "event_time", assignments, lead_days=days)
        ),
        spend_between(-days, -1).alias("before"),
        spend_between(0, days - 1).alias("after"),
    )
    slope = F.try_divide(
        F.covar_samp("before", "after"), sample_variance(F.col("before"))
    )
    theta = F.coalesce(slope, F.lit(0.0))

    def mean_difference(column: str) -> Column:
        mean_a, mean_b = (
            mean_from_total(
                F.sum(_value_in_arm(arm, column)), F.count(_value_in_arm(arm, column))
            )
            for arm in ARMS
        )
        return mean_b - mean_a

    def variance_of_mean(arm: str, coefficient: Column | float) -> Column:
        x = _value_in_arm(arm, "before")
        y = _value_in_arm(arm, "after")
        variance = (
            sample_variance(y)
            - 2 * coefficient * F.covar_samp(x, y)
            + coefficient**2 * sample_variance(x)
        )
        return F.try_divide(F.abs(variance), F.count(y))

    adjusted = spend.groupBy("test_name").agg(
        theta.alias("theta"),
        mean_difference("after").alias("diff"),
        F.sqrt(variance_of_mean("a", 0.0) + variance_of_mean("b", 0.0)).alias(
            "std_error"
        ),
        (mean_difference("after") - theta * mean_difference("before")).alias(
            "adjusted_diff"
        ),
        F.sqrt(variance_of_mean("a", theta) + variance_of_mean("b", theta)).alias(
            "adjusted_std_error"
        ),
    )
    return adjusted.filter(F.isnotnull("std_error"))
