"""Player retention and lifetime value (LTV) by registration cohort."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.arithmetic import money_sum, ratio
from playtally.functions.dates import week_of
from playtally.operators.activity import (
    active_ages,
    daily_purchases,
    latest_date_subquery,
)

NEGLIGIBLE_COEFFICIENT = 1e-9


def cohort_retention(
    players: DataFrame,
    sessions: DataFrame,
    offsets: Sequence[int] = (1, 7, 30),
    mask_immature: bool = False,
) -> DataFrame:
    """Compute cohort size and day-N retention per registration date.

    Column d<N> is the share of the cohort active exactly N days after registration. A cohort that
    has not yet reached day N reports 0, or null with `mask_immature`.
    """
    cohorts = (
        active_ages(players, sessions)
        .groupBy("registration_date")
        .agg(
            F.count("*").alias("cohort_size"),
            *[
                F.count_if(F.array_contains("ages", offset)).alias(f"d{offset}")
                for offset in offsets
            ],
        )
    )
    rates = {f"d{offset}": ratio(f"d{offset}", "cohort_size", 2) for offset in offsets}
    if mask_immature:
        observed_days = F.datediff(
            latest_date_subquery(sessions, "session_start"), "registration_date"
        )
        rates = {
            f"d{offset}": F.when(observed_days >= offset, rates[f"d{offset}"])
            for offset in offsets
        }
    return cohorts.withColumns(rates).orderBy("registration_date")


def weekly_retention(players: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute retention by registration week and weeks since registration (`life_week`).

    `life_week` counts 7-day periods from each player's own registration date, starting at 0.
    Combinations with no active users are omitted.
    """
    cohort_week = week_of("registration_date").alias("cohort_week")
    since_registration = F.filter("ages", lambda age: age >= 0)
    life_weeks = F.array_distinct(
        F.transform(since_registration, lambda age: (age / 7).cast("int"))
    )
    active_counts = (
        active_ages(players, sessions)
        .select(cohort_week, F.explode(life_weeks).alias("life_week"))
        .groupBy("cohort_week", "life_week")
        .agg(F.count("*").alias("active_users"))
    )
    cohort_sizes = players.groupBy(cohort_week).agg(F.count("*").alias("cohort_size"))
    retention = ratio("active_users", "cohort_size", 5).alias("retention")
    return active_counts.join(cohort_sizes, "cohort_week").select(
        "cohort_week", "life_week", "cohort_size", "active_users", retention
    )


def retention_matrix(retention: DataFrame, weeks: int | None = None) -> DataFrame:
    """Pivot `weekly_retention` output to one row per cohort and one week_<N> column per `life_week`.

    If `weeks` is omitted, `retention` is evaluated once to find the pivot values. Empty cells are null.
    """
    pivot_weeks = (
        range(weeks)
        if weeks
        else sorted(
            week for (week,) in retention.select("life_week").distinct().collect()
        )
    )
    labelled = retention.withColumn("label", F.concat(F.lit("week_"), "life_week"))
    by_week = labelled.groupBy("cohort_week", "cohort_size").pivot(
        "label", [f"week_{n}" for n in pivot_weeks or [0]]
    )
    return by_week.agg(F.max("retention")).orderBy("cohort_week")


def retention_curve_fit(
    players: DataFrame,
    sessions: DataFrame,
    by: str = "source",
    days: int = 30,
    project_to: int = 90,
) -> DataFrame:
    """Fit retention = exp(intercept) * N^slope over days 1 to `days` and extrapolate to day `project_to`.

    Day-N retention includes only players who have reached day N. Days with zero retention are
    excluded because their logarithm is undefined. A fit requires at least three data points.
    """
    observed_days = F.datediff(
        latest_date_subquery(sessions, "session_start"), "registration_date"
    )
    eligible_counts = (
        players.select(
            by,
            F.least(F.coalesce(observed_days, F.lit(0)), F.lit(days)).alias("reached"),
        )
        .filter("reached >= 1")
        .groupBy(by, "reached")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(1), "reached")))
        .groupBy(by, "age")
        .agg(F.sum("count").alias("eligible"))
    )
    retained_counts = (
        active_ages(players, sessions)
        .select(by, F.explode("ages").alias("age"))
        .filter(F.col("age").between(1, days))
        .groupBy(by, "age")
        .agg(F.count("*").alias("returned"))
    )
    log_retention = F.log(F.col("returned") / F.col("eligible"))
    log_age = F.log("age")

    def zero_if_negligible(coefficient: Column) -> Column:
        return F.when(F.abs(coefficient) < NEGLIGIBLE_COEFFICIENT, 0.0).otherwise(
            coefficient
        )

    fits = (
        retained_counts.join(eligible_counts, [by, "age"])
        .groupBy(by)
        .agg(
            F.count("*").cast("int").alias("points"),
            zero_if_negligible(F.regr_intercept(log_retention, log_age)).alias(
                "intercept"
            ),
            zero_if_negligible(F.regr_slope(log_retention, log_age)).alias("slope"),
        )
    )
    projection = F.exp(F.col("intercept") + F.col("slope") * math.log(project_to))
    return fits.filter("points >= 3").withColumn(f"projected_d{project_to}", projection)


def spend_by_age(
    players: DataFrame, events: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Add spend_<H> per horizon: each player's total purchases before registration plus H days, or null if none."""
    age = F.datediff("day", "registration_date")
    return (
        players.join(daily_purchases(events), "user_id", "left")
        .groupBy(*players.columns)
        .agg(
            *[
                F.sum(F.when(age < days, F.col("amount"))).alias(f"spend_{days}")
                for days in horizons
            ]
        )
    )


def cohort_ltv(
    players: DataFrame,
    events: DataFrame,
    days: int = 30,
    per: Literal["payer", "user"] = "payer",
) -> DataFrame:
    """Compute LTV by registration date: purchases in the first `days` days, per payer or per user.

    With `per="payer"`, cohorts with no payers are omitted. Purchases before registration are included.
    """
    if per not in ("payer", "user"):
        raise ValueError(f"per must be 'payer' or 'user', not {per!r}")
    spend = spend_by_age(players.select("user_id", "registration_date"), events, [days])
    cohorts = spend.groupBy("registration_date").agg(
        money_sum(f"spend_{days}").alias("purchase_amount"),
        F.count(f"spend_{days}" if per == "payer" else "*").alias("users"),
    )
    with_ltv = cohorts.filter("users > 0").withColumn(
        "ltv", ratio("purchase_amount", "users", 2)
    )
    return with_ltv.orderBy("registration_date")


def cohort_ltv_curve(
    players: DataFrame,
    events: DataFrame,
    horizons: Sequence[int] = (7, 14, 30, 60, 90),
    by: str = "source",
) -> DataFrame:
    """Compute LTV per registered user at each horizon, grouped by registration week and `by`.

    Each horizon includes only players for whom the data covers the full horizon.
    """
    spend = spend_by_age(
        players.select("user_id", "registration_date", by), events, horizons
    )
    observed_days = (
        F.datediff(latest_date_subquery(events, "event_time"), "registration_date") + 1
    )
    horizon_structs = [
        F.struct(
            F.lit(days).alias("horizon_days"), F.col(f"spend_{days}").alias("spend")
        )
        for days in horizons
    ]
    mature_spend = spend.select(
        "registration_date", by, F.inline(F.array(*horizon_structs))
    ).filter(F.col("horizon_days") <= observed_days)
    curve = mature_spend.groupBy(
        week_of("registration_date").alias("cohort_week"), by, "horizon_days"
    ).agg(
        F.count("*").alias("users"),
        F.count("spend").alias("payers"),
        money_sum("spend").alias("purchase_amount"),
    )
    return curve.withColumn("ltv", ratio("purchase_amount", "users", 2))
