"""Approximate aggregations using bounded-size sketches, for when exact results need too costly a shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.dates import month_of
from playtally.operators.activity import active_dates
from playtally.operators.engagement import ACTIVE_USER_WINDOWS

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of about 0.8%.
SKETCH_PRECISION = 14
AMOUNT_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}


def daily_user_sketches(
    players: DataFrame,
    sessions: DataFrame,
    by: str = "source",
    precision: int = SKETCH_PRECISION,
) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of active players per group and day. Columns: `by`, day, sketch."""
    user_days = (
        active_dates(sessions)
        .join(players, "user_id")
        .withColumn("day", F.explode("dates"))
    )
    return user_days.groupBy(by, "day").agg(
        F.hll_sketch_agg("user_id", precision).alias("sketch")
    )


def active_users_from_sketches(sketches: DataFrame, by: str = "source") -> DataFrame:
    """Estimate trailing 1-, 7- and 30-day active users for every date, using only the daily sketches."""
    date_range = sketches.select(
        F.struct(F.min("day").alias("first"), F.max("day").alias("last"))
    ).scalar()
    offsets = F.explode(F.sequence(F.lit(0), F.datediff("span.last", "span.first")))
    group_offsets = (
        sketches.select(by)
        .distinct()
        .withColumn("span", date_range)
        .withColumn("offset", offsets)
    )
    calendar = group_offsets.select(by, F.date_add("span.first", "offset").alias("day"))

    def estimate_active_users(days: int) -> Column:
        trailing_window = Window.partitionBy(by).orderBy("day").rowsBetween(1 - days, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_window))

    estimates = [
        estimate_active_users(days).alias(f"approx_{name}")
        for name, days in ACTIVE_USER_WINDOWS.items()
    ]
    return calendar.join(sketches, [by, "day"], "left").select(by, "day", *estimates)


def approx_amount_quantiles(
    events: DataFrame,
    quantiles: Mapping[str, float] = AMOUNT_QUANTILES,
    accuracy: int = 2_500,
) -> DataFrame:
    """Estimate amount quantiles per event type and month, with a rank error of at most 1 / `accuracy`."""
    monthly_stats = events.groupBy(
        "event_type", month_of("event_time").alias("month")
    ).agg(
        F.count("*").alias("value_count"),
        F.percentile_approx("amount", list(quantiles.values()), accuracy).alias(
            "estimates"
        ),
    )
    quantile_cols = {
        name: F.col("estimates")[index] for index, name in enumerate(quantiles)
    }
    return monthly_stats.withColumns(quantile_cols).drop("estimates")
