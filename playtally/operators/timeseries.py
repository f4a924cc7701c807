"""Rolling totals and anomaly detection for daily time series."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import count
from typing import Literal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    mean_from_total,
    money_or_zero,
    money_sum,
    percent,
    ratio,
)
from playtally.functions.dates import day_of
from playtally.operators.activity import daily_purchases
from playtally.operators.calendars import (
    ordered_series_window,
    fill_calendar,
    full_series_window,
)
from playtally.storage.scratch import materialize

# A z-score involves a square root, so floating-point error can put a score equal to the threshold just below it.
Z_SCORE_TOLERANCE = 1e-13


def _daily_revenue(sessions: DataFrame, *by: str) -> DataFrame:
    return sessions.groupBy(*by, day_of("session_start").alias("day")).agg(
        money_sum("revenue").alias("revenue")
    )


def _with_rolling_revenue(series: DataFrame, days: int) -> DataFrame:
    rolling_sum = (
        F.sum("revenue")
        .over(ordered_series_window().rowsBetween(1 - days, 0))
        .cast(MONEY_TOTAL_TYPE)
    )
    return (
        fill_calendar(series).withColumn("rolling_revenue", rolling_sum).orderBy("day")
    )


def rolling_revenue(sessions: DataFrame, days: int = 7) -> DataFrame:
    """Return rolling net revenue for every date from the first session to the last, including inactive dates."""
    return _with_rolling_revenue(_daily_revenue(sessions), days).drop("revenue")


def kpi_trends(sessions: DataFrame, days: int = 7) -> DataFrame:
    """Return a gap-filled daily series of active users, net revenue and rolling revenue for charting."""
    series = sessions.groupBy(day_of("session_start").alias("day")).agg(
        F.count_distinct("user_id").alias("dau"), money_sum("revenue").alias("revenue")
    )
    return _with_rolling_revenue(series, days)


def rolling_user_purchases(events: DataFrame, days: int = 7) -> DataFrame:
    """Return each buyer's rolling purchase total for every date from their first purchase to their last.

    The total changes only when a day's purchases enter or leave the window. It is computed on those
    dates and forward-filled, so the much larger daily result is never shuffled or sorted.
    """
    entry_delta = F.struct("day", F.col("amount").alias("change"))
    exit_delta = F.struct(
        F.date_add("day", days).alias("day"), (-F.col("amount")).alias("change")
    )
    deltas = daily_purchases(events).select(
        "user_id", F.inline(F.array(entry_delta, exit_delta))
    )

    user_window = Window.partitionBy("user_id").orderBy("day")
    unbounded_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day_after_last_purchase = F.date_sub(F.max("day").over(unbounded_window), days - 1)
    end_day = F.least(F.lead("day").over(user_window), day_after_last_purchase)
    total = F.sum("change").over(user_window.rowsBetween(Window.unboundedPreceding, 0))
    intervals = deltas.select(
        "user_id",
        "day",
        total.cast(MONEY_TOTAL_TYPE).alias("rolling_amount"),
        F.datediff(end_day, "day").alias("lasts"),
    )
    offsets = F.explode(F.sequence(F.lit(0), F.col("lasts") - 1))
    forward_filled = intervals.where("lasts > 0").withColumn("offset", offsets)
    return forward_filled.select(
        "user_id", F.date_add("day", "offset").alias("day"), "rolling_amount"
    )


def _find_outliers(series: DataFrame, z_threshold: float, side: str) -> DataFrame:
    z_score = F.col("z_score")
    scores_by_side = {"both": F.abs(z_score), "high": z_score, "low": -z_score}
    if side not in scores_by_side:
        raise ValueError(f"side must be one of {list(scores_by_side)}, not {side!r}")
    series = series.withColumns(
        {
            "days": F.count("*").over(full_series_window()).cast("int"),
            "total": F.sum("revenue").over(full_series_window()).cast(MONEY_TOTAL_TYPE),
        }
    )
    # Subtract as decimals before casting to double to avoid catastrophic cancellation.
    deviation = (F.col("revenue") * F.col("days") - F.col("total")).cast(
        "double"
    ) / F.col("days")
    sigma = F.sqrt(F.avg(deviation * deviation).over(full_series_window()))
    scored = series.select(
        "day",
        "revenue",
        mean_from_total("total", "days").alias("mean_revenue"),
        sigma.alias("sigma"),
        F.try_divide(deviation, sigma).alias("z_score"),
    )
    return scored.where(
        scores_by_side[side] >= z_threshold - Z_SCORE_TOLERANCE
    ).orderBy("day")


def revenue_anomalies(
    sessions: DataFrame,
    z_threshold: float = 3,
    side: Literal["both", "high", "low"] = "both",
) -> DataFrame:
    """Return dates whose net revenue is at least `z_threshold` population standard deviations from the mean.

    Only dates with sessions are considered. The result is empty if revenue is constant.
    """
    return _find_outliers(_daily_revenue(sessions), z_threshold, side)


def revenue_anomaly_drivers(
    players: DataFrame,
    sessions: DataFrame,
    dimensions: Sequence[str] = ("source", "device", "country", "game_played"),
    z_threshold: float = 3,
) -> DataFrame:
    """Break down each of the `revenue_anomalies` into contributions by dimension and segment.

    Columns: day, dimension, segment, revenue, usual_revenue (the segment's mean over all dates with
    sessions), excess, and pct_of_deviation, which sums to 100 per day and dimension. Dimensions can be
    columns of either table. Users missing from `players` fall into the null segment.
    """
    series = materialize(_daily_revenue(sessions), "daily-revenue")
    n_days, total_revenue = series.agg(F.count("*"), money_sum("revenue")).first()
    anomalies = _find_outliers(series, z_threshold, "both").select(
        "day", F.col("revenue").alias("day_revenue")
    )

    # Collapse non-anomalous dates into one null date to reduce the rows per user before joining to players.
    flagged = sessions.withColumn("day", day_of("session_start")).join(
        F.broadcast(anomalies), "day", "left"
    )
    session_dims = [name for name in dimensions if name in sessions.columns]
    by_user = flagged.groupBy(
        "user_id",
        *session_dims,
        F.when(F.isnotnull("day_revenue"), F.col("day")).alias("day"),
    )
    user_revenue = by_user.agg(F.sum("revenue").alias("revenue")).join(
        players, "user_id", "left"
    )
    segment_revenue = user_revenue.unpivot(
        ["day", "revenue"], list(dimensions), "dimension", "segment"
    )
    segment_revenue = segment_revenue.groupBy("dimension", "segment", "day").agg(
        money_sum("revenue").alias("revenue")
    )
    segments = segment_revenue.groupBy("dimension", "segment").agg(
        money_sum("revenue").alias("total"),
        F.map_from_entries(
            F.collect_list(F.when(F.isnotnull("day"), F.struct("day", "revenue")))
        ).alias("by_day"),
    )

    anomaly_array = anomalies.select(
        F.collect_list(F.struct("day", "day_revenue"))
    ).scalar()
    segment_anomalies = segments.withColumn("anomalies", anomaly_array).select(
        *segments.columns, F.inline("anomalies")
    )
    revenue = money_or_zero(F.try_element_at("by_day", "day"))
    days = F.lit(n_days)
    excess_times_days = revenue * days - F.col("total")
    return segment_anomalies.select(
        "day",
        "dimension",
        "segment",
        revenue.alias("revenue"),
        ratio("total", days, 2).alias("usual_revenue"),
        ratio(excess_times_days, days, 2).alias("excess"),
        percent(excess_times_days, F.col("day_revenue") * days - total_revenue).alias(
            "pct_of_deviation"
        ),
    )


def revenue_anomalies_iterated(
    sessions: DataFrame, by: str = "game_played", z_threshold: float = 3
) -> DataFrame:
    """Find anomalous dates per `by` group with iterative sigma clipping, so large outliers do not mask others.

    `round_no` is the iteration that removed a date and `z_score` is its score in that iteration. Spark
    aggregates sessions to daily totals, then each group is iterated in a single task on one row per date.
    """
    z_squared = Fraction(str(z_threshold)) ** 2

    def extract_outliers(pdf: pd.DataFrame) -> pd.DataFrame:
        # Hold cents as Python integers so the threshold comparison is exact at any magnitude.
        remaining = pdf["revenue"].map(lambda amount: int(amount * 100)).astype(object)
        pdf = pdf.assign(round_no=0, z_score=0.0)
        for iteration in count(1):
            deviations = remaining * len(remaining) - remaining.sum()
            scaled_variance = (remaining**2).sum() * len(
                remaining
            ) - remaining.sum() ** 2
            outliers = deviations[
                deviations**2 * z_squared.denominator
                >= scaled_variance * z_squared.numerator
            ]
            if scaled_variance == 0 or outliers.empty:
                return pdf[pdf["round_no"] > 0]
            pdf.loc[outliers.index, "round_no"] = iteration
            pdf.loc[outliers.index, "z_score"] = outliers.astype(float) / math.sqrt(
                scaled_variance
            )
            remaining = remaining.drop(outliers.index)

    daily = _daily_revenue(sessions, by)
    return daily.groupBy(by).applyInPandas(
        extract_outliers,
        f"{daily.schema.toNullable().toDDL()}, round_no INT, z_score DOUBLE",
    )
