"""Data profiling: column types, missing values and distributions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from playtally.functions.arithmetic import (
    count_or_zero,
    mean_from_total,
    money_or_zero,
    money_sum,
)
from playtally.functions.dates import day_of
from playtally.functions.parsing import parse_value
from playtally.operators.frames import union_frames
from playtally.operators.ranking import (
    group_columns,
    quantiles_from_counts,
    value_counts,
)

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def coerce_timestamps(df: DataFrame, column_types: Mapping[str, DataType]) -> DataFrame:
    """Parse string columns as the given date or timestamp types; unparseable values become null."""
    return df.withColumns(
        {name: parse_value(name, data_type) for name, data_type in column_types.items()}
    )


def table_extent(df: DataFrame, time_col: str) -> DataFrame:
    """Return a single row with row_count, distinct users, and the first_day and last_day of `time_col`."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("users"),
        day_of(F.min(time_col)).alias("first_day"),
        day_of(F.max(time_col)).alias("last_day"),
    )


def daily_volume(df: DataFrame, amount_col: str) -> DataFrame:
    """Return row_count, distinct users and money_total, grouped by the `day` column."""
    return df.groupBy("day").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("users"),
        money_sum(amount_col).alias("money_total"),
    )


def user_volume(
    players: DataFrame, sessions: DataFrame, events: DataFrame
) -> DataFrame:
    """Return registration_date, sessions, revenue, events and amount for each user in any of the tables.

    A full outer join does not preserve output partitioning, so chaining them would shuffle even
    bucketed tables. Registered and unregistered users are therefore joined separately.
    """
    session_totals = sessions.groupBy("user_id").agg(
        F.count("*").alias("sessions"), F.sum("revenue").alias("revenue")
    )
    event_totals = events.groupBy("user_id").agg(
        F.count("*").alias("events"), F.sum("amount").alias("amount")
    )
    registered = players.join(session_totals, "user_id", "left").join(
        event_totals, "user_id", "left"
    )
    unregistered = session_totals.join(players, "user_id", "left_anti").join(
        event_totals.join(players, "user_id", "left_anti"), "user_id", "full"
    )
    return union_frames([registered, unregistered]).select(
        "user_id",
        "registration_date",
        count_or_zero("sessions").alias("sessions"),
        money_or_zero("revenue").alias("revenue"),
        count_or_zero("events").alias("events"),
        money_or_zero("amount").alias("amount"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile all columns in one pass, returning column_name, data_type, value_count and missing (null or NaN)."""

    def build_profile(name: str, data_type: str) -> Column:
        value_count = F.count(
            F.when(~F.isnan(name), F.col(name))
            if data_type in ("float", "double")
            else name
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            value_count.alias("value_count"),
            (F.count("*") - value_count).alias("missing"),
        )

    profiles = F.array(
        *[build_profile(name, data_type) for name, data_type in df.dtypes]
    )
    return df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def missing_report(df: DataFrame) -> DataFrame:
    """List columns with missing values by descending missing count; empty if there are none."""
    missing_counts = (
        column_profile(df).filter("missing > 0").select("column_name", "missing")
    )
    return missing_counts.orderBy(F.desc("missing"), "column_name")


def describe(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute value_count, mean, sample std, min, exact quartiles and max for each group with values.

    All statistics are derived from one frequency table. Values are centered on the median before
    squaring, which keeps the standard deviation accurate when it is small relative to the mean.
    """
    counts = value_counts(df, value_col, by)
    quartiles = quantiles_from_counts(counts, QUARTILES)
    sample_size = F.col("value_count")
    weight = F.col("weight")
    deviation = (F.col("value") - F.col("p50")).cast("double")
    sum_of_squares = (
        F.sum(weight * deviation * deviation)
        - F.sum(weight * deviation) ** 2 / sample_size
    )
    summary = (
        counts.join(quartiles, "group")
        .groupBy(*quartiles.columns)
        .agg(
            mean_from_total(F.sum(F.col("value") * weight), sample_size).alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, sample_size - 1)).alias("std"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
    )
    statistics = [
        F.col(name).cast("double") for name in ("mean", "std", "min", *QUARTILES, "max")
    ]
    return summary.select(*group_columns(by), "value_count", *statistics)


def histogram(
    df: DataFrame, value_col: str, bins: int = 20, by: Sequence[str] = ()
) -> DataFrame:
    """Build an equal-width histogram over each group's range, returning bin (1-based), lo, hi and the count n.

    Bins include their lower edge, and the last bin also includes the maximum. A group with a single
    distinct value has one bin, and empty bins are omitted.
    """
    counts = value_counts(df, value_col, by)
    ranges = counts.groupBy("group").agg(
        F.min("value").alias("lowest"), (F.max("value") - F.min("value")).alias("span")
    )
    bin_index = F.floor(F.try_divide((F.col("value") - F.col("lowest")) * bins, "span"))
    bin_number = F.least(
        F.coalesce(bin_index.cast("int"), F.lit(0)) + 1, F.lit(bins)
    ).alias("bin")
    bin_counts = (
        counts.join(ranges, "group")
        .groupBy(*ranges.columns, bin_number)
        .agg(F.sum("weight").alias("n"))
    )

    def compute_edge(edge_index: Column) -> Column:
        return (F.col("lowest") + edge_index * F.col("span") / bins).cast(
            "decimal(25,5)"
        )

    edges = [
        compute_edge(F.col("bin") - 1).alias("lo"),
        compute_edge(F.col("bin")).alias("hi"),
    ]
    return bin_counts.select(*group_columns(by), "bin", *edges, "n")
