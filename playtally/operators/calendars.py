"""Helpers for time series with one row per date.

The size of a series depends on its date range, not on input volume: a decade is a few thousand
rows. These are the only DataFrames on which the library uses an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def ordered_series_window(date_column: str = "day") -> WindowSpec:
    """Return an unpartitioned window ordered by date."""
    return Window.orderBy(date_column)


def full_series_window() -> WindowSpec:
    """Return a window over all rows of a series."""
    return Window.partitionBy()


def fill_calendar(
    series: DataFrame, date_column: str = "day", step_days: int = 1
) -> DataFrame:
    """Add a row of zeros for every date missing between the first and the last.

    Each row generates the missing dates that follow it, avoiding a second scan to find the date range.
    """
    days_to_next = F.coalesce(
        F.datediff(
            F.lead(date_column).over(ordered_series_window(date_column)), date_column
        ),
        F.lit(1),
    )
    offsets = F.sequence(F.lit(0), F.col("days_to_next") - 1, F.lit(step_days))
    expanded = series.withColumn("days_to_next", days_to_next).withColumn(
        "offset", F.explode(offsets)
    )
    is_original = F.col("offset") == 0
    measures = [name for name in series.columns if name != date_column]
    return expanded.select(
        F.date_add(date_column, "offset").alias(date_column),
        *[
            F.when(is_original, F.col(name)).otherwise(0).alias(name)
            for name in measures
        ],
    )
