"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.functions.columns import ColumnOrName, as_column

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def date_literal(day: date | None) -> Column:
    """Build a date literal via an ISO string, because `lit` fails on or shifts dates before 1583."""
    return F.lit(day and day.isoformat()).cast("date")


def day_of(time: ColumnOrName) -> Column:
    """Return the date part of a timestamp, without time zone conversion."""
    return as_column(time).cast("date")


def week_of(time: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(day_of(time), "week")


def month_of(time: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(time), "month")


def start_of_day(day: ColumnOrName) -> Column:
    """Convert a date to a timezone-naive timestamp at midnight."""
    return as_column(day).cast("timestamp_ntz")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from `start` to `end` as an integer.

    Subtraction is used because `timestamp_diff` interprets its arguments in the session time zone
    and shifts timestamps that fall in a daylight-saving gap.
    """
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr("INTERVAL 1 MICROSECOND")
    )


def epoch_micros(time: ColumnOrName) -> Column:
    """Return the microseconds since 1970-01-01 00:00:00, without time zone conversion."""
    return micros_between(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), time)
