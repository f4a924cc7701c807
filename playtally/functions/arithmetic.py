"""Exact arithmetic on monetary amounts and counts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.functions.columns import ColumnOrName, as_column

MONEY_TOTAL_TYPE = "decimal(22,2)"


def money_or_zero(amount: ColumnOrName) -> Column:
    """Cast an amount to `MONEY_TOTAL_TYPE`, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of the amounts, or 0 if there are none."""
    return money_or_zero(F.sum(amount))


def count_or_zero(count: ColumnOrName) -> Column:
    """Replace a null count with 0."""
    return F.coalesce(count, F.lit(0))


def cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents."""
    return (as_column(amount) * 100).cast("bigint")


def from_cents(amount_cents: ColumnOrName) -> Column:
    """Convert integer cents to a `MONEY_TOTAL_TYPE` amount."""
    return (as_column(amount_cents) * Decimal("0.01")).cast(MONEY_TOTAL_TYPE)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, scale: int) -> Column:
    """Divide amounts or counts, rounding half away from zero. Return null if the denominator is zero or null.

    Decimal division already rounds, and double rounding can give the wrong result near a tie. The
    quotient is therefore truncated exactly to `scale` + 1 decimal places and rounded only once.
    """
    scaled = as_column(numerator).cast("decimal(25,2)") * 10 ** (scale + 1)
    divisor = as_column(denominator).cast(MONEY_TOTAL_TYPE)
    truncated = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor).cast(
        "decimal(30,0)"
    )
    return (truncated * Decimal(1).scaleb(-scale - 1)).cast(
        f"decimal({20 + scale},{scale})"
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return 100 * part / total to two decimal places, or null if `total` is zero or null."""
    return ratio(as_column(part) * 100, total, 2)


def mean_from_total(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the unrounded mean from an exact total, or null if `count` is zero.

    The division is done in cents, which doubles represent exactly, so equal means compare equal.
    """
    return F.try_divide((as_column(total) * 100).cast("double"), count) / 100
