"""Array functions that are not built into Spark SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    The optimizer may inline a named column into a lambda, which then recomputes it for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_sum(numbers: Column) -> Column:
    """Return the sum of an integer array, or 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def running_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Appending sums one by one would copy the array each time. A Hillis-Steele scan doubles the offset
    on each pass, so it needs only O(log n) passes.
    """

    def scan_step(sums: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - offset), F.lit(0))
        )

    def scan(values: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), values, scan_step)

    return let(numbers, scan)
