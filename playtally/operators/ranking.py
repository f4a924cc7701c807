"""Exact quantiles and ntiles without sorting a group or loading its values into a single task.

Spark's `percentile` keeps every distinct value of a group in one task's memory, and `ntile` sends
every row through one task. This module locates a target rank by iterative bucket refinement: count
rows per coarse bucket, keep the bucket whose cumulative count spans the rank, and repeat within it
using finer buckets. Window functions only ever run over bucket counts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from playtally.functions.arithmetic import count_or_zero
from playtally.functions.columns import ColumnOrName, any_of, as_column

BANDS_PER_E_FOLD = 2_048
BITS_PER_LEVEL = 14


def magnitude_bucket(value: ColumnOrName) -> Column:
    """Return an order-preserving log-scale bucket about 0.05% wide. All 64-bit integers fit in under 200,000 buckets."""
    number = as_column(value).cast("double")
    bucket = (
        F.signum(number)
        * F.log1p(F.least(F.abs(number), F.lit(1e300)))
        * BANDS_PER_E_FOLD
    )
    # Keep the result non-nullable: a nullable join key would add a filter to one of two otherwise shared scans.
    return F.coalesce(bucket.cast("int"), F.lit(0))


def _count_rows_per_bucket(
    rows: DataFrame, scope: Sequence[str], bucket_cols: Sequence[str]
) -> DataFrame:
    """Return each bucket's row count (`size`) and the count of preceding rows (`before`) in its `scope` partition."""
    preceding_window = (
        Window.partitionBy(*scope)
        .orderBy(*bucket_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = rows.groupBy(*scope, *bucket_cols).agg(F.sum("weight").alias("size"))
    return buckets.withColumn(
        "before", count_or_zero(F.sum("size").over(preceding_window))
    )


def _filter_buckets_by_rank(buckets: DataFrame) -> DataFrame:
    """Keep the buckets that contain their target `rank`, making it relative to the bucket's first row."""
    rebased = buckets.withColumn("rank", F.col("rank") - F.col("before"))
    return rebased.filter("rank >= 0 AND rank < size").drop("size", "before")


def locate_ranks(
    rows: DataFrame,
    levels: Sequence[Sequence[str]],
    ranks_fn: Callable[[Column], Sequence[Column]],
    *,
    fixed_groups: bool = False,
) -> DataFrame:
    """Find the bucket containing each target rank within each `group`.

    `rows` has the columns `group`, `weight` (the number of rows represented) and those in `levels`,
    which lists the sort key from coarse to fine. `ranks_fn` maps a group's size to its zero-based
    target ranks. Returns group, total, slot (the rank's index in that list) and the level columns.
    Set `fixed_groups` only when the number of groups is constant, as it enables a broadcast join.
    """
    bucket_cols = list(levels[0])
    buckets = _count_rows_per_bucket(rows, ["group"], bucket_cols).withColumn(
        "total", F.sum("size").over(Window.partitionBy("group"))
    )
    target_ranks = F.posexplode(F.array(*ranks_fn(F.col("total")))).alias(
        "slot", "rank"
    )
    matches = _filter_buckets_by_rank(buckets.select("*", target_ranks))
    for level in levels[1:]:
        candidates = rows.join(
            F.broadcast(matches) if fixed_groups else matches, ["group", *bucket_cols]
        )
        bucket_cols += level
        matches = _filter_buckets_by_rank(
            _count_rows_per_bucket(
                candidates, ["group", "total", "slot", "rank"], bucket_cols
            )
        )
    return matches


def value_counts(rows: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return a frequency table of group (a struct of `by`), value and weight, excluding null and NaN values."""
    has_value = F.col(value).isNotNull()
    if dict(rows.dtypes)[value] in ("float", "double"):
        has_value &= ~F.isnan(value)
    counts = (
        rows.filter(has_value).groupBy(*by, value).agg(F.count("*").alias("weight"))
    )
    # Avoid a literal for the single group: constant folding would turn joins on it into nested loop joins.
    group = F.struct(*by) if by else F.struct(F.isnotnull(value).alias("everything"))
    return counts.select(group.alias("group"), F.col(value).alias("value"), "weight")


def group_columns(by: Sequence[str]) -> list[Column]:
    """Unpack the `group` struct created by `value_counts`."""
    return [F.col("group")[name].alias(name) for name in by]


def quantiles_from_counts(
    counts: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return group, value_count and one column per named quantile, given the output of `value_counts`.

    Quantile p is at position p * (n - 1) of the sorted values and is interpolated linearly, using
    decimal arithmetic unless the values are floating-point.
    """
    probabilities = [F.lit(Decimal(str(p))) for p in quantiles.values()]

    def get_bounding_ranks(total: Column) -> list[Column]:
        return [
            round_fn(p * (total - 1)).cast("bigint")
            for p in probabilities
            for round_fn in (F.floor, F.ceil)
        ]

    def interpolate(index: int) -> Column:
        lower, upper = (
            F.max(F.when(F.col("slot") == 2 * index + offset, F.col("value")))
            for offset in (0, 1)
        )
        return lower + (upper - lower) * (
            probabilities[index] * (F.col("total") - 1) % 1
        )

    bounds = locate_ranks(
        counts.withColumn("band", magnitude_bucket("value")),
        [["band"], ["value"]],
        get_bounding_ranks,
    )
    quantile_cols = [
        interpolate(index).alias(name) for index, name in enumerate(quantiles)
    ]
    return (
        bounds.groupBy("group", "total")
        .agg(*quantile_cols)
        .withColumnRenamed("total", "value_count")
    )


def exact_quantiles(
    rows: DataFrame, value: str, quantiles: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Return the `by` columns, value_count and one column per named quantile, omitting groups without values."""
    group_quantiles = quantiles_from_counts(value_counts(rows, value, by), quantiles)
    return group_quantiles.select(*group_columns(by), "value_count", *quantiles)


def _collect_buckets_at_ranks(
    candidates: DataFrame, offset: Column, bucket: Column, ranks: Sequence[int]
) -> list[Row]:
    """Collect the buckets containing any of `ranks`, with their group, size, `before` count and value and id bounds.

    `offset` is the number of rows preceding a candidate's parent bucket.
    """
    bounds = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in ("value", "id")
        for agg_fn in (F.min, F.max)
    ]
    buckets = candidates.groupBy("group", offset.alias("origin"), bucket.alias("cell"))
    buckets = buckets.agg(F.count("*").alias("size"), *bounds)
    size, start_rank = F.col("size"), F.col("before")
    cumulative_count = F.sum(size).over(
        Window.partitionBy("group", "origin").orderBy("cell")
    )
    buckets = buckets.withColumn("before", F.col("origin") + cumulative_count - size)
    return buckets.filter(
        any_of([(start_rank <= rank) & (start_rank + size > rank) for rank in ranks])
    ).collect()


def _is_in_bucket(bucket: Row) -> Column:
    in_value_range = F.col("value").between(bucket.min_value, bucket.max_value)
    return (
        (F.col("group") == bucket.group)
        & in_value_range
        & F.col("id").between(bucket.min_id, bucket.max_id)
    )


def _split_bucket(bucket: Row) -> Column:
    """Split a bucket into a bounded number of ordered sub-buckets by value, or by id if all values are tied."""
    if bucket.size <= 2**BITS_PER_LEVEL:
        return F.array("value", "id")
    split_col = "value" if bucket.min_value < bucket.max_value else "id"
    width = bucket[f"max_{split_col}"] - bucket[f"min_{split_col}"]
    return F.array(F.shiftright(split_col, max(width.bit_length() - BITS_PER_LEVEL, 0)))


def _find_tile_boundaries(
    rows: DataFrame, sort_keys: Mapping[str, Column], row_id: Column, n_tiles: int
) -> list[Row]:
    """Return the `value` and `id` of the first row of each tile but the lowest, with the sort key's name as `group`."""
    tile_size, remainder = divmod(rows.count(), n_tiles)
    ranks = [tile_size * tile + min(tile, remainder) for tile in range(1, n_tiles)]
    sort_values = rows.select(
        row_id.alias("id"),
        *[sort_key.alias(name) for name, sort_key in sort_keys.items()],
    )
    candidates = sort_values.unpivot("id", list(sort_keys), "group", "value")
    buckets = _collect_buckets_at_ranks(
        candidates, F.lit(0).cast("bigint"), magnitude_bucket("value"), ranks
    )
    with ExitStack() as cleanup:
        while unresolved := [bucket for bucket in buckets if bucket.size > 1]:
            # When persisted, the remaining candidates are cached by the counting pass; the next level reads only those.
            candidates = candidates.filter(
                any_of([_is_in_bucket(bucket) for bucket in unresolved])
            )
            if any(bucket.size > 2**BITS_PER_LEVEL for bucket in unresolved):
                cleanup.callback(candidates.persist().unpersist)
            offset = F.coalesce(
                *[F.when(_is_in_bucket(bucket), bucket.before) for bucket in unresolved]
            )
            sub_bucket = F.coalesce(
                *[
                    F.when(_is_in_bucket(bucket), _split_bucket(bucket))
                    for bucket in unresolved
                ]
            )
            buckets = [
                bucket for bucket in buckets if bucket.size == 1
            ] + _collect_buckets_at_ranks(candidates, offset, sub_bucket, ranks)
    return [
        Row(group=bucket.group, value=bucket.min_value, id=bucket.min_id)
        for bucket in buckets
    ]


def with_ntiles(
    rows: DataFrame, sort_keys: Mapping[str, Column], tie_breaker: str, n_tiles: int
) -> DataFrame:
    """Add a column equivalent to `ntile(n_tiles) OVER (ORDER BY sort_key, tie_breaker)` for each named sort key.

    Sort keys must be non-null integers and `tie_breaker` must be a unique integer column. The search
    finds only the first row of each tile, then every row is compared with those boundaries without
    a shuffle, so heavily skewed values are not a problem. The search scans the values of `rows` at
    most twice, regardless of the number of refinement levels, so `rows` should be materialized.
    """
    if n_tiles < 2:
        raise ValueError("At least two tiles are needed")
    row_id = F.col(tie_breaker).cast("bigint")
    boundaries = _find_tile_boundaries(rows, sort_keys, row_id, n_tiles)

    def assign_tile(name: str, sort_key: Column) -> Column:
        boundary_flags = [
            (
                (sort_key > boundary.value)
                | ((sort_key == boundary.value) & (row_id >= boundary.id))
            ).cast("int")
            for boundary in boundaries
            if boundary.group == name
        ]
        return sum(boundary_flags, F.lit(1))

    return rows.withColumns(
        {name: assign_tile(name, sort_key) for name, sort_key in sort_keys.items()}
    )
