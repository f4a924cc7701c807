"""Joins and window operations that keep partitions balanced under data skew.

Most analyses aggregate before shuffling and do not need these operators. Use them when individual
rows must be co-located. Which keys are classified as skewed affects only the partitioning, never
the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from math import ceil
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.columns import any_null, any_of
from playtally.functions.dates import MICROS_PER_DAY, epoch_micros
from playtally.operators.frames import union_frames
from playtally.storage import filesystem
from playtally.storage.scratch import ScratchSpace, materialize, write_scratch

HEAVY_KEY_ROWS = 10_000
MAX_HEAVY_KEYS = 10_000
MAX_SHARDS = 4_096
MAX_BROADCAST_BYTES = 16 * 2**20
MAX_BROADCAST_ROWS = 1_000_000
KEY_RANGES = 32
TASK_ROWS = 500_000

JoinType = Literal["inner", "left"]


def _get_top_skewed_keys(
    key_counts: DataFrame, key: Sequence[str], shard_rows: int
) -> DataFrame:
    return (
        key_counts.filter(F.col("count") > shard_rows)
        .orderBy(F.desc("count"), *key)
        .limit(MAX_HEAVY_KEYS)
    )


def heavy_keys(rows: DataFrame, key: Sequence[str], shard_rows: int = 0) -> DataFrame:
    """Return keys with more than max(`shard_rows`, `HEAVY_KEY_ROWS`) rows, and how many such `shards` each needs.

    The result is capped at `MAX_HEAVY_KEYS` rows, so it is safe to broadcast. A key excluded by the
    cap has under 1 / `MAX_HEAVY_KEYS` of the rows and is still fully processed as a non-skewed key.
    """
    shard_rows = max(shard_rows, HEAVY_KEY_ROWS)
    skewed_keys = _get_top_skewed_keys(rows.groupBy(*key).count(), key, shard_rows)
    num_shards = F.least(F.ceil(F.col("count") / shard_rows), F.lit(MAX_SHARDS))
    return skewed_keys.select(*key, num_shards.cast("int").alias("shards"))


def _repartition_by_row_count(
    rows: DataFrame, key: Sequence[str], count: int
) -> DataFrame:
    """Repartition roughly `count` rows by key into partitions of about `TASK_ROWS`, with at least one per core.

    Spark sizes partitions by compressed bytes, which can put millions of narrow rows in one task.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, ceil(count / TASK_ROWS)), *key)


def aggregate_high_cardinality(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run `groupBy(key).agg(...)` on mostly unique keys while keeping task size bounded.

    Map-side aggregation of such rows saves nothing and holds a whole input split in memory, so they
    are shuffled first. Only skewed keys, detected by sampling, are aggregated before the shuffle.
    """
    key, row_count = list(key), rows.count()
    fraction = TASK_ROWS / max(row_count, TASK_ROWS)
    key_counts = rows.select(*key).sample(fraction, seed=0).groupBy(*key).count()
    skewed = F.broadcast(
        materialize(
            _get_top_skewed_keys(
                key_counts, key, ceil(HEAVY_KEY_ROWS * fraction)
            ).select(*key),
            "heavy-keys",
        )
    )
    parts = [
        _repartition_by_row_count(rows.join(skewed, key, "left_anti"), key, row_count),
        rows.join(skewed, key, "left_semi"),
    ]
    return union_frames(part.groupBy(*key).agg(*aggregates) for part in parts)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: str,
    how: JoinType = "inner",
) -> DataFrame:
    """Join `rows` to a lookup table of any size with one row per join key, salting skewed keys.

    The salt is a hash of `spread_by`, a column that varies within a skewed key. The key's lookup row
    is replicated for each salt value. Rows with a null key are also salted.

    The lookup is always shuffled. Spark estimates its size as a fraction of its compressed files, and
    would otherwise collect millions of narrow rows on the driver to broadcast them.
    """
    key = list(key)
    shards_col, salt_col = (
        _make_unique_column_name(name, rows, lookup) for name in ("shards", "shard")
    )
    skewed = F.broadcast(heavy_keys(rows, key).withColumnRenamed("shards", shards_col))
    num_shards = F.coalesce(shards_col, F.lit(1))
    salt_buckets = F.when(any_null(key), MAX_SHARDS).otherwise(num_shards)
    salted = rows.join(skewed, key, "left").withColumn(
        salt_col, F.pmod(F.hash(spread_by), salt_buckets)
    )
    replicated = lookup.join(skewed, key, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    return (
        salted.drop(shards_col)
        .join(replicated.drop(shards_col).hint("merge"), [*key, salt_col], how)
        .drop(salt_col)
    )


def _make_unique_column_name(name: str, *dfs: DataFrame) -> str:
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


class LookupTable:
    """A lookup table with one row per key, usually small but unbounded in size.

    It is materialized eagerly and measured to choose a join strategy. `rows` stays valid for the
    lifetime of the application or, if `scratch` is given, of the job that owns it.
    """

    def __init__(
        self, rows: DataFrame, key: Sequence[str], scratch: ScratchSpace | None = None
    ) -> None:
        spark = rows.sparkSession
        self.key = list(key)
        if scratch:
            self.rows = scratch.materialize(rows, "lookup")
            path = scratch.path_of(self.rows)
        else:
            path = write_scratch(rows, "lookup")
            self.rows = spark.read.schema(rows.schema).parquet(path)
        # Compressed file size can understate the in-memory size, so check the row count too.
        within_byte_limit = filesystem.size_in_bytes(spark, path) <= MAX_BROADCAST_BYTES
        self.is_small = within_byte_limit and self.rows.count() <= MAX_BROADCAST_ROWS

    def attach(
        self, rows: DataFrame, spread_by: str, how: JoinType = "inner"
    ) -> DataFrame:
        """Join the lookup to `rows`. Broadcast it if small to avoid a shuffle; otherwise use a salted join."""
        if self.is_small:
            return rows.join(F.broadcast(self.rows), self.key, how)
        return salted_join(rows, self.rows, self.key, spread_by, how)

    def matches_in(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is in the lookup. `df` must have the same unique key.

        IDs tend to increase over time, so filtering on a few key ranges lets Spark skip most historical data.
        """
        pruned = df.filter(self._in_key_ranges)
        return pruned.join(
            F.broadcast(self.rows) if self.is_small else self.rows.hint("merge"),
            self.key,
            "left_semi",
        )

    @cached_property
    def _in_key_ranges(self) -> Column:
        key = F.col(self.key[0])
        bucket_width = self.rows.select(
            (F.max(key).cast("double") - F.min(key)) / KEY_RANGES + 1
        ).scalar()
        buckets = self.rows.withColumn("cell", F.floor(key / bucket_width)).groupBy(
            "cell"
        )
        range_filters = [
            key.between(low, high)
            for _, low, high in buckets.agg(F.min(key), F.max(key)).collect()
        ]
        return any_of([F.lit(False), *range_filters])


def running_max(
    timeline: DataFrame, key: str, time_col: str, value: str, *, inclusive: bool
) -> DataFrame:
    """Add `running_max`: the maximum `value` per key before `time_col`, or at or before it if `inclusive`.

    A non-skewed key uses one window partition. A skewed key is split into time slices, with more per
    day for larger keys. Each slice is seeded with a null-timestamp row holding the maximum of all
    preceding slices. If a slice is still oversized, its rows are pre-aggregated by timestamp, so every
    other column must be an additive measure.
    """
    measure_cols = [
        name for name in timeline.columns if name not in (key, time_col, value)
    ]
    window_key = [key, "slice"]
    slice_id = F.floor(epoch_micros(time_col) / MICROS_PER_DAY * F.col("shards"))
    skewed_keys = F.broadcast(materialize(heavy_keys(timeline, [key]), "heavy-keys"))
    sliced = (
        timeline.join(skewed_keys, key, "left")
        .withColumn("slice", slice_id)
        .drop("shards")
    )

    slice_stats = sliced.filter(F.isnotnull("slice")).groupBy(*window_key)
    slice_stats = materialize(
        slice_stats.agg(F.max(value).alias(value), F.count("*").alias("count")),
        "time-slices",
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = slice_stats.select(
        *window_key, F.max(value).over(preceding_window).alias(value)
    )

    skewed_slices = F.broadcast(
        _get_top_skewed_keys(slice_stats, window_key, HEAVY_KEY_ROWS).select(
            *window_key
        )
    )
    by_timestamp = sliced.join(skewed_slices, window_key, "left_semi").groupBy(
        *window_key, time_col
    )
    aggregated = by_timestamp.agg(
        F.max(value).alias(value), *[F.sum(name).alias(name) for name in measure_cols]
    )
    rows = union_frames(
        [sliced.join(skewed_slices, window_key, "left_anti"), aggregated, seed_rows]
    )
    rows = _repartition_by_row_count(rows, window_key, timeline.count())

    slice_window = Window.partitionBy(*window_key).orderBy(
        epoch_micros(time_col).asc_nulls_first()
    )
    cumulative_max = F.max(value).over(
        slice_window.rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        rows.withColumn("running_max", cumulative_max)
        .filter(F.isnotnull(time_col))
        .drop("slice")
    )


def with_next_row(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Add `next`: the next row with the same key as a struct, or null for the last. `order` must have no ties.

    Rows are range-partitioned evenly, regardless of key boundaries. Each partition also gets a copy of
    the next partition's first row, so `lead` works across partitions without putting a whole key in one task.
    """
    partitioned = rows.repartitionByRange(key, *order).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    row_struct = F.struct(*rows.columns)
    first_rows = partitioned.groupBy("range").agg(
        F.min_by(row_struct, F.struct(key, *order)).alias("first")
    )
    # The unpartitioned window is safe because there is only one row per range partition.
    boundary_rows = first_rows.select(
        "first.*", F.lag("range").over(Window.orderBy("range")).alias("range")
    )
    next_row = F.lead(row_struct).over(Window.partitionBy("range", key).orderBy(*order))
    with_next = union_frames(
        [partitioned, boundary_rows.withColumn("is_lent", F.lit(True))]
    ).withColumn("next", next_row)
    return with_next.filter(F.isnull("is_lent")).select(*rows.columns, "next")
