"""Tests that splitting skewed keys balances partitions without changing results."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from playtally.operators import skew
from playtally.storage import filesystem
from playtally.storage.scratch import ScratchSpace
from tests.support import assert_same_rows, executed_plan, settings

pytestmark = pytest.mark.usefixtures("low_skew_limit")


@pytest.fixture
def rows(spark):
    """Return skewed data: a third of the rows have key 0, a sixth have a null key, and the rest have unique keys."""
    return spark.range(3_000).withColumn(
        "key", F.expr("CASE WHEN id < 1000 THEN 0 WHEN id >= 1500 THEN id END")
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 4_000, 2).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(rows, lookup, how):
    joined_df = skew.salted_join(rows, lookup, ["key"], "id", how)
    assert_same_rows(joined_df.collect(), rows.join(lookup, "key", how).collect())


def test_salted_join_balances_partitions(spark, rows, lookup):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = skew.salted_join(rows, lookup, ["key"], "id", "left").withColumn(
            "task", F.spark_partition_id()
        )
        partition_sizes_df = (
            joined_df.groupBy("task")
            .agg(F.count("*").alias("rows"), F.max("value"))
            .orderBy(F.desc("rows"))
        )
        assert partition_sizes_df.first().rows < 3_000 / 5


def test_salted_join_keeps_all_rows_when_heavy_keys_exceed_broadcast_limit(
    spark, lookup, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", 2)
    skewed_df = spark.range(600).withColumn("key", F.col("id") % 6 * 2)
    assert skew.heavy_keys(skewed_df, ["key"]).count() == 2
    assert skew.salted_join(skewed_df, lookup, ["key"], "id").count() == 600


def test_large_lookup_is_not_broadcast_despite_small_size_estimate(
    rows, lookup, no_broadcast
):
    large_lookup = skew.LookupTable(lookup, ["key"])
    assert "SortMergeJoin" in executed_plan(
        skew.salted_join(rows, large_lookup.rows, ["key"], "id", "left")
    )
    assert "BroadcastExchange" not in executed_plan(large_lookup.matches_in(lookup))


def test_small_lookup_joins_without_shuffle(rows, lookup):
    assert "Exchange hashpartitioning" not in executed_plan(
        skew.LookupTable(lookup, ["key"]).attach(rows, "id")
    )


def test_large_lookup_join_matches_unsalted_join(rows, lookup, no_broadcast):
    large_lookup = skew.LookupTable(lookup, ["key"])
    assert not large_lookup.is_small
    assert_same_rows(
        large_lookup.attach(rows, "id", "left").collect(),
        rows.join(lookup, "key", "left").collect(),
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_max_matches_brute_force(spark, inclusive):
    rng = Random(0)
    timestamps = [
        datetime(1969, 12, 29) + timedelta(minutes=37 * n, microseconds=n % 2)
        for n in range(200)
    ]
    # A third of all rows share one timestamp, which skews its time slice.
    timestamps += [timestamps[90]] * 100
    timeline = [
        (
            rng.choice([0, 0, 1, rng.randrange(99)]),
            rng.choice(timestamps),
            rng.choice([None, n]),
            1,
        )
        for n in rng.sample(range(600), 600)
    ]
    timeline_df = spark.createDataFrame(
        timeline, "key INT, time TIMESTAMP_NTZ, value INT, weight INT"
    )
    result = skew.running_max(
        timeline_df, "key", "time", "value", inclusive=inclusive
    ).collect()

    def compute_expected_max(key, time):
        values = [
            v
            for k, t, v, _ in timeline
            if k == key and v is not None and (t <= time if inclusive else t < time)
        ]
        return max(values, default=None)

    assert_same_rows(
        [
            (row.key, row.time, row.running_max)
            for row in result
            for _ in range(row.weight)
        ],
        [(key, time, compute_expected_max(key, time)) for key, time, _, _ in timeline],
    )


def max_partition_rows(df) -> int:
    return max(
        Counter(
            row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
        ).values()
    )


def test_running_max_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    timeline_df = spark.range(3_000).selectExpr(
        "id AS key", "TIMESTAMP_NTZ '2025-05-01' AS time", "id AS value"
    )
    assert (
        max_partition_rows(
            skew.running_max(timeline_df, "key", "time", "value", inclusive=True)
        )
        < 200
    )


def test_high_cardinality_aggregate_matches_group_by_with_bounded_partitions(
    rows, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    totals_df = skew.aggregate_high_cardinality(
        rows, ["key"], F.count("*"), F.sum("id")
    )
    assert_same_rows(
        totals_df.collect(),
        rows.groupBy("key").agg(F.count("*"), F.sum("id")).collect(),
    )
    assert max_partition_rows(totals_df) <= 100


def test_with_next_row_handles_keys_spanning_range_partitions(spark, rows):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        next_ids = dict(
            skew.with_next_row(rows, "key", ["id"]).select("id", "next.id").collect()
        )
    assert next_ids == {
        row_id: row_id + 1 if row_id < 1_499 and row_id != 999 else None
        for row_id in range(3_000)
    }


def test_outlier_lookup_key_does_not_force_full_range_scan(spark, tmp_path):
    spark.range(10_000).write.parquet(str(tmp_path / "history"))
    key_lookup = skew.LookupTable(
        spark.range(10_000).filter("id = 5 OR id >= 9990"), ["id"]
    )
    matched_df = key_lookup.matches_in(spark.read.parquet(str(tmp_path / "history")))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "LessThanOrEqual(id,5)" in executed_plan(matched_df)
    assert sorted(row.id for row in matched_df.collect()) == [5, *range(9_990, 10_000)]


def test_salt_columns_do_not_collide_with_input_columns(
    spark, low_skew_limit, no_broadcast
):
    skewed_df = spark.createDataFrame(
        [(min(shard, 2), shard) for shard in range(60)], "key INT, shard INT"
    )
    lookup_df = spark.createDataFrame([(1, 10), (2, 20)], "key INT, Shards INT")
    with ScratchSpace() as scratch:
        lookup = skew.LookupTable(lookup_df, ["key"], scratch)
        joined_df = lookup.attach(skewed_df, spread_by="shard", how="left")
        scratch_path = scratch.path_of(lookup.rows)
        assert joined_df.columns == ["key", "shard", "Shards"]
        assert sorted(joined_df.collect()) == [
            (0, 0, None),
            (1, 1, 10),
            *[(2, shard, 20) for shard in range(2, 60)],
        ]
    assert not filesystem.exists(spark, scratch_path)
