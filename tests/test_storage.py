"""Tests for versioned tables, dataset loading, scratch space, and the partitioned and bucketed layouts."""

import re
from datetime import date
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from playtally import Dataset, VersionedTable
from playtally.operators.profiling import user_volume
from playtally.plans.monetization import recent_spenders
from playtally.schemas import EVENTS, PLAYERS, SESSIONS
from playtally.sources.dataset import SchemaMismatchError
from playtally.sources.layout import DatePartitionedLayout, UserBucketedLayout
from playtally.storage import filesystem, scratch, versioned
from tests.datasets import SKEWED_USER_ID
from tests.support import (
    assert_same_rows,
    executed_plan,
    get_file_mtimes,
    plain,
    settings,
    stopped_while_writing,
)


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return VersionedTable(spark, str(tmp_path / "a folder" / "scores"), key=["id"])

    @pytest.fixture
    def rows(self, spark):
        return lambda **scores: spark.createDataFrame(
            list(scores.items()), "id STRING, score INT"
        ).coalesce(1)

    @staticmethod
    def content(table, as_of=None):
        """Read the table into a dict through a fresh instance, asserting that its keys are unique."""
        records = (
            VersionedTable(table.spark, table.path, table.key).read(as_of).collect()
        )
        assert len(records) == len(dict(records))
        return dict(records)

    def test_writes_apply_in_order_and_support_time_travel(self, table, rows):
        table.replace(rows(a=1, b=2))
        table.append(rows(c=3))
        table.upsert(rows(a=10, b=0, d=4), delete_where=F.col("score") == 0)
        table.upsert(rows(b=20, d=0), delete_where=F.col("score") == 0)
        assert self.content(table) == {"a": 10, "b": 20, "c": 3}
        assert self.content(table, as_of=2) == {"a": 10, "c": 3, "d": 4}
        table.replace(rows(z=9))
        assert self.content(table) == {"z": 9}

    def test_interrupted_write_is_not_visible_and_can_be_retried(self, table, rows):
        with stopped_while_writing("scores"):
            table.replace(rows(a=1))
        with pytest.raises(FileNotFoundError):
            table.read()
        table.replace(rows(a=2))
        with stopped_while_writing("scores"):
            table.upsert(rows(a=3))
        assert self.content(table) == {"a": 2}

    def test_rewriting_committed_version_is_noop(self, table, rows, tmp_path):
        table.append(rows(a=1), number=0)
        mtimes_before = get_file_mtimes(tmp_path)
        table.append(rows(a=1), number=0)
        assert get_file_mtimes(tmp_path) == mtimes_before

    def test_upsert_compaction_preserves_rows(self, table, rows, monkeypatch):
        monkeypatch.setattr(versioned, "MAX_LIVE_FOLDERS", 3)
        for version in range(6):
            table.upsert(rows(a=version, **{f"k{version}": 1}), version)
            assert len(table.live_versions()) <= 3
        assert table.live_versions()[0][:2] in [(2, "whole"), (4, "whole")]
        assert self.content(table) == {"a": 5} | {
            f"k{version}": 1 for version in range(6)
        }

    def test_small_writes_are_compacted_without_rewriting_large_base(
        self, table, rows, monkeypatch
    ):
        monkeypatch.setattr(versioned, "MAX_LIVE_FOLDERS", 3)
        scores = {f"k{i}": i for i in range(5_000)}
        table.replace(rows(gone=0, **scores))
        (base_version,) = table.live_versions()
        table.append(rows(a=1))
        table.append(rows(b=2))
        table.upsert(rows(a=3, gone=0), delete_where=F.col("score") == 0)
        table.append(rows(c=4))
        assert table.live_versions()[:-2] == [base_version]
        assert self.content(table) == scores | {"a": 3, "b": 2, "c": 4}

    def test_changed_keys_are_broadcast_only_for_small_upserts(self, spark, table):
        def make_scores_df(start, end):
            return spark.range(start, end).withColumns(
                {f"score_{n}": F.xxhash64("id", F.lit(n)) for n in range(8)}
            )

        table.replace(make_scores_df(0, 100))
        table.upsert(make_scores_df(50, 75_000))
        assert "BroadcastExchange" in executed_plan(table.read().groupBy().count())
        table.upsert(make_scores_df(74_000, 150_000))
        count_df = table.read().groupBy().count()
        assert "BroadcastExchange" not in executed_plan(count_df)
        assert count_df.collect() == [(150_000,)]

    def test_read_does_not_list_long_commit_history(self, table, rows, monkeypatch):
        table.replace(rows(a=1))
        version_dir = table.folder(table.live_versions()[0])
        for _ in range(100):
            table.commit(version_dir)
        monkeypatch.delattr(filesystem, "matching")
        with patch.object(filesystem, "exists", wraps=filesystem.exists) as exists_spy:
            assert table.latest_number() == 0 and exists_spy.call_count == 1
            assert self.content(table) == {"a": 1} and exists_spy.call_count < 30

    def test_changed_keys_include_deleted_keys(self, table, rows):
        table.replace(rows(a=1, b=2, d=4))
        assert table.keys_changed_since(0).collect() == []
        table.upsert(rows(a=5, c=3, d=0), delete_where=F.col("score") == 0)
        table.compact()
        assert sorted(table.keys_changed_since(0).collect()) == [("a",), ("c",), ("d",)]
        table.replace(rows(z=9))
        assert sorted(table.keys_changed_since(0).collect()) == [
            ("a",),
            ("b",),
            ("d",),
            ("z",),
        ]

    def test_filtering_keys_before_merge_returns_latest_rows(self, table, rows):
        table.replace(rows(a=1, b=2, c=3, d=4))
        table.upsert(rows(a=5, b=0, d=6), delete_where=F.col("score") == 0)
        table.upsert(rows(a=7, e=8))
        filtered_df = table.read(
            only=lambda df: df.join(rows(a=0, b=0, c=0, e=0), "id", "left_semi")
        )
        assert sorted(filtered_df.collect()) == [("a", 7), ("c", 3), ("e", 8)]

    def test_reading_upserts_without_key_raises(self, table, rows):
        table.upsert(rows(a=1))
        table.upsert(rows(a=2))
        with pytest.raises(ValueError, match="key"):
            VersionedTable(table.spark, table.path).read()


class TestDataset:
    @pytest.mark.parametrize(
        "alter",
        [
            lambda players: players.drop("device"),
            lambda players: players.withColumn("extra", F.lit(1)),
            lambda players: players.withColumn("user_id", F.col("user_id").cast("int")),
        ],
        ids=["missing column", "extra column", "other type"],
    )
    def test_schema_mismatch_raises(self, small, tmp_path, alter):
        alter(small.players).write.parquet(str(tmp_path / "players.parquet"))
        with pytest.raises(SchemaMismatchError):
            Dataset(small.spark, str(tmp_path)).table(PLAYERS)

    def test_timestamps_stay_ntz_when_inference_is_disabled(self, small):
        with settings(
            small.spark, {"spark.sql.parquet.inferTimestampNTZ.enabled": "false"}
        ):
            sessions = Dataset(small.spark, small.location).sessions
            assert plain(sessions, "session_start")[0] == ("2025-05-01 10:00:00",)

    def test_create_views_exposes_tables_to_sql(self, small):
        small.create_views()
        assert (
            small.spark.sql(
                "SELECT count(*) FROM players JOIN money_events USING (user_id)"
            ).first()[0]
            == 9
        )


class TestScratch:
    @staticmethod
    def session(master, conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    def test_uses_configured_checkpoint_dir(self):
        cluster_session = self.session(
            "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
        )
        assert scratch.shared_folder(cluster_session) == "hdfs:///shared"

    @pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
    def test_cluster_does_not_fall_back_to_local_dir(self, master):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.shared_folder(self.session(master, {}))

    def test_scratch_tables_are_deleted_on_exit_unless_kept(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
        (tmp_path / "not ours").mkdir()
        with scratch.ScratchSpace() as scratch_space:
            ids_df = scratch_space.materialize(spark.range(3), "numbers")
            total_df = scratch_space.keep(
                scratch_space.materialize(
                    ids_df.agg(F.sum("id").alias("total")), "total"
                )
            )
        assert sorted(path.name[:15] for path in tmp_path.iterdir()) == [
            "not ours",
            "playtally-total",
        ]
        assert plain(total_df) == [(3,)]


class TestLayouts:
    def test_date_range_read_prunes_partitions(self, small, tmp_path):
        layout = DatePartitionedLayout(small.spark, str(tmp_path))
        for _ in range(2):
            layout.write(SESSIONS, small.sessions)
        assert_same_rows(
            layout.read(SESSIONS).drop("day").collect(), small.sessions.collect()
        )

        # Corrupt the out-of-range partitions so that scanning any of them fails the read.
        for path in tmp_path.rglob("*.parquet"):
            if path.parent.name not in ("day=2025-05-02", "day=2025-05-08"):
                path.write_bytes(b"not parquet")
        rows = layout.read(SESSIONS, date(2025, 5, 2), date(2025, 5, 8)).collect()
        assert sorted(row.session_id for row in rows) == [2, 3, 4]

    def test_recent_spenders_prunes_partitions(self, small, tmp_path):
        DatePartitionedLayout(small.spark, str(tmp_path)).write(EVENTS, small.events)
        spenders = recent_spenders(small.spark, str(tmp_path))
        assert plain(spenders) == [(5, "100.00")]
        assert re.search(
            r"PartitionFilters: \[.*\(day#\d+ >= Subquery", executed_plan(spenders)
        )

    def test_bucketed_tables_join_without_shuffle_in_new_session(
        self, awkward, tmp_path, low_skew_limit
    ):
        spark = awkward.spark
        tables = (PLAYERS, SESSIONS, EVENTS)
        layout = UserBucketedLayout(spark, str(tmp_path))
        for num_buckets in (3, 4):
            layout.write({table: awkward.table(table) for table in tables}, num_buckets)
        for catalog_table in spark.catalog.listTables(pattern="*_by_user_*"):
            spark.sql(f"DROP TABLE {catalog_table.name}")

        for table in tables:
            assert_same_rows(
                layout.read(table).collect(), awkward.table(table).collect()
            )
            assert SKEWED_USER_ID in {
                row.user_id for row in layout.read_heavy(table).collect()
            }
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            assert "Exchange" not in executed_plan(
                layout.read(PLAYERS).join(layout.read(SESSIONS), "user_id")
            )
            assert "Exchange" not in executed_plan(
                user_volume(*map(layout.read_ordinary, tables))
            )

    def test_skewed_users_get_one_file_per_shard(self, small, tmp_path):
        user_id_col = (
            F.when(F.col("id") < 200_020, F.col("id") % 20)
            .otherwise(99)
            .alias("user_id")
        )
        ids_df = small.spark.range(300_000).select(
            F.col("id").alias("event_id"), user_id_col
        )
        events = ids_df.crossJoin(small.events.drop("event_id", "user_id").limit(1))
        layout = UserBucketedLayout(small.spark, str(tmp_path))
        layout.write({EVENTS: events}, buckets=32)
        assert len(list(tmp_path.rglob("*.parquet"))) <= 20 * 2 + 10
        assert (
            layout.read_heavy(EVENTS)
            .filter("user_id = 99")
            .select(F.input_file_name())
            .distinct()
            .count()
            > 5
        )
