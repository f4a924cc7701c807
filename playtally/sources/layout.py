"""Partitioned and bucketed table layouts that speed up common queries.

Analyses filter fact tables by date and join them by user. Partitioning by date enables partition
pruning, and bucketing tables identically by user avoids shuffles in joins.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.functions.dates import date_literal, day_of
from playtally.operators.frames import union_frames
from playtally.operators.skew import LookupTable, heavy_keys
from playtally.parallel import run_concurrently
from playtally.schemas import DATE, DAY, Table
from playtally.storage import filesystem
from playtally.storage.versioned import WHOLE, VersionedTable

ROWS_PER_BUCKET = 10_000_000


@dataclass(frozen=True)
class DatePartitionedLayout:
    """Copies of tables partitioned by a derived `day` column.

    `path` can be used as a `Dataset` location, so analyses of recent dates scan only those partitions.
    """

    spark: SparkSession
    path: str

    def write(self, table: Table, rows: DataFrame) -> None:
        """Replace the partitioned copy of a table, rebalancing to split large partitions and coalesce small ones."""
        self._stored(table).replace(
            rows.withColumn(DAY, day_of(table.time_column)).hint("rebalance", DAY)
        )

    def read(
        self, table: Table, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read rows from `start_date` to `end_date` inclusive, scanning only the matching partitions."""
        df = self._stored(table).read()
        if start_date:
            df = df.filter(F.col(DAY) >= date_literal(start_date))
        if end_date:
            df = df.filter(F.col(DAY) <= date_literal(end_date))
        return df

    def _stored(self, table: Table) -> VersionedTable:
        schema = table.schema.add(DAY, DATE)
        return VersionedTable(
            self.spark, f"{self.path}/{table.name}", schema=schema, partition_by=[DAY]
        )


@dataclass(frozen=True)
class UserBucketedLayout:
    """Copies of tables bucketed and sorted by user_id, for shuffle-free joins and aggregations by user.

    Each bucket is read by a single task, so a skewed user would create a straggler. Users large enough
    to fill half a bucket therefore go to a separate partition in every table, in files of about that
    size, which `read_heavy` reads in parallel.
    """

    spark: SparkSession
    path: str

    def write(
        self, tables: Mapping[Table, DataFrame], buckets: int | None = None
    ) -> None:
        """Replace all bucketed tables in one commit. By default, the bucket count scales with the row count."""
        user_ids_df = union_frames(
            df.select("user_id")
            for table, df in tables.items()
            if table.key != "user_id"
        )
        row_count = user_ids_df.count()
        if buckets is None:
            target_buckets = max(
                row_count // ROWS_PER_BUCKET, self.spark.sparkContext.defaultParallelism
            )
            buckets = min(
                target_buckets,
                int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
            )
        skewed_keys = LookupTable(
            heavy_keys(user_ids_df, ["user_id"], shard_rows=row_count // buckets // 2),
            ["user_id"],
        )
        version_path = self._versions.new_folder(
            WHOLE, self._versions.latest_number() + 1
        )
        version = _LayoutVersion(f"{version_path}/buckets-{buckets}")

        def write_bucketed_table(table: Table) -> None:
            tagged_df = skewed_keys.attach(
                tables[table], spread_by=table.columns[0], how="left"
            )
            # Non-skewed users go to their bucket's task. Skewed users are salted, with each shard going to one task.
            is_skewed = F.isnotnull("shards")
            salt = F.pmod(F.xxhash64(*table.columns), F.col("shards"))
            salted_key = F.when(is_skewed, F.xxhash64("user_id", salt)).otherwise(
                F.col("user_id")
            )
            df = tagged_df.repartition(buckets, salted_key).select(
                *table.columns, is_skewed.cast("int").alias("heavy")
            )
            writer = (
                df.write.partitionBy("heavy")
                .bucketBy(buckets, "user_id")
                .sortBy("user_id")
            )
            writer.saveAsTable(
                version.catalog_name(table), format="parquet", path=version.files(table)
            )

        run_concurrently(self.spark, write_bucketed_table, tables)
        self._versions.commit(version_path)

    def read(self, table: Table) -> DataFrame:
        """Read all rows of a table, bucketed by user."""
        return self._bucketed(table).drop("heavy")

    def read_ordinary(self, table: Table) -> DataFrame:
        """Read the rows of non-skewed users, bucketed by user."""
        return self._bucketed(table).filter("heavy = 0").drop("heavy")

    def read_heavy(self, table: Table) -> DataFrame:
        """Read the rows of skewed users, with input splits based on size rather than buckets."""
        df = self.spark.read.schema(_schema_with_skew_flag(table)).parquet(
            self._committed().files(table)
        )
        return df.filter("heavy = 1").drop("heavy")

    @property
    def _versions(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/by_user")

    def _committed(self) -> _LayoutVersion:
        for version in self._versions.live_versions():
            return _LayoutVersion(
                next(
                    filesystem.matching(
                        self.spark, f"{self._versions.folder(version)}/buckets-*"
                    )
                )
            )
        raise FileNotFoundError(f"No committed layout at {self._versions.path}")

    def _bucketed(self, table: Table) -> DataFrame:
        """Read a bucketed table, registering it if needed because Spark gets bucket specs only from the catalog."""
        version = self._committed()
        name = version.catalog_name(table)
        if not self.spark.catalog.tableExists(name):
            self.spark.sql(
                f"CREATE TABLE {name} ({_schema_with_skew_flag(table).toDDL()}) USING parquet PARTITIONED BY (heavy) "
                f"CLUSTERED BY (user_id) SORTED BY (user_id) INTO {version.buckets} BUCKETS LOCATION :files",
                args={"files": version.files(table)},
            )
            self.spark.catalog.recoverPartitions(name)
        return self.spark.table(name)


@dataclass(frozen=True)
class _LayoutVersion:
    """One version of a `UserBucketedLayout`, stored in `version=<number>-whole-<attempt>/buckets-<count>`."""

    folder: str

    @property
    def buckets(self) -> int:
        return int(self.folder.rpartition("-")[2])

    def files(self, table: Table) -> str:
        return f"{self.folder}/{table.name}"

    def catalog_name(self, table: Table) -> str:
        """Return a table name unique to this write, so catalog entries are never replaced."""
        attempt_id = self.folder.rpartition("/")[0].rpartition("-")[2]
        return f"{table.name}_by_user_{attempt_id}"


def _schema_with_skew_flag(table: Table) -> StructType:
    return table.schema.add("heavy", "integer")
