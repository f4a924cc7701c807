"""Versioned Parquet tables with atomic commits."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from playtally.session import default_settings
from playtally.storage import filesystem

APPEND = "append"
UPSERT = "upsert"
WHOLE = "whole"
DELETED = "row_deleted"
WRITE_NUMBER = "write_number"
MAX_LIVE_FOLDERS = 32
MAX_BROADCAST_UPSERT_BYTES = 8 * 2**20

# Listing a year of date partitions on the driver is faster than running a job with one task per partition.
_LISTING_DEFAULTS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "400"}
# Small writes that span many date partitions are slow for their size, so keep them spread across cores.
_MANY_FILES_DEFAULTS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}

KeyFilter = Callable[[DataFrame], DataFrame]


class Version(NamedTuple):
    """The data directory of one write. `name` is relative to the table path and `size` is in bytes."""

    number: int
    kind: str
    name: str
    size: int


class Commit(NamedTuple):
    """A table snapshot after one write: its `live` versions, oldest first, and the writer's metadata in `notes`."""

    live: list[Version]
    schema: dict | None
    notes: dict
    is_compaction: bool

    @property
    def number(self) -> int:
        return self.live[-1].number


@dataclass
class VersionedTable:
    """A table stored as a sequence of immutable Parquet directories.

    Each write goes to its own directory and becomes visible only once a commit record references it.
    An interrupted job therefore leaves the previous snapshot intact, and nothing is ever overwritten or
    deleted. Commit records are numbered consecutively, so the latest is found without listing the log.

    A write whose version `number` is already committed is a no-op, which makes micro-batch replays and
    job restarts idempotent. A table supports one writer at a time and any number of readers.

    `key` is required to write or read upserts. `schema` is required to read a table before its first write.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    schema: StructType | None = None
    partition_by: Sequence[str] = ()
    _known_commits: int = field(default=0, init=False, repr=False)

    def commits(self) -> Iterator[Commit]:
        """Yield commits newest first, so most callers avoid reading the full history."""
        for index in reversed(range(self._count_commits())):
            record = json.loads(filesystem.read_text(self.spark, self._record(index)))
            yield Commit(
                **record | {"live": [Version(*version) for version in record["live"]]}
            )

    def latest_number(self) -> int:
        """Return the latest committed version number, or -1 if there are no commits."""
        return next((commit.number for commit in self.commits()), -1)

    def notes(self) -> dict:
        """Return the metadata attached to the latest commit."""
        return next((commit.notes for commit in self.commits()), {})

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._count_commits() > 0

    def live_versions(self, as_of: int | None = None) -> list[Version]:
        """Return the versions that make up the current or `as_of` snapshot, oldest first."""
        return next(
            (
                commit.live
                for commit in self.commits()
                if as_of is None or commit.number <= as_of
            ),
            [],
        )

    def folder(self, version: Version) -> str:
        """Return the path of a version's data directory."""
        return f"{self.path}/{version.name}"

    def read(
        self, as_of: int | None = None, only: KeyFilter | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot at version `as_of`.

        `only` must filter on key columns alone. It runs before upserts are applied, so excluded rows are never merged.
        """
        return self.read_with_write_numbers(as_of, only).drop(WRITE_NUMBER)

    def read_with_write_numbers(
        self, as_of: int | None = None, only: KeyFilter | None = None
    ) -> DataFrame:
        """Like `read`, but add a `write_number` column with each row's source version."""
        versions = self.live_versions(as_of)
        if not versions:
            raise FileNotFoundError(f"No committed table at {self.path}")
        return _drop_tombstones(self._merged(versions, only))

    def read_or_empty(self) -> DataFrame:
        """Like `read`, but return an empty DataFrame with the declared `schema` if there are no commits."""
        if self.exists():
            return self.read()
        columns = [
            F.lit(None).cast(column.dataType).alias(column.name)
            for column in self.schema
        ]
        return self.spark.range(0).filter(F.lit(False)).select(*columns)

    def keys_changed_since(self, number: int) -> DataFrame:
        """Return the keys of all rows written or deleted after version `number`, for incremental consumers."""
        versions = self._written_since(number)
        if not versions:
            return self.read().filter(F.lit(False)).select(*self.key)
        if any(version.kind == WHOLE for version in versions):
            return self.read(as_of=number).unionByName(self.read()).select(*self.key)
        return self._scan(versions).select(*self.key)

    def appended_since(self, number: int, as_of: int) -> DataFrame | None:
        """Return rows appended in versions (`number`, `as_of`], or None if that range is empty or not append-only."""
        versions = [
            version
            for version in self._written_since(number)
            if version.number <= as_of
        ]
        return (
            self._scan(versions).drop(WRITE_NUMBER)
            if {version.kind for version in versions} == {APPEND}
            else None
        )

    def replace(
        self, rows: DataFrame, number: int | None = None, notes: Mapping | None = None
    ) -> None:
        """Replace the table's contents with `rows`."""
        self._add(rows, WHOLE, number, notes)

    def append(
        self, rows: DataFrame, number: int | None = None, notes: Mapping | None = None
    ) -> None:
        """Append rows. In a keyed table, their keys must never have been used before."""
        self._add(rows, APPEND, number, notes)

    def upsert(
        self,
        rows: DataFrame,
        number: int | None = None,
        delete_where: Column | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Insert or update one row per key, or delete it where `delete_where` is true.

        Only the given rows are written, so the cost scales with the change set rather than the table size.
        """
        columns = (self._stored_schema() or rows.schema).names
        changes_df = rows.select(
            *columns,
            (F.lit(False) if delete_where is None else delete_where).alias(DELETED),
        )
        if self.exists():
            self._add(changes_df, UPSERT, number, notes)
        else:
            self.replace(_drop_tombstones(changes_df), number, notes)

    def compact(self, start_index: int = 0) -> None:
        """Merge the live versions from `start_index` onward into one to reduce read amplification."""
        live = self.live_versions()
        if len(live) - start_index < 2:
            return
        merged_df = self._merged(live[start_index:])
        kind = (
            WHOLE
            if start_index == 0
            else UPSERT if DELETED in merged_df.columns else APPEND
        )
        merged_df = _drop_tombstones(merged_df) if kind == WHOLE else merged_df
        self._write(
            merged_df,
            self.new_folder(kind, live[-1].number),
            self.notes(),
            live[:start_index],
        )

    def new_folder(self, kind: str, number: int) -> str:
        """Return a path for one write attempt. A random suffix avoids collisions with interrupted attempts."""
        return f"{self.path}/version={number:012d}-{kind}-{uuid4().hex[:12]}"

    def commit(
        self,
        folder: str,
        notes: Mapping | None = None,
        base_versions: Sequence[Version] = (),
    ) -> None:
        """Commit a snapshot made up of `base_versions` and `folder`, a fully written path from `new_folder`."""
        name = folder.rpartition("/")[2]
        number, kind, _ = name.removeprefix("version=").split("-")
        version = Version(
            int(number), kind, name, filesystem.size_in_bytes(self.spark, folder)
        )
        schema = self.schema.jsonValue() if self.schema else None
        commit = Commit(
            [*base_versions, version],
            schema,
            dict(notes or {}),
            version.number == self.latest_number(),
        )
        filesystem.create_text_atomically(
            self.spark,
            self._record(self._count_commits()),
            json.dumps(commit._asdict()),
        )
        self._known_commits += 1

    def _written_since(self, number: int) -> list[Version]:
        newer_commits = takewhile(lambda commit: commit.number > number, self.commits())
        return [commit.live[-1] for commit in newer_commits if not commit.is_compaction]

    def _record(self, index: int) -> str:
        return f"{self.path}/_commits/{index:012d}.json"

    def _count_commits(self) -> int:
        """Count commit records by exponential search, starting from the cached count."""
        count, step = self._known_commits, 1
        while step:
            if filesystem.exists(self.spark, self._record(count + step - 1)):
                count, step = count + step, step * 2
            else:
                step //= 2
        self._known_commits = count
        return count

    def _add(
        self, rows: DataFrame, kind: str, number: int | None, notes: Mapping | None
    ) -> None:
        live = self.live_versions()
        latest_number = live[-1].number if live else -1
        if number is None:
            number = latest_number + 1
        if number <= latest_number:
            return
        if kind != WHOLE and len(live) >= MAX_LIVE_FOLDERS:
            self.compact(_find_compaction_start(live))
            live = self.live_versions()
        self._write(
            rows, self.new_folder(kind, number), notes, [] if kind == WHOLE else live
        )

    def _write(
        self,
        rows: DataFrame,
        folder: str,
        notes: Mapping | None,
        base_versions: Sequence[Version],
    ) -> None:
        if self.partition_by and self.key:
            # Rebalance to limit files per partition, and sort by key so lookups can skip data by key range.
            rows = rows.hint("rebalance", *self.partition_by).sortWithinPartitions(
                *self.key
            )
        with default_settings(
            self.spark, _MANY_FILES_DEFAULTS if self.partition_by else {}
        ):
            rows.write.parquet(folder, partitionBy=list(self.partition_by) or None)
        self.schema = StructType(
            [column for column in rows.schema if column.name != DELETED]
        )
        self.commit(folder, notes, base_versions)

    def _merged(
        self, versions: Sequence[Version], only: KeyFilter | None = None
    ) -> DataFrame:
        """Return the latest row per key across `versions`, with the tombstone flag if any version is an upsert."""
        only = only or (lambda rows: rows)
        upsert_versions = [version for version in versions if version.kind == UPSERT]
        base_versions = [version for version in versions if version.kind != UPSERT]
        if not upsert_versions:
            return only(self._scan(base_versions))
        if not self.key:
            raise ValueError(
                f"The table at {self.path} holds upserts, so it must be opened with its key"
            )

        changes_df = latest_df = only(self._scan(upsert_versions))
        if len(upsert_versions) > 1:
            values = F.struct(
                *[name for name in changes_df.columns if name not in self.key]
            )
            latest_df = changes_df.groupBy(*self.key).agg(
                F.max_by(values, WRITE_NUMBER).alias("newest")
            )
            latest_df = latest_df.select(*self.key, "newest.*").select(
                *changes_df.columns
            )
        if not base_versions:
            return latest_df
        # Broadcasting a few changed keys avoids shuffling the large base. Keys accumulate with every upsert,
        # though, and Spark underestimates their size from the compressed files, so large sets need a sort-merge hint.
        changed_keys_df = changes_df.select(*self.key)
        if (
            sum(version.size for version in upsert_versions)
            > MAX_BROADCAST_UPSERT_BYTES
        ):
            changed_keys_df = changed_keys_df.hint("merge")
        unchanged_df = only(self._scan(base_versions)).join(
            changed_keys_df, list(self.key), "left_anti"
        )
        return (
            unchanged_df.withColumn(DELETED, F.lit(False))
            .select(*latest_df.columns)
            .union(latest_df)
        )

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        tombstone_fields = (
            [StructField(DELETED, BooleanType())] if versions[0].kind == UPSERT else []
        )
        schema = StructType([*self._stored_schema(), *tombstone_fields])
        with default_settings(self.spark, _LISTING_DEFAULTS):
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*map(self.folder, versions))
            )
        if "version" not in df.columns:
            # An empty partitioned write produces no files, so the partition column is not discovered.
            df = df.withColumn("version", F.lit("0"))
        return df.select(
            *schema.names,
            F.substring_index("version", "-", 1).cast("bigint").alias(WRITE_NUMBER),
        )

    def _stored_schema(self) -> StructType | None:
        return self.schema or next(
            (StructType.fromJson(commit.schema) for commit in self.commits()), None
        )


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(~F.col(DELETED)).drop(DELETED) if DELETED in rows.columns else rows
    )


def _find_compaction_start(live: Sequence[Version]) -> int:
    """Return the index of the oldest version that is no larger than all later versions combined.

    This limits write amplification: a row is rewritten only when its directory doubles in size.
    """
    sizes = [version.size for version in live]
    return next(
        (index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])),
        len(live) - 2,
    )
