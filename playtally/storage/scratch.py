"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from playtally.session import default_settings
from playtally.storage import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Upstream shuffle files are no longer needed once a table is written.
FREE_SHUFFLE_FILES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def _new_folder(spark: SparkSession, label: str) -> filesystem.TemporaryFolder:
    return filesystem.TemporaryFolder(spark, shared_folder(spark), f"playtally-{label}")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage and return its path. It is deleted on application exit."""
    return _new_folder(spark, label).path


def write_scratch(rows: DataFrame, label: str) -> str:
    """Write `rows` as Parquet to a new scratch directory and return its path."""
    path = scratch_folder(rows.sparkSession, label)
    rows.write.mode("append").parquet(path)
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to Parquet and read them back to truncate their lineage.

    This is preferred to `checkpoint()` because later reads benefit from column pruning
    and Spark has size statistics for join planning.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(
        write_scratch(rows, label)
    )


class ScratchSpace:
    """Context manager that tracks a job's intermediate tables and deletes them on exit.

    Any table that the job's result still depends on must be passed to `keep`.
    """

    def __init__(self) -> None:
        self._tables: list[tuple[DataFrame, filesystem.TemporaryFolder]] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self.release(*[df for df, _ in self._tables])

    def materialize(
        self, rows: DataFrame, label: str, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Write `rows` and read them back to truncate their lineage. `options` are passed to the Parquet writer."""
        spark = rows.sparkSession
        temp_dir = _new_folder(spark, label)
        with default_settings(spark, FREE_SHUFFLE_FILES):
            rows.write.mode("append").options(
                **{"compression": "zstd", **(options or {})}
            ).parquet(temp_dir.path)
        df = spark.read.schema(rows.schema).parquet(temp_dir.path)
        self._tables.append((df, temp_dir))
        return df

    def path_of(self, df: DataFrame) -> str:
        """Return the path of a DataFrame materialized by this scratch space."""
        return next(
            temp_dir.path for tracked_df, temp_dir in self._tables if tracked_df is df
        )

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files backing the given DataFrames. Untracked DataFrames are ignored."""
        for temp_dir in self._forget(dfs):
            temp_dir.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Retain a DataFrame's files beyond the `with` block, until the application exits."""
        self._forget([df])
        return df

    def _forget(self, dfs: Sequence[DataFrame]) -> list[filesystem.TemporaryFolder]:
        df_ids = set(map(id, dfs))
        temp_dirs = [temp_dir for df, temp_dir in self._tables if id(df) in df_ids]
        self._tables = [entry for entry in self._tables if id(entry[0]) not in df_ids]
        return temp_dirs
