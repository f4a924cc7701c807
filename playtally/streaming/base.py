"""Shared utilities for streaming jobs: sources, checkpointing and exactly-once writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playtally.schemas import Table
from playtally.session import default_settings
from playtally.storage.filesystem import exists, require_path
from playtally.storage.versioned import VersionedTable

BatchWriter = Callable[[DataFrame, int], None]

# State is unbounded without a watermark, so use RocksDB to keep it on disk rather than on the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, folder: str, table: Table, max_files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files recursively from `folder` using the table's declared schema."""
    reader = spark.readStream.schema(table.schema)
    reader = reader.options(
        maxFilesPerTrigger=max_files_per_batch, recursiveFileLookup=True
    )
    return reader.parquet(require_path(folder, "stream folder"))


def aggregate_with_new_flag(
    stream: DataFrame, key_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by key, with `is_new` true only in the batch where the key first appears.

    In update mode, filtering on `is_new` deduplicates the stream. Unlike `dropDuplicates`, this
    combines duplicates before the shuffle, so a hot key does not overload a single task.
    """
    # The timestamp is the same for every row in a batch and does not change on replay.
    timestamped_df = stream.withColumn("batch_time", F.current_timestamp())
    return timestamped_df.groupBy(*key_columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"), *aggregates
    )


def _force_evaluation(rows: DataFrame) -> None:
    rows.write.format("noop").mode("append").save()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist and fully evaluate `rows` for a batch write, then unpersist on exit.

    A stateful batch needs this before a join, which may scan it twice or skip it if the other side
    is empty. Its state is committed only when the batch is fully consumed.
    """
    rows.persist()
    try:
        _force_evaluation(rows)
        yield rows
    finally:
        rows.unpersist()


class StreamJob:
    """A streaming job that maintains the table `<destination>/<name>`, with a checkpoint alongside it.

    Restarting with the same destination resumes from the checkpoint. Writes are versioned by batch
    ID, so a replayed batch is not applied twice. With an `interval` such as '1 minute' the job runs
    until stopped; otherwise it processes the available data and terminates.
    """

    name: ClassVar[str]
    key: ClassVar[tuple[str, ...]]
    columns: ClassVar[str]

    def __init__(
        self, spark: SparkSession, destination: str, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.destination = require_path(destination, "destination folder")
        self.interval = interval
        self.table = self._table(self.name, self.columns)

    def result(self) -> DataFrame:
        """Return the current contents of the output table."""
        return self.table.read_or_empty()

    def _table(self, name: str, schema_ddl: str) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.destination}/{name}",
            self.key,
            StructType.fromDDL(schema_ddl),
        )

    def _start(self, updates: DataFrame, write_batch: BatchWriter) -> StreamingQuery:
        """Start the `updates` query, passing each batch to `write_batch`, whose last write must be to `self.table`."""
        checkpoint_path = f"{self.table.path}_progress"
        if self.table.exists() and not exists(self.spark, checkpoint_path):
            raise FileNotFoundError(
                f"{checkpoint_path} is gone, so new batches would be mistaken for ones already written"
            )

        def write_idempotently(batch: DataFrame, batch_id: int) -> None:
            if batch_id > self.table.latest_number():
                write_batch(batch, batch_id)
            else:
                # This batch is already written, but Spark must still evaluate it to update the state store.
                _force_evaluation(batch)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            updates.writeStream.outputMode("update")
            .foreachBatch(write_idempotently)
            .trigger(**trigger)
        )
        with default_settings(self.spark, STATE_STORE_DEFAULTS):
            return writer.start(checkpointLocation=checkpoint_path)
