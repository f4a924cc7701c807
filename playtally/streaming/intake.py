"""Streaming validation of incoming money events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.operators.deliveries import check_deliveries
from playtally.outcomes import ACCEPTED
from playtally.schemas import EVENTS
from playtally.storage.versioned import VersionedTable
from playtally.streaming.base import StreamJob, aggregate_with_new_flag, cached


class EventIntakeStream(StreamJob):
    """Deduplicates messages and routes each one to the accepted table or the quarantine table."""

    name = "accepted_events"
    key = ("delivery_id",)
    columns = (
        "delivery_id BIGINT, event_id BIGINT, user_id BIGINT, event_time TIMESTAMP_NTZ, "
        "event_type STRING, amount DECIMAL(12,2)"
    )

    @property
    def quarantine(self) -> VersionedTable:
        """The table of rejected messages, with their validation outcome and raw timestamp string."""
        return self._table(
            "quarantined_events",
            f"{self.columns}, outcome STRING, event_time_text STRING",
        )

    def start(self, deliveries: DataFrame, players: DataFrame) -> StreamingQuery:
        """Start the query on a stream of incoming events; `players` is a static DataFrame."""
        quarantine = self.quarantine

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            # Semi-join first so that a small batch can be broadcast instead of shuffling all players.
            batch_players = players.join(
                batch.select("user_id").distinct(), "user_id", "left_semi"
            )
            with cached(batch), cached(
                check_deliveries(batch, EVENTS, batch_players)
            ) as validated_df:
                is_accepted = F.col("outcome") == ACCEPTED
                quarantine.append(
                    validated_df.filter(~is_accepted).select(*quarantine.schema.names),
                    batch_id,
                )
                self.table.append(
                    validated_df.filter(is_accepted).select(*self.table.schema.names),
                    batch_id,
                )

        # Redelivered messages match in every column, so the whole message can be the deduplication key.
        messages = aggregate_with_new_flag(deliveries, self.table.schema.names)
        return self._start(messages.filter("is_new").drop("is_new"), write_batch)

    def result(self) -> DataFrame:
        """Return every distinct message processed so far, accepted or quarantined, with its `outcome`."""
        accepted_df = super().result().withColumn("outcome", F.lit(ACCEPTED))
        return accepted_df.unionByName(
            self.quarantine.read_or_empty().select(*accepted_df.columns)
        )
