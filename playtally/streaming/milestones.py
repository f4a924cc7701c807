"""Funnel milestones per player, updated incrementally from the session and event streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.dates import day_of
from playtally.operators.frames import union_frames
from playtally.schemas import DEPOSIT, PURCHASE
from playtally.streaming.base import StreamJob, cached


class MilestoneStream(StreamJob):
    """Maintains each player's first and last session, first deposit and first purchase.

    Each batch upserts only the players it contains.
    """

    name = "user_milestones"
    key = ("user_id",)
    columns = (
        "user_id BIGINT, first_session TIMESTAMP_NTZ, last_session TIMESTAMP_NTZ, "
        "first_deposit TIMESTAMP_NTZ, first_purchase TIMESTAMP_NTZ, days_to_first_purchase INT"
    )

    def start(
        self, sessions: DataFrame, events: DataFrame, players: DataFrame
    ) -> StreamingQuery:
        """Start the query on a stream of sessions and a stream of money events; `players` is a static DataFrame."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            days_to_first_purchase = F.datediff(
                day_of("first_purchase"), "registration_date"
            ).alias("days_to_first_purchase")
            with cached(batch):
                self.table.upsert(
                    batch.join(players, "user_id").select(
                        *batch.columns, days_to_first_purchase
                    ),
                    batch_id,
                )

        payments = events.filter(F.col("event_type").isin(DEPOSIT, PURCHASE))
        updates = (
            union_frames([sessions, payments])
            .groupBy("user_id")
            .agg(
                F.min("session_start").alias("first_session"),
                F.max("session_start").alias("last_session"),
                *[
                    F.min(
                        F.when(F.col("event_type") == event_type, F.col("event_time"))
                    ).alias(f"first_{event_type}")
                    for event_type in (DEPOSIT, PURCHASE)
                ],
            )
        )
        return self._start(updates, write_batch)
