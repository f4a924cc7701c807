"""Daily KPIs, updated incrementally from the session and event streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.arithmetic import count_or_zero
from playtally.functions.dates import day_of
from playtally.operators.activity import amount_if
from playtally.operators.frames import union_frames
from playtally.operators.kpis import DAILY_SUMS, total_daily_kpis
from playtally.schemas import DEPOSIT, PURCHASE
from playtally.streaming.base import StreamJob, aggregate_with_new_flag


class DailyKpiStream(StreamJob):
    """Maintains the table that `operators.kpis.daily_kpis` computes in batch mode.

    The state has one entry per user and active date, which makes DAU exact, and one entry per date
    with a null `user_id` for that date's running totals.
    """

    name = "daily_kpis"
    key = ("day",)
    columns = (
        "day DATE, dau BIGINT, purchases_sum DECIMAL(22,2), deposits_sum DECIMAL(22,2), "
        "revenue_sum DECIMAL(22,2), arpdau DECIMAL(22,2)"
    )

    def start(self, sessions: DataFrame, events: DataFrame) -> StreamingQuery:
        """Start the query on a stream of sessions and a stream of money events."""
        session_day = day_of("session_start").alias("day")
        user_activity = sessions.select(session_day, "user_id")
        revenue = sessions.select(session_day, F.col("revenue").alias("revenue_sum"))
        payments = events.select(
            day_of("event_time").alias("day"),
            amount_if(PURCHASE).alias("purchases_sum"),
            amount_if(DEPOSIT).alias("deposits_sum"),
        )
        sum_exprs = [F.sum(name).alias(name) for name in DAILY_SUMS]
        updates = aggregate_with_new_flag(
            union_frames([user_activity, revenue, payments]),
            ["day", "user_id"],
            *sum_exprs,
        )
        return self._start(updates, self._write_batch)

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add the batch's new users to the stored DAU and overwrite the stored sums with its running totals."""
        daily_updates = batch.groupBy("day").agg(
            F.count_if(F.col("is_new") & F.isnotnull("user_id")).alias("new_users"),
            *[F.max(name).alias(f"new_{name}") for name in DAILY_SUMS],
        )
        merged_df = daily_updates.join(self.result(), "day", "full").select(
            "day",
            (count_or_zero("dau") + count_or_zero("new_users")).alias("dau"),
            *[F.coalesce(f"new_{name}", name).alias(name) for name in DAILY_SUMS],
        )
        self.table.replace(total_daily_kpis(merged_df), batch_id)
