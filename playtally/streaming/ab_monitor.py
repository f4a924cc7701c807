"""Cumulative metrics for running A/B tests, by day since each participant's start date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.arithmetic import count_or_zero, from_cents, money_sum, ratio
from playtally.functions.arrays import array_sum
from playtally.operators.activity import purchases
from playtally.operators.experiments import METRIC_DAYS, participants
from playtally.operators.frames import union_frames
from playtally.storage.scratch import materialize
from playtally.streaming.base import StreamJob, cached
from playtally.streaming.user_state import Records, with_user_state

ARM_KEY = ["test_name", "test_group"]


def _buyer_updates(events: DataFrame) -> DataFrame:
    """For each buyer in a batch, emit `[day, cents, is_old]` for the batch's purchase dates and all previously seen ones."""

    def update_state(
        seen_days: Records, daily_totals: Records
    ) -> tuple[Records, Records]:
        updates = [[day, cents, 0] for day, _, cents in daily_totals] + [
            [day, 0, 1] for (day,) in seen_days
        ]
        return [[day] for day in {day for day, *_ in updates}], updates

    return with_user_state(purchases(events), "event_time", "amount", update_state)


def _compute_metric_deltas(
    participants_df: DataFrame, updates: DataFrame, days: int
) -> DataFrame:
    """Compute each participant's increment to cumulative `buyers` and `purchase_amount` per test day for a batch."""
    joined_df = participants_df.join(updates, "user_id").withColumn(
        "test_day", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    start_day = F.unix_date("test_start_date")
    purchases_to_date = F.filter(
        "news", lambda entry: entry[0].between(start_day, start_day + F.col("test_day"))
    )
    is_new_buyer = (F.size(purchases_to_date) > 0) & ~F.exists(
        purchases_to_date, lambda entry: entry[2] == 1
    )
    amount = from_cents(
        array_sum(F.transform(purchases_to_date, lambda entry: entry[1]))
    )
    return joined_df.select(
        *ARM_KEY,
        "test_day",
        is_new_buyer.cast("int").alias("buyers"),
        amount.alias("purchase_amount"),
    )


class AbMonitorStream(StreamJob):
    """Maintains cumulative purchases per participant for each arm and test day.

    Arm sizes are computed once. Each buyer's purchase dates are kept in state, so a batch updates
    the small monitoring table incrementally without rereading earlier events.
    """

    name = "ab_monitor"
    key = (*ARM_KEY, "test_day")
    columns = (
        "test_name STRING, test_group STRING, test_day INT, participants BIGINT, buyers BIGINT, "
        "purchase_amount DECIMAL(22,2), mean_amount DECIMAL(25,5)"
    )

    def start(
        self, events: DataFrame, assignments: DataFrame, days: int = METRIC_DAYS
    ) -> StreamingQuery:
        """Start the query on a stream of money events; `assignments` is a static DataFrame."""
        participants_df = materialize(participants(assignments), "participants")
        arm_sizes = participants_df.groupBy(*ARM_KEY).agg(
            F.count("*").alias("participants")
        )
        initial_totals = arm_sizes.withColumn(
            "test_day", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            previous_totals = (
                self.table.read() if self.table.exists() else initial_totals
            )
            with cached(batch):
                totals = (
                    union_frames(
                        [
                            previous_totals,
                            _compute_metric_deltas(participants_df, batch, days),
                        ]
                    )
                    .groupBy(*self.key)
                    .agg(
                        F.sum("participants").alias("participants"),
                        count_or_zero(F.sum("buyers")).alias("buyers"),
                        money_sum("purchase_amount").alias("purchase_amount"),
                    )
                )
                mean_amount = ratio("purchase_amount", "participants", 5)
                self.table.replace(
                    totals.withColumn("mean_amount", mean_amount), batch_id
                )

        return self._start(_buyer_updates(events), write_batch)
