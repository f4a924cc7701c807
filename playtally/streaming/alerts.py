"""Alerts for users whose spend over a rolling window exceeds a threshold."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.dates import day_of
from playtally.operators.activity import purchases
from playtally.streaming.base import StreamJob


def trailing_spend(events: DataFrame, days: int) -> DataFrame:
    """Compute `rolling_amount`, `purchases` and a `near_refund` flag per user and purchase date.

    Windows that end in the same block of `days` dates are aggregated in one row, so a purchase
    updates at most two state entries rather than one for each window that contains it.
    """
    epoch_day = F.unix_date(day_of("event_time"))
    block_starts = F.array_distinct(
        F.array(
            *[
                end - F.pmod(end, F.lit(days))
                for end in (epoch_day, epoch_day + days - 1)
            ]
        )
    )
    block_purchases = (
        purchases(events)
        .withColumn("block", F.explode(block_starts))
        .withColumn("place", epoch_day - F.col("block"))
    )

    def aggregate_window(end_offset: int) -> Column:
        amount = F.when(
            F.col("place").between(end_offset - days + 1, end_offset), F.col("amount")
        )
        return F.struct(
            F.date_from_unix_date(F.col("block") + end_offset).alias("day"),
            F.sum(amount).alias("rolling_amount"),
            F.count(amount).alias("purchases"),
            F.max(F.col("place") == end_offset).alias("is_purchase_date"),
        )

    totals = block_purchases.groupBy("user_id", "block").agg(
        F.array(*map(aggregate_window, range(days))).alias("windows"),
        F.max(F.col("amount") < 0).alias("near_refund"),
    )
    return totals.select("user_id", F.inline("windows"), "near_refund").filter(
        "is_purchase_date"
    )


class SpendAlertStream(StreamJob):
    """Maintains a row for each user and purchase date whose trailing total exceeds the threshold.

    A late-arriving purchase can create, update or, if negative, retract alerts for the following
    days. The state therefore holds the total of every window that contains a purchase.
    """

    name = "spend_alerts"
    key = ("user_id", "day")
    columns = "user_id BIGINT, day DATE, rolling_amount DECIMAL(22,2), purchases BIGINT"

    def start(
        self, events: DataFrame, days: int = 7, threshold: int | Decimal = 100
    ) -> StreamingQuery:
        """Start the query on a stream of money events."""
        exceeds_threshold = F.col("rolling_amount") > threshold
        # Without refunds a total only grows, so one within the threshold never had an alert to retract.
        updates = trailing_spend(events, days).filter(
            exceeds_threshold | F.col("near_refund")
        )
        return self._start(
            updates.select(*self.table.schema.names),
            lambda batch, batch_id: self.table.upsert(
                batch, batch_id, delete_where=~exceeds_threshold
            ),
        )
