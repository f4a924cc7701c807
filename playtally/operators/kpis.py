"""Dashboard KPI tables combining activity and monetization metrics."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    count_or_zero,
    mean_from_total,
    money_sum,
    ratio,
)
from playtally.functions.dates import day_of, month_of
from playtally.operators.activity import SUMS_BY_TYPE, amount_if, user_activity
from playtally.operators.calendars import ordered_series_window, fill_calendar
from playtally.operators.frames import union_frames
from playtally.schemas import DEPOSIT, PURCHASE

DAILY_SUMS = ("purchases_sum", "deposits_sum", "revenue_sum")
SESSION_METRICS = ("dau", "revenue_sum")
EVENT_METRICS = ("purchases_sum", "deposits_sum", "events")


def daily_play(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `SESSION_METRICS` for each date on which a session starts."""
    return sessions.groupBy(*by, day_of("session_start").alias("day")).agg(
        F.count_distinct("user_id").alias("dau"), F.sum("revenue").alias("revenue_sum")
    )


def daily_money(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `EVENT_METRICS` for each date with an event of any type."""
    return events.groupBy(*by, day_of("event_time").alias("day")).agg(
        F.sum(amount_if(PURCHASE)).alias("purchases_sum"),
        F.sum(amount_if(DEPOSIT)).alias("deposits_sum"),
        F.count("*").alias("events"),
    )


def total_daily_kpis(
    partial_aggs: DataFrame, by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Sum partial aggregates of `dau` and `DAILY_SUMS` into the daily KPI table, adding any `extra` aggregates."""
    totals = partial_aggs.groupBy(*by, "day").agg(
        count_or_zero(F.sum("dau")).alias("dau"),
        *[money_sum(name).alias(name) for name in DAILY_SUMS],
        *extra,
    )
    return totals.withColumn("arpdau", ratio("purchases_sum", "dau", 2))


def daily_kpis(
    sessions: DataFrame, events: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute active users, purchases, deposits, net revenue and ARPDAU for each date in either table.

    `by` lists additional grouping columns, which must exist in both tables.
    """
    return total_daily_kpis(
        union_frames([daily_play(sessions, by), daily_money(events, by)]), by
    )


def daily_cash_flow(events: DataFrame) -> DataFrame:
    """Compute daily totals by event type, the company's `net_cash` and the running `player_balance` it owes.

    Deposits and bonuses increase the player balance; purchases and withdrawals decrease it.
    """
    daily = events.groupBy(day_of("event_time").alias("day")).agg(
        *[
            money_sum(amount_if(event_type)).alias(name)
            for name, event_type in SUMS_BY_TYPE.items()
        ]
    )
    net_cash = F.col("deposits_sum") - F.col("redeems_sum")
    balance = F.sum(net_cash + F.col("bonuses_sum") - F.col("purchases_sum")).over(
        ordered_series_window()
    )
    cash_flow_cols = {
        "net_cash": net_cash.cast(MONEY_TOTAL_TYPE),
        "player_balance": balance.cast(MONEY_TOTAL_TYPE),
    }
    return fill_calendar(daily).withColumns(cash_flow_cols).orderBy("day")


def _aggregate_by_segment(
    players: DataFrame, activity: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    return (
        activity.join(players, "user_id")
        .groupBy("period", *dimensions)
        .agg(
            F.count_if("played").alias("active_users"),
            money_sum("revenue").alias("revenue"),
            F.count_if("purchased").alias("payers"),
            money_sum("purchase_amount").alias("purchase_amount"),
        )
    )


def country_kpis(
    players: DataFrame, sessions: DataFrame, events: DataFrame, by: str = "country"
) -> DataFrame:
    """Compute mean DAU, ARPDAU and payer conversion per `by` group, over the dates on which it had active users."""
    daily = _aggregate_by_segment(
        players, user_activity(sessions, events, day_of), [by]
    ).filter("active_users > 0")
    user_days = F.sum("active_users")
    return daily.groupBy(by).agg(
        F.avg("active_users").alias("avg_dau"),
        mean_from_total(F.sum("purchase_amount"), user_days).alias("arpdau"),
        (F.sum("payers") / user_days).alias("payer_conversion"),
    )


def segment_kpis(
    players: DataFrame,
    sessions: DataFrame,
    events: DataFrame,
    dimensions: Sequence[str] = ("country", "source", "device"),
) -> DataFrame:
    """Compute monthly activity and monetization KPIs for each subset of `dimensions`; a null dimension means all.

    Each player belongs to exactly one segment at the finest grain, so distinct counts are additive
    and subtotals are rolled up from those segments instead of from the fact tables.
    """
    segments = _aggregate_by_segment(
        players, user_activity(sessions, events, month_of), dimensions
    )
    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    totals = segments.groupingSets(
        [("period", *subset) for subset in subsets], "period", *dimensions
    ).agg(
        F.sum("active_users").alias("mau"),
        money_sum("revenue").alias("revenue"),
        F.sum("payers").alias("payers"),
        money_sum("purchase_amount").alias("purchase_amount"),
    )
    return totals.withColumnRenamed("period", "month").withColumn(
        "arppu", ratio("purchase_amount", "payers", 5)
    )
