"""Monetization metrics: payers, spend and conversion.

There are two monetary measures. A session's `revenue` is the company's net revenue and may be
negative. ARPPU, ARPDAU and conversion rates use the event `amount` instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.arithmetic import (
    cents,
    count_or_zero,
    money_or_zero,
    money_sum,
    percent,
    ratio,
)
from playtally.functions.dates import day_of, month_of
from playtally.operators.activity import (
    fact_day,
    first_events,
    latest_date_subquery,
    purchases,
    user_activity,
)
from playtally.operators.calendars import full_series_window
from playtally.operators.engagement import dau
from playtally.operators.ranking import with_ntiles
from playtally.operators.skew import running_max
from playtally.schemas import DEPOSIT, PURCHASE
from playtally.storage.scratch import materialize


def top_games(sessions: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` games by net revenue, breaking ties by name in ascending order."""
    totals = sessions.groupBy("game_played").agg(money_sum("revenue").alias("revenue"))
    return totals.orderBy(F.desc("revenue"), "game_played").limit(k)


def paying_users(
    events: DataFrame, event_types: Sequence[str] = (DEPOSIT, PURCHASE)
) -> DataFrame:
    """Return a single row counting the distinct users with an event in `event_types`."""
    return events.filter(F.col("event_type").isin(*event_types)).agg(
        F.count_distinct("user_id").alias("payers")
    )


def recent_spenders(
    events: DataFrame,
    lookback_days: int = 7,
    threshold: int | Decimal = 100,
    strict: bool = False,
) -> DataFrame:
    """Return users whose recent purchase total is at least `threshold`, or exceeds it if `strict`.

    The lookback window starts `lookback_days` before the latest date of any event and includes
    both ends, so it covers `lookback_days + 1` dates.
    """
    day = fact_day(events, "event_time")
    # Only a comparison with a bare subquery is pushed down to the file scan, so subtract inside the subquery.
    recent_purchases = purchases(events).filter(
        day >= events.select(F.max(day) - lookback_days).scalar()
    )
    totals = recent_purchases.groupBy("user_id").agg(
        money_sum("amount").alias("amount")
    )
    return totals.filter(
        F.col("amount") > threshold if strict else F.col("amount") >= threshold
    )


def with_first_deposit(players: DataFrame, events: DataFrame) -> DataFrame:
    """Add `first_deposit`, `first_deposit_date` and `days_to_deposit` to players, all null for non-depositors."""
    deposit_date = day_of("first_deposit")
    return players.join(first_events(events, DEPOSIT), "user_id", "left").withColumns(
        {
            "first_deposit_date": deposit_date,
            "days_to_deposit": F.datediff(deposit_date, "registration_date"),
        }
    )


def first_deposit(players: DataFrame, events: DataFrame) -> DataFrame:
    """Return each player's first deposit date and calendar days to deposit, both null for non-depositors."""
    columns = ["user_id", "registration_date", "first_deposit_date", "days_to_deposit"]
    return with_first_deposit(players, events).select(*columns).orderBy("user_id")


def deposit_conversion(
    players: DataFrame,
    events: DataFrame,
    window_days: int = 7,
    by: str = "source",
    fill_zero: bool = False,
) -> DataFrame:
    """Compute the share of players per `by` group who first deposit less than `window_days` days after registering.

    For groups with no conversions, the count and rate are null, or 0 with `fill_zero`.
    """
    converted_count = F.count_if(F.col("days_to_deposit") < window_days)
    if not fill_zero:
        converted_count = F.when(converted_count > 0, converted_count)
    counts = (
        with_first_deposit(players, events)
        .groupBy(by)
        .agg(F.count("*").alias("users"), converted_count.alias("converted"))
    )
    return counts.withColumn("conversion", ratio("converted", "users", 5))


def time_to_deposit(
    players: DataFrame, events: DataFrame, by: str = "source"
) -> DataFrame:
    """Estimate cumulative deposit conversion (Kaplan-Meier) for each day since registration with a first deposit.

    A player is `at_risk` until they deposit or the data ends, so recent registrations are
    right-censored instead of counted as never converting. A deposit before registration counts on day 0.
    """
    tenure_days = F.datediff(
        latest_date_subquery(events, "event_time"), "registration_date"
    )
    has_deposit = F.isnotnull("days_to_deposit")
    exit_day = F.when(has_deposit, F.greatest("days_to_deposit", F.lit(0))).otherwise(
        tenure_days
    )
    observations = (
        with_first_deposit(players, events)
        .withColumn("life_day", exit_day)
        .filter("life_day >= 0")
    )
    exit_counts = observations.groupBy(by, "life_day").agg(
        F.count("*").alias("leaving"), F.count_if(has_deposit).alias("first_deposits")
    )
    group_window = Window.partitionBy(by)
    at_risk = (
        F.sum("leaving").over(group_window.orderBy(F.desc("life_day"))).alias("at_risk")
    )
    survival_prob = F.product(1 - F.col("first_deposits") / F.col("at_risk")).over(
        group_window.orderBy("life_day")
    )
    risk_table = exit_counts.select(by, "life_day", at_risk, "first_deposits").filter(
        "first_deposits > 0"
    )
    return risk_table.withColumn("conversion", 1 - survival_prob)


def payer_conversion(
    sessions: DataFrame, events: DataFrame, active_only: bool = False
) -> DataFrame:
    """Compute the ratio of purchasers to active users for each date with a session.

    By default, all of a day's purchasers are counted, so the ratio can exceed 1, and `payers` is null
    when there are none. With `active_only`, only purchasers with a session that day are counted.
    """
    if active_only:
        active_user_days = user_activity(sessions, events, day_of).filter("played")
        daily = active_user_days.groupBy(F.col("period").alias("day")).agg(
            F.count("*").alias("dau"), F.count_if("purchased").alias("payers")
        )
    else:
        purchases_by_day = purchases(events).groupBy(day_of("event_time").alias("day"))
        daily = dau(sessions).join(
            purchases_by_day.agg(F.count_distinct("user_id").alias("payers")),
            "day",
            "left",
        )
    return daily.withColumn(
        "conversion", ratio(count_or_zero("payers"), "dau", 5)
    ).orderBy("day")


def arppu(events: DataFrame) -> DataFrame:
    """Compute monthly ARPPU: total purchase amount divided by distinct purchasers."""
    monthly = (
        purchases(events)
        .groupBy(month_of("event_time").alias("month"))
        .agg(
            F.count_distinct("user_id").alias("payers"),
            money_sum("amount").alias("purchase_amount"),
        )
    )
    return monthly.withColumn("arppu", ratio("purchase_amount", "payers", 5)).orderBy(
        "month"
    )


def arpdau(
    sessions: DataFrame, events: DataFrame, fill_zero: bool = False
) -> DataFrame:
    """Compute ARPDAU (purchase amount per active user) for each date with a session.

    Dates without purchases return nulls, or zeros with `fill_zero`.
    """
    purchases_by_day = purchases(events).groupBy(day_of("event_time").alias("day"))
    daily = dau(sessions).join(
        purchases_by_day.agg(money_sum("amount").alias("amount")), "day", "left"
    )
    amount = money_or_zero("amount") if fill_zero else F.col("amount")
    amount_per_user = ratio(amount, "dau", 2)
    return daily.select(
        "day", amount.alias("purchase_amount"), "dau", amount_per_user.alias("arpdau")
    ).orderBy("day")


def revenue_mix(
    players: DataFrame, sessions: DataFrame, by: Sequence[str] = ("source", "device")
) -> DataFrame:
    """Compute net revenue per segment and month, its share of the monthly total, and the segment's all-time share.

    Revenue can be negative, so percentages may fall outside 0 to 100. Users missing from `players`
    form a null segment that is included in the totals but has no all-time share.
    """
    user_months = sessions.groupBy(
        "user_id", month_of("session_start").alias("month")
    ).agg(F.sum("revenue").alias("revenue"))
    segment_months = (
        user_months.join(players, "user_id", "left")
        .groupBy(*by, "month")
        .agg(money_sum("revenue").alias("revenue"))
    )
    monthly_totals = segment_months.groupBy("month").agg(
        F.sum("revenue").alias("month_total")
    )
    monthly_totals = monthly_totals.withColumn(
        "grand_total", F.sum("month_total").over(full_series_window())
    )
    segment_total = F.sum("revenue").over(Window.partitionBy(*by))
    shares = segment_months.join(monthly_totals, "month", "left").select(
        *by,
        "month",
        "revenue",
        percent("revenue", "month_total").alias("pct_of_month"),
        F.when(F.isnotnull(by[0]), percent(segment_total, "grand_total")).alias(
            "pct_of_total"
        ),
    )
    return shares.orderBy(*[F.asc_nulls_last(name) for name in by], "month")


def spend_concentration(events: DataFrame, tiers: int = 10) -> DataFrame:
    """Split purchasers into equal-sized tiers by descending lifetime spend and compute each tier's share of spend."""
    totals = (
        purchases(events).groupBy("user_id").agg(money_sum("amount").alias("spend"))
    )
    payers = materialize(totals, "payer-totals")
    tiered_payers = with_ntiles(payers, {"tier": -cents("spend")}, "user_id", tiers)
    summary = tiered_payers.groupBy("tier").agg(
        F.count("*").alias("payers"),
        F.min("spend").alias("lowest_spend"),
        money_sum("spend").alias("purchase_amount"),
    )
    share = percent("purchase_amount", payers.select(F.sum("spend")).scalar())
    return summary.withColumn("pct_of_total", share).orderBy("tier")


def purchases_by_game(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Compute purchases, payers and ARPPU per game; unattributed purchases are grouped under a null game.

    Events have no session id, so each purchase is attributed to its user's most recently started
    session, provided that session has not ended. This as-of join uses a running maximum over a
    timeline of session starts and purchases, avoiding a many-to-many join on the user.
    """
    session = F.struct("session_start", "session_id", "session_end", "game_played")
    session_starts = sessions.select(
        "user_id", F.col("session_start").alias("time"), session.alias("session")
    )
    purchase_events = purchases(events).select(
        "user_id",
        F.col("event_time").alias("time"),
        F.lit(1).alias("purchases"),
        "amount",
    )
    timeline = session_starts.unionByName(purchase_events, allowMissingColumns=True)
    matched_purchases = running_max(
        timeline, "user_id", "time", "session", inclusive=True
    ).filter("purchases > 0")
    game = F.when(
        F.col("running_max.session_end") >= F.col("time"),
        F.col("running_max.game_played"),
    )
    totals = matched_purchases.groupBy(game.alias("game_played")).agg(
        F.sum("purchases").alias("purchases"),
        F.count_distinct("user_id").alias("payers"),
        money_sum("amount").alias("purchase_amount"),
    )
    return totals.withColumn("arppu", ratio("purchase_amount", "payers", 5))
