"""Per-player segmentation: recency, frequency and monetary (RFM) scores, and lifetime totals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.arithmetic import cents, count_or_zero, money_or_zero
from playtally.functions.dates import date_literal, day_of, start_of_day
from playtally.operators.activity import (
    SUMS_BY_TYPE,
    amount_if,
    fact_day,
    latest_date_subquery,
    purchases,
    row_weight,
)
from playtally.operators.engagement import CHURN_DAYS
from playtally.operators.ranking import with_ntiles
from playtally.storage.scratch import materialize

SORTS_FIRST, SORTS_LAST = -(2**63) + 1, 2**63 - 1


def rfm_measures(
    players: DataFrame,
    sessions: DataFrame,
    events: DataFrame,
    as_of: date | None = None,
    days: int = 30,
    fill_zero: bool = True,
) -> DataFrame:
    """Return user_id, recency_days, frequency and monetary for every player.

    Recency is the number of days from the end of the last session to `as_of` (default: today), or
    null for players with no sessions. Frequency is the session count and monetary the purchase total
    from `days` days before `as_of` onward. When missing, both are 0 if `fill_zero` is set, else null.
    """
    as_of_date = date_literal(as_of or date.today())
    window_start = as_of_date - days
    session_stats = sessions.groupBy("user_id").agg(
        F.datediff(as_of_date, day_of(F.max("session_end"))).alias("recency_days"),
        F.sum(
            F.when(
                F.col("session_start") >= start_of_day(window_start),
                row_weight(sessions),
            )
        ).alias("frequency"),
    )
    recent_purchases = purchases(events).filter(
        fact_day(events, "event_time") >= window_start
    )
    spend = recent_purchases.groupBy("user_id").agg(F.sum("amount").alias("monetary"))
    measures = (
        players.select("user_id")
        .join(session_stats, "user_id", "left")
        .join(spend, "user_id", "left")
    )
    if not fill_zero:
        return measures
    return measures.withColumns(
        {"frequency": count_or_zero("frequency"), "monetary": money_or_zero("monetary")}
    )


def _rfm_sort_keys() -> dict[str, Column]:
    """Return a non-null integer sort key for each score, using sentinel values for missing measures."""
    return {
        "r_score": F.coalesce(-F.col("recency_days"), F.lit(SORTS_FIRST)),
        "f_score": F.coalesce("frequency", F.lit(SORTS_LAST)),
        "m_score": F.coalesce(cents("monetary"), F.lit(SORTS_LAST)),
    }


def rfm_scores(
    players: DataFrame,
    sessions: DataFrame,
    events: DataFrame,
    as_of: date | None = None,
    days: int = 30,
    num_buckets: int = 5,
    inactive_lowest: bool = False,
) -> DataFrame:
    """Return `rfm_measures` with an NTILE score per measure and the concatenated `rfm_score`.

    Ties are broken by user ID. By default a null frequency or spend sorts last, as in SQL, which gives
    inactive players the highest scores. For targeting, set `inactive_lowest` to treat those nulls as 0.
    """
    measures = materialize(
        rfm_measures(players, sessions, events, as_of, days, inactive_lowest), "rfm"
    )
    sort_keys = _rfm_sort_keys()
    scored = with_ntiles(measures, sort_keys, "user_id", num_buckets)
    return scored.withColumn(
        "rfm_score", F.concat(*[F.col(score).cast("string") for score in sort_keys])
    )


def approx_rfm_scores(
    players: DataFrame,
    sessions: DataFrame,
    events: DataFrame,
    as_of: date | None = None,
    days: int = 30,
    num_buckets: int = 5,
    accuracy: int = 1_000,
) -> DataFrame:
    """Score `rfm_measures` against approximate quantile cutoffs, so equal values get equal scores.

    The cutoffs come from a single-pass quantile sketch with a rank error of at most 1 / `accuracy`.
    """
    measures = materialize(rfm_measures(players, sessions, events, as_of, days), "rfm")
    sort_keys = {score: key.cast("double") for score, key in _rfm_sort_keys().items()}
    quantiles = [bucket / num_buckets for bucket in range(1, num_buckets)]
    cutoff_exprs = [
        F.percentile_approx(key, quantiles, accuracy).alias(score)
        for score, key in sort_keys.items()
    ]
    cutoffs = measures.agg(*cutoff_exprs).first()
    return measures.withColumns(
        {
            score: sum(
                ((key > cutoff).cast("int") for cutoff in cutoffs[score] or []),
                F.lit(1),
            )
            for score, key in sort_keys.items()
        }
    )


def player_summary(
    players: DataFrame,
    sessions: DataFrame,
    events: DataFrame,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Return each player's lifetime activity, most played game, totals by event type and churn status."""
    per_game = sessions.groupBy("user_id", "game_played").agg(
        F.count("*").alias("sessions"),
        F.sum("revenue").alias("revenue"),
        F.collect_set(day_of("session_start")).alias("dates"),
    )
    most_played = F.min(F.struct((-F.col("sessions")).alias("fewer"), "game_played"))[
        "game_played"
    ]
    dates = F.array_distinct(F.flatten(F.collect_list("dates")))
    activity = per_game.groupBy("user_id").agg(
        F.sum("sessions").alias("sessions"),
        F.size(dates).cast("bigint").alias("active_days"),
        F.array_max(dates).alias("last_session"),
        most_played.alias("top_game"),
        F.sum("revenue").alias("revenue"),
    )
    activity = materialize(activity, "play-per-user")
    event_totals = events.groupBy("user_id").agg(
        *[
            F.sum(amount_if(event_type)).alias(name)
            for name, event_type in SUMS_BY_TYPE.items()
        ]
    )
    return (
        players.join(activity, "user_id", "left")
        .join(event_totals, "user_id", "left")
        .select(
            "user_id",
            "country",
            "source",
            "device",
            count_or_zero("sessions").alias("sessions"),
            count_or_zero("active_days").alias("active_days"),
            "last_session",
            "top_game",
            *[money_or_zero(name).alias(name) for name in ("revenue", *SUMS_BY_TYPE)],
            (
                F.datediff(
                    latest_date_subquery(activity, "last_session"), "last_session"
                )
                > churn_days
            ).alias("churned"),
        )
    )
