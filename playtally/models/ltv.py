"""Predict a new player's 30-day lifetime value (LTV) from first-week activity."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.arithmetic import money_sum
from playtally.functions.dates import date_literal, day_of
from playtally.operators.activity import collect_latest_date, user_activity
from playtally.storage.scratch import materialize

EARLY_DAYS = 7
HORIZON_DAYS = 30
MAX_SCORED_AGE_DAYS = 65
# First-week spend at which a player's sample weight drops to a quarter of a non-spender's.
HIGH_SPEND_THRESHOLD = 100


def first_month(
    players: DataFrame, sessions: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each player's account `age` at the latest event date, first-week features and 30-day `actual_amount`."""
    latest_date = date_literal(collect_latest_date(events, "event_time"))
    tenure_days = F.datediff("period", "registration_date")
    is_first_week = tenure_days < EARLY_DAYS
    is_late_first_week = tenure_days.between(EARLY_DAYS // 2, EARLY_DAYS - 1)
    daily_activity = players.join(
        user_activity(sessions, events, day_of), "user_id", "left"
    )
    return daily_activity.groupBy(
        "user_id", F.datediff(latest_date, "registration_date").alias("age")
    ).agg(
        money_sum(F.when(is_first_week, F.col("purchase_amount"))).alias(
            "early_amount"
        ),
        money_sum(F.when(tenure_days < HORIZON_DAYS, F.col("purchase_amount"))).alias(
            "actual_amount"
        ),
        F.count_if(is_first_week & F.col("played")).alias("days_played"),
        F.count_if(is_late_first_week & F.col("played")).alias("late_days_played"),
        F.count_if(is_first_week & F.col("purchased")).alias("days_purchased"),
    )


def ltv_prediction(
    players: DataFrame, sessions: DataFrame, events: DataFrame
) -> DataFrame:
    """Return user_id, early_amount, actual_amount (null until day 30 is complete) and predicted_amount.

    Scores players with a complete first week and an account age of at most `MAX_SCORED_AGE_DAYS`; older
    accounts form the training set. A linear regression predicts spend after the first week. Variance
    grows with spend, so high spenders are down-weighted, which also prevents a shared account from
    dominating the fit. Without training data, the prediction falls back to first-week spend.
    """
    early_amount = F.col("early_amount").cast("double")
    clipped_spend = F.greatest(early_amount, F.lit(0.0))
    features = F.array(
        clipped_spend,
        F.log1p(clipped_spend),
        "days_played",
        "late_days_played",
        "days_purchased",
    )
    features_df = materialize(
        first_month(players, sessions, events), "first-month"
    ).withColumns(
        {
            "features": array_to_vector(features),
            "label": F.col("actual_amount").cast("double") - early_amount,
            "weight": 1 / (1 + clipped_spend / HIGH_SPEND_THRESHOLD) ** 2,
        }
    )
    training_df = features_df.filter(F.col("age") > MAX_SCORED_AGE_DAYS)
    scoring_df = features_df.filter(
        F.col("age").between(EARLY_DAYS - 1, MAX_SCORED_AGE_DAYS)
    )
    if training_df.isEmpty():
        predictions = scoring_df.withColumn("prediction", F.lit(0.0))
    else:
        predictions = (
            LinearRegression(solver="normal", weightCol="weight", regParam=0.01)
            .fit(training_df)
            .transform(scoring_df)
        )
    return predictions.select(
        "user_id",
        "early_amount",
        F.when(F.col("age") >= HORIZON_DAYS - 1, F.col("actual_amount")).alias(
            "actual_amount"
        ),
        (early_amount + F.greatest("prediction", F.lit(0.0))).alias("predicted_amount"),
    )


def ltv_quality(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics comparing the model to a first-week-spend baseline, for players with known actuals."""
    actual = F.col("actual_amount").cast("double")
    return predictions.filter(actual.isNotNull()).agg(
        F.count("*").alias("users"),
        F.sum("actual_amount").cast("double").alias("actual_total"),
        F.sum("predicted_amount").alias("predicted_total"),
        F.avg((F.col("predicted_amount") - actual) ** 2).alias("model_mse"),
        F.avg((F.col("early_amount") - actual) ** 2).alias("first_week_mse"),
    )
