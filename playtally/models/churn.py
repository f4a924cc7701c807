"""Predict churn for recently active players.

Predictions are made as of a past cutoff date, so they can be backtested against actual outcomes.
The model is trained on all earlier snapshots, whose labels were already known at the cutoff.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.dates import date_literal, day_of
from playtally.operators.activity import collect_latest_date, user_activity
from playtally.operators.ranking import magnitude_bucket
from playtally.storage.scratch import materialize

ACTIVE_DAYS = 30
# L2 regularization strength as an equivalent number of examples, so it only matters for small training sets.
PRIOR_EXAMPLES = 5


def build_snapshots(
    players: DataFrame, sessions: DataFrame, events: DataFrame, horizon_days: int
) -> DataFrame:
    """Build point-in-time features for recently active players at the cutoff and every earlier snapshot date.

    Snapshot 0 is the cutoff, `horizon_days` before the latest session, and each subsequent snapshot is
    one horizon earlier. The `churned` label is true if the player had no session in the horizon after
    the snapshot; it is the only column that uses data from after the snapshot date.
    """
    latest_date = date_literal(collect_latest_date(sessions, "session_start"))
    activity_day = F.struct(
        F.datediff(latest_date, "period").alias("age"), "played", "purchased"
    )
    users = (
        user_activity(sessions, events, day_of)
        .groupBy("user_id")
        .agg(F.collect_list(activity_day).alias("days"))
    )

    def get_snapshot_ids(day: Column) -> Column:
        oldest_snapshot = F.floor(day.age / horizon_days) - 1
        return F.sequence(
            oldest_snapshot - ACTIVE_DAYS // horizon_days, oldest_snapshot
        )

    # Limit fan-out by exploding each user only into snapshots shortly after a day they played.
    snapshot_ids = F.array_distinct(
        F.flatten(
            F.transform(F.filter("days", lambda day: day.played), get_snapshot_ids)
        )
    )
    exploded = users.withColumn(
        "snapshot", F.explode(snapshot_ids.cast("array<int>"))
    ).filter("snapshot >= 0")
    snapshot_age = (F.col("snapshot") + 1) * horizon_days

    def get_day_offsets(
        activity_type: str | None, start: int = 0, stop: float = math.inf
    ) -> Column:
        ages = (
            F.col("days.age")
            if activity_type is None
            else F.filter("days", lambda day: day[activity_type]).age
        )
        return F.filter(
            F.transform(ages, lambda age: age - snapshot_age),
            lambda offset: (offset >= start) & (offset < stop),
        )

    snapshots = exploded.select(
        "user_id",
        "snapshot",
        F.date_sub(latest_date, snapshot_age).alias("as_of"),
        F.array_min(get_day_offsets("played")).alias("idle_days"),
        F.array_min(get_day_offsets(None)).alias("days_since_seen"),
        F.size(get_day_offsets("played", stop=7)).alias("days_played_7"),
        F.size(get_day_offsets("played", stop=ACTIVE_DAYS)).alias("days_played_30"),
        F.size(get_day_offsets("played")).alias("days_played"),
        F.size(get_day_offsets("purchased", stop=ACTIVE_DAYS)).alias(
            "days_purchased_30"
        ),
        (F.size(get_day_offsets("played", start=-horizon_days, stop=0)) == 0).alias(
            "churned"
        ),
    )
    active_snapshots = snapshots.filter(F.col("idle_days") < ACTIVE_DAYS).join(
        players, "user_id"
    )
    return active_snapshots.select(
        *snapshots.columns, F.datediff("as_of", "registration_date").alias("tenure")
    )


def _feature_vector() -> Column:
    count_cols = [
        "idle_days",
        "days_since_seen",
        "days_played_7",
        "days_played_30",
        "days_played",
        "days_purchased_30",
    ]
    tenure = F.greatest("tenure", F.lit(0))
    return array_to_vector(
        F.array(F.col("idle_days") / 7, F.log1p(tenure), *map(F.log1p, count_cols))
    )


def churn_prediction(
    players: DataFrame, sessions: DataFrame, events: DataFrame, horizon_days: int = 15
) -> DataFrame:
    """Return user_id, idle_days, churned and churn_probability for each player active at the cutoff.

    Fits a logistic regression on day counts, so no single account can dominate the model. If the
    training data has fewer than two classes, every player is assigned the smoothed churn rate.
    """
    snapshots = materialize(
        build_snapshots(players, sessions, events, horizon_days), "churn-snapshots"
    )
    snapshots = snapshots.withColumns(
        {"features": _feature_vector(), "label": F.col("churned").cast("double")}
    )
    training_df = snapshots.filter("snapshot > 0 AND tenure >= 0")
    scoring_df = snapshots.filter("snapshot = 0")

    num_examples, num_churned = training_df.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if 0 < num_churned < num_examples:
        estimator = GeneralizedLinearRegression(
            family="binomial",
            regParam=PRIOR_EXAMPLES / num_examples,
            tol=1e-3,
            predictionCol="churn_probability",
        )
        predictions = estimator.fit(training_df).transform(scoring_df)
    else:
        predictions = scoring_df.withColumn(
            "churn_probability", F.lit((num_churned + 1) / (num_examples + 2))
        )
    return predictions.select("user_id", "idle_days", "churned", "churn_probability")


def churn_quality(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics for the model and two baselines: ranking by idle days, and the best constant.

    ROC AUC is computed exactly from per-score counts. Cumulative sums are taken within narrow score
    buckets and then across buckets, to avoid ranking all users in a single task.
    """
    squared_error = (F.col("churn_probability") - F.col("churned").cast("double")) ** 2
    scores = predictions.select(
        "churned",
        squared_error.alias("error"),
        F.col("churn_probability").alias("model"),
        F.col("idle_days").cast("double"),
    ).unpivot(["churned", "error"], ["model", "idle_days"], "scorer", "score")
    counts = scores.groupBy("scorer", "score").agg(
        F.count_if("churned").alias("left"),
        F.count_if(~F.col("churned")).alias("stayed"),
        F.sum("error").alias("error"),
    )
    counts = counts.withColumn("band", magnitude_bucket("score"))

    def count_retained_below(order_col: str, *partition_cols: str) -> Column:
        return F.sum("stayed").over(
            Window.partitionBy("scorer", *partition_cols).orderBy(order_col)
        ) - F.col("stayed")

    buckets = counts.groupBy("scorer", "band").agg(F.sum("stayed").alias("stayed"))
    buckets = buckets.select(
        "scorer", "band", count_retained_below("band").alias("in_lower_bands")
    )
    retained_below = (
        F.col("in_lower_bands")
        + count_retained_below("score", "band")
        + F.col("stayed") / 2
    )
    ranked = counts.join(buckets, ["scorer", "band"]).withColumn(
        "ordered_pairs", F.col("left") * retained_below
    )

    def sum_for_scorer(column: str, scorer: str = "model") -> Column:
        return F.sum(F.when(F.col("scorer") == scorer, F.col(column)))

    num_users = sum_for_scorer("left") + sum_for_scorer("stayed")
    num_pairs = sum_for_scorer("left").cast("double") * sum_for_scorer("stayed")
    return ranked.agg(
        F.coalesce(num_users, F.lit(0)).alias("users"),
        (sum_for_scorer("left") / num_users).alias("churn_rate"),
        F.try_divide(sum_for_scorer("ordered_pairs"), num_pairs).alias("model_auc"),
        F.try_divide(sum_for_scorer("ordered_pairs", "idle_days"), num_pairs).alias(
            "idle_days_auc"
        ),
        (sum_for_scorer("error") / num_users).alias("model_mse"),
        (num_pairs / num_users / num_users).alias("constant_mse"),
    )
