"""Segment recently active users with k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.arithmetic import money_or_zero
from playtally.functions.dates import date_literal, day_of
from playtally.operators.activity import fact_day, collect_latest_date, purchases
from playtally.parallel import run_concurrently
from playtally.storage.scratch import materialize

MEASURES = ["recency_days", "frequency", "monetary"]
KMEANS_RUNS = 4


def recent_rfm_measures(
    sessions: DataFrame, events: DataFrame, days: int = 30
) -> DataFrame:
    """Compute RFM measures for each user with a session in the last `days` days of data."""
    latest_date = date_literal(collect_latest_date(sessions, "session_start"))

    def filter_recent(facts: DataFrame, time_col: str) -> DataFrame:
        return facts.filter(
            fact_day(facts, time_col).between(latest_date - (days - 1), latest_date)
        )

    session_stats = (
        filter_recent(sessions, "session_start")
        .groupBy("user_id")
        .agg(
            F.datediff(latest_date, day_of(F.max("session_start"))).alias(
                "recency_days"
            ),
            F.count("*").alias("frequency"),
        )
    )
    spend = (
        filter_recent(purchases(events), "event_time")
        .groupBy("user_id")
        .agg(F.sum("amount").alias("monetary"))
    )
    return session_stats.join(spend, "user_id", "left").withColumn(
        "monetary", money_or_zero("monetary")
    )


def _standardized_features(measures: DataFrame) -> Column | None:
    """Return a vector of log-transformed, standardized measures, or None if all features are constant."""
    log_cols = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in MEASURES
    ]
    means, stddevs = measures.agg(
        F.array(*map(F.avg, log_cols)),
        F.array(
            *[F.when(F.min(col) < F.max(col), F.stddev_pop(col)) for col in log_cols]
        ),
    ).first()
    scaled = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, mean, stddev in zip(log_cols, means, stddevs)
    ]
    return array_to_vector(F.array(*scaled)) if any(stddevs) else None


def _fit_best_kmeans(
    measures: DataFrame, features: Column, segments: int, seed: int
) -> KMeansModel:
    """Return the lowest-cost model of several k-means runs, since one run may reach a poor local optimum.

    Users with identical measures are collapsed into one weighted point. Sorting the points makes the
    seeded initialization independent of row order after the shuffle.
    """
    points = (
        measures.groupBy(*MEASURES)
        .count()
        .sortWithinPartitions(*MEASURES)
        .withColumn("features", features)
    )

    def fit(run_idx: int) -> KMeansModel:
        return KMeans(
            k=segments,
            weightCol="count",
            seed=seed * KMEANS_RUNS + run_idx,
            maxIter=100,
            tol=0.005,
        ).fit(points)

    return min(
        run_concurrently(measures.sparkSession, fit, range(KMEANS_RUNS)),
        key=lambda model: model.summary.trainingCost,
    )


def rfm_clusters(
    sessions: DataFrame,
    events: DataFrame,
    segments: int = 5,
    days: int = 30,
    seed: int = 42,
) -> DataFrame:
    """Return `recent_rfm_measures` with a k-means `segment` column, numbered from 1 by ascending spend.

    The measures are heavy-tailed, so they are log-transformed and standardized before clustering.
    """
    measures = materialize(recent_rfm_measures(sessions, events, days), "recent-rfm")
    features = _standardized_features(measures)
    if features is None:
        return measures.withColumn("segment", F.lit(1))

    model = _fit_best_kmeans(measures, features, segments, seed)
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)),
        key=lambda cluster: centroids[cluster].round(6)[::-1].tolist(),
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast(
        "int"
    )
    return model.transform(measures.withColumn("features", features)).select(
        *measures.columns, segment.alias("segment")
    )


def segment_profiles(clusters: DataFrame) -> DataFrame:
    """Return each segment's user count and mean RFM measures, to help interpret the segments."""
    means = [
        F.avg(F.col(name).cast("double")).alias(f"mean_{name}") for name in MEASURES
    ]
    return (
        clusters.groupBy("segment")
        .agg(F.count("*").alias("users"), *means)
        .orderBy("segment")
    )
