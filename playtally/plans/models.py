"""Segmentation and prediction models, with their evaluation reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playtally.jobs.reporting import write_with_report
from playtally.models import churn, clusters, ltv, uplift
from playtally.schemas import OFFER_ASSIGNMENTS, OFFER_EVENTS
from playtally.sources.dataset import Dataset
from playtally.storage.scratch import scratch_folder


def rfm_clusters(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Cluster users active in the last 30 days into five RFM segments, and write them with `segment_profiles`."""
    dataset = Dataset(spark, location)
    output = output or scratch_folder(spark, "model")
    fit = partial(clusters.rfm_clusters, dataset.sessions, dataset.events)
    return write_with_report(
        dataset, output, "rfm_clusters", fit, clusters.segment_profiles
    )


def rfm_cluster_profiles(spark: SparkSession, location: str) -> DataFrame:
    """Return the size and mean recency, frequency and spend of each RFM segment."""
    dataset = Dataset(spark, location)
    return clusters.segment_profiles(
        clusters.rfm_clusters(dataset.sessions, dataset.events)
    )


def churn_prediction(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Predict churn as of 15 days before the data ends, and write probabilities and labels with `churn_quality`."""
    dataset = Dataset(spark, location)
    output = output or scratch_folder(spark, "model")
    fit = partial(
        churn.churn_prediction, dataset.players, dataset.sessions, dataset.events
    )
    return write_with_report(
        dataset, output, "churn_prediction", fit, churn.churn_quality
    )


def churn_prediction_quality(spark: SparkSession, location: str) -> DataFrame:
    """Evaluate the churn model's ranking and error against the days-inactive and constant baselines."""
    dataset = Dataset(spark, location)
    return churn.churn_quality(
        churn.churn_prediction(dataset.players, dataset.sessions, dataset.events)
    )


def ltv_prediction(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Predict recent players' 30-day spend from their first week, and write the predictions with `ltv_quality`."""
    dataset = Dataset(spark, location)
    output = output or scratch_folder(spark, "model")
    fit = partial(ltv.ltv_prediction, dataset.players, dataset.sessions, dataset.events)
    return write_with_report(dataset, output, "ltv_prediction", fit, ltv.ltv_quality)


def ltv_prediction_quality(spark: SparkSession, location: str) -> DataFrame:
    """Evaluate the lifetime value model's predicted total and error against the first-week baseline."""
    dataset = Dataset(spark, location)
    return ltv.ltv_quality(
        ltv.ltv_prediction(dataset.players, dataset.sessions, dataset.events)
    )


def ab_user_effect_model(spark: SparkSession, location: str) -> DataFrame:
    """Predict each participant's individual treatment effect, for targeting a rollout."""
    dataset = Dataset(spark, location)
    return uplift.ab_user_effect_model(
        dataset.assignments, dataset.players, dataset.sessions, dataset.events
    )


def ab_targeting_gain(spark: SparkSession, location: str) -> DataFrame:
    """Return each test's observed effect among the users that the uplift model would and would not target."""
    return uplift.targeting_gain(ab_user_effect_model(spark, location))


def offer_targeting_gain(spark: SparkSession, location: str) -> DataFrame:
    """Evaluate the uplift model's targeting gain on the offer shop's test assignments and money events."""
    dataset = Dataset(spark, location)
    assignments = dataset.table(OFFER_ASSIGNMENTS)
    events = dataset.table(OFFER_EVENTS)
    return uplift.targeting_gain(
        uplift.ab_user_effect_model(
            assignments, dataset.players, dataset.sessions, events
        )
    )
