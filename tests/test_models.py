"""Tests that models outperform their baselines on held-out data and do not leak future data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playtally.jobs.reporting import read_report
from playtally.models import churn, clusters, ltv, uplift
from playtally.operators.activity import collect_latest_date
from playtally.plans import models as plans
from playtally.plans import sql
from playtally.schemas import ASSIGNMENTS, EVENTS, PLAYERS, SESSIONS
from tests.support import assert_matches_sql, assert_same_rows, make_df


def by_user(df, column):
    return dict(df.select("user_id", column).collect())


class TestChurn:
    @staticmethod
    def area_under_curve(scores: pd.Series, churned: pd.Series) -> float:
        n_churned = churned.sum()
        n_retained = (~churned).sum()
        return (scores.rank()[churned].sum() - n_churned * (n_churned + 1) / 2) / (
            n_churned * n_retained
        )

    def test_outperforms_both_baselines_and_reports_correct_metrics(self, large):
        predictions_df = churn.churn_prediction(
            large.players, large.sessions, large.events
        )
        report = churn.churn_quality(predictions_df).first()
        pdf = predictions_df.toPandas()

        assert (
            abs(
                report.model_auc
                - self.area_under_curve(pdf.churn_probability, pdf.churned)
            )
            < 1e-12
        )
        assert report.idle_days_auc == pytest.approx(
            self.area_under_curve(pdf.idle_days, pdf.churned)
        )
        assert report.model_mse == pytest.approx(
            ((pdf.churn_probability - pdf.churned) ** 2).mean()
        )
        assert report.constant_mse == pytest.approx(pdf.churned.var(ddof=0))
        assert (
            report.model_auc > report.idle_days_auc
            and report.model_mse < report.constant_mse
        )

    def test_scored_users_and_labels_match_sql(self, awkward):
        predictions_df = plans.churn_prediction(awkward.spark, awkward.location)
        query = f"""
            SELECT user_id, min(ago) FILTER (ago >= 0)::INT AS idle_days, min(ago) >= 0 AS churned
            FROM (SELECT user_id, {sql.LAST_SESSION_DAY} - 15 - day AS ago FROM {sql.PLAYS} JOIN players USING (user_id))
            GROUP BY user_id HAVING idle_days < 30
        """
        assert_matches_sql(
            predictions_df.drop("churn_probability"), awkward.location, query
        )
        assert all(
            0 <= probability <= 1
            for probability in by_user(predictions_df, "churn_probability").values()
        )

    def test_builds_examples_for_every_snapshot_since_first_session(self, awkward):
        query = f"""
            SELECT user_id, snapshot, count(DISTINCT ago) FILTER (ago BETWEEN 0 AND 29) AS days_played_30,
                   count(*) FILTER (ago BETWEEN -7 AND -1) = 0 AS churned
            FROM (SELECT user_id, snapshot, {sql.LAST_SESSION_DAY} - day - 7 * (snapshot + 1) AS ago
                  FROM {sql.PLAYS} JOIN players USING (user_id), range(1000) snapshots(snapshot))
            GROUP BY 1, 2 HAVING days_played_30 > 0
        """
        snapshots_df = churn.build_snapshots(
            awkward.players, awkward.sessions, awkward.events, 7
        ).where("snapshot < 1000")
        assert_matches_sql(
            snapshots_df.select("user_id", "snapshot", "days_played_30", "churned"),
            awkward.location,
            query,
        )

    def test_predictions_ignore_data_after_cutoff(self, typical):
        last_day = collect_latest_date(typical.sessions, "session_start")
        cutoff = last_day - timedelta(15)
        day = F.col("session_start").cast("date")
        sessions_df = typical.sessions.where((day <= cutoff) | (day == last_day))
        events_df = typical.events.where(F.col("event_time").cast("date") <= cutoff)

        expected_df = churn.churn_prediction(
            typical.players, typical.sessions, typical.events
        )
        actual_df = churn.churn_prediction(typical.players, sessions_df, events_df)
        assert by_user(actual_df, "churn_probability") == pytest.approx(
            by_user(expected_df, "churn_probability")
        )


class TestLifetimeValue:
    def test_is_calibrated_and_outperforms_first_week_baseline(self, large):
        report = plans.ltv_prediction_quality(large.spark, large.location).first()
        assert report.predicted_total == pytest.approx(report.actual_total, rel=0.15)
        assert report.model_mse < report.first_week_mse

    def test_scored_users_and_spend_match_sql(self, awkward):
        predictions_df = plans.ltv_prediction(awkward.spark, awkward.location)
        query = f"""
            SELECT user_id, {sql.total("amount", "day - registration_date < 7")} AS early_amount,
                   if(age >= 29, {sql.total("amount", "day - registration_date < 30")}, NULL) AS actual_amount
            FROM (SELECT *, {sql.LAST_EVENT_DAY} - registration_date AS age FROM players)
            LEFT JOIN {sql.PURCHASES} USING (user_id) WHERE age BETWEEN 6 AND 65 GROUP BY user_id, age
        """
        assert_matches_sql(
            predictions_df.drop("predicted_amount"), awkward.location, query
        )
        assert np.isfinite(
            list(by_user(predictions_df, "predicted_amount").values())
        ).all()

    def test_predictions_ignore_scored_user_spend_after_first_week(self, typical):
        is_recent = F.col("registration_date") >= collect_latest_date(
            typical.events, "event_time"
        ) - timedelta(65)
        after_first_week = is_recent & (
            F.datediff(F.col("event_time").cast("date"), "registration_date") >= 7
        )
        joined_df = typical.events.join(typical.players, "user_id")
        events_df = joined_df.withColumn(
            "amount", F.when(after_first_week, 999).otherwise(F.col("amount"))
        ).select(*EVENTS.columns)

        expected_df = ltv.ltv_prediction(
            typical.players, typical.sessions, typical.events
        )
        actual_df = ltv.ltv_prediction(typical.players, typical.sessions, events_df)
        assert by_user(actual_df, "predicted_amount") == pytest.approx(
            by_user(expected_df, "predicted_amount")
        )


class TestClusters:
    def test_segments_are_compact_and_users_are_assigned_to_nearest_centroid(
        self, typical
    ):
        segments_df = clusters.rfm_clusters(typical.sessions, typical.events)
        users_pdf = segments_df.toPandas().sort_values(["recency_days", "user_id"])
        log_features = np.log1p(
            users_pdf[clusters.MEASURES].astype(float).clip(lower=0)
        )
        points = (log_features - log_features.mean()) / log_features.std(ddof=0)

        def compute_inertia(labels):
            return (
                ((points - points.groupby(labels).transform("mean")) ** 2)
                .to_numpy()
                .sum()
            )

        centroids = points.groupby(users_pdf.segment).mean()
        nearest_segment = (
            (points.to_numpy()[:, None] - centroids.to_numpy()) ** 2
        ).sum(axis=2).argmin(axis=1) + 1
        assert list(centroids.index) == [1, 2, 3, 4, 5]
        assert (nearest_segment == users_pdf.segment).mean() > 0.98
        assert compute_inertia(users_pdf.segment) < 0.6 * compute_inertia(
            np.arange(len(users_pdf)) * 5 // len(users_pdf)
        )
        segment_sizes = dict(
            clusters.segment_profiles(segments_df).select("segment", "users").collect()
        )
        assert segment_sizes == users_pdf.segment.value_counts().to_dict()

    def test_rfm_features_cover_last_30_days(self, awkward):
        query = f"""
            SELECT user_id, min({sql.LAST_SESSION_DAY} - day) FILTER (session_id IS NOT NULL)::INT AS recency_days,
                   count(session_id) AS frequency, {sql.total("amount")} AS monetary
            FROM (FROM {sql.PLAYS} UNION ALL BY NAME FROM {sql.PURCHASES})
            WHERE {sql.LAST_SESSION_DAY} - day BETWEEN 0 AND 29 GROUP BY user_id HAVING frequency > 0
        """
        assert_matches_sql(
            plans.rfm_clusters(awkward.spark, awkward.location).drop("segment"),
            awkward.location,
            query,
        )

    def test_identical_users_share_one_segment(self, spark):
        sessions_df = make_df(
            spark,
            SESSIONS,
            [(n, n, "2025-05-01", "2025-05-01", "", "0") for n in range(9)],
        )
        assert set(
            by_user(
                clusters.rfm_clusters(sessions_df, make_df(spark, EVENTS, [])),
                "segment",
            ).values()
        ) == {1}


class TestUplift:
    @staticmethod
    def predict(spark, effects):
        rng = np.random.default_rng(0)
        users = [
            (user, rng.choice(["phone", "web"]).item(), "AB"[user % 2])
            for user in range(6_000)
        ]
        spend = [
            (user, rng.exponential(20) + effects.get((device, group), 0))
            for user, device, group in users
        ]
        assignments = [(user, "offer", group, "2025-06-01") for user, _, group in users]
        return uplift.ab_user_effect_model(
            make_df(
                spark, ASSIGNMENTS, [*assignments, (1, "one_arm", "A", "2025-06-01")]
            ),
            make_df(
                spark,
                PLAYERS,
                [
                    (user, "2025-05-01", f"c{user % 7}", "ads", device)
                    for user, device, _ in users
                ],
            ),
            make_df(spark, SESSIONS, []),
            make_df(
                spark,
                EVENTS,
                [
                    (user, user, "2025-06-02", "purchase", f"{amount:.2f}")
                    for user, amount in spend
                ],
            ),
        )

    def test_detects_heterogeneous_treatment_effect_by_device(self, spark):
        # The synthetic treatment effect on spend is +8 for phone users and -4 for web users.
        predictions_df = self.predict(spark, {("phone", "B"): 8, ("web", "B"): -4})
        pdf = predictions_df.toPandas()
        offer_pdf = pdf[pdf.test_name == "offer"]
        assert set(offer_pdf.verdict) == {"responses_differ"}
        assert (offer_pdf.target == (offer_pdf.device == "phone")).mean() > 0.95
        true_effect = offer_pdf.device.map({"phone": 8, "web": -4})
        assert (
            (offer_pdf.predicted_uplift - true_effect).abs() < 2 * offer_pdf.std_error
        ).mean() > 0.9
        assert pdf[pdf.test_name == "one_arm"].predicted_uplift.isna().all()
        observed_uplift = dict(
            uplift.targeting_gain(predictions_df).select("target", "diff").collect()
        )
        assert observed_uplift == pytest.approx({True: 8, False: -4}, abs=2)

    def test_zero_effect_reports_no_evidence_and_targets_no_users(self, spark):
        report_df = uplift.targeting_gain(self.predict(spark, {}))
        assert report_df.select("verdict", "target").collect() == [
            ("no_evidence", False)
        ]

    def test_offer_uplift_is_significantly_higher_for_targeted_users(self, large):
        report_df = plans.offer_targeting_gain(large.spark, large.location).where(
            "verdict = 'responses_differ'"
        )
        untargeted, targeted = report_df.orderBy("target").collect()
        assert targeted["diff"] - untargeted["diff"] > 3 * np.hypot(
            targeted.std_error, untargeted.std_error
        )


@pytest.mark.parametrize(
    ("plan", "report"),
    [
        (plans.rfm_clusters, clusters.segment_profiles),
        (plans.churn_prediction, churn.churn_quality),
        (plans.ltv_prediction, ltv.ltv_quality),
    ],
)
def test_model_report_is_written_with_results(awkward, tmp_path, plan, report):
    result_df = plan(awkward.spark, awkward.location, str(tmp_path))
    assert_same_rows(
        read_report(awkward.spark, str(tmp_path), report.__name__).collect(),
        report(result_df).collect(),
    )


@pytest.mark.parametrize("name", ["small", "empty"])
@pytest.mark.parametrize(
    "plan",
    [
        plans.rfm_cluster_profiles,
        plans.churn_prediction_quality,
        plans.ltv_prediction_quality,
        plans.ab_targeting_gain,
    ],
)
def test_insufficient_data_does_not_raise(request, name, plan):
    dataset = request.getfixturevalue(name)
    assert len(plan(dataset.spark, dataset.location).collect()) <= 5
