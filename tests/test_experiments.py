"""Tests for A/B statistics, using hand-computed values and synthetic data with known effects."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtally.operators import experiments
from playtally.operators.bootstrap import ab_bootstrap
from playtally.schemas import ASSIGNMENTS, SESSIONS
from tests.support import make_df, plain


def make_metric_df(spark, tests):
    """Build a DataFrame with one metric value per participant from {test: {group: values}}."""
    rows = [
        (test, group, Decimal(f"{value:.2f}"))
        for test, arms in tests.items()
        for group, values in arms.items()
        for value in values
    ]
    return spark.createDataFrame(
        rows, "test_name STRING, test_group STRING, metric DECIMAL(22,2)"
    )


def test_user_metric_counts_non_buyers_as_zero_and_includes_day_13(small):
    metric_df = experiments.ab_user_metric(small.assignments, small.events)
    assert plain(experiments.ab_uplift(metric_df)) == [
        ("banner", 2, 2, 15, 55, 15, 55, 40, pytest.approx(800 / 3))
    ]
    assert plain(experiments.ab_ttest(metric_df), "t", "df") == [
        pytest.approx((0.8433, 1.2195), abs=1e-4)
    ]


def test_deduplicates_assignments_and_excludes_conflicts(spark):
    by_user = {
        1: ["A1", "A1"],
        2: ["A1", "B1"],
        3: ["B1", "B2"],
        4: ["b1"],
        5: ["b1", "C1"],
        6: ["A1"],
        7: ["A2"],
    }
    rows = [
        (user, "t", group, f"2025-05-0{day}")
        for user, entries in by_user.items()
        for group, day in entries
    ]
    assignments = make_df(spark, ASSIGNMENTS, [*rows, (8, "t", "B", "2025-05-01")])

    assert plain(experiments.ab_srm(assignments)) == [
        ("t", 3, 1, 1, 3, 1, pytest.approx(0.3173105))
    ]
    assert plain(
        experiments.ab_srm(assignments, control_share=0.75), "chi2", "p_value"
    ) == [(0, 1)]
    reasons = sorted(
        plain(experiments.excluded_assignments(assignments), "user_id", "reason")
    )
    assert reasons == sorted(
        [(4, "other_group"), *[(user, "conflicting") for user in (2, 3, 5)] * 2]
    )


def test_welch_ttest_requires_two_users_per_arm_and_nonzero_variance(spark):
    tests = {
        "constant": {"A": [9.99] * 7, "B": [0.1] * 3},
        "lone_user": {"A": [1, 2], "B": [3]},
        "one_arm": {"A": [1, 2]},
        "one_varies": {"A": [0, 0], "B": [1, 3]},
    }
    assert sorted(
        plain(
            experiments.ab_ttest(make_metric_df(spark, tests)), "test_name", "t", "df"
        )
    ) == [
        ("constant", None, None),
        ("lone_user", None, None),
        ("one_arm", None, None),
        ("one_varies", 2, 1),
    ]


def test_sensitivity_matches_textbook_sample_size(spark):
    # Detecting an effect size of 0.1 standard deviations requires about 1,570 users per arm.
    metric_df = make_metric_df(spark, {"t": {"A": [5, 15] * 500, "B": [5, 15] * 500}})
    assert experiments.ab_sensitivity(
        metric_df, target_pct=5
    ).first().users_needed == pytest.approx(2 * 1_570, abs=5)


def test_flags_only_dimensions_with_heterogeneous_treatment_effects(spark):
    users = spark.range(1_600).selectExpr(
        "id AS user_id",
        "'t' AS test_name",
        "if(id % 2 = 0, 'A', 'B') AS test_group",
        "if(id % 4 < 2, 'phone', 'web') AS device",
        "if(id % 8 < 4, 'ads', 'organic') AS source",
        "CAST(id % 11 + if(test_group = 'B' AND device = 'phone', 2, 0) AS DECIMAL(22, 2)) AS metric",
    )
    result = experiments.ab_segment_differences(
        users.drop("device", "source"), users.select("user_id", "device", "source")
    )
    p_values = dict(plain(result, "dimension", "p_value"))
    assert p_values["device"] < 1e-6 and p_values["source"] > 0.5


def test_guardrails_flag_only_degraded_metrics(spark):
    assignments = [(user, "t", "AB"[user % 2], "2025-05-01") for user in range(200)]
    # Arm B has much lower day-7 retention but longer sessions.
    retained_users = [user for user in range(200) if user < (60 if user % 2 else 160)]
    sessions = [
        (
            user,
            user,
            "2025-05-08 10:00",
            f"2025-05-08 10:{10 + 20 * (user % 2) + user % 7}",
            "slots",
            "0",
        )
        for user in retained_users
    ]
    result = experiments.ab_guardrails(
        make_df(spark, ASSIGNMENTS, assignments), make_df(spark, SESSIONS, sessions)
    )
    assert dict(plain(result, "metric", "degraded")) == {
        "retention_d7": True,
        "session_minutes": False,
    }


class TestBootstrap:
    @pytest.fixture
    def arms(self):
        """Generate per-user spend where a third of users buy and buyers in arm B spend 10% more."""
        rng = np.random.default_rng(5)
        spend = (rng.random((2, 3_000)) < 1 / 3) * rng.lognormal(3, 0.8, (2, 3_000))
        return {"A": spend[0].round(2), "B": (spend[1] * 1.1).round(2)}

    def test_matches_resampling_with_replacement(self, spark, arms):
        result = ab_bootstrap(make_metric_df(spark, {"t": arms})).first()
        rng = np.random.default_rng(0)
        mean_a, mean_b = (
            rng.choice(values, (5_000, len(values))).mean(axis=1)
            for values in arms.values()
        )
        uplifts = 100 * (mean_b / mean_a - 1)

        assert result.uplift_pct == pytest.approx(
            100 * (arms["B"].mean() / arms["A"].mean() - 1)
        )
        assert 0.01 < np.mean(uplifts < result.ci_low) < 0.045
        assert 0.01 < np.mean(uplifts > result.ci_high) < 0.045
        assert result.p_value == pytest.approx(
            2 * min(np.mean(uplifts <= 0), np.mean(uplifts >= 0)), abs=0.08
        )
        assert result.ci_low < 10 < result.ci_high

    def test_result_depends_on_seed_but_not_partitioning_or_row_order(
        self, spark, arms
    ):
        metric_df = make_metric_df(spark, {"t": arms})
        result = ab_bootstrap(metric_df).collect()
        assert (
            ab_bootstrap(
                metric_df.repartition(3).sortWithinPartitions(F.desc("metric"))
            ).collect()
            == result
        )
        assert ab_bootstrap(metric_df, seed=1).collect() != result

    def test_undefined_uplift_returns_nulls(self, spark):
        tests = {
            "equal": {"A": [2] * 9, "B": [2] * 9},
            "one_arm": {"B": [1, 2]},
            "zero": {"A": [-1, 1], "B": [1, 2]},
        }
        assert sorted(plain(ab_bootstrap(make_metric_df(spark, tests)))) == [
            ("equal", 0, 0, 0, 1),
            ("one_arm", None, None, None, None),
            ("zero", None, None, None, None),
        ]
