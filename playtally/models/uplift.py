"""Uplift model that estimates per-user treatment effects to guide rollout targeting.

The treatment effect is modeled as a player's baseline spend times a factor that is additive in
device, source, country and pre-test activity. Each test's factors are fitted with an R-learner
(Nie and Wager, Biometrika 2021): outcome and treatment are residualized within strata of prior
activity, and the outcome residual is regressed on the treatment residual. Spark aggregates the
participants into sufficient statistics per feature combination, and one task per test solves for
a coefficient per feature value.

Predictions are cross-fitted: every estimate used for a participant excludes their own fold.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.dates import day_of
from playtally.functions.statistics import normal_lower_tail, zero_negligible_p_value
from playtally.operators.activity import user_activity
from playtally.operators.experiments import (
    METRIC_DAYS,
    TREATMENT,
    compare_arms,
    days_into_test,
    participants,
    aggregate_per_participant,
    filter_since_first_test,
    spend_between,
)
from playtally.operators.skew import LookupTable
from playtally.storage.scratch import materialize

NUM_FOLDS = 5
ATTRIBUTE_COLUMNS = ["device", "source", "country"]
STRATUM_COLUMNS = ["activity_tier", "spend_tier"]
FEATURE_COLUMNS = [*ATTRIBUTE_COLUMNS, *STRATUM_COLUMNS]
CELL_KEY = ["test_name", "fold", *FEATURE_COLUMNS]
RESPONSES_DIFFER = "responses_differ"
NO_EVIDENCE = "no_evidence"


def _build_examples(
    assignments: DataFrame,
    players: DataFrame,
    sessions: DataFrame,
    events: DataFrame,
    days: int,
) -> DataFrame:
    participants_df = participants(assignments).join(
        players.select("user_id", *ATTRIBUTE_COLUMNS), "user_id"
    )
    sessions = filter_since_first_test(
        sessions, "session_start", assignments, lead_days=days
    )
    events = filter_since_first_test(events, "event_time", assignments, lead_days=days)
    activity = user_activity(sessions, events, day_of)
    user_days = activity.withColumnsRenamed(
        {"period": "day", "purchase_amount": "amount"}
    )
    examples = aggregate_per_participant(
        participants_df,
        user_days,
        F.count_if(F.col("played") & days_into_test().between(-days, -1)).alias(
            "prior_active_days"
        ),
        spend_between(-days, -1).alias("prior_amount"),
        spend_between(0, days - 1).alias("metric"),
    )
    return examples.withColumns(
        {
            "activity_tier": F.ceil(F.log2(F.col("prior_active_days") + 1)),
            "spend_tier": F.ceil(F.log10(F.greatest("prior_amount", F.lit(0)) + 1)),
            "fold": F.pmod(F.hash("user_id"), F.lit(NUM_FOLDS)),
            "treated": (F.col("test_group") == TREATMENT).cast("int"),
        }
    )


def _aggregate_cells(examples: DataFrame) -> DataFrame:
    """Compute the sufficient statistics for each cell (test, fold and feature combination)."""
    metric = F.col("metric")
    return examples.groupBy(*CELL_KEY).agg(
        F.count("*").alias("users"),
        F.sum("treated").alias("treated"),
        F.sum(metric).cast("double").alias("spend"),
        F.sum(metric * F.col("treated")).cast("double").alias("treated_spend"),
        F.sum(metric.cast("double") ** 2).alias("square"),
    )


def _fit_out_of_fold(cells: DataFrame, prior_scale: float) -> DataFrame:
    """Estimate each cell's `factor`, `factor_error` and stratum statistics from the other folds.

    The stratum statistics are baseline spend (`usual`), mean squared spend (`square`) and treatment
    `propensity`. Cells are omitted if the training folds are missing an arm or have no spend.
    """
    sum_columns = ["users", "treated", "spend", "square"]
    result_columns = ["usual", "square", "propensity", "factor", "factor_error"]

    def fit_fold(
        cells_pdf: pd.DataFrame, coef_indices: np.ndarray, fold: int
    ) -> pd.DataFrame:
        is_training = cells_pdf["fold"] != fold
        training = cells_pdf[sum_columns].mul(is_training, axis=0)
        # Fall back to the overall training totals for strata that appear only in the held-out fold.
        stratum_totals = training.groupby(
            [cells_pdf[name] for name in STRATUM_COLUMNS]
        ).transform("sum")
        stratum_totals = stratum_totals.where(
            stratum_totals["users"] > 0, training.sum(), axis=1
        )
        propensity, baseline, mean_square = (
            stratum_totals[name] / stratum_totals["users"] for name in sum_columns[1:]
        )

        # Divide by the stratum's mean square so that noise from high spenders does not dominate the fit.
        scale = (baseline / mean_square * is_training).fillna(0)
        treatment_sum_squares = (
            cells_pdf["treated"] * (1 - 2 * propensity)
            + cells_pdf["users"] * propensity**2
        )
        residual_sum = cells_pdf["spend"] - baseline * cells_pdf["users"]
        cross_product = (
            cells_pdf["treated_spend"]
            - baseline * cells_pdf["treated"]
            - propensity * residual_sum
        )
        num_coefs = coef_indices.max() + 1
        index_pairs = (coef_indices[:, :, None], coef_indices[:, None, :])
        gram = np.zeros((num_coefs, num_coefs))
        moment = np.zeros(num_coefs)
        np.add.at(
            gram,
            index_pairs,
            (scale * baseline * treatment_sum_squares).to_numpy()[:, None, None],
        )
        np.add.at(moment, coef_indices, (scale * cross_product).to_numpy()[:, None])
        if not gram[0, 0] > 0:
            return cells_pdf.iloc[:0].assign(**dict.fromkeys(result_columns, 0.0))

        # The ridge penalty does not apply to the overall effect at index 0.
        covariance = np.linalg.inv(
            gram + np.diag([0, *[prior_scale**-2] * (num_coefs - 1)])
        )
        factor = (covariance @ moment)[coef_indices].sum(axis=1)
        std_error = np.sqrt(covariance[index_pairs].sum(axis=(1, 2)))
        return cells_pdf.assign(
            **dict(
                zip(
                    result_columns,
                    (baseline, mean_square, propensity, factor, std_error),
                )
            )
        )[~is_training]

    def fit_all_folds(cells_pdf: pd.DataFrame) -> pd.DataFrame:
        coef_indices = [np.zeros(len(cells_pdf), int)]
        for feature in FEATURE_COLUMNS:
            coef_indices.append(
                coef_indices[-1].max()
                + 1
                + pd.factorize(cells_pdf[feature], sort=True, use_na_sentinel=False)[0]
            )
        return pd.concat(
            fit_fold(cells_pdf, np.column_stack(coef_indices), fold)
            for fold in range(NUM_FOLDS)
        )[[*CELL_KEY, *result_columns]]

    schema = cells.select(
        *CELL_KEY, *[F.lit(None).cast("double").alias(name) for name in result_columns]
    ).schema
    return cells.groupBy("test_name").applyInPandas(fit_all_folds, schema)


def _test_effect_heterogeneity(fitted: DataFrame, alpha: float) -> DataFrame:
    """Check, per test, whether a higher out-of-fold factor predicts a larger treatment effect.

    The outcome is regressed on the treatment and on the treatment-factor interaction, and the interaction
    is tested with a robust standard error (Chernozhukov et al., "Generic machine learning inference on
    heterogeneous treatment effects", 2018).
    """
    regressor = (F.col("treated") - F.col("propensity")) * F.col("usual")
    residual = F.col("metric").cast("double") - F.col("usual")
    factor = F.col("factor")
    weight = F.try_divide(regressor, "square")

    def weighted_sum(term: Column, factor_power: int) -> Column:
        return F.sum(term * factor**factor_power)

    mean_factor = F.try_divide(
        weighted_sum(weight * regressor, 1), weighted_sum(weight * regressor, 0)
    )
    score = weight * residual
    score_sq = (weight * residual) ** 2
    variance = (
        weighted_sum(score_sq, 2)
        - 2 * mean_factor * weighted_sum(score_sq, 1)
        + mean_factor**2 * weighted_sum(score_sq, 0)
    )
    fold_stats = fitted.groupBy("test_name", "fold").agg(
        (weighted_sum(score, 1) - mean_factor * weighted_sum(score, 0)).alias("score"),
        variance.alias("variance"),
    )
    # Folds are correlated because each is used to predict the others, which can double the variance of their sum.
    z = F.try_divide(
        F.sum("score"), F.when(F.sum("variance") > 1e-12, F.sqrt(2 * F.sum("variance")))
    )
    results = fold_stats.groupBy("test_name").agg(z.alias("z"))
    results = results.select(
        "test_name",
        zero_negligible_p_value(normal_lower_tail(-F.col("z"))).alias(
            "targeting_p_value"
        ),
    )
    verdict = F.when(F.col("targeting_p_value") < alpha, RESPONSES_DIFFER).otherwise(
        NO_EVIDENCE
    )
    return results.withColumn("verdict", verdict)


def ab_user_effect_model(
    assignments: DataFrame,
    players: DataFrame,
    sessions: DataFrame,
    events: DataFrame,
    days: int = METRIC_DAYS,
    prior_scale: float = 0.1,
    alpha: float = 0.05,
) -> DataFrame:
    """Return each participant in `players` with their features, `predicted_uplift`, `std_error` and `target`.

    The prediction is the treatment effect on their purchases over `days` days, and is null for a
    test with only one arm. `prior_scale` is the typical relative effect expected from a single
    feature; smaller values shrink the predictions more strongly towards the test's overall effect.

    A test's `verdict` is 'responses_differ' if its out-of-fold `targeting_p_value` is below `alpha`, and
    'no_evidence' otherwise. A participant is targeted only if the verdict is 'responses_differ' and
    their uplift is significantly positive at level `alpha`.
    """
    examples = materialize(
        _build_examples(assignments, players, sessions, events, days), "uplift-examples"
    )
    fitted = LookupTable(
        _fit_out_of_fold(_aggregate_cells(examples), prior_scale), CELL_KEY
    ).attach(examples, "user_id", "left")
    baseline = F.greatest("usual", F.lit(0.0))
    uplift = F.col("factor") * baseline
    std_error = F.col("factor_error") * baseline
    should_target = (F.col("verdict") == RESPONSES_DIFFER) & (
        uplift > NormalDist().inv_cdf(1 - alpha) * std_error
    )
    return (
        LookupTable(_test_effect_heterogeneity(fitted, alpha), ["test_name"])
        .attach(fitted, spread_by="user_id")
        .select(
            "test_name",
            "user_id",
            "test_group",
            *ATTRIBUTE_COLUMNS,
            "prior_active_days",
            "prior_amount",
            "metric",
            uplift.alias("predicted_uplift"),
            std_error.alias("std_error"),
            F.when(uplift.isNotNull(), should_target).alias("target"),
            "targeting_p_value",
            "verdict",
        )
    )


def targeting_gain(predictions: DataFrame) -> DataFrame:
    """Return each test's verdict and the observed effect among targeted and untargeted participants."""
    group_columns = ["test_name", "verdict", "targeting_p_value", "target"]
    return compare_arms(
        predictions.where(F.isnotnull("target")), "metric", group_columns
    )
