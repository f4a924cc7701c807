"""A reproducible Poisson bootstrap of an A/B test's percent uplift.

Instead of resampling with replacement, each participant gets an independent Poisson(1) weight per
resample (Hanley and MacGibbon, 2006), which needs no coordination between tasks. The weights of
n participants with the same metric value sum to one Poisson(n) draw, so the cost scales with the
number of distinct values, and all non-buyers in an arm need only a single draw.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.arithmetic import cents
from playtally.operators.experiments import CONTROL, TREATMENT

ITERATIONS = 1_000
# Each arm's values are bucketed into blocks of this width, which caps how many a task holds at once.
BLOCK_WIDTH_CENTS = 4_096
OBSERVED_RESAMPLE = 0


def _resampled_totals(user_metrics: DataFrame, iterations: int, seed: int) -> DataFrame:
    """Compute partial `users` and `total` sums per test, arm and resample. Resample 0 is the observed data."""
    value_counts = user_metrics.groupBy(
        "test_name", "test_group", cents("metric").alias("value")
    ).count()
    block = F.floor(F.col("value") / BLOCK_WIDTH_CENTS)
    seeded = value_counts.withColumn(
        "seed", F.xxhash64(F.lit(seed), "test_name", "test_group", block)
    )

    def resample_block(
        key: tuple[str, str, int], block_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        test_name, test_group, block_seed = key
        # Sort so that each value gets the same draws regardless of input row order.
        block_pdf = block_pdf.sort_values("value")
        counts = block_pdf["count"].to_numpy()
        rng = np.random.default_rng(int(block_seed) % 2**64)
        weights = np.vstack(
            [counts, rng.poisson(counts, (iterations, len(counts)))]
        ).astype(float)
        totals = (weights * block_pdf["value"].to_numpy()).sum(axis=1)
        return pd.DataFrame([(test_name, test_group, weights.sum(axis=1), totals)])

    # These partitions are small but compute-heavy, so set their number explicitly to prevent AQE coalescing.
    keys = ["test_name", "test_group", "seed"]
    blocks = seeded.repartition(
        user_metrics.sparkSession.sparkContext.defaultParallelism, *keys
    ).groupBy(*keys)
    resampled = blocks.applyInPandas(
        resample_block,
        "test_name STRING, test_group STRING, users ARRAY<DOUBLE>, total ARRAY<DOUBLE>",
    )
    exploded = F.posexplode(F.arrays_zip("users", "total")).alias("resample", "sums")
    return resampled.select("test_name", "test_group", exploded).select(
        "test_name", "test_group", "resample", "sums.*"
    )


def ab_bootstrap(
    user_metrics: DataFrame,
    iterations: int = ITERATIONS,
    confidence_level: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Return each test's uplift_pct, percentile confidence interval (ci_low, ci_high) and two-sided p_value.

    Resamples with an empty arm or a zero control mean are dropped. If the observed data has either,
    all four results are null. The result depends on `seed`, not on row order or partitioning.
    """

    def arm_mean(group: str) -> Column:
        in_arm = F.col("test_group") == group
        return F.try_divide(
            F.sum(F.when(in_arm, F.col("total"))), F.sum(F.when(in_arm, F.col("users")))
        )

    uplifts = (
        _resampled_totals(user_metrics, iterations, seed)
        .groupBy("test_name", "resample")
        .agg(
            F.try_divide(
                100 * (arm_mean(TREATMENT) - arm_mean(CONTROL)), arm_mean(CONTROL)
            ).alias("uplift")
        )
    )
    observed = F.max(F.when(F.col("resample") == OBSERVED_RESAMPLE, F.col("uplift")))
    resampled = F.when(F.col("resample") != OBSERVED_RESAMPLE, F.col("uplift"))
    smaller_tail = F.least(F.count_if(resampled <= 0), F.count_if(resampled >= 0))
    estimates = {
        "uplift_pct": observed,
        "ci_low": F.percentile(resampled, (1 - confidence_level) / 2),
        "ci_high": F.percentile(resampled, (1 + confidence_level) / 2),
        "p_value": F.try_divide(
            F.least(2 * smaller_tail, F.count(resampled)), F.count(resampled)
        ),
    }
    return uplifts.groupBy("test_name").agg(
        *[
            F.when(observed.isNotNull(), estimate).alias(name)
            for name, estimate in estimates.items()
        ]
    )
