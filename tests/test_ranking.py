"""Tests that distributed quantiles and ntiles match their non-distributed equivalents."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playtally.operators import ranking
from playtally.operators.ranking import exact_quantiles, with_ntiles

QUANTILES = {
    "lowest": 0,
    "p01": 0.01,
    "p25": 0.25,
    "median": 0.5,
    "p99": 0.99,
    "highest": 1,
}


def test_exact_quantiles_match_numpy(spark):
    rng = Random(0)
    groups = {
        "single": [7.0],
        "pair": [-1.0, 2.0],
        "mostly_zero": [0.0] * 900 + [rng.random() for _ in range(100)],
        "one_band": [1e9 + rng.random() for _ in range(500)],
        "every_size": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-12, 18) for _ in range(500)
        ],
        None: [3.0, 1.0, 2.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    actual_df = exact_quantiles(
        spark.createDataFrame(rows, "name STRING, x DOUBLE"),
        "x",
        QUANTILES,
        by=["name"],
    )

    expected = {
        name: (len(x), *np.quantile(x, list(QUANTILES.values())))
        for name, x in groups.items()
    }
    assert {
        row[0]: pytest.approx(row[1:], rel=1e-12) for row in actual_df.collect()
    } == expected


@pytest.mark.parametrize(
    ("size", "id_range", "tiles"),
    [
        (1, 10, 5),
        (3, 10, 5),
        (5, 10, 5),
        (7, 10, 2),
        (503, 10**6, 5),
        (1_000, 2**62 - 1, 7),
    ],
)
def test_with_ntiles_matches_window_ntile(spark, size, id_range, tiles):
    rng = Random(size)
    rows = [
        (
            key,
            rng.choice([0, 0, 0, 0, 1, -(2**63) + 1]),
            rng.randrange(10**6, 10**6 + 900),
        )
        for key in rng.sample(range(-id_range, id_range), size)
    ]
    sort_columns = {"by_tied": F.col("tied"), "by_close": F.col("close")}
    ntiles_df = with_ntiles(
        spark.createDataFrame(rows, "key BIGINT, tied BIGINT, close BIGINT"),
        sort_columns,
        "key",
        tiles,
    )

    checks = [
        F.col(name) == F.ntile(tiles).over(Window.orderBy(col, "key"))
        for name, col in sort_columns.items()
    ]
    assert ntiles_df.select(*checks).collect() == [(True, True)] * size


def test_deeper_ntile_levels_read_only_remaining_candidates(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BITS_PER_LEVEL", 3)
    rows = [
        (key * 1_009 - 50_000, 10**12 + max(key - 400, 0)) for key in range(600)
    ] + [(2**62, 10**12)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.createDataFrame(rows, "key BIGINT, amount BIGINT").coalesce(2)
    ntiles_df = with_ntiles(
        df.mapInArrow(count_rows, df.schema), {"tile": F.col("amount")}, "key", 5
    )
    # One scan to count the rows and one for each of the first two levels.
    assert rows_read.value == 3 * len(rows)
    matches_ntile = F.col("tile") == F.ntile(5).over(Window.orderBy("amount", "key"))
    assert ntiles_df.select(matches_ntile).collect() == [(True,)] * len(rows)
