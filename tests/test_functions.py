"""Tests for column expressions: rounding, elapsed time, strict parsing and tail probabilities."""

import csv
import io
import math
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from playtally.functions import statistics
from playtally.functions.arithmetic import ratio
from playtally.functions.dates import micros_between, week_of
from playtally.schemas import MONEY, TIME
from tests.support import plain


def evaluate(spark, expression):
    return spark.range(1).select(expression).first()[0]


def evaluate_on_texts(spark, texts, expression):
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    return [value for (value,) in plain(df.select(expression))]


@pytest.mark.parametrize("places", [2, 5])
def test_ratio_rounds_exact_quotient_half_away_from_zero(spark, places):
    rng = Random(0)
    pairs = [
        ("0.57", "2"),
        ("-0.57", "2"),
        ("0.57", "-2"),
        ("1", "200000"),
        ("99999999999999999999.99", "1"),
    ]
    # These quotients fall below a rounding midpoint by less than the precision of decimal division.
    pairs += [
        ("49999999999999999.99", "10000000000000000000"),
        ("49999999999999.99", "10000000000000000000"),
    ]
    pairs += [
        (f"{rng.randint(-9999, 9999) / 100:.2f}", str(rng.randint(1, 400)))
        for _ in range(300)
    ]
    df = spark.createDataFrame(
        [tuple(map(Decimal, pair)) for pair in pairs],
        "n DECIMAL(22,2), d DECIMAL(22,2)",
    )

    for numerator, denominator, rounded in df.select(
        "n", "d", ratio("n", "d", places)
    ).collect():
        exact = Fraction(numerator) / Fraction(denominator) * 10**places
        assert Fraction(rounded) * 10**places == math.floor(
            abs(exact) + Fraction(1, 2)
        ) * (-1 if exact < 0 else 1)


def test_ratio_returns_null_on_division_by_zero(spark):
    assert evaluate(spark, ratio(F.lit(1), F.lit(0), 2)) is None


def test_elapsed_time_preserves_microseconds_and_ignores_dst(spark):
    start, end = (
        F.lit(text).cast(TIME)
        for text in ("2025-03-09 02:30:00", "2025-03-09 03:30:00.000001")
    )
    assert evaluate(spark, micros_between(start, end)) == 3_600_000_001


def test_weeks_start_on_monday(spark):
    assert evaluate_on_texts(spark, ["2025-05-04", "2025-05-05"], week_of("text")) == [
        "2025-04-28",
        "2025-05-05",
    ]


def test_tail_probabilities_match_published_critical_values(spark):
    p_values = [
        statistics.chi_square_upper_tail(F.lit(3.841459)),
        statistics.t_two_sided(F.lit(2.228139), F.lit(10.0)),
        statistics.t_two_sided(F.lit(-1.959964), F.lit(1e10)),
        statistics.t_lower_tail(F.lit(-6.313752), F.lit(1.0)),
        1 - statistics.t_lower_tail(F.lit(1.812461), F.lit(10.0)),
        statistics.normal_lower_tail(F.lit(-1.644854)),
    ]
    assert evaluate(spark, F.array(*p_values)) == pytest.approx(
        [0.05] * len(p_values), abs=1e-6
    )


def test_nulls_propagate_and_negligible_p_values_are_zeroed(spark):
    assert evaluate(spark, statistics.t_two_sided(F.lit(None), F.lit(3.0))) is None
    assert (
        evaluate(
            spark,
            statistics.zero_negligible_p_value(
                statistics.chi_square_upper_tail(F.lit(1e9))
            ),
        )
        == 0
    )


def test_constant_column_has_zero_variance_across_partitions(spark):
    df = spark.range(1_001, numPartitions=7).select(F.lit(0.1).alias("value"))
    assert df.agg(statistics.sample_variance(F.col("value"))).first()[0] == 0
