"""Check that approximate plans match exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from playtally.operators.sketches import AMOUNT_QUANTILES
from playtally.plans import engagement, profiling, segments, sql
from tests.support import assert_same_rows, run_sql


@pytest.fixture(params=["large", "awkward", "small", "empty"])
def data(request):
    """Return each test dataset. Only the large one produces approximation error in the sketches."""
    return request.getfixturevalue(request.param)


def test_approx_active_users_within_error_bounds(data):
    _, rows = run_sql(
        data.location,
        f"""
        WITH visits AS (SELECT DISTINCT source, user_id, day FROM {sql.PLAYS} JOIN players USING (user_id)),
        days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM visits)
        SELECT c.source, c.day, count(DISTINCT user_id) FILTER (v.day = c.day),
               count(DISTINCT user_id) FILTER (v.day > c.day - 7), count(DISTINCT user_id)
        FROM (FROM days, (SELECT DISTINCT source FROM visits)) c
        LEFT JOIN visits v ON v.source = c.source AND v.day BETWEEN c.day - 29 AND c.day GROUP BY ALL
        """,
    )
    exact_counts = {row[:2]: row[2:] for row in rows}
    estimates = engagement.approx_active_users(data.spark, data.location).collect()

    assert sorted(row[:2] for row in estimates) == sorted(exact_counts)
    for row in estimates:
        for estimate, count in zip(row[2:], exact_counts[row[:2]]):
            assert abs(estimate - count) <= (max(2, 0.04 * count) if count else 0)


def test_approx_amount_quantiles_within_error_bounds(data):
    query = f"SELECT event_type, month, list(amount ORDER BY amount) FROM {sql.EVENTS} GROUP BY ALL"
    amounts_by_group = {row[:2]: row[2] for row in run_sql(data.location, query)[1]}
    estimates = profiling.approx_amount_quantiles(data.spark, data.location).collect()

    assert sorted(row[:2] for row in estimates) == sorted(amounts_by_group)
    for row in estimates:
        amounts = amounts_by_group[row[:2]]
        assert row.value_count == len(amounts)
        for name, quantile in AMOUNT_QUANTILES.items():
            assert row[name] in amounts
            assert (
                bisect_left(amounts, row[name]) <= (quantile + 0.001) * len(amounts) + 1
            )
            assert (
                bisect_right(amounts, row[name])
                >= (quantile - 0.001) * len(amounts) - 1
            )


def test_approx_rfm_scores_within_error_bounds(data):
    estimates = segments.approx_rfm_scores(data.spark, data.location).collect()
    _, exact_rows = run_sql(data.location, segments.RFM_SCORES_INACTIVE_LOWEST_SQL)
    assert_same_rows([row[:4] for row in estimates], [row[:4] for row in exact_rows])

    sort_keys = {
        "r_score": lambda row: (
            -math.inf if row.recency_days is None else -row.recency_days
        ),
        "f_score": lambda row: row.frequency,
        "m_score": lambda row: row.monetary,
    }
    for score_col, sort_key in sort_keys.items():
        sorted_values = sorted(map(sort_key, estimates))
        value_score_pairs = sorted(
            {(sort_key(row), row[score_col]) for row in estimates}
        )
        assert len(value_score_pairs) == len(set(sorted_values))
        assert [score for _, score in value_score_pairs] == sorted(
            score for _, score in value_score_pairs
        )
        for value, score in value_score_pairs:
            fraction_below = bisect_left(sorted_values, value) / len(sorted_values)
            assert (score - 1) / 5 - 0.002 <= fraction_below <= score / 5 + 0.002
