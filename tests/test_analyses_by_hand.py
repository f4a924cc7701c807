"""Tests against hand-computed results, including row order, to catch bugs shared by a plan and its reference SQL."""

from datetime import date

import pytest

from playtally.operators import (
    cohorts,
    engagement,
    funnels,
    kpis,
    monetization,
    profiling,
    segments,
    timeseries,
)
from playtally.operators.timelines import game_transitions, peak_concurrency
from playtally.schemas import EVENTS, PLAYERS, SESSIONS
from tests.support import make_df, plain


def keyed(df) -> dict:
    """Map each row's first column to a tuple of its remaining values."""
    return {key: tuple(values) for key, *values in plain(df)}


def sessions_with_daily_revenue(spark, amounts):
    timestamps = [f"2025-05-{day:02d} 12:00:00" for day in range(1, len(amounts) + 1)]
    return make_df(
        spark,
        SESSIONS,
        [(i, 1, ts, ts, "slots", amounts[i]) for i, ts in enumerate(timestamps)],
    )


class TestEngagement:
    def test_daily_registrations_are_sorted_by_date_descending(self, small):
        assert plain(engagement.daily_registrations(small.players)) == [
            ("2025-05-05", 2),
            ("2025-05-01", 3),
        ]

    def test_top_countries_breaks_ties_alphabetically(self, small):
        assert plain(engagement.top_countries(small.players)) == [
            ("DE", 2),
            ("FR", 2),
            ("US", 1),
        ]
        assert plain(engagement.top_countries(small.players, k=1)) == [("DE", 2)]

    def test_dau_counts_distinct_users_by_session_start_date(self, small):
        days = ["05-01", "05-02", "05-08", "05-17", "05-18", "05-31", "06-01"]
        assert plain(engagement.dau(small.sessions)) == [
            (f"2025-{day}", 1) for day in days
        ]

    def test_stickiness_averages_over_active_days_only(self, small):
        assert plain(engagement.stickiness(small.sessions)) == [
            ("2025-05-01", "1.00", 3, "0.33333"),
            ("2025-06-01", "1.00", 1, "1.00000"),
        ]

    def test_session_duration_spans_midnight(self, small):
        assert plain(engagement.avg_session_minutes(small.sessions)) == [
            ("poker", 30),
            ("slots", 20),
        ]

    def test_churn_requires_more_than_14_inactive_days(self, small):
        assert plain(engagement.churned_users(small.sessions)) == [(2, "2025-05-17")]

    def test_rolling_active_users_excludes_activity_outside_window(self, small):
        rows_by_day = keyed(engagement.rolling_active_users(small.sessions))
        assert len(rows_by_day) == 32
        assert rows_by_day["2025-05-14"] == (0, 1, 1, "0.00000")
        assert rows_by_day["2025-05-15"] == (0, 0, 1, "0.00000")
        assert rows_by_day["2025-06-01"] == (1, 2, 4, "0.25000")

    def test_weekly_user_flow_includes_weeks_without_sessions(self, small):
        assert plain(engagement.weekly_user_flow(small.sessions)) == [
            ("2025-04-28", 1, 1, 0, 0, 0),
            ("2025-05-05", 1, 0, 1, 0, 0),
            ("2025-05-12", 2, 2, 0, 0, 1),
            ("2025-05-19", 0, 0, 0, 0, 2),
            ("2025-05-26", 2, 1, 0, 1, 0),
        ]


class TestMonetization:
    def test_top_games_includes_negative_revenue(self, small):
        assert plain(monetization.top_games(small.sessions)) == [
            ("slots", "21.00"),
            ("poker", "19.00"),
        ]

    def test_paying_users_ignores_bonuses_and_withdrawals(self, small):
        assert plain(monetization.paying_users(small.events)) == [(3,)]

    def test_recent_spenders_bounds_are_inclusive_by_default(self, small):
        assert plain(monetization.recent_spenders(small.events)) == [(5, "100.00")]
        assert plain(monetization.recent_spenders(small.events, strict=True)) == []
        assert plain(monetization.recent_spenders(small.events, lookback_days=6)) == []

    def test_days_to_deposit_uses_calendar_days(self, small):
        result = monetization.first_deposit(small.players, small.events)
        assert plain(result, "user_id", "days_to_deposit") == [
            (1, 6),
            (2, 7),
            (3, None),
            (4, None),
            (5, None),
        ]

    def test_deposit_conversion_window_excludes_day_7(self, small):
        result = keyed(monetization.deposit_conversion(small.players, small.events))
        assert result == {
            "ads": (2, 1, "0.50000"),
            "organic": (2, None, None),
            "referral": (1, None, None),
        }
        zero_filled = keyed(
            monetization.deposit_conversion(small.players, small.events, fill_zero=True)
        )
        assert zero_filled["organic"] == (2, 0, "0.00000")

    def test_time_to_deposit_censors_recently_registered_players(self, spark):
        signup_dates = ["2025-05-01", "2025-05-01", "2025-05-01", "2025-05-09"]
        players = make_df(
            spark,
            PLAYERS,
            [(user, day, "DE", "ads", "ios") for user, day in enumerate(signup_dates)],
        )
        events = make_df(
            spark,
            EVENTS,
            [
                (0, 0, "2025-04-30", "deposit", "1"),
                (1, 1, "2025-05-10", "deposit", "1"),
            ],
        )
        assert plain(monetization.time_to_deposit(players, events)) == [
            ("ads", 0, 4, 1, 0.25),
            ("ads", 9, 2, 1, 0.625),
        ]

    def test_spend_concentration_puts_top_spenders_in_first_tier(self, small):
        assert plain(monetization.spend_concentration(small.events, tiers=2)) == [
            (1, 2, "95.00", "195.00", "95.12"),
            (2, 1, "10.00", "10.00", "4.88"),
        ]

    def test_payer_conversion_can_exceed_one_unless_active_only(self, small):
        all_payers = keyed(monetization.payer_conversion(small.sessions, small.events))
        active_only = keyed(
            monetization.payer_conversion(
                small.sessions, small.events, active_only=True
            )
        )
        assert (all_payers["2025-05-01"], all_payers["2025-05-02"]) == (
            (1, None, "0.00000"),
            (1, 2, "2.00000"),
        )
        assert (active_only["2025-05-01"], active_only["2025-05-02"]) == (
            (1, 0, "0.00000"),
            (1, 1, "1.00000"),
        )

    def test_arppu_rounds_to_five_decimal_places(self, small):
        assert plain(monetization.arppu(small.events)) == [
            ("2025-05-01", 3, "205.00", "68.33333")
        ]

    def test_arpdau_excludes_days_without_sessions(self, small):
        rows_by_day = keyed(monetization.arpdau(small.sessions, small.events))
        assert "2025-05-25" not in rows_by_day
        assert (rows_by_day["2025-05-01"], rows_by_day["2025-05-02"]) == (
            (None, 1, None),
            ("40.00", 1, "40.00"),
        )
        zero_filled = keyed(
            monetization.arpdau(small.sessions, small.events, fill_zero=True)
        )
        assert zero_filled["2025-05-01"] == ("0.00", 1, "0.00")

    def test_revenue_share_is_null_for_month_with_zero_net_revenue(self, small):
        assert plain(monetization.revenue_mix(small.players, small.sessions)) == [
            ("ads", "ios", "2025-05-01", "37.00", "92.50", "92.50"),
            ("ads", "web", "2025-05-01", "3.00", "7.50", "7.50"),
            ("organic", "ios", "2025-05-01", "0.00", "0.00", "0.00"),
            ("organic", "web", "2025-06-01", "0.00", None, "0.00"),
        ]

    def test_purchase_is_attributed_only_to_latest_session(self, spark):
        spans = [
            (1, "10:00", "18:00", "long"),
            (2, "12:00", "13:00", "outranked"),
            (3, "12:00", "12:30", "short"),
        ]
        sessions = [
            (i, 1, f"2025-05-01 {start}", f"2025-05-01 {end}", game, "0")
            for i, start, end, game in spans
        ]
        times = ["09:59", "10:00", "12:00", "12:30", "12:31"]
        events = [
            (i, 1, f"2025-05-01 {time}", "purchase", "1")
            for i, time in enumerate(times)
        ]
        result = monetization.purchases_by_game(
            make_df(spark, SESSIONS, sessions), make_df(spark, EVENTS, events)
        )
        assert dict(plain(result, "game_played", "purchases")) == {
            None: 2,
            "long": 1,
            "short": 2,
        }


class TestCohorts:
    def test_immature_cohort_retention_is_zero_unless_masked(self, small):
        assert plain(cohorts.cohort_retention(small.players, small.sessions)) == [
            ("2025-05-01", 3, "0.33", "0.33", "0.33"),
            ("2025-05-05", 2, "0.00", "0.00", "0.00"),
        ]
        masked = cohorts.cohort_retention(
            small.players, small.sessions, offsets=(27, 28), mask_immature=True
        )
        assert keyed(masked)["2025-05-05"] == (2, "0.50", None)

    def test_retention_matrix_has_one_column_per_week_offset(self, small):
        matrix = cohorts.retention_matrix(
            cohorts.weekly_retention(small.players, small.sessions)
        )
        assert matrix.columns == [
            "cohort_week",
            "cohort_size",
            *[f"week_{week}" for week in range(5)],
        ]
        assert plain(matrix) == [
            ("2025-04-28", 3, "0.33333", "0.33333", "0.66667", None, "0.33333"),
            ("2025-05-05", 2, None, None, None, "0.50000", None),
        ]

    def test_far_future_session_adds_only_one_matrix_column(self, small):
        sessions = make_df(
            small.spark, SESSIONS, [(1, 1, "2052-05-01", "2052-05-01", "", "0")]
        )
        assert cohorts.retention_matrix(
            cohorts.weekly_retention(small.players, sessions)
        ).columns[2:] == ["week_1408"]

    def test_ltv_window_includes_day_29_and_excludes_day_30(self, small):
        per_payer = cohorts.cohort_ltv(small.players, small.events)
        per_user = cohorts.cohort_ltv(small.players, small.events, per="user")
        assert plain(per_payer) == [
            ("2025-05-01", "80.00", 2, "40.00"),
            ("2025-05-05", "100.00", 1, "100.00"),
        ]
        assert plain(per_user) == [
            ("2025-05-01", "80.00", 3, "26.67"),
            ("2025-05-05", "100.00", 2, "50.00"),
        ]

    def test_retention_curve_fit_recovers_exact_power_law(self, spark):
        players = make_df(
            spark,
            PLAYERS,
            [(user, "2025-05-01", "DE", "ads", "ios") for user in range(8)],
        )
        visits = [
            (user, f"2025-05-0{1 + offset} 12:00")
            for offset in (1, 2, 4)
            for user in range(8 // offset)
        ]
        sessions = make_df(
            spark,
            SESSIONS,
            [(i, user, ts, ts, "", "0") for i, (user, ts) in enumerate(visits)],
        )
        assert keyed(cohorts.retention_curve_fit(players, sessions))[
            "ads"
        ] == pytest.approx((3, 0, -1, 1 / 90))


class TestFunnelsAndSegments:
    def test_unordered_funnel_allows_negative_durations_and_buyers_without_sessions(
        self, small
    ):
        funnel = funnels.activation_funnel(small.players, small.sessions, small.events)
        assert plain(funnel) == [(5, 4, 3, "80.00", "75.00", "24300.00", "-10050.00")]

    def test_ordered_funnel_requires_chronological_steps(self, small):
        funnel = funnels.activation_funnel(
            small.players, small.sessions, small.events, ordered=True
        )
        assert plain(funnel) == [(5, 4, 1, "80.00", "25.00", "24300.00", "1380.00")]
        by_source = keyed(
            funnels.funnel_by_source(
                small.players, small.sessions, small.events, ordered=True
            )
        )
        assert (by_source["ads"], by_source["referral"]) == (
            (2, 2, 1, "100.00", "50.00"),
            (1, 0, 0, "0.00", None),
        )

    def test_inactive_lowest_controls_frequency_score_of_player_without_sessions(
        self, small
    ):
        def get_scores(**options):
            result = segments.rfm_scores(
                small.players, small.sessions, small.events, date(2025, 6, 1), **options
            )
            return [score for _, score in sorted(plain(result, "user_id", "rfm_score"))]

        assert get_scores() == ["442", "211", "324", "535", "153"]
        assert get_scores(inactive_lowest=True) == ["454", "223", "331", "542", "115"]

    def test_player_summary_includes_players_without_sessions(self, small):
        summary = keyed(
            segments.player_summary(small.players, small.sessions, small.events)
        )
        assert summary[1][3:] == (
            5,
            4,
            "2025-05-31",
            "slots",
            "37.00",
            "50.00",
            "95.00",
            "0.00",
            "0.00",
            False,
        )
        assert summary[5][3:] == (
            0,
            0,
            None,
            None,
            "0.00",
            "0.00",
            "100.00",
            "0.00",
            "0.00",
            None,
        )


class TestSeries:
    def test_rolling_revenue_fills_date_gaps(self, small):
        rows = plain(timeseries.rolling_revenue(small.sessions))
        assert len(rows) == 32
        assert rows[6:8] + [rows[14]] == [
            ("2025-05-07", "12.00"),
            ("2025-05-08", "7.00"),
            ("2025-05-15", "0.00"),
        ]

    def test_user_date_spine_ends_at_last_purchase(self, small):
        rows = plain(timeseries.rolling_user_purchases(small.events))
        assert len(rows) == 32
        assert {
            (1, "2025-05-08", "30.00"),
            (1, "2025-05-09", "0.00"),
            (1, "2025-05-31", "65.00"),
        } <= set(rows)

    def test_arpdau_is_null_on_days_without_sessions(self, small):
        rows_by_day = keyed(kpis.daily_kpis(small.sessions, small.events))
        assert rows_by_day["2025-05-20"] == (0, "0.00", "0.00", "0.00", None)
        assert rows_by_day["2025-05-02"] == (1, "40.00", "0.00", "2.00", "40.00")

    def test_bonus_increases_player_balance_but_not_net_cash(self, small):
        rows_by_day = keyed(
            kpis.daily_cash_flow(small.events).select(
                "day", "net_cash", "player_balance"
            )
        )
        assert (rows_by_day["2025-05-19"], rows_by_day["2025-05-20"]) == (
            ("0.00", "30.00"),
            ("-15.00", "15.00"),
        )
        assert (rows_by_day["2025-05-31"], rows_by_day["2025-06-01"]) == (
            ("0.00", "-150.00"),
            ("0.00", "-145.00"),
        )

    @pytest.mark.parametrize("usual", ["0.10", "9999999990.07"])
    def test_z_score_of_exactly_three_is_an_anomaly(self, spark, usual):
        sessions = sessions_with_daily_revenue(spark, [usual] * 9 + [usual[:-2] + "33"])
        assert plain(timeseries.revenue_anomalies(sessions), "day", "z_score") == [
            ("2025-05-10", pytest.approx(3))
        ]
        assert plain(timeseries.revenue_anomalies(sessions, side="low")) == []

    def test_constant_revenue_has_no_anomalies(self, spark):
        sessions = sessions_with_daily_revenue(spark, ["0.10"] * 12)
        assert plain(timeseries.revenue_anomalies(sessions)) == []
        assert plain(timeseries.revenue_anomalies_iterated(sessions)) == []

    def test_iterative_detection_finds_masked_outlier(self, spark):
        sessions = sessions_with_daily_revenue(
            spark, ["0.10"] * 9 + ["0.07", "9999999999.99"]
        )
        anomalies = plain(
            timeseries.revenue_anomalies_iterated(sessions), "round_no", "day"
        )
        assert sorted(anomalies) == [(1, "2025-05-11"), (2, "2025-05-10")]


class TestProfiling:
    def test_quartiles_are_interpolated_and_nan_counts_as_missing(self, spark):
        df = spark.createDataFrame(
            [(x,) for x in (1.0, 2.0, 3.0, 10.0, float("nan"), None)], "x DOUBLE"
        )
        expected = (4, 4, (50 / 3) ** 0.5, 1, 1.75, 2.5, 4.75, 10)
        assert plain(profiling.describe(df, "x")) == [pytest.approx(expected)]
        assert plain(profiling.missing_report(df)) == [("x", 2)]

    def test_histogram_bins_are_left_closed_and_last_bin_includes_max(self, spark):
        amounts = [
            ("a", "0.00"),
            ("a", "0.09"),
            ("a", "0.10"),
            ("a", "0.30"),
            ("constant", "5.00"),
        ]
        events = make_df(
            spark, EVENTS, [(i, 1, "2025-05-01", *row) for i, row in enumerate(amounts)]
        )
        assert sorted(
            plain(profiling.histogram(events, "amount", bins=3, by=["event_type"]))
        ) == [
            ("a", 1, "0.00000", "0.10000", 2),
            ("a", 2, "0.10000", "0.20000", 1),
            ("a", 3, "0.20000", "0.30000", 1),
            ("constant", 1, "5.00000", "5.00000", 1),
        ]


def test_rejects_invalid_option_values(small):
    with pytest.raises(ValueError, match="per must be"):
        cohorts.cohort_ltv(small.players, small.events, per="head")
    with pytest.raises(ValueError, match="side must be"):
        timeseries.revenue_anomalies(small.sessions, side="up")


class TestTimelines:
    @pytest.fixture
    def sessions(self, spark):
        rows = [
            (1, "2025-05-01 12:00", "2025-05-03 06:00", "slots"),
            (1, "2025-05-01 12:00", "2025-05-01 13:00", "poker"),
            (2, "2025-05-01 18:00", "2025-05-01 21:00", "slots"),
            (2, "2025-05-01 21:00", "2025-05-02 00:00", "poker"),
            (3, "2025-05-05 12:00", "2025-05-07 00:00", "slots"),
            (4, "2025-05-09 12:00", "2025-05-09 12:00", ""),
        ]
        return make_df(
            spark,
            SESSIONS,
            [(session_id, *row, "0") for session_id, row in enumerate(rows)],
        )

    def test_peak_concurrency_counts_distinct_users_with_exclusive_session_end(
        self, sessions
    ):
        assert keyed(peak_concurrency(sessions)) == {
            "2025-05-01": (2, 2, "2025-05-01 18:00:00", 0.75),
            "2025-05-02": (1, 1, "2025-05-02 00:00:00", 1.0),
            "2025-05-03": (1, 1, "2025-05-03 00:00:00", 0.25),
            "2025-05-05": (1, 1, "2025-05-05 12:00:00", 0.5),
            "2025-05-06": (1, 1, "2025-05-06 00:00:00", 1.0),
        }

    def test_each_session_produces_one_transition(self, sessions):
        assert set(plain(game_transitions(sessions))) == {
            ("slots", "poker", 2, 2, "0.66667", 90.0),
            ("slots", None, 1, 1, "0.33333", None),
            ("poker", None, 2, 2, "1.00000", None),
            ("", None, 1, 1, "1.00000", None),
        }
