"""Reporting jobs: what they write, and how they rerun and restart."""

import pytest

from playtally.jobs.reporting import read_report, run_reports
from playtally.parallel import run_concurrently
from playtally.plans import engagement, experiments, profiling, reports
from playtally.plans.catalog import get_reference_sql
from playtally.schemas import EVENTS, PLAYERS, SESSIONS
from tests import datasets
from tests.support import assert_matches_sql, assert_same_rows, stopped_while_writing


def test_a_restart_finishes_a_run_and_a_rerun_replaces_it(spark, small, tmp_path):
    built = []

    def run(rows):
        def builder(name):
            return lambda: built.append(name) or spark.range(rows)

        built.clear()
        return dict(
            run_reports(
                small, {name: builder(name) for name in "abc"}, str(tmp_path)
            ).collect()
        )

    assert run(rows=1) == {"a": 1, "b": 1, "c": 1}
    with stopped_while_writing("b"):
        run(rows=2)
    assert read_report(spark, str(tmp_path), "b").count() == 1

    assert run(rows=2) == {"a": 2, "b": 2, "c": 2}
    assert built == ["b"]
    assert run(rows=0) == {"a": 0, "b": 0, "c": 0}


@pytest.mark.parametrize("second_folder", ["tables", "other tables"])
def test_a_restart_on_changed_input_rewrites_every_report(
    spark, tmp_path, second_folder
):
    def run(folder, players):
        (tmp_path / folder).mkdir(exist_ok=True)
        data = datasets.write_dataset(
            spark,
            tmp_path / folder,
            {PLAYERS: datasets.SMALL_DATASET[PLAYERS][:players]},
        )
        return dict(
            run_reports(
                data, dict.fromkeys("ab", lambda: data.players), str(tmp_path / "out")
            ).collect()
        )

    with stopped_while_writing("b"):
        run("tables", players=1)
    assert run(second_folder, players=3) == {"a": 3, "b": 3}


@pytest.mark.parametrize(
    ("job", "plans"),
    [
        (reports.basic_reports_run, reports.BASIC_REPORTS),
        (reports.cohort_reports_run, reports.COHORT_REPORTS),
        (reports.advanced_reports_run, reports.ADVANCED_REPORTS),
    ],
    ids=["basic", "cohort", "advanced"],
)
def test_each_written_report_holds_its_plans_rows(awkward, tmp_path, job, plans):
    job(awkward.spark, awkward.location, str(tmp_path))
    for plan in plans:
        written = read_report(awkward.spark, str(tmp_path), plan.__name__)
        assert_matches_sql(written, awkward.location, get_reference_sql(plan))


def test_cohort_reports_treat_nulls_and_repeated_rows_as_their_plans_do(
    spark, tmp_path
):
    # These rows are made up, and break the tables' constraints on purpose.
    noon = "2025-05-02 12:00:00"
    odd = {
        PLAYERS: [(6, None, None, None, None)],
        SESSIONS: [
            (9, None, noon, noon, "", "1.00"),
            (9, 1, noon, None, None, None),
            (9, 6, *[None] * 3, "2.00"),
        ]
        * 2,
        EVENTS: [
            (10, user, time, event_type, amount)
            for user, time, amount in [
                (None, noon, "1.00"),
                (3, None, "2.00"),
                (6, noon, None),
            ]
            * 2
            for event_type in ("deposit", "purchase", "Purchase", None)
        ],
    }
    data = datasets.write_dataset(
        spark,
        tmp_path,
        {table: [*datasets.SMALL_DATASET[table], *rows] for table, rows in odd.items()},
    )
    output = str(tmp_path / "out")
    reports.cohort_reports_run(spark, data.location, output)

    def compare(plan):
        assert_same_rows(
            read_report(spark, output, plan.__name__).collect(),
            plan(spark, data.location).collect(),
        )

    run_concurrently(spark, compare, reports.COHORT_REPORTS)


def test_the_profile_also_writes_amounts_and_active_users(awkward, tmp_path):
    reports.profile_dataset(awkward.spark, awkward.location, str(tmp_path))
    for name, query in {
        "amounts_by_event_type": profiling.DESCRIBE_BY_SQL,
        "dau": engagement.DAU_SQL,
    }.items():
        assert_matches_sql(
            read_report(awkward.spark, str(tmp_path), name), awkward.location, query
        )


def test_the_readout_writes_every_part_of_the_evaluation(awkward, tmp_path):
    spark = awkward.spark
    location = awkward.location
    output = str(tmp_path)
    reports.ab_readout(spark, location, output, iterations=1_500)
    parts = {
        "split_check": experiments.AB_SRM_SQL,
        "participant_metric": experiments.AB_USER_METRIC_SQL,
        "guardrails": experiments.AB_GUARDRAILS_SQL,
        "segments": experiments.AB_SEGMENTS_SQL,
    }
    for name, query in parts.items():
        assert_matches_sql(read_report(spark, output, name), location, query)

    interval = read_report(spark, output, "uplift_interval")
    assert_same_rows(
        interval.collect(),
        experiments.ab_bootstrap(spark, location, iterations=1_500).collect(),
    )
    assert set(interval.collect()) != set(
        experiments.ab_bootstrap(spark, location).collect()
    )
    excluded = read_report(spark, output, "excluded_assignments").select(
        *awkward.assignments.columns
    )
    others = f"SELECT DISTINCT * FROM ab_assignments ANTI JOIN {experiments.PARTICIPANTS} USING (test_name, user_id)"
    assert_matches_sql(excluded, location, others)
