"""Tests for physical plans: table scans, shuffles and JVM-only execution."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from playtally.operators import skew
from playtally.plans.catalog import discover_plans
from playtally.schemas import FACT_TABLES
from playtally.storage.versioned import VersionedTable
from tests.support import executed_plan, settings

PLANS = discover_plans()

# Expected (sessions, events) scan counts per analysis. If an analysis needs the latest date in
# the data, one of its scans reads only that column.
EXPECTED_SCANS = {
    "stickiness": (1, 0),
    "rolling_active_users": (1, 0),
    "kpi_trends": (1, 0),
    "revenue_anomalies": (1, 0),
    "revenue_mix": (1, 0),
    "cohort_retention": (1, 0),
    "ab_guardrails": (1, 0),
    "churned_users": (2, 0),
    "describe_by": (0, 1),
    "rolling_user_purchases": (0, 1),
    "ab_uplift": (0, 1),
    "ab_adjusted_uplift": (0, 1),
    "describe_column": (1, 1),
    "daily_kpis": (1, 1),
    "segment_kpis": (1, 1),
    "activation_funnel": (1, 1),
}


def get_plan_without_broadcast(name, dataset) -> str:
    """Return the executed plan with automatic broadcast joins disabled."""
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(dataset.spark, no_broadcast_conf):
        return executed_plan(PLANS[name](dataset.spark, dataset.location))


@pytest.mark.parametrize("name", EXPECTED_SCANS)
def test_plan_has_expected_fact_scans_and_no_cross_joins_or_python_udfs(typical, name):
    plan = get_plan_without_broadcast(name, typical)
    assert (
        plan.count("play_sessions.parquet"),
        plan.count("money_events.parquet"),
    ) == EXPECTED_SCANS[name]
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plan)


def test_scan_uses_column_pruning_and_predicate_pushdown(typical):
    plan = get_plan_without_broadcast("paying_users", typical)
    assert "ReadSchema: struct<user_id:bigint,event_type:string>" in plan
    assert "PushedFilters: [In(event_type, [deposit,purchase])]" in plan


def test_rolling_user_purchases_explodes_after_last_shuffle(typical):
    plan = get_plan_without_broadcast("rolling_user_purchases", typical)
    assert plan.index("Generate explode") < min(
        plan.index("Exchange"), plan.index("Sort")
    )


def test_audit_scales_partitions_with_row_count_and_avoids_full_players_join(
    typical, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_ROWS", 500)
    plan = executed_plan(PLANS["plausibility_audit"](typical.spark, typical.location))
    assert "players.parquet" not in plan
    for key, df in {"slice": typical.sessions, "amount": typical.events}.items():
        partition_counts = re.findall(
            rf"hashpartitioning\(.*{key}#\w+, (\d+)\), REPARTITION_BY_NUM", plan
        )
        assert partition_counts and df.count() / min(map(int, partition_counts)) < 550


def count_fact_scans(run_job) -> tuple[int, int]:
    """Count the (sessions, events) scans across a job's writes and its result. A cached scan counts once."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        plans.append(run_job()._jdf.queryExecution().optimizedPlan().toString())
    plan_text = "\n".join(plans)
    return tuple(
        plan_text.count(f"Relation [{table.key}")
        + bool(re.search(rf"FileScan parquet \[[^]]*{table.time_column}", plan_text))
        for table in FACT_TABLES
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("basic_reports_run", (2, 1)),
        ("cohort_reports_run", (1, 1)),
        ("player_summary", (1, 1)),
    ],
)
def test_multi_output_jobs_reuse_scans(small, name, scans):
    assert count_fact_scans(lambda: PLANS[name](small.spark, small.location)) == scans


def test_cohort_reports_reuse_players_and_joins_and_cache_only_required_data(small):
    plans = {}
    original_replace = VersionedTable.replace

    def capture_plan_and_replace(table, rows, **kwargs):
        plans[table.path.rpartition("/")[2]] = (
            rows._jdf.queryExecution().optimizedPlan().toString()
        )
        original_replace(table, rows, **kwargs)

    full_metadata_conf = {"spark.sql.maxMetadataStringLength": "1000"}
    with settings(small.spark, full_metadata_conf), patch.object(
        VersionedTable, "replace", capture_plan_and_replace
    ):
        PLANS["cohort_reports_run"](small.spark, small.location)
    plan_text = "\n".join(plans.values())
    assert not re.search(
        r"Relation \[user_id#\w+,registration_date#\w+,country", plan_text
    )
    assert (
        "PushedFilters: [In(event_type, [deposit,purchase])]" in plan_text
        and "game_played" not in plan_text
    )
    for name in ("first_deposit", "deposit_conversion", "activation_funnel"):
        assert "Join LeftOuter" not in plans[name]
