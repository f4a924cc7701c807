"""CLI tests, run in-process against the shared test SparkSession."""

import shutil

import pytest

from playtally import Dataset
from playtally.cli import main
from playtally.jobs.reporting import read_report
from playtally.plans.catalog import discover_plans
from playtally.schemas import STORED_TABLES
from playtally.sources.database import embedded_database
from tests.support import assert_same_rows, plain


def test_list_prints_all_plans_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(discover_plans())
    assert all(line.endswith(".") for line in lines)


def test_save_writes_result_as_parquet(small, tmp_path):
    main(
        [
            "--save",
            str(tmp_path / "scores"),
            "run",
            "rfm_scores",
            small.location,
            "--as-of",
            "2025-06-01",
        ]
    )
    assert (1, "442") in plain(
        small.spark.read.parquet(str(tmp_path / "scores")), "user_id", "rfm_score"
    )


def test_job_writes_to_output_directory(small, tmp_path):
    main(["run", "advanced_reports_run", small.location, "--output", str(tmp_path)])
    assert plain(read_report(small.spark, str(tmp_path), "churned_users")) == [
        (2, "2025-05-17")
    ]


def test_run_rejects_unsupported_plan_option(small):
    with pytest.raises(SystemExit, match="dau does not take: output"):
        main(["run", "dau", small.location, "--output", "somewhere"])


def test_sql_prints_query_result(small, capsys):
    main(["sql", small.location, "SELECT sum(revenue) FROM play_sessions"])
    assert "40.00" in capsys.readouterr().out


def test_plan_runs_on_loaded_csv_directory(spark, tmp_path, capsys):
    (tmp_path / "users.csv").write_text("a|b\n1|2025-05-01|DE|ads|ios\n")
    main(["load", str(tmp_path), str(tmp_path / "loaded")])
    assert "|0|users|loaded|pipe|1|" in capsys.readouterr().out.replace(" ", "")
    main(["run", "top_countries", str(tmp_path / "loaded")])
    assert "|DE|1|" in capsys.readouterr().out.replace(" ", "")


def test_plan_runs_on_warehouse(small, tmp_path, capsys):
    main(["warehouse", small.location, str(tmp_path)])
    main(["run", "cohort_ltv", str(tmp_path)])
    assert "|2025-05-01|80.00|2|40.00|" in capsys.readouterr().out.replace(" ", "")


def test_database_round_trip_preserves_tables(small, tmp_path):
    with embedded_database(small.spark):
        main(["to-database", small.location])
        main(["from-database", str(tmp_path)])
    for table in STORED_TABLES:
        actual_df = Dataset(small.spark, str(tmp_path)).table(table).drop("day")
        assert_same_rows(actual_df.collect(), small.table(table).collect())


def test_stream_processes_available_files(small, tmp_path, capsys):
    (tmp_path / "money_events").mkdir()
    shutil.copy(f"{small.location}/money_events.parquet", tmp_path / "money_events")
    main(
        [
            "--show",
            "99",
            "stream",
            "ab_monitor",
            str(tmp_path),
            str(tmp_path / "out"),
            "--location",
            small.location,
        ]
    )
    assert "|banner|B|13|2|2|110.00|55.00000|" in capsys.readouterr().out.replace(
        " ", ""
    )
