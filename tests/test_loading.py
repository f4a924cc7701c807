"""Tests for reading and loading CSV export files. The invalid lines are synthetic test data."""

import gzip
from pathlib import Path

import pytest

from playtally import Dataset, VersionedTable
from playtally.jobs import loading
from playtally.plans import loading as plans
from playtally.schemas import EVENTS, PLAYERS, SESSIONS, STORED_TABLES
from playtally.sources.csv_exports import CsvExports, read_csv_table
from playtally.storage import scratch
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    plain,
    settings,
    stopped_while_writing,
)

USERS_CSV = "id,date,country,source,device\n1,2025-05-01,DE,ads,ios\n"
SESSION_CSV_LINE = "1,1,2025-05-01 10:00:00,2025-05-01 11:00:00,slots,2.50\n"
EVENT_CSV_LINE = "1,1,2025-05-01 10:30:00,purchase,4.00\n"
EXPORTS = {
    # Valid export with a different delimiter per file, a byte order mark, CRLF line endings and no ab_tests.csv.
    "1/users.csv": '﻿"Id";"Date";"Country";"Source";"Device"\r\n1;2025-05-01;"";"a;""b""";ios \r\n',
    "1/sessions.csv": ("a,b\n" + SESSION_CSV_LINE).replace(",", "\t"),
    "1/events.csv": ("a,b\n" + EVENT_CSV_LINE).replace(",", "|").rstrip(),
    # Duplicate session ID.
    "2/users.csv": USERS_CSV,
    "2/sessions.csv": "a,b\n" + SESSION_CSV_LINE * 2,
    "2/events.csv": "a,b\n" + EVENT_CSV_LINE,
    # sessions.csv references a user that exists only in other exports and contains a blank line.
    "3/users.csv": "only,a,header\n",
    "3/sessions.csv": "a,b\n" + SESSION_CSV_LINE + "\n",
    "3/notes.txt": "ignored\n",
}


def write_files(base_dir: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(base_dir)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("exports"), EXPORTS)


@pytest.fixture
def loaded(spark, tmp_path):
    return loading.LoadedExports(spark, str(tmp_path))


def test_line_numbers_are_preserved_across_input_splits_and_part_files(spark, tmp_path):
    def make_numbered_lines(first, last):
        return "".join(f"{line_no}\n" for line_no in range(first, last + 1))

    files = {
        "7/users.csv": make_numbered_lines(1, 5_000),
        "7/events.csv/part-00000": make_numbered_lines(1, 2_000),
        "7/events.csv/part-00001.gz": make_numbered_lines(2_001, 3_000),
    }
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = CsvExports.from_folder(
            spark, write_files(tmp_path / "with space", files)
        ).lines.collect()
    assert sorted(line.line_no for line in lines) == sorted(
        [*range(2, 5_001), *range(2, 3_001)]
    )
    assert all(
        line.export_id == 7 and str(line.line_no) == line.line_text for line in lines
    )


def test_rejects_file_outside_numbered_export_directory(spark, tmp_path):
    with pytest.raises(Exception, match="Not in a numbered export folder"):
        CsvExports.from_folder(
            spark,
            write_files(
                tmp_path, {"1/users.csv": USERS_CSV, "may/users.csv": USERS_CSV}
            ),
        )


def test_read_skips_malformed_files_and_does_not_check_constraints(
    spark, source, caplog
):
    parsed_df, failures_df = read_csv_table(
        CsvExports.from_folder(spark, source), SESSIONS
    )
    assert sorted(plain(parsed_df, "export_id", "session_id")) == [
        (1, 1),
        (2, 1),
        (2, 1),
    ]
    assert plain(failures_df) == [(3, 1, 3)]
    assert "sessions.csv is malformed and was not read: export_id=3" in caplog.text


class TestStrictLoad:
    LOG = [
        (1, "users", "loaded", "semicolon", 1),
        (1, "sessions", "loaded", "tab", 1),
        (1, "events", "loaded", "pipe", 1),
        (1, "ab_tests", "skipped", None, 0),
        (2, "users", "loaded", "comma", 1),
        (3, "users", "loaded", "comma", 0),
        *[(export_id, "sessions", "failed", "comma", 0) for export_id in (2, 3)],
        *[
            (export_id, table, "not_reached", None, 0)
            for export_id in (2, 3)
            for table in ("events", "ab_tests")
        ],
    ]

    def assert_fully_loaded(self, log_df, loaded):
        assert_same_rows(log_df.collect(), self.LOG)
        export_ids = [
            sorted(row.export_id for row in loaded.table(table).read().collect())
            for table in STORED_TABLES
        ]
        assert export_ids == [[1, 2], [1], [1], []]
        assert plain(loaded.export(1).players) == [
            (1, "2025-05-01", "", 'a;"b"', "ios ")
        ]
        assert plain(loaded.export(1).assignments) == []

    def test_file_failure_is_isolated_to_its_export(
        self, spark, source, loaded, caplog
    ):
        self.assert_fully_loaded(
            loading.load_dataset(spark, source, loaded.path), loaded
        )
        assert "export_id=1, table_name=ab_tests, status=skipped" in caplog.text
        with pytest.raises(FileExistsError):
            loading.load_dataset(spark, source, loaded.path)
        with pytest.raises(ValueError, match="choose one"):
            Dataset(spark, loaded.path).table(PLAYERS)

    @pytest.mark.parametrize("stop_at", ["money_events", "load_log"])
    def test_interrupted_load_resumes_without_rewriting_committed_files(
        self, spark, source, loaded, tmp_path, stop_at
    ):
        with stopped_while_writing(stop_at):
            loading.load_dataset(spark, source, loaded.path)
        assert loaded.table(PLAYERS).exists() and not loaded.table(EVENTS).exists()
        committed_mtimes = get_file_mtimes(tmp_path)

        self.assert_fully_loaded(
            loading.load_dataset(spark, source, loaded.path, resume=True), loaded
        )
        final_mtimes = get_file_mtimes(tmp_path)
        assert (
            committed_mtimes.items() <= final_mtimes.items()
            and len(list(loaded.table(PLAYERS).commits())) == 1
        )
        loading.load_dataset(spark, source, loaded.path, resume=True)
        assert get_file_mtimes(tmp_path) == final_mtimes

    @pytest.mark.parametrize(
        ("source_folder", "destination"), [(None, "somewhere"), ("somewhere", "")]
    )
    def test_source_and_destination_are_required(
        self, spark, source_folder, destination
    ):
        with pytest.raises(ValueError, match="is not set"):
            loading.load_dataset(spark, source_folder, destination)


def test_kpis_are_published_only_for_valid_exports(spark, source, loaded):
    kpis = loading.csv_to_daily_kpis(spark, source, loaded.path)
    assert plain(kpis) == [(1, "2025-05-01", 1, "4.00", "0.00", "2.50", "4.00")]
    rejected_exports = plain(
        loaded.report("refused_exports").read(), "export_id", "faulty_files"
    )
    assert sorted(rejected_exports) == [(2, ["sessions.csv"]), (3, ["sessions.csv"])]
    assert plain(loaded.table(PLAYERS).read(), "export_id") == [(1,)]


def test_invalid_lines_are_quarantined_and_rerun_is_idempotent(spark, source, loaded):
    exports = CsvExports.from_folder(spark, source)
    for _ in range(2):
        loading.load_with_quarantine(exports, loaded.path)
    assert sorted(plain(loaded.report("quarantine").read())) == [
        (2, "sessions.csv", 3, SESSION_CSV_LINE.strip(), "duplicate_key"),
        (3, "sessions.csv", 2, SESSION_CSV_LINE.strip(), "unknown_user"),
        (3, "sessions.csv", 3, "", "field_count"),
    ]
    assert sorted(plain(loaded.table(SESSIONS).read(), "export_id", "session_id")) == [
        (1, 1),
        (2, 1),
    ]


def test_quarantine_load_matches_sql_without_broadcast_joins(
    awkward, no_broadcast, low_skew_limit
):
    result = plans.load_with_quarantine(awkward.spark, awkward.location)
    assert_matches_sql(result, awkward.location, plans.LOAD_WITH_QUARANTINE_SQL)


def test_all_failed_files_are_logged_and_reported(spark, tmp_path, caplog):
    lines = spark.range(2_400).selectExpr(
        "id DIV 2 AS export_id",
        "'sessions.csv' AS file_name",
        "id % 2 + 1 AS line_no",
        "'too,few' AS line_text",
    )
    read_csv_table(CsvExports.from_lines(lines), SESSIONS, report=str(tmp_path))
    assert (
        caplog.text.count("is malformed")
        == VersionedTable(spark, str(tmp_path)).read().count()
        == 1_200
    )


def test_strict_load_materializes_records_once_and_removes_scratch_dirs(
    spark, tmp_path, monkeypatch
):
    # The header looks like a data row, and Spark reads each part file as multiple input splits.
    lines = [f"{user};2025-05-01;DE;ads;web\n" for user in range(201)]
    files = {
        "users.csv/part-0": "".join(lines[:60]),
        "users.csv/part-1": "".join(lines[60:]),
    }
    source = write_files(tmp_path / "source", files)
    created = []
    new_folder = scratch._new_folder
    monkeypatch.setattr(
        scratch,
        "_new_folder",
        lambda *args: created.append(folder := new_folder(*args)) or folder,
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        loading.load_dataset(spark, source, str(tmp_path / "loaded"))

    assert sorted(
        plain(Dataset(spark, str(tmp_path / "loaded")).players, "user_id")
    ) == [(i,) for i in range(1, 201)]
    scratch_dirs = [Path(folder.path) for folder in created if "-csv-" in folder.path]
    assert len(scratch_dirs) == len(STORED_TABLES) and not any(
        path.exists() for path in scratch_dirs
    )
