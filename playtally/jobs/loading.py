"""Load CSV exports into typed tables that satisfy the declared constraints.

The three jobs handle invalid data differently. `load_dataset` rejects the invalid file and all later
files, `csv_to_daily_kpis` rejects the whole export, and `load_with_quarantine` rejects only the invalid line.
Each writes the stored tables partitioned by export_id. Exports are processed independently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.functions.arithmetic import MONEY_TOTAL_TYPE
from playtally.notices import warn_of_rows
from playtally.operators.frames import union_frames, union_with_label
from playtally.operators.kpis import daily_kpis
from playtally.operators.quality import count_duplicate_keys, count_orphan_rows
from playtally.operators.skew import LookupTable
from playtally.outcomes import (
    DUPLICATE_KEY,
    FAILED,
    LOADED,
    NOT_REACHED,
    SKIPPED,
    UNKNOWN_USER,
)
from playtally.parallel import run_concurrently
from playtally.schemas import (
    CSV_LINES,
    EVENTS,
    ID,
    PLAYERS,
    SESSIONS,
    STORED_TABLES,
    Table,
)
from playtally.sources.csv_exports import FILE_KEY, CsvExports, UnnumberedExports
from playtally.sources.dataset import Dataset
from playtally.storage.filesystem import require_path
from playtally.storage.scratch import ScratchSpace, materialize
from playtally.storage.versioned import VersionedTable

EXPORT_KEY = ["export_id"]
USER_KEY = ["export_id", "user_id"]
LOG_KEY = ["export_id", "table_name"]


@dataclass(frozen=True)
class LoadedExports:
    """The tables that the load jobs write to a destination directory."""

    spark: SparkSession
    path: str

    def table(self, table: Table) -> VersionedTable:
        """Return the target table, which has the declared columns plus export_id."""
        schema = table.schema.add("export_id", ID)
        return VersionedTable(
            self.spark,
            f"{self.path}/{table.name}",
            schema=schema,
            partition_by=EXPORT_KEY,
        )

    def export(self, export_id: int) -> Dataset:
        """Return one export's tables as a dataset for analysis."""
        return Dataset(self.spark, f"{self.path}/export_id={export_id}")

    def report(self, name: str) -> VersionedTable:
        """Return a report table: load_log, quarantine, refused_exports or daily_kpis."""
        return VersionedTable(self.spark, f"{self.path}/{name}")

    def inventory(self) -> DataFrame:
        """Compute row_count, users and money_total from the stored data for each export and loaded table.

        `loaded_in_run` is the 1-based run number, which increases when an interrupted load is resumed.
        """

        def compute_stats(table: Table) -> DataFrame:
            total = (
                F.sum(table.money_column)
                if table.money_column
                else F.lit(None).cast(MONEY_TOTAL_TYPE)
            )
            by_export = self.table(table).read_or_empty().groupBy("export_id")
            return by_export.agg(
                F.count("*").alias("row_count"),
                F.count_distinct("user_id").alias("users"),
                total.alias("money_total"),
            )

        stats = union_with_label(
            {table.export_name: compute_stats(table) for table in STORED_TABLES}
        )
        log_rows = (
            self.report("load_log")
            .read()
            .filter(F.col("status") == LOADED)
            .select(*LOG_KEY, "loaded_in_run")
        )
        return log_rows.join(stats, LOG_KEY, "left").fillna(0, ["row_count", "users"])

    def commit(
        self, table: Table, records: DataFrame, number: int | None = None
    ) -> None:
        """Atomically overwrite a table with validated records."""
        self.table(table).replace(records.select(*table.columns, "export_id"), number)


def _audit_files(records: Mapping[Table, DataFrame], users: DataFrame) -> DataFrame:
    """Count `records` and `violations` (parse errors, duplicate keys, orphan rows) per export_id and file_name."""

    def select_keys(table: Table) -> DataFrame:
        key = F.col(table.key) if table.key else F.lit(None).cast(ID)
        return records[table].select(*FILE_KEY, "fault", "user_id", key.alias("key"))

    rows = union_frames(map(select_keys, records))
    known_users = users.select(*USER_KEY).distinct()
    counts = [
        rows.groupBy(*FILE_KEY).agg(
            F.count("*").alias("records"), F.count("fault").alias("violations")
        ),
        count_duplicate_keys(rows, "key", by=FILE_KEY),
        count_orphan_rows(
            rows.filter(F.col("file_name") != PLAYERS.file_name),
            known_users,
            by=FILE_KEY,
        ),
    ]
    return (
        union_frames(counts)
        .groupBy(*FILE_KEY)
        .agg(*[F.sum(name).alias(name) for name in ("records", "violations")])
    )


def _progress(exports: CsvExports, log: VersionedTable) -> DataFrame:
    """Return each export's current run number and a `stopped` flag that is true if one of its files failed."""
    if not log.exists():
        export_ids = exports.files.select("export_id").distinct()
        return export_ids.withColumns(
            {"stopped": F.lit(False), "loaded_in_run": F.lit(1)}
        )
    by_export = log.read().groupBy("export_id")
    return by_export.agg(
        F.max(F.col("status") == FAILED).alias("stopped"),
        (F.max("loaded_in_run") + 1).alias("loaded_in_run"),
    )


def _build_load_log_rows(
    exports: CsvExports, audit: DataFrame, progress: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Build the load log rows for the given tables."""
    names = F.posexplode(F.lit([table.export_name for table in tables])).alias(
        "step", "table_name"
    )
    expected = progress.select("*", names).withColumn(
        "file_name", F.concat("table_name", F.lit(".csv"))
    )
    files = (
        expected.join(exports.delimiters(), FILE_KEY, "left")
        .join(audit, FILE_KEY, "left")
        .fillna(0)
    )

    has_violations = F.col("violations") > 0
    earlier_files = (
        Window.partitionBy("export_id")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    status = (
        F.when(
            F.col("stopped") | F.max(has_violations).over(earlier_files), NOT_REACHED
        )
        .when(F.isnull("delimiter"), SKIPPED)
        .when(has_violations, FAILED)
        .otherwise(LOADED)
    )
    return files.withColumn("status", status).select(
        "export_id",
        "table_name",
        "status",
        F.when(F.col("status") != NOT_REACHED, F.col("delimiter")).alias("delimiter"),
        F.when(F.col("status") == LOADED, F.col("records"))
        .otherwise(0)
        .alias("row_count"),
        "loaded_in_run",
    )


def load_pending_tables(source: str, target: LoadedExports) -> None:
    """Load the tables not yet recorded in the target's load log, leaving the others unchanged."""
    log = target.report("load_log")
    pending = STORED_TABLES[log.latest_number() + 1 :]
    if not pending:
        return
    exports = UnnumberedExports.from_folder(target.spark, source)
    with ScratchSpace() as scratch:
        records = exports.parse(pending, scratch)
        users = (
            target.table(PLAYERS).read()
            if target.table(PLAYERS).exists()
            else records[PLAYERS]
        )
        statuses = LookupTable(
            _build_load_log_rows(
                exports, _audit_files(records, users), _progress(exports, log), pending
            ),
            LOG_KEY,
        )
        skipped_or_failed = statuses.rows.filter(F.col("status").isin(SKIPPED, FAILED))
        warn_of_rows(
            skipped_or_failed.select(*LOG_KEY, "status"), "File is missing or faulty"
        )

        for table in pending:
            with_status = statuses.attach(
                records[table].withColumn("table_name", F.lit(table.export_name)),
                "line_no",
            )
            # A fixed write number makes this idempotent: a table committed just before a crash is not rewritten.
            target.commit(
                table, with_status.filter(F.col("status") == LOADED), number=0
            )
            log.append(
                statuses.rows.filter(F.col("table_name") == table.export_name),
                STORED_TABLES.index(table),
            )


def load_dataset(
    spark: SparkSession, source: str, destination: str, *, resume: bool = False
) -> DataFrame:
    """Load every export table by table, players first, and return the load log.

    Any malformed line, missing value, duplicate key or unknown user fails the entire file. The
    export's later files are then not loaded, but its earlier tables are kept. A missing file is skipped
    with a warning. The log has export_id, table_name, status, delimiter and row_count.

    Raises FileExistsError if the destination already contains a load, unless `resume` is set to finish it.
    """
    source = require_path(source, "source folder")
    target = LoadedExports(spark, require_path(destination, "destination folder"))
    if not resume and target.table(PLAYERS).exists():
        raise FileExistsError(
            f"{target.path} already holds a load; resume it or choose another folder"
        )
    load_pending_tables(source, target)
    return target.report("load_log").read().drop("loaded_in_run")


def csv_to_daily_kpis(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Load CSV exports, then publish and return a table of daily KPIs per export.

    An export is included only if its users, sessions and events are all valid; a missing file is treated
    as an empty table. Rejected exports are listed in `refused_exports` with their invalid files.
    """
    target = LoadedExports(spark, require_path(destination, "destination folder"))
    with ScratchSpace() as scratch:
        records = UnnumberedExports.from_folder(spark, source).parse(
            (PLAYERS, SESSIONS, EVENTS), scratch
        )
        invalid_files = _audit_files(records, records[PLAYERS]).filter("violations > 0")
        rejections = invalid_files.groupBy("export_id").agg(
            F.sort_array(F.collect_set("file_name")).alias("faulty_files"),
            F.sum("violations").alias("violations"),
        )
        rejected = LookupTable(rejections, EXPORT_KEY)
        target.report("refused_exports").replace(rejected.rows)
        warn_of_rows(rejected.rows, "Export was refused")

        def commit(table: Table) -> None:
            target.commit(
                table,
                rejected.attach(records[table], "line_no", "left").filter(
                    F.isnull("violations")
                ),
            )

        run_concurrently(spark, commit, records)
    kpis = target.report("daily_kpis")
    kpis.replace(
        daily_kpis(
            target.table(SESSIONS).read(), target.table(EVENTS).read(), by=EXPORT_KEY
        )
    )
    return kpis.read()


def _flag_violation(
    records: DataFrame, lookup: LookupTable, condition: Column, reason: str
) -> DataFrame:
    """Left join `lookup` and set `fault` to `reason` where `condition` is true, preserving any existing value."""
    joined = lookup.attach(records, spread_by="line_no", how="left")
    return joined.withColumn(
        "fault", F.coalesce("fault", F.when(condition, reason))
    ).select(*records.columns)


def _load_valid_records(
    records: DataFrame, table: Table, target: LoadedExports
) -> DataFrame:
    """Commit a table's valid records and return the file, line_no and outcome of every input record."""
    if table.refers_to_players:
        user_ids = records.filter(F.isnull("fault")).select(*USER_KEY).distinct()
        unknown = user_ids.join(
            target.table(PLAYERS).read(), USER_KEY, "left_anti"
        ).withColumn("unknown", F.lit(True))
        records = _flag_violation(
            records, LookupTable(unknown, USER_KEY), F.col("unknown"), UNKNOWN_USER
        )
    if table.key:
        key = ["export_id", table.key]
        key_counts = (
            records.filter(F.isnull("fault"))
            .groupBy(*key)
            .agg(F.min("line_no").alias("first_line_no"), F.count("*").alias("lines"))
        )
        is_duplicate = F.col("line_no") > F.col("first_line_no")
        records = _flag_violation(
            records,
            LookupTable(key_counts.filter("lines > 1"), key),
            is_duplicate,
            DUPLICATE_KEY,
        )
    target.commit(table, records.filter(F.isnull("fault")))
    outcome = F.coalesce("fault", F.lit(LOADED)).alias("outcome")
    return records.select(
        *FILE_KEY, "line_no", F.lit(table.export_name).alias("table_name"), outcome
    )


def load_with_quarantine(exports: CsvExports, destination: str) -> DataFrame:
    """Load valid records, quarantine invalid lines and return line counts by outcome.

    A line's outcome is the first match among 'field_count', 'missing_value', 'bad_value',
    'unknown_user' and 'duplicate_key' (an earlier line with the same key was loaded), otherwise 'loaded'. The
    `quarantine` table has export_id, file_name, line_no, line_text and reason.
    """
    spark = exports.lines.sparkSession
    target = LoadedExports(spark, require_path(destination, "destination folder"))
    with ScratchSpace() as scratch:
        records = exports.parse(STORED_TABLES, scratch)
        user_outcomes = _load_valid_records(records.pop(PLAYERS), PLAYERS, target)
        outcomes = union_frames(
            [
                user_outcomes,
                *run_concurrently(
                    spark,
                    lambda table: _load_valid_records(records[table], table, target),
                    records,
                ),
            ]
        )

        rejected = LookupTable(
            outcomes.filter(F.col("outcome") != LOADED), [*FILE_KEY, "line_no"]
        )
        with_text = rejected.attach(exports.lines, spread_by="line_no")
        target.report("quarantine").replace(
            with_text.select(*CSV_LINES.columns, F.col("outcome").alias("reason"))
        )
        counts = outcomes.groupBy("export_id", "table_name", "outcome").agg(
            F.count("*").alias("line_count"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
        return materialize(counts, "line-outcomes")
