"""CSV exports: folders of users.csv, sessions.csv, events.csv and ab_tests.csv.

Each export is a data set of its own, and each file has its own delimiter. A file's first line is a
header that only reveals the delimiter; every other line is one record, bound to the declared
columns by position. All exports are read together, so thousands cost no more jobs than one.

Spark's CSV reader takes one delimiter per read, drops blank lines, accepts an open quote and does
not number lines. The files are therefore read as text and cut with column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.functions.columns import any_null, any_of
from playtally.functions.parsing import (
    DELIMITERS,
    delimiter_number,
    field_text,
    parse_value,
    split_fields,
)
from playtally.notices import warn_of_rows
from playtally.operators.frames import union_frames
from playtally.operators.skew import LookupTable
from playtally.outcomes import BAD_VALUE, FIELD_COUNT, MISSING_VALUE
from playtally.parallel import run_concurrently
from playtally.schemas import ID, DEFAULT_EXPORT_ID, STORED_TABLES, Table
from playtally.storage import filesystem
from playtally.storage.scratch import ScratchSpace, materialize
from playtally.storage.versioned import VersionedTable

FILE_KEY = ["export_id", "file_name"]


def _extract_path_segment(levels_above_file: int) -> Column:
    """Extract a segment of the input file's path, stripping any Hive-style `column=` prefix."""

    def get_segment(levels_up: int) -> Column:
        return F.substring_index(
            F.substring_index("_metadata.file_path", "/", -1 - levels_up), "/", 1
        )

    is_part_file = F.col("_metadata.file_name").startswith("part-")
    segment = F.when(is_part_file, get_segment(levels_above_file + 1)).otherwise(
        get_segment(levels_above_file)
    )
    return F.substring_index(segment, "=", -1)


def _read_text(spark: SparkSession, source: str) -> DataFrame:
    """Read the files as lines of text, tagging each line with its source file and input split."""
    source = filesystem.require_path(source, "source folder")
    names = [table.file_name for table in STORED_TABLES]
    paths = [
        f"{source}/{name}"
        for name in names
        if filesystem.exists(spark, f"{source}/{name}")
    ]
    if paths:
        export_id = F.lit(DEFAULT_EXPORT_ID).cast(ID)
    else:
        path_error = F.raise_error(
            F.concat(F.lit("Not in a numbered export folder: "), "_metadata.file_path")
        )
        export_id = F.coalesce(
            _extract_path_segment(1).try_cast(ID),
            F.when(_extract_path_segment(0).isin(names), path_error),
        )

    line = F.col("value")
    lines = spark.read.text(
        paths or source, recursiveFileLookup=True, lineSep="\n"
    ).select(
        export_id.alias("export_id"),
        _extract_path_segment(0).alias("file_name"),
        F.col("_metadata.file_name").alias("part"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
    )
    return lines.filter(F.isnotnull("export_id"))


@dataclass(frozen=True)
class CsvExports:
    """A collection of CSV exports, ready to be parsed.

    `files` has export_id, file_name and delimiter_no. `lines` adds line_no and line_text, with one
    row per non-header line.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, source: str) -> CsvExports:
        """Read the single export directly in `source`, or else the exports in its numbered subfolders.

        A large file may be a folder of `part-*` files, which are concatenated in name order. Input splits
        are read in parallel, and line numbers are derived from a running total of their line counts.
        """
        # The generated IDs depend on how Spark splits the files, so they must be materialized before use.
        indexed_lines = _read_text(spark, source).withColumn(
            "serial", F.monotonically_increasing_id()
        )
        staged = materialize(indexed_lines, "csv-text")
        split_key = [*FILE_KEY, "part", "split_start"]
        splits = staged.groupBy(*split_key).agg(
            F.count("*").alias("size"),
            F.min("serial").alias("first_serial"),
            F.min_by(delimiter_number("line_text"), "serial").alias("delimiter_no"),
        )
        window = Window.partitionBy(*FILE_KEY).orderBy("part", "split_start")
        offset = F.sum("size").over(window) - F.col("size") + 1 - F.col("first_serial")
        offsets = LookupTable(
            splits.select(
                *split_key,
                offset.alias("offset"),
                F.first("delimiter_no").over(window).alias("delimiter_no"),
            ),
            split_key,
        )
        lines = offsets.attach(staged, spread_by="serial").withColumn(
            "line_no", F.col("serial") + F.col("offset")
        )
        return cls(
            offsets.rows.select(*FILE_KEY, "delimiter_no").distinct(),
            lines.filter("line_no > 1"),
        )

    @classmethod
    def from_lines(cls, lines: DataFrame) -> CsvExports:
        """Build the exports from a DataFrame with export_id, file_name, line_no and line_text."""
        first_lines = lines.groupBy(*FILE_KEY).agg(
            F.min("line_no").alias("header_line_no"),
            F.min_by(delimiter_number("line_text"), "line_no").alias("delimiter_no"),
        )
        headers = LookupTable(first_lines, FILE_KEY)
        return cls(
            headers.rows,
            headers.attach(lines, spread_by="line_no").filter(
                "line_no > header_line_no"
            ),
        )

    def delimiters(self) -> DataFrame:
        """Return the export_id, file_name and delimiter name of each file."""
        delimiter_name = F.element_at(F.lit(list(DELIMITERS)), F.col("delimiter_no"))
        return self.files.select(*FILE_KEY, delimiter_name.alias("delimiter"))

    def records(self, table: Table) -> DataFrame:
        """Parse a table's files into records with export_id, file_name, line_no and the typed columns.

        `fault` is the first applicable error of 'field_count', 'missing_value' and 'bad_value', or null.
        `malformed` flags records that cannot be parsed even when missing values are allowed.
        """
        delimiter = F.element_at(
            F.lit(list(DELIMITERS.values())), F.col("delimiter_no")
        )
        line_key = [*FILE_KEY, "line_no"]
        tokenized = self._lines_of(table).select(
            *line_key, split_fields("line_text", delimiter).alias("fields")
        )
        field_count_matches = F.array_size("fields").eqNullSafe(len(table.columns))
        raw_columns = {name: f"{name}_text" for name in table.columns}
        raw_records = tokenized.select(
            *line_key,
            field_count_matches.alias("complete"),
            *[
                field_text(F.get("fields", index)).alias(raw)
                for index, raw in enumerate(raw_columns.values())
            ],
        )
        typed = raw_records.withColumns(
            {
                name: parse_value(raw, table.types[name])
                for name, raw in raw_columns.items()
            }
        )
        has_parse_error = any_of(
            F.isnull(name) & F.isnotnull(raw) for name, raw in raw_columns.items()
        )
        error_code = (
            F.when(~F.col("complete"), FIELD_COUNT)
            .when(any_null(raw_columns.values()), MISSING_VALUE)
            .when(has_parse_error, BAD_VALUE)
        )
        is_malformed = ~F.col("complete") | has_parse_error
        return typed.select(
            *line_key,
            *table.columns,
            error_code.alias("fault"),
            is_malformed.alias("malformed"),
        )

    def parse(
        self, tables: Sequence[Table], scratch: ScratchSpace
    ) -> dict[Table, DataFrame]:
        """Return each table's `records`, materialized once for downstream validation and writing."""

        def materialize_records(table: Table) -> DataFrame:
            return scratch.materialize(self.records(table), "csv-records")

        return dict(
            zip(
                tables,
                run_concurrently(self.lines.sparkSession, materialize_records, tables),
            )
        )

    def _lines_of(self, table: Table) -> DataFrame:
        return self.lines.filter(F.col("file_name") == table.file_name)


@dataclass(frozen=True)
class UnnumberedExports(CsvExports):
    """Exports parsed directly from their files, for jobs that do not report line numbers.

    `line_no` is only a unique line ID. The header has the lowest value and is removed by `parse`.
    """

    headers: LookupTable

    @classmethod
    def from_folder(cls, spark: SparkSession, source: str) -> UnnumberedExports:
        """Detect each file's delimiter without materializing the raw text."""
        lines = _read_text(spark, source)
        first_splits = lines.filter("split_start = 0").withColumn(
            "serial", F.monotonically_increasing_id()
        )
        first_lines = first_splits.groupBy(*FILE_KEY).agg(
            F.min(F.struct("part", "serial", "line_text")).alias("header")
        )
        delimiter = delimiter_number("header.line_text").alias("delimiter_no")
        headers = LookupTable(
            first_lines.select(
                *FILE_KEY, F.col("header.part").alias("first_part"), delimiter
            ),
            FILE_KEY,
        )
        return cls(headers.rows, lines, headers)

    def parse(
        self, tables: Sequence[Table], scratch: ScratchSpace
    ) -> dict[Table, DataFrame]:
        """Return each table's `records` without headers, materialized once for downstream validation and writing."""
        records_by_table = super().parse(tables, scratch)
        line_ids = union_frames(
            records.select(*FILE_KEY, "line_no")
            for records in records_by_table.values()
        )
        headers = LookupTable(
            line_ids.groupBy(*FILE_KEY).agg(F.min("line_no").alias("header_no")),
            FILE_KEY,
        )
        return {
            table: headers.attach(records, spread_by="line_no")
            .filter("line_no > header_no")
            .drop("header_no")
            for table, records in records_by_table.items()
        }

    def _lines_of(self, table: Table) -> DataFrame:
        lines = (
            super()
            ._lines_of(table)
            .withColumn("serial", F.monotonically_increasing_id())
        )
        in_first_split = (F.col("part") == F.col("first_part")) & (
            F.col("split_start") == 0
        )
        line_no = F.col("serial") + F.when(in_first_split, -(2**62)).otherwise(0)
        return self.headers.attach(lines, spread_by="line_text").withColumn(
            "line_no", line_no
        )


def read_csv_table(
    exports: CsvExports, table: Table, report: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read one table's files without validating constraints, and return (rows, failures).

    A file with any malformed record is skipped entirely. `failures` has export_id, malformed_lines and
    first_line_no for each skipped file. Failures are also logged, and written as a table to `report`, if given.
    """
    records = materialize(exports.records(table), "csv-records")
    failures = (
        records.filter("malformed")
        .groupBy("export_id")
        .agg(
            F.count("*").alias("malformed_lines"),
            F.min("line_no").alias("first_line_no"),
        )
    )
    failure_lookup = LookupTable(failures, ["export_id"])
    if report:
        VersionedTable(records.sparkSession, report).replace(failure_lookup.rows)
    warn_of_rows(
        failure_lookup.rows, f"{table.file_name} is malformed and was not read"
    )
    valid_records = failure_lookup.attach(
        records, spread_by="line_no", how="left"
    ).filter(F.isnull("malformed_lines"))
    return valid_records.select("export_id", *table.columns), failure_lookup.rows
