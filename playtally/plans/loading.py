"""Ingestion of CSV exports staged as a table of raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.jobs import loading
from playtally.plans import sql
from playtally.schemas import (
    CSV_LINES,
    DATE,
    ID,
    MONEY,
    STORED_TABLES,
    TEXT,
    TIME,
    Table,
)
from playtally.sources.csv_exports import CsvExports
from playtally.sources.dataset import Dataset
from playtally.storage.scratch import scratch_folder


def load_with_quarantine(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Load valid CSV records, quarantine invalid ones, and return line counts per file and outcome."""
    exports = CsvExports.from_lines(Dataset(spark, location).table(CSV_LINES))
    return loading.load_with_quarantine(
        exports, output or scratch_folder(spark, "loaded")
    )


def _records_sql(table: Table) -> str:
    """Build a CTE, named after the table's export file, with typed records and each line's validation outcome."""
    sql_types = {
        ID: "BIGINT",
        MONEY: "DECIMAL(12, 2)",
        DATE: "DATE",
        TIME: "TIMESTAMP",
        TEXT: "VARCHAR",
    }
    fields = {
        name: f"fields[{position}]" for position, name in enumerate(table.columns, 1)
    }
    casts = ", ".join(
        f"{sql.try_parse(expr, sql_types[table.types[name]])} AS {name}"
        for name, expr in fields.items()
    )
    parse_failed = " OR ".join(
        f"{name} IS NULL AND {expr} IS NOT NULL" for name, expr in fields.items()
    )
    user_exists = "EXISTS (FROM users u WHERE u.outcome = 'loaded' AND u.export_id = r.export_id AND u.user_id = r.user_id)"
    first_line = (
        f"min(line_no) OVER (PARTITION BY export_id, fault, {table.key or 'line_no'})"
    )
    return f"""
    {table.export_name} AS (
        SELECT *, coalesce(fault, if(line_no > {first_line}, 'duplicate_key', 'loaded')) AS outcome
        FROM (SELECT *, CASE WHEN miscounted THEN 'field_count'
                             WHEN list_count(fields) < len(fields) THEN 'missing_value'
                             WHEN unreadable THEN 'bad_value'
                             WHEN NOT {user_exists if table.refers_to_players else "true"} THEN 'unknown_user' END AS fault
              FROM (SELECT export_id, line_no, fields, {casts}, {parse_failed} AS unreadable,
                           open_quote OR len(fields) <> {len(fields)} AS miscounted
                    FROM split WHERE file_name = '{table.file_name}') r))
    """


# Opens a WITH clause that defines headers, users, sessions, events and ab_tests.
WITH_CSV_RECORDS = f"""
WITH headers AS (
    SELECT export_id, file_name, min(line_no) AS header_no, arg_min(line_text, line_no) AS header
    FROM csv_lines GROUP BY 1, 2),
delimited AS (
    SELECT export_id, file_name, header_no, mark, delimiter
    FROM headers, (VALUES (1, ',', 'comma'), (2, ';', 'semicolon'), (3, chr(9), 'tab'), (4, '|', 'pipe'))
                  d(preference, mark, delimiter)
    QUALIFY row_number() OVER (
        PARTITION BY export_id, file_name ORDER BY len(string_split(header, mark)) DESC, preference) = 1),
split AS (
    SELECT export_id, file_name, line_no, len(pieces) % 2 = 0 AS open_quote,
           [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), nullif(f, '')) FOR f IN string_split(
               array_to_string([if(i % 2 = 1, replace(p, mark, chr(31)), p) FOR p, i IN pieces], '"'), chr(31))
           ] AS fields
    FROM (SELECT *, string_split(line_text, '"') AS pieces FROM csv_lines)
    JOIN delimited USING (export_id, file_name) WHERE line_no > header_no),
{",".join(map(_records_sql, STORED_TABLES))}
"""
LOAD_WITH_QUARANTINE_SQL = WITH_CSV_RECORDS + "\nUNION ALL\n".join(
    f"SELECT export_id, '{table.export_name}' AS table_name, outcome, count(*) AS line_count, "
    f"min(line_no) AS first_line_no, max(line_no) AS last_line_no FROM {table.export_name} GROUP BY export_id, outcome"
    for table in STORED_TABLES
)
