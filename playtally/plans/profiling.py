"""Data profiling and quality checks for the stored and incoming tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.jobs.reporting import profile_declared_columns, describe_money_columns
from playtally.operators import profiling, quality, sketches
from playtally.operators.frames import union_with_label
from playtally.plans import sql
from playtally.schemas import (
    DATE,
    FACT_TABLES,
    INCOMING,
    PLAYERS,
    STORED_TABLES,
    TIME,
    Table,
)
from playtally.sources.dataset import Dataset


def _typed_column_sql(table: Table, column: str) -> str:
    """Build the SQL expression for an incoming column, parsing date and timestamp strings."""
    return sql.try_parse(
        column, {DATE: "DATE", TIME: "TIMESTAMP"}.get(table.types[column], "VARCHAR")
    )


def _read_typed_deliveries(dataset: Dataset, table: Table) -> DataFrame:
    return profiling.coerce_timestamps(dataset.incoming(table), table.temporal_types)


def coerce_timestamps(spark: SparkSession, location: str) -> DataFrame:
    """Parse every incoming date and timestamp, returning null for unparseable values."""
    dataset = Dataset(spark, location)

    def unpivot_timestamps(table: Table) -> DataFrame:
        timestamp_cols = [
            F.col(name).cast(TIME).alias(name) for name in table.temporal_types
        ]
        return _read_typed_deliveries(dataset, table).unpivot(
            "delivery_id", timestamp_cols, "column_name", "parsed"
        )

    combined = union_with_label(
        {
            incoming.name: unpivot_timestamps(table)
            for table, incoming in INCOMING.items()
        }
    )
    return combined.select("table_name", "column_name", "delivery_id", "parsed")


COERCE_TIMESTAMPS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{incoming.name}' AS table_name, '{column}' AS column_name, delivery_id, "
    f"({_typed_column_sql(table, column)})::TIMESTAMP AS parsed FROM {incoming.name}"
    for table, incoming in INCOMING.items()
    for column in table.temporal_types
)


def missing_report(spark: SparkSession, location: str) -> DataFrame:
    """Return null counts for the incoming columns that have missing values after date and timestamp parsing."""
    dataset = Dataset(spark, location)
    reports = {
        incoming.name: profiling.missing_report(_read_typed_deliveries(dataset, table))
        for table, incoming in INCOMING.items()
    }
    return union_with_label(reports).orderBy(
        "table_name", F.desc("missing"), "column_name"
    )


MISSING_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{incoming.name}' AS table_name, '{column}' AS column_name, count(*) AS missing "
    f"FROM {incoming.name} WHERE ({_typed_column_sql(table, column)}) IS NULL HAVING missing > 0"
    for table, incoming in INCOMING.items()
    for column in table.columns
)


def schema_report(spark: SparkSession, location: str) -> DataFrame:
    """Return each stored column's data type and non-null count."""
    return profile_declared_columns(Dataset(spark, location)).drop("missing")


SCHEMA_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table.name}' AS table_name, '{column}' AS column_name, '{data_type.simpleString()}' AS data_type, "
    f"count({column}) AS value_count FROM {table.name}"
    for table in STORED_TABLES
    for column, data_type in table.types.items()
)


def describe_column(spark: SparkSession, location: str) -> DataFrame:
    """Return descriptive statistics, with exact quartiles, for session revenue and event amounts."""
    return describe_money_columns(Dataset(spark, location))


DESCRIBE_COLUMN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table.name}' AS table_name, '{table.money_column}' AS column_name, count(*) AS value_count, "
    f"{sql.describe(table.money_column)} FROM {table.name} HAVING value_count > 0"
    for table in FACT_TABLES
)


def describe_by(spark: SparkSession, location: str) -> DataFrame:
    """Return descriptive statistics, with exact quartiles, for amounts per event type."""
    return profiling.describe(
        Dataset(spark, location).events, "amount", by=["event_type"]
    )


DESCRIBE_BY_SQL = f"""
SELECT event_type, count(*) AS value_count, {sql.describe("amount")} FROM money_events GROUP BY event_type
"""


def amount_histogram(spark: SparkSession, location: str) -> DataFrame:
    """Return a histogram of amounts per event type, using 20 equal-width bins."""
    return profiling.histogram(
        Dataset(spark, location).events, "amount", by=["event_type"]
    )


AMOUNT_HISTOGRAM_SQL = """
WITH ranged AS (
    SELECT event_type, amount, min(amount) OVER kind AS low, max(amount) OVER kind - low AS span
    FROM money_events WINDOW kind AS (PARTITION BY event_type))
SELECT event_type,
       if(span = 0, 1, least(((amount - low) * 2000)::BIGINT // nullif(span * 100, 0)::BIGINT + 1, 20))::INT AS bin,
       (low + span * 0.05 * (bin - 1))::DECIMAL(25, 5) AS lo, (low + span * 0.05 * bin)::DECIMAL(25, 5) AS hi,
       count(*) AS n
FROM ranged GROUP BY event_type, low, span, bin
"""


def approx_amount_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Return approximate quartiles and tail quantiles of amounts per event type and month."""
    return sketches.approx_amount_quantiles(Dataset(spark, location).events)


def validate_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Count not-null, primary key and foreign key violations among the distinct incoming records.

    A user ID satisfies the foreign key if it exists in either the stored or the incoming players table.
    """
    dataset = Dataset(spark, location)
    user_ids = dataset.players.select("user_id").union(
        dataset.incoming(PLAYERS).select("user_id").distinct()
    )
    return union_with_label(
        {
            incoming.name: quality.validate_constraints(
                dataset.incoming(table).distinct(), table, user_ids
            )
            for table, incoming in INCOMING.items()
        }
    )


def _violations_sql(table: Table) -> list[str]:
    rules = [
        ("not_null", column, f"count(*) - count({column})") for column in table.columns
    ]
    rules.append(
        ("primary_key", table.key, f"count({table.key}) - count(DISTINCT {table.key})")
    )
    if table.refers_to_players:
        user_ids_sql = (
            "SELECT user_id FROM players UNION SELECT user_id FROM incoming_players"
        )
        rules.append(
            (
                "foreign_key",
                "user_id",
                f"count(user_id) - count(*) FILTER (user_id IN ({user_ids_sql}))",
            )
        )
    table_name = INCOMING[table].name
    return [
        f"SELECT '{table_name}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, {count_expr} AS violations "
        f"FROM (SELECT DISTINCT * FROM {table_name})"
        for rule, column, count_expr in rules
    ]


VALIDATE_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    query for table in INCOMING for query in _violations_sql(table)
)


def plausibility_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count, per plausibility check, the stored rows that satisfy the constraints but distort the metrics."""
    dataset = Dataset(spark, location)
    return quality.plausibility_audit(dataset.players, dataset.sessions, dataset.events)


_PLAUSIBILITY_CHECKS = {
    "play_sessions": {
        "before_registration": "session_start::DATE < registration_date",
        "repeated": "row_number() OVER (PARTITION BY user_id, session_start, session_end, game_played, revenue) > 1",
        "ends_before_start": "session_end < session_start",
        "overlaps": """session_start < max(session_end) OVER (
            PARTITION BY user_id ORDER BY session_start, session_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""",
    },
    "money_events": {
        "before_registration": "event_time::DATE < registration_date",
        "repeated": "row_number() OVER (PARTITION BY user_id, event_time, event_type, amount) > 1",
        "negative_amount": "amount < 0",
        "unknown_type": "event_type NOT IN ('deposit', 'purchase', 'bonus', 'redeem')",
    },
}
PLAUSIBILITY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{check}' AS finding, count(*) AS row_count, count(DISTINCT user_id) AS users "
    f"FROM (SELECT user_id, {condition} AS found FROM {table} LEFT JOIN players USING (user_id)) WHERE found"
    for table, checks in _PLAUSIBILITY_CHECKS.items()
    for check, condition in checks.items()
)
