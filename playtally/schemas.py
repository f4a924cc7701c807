"""Table definitions: schemas, primary keys and column roles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(12, 2)

# Optional date column derived from a stored fact table's time column. Spark can skip
# Parquet files when filtering on a date, but not on a TIMESTAMP_NTZ.
DAY = "day"
# In tables updated by deliveries, records when the stored values arrived. Not exposed to analyses.
ARRIVAL = "arrival"

# The documented transaction types: cash deposit, in-game spend, marketing cost and withdrawal.
DEPOSIT = "deposit"
PURCHASE = "purchase"
BONUS = "bonus"
REDEEM = "redeem"
EVENT_TYPES = (DEPOSIT, PURCHASE, BONUS, REDEEM)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. In a stored table, every column is required and `key` is unique."""

    name: str
    types: dict[str, DataType]
    key: str | None = None
    time_column: str | None = None
    money_column: str | None = None
    export_name: str | None = None
    refers_to_players: bool = True

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )

    @property
    def temporal_types(self) -> dict[str, DataType]:
        """The date and timestamp columns, which arrive as strings in deliveries."""
        return {
            name: data_type
            for name, data_type in self.types.items()
            if data_type in (DATE, TIME)
        }

    @property
    def file_name(self) -> str:
        """The table's file name in a CSV export."""
        return f"{self.export_name}.csv"


PLAYERS = Table(
    "players",
    {
        "user_id": ID,
        "registration_date": DATE,
        "country": TEXT,
        "source": TEXT,
        "device": TEXT,
    },
    key="user_id",
    time_column="registration_date",
    export_name="users",
    refers_to_players=False,
)
SESSIONS = Table(
    "play_sessions",
    {
        "session_id": ID,
        "user_id": ID,
        "session_start": TIME,
        "session_end": TIME,
        "game_played": TEXT,
        "revenue": MONEY,
    },
    key="session_id",
    time_column="session_start",
    money_column="revenue",
    export_name="sessions",
)
EVENTS = Table(
    "money_events",
    {
        "event_id": ID,
        "user_id": ID,
        "event_time": TIME,
        "event_type": TEXT,
        "amount": MONEY,
    },
    key="event_id",
    time_column="event_time",
    money_column="amount",
    export_name="events",
)
ASSIGNMENTS = Table(
    "ab_assignments",
    {"user_id": ID, "test_name": TEXT, "test_group": TEXT, "test_start_date": DATE},
    time_column="test_start_date",
    export_name="ab_tests",
)

# The offer shop has its own A/B test assignments and transaction events.
OFFER_ASSIGNMENTS = Table("offer_assignments", ASSIGNMENTS.types)
OFFER_EVENTS = Table("offer_events", EVENTS.types, key=EVENTS.key)

# In load order: players come first because the other three tables reference them.
STORED_TABLES = (PLAYERS, SESSIONS, EVENTS, ASSIGNMENTS)
FACT_TABLES = (SESSIONS, EVENTS)


def _make_incoming_table(table: Table, name: str) -> Table:
    """Define the staging table for unvalidated `table` rows.

    Delivery metadata comes first, followed by the table's columns with dates and timestamps as strings.
    """
    metadata_types = {"delivery_id": ID, "received_at": TIME}
    return Table(
        name, metadata_types | table.types | dict.fromkeys(table.temporal_types, TEXT)
    )


INCOMING = {
    PLAYERS: _make_incoming_table(PLAYERS, "incoming_players"),
    SESSIONS: _make_incoming_table(SESSIONS, "incoming_sessions"),
    EVENTS: _make_incoming_table(EVENTS, "incoming_events"),
}

# ID assigned to a standalone export that is not loaded from a numbered folder.
DEFAULT_EXPORT_ID = 0
CSV_LINES = Table(
    "csv_lines", {"export_id": ID, "file_name": TEXT, "line_no": ID, "line_text": TEXT}
)
