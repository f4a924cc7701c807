"""Test datasets. All rows are synthetic, including the corrupted ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from playtally import Dataset
from playtally.schemas import (
    ASSIGNMENTS,
    CSV_LINES,
    EVENTS,
    INCOMING,
    PLAYERS,
    SESSIONS,
    STORED_TABLES,
    Table,
)
from tests.support import to_arrow

Rows = list[tuple]

# Small enough to verify every result by hand, with rows on the boundaries of the metric definitions.
SMALL_DATASET = {
    PLAYERS: [
        (1, "2025-05-01", "DE", "ads", "ios"),
        (2, "2025-05-01", "DE", "ads", "web"),
        (3, "2025-05-01", "FR", "organic", "ios"),
        (4, "2025-05-05", "FR", "organic", "web"),
        (5, "2025-05-05", "US", "referral", "ios"),
    ],
    SESSIONS: [
        (1, 1, "2025-05-01 10:00:00", "2025-05-01 10:30:00", "slots", "10.00"),
        (2, 1, "2025-05-02 08:00:00", "2025-05-02 08:10:00", "slots", "6.00"),
        (3, 1, "2025-05-02 23:50:00", "2025-05-03 00:10:00", "poker", "-4.00"),
        (4, 1, "2025-05-08 12:00:00", "2025-05-08 12:20:00", "slots", "5.00"),
        (5, 1, "2025-05-31 12:00:00", "2025-05-31 12:40:00", "poker", "20.00"),
        (6, 2, "2025-05-17 09:00:00", "2025-05-17 09:30:00", "poker", "3.00"),
        (7, 3, "2025-05-18 09:00:00", "2025-05-18 09:20:00", "slots", "0.00"),
        (8, 4, "2025-06-01 09:00:00", "2025-06-01 09:20:00", "slots", "0.00"),
    ],
    EVENTS: [
        (1, 1, "2025-05-07 23:59:59", "deposit", "50.00"),
        (2, 2, "2025-05-08 00:00:00", "deposit", "20.00"),
        (3, 1, "2025-05-02 09:00:00", "purchase", "30.00"),
        (4, 2, "2025-05-02 11:00:00", "purchase", "10.00"),
        (5, 1, "2025-05-30 10:00:00", "purchase", "40.00"),
        (6, 1, "2025-05-31 10:00:00", "purchase", "25.00"),
        (7, 5, "2025-05-25 00:00:00", "purchase", "100.00"),
        (8, 4, "2025-06-01 10:00:00", "bonus", "5.00"),
        (9, 3, "2025-05-20 10:00:00", "redeem", "15.00"),
    ],
    ASSIGNMENTS: [
        (1, "banner", "A", "2025-05-02"),
        (3, "banner", "A", "2025-05-02"),
        (2, "banner", "B", "2025-05-02"),
        (5, "banner", "B", "2025-05-12"),
    ],
}

SKEWED_USER_ID = 1
_REGISTERED_USER_IDS = [-7, *range(1, 40), 2**62]
_UNREGISTERED_USER_IDS = [900, 901]
_FIRST_DAY = date(2025, 1, 20)
# 02:30 on this date does not exist in America/New_York, the test session's time zone.
_DST_TRANSITION_DATE = date(2025, 3, 9)
_NAMES = [
    "alpha",
    "alpha",
    "alpha",
    "Alpha",
    "alpha ",
    "",
    'a "b", c;d|e',
    "Café",
    "Café",
    "\U0001f3b2",
]
_EVENT_TYPES = (
    ["purchase"] * 6
    + ["deposit"] * 2
    + ["bonus", "redeem", "Purchase", "purchase ", ""]
)
_EXTREME_DATES = ["0001-01-01", "1582-10-10", "9999-12-31"]
_MALFORMED_TIMESTAMPS = [
    "",
    "n/a",
    "2025-02",
    "2025-02-30",
    "0000-01-01",
    " 2025-02-03",
    "2025-02-03 24:00:00",
    "1e3",
]


def write_dataset(
    spark: SparkSession, folder: Path, tables: Mapping[Table, Sequence[Sequence]]
) -> Dataset:
    """Write all eight tables to `folder` as Parquet, leaving those without supplied rows empty."""
    for table in (*STORED_TABLES, *INCOMING.values(), CSV_LINES):
        pq.write_table(
            to_arrow(table, tables.get(table, [])), folder / f"{table.name}.parquet"
        )
    return Dataset(spark, str(folder))


class _EdgeCaseRowGenerator:
    """Generates random rows from small value pools, so that ties, duplicates and boundary values are common."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice

    def user(self) -> int:
        return (
            SKEWED_USER_ID
            if self.random.random() < 1 / 3
            else self.pick(_REGISTERED_USER_IDS[:-5] + _UNREGISTERED_USER_IDS)
        )

    def day(self) -> date:
        """Return a random date from two ranges separated by a gap of more than a month."""
        offset = self.pick([*range(55), *range(95, 120)])
        return (
            _DST_TRANSITION_DATE
            if self.random.random() < 0.1
            else _FIRST_DAY + timedelta(offset)
        )

    def time(self) -> datetime:
        time_of_day = self.pick(
            ["00:00:00", "02:30:00", "03:00:00", "12:00:00.000001", "23:59:59.999999"]
        )
        return datetime.fromisoformat(f"{self.day()} {time_of_day}")

    def money(self) -> Decimal:
        cents = self.pick(
            [
                0,
                -1,
                -2500,
                5000,
                10000,
                self.random.randrange(9000),
                self.random.randrange(9000),
            ]
        )
        return Decimal(cents * (1000 if self.random.random() < 0.02 else 1)).scaleb(-2)

    def player(self, user_id: int) -> tuple:
        return (
            user_id,
            self.day(),
            self.pick(_NAMES),
            self.pick(_NAMES[:6]),
            self.pick(["ios", "web", ""]),
        )

    def session(self, session_id: int) -> tuple:
        start = self.time()
        minutes = self.pick([0, -5, 30, 30, 45.5, 3000])
        return (
            session_id,
            self.user(),
            start,
            start + timedelta(minutes=minutes),
            self.pick(_NAMES),
            self.money(),
        )

    def event(self, event_id: int) -> tuple:
        return event_id, self.user(), self.time(), self.pick(_EVENT_TYPES), self.money()

    def assignments(self) -> Rows:
        groups_by_test = {
            "even": ["A", "B"],
            "messy": ["A", "A", "B", "B", "b", "C", ""],
            "one_arm": ["A"],
            "none": ["C"],
        }
        rows = [
            (user_id, test, self.pick(groups), self.day())
            for test, groups in groups_by_test.items()
            for user_id in _REGISTERED_USER_IDS + _UNREGISTERED_USER_IDS
        ]
        group_conflicts = [
            (user_id, test, self.pick("ABb"), day)
            for user_id, test, _, day in self.random.sample(rows, 12)
        ]
        start_date_conflicts = [
            (*row[:3], self.day()) for row in self.random.sample(rows, 6)
        ]
        two_user_test = [
            (SKEWED_USER_ID, "pair", "A", _FIRST_DAY),
            (2, "pair", "B", _FIRST_DAY),
        ]
        return (
            rows
            + self.random.sample(rows, 20)
            + group_conflicts
            + start_date_conflicts
            + two_user_test
        )

    def with_copies(self, rows: Rows) -> Rows:
        """Duplicate some rows, then assign all rows unique IDs unrelated to row order or time."""
        rows = rows + self.random.choices(rows[:20], k=60)
        return [
            (row_id, *row[1:])
            for row_id, row in zip(
                self.random.sample(range(len(rows)), len(rows)), rows
            )
        ]

    def deliveries(self, rows: Rows) -> Rows:
        def to_raw_value(value):
            if self.random.random() < 0.06:
                return None
            if isinstance(value, date):
                extreme_date = self.pick(_EXTREME_DATES) + str(value)[10:]
                return self.pick(
                    [str(value)] * 6
                    + [
                        value.isoformat(),
                        extreme_date,
                        self.pick(_MALFORMED_TIMESTAMPS),
                    ]
                )
            return value

        messages = [
            (delivery_id, datetime(2025, 6, self.pick([1, 2])), *map(to_raw_value, row))
            for delivery_id, row in enumerate(rows)
        ]
        return messages + self.random.choices(messages, k=len(messages) // 3)

    def csv_file(self, table: Table, rows: Rows, faults: int) -> list[str]:
        delimiter = self.pick(",;\t|")
        quote_all = self.random.random() < 0.3

        def format_field(value) -> str:
            text = str(value)
            needs_quotes = quote_all or not text or delimiter in text or '"' in text
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        lines = [[format_field(value) for value in row] for row in rows]
        for fields in self.random.choices(lines, k=faults) if lines else []:
            unknown_user_row = [
                *fields[: table.columns.index("user_id")],
                "777",
                *fields[table.columns.index("user_id") + 1 :],
            ]
            malformed_rows = [
                [""],
                fields[1:],
                [*fields, "x"],
                ["", *fields[1:]],
                ["1 ", *fields[1:]],
                [*fields[:-1], '"x'],
            ]
            lines.insert(
                self.random.randrange(len(lines)),
                self.pick([*malformed_rows, fields, unknown_user_row]),
            )
        return [
            delimiter.join(fields)
            for fields in [map(format_field, table.columns), *lines]
        ]

    def csv_lines(self, export_id: int) -> Rows:
        user_ids = range(1, 6)
        rows_by_table = {
            PLAYERS: [self.player(user_id) for user_id in user_ids],
            SESSIONS: [
                (row_id, self.pick(user_ids), *self.session(row_id)[2:])
                for row_id in range(self.pick([0, 15, 15]))
            ],
            EVENTS: [
                (row_id, self.pick(user_ids), *self.event(row_id)[2:])
                for row_id in range(15)
            ],
            ASSIGNMENTS: [
                (self.pick(user_ids), "even", "A", _FIRST_DAY) for _ in range(8)
            ],
        }
        return [
            (export_id, table.file_name, 3 * index + 2, text)
            for table, rows in rows_by_table.items()
            if self.random.random() < 0.9
            for index, text in enumerate(
                self.csv_file(table, rows, faults=self.pick([0, 0, 0, 0, 0, 1, 9]))
            )
        ]


def awkward(seed: int = 1) -> dict[Table, Rows]:
    """Generate all eight tables with user skew, unknown users, date gaps, ties, near-identical strings and invalid records."""
    generator = _EdgeCaseRowGenerator(seed)
    players = [generator.player(user_id) for user_id in _REGISTERED_USER_IDS]
    sessions = generator.with_copies([generator.session(0) for _ in range(400)])
    events = generator.with_copies([generator.event(0) for _ in range(400)])
    # Incoming IDs fall on both sides of the highest stored ID, producing both updates and inserts.
    incoming_ids = generator.random.choices(range(430, 490), k=100)
    incoming_user_ids = generator.random.choices(range(30, 70), k=60)
    export_lines = [
        line for export_id in range(16) for line in generator.csv_lines(export_id)
    ]
    return {
        PLAYERS: players,
        SESSIONS: sessions,
        EVENTS: events,
        ASSIGNMENTS: generator.assignments(),
        INCOMING[PLAYERS]: generator.deliveries(
            [*players[:8], *map(generator.player, incoming_user_ids)]
        ),
        INCOMING[SESSIONS]: generator.deliveries(
            [*sessions[:8], *map(generator.session, incoming_ids)]
        ),
        INCOMING[EVENTS]: generator.deliveries([*map(generator.event, incoming_ids)]),
        CSV_LINES: [*export_lines, (99, "notes.txt", 1, "not one of the four files")],
    }
