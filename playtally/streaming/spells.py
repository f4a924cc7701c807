"""Activity spells: periods of user activity separated by inactivity gaps, used to track churn and reactivation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.arithmetic import from_cents
from playtally.operators.activity import latest_date_subquery
from playtally.operators.engagement import CHURN_DAYS
from playtally.streaming.base import StreamJob
from playtally.streaming.user_state import Records, with_user_state


def spell_changes(sessions: DataFrame, gap_days: int) -> DataFrame:
    """Emit new and updated spells from a session stream, plus tombstones (0 sessions) for those merged into an earlier one."""

    def update_state(spells: Records, daily_totals: Records) -> tuple[Records, Records]:
        merged = []
        for start, end, count, cents in sorted(
            [*spells, *([day, day, count, cents] for day, count, cents in daily_totals)]
        ):
            if merged and start - merged[-1][1] <= gap_days:
                start, previous_end, previous_count, previous_cents = merged.pop()
                end, count, cents = (
                    max(end, previous_end),
                    count + previous_count,
                    cents + previous_cents,
                )
            merged.append([start, end, count, cents])
        start_days = {start for start, *_ in merged}
        tombstones = [
            [start, end, 0, 0] for start, end, *_ in spells if start not in start_days
        ]
        return merged, [spell for spell in merged if spell not in spells] + tombstones

    changes = with_user_state(sessions, "session_start", "revenue", update_state)
    start, end, count, cents = (F.col("spell")[index] for index in range(4))
    return changes.withColumn("spell", F.explode("news")).select(
        "user_id",
        F.date_from_unix_date(start).alias("first_day"),
        F.date_from_unix_date(end).alias("last_day"),
        count.alias("sessions"),
        from_cents(cents).alias("revenue"),
    )


class ActivitySpellStream(StreamJob):
    """Maintains one row per user and activity spell. A late-arriving session may merge two spells.

    Each user's spells are kept in state, so a batch upserts changed spells without reading the table.
    """

    name = "activity_spells"
    key = ("user_id", "first_day")
    columns = "user_id BIGINT, first_day DATE, last_day DATE, sessions BIGINT, revenue DECIMAL(22,2)"

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        interval: str | None = None,
        gap_days: int = CHURN_DAYS,
    ) -> None:
        super().__init__(spark, destination, interval)
        self.gap_days = gap_days

    def start(self, sessions: DataFrame) -> StreamingQuery:
        """Start the query on a stream of sessions."""
        return self._start(
            spell_changes(sessions, self.gap_days),
            lambda batch, batch_id: self.table.upsert(
                batch, batch_id, delete_where=F.col("sessions") == 0
            ),
        )

    def result(self) -> DataFrame:
        """Return the spells with a `churned` flag, computed on read because it depends on the latest date."""
        spells = super().result()
        return spells.withColumn(
            "churned",
            F.datediff(latest_date_subquery(spells, "last_day"), "last_day")
            > self.gap_days,
        )
