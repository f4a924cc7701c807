"""Arbitrary stateful processing per user, for logic that a streaming aggregation cannot express."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from playtally.functions.arithmetic import cents
from playtally.functions.dates import day_of

Records = list[list[int]]
_RECORDS = "ARRAY<ARRAY<BIGINT>>"
# Accessing a state entry costs far more than processing a user's records, so up to 32 consecutive IDs share one.
_SHARED_ID_BITS = 5


def with_user_state(
    facts: DataFrame,
    time_column: str,
    amount_column: str,
    update_state: Callable[[Records, Records], tuple[Records, Records]],
) -> DataFrame:
    """Apply `update_state` to each user in a batch, returning `user_id` and the output records as `news`.

    `update_state` takes the user's state and the batch's `[day, rows, cents]` for each of their dates,
    in days since the Unix epoch. It returns the new state and the output records. Rows are
    pre-aggregated by user and date before the shuffle, so a hot key sends only a few rows to its task.
    """

    def pre_aggregate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            batch.groupby(["user_id", "day"], as_index=False).sum() for batch in batches
        )

    def process_group(
        _: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        totals_by_user = defaultdict(dict)
        for batch in batches:
            for user_id, day, count, total, _ in batch.to_numpy().tolist():
                _, previous_count, previous_total = totals_by_user[user_id].get(
                    day, [day, 0, 0]
                )
                totals_by_user[user_id][day] = [
                    day,
                    previous_count + count,
                    previous_total + total,
                ]
        user_states = dict(zip(*state.get)) if state.exists else {}
        outputs = {}
        for user_id, daily_totals in totals_by_user.items():
            user_states[user_id], outputs[user_id] = update_state(
                user_states.get(user_id, []), list(daily_totals.values())
            )
        state.update((list(user_states), list(user_states.values())))
        yield pd.DataFrame({"user_id": list(outputs), "news": list(outputs.values())})

    epoch_day = F.unix_date(day_of(time_column)).cast("bigint").alias("day")
    input_df = facts.select(
        "user_id",
        epoch_day,
        F.lit(1).cast("bigint").alias("rows"),
        cents(amount_column).alias("cents"),
    )
    keyed_df = input_df.mapInPandas(pre_aggregate, input_df.schema).withColumn(
        "users", F.shiftright("user_id", _SHARED_ID_BITS)
    )
    output_schema = f"user_id BIGINT, news {_RECORDS}"
    state_schema = f"user_ids ARRAY<BIGINT>, kept ARRAY<{_RECORDS}>"
    return keyed_df.groupBy("users").applyInPandasWithState(
        process_group,
        output_schema,
        state_schema,
        "update",
        GroupStateTimeout.NoTimeout,
    )
