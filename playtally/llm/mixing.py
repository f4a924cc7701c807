"""Interleave sources so that every prefix of the stream matches their target weights.

Each source's documents are shuffled and split into blocks, and the stream has one slot per block. Block
j of a source with weight w is released at slot floor(j / w) and is due before ceil((j + 1) / w). Each
slot is assigned to the released block with the earliest deadline. This is a proportionate-fair schedule:
after any number of slots, each source is less than one block from its target (Baruah et al.,
"Proportionate progress: a notion of fairness in resource allocation", 1996).

Weights are integer shares, so the schedule repeats with a period equal to the total number of shares.
Only one period is scheduled; later slots are derived arithmetically. Sources with equal shares form a
*tier*, and a source's index within its tier is its *lane*. They have the same releases and deadlines, so
a tier's *turn* (one block per lane) is scheduled as a unit and can be preempted only by a release.

A period may be as long as the whole mixture, so it is split into *intervals* that are scheduled in
parallel. The backlog at the start of an interval is derived exactly from the releases before it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.functions.arrays import let
from playtally.llm.documents import nest_rows, get_shuffle_partitions, unnest_rows
from playtally.operators.ranking import locate_ranks, magnitude_bucket
from playtally.storage.scratch import materialize

MAX_TURNS = 20_000

_RUNS_TYPE = "ARRAY<STRUCT<shares: BIGINT, turn: BIGINT, first_lane: BIGINT, length: BIGINT, offset: BIGINT>>"


def _int_divide(numerator: Column | str, denominator: Column | int) -> Column:
    return F.call_function("div", numerator, F.lit(denominator))


def _release_slot(block: Column, shares: Column, period: int) -> Column:
    return _int_divide(block.cast("bigint") * period, shares)


def _deadline_slot(block: Column, shares: Column, period: int) -> Column:
    return _int_divide((block.cast("bigint") + 1) * period + shares - 1, shares)


def _turns_before(slot: Column, shares: Column, period: int) -> Column:
    """Return the number of turns a tier releases before `slot`."""
    return _int_divide(slot * shares + period - 1, period)


def _source_key() -> Column:
    """Wrap `source` in a struct to get a null-safe join key, so null is treated like any other source."""
    return F.struct(F.col("source").alias("name"))


def fixed_weights(spark: SparkSession, shares: Mapping[str | None, int]) -> DataFrame:
    """Build target weights from explicit shares, such as `{"web": 60, "books": 25, "code": 15}`.

    A full period is scheduled regardless of the document count, so this raises a ValueError if the
    distinct share values, reduced to lowest terms, sum to more than `MAX_TURNS`.
    """
    divisor = math.gcd(*shares.values()) or 1
    if (
        turns := sum({share // divisor for share in shares.values() if share > 0})
    ) > MAX_TURNS:
        raise ValueError(
            f"The different numbers of shares add up to {turns}; round them to at most {MAX_TURNS}"
        )
    rows = [
        F.struct(F.lit(source).cast("string"), F.lit(share // divisor))
        for source, share in shares.items()
    ]
    return spark.range(1).select(F.inline(F.array(*rows))).toDF("source", "shares")


def damped_weights(
    docs: DataFrame, exponent: float = 0.5, *, block_docs: int = 4
) -> DataFrame:
    """Build weights that downsample large sources: k times the mean size counts as k ** `exponent` times the mean.

    A source gets one share per block of its damped size. In a schedule with the same `block_docs`, no source
    is exhausted within the first period, so every source up to the mean size is included in full.
    """
    sizes = materialize(docs.groupBy("source").count(), "source-sizes")
    size = F.col("count")
    mean = sizes.select(F.avg("count")).scalar()
    damped_size = F.least(size, mean * F.pow(size / mean, exponent))
    return sizes.select("source", F.ceil(damped_size / block_docs).alias("shares"))


def _compute_range_offsets(df: DataFrame, group_col: str) -> DataFrame:
    """Return the row `count` per group and sort `range`, and the number of the group's rows `before` that range."""
    sizes = materialize(df.groupBy(group_col, "range").count(), "range-sizes")
    return sizes.withColumn(
        "before",
        F.sum("count").over(Window.partitionBy(group_col).orderBy("range"))
        - F.col("count"),
    )


def _rank_in_group(group_col: str, *order_by: Column | str) -> Column:
    """Return a row's 0-based rank in its group, sorting each range separately. Requires `_compute_range_offsets`."""
    return (
        F.col("before")
        + F.row_number().over(Window.partitionBy(group_col, "range").orderBy(*order_by))
        - 1
    )


def _last_released_turns(
    tier_sizes: DataFrame, period: int, interval_size: int
) -> DataFrame:
    """Return the last `turn` that each tier released before each interval `start`.

    The backlog (the number of blocks released but not yet served) is independent of the service order.
    A turn's `room` is the minimum backlog since its release, an upper bound on pending blocks that old.
    """
    tiers, start, stop, shares, turn = map(
        F.col, ("tiers", "start", "stop", "shares", "turn")
    )

    def compute_backlog(slot: Column) -> Column:
        return F.aggregate(
            tiers,
            -slot,
            lambda total, tier: total + tier.lanes * count_released_turns(slot, tier),
        )

    def count_released_turns(slot: Column, tier: Column) -> Column:
        return _turns_before(slot, tier.shares, period)

    def get_last_turns(backlogs: Column) -> Column:
        def get_last_turn(tier: Column) -> Column:
            turn_index = count_released_turns(stop, tier) - 1
            slice_start = (
                F.greatest(
                    _release_slot(turn_index, tier.shares, period) - start, F.lit(0)
                ).cast("int")
                + 1
            )
            min_backlog = F.array_min(F.slice(backlogs, slice_start, interval_size))
            return tier.withField("turn", turn_index).withField("room", min_backlog)

        return F.transform(tiers, get_last_turn)

    # Safe to broadcast: tiers have distinct shares, so there are fewer than sqrt(2 * period) of them.
    all_tiers = F.broadcast(
        tier_sizes.agg(F.collect_list(F.struct("shares", "lanes")).alias("tiers"))
    )
    intervals = tier_sizes.sparkSession.range(
        0, period, interval_size, get_shuffle_partitions(tier_sizes)
    ).toDF("start")
    intervals = intervals.withColumn(
        "stop", F.least(start + interval_size, F.lit(period))
    ).crossJoin(all_tiers)
    backlogs = F.transform(F.sequence(start + 1, stop), compute_backlog)
    turns = intervals.filter(F.size(tiers) > 0).select(
        stop, F.inline_outer(let(backlogs, get_last_turns))
    )
    turns = turns.withColumn(
        "room", F.min("room").over(Window.partitionBy(shares, turn).orderBy(stop))
    )
    deadline = _deadline_slot(turn, shares, period)
    release = _release_slot(turn, shares, period)
    fields = (
        deadline.alias("deadline"),
        (-shares).alias("precedence"),
        release.alias("release"),
    )
    return turns.select(
        (stop % period).alias("start"),
        F.struct(*fields, "shares", "lanes", "room").alias("turn"),
    )


def _compute_interval_start_states(
    tier_sizes: DataFrame, period: int, interval_size: int
) -> DataFrame:
    """Return each interval's `start`, its `tiers`, and the number of blocks `served` per tier before it.

    Earliest-deadline-first leaves the least urgent blocks pending, so the backlog is allocated to them first.
    """
    tiers, start = F.col("tiers"), F.col("start")

    def make_state(limits: Column, served: Column) -> Column:
        return F.struct(limits.alias("rooms"), served.alias("served"))

    def allocate_backlog(state: Column, turn: Column) -> Column:
        def update_state(pending: Column) -> Column:
            def reduce_limit(limit: Column, other: Column) -> Column:
                return F.when(other.release >= turn.release, limit - pending).otherwise(
                    limit
                )

            served = turn.lanes * _turns_before(start, turn.shares, period) - pending
            return make_state(
                F.zip_with(state.rooms, tiers, reduce_limit),
                F.array_append(state.served, served),
            )

        limits = F.zip_with(
            state.rooms,
            tiers,
            lambda limit, other: F.when(other.release >= turn.release, limit),
        )
        return let(F.least(turn.lanes, F.array_min(limits)), update_state)

    # Rows are small but expensive to process, so fix the partition count to prevent coalescing.
    turns = _last_released_turns(tier_sizes, period, interval_size).repartition(
        get_shuffle_partitions(tier_sizes), start
    )
    intervals = turns.groupBy(start).agg(
        F.sort_array(F.collect_list("turn"), asc=False).alias("tiers")
    )
    initial_state = make_state(tiers.room, F.array().cast("array<bigint>"))
    return intervals.withColumn(
        "served", F.aggregate(tiers, initial_state, allocate_backlog).served
    )


def _schedule_period(tier_sizes: DataFrame, period: int) -> DataFrame:
    """Schedule one period earliest-deadline-first, returning the shares, turn and lane for each slot `offset`."""
    interval_size = math.isqrt(period)
    tiers = F.col("tiers")
    stop = F.least(F.col("start") + interval_size, F.lit(period))

    def make_state(slot: Column, served: Column, runs: Column) -> Column:
        return F.struct(slot.alias("slot"), served.alias("served"), runs.alias("runs"))

    def get_pending_turn(served: Column, tier: Column) -> Column:
        turn = _int_divide(served, tier.lanes)
        lane = served % tier.lanes
        return F.struct(
            _deadline_slot(turn, tier.shares, period).alias("deadline"),
            (-tier.shares).alias("precedence"),
            _release_slot(turn, tier.shares, period).alias("release"),
            tier.alias("tier"),
            turn.alias("number"),
            lane.alias("lane"),
        )

    def schedule_step(state: Column, _: Column) -> Column:
        def select_next_run(pending: Column) -> Column:
            next_turn = F.array_min(
                F.filter(pending, lambda turn: turn.release <= state.slot)
            )
            slots_until_release = (
                F.array_min(
                    F.filter(pending.release, lambda release: release > state.slot)
                )
                - state.slot
            )

            def build_run(turn: Column) -> Column:
                return F.struct(
                    turn.tier.shares.alias("shares"),
                    turn.number.alias("turn"),
                    turn.lane.alias("first_lane"),
                    F.least(
                        turn.tier.lanes - turn.lane,
                        slots_until_release,
                        stop - state.slot,
                    ).alias("length"),
                    state.slot.alias("offset"),
                )

            return let(next_turn, build_run)

        def update_state(run: Column) -> Column:
            def update_served(served: Column, tier: Column) -> Column:
                return F.when(tier.shares == run.shares, served + run.length).otherwise(
                    served
                )

            served = F.zip_with(state.served, tiers, update_served)
            return make_state(
                state.slot + run.length, served, F.array_append(state.runs, run)
            )

        run = let(F.zip_with(state.served, tiers, get_pending_turn), select_next_run)
        return F.when(state.slot < stop, let(run, update_state)).otherwise(state)

    initial_state = make_state(
        F.col("start"), F.col("served"), F.array().cast(_RUNS_TYPE)
    )
    # Each run assigns one or more slots to consecutive lanes of a turn, so `interval_size` steps are enough.
    runs = F.aggregate(
        F.sequence(F.lit(1), F.lit(interval_size)), initial_state, schedule_step
    ).runs
    slots = _compute_interval_start_states(tier_sizes, period, interval_size).select(
        F.inline_outer(runs)
    )
    step = F.col("step")
    slots = slots.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    )
    lane = F.col("first_lane") + step
    offset = F.col("offset") + step
    return slots.select("shares", "turn", lane.alias("lane"), offset.alias("offset"))


class _Schedule:
    """Slot assignments for all blocks. `lanes` has one row per source: source_key, shares and lane."""

    def __init__(self, weights: DataFrame) -> None:
        sources = weights.filter(F.col("shares") > 0).groupBy(
            _source_key().alias("source_key")
        )
        sources = sources.agg(
            F.sum("shares").cast("bigint").alias("shares")
        ).repartitionByRange("shares", "source_key")
        sources = materialize(
            sources.withColumn("range", F.spark_partition_id()), "source-shares"
        )
        offsets = _compute_range_offsets(sources, "shares")
        tier_sizes = offsets.groupBy("shares").agg(F.sum("count").alias("lanes"))
        self.period = (
            tier_sizes.agg(F.sum(F.col("shares") * F.col("lanes"))).first()[0] or 1
        )
        lanes = sources.join(offsets, ["shares", "range"]).withColumn(
            "lane", _rank_in_group("shares", "source_key")
        )
        self.lanes = materialize(lanes.select("source_key", "shares", "lane"), "lanes")
        self._slots = materialize(_schedule_period(tier_sizes, self.period), "schedule")

    def with_slots(self, blocks: DataFrame) -> DataFrame:
        """Add the `slot` of each row's `block`, given its `lane` and `shares`."""
        block, shares = F.col("block"), F.col("shares")
        # Blocks without shares match no slot. Use their block number as the turn to avoid join skew.
        turns = blocks.withColumn("turn", F.coalesce(block % shares, block))
        scheduled = turns.join(self._slots, ["shares", "turn", "lane"], "left")
        return scheduled.withColumn(
            "slot", _int_divide(block, shares) * self.period + F.col("offset")
        )

    def end_of_mixture(
        self, sizes: DataFrame, block_docs: int, shortfall: float
    ) -> int:
        """Return the first slot by which sources totalling more than `shortfall` of the weight have missed a block."""
        first_missing = _int_divide(
            F.coalesce("count", F.lit(0)) + block_docs - 1, block_docs
        )
        gaps = self.with_slots(
            self.lanes.join(sizes, "source_key", "left").withColumn(
                "block", first_missing
            )
        )
        gaps = gaps.select(F.isnull("slot"), "shares", magnitude_bucket("slot"), "slot")
        gaps = gaps.toDF("group", "weight", "band", "end")
        threshold = F.lit(math.floor(shortfall * self.period))
        cutoffs = locate_ranks(
            gaps, [["band"], ["end"]], lambda _: [threshold], fixed_groups=True
        ).collect()
        return cutoffs[0].end if cutoffs else 0


def _assign_slots(
    docs: DataFrame, weights: DataFrame, block_docs: int, shortfall: float, seed: int
) -> DataFrame:
    if block_docs < 1 or not 0 <= shortfall < 1:
        raise ValueError(
            "A block needs a document, and the shortfall must be at least 0 and below 1"
        )
    schedule = _Schedule(weights)
    rows = nest_rows(
        docs, source_key=_source_key(), draw=F.xxhash64(F.lit(seed), "doc_id")
    )

    # Rank each source across many hash ranges to avoid skew: no task or join key gets an entire source.
    range_bits = (16 * get_shuffle_partitions(docs)).bit_length()
    rows = rows.withColumn("range", F.shiftright("draw", 64 - range_bits))
    offsets = _compute_range_offsets(rows, "source_key")
    rows = rows.join(
        offsets.drop("count").join(schedule.lanes, "source_key", "left"),
        ["source_key", "range"],
    )
    rows = rows.withColumn(
        "rank",
        _rank_in_group("source_key", "draw", F.xxhash64(F.col("row").cast("string"))),
    )

    sizes = offsets.groupBy("source_key").agg(F.sum("count").alias("count"))
    end_slot = schedule.end_of_mixture(sizes, block_docs, shortfall)
    scheduled = schedule.with_slots(
        rows.withColumn("block", _int_divide("rank", block_docs))
    )
    shares = F.col("shares")
    block = F.when(shares > 0, F.col("block"))
    return scheduled.select(
        "row",
        F.coalesce(shares / schedule.period, F.lit(0.0)).alias("weight"),
        block.alias("block"),
        _release_slot(block, shares, schedule.period).alias("release"),
        _deadline_slot(block, shares, schedule.period).alias("deadline"),
        "slot",
        (F.col("slot") * block_docs + F.col("rank") % block_docs).alias("position"),
        F.coalesce(F.col("slot") < end_slot, F.lit(False)).alias("in_mixture"),
    )


def schedule_documents(
    docs: DataFrame,
    weights: DataFrame,
    block_docs: int = 4,
    shortfall: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Return each document's doc_id, source, weight, block, release, deadline, slot, position and in_mixture.

    `weights` maps each `source` to its integer `shares`. Null is treated like any other source, and a
    source without shares gets weight 0 and no slot. `position` orders the documents in the stream. It
    depends on `seed` but not on partitioning, and duplicate rows get distinct positions. Deadline ties
    go to the source with more shares, then to the source that sorts first. Any number of sources is
    supported; the scheduling cost grows with the sum of their shares.

    Documents are sampled without replacement, so sources are eventually exhausted. The mixture ends
    once exhausted sources account for more than `shortfall` of the weight; with 0, it ends at the
    first exhausted source. Later blocks keep their slots.
    """
    scheduled = _assign_slots(
        docs.select("doc_id", "source"), weights, block_docs, shortfall, seed
    )
    return scheduled.select("row.*", *scheduled.columns[1:])


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    block_docs: int = 4,
    shortfall: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that `schedule_documents` includes in the mixture, unchanged and in stream order."""
    mixture = _assign_slots(docs, weights, block_docs, shortfall, seed).filter(
        "in_mixture"
    )
    return unnest_rows(mixture.orderBy("position"))
