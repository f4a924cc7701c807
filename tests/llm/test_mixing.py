import heapq
import math
from collections import Counter
from fractions import Fraction

import pytest

from playtally.llm.mixing import (
    damped_weights,
    fixed_weights,
    mix_sources,
    schedule_documents,
)
from tests.llm.corpus import documents, collect_sorted_rows


def make_corpus(spark, sizes):
    sources = Counter(sizes).elements()
    return documents(
        spark,
        [(doc_id, None, source) for doc_id, source in enumerate(sources)],
        ", source STRING",
    )


def test_schedules_released_blocks_earliest_deadline_first(spark):
    # Sorting by deadline alone would let the large source run several blocks ahead.
    shares = {"web": 14, "a": 1, "b": 1, "c": 1, "d": 1, "": 2, None: 3}
    docs = make_corpus(spark, {source: 7 * share for source, share in shares.items()})
    rows = schedule_documents(
        docs, fixed_weights(spark, shares), block_docs=2
    ).collect()
    assert len({row.position for row in rows}) == len(rows) == 7 * 23

    weights = {source: Fraction(share, 23) for source, share in shares.items()}
    block_counts = Counter()
    blocks = {row.slot: row for row in rows if row.in_mixture}
    assert len(blocks) > 3 * 23
    for slot in range(len(blocks)):
        block, released = blocks[slot], [
            source
            for source in shares
            if block_counts[source] // weights[source] <= slot
        ]
        assert (
            block.block == block_counts[block.source]
            and block.release <= slot < block.deadline
        )
        assert block.deadline == min(
            math.ceil((block_counts[source] + 1) / weights[source])
            for source in released
        )
        block_counts[block.source] += 1
        assert all(
            abs(block_counts[source] - weight * (slot + 1)) < 1
            for source, weight in weights.items()
        )


def reference_slot_schedule(shares, num_slots):
    """Yield (slot, source, block) for each slot using a priority queue of released blocks."""
    period, released = sum(shares.values()), []
    pending = sorted((0, source, 0) for source in shares)
    for slot in range(num_slots):
        while pending and pending[0][0] <= slot:
            _, source, block = heapq.heappop(pending)
            heapq.heappush(
                released,
                (
                    -(-(block + 1) * period // shares[source]),
                    -shares[source],
                    source,
                    block,
                ),
            )
        *_, source, block = heapq.heappop(released)
        heapq.heappush(
            pending, ((block + 1) * period // shares[source], source, block + 1)
        )
        yield slot, source, block


def test_schedule_matches_reference_with_many_sources(spark):
    shares = {
        "web": 311,
        "books": 40,
        "code": 40,
        **{f"site{n}": 1 + (n % 50 == 0) * 6 for n in range(25_000)},
    }
    num_slots = 2 * sum(shares.values())
    docs = make_corpus(spark, {source: 2 * share for source, share in shares.items()})
    weights = spark.createDataFrame(list(shares.items()), "source STRING, shares INT")
    scheduled = schedule_documents(docs, weights, block_docs=1).filter("in_mixture")
    assert sorted(
        map(tuple, scheduled.select("slot", "source", "block").collect())
    ) == [*reference_slot_schedule(shares, num_slots)]


def test_mixture_matches_target_weights_regardless_of_partitioning(spark):
    docs = make_corpus(spark, {"large": 300, "small": 10, "unwanted": 5})
    weights = fixed_weights(spark, {"large": 50, "small": 25, "unwanted": 0})
    mixture = mix_sources(docs, weights, block_docs=1)
    assert mixture.dtypes == docs.dtypes
    rows = mixture.collect()
    assert [row.source for row in rows] == ["large", "large", "small"] * 10 + [
        "large",
        "large",
    ]
    assert mix_sources(docs.repartition(5), weights, block_docs=1).collect() == rows


def test_downsamples_dominant_source_and_continues_after_tiny_source_is_exhausted(
    spark,
):
    docs = make_corpus(
        spark, {"hot": 9_000, "a": 1_000, "b": 1_000, "c": 1_000, "tiny": 1}
    )
    counts = dict(
        collect_sorted_rows(
            mix_sources(docs, damped_weights(docs)).groupBy("source").count()
        )
    )
    assert counts.pop("hot") == pytest.approx(math.sqrt(9_000 * 2_400), rel=0.01)
    assert counts == {"a": 1_000, "b": 1_000, "c": 1_000, "tiny": 1}


@pytest.mark.parametrize(
    "tail", [[1] * 12, [600 // rank for rank in range(1, 601)]], ids=["a dozen", "zipf"]
)
def test_tiny_sources_do_not_truncate_undamped_sources(spark, tail):
    sizes = {f"site{n}": size for n, size in enumerate([12_000, *[900] * 19, *tail])}
    docs = make_corpus(spark, sizes)
    mean = sum(sizes.values()) / len(sizes)
    counts = Counter(
        dict(
            collect_sorted_rows(
                mix_sources(docs, damped_weights(docs)).groupBy("source").count()
            )
        )
    )
    for source, size in sizes.items():
        assert counts[source] == (
            size
            if size <= mean
            else pytest.approx(math.sqrt(size * mean), rel=0.05, abs=8)
        )


def test_schedule_matches_reference_with_fine_grained_weights(spark):
    shares = {
        "web": 20_011,
        "books": 4_999,
        **{f"site{rank}": 300 // rank for rank in range(1, 301)},
    }
    weights = spark.createDataFrame(list(shares.items()), "source STRING, shares INT")
    period = sum(shares.values())
    rows = schedule_documents(
        make_corpus(spark, shares), weights, block_docs=1
    ).collect()
    assert sorted((row.slot, row.source, row.block) for row in rows) == [
        *reference_slot_schedule(shares, period)
    ]
    assert all(
        row.in_mixture and row.release <= row.slot < row.deadline for row in rows
    )


def test_duplicate_rows_get_distinct_positions_and_unweighted_sources_are_excluded(
    spark,
):
    docs = documents(
        spark,
        [(1, "x", "a"), (1, "x", "a"), (None, "", "a"), (2, "y", "b")],
        ", source STRING",
    )
    scheduled = schedule_documents(docs, fixed_weights(spark, {"a": 1}))
    assert collect_sorted_rows(scheduled, "position", "in_mixture") == [
        (0, True),
        (1, True),
        (2, True),
        (None, False),
    ]


def test_empty_input_returns_empty_schedule(spark):
    docs = make_corpus(spark, {})
    assert collect_sorted_rows(schedule_documents(docs, damped_weights(docs))) == []


def test_rejects_overly_fine_grained_weights(spark):
    with pytest.raises(ValueError, match="shares"):
        schedule_documents(
            make_corpus(spark, {}), fixed_weights(spark, {"a": 1, "b": 1_000_000})
        )
