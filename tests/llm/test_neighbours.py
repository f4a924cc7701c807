import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtally.llm import neighbours
from playtally.llm.multiprobe import HashFamily
from playtally.llm.neighbours import VectorIndex
from tests.llm.corpus import collect_sorted_rows, table


def embeddings(spark, rows):
    return (
        table(spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
        .coalesce(2)
        .withColumn("buckets", F.lit("mine"))
    )


def make_clustered_vectors(count):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 32))
    return (
        centres[rng.integers(30, size=count)] + 0.3 * rng.normal(size=(count, 32))
    ).astype(np.float32)


def test_sharded_search_reaches_90_percent_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_COMPONENTS", 32 * 500)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_COMPONENTS", 32 * 40)
    vectors = make_clustered_vectors(2_000).astype(float)
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(df, sample_rows=1_000)
    queries = df.filter("vec_id % 20 = 0")
    hits = index.search(queries).orderBy("rank").collect()

    true_positives = 0
    for query_id in range(0, 2_000, 20):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        query_hits = [hit for hit in hits if hit.query_id == query_id]
        assert [hit.rank for hit in query_hits] == list(range(1, 11))
        assert [hit.score for hit in query_hits] == pytest.approx(
            sorted(distances[hit.vec_id] for hit in query_hits), rel=1e-14
        )
        true_positives += len(
            {hit.vec_id for hit in query_hits} & set(np.argsort(distances)[1:11])
        )
    assert index.measure_recall(queries) == true_positives / 1_000 >= 0.9


def test_probe_sequence_starts_with_query_buckets_and_skips_most_vectors():
    vectors = make_clustered_vectors(2_000).astype(float)
    family = HashFamily(32).tuned(vectors, k=10, recall=0.95)
    buckets = family.buckets(vectors)
    probes = family.probe_sequence(vectors[0])
    assert (
        probes[: family.tables].tolist() == buckets[0].tolist()
        and len(set(probes)) > family.tables
    )
    assert np.isin(buckets, probes).any(axis=1).mean() < 0.1


def test_small_index_returns_all_candidates_and_ignores_invalid_vectors(spark):
    valid_rows = [
        (0, [1, 0]),
        (9, [1, 1]),
        (4, [1, -1]),
        (4, [1, -1]),
        (5, [1, 0]),
        (6, [1e6 + 1, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 0, 0],
    ]
    df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 100), (None, [1, 0])]
    )
    hits = VectorIndex.build(df, k=1).search(df.filter("vec_id = 0 OR vec_id >= 100"))
    assert collect_sorted_rows(hits) == [
        (0, 1, 5, 0.0),
        (0, 2, 4, 1.0),
        (0, 3, 4, 1.0),
        (0, 4, 9, 1.0),
        (0, 5, 6, 1e6),
    ]


@pytest.mark.parametrize("copies", [0, 1, 500])
def test_equal_vectors_are_ranked_by_id(spark, copies):
    df = embeddings(spark, [(vec_id, [1, 2]) for vec_id in reversed(range(copies))])
    hits = VectorIndex.build(df).search(df.filter("vec_id = 0"), k=3)
    assert collect_sorted_rows(hits) == [
        (0, rank, rank, 0.0) for rank in range(1, min(copies, 4))
    ]
