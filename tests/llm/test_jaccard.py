import random
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pytest

from playtally.llm import jaccard
from playtally.llm.components import connected_components
from playtally.llm.prefix_filter import Similarity
from playtally.storage.scratch import ScratchSpace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
    split_words,
)


@pytest.fixture
def small_shards(monkeypatch, small_blocks):
    monkeypatch.setattr(jaccard, "SHARD_SETS", 8)


def shingles(text, length):
    words = split_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    starts = range(max(len(words) - length + 1, 1)) if words else []
    return frozenset(tuple(words[start : start + length]) for start in starts)


def links(shingle_sets, threshold_percent):
    for (left_id, left_set), (right_id, right_set) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left_set) + len(right_set) - overlap
        ):
            yield left_id, right_id, overlap / len(left_set | right_set)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst, *_ in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def corpus():
    rng = random.Random(3)
    included_original = generate_text(rng, 150)
    omitted_original = generate_text(rng, 120)
    long_text = generate_text(rng, 20_000)
    texts = [
        make_near_duplicate(rng, included_original, rng.randint(0, 6))
        for _ in range(70)
    ]
    texts += [
        make_near_duplicate(rng, omitted_original, rng.randint(2, 4)) for _ in range(50)
    ]
    texts += [
        long_text,
        make_near_duplicate(rng, long_text, 100),
        make_near_duplicate(rng, long_text, 2_000),
        included_original.upper(),
    ]
    # Add a chain of overlapping texts with disjoint endpoints, and prefixes exactly at the similarity thresholds.
    chain_words = generate_text(rng, 160).split()
    texts += [" ".join(chain_words[start : start + 62]) for start in range(0, 99, 3)]
    base_words = generate_text(rng, 24).split()
    texts += [
        " ".join(base_words[:length]) for length in (1, 2, 3, 11, 12, 14, 20, 22, 24)
    ]
    texts += [" ".join(rng.choices("xyz", k=rng.randint(1, 90))) for _ in range(40)]
    texts += ["É", "é", *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity(5, 80)])
def test_components_match_brute_force(spark, small_shards, similarity):
    shingle_sets = {
        doc_id: shingles(text, similarity.shingle_words) for doc_id, text in corpus()
    }
    component_ids = find_connected_components(
        shingle_sets, links(shingle_sets, similarity.percent)
    )
    result_df = jaccard.similarity_components(documents(spark, corpus()), similarity)
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    )


def test_skewed_groups_are_salted_when_broadcast_is_disabled(
    spark, small_shards, low_skew_limit, no_broadcast
):
    rng = random.Random(6)
    original = generate_text(rng, 150)
    texts = [
        *(make_near_duplicate(rng, original, rng.randint(0, 4)) for _ in range(60)),
        *(generate_text(rng, 40) for _ in range(20)),
    ]
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in enumerate(texts)}
    result_df = jaccard.similarity_components(documents(spark, list(enumerate(texts))))
    assert dict(
        collect_sorted_rows(result_df, "doc_id", "component_id")
    ) == find_connected_components(shingle_sets, links(shingle_sets, 80))


def test_similar_pairs_of_distinct_shingle_sets_are_reported_once(spark, small_shards):
    shingle_sets = {doc_id: shingles(text, 3) for doc_id, text in corpus()}
    class_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in reversed(shingle_sets.items())
        if shingle_set
    }
    pairs, membership = jaccard.similar_pairs(
        documents(spark, corpus()), Similarity(3, 80)
    )
    assert collect_sorted_rows(pairs) == sort_rows(
        links({doc_id: shingle_set for shingle_set, doc_id in class_ids.items()}, 80)
    )
    assert dict(collect_sorted_rows(membership, "doc_id", "class_id")) == {
        doc_id: class_ids.get(shingle_sets[doc_id], doc_id) for doc_id in shingle_sets
    }


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(spark):
    rng = random.Random(4)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 30)
    null_id_text = generate_text(rng, 30)
    expected_rows = [
        (2, make_near_duplicate(rng, text, 1)),
        (5, other_text),
        (5, generate_text(rng, 30)),
        (6, None),
        (7, None),
        (None, null_id_text),
    ]
    docs = documents(
        spark,
        [
            (3, text),
            (5, other_text),
            (None, other_text),
            (None, make_near_duplicate(rng, text, 1)),
            *expected_rows,
        ],
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        expected_rows
    )


def test_empty_table_has_no_components(spark):
    assert (
        collect_sorted_rows(jaccard.similarity_components(documents(spark, []))) == []
    )


def test_components_of_paths_stars_and_cycles(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(200), 200)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *[(nodes[50], leaf) for leaf in nodes[50:100]],
    ]
    edges += [rng.sample(nodes[100:], 2) for _ in range(70)]
    with ScratchSpace() as scratch:
        actual_rows = collect_sorted_rows(
            connected_components(table(spark, edges, "a BIGINT, b BIGINT"), scratch)
        )
    assert actual_rows == sort_rows(
        (node, root)
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    )
