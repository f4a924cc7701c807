import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playtally.llm.substrings import find_repeats, longest_repeats, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    split_words,
)


def reference_deduplicate_substrings(rows, window):
    def extract_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(ngram for _, text in rows for ngram in extract_ngrams(text))
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in enumerate(extract_ngrams(text))
            if counts[ngram] > 1
        ]
        duplicate_positions = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in duplicate_positions
        ]
        yield doc_id, len(split_words(text)), len(duplicate_positions), " ".join(
            remaining_words
        )


def corpus():
    rng = random.Random(1)
    passages = [generate_text(rng, length) for length in (9, 18, 34, 35, 36, 80)]
    texts = [
        f"{generate_text(rng, 5)} {passage}\n{generate_text(rng, 5)}"
        for passage in passages * 2
    ]
    # Both halves of the last text are duplicated elsewhere, but no full window is.
    parts = [generate_text(rng, 17) for _ in range(3)]
    texts += [" ".join(parts[:2]), " ".join(parts[1:]), " ".join(parts)]
    repeated_text = generate_text(rng, 40)
    long_text = generate_text(rng, 20_000)
    texts += [
        f"{repeated_text} between {repeated_text}",
        "la " * 35,
        "do " * 36,
        long_text,
        make_near_duplicate(rng, long_text, 500),
    ]
    texts += [" ".join(rng.choices("xy", k=300)) for _ in range(4)]
    duplicate_row = (900, generate_text(rng, 50))
    id_edge_cases = [
        duplicate_row,
        duplicate_row,
        (900, generate_text(rng, 50)),
        (None, passages[-1]),
        (None, generate_text(rng, 40)),
    ]
    return [*enumerate(texts + EDGE_CASE_TEXTS), *id_edge_cases]


@pytest.mark.parametrize("window", [1, 16, 35])
def test_removed_words_match_brute_force(spark, small_blocks, window):
    result = find_repeats(documents(spark, corpus()), window)
    assert collect_sorted_rows(
        result, "doc_id", "n_words", "n_removed", "kept_text"
    ) == sort_rows(reference_deduplicate_substrings(corpus(), window))


def test_removal_changes_only_texts_with_repeats(spark):
    docs = documents(
        spark, [(1, "a b c d"), (2, "x  b\nc y"), (3, " p\tq "), (4, None)]
    )
    docs = docs.withColumn("n_chars", F.length("text"))
    deduplicated = remove_repeats(docs, window=2)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated, "doc_id", "text", "n_chars", "spans") == [
        (1, "a d", 3, "mine"),
        (2, "x y", 3, "mine"),
        (3, " p\tq ", 5, "mine"),
        (4, None, None, "mine"),
    ]


def test_window_doubles_until_no_repeats_remain(spark):
    rng = random.Random(2)
    short_text = generate_text(rng, 15)
    long_text = generate_text(rng, 32)
    docs = documents(
        spark,
        enumerate(
            [short_text, short_text, long_text, long_text, generate_text(rng, 99)]
        ),
    )
    assert collect_sorted_rows(longest_repeats(docs)) == [
        (0, 8),
        (1, 8),
        (2, 32),
        (3, 32),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text_has_no_repeats(spark, rows):
    assert collect_sorted_rows(find_repeats(documents(spark, rows))) == [
        (1, 0, 0, "", [])
    ] * len(rows)
