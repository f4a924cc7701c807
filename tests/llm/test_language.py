import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from playtally.llm import language
from playtally.llm.language import identify_languages, train_language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
)

ALPHABETS = {"north": "aeiknrstä", "south": "aeilnoprsñ"}


def make_labelled_examples(seed, count):
    rng = random.Random(seed)
    return [
        (generate_text(rng, 30, ALPHABETS[lang]), lang)
        for lang in list(ALPHABETS) * count
    ]


def make_labelled_df(spark, examples):
    return documents(
        spark,
        [(doc_id, *example) for doc_id, example in enumerate(examples)],
        ", lang STRING",
    )


def contexts(text, order):
    """Return each byte paired with its preceding contexts, longest first."""
    data = b"\xff" * order + (text or "").encode()
    return [
        (data[pos], [data[start:pos] for start in range(pos - order, pos + 1)])
        for pos in range(order, len(data))
    ]


def code_length(text, training_texts, order):
    context_counts = defaultdict(Counter)
    for byte, byte_contexts in (
        pair for example in training_texts for pair in contexts(example, order)
    ):
        for context in byte_contexts:
            context_counts[context][byte] += 1
    bits = 0
    for byte, byte_contexts in contexts(text, order):
        excluded = set()
        for counts in filter(None, map(context_counts.get, byte_contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_coder(spark):
    training = [
        *make_labelled_examples(1, 20),
        ("a", "north"),
        ("a", "north"),
        (None, "south"),
        ("ignored", None),
        ("", "silent"),
    ]
    model = train_language_model(make_labelled_df(spark, training), order=3)
    texts = [*EDGE_CASE_TEXTS, training[0][0], generate_text(random.Random(2), 5_000)]
    for row in identify_languages(documents(spark, enumerate(texts)), model).collect():
        examples = {
            lang: [text for text, label in training if label == lang]
            for lang in ALPHABETS
        }
        assert row.bits == pytest.approx(
            {
                lang: code_length(texts[row.doc_id], examples[lang], 3)
                for lang in examples
            }
        )


def test_rare_languages_do_not_affect_other_language_counts(spark):
    # The rare language labels are synthetic.
    text = generate_text(random.Random(1), 1_500)
    rare_examples = [("x", f"stray{i}") for i in range(500)]
    model = train_language_model(
        make_labelled_df(spark, [(text, "north"), *rare_examples])
    )
    row = identify_languages(documents(spark, [(0, text)]), model).first()
    assert row.bits["north"] == pytest.approx(code_length(text, [text], 4))


def test_model_above_broadcast_limit_matches_reference_coder(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_BROADCAST_NODES", 0)
    monkeypatch.setattr(language, "BLOCK_CELLS", 40)
    monkeypatch.delattr(language.LanguageModel, "nodes")
    training = [*make_labelled_examples(1, 20), ("same", "b"), ("same", "a")]
    texts = [
        "same",
        *EDGE_CASE_TEXTS,
        training[0][0],
        generate_text(random.Random(2), 500),
        None,
    ]
    docs = documents(spark, [*enumerate(texts), (0, "same"), (None, "same")])
    rows = identify_languages(
        docs, train_language_model(make_labelled_df(spark, training))
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter([*range(len(texts)), 0, None])
    assert {row.lang_pred for row in rows if not row.doc_id} == {"a"}
    examples = {
        lang: [text for text, label in training if label == lang]
        for _, lang in training
    }
    for row in rows:
        expected = {
            lang: code_length(texts[row.doc_id or 0], examples[lang], 4)
            for lang in examples
        }
        assert row.bits == pytest.approx(expected, rel=1e-12)


def test_pruned_model_stays_normalized_and_classifies_held_out_texts(spark):
    model = train_language_model(
        make_labelled_df(spark, make_labelled_examples(1, 100)), max_nodes=600
    )
    assert 300 < len(model.nodes) <= 600
    for context in (b"\xff" * 4, b"an a", b"??? ", b"????"):
        bits = model.tree("north").code_lengths(
            (int.from_bytes(context) << 8) + np.arange(256)
        )
        assert np.exp2(-bits).sum() == pytest.approx(1)

    held_out = [
        *make_labelled_examples(2, 50),
        (None, "und"),
        ("", "und"),
        ("12 + 3 😀", "und"),
    ]
    for row in identify_languages(make_labelled_df(spark, held_out), model).collect():
        assert row.lang_pred == held_out[row.doc_id][1]
        assert row.score == 0 if row.lang_pred == "und" else 0.99 < row.score <= 1


def test_breaks_ties_alphabetically(spark):
    docs = make_labelled_df(spark, [("same", "b"), ("same", "a")])
    assert (
        collect_sorted_rows(
            identify_languages(docs, train_language_model(docs)), "lang_pred", "score"
        )
        == [("a", 0.5)] * 2
    )


def test_predicts_undetermined_without_training_data(spark):
    model = train_language_model(make_labelled_df(spark, []))
    assert (
        collect_sorted_rows(
            identify_languages(documents(spark, [(None, "text")] * 2), model)
        )
        == [(None, "und", 0.0, {})] * 2
    )
    assert (
        collect_sorted_rows(identify_languages(make_labelled_df(spark, []), model))
        == []
    )
