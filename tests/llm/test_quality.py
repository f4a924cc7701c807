import math
import random
import re
from collections import Counter

import pytest

from playtally.llm.quality import (
    RiskPolicy,
    Rule,
    assess_quality,
    calibrate,
    filter_by_quality,
    measure,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
    split_words,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"
SYMBOLS_ONLY_POLICY = RiskPolicy(
    max_false_rejection=0.1, rules=[Rule("symbols", "n_symbols", "n_words", (0.5, 0.1))]
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or n_repeat_words > 0.3 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_labelled_corpus(spark, groups):
    """Build 40-word documents and their labels from (lang, symbol count, quality, document count) groups."""
    rng = random.Random(1)
    cases = [group[:3] for group in groups for _ in range(group[3])]
    rows = [
        (doc_id, generate_text(rng, 40) + "#" * n_symbols, lang)
        for doc_id, (lang, n_symbols, _) in enumerate(cases)
    ]
    labels = [(doc_id, quality) for doc_id, (_, _, quality) in enumerate(cases)]
    return documents(spark, rows, ", lang STRING"), table(spark, labels, LABELS_SCHEMA)


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(2)
    phrase = generate_text(rng, 12)
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        generate_text(rng, 19),
        generate_text(rng, 20),
        "x\n \nx\n \nx \nx\r\n<#>\n<#>",
    ]
    texts += [
        f"{phrase} {generate_text(rng, gap_words)} {phrase}" for gap_words in (55, 56)
    ] + [f"{long_text}\n{long_text[:9_000]}"]
    texts += [
        "".join(rng.choices(["a ", "b\n"], k=rng.randint(5, 60))) for _ in range(50)
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)] + [
        (None, "a b", "en")
    ] * 2
    result = assess_quality(
        documents(spark, rows, ", lang STRING"), table(spark, [], LABELS_SCHEMA)
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    expected = [
        (
            doc_id,
            *reference_quality_metrics(text),
            not reference_quality_metrics(text)[-1],
        )
        for doc_id, text, _ in rows
    ]
    assert collect_sorted_rows(result, "doc_id", *metric_columns) == sort_rows(expected)


def test_calibration_selects_best_cutoff_within_risk_bound_per_stratum(spark):
    plain = [
        ("plain", 0, 1, 99),
        ("plain", 30, 1, 1),
        ("plain", 8, 0, 20),
        ("plain", 8, None, 50),
    ]
    # The strict cutoff would make the fewest errors here, but it rejects too many good documents.
    mixed = [(None, 0, 1, 92), (None, 8, 1, 8), (None, 8, 0, 30), (None, 30, 0, 5)]
    # Zero false rejections in 40 samples is significant for one test, but not after multiple-testing correction.
    scarce = [("scarce", 0, 1, 40), ("scarce", 30, 0, 20)]
    docs, labels = make_labelled_corpus(spark, plain + mixed + scarce)
    calibration = {
        row.stratum.value: row
        for row in calibrate(measure(docs), labels, SYMBOLS_ONLY_POLICY).collect()
    }
    assert {stratum: row.cutoffs.symbols for stratum, row in calibration.items()} == {
        "plain": 0.1,
        None: 0.5,
    }
    assert (calibration["plain"].n_good, calibration["plain"].good_rejected) == (100, 1)
    expected_p_value = sum(
        math.comb(100, rejected) * 0.1**rejected * 0.9 ** (100 - rejected)
        for rejected in (0, 1)
    )
    assert calibration["plain"].p_value == pytest.approx(expected_p_value)


def test_calibration_counts_duplicate_texts_once(spark):
    text = generate_text(random.Random(3), 40)
    docs = documents(
        spark, [(doc_id, text, "en") for doc_id in range(200)], ", lang STRING"
    )
    labels = table(spark, [(doc_id, 1) for doc_id in range(200)], LABELS_SCHEMA)
    assert calibrate(measure(docs), labels, SYMBOLS_ONLY_POLICY).isEmpty()


def test_filter_drops_only_low_quality_documents_including_unlabelled(spark):
    groups = [
        ("en", 0, 1, 100),
        ("en", 8, 0, 5),
        ("en", 9, None, 5),
        ("en", 4, None, 5),
        ("new", 9, None, 5),
    ]
    docs, labels = make_labelled_corpus(spark, groups)
    filtered = filter_by_quality(docs, labels, SYMBOLS_ONLY_POLICY)
    assert collect_sorted_rows(filtered) == collect_sorted_rows(
        docs.filter("doc_id NOT BETWEEN 100 AND 109")
    )


def test_empty_input_returns_no_assessments(spark):
    assert collect_sorted_rows(assess_quality(*make_labelled_corpus(spark, []))) == []
