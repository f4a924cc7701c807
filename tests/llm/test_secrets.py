"""All credentials in this file are fake test values."""

import random
import re

import pytest

from playtally.llm.secrets import BASE_RULES, Rule, SecretLedger
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    collect_sorted_rows,
    table,
)
from tests.support import stopped_while_writing

HEX = "0123456789abcdef"
ACCESS = "AKIAMADEUPFORTESTS"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
HISTORY_SCHEMA = "path STRING, version INT, text STRING"


def reference_find_secrets(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def spans(scanned, *key_columns):
    rows = collect_sorted_rows(scanned, *key_columns, "findings")
    return sort_rows(
        (*key, [(finding.kind, finding.start, finding.end) for finding in findings])
        for *key, findings in rows
    )


@pytest.mark.parametrize("lookups", ["broadcast", "shuffled"])
def test_spans_match_brute_force(request, spark, tmp_path, low_skew_limit, lookups):
    if lookups == "shuffled":
        request.getfixturevalue("no_broadcast")
    rng = random.Random(1)
    parts = ["token", "API_KEY", "PassWd", "ſecret", " ", "=", ": ", '"', "😀", "\n"]
    parts += [HEX, HEX[1:], ACCESS, ACCESS[:-1]]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        f"token: secret = {HEX}",
        f"é {HEX}" * 5_000,
        *[f"token={HEX}"] * 40,
    ]
    rows = [*enumerate(texts), (None, HEX), (None, HEX)]
    scanned = SecretLedger(spark, str(tmp_path), BASE_RULES).scan(
        documents(spark, rows)
    )
    assert spans(scanned, "doc_id") == sort_rows(
        (doc_id, reference_find_secrets(text)) for doc_id, text in rows
    )


def test_incremental_update_scans_only_new_blob_rule_pairs(spark, tmp_path):
    history = [("a.env", 1, HEX), ("a.env", 2, "cleaned"), ("copy.env", 1, HEX)]
    ledger = SecretLedger(spark, f"{tmp_path}/ledger", BASE_RULES)
    with stopped_while_writing("ledger"):
        ledger.update(table(spark, history, HISTORY_SCHEMA))
    assert ledger.update(table(spark, history, HISTORY_SCHEMA)) == 2 * 3

    extended_history = table(
        spark, [*history, ("a.env", 3, HEX), ("b.env", 1, ACCESS)], HISTORY_SCHEMA
    )
    assert ledger.update(extended_history) == 1 * 3
    new_rule_ledger = SecretLedger(
        spark, f"{tmp_path}/ledger", [*BASE_RULES[:2], Rule("hex", "[0-9]{10}")]
    )
    assert new_rule_ledger.update(extended_history) == 3 * 1
    assert spans(new_rule_ledger.scan(extended_history), "path", "version") == [
        ("a.env", 1, [("hex", 0, 10)]),
        ("a.env", 2, []),
        ("a.env", 3, [("hex", 0, 10)]),
        ("b.env", 1, [("access", 0, 18)]),
        ("copy.env", 1, [("hex", 0, 10)]),
    ]
    assert new_rule_ledger.table.latest_number() == 2


def test_redaction_masks_each_merged_span_once(spark, tmp_path):
    expected_by_input = {
        f'😀 token = "{HEX}" é {ACCESS}': '😀 token = "[SECRET]" é [SECRET]',
        f"\ufeff{HEX}\ufeff" * 20_000: "\ufeff[SECRET]\ufeff" * 20_000,
        f"secret:x{HEX}x{HEX}x!": "secret:[SECRET]!",
        f"ghp_{'x' * 36} xoxb-made-up-token eyJmade.eyJup.token": "[SECRET] [SECRET] [SECRET]",
        "ftp://user:madeup@example.com:21/": "ftp://user:[SECRET]@example.com:21/",
        "-----BEGIN PRIVATE KEY-----\nMadeUp==\n-----END PRIVATE KEY-----\n": "[SECRET]\n",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs = documents(spark, enumerate(expected_by_input))
    redacted = SecretLedger(spark, str(tmp_path)).redact(docs)
    assert redacted.dtypes == docs.dtypes
    assert collect_sorted_rows(redacted, "doc_id", "text") == sort_rows(
        enumerate(expected_by_input.values())
    )


def test_empty_input_returns_no_findings(spark, tmp_path):
    assert (
        collect_sorted_rows(
            SecretLedger(spark, str(tmp_path)).scan(documents(spark, []))
        )
        == []
    )
