import random

import pytest
from sentencepiece import SentencePieceProcessor

from playtally.llm.queries import COUNTING_TOKENIZER, resolve_tokenizer_path
from playtally.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    ("chunk_chars", "overlap_chars"), [(2, 1), (50, 6), (16_384, 32)]
)
def test_chunked_token_counts_match_full_text_counts(spark, chunk_chars, overlap_chars):
    rng = random.Random(1)
    path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    parts = [" ", "    ", "\n", "the", "ing", "=", "😀", "\U0010fffd", "漢"]
    parts += ["\N{LOWER ONE EIGHTH BLOCK}", "<s>", "12"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 4_000),
        *("".join(rng.choices(parts, k=60)) for _ in range(30)),
    ]
    # Runs of one character have no stable token boundary, so their tokens depend on where encoding starts.
    texts += [
        "=" * 1_001,
        f"{generate_text(rng, 40)}{' ' * 333}{generate_text(rng, 40)}{'a' * 777}",
    ]
    rows = [*enumerate(texts), (0, texts[-1]), (0, texts[-1]), (None, texts[-2])]
    model = SentencePieceProcessor(model_file=path)
    expected = [
        (doc_id, len((text or "").encode()), len(model.encode(text or "")))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        count_tokens(documents(spark, rows), path, chunk_chars, overlap_chars)
    ) == sort_rows(expected)


def test_empty_input_returns_no_counts(spark):
    assert (
        collect_sorted_rows(
            count_tokens(
                documents(spark, []), resolve_tokenizer_path(COUNTING_TOKENIZER)
            )
        )
        == []
    )
