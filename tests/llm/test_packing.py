import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from playtally.llm.encoding import TextEncoder
from playtally.llm.packing import Piece, pack_best_fit, pack_documents, unpack_pieces
from playtally.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
)


def reference_bin_loads(lengths, capacity, max_open):
    open_bins, closed_bins = [], []
    for length in lengths:
        load = max((load for load in open_bins if load + length <= capacity), default=0)
        if load:
            open_bins.remove(load)
        elif len(open_bins) == max_open:
            closed_bins.append(max(open_bins))
            open_bins.remove(closed_bins[-1])
        (closed_bins if load + length == capacity else open_bins).append(load + length)
    return closed_bins + sorted(open_bins, reverse=True)


@pytest.mark.parametrize("max_open", [1, 3, 1_000])
def test_best_fit_packing_matches_linear_search(max_open):
    lengths = random.Random(1).choices(range(1, 101), k=2_000)
    packed = pack_best_fit(
        (Piece(0, 0, 0, length, b"") for length in lengths), 100, max_open
    )
    loads = [sum(piece.length for piece in sequence) for sequence in packed]
    assert loads == reference_bin_loads(lengths, 100, max_open)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = random.Random(2)
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\xa0",
        "\x85",
        " ",
        "a",
        "é",
        "я",
        "漢",
        "'s",
        "'",
        "1",
        ".",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5_000)]
    encoded = TextEncoder(tokenizer.to_str()).encode(pa.array(texts)[1:])
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts[1:]
    ]
    assert [
        np.frombuffer(token_ids, "<u4").tolist() for token_ids in encoded
    ] == expected


def test_packing_round_trips_every_document(spark):
    rng = random.Random(3)
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text(rng, 5_000),
    ]
    texts += [generate_text(rng, rng.randint(1, 30)) for _ in range(300)]
    sequences = pack_documents(
        documents(spark, enumerate(texts)), path, capacity=64, max_open=16
    )
    pieces = unpack_pieces(sequences).collect()

    token_ids = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        assert piece.start == len(token_ids[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 64
        )
        token_ids[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert token_ids == {
        doc_id: [*encoding.ids, 0] for doc_id, encoding in enumerate(encodings)
    }

    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 64 and sum(
        sequence_lengths.values()
    ) > 0.95 * 64 * len(sequence_lengths)


@pytest.mark.parametrize("rows", [[], [(None, None), (7, ""), (7, "")]])
def test_packs_rows_with_missing_text_or_id(spark, rows):
    pieces = unpack_pieces(
        pack_documents(
            documents(spark, rows), resolve_tokenizer_path(PACKING_TOKENIZER)
        )
    )
    assert collect_sorted_rows(pieces, "doc_id", "length") == [
        (doc_id, 1) for doc_id, _ in reversed(rows)
    ]
