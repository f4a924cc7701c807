"""Test the built-in queries on the sample tables against SQL or plain Python reference implementations."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playtally.llm import queries
from playtally.plans.catalog import get_reference_sql
from tests.llm import test_secrets
from tests.llm.corpus import sort_rows, collect_sorted_rows
from tests.support import assert_matches_sql


@pytest.fixture
def run(typical):
    return lambda query: query(typical.spark, typical.location)


@pytest.fixture
def read(typical):
    return lambda name: pd.read_parquet(f"{typical.location}/{name}.parquet")


@pytest.fixture
def texts(read):
    return read("documents").set_index("doc_id").text.to_dict()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_substrings,
        queries.archived_pages,
        queries.near_duplicate_groups,
    ],
)
def test_query_matches_reference_sql(run, typical, query):
    assert_matches_sql(run(query), typical.location, get_reference_sql(query))


def test_secret_findings(run, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = test_secrets.reference_find_secrets(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)),
            )
        )
    assert collect_sorted_rows(run(queries.secret_findings).drop("spans")) == sort_rows(
        expected
    )


def test_document_languages(run, read):
    predicted = run(queries.document_languages).toPandas().merge(read("documents"))
    assert predicted.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predicted.doc_id
    ]
    assert (predicted.lang_pred == predicted.lang)[predicted.held_out].mean() > 0.98


def test_packed_pieces(run, texts):
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = run(queries.packed_pieces).toPandas()
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    assert (
        pieces.length.sum()
        == sum(map(len, token_ids.values()))
        > 0.98 * 2_048 * pieces.sequence_id.nunique()
    )


def test_document_token_counts(run, texts):
    model = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    counts = zip(texts.items(), map(len, model.encode(list(texts.values()))))
    expected = [
        (doc_id, len(text.encode()), count, count > 4_096)
        for (doc_id, text), count in counts
    ]
    assert collect_sorted_rows(run(queries.document_token_counts)) == sort_rows(
        expected
    )


def test_nearest_embeddings(large):
    embeddings = (
        pd.read_parquet(f"{large.location}/embeddings.parquet")
        .set_index("vec_id")
        .embedding
    )
    vectors = np.stack(embeddings).astype(float)
    expected = set()
    for query_id in embeddings.index[embeddings.index % 100 == 0]:
        distances = pd.Series(
            np.linalg.norm(vectors - embeddings[query_id], axis=1), embeddings.index
        ).drop(query_id)
        expected |= {(query_id, vec_id) for vec_id in distances.nsmallest(10).index}
    actual = collect_sorted_rows(
        queries.nearest_embeddings(large.spark, large.location), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)
