"""Count tokens exactly, encoding long documents as overlapping chunks across executors.

A boundary between two characters is *stable* if no vocabulary piece contains that bigram. No token
can span such a boundary, so the text on each side is tokenized independently. Adjacent chunks are
merged at a stable boundary that both encodings share within their overlap (the merge point). If there
is none, the span between the nearest merge points is re-chunked with a larger overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from playtally.llm.batches import rows_to_batch, split_batches_by_size, slices_by_size
from playtally.llm.documents import text_or_empty
from playtally.operators.frames import union_frames
from playtally.storage.scratch import ScratchSpace

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
WIDENING_FACTOR = 8

# Offsets are in characters from the start of the document. Each chunk counts the tokens between its
# merge point in [`start`, `head_end`] and its merge point in [`end`, `tail_end`].
_POSITION_FIELDS = [
    (name, pa.int64()) for name in ("doc_no", "stretch", "start", "end")
]
_CHUNKS_SCHEMA = pa.schema(
    [
        *_POSITION_FIELDS,
        ("head_end", pa.int64()),
        ("tail_end", pa.int64()),
        ("text", pa.string()),
    ]
)
_TOKENS_BEFORE_OFFSET_TYPE = pa.map_(pa.int64(), pa.int64())
_ENCODED_CHUNKS_SCHEMA = pa.schema(
    [
        *_POSITION_FIELDS,
        ("head", _TOKENS_BEFORE_OFFSET_TYPE),
        ("tail", _TOKENS_BEFORE_OFFSET_TYPE),
    ]
)


class _Encoder:
    """SentencePiece model wrapper that maps tokens to character offsets."""

    def __init__(self, model_bytes: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=model_bytes)

    def require_lossless(self) -> None:
        """Check that the model round-trips text exactly, which offsets and boundary stability depend on."""
        sample = " A  \N{LATIN SMALL LIGATURE FI}\t\n\U0010fffd "
        if self.model.decode(self.model.encode(sample)) != sample:
            raise ValueError(
                "The SentencePiece model must have byte fallback and must not normalize text"
            )

    def counts(self, texts: list[str]) -> list[int]:
        """Return the token count of each text."""
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)]

    @cached_property
    def _pieces(self) -> list[str]:
        return self.model.id_to_piece(list(range(self.model.vocab_size())))

    @cached_property
    def _widths(self) -> np.ndarray:
        """Character length of each token. With byte fallback, only a character's leading byte counts."""
        return np.array(
            [
                (
                    int(piece[1:-1], 16) & 0xC0 != 0x80
                    if self.model.is_byte(token_id)
                    else len(piece)
                )
                for token_id, piece in enumerate(self._pieces)
            ]
        )

    @cached_property
    def _pairs_within_pieces(self) -> set[str]:
        text_pieces = (
            piece
            for token_id, piece in enumerate(self._pieces)
            if not self.model.is_byte(token_id)
        )
        return {
            piece[i : i + 2] for piece in text_pieces for i in range(len(piece) - 1)
        }

    def stable_boundaries(
        self, text: str, base_offset: int, *regions: range
    ) -> list[dict[int, int]]:
        """Encode `text`, located at `base_offset`, and map each region's stable boundaries to preceding token counts."""
        token_ends = np.cumsum(self._widths[self.model.encode(text)])
        # Align offsets to the end of the text to ignore the dummy prefix space the model may add.
        token_ends += base_offset + len(text) - token_ends[-1]
        escaped_text = text.replace(" ", SPACE_MARK)

        def find_boundaries(region: range) -> Iterator[tuple[int, int]]:
            for offset, token_count in zip(
                region, np.searchsorted(token_ends, region, side="right").tolist()
            ):
                bigram = escaped_text[
                    offset - base_offset - 1 : offset - base_offset + 1
                ]
                if offset == 0:
                    yield 0, 0
                elif (
                    token_ends[token_count - 1] == offset
                    and bigram not in self._pairs_within_pieces
                ):
                    yield offset, token_count

        return [dict(find_boundaries(region)) for region in regions]


def _split_into_chunks(
    docs: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split the spans in `stretches` into overlapping chunks, with one extra character of context on each side."""

    def split_span(
        doc_no: int, text: str, span_start: int, span_end: int
    ) -> Iterator[tuple]:
        for start in range(span_start, span_end, chunk_chars):
            end = min(start + chunk_chars, span_end)
            head_end = min(start + overlap_chars, span_end)
            tail_end = min(end + overlap_chars, span_end)
            yield doc_no, span_start, start, end, head_end, tail_end, text[
                max(start - 1, 0) : tail_end + 1
            ]

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            spans = [
                (doc["doc_no"], doc["text"], *bounds)
                for doc in batch.to_pylist()
                for bounds in doc["stretches"]
            ]
            yield rows_to_batch(
                [chunk for span in spans for chunk in split_span(*span)], _CHUNKS_SCHEMA
            )

    return docs.select("doc_no", "text", "stretches").mapInArrow(
        chunk_partition, from_arrow_schema(_CHUNKS_SCHEMA)
    )


def _encode_chunks(chunks: DataFrame, broadcast_model: Broadcast) -> DataFrame:
    """Repartition and encode the chunks, returning the stable boundaries in the `head` and `tail` of each."""

    def encode_chunk(
        encoder: _Encoder, doc_no, stretch, start, end, head_end, tail_end, text
    ) -> tuple:
        regions = range(start, head_end + 1), range(end, tail_end + 1)
        return (
            doc_no,
            stretch,
            start,
            end,
            *encoder.stable_boundaries(text, max(start - 1, 0), *regions),
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(broadcast_model.value)
        for batch in split_batches_by_size(batches):
            yield rows_to_batch(
                [encode_chunk(encoder, **chunk) for chunk in batch.to_pylist()],
                _ENCODED_CHUNKS_SCHEMA,
            )

    return chunks.repartition("doc_no", "start").mapInArrow(
        encode_partition, from_arrow_schema(_ENCODED_CHUNKS_SCHEMA)
    )


def _merge_chunks(encoded_chunks: DataFrame) -> DataFrame:
    """Return the spans between merge points: doc_no, first, last and n_tokens (null if a merge in the span failed)."""
    chunk_window = Window.partitionBy("doc_no", "stretch").orderBy("start")
    next_head = F.coalesce(
        F.lead(F.map_keys("head")).over(chunk_window), F.array("end")
    )
    merge_points = encoded_chunks.withColumn(
        "last", F.array_min(F.array_intersect(F.map_keys("tail"), next_head))
    )
    prev_merge_point = F.max("last").over(
        chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = merge_points.withColumn(
        "first", F.coalesce(prev_merge_point, "stretch")
    ).groupBy("doc_no", "stretch", "first")
    token_count = F.try_element_at("tail", "last") - F.try_element_at("head", "first")
    return spans.agg(
        F.max("last").alias("last"),
        F.when(F.count("*") == 1, F.max(token_count)).alias("n_tokens"),
    )


def _count_in_chunks(
    docs: DataFrame, broadcast_model: Broadcast, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    with ScratchSpace() as scratch:
        docs = scratch.materialize(
            docs.withColumn("doc_no", F.monotonically_increasing_id()), "long-documents"
        )
        pending = docs.withColumn(
            "stretches", F.array(F.array(F.lit(0), F.length("text")))
        )
        results = []
        while True:
            spans = _merge_chunks(
                _encode_chunks(
                    _split_into_chunks(pending, chunk_chars, overlap_chars),
                    broadcast_model,
                )
            )
            results.append(scratch.materialize(spans, "spliced-parts"))
            failed = results[-1].where(F.isnull("n_tokens"))
            if failed.isEmpty():
                break
            failed = failed.groupBy("doc_no").agg(
                F.collect_list(F.array("first", "last")).alias("stretches")
            )
            pending = docs.join(failed, "doc_no")
            # Grow chunks with the overlap, so merge points stay ordered and at worst a span becomes one chunk.
            overlap_chars *= WIDENING_FACTOR
            chunk_chars = max(chunk_chars, WIDENING_FACTOR * overlap_chars)

        totals = (
            union_frames(results)
            .groupBy("doc_no")
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        counts = docs.join(totals, "doc_no").select("doc_id", "n_bytes", "n_tokens")
        return scratch.keep(scratch.materialize(counts, "token-counts"))


def count_tokens(
    docs: DataFrame, model_path: str, chunk_chars: int = 16_384, overlap_chars: int = 32
) -> DataFrame:
    """Return doc_id, n_bytes (UTF-8) and n_tokens per document, as if each text were encoded in one pass.

    `model_path` points to a SentencePiece model on the driver. BOS and EOS tokens are not counted, so
    null or empty text has zero tokens. Texts of up to `chunk_chars` characters are encoded whole,
    without a shuffle. Neither `chunk_chars` nor `overlap_chars` affects the counts.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("The overlap must be positive and shorter than a chunk")
    model_bytes = Path(model_path).read_bytes()
    _Encoder(model_bytes).require_lossless()
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model_bytes)

    @F.arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(broadcast_model.value)
        for texts in batches:
            counts = [
                count
                for rows in slices_by_size(texts)
                for count in encoder.counts(texts[rows].to_pylist())
            ]
            yield pa.array(counts, pa.int64())

    text = text_or_empty()
    docs = docs.select(
        "doc_id",
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        text.alias("text"),
    )
    is_long = F.length("text") > chunk_chars
    short_doc_counts = docs.where(~is_long).select(
        "doc_id", "n_bytes", count_tokens_udf("text").alias("n_tokens")
    )
    return short_doc_counts.unionByName(
        _count_in_chunks(
            docs.where(is_long), broadcast_model, chunk_chars, overlap_chars
        )
    )
