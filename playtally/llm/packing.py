"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each input partition is processed as a stream with a bounded number of open sequences. A piece is
assigned to the open sequence where it leaves the least free space. If it fits in none, a new one is
opened, closing the fullest first if the limit is reached (Csirik and Johnson, "Bounded space on-line
bin packing: best is better than first", 2001). No shuffle is needed, and a task only keeps its open
sequences in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, batched, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playtally.llm.batches import MAX_SLICE_BYTES, rows_to_batch, split_batches_by_size
from playtally.llm.documents import text_or_empty
from playtally.llm.encoding import TOKEN_ID_DTYPE, TextEncoder

ID_BYTES = TOKEN_ID_DTYPE.itemsize
_SEQUENCE_BITS = 33

_PIECE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "offset": pa.int64(),
    }
)
_SEQUENCES_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)


class Piece(NamedTuple):
    """A whole document, or one chunk of a document that exceeds the sequence capacity."""

    doc_id: int | None
    number: int
    start: int
    length: int
    ids: bytes


class _OpenSequences:
    """Open sequences indexed by free space. Bit n of `_free_spaces` is set if any has exactly n tokens free."""

    def __init__(self) -> None:
        self.count = 0
        self._free_spaces = 0
        self._by_free_space: dict[int, list[list[Piece]]] = {}

    def put(self, sequence: list[Piece], free_space: int) -> None:
        self._by_free_space.setdefault(free_space, []).append(sequence)
        self._free_spaces |= 1 << free_space
        self.count += 1

    def take_fullest(self, with_room_for: int = 0) -> tuple[list[Piece], int] | None:
        """Pop the fullest sequence with enough room and return it with its free space, or None if there is none."""
        eligible_mask = self._free_spaces >> with_room_for
        if not eligible_mask:
            return None
        free_space = with_room_for + (eligible_mask & -eligible_mask).bit_length() - 1
        sequence = self._by_free_space[free_space].pop()
        if not self._by_free_space[free_space]:
            self._free_spaces ^= 1 << free_space
        self.count -= 1
        return sequence, free_space


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, max_open: int
) -> Iterator[list[Piece]]:
    """Pack a stream of pieces, yielding each sequence as soon as it is closed."""
    open_sequences = _OpenSequences()
    for piece in pieces:
        best_fit = open_sequences.take_fullest(with_room_for=piece.length)
        if best_fit is None and open_sequences.count == max_open:
            yield open_sequences.take_fullest()[0]
        sequence, free_space = best_fit or ([], capacity)
        sequence.append(piece)
        if free_space == piece.length:
            yield sequence
        else:
            open_sequences.put(sequence, free_space - piece.length)
    while open_sequences.count:
        yield open_sequences.take_fullest()[0]


def _pieces(doc_id: int | None, token_ids: bytes, capacity: int) -> Iterator[Piece]:
    """Split a document into pieces aligned to its end, so only the first can be shorter than `capacity`."""
    n_tokens = len(token_ids) // ID_BYTES
    boundaries = [0, *reversed(range(n_tokens, 0, -capacity))]
    for index, (start, end) in enumerate(pairwise(boundaries)):
        yield Piece(
            doc_id,
            index,
            start,
            end - start,
            token_ids[start * ID_BYTES : end * ID_BYTES],
        )


def _sequence_row(sequence_id: int, pieces: list[Piece]) -> tuple:
    offsets = list(accumulate((piece.length for piece in pieces), initial=0))
    layout = [
        (piece.doc_id, piece.number, piece.start, piece.length, offset)
        for piece, offset in zip(pieces, offsets)
    ]
    return sequence_id, offsets[-1], b"".join(piece.ids for piece in pieces), layout


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2_048,
    max_open: int = 1_024,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens.

    Returns one row per sequence with sequence_id, n_tokens, token_ids and pieces. `token_ids` holds
    little-endian uint32 values. Each entry in `pieces` has a doc_id, its index `piece`, its `start`
    in the document, its `length`, and its `offset` in the sequence. `tokenizer_path` is a
    `tokenizers` file on the driver.

    `eos_token_id` is appended to every document, so a null or empty text takes one token. Only
    documents longer than `capacity` are split, and rows are not deduplicated. The result depends on
    row order within each partition; ties between equally full sequences go to the most recently used.
    """
    if capacity < 1 or max_open < 1:
        raise ValueError(
            "The capacity and the number of open sequences must be positive"
        )
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eos_bytes = np.array([eos_token_id], TOKEN_ID_DTYPE).tobytes()
    sequences_per_batch = max(1, MAX_SLICE_BYTES // (capacity * ID_BYTES))

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = None
        for batch in split_batches_by_size(batches):
            encoder = encoder or TextEncoder(tokenizer_json.value)
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
            ):
                yield from _pieces(doc_id, token_ids + eos_bytes, capacity)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        sequences = enumerate(
            pack_best_fit(iter_pieces(batches), capacity, max_open), first_id
        )
        for sequence_batch in batched(sequences, sequences_per_batch):
            yield rows_to_batch(
                [_sequence_row(*sequence) for sequence in sequence_batch],
                _SEQUENCES_SCHEMA,
            )

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCES_SCHEMA)
    )


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with sequence_id, the piece fields, and its slice of token_ids."""
    pieces = sequences.select("sequence_id", F.inline("pieces"), "token_ids")
    first_byte = (F.col("offset") * ID_BYTES + 1).cast("int")
    n_bytes = (F.col("length") * ID_BYTES).cast("int")
    return pieces.withColumn("token_ids", F.substring("token_ids", first_byte, n_bytes))
