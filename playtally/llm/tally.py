"""Compute the corpus-wide frequency of each window's fingerprint.

Documents are serialized into blocks. Each block pre-aggregates its fingerprints and hash-partitions
them, with their counts, into buckets as packed arrays (count requests). Each bucket sums the counts
and returns the totals in request order, so window positions are never shuffled. The shuffle costs
about five bytes per window, plus one row per (block, bucket) pair; that row overhead dominates above
roughly a terabyte of text. Pre-aggregation limits skew: even a hot fingerprint reaches its bucket
only once per block. Blocks are materialized first, so a retried task emits identical requests.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from playtally.llm.batches import (
    rows_to_batch,
    split_batches_by_size,
    flatten_bytes,
    ranges,
)
from playtally.llm.documents import get_shuffle_partitions
from playtally.storage.scratch import ScratchSpace

BLOCK_BYTES = 4 * 2**20
TEXT_BYTES_PER_BUCKET = 12 * 2**20

FinalizeFn = Callable[[np.ndarray], pa.Table]
FingerprintFn = Callable[[pa.RecordBatch], tuple[np.ndarray, FinalizeFn]]

_COUNT = np.dtype("<u4")
_BLOCKS = pa.schema({"text_bytes": pa.int64(), "rows": pa.binary()})
_QUESTIONS = pa.schema(
    {
        "bucket": pa.int32(),
        "block": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
_ANSWERS = pa.schema({"bucket": pa.int32(), "block": pa.int64(), "totals": pa.binary()})
# Blocks are large and already compressed, so skip compression and check the page size after every row.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(16 * 2**20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def _serialize(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _deserialize(block: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        block.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _is_run_start(rows: np.ndarray) -> np.ndarray:
    """Return a mask of the matrix rows that start a run of equal rows."""
    is_start = np.zeros(len(rows), bool)
    is_start[:1] = True
    for column in rows.T:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def _sorted_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable row sort order of a uint32 matrix and the `_is_run_start` mask of the sorted rows."""
    # Scalars sort fastest, so pack each row's first value and its index into a single uint64.
    sort_keys = np.sort(
        keys[:, 0].astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    prefixes = sort_keys >> 32
    order = (sort_keys & 0xFFFFFFFF).view(np.int64)
    rows = keys.take(order, axis=0)

    # Distinct fingerprints rarely share a prefix. Only those collisions need a full lexicographic sort.
    collisions = np.unique(
        prefixes[1:][_is_run_start(rows)[1:] & (prefixes[1:] == prefixes[:-1])]
    )
    collision_idx = ranges(
        np.searchsorted(prefixes, collisions),
        np.searchsorted(prefixes, collisions, "right"),
    )
    sorted_idx = collision_idx[np.lexsort(rows[collision_idx].T[::-1])]
    order[collision_idx], rows[collision_idx] = order[sorted_idx], rows[sorted_idx]
    return order, _is_run_start(rows)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a uint32 matrix in first-occurrence order, and the inverse indices.

    This order keeps the windows of a duplicated passage adjacent, so their equal counts compress well.
    """
    order, is_first = _sorted_runs(keys)
    duplicate_idx = np.flatnonzero(~is_first)
    first_idx = np.arange(len(keys))
    # Every row before a duplicate is either another duplicate or the start of a run.
    run_ids = duplicate_idx - np.arange(1, len(duplicate_idx) + 1)
    first_idx[order[duplicate_idx]] = order[is_first][run_ids]
    is_new = first_idx == np.arange(len(keys))
    return (
        keys.compress(is_new, axis=0),
        (np.cumsum(is_new, dtype=np.int32) - 1)[first_idx],
    )


def _pack_binaries(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack the rows of `values` into a binary array, starting a new element at each index in `starts`."""
    offsets = np.append(starts, len(values)) * values[:1].nbytes
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, *map(pa.py_buffer, (offsets, values.ravel()))],
    )


def _unpack_binaries(binaries: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into a flat uint32 array and the start index of each binary element."""
    data, offsets = flatten_bytes(binaries.combine_chunks())
    return data.view(_COUNT), offsets[:-1] // _COUNT.itemsize


class _FingerprintRouting:
    """Routes a block's distinct fingerprints to buckets by their first 32 bits and maps totals back to windows."""

    def __init__(self, fingerprints: np.ndarray, buckets: int) -> None:
        self._distinct, self._places = _distinct(
            np.ascontiguousarray(fingerprints).view(_COUNT)
        )
        self._buckets = (self._distinct[:, 0] % buckets).astype(
            np.min_scalar_type(buckets)
        )
        self._order = np.argsort(self._buckets, kind="stable")

    def questions(self, block: int) -> pa.RecordBatch:
        buckets, starts = np.unique(self._buckets[self._order], return_index=True)
        keys = self._distinct[self._order, 1:]
        counts = np.bincount(self._places).astype(_COUNT)[self._order]
        columns = [
            buckets,
            np.full(len(buckets), block),
            _pack_binaries(keys, starts),
            _pack_binaries(counts, starts),
        ]
        return pa.record_batch(columns, schema=_QUESTIONS)

    def per_window(self, responses: pa.Table) -> np.ndarray:
        totals = np.empty(len(self._order), _COUNT)
        totals[self._order] = _unpack_binaries(responses.sort_by("bucket")["totals"])[0]
        return totals[self._places]


def _sum_bucket_counts(questions: pa.Table) -> pa.Table:
    (counts, starts), (keys, _) = _unpack_binaries(
        questions["counts"]
    ), _unpack_binaries(questions["keys"])
    _, inverse = _distinct(keys.reshape(len(counts), -1))
    totals = np.minimum(
        np.bincount(inverse, weights=counts), np.iinfo(_COUNT).max
    ).astype(_COUNT)[inverse]
    return pa.table(
        [questions["bucket"], questions["block"], _pack_binaries(totals, starts)],
        schema=_ANSWERS,
    )


def with_corpus_counts(
    rows: DataFrame,
    fingerprint_fn: FingerprintFn,
    schema: StructType,
    scratch: ScratchSpace,
) -> DataFrame:
    """Count fingerprints across all rows, finalize each block with its counts, and materialize to `scratch`.

    `rows` must have a `text` column. `fingerprint_fn` takes a block of rows and returns a matrix with one
    or two 64-bit lanes per window, plus a callback that maps those windows' counts to rows of `schema`.

    With two lanes, counts are exact barring a 96-bit hash collision within a bucket. With one lane, about
    1 in 2,000 counts is overestimated. Counts are never underestimated, and equal windows get equal counts.
    """
    block_bytes = BLOCK_BYTES

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_size(batches, block_bytes):
            yield rows_to_batch(
                [(pc.sum(pc.binary_length(block["text"])).as_py(), _serialize(block))],
                _BLOCKS,
            )

    blocks = rows.mapInArrow(serialize_blocks, from_arrow_schema(_BLOCKS)).withColumn(
        "block", F.monotonically_increasing_id()
    )
    blocks = scratch.materialize(blocks, "blocks", _BLOCK_FILE_OPTIONS)
    num_partitions = get_shuffle_partitions(rows)
    text_bytes = blocks.agg(F.sum("text_bytes")).first()[0] or 1
    num_buckets = num_partitions * math.ceil(
        text_bytes / TEXT_BYTES_PER_BUCKET / num_partitions
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, serialized in zip(batch["block"].to_pylist(), batch["rows"]):
                yield _FingerprintRouting(
                    fingerprint_fn(_deserialize(serialized))[0], num_buckets
                ).questions(block_id)

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        fingerprints, finalize_fn = fingerprint_fn(_deserialize(block["rows"][0]))
        return finalize_fn(
            _FingerprintRouting(fingerprints, num_buckets).per_window(responses)
        )

    requests = blocks.mapInArrow(
        build_requests, from_arrow_schema(_QUESTIONS)
    ).repartitionById(num_partitions, "bucket")
    responses = requests.groupBy("bucket").applyInArrow(
        _sum_bucket_counts, from_arrow_schema(_ANSWERS)
    )
    result = (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(finalize_block, schema)
    )
    result = scratch.materialize(result, "counted")
    scratch.release(blocks)
    return result
