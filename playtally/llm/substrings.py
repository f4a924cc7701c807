"""Substring deduplication: find and remove repeated passages by iteratively doubling the window length.

A window can only be repeated if both of its halves are. The search therefore starts with short
windows over the whole corpus, keeps only the passages covered by repeated windows, and searches those
for windows of twice the length (Karp, Miller and Rosenberg, "Rapid identification of repeated
patterns in strings, trees and arrays", 1972). Each level scans less text than the previous one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.arrays import let
from playtally.llm.documents import (
    nest_rows,
    row_key,
    text_or_empty,
    unnest_rows,
    split_words,
)
from playtally.llm.tally import FinalizeFn, with_corpus_counts
from playtally.llm.words import Words, window_fingerprints, window_starts
from playtally.operators.frames import union_frames
from playtally.storage.scratch import ScratchSpace

# Shorter windows repeat by chance in ordinary prose, so they would prune few candidates.
MIN_WINDOW_WORDS = 8


def _narrow_to_repeated_runs(
    passages: pa.RecordBatch, length: int, min_words: int
) -> tuple[np.ndarray, FinalizeFn]:
    """Narrow passages to runs of repeated `length`-word windows that span at least `min_words` words.

    Returns the window fingerprints and a callback that builds the runs from their corpus counts.
    """
    words = Words(passages["text"])
    starts = window_starts(words.offsets, length)

    def extract_runs(counts: np.ndarray) -> pa.Table:
        repeated = starts[counts > 1]
        row_idx = np.searchsorted(words.offsets, repeated, side="right") - 1
        # Add the row index so that adjacent windows from different passages are not merged into one run.
        is_first = np.diff(repeated + row_idx, prepend=-2) > 1
        run_starts, run_ends, row_idx = (
            repeated[is_first],
            repeated[np.roll(is_first, -1)] + length,
            row_idx[is_first],
        )
        run_starts, run_ends, row_idx = (
            values[run_ends - run_starts >= min_words]
            for values in (run_starts, run_ends, row_idx)
        )
        shift = passages["start"].to_numpy()[row_idx] - words.offsets[row_idx]
        columns = [
            passages["key"].take(row_idx),
            run_starts + shift,
            run_ends + shift,
            words.joined(run_starts, run_ends),
        ]
        return pa.table(columns, schema=passages.schema)

    # Short fingerprints are sufficient for levels that only generate candidates.
    hashes = words.hashes(lanes=2 if length >= min_words else 1)
    return window_fingerprints(hashes, length).take(starts, axis=0), extract_runs


def _levels(
    docs: DataFrame, lengths: Iterable[int], min_words: int, scratch: ScratchSpace
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each window length with its remaining passages (key, start, end, text), stopping once none remain.

    Each level releases the previous level's scratch data.
    """
    start = F.lit(0).alias("start")
    end = F.lit(None).cast("int").alias("end")
    passages = docs.select(
        row_key("text").alias("key"), start, end, text_or_empty().alias("text")
    )
    for length in lengths:
        narrow_batch = partial(
            _narrow_to_repeated_runs, length=length, min_words=min_words
        )
        candidates = passages
        passages = with_corpus_counts(passages, narrow_batch, passages.schema, scratch)
        scratch.release(candidates)
        yield length, passages
        if passages.isEmpty():
            return


def _doubling_lengths(window: int) -> list[int]:
    """Return lengths ending at `window`, each twice the previous one, or one less if the halves overlap by a word."""
    half = (window + 1) // 2
    return [*_doubling_lengths(half), window] if half >= MIN_WINDOW_WORDS else [window]


def _with_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return the documents nested in a `row` struct, with the sorted word `spans` covered by repeated windows."""
    if window < 1:
        raise ValueError("A window must hold at least one word")
    with ScratchSpace() as scratch:
        *_, (_, passages) = _levels(docs, _doubling_lengths(window), window, scratch)
        spans = passages.groupBy("key").agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
        )
        spans = scratch.keep(scratch.materialize(spans, "repeated-spans"))
    annotated = nest_rows(docs, key=row_key("text")).join(spans, "key", "left")
    return annotated.withColumn("spans", F.coalesce("spans", F.array()))


def _words_outside_spans(words: Column, spans: Column) -> Column:
    gap_starts = F.array_prepend(spans.end, 0)
    gap_ends = F.array_append(spans.start, F.size(words))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda pos, end: F.slice(words, pos + 1, F.greatest(end - pos, F.lit(0))),
    )
    return F.flatten(gaps)


def find_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Return doc_id, n_words, n_removed, kept_text and the removed `spans` (as word offsets) for each document.

    A word is removed if it is part of `window` consecutive words that also occur at another position,
    in the same document or another. All occurrences are removed, so duplicate rows all end up empty
    unless they are shorter than a window. Words are split on ASCII whitespace, and `kept_text` joins the
    remaining ones with single spaces; it is empty for null text. Spans are half-open and may overlap.
    """

    def build_result(words: Column, kept_words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            (F.size(words) - F.size(kept_words)).cast("bigint").alias("n_removed"),
            F.array_join(kept_words, " ").alias("kept_text"),
        )

    def remove_spans(words: Column) -> Column:
        return let(
            _words_outside_spans(words, F.col("spans")), partial(build_result, words)
        )

    annotated = _with_repeated_spans(docs.select("doc_id", "text"), window)
    return annotated.select(
        "row.doc_id",
        F.inline(F.array(let(split_words(text_or_empty("row.text")), remove_spans))),
        "spans",
    )


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove the words identified by `find_repeats`. Texts without repeats keep their original whitespace."""
    text, spans = F.col("row.text"), F.col("spans")
    kept_text = F.array_join(
        let(split_words(text), partial(_words_outside_spans, spans=spans)), " "
    )
    return unnest_rows(
        _with_repeated_spans(docs, window), F.when(F.size(spans) > 0, kept_text)
    )


def longest_repeats(docs: DataFrame, min_words: int = MIN_WINDOW_WORDS) -> DataFrame:
    """Return `repeat_words` per doc_id: the longest repeated window found by doubling from `min_words`.

    Documents with no repeated window of `min_words` words are omitted. Doubling continues until no
    passages remain. The result is useful for choosing a window size for a corpus.
    """
    with ScratchSpace() as scratch:
        level_results = [
            scratch.materialize(
                passages.select("key.doc_id", F.lit(length).alias("repeat_words")),
                "level",
            )
            for length, passages in _levels(
                docs, (min_words << level for level in count()), min_words, scratch
            )
        ]
        max_lengths = (
            union_frames(level_results)
            .groupBy("doc_id")
            .agg(F.max("repeat_words").alias("repeat_words"))
        )
        return scratch.keep(scratch.materialize(max_lengths, "longest-repeats"))
