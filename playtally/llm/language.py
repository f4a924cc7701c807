"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context found in the tree.
If it never followed that context, an escape is encoded and the model backs off to the next shorter
context, excluding the bytes already ruled out (method C with exclusion; Moffat, "Implementing the PPM
data compression scheme", 1990). Counts are not updated during scoring, and the predicted language is
the one with the shortest code length.

A *gram* is a byte n-gram (a byte plus its context) packed into one integer, with the most recent byte
in the least significant position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playtally.llm.batches import (
    MAX_SLICE_BYTES,
    split_batches_by_size,
    flatten_bytes,
    slices_by_size,
)
from playtally.llm.documents import text_or_empty
from playtally.storage.scratch import ScratchSpace

UNDETERMINED = "und"
MAX_ORDER = 6
# Larger models are joined to the texts instead of broadcast, with the same results.
MAX_BROADCAST_NODES = 2_000_000
# Block size for join-based scoring, measured as text bytes times the number of languages.
BLOCK_CELLS = 32 * 2**20

# This byte never occurs in UTF-8, so it is safe to use as a start-of-text sentinel.
_START = 0xFF
_PADDING = bytes([_START]) * 7
_COUNTS = pa.schema({"lang": pa.string(), "gram": pa.int64(), "count": pa.int64()})
_GRAMS_HELD_BY_A_TASK = 1_000_000


def _gram_mask(order: int) -> int:
    return (1 << 8 * (order + 1)) - 1


def _truncate_gram(order: int) -> Column:
    return F.col("gram").bitwiseAND(_gram_mask(order))


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte of the texts, and the start offset of each text's n-grams."""
    padded, offsets = flatten_bytes(
        pc.binary_join_element_wise(_PADDING, texts.cast(pa.binary()), b"")
    )
    byte_windows = np.ndarray(len(padded) - len(_PADDING), ">i8", padded, strides=(1,))
    grams = (byte_windows & _gram_mask(order))[padded[len(_PADDING) :] != _START]
    return grams, offsets - len(_PADDING) * np.arange(len(offsets))


def _search_sorted_keys(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's index in `sorted_keys`, and a mask of the keys that were found."""
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == keys


class _ContextLevel:
    """Statistics for all contexts of one length in a language's context tree."""

    def __init__(
        self,
        order: int,
        grams: np.ndarray,
        counts: np.ndarray,
        parent: _ContextLevel | None,
    ) -> None:
        self.order = order
        self.grams = grams
        self.counts = counts
        self.contexts, starts, self.escapes = np.unique(
            grams >> 8, return_index=True, return_counts=True
        )
        self.totals = np.add.reduceat(counts, starts) + self.escapes
        # Counts of each context's bytes in the next shorter context, which must exclude them after an escape.
        weights = (
            parent.counts[
                _search_sorted_keys(parent.grams, grams & _gram_mask(order - 1))[0]
            ]
            if parent
            else counts
        )
        self.excluded = np.add.reduceat(weights, starts)


class ContextTree:
    """Static PPM statistics for one language, built from nodes sorted by `order` and `gram`."""

    def __init__(self, nodes: pa.Table) -> None:
        orders, grams, counts = (
            nodes[name].to_numpy() for name in ("order", "gram", "count")
        )
        self._levels: list[_ContextLevel] = []
        for order in range(orders[-1] + 1):
            parent = self._levels[-1] if self._levels else None
            self._levels.append(
                _ContextLevel(
                    order, grams[orders == order], counts[orders == order], parent
                )
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded = 0
        for level in reversed(self._levels):
            truncated = grams[pending] & _gram_mask(level.order)
            context, has_context = _search_sorted_keys(level.contexts, truncated >> 8)
            node, has_gram = _search_sorted_keys(level.grams, truncated)
            weight = np.where(has_gram, level.counts[node], level.escapes[context])
            bits[pending] += np.log2(
                np.where(has_context, (level.totals[context] - excluded) / weight, 1)
            )
            pending = pending[~has_gram]
            excluded = (level.excluded[context] * has_context)[~has_gram]
        bits[pending] += np.log2(256 - len(self._levels[0].grams))
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A trained PPM model. `counts` holds the `size` nodes of all context trees: lang, order, gram and count.

    `languages` is sorted alphabetically, and `order` is the maximum context length.
    """

    counts: DataFrame
    size: int
    languages: list[str]
    order: int

    @cached_property
    def nodes(self) -> pa.Table:
        """All counts, collected to the driver and sorted."""
        return self.counts.toArrow().sort_by(
            [(name, "ascending") for name in ("lang", "order", "gram")]
        )

    def tree(self, language: str) -> ContextTree:
        """Build the context tree for one language."""
        return _build_context_tree(self.nodes, language)


def _build_context_tree(nodes: pa.Table, language: str) -> ContextTree:
    return ContextTree(nodes.filter(pc.equal(nodes["lang"], language)))


def _count_longest_grams(labelled: DataFrame, order: int) -> DataFrame:
    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(tables)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.rename_columns({"count_sum": "count"})

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = [_COUNTS.empty_table()]
        for batch in split_batches_by_size(batches):
            for lang in pc.unique(batch["lang"]):
                grams, _ = _extract_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                )
                grams, counts = np.unique(grams, return_counts=True)
                buffer.append(
                    pa.table(
                        [pa.repeat(lang, len(grams)), grams, counts], schema=_COUNTS
                    )
                )
            if sum(map(len, buffer)) > _GRAMS_HELD_BY_A_TASK:
                yield from merge_counts(buffer).to_batches()
                del buffer[1:]
        yield from merge_counts(buffer).to_batches()

    partial_counts = labelled.mapInArrow(count_grams, from_arrow_schema(_COUNTS))
    return partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _prune_by_count(nodes: DataFrame, max_per_language: int) -> DataFrame:
    """Prune each tree by count. A suffix is at least as frequent as its n-gram, so no node is orphaned."""
    histogram = nodes.groupBy("lang", "count").agg(F.count("*").alias("nodes"))
    cumulative_nodes = F.sum("nodes").over(
        Window.partitionBy("lang").orderBy(F.desc("count"))
    )
    within_limit = histogram.withColumn("nodes", cumulative_nodes).where(
        F.col("nodes") <= max_per_language
    )
    min_counts = within_limit.groupBy("lang").agg(F.min("count").alias("floor"))
    # Safe to broadcast: at most one row per language, and there are fewer languages than model nodes.
    return (
        nodes.join(F.broadcast(min_counts), "lang")
        .where(F.col("count") >= F.col("floor"))
        .drop("floor")
    )


def train_language_model(
    docs: DataFrame, order: int = 4, max_nodes: int | None = None
) -> LanguageModel:
    """Train a model by counting contexts of up to `order` bytes in the full `text` of rows with a non-null `lang`.

    All counts are kept by default. Set `max_nodes` for a smaller, lossy model: the limit is split equally
    across languages, and a tree over its limit drops its rarest n-grams, which are then encoded via escapes.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}")
    labelled = docs.where(F.isnotnull("lang")).select(
        "lang", text_or_empty().alias("text")
    )
    masks = F.array(
        *[
            F.lit(_gram_mask(suffix_order)).cast("bigint")
            for suffix_order in range(order + 1)
        ]
    )
    suffixes = _count_longest_grams(labelled, order).select(
        "*", F.posexplode(masks).alias("order", "mask")
    )
    nodes = suffixes.groupBy(
        "lang", "order", F.col("gram").bitwiseAND(F.col("mask")).alias("gram")
    )
    with ScratchSpace() as scratch:
        nodes = scratch.materialize(
            nodes.agg(F.sum("count").alias("count")), "context-counts"
        )
        if max_nodes is not None:
            num_languages = (
                nodes.where(F.col("order") == 0).select("lang").distinct().count()
            )
            nodes = scratch.materialize(
                _prune_by_count(nodes, max_nodes // max(num_languages, 1)),
                "frequent-counts",
            )
        size, languages, max_order = nodes.agg(
            F.count("*"), F.collect_set("lang"), F.max("order")
        ).first()
        return LanguageModel(
            scratch.keep(nodes), size, sorted(languages), max_order or 0
        )


def _text_bits(
    texts: pa.Array,
    order: int,
    code_lengths: Callable[[np.ndarray], Iterable[np.ndarray]],
) -> pa.Array:
    """Return each text's code length per language. `code_lengths` scores n-grams, yielding one array per language."""
    bits = []
    for row_slice in slices_by_size(texts):
        grams, offsets = _extract_ngrams(texts[row_slice], order)
        grams = pa.array(grams).dictionary_encode()
        distinct_grams, indices = grams.dictionary.to_numpy(), grams.indices.to_numpy()
        has_bytes = np.diff(offsets) > 0
        sums = [
            np.add.reduceat(lengths[indices], offsets[:-1][has_bytes])
            for lengths in code_lengths(distinct_grams)
        ]
        totals = np.zeros((len(has_bytes), len(sums)))
        totals[has_bytes] = np.transpose(sums)
        bits += totals.tolist()
    return pa.array(bits, pa.list_(pa.float64()))


def _score_by_broadcast(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace `text` with its code lengths, `bits`, by broadcasting the full model to every task."""
    languages, order = model.languages, model.order
    broadcast_nodes = texts.sparkSession.sparkContext.broadcast(model.nodes)

    @F.arrow_udf("array<double>")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = []
        for batch in batches:
            trees = trees or [
                _build_context_tree(broadcast_nodes.value, language)
                for language in languages
            ]
            yield _text_bits(
                batch, order, lambda grams: (tree.code_lengths(grams) for tree in trees)
            )

    return texts.withColumn("bits", score_batches("text")).drop("text")


def _gram_bits(
    grams: DataFrame, model: LanguageModel, scratch: ScratchSpace
) -> DataFrame:
    """Return each `gram` with its `bits` per language, as a join-based equivalent of `ContextTree.code_lengths`.

    An n-gram missing from a tree costs an escape plus the next shorter n-gram, minus the bits saved by
    exclusion. Each order therefore builds on the previous one, and no join key has more than 256 rows.
    """
    total, escapes = F.col("total"), F.col("escapes")
    context = F.shiftright("gram", 8).alias("context")
    scored = None
    parents = None
    for order in range(model.order + 1):
        suffix = _truncate_gram(order - 1).alias("suffix")
        nodes = model.counts.where(F.col("order") == order).select(
            "lang", "gram", "count", context, suffix
        )
        to_score = grams.select(_truncate_gram(order).alias("gram")).distinct()
        to_score = to_score.select(
            "gram", context, suffix, F.explode(F.lit(model.languages)).alias("lang")
        )
        if order:
            successors = nodes.join(
                parents.toDF("lang", "suffix", "weight", "shorter_total"),
                ["lang", "suffix"],
            )
            after_escape = F.log2(
                (F.max("shorter_total") - F.sum("weight")) / F.max("shorter_total")
            )
            to_score = to_score.join(
                scored.toDF("lang", "suffix", "shorter_bits"), ["lang", "suffix"]
            )
        else:
            successors = nodes
            after_escape = F.log2(256 - F.count("*"))
            to_score = to_score.withColumn("shorter_bits", F.lit(0.0))
        contexts = successors.groupBy("lang", "context").agg(
            F.sum(F.col("count") + 1).alias("total"),
            F.count("*").alias("escapes"),
            after_escape.alias("after_escape"),
        )
        contexts = scratch.materialize(contexts, "contexts")
        to_score = to_score.join(contexts, ["lang", "context"], "left")
        to_score = to_score.join(
            nodes.select("lang", "gram", "count"), ["lang", "gram"], "left"
        )
        backoff_bits = F.coalesce(
            F.log2(total / escapes) + F.col("after_escape"), F.lit(0.0)
        ) + F.col("shorter_bits")
        bits = F.coalesce(F.log2(total / F.col("count")), backoff_bits)
        previous = scored
        scored = scratch.materialize(
            to_score.select("lang", "gram", bits.alias("bits")), "gram-bits"
        )
        scratch.release(previous)
        parents = nodes.join(contexts, ["lang", "context"]).select(
            "lang", "gram", "count", "total"
        )
    return scored.groupBy("gram").agg(
        F.sort_array(F.collect_list(F.struct("lang", "bits"))).bits.alias("bits")
    )


def _score_by_join(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace `text` with `bits` using joins. A task holds one block of texts and its n-grams' code lengths."""
    order = model.order
    num_languages = len(model.languages)
    block_bytes = max(BLOCK_CELLS // num_languages, 1)

    def add_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << 32
        bytes_seen = 0
        for batch in split_batches_by_size(
            batches, min(block_bytes // 4 + 1, MAX_SLICE_BYTES)
        ):
            yield batch.append_column(
                "block", pa.repeat(base_id + bytes_seen // block_bytes, len(batch))
            )
            bytes_seen += batch.nbytes

    def get_distinct_grams(block: pa.Table) -> pa.Table:
        grams = np.sort(
            pc.unique(
                _extract_ngrams(block["text"].combine_chunks(), order)[0]
            ).to_numpy()
        )
        return pa.table(
            {"block": pa.repeat(block["block"][0], len(grams)), "gram": grams}
        )

    def score_block(block: pa.Table, lookup: pa.Table) -> pa.Table:
        lookup = lookup.sort_by("gram")
        keys = lookup["gram"].to_numpy()
        lengths = pc.list_flatten(lookup["bits"]).to_numpy().reshape(-1, num_languages)
        bits = _text_bits(
            block["text"].combine_chunks(),
            order,
            lambda grams: lengths[np.searchsorted(keys, grams)].T,
        )
        return block.drop_columns(["text", "block"]).append_column("bits", bits)

    block_schema = texts.withColumn("block", F.lit(None).cast("bigint")).schema
    bits_schema = (
        texts.drop("text").withColumn("bits", F.lit(None).cast("array<double>")).schema
    )
    with ScratchSpace() as scratch:
        blocks = scratch.materialize(
            texts.mapInArrow(add_block_ids, block_schema), "text-blocks"
        ).groupBy("block")
        grams = scratch.materialize(
            blocks.applyInArrow(get_distinct_grams, "block BIGINT, gram BIGINT"),
            "block-grams",
        )
        distinct_grams = scratch.materialize(
            grams.select("gram").distinct(), "distinct-grams"
        )
        lookup = grams.join(_gram_bits(distinct_grams, model, scratch), "gram").groupBy(
            "block"
        )
        return scratch.keep(
            scratch.materialize(
                blocks.cogroup(lookup).applyInArrow(score_block, bits_schema),
                "text-bits",
            )
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language, returning doc_id, lang_pred, score and `bits` (code length per language).

    Predictions use only the text. `score` is the predicted language's posterior probability under a
    uniform prior, and ties are broken alphabetically. If the text is null or has no letters, or the
    model has no languages, the result is `und` with a score of 0.
    """
    languages = model.languages
    is_determined = text_or_empty().rlike(r"\p{L}") & F.lit(bool(languages))
    texts = docs.select(
        "doc_id", is_determined.alias("is_determined"), text_or_empty().alias("text")
    )
    scored = (
        _score_by_broadcast if model.size <= MAX_BROADCAST_NODES else _score_by_join
    )(texts, model)
    labels = F.lit(languages).cast("array<string>")
    min_bits = F.array_min("bits")
    prediction = F.element_at(labels, F.array_position("bits", min_bits).cast("int"))
    normalizer = F.aggregate(
        "bits", F.lit(0.0), lambda total, bits: total + F.pow(2, min_bits - bits)
    )
    return scored.select(
        "doc_id",
        F.when(F.col("is_determined"), prediction)
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(F.col("is_determined"), 1 / normalizer).otherwise(0.0).alias("score"),
        F.map_from_arrays(labels, "bits").alias("bits"),
    )
