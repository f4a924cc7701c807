"""Exact similarity self-join of documents, using the Jaccard similarity of their word shingles.

1. Count each shingle's document frequency and sort each document's set rarest first. Prune sets whose
   prefix shingles occur in no other document, as they cannot match, and deduplicate identical sets.
2. Join sets on their prefix shingles. Shingles with the same most central set (the hub) form one
   group, so a set is shuffled once per group rather than once per shingle or pair.
3. Split each group into shards of bounded size, in which `Tile` filters and verifies candidate pairs.
4. Compare across shards only for sets not yet connected to their group's largest component.
   This keeps the work linear for a huge group of near-duplicates without losing connectivity.

Shingles are compared by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from playtally.llm.batches import rows_to_batch, lengths_to_offsets
from playtally.llm.components import connected_components
from playtally.llm.documents import nest_rows, row_key, text_or_empty, unnest_rows
from playtally.llm.prefix_filter import Similarity, Tile
from playtally.llm.tally import FinalizeFn, with_corpus_counts
from playtally.llm.words import Words, window_fingerprints
from playtally.operators.skew import LookupTable, salted_join
from playtally.storage.scratch import ScratchSpace

SHARD_SETS = 500
SHARD_SHINGLES = 500_000

_SETS = pa.schema(
    {
        "key": pa.struct(
            {"lacks_id": pa.bool_(), "doc_id": pa.int64(), "content": pa.int64()}
        ),
        "size": pa.int64(),
        "digest": pa.binary(),
        "n_probing": pa.int32(),
        "n_indexed": pa.int32(),
        "shingles": pa.list_(pa.int64()),
        "frequencies": pa.list_(pa.int64()),
    }
)
_EDGES = pa.schema({"label": pa.int64(), "other_label": pa.int64()})
_PAIRS = pa.schema(
    {"doc_id": pa.int64(), "other_id": pa.int64(), "jaccard": pa.float64()}
)


def _build_shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingles. Texts with 1 to `length` - 1 words are padded to one shingle."""
    words = Words(pc.ascii_lower(texts))
    counts = np.diff(words.offsets)
    padding = np.where(counts > 0, np.maximum(length - counts, 0), 0)
    hashes = np.insert(
        words.hashes(lanes=1).ravel(), np.repeat(words.offsets[1:], padding), 0
    )
    fingerprints = window_fingerprints(hashes, length).view(np.int64)

    def deduplicate(start: int, stop: int) -> np.ndarray:
        shingles = np.sort(fingerprints[start : max(stop - length + 1, start)])
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    return [
        deduplicate(start, stop)
        for start, stop in pairwise(lengths_to_offsets(counts + padding).tolist())
    ]


def _order_shingles_by_frequency(
    docs: pa.RecordBatch, similarity: Similarity
) -> tuple[np.ndarray, FinalizeFn]:
    """Return the shingles to count and a finalizer that sorts each set, dropping singletons as they cannot match."""
    sets = _build_shingle_sets(docs["text"], similarity.shingle_words)

    def build_set_row(
        key: dict, shingles: np.ndarray, frequencies: np.ndarray
    ) -> tuple:
        size = len(shingles)
        n_singletons = int(np.count_nonzero(frequencies == 1))
        digest = xxh3_128_digest(shingles) if size else None
        n_probing = similarity.probing_prefix(size) - n_singletons
        n_indexed = similarity.indexing_prefix(size) - n_singletons
        if size == 0 or n_probing <= 0:
            return key, size, digest, None, None, None, None
        shared_indices = np.argsort(frequencies, kind="stable")[n_singletons:]
        return (
            key,
            size,
            digest,
            n_probing,
            n_indexed,
            shingles[shared_indices],
            frequencies[shared_indices],
        )

    def finalize(counts: np.ndarray) -> pa.Table:
        frequencies = np.split(
            counts.astype(np.int64), lengths_to_offsets(list(map(len, sets)))[1:-1]
        )
        return pa.table(
            rows_to_batch(
                list(map(build_set_row, docs["key"].to_pylist(), sets, frequencies)),
                _SETS,
            )
        )

    return np.concatenate(sets)[:, None], finalize


def _spanning_edges(tile: Tile) -> list[tuple]:
    """Return a minimal edge list connecting the tile's matches. Already connected pairs skip verification."""
    initial_labels = tile.labels.tolist()
    for left, right, _ in tile.links():
        min_label, max_label = sorted(tile.labels[[left, right]])
        tile.labels[tile.labels == max_label] = min_label
    return [
        (old, new)
        for old, new in set(zip(initial_labels, tile.labels.tolist()))
        if old != new
    ]


def _all_pairs(tile: Tile) -> list[tuple]:
    keys = [tuple(key.values()) for key in tile.rows["first"].to_pylist()]
    sizes = tile.sizes

    def score_pair(left: int, right: int, overlap: int) -> tuple:
        ids = [doc_id for _, doc_id, _ in sorted([keys[left], keys[right]])]
        return *ids, overlap / (sizes[left] + sizes[right] - overlap)

    return [score_pair(*pair) for pair in tile.links()]


def _shard_count(load: Column) -> Column:
    return F.ceil(load / SHARD_SHINGLES)


class _SimilarityJoin:
    """State of one similarity join. `sets` has a row per document, and `classes` one per distinct candidate set.

    Each equivalence class has an id, `set_no`, and the `row_key` of its representative document, `first`.
    """

    def __init__(
        self, docs: DataFrame, similarity: Similarity, scratch: ScratchSpace
    ) -> None:
        self._similarity = similarity
        self._scratch = scratch
        texts = docs.select(row_key("text").alias("key"), text_or_empty().alias("text"))
        order_shingles = partial(_order_shingles_by_frequency, similarity=similarity)
        self.sets = with_corpus_counts(
            texts, order_shingles, from_arrow_schema(_SETS), scratch
        )
        set_columns = [
            F.first(name).alias(name)
            for name in _SETS.names
            if name not in ("key", "digest")
        ]
        classes = self.sets.where(F.isnotnull("n_probing")).groupBy("digest")
        classes = classes.agg(
            F.min("key").alias("first"), F.count("*").alias("copies"), *set_columns
        )
        with_ids = classes.withColumns(
            {"set_no": F.monotonically_increasing_id(), "n_shared": F.size("shingles")}
        )
        self.classes = scratch.materialize(with_ids, "distinct-sets")
        self._members = self._group_by_prefix()

    def _postings(self) -> DataFrame:
        """Return a row per class and prefix `shingle` shared with another class, with its position in `place`."""
        prefixes = [
            F.slice(name, 1, F.col("n_probing")).alias(name)
            for name in ("shingles", "frequencies")
        ]
        entries = F.posexplode(F.arrays_zip(*prefixes)).alias("place", "entry")
        min_frequency = F.col("frequencies")[0].alias("rarest")
        postings = self.classes.select(
            "set_no", "size", "n_shared", "n_indexed", "copies", min_frequency, entries
        )
        occurs_in_other_sets = F.col("entry.frequencies") > F.col("copies")
        return postings.where(occurs_in_other_sets).withColumn(
            "shingle", F.col("entry.shingles")
        )

    def _group_by_prefix(self) -> DataFrame:
        """Return a row per group and member set: hub, set_no, label, load, places, shard and the `shards` count."""
        postings = self._postings()
        size = F.col("size")
        position = F.col("place")
        most_central = F.min(
            F.struct(size - F.col("n_shared"), -F.col("rarest"), "set_no")
        ).set_no
        hubs = postings.groupBy("shingle").agg(
            F.when(F.count("*") > 1, most_central).alias("hub"),
            F.min(F.when(position < F.col("n_indexed"), size)).alias("smallest"),
        )
        hubs = self._scratch.materialize(hubs.dropna(), "hubs")

        # Avoid shuffling a set to a group if it fails the positional filter even against the smallest candidate.
        threshold_pct = self._similarity.percent
        remaining = (F.col("n_shared") - position).cast("bigint")
        can_match = (
            remaining * (100 + threshold_pct)
            >= (size + F.col("smallest")) * threshold_pct
        )
        candidates = salted_join(postings, hubs, ["shingle"], spread_by="set_no").where(
            can_match
        )
        members = candidates.groupBy("hub", "set_no").agg(
            F.sort_array(F.collect_list("place")).alias("places")
        )
        load = F.greatest("n_shared", F.lit(SHARD_SHINGLES // SHARD_SETS)).alias("load")
        members = members.join(
            self.classes.select("set_no", F.col("set_no").alias("label"), load),
            "set_no",
        )
        members = self._scratch.materialize(members, "group-members")

        shard_counts = members.groupBy("hub").agg(
            _shard_count(F.sum("load")).alias("shards")
        )
        members = self._with_group_facts(members, shard_counts)
        return members.withColumn(
            "shard", F.pmod(F.xxhash64("hub", "set_no"), F.col("shards"))
        )

    def _with_group_facts(
        self, members: DataFrame, group_stats: DataFrame
    ) -> DataFrame:
        """Join per-group statistics to the members without shuffling a skewed group into one partition."""
        return LookupTable(group_stats, ["hub"], self._scratch).attach(
            members, spread_by="set_no"
        )

    def within_shards(self) -> DataFrame:
        """Assign one tile per shard, replicating the hub to each so near-duplicates connect across shards."""
        all_shards = F.sequence(F.lit(0), F.col("shards") - 1)
        tiles = F.when(F.col("set_no") == F.col("hub"), all_shards).otherwise(
            F.array("shard")
        )
        assignments = self._members.withColumn("tile", F.explode(tiles))
        return assignments.withColumns(
            {"side": F.col("set_no"), "shard": F.col("set_no")}
        )

    def split_members(self) -> DataFrame:
        """Return the members that `within_shards` does not compare with their entire group."""
        return self._members.where(
            (F.col("shards") > 1) & (F.col("set_no") != F.col("hub"))
        )

    def across_shards(self, members: DataFrame) -> DataFrame:
        """Assign tiles so each `split_members` row flagged `is_outside` is compared with all members of its group."""
        members = self._scratch.materialize(members, "split-members")
        is_outside = F.col("is_outside")
        load = F.col("load")
        block_counts = members.groupBy("hub").agg(
            _shard_count(F.sum(F.when(is_outside, load).otherwise(0))).alias("outer"),
            _shard_count(F.sum(F.when(is_outside, 0).otherwise(load))).alias("inner"),
        )
        n_outer = F.col("outer")
        n_inner = F.col("inner")
        set_hash = F.xxhash64("set_no")
        members = self._with_group_facts(members, block_counts.where(n_outer > 0))
        block = F.when(is_outside, F.pmod(set_hash, n_outer)).otherwise(
            n_outer + F.pmod(set_hash, n_inner)
        )
        target_blocks = F.sequence(
            F.lit(0), F.when(is_outside, n_outer + n_inner).otherwise(n_outer) - 1
        )
        return members.select(
            "*", block.alias("block"), F.explode(target_blocks).alias("other")
        ).withColumns(
            {
                "tile": F.least("block", "other") * (n_outer + n_inner)
                + F.greatest("block", "other"),
                "side": F.coalesce(F.nullif("block", "other"), "set_no"),
            }
        )

    def run(
        self,
        assignments: DataFrame,
        report: Callable[[Tile], list[tuple]],
        schema: pa.Schema,
    ) -> DataFrame:
        """Shuffle sets to their assigned tiles, apply `report` to each tile and materialize the results."""
        similarity = self._similarity

        def join_tile(rows: pa.Table) -> pa.Table:
            return pa.table(rows_to_batch(report(Tile(rows, similarity)), schema))

        assignments = assignments.select(
            "hub", "tile", "set_no", "label", "side", "shard", "places"
        )
        sets = self.classes.select(
            "set_no", "first", "size", "n_indexed", "shingles", "frequencies"
        )
        edges = (
            assignments.join(sets, "set_no")
            .groupBy("hub", "tile")
            .applyInArrow(join_tile, from_arrow_schema(schema))
        )
        return self._scratch.materialize(edges, "links")

    def components(self) -> DataFrame:
        """Map each class's `digest` to `first`, the smallest document key in its connected component."""
        scratch = self._scratch
        roots = connected_components(
            self.run(self.within_shards(), _spanning_edges, _EDGES), scratch
        )
        if not self.split_members().isEmpty():
            members = _relabel_with_roots(self.split_members(), "label", roots)
            component_sizes = members.groupBy("hub", "label").count()
            largest = component_sizes.groupBy("hub").agg(
                F.max(F.struct("count", "label")).label.alias("largest")
            )
            members = self._with_group_facts(members, largest)
            assignments = self.across_shards(
                members.withColumn("is_outside", F.col("label") != F.col("largest"))
            )
            cross_shard_edges = self.run(assignments, _spanning_edges, _EDGES)
            if not cross_shard_edges.isEmpty():
                roots = connected_components(roots.union(cross_shard_edges), scratch)

        labelled = _relabel_with_roots(
            self.classes.select("set_no", "digest", "first"), "set_no", roots
        )
        min_keys = LookupTable(
            labelled.groupBy("set_no").agg(F.min("first").alias("first")),
            ["set_no"],
            scratch,
        )
        return min_keys.attach(labelled.drop("first"), spread_by="digest")

    def membership(self, classes: DataFrame) -> DataFrame:
        """Return each document's `key`, n_shingles and `first` (from `classes` by digest, or else its own key)."""
        sets = self.sets.select("key", F.col("size").alias("n_shingles"), "digest")
        members = salted_join(
            sets,
            classes.select("digest", "first"),
            ["digest"],
            spread_by="key",
            how="left",
        )
        members = members.select(
            "key", "n_shingles", F.coalesce("first", "key").alias("first")
        )
        return self._scratch.keep(self._scratch.materialize(members, "membership"))


def _relabel_with_roots(
    rows: DataFrame, label: str, components: DataFrame
) -> DataFrame:
    rows = rows.join(components.toDF(label, "root"), label, "left")
    return rows.withColumn(label, F.coalesce("root", label)).drop("root")


def _assign_components(docs: DataFrame, similarity: Similarity) -> DataFrame:
    with ScratchSpace() as scratch:
        join = _SimilarityJoin(docs, similarity, scratch)
        return join.membership(join.components())


def similarity_components(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each document's doc_id, n_shingles and component_id, the smallest doc_id in its connected component.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle length
    produces one shingle. A null text or one without words produces none and matches nothing.
    Matching uses only the text and ignores ids. component_id is null only if all ids in the component are null.
    """
    return _assign_components(docs, similarity).select(
        "key.doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct sets (doc_id, other_id, jaccard), and each document's `class_id`.

    Each class of identical sets is identified by its smallest doc_id, and pairs list the smaller id first.
    n distinct near-duplicates produce about n * n / 2 pairs, so prefer `similarity_components` for clustering.
    """
    with ScratchSpace() as scratch:
        join = _SimilarityJoin(docs, similarity, scratch)
        cross_tiles = join.across_shards(
            join.split_members().withColumn("is_outside", F.lit(True))
        )
        local_pairs, cross_pairs = (
            scratch.keep(join.run(tiles, _all_pairs, _PAIRS))
            for tiles in (join.within_shards(), cross_tiles)
        )
        members = join.membership(join.classes)
    return local_pairs.union(cross_pairs), members.select(
        "key.doc_id", "n_shingles", F.col("first.doc_id").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest doc_id in each of the `similarity_components`, unchanged.

    Null ids sort last. Ties are broken by a hash of the row content.
    """
    duplicate_keys = (
        _assign_components(docs, similarity)
        .where(F.col("key") != F.col("first"))
        .select("key")
    )
    retained_by_key = (
        nest_rows(docs, key=row_key("text"))
        .join(duplicate_keys, "key", "left_anti")
        .groupBy("key")
    )
    return unnest_rows(
        retained_by_key.agg(
            F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
        )
    )
