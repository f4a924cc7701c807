"""Approximate nearest neighbours by Euclidean distance, with multi-probe LSH and exact reranking.

The index is sharded by id rather than by bucket, so bucket skew cannot overload a task and each shard
stores its vectors once for all tables. Query blocks are replicated to every shard. Within a shard, a
query probes its buckets, deduplicates the candidates across tables, and computes each distance once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playtally.llm.batches import rows_to_batch, flatten_lists, ranges
from playtally.llm.documents import get_shuffle_partitions
from playtally.llm.multiprobe import HashFamily
from playtally.storage.scratch import materialize

SHARD_COMPONENTS = 2**20
QUERY_BLOCK_COMPONENTS = 2**22

_HITS = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()})


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return vec_id and embedding for rows with a non-null id and a finite, non-zero vector without nulls."""
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    return embeddings.select("vec_id", "embedding").where(
        F.isnotnull("vec_id") & is_finite & is_nonzero
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return flatten_lists(vectors)[0].astype(np.float64).reshape(-1, dimension)


def _candidates(
    shard: pa.Table, queries: np.ndarray, family: HashFamily
) -> Iterator[np.ndarray]:
    """Yield, for each query, a boolean mask of the shard rows in its probed buckets."""
    buckets, _ = flatten_lists(shard["buckets"])
    order = np.argsort(buckets)
    buckets = buckets[order]
    rows = order // family.tables
    for query in queries:
        probes = np.sort(family.probe_sequence(query))
        is_candidate = np.zeros(len(shard), bool)
        is_candidate[
            rows[
                ranges(
                    np.searchsorted(buckets, probes),
                    np.searchsorted(buckets, probes, "right"),
                )
            ]
        ] = True
        yield is_candidate


def _search_shard(
    block: pa.Table, shard: pa.Table, family: HashFamily, k: int, exhaustive: bool
) -> pa.Table:
    queries, vectors = (
        _to_matrix(table["embedding"], family.dimension) for table in (block, shard)
    )
    ids, hits = shard["vec_id"].to_numpy(), []
    candidates = (
        [True] * len(queries) if exhaustive else _candidates(shard, queries, family)
    )
    for query_id, query, is_candidate in zip(
        block["vec_id"].to_pylist(), queries, candidates
    ):
        rows = np.flatnonzero(is_candidate & (ids != query_id))
        differences = vectors[rows] - query
        scores = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        if len(rows) > k:
            within_kth_distance = scores <= np.partition(scores, k - 1)[k - 1]
            rows, scores = rows[within_kth_distance], scores[within_kth_distance]
        top_k = np.lexsort((ids[rows], scores))[:k]
        hits += [
            (query_id, *hit)
            for hit in zip(ids[rows[top_k]].tolist(), scores[top_k].tolist())
        ]
    return pa.table(rows_to_batch(hits, _HITS))


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index of `size` vectors. `rows` holds vec_id, embedding and the `buckets` computed by `family`."""

    rows: DataFrame
    size: int
    family: HashFamily

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        k: int = 10,
        recall: float = 0.96,
        sample_rows: int = 4_096,
        seed: int = 0,
    ) -> VectorIndex:
        """Index the rows passing `filter_valid_vectors`, tuned on up to `sample_rows` of them for `recall` at `k`.

        Only vectors of the most common dimension are indexed, since distances across dimensions are undefined.
        """
        vectors = filter_valid_vectors(embeddings)
        dimension_counts = vectors.groupBy(
            F.size("embedding").alias("dimension")
        ).count()
        dimension, size = dimension_counts.orderBy(
            F.desc("count"), "dimension"
        ).first() or (1, 0)
        vectors = vectors.where(F.size("embedding") == dimension)
        sample = (
            vectors.orderBy(F.xxhash64(F.lit(seed), "vec_id", "embedding"))
            .limit(sample_rows)
            .toArrow()
        )
        family = HashFamily(dimension, seed=seed).tuned(
            _to_matrix(sample["embedding"], dimension), k, recall
        )

        @F.arrow_udf("array<int>")
        def get_buckets(embedding: pa.Array) -> pa.Array:
            buckets = family.buckets(_to_matrix(embedding, dimension))
            return pa.FixedSizeListArray.from_arrays(
                buckets.ravel(), family.tables
            ).cast(pa.list_(pa.int32()))

        return cls(
            materialize(
                vectors.withColumn("buckets", get_buckets("embedding")), "vector-index"
            ),
            size,
            family,
        )

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return each query's approximate top `k`: query_id, 1-based rank, vec_id and score (the exact distance).

        `queries` has the same columns as the indexed table. A query never matches its own id, and ties go
        to the smaller vec_id. A query with fewer than `k` candidates falls back to exhaustive search.
        Indexed rows with duplicate ids are separate candidates; queries are deduplicated by id, keeping
        the lexicographically smallest vector.
        """
        queries = self._prepared(queries)
        hits = materialize(self._nearest(queries, k, exhaustive=False), "neighbours")
        complete = hits.where(F.col("rank") == k).select("query_id")
        incomplete = queries.join(complete.toDF("vec_id"), "vec_id", "left_anti")
        if incomplete.isEmpty():
            return hits
        return hits.join(complete, "query_id", "left_semi").unionByName(
            self._nearest(incomplete, k, exhaustive=True)
        )

    def measure_recall(self, queries: DataFrame, k: int = 10) -> float | None:
        """Return the recall at `k` of `search` against brute force, or None if there are no true neighbours."""
        expected = self._nearest(self._prepared(queries), k, exhaustive=True)
        hits = (
            self.search(queries, k)
            .select("query_id", "vec_id", F.lit(1).alias("found"))
            .distinct()
        )
        return (
            expected.join(hits, ["query_id", "vec_id"], "left")
            .agg(F.avg(F.coalesce("found", F.lit(0))))
            .first()[0]
        )

    def _prepared(self, queries: DataFrame) -> DataFrame:
        queries = filter_valid_vectors(queries).where(
            F.size("embedding") == self.family.dimension
        )
        return materialize(
            queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding")),
            "queries",
        )

    def _nearest(self, queries: DataFrame, k: int, exhaustive: bool) -> DataFrame:
        family = self.family
        num_shards = max(math.ceil(self.size * family.dimension / SHARD_COMPONENTS), 1)
        num_blocks = max(
            math.ceil(queries.count() * family.dimension / QUERY_BLOCK_COMPONENTS), 1
        )

        def hash_partition(num_partitions: int) -> Column:
            return F.pmod(F.hash("vec_id"), F.lit(num_partitions))

        def replicate(num_partitions: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))

        def group_by_block_and_shard(df: DataFrame, block: Column, shard: Column):
            # Groups are compute-heavy for their size, so fix the partition count to prevent size-based coalescing.
            df = df.withColumn("block", block).withColumn("shard", shard)
            return df.repartition(get_shuffle_partitions(df), "block", "shard").groupBy(
                "block", "shard"
            )

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(block, shard, family, k, exhaustive)

        query_groups = group_by_block_and_shard(
            queries, block=hash_partition(num_blocks), shard=replicate(num_shards)
        )
        index_groups = group_by_block_and_shard(
            self.rows, block=replicate(num_blocks), shard=hash_partition(num_shards)
        )
        hits = query_groups.cogroup(index_groups).applyInArrow(
            search_shard, from_arrow_schema(_HITS)
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            F.col("rank") <= k
        )
