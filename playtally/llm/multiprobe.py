"""p-stable locality-sensitive hashing (LSH) and multi-probe sequence generation.

Each hash quantizes a random Gaussian projection into slots of equal width (Datar et al.,
"Locality-sensitive hashing scheme based on p-stable distributions", 2004), and a bucket combines one
slot from each hash of a table. A neighbour outside the query's bucket most likely lies across the slot
boundaries closest to the query (Lv et al., "Multi-probe LSH", 2007).
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

_WIDTH_IN_NEIGHBOUR_DISTANCES = 2.0
_WIDENING = 1.15
_TUNING_QUERIES = 256


def squared_distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return squared distances, one row per query. Accurate enough for ranking a sample but not for reporting."""
    return np.maximum(
        (queries**2).sum(axis=1)[:, None]
        + (vectors**2).sum(axis=1)
        - 2 * queries @ vectors.T,
        0,
    )


@dataclass(frozen=True)
class HashFamily:
    """The hash functions for all LSH tables, determined by `seed`, and the number of `probes` per query."""

    dimension: int
    width: float = 1.0
    probes: int = 1_024
    tables: int = 32
    hashes: int = 12
    perturbations: int = 256
    seed: int = 0

    @cached_property
    def _functions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rng = np.random.RandomState(self.seed)
        shape = (self.tables, self.hashes)
        projections = rng.standard_normal((self.dimension, self.tables * self.hashes))
        return (
            projections,
            rng.uniform(size=shape),
            rng.randint(2**32, size=shape, dtype=np.int64),
        )

    @cached_property
    def _likely_crossings(self) -> np.ndarray:
        """Indicator matrix of the most likely perturbation sets. Rows are slot boundaries, nearest first."""
        num_boundaries = 2 * self.hashes
        expected_score = ((np.arange(num_boundaries) + 1) / (num_boundaries + 1)) ** 2
        sets, heap = [()], [(expected_score[0], (0,))]
        while heap and len(sets) < self.perturbations:
            _, crossed = heapq.heappop(heap)
            # Boundaries n and -1 - n are opposite sides of one slot, so a valid set cannot contain both.
            if not any(
                num_boundaries - 1 - boundary in crossed for boundary in crossed
            ):
                sets.append(crossed)
            if (next_boundary := crossed[-1] + 1) < num_boundaries:
                for successor in (
                    (*crossed[:-1], next_boundary),
                    (*crossed, next_boundary),
                ):
                    heapq.heappush(
                        heap, (expected_score[list(successor)].sum(), successor)
                    )
        return np.array(
            [
                [boundary in crossed for crossed in sets]
                for boundary in range(num_boundaries)
            ],
            float,
        )

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        projections, offsets, _ = self._functions
        positions = (vectors @ projections).reshape(
            -1, self.tables, self.hashes
        ) / self.width + offsets
        return np.clip(np.nan_to_num(positions), -(2.0**62), 2.0**62)

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        """Compute bucket keys as a linear combination of slots, so an adjacent bucket's key takes one addition."""
        return (np.floor(positions).astype(np.int64) * self._functions[2]).sum(
            axis=-1
        ) + np.arange(self.tables)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in every table."""
        return self._keys(self._positions(vectors)).astype(np.int32)

    def probe_sequence(self, query: np.ndarray) -> np.ndarray:
        """Return the top `probes` buckets of all tables, by the query's squared distance to the boundaries crossed."""
        positions = self._positions(query[None])[0]
        multipliers = self._functions[2]
        distances = np.hstack([positions % 1, 1 - positions % 1])
        steps = np.hstack([-multipliers, multipliers])
        nearest_first = np.argsort(distances, axis=1)
        scores = (
            np.take_along_axis(distances, nearest_first, axis=1) ** 2
            @ self._likely_crossings
        )
        key_deltas = (
            np.take_along_axis(steps, nearest_first, axis=1) @ self._likely_crossings
        )
        buckets = self._keys(positions)[:, None] + key_deltas.astype(np.int64)
        return buckets.ravel()[
            np.argsort(scores, axis=None, kind="stable")[: self.probes]
        ].astype(np.int32)

    def tuned(self, sample: np.ndarray, k: int, recall: float) -> HashFamily:
        """Return a copy with the smallest slot width, then the fewest probes, that reach `recall` on the sample.

        Neighbours are closer in the full dataset than in a sample, so recall there is at least as high.
        """
        queries = sample[:_TUNING_QUERIES]
        k = min(k, len(sample) - 1)
        if k < 1:
            return self
        distances = squared_distances(queries, sample)
        np.fill_diagonal(distances, np.inf)
        neighbours = np.argsort(distances, axis=1)[:, :k]
        kth_distances = np.sqrt(distances[np.arange(len(queries)), neighbours[:, -1]])
        kth_distances = kth_distances[(kth_distances > 0) & np.isfinite(kth_distances)]
        width = (
            _WIDTH_IN_NEIGHBOUR_DISTANCES * np.median(kth_distances)
            if len(kth_distances)
            else self.width
        )
        # Cap probes at the top quarter of the candidate buckets, where the ordering is nearly exact.
        max_probes = self.tables * max(self.perturbations // 4, 1)
        while True:
            family = replace(self, width=float(width), probes=max_probes)
            probe_counts = [
                family._probes_to_find(query, sample[idx])
                for query, idx in zip(queries, neighbours)
            ]
            probes = np.quantile(np.concatenate(probe_counts), recall, method="higher")
            if probes <= max_probes:
                return replace(family, probes=max(int(probes), self.tables))
            width *= _WIDENING

    def _probes_to_find(self, query: np.ndarray, neighbours: np.ndarray) -> list[int]:
        ranks = {
            bucket: rank
            for rank, bucket in enumerate(self.probe_sequence(query).tolist(), 1)
        }
        not_found = self.probes + 1
        return [
            min(ranks.get(bucket, not_found) for bucket in buckets)
            for buckets in self.buckets(neighbours).tolist()
        ]
