"""Candidate filters for a set similarity join, applied to the bounded number of sets in one tile.

Shingles are sorted by ascending frequency. Two similar sets must share a shingle within short
prefixes of that order, and the length, positional and suffix filters prune most of the resulting
candidate pairs (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from playtally.llm.batches import flatten_lists, ranges


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold: documents match if their word shingles have a Jaccard index of at least `percent` / 100."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must lie between 1 and 100"
            )

    def smallest_partner(self, size):
        """Return the minimum size of a set that can match a set of `size`."""
        return -(-size * self.percent // 100)

    def overlap_needed(self, size, other_size):
        """Return the minimum number of shingles that two sets must share to match."""
        return -(-(size + other_size) * self.percent // (100 + self.percent))

    def probing_prefix(self, size):
        """Return the prefix length that guarantees a common shingle with every matching set."""
        return size - self.smallest_partner(size) + 1

    def indexing_prefix(self, size):
        """Return the shorter prefix length that suffices for matching sets of equal or greater size."""
        return size - self.overlap_needed(size, size) + 1


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))


class Tile:
    """A block of sets grouped by some of their prefix shingles, with an inverted index for comparing them.

    Each row has its set `size`, the `shingles` it shares with other documents, their corpus
    `frequencies`, how many of them are in the indexing prefix (`n_indexed`), and the positions
    (`places`) of the shingles that routed it to this tile. Rows with the same `label`, `side` or
    `shard` are not compared.
    """

    def __init__(self, rows: pa.Table, similarity: Similarity) -> None:
        rows = rows.sort_by([("size", "ascending"), ("set_no", "ascending")])
        self._similarity, self.rows = similarity, rows
        self.labels = rows["label"].to_numpy().copy()
        self.sizes = rows["size"].to_numpy()
        self._sides = rows["side"].to_numpy()
        self._shards = rows["shard"].to_numpy()

        shingles, self._offsets = flatten_lists(rows["shingles"])
        distinct, first_idx, inverse = np.unique(
            shingles, return_index=True, return_inverse=True
        )
        ranks = np.empty(len(distinct), np.int64)
        ranks[
            np.argsort(flatten_lists(rows["frequencies"])[0][first_idx], kind="stable")
        ] = np.arange(len(distinct))
        self._ranks = ranks[inverse]

        positions, self._probe_offsets = flatten_lists(rows["places"])
        row_idx = np.repeat(np.arange(len(rows)), np.diff(self._probe_offsets))
        self._probes = self._offsets[row_idx] + positions
        is_indexed = positions < rows["n_indexed"].to_numpy()[row_idx]
        keys = (self._ranks[self._probes] * len(rows) + row_idx)[is_indexed]
        order = np.argsort(keys)
        self._index_keys, self._index_entries = (
            keys[order],
            self._probes[is_indexed][order],
        )
        self._index_rows = self._index_keys % len(rows)

        # Split the ranks into ranges that each hold about two shingles of an average set, for the suffix filter.
        occurrences = np.bincount(self._ranks)
        self._part_of_rank = (np.cumsum(occurrences) - occurrences) // (2 * len(rows))
        n_parts = self._part_of_rank[-1] + 1
        cell_idx = (
            np.repeat(np.arange(len(rows)) * n_parts, np.diff(self._offsets))
            + self._part_of_rank[self._ranks]
        )
        self._part_sizes = (
            np.bincount(cell_idx, minlength=len(rows) * n_parts)
            .reshape(-1, n_parts)
            .astype(np.int32)
        )

    def links(self) -> Iterator[tuple[int, int, int]]:
        """Yield each matching row pair with its overlap. Callers may merge `labels` while iterating to skip pairs."""
        for row in range(1, len(self.sizes)):
            row_set = self._set(row)
            for candidate, rank, min_overlap in zip(*self._candidates(row)):
                if self.labels[candidate] == self.labels[row]:
                    continue
                candidate_set = self._set(candidate)
                # A pair can appear in several tiles; verify it only in the tile for its rarest common shingle.
                if _intersection_size(
                    row_set[row_set < rank], candidate_set[candidate_set < rank]
                ):
                    continue
                if (
                    overlap := _intersection_size(row_set, candidate_set)
                ) >= min_overlap:
                    yield row, candidate, overlap

    def _set(self, row: int) -> np.ndarray:
        return self._ranks[self._offsets[row] : self._offsets[row + 1]]

    def _candidates(self, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the earlier rows that pass all filters, with each one's first matching rank and minimum overlap."""
        n_rows, size = len(self.sizes), self.sizes[row]
        probes = self._probes[self._probe_offsets[row] : self._probe_offsets[row + 1]]

        # Length filter: rows are sorted by size, so each shingle's candidates form a contiguous index range.
        first_eligible_row = np.searchsorted(
            self.sizes, self._similarity.smallest_partner(size)
        )
        starts = np.searchsorted(
            self._index_keys, self._ranks[probes] * n_rows + first_eligible_row
        )
        stops = np.searchsorted(self._index_keys, self._ranks[probes] * n_rows + row)
        hits = ranges(starts, stops)
        row_pos = np.repeat(probes, stops - starts)
        is_eligible = np.all(
            [
                values != values[row]
                for values in (self.labels, self._sides, self._shards)
            ],
            axis=0,
        )
        eligible_hits = np.flatnonzero(is_eligible[self._index_rows[hits]])
        candidates, first_idx = np.unique(
            self._index_rows[hits[eligible_hits]], return_index=True
        )
        row_pos = row_pos[eligible_hits[first_idx]]
        candidate_pos = self._index_entries[hits[eligible_hits[first_idx]]]

        # Positional filter: both sets need enough shingles remaining, counting from their first common one.
        min_overlap = self._similarity.overlap_needed(size, self.sizes[candidates])
        mask = (
            np.minimum(
                self._offsets[row + 1] - row_pos,
                self._offsets[candidates + 1] - candidate_pos,
            )
            >= min_overlap
        )
        candidates = candidates[mask]
        ranks = self._ranks[row_pos[mask]]
        min_overlap = min_overlap[mask]

        # Suffix filter: within each rank range, the overlap is bounded by the smaller of the two shingle counts.
        in_suffix = (
            np.arange(self._part_sizes.shape[1]) >= self._part_of_rank[ranks, None]
        )
        mask = (
            np.minimum(self._part_sizes[row], self._part_sizes[candidates]).sum(
                axis=1, where=in_suffix
            )
            >= min_overlap
        )
        return candidates[mask], ranks[mask], min_overlap[mask]
