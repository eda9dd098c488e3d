"""Voronoi partitioning by Jaccard distance, and the exact similarity join within a region.

A document's home cell is that of its nearest pivot, or the outer cell 0 if no pivot is close
enough. It is also replicated to every lower-numbered cell where the triangle inequality allows a
match. Two documents within the distance threshold therefore always appear together in the
lower-numbered of their home cells.

A pair may appear in other cells too. To avoid duplicate links, documents carry *marks*, and pairs
that share a mark are skipped. Every document replicated to a cell gets that cell's mark.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from panelcast.llm.shingles import from_arrow, intersection_sizes, shingle_set, to_arrow

PIVOT_CANDIDATES = 24
# Regions with at most this many documents are cheaper to compare pairwise than to split.
LEAF_DOCUMENTS = 12
# Recurse only if a split reduces the number of comparisons to this fraction or less.
MAX_SHRINK_RATIO = 0.8
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Similarity:
    """Match criterion: Jaccard similarity of at least ``threshold`` on ``words``-word shingles."""

    words: int = 5
    threshold: float = 0.75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and a threshold above 0 and at most 1"
            )

    @cached_property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def reached(self, numerator, denominator):
        """Return whether a ratio meets the threshold, using integer arithmetic."""
        return (
            numerator * self._fraction.denominator
            >= denominator * self._fraction.numerator
        )

    def sets(self, text: Column) -> Column:
        """Compute the shingle sets for a column of UTF-8 bytes."""

        @F.arrow_udf("array<long>")
        def shingle(texts: pa.Array) -> pa.Array:
            return to_arrow([shingle_set(text.as_py(), self.words) for text in texts])

        return shingle(text)


@dataclass(frozen=True)
class Region:
    """A subset of a task's rows, with their task-local indices, shingle sets and marks."""

    name: int
    rows: np.ndarray
    sets: Sequence[np.ndarray]
    marks: Sequence[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table) -> "Region":
        """Build a region from all rows of a table with ``region``, ``shingles`` and ``marks``."""
        sets = from_arrow(table["shingles"])
        marks = from_arrow(table["marks"])
        return cls(table["region"][0].as_py(), np.arange(len(table)), sets, marks)

    def take(self, indices: np.ndarray) -> "Region":
        """Return this region restricted to the documents at ``indices``."""
        sets, marks = (
            [values[i] for i in indices] for values in (self.sets, self.marks)
        )
        return Region(self.name, self.rows[indices], sets, marks)

    def split(
        self, candidates: Sequence[np.ndarray], similarity: Similarity
    ) -> list["Region"]:
        """Partition the region into Voronoi cells, replicating documents near cell boundaries.

        A candidate becomes a pivot only if it is far from all previously chosen pivots.
        """
        max_dist = 1 - similarity.threshold + _ROUNDING_TOLERANCE
        # At this radius, a cell plus its replication margin still excludes all unrelated texts.
        radius = 2 / 3 * similarity.threshold
        candidate_distances = _jaccard_distances(candidates, candidates)
        pivot_indices = []
        for candidate_idx in range(len(candidates)):
            if (candidate_distances[candidate_idx, pivot_indices] > radius).all():
                pivot_indices.append(candidate_idx)
        distances = _jaccard_distances(
            self.sets, [candidates[i] for i in pivot_indices]
        )
        nearest_dist = distances.min(axis=1, keepdims=True)
        home_cells = np.where(
            nearest_dist[:, 0] > radius, 0, distances.argmin(axis=1) + 1
        )
        near_boundary = (distances - nearest_dist <= 2 * max_dist) & (
            distances <= radius + max_dist
        )
        in_margin = np.hstack([nearest_dist + max_dist > radius, near_boundary])
        return [
            self._cell(
                cell, home_cells == cell, in_margin[:, cell] & (home_cells > cell)
            )
            for cell in np.unique(home_cells)
        ]

    def links(self, similarity: Similarity) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of matching pairs, splitting recursively while that saves work."""
        if len(self.rows) < 2 or set(self.marks[0]).intersection(*self.marks[1:]):
            return
        if len(self.rows) > LEAF_DOCUMENTS:
            step = -(-len(self.rows) // min(PIVOT_CANDIDATES, len(self.rows) // 3))
            cells = self.split(self.sets[::step], similarity)
            if (
                sum(len(cell.rows) ** 2 for cell in cells)
                <= MAX_SHRINK_RATIO * len(self.rows) ** 2
            ):
                for cell in cells:
                    yield from cell.links(similarity)
                return
        yield self.compare(self, similarity)

    def compare(
        self, other: "Region", similarity: Similarity
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of matches between two regions, by exact Jaccard similarity."""
        is_self_join = other is self
        overlap = intersection_sizes(
            self.sets, None if is_self_join else other.sets
        ).astype(np.int64)
        is_match = similarity.reached(
            overlap, _size_sums(self.sets, other.sets) - overlap
        )
        if is_self_join:
            is_match = np.triu(is_match, 1)
        if is_match.any():
            is_match &= (
                intersection_sizes(self.marks, None if is_self_join else other.marks)
                == 0
            )
        left, right = np.nonzero(is_match)
        return self.rows[left], other.rows[right]

    def _cell(
        self, cell_idx: int, is_home: np.ndarray, is_replica: np.ndarray
    ) -> "Region":
        name = xxh3_64_intdigest(f"{self.name}/{cell_idx}".encode()) - 2**63
        indices = np.flatnonzero(is_home | is_replica)
        marks = [
            np.append(self.marks[i], name) if is_replica[i] else self.marks[i]
            for i in indices
        ]
        return Region(name, self.rows[indices], [self.sets[i] for i in indices], marks)


def _size_sums(left: Sequence[np.ndarray], right: Sequence[np.ndarray]) -> np.ndarray:
    return np.add.outer(list(map(len, left)), list(map(len, right)))


def _jaccard_distances(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    overlap = intersection_sizes(left, right)
    return 1 - overlap / (_size_sums(left, right) - overlap)
