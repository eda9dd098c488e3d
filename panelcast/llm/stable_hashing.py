"""Multi-probe LSH with 2-stable projections (Datar et al., 2004; Lv et al., 2007).

The hashes are locality-sensitive for Euclidean distance. For maximum inner product search, rows are
scaled into the unit ball and mapped onto the unit sphere with an extra coordinate, which is 0 for
queries. The nearest row on the sphere then has the largest inner product (Bachrach et al., 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

from panelcast.llm.vectors import normalise_rows

_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class LshSettings:
    """Settings for ``tables`` hash tables, each keyed by ``hashes`` quantised projections.

    ``width`` is the quantisation step, ``probes`` is the number of buckets a query probes in each
    table, and ``max_norm`` is the largest L2 norm of any row.
    """

    width: float
    max_norm: float = 1.0
    tables: int = 24
    hashes: int = 10
    probes: int = 32
    seed: int = 0

    def bucket_keys(self, rows: np.ndarray) -> np.ndarray:
        """Return the bucket key of each row in each table."""
        scaled = rows / self.max_norm
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        projections, multipliers = self._project(np.column_stack([scaled, extra_coord]))
        return np.floor(projections).astype(np.int64) @ multipliers

    def probe_keys(self, queries: np.ndarray) -> np.ndarray:
        """Return probe keys per query and table: its own bucket, then neighbours by likelihood."""
        projections, multipliers = self._project(
            np.pad(normalise_rows(queries), ((0, 0), (0, 1)))
        )
        slots = np.floor(projections)
        boundary_dists = np.concatenate(
            [projections - slots, slots + 1 - projections], axis=2
        )
        key_deltas = np.concatenate([-multipliers, multipliers])[
            np.argsort(boundary_dists, axis=2)
        ]
        base_keys = slots.astype(np.int64) @ multipliers
        return (
            base_keys[:, :, None]
            + key_deltas @ probing_sequence(self.hashes, self.probes).T
        )

    def candidates(self, rows: np.ndarray, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Index the rows and yield the distinct row indices in each query's probed buckets."""
        keys = self.bucket_keys(rows).T
        row_indices = np.argsort(keys, axis=1).astype(np.int32)
        keys = np.take_along_axis(keys, row_indices, axis=1)
        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            probes = self.probe_keys(
                queries[batch_start : batch_start + _QUERY_BATCH_SIZE]
            )
            starts, ends = (
                np.hstack(
                    [
                        np.searchsorted(keys[table], probes[:, table], side)
                        + table * len(rows)
                        for table in range(self.tables)
                    ]
                )
                for side in ("left", "right")
            )
            for bucket_starts, sizes in zip(starts, ends - starts):
                offsets = np.cumsum(sizes) - sizes
                flat_indices = np.repeat(bucket_starts - offsets, sizes) + np.arange(
                    sizes.sum()
                )
                is_candidate = np.zeros(len(rows), bool)
                is_candidate[row_indices.take(flat_indices)] = True
                yield np.flatnonzero(is_candidate)

    def finds(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return whether each query probes a bucket containing the row at the same index."""
        return (self.probe_keys(queries) == self.bucket_keys(rows)[:, :, None]).any(
            axis=(1, 2)
        )

    def _project(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the projections and the multipliers that combine their slots into bucket keys.

        Projections are in units of ``width`` and have shape (points, tables, hashes).
        """
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(-(2**63), 2**63, self.hashes)
        shifts = rng.random(self.tables * self.hashes)
        directions = rng.standard_normal((points.shape[1], len(shifts))) / self.width
        return (points @ directions + shifts).reshape(
            -1, self.tables, self.hashes
        ), multipliers


@cache
def probing_sequence(hashes: int, probes: int) -> np.ndarray:
    """Return a 0/1 row per probe marking the boundaries it crosses, nearest boundary first.

    The smaller the sum of squared distances from the query to a set of boundaries, the more likely
    a neighbour lies across them. Probes are sorted by the expected value of that sum.
    """
    ranks = np.arange(1, hashes + 1)
    near_cost = ranks * (ranks + 1) / (4 * (hashes + 1) * (hashes + 2))
    far_cost = 1 - ranks / (hashes + 1) + near_cost
    best = [(0.0, ())]
    for i in range(hashes):
        moves = [(0.0, ()), (near_cost[i], (i,)), (far_cost[i], (2 * hashes - 1 - i,))]
        best = sorted(
            (cost + delta, crossed + step)
            for cost, crossed in best
            for delta, step in moves
        )
        best = best[:probes]
    return np.array(
        [
            np.bincount(np.array(crossed, int), minlength=2 * hashes)
            for _, crossed in best
        ]
    )
