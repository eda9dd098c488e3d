"""Build word shingle sets from text and compute their exact intersection sizes.

Each set is a sorted array of distinct 64-bit hashes. For texts of ten thousand words each, a
shingle hash collision occurs in about one of every 10^11 text pairs.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_WORD_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MAX_MATRIX_CELLS = 2**22


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the distinct hashes of all shingles of ``shingle_size`` consecutive words.

    Text is ASCII-lowercased and split on ASCII whitespace. Text with fewer than ``shingle_size``
    words yields a single shingle, and text with no words yields none.
    """
    tokens = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    n_shingles = max(len(tokens) - shingle_size + 1, 1)
    shingles = hashes[:n_shingles].copy()
    for offset in range(1, min(shingle_size, len(tokens))):
        shingles *= _WORD_FACTOR
        shingles += hashes[offset : offset + n_shingles]
    return distinct(shingles.view(np.int64))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values."""
    values = np.sort(values)
    return values[run_starts(values)]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows in sorted columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray] | None = None
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets.

    If ``right`` is omitted, ``left`` is compared with itself and the diagonal is not meaningful.
    Sizes are computed as a product of incidence matrices, restricted to values shared by two sets.
    """
    sides = [
        _IncidenceMatrix(sets) for sets in ([left] if right is None else [left, right])
    ]
    all_values = np.sort(
        sides[0].values
        if right is None
        else np.concatenate([distinct(s.values) for s in sides])
    )
    shared_values = distinct(all_values[1:][all_values[1:] == all_values[:-1]])
    sizes = np.zeros((sides[0].count, sides[-1].count), np.int32)
    chunk_size = max(_MAX_MATRIX_CELLS // sum(side.count for side in sides), 1)
    for start in range(0, len(shared_values), chunk_size):
        matrices = [
            side.matrix(shared_values[start : start + chunk_size]) for side in sides
        ]
        sizes += (matrices[0] @ matrices[-1].T).astype(np.int32)
    return sizes


def from_arrow(lists: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert Arrow lists to NumPy views of their values."""
    lists = lists.combine_chunks()
    values = lists.values.to_numpy()
    offsets = lists.offsets.to_pylist()
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


def to_arrow(sets: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert sets to an Arrow list array."""
    return pa.array(sets, pa.list_(pa.int64()))


class _IncidenceMatrix:
    """Sparse membership matrix with one row per set and one column per value."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.count = len(sets)
        self.values = np.concatenate(sets)
        self._rows = np.repeat(np.arange(len(sets)), [len(values) for values in sets])

    def matrix(self, columns: np.ndarray) -> np.ndarray:
        """Return a dense 0/1 matrix marking which of the sorted ``columns`` each set contains."""
        candidates = np.flatnonzero(
            (self.values >= columns[0]) & (self.values <= columns[-1])
        )
        col_indices = np.searchsorted(columns, self.values[candidates])
        is_match = columns[col_indices] == self.values[candidates]
        matrix = np.zeros((self.count, len(columns)), np.float32)
        matrix[self._rows[candidates[is_match]], col_indices[is_match]] = 1
        return matrix
