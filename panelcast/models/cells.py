"""Bin training rows and aggregate those with identical bin codes into cells.

No split can separate rows with identical codes, so their count and residual sum give the same
histograms as the individual rows. With few features, this bounds the cost of a tree by the number
of bin combinations, regardless of the row count. Rows are binned and aggregated map-side, so the
shuffle moves bytes instead of doubles and avoids skew from hot keys.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD

from panelcast.models.bins import InputBins
from panelcast.models.blocks import Placement, shuffle_into_blocks
from panelcast.models.sets import TrainingSets

# A record is a row of 64-bit words. Its key holds the bin codes, and its last key byte is 1 for
# holdout rows. Three doubles follow: row count, residual sum and sum of squared deviations.
_NUM_STATS = 3

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Cells(NamedTuple):
    """A block of one dataset's cells, with the training cells before the holdout cells.

    Attributes:
        codes: The bin codes, with one array row per feature.
        counts: The number of rows in each cell.
        scatter: The within-cell sum of squared deviations of the residuals, for the training and
            holdout splits. No tree can reduce this part of the error.
    """

    name: str
    codes: np.ndarray
    counts: np.ndarray
    train_cells: int
    scatter: np.ndarray

    def codes_of(self, columns: Sequence[int]) -> np.ndarray:
        """Return the bin codes for the given feature indices, which must be in ascending order."""
        return (
            self.codes
            if len(columns) == len(self.codes)
            else self.codes.take(columns, 0)
        )

    def squared_errors(self, residual_sums: np.ndarray) -> np.ndarray:
        """Return the training and holdout sums of squared errors, given each cell's residual sum."""
        squares = np.square(residual_sums, dtype=float)
        squares /= self.counts
        return self.scatter + _train_holdout_sums(squares, self.train_cells)


def shuffle_cells(
    sets: TrainingSets,
    bins: Mapping[str, Sequence[InputBins]],
    scales: Mapping[str, tuple[float, float]],
    placement: Placement,
) -> RDD[tuple[Cells, np.ndarray]]:
    """Shuffle each dataset into blocks of cells, paired with their residual sums from the baseline.

    A block's cells and their order depend only on the dataset's content, so a block that is reread,
    or recomputed after an executor is lost, stays aligned with its stored residuals.

    Args:
        scales: Per dataset, the baseline prediction and the quantization unit of its residuals.
    """
    columns = sets.value_columns
    key_word_count = len(columns) // 8 + 1

    def encode_rows(name: str, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        records = np.zeros((len(table), key_word_count + _NUM_STATS), np.uint64)
        key_bytes, (counts, sums, _) = _record_keys(records).view(
            np.uint8
        ), _record_stats(records)
        for index, (input_bins, column) in enumerate(zip(bins[name], columns)):
            key_bytes[:, index] = input_bins.encode(table[column].to_numpy())
        key_bytes[:, -1] = table["held_out"].to_numpy()
        baseline, unit = scales[name]
        counts[:], sums[:] = 1, np.rint((table["label"].to_numpy() - baseline) / unit)
        records = _merged(records)
        return (_digests(records) >> 32) * len(placement[name]) >> 32, records

    def build_block(
        name: str, block_number: int, payload: bytearray
    ) -> tuple[Cells, np.ndarray]:
        records = _merged(
            np.frombuffer(payload, np.uint64).reshape(-1, key_word_count + _NUM_STATS)
        )
        is_holdout = _record_keys(records).view(np.uint8)[:, -1]
        train_cells = len(records) - np.count_nonzero(is_holdout)
        records = records.take(is_holdout.argsort(kind="stable"), 0)
        codes = _record_keys(records).view(np.uint8)[:, : len(columns)].T.copy()
        counts, sums, scatter = _record_stats(records)
        counts = counts.astype(np.min_scalar_type(int(counts.max())))
        return (
            Cells(
                name,
                codes,
                counts,
                train_cells,
                _train_holdout_sums(scatter, train_cells),
            ),
            sums.copy(),
        )

    return shuffle_into_blocks(
        sets.examples.drop("digest"), placement, encode_rows, build_block
    )


def _record_keys(records: np.ndarray) -> np.ndarray:
    return records[:, :-_NUM_STATS]


def _record_stats(records: np.ndarray) -> np.ndarray:
    return records[:, -_NUM_STATS:].view(float).T


def _train_holdout_sums(values: np.ndarray, train_cells: int) -> np.ndarray:
    return np.array([values[:train_cells].sum(), values[train_cells:].sum()])


def _digests(records: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(records), np.uint64)
    for word in (*_record_keys(records).T, 0):
        hashes ^= word
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> 29
    return hashes


def _merged(records: np.ndarray) -> np.ndarray:
    """Aggregate records by key, sorted by key hash and then by key to resolve hash collisions."""
    hashes = _digests(records)
    order = hashes.argsort()
    records = records.take(order, 0)
    hashes = hashes.take(order)
    duplicates = np.flatnonzero(hashes[1:] == hashes[:-1])
    if (
        _record_keys(records)[duplicates] != _record_keys(records)[duplicates + 1]
    ).any():
        records = records.take(np.lexsort([*_record_keys(records).T, hashes]), 0)
        duplicates = duplicates[
            (
                _record_keys(records)[duplicates]
                == _record_keys(records)[duplicates + 1]
            ).all(axis=1)
        ]

    is_first = np.ones(len(records), bool)
    is_first[duplicates + 1] = False
    merged = records.compress(is_first, 0)
    cell_ids = is_first.cumsum() - 1
    (counts, sums, scatter), totals = _record_stats(records), _record_stats(merged)
    totals[0], totals[1] = np.bincount(cell_ids, counts), np.bincount(cell_ids, sums)
    deviations = sums / counts - (totals[1] / totals[0]).take(cell_ids)
    totals[2] = np.bincount(cell_ids, scatter + counts * deviations**2)
    return merged
