"""Feature binning and the candidate tree splits over the binned features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

DEFAULT_BINS = 63

# A bin code is one byte. Code 0 is reserved for missing values; value bins follow in ascending order.
MAX_BINS = 254

_SUMMARY_RANGES = 4096


@dataclass(frozen=True)
class ValueCounts:
    """A mergeable summary of value counts per ascending range, plus a missing value count.

    Each range spans the minimum to the maximum of the values that share a bit prefix. The prefix
    is as long as possible within a limit of a few thousand ranges, so fewer distinct values than
    that are counted exactly. Merging partial summaries gives exactly the summary of the full data.
    """

    lows: np.ndarray
    highs: np.ndarray
    counts: np.ndarray
    gaps: float = 0

    def __len__(self) -> int:
        return len(self.counts)

    @classmethod
    def of(cls, values: np.ndarray) -> "ValueCounts":
        """Summarize an array of values, treating NaN as missing."""
        present = np.sort(values[~np.isnan(values)]) + 0.0
        return cls(
            present, present, np.ones(len(present)), len(values) - len(present)
        )._coarsened()

    def merged(self, other: "ValueCounts") -> "ValueCounts":
        """Return this summary merged with ``other``."""
        return self._beside(other)._coarsened()

    def crowded(self, bin_count: int) -> list[tuple[float, float]]:
        """Return the bounds of multi-value ranges that exceed one bin's share of the total count."""
        oversized = self._only(
            (self.lows < self.highs) & (self.counts * bin_count > self.counts.sum())
        )
        return list(zip(oversized.lows.tolist(), oversized.highs.tolist()))

    def refined(self, range_summary: "ValueCounts") -> "ValueCounts":
        """Return a copy with one range replaced by a finer summary of that range's values."""
        return self._only(self.lows != range_summary.lows[0])._beside(range_summary)

    def thinned(self, range_count: int) -> "ValueCounts":
        """Merge adjacent ranges into about ``range_count`` equal-frequency ranges.

        A range at or above the target size stays separate, and the others share the remaining ranges.
        """
        if len(self) <= range_count:
            return self
        remaining_counts = np.cumsum(np.sort(self.counts))[::-1][:range_count]
        target_size = (remaining_counts / np.arange(range_count, 0, -1)).min()
        weights = np.minimum(self.counts, target_size)
        is_heavy = self.counts >= target_size
        bucket_ids = (np.cumsum(weights) - weights / 2) // target_size
        return self._joined((np.diff(bucket_ids) > 0) | is_heavy[1:] | is_heavy[:-1])

    def _coarsened(self) -> "ValueCounts":
        lows = self.lows.view(np.uint64)
        highs = self.highs.view(np.uint64)
        bit_diffs = lows[1:] ^ lows[:-1]
        excess_diffs = np.sort(bit_diffs)[: 1 - _SUMMARY_RANGES]
        dropped_bits = int(
            max(excess_diffs.max(initial=0), (lows ^ highs).max(initial=0))
        ).bit_length()
        return self._joined(bit_diffs >> dropped_bits > 0)

    def _joined(self, is_boundary: np.ndarray) -> "ValueCounts":
        starts = np.flatnonzero(np.append(len(self) > 0, is_boundary))
        lows = self.lows[starts]
        highs = np.maximum.reduceat(self.highs, starts)
        return ValueCounts(lows, highs, np.add.reduceat(self.counts, starts), self.gaps)

    def _beside(self, other: "ValueCounts") -> "ValueCounts":
        columns = np.hstack(
            [[summary.lows, summary.highs, summary.counts] for summary in (self, other)]
        )
        return ValueCounts(*columns, self.gaps + other.gaps)._only(columns[0].argsort())

    def _only(self, indexer: np.ndarray) -> "ValueCounts":
        return ValueCounts(
            self.lows[indexer], self.highs[indexer], self.counts[indexer], self.gaps
        )


@dataclass(frozen=True)
class InputBins:
    """The bins of one input feature.

    Attributes:
        edges: The ascending upper bounds of all value bins except the last.
        gap_code: The bin code for missing values. It is 0 if the training data had any, so that
            each split learns which way to route them, and otherwise the bin of the median.
    """

    name: str
    edges: Sequence[float]
    gap_code: int

    @classmethod
    def of(
        cls, name: str, summary: ValueCounts, bin_count: int = DEFAULT_BINS
    ) -> "InputBins":
        """Build up to ``bin_count`` quantile bins, or one per distinct value if there are that few.

        Any non-constant feature gets at least one edge, however skewed it is.
        """
        bins = next(
            s
            for s in map(summary.thinned, range(bin_count, 0, -1))
            if len(s) <= bin_count
        )
        below, above = bins.highs[:-1], bins.lows[1:]
        midpoints = below / 2 + above / 2
        edges = np.where((below <= midpoints) & (midpoints < above), midpoints, below)
        median_code = 1 + np.cumsum(bins.counts).searchsorted(
            bins.counts.sum() // 2, "right"
        )
        return cls(name, edges.tolist(), 0 if summary.gaps else int(median_code))

    @classmethod
    def from_values(
        cls, name: str, values: np.ndarray, bin_count: int = DEFAULT_BINS
    ) -> "InputBins":
        """Build bins from in-memory values, treating NaN as missing."""
        return cls.of(name, ValueCounts.of(values), bin_count)

    def encode(self, values: np.ndarray) -> np.ndarray:
        """Return the bin code of each value.

        Uses a vectorized, branchless binary search. Searching for one value at a time is several
        times slower because of branch mispredictions.
        """
        steps = len(self.edges).bit_length()
        values = np.ascontiguousarray(values)
        edges = np.full(2**steps, np.inf)
        codes = np.zeros(len(values), np.uint8)
        edges[: len(self.edges)] = self.edges
        for step in (np.uint8(2**power) for power in reversed(range(steps))):
            codes += (edges[step - 1 :].take(codes, mode="wrap") < values).view(
                np.uint8
            ) * step
        codes += 1
        codes[np.isnan(values)] = self.gap_code
        return codes

    @property
    def code_count(self) -> int:
        """The number of bin codes, including the one for missing values."""
        return len(self.edges) + 2

    @property
    def left_ranges(self) -> list[tuple[int, int]]:
        """The first and last bin code that each candidate split routes left."""
        thresholds = range(1, len(self.edges) + 1)
        ranges = [(1, last) for last in thresholds]
        if self.gap_code == 0:
            ranges += [(0, last) for last in (0, *thresholds)]
        return ranges


class HistogramLayout(NamedTuple):
    """One histogram cell per bin code of each splittable feature, or of one feature if there are none.

    Attributes:
        counted: The indices of the features that histograms cover.
        first_cell: The start offset of each of those features, followed by the end offset of the last.
        usual_cell: Each feature's missing value cell if it has one, and otherwise its median's cell.
    """

    counted: list[int]
    first_cell: np.ndarray
    usual_cell: np.ndarray
    cell_count: int


class SplitRules:
    """All candidate splits over the given features, indexed, plus a final rule that routes all rows left.

    Attributes:
        sides: Per rule, the ``input``, ``first`` and ``width`` of the split in two forms: one that
            moves the rows of the left child, and one that moves those of the right child.
        layout: The few attributes needed to build histograms, for sending to tasks.
    """

    def __init__(self, inputs: Sequence[InputBins]):
        self.input_count = len(inputs)
        splits = [
            (index, *bounds)
            for index, bins in enumerate(inputs)
            for bounds in bins.left_ranges
        ]
        self.counted = sorted({index for index, _, _ in splits}) or [0]
        self.first_cell = np.cumsum(
            [0, *(inputs[index].code_count for index in self.counted)]
        )
        self.usual_cell = self.first_cell[:-1] + [
            inputs[index].gap_code for index in self.counted
        ]
        self.cell_count = int(self.first_cell[-1])
        self.layout = HistogramLayout(
            self.counted, self.first_cell, self.usual_cell, self.cell_count
        )
        index, first, last = np.array(
            [*splits, (self.counted[0], 0, self.first_cell[1] - 1)]
        ).T
        left = (index, first, last - first)
        right = (index, last + 1, 254 - (last - first))
        self.sides = np.array([left, right]).transpose(2, 0, 1)
        first_cell = self.first_cell[np.searchsorted(self.counted, index)]
        self._start = first_cell + first
        self._stop = first_cell + last + 1

    def left_totals(self, histograms: np.ndarray) -> np.ndarray:
        """Sum, along the last axis, the histogram cells that each rule routes left."""
        prefix_sums = np.zeros((*histograms.shape[:-1], self.cell_count + 1))
        histograms.cumsum(axis=-1, out=prefix_sums[..., 1:])
        return prefix_sums.take(self._stop, axis=-1) - prefix_sums.take(
            self._start, axis=-1
        )
