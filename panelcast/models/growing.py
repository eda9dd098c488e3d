"""Histogram-based tree growing, one level at a time.

A ``TreeGrower`` only consumes histograms, so it works the same whether they come from one block
of rows or are aggregated over many. It can grow the next tree for several models at once; their
leaves then share one index space, with the roots first.
"""

import math
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from panelcast.models.bins import HistogramLayout, SplitRules
from panelcast.models.trees import Tree, TreeSettings

# Approximate number of values per chunk, chosen to fit in the CPU cache.
CACHED_VALUES = 2**16

# A split must improve its node's score by more than floating-point rounding error.
_MIN_RELATIVE_GAIN = 1e-12

# Replaces a zero L2 penalty so that an empty child scores 0 instead of dividing by zero.
_DIVISION_EPSILON = 1e-100

# A feature is sparse if less than this fraction of rows differ from its default bin.
# Only those rows are read.
_RARE_FRACTION = 0.05

# Minimum row counts for aggregating features in pairs: in total, and per pair of bin codes.
_MIN_PAIRED_ROWS, _ROWS_PER_PAIR = 2**13, 1.5

_NEVER = np.iinfo(np.intp).max


class _PairedCodes:
    """Packs the bin codes of each feature pair into one integer, halving the additions per row.

    The marginals of a pair's joint histogram are the histograms of its two features.
    """

    def __init__(
        self, codes: np.ndarray, first_cell: np.ndarray, bin_counts: np.ndarray
    ):
        self._width = width = int(bin_counts.max())
        self.codes = codes[::2].astype(np.uint16) * width
        self.codes[: len(codes) // 2] += codes[1::2]
        self.size = len(self.codes) * width**2
        self.offsets = np.arange(
            0, self.size, width**2, np.min_scalar_type(self.size)
        )[:, None]
        self._used = np.flatnonzero(np.arange(width) < bin_counts[:, None])
        self._cells = (first_cell + np.arange(width)).take(self._used)

    def margins(self, sums: np.ndarray, cell_count: int) -> np.ndarray:
        """Marginalise each leaf's joint histograms into one histogram of ``cell_count`` cells."""
        joint = sums.reshape(-1, len(self.codes), self._width, self._width)
        marginals = np.stack([joint.sum(axis=3), joint.sum(axis=2)], axis=2)
        histograms = np.zeros((len(joint), cell_count))
        histograms[:, self._cells] = marginals.reshape(len(joint), -1).take(
            self._used, 1
        )
        return histograms.ravel()


class HistogramBuilder:
    """Builds histograms from the bin codes of a block's training rows.

    A builder is created for every pass, so codes stay as bytes until a histogram needs their rows.
    If ``counts`` is given, each row represents that many rows and holds the sum of their residuals.
    """

    def __init__(
        self,
        codes: np.ndarray,
        rules: SplitRules | HistogramLayout,
        counts: np.ndarray | None = None,
    ):
        self._cell_count = rules.cell_count
        self._counts = np.ones(codes.shape[1], np.uint8) if counts is None else counts
        features = np.array(rules.counted)
        first_cell = rules.first_cell[:-1]
        n_rows = codes.shape[1]
        defaults = (rules.usual_cell - first_cell).astype(codes.dtype)
        n_non_default = [
            np.count_nonzero(codes[i] != code) for i, code in zip(features, defaults)
        ]
        is_sparse = np.array(n_non_default) < _RARE_FRACTION * n_rows
        # Always treat the first feature as dense, because its cells sum to the leaf totals.
        is_sparse[0], self._first_cells = False, slice(rules.first_cell[1])
        dense = features[~is_sparse]
        self._usual_cells = rules.usual_cell[is_sparse]
        self._codes = np.ascontiguousarray(
            codes if len(dense) == len(codes) else codes[dense]
        )
        self._offsets = first_cell[~is_sparse, None].astype(
            np.min_scalar_type(rules.cell_count)
        )
        self._code_counts = np.diff(rules.first_cell)[~is_sparse]
        self._rows_for_pairs = _ROWS_PER_PAIR * int(self._code_counts.max()) ** 2
        sparse_codes = codes[features[is_sparse]]
        sparse_idx, self._raised_rows = np.divmod(
            np.flatnonzero(sparse_codes != defaults[is_sparse, None]), n_rows
        )
        non_default_cells = (
            sparse_codes[sparse_idx, self._raised_rows]
            + first_cell[is_sparse][sparse_idx]
        )
        self._raised_cells = non_default_cells, self._usual_cells[sparse_idx]

    def histograms(
        self, residual: np.ndarray, leaf_ids: np.ndarray, leaves: range
    ) -> np.ndarray:
        """Return training residual sums and counts for the newest leaves: (2, leaves, cells).

        Residuals are integer-valued. ``residual`` and ``leaf_ids`` have shape (models, rows).
        """
        return self.histograms_of_each([residual], leaf_ids, leaves)[0]

    def histograms_of_each(
        self, residuals: Sequence[np.ndarray], leaf_ids: np.ndarray, leaves: range
    ) -> list[np.ndarray]:
        """Build histograms for several residual arrays on the same leaves, with one row lookup."""
        totals = self._add_up(residuals, leaf_ids, leaves)
        hists = totals.reshape(len(totals), len(leaves), -1)
        if len(self._usual_cells):
            leaf_totals = hists[:, :, self._first_cells].sum(axis=2, keepdims=True)
            hists[:, :, self._usual_cells] = leaf_totals
            leaf = leaf_ids.take(self._raised_rows, 1)
            model, entries = (leaf >= leaves.start).nonzero()
            first_cell = (
                leaf[model, entries].astype(np.intp) - leaves.start
            ) * self._cell_count
            rows = self._raised_rows[entries]
            weights = [
                *(residual[model, rows] for residual in residuals),
                self._counts[rows],
            ]
            for ufunc, cells in zip((np.add, np.subtract), self._raised_cells):
                indices = first_cell + cells[entries]
                for total, weight in zip(totals, weights):
                    ufunc.at(total, indices, weight.astype(float))
        return (
            [hists]
            if len(hists) == 2
            else [hists[[i, -1]] for i in range(len(residuals))]
        )

    @cached_property
    def _pairs(self) -> _PairedCodes:
        return _PairedCodes(self._codes, self._offsets, self._code_counts)

    def _add_up(
        self, residuals: Sequence[np.ndarray], leaf_ids: np.ndarray, leaves: range
    ) -> np.ndarray:
        """Return one row of per-cell sums for each residual array, followed by a row of counts.

        Adding a large constant per row packs the count into the first sum. If the packed value
        would lose precision, the sum and count are aggregated separately.
        """
        train_rows = self._codes.shape[1]
        rows, weights, counts = (
            None,
            [r[0, :train_rows] for r in residuals],
            self._counts,
        )
        if leaves.stop > 1:
            is_selected = leaf_ids >= leaves.start
            is_selected[:, train_rows:] = False
            selected = np.flatnonzero(is_selected)
            rows = selected if len(leaf_ids) == 1 else selected % leaf_ids.shape[1]
            leaf_offsets = leaf_ids.take(selected, mode="wrap") - leaves.start
            weights = [r.take(selected, mode="wrap") for r in residuals]
            counts = counts.take(rows, mode="wrap")

        codes = self._codes
        offsets = self._offsets
        cells_per_leaf = self._cell_count
        is_paired = len(counts) >= max(
            _MIN_PAIRED_ROWS, self._rows_for_pairs * len(leaves)
        )
        if is_paired:
            codes = self._pairs.codes
            offsets = self._pairs.offsets
            cells_per_leaf = self._pairs.size
        n_features = len(codes)
        size = len(leaves) * cells_per_leaf

        def sum_by_cell(cells: np.ndarray, values: np.ndarray) -> np.ndarray:
            sums = np.bincount(
                cells, values[None].repeat(n_features, axis=0).ravel(), size
            )
            return self._pairs.margins(sums, self._cell_count) if is_paired else sums

        chunk_size = max(CACHED_VALUES, (8 if is_paired else 4) * size) // n_features
        totals = np.zeros((len(weights) + 1, len(leaves) * self._cell_count))
        for chunk in (
            slice(i, i + chunk_size) for i in range(0, len(counts), chunk_size)
        ):
            if rows is None:
                cells = codes[:, chunk] + offsets
            else:
                first_cell = (
                    leaf_offsets[chunk].astype(np.min_scalar_type(size))
                    * cells_per_leaf
                )
                cells = codes.take(rows[chunk], 1, mode="wrap") + first_cell
                cells += offsets
            cells = cells.ravel().astype(np.intp)
            for total, weight in zip(totals[1:], weights[1:]):
                total += sum_by_cell(cells, weight[chunk].astype(float, copy=False))
            sums, sizes = weights[0][chunk].astype(float, copy=False), counts[
                chunk
            ].astype(float)
            count_scale = 2.0 ** math.frexp(2 * np.abs(sums).sum() + 1)[1]
            if count_scale * (sizes.sum() + 1) > 2**53:
                totals[[0, -1]] += sum_by_cell(cells, sums), sum_by_cell(cells, sizes)
                continue
            packed = sum_by_cell(cells, sums + count_scale * sizes)
            unpacked_counts = np.rint(packed * (1 / count_scale))
            totals[-1] += unpacked_counts
            totals[0] += packed - unpacked_counts * count_scale
        return totals


class GrownTree(NamedTuple):
    """A fitted tree, its total gain per feature, and the row count of its smallest leaf."""

    tree: Tree
    gains: np.ndarray
    smallest_leaf: float


class TreeGrower:
    """Grows one tree per entry in ``settings``. All entries must use the same ``growth`` policy.

    Only the smaller child of each split needs a histogram; the larger child's is derived by
    subtracting it from the parent's.

    Attributes:
        levels: The splits made so far, in the format used by ``Tree``.
        wanted: The leaves whose histograms ``advance`` needs next; empty once growth is complete.
    """

    def __init__(
        self, rules: SplitRules, settings: Sequence[TreeSettings], unit: float
    ):
        self._rules = rules
        self._growth = settings[0].growth
        hyperparams = [
            (s.l1_penalty / unit, s.l2_penalty or _DIVISION_EPSILON, s.learning_rate)
            + (s.min_leaf_rows, s.max_depth, s.max_leaves - 1)
            for s in settings
        ]
        self._l1, self._l2, self._rate, *limits = np.array(hyperparams).T
        self._min_rows, self._max_depth, self._max_splits = limits
        self.levels: list[np.ndarray] = []
        self.wanted = range(len(settings))
        # Per leaf: its tree and totals, and the gain and best-first rank of the split that made it.
        self._tree = self._open = self._made_with = np.arange(len(settings))
        self._gain = np.zeros(len(settings))
        self._turn = np.full(len(settings), -1)
        self._totals = self._parents = self._spared = None

    def advance(self, histograms: np.ndarray) -> None:
        """Grow one level from the histograms of the leaves in ``wanted``."""
        left = self._rules.left_totals(histograms)
        if self.levels:
            left = np.concatenate([left, self._parents - left, self._spared], axis=1)
        else:
            self._totals = left[:, :, -1].copy()
        rule, gain, rank = self._choose(left)
        split = np.flatnonzero(rank < _NEVER)
        leaf = self._open[split]
        rule = rule[split]
        first_new_leaf = len(self._tree)

        left_totals = left[:, split, rule]
        parent_totals = self._totals[:, leaf]
        right_is_smaller = 2 * left_totals[1] > parent_totals[1]
        smaller_totals = np.where(
            right_is_smaller, parent_totals - left_totals, left_totals
        )
        self._totals[:, leaf] = parent_totals - smaller_totals
        self._totals = np.concatenate([self._totals, smaller_totals], axis=1)
        self._tree = np.concatenate([self._tree, self._tree[leaf]])
        self._gain = np.concatenate([self._gain, gain[split]])
        self._turn = np.concatenate([self._turn, rank[split]])
        if len(split):
            conditions = self._rules.sides[rule, right_is_smaller.view(np.uint8)]
            self.levels.append(np.concatenate([leaf[:, None], conditions], axis=1))

        self.wanted = range(0)
        if self._growth == "leafwise" or len(self.levels) < self._max_depth.max():
            # In a symmetric tree, the next rule also applies to nodes left unsplit at this level.
            unsplit = (
                np.flatnonzero(rank == _NEVER)
                if self._growth == "symmetric"
                else split[:0]
            )
            self.wanted = range(first_new_leaf, len(self._tree))
            new_leaves = np.arange(first_new_leaf, len(self._tree))
            self._open = np.concatenate([new_leaves, leaf, self._open[unsplit]])
            self._made_with = np.concatenate([new_leaves, new_leaves])
            self._parents = left if len(split) == len(rank) else left.take(split, 1)
            self._spared = left.take(unsplit, 1)

    def finish(self) -> tuple[list[GrownTree], np.ndarray]:
        """Return the trees and the leaf values in integer units, ordered by shared leaf index.

        Speculative splits whose rank later exceeded the split limit are pruned. Rows already
        assigned to a pruned leaf get the value of its nearest retained ancestor.
        """
        n_trees = len(self._rate)
        is_retained = self._turn < _NEVER
        splits = np.concatenate([np.zeros((n_trees, 4), np.intp), *self.levels])
        final_leaf = np.where(is_retained, np.arange(len(is_retained)), splits[:, 0])
        while not is_retained[final_leaf].all():
            final_leaf = final_leaf[final_leaf]
        sums, counts = (
            np.bincount(final_leaf, total)[final_leaf] for total in self._totals
        )
        step = _soft_threshold(sums, self._l1[self._tree]) / (
            counts + self._l2[self._tree]
        )
        values = np.rint(self._rate[self._tree] * step)

        trees = []
        level_starts = np.cumsum([n_trees, *map(len, self.levels)])
        for tree in range(n_trees):
            leaves = np.flatnonzero(is_retained & (self._tree == tree))
            tree_splits = splits[leaves]
            tree_splits[:, 0] = leaves.searchsorted(tree_splits[:, 0])
            ends = leaves.searchsorted(level_starts).tolist()
            levels = [
                tree_splits[start:end]
                for start, end in zip(ends, ends[1:])
                if start < end
            ]
            gains = np.bincount(
                tree_splits[:, 1], self._gain[leaves], self._rules.input_count
            )
            sizes = counts[leaves]
            trees.append(
                GrownTree(Tree(levels, values[leaves], sizes), gains, sizes.min())
            )
        return trees, values

    def _choose(self, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each open node's split rule, gain and rank (``_NEVER`` if it stays a leaf)."""
        tree = self._tree[self._open]
        node = np.arange(len(self._open))
        step = max(CACHED_VALUES // (4 * left.shape[2]), 1)
        gains = np.concatenate(
            [
                self._gains(left[:, i : i + step], tree[i : i + step, None])
                for i in node[::step]
            ]
        )
        if self._growth == "symmetric":
            gains = np.maximum(gains, 0)
            level_gains = np.array(
                [gains[tree == i].sum(axis=0) for i in range(len(self._rate))]
            )
            rule = level_gains.argmax(axis=1)[tree]
            smaller_count = np.minimum(
                left[1, node, rule], left[1, :, -1] - left[1, node, rule]
            )
            is_split = (level_gains[tree, rule] > 0) & (
                smaller_count >= self._min_rows[tree]
            )
        else:
            rule = gains.argmax(axis=1)
            is_split = gains[node, rule] > 0
        gain = gains[node, rule]
        rank = np.full(len(node), _NEVER)
        if self._growth == "leafwise":
            rank[is_split] = self._take_turns(self._made_with[is_split], gain[is_split])
        else:
            rank[is_split & (len(self.levels) < self._max_depth[tree])] = 0
        return rule, gain, rank

    def _gains(self, left: np.ndarray, tree: np.ndarray) -> np.ndarray:
        """Return the regularised loss reduction per node and rule; 0 if a child is too small."""
        right = left[:, :, -1:] - left
        l1 = self._l1[tree]
        l2 = self._l2[tree]
        gain = np.square(_soft_threshold(left[0], l1)) / (left[1] + l2)
        parent_score = gain[:, -1:] * (1 + _MIN_RELATIVE_GAIN)
        gain += np.square(_soft_threshold(right[0], l1)) / (right[1] + l2)
        gain -= parent_score
        gain *= np.minimum(left[1], right[1]) >= self._min_rows[tree]
        return gain

    def _take_turns(self, parent: np.ndarray, gain: np.ndarray) -> np.ndarray:
        """Insert new splits into the best-first split order and return their ranks.

        A split goes just before the first lower-gain split after its parent. Further growth can
        only move splits later in the order, so applying all splits within the limit at once
        produces the same tree as applying them sequentially, in far fewer passes.
        """
        existing = np.flatnonzero((self._turn >= 0) & (self._turn < _NEVER))
        queue = np.zeros((len(self._rate), int(self._max_splits.max()) + 1))
        queue[self._tree[existing], self._turn[existing]] = self._gain[existing]
        is_after_parent = np.arange(queue.shape[1]) > self._turn[parent, None]
        insert_at = (
            is_after_parent & (queue[self._tree[parent]] < gain[:, None])
        ).argmax(axis=1)

        tree = self._tree[np.concatenate([existing, parent])]
        gains = np.append(self._gain[existing], gain)
        positions = np.append(self._turn[existing], insert_at)
        order = np.lexsort((-gains, positions, tree))
        rank = order.argsort() - tree[order].searchsorted(tree)
        rank[rank >= self._max_splits[tree]] = _NEVER
        self._turn[existing] = rank[: len(existing)]
        return rank[len(existing) :]


def _soft_threshold(totals: np.ndarray, l1: np.ndarray) -> np.ndarray:
    return totals - np.minimum(np.maximum(totals, -l1), l1) if l1.any() else totals
