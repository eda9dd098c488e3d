"""Boosted regression trees: hyperparameters, data structures and leaf assignment."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np

from panelcast.models.bins import DEFAULT_BINS, MAX_BINS, InputBins

GROWTHS = ("depthwise", "leafwise", "symmetric")

# Direct comparison costs one unit per row plus a fixed overhead for each split. A table lookup
# handles all splits in a level but costs more per row. Each level uses the cheaper strategy.
_FORK_COST, _LOOKUP_ROW_COST = 40_000, 20

# A path lookup table needs this many splits to be worthwhile, and stays small up to this depth.
_MIN_PATH_FORKS, _MAX_PATH_LEVELS = 12, 12

# Maximum leaves per tree for bitmask scoring, and its batch size in (row, tree) pairs.
_MAX_MASKED_LEAVES, _MASKS_AT_ONCE = 32, 2**16


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for boosted regression trees with squared error loss.

    Attributes:
        growth: ``depthwise`` splits every node down to ``max_depth``. ``leafwise`` always splits
            the leaf with the highest gain, up to ``max_leaves``. ``symmetric`` uses one split rule
            per level, down to ``max_depth``, skipping nodes that it would split too unevenly.
        l1_penalty: Subtracted from the magnitude of a leaf's residual sum.
        l2_penalty: Added to a leaf's row count.
        bins: The maximum number of bins per input, from 4 to 254. More bins allow finer
            thresholds but make every level's histograms larger.
    """

    growth: str = "depthwise"
    trees: int = 40
    max_depth: int = 4
    max_leaves: int = 15
    learning_rate: float = 0.2
    min_leaf_rows: int = 10
    l1_penalty: float = 0.0
    l2_penalty: float = 1.0
    bins: int = DEFAULT_BINS

    def __post_init__(self) -> None:
        if self.growth not in GROWTHS:
            raise ValueError(f"unknown tree growth: {self.growth!r}")
        if min(self.trees, self.max_depth, self.max_leaves - 1, self.min_leaf_rows) < 1:
            raise ValueError(
                f"trees, depth, splits and leaf rows must be positive: {self}"
            )
        if self.learning_rate <= 0 or min(self.l1_penalty, self.l2_penalty) < 0:
            raise ValueError(
                f"the learning rate must be positive and no penalty negative: {self}"
            )
        if not 4 <= self.bins <= MAX_BINS:
            raise ValueError(f"bins must lie between 4 and {MAX_BINS}, not {self.bins}")

    @property
    def most_leaves(self) -> int:
        """The maximum number of leaves per tree."""
        return self.max_leaves if self.growth == "leafwise" else 2**self.max_depth


# Conventional default hyperparameters for each growth policy.
FAMILY_DEFAULTS = {
    "depthwise": TreeSettings(
        "depthwise",
        trees=100,
        max_depth=6,
        learning_rate=0.3,
        min_leaf_rows=1,
        l2_penalty=1.0,
    ),
    "leafwise": TreeSettings(
        "leafwise",
        trees=100,
        max_leaves=31,
        learning_rate=0.1,
        min_leaf_rows=20,
        l2_penalty=0.0,
    ),
    "symmetric": TreeSettings(
        "symmetric",
        trees=1000,
        max_depth=6,
        learning_rate=0.03,
        min_leaf_rows=1,
        l2_penalty=3.0,
    ),
}


class Tree(NamedTuple):
    """A tree stored as one split matrix per level, plus each leaf's value and training row count.

    A split is ``(leaf, input, first, width)``. It creates the next leaf from the rows of ``leaf``
    whose bin code for ``input`` lies in ``[first, first + width]``. Codes wrap modulo 256, so the
    range can also represent the complement of another range.
    """

    levels: Sequence[np.ndarray]
    values: np.ndarray
    rows: np.ndarray | None = None

    def expected_values(self) -> list[np.ndarray]:
        """Return each node's mean value over its training rows, at the root and after each level."""
        if self.rows is None:
            raise ValueError(
                "this tree was saved without its leaves' row counts; train it again"
            )
        totals = self.values * self.rows
        counts = self.rows.astype(float)
        means = [self.values]
        for splits in reversed(self.levels):
            num_parents = len(counts) - len(splits)
            for sums in (totals, counts):
                np.add.at(sums, splits[:, 0], sums[num_parents:].copy())
            totals = totals[:num_parents]
            counts = counts[:num_parents]
            means.append(totals / counts)
        return means[::-1]

    def to_json(self) -> list:
        """Convert the tree to a JSON-serialisable list."""
        leaf_data = (
            array.tolist() for array in (self.values, self.rows) if array is not None
        )
        return [[splits.tolist() for splits in self.levels], *leaf_data]

    @classmethod
    def from_json(cls, data: list) -> "Tree":
        """Restore a tree from the output of ``to_json``."""
        return cls([*map(np.array, data[0])], *map(np.array, data[1:]))


class Paths(NamedTuple):
    """Leaf lookup table for a symmetric tree, indexed by a row's split decisions packed as bits.

    Attributes:
        rules: The ``input``, ``first`` and ``width`` of each level.
        leaves: The leaf index for each path.
    """

    rules: list[list[int]]
    leaves: np.ndarray

    @classmethod
    def of(cls, levels: Sequence[np.ndarray]) -> "Paths | None":
        """Build the table, or return None if the tree is too deep, too small or not symmetric.

        A tree is symmetric if all splits in each level use the same rule or its complement.
        """
        if len(levels) > _MAX_PATH_LEVELS or sum(map(len, levels)) < _MIN_PATH_FORKS:
            return None
        if any((splits[:, 1] != splits[0, 1]).any() for splits in reversed(levels)):
            return None
        rules = [splits[0, 1:].tolist() for splits in levels]
        leaves = np.zeros(1, np.intp)
        num_leaves = 1
        for splits, (_, first, width) in zip(levels, rules):
            shift = (splits[:, 2] - first) & 255
            widths = splits[:, 3]
            matches_rule = (shift == 0) & (widths == width)
            if not (
                matches_rule | (shift == width + 1) & (widths == 254 - width)
            ).all():
                return None
            children = np.arange(num_leaves).repeat(2)
            children[2 * splits[:, 0] + matches_rule] = np.arange(
                num_leaves, num_leaves + len(splits)
            )
            leaves = children.reshape(-1, 2).take(leaves, 0).ravel()
            num_leaves = num_leaves + len(splits)
        return cls(rules, leaves.astype(np.min_scalar_type(num_leaves)))

    def taken(self, codes: np.ndarray) -> np.ndarray:
        """Return the path index of each binned row."""
        path = np.zeros(codes.shape[1], np.min_scalar_type(len(self.leaves) - 1))
        for column, first, width in self.rules:
            path += path
            path += (codes[column] - first <= width).view(np.uint8)
        return path


class LeafMasks:
    """Scores small trees together using bitmasks instead of traversal (Lucchese et al. 2015).

    Each (input, bin code, tree) has a mask with one bit set per leaf reachable with that code.
    The bitwise AND of a row's masks has exactly one bit set, which identifies its leaf.
    """

    def __init__(self, trees: Sequence[Tree], bins: Sequence[InputBins]):
        max_leaves = max(len(tree.values) for tree in trees)
        bits = (1 << np.arange(max_leaves)).astype(
            np.min_scalar_type(2**max_leaves - 1)
        )
        codes = np.arange(max(input_bins.code_count for input_bins in bins))
        self._masks = np.empty((len(bins), len(codes), len(trees)), bits.dtype)
        self._values = np.zeros((len(trees), max_leaves))
        for tree_index, tree in enumerate(trees):
            reachable = np.zeros((max_leaves, len(bins), len(codes)), bool)
            reachable[0] = True
            splits = (split for level in tree.levels for split in level.tolist())
            for new_leaf, (leaf, column, first, width) in enumerate(splits, 1):
                goes_to_new_leaf = (codes - first) & 255 <= width
                reachable[new_leaf] = reachable[leaf]
                reachable[new_leaf, column] &= goes_to_new_leaf
                reachable[leaf, column] &= ~goes_to_new_leaf
            self._masks[:, :, tree_index] = np.bitwise_or.reduce(
                reachable * bits[:, None, None]
            )
            self._values[tree_index, : len(tree.values)] = tree.values

    def total(self, codes: np.ndarray) -> np.ndarray:
        """Sum the leaf values across trees for each binned row."""
        (num_trees, max_leaves), total = self._values.shape, np.empty(codes.shape[1])
        batch_size = max(_MASKS_AT_ONCE // num_trees, 1)
        tree_offsets = max_leaves * np.arange(num_trees)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(total), batch_size)
        ):
            row_masks = (
                masks.take(column, 0)
                for masks, column in zip(self._masks, codes[:, batch])
            )
            leaves = np.bitwise_count(reduce(np.bitwise_and, row_masks) - 1)
            total[batch] = self._values.take(leaves + tree_offsets, mode="wrap").sum(
                axis=1
            )
        return total


class Leaves:
    """Tracks each row's leaf in one or more trees, given one array of bin codes per input."""

    def __init__(self, codes: np.ndarray, trees: int = 1):
        self._codes = codes
        self._tree = np.arange(trees)
        self.of_row = self._tree.astype(np.min_scalar_type(trees))[:, None].repeat(
            len(codes[0]), 1
        )

    def descend(self, levels: Sequence[np.ndarray]) -> "Leaves":
        """Route the rows through the given levels of splits, updating their leaf assignments."""
        if len(self._tree) == 1 and (paths := Paths.of(levels)):
            self._tree = self._tree.repeat(1 + sum(map(len, levels)))
            self.of_row = paths.leaves.take(paths.taken(self._codes), mode="wrap")[None]
            return self
        for splits in levels:
            first_new_leaf = len(self._tree)
            self._tree = np.concatenate([self._tree, self._tree[splits[:, 0]]])
            self.of_row = self.of_row.astype(
                np.min_scalar_type(len(self._tree)), copy=False
            )
            comparison_cost = (len(splits) - 3) * (self._codes.shape[1] + _FORK_COST)
            if comparison_cost < _LOOKUP_ROW_COST * self.of_row.size:
                self._compare(splits, first_new_leaf)
            else:
                self._look_up(splits, first_new_leaf)
        return self

    def values(self, leaf_values: np.ndarray) -> np.ndarray:
        """Return each row's leaf value for each tree."""
        return leaf_values.take(self.of_row, mode="wrap")

    @cached_property
    def _code_count(self) -> int:
        return int(self._codes.max(initial=0)) + 1

    def _compare(self, splits: np.ndarray, first_new_leaf: int) -> None:
        id_type = self.of_row.dtype.type
        for new_leaf, (leaf, column, first, width) in enumerate(
            splits.tolist(), first_new_leaf
        ):
            leaf_ids = self.of_row[self._tree[leaf]]
            goes_to_new_leaf = self._codes[column] - first <= width
            goes_to_new_leaf &= leaf_ids == leaf
            np.maximum(
                leaf_ids,
                goes_to_new_leaf.view(np.uint8) * id_type(new_leaf),
                out=leaf_ids,
            )

    def _look_up(self, splits: np.ndarray, first_new_leaf: int) -> None:
        leaf, column, first, width = splits.T[:, :, None]
        num_rows = self._codes.shape[1]
        leaves = np.arange(len(self._tree), dtype=self.of_row.dtype)
        column_offsets = np.zeros(first_new_leaf, np.intp)
        column_offsets[leaf] = column * num_rows
        children = leaves[:first_new_leaf, None].repeat(self._code_count, 1)
        goes_to_new_leaf = (np.arange(self._code_count) - first) & 255 <= width
        children[leaf[:, 0]] = np.where(
            goes_to_new_leaf, leaves[first_new_leaf:, None], leaf
        )
        lookup_indices = self.of_row.astype(np.intp)
        code_indices = column_offsets.take(lookup_indices, mode="wrap")
        code_indices += np.arange(num_rows)
        lookup_indices *= self._code_count
        lookup_indices += self._codes.take(code_indices, mode="wrap")
        self.of_row = children.take(lookup_indices, mode="wrap")


@dataclass(frozen=True)
class TreeModel:
    """Boosted trees. A prediction is ``base`` plus ``unit`` times the sum of the leaf values."""

    settings: TreeSettings
    bins: Sequence[InputBins]
    base: float
    unit: float
    trees: Sequence[Tree]
    gains: Sequence[float]

    @property
    def inputs(self) -> list[str]:
        """The model's input column names."""
        return [bins.name for bins in self.bins]

    @property
    def nbytes(self) -> int:
        """The estimated size of the trees and bins in bytes."""
        num_leaves = sum(len(tree.values) for tree in self.trees)
        return 8 * (sum(bins.code_count for bins in self.bins) + 6 * num_leaves)

    def importances(self) -> dict[str, float]:
        """Return each input's share of the total gain in descending order, breaking ties by name."""
        total_gain = sum(self.gains) or 1.0
        shares = (
            (name, gain / total_gain) for name, gain in zip(self.inputs, self.gains)
        )
        return dict(sorted(shares, key=lambda pair: (-pair[1], pair[0])))

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Predict from a matrix with one column per input and NaN for missing values."""
        codes = self._encode(values)
        total = (
            self._small_trees.total(codes)
            if self._small_trees
            else np.zeros(len(values))
        )
        for tree, paths in self._large_trees:
            if paths:
                total += tree.values.take(paths.leaves).take(
                    paths.taken(codes), mode="wrap"
                )
            else:
                total += Leaves(codes).descend(tree.levels).values(tree.values)[0]
        return self.base + self.unit * total

    def explain(self, values: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean training prediction and each input's additive contribution per row.

        For each split on a row's decision path, the change in expected value from parent to
        child, measured on the training rows, is attributed to the split's input.
        """
        codes = self._encode(values)
        mean = 0.0
        contributions = np.zeros(values.shape)
        for tree in self.trees:
            leaves = Leaves(codes)
            expected = tree.expected_values()
            mean += expected[0][0]
            for splits, before, after in zip(tree.levels, expected, expected[1:]):
                split_inputs = np.full(len(before), -1)
                split_inputs[splits[:, 0]] = splits[:, 1]
                parent = leaves.of_row[0].copy()
                child = leaves.descend([splits]).of_row[0]
                rows = np.flatnonzero(split_inputs[parent] >= 0)
                contributions[rows, split_inputs[parent[rows]]] += (
                    after[child[rows]] - before[parent[rows]]
                )
        return self.base + self.unit * mean, self.unit * contributions

    @cached_property
    def _small_trees(self) -> LeafMasks | None:
        small_trees = [
            tree for tree in self.trees if len(tree.values) <= _MAX_MASKED_LEAVES
        ]
        return LeafMasks(small_trees, self.bins) if small_trees else None

    @cached_property
    def _large_trees(self) -> list[tuple[Tree, Paths | None]]:
        large_trees = (
            tree for tree in self.trees if len(tree.values) > _MAX_MASKED_LEAVES
        )
        return [(tree, Paths.of(tree.levels)) for tree in large_trees]

    def _encode(self, values: np.ndarray) -> np.ndarray:
        return np.array(
            [bins.encode(column) for bins, column in zip(self.bins, values.T)]
        )

    def to_json(self) -> dict:
        """Convert the model to a JSON-serialisable dict."""
        return {
            "settings": asdict(self.settings),
            "bins": [asdict(bins) for bins in self.bins],
            "base": self.base,
            "unit": self.unit,
            "trees": [tree.to_json() for tree in self.trees],
            "gains": list(self.gains),
        }

    @classmethod
    def from_json(cls, data: dict) -> "TreeModel":
        """Restore a model from the output of ``to_json``."""
        return cls(
            TreeSettings(**data["settings"]),
            [InputBins(**bins) for bins in data["bins"]],
            data["base"],
            data["unit"],
            [Tree.from_json(tree) for tree in data["trees"]],
            data["gains"],
        )
