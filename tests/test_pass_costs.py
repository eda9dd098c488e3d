"""Tests for the per-block compute cost of tree training and scoring, using synthetic data."""

import numpy as np
import pytest

from panelcast.models import boosting
from panelcast.models.bins import InputBins, SplitRules
from panelcast.models.cells import Cells
from panelcast.models.growing import TreeGrower, HistogramBuilder
from panelcast.models.trees import Leaves, Tree, TreeModel, TreeSettings


def generate_random_block(row_count, values=(9, 5, 7)):
    rng = np.random.default_rng(0)
    codes = np.array(
        [rng.integers(0, count + 1, row_count, np.uint8) for count in values]
    )
    bins = [
        InputBins(f"in{i}", list(range(count - 1)), 0) for i, count in enumerate(values)
    ]
    block = Cells(
        "0", codes, rng.integers(1, 4, row_count, np.uint8), row_count, np.zeros(2)
    )
    return block, bins, rng.integers(-(2**20), 2**20, row_count, np.int32)


def reference_histograms(block, bins, residual, row_mask):
    inputs = [
        (codes[row_mask], input_bins.code_count)
        for codes, input_bins in zip(block.codes, bins)
    ]
    return [
        np.concatenate(
            [np.bincount(codes, weights[row_mask], size) for codes, size in inputs]
        ).tolist()
        for weights in (residual, block.counts)
    ]


def build_symmetric_tree(block, bins, residual, depth):
    """Grow a symmetric tree level by level and return it with the rows' leaf assignments."""
    rules = SplitRules(bins)
    leaves = Leaves(block.codes)
    grower = TreeGrower(
        rules, [TreeSettings("symmetric", max_depth=depth, min_leaf_rows=3)], 1.0
    )
    while grower.wanted:
        builder = HistogramBuilder(block.codes, rules, block.counts)
        previous_depth = len(grower.levels)
        grower.advance(builder.histograms(residual[None], leaves.of_row, grower.wanted))
        leaves.descend(grower.levels[previous_depth:])
    return grower.finish()[0][0].tree, leaves


def record_calls(monkeypatch, target, name):
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def test_models_with_identical_splits_share_leaf_assignments(monkeypatch):
    block, bins, residual = generate_random_block(2000)
    residuals = {index: residual + index for index in range(4)}
    widths = [3, 3, 5, 3]
    base_request = boosting._HistogramRequest(
        (0, 1, 2), SplitRules(bins).layout, leaves=range(1, 2)
    )
    requests = [
        base_request._replace(levels=[np.array([[0, 0, 0, width]])]) for width in widths
    ]
    descend_calls = record_calls(monkeypatch, Leaves, "descend")
    results = dict(
        boosting._compute_block_histograms(
            (block, residuals), dict(enumerate(requests))
        )
    )
    assert len(descend_calls) == 2
    for index, width in enumerate(widths):
        expected = reference_histograms(
            block, bins, residuals[index], block.codes[0] <= width
        )
        assert results[index, "histograms"][:, 0].tolist() == expected


@pytest.mark.parametrize("depth", [6, 8, 11])
def test_symmetric_tree_compares_each_row_once_per_level(monkeypatch, depth):
    block, bins, residual = generate_random_block(20_000, values=(254, 5, 7, 30))
    tree, expected = build_symmetric_tree(block, bins, residual, depth)
    monkeypatch.delattr(Leaves, "_compare")
    monkeypatch.delattr(Leaves, "_look_up")
    assert (Leaves(block.codes).descend(tree.levels).of_row == expected.of_row).all()


@pytest.mark.parametrize("values", [(9, 5, 7, 3), (63, 2, 40, 9, 63), (254, 254)])
def test_large_leaf_histogram_uses_one_addition_per_row_and_feature_pair(
    monkeypatch, values
):
    block, bins, residual = generate_random_block(250_000, values)
    residual = residual // 2**10
    builder = HistogramBuilder(block.codes, SplitRules(bins), block.counts)
    for leaf in (0, 1):
        leaf_ids = leaf * (residual > 0).view(np.uint8)
        expected = reference_histograms(block, bins, residual, leaf_ids == leaf)
        bincount_calls = record_calls(monkeypatch, np, "bincount")
        actual = builder.histograms(
            residual[None], leaf_ids[None], range(leaf, leaf + 1)
        )
        additions = sum(len(bin_indices) for bin_indices, *_ in bincount_calls)
        assert additions == (len(values) + 1) // 2 * np.count_nonzero(leaf_ids == leaf)
        assert actual[:, 0].tolist() == expected


def test_symmetric_trees_predict_without_traversal(monkeypatch):
    block, bins, residual = generate_random_block(5000)
    tree, leaves = build_symmetric_tree(block, bins, residual, 6)
    model = TreeModel(
        TreeSettings("symmetric"), bins, 1.0, 0.5, [tree, tree], [0.0] * 3
    )
    monkeypatch.delattr(Leaves, "descend")
    predictions = model.predict(np.where(block.codes, block.codes - 1.5, np.nan).T)
    assert (predictions == 1 + leaves.values(tree.values)[0]).all()


@pytest.mark.parametrize("count", [0, 1, 2, 62, 64, 253])
def test_binning_avoids_per_value_binary_search(monkeypatch, count):
    rng = np.random.default_rng(0)
    edges = np.sort(rng.normal(size=count))
    values = np.concatenate([rng.normal(size=999), edges, np.nextafter(edges, 9)])
    values = np.append(values, [np.inf, -np.inf])
    expected = (1 + np.searchsorted(edges, values)).tolist()
    monkeypatch.delattr(np, "searchsorted")
    codes = InputBins("x", edges.tolist(), 0).encode(np.append(values, np.nan))
    assert codes.dtype == np.uint8 and codes.tolist() == [*expected, 0]


@pytest.mark.parametrize("sizes", [(1, 2, 8), (9, 16), (17, 32, 33, 80)])
def test_small_trees_are_batch_scored_without_traversal(monkeypatch, sizes):
    block, bins, _ = generate_random_block(40_000, values=(254, 5, 30))
    rng, trees = np.random.default_rng(1), []
    for size in sizes:
        levels = [
            rng.integers([[leaf_count, 3, 256, 255]]) for leaf_count in range(1, size)
        ]
        trees.append(Tree(levels, rng.integers(-999, 999, size).astype(float)))
    expected = sum(
        Leaves(block.codes).descend(tree.levels).values(tree.values)[0]
        for tree in trees
    )
    model = TreeModel(TreeSettings(), bins, 1.0, 0.5, trees, [0.0] * 3)
    descend_calls = record_calls(monkeypatch, Leaves, "descend")
    predictions = model.predict(np.where(block.codes, block.codes - 1.5, np.nan).T)
    assert (predictions == 1 + expected / 2).all()
    assert len(descend_calls) == sum(size > 32 for size in sizes)
