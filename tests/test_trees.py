"""Tests that boosted trees match a brute-force search and are independent of partitioning."""

from dataclasses import replace
from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast import TreeSettings
from panelcast.models import boosting, sets
from panelcast.models.binning import find_bins
from panelcast.models.bins import InputBins, SplitRules, ValueCounts
from panelcast.models.boosting import FitRequest, TreeTrainer
from panelcast.models.growing import TreeGrower, HistogramBuilder
from panelcast.models.scoring import Predictor, predict, rows_without_model
from panelcast.models.training import horizon_sets, train_horizons
from panelcast.models.trees import GROWTHS, Leaves, TreeModel
from panelcast.settings import BLOCK_VALUES, BROADCAST_BYTES
from tests.brute_force import r_squared
from tests.building import (
    SIGNAL_ROLES,
    SIGNAL_SCHEMA,
    collect_column,
    make_df,
    make_signal_rows,
)


def fit_brute_force_tree(codes, bins, residuals, tree_settings):
    """Fit a tree by evaluating every split directly on the rows and return each row's leaf value."""
    rules = [
        (feature_codes >= first) & (feature_codes <= last)
        for feature_codes, feature_bins in zip(codes, bins)
        for first, last in feature_bins.left_ranges
    ]

    def soft_threshold_sum(mask):
        total = residuals[mask].sum()
        return np.sign(total) * max(abs(total) - tree_settings.l1_penalty, 0)

    def score_leaf(mask):
        return soft_threshold_sum(mask) ** 2 / (mask.sum() + tree_settings.l2_penalty)

    def split_leaf(mask, rule):
        children = [mask & rule, mask & ~rule]
        return (
            children
            if min(child.sum() for child in children) >= tree_settings.min_leaf_rows
            else [mask]
        )

    def compute_gain(mask, rule):
        return max(sum(map(score_leaf, split_leaf(mask, rule))) - score_leaf(mask), 0)

    def find_best_split(mask):
        rule = max(rules, key=lambda rule: compute_gain(mask, rule))
        return compute_gain(mask, rule), (
            split_leaf(mask, rule) if compute_gain(mask, rule) > 0 else [mask]
        )

    leaves = [np.ones(len(residuals), bool)]
    for _ in range(
        tree_settings.max_leaves - 1
        if tree_settings.growth == "leafwise"
        else tree_settings.max_depth
    ):
        if tree_settings.growth == "symmetric":
            rule = max(
                rules, key=lambda rule: sum(compute_gain(mask, rule) for mask in leaves)
            )
            if any(compute_gain(mask, rule) for mask in leaves):
                leaves = [child for mask in leaves for child in split_leaf(mask, rule)]
        elif tree_settings.growth == "depthwise":
            leaves = [child for mask in leaves for child in find_best_split(mask)[1]]
        else:
            best_index = np.argmax([find_best_split(mask)[0] for mask in leaves])
            leaves += find_best_split(leaves.pop(best_index))[1]
    leaf_values = np.zeros(len(residuals))
    for mask in leaves:
        leaf_values[mask] = (
            tree_settings.learning_rate
            * soft_threshold_sum(mask)
            / (mask.sum() + tree_settings.l2_penalty)
        )
    return leaf_values


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 1000),
    growth=st.sampled_from(GROWTHS),
    variants=st.lists(
        st.builds(
            TreeSettings,
            max_depth=st.integers(1, 7),
            max_leaves=st.integers(2, 14),
            min_leaf_rows=st.integers(1, 12),
            l1_penalty=st.sampled_from([0.0, 2e6]),
            l2_penalty=st.sampled_from([0.0, 3.0]),
        ),
        min_size=1,
        max_size=3,
    ),
)
def test_histogram_trees_match_brute_force_search(seed, growth, variants):
    rng, num_rows = np.random.default_rng(seed), 400
    configs = [replace(variant, growth=growth) for variant in variants]
    values = rng.integers(0, [[9], [2], [6], [1], [1]], (5, num_rows)).astype(float)
    values[2, rng.random(num_rows) < 0.2] = np.nan
    values[4, rng.random(num_rows) < 0.03] = 1
    signal = np.isnan(values[2]) * values[1] + 2 * values[4]
    residuals = np.rint(1e6 * (rng.normal(size=(len(configs), num_rows)) + signal))
    bins = [InputBins.from_values("x", column) for column in values]
    codes = np.array(
        [feature_bins.encode(column) for feature_bins, column in zip(bins, values)]
    )
    rules = SplitRules(bins)

    grower = TreeGrower(rules, configs, unit=1.0)
    leaves = Leaves(codes, len(configs))
    while grower.wanted:
        grower.advance(
            HistogramBuilder(codes, rules).histograms(
                residuals, leaves.of_row, grower.wanted
            )
        )
        leaves = Leaves(codes, len(configs)).descend(grower.levels)
    tree_results, shared_leaf_values = grower.finish()
    for config, tree_residuals, (tree, _, _), actual in zip(
        configs, residuals, tree_results, leaves.values(shared_leaf_values)
    ):
        assert actual == pytest.approx(
            fit_brute_force_tree(codes, bins, tree_residuals, config), abs=0.51
        )
        assert (Leaves(codes).descend(tree.levels).values(tree.values) == actual).all()


def test_histograms_are_exact_with_extreme_residual():
    rng = np.random.default_rng(0)
    codes = rng.integers(0, 5, (1, 50_000), np.uint8)
    residuals = rng.integers(-(2**22), 2**22, 50_000)
    residuals[7] = -(2**40)
    builder = HistogramBuilder(
        codes, SplitRules([InputBins("x", [1, 2, 3], gap_code=0)])
    )
    (sums,), (counts,) = builder.histograms(
        1.0 * residuals[None], Leaves(codes).of_row, range(1)
    )
    assert sums.tolist() == [residuals[codes[0] == code].sum() for code in range(5)]
    assert counts.tolist() == np.bincount(codes[0]).tolist()


def test_bins_separate_low_cardinality_values_and_map_unseen_nans_to_median():
    flag_bins = InputBins.from_values("flag", np.array([0.0] * 999 + [1.0]))
    assert flag_bins.encode(np.array([0, 1, np.nan])).tolist() == [1, 2, 1]
    large_offset_bins = InputBins.from_values(
        "far", np.append(1e9 + np.arange(1000) / 1000, [np.nan] * 100)
    )
    assert len(large_offset_bins.edges) == 62 and large_offset_bins.gap_code == 0
    assert InputBins.from_values("empty", np.full(5, np.nan)).edges == []


def test_single_nan_and_dominant_value_each_get_one_bin():
    values = np.concatenate([np.zeros(1_000_000), np.arange(1.0, 501), [np.nan]])
    bins = InputBins.from_values("x", values)
    assert bins.gap_code == 0 and bins.edges[0] == 0.5 and len(bins.edges) == 62
    adjacent_floats = np.array([np.nextafter(1, 0), 1.0])
    assert InputBins.from_values("x", adjacent_floats).encode(
        adjacent_floats
    ).tolist() == [1, 2]


def test_merged_value_counts_are_independent_of_partitioning():
    rng = np.random.default_rng(0)
    values = np.concatenate([rng.standard_cauchy(60_000), [0.0, -0.0, np.nan, 1e300]])
    for partitions in (np.array_split(values, 7), np.array_split(np.sort(values), 40)):
        merged = reduce(ValueCounts.merged, map(ValueCounts.of, partitions))
        np.testing.assert_equal(vars(merged), vars(ValueCounts.of(values)))


@pytest.mark.parametrize("count", [16, 254])
def test_clustered_values_with_outliers_get_balanced_bins_for_any_partitioning(
    spark, count
):
    def compute_bins(num_partitions):
        value_expr = "IF(id % 5 = 0, exp(id / 500D), 1e9 + id / 1e6) AS a"
        df = spark.range(0, 50_000, 1, num_partitions).selectExpr(
            "1 AS lead", "1D AS y", value_expr
        )
        bins = find_bins(horizon_sets(df, SIGNAL_ROLES, ["a"]), count)["1"][0]
        return bins, df.toArrow()["a"].to_numpy()

    bins, values = compute_bins(1)
    assert bins == compute_bins(5)[0] and len(bins.edges) >= count - 2
    assert np.bincount(bins.encode(values)).max() < 1.6 * len(values) / count


def test_feature_selection_finds_all_rare_binary_flags(spark):
    flag_cols = [f"flag{i}" for i in range(6)]
    noise_exprs = [f"hash(id, {i}) / 2e9 AS noise{i}" for i in range(3)]
    flag_exprs = [
        f"int(id % 20000 = {i}) AS {name}" for i, name in enumerate(flag_cols)
    ]
    df = spark.range(400_000).selectExpr("1 AS lead", *flag_exprs, *noise_exprs)
    df = df.selectExpr("*", f"100 * ({' + '.join(flag_cols)}) + noise0 / 10 AS y")
    tree_settings = TreeSettings(trees=2, max_depth=6, learning_rate=1.0)
    models = train_horizons(
        df, SIGNAL_ROLES, tree_settings, top_n=6, inputs=df.columns[1:-1]
    )
    assert models["1"].inputs == flag_cols
    assert models["1"].predict(np.eye(6)) == pytest.approx(100, abs=1)


def test_training_is_distributed_across_blocks_by_default(spark, monkeypatch):
    monkeypatch.delattr(TreeTrainer, "_fit_side_by_side")
    df = make_df(spark, SIGNAL_SCHEMA, make_signal_rows(1000, leads=[1]))
    model = train_horizons(df, SIGNAL_ROLES, TreeSettings(trees=1, bins=254))["1"]
    assert len(model.bins[0].edges) == 253


def fit_all(df, requests, side_by_side=False):
    datasets = horizon_sets(df, SIGNAL_ROLES, held_out="t >= 24")
    with TreeTrainer(datasets, side_by_side=side_by_side) as trainer:
        return trainer.fit(requests)


def assert_same_fits(actual, expected):
    for actual_fit, expected_fit in zip(actual, expected, strict=True):
        assert actual_fit.model.to_json() == expected_fit.model.to_json()
        assert actual_fit.holdout_mse == pytest.approx(expected_fit.holdout_mse)
        assert actual_fit.train_mse == pytest.approx(expected_fit.train_mse)


def test_multi_block_training_matches_single_block(spark, set_limit, monkeypatch):
    rows = make_signal_rows(600)
    df = make_df(spark, SIGNAL_SCHEMA, rows + [rows[0]] * 300)
    base_settings = TreeSettings(trees=5, max_depth=3, max_leaves=5, l1_penalty=0.5)
    requests = [
        FitRequest(name, replace(base_settings, growth=growth))
        for name in "12"
        for growth in GROWTHS
    ]
    requests.append(
        FitRequest(
            "2", replace(base_settings, trees=50), ["noise", "patchy"], patience=2
        )
    )
    expected = fit_all(df, requests, side_by_side=True)
    assert len(expected[-1].holdout_mse) < 50

    set_limit(BLOCK_VALUES, 500)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    assert_same_fits(fit_all(df.repartition(5), requests), expected)


def test_training_recovers_from_loss_of_cached_rdds(spark, set_limit, monkeypatch):
    df = make_df(spark, SIGNAL_SCHEMA, make_signal_rows(600))
    requests = [FitRequest(name, TreeSettings(trees=7, max_depth=2)) for name in "12"]
    expected = fit_all(df, requests, side_by_side=True)

    def sum_after_cache_eviction(*args):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return sets.sum_over_blocks(*args)

    set_limit(BLOCK_VALUES, 750)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "sum_over_blocks", sum_after_cache_eviction)
    assert_same_fits(fit_all(df, requests), expected)


def test_sum_over_blocks_merges_many_partial_sums_in_stages(spark, monkeypatch):
    horizon_sets(make_df(spark, SIGNAL_SCHEMA, []), SIGNAL_ROLES)
    monkeypatch.setattr(sets, "MERGE_FAN_IN", 3)
    monkeypatch.setattr(sets, "_INLINE_BYTES", 0)
    numbers_rdd = spark.sparkContext.parallelize(range(100), 10)
    totals = sets.sum_over_blocks(
        numbers_rdd, lambda n, k: [(n % 2, np.array([k * n]))], 2, 16
    )
    assert totals == {0: [4900], 1: [5000]}


def test_duplicate_rows_are_balanced_across_blocks(spark, set_limit):
    set_limit(BLOCK_VALUES, 500)
    rows = make_signal_rows(600, leads=[1])
    datasets = horizon_sets(
        make_df(spark, SIGNAL_SCHEMA, rows + [rows[0]] * 600), SIGNAL_ROLES
    )
    blocks_rdd = datasets.pack({"1": 12}, lambda name, values: values)
    block_sizes = [block.train_rows for block in blocks_rdd.collect()]
    blocks_rdd.unpersist()
    assert sum(block_sizes) == 1200 and max(block_sizes) < 130


def test_skewed_horizon_is_balanced_across_partitions(spark):
    rows = make_signal_rows(4000, leads=[1]) + make_signal_rows(
        400, seed=1, leads=[2, 3]
    )
    datasets = horizon_sets(make_df(spark, SIGNAL_SCHEMA, rows), SIGNAL_ROLES)
    blocks_per_dataset = dict.fromkeys("123", 2 * spark.sparkContext.defaultParallelism)
    blocks_rdd = datasets.pack(blocks_per_dataset, lambda name, values: values)
    partition_sizes = [
        sum(block.train_rows for block in partition)
        for partition in blocks_rdd.glom().collect()
    ]
    blocks_rdd.unpersist()
    assert max(partition_sizes) < 1.5 * len(rows) / len(partition_sizes)


@pytest.mark.usefixtures("side_by_side")
def test_horizon_models_train_and_predict_independently(spark, set_limit):
    rows = make_signal_rows(1200)
    models = train_horizons(
        make_df(spark, SIGNAL_SCHEMA, rows), SIGNAL_ROLES, TreeSettings()
    )
    single_horizon_df = make_df(
        spark, SIGNAL_SCHEMA, [row for row in rows[::-1] if row["lead"] == 1]
    )
    single_horizon_model = train_horizons(
        single_horizon_df, SIGNAL_ROLES, TreeSettings()
    )["1"]
    assert (
        TreeModel.from_json(models["1"].to_json()).to_json()
        == single_horizon_model.to_json()
    )

    test_df = make_df(
        spark, SIGNAL_SCHEMA, make_signal_rows(400, seed=1, leads=[1, 2, 3, None])
    )
    scored_rows = predict(test_df, models, "lead").collect()
    assert (
        len(scored_rows) == rows_without_model(test_df, models, "lead").count() == 200
    )
    assert (
        r_squared(
            [row.y for row in scored_rows], [row.prediction for row in scored_rows]
        )
        > 0.85
    )
    set_limit(BROADCAST_BYTES, models["1"].nbytes)
    multi_broadcast_df = predict(test_df, models, "lead")
    assert collect_column(multi_broadcast_df, "prediction") == [
        row.prediction for row in scored_rows
    ]
    with pytest.raises(ValueError, match=r"unknown columns: \['b'\]"):
        predict(test_df.drop("b"), models, "lead")


def test_very_deep_tree_memorises_training_data(spark):
    df = make_df(spark, SIGNAL_SCHEMA, make_signal_rows(1500, leads=[1]))
    tree_settings = TreeSettings(
        trees=1, max_depth=30, learning_rate=1.0, min_leaf_rows=1, l2_penalty=0.0
    )
    scored_rows = predict(
        df, train_horizons(df, SIGNAL_ROLES, tree_settings), "lead"
    ).collect()
    assert [row.prediction for row in scored_rows] == pytest.approx(
        [row.y for row in scored_rows], abs=0.3
    )
    assert sum(abs(row.prediction - row.y) < 1e-5 for row in scored_rows) > 1480


@pytest.mark.usefixtures("side_by_side")
def test_top_n_selects_informative_features_and_constant_targets_yield_no_splits(spark):
    constant_target_rows = [
        row | {"y": 0.1} for row in make_signal_rows(50, seed=1, leads=[9])
    ]
    df = make_df(
        spark,
        SIGNAL_SCHEMA,
        make_signal_rows(800)
        + constant_target_rows
        + make_signal_rows(1, 2, leads=[7]),
    )
    models = train_horizons(df, SIGNAL_ROLES, TreeSettings(), top_n=2)
    assert list(models["1"].importances()) == models["2"].inputs == ["a", "b"]
    assert models["9"].importances() == models["7"].importances() == {"a": 0, "b": 0}
    assert models["9"].predict(np.full((1, 2), np.nan)).tolist() == [0.1]


@pytest.mark.parametrize("growth", GROWTHS)
def test_feature_contributions_sum_to_prediction_minus_base_value(spark, growth):
    rows = [row | {"noise": 1.0} for row in make_signal_rows(400, leads=[2])]
    df = make_df(spark, SIGNAL_SCHEMA, rows)
    tree_settings = TreeSettings(
        growth, trees=4, max_depth=3, max_leaves=5, l1_penalty=3.0
    )
    explained_df = Predictor(train_horizons(df, SIGNAL_ROLES, tree_settings)).explain(
        df, "lead"
    )
    predictions, base_values, contributions = map(
        np.array, zip(*collect_column(explained_df, "explanation"))
    )
    assert base_values == pytest.approx(predictions.mean())
    assert contributions.sum(axis=1) == pytest.approx(predictions - base_values)
    assert (
        np.abs(contributions).mean(axis=0).argmax() == 0
        and not contributions[:, 2].any()
    )
