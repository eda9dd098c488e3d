"""Tests for data transfer, memory use and recomputation in training. All test data is synthetic."""

import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark import cloudpickle

from panelcast import TreeSettings
from panelcast.models import boosting, cells
from panelcast.models.boosting import FitRequest, TreeTrainer
from panelcast.models.training import horizon_sets
from panelcast.plans import training
from tests.building import SIGNAL_ROLES
from tests.measuring import counting


def generate_horizon_sets(spark, num_rows, inputs=6, num_horizons=1, held_out="false"):
    feature_exprs = {f"in{i}": f"rand({100 * i})" for i in range(inputs)}
    df = spark.range(0, num_rows, 1, 4).selectExpr(
        "id",
        f"id % {num_horizons} AS lead",
        *(f"{expr} AS {name}" for name, expr in feature_exprs.items()),
    )
    df = df.selectExpr("*", "in0 + hash(id) / 1e10 AS y")
    return horizon_sets(df, SIGNAL_ROLES, list(feature_exprs), held_out)


def test_training_pass_reads_compact_blocks_without_labels(spark):
    with TreeTrainer(generate_horizon_sets(spark, 300_000, inputs=5)) as trainer:
        blocks = trainer._blocks.collect()
    assert sum(len(pickle.dumps(block)) for block in blocks) < 6.1 * 300_000
    assert sum(block.counts.sum() for block in blocks) == 300_000
    assert max(len(block.counts) for block in blocks) < 2**17


def test_cell_merge_is_deterministic_and_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(cells, "_digests", lambda records: records[:, 0] % 2)
    records = np.zeros((12, 4), np.uint64)
    records[:, 0], records[:, 1:3].view(float)[:] = np.arange(12) % 4, (1, 5)
    for input_records in (records, records[::-1].copy()):
        merged = cells._merged(input_records)
        assert merged[:, 0].tolist() == [0, 2, 1, 3]
        assert merged[:, 1:].view(float).tolist() == [[3, 15, 0]] * 4


def test_deep_level_passes_exclude_shallow_tree_residuals(spark, monkeypatch):
    residual_keys = set()
    original_sum = boosting.sum_over_blocks

    def record_residual_keys(states_rdd, *args):
        residual_keys.update(states_rdd.map(lambda state: tuple(state[1])).collect())
        return original_sum(states_rdd, *args)

    monkeypatch.setattr(boosting, "sum_over_blocks", record_residual_keys)
    with TreeTrainer(generate_horizon_sets(spark, 500)) as trainer:
        trainer.fit(
            [
                FitRequest("0", TreeSettings(trees=1, max_depth=depth))
                for depth in (1, 3)
            ]
        )
    assert residual_keys == {(0,), (1,)}


def test_callback_fires_as_each_batched_fit_completes(spark, monkeypatch):
    passes = []
    completions = []
    original_sum = boosting.sum_over_blocks
    monkeypatch.setattr(
        boosting,
        "sum_over_blocks",
        lambda *args: passes.append(1) or original_sum(*args),
    )
    stump_settings = TreeSettings(max_depth=1)
    requests = [
        FitRequest("0", replace(stump_settings, trees=num_trees))
        for num_trees in (4, 1, 2)
    ]
    with TreeTrainer(generate_horizon_sets(spark, 500)) as trainer:
        trainer.fit(requests, lambda index, _: completions.append((index, len(passes))))
    assert completions == [(1, 2), (2, 3), (0, 5)]


def test_block_size_with_few_features_is_bounded_regardless_of_row_count(spark):
    datasets = generate_horizon_sets(spark, 100_000, inputs=2, held_out="id % 4 = 0")
    with TreeTrainer(datasets, bin_count=4) as trainer:
        (fit,) = trainer.fit(
            [FitRequest("0", TreeSettings(trees=2, max_depth=2, bins=4))]
        )
        assert trainer._blocks.map(lambda block: len(pickle.dumps(block))).sum() < 2000
    examples_pdf = datasets.examples.toPandas()
    squared_errors = np.square(
        fit.model.predict(examples_pdf[["x0", "x1"]].to_numpy()) - examples_pdf.label
    )
    assert fit.model.trees[0].rows.sum() == 75_000
    assert fit.train_mse == pytest.approx(squared_errors[~examples_pdf.held_out].mean())
    assert fit.holdout_mse[-1] == pytest.approx(
        squared_errors[examples_pdf.held_out].mean()
    )


def test_pack_encodes_in_batches_and_sorts_by_row_hash(spark):
    def encode(name, values):
        assert len(values) <= 20_000
        return values.astype(np.float32)

    datasets = generate_horizon_sets(spark, 80_000, held_out="id % 4 = 0")
    blocks_rdd = datasets.pack({"0": 1}, encode)
    (block,) = blocks_rdd.collect()
    blocks_rdd.unpersist()
    expected_pdf = (
        datasets.examples.toArrow().to_pandas().sort_values(["held_out", "digest"])
    )
    assert block.train_rows == 60_000 and (block.labels == expected_pdf.label).all()
    assert (
        block.inputs == expected_pdf[datasets.value_columns].to_numpy(np.float32)
    ).all()


def test_large_dataset_is_shuffled_once_as_bin_codes(spark, monkeypatch):
    datasets = generate_horizon_sets(spark, 60_000, inputs=7)
    monkeypatch.setattr(type(datasets), "block_rows", 10_000)
    precomputed_bins = boosting.find_bins(datasets, TreeSettings().bins)
    monkeypatch.setattr(boosting, "find_bins", lambda *_: precomputed_bins)
    with counting(spark, "shuffleWriteBytes") as shuffle_bytes, TreeTrainer(
        datasets
    ) as trainer:
        trainer.fit([FitRequest("0", TreeSettings(trees=1, max_depth=1))])
    assert np.count_nonzero(shuffle_bytes) == 1 and sum(shuffle_bytes) < 24 * 60_000


def test_pack_balances_blocks_over_multiple_of_default_parallelism(spark):
    cores = spark.sparkContext.defaultParallelism
    blocks_rdd = generate_horizon_sets(spark, 500 * cores).pack(
        {"0": 17 * cores}, lambda name, values: values
    )
    blocks_per_partition = blocks_rdd.glom().map(len).collect()
    blocks_rdd.unpersist()
    assert len(blocks_per_partition) == 2 * cores and set(blocks_per_partition) == {
        8,
        9,
    }


def test_aggregating_rows_into_cells_reduces_block_count(spark, monkeypatch):
    monkeypatch.setattr(boosting, "PASS_ROWS", 1000)
    with TreeTrainer(
        generate_horizon_sets(spark, 16_000, inputs=2), bin_count=16
    ) as trainer:
        blocks = trainer._blocks.collect()
    assert len(blocks) == 2 and sum(block.counts.sum() for block in blocks) == 16_000


@pytest.mark.usefixtures("side_by_side")
def test_retraining_does_not_recompute_late_label_join(
    spark, small_data, monkeypatch, capsys
):
    original_fit = training.fit_models
    monkeypatch.setattr(
        training,
        "fit_models",
        lambda *args: args[0].examples.explain() or original_fit(*args),
    )
    assert (
        training.retrain_on_late_labels(spark, small_data)
        .where("late_rows > 0")
        .count()
    )
    plans = capsys.readouterr().out
    assert plans.count("== Physical Plan ==") == 2 and "Join" not in plans


def test_tree_adds_little_to_serialized_lineage(spark, monkeypatch):
    closure_sizes = []
    original_cached = boosting.cached

    def record_closure_size(residuals_rdd):
        closure_sizes.append(len(cloudpickle.dumps(residuals_rdd.func)))
        return original_cached(residuals_rdd)

    tree_settings = TreeSettings(trees=1, max_depth=10, min_leaf_rows=1, l2_penalty=0)
    with TreeTrainer(generate_horizon_sets(spark, 20_000)) as trainer:
        monkeypatch.setattr(boosting, "cached", record_closure_size)
        (fit,) = trainer.fit([FitRequest("0", tree_settings)])
    num_leaves = len(fit.model.trees[0].values)
    assert num_leaves > 300 and closure_sizes[-1] < 16 * num_leaves
