"""Tests for recurrent networks: gradients, feature scaling and multi-block training."""

import tracemalloc
from unittest.mock import Mock

import numpy as np
import pytest

from panelcast import NetworkSettings
from panelcast.models import recurrent
from panelcast.models.networks import (
    CELL_GATES,
    Network,
    NetworkModel,
    Scaling,
    ReplicaData,
)
from panelcast.models.recurrent import fit_scalings, fit_networks
from panelcast.models.scoring import predict
from panelcast.models.sets import Block
from panelcast.models.training import horizon_sets
from panelcast.settings import BLOCK_VALUES
from panelcast.sources.catalog import PANEL_TRAIN
from tests.brute_force import r_squared
from tests.building import SIGNAL_ROLES, SIGNAL_SCHEMA, make_df, make_signal_rows


@pytest.mark.parametrize("steps", [1, 3])
@pytest.mark.parametrize("cell", CELL_GATES)
def test_gradients_match_finite_differences(cell, steps):
    rng = np.random.default_rng(0)
    network = Network(
        NetworkSettings(cell, steps, units=4, l1=0.02, l2=0.03), input_count=6
    )
    weights = rng.normal(0, 0.5, len(network.initial_weights(0.0)))
    inputs = rng.normal(size=(5, 6))
    labels = rng.normal(size=5)
    dropout_mask = (rng.random((5, 4)) > 0.3) / 0.7

    def compute_loss(perturbed_weights):
        layers = network.layers(perturbed_weights)
        outputs = [
            network.predict(layers._replace(output=layers.output * mask), row[None])[0]
            for row, mask in zip(inputs, dropout_mask)
        ]
        penalty = (
            0.02 * np.abs(layers.kernel).sum() + 0.03 * np.square(layers.kernel).sum()
        )
        return np.square(outputs - labels).mean() + penalty

    gradient = np.zeros_like(weights)
    network.add_gradient(
        network.layers(gradient), network.layers(weights), inputs, labels, dropout_mask
    )
    estimate = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert gradient == pytest.approx(estimate, abs=1e-7)


def test_predictions_are_finite_and_deterministic_for_extreme_and_nan_inputs():
    scaling = Scaling([0.0, 0.0], [1e-9, 1.0])
    model = NetworkModel.untrained(NetworkSettings("gru", 2), ["a", "b"], scaling, 0.0)
    rows = np.tile([[1e308, -1e308], [np.nan, np.nan], [1e-9, 0.3]], (701, 1))
    predictions = NetworkModel.from_json(model.to_json()).predict(rows)
    assert np.isfinite(predictions).all() and len(set(predictions)) == 3


def test_scaling_is_fit_on_training_rows_and_can_be_shared_across_steps(spark):
    rows = [
        (1, 1, "g", 1, 1.0, 5.0, 3.0, None, 0.0),
        (2, 1, "g", 1, 3.0, 5.0, 5.0, None, 0.0),
    ]
    df = make_df(
        spark, SIGNAL_SCHEMA, [*rows, (3, 2, "g", 1, 99.0, 99.0, 99.0, 99.0, 0.0)]
    )
    training_sets = horizon_sets(df, SIGNAL_ROLES, held_out="t > 1")
    assert fit_scalings(training_sets, NetworkSettings()) == {
        "1": Scaling([2, 5, 4, 0], [1, 1, 1, 1])
    }
    shared = fit_scalings(
        training_sets, NetworkSettings(seq_length=2, repeated_steps=True)
    )["1"]
    assert shared.centre == [3, 5, 3, 5] and shared.spread == pytest.approx(
        [2**0.5, 1] * 2
    )
    with pytest.raises(ValueError, match="does not divide"):
        fit_networks(training_sets, NetworkSettings(seq_length=3))


@pytest.mark.parametrize("cell", CELL_GATES)
def test_parameter_averaging_converges_regardless_of_row_order(spark, set_limit, cell):
    set_limit(BLOCK_VALUES, 1500)
    rows = make_signal_rows(2400)
    settings = NetworkSettings(cell, seq_length=2, learning_rate=0.02, epochs=5)
    models, reversed_models = (
        fit_networks(horizon_sets(df, SIGNAL_ROLES), settings)
        for df in (
            make_df(spark, SIGNAL_SCHEMA, ordered_rows)
            for ordered_rows in (rows, rows[::-1])
        )
    )
    assert models["1"].state[0] == pytest.approx(
        reversed_models["1"].state[0], abs=1e-5
    )
    scored = predict(
        make_df(spark, SIGNAL_SCHEMA, make_signal_rows(300, seed=1)), models, "lead"
    ).collect()
    assert (
        r_squared([row.y for row in scored], [row.prediction for row in scored]) > 0.8
    )


def test_block_scoring_does_not_retain_per_row_hidden_state():
    model = NetworkModel.untrained(
        NetworkSettings(), ["a", "b"], Scaling([0, 0], [1, 1]), 0.0
    )
    inputs = np.ones((100_000, 2), np.float32)
    tracemalloc.start()
    try:
        predictions = model.predict_scaled(inputs)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * model.settings.units * len(inputs)
    assert (predictions == model.predict_scaled(inputs[:1])).all()


@pytest.mark.parametrize("steps", [1, 3])
@pytest.mark.parametrize("cell", CELL_GATES)
def test_vectorized_block_training_matches_per_block_training(monkeypatch, cell, steps):
    rng = np.random.default_rng(0)
    settings = NetworkSettings(cell, steps, rounds=1, l1=0.01)
    model = NetworkModel.untrained(
        settings, list("abcdef"), Scaling([0] * 6, [1] * 6), 0.0
    )
    blocks = [
        Block(
            "1",
            block_id,
            rng.random((row_count, 6), np.float32),
            rng.random(row_count),
            row_count,
        )
        for block_id, row_count in enumerate((320, 330, 360))
    ]
    expected = [
        result
        for block in blocks
        for result in recurrent._train_round(0, {"1": 2}, [block], model)
    ]
    gradient_calls = []
    original = Network.add_gradient
    monkeypatch.setattr(
        Network,
        "add_gradient",
        lambda *args: gradient_calls.append(1) or original(*args),
    )
    np.testing.assert_equal(
        list(recurrent._train_round(0, {"1": 2}, blocks, model)), expected
    )
    assert len(gradient_calls) == 10 + 1 + 2


def test_single_step_lstm_skips_forget_gate_and_samples_dropout_in_bulk(monkeypatch):
    rng = np.random.default_rng(0)
    settings = NetworkSettings("lstm")
    model = NetworkModel.untrained(settings, ["a", "b"], Scaling([0, 0], [1, 1]), 0.0)
    replica = ReplicaData(
        rng.random((330, 2), np.float32), rng.random(330), Mock(wraps=rng)
    )
    monkeypatch.setattr(np, "tanh", Mock(wraps=np.tanh))
    (state,) = model.trained_states([replica], 1.0)
    assert (
        sum(call.args[0].size for call in np.tanh.call_args_list)
        == 4 * 330 * settings.units
    )
    assert replica.dropout.random.call_count == 1
    kernel_delta = Network(settings, 2).layers(state[0] - model.state[0]).kernel
    assert kernel_delta.any(axis=(1, 2)).tolist() == [True, False, True, True]
