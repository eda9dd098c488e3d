"""A recurrent layer with a single linear output, trained with Adam on one block of rows.

The cells are the standard LSTM (Hochreiter and Schmidhuber 1997, with a forget gate) and GRU
(Cho et al. 2014, with the reset gate applied after the recurrent product).
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np

CELL_GATES = {"lstm": 4, "gru": 3}

# Standard Adam decay rates, and an epsilon to avoid division by zero (Kingma and Ba 2015).
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-7

# Clipping bound for scaled inputs. Gates saturate well below it; above it float32 could overflow.
_MAX_SCALED = 1e6

_PREDICTION_BATCH_ROWS = 1024

# Dropout masks are generated for several batches at once, in chunks of about this many values.
_MASK_VALUES = 2**16


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters for training a recurrent network with squared error loss.

    Attributes:
        seq_length: Number of consecutive time steps that each row's inputs are split into.
        l1: L1 penalty on the input weights.
        l2: L2 penalty on the input weights.
        repeated_steps: Whether all time steps hold the same features and so share a scaling.
        workers: Number of replicas trained in parallel, each on its own shard of the rows.
            More are used if a shard would not fit in a block.
        rounds: Number of times the replicas are averaged per epoch.
    """

    cell: str = "lstm"
    seq_length: int = 1
    learning_rate: float = 0.001
    batch_size: int = 32
    dropout_rate: float = 0.2
    l1: float = 0.0
    l2: float = 0.0
    units: int = 50
    epochs: int = 10
    repeated_steps: bool = False
    seed: int = 0
    workers: int = 4
    rounds: int = 4

    def __post_init__(self) -> None:
        if self.cell not in CELL_GATES:
            raise ValueError(f"unknown recurrent cell: {self.cell!r}")
        sizes = (
            self.seq_length,
            self.batch_size,
            self.units,
            self.epochs,
            self.workers,
            self.rounds,
        )
        if min(*sizes, self.learning_rate) <= 0:
            raise ValueError(f"sizes and the learning rate must be positive: {self}")
        if not 0 <= self.dropout_rate < 1 or min(self.l1, self.l2) < 0:
            raise ValueError(
                f"dropout must lie in [0, 1) and no penalty be negative: {self}"
            )


@dataclass(frozen=True)
class Scaling:
    """The training mean and population standard deviation of each feature."""

    centre: Sequence[float]
    spread: Sequence[float]

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Standardise a matrix, imputing missing values with 0 (the scaled training mean)."""
        with np.errstate(over="ignore"):
            scaled = (values - self.centre) / self.spread
        return np.nan_to_num(scaled).clip(-_MAX_SCALED, _MAX_SCALED).astype(np.float32)


class ReplicaData(NamedTuple):
    """One replica's scaled rows in training order, and its random generator for dropout."""

    inputs: np.ndarray
    labels: np.ndarray
    dropout: np.random.Generator


class Layers(NamedTuple):
    """Views into a flat parameter vector. The recurrent layer's arrays have one slice per gate.

    With multiple replicas, each array has a replica axis, after the gate axis if there is one.
    """

    kernel: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray
    reset_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Network:
    """A network architecture with its forward and backward passes."""

    def __init__(self, settings: NetworkSettings, input_count: int):
        self.settings = settings
        self._is_lstm = settings.cell == "lstm"
        n_gates = CELL_GATES[settings.cell]
        units = settings.units
        self._shapes = Layers(
            kernel=(n_gates, input_count // settings.seq_length, units),
            # The initial state is zero, so a single time step needs no recurrent weights.
            recurrent=(n_gates, units if settings.seq_length > 1 else 0, units),
            bias=(n_gates, 1, units),
            reset_bias=(1, 0 if self._is_lstm else units),
            output=(units,),
            output_bias=(1,),
        )
        self._ends = np.cumsum([np.prod(shape) for shape in self._shapes])

    def layers(self, params: np.ndarray) -> Layers:
        """Split a flat weight or gradient vector, or one per replica, into layer views."""
        parts = np.split(params, self._ends[:-1], axis=-1)
        replica_shape = params.shape[:-1]
        views = (
            part.reshape(*replica_shape, *shape)
            for part, shape in zip(parts, self._shapes)
        )
        return Layers(
            *(view.swapaxes(0, 1) if view.ndim == 4 else view for view in views)
        )

    def initial_weights(self, target_mean: float) -> np.ndarray:
        """Return Glorot-uniform and orthogonal weights, unit forget bias and mean output bias."""
        rng = np.random.default_rng(self.settings.seed)
        params = np.zeros(self._ends[-1], np.float32)
        weights = self.layers(params)
        n_gates, width, units = weights.kernel.shape
        for layer, fans in (
            (weights.kernel, width + n_gates * units),
            (weights.output, units + 1),
        ):
            layer[:] = rng.uniform(-1, 1, layer.shape) * np.sqrt(6 / fans)
        if weights.recurrent.size:
            orthogonal = np.linalg.qr(rng.normal(size=(n_gates * units, units)))[0]
            weights.recurrent[:] = orthogonal.reshape(n_gates, units, units).transpose(
                0, 2, 1
            )
        if self._is_lstm:
            weights.bias[1] = 1
        weights.output_bias[:] = target_mean
        return params

    def predict(self, weights: Layers, inputs: np.ndarray) -> np.ndarray:
        """Return the output for each row of scaled inputs, without dropout."""
        outputs = np.empty(len(inputs), np.result_type(inputs, weights.output))
        for start in range(0, len(inputs), _PREDICTION_BATCH_ROWS):
            batch = slice(start, start + _PREDICTION_BATCH_ROWS)
            hidden, _ = self._unroll(weights, inputs[batch].astype(outputs.dtype))
            outputs[batch] = hidden @ weights.output + weights.output_bias
        return outputs

    def add_gradient(
        self,
        grads: Layers,
        weights: Layers,
        inputs: np.ndarray,
        labels: np.ndarray,
        dropout_mask: np.ndarray,
    ) -> None:
        """Accumulate the gradient of a batch's regularised loss, with dropout, into ``grads``."""
        d_kernel, d_recurrent, d_bias, d_reset_bias, d_output, d_output_bias = grads
        hidden, steps = self._unroll(weights, inputs)
        masked_hidden = hidden * dropout_mask
        outputs = (masked_hidden @ weights.output[..., None])[
            ..., 0
        ] + weights.output_bias
        d_prediction = (outputs - labels) * (2 / labels.shape[-1])
        d_output += (d_prediction[..., None, :] @ masked_hidden)[..., 0, :]
        d_output_bias += d_prediction.sum(axis=-1, keepdims=True)
        d_hidden = np.multiply(
            d_prediction[..., None], weights.output[..., None, :], out=masked_hidden
        )
        d_hidden *= dropout_mask
        d_carry = None
        backward_step = _lstm_backward if self._is_lstm else _gru_backward
        for values, prev_hidden, memory in reversed(steps):
            d_input_proj, d_hidden_proj, d_carry = backward_step(
                memory, d_hidden, d_carry
            )
            d_kernel += values.mT @ d_input_proj
            d_bias += d_input_proj.sum(axis=-2, keepdims=True)
            if not self._is_lstm:
                d_reset_bias += d_hidden_proj[-1].sum(axis=-2, keepdims=True)
            if prev_hidden is not None:
                d_recurrent += prev_hidden.mT @ d_hidden_proj
                d_hidden = (d_hidden_proj @ weights.recurrent.mT).sum(axis=0)
        l1, l2 = self.settings.l1, self.settings.l2
        if l1 or l2:
            d_kernel += l1 * np.sign(weights.kernel) + 2 * l2 * weights.kernel

    def _unroll(self, weights: Layers, inputs: np.ndarray) -> tuple[np.ndarray, list]:
        """Return the final hidden state and the per-step values cached for backpropagation."""
        step = _lstm_step if self._is_lstm else _gru_step
        hidden, carry, steps = None, None, []
        width = inputs.shape[-1] // self.settings.seq_length
        for start in range(0, inputs.shape[-1], width):
            values = inputs[..., start : start + width]
            prev_hidden = hidden
            hidden_proj = (
                None if prev_hidden is None else prev_hidden @ weights.recurrent
            )
            hidden, carry, memory = step(
                weights, _project_inputs(weights, values), hidden_proj, carry
            )
            steps.append((values, prev_hidden, memory))
        return hidden, steps


def _project_inputs(weights: Layers, values: np.ndarray) -> np.ndarray:
    """Project a time step's inputs for each gate. The cell then computes activations in place.

    Replicas are interleaved row by row in memory, so adding a bias and summing over rows operate
    on long contiguous runs.
    """
    *replica_shape, n_rows, _ = values.shape
    shape = len(weights.kernel), n_rows, *replica_shape, weights.kernel.shape[-1]
    input_proj = np.empty(shape, np.result_type(values, weights.kernel)).swapaxes(1, -2)
    np.matmul(values, weights.kernel, out=input_proj)
    input_proj += np.ascontiguousarray(weights.bias)
    return input_proj


def _apply_sigmoid(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _sigmoid_derivative(gates: np.ndarray) -> np.ndarray:
    derivative = 1 - gates
    return np.multiply(derivative, gates, out=derivative)


def _tanh_derivative(activations: np.ndarray) -> np.ndarray:
    derivative = np.square(activations)
    return np.subtract(1, derivative, out=derivative)


def _lstm_step(weights: Layers, gates, fed_back, cell):
    # Skip the forget gate on the first step, as there is no previous cell state.
    active_gates = slice(0, 3, 2 if cell is None else 1)
    if fed_back is not None:
        gates += fed_back
    input_gate, forget_gate, output_gate, candidate = gates
    _apply_sigmoid(gates[active_gates])
    new_cell = input_gate * np.tanh(candidate, out=candidate)
    if cell is not None:
        new_cell += forget_gate * cell
    cell_tanh = np.tanh(new_cell)
    return output_gate * cell_tanh, new_cell, (gates, active_gates, cell, cell_tanh)


def _lstm_backward(memory, d_hidden, d_later):
    gates, active_gates, cell, cell_tanh = memory
    input_gate, forget_gate, output_gate, candidate = gates
    d_cell = d_hidden * output_gate
    d_cell *= _tanh_derivative(cell_tanh)
    if d_later is not None:
        d_cell += d_later
    d_input_gate, d_forget_gate, d_output_gate, d_candidate = d_gates = np.empty_like(
        gates
    )
    np.multiply(d_cell, candidate, out=d_input_gate)
    d_forget_gate[:] = 0 if cell is None else d_cell * cell
    np.multiply(d_hidden, cell_tanh, out=d_output_gate)
    np.multiply(d_cell, input_gate, out=d_candidate)
    d_candidate *= _tanh_derivative(candidate)
    d_gates[active_gates] *= _sigmoid_derivative(gates[active_gates])
    return d_gates, d_gates, None if cell is None else d_cell * forget_gate


def _gru_step(weights: Layers, gates, fed_back, hidden):
    update_gate, reset_gate, candidate = gates
    recurrent_term = np.ascontiguousarray(weights.reset_bias)
    if fed_back is not None:
        gates[:2] += fed_back[:2]
        recurrent_term = recurrent_term + fed_back[2]
    _apply_sigmoid(gates[:2])
    candidate += reset_gate * recurrent_term
    np.tanh(candidate, out=candidate)
    state_diff = -candidate if hidden is None else hidden - candidate
    new_hidden = update_gate * state_diff
    new_hidden += candidate
    return new_hidden, new_hidden, (gates, recurrent_term, state_diff, hidden is None)


def _gru_backward(memory, d_hidden, d_retained):
    gates, recurrent_term, state_diff, is_first_step = memory
    update_gate, reset_gate, candidate = gates
    if d_retained is not None:
        d_hidden = d_hidden + d_retained
    d_update_gate, d_reset_gate, d_candidate = d_input_proj = np.empty_like(gates)
    np.multiply(d_hidden, 1 - update_gate, out=d_candidate)
    d_candidate *= _tanh_derivative(candidate)
    np.multiply(d_hidden, state_diff, out=d_update_gate)
    np.multiply(d_candidate, recurrent_term, out=d_reset_gate)
    d_input_proj[:2] *= _sigmoid_derivative(gates[:2])
    if is_first_step:
        # On the first step, the recurrent term is just the reset bias.
        return d_input_proj, [d_candidate * reset_gate], None
    d_hidden_proj = d_input_proj.copy("K")
    d_hidden_proj[2] *= reset_gate
    return d_input_proj, d_hidden_proj, d_hidden * update_gate


@dataclass(frozen=True)
class NetworkModel:
    """A network with its feature scaling and the optimiser state needed to resume training.

    Attributes:
        state: Three rows: the flat weights, and Adam's first and second moments.
        updates: Number of Adam steps taken so far.
    """

    settings: NetworkSettings
    inputs: Sequence[str]
    scaling: Scaling
    state: np.ndarray
    updates: int = 0
    epochs: int = 0

    @classmethod
    def untrained(
        cls,
        settings: NetworkSettings,
        inputs: Sequence[str],
        scaling: Scaling,
        target_mean: float,
    ) -> "NetworkModel":
        """Create a model with initial weights and zeroed Adam moments."""
        weights = Network(settings, len(inputs)).initial_weights(target_mean)
        return cls(
            settings,
            list(inputs),
            scaling,
            np.array([weights, 0 * weights, 0 * weights]),
        )

    @property
    def nbytes(self) -> int:
        """Size of the weights and optimiser state in bytes."""
        return self.state.nbytes

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Predict from a matrix with one column per feature and NaN for missing values."""
        return self.predict_scaled(self.scaling.apply(values))

    def predict_scaled(self, inputs: np.ndarray) -> np.ndarray:
        """Predict from scaled inputs.

        Rounding error in a matrix product depends on a row's position in the batch. Computing in
        float64 and rounding to float32 gives identical rows identical predictions.
        """
        network = Network(self.settings, len(self.inputs))
        output = network.predict(network.layers(self.state[0].astype(float)), inputs)
        return output.astype(np.float32).astype(float)

    def trained_states(
        self, shards: Sequence[ReplicaData], lr_scale: float
    ) -> np.ndarray:
        """Run Adam on each shard with the learning rate scaled by ``lr_scale``; return the states.

        A single batch is too small to use NumPy efficiently, so updates are vectorised across
        replicas while all have full batches. Each replica then trains on its remainder separately.
        """
        batch_size = self.settings.batch_size
        states = self.state[:, None].repeat(len(shards), axis=1)
        lockstep_rows = (
            min(len(s.labels) for s in shards) // batch_size * batch_size
            if len(shards) > 1
            else 0
        )
        self._train(states, shards, range(0, lockstep_rows, batch_size), lr_scale)
        for i, shard in enumerate(shards):
            remaining_starts = range(lockstep_rows, len(shard.labels), batch_size)
            self._train(states[:, i], [shard], remaining_starts, lr_scale)
        return states.swapaxes(0, 1)

    def _train(
        self,
        states: np.ndarray,
        shards: Sequence[ReplicaData],
        starts: range,
        lr_scale: float,
    ) -> None:
        settings, (params, first_moment, second_moment) = self.settings, states
        gradient = np.zeros_like(params)
        network = Network(settings, len(self.inputs))
        weights = network.layers(params)
        grads = network.layers(gradient)
        completed_steps = self.updates + starts.start // starts.step
        replica_idx = slice(None) if params.ndim > 1 else 0
        for step, batch in enumerate(
            self._batches(shards, starts), completed_steps + 1
        ):
            gradient.fill(0)
            network.add_gradient(
                grads, weights, *(array[replica_idx] for array in batch)
            )
            first_moment += (1 - _BETA_1) * (gradient - first_moment)
            second_moment += (1 - _BETA_2) * (gradient * gradient - second_moment)
            lr = (
                settings.learning_rate
                * (1 - _BETA_2**step) ** 0.5
                / (1 - _BETA_1**step)
            )
            params -= lr_scale * lr * first_moment / (np.sqrt(second_moment) + _EPSILON)

    def _batches(
        self, shards: Sequence[ReplicaData], starts: range
    ) -> Iterator[list[np.ndarray]]:
        """Yield the inputs, labels and dropout mask of each batch, stacked by shard."""
        batch_size = starts.step
        units = self.settings.units
        rate = self.settings.dropout_rate
        chunk_size = batch_size * max(
            _MASK_VALUES // (len(shards) * batch_size * units), 1
        )
        for start in range(starts.start, starts.stop, chunk_size):
            rows = slice(start, min(start + chunk_size, starts.stop))
            inputs = np.array([shard.inputs[rows] for shard in shards])
            labels = np.array([shard.labels[rows] for shard in shards], np.float32)
            shape = labels.shape[1], units
            shard_masks = [
                shard.dropout.random(shape, np.float32) >= rate for shard in shards
            ]
            dropout_mask = np.stack(shard_masks, 1).astype(np.float32).swapaxes(0, 1)
            dropout_mask *= 1 / (1 - rate)
            for i in range(0, labels.shape[1], batch_size):
                yield [
                    array[:, i : i + batch_size]
                    for array in (inputs, labels, dropout_mask)
                ]

    def to_json(self) -> dict:
        """Return the model as a JSON-serialisable dict."""
        return {**asdict(self), "state": self.state.tolist()}

    @classmethod
    def from_json(cls, data: dict) -> "NetworkModel":
        """Deserialise a model from the output of ``to_json``."""
        return cls(
            NetworkSettings(**data["settings"]),
            data["inputs"],
            Scaling(**data["scaling"]),
            np.array(data["state"], np.float32),
            data["updates"],
            data["epochs"],
        )
