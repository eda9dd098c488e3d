"""Distributed training of recurrent networks on Spark, using the same algorithm at any data size.

Each training set is partitioned into ``workers`` blocks, and an epoch has ``rounds`` passes. In
each pass, every block runs mini-batch Adam on its next rows, starting from the shared weights, and
the results are averaged, weighted by row count (McDonald et al. 2010). Every row is used once per
epoch, and one pass covers all training sets.

Averaging divides each update by the number of workers, so workers scale up the learning rate by
that number. Each mini-batch then moves the shared weights as far as in sequential training.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import replace
from functools import partial
from itertools import batched, groupby
from operator import attrgetter

import numpy as np

from panelcast.functions import aggregates
from panelcast.functions.scalar import aliased_columns, with_expressions
from panelcast.models.networks import (
    NetworkModel,
    NetworkSettings,
    Scaling,
    ReplicaData,
)
from panelcast.models.sets import Block, TrainingSets, batch_by_budget, sum_over_tasks
from panelcast.operators.inputs import step_width
from panelcast.operators.statistics import unpivot_values
from panelcast.settings import BROADCAST_BYTES

# Averaging only works while the replicas stay close. The learning rate multiplier is therefore
# capped at MAX_STRIDE, and limited so that scaling cannot push a weight's change per round past
# MAX_TRAVEL.
MAX_STRIDE = 16
MAX_TRAVEL = 1.0

# Maximum number of replicas a task trains in lockstep. More would not fit in the CPU cache.
REPLICAS_PER_BATCH = 6

# Networks keyed by training set name.
Networks = Mapping[str, NetworkModel]


class NetworkTrainer:
    """Trains networks on cached blocks of scaled training rows. Use as a context manager."""

    def __init__(
        self, sets: TrainingSets, scalings: Mapping[str, Scaling], workers: int
    ):
        self.sets = sets = sets.without_holdout()
        self._scalings = scalings
        block_rows = sets.block_rows
        self._block_counts = {
            name: max(workers, math.ceil(stats.rows / block_rows))
            for name, stats in sets.train.items()
        }
        self._blocks = sets.pack(
            self._block_counts, lambda name, x: scalings[name].apply(x)
        )

    def __enter__(self) -> "NetworkTrainer":
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.unpersist()

    def untrained(self, name: str, settings: NetworkSettings) -> NetworkModel:
        """Create an untrained network for the named training set."""
        mean = self.sets.train[name].mean
        return NetworkModel.untrained(
            settings, self.sets.inputs, self._scalings[name], mean
        )

    def fit(self, settings: NetworkSettings) -> dict[str, NetworkModel]:
        """Train a new network for each training set."""
        models = {name: self.untrained(name, settings) for name in self.sets.names}
        for _ in range(settings.epochs):
            models = self.train_epoch(models)
        return models

    def train_epoch(self, models: Networks) -> dict[str, NetworkModel]:
        """Train each network for one more epoch."""
        models = dict(models)
        for round_idx in range(
            max((m.settings.rounds for m in models.values()), default=0)
        ):
            active = {
                name: m for name, m in models.items() if round_idx < m.settings.rounds
            }
            lr_scales = {
                name: self._stride(name, m.settings) for name, m in active.items()
            }
            states = self._mean_over_rows(
                partial(_train_round, round_idx, lr_scales), active
            )
            for name, state in states.items():
                if not np.isfinite(state).all():
                    raise FloatingPointError(
                        f"the network for {name} diverged; scale its targets"
                    )
                updates = active[name].updates + self._steps(
                    name, active[name].settings
                )
                models[name] = replace(
                    active[name], state=state.astype(np.float32), updates=updates
                )
        return {
            name: replace(model, epochs=model.epochs + 1)
            for name, model in models.items()
        }

    def train_mse(self, models: Networks) -> dict[str, float]:
        """Return each network's mean squared error on its training rows, without dropout."""
        errors = self._mean_over_rows(_squared_error, models)
        return {name: float(error) for name, error in errors.items()}

    def _steps(self, name: str, settings: NetworkSettings) -> int:
        """Return the number of mini-batches per worker per round."""
        rows = self.sets.train[name].rows / self._block_counts[name] / settings.rounds
        return math.ceil(rows / settings.batch_size)

    def _stride(self, name: str, settings: NetworkSettings) -> float:
        weight_drift = settings.learning_rate * self._steps(name, settings)
        return min(
            self._block_counts[name], MAX_STRIDE, max(MAX_TRAVEL / weight_drift, 1)
        )

    def _mean_over_rows(
        self, sum_fn: Callable, models: Networks
    ) -> dict[str, np.ndarray]:
        """Compute per-network means from the (sum, row count) pairs of ``sum_fn(blocks, model)``."""

        def compute_partial_sums(
            blocks: Iterable[Block], batch: Networks
        ) -> Iterator[tuple]:
            for name, group in groupby(blocks, attrgetter("name")):
                for total, n_rows in (
                    sum_fn(group, batch[name]) if name in batch else ()
                ):
                    yield from (((name, "total"), total), ((name, "rows"), n_rows))

        limit, sums = BROADCAST_BYTES.get(self.sets.spark), {}
        for names in batch_by_budget(models, lambda name: models[name].nbytes / limit):
            batch = {name: models[name] for name in names}
            size = 2 * sum(model.nbytes for model in batch.values())
            sums |= sum_over_tasks(self._blocks, compute_partial_sums, batch, size)
        return {
            n: sums[n, "total"] / sums[n, "rows"] for n in models if sums[n, "rows"]
        }


def fit_scalings(sets: TrainingSets, settings: NetworkSettings) -> dict[str, Scaling]:
    """Fit a scaling on each set's training rows. Constant features get standard deviation 1."""
    n_features = len(sets.inputs)
    width = step_width(n_features, settings.seq_length)
    period = width if settings.repeated_steps else n_features
    unpivoted_df = unpivot_values(
        sets.without_holdout().examples, sets.value_columns, ["name"]
    )
    moments = {
        "centre": f"coalesce({aggregates.mean('value')}, 0D)",
        "spread": f"coalesce(sqrt(nullif({aggregates.population_variance('value')}, 0)), 1D)",
    }
    pooled_df = with_expressions(unpivoted_df, {"feature": f"feature % {period}"})
    feature_stats = {
        (row.name, row.feature): row
        for row in pooled_df.groupBy("name", "feature")
        .agg(*aliased_columns(moments))
        .collect()
    }
    scalings = {}
    for name in sets.names:
        rows = [feature_stats[name, index % period] for index in range(n_features)]
        scalings[name] = Scaling(
            [row.centre for row in rows], [row.spread for row in rows]
        )
    return scalings


def fit_networks(
    sets: TrainingSets, settings: NetworkSettings
) -> dict[str, NetworkModel]:
    """Standardise each training set and train a network on it."""
    with NetworkTrainer(
        sets, fit_scalings(sets, settings), settings.workers
    ) as trainer:
        return trainer.fit(settings)


def _train_round(
    turn: int,
    strides: Mapping[str, float],
    blocks: Iterable[Block],
    model: NetworkModel,
) -> Iterator[tuple[np.ndarray, int]]:
    def build_shard(block: Block) -> ReplicaData:
        seed = [model.settings.seed, model.epochs, block.number]
        order = np.random.default_rng(seed).permutation(block.train_rows)
        rows = order[turn :: model.settings.rounds]
        dropout_rng = np.random.default_rng([*seed, turn + 1])
        return ReplicaData(block.inputs.take(rows, 0), block.labels[rows], dropout_rng)

    for name, group in groupby(blocks, attrgetter("name")):
        for shards in batched(map(build_shard, group), REPLICAS_PER_BATCH):
            for (_, labels, _), state in zip(
                shards, model.trained_states(shards, strides[name])
            ):
                yield state.astype(float) * len(labels), len(labels)


def _squared_error(
    blocks: Iterable[Block], model: NetworkModel
) -> Iterator[tuple[float, int]]:
    for block in blocks:
        yield np.square(
            model.predict_scaled(block.inputs) - block.labels
        ).sum(), block.train_rows
