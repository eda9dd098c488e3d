"""Distributed gradient boosting on Spark, for many datasets and hyperparameter settings at once.

Spark computes each dataset's bins and packs its rows into blocks. Each tree level then takes one
pass: every block builds histograms, Spark aggregates them, and the totals determine the splits.
All requested models train together, so the horizons, folds and settings of a search share passes.

The binned rows are cached once, as ``Cells``. Only the residuals zipped with them change, and
those are checkpointed.

A hyperparameter search needs thousands of levels. It can request model-parallel training with
``side_by_side``: for a dataset that fits in one block, the models are distributed across tasks
instead of the rows. Larger datasets always use data-parallel passes, and the session's
``MAX_CONCURRENCY`` setting overrides the request in either direction.

Residuals are quantized to integer multiples of a small unit, so their sums do not depend on the
summation order. Both modes produce the same trees, regardless of partitioning or task retries.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from panelcast.concurrency import run_concurrently
from panelcast.models.binning import find_bins
from panelcast.models.bins import DEFAULT_BINS, InputBins, HistogramLayout, SplitRules
from panelcast.models.blocks import Placement, place_blocks
from panelcast.models.cells import Cells, shuffle_cells
from panelcast.models.growing import (
    CACHED_VALUES,
    TreeGrower,
    GrownTree,
    HistogramBuilder,
)
from panelcast.models.sets import (
    Compressed,
    TargetStats,
    TrainingSets,
    cached,
    batch_by_budget,
    sum_over_blocks,
)
from panelcast.models.trees import Leaves, Tree, TreeModel, TreeSettings
from panelcast.settings import MAX_CONCURRENCY
from panelcast.sources.scratch import Checkpoints

# The quantization unit is about the target's standard deviation divided by two to this power.
RESIDUAL_BITS = 20

# Memory budgets shared by models that train together: the histograms of one pass, and the cached
# residuals per cluster core.
HISTOGRAM_BYTES = 256 * 2**20
RESIDUAL_BYTES_PER_CORE = 2**30

TREES_PER_CHECKPOINT = 20

# Every dataset is split. More tasks are added once each has enough work to offset its startup cost.
MIN_BLOCKS = 2
MIN_VALUES_PER_TASK = 2**19

# Approximate maximum rows per block in a pass, so that a block fits in the CPU cache.
PASS_ROWS = 2**17

# Cap on the rows per cell assumed when sizing blocks, since a task may receive them unaggregated.
MAX_ROWS_PER_CELL = 8

# Model-parallel training: the fits per Spark job, and the tasks per core for load balancing.
FITS_PER_JOB = 512
TASKS_PER_CORE = 3


@dataclass(frozen=True)
class FitRequest:
    """One model to fit.

    Attributes:
        name: The dataset to train on.
        inputs: The features that the model may use, or None for all.
        patience: Stop early after this many consecutive trees without a new best holdout error.
        keep_model: False when only the error metrics are needed.
    """

    name: str
    settings: TreeSettings
    inputs: Sequence[str] | None = None
    patience: int | None = None
    keep_model: bool = True


@dataclass(frozen=True)
class Fit:
    """A fitted model and its training metrics.

    Attributes:
        train_mse: The final error on the training rows.
        holdout_mse: The error on the holdout rows after each tree.
        smallest_leaf: The minimum number of training rows in any leaf.
    """

    model: TreeModel | None
    train_mse: float
    holdout_mse: Sequence[float]
    smallest_leaf: float


class TreeTrainer:
    """Caches the binned blocks of the given datasets for reuse across fits. Use as a context manager."""

    def __init__(
        self,
        sets: TrainingSets,
        bin_count: int = DEFAULT_BINS,
        side_by_side: bool = False,
    ):
        self.sets = sets
        self._context = sets.spark.sparkContext
        self._bin_count = bin_count
        self._bins = find_bins(sets, bin_count)
        side_by_side = bool(MAX_CONCURRENCY.get(sets.spark, int(side_by_side)))
        self._placement = _place(sets, self._bins, side_by_side)
        scales = {name: _baseline_and_unit(stats) for name, stats in sets.train.items()}
        # Leave the initial residuals in the shuffle output, so that passes do not have to load them.
        self._dealt = shuffle_cells(sets, self._bins, scales, self._placement)
        self._blocks = cached(self._dealt.map(itemgetter(0)))

    def __enter__(self) -> "TreeTrainer":
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.unpersist()

    @property
    def takes_passes(self) -> bool:
        """Whether any dataset uses data-parallel passes, where models benefit from sharing a ``fit``."""
        return any(len(blocks) > 1 for blocks in self._placement.values())

    def fit(
        self,
        requests: Sequence[FitRequest],
        on_fit: Callable[[int, Fit], object] | None = None,
    ) -> list[Fit]:
        """Fit all the requested models, and return them in request order.

        Args:
            on_fit: Called with a request's index and result as soon as that fit completes, while
                the others continue. May be called from two threads concurrently.
        """
        runs = [self._start(index, request) for index, request in enumerate(requests)]
        runs.sort(key=_Run.work)
        single_block_runs = [run for run in runs if len(self._placement[run.name]) == 1]
        multi_block_runs = [run for run in runs if len(self._placement[run.name]) > 1]
        fits = {}

        def record_fit(index: int, fit: Fit) -> None:
            fits[index] = fit
            if on_fit:
                on_fit(index, fit)

        for batch in batch_by_budget(single_block_runs, lambda _: 1 / FITS_PER_JOB):
            for index, fit in self._fit_side_by_side(batch).items():
                record_fit(index, fit)
        for batch in batch_by_budget(multi_block_runs, self._share_of_budgets):
            jobs = (
                partial(self._fit_level_by_level, group, record_fit)
                for group in _group_by_depth(batch)
            )
            run_concurrently(self.sets.spark, *jobs)
        return [fits[index] for index in range(len(runs))]

    def _start(self, index: int, request: FitRequest) -> "_Run":
        if request.settings.bins != self._bin_count:
            raise ValueError(
                f"the rows have {self._bin_count} bins, not {request.settings.bins}"
            )
        features = self.sets.inputs if request.inputs is None else request.inputs
        columns = tuple(
            i for i, name in enumerate(self.sets.inputs) if name in features
        )
        bins = [self._bins[request.name][i] for i in columns]
        target_stats = self.sets.train[request.name], self.sets.holdout[request.name]
        task_count = len(np.unique(self._placement[request.name]))
        return _Run(
            index,
            request,
            columns,
            bins,
            *target_stats,
            *_baseline_and_unit(target_stats[0]),
            task_count,
        )

    def _share_of_budgets(self, run: "_Run") -> float:
        histogram_bytes = (
            8 * run.request.settings.most_leaves * sum(b.code_count for b in run.bins)
        )
        residual_bytes = 8 * self.sets.rows(run.name) / self._context.defaultParallelism
        return max(
            histogram_bytes / HISTOGRAM_BYTES, residual_bytes / RESIDUAL_BYTES_PER_CORE
        )

    def _fit_side_by_side(self, runs: Sequence["_Run"]) -> dict[int, Fit]:
        """Replicate each dataset's single block to several tasks that each fit a few of its models."""
        groups = defaultdict(list)
        for run in runs:
            groups[run.name, run.columns, run.request.settings.growth].append(run)
        runs_per_task = len(runs) // (TASKS_PER_CORE * self._context.defaultParallelism)
        batches = []
        for (name, _, _), group in groups.items():
            batch_size = max(
                min(runs_per_task, CACHED_VALUES // self.sets.rows(name)), 1
            )
            batches += [
                group[start : start + batch_size]
                for start in range(0, len(group), batch_size)
            ]
        batches.sort(key=lambda batch: sum(map(_Run.work, batch)), reverse=True)

        tasks_by_set = defaultdict(list)
        for task, batch in enumerate(batches):
            tasks_by_set[batch[0].name].append(task)
        replicas = self._dealt.flatMap(
            lambda b: [(task, b) for task in tasks_by_set[b[0].name]]
        )
        partitioned = replicas.partitionBy(len(batches), int)
        return dict(
            partitioned.flatMap(
                lambda kv: _boost_block(*kv[1], batches[kv[0]])
            ).collect()
        )

    def _fit_level_by_level(self, runs: Sequence["_Run"], on_fit: Callable) -> None:
        """Grow one tree per model in each boosting round, with residuals co-partitioned with the blocks."""
        shared_rules = {(run.name, run.columns): SplitRules(run.bins) for run in runs}
        rules = {run.index: shared_rules[run.name, run.columns] for run in runs}
        residuals = _initial_residuals(self._dealt, runs)
        states = self._blocks.zip(residuals)
        root_histograms, _ = _compute_roots_and_errors(states, runs, rules)
        with Checkpoints(self.sets.spark) as checkpoints:
            while active := [run for run in runs if not run.is_finished]:
                new_trees = _grow_next_trees(states, active, rules, root_histograms)
                trees = {
                    run.index: (run.columns, new_trees[run.index].tree)
                    for run in active
                }
                previous_residuals, residuals = residuals, _update_residuals(
                    states, trees
                )
                if (len(active[0].train_errors) + 1) % TREES_PER_CHECKPOINT == 0:
                    checkpoints.add(residuals)
                states = self._blocks.zip(residuals)
                root_histograms, errors = _compute_roots_and_errors(
                    states, active, rules
                )
                previous_residuals.unpersist()
                for run in active:
                    run.record(new_trees[run.index], errors[run.index])
                    if run.is_finished:
                        on_fit(run.index, run.result())
            residuals.unpersist()


@dataclass
class _Run:
    """The training state of one fit request. ``tasks`` is the number of partitions its dataset spans."""

    index: int
    request: FitRequest
    columns: tuple[int, ...]
    bins: list[InputBins]
    train: TargetStats
    holdout: TargetStats
    base: float
    unit: float
    tasks: int
    trees: list[Tree] = field(default_factory=list)
    gains: np.ndarray | float = 0.0
    smallest_leaf: float = math.inf
    train_errors: list[float] = field(default_factory=list)
    holdout_errors: list[float] = field(default_factory=list)

    @property
    def name(self) -> str:
        return self.request.name

    @property
    def is_finished(self) -> bool:
        errors = self.holdout_errors
        patience = self.request.patience
        if patience and errors and len(errors) - 1 - np.argmin(errors) >= patience:
            return True
        return len(self.train_errors) == self.request.settings.trees

    def work(self) -> float:
        """Estimate the relative training time of this fit."""
        settings = self.request.settings
        leaf_count = min(settings.most_leaves, self.train.rows)
        return settings.trees * (
            self.train.rows * math.log2(leaf_count + 1) + 500 * leaf_count
        )

    def record(self, new_tree: GrownTree, squared_errors: np.ndarray) -> None:
        if self.request.keep_model:
            self.trees.append(new_tree.tree)
        self.gains = self.gains + new_tree.gains
        self.smallest_leaf = min(self.smallest_leaf, new_tree.smallest_leaf)
        train_sse, holdout_sse = (squared_errors * self.unit**2).tolist()
        self.train_errors.append(train_sse / self.train.rows)
        if self.holdout.rows:
            self.holdout_errors.append(holdout_sse / self.holdout.rows)

    def result(self) -> Fit:
        model = TreeModel(
            self.request.settings,
            self.bins,
            self.base,
            self.unit,
            self.trees,
            self.gains.tolist(),
        )
        model_or_none = model if self.request.keep_model else None
        return Fit(
            model_or_none,
            self.train_errors[-1],
            self.holdout_errors,
            self.smallest_leaf,
        )


class _HistogramRequest(NamedTuple):
    """One model's request for a pass: the histograms of the newest leaves of its partial tree."""

    columns: tuple[int, ...]
    layout: HistogramLayout
    levels: Sequence[np.ndarray] = ()
    leaves: range = range(1)


# A block paired with the residuals of each model being trained on its dataset.
_State = tuple[Cells, dict[int, np.ndarray]]

# One array per model, keyed by request index.
_PerModel = dict[int, np.ndarray]


def _place(
    sets: TrainingSets, bins: Mapping[str, Sequence[InputBins]], side_by_side: bool
) -> Placement:
    """Split the datasets into shards that balance the task load, and the shards into blocks for passes.

    A training or holdout split has at most one cell per combination of bin codes, regardless of its
    row count.
    """
    max_block_rows, cell_counts = sets.block_rows, {}
    for name in sets.names:
        combinations = math.prod(input_bins.code_count for input_bins in bins[name])
        max_cells = sum(
            min(stats[name].rows, combinations) for stats in (sets.train, sets.holdout)
        )
        cell_counts[name] = max(max_cells, sets.rows(name) // MAX_ROWS_PER_CELL)
    max_parallelism = max(
        sum(cell_counts.values()) * len(sets.inputs) // MIN_VALUES_PER_TASK, MIN_BLOCKS
    )
    cores = min(sets.spark.sparkContext.defaultParallelism, max_parallelism)
    sharded_sets = [
        name
        for name in cell_counts
        if sets.rows(name) > max_block_rows or not side_by_side
    ]
    shard_counts = dict.fromkeys(cell_counts, 1)
    shard_counts |= {
        name: max(math.ceil(cell_counts[name] / max_block_rows), MIN_BLOCKS)
        for name in sharded_sets
    }
    for _ in range(-sum(shard_counts[name] for name in sharded_sets) % cores):
        shard_counts[
            max(sharded_sets, key=lambda name: cell_counts[name] / shard_counts[name])
        ] += 1
    placement = place_blocks(shard_counts, cores)
    for name in sharded_sets:
        placement[name] = placement[name].repeat(
            math.ceil(cell_counts[name] / shard_counts[name] / PASS_ROWS)
        )
    return placement


def _group_by_depth(runs: Sequence[_Run]) -> list[Sequence[_Run]]:
    """Split runs into shallow and deep groups if their tree depths differ by two levels or more.

    With the groups running concurrently, passes for deep levels skip the residuals of shallow trees,
    and tasks build one group's histograms while the other group's splits are chosen.
    """
    depths = {run.index: math.log2(run.request.settings.most_leaves) for run in runs}
    if max(depths.values()) - min(depths.values()) < 2:
        return [runs]
    mean_depth = sum(depths.values()) / len(runs)
    return [
        [run for run in runs if (depths[run.index] > mean_depth) == is_deep]
        for is_deep in (False, True)
    ]


def _baseline_and_unit(train: TargetStats) -> tuple[float, float]:
    """Return a dataset's baseline prediction and the quantization unit of its residuals.

    The unit is a power of two, so that scaling by it is exact. The baseline is the mean, rounded to
    drop the low-order digits that could vary with summation order.
    """
    unit = 2.0 ** (round(math.log2(train.variance or 1.0) / 2) - RESIDUAL_BITS)
    return (
        train.mean - (math.remainder(train.mean, unit) if train.variance else 0),
        unit,
    )


def _boost_block(
    block: Cells, first: np.ndarray, runs: Sequence[_Run]
) -> list[tuple[int, Fit]]:
    """Fit models with the same features and growth policy to a single-block dataset."""
    rules = SplitRules(runs[0].bins)
    codes = block.codes_of(runs[0].columns)
    unit = runs[0].unit
    builder = HistogramBuilder(
        codes[:, : block.train_cells], rules, block.counts[: block.train_cells]
    )
    active = runs
    residuals = np.tile(first, (len(runs), 1))
    while active:
        grower = TreeGrower(rules, [run.request.settings for run in active], unit)
        leaves = Leaves(codes, len(active))
        while grower.wanted:
            depth = len(grower.levels)
            grower.advance(builder.histograms(residuals, leaves.of_row, grower.wanted))
            leaves.descend(grower.levels[depth:])
        new_trees, leaf_values = grower.finish()
        residuals -= leaves.values(leaf_values) * block.counts
        for run, tree, residual in zip(active, new_trees, residuals):
            run.record(tree, block.squared_errors(residual))
        if any(run.is_finished for run in active):
            residuals = residuals[[not run.is_finished for run in active]]
            active = [run for run in active if not run.is_finished]
    return [(run.index, run.result()) for run in runs]


def _initial_residuals(
    shuffled_blocks: RDD[tuple[Cells, np.ndarray]], runs: Sequence[_Run]
) -> RDD[_PerModel]:
    models = defaultdict(list)
    for run in runs:
        models[run.name].append(run.index)
    return cached(
        shuffled_blocks.map(
            lambda pair: dict.fromkeys(
                models[pair[0].name], _downcast_residuals(pair[1])
            )
        )
    )


def _compute_roots_and_errors(
    states: RDD[_State], runs: Sequence[_Run], rules: Mapping[int, SplitRules]
) -> tuple[_PerModel, _PerModel]:
    """Compute each model's next root histogram and its squared errors in one pass between trees."""
    requests = {
        run.index: _HistogramRequest(run.columns, rules[run.index].layout)
        for run in runs
    }
    totals = _aggregate_histograms(states, runs, requests)
    root_histograms = {run.index: totals[run.index, "histograms"] for run in runs}
    return root_histograms, {run.index: totals[run.index, "errors"] for run in runs}


def _grow_next_trees(
    states: RDD[_State],
    runs: Sequence[_Run],
    rules: Mapping[int, SplitRules],
    root_histograms: _PerModel,
) -> dict[int, GrownTree]:
    """Grow the next tree of each model, with one pass over the blocks per level below the root."""
    growers = {
        r.index: TreeGrower(rules[r.index], [r.request.settings], r.unit) for r in runs
    }
    columns = {run.index: run.columns for run in runs}
    for index, grower in growers.items():
        grower.advance(root_histograms[index])
    while requests := {
        index: _HistogramRequest(
            columns[index], rules[index].layout, grower.levels, grower.wanted
        )
        for index, grower in growers.items()
        if grower.wanted
    }:
        for (index, _), histograms in _aggregate_histograms(
            states, runs, requests
        ).items():
            growers[index].advance(histograms)
    return {index: grower.finish()[0][0] for index, grower in growers.items()}


def _aggregate_histograms(
    states: RDD[_State],
    runs: Sequence[_Run],
    questions: Mapping[int, _HistogramRequest],
) -> dict[tuple, np.ndarray]:
    bytes_by_model = {
        i: 16 * len(request.leaves) * request.layout.cell_count
        for i, request in questions.items()
    }
    bytes_per_task = (
        sum(run.tasks * bytes_by_model.get(run.index, 0) for run in runs)
        // states.getNumPartitions()
    )
    return sum_over_blocks(states, _compute_block_histograms, questions, bytes_per_task)


def _compute_block_histograms(
    state: _State, questions: Mapping[int, _HistogramRequest]
) -> Iterator[tuple]:
    block, residuals = state
    builder_cache = {}
    train_slice = slice(block.train_cells)
    structures = {
        i: (request.columns, request.levels)
        for i, request in questions.items()
        if i in residuals
    }
    for models in _group_by_splits(structures):
        columns, layout, levels, leaves = questions[models[0]]
        if not levels:
            yield from (
                ((i, "errors"), block.squared_errors(residuals[i])) for i in models
            )
        if not block.train_cells:
            continue
        if columns not in builder_cache:
            codes = np.ascontiguousarray(block.codes_of(columns)[:, train_slice])
            builder_cache[columns] = codes, HistogramBuilder(
                codes, layout, block.counts[train_slice]
            )
        codes, builder = builder_cache[columns]
        train_residuals = [residuals[i][None, train_slice] for i in models]
        results = builder.histograms_of_each(
            train_residuals, Leaves(codes).descend(levels).of_row, leaves
        )
        yield from (
            ((i, "histograms"), histograms) for i, histograms in zip(models, results)
        )


def _update_residuals(
    states: RDD[_State], trees: Mapping[int, tuple]
) -> RDD[_PerModel]:
    """Subtract the predictions of each model's latest tree from its residuals, and drop finished models.

    The trees become part of the lineage, which is sent to every task of every pass until the next
    checkpoint. They are therefore compressed and stripped of their row counts.
    """
    compressed = Compressed(
        {i: (columns, tree._replace(rows=None)) for i, (columns, tree) in trees.items()}
    )
    return cached(
        states.mapPartitions(
            lambda partition: map(partial(_subtract_trees, compressed.value), partition)
        )
    )


def _subtract_trees(trees: Mapping[int, tuple], state: _State) -> _PerModel:
    (block, residuals), updated = state, {}
    structures = {
        i: (tree_columns, tree.levels)
        for i, (tree_columns, tree) in trees.items()
        if i in residuals
    }
    for models in _group_by_splits(structures):
        columns, levels = structures[models[0]]
        leaves = Leaves(block.codes_of(columns)).descend(levels)
        for index in models:
            predictions = leaves.values(trees[index][1].values)[0]
            predictions *= block.counts
            updated[index] = _downcast_residuals(
                np.subtract(residuals[index], predictions, out=predictions)
            )
    return updated


def _group_by_splits(structures: Mapping[int, tuple]) -> list[list[int]]:
    """Group models whose trees have identical splits, given each model's columns and levels.

    Settings that differ only in a mild penalty or limit usually produce the same splits, though with
    different leaf values.
    """
    groups = defaultdict(list)
    for index, (columns, levels) in structures.items():
        groups[columns, *(splits.tobytes() for splits in levels)].append(index)
    return list(groups.values())


def _downcast_residuals(residuals: np.ndarray) -> np.ndarray:
    """Downcast residuals to int32 to halve their size, unless an outlier or large cell would overflow."""
    return (
        residuals.astype(np.int32)
        if max(residuals.max(), -residuals.min()) < 2**31
        else residuals
    )
