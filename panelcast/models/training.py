"""Train one model of the chosen type per horizon from a prepared panel."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.scalar import quote
from panelcast.models.boosting import Fit, FitRequest, TreeTrainer
from panelcast.models.networks import CELL_GATES, NetworkModel, NetworkSettings
from panelcast.models.recurrent import fit_networks
from panelcast.models.search_space import SEARCH_SPACES, SearchSpace
from panelcast.models.sets import TrainingSets, set_name
from panelcast.models.trees import FAMILY_DEFAULTS, GROWTHS, TreeModel, TreeSettings
from panelcast.models.tuning import (
    DEFAULT_TRIALS,
    CrossValidationScorer,
    TrainingScorer,
    Trial,
    best_trials,
    fold_sets,
    search_grid,
    search_ranges,
)
from panelcast.operators.inputs import DEFAULT_FOLDS
from panelcast.roles import Roles, require_columns

Model = TreeModel | NetworkModel
ModelSettings = TreeSettings | NetworkSettings

# Library names are accepted as aliases for the tree growth policies they popularised.
_LIBRARY_NAMES = {
    "xgboost": "depthwise",
    "lightgbm": "leafwise",
    "catboost": "symmetric",
}


@dataclass(frozen=True)
class Tuning:
    """Tree tuning settings. A cross-validated grid search picks the first trial of a range search.

    Attributes:
        space: The grid and ranges to search. Defaults to those of the tree growth policy.
        score_on: The objective that trials maximise. R-squared on the ``train`` rows is cheaper
            but rewards overfitting; mean R-squared over held-out ``folds`` does not.
    """

    space: SearchSpace | None = None
    trials: int = DEFAULT_TRIALS
    folds: int = DEFAULT_FOLDS
    score_on: str = "train"
    seed: int = 0

    def __post_init__(self) -> None:
        if self.score_on not in ("train", "folds"):
            raise ValueError(
                f"trials are scored on 'train' or 'folds', not {self.score_on!r}"
            )
        if self.trials < 1 or self.folds < 2:
            raise ValueError("tuning needs at least one trial and two folds")


@dataclass(frozen=True)
class TrainingResult:
    """A horizon's model, training row count and, if tuned, best grid and trial R-squared."""

    name: str
    model: Model
    train_rows: int
    grid_r2: float | None = None
    trial_r2: float | None = None

    @property
    def notes(self) -> dict:
        """The training metrics that a ``ModelStore`` saves as model metadata."""
        return {
            "train_rows": self.train_rows,
            "grid_r2": self.grid_r2,
            "trial_r2": self.trial_r2,
        }


def model_settings(
    model: str | ModelSettings,
    network: Mapping | None = None,
    trees: Mapping | None = None,
) -> ModelSettings:
    """Resolve a model name to settings, applying the matching ``network`` or ``trees`` overrides."""
    if isinstance(model, ModelSettings):
        return model
    if model in GROWTHS or model in _LIBRARY_NAMES:
        kind, defaults, overrides = (
            "tree",
            TreeSettings(_LIBRARY_NAMES.get(model, model)),
            trees or {},
        )
    elif model in CELL_GATES:
        kind, defaults, overrides = "network", NetworkSettings(model), network or {}
    else:
        raise ValueError(
            f"unknown model {model!r}; choose one of {[*GROWTHS, *CELL_GATES]}"
        )
    allowed_keys = {setting.name for setting in fields(defaults)} - {"cell", "growth"}
    if unknown_keys := sorted(set(overrides) - allowed_keys):
        raise ValueError(f"unknown {kind} settings: {unknown_keys}")
    return replace(defaults, **overrides)


def horizon_sets(
    df: DataFrame,
    roles: Roles,
    inputs: Sequence[str] | None = None,
    held_out: str = "false",
) -> TrainingSets:
    """Build one training set per horizon. By default every column without a role is an input."""
    inputs = roles.inputs(df) if inputs is None else inputs
    return TrainingSets.of(df, set_name(roles.horizon), inputs, roles.target, held_out)


def fit_models(sets: TrainingSets, settings: ModelSettings) -> dict[str, Model]:
    """Fit one untuned model to each set."""
    if isinstance(settings, NetworkSettings):
        return fit_networks(sets, settings)
    with TreeTrainer(sets, settings.bins) as trainer:
        return fit_trees(trainer, dict.fromkeys(sets.names, settings))


def train_horizons(
    df: DataFrame,
    roles: Roles,
    settings: ModelSettings,
    tuning: Tuning | None = None,
    top_n: int | None = None,
    inputs: Sequence[str] | None = None,
) -> dict[str, Model]:
    """Train an independent model on the labelled rows of each horizon.

    Args:
        tuning: Tune the tree model of every horizon that has at least two rows per fold.
        top_n: Refit each tree model on its ``top_n`` most important inputs.
        inputs: The input columns. Defaults to all columns without a role.

    Tuning and feature selection do not apply to networks.
    """
    results = train_and_report(df, roles, settings, tuning, top_n, inputs)
    return {name: result.model for name, result in results.items()}


def train_horizon(
    df: DataFrame,
    roles: Roles,
    horizon: object,
    inputs: Sequence[str] | None = None,
    model: str | ModelSettings = "depthwise",
    tune: bool | Tuning = True,
    top_n: int | None = None,
    side_by_side: bool = False,
) -> TrainingResult | None:
    """Train one horizon on the given inputs, or return None if it has no labelled rows.

    Untuned tree models specified by name use ``FAMILY_DEFAULTS``. An unknown model or input
    raises an error before any data is read. For ``side_by_side``, see ``models.boosting``.
    """
    settings = model_settings(model)
    if isinstance(model, str) and isinstance(settings, TreeSettings):
        settings = FAMILY_DEFAULTS[settings.growth]
    require_columns(df, [roles.horizon])
    horizon_df = df.where(F.col(quote(roles.horizon)) == horizon)
    tuning = Tuning() if tune is True else tune or None
    results = train_and_report(
        horizon_df, roles, settings, tuning, top_n, inputs, side_by_side
    )
    return next(iter(results.values()), None)


def train_and_report(
    df: DataFrame,
    roles: Roles,
    settings: ModelSettings,
    tuning: Tuning | None = None,
    top_n: int | None = None,
    inputs: Sequence[str] | None = None,
    side_by_side: bool = False,
) -> dict[str, TrainingResult]:
    """Train like ``train_horizons`` and also return metrics. Tuning implies ``side_by_side``."""
    sets, grid_best, trials = horizon_sets(df, roles, inputs), {}, {}
    if isinstance(settings, NetworkSettings):
        models = fit_networks(sets, settings)
    else:
        with TreeTrainer(sets, settings.bins, side_by_side or bool(tuning)) as trainer:
            settings_by_set, models = dict.fromkeys(sets.names, settings), {}
            if tuning:
                grid_best, trials, models = _tune(trainer, df, roles, settings, tuning)
                settings_by_set |= {
                    name: trial.settings for name, trial in trials.items()
                }
            models |= fit_trees(
                trainer, {n: s for n, s in settings_by_set.items() if n not in models}
            )
            if top_n and top_n < len(sets.inputs):
                models = {
                    n: fit.model
                    for n, fit in refit_on_top_inputs(trainer, models, top_n).items()
                }
    scores = {
        name: (grid_best[name].score, trial.score) for name, trial in trials.items()
    }
    return {
        name: TrainingResult(name, model, sets.train[name].rows, *scores.get(name, ()))
        for name, model in models.items()
    }


def fit_trees(
    trainer: TreeTrainer, settings_by_set: Mapping[str, TreeSettings]
) -> dict[str, TreeModel]:
    """Fit a tree model to each named set using that set's settings."""
    fits = trainer.fit(
        [FitRequest(name, settings) for name, settings in settings_by_set.items()]
    )
    return {name: fit.model for name, fit in zip(settings_by_set, fits)}


def refit_on_top_inputs(
    trainer: TreeTrainer, models: Mapping[str, TreeModel], top_n: int
) -> dict[str, Fit]:
    """Refit each model with the same settings on its ``top_n`` most important inputs."""
    requests = [
        FitRequest(name, model.settings, inputs=list(model.importances())[:top_n])
        for name, model in models.items()
    ]
    return dict(zip(models, trainer.fit(requests)))


def _tune(
    trainer: TreeTrainer,
    df: DataFrame,
    roles: Roles,
    base_settings: TreeSettings,
    tuning: Tuning,
) -> tuple[dict[str, Trial], dict[str, Trial], dict[str, TreeModel]]:
    """Return the best grid and range search trials, and any best models already fit on all rows."""
    space = tuning.space or SEARCH_SPACES[base_settings.growth]
    train_scorer = TrainingScorer(trainer)
    folds = fold_sets(df, roles, trainer.sets.inputs, tuning.folds)
    with TreeTrainer(folds, base_settings.bins, side_by_side=True) as fold_trainer:
        cv_scorer = CrossValidationScorer(fold_trainer)
        grid_best = best_trials(
            search_grid(cv_scorer, cv_scorer.names, base_settings, space)
        )
        trials = search_ranges(
            cv_scorer if tuning.score_on == "folds" else train_scorer,
            cv_scorer.names,
            base_settings,
            space,
            tuning.trials,
            starts={name: trial.settings for name, trial in grid_best.items()},
            seed=tuning.seed,
        )
    return grid_best, best_trials(trials), train_scorer.best_models
