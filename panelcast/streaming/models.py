"""Streaming inference and online model training."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from panelcast.forecasting import FittedForecaster
from panelcast.functions.scalar import quote, quote_all, with_expressions
from panelcast.models.networks import NetworkModel, NetworkSettings
from panelcast.models.recurrent import Networks, NetworkTrainer, fit_scalings
from panelcast.models.scoring import predict, rows_without_model
from panelcast.models.sets import TrainingSets, set_name, with_set_constants
from panelcast.models.store import ModelStore
from panelcast.operators.inputs import filter_labelled
from panelcast.roles import Roles
from panelcast.sources.scratch import materialize
from panelcast.sources.table import Table
from panelcast.streaming.runner import for_each_batch, exclude_existing_keys


def score_stream(
    stream: DataFrame,
    forecaster: FittedForecaster,
    predictions: Table,
    unscored: Table,
    checkpoint: str,
) -> DataStreamWriter:
    """Append one prediction per key, routing rows whose horizon has no model to ``unscored``."""
    recipe = forecaster.recipe
    uses_batch_statistics = recipe.cleaning.measured and not recipe.train_statistics
    if recipe.features or uses_batch_statistics:
        raise ValueError(
            "only a recipe that treats every row by itself can score a stream"
        )
    key_cols = [recipe.roles.key]
    horizon_col = recipe.roles.horizon

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df.dropDuplicates(key_cols))
        unscored_df = rows_without_model(batch_df, forecaster.models, horizon_col)
        predictions.append(
            forecaster.predict(exclude_existing_keys(predictions, batch_df, key_cols)),
            batch_id,
        )
        unscored.append(
            exclude_existing_keys(unscored, unscored_df, key_cols), batch_id
        )

    return for_each_batch(stream, checkpoint, score_batch)


def predict_and_train_online(
    stream: DataFrame,
    roles: Roles,
    period_col: str,
    settings: NetworkSettings,
    store: ModelStore,
    predictions: Table,
    checkpoint: str,
) -> DataStreamWriter:
    """Score each labelled key with its horizon's network, then train the network on it.

    A backlog is processed in order of ``period_col``, a date column such as the start of the
    week, so later rows are scored by a network trained on the earlier ones. Rows with a null
    period come last. A horizon's first period is used to fit its scaling and is scored by an
    untrained network, as indicated by ``rows_learned``.

    Predictions are written before the networks are saved. A batch replayed after a restart
    therefore keeps its original predictions and only trains networks not yet trained on it.
    """
    passthrough_cols = quote_all([roles.key, roles.horizon, period_col, roles.target])
    set_name_expr = set_name(roles.horizon, "_period")

    def score_and_train_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df.dropDuplicates([roles.key]))
        if predictions.exists():
            batch_df = materialize(
                exclude_existing_keys(
                    predictions, batch_df, [roles.key], where=f"batch < {batch_id}"
                )
            )
        training_sets = TrainingSets.of(
            batch_df, set_name_expr, roles.features, roles.target
        )
        saved_models = store.load()
        sets_by_horizon = defaultdict(list)
        for name in training_sets.names:
            horizon = name.rpartition("/")[0]
            if (
                horizon not in saved_models
                or saved_models[horizon].notes["batch"] < batch_id
            ):
                sets_by_horizon[horizon].append(name)

        networks = {
            horizon: saved_models[horizon].model
            for horizon in sets_by_horizon
            if horizon in saved_models
        }
        scoring_networks, updated_networks = _train_sequentially(
            training_sets, sets_by_horizon, networks, settings
        )
        rows_trained, rows_trained_before = {}, {}
        for horizon, set_names in sets_by_horizon.items():
            rows_trained[horizon] = (
                saved_models[horizon].notes["rows_learned"]
                if horizon in saved_models
                else 0
            )
            for name in set_names:
                rows_trained_before[name] = rows_trained[horizon]
                rows_trained[horizon] += training_sets.train[name].rows

        scored_df = predict(batch_df, scoring_networks, roles.horizon, "_period")
        scored_df = with_set_constants(
            scored_df, set_name_expr, rows_learned=rows_trained_before
        )
        columns = [
            *passthrough_cols,
            f"{batch_id}L AS batch",
            "rows_learned",
            "prediction",
        ]
        predictions.append(scored_df.selectExpr(*columns), batch_id)
        for horizon, network in updated_networks.items():
            store.save(
                horizon, network, batch=batch_id, rows_learned=rows_trained[horizon]
            )

    labelled_df = filter_labelled(stream, roles).select(
        *passthrough_cols, *quote_all(roles.features)
    )
    period_exprs = {
        "_period": f"coalesce(CAST({quote(period_col)} AS STRING), 'undated')"
    }
    return for_each_batch(
        with_expressions(labelled_df, period_exprs), checkpoint, score_and_train_batch
    )


def _train_sequentially(
    training_sets: TrainingSets,
    sets_by_horizon: Mapping[str, Sequence[str]],
    networks: Networks,
    settings: NetworkSettings,
) -> tuple[Networks, Networks]:
    """Train each horizon's network on its training sets in order.

    Returns:
        The networks before training on each set, keyed by set name, and the final networks,
        keyed by horizon.
    """
    initial_sets = training_sets.only(
        [
            set_names[0]
            for horizon, set_names in sets_by_horizon.items()
            if horizon not in networks
        ]
    )
    initial_scalings = fit_scalings(initial_sets, settings)
    current_networks = {
        horizon: networks.get(horizon)
        or NetworkModel.untrained(
            settings,
            training_sets.inputs,
            initial_scalings[set_names[0]],
            target_mean=0.0,
        )
        for horizon, set_names in sets_by_horizon.items()
    }
    scalings = {
        name: current_networks[horizon].scaling
        for horizon, set_names in sets_by_horizon.items()
        for name in set_names
    }
    scoring_networks = {}
    with NetworkTrainer(
        training_sets.only(scalings), scalings, settings.workers
    ) as trainer:
        for step in range(max(map(len, sets_by_horizon.values()), default=0)):
            horizon_by_set = {
                set_names[step]: horizon
                for horizon, set_names in sets_by_horizon.items()
                if step < len(set_names)
            }
            models = {
                name: current_networks[horizon]
                for name, horizon in horizon_by_set.items()
            }
            scoring_networks |= models
            for _ in range(settings.epochs):
                models = trainer.train_epoch(models)
            current_networks |= {
                horizon_by_set[name]: model for name, model in models.items()
            }
    return scoring_networks, current_networks
