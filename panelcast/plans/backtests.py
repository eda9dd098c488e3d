"""Backtesting jobs that evaluate forecasts against known targets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from panelcast.concurrency import run_concurrently, map_concurrently
from panelcast.functions.scalar import array, with_expressions
from panelcast.models.boosting import FitRequest, TreeTrainer
from panelcast.models.networks import CELL_GATES, NetworkSettings
from panelcast.models.recurrent import NetworkTrainer, fit_scalings
from panelcast.models.scoring import predict
from panelcast.models.sets import TrainingSets, set_name
from panelcast.models.store import ModelStore
from panelcast.models.training import Model, fit_models, horizon_sets, model_settings
from panelcast.models.trees import GROWTHS, TreeSettings
from panelcast.models.walk_forward import walk_forward
from panelcast.operators.inputs import filter_labelled, look_back
from panelcast.operators.metrics import cross_validate_group_means, score_predictions
from panelcast.plans.inputs import LOOKBACK_COLUMNS, LOOKBACK_STEPS
from panelcast.plans.reports import FUND_HOLDOUT
from panelcast.sources.catalog import FUND_FEATURES, FUND_ROLES, PANEL_TRAIN
from panelcast.sources.scratch import materialize, resolve_output_folder

# Fitted models, keyed by model type and then by horizon.
Candidates = dict[str, Mapping[str, Model]]


def r2_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the analysts' consensus as a forecast of the target, per horizon."""
    panel_df = PANEL_TRAIN.read(spark, data_dir).where("horizon IS NOT NULL")
    return score_predictions(panel_df, "target_value", "consensus", ["horizon"])


def cross_validated_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the group-mean baseline on the cross-validation folds used for tuning."""
    panel_df = PANEL_TRAIN.read(spark, data_dir).select(
        *FUND_ROLES.labels, FUND_ROLES.target
    )
    return cross_validate_group_means(panel_df, FUND_ROLES)


def backtest_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three tree model types, untuned, on earlier rows and predict the holdout."""
    panel_df = PANEL_TRAIN.read(spark, data_dir)
    training_sets = horizon_sets(panel_df.where(f"NOT ({FUND_HOLDOUT})"), FUND_ROLES)
    return _predict_holdout(panel_df, _train_tree_candidates(training_sets))


def backtest_recurrent_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train LSTM and GRU networks with default settings on earlier rows and predict the holdout."""
    panel_df = PANEL_TRAIN.read(spark, data_dir)
    training_sets = horizon_sets(panel_df.where(f"NOT ({FUND_HOLDOUT})"), FUND_ROLES)
    return _predict_holdout(panel_df, _train_network_candidates(training_sets))


def backtest_lookback_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a GRU per horizon on five-row lookback sequences and predict the holdout."""
    panel_df = PANEL_TRAIN.read(spark, data_dir)
    sequences_df = look_back(panel_df, FUND_ROLES, LOOKBACK_COLUMNS, LOOKBACK_STEPS)
    feature_exprs = {
        f"{column}_step_{step}": f"step_values[{step}][{index}]"
        for step in range(LOOKBACK_STEPS)
        for index, column in enumerate(LOOKBACK_COLUMNS)
    }
    flattened_df = with_expressions(
        filter_labelled(sequences_df, FUND_ROLES), feature_exprs
    )
    flattened_df = materialize(
        flattened_df.select(
            "row_id", "obs_date", "horizon", "target_value", *feature_exprs
        )
    )
    training_sets = horizon_sets(
        flattened_df.where(f"NOT ({FUND_HOLDOUT})"), FUND_ROLES, list(feature_exprs)
    )
    models = fit_models(
        training_sets, NetworkSettings("gru", LOOKBACK_STEPS, repeated_steps=True)
    )
    predictions_df = predict(flattened_df.where(FUND_HOLDOUT), models, "horizon")
    return predictions_df.select("row_id", "horizon", "target_value", "prediction")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate monthly retraining: predict each month with trees trained only on prior months."""
    panel_df = PANEL_TRAIN.read(spark, data_dir)
    monthly_df = with_expressions(panel_df, {"month_start": "trunc(obs_date, 'MM')"})
    predictions_df = walk_forward(
        monthly_df, FUND_ROLES, FUND_FEATURES, "month_start", TreeSettings()
    )
    return predictions_df.select(
        "row_id", "horizon", "month_start", "train_rows", "target_value", "prediction"
    )


def select_model_per_horizon(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score all five model types on the holdout and save each horizon's best, refit on all rows."""
    panel_df = PANEL_TRAIN.read(spark, data_dir)
    split_sets = horizon_sets(
        panel_df, FUND_ROLES, held_out=FUND_HOLDOUT
    ).with_rows_on_both_sides(2)
    training_sets = split_sets.without_holdout()
    tree_models, network_models, full_sets = run_concurrently(
        spark,
        lambda: _train_tree_candidates(training_sets),
        lambda: _train_network_candidates(training_sets),
        lambda: horizon_sets(panel_df, FUND_ROLES),
    )
    predictions_df = _predict_holdout(panel_df, tree_models | network_models)
    scores_df = score_predictions(
        predictions_df, "target_value", "prediction", ["horizon", "model_type"]
    )
    report_df = materialize(
        scores_df.selectExpr(
            "horizon",
            "model_type",
            "scored_rows AS holdout_rows",
            "r2 AS holdout_r2",
            "row_number() OVER (PARTITION BY horizon ORDER BY r2 DESC, model_type) = 1 AS is_best",
        )
    )

    best_model_types = dict(
        report_df.where("is_best")
        .selectExpr(set_name("horizon"), "model_type")
        .collect()
    )
    store = ModelStore(spark, f"{resolve_output_folder(spark, out_dir)}/models")

    def refit_and_save(model_type: str) -> None:
        selected_sets = full_sets.only(
            [
                name
                for name, best_type in best_model_types.items()
                if best_type == model_type
            ]
        )
        store.save_all(fit_models(selected_sets, model_settings(model_type)))

    map_concurrently(spark, refit_and_save, best_model_types.values())
    return report_df


def _train_tree_candidates(training_sets: TrainingSets) -> Candidates:
    requests = [
        FitRequest(name, TreeSettings(growth))
        for growth in GROWTHS
        for name in training_sets.names
    ]
    candidates = {growth: {} for growth in GROWTHS}
    with TreeTrainer(training_sets) as trainer:
        for request, fit_result in zip(requests, trainer.fit(requests)):
            candidates[request.settings.growth][request.name] = fit_result.model
    return candidates


def _train_network_candidates(training_sets: TrainingSets) -> Candidates:
    defaults = NetworkSettings()
    with NetworkTrainer(
        training_sets, fit_scalings(training_sets, defaults), defaults.workers
    ) as trainer:
        return map_concurrently(
            training_sets.spark,
            lambda cell_type: trainer.fit(NetworkSettings(cell_type)),
            CELL_GATES,
        )


def _predict_holdout(panel_df: DataFrame, candidates: Candidates) -> DataFrame:
    """Return one prediction per labelled holdout row and model type, using a single scan."""
    holdout_df = filter_labelled(panel_df, FUND_ROLES).where(FUND_HOLDOUT)
    for model_type, models in candidates.items():
        holdout_df = predict(holdout_df, models, "horizon", output=model_type)
    predictions_expr = array(
        f"struct('{name}' AS model_type, {name} AS prediction)" for name in candidates
    )
    return holdout_df.selectExpr("*", f"inline({predictions_expr})").select(
        "model_type", "row_id", "horizon", "target_value", "prediction"
    )
