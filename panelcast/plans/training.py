"""Jobs that train, save, resume and apply per-horizon models."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.concurrency import map_concurrently
from panelcast.functions import aggregates
from panelcast.functions.scalar import aliased_columns
from panelcast.models.networks import NetworkSettings
from panelcast.models.recurrent import NetworkTrainer, fit_scalings
from panelcast.models.scoring import Predictor, predict, rows_without_model
from panelcast.models.sets import set_name
from panelcast.models.store import ModelStore
from panelcast.models.training import (
    ModelSettings,
    fit_models,
    horizon_sets,
    model_settings,
    train_horizon,
    train_horizons,
)
from panelcast.models.trees import GROWTHS, TreeSettings
from panelcast.operators.changes import relabelled_rows
from panelcast.operators.inputs import filter_labelled
from panelcast.operators.statistics import feature_name
from panelcast.plans.maintenance import get_or_create_labelled_panel
from panelcast.plans.reports import horizon_report, with_horizon_notes
from panelcast.roles import Roles
from panelcast.sources.catalog import (
    FACTOR_ROLES,
    FACTOR_TEST,
    FACTOR_TRAIN,
    FUND_FEATURES,
    FUND_ROLES,
    LATE_LABELS,
    PANEL_TEST,
    PANEL_TRAIN,
)
from panelcast.sources.scratch import materialize, resolve_output_folder
from panelcast.sources.table import Table

# Horizons trained in the same passes over the data. An interrupted job loses the whole batch.
HORIZON_BATCH_SIZE = 8

TRADING_FEATURES = ("ret", "volume", "spread", "rating")


def train_per_horizon(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str = "depthwise",
) -> DataFrame:
    """Train and save any missing horizon models, then report training metrics for all horizons."""
    settings = model_settings(model)
    store = ModelStore(spark, f"{resolve_output_folder(spark, out_dir)}/models")
    panel = PANEL_TRAIN.read(spark, data_dir)
    train_unsaved_horizons(panel, FUND_ROLES, settings, store)
    metric_exprs = {
        "train_rows": "count(*)",
        "target_mean": aggregates.mean("target_value"),
        "target_variance": aggregates.population_variance("target_value"),
        "train_mse": "avg(pow(target_value - prediction, 2))",
    }
    scored_df = predict(filter_labelled(panel, FUND_ROLES), store.models(), "horizon")
    return scored_df.groupBy("horizon").agg(*aliased_columns(metric_exprs))


def train_single_horizon(
    spark: SparkSession,
    data_dir: str,
    horizon: int = 5,
    inputs: Sequence[str] = TRADING_FEATURES,
) -> DataFrame:
    """Train and score one horizon on the given features, using each tree model type's defaults."""
    panel = PANEL_TRAIN.read(spark, data_dir)
    test_df = PANEL_TEST.read(spark, data_dir)

    def train_and_predict(model_type: str) -> DataFrame:
        # These settings require up to 6,000 tree levels, as many as a hyperparameter search.
        trained = train_horizon(
            panel, FUND_ROLES, horizon, inputs, model_type, False, side_by_side=True
        )
        scored_df = predict(
            test_df, {trained.name: trained.model} if trained else {}, "horizon"
        )
        train_rows_expr = f"{trained.train_rows if trained else 0}L AS train_rows"
        return scored_df.selectExpr(
            f"'{model_type}' AS model_type", "row_id", train_rows_expr, "prediction"
        )

    return reduce(
        DataFrame.union, map_concurrently(spark, train_and_predict, GROWTHS).values()
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each factor panel prediction into a base value and per-factor contributions."""
    models = train_horizons(
        FACTOR_TRAIN.read(spark, data_dir), FACTOR_ROLES, TreeSettings()
    )
    predictor = Predictor(models)
    explained_df = predictor.explain(FACTOR_TEST.read(spark, data_dir), "lead_steps")
    contributions_df = explained_df.selectExpr(
        "*", "posexplode_outer(explanation.contributions) AS (feature, part)"
    )
    return contributions_df.selectExpr(
        "sample_key",
        f"CAST({feature_name(predictor.inputs)} AS STRING) AS feature_name",
        "lead_steps",
        "explanation.prediction",
        "explanation.base_value",
        "part AS contribution",
    )


def predict_per_horizon(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save any missing horizon models, then score the test panel."""
    out_dir = resolve_output_folder(spark, out_dir)
    store = ModelStore(spark, f"{out_dir}/models")
    train_unsaved_horizons(
        PANEL_TRAIN.read(spark, data_dir), FUND_ROLES, TreeSettings(), store
    )
    return score_with_saved_models(spark, data_dir, out_dir)


def score_with_saved_models(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """Score the test panel with saved models only, writing rows with no model to ``unscored``."""
    models = ModelStore(spark, f"{out_dir}/models").models()
    test_df = PANEL_TEST.read(spark, data_dir)
    predictions_df = predict(test_df, models, "horizon").select(
        "row_id", "horizon", "prediction"
    )
    Table(spark, f"{out_dir}/unscored").replace(
        rows_without_model(test_df, models, "horizon")
    )
    return Table(spark, f"{out_dir}/predictions").replace(predictions_df).read()


def recurrent_training_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train an LSTM per horizon, resuming from its last saved epoch, and report its loss curve."""
    settings = NetworkSettings("lstm")
    store = ModelStore(spark, f"{resolve_output_folder(spark, out_dir)}/models")
    datasets = horizon_sets(PANEL_TRAIN.read(spark, data_dir), FUND_ROLES)
    saved = store.load()
    scalings = fit_scalings(datasets, settings) | {
        n: entry.model.scaling for n, entry in saved.items()
    }
    losses = {
        name: saved[name].notes["losses"] if name in saved else []
        for name in datasets.names
    }
    with NetworkTrainer(datasets, scalings, settings.workers) as trainer:
        models = {
            name: (
                saved[name].model
                if name in saved
                else trainer.untrained(name, settings)
            )
            for name in datasets.names
        }
        while models := {
            n: model for n, model in models.items() if model.epochs < settings.epochs
        }:
            models = trainer.train_epoch(models)
            for name, loss in trainer.train_mse(models).items():
                losses[name].append(loss)
                store.save(name, models[name], losses=losses[name])
    records = (
        {
            "name": name,
            "epoch": epoch,
            "train_rows": datasets.train[name].rows,
            "train_mse": loss,
        }
        for name, loss_curve in losses.items()
        for epoch, loss in enumerate(loss_curve, 1)
    )
    schema = "horizon bigint, epoch int, train_rows bigint, train_mse double"
    return horizon_report(spark, records, schema)


def retrain_on_late_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish predictions from stored labels, upsert late labels, and refresh affected horizons."""
    out_dir = resolve_output_folder(spark, out_dir)
    panel_table = get_or_create_labelled_panel(
        PANEL_TRAIN.read(spark, data_dir), out_dir
    )
    store = ModelStore(spark, f"{out_dir}/models")
    predictions_table = Table(spark, f"{out_dir}/predictions", ["row_id"])
    test_df = PANEL_TEST.read(spark, data_dir).dropDuplicates(["row_id"])
    _refresh_stale_horizons(panel_table.read(), test_df, store, predictions_table)
    panel_table.upsert(
        relabelled_rows(
            panel_table.read(), LATE_LABELS.read(spark, data_dir), FUND_ROLES
        )
    )
    # Materialize because training scans its input four times, and each scan would re-merge upserts.
    relabelled_df = filter_labelled(panel_table.read(), FUND_ROLES).select(
        "row_id", "horizon", "target_value", "label_source", *FUND_FEATURES
    )
    _refresh_stale_horizons(
        materialize(relabelled_df), test_df, store, predictions_table
    )
    return predictions_table.read()


def train_unsaved_horizons(
    panel: DataFrame, roles: Roles, settings: ModelSettings, store: ModelStore
) -> list[str]:
    """Train and save models for the horizons missing from the store, and return their names."""
    datasets = horizon_sets(panel, roles)
    saved = store.load()
    pending = [name for name in datasets.names if name not in saved]
    for start in range(0, len(pending), HORIZON_BATCH_SIZE):
        batch = datasets.only(pending[start : start + HORIZON_BATCH_SIZE])
        for name, model in fit_models(batch, settings).items():
            target_stats = datasets.train[name]
            store.save(
                name, model, train_rows=target_stats.rows, target_mean=target_stats.mean
            )
    return pending


def _refresh_stale_horizons(
    panel: DataFrame, test: DataFrame, store: ModelStore, predictions_table: Table
) -> None:
    """Retrain and rescore the horizons whose labels changed since their models were saved.

    Predictions are written before the models, so a failure in between only repeats work on rerun.
    """
    datasets = horizon_sets(panel, FUND_ROLES, FUND_FEATURES)
    stat_exprs = {
        "train_rows": "count(*)",
        "late_rows": "count_if(label_source = 'late')",
        "labels_digest": "bit_xor(xxhash64(row_id, target_value))",
    }
    stats_df = (
        filter_labelled(panel, FUND_ROLES)
        .groupBy(F.expr(set_name("horizon")))
        .agg(*aliased_columns(stat_exprs))
    )
    current_stats = {
        name: dict(zip(stat_exprs, values)) for name, *values in stats_df.collect()
    }
    saved_stats = {name: entry.notes for name, entry in store.load().items()}
    stale_horizons = [
        name for name in datasets.names if saved_stats.get(name) != current_stats[name]
    ]
    if not stale_horizons and predictions_table.exists():
        return
    models = fit_models(datasets.only(stale_horizons), TreeSettings())
    scored_df = predict(test, models, "horizon")
    predictions_table.upsert(
        with_horizon_notes(
            scored_df, current_stats, "train_rows bigint, late_rows bigint"
        )
    )
    for name, model in models.items():
        store.save(name, model, **current_stats[name])
