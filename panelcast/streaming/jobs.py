"""Streaming jobs over the fund and factor tables.

Each job processes the currently available files and returns its output table. Rerunning it with
the same ``out_dir`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.forecasting import FittedForecaster, Forecaster, Recipe
from panelcast.models.networks import NetworkSettings
from panelcast.models.store import ModelStore
from panelcast.models.trees import TreeSettings
from panelcast.operators import cross_section
from panelcast.operators.features import Feature
from panelcast.operators.statistics import compute_moments
from panelcast.plans.cleaning import build_cleaning_steps
from panelcast.sources.catalog import (
    FACTOR_TRAIN,
    FACTORS,
    FUND_FEATURES,
    FUND_ROLES,
    LATE_LABELS,
    PANEL_CHANGES,
    PANEL_TEST,
    PANEL_TRAIN,
    PRICE_TICKS,
)
from panelcast.sources.scratch import resolve_output_folder
from panelcast.sources.table import Table
from panelcast.sources.text import stream_lines
from panelcast.streaming import changes, features, models, monitors
from panelcast.streaming.loading import load_lines
from panelcast.streaming.runner import run_until_caught_up

TICK_FEATURES = (
    Feature("differencing", "price", 1, ["series_id"]),
    Feature("rolling_mean", "price", 20, ["series_id"]),
    Feature("rolling_std", "price", 20, ["series_id"]),
    Feature("positive_cumulative", "signed_qty", 20, ["series_id"]),
    Feature("negative_cumulative", "signed_qty", 20, ["series_id"]),
)
PEER_FEATURES = tuple(
    Feature(kind, "ret", by=FUND_ROLES.groups) for kind in cross_section.SUFFIXES
)


def load_history_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a folder of tab-separated files into a fund panel and quarantine invalid lines."""
    out_dir = resolve_output_folder(spark, out_dir)
    panel = Table(spark, f"{out_dir}/panel")
    quarantine = Table(spark, f"{out_dir}/quarantine")
    lines = stream_lines(spark, data_dir)
    checkpoint = f"{out_dir}/checkpoint"
    run_until_caught_up(
        load_lines(lines, PANEL_TRAIN.types, FUND_ROLES, panel, quarantine, checkpoint)
    )
    return panel.read()


def stream_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and score incoming test rows with a forecaster fitted and saved on the first run."""
    out_dir = resolve_output_folder(spark, out_dir)
    model_path = f"{out_dir}/forecaster"
    if not FittedForecaster.is_saved(spark, model_path):
        recipe = Recipe(
            FUND_ROLES, build_cleaning_steps(FUND_ROLES), train_statistics=True
        )
        Forecaster(recipe, TreeSettings()).fit(PANEL_TRAIN.read(spark, data_dir)).save(
            spark, model_path
        )
    predictions = Table(spark, f"{out_dir}/predictions")
    writer = models.score_stream(
        PANEL_TEST.stream(spark, data_dir),
        FittedForecaster.load(spark, model_path),
        predictions,
        Table(spark, f"{out_dir}/unscored"),
        f"{out_dir}/checkpoint",
    )
    run_until_caught_up(writer)
    return predictions.read()


def stream_model_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train one GRU per horizon online, week by week, scoring each row before training on it."""
    out_dir = resolve_output_folder(spark, out_dir)
    predictions = Table(spark, f"{out_dir}/predictions")
    writer = models.predict_and_train_online(
        PANEL_TRAIN.stream(spark, data_dir).withColumn(
            "week_start", F.trunc("obs_date", "week")
        ),
        FUND_ROLES,
        "week_start",
        NetworkSettings("gru", learning_rate=0.01, epochs=1, rounds=1),
        ModelStore(spark, f"{out_dir}/models"),
        predictions,
        f"{out_dir}/checkpoint",
    )
    run_until_caught_up(writer)
    return predictions.read()


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on each incoming value more than three standard deviations from the training mean."""
    out_dir = resolve_output_folder(spark, out_dir)
    baseline = compute_moments(PANEL_TRAIN.read(spark, data_dir), FUND_FEATURES)
    stream = PANEL_TEST.stream(spark, data_dir)
    alerts = Table(spark, f"{out_dir}/alerts")
    run_until_caught_up(
        monitors.write_anomaly_alerts(
            stream, "row_id", baseline, alerts, f"{out_dir}/checkpoint"
        )
    )
    return alerts.read()


def stream_rolling_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each tick's price change and 20-tick rolling statistics, handling late ticks."""
    out_dir = resolve_output_folder(spark, out_dir)
    table = Table(
        spark, f"{out_dir}/features", ["tick_time", "tick_id"], clustered=True
    )
    writer = features.maintain_series_features(
        PRICE_TICKS.stream(spark, data_dir),
        TICK_FEATURES,
        table,
        Table(spark, f"{out_dir}/tails", ["series_id"]),
        Table(spark, f"{out_dir}/untimed", ["tick_id"]),
        f"{out_dir}/checkpoint",
    )
    run_until_caught_up(writer)
    return table.read().select("tick_id", *(feature.name for feature in TICK_FEATURES))


def stream_cross_section_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each return's rank, z-score and peer mean as rows in its cross-section arrive."""
    out_dir = resolve_output_folder(spark, out_dir)
    table = Table(spark, f"{out_dir}/features", ["row_id"])
    stream = PANEL_TEST.stream(spark, data_dir)
    checkpoint = f"{out_dir}/checkpoint"
    run_until_caught_up(
        features.maintain_peer_features(
            stream, PEER_FEATURES, "obs_date", table, checkpoint
        )
    )
    return table.read().select("row_id", *(feature.name for feature in PEER_FEATURES))


def stream_feature_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each factor's missing count, capping bounds and fill rule."""
    out_dir = resolve_output_folder(spark, out_dir)
    stream = FACTOR_TRAIN.stream(spark, data_dir)
    table = Table(spark, f"{out_dir}/statistics")
    run_until_caught_up(
        monitors.publish_statistics(stream, FACTORS, table, f"{out_dir}/checkpoint")
    )
    return table.read()


def stream_merge_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored training panel, handling out-of-order changes."""
    out_dir = resolve_output_folder(spark, out_dir)
    panel = Table(spark, f"{out_dir}/panel", ["row_id"])
    if not panel.exists():
        deduplicated_df = PANEL_TRAIN.read(spark, data_dir).distinct()
        panel.replace(
            deduplicated_df.withColumn(
                changes.LAST_CHANGE_COL, F.lit(None).cast("bigint")
            )
        )
    change_feed = PANEL_CHANGES.stream(spark, data_dir)
    quarantine = Table(spark, f"{out_dir}/quarantine")
    run_until_caught_up(
        changes.merge_changes(change_feed, panel, f"{out_dir}/checkpoint"),
        changes.quarantine_changes(
            change_feed, quarantine, f"{out_dir}/quarantine_checkpoint"
        ),
    )
    return panel.read()


def stream_r2_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track per-horizon R-squared of the analyst consensus against late-arriving labels."""
    out_dir = resolve_output_folder(spark, out_dir)
    scores = Table(spark, f"{out_dir}/scores")
    writer = monitors.track_accuracy(
        PANEL_TRAIN.stream(spark, data_dir).withColumnRenamed(
            "consensus", "prediction"
        ),
        LATE_LABELS.stream(spark, data_dir),
        FUND_ROLES,
        out_dir,
        scores,
        f"{out_dir}/checkpoint",
    )
    run_until_caught_up(writer)
    return scores.read()
