"""Jobs that build and update stored panels and feature tables.

Jobs that read a feed expect its full history, since a late-arriving message may be older than
one already applied. Use the streaming jobs to apply a feed incrementally.
"""

from pyspark.sql import DataFrame, SparkSession

from panelcast.concurrency import run_concurrently
from panelcast.operators import changes, incremental
from panelcast.operators.features import Feature, add_features, get_required_columns
from panelcast.operators.ticks import align_targets, build_daily_bars
from panelcast.sources.catalog import (
    FUND_ROLES,
    LATE_LABELS,
    PANEL_CHANGES,
    PANEL_TEST,
    PANEL_TRAIN,
    PRICE_TICKS,
)
from panelcast.sources.scratch import materialize, resolve_output_folder
from panelcast.sources.table import Table

KEY = [FUND_ROLES.key]
TICK_HORIZONS = (1, 5, 20)

HISTORY_FEATURES = (
    Feature("differencing", "price", 1, FUND_ROLES.series),
    Feature("rolling_mean", "ret", 20, FUND_ROLES.series),
    Feature("rolling_std", "ret", 20, FUND_ROLES.series),
)
REFRESHED_FEATURES = (
    Feature("rolling_mean", "ret", 5, FUND_ROLES.series),
    Feature("grouped_zscore", "ret", by=FUND_ROLES.groups),
)


def build_panel_from_ticks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate trades into a daily panel with per-horizon targets and write it partitioned by horizon."""
    panel = align_targets(
        build_daily_bars(PRICE_TICKS.read(spark, data_dir)), TICK_HORIZONS
    )
    table = Table(spark, f"{resolve_output_folder(spark, out_dir)}/panel")
    return table.replace(panel, partition_by=["horizon"]).read()


def merge_panel_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge a feed of upserts and deletes into the stored panel, and quarantine other messages."""
    out_dir = resolve_output_folder(spark, out_dir)
    panel_table = Table(spark, f"{out_dir}/panel", KEY)
    if not panel_table.exists():
        panel_table.replace(PANEL_TRAIN.read(spark, data_dir).distinct())
    change_feed = PANEL_CHANGES.read(spark, data_dir)
    run_concurrently(
        spark,
        lambda: Table(spark, f"{out_dir}/quarantine").replace(
            changes.unknown_changes(change_feed)
        ),
        lambda: panel_table.upsert(
            changes.latest_changes(change_feed, *KEY, list(PANEL_TRAIN.types))
        ),
    )
    return panel_table.read()


def attach_late_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert late and revised targets into the stored panel, and quarantine invalid labels."""
    out_dir = resolve_output_folder(spark, out_dir)
    panel_table = get_or_create_labelled_panel(
        PANEL_TRAIN.read(spark, data_dir), out_dir
    )
    panel = panel_table.read()
    labels = LATE_LABELS.read(spark, data_dir)
    quarantine_table = Table(spark, f"{out_dir}/unusable_labels")
    run_concurrently(
        spark,
        lambda: quarantine_table.replace(
            changes.find_invalid_labels(panel, labels, FUND_ROLES)
        ),
        lambda: panel_table.upsert(changes.relabelled_rows(panel, labels, FUND_ROLES)),
    )
    return panel_table.read().select(
        "row_id", "horizon", "target_value", "label_source"
    )


def append_features_with_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and upsert series features for the test rows, using the training rows as history."""
    columns = get_required_columns(HISTORY_FEATURES, *FUND_ROLES.order)
    history = PANEL_TRAIN.read(spark, data_dir).select(*columns).dropDuplicates(KEY)
    incoming_df = PANEL_TEST.read(spark, data_dir)
    history = materialize(
        history.join(incoming_df.select(*KEY).distinct(), KEY, "left_anti")
    )
    features_df = incremental.compute_incremental_features(
        history, incoming_df, HISTORY_FEATURES, *FUND_ROLES.order
    )
    new_rows = features_df.where(incremental.IS_NEW_COL).select(
        *KEY, *(f.name for f in HISTORY_FEATURES)
    )
    return (
        Table(spark, f"{resolve_output_folder(spark, out_dir)}/features", KEY)
        .upsert(new_rows)
        .read()
    )


def refresh_features_after_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the feature table if missing, then recompute only the rows affected by the change feed."""
    table = Table(spark, f"{resolve_output_folder(spark, out_dir)}/features", KEY)
    columns = get_required_columns(REFRESHED_FEATURES, *FUND_ROLES.order)
    if not table.exists():
        panel = PANEL_TRAIN.read(spark, data_dir).select(*columns)
        table.replace(
            add_features(panel, REFRESHED_FEATURES, *FUND_ROLES.order, distinct=True)
        )
    latest_changes = changes.latest_changes(
        PANEL_CHANGES.read(spark, data_dir), *KEY, columns
    )
    table.upsert(
        incremental.refresh_features(
            table.read(), latest_changes, REFRESHED_FEATURES, *FUND_ROLES.order
        )
    )
    return table.read().select(*KEY, *(feature.name for feature in REFRESHED_FEATURES))


def get_or_create_labelled_panel(export: DataFrame, out_dir: str) -> Table:
    """Return the panel table that tracks each label's source, creating it if it does not exist."""
    panel_table = Table(export.sparkSession, f"{out_dir}/panel", KEY)
    if not panel_table.exists():
        panel_table.replace(changes.with_label_source(export.distinct(), FUND_ROLES))
    return panel_table
