"""End-to-end pipeline from raw feeds to published predictions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.scalar import with_expressions
from panelcast.models.scoring import predict
from panelcast.models.store import ModelStore
from panelcast.models.trees import TreeSettings
from panelcast.operators import changes
from panelcast.operators.chunks import Splitter
from panelcast.plans.inputs import STANDARD_RECIPE
from panelcast.plans.reports import with_horizon_notes
from panelcast.plans.training import train_unsaved_horizons
from panelcast.sources.catalog import (
    FUND_ROLES,
    LATE_LABELS,
    PANEL_CHANGES,
    PANEL_LINES,
    PANEL_TEST,
    PANEL_TRAIN,
)
from panelcast.sources.scratch import materialize, resolve_output_folder, scratch_scope
from panelcast.sources.table import DELETED_COL, Table
from panelcast.sources.text import parse_lines

KEY, TARGET = FUND_ROLES.key, FUND_ROLES.target
COLUMNS = list(PANEL_TRAIN.types)


def forecast_from_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge history files, the export, changes and late labels into a stored panel, then forecast.

    A rerun with the same output directory reuses the stored panel and saved models, and overwrites
    the predictions. Rejected records are quarantined under ``set_aside``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    panel_table = Table(spark, f"{out_dir}/panel")
    model_store = ModelStore(spark, f"{out_dir}/models")
    if not panel_table.exists():
        with scratch_scope(spark):
            merged_df, rejected = _combine_deliveries(spark, data_dir)
            for name, df in rejected.items():
                Table(spark, f"{out_dir}/set_aside/{name}").replace(df)
            panel_table.replace(merged_df)
    test = Splitter(PANEL_TEST.read(spark, data_dir)).reduce_groups(
        [KEY], lambda df: df.distinct()
    )
    prepared = STANDARD_RECIPE.prepare(panel_table.read(), materialize(test))
    train_unsaved_horizons(
        materialize(prepared.train), FUND_ROLES, TreeSettings(), model_store
    )

    saved_models = model_store.load()
    predictions = predict(
        prepared.test,
        {horizon: saved.model for horizon, saved in saved_models.items()},
        "horizon",
    )
    metadata = {horizon: saved.notes for horizon, saved in saved_models.items()}
    report = with_horizon_notes(
        predictions, metadata, "train_rows bigint, target_mean double"
    )
    return Table(spark, f"{out_dir}/predictions").replace(report).read()


def _combine_deliveries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the merged panel and a dict of the rejected lines, changes and labels.

    The export takes precedence over the history files, which are deduplicated to the last line per
    key. Changes apply to both. Labels are applied last so they cannot restore a deleted row.

    Labels are validated against only the key and target, so full export rows are shuffled once.
    """
    lines = materialize(
        parse_lines(PANEL_LINES.read(spark, data_dir), PANEL_TRAIN.types, KEY)
    )
    valid_lines = lines.where("status = 'ok'").select("line_id", *COLUMNS)
    history = changes.latest_per_key(valid_lines, KEY, ["line_id"])
    export = PANEL_TRAIN.read(spark, data_dir)

    change_feed = PANEL_CHANGES.read(spark, data_dir)
    labels = LATE_LABELS.read(spark, data_dir)
    latest_changes = materialize(changes.latest_changes(change_feed, KEY, COLUMNS))
    history_only_df = _anti_join_on_key(
        _anti_join_on_key(history, export.select(KEY).distinct()), latest_changes
    ).select(*COLUMNS)
    upserts = materialize(
        history_only_df.union(
            latest_changes.where(f"NOT {DELETED_COL}").select(*COLUMNS)
        )
    )

    def merge_sources(
        columns: Sequence[str], transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        unchanged_df = Splitter(export.select(*columns)).reduce_groups(
            [KEY],
            lambda df: transform(_anti_join_on_key(df.distinct(), latest_changes)),
        )
        return unchanged_df.unionByName(transform(upserts.select(*columns)))

    targets = merge_sources(
        [KEY, TARGET], lambda df: changes.with_label_source(df, FUND_ROLES)
    )
    targets = materialize(targets)
    rejected = {
        "lines": lines.where("status != 'ok'").drop(*COLUMNS),
        "changes": changes.unknown_changes(change_feed),
        "labels": changes.find_invalid_labels(targets, labels, FUND_ROLES),
    }
    label_updates = changes.relabelled_rows(targets, labels, FUND_ROLES)
    label_updates = materialize(
        label_updates.selectExpr(KEY, f"{TARGET} AS _late").dropDuplicates([KEY])
    )

    def apply_late_labels(df: DataFrame) -> DataFrame:
        target_exprs = {TARGET: f"coalesce(_late, {TARGET})"}
        return with_expressions(
            df.join(label_updates, KEY, "left"), target_exprs
        ).select(*COLUMNS)

    return merge_sources(COLUMNS, apply_late_labels), rejected


def _anti_join_on_key(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the rows of ``left_df`` with no matching key in ``right_df``."""
    return left_df.join(right_df, KEY, "left_anti")
