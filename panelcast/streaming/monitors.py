"""Streaming monitors for anomalies, running statistics and forecast accuracy."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from panelcast.functions.scalar import array, number, present, quote, quote_all
from panelcast.operators.changes import LABEL_ORDER
from panelcast.operators.cleaning import (
    ANOMALY_DEVIATIONS,
    DEFAULT_DEVIATIONS,
    FLAG_RATE,
    FLAG_ZERO,
    GROUP_MEAN,
)
from panelcast.operators.metrics import error_moments, score_moments
from panelcast.operators.statistics import (
    Moments,
    feature_name,
    unpivot_values,
    summarise_values,
)
from panelcast.roles import Roles
from panelcast.sources.scratch import materialize
from panelcast.sources.table import Table
from panelcast.streaming.runner import (
    build_pushdown_filter,
    append_deduplicated,
    for_each_batch,
)

# Number of consecutive keys per bucket. Errors are aggregated and recomputed by bucket.
KEYS_PER_BUCKET = 2**14


def write_anomaly_alerts(
    stream: DataFrame,
    key_col: str,
    baseline: Mapping[str, Moments],
    alerts: Table,
    checkpoint: str,
) -> DataStreamWriter:
    """Append one alert per key and column whose value is anomalous relative to ``baseline``."""
    mean = f"{array(number(moments.mean) for moments in baseline.values())}[feature]"
    stddev = f"{array(number(moments.stddev or None) for moments in baseline.values())}[feature]"
    anomalies_df = (
        unpivot_values(stream, list(baseline), [key_col])
        .where(f"abs(value - {mean}) > {number(ANOMALY_DEVIATIONS)} * {stddev}")
        .selectExpr(
            quote(key_col),
            f"{feature_name(list(baseline))} AS feature_name",
            "value AS feature_value",
            f"(value - {mean}) / {stddev} AS zscore",
        )
    )
    return append_deduplicated(
        anomalies_df, [key_col, "feature_name"], alerts, checkpoint
    )


def publish_statistics(
    stream: DataFrame, columns: Sequence[str], table: Table, checkpoint: str
) -> DataStreamWriter:
    """Maintain a table of each column's counts, mean, capping bounds and fill rule over all rows.

    The streaming state holds one row of running moments per column.
    """
    margin = f"{number(DEFAULT_DEVIATIONS)} * stddev"
    has_high_missing_rate = (
        f"(row_count - value_count) / row_count >= {number(FLAG_RATE)}"
    )
    statistics_df = summarise_values(unpivot_values(stream, columns)).selectExpr(
        f"{feature_name(columns)} AS feature_name",
        "row_count",
        "row_count - value_count AS missing_count",
        "mean AS mean_value",
        f"mean - {margin} AS lower_bound",
        f"mean + {margin} AS upper_bound",
        f"IF({has_high_missing_rate}, '{FLAG_ZERO}', '{GROUP_MEAN}') AS fill_rule",
    )
    return for_each_batch(statistics_df, checkpoint, table.replace, mode="complete")


def track_accuracy(
    predictions: DataFrame,
    labels: DataFrame,
    roles: Roles,
    folder: str,
    scores: Table,
    checkpoint: str,
) -> DataStreamWriter:
    """Match each key's ``prediction`` with its latest label and maintain R-squared per horizon.

    The two streams are unioned and aggregated by key. Unlike a stream-stream join, this lets a
    revision replace an earlier label and keeps one state row per key regardless of duplicates.

    The ``pairs`` and ``moments`` tables are stored under ``folder``, bucketed by integer key range.
    Each batch reads only the pairs in affected buckets, and scores are computed from the moments.
    """
    pairs = Table(
        scores.spark, f"{folder}/pairs", ["bucket", roles.key], clustered=True
    )
    moments = Table(scores.spark, f"{folder}/moments")
    key_col = quote(roles.key)
    horizon_col = quote(roles.horizon)
    prediction_expr = present("prediction")
    target_expr = present(roles.target)
    forecasts_df = predictions.where(
        f"{horizon_col} IS NOT NULL AND {prediction_expr} IS NOT NULL"
    ).selectExpr(
        key_col, f"struct({horizon_col}, {prediction_expr} AS prediction) AS _forecast"
    )
    valid_labels_df = labels.where(f"{target_expr} IS NOT NULL").selectExpr(
        key_col,
        f"struct({', '.join(quote_all(LABEL_ORDER))}, {target_expr} AS outcome) AS _report",
    )
    matched_df = (
        forecasts_df.unionByName(valid_labels_df, allowMissingColumns=True)
        .groupBy(key_col)
        .agg(F.max("_forecast").alias("_forecast"), F.max("_report").alias("_report"))
        .where("_forecast IS NOT NULL AND _report IS NOT NULL")
        .selectExpr(
            f"{key_col} DIV {KEYS_PER_BUCKET} AS bucket",
            key_col,
            "_forecast.*",
            "_report.outcome",
        )
    )

    def update_scores(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        bucket_filter = build_pushdown_filter(batch_df, "bucket")
        affected_pairs_df = pairs.upsert(batch_df, batch_id).read().where(bucket_filter)
        moments_df = error_moments(
            affected_pairs_df, "outcome", "prediction", ["bucket", roles.horizon]
        )
        if moments.exists():
            moments_df = moments_df.union(moments.read().where(~bucket_filter))
        scores.replace(
            score_moments(
                moments.replace(moments_df, batch_id).read(), [roles.horizon]
            ),
            batch_id,
        )

    return for_each_batch(matched_df, checkpoint, update_scores, mode="update")
