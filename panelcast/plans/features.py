"""Jobs that compute time-series and cross-sectional features.

The single-feature window jobs treat the whole table as one time-ordered series. The others
partition by fund, horizon or group, which is usually more appropriate for forecasting.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession

from panelcast.functions.scalar import array, quote, text, with_expressions
from panelcast.operators.calendar_windows import add_rolling_stats
from panelcast.operators.features import (
    Feature,
    add_features,
    get_required_columns,
    assign_unique_columns,
)
from panelcast.operators.group_keys import hash_string_keys
from panelcast.operators.ordering import sort_rows
from panelcast.operators.peers import add_correlated_peer_mean
from panelcast.roles import Roles
from panelcast.sources.catalog import (
    FACTOR_ROLES,
    FACTOR_TRAIN,
    FEATURE_SPECS,
    FUND_ROLES,
    PANEL_TRAIN,
    PRICE_TICKS,
)
from panelcast.sources.records import records_to_dataframe
from panelcast.sources.scratch import materialize, resolve_output_folder
from panelcast.sources.table import Table

logger = logging.getLogger(__name__)

SERIES = FUND_ROLES.series
GROUPS = FUND_ROLES.groups
TICK_ORDER = ("tick_time", "tick_id")
ROLLING_STAT_TYPES = ("rolling_mean", "rolling_std", "rolling_max", "rolling_min")
SIGNED_SUM_TYPES = ("positive_cumulative", "negative_cumulative")

# Each spec adds a column, so exceeding this limit is treated as a configuration error.
MAX_SPECS = 10_000


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the training panel by time and assign row numbers."""
    panel = PANEL_TRAIN.read(spark, data_dir).select("row_id", "obs_date")
    return sort_rows(panel, FUND_ROLES.order).select("row_pos", "row_id", "obs_date")


def differencing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price differences at lags 1 and 5, and the volume difference from the next row."""
    features = [
        Feature("differencing", "price", 1),
        Feature("differencing", "price", 5),
        Feature("differencing", "volume", -1, alias="volume_diff_next"),
    ]
    return _compute_fund_features(spark, data_dir, features)


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean return over the last 3 and 20 rows."""
    return _compute_fund_features(
        spark, data_dir, [Feature("rolling_mean", "ret", n) for n in (3, 20)]
    )


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of the last 20 returns and the last 5 prices."""
    features = [Feature("rolling_std", "ret", 20), Feature("rolling_std", "price", 5)]
    return _compute_fund_features(spark, data_dir, features)


def rolling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling maxima of two factors in a panel with string keys and an integer time index."""
    features = [Feature("rolling_max", "f03", 10), Feature("rolling_max", "f01", 100)]
    return select_features(
        FACTOR_TRAIN.read(spark, data_dir), features, *FACTOR_ROLES.order
    )


def rolling_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum return and volume over the last 10 rows."""
    features = [Feature("rolling_min", source, 10) for source in ("ret", "volume")]
    return _compute_fund_features(spark, data_dir, features)


def positive_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the positive returns over the last 14 rows."""
    return _compute_fund_features(
        spark, data_dir, [Feature("positive_cumulative", "ret", 14)]
    )


def negative_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the negative returns over the last 14 rows."""
    return _compute_fund_features(
        spark, data_dir, [Feature("negative_cumulative", "ret", 14)]
    )


def series_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all seven time-series features over a trading week and month, per fund and horizon."""
    features = []
    for window_size in (5, 20):
        features.append(Feature("differencing", "price", window_size, SERIES))
        features += [
            Feature(kind, "ret", window_size, SERIES)
            for kind in ROLLING_STAT_TYPES + SIGNED_SUM_TYPES
        ]
    return _compute_fund_features(spark, data_dir, features)


def group_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling statistics over the last 60 returns per market and sector."""
    return _compute_fund_features(
        spark,
        data_dir,
        [Feature(kind, "ret", 60, GROUPS) for kind in ROLLING_STAT_TYPES],
    )


def long_window_tick_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics and order flow over the last 50 and 500 trades per series."""
    features = []
    for window_size in (50, 500):
        features += [
            Feature(kind, "price", window_size, ["series_id"])
            for kind in ROLLING_STAT_TYPES
        ]
        features += [
            Feature(kind, "signed_qty", window_size, ["series_id"])
            for kind in SIGNED_SUM_TYPES
        ]
    return select_features(
        PRICE_TICKS.read(spark, data_dir), features, *TICK_ORDER, distinct=True
    )


def previous_days_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's return statistics over the 14 calendar days preceding each row."""
    panel = PANEL_TRAIN.read(spark, data_dir).select(
        "row_id", *SERIES, "obs_date", "ret"
    )
    features_df = add_rolling_stats(panel, "ret", SERIES, "obs_date", days=14)
    features_df = features_df.withColumnRenamed("ret_count_14d", "value_count")
    return features_df.drop(*SERIES, "obs_date", "ret")


def grouped_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank returns and ratings within each market, sector and date."""
    features = [
        Feature("grouped_rank", source, by=GROUPS) for source in ("ret", "rating")
    ]
    return _compute_fund_features(spark, data_dir, features)


def grouped_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise returns and prices within each market, sector and date."""
    features = [
        Feature("grouped_zscore", source, by=GROUPS) for source in ("ret", "price")
    ]
    return _compute_fund_features(spark, data_dir, features)


def grouped_correlation_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equal-weighted mean return and spread of each row's peers."""
    kind = "grouped_correlation_weighted"
    features = [Feature(kind, source, by=GROUPS) for source in ("ret", "spread")]
    return _compute_fund_features(spark, data_dir, features)


def peer_correlation_weighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean return of each fund's peers, weighted by trailing 28-day correlation.

    Peers are the other funds with the same market, sector, horizon and date.
    """
    columns = ["row_id", "series_id", "obs_date", *GROUPS, "horizon", "ret"]
    panel = PANEL_TRAIN.read(spark, data_dir).select(*columns)
    return add_correlated_peer_mean(
        panel, "ret", SERIES, [*GROUPS, "horizon"], "obs_date", days=28
    )


def cross_section_features_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and standardise returns per date at three levels: overall, market and sector."""
    levels = {"all": [], "market": ["market"], "sector": ["sector"]}
    features = [
        Feature(f"grouped_{measure}", "ret", by=groups, alias=f"ret_{measure}_{level}")
        for level, groups in levels.items()
        for measure in ("rank", "zscore")
    ]
    return _compute_fund_features(spark, data_dir, features)


def chained_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each fund's recent volume growth among its peers, then take a 3-row rolling mean."""
    features = [
        Feature("differencing", "volume", 1, SERIES, alias="volume_diff"),
        Feature("positive_cumulative", "volume_diff", 5, SERIES, alias="volume_gain"),
        Feature("grouped_rank", "volume_gain", by=GROUPS, alias="gain_rank"),
        Feature("rolling_mean", "gain_rank", 3, SERIES, alias="gain_rank_mean"),
    ]
    return _compute_fund_features(spark, data_dir, features, distinct=True)


def features_from_specs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply user-defined feature specs and return each applied spec's values in long format.

    Writes the panel with one column per feature name, and the skipped specs with their reasons.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    applied, skipped = parse_specs(FEATURE_SPECS.read(spark, data_dir), FUND_ROLES)
    skip_reasons = (
        {"spec_id": spec_id, "reason": reason} for spec_id, reason in skipped.items()
    )
    Table(spark, f"{out_dir}/skipped_specs").replace(
        records_to_dataframe(spark, skip_reasons, "spec_id bigint, reason string")
    )

    aliased_features = assign_unique_columns(applied.values(), prefix="_spec_")
    columns = [feature.name for feature in aliased_features]
    column_by_name = {
        feature.name: column for feature, column in zip(applied.values(), columns)
    }
    features_df = add_features(
        PANEL_TRAIN.read(spark, data_dir), aliased_features, *FUND_ROLES.order
    )
    table = Table(spark, f"{out_dir}/features")
    if set(columns) == set(column_by_name.values()):
        stored_df = table.replace(
            with_expressions(features_df, column_by_name).drop(*columns)
        ).read()
        features_df = with_expressions(
            stored_df, {column: quote(name) for name, column in column_by_name.items()}
        )
    else:
        # When specs share a feature name, the stored table only has the last spec's values.
        features_df = materialize(features_df)
        table.replace(with_expressions(features_df, column_by_name).drop(*columns))

    values = array(
        f"struct({spec_id}L AS id, {text(feature.name)} AS name, {quote(column)} AS value)"
        for (spec_id, feature), column in zip(applied.items(), columns)
    )
    array_type = (
        "array<struct<spec_id: bigint, feature_name: string, feature_value: double>>"
    )
    unpivoted_df = features_df.selectExpr(
        "row_id", f"inline(CAST({values} AS {array_type}))"
    )
    return unpivoted_df.select("spec_id", "row_id", "feature_name", "feature_value")


def parse_specs(
    specs_df: DataFrame, roles: Roles
) -> tuple[dict[int, Feature], dict[int, str]]:
    """Return features for valid specs and skip reasons for invalid ones, both keyed by spec ID."""
    specs = specs_df.orderBy("spec_id").take(MAX_SPECS + 1)
    if len(specs) > MAX_SPECS:
        raise ValueError(f"more than {MAX_SPECS} feature specs")
    applied, skipped = {}, {}
    for spec in specs:
        available_cols = [
            *roles.features,
            *(feature.name for feature in applied.values()),
        ]
        try:
            applied[spec.spec_id] = _spec_to_feature(spec, available_cols, roles.groups)
        except ValueError as exc:
            skipped[spec.spec_id] = str(exc)
            logger.warning("skipping feature spec %s: %s", spec.spec_id, exc)
    return applied, skipped


def select_features(
    rows: DataFrame,
    features: Sequence[Feature],
    time: str,
    key: str,
    distinct: bool = False,
) -> DataFrame:
    """Prune unused input columns, compute the features and return them with the key."""
    pruned_df = rows.select(*get_required_columns(features, time, key))
    row_count = None
    if len({feature.scope(time) for feature in features}) > 1:
        # Hash string group keys: they are not returned but would be shuffled or sorted in every scope.
        groups = {name for feature in features for name in feature.by}
        value_cols = {time, key, *(feature.source for feature in features)}
        pruned_df, row_count = hash_string_keys(pruned_df, groups - value_cols)
    features_df = add_features(pruned_df, features, time, key, distinct, row_count)
    return features_df.select(key, *(feature.name for feature in features))


def _compute_fund_features(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[Feature],
    distinct: bool = False,
) -> DataFrame:
    return select_features(
        PANEL_TRAIN.read(spark, data_dir), features, *FUND_ROLES.order, distinct
    )


def _spec_to_feature(
    spec: Row, available_cols: Sequence[str], groups: Sequence[str]
) -> Feature:
    feature = Feature(spec.feature_type, spec.source_col, spec.n_rows)
    if spec.source_col not in available_cols:
        raise ValueError(
            f"{spec.source_col!r} is neither a feature nor an earlier result"
        )
    if feature.runs_along_time:
        return feature
    if spec.group_cols is not None and not set(spec.group_cols) <= set(groups):
        raise ValueError(f"{spec.group_cols} are not all group columns")
    return replace(feature, by=groups if spec.group_cols is None else spec.group_cols)
