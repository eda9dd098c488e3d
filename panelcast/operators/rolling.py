"""Time-series differencing and rolling statistics.

Windows are measured in rows, not days, and end at the current row. A rolling result is null
unless the window is full and all of its values are finite.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from panelcast.functions.scalar import (
    aliased_columns,
    all_not_null,
    present,
    quote_all,
    with_expressions,
)
from panelcast.operators.ordering import WindowOrdering

# Output column suffix for each feature type. The window length follows the suffix.
SUFFIXES = {
    "differencing": "diff",
    "rolling_mean": "rolling_mean",
    "rolling_std": "rolling_std",
    "rolling_max": "rolling_max",
    "rolling_min": "rolling_min",
    "positive_cumulative": "pos_cum",
    "negative_cumulative": "neg_cum",
}

# Spark recomputes a sliding window aggregate for every row. For windows at least this long, two
# extra sorts within the same tasks are cheaper.
LONG_WINDOW = 100

_AGGREGATES = {
    "count": "count({})",
    "mean": "avg({})",
    "stddev": "stddev_samp({})",
    "variance": "var_pop({})",
    "high": "max({})",
    "low": "min({})",
    "gains": "sum(greatest({}, 0D))",
    "losses": "sum(least({}, 0D))",
}

# Per rolling feature: its aggregate, and a template that merges partial aggregates ``a`` and ``b``.
_STATISTICS = {
    "rolling_mean": ("mean", "{a}mean + ({b}mean - {a}mean) * {b}count / {n}"),
    "rolling_std": (
        "stddev",
        """IF(least({a}low, {b}low) = greatest({a}high, {b}high), 0D, sqrt(
            ({a}variance * {a}count + {b}variance * {b}count
                + pow({a}mean - {b}mean, 2) * {a}count * {b}count / {n}) / ({n} - 1)
        ))""",
    ),
    "rolling_max": ("high", "greatest({a}high, {b}high)"),
    "rolling_min": ("low", "least({a}low, {b}low)"),
    "positive_cumulative": ("gains", "{a}gains + {b}gains"),
    "negative_cumulative": ("losses", "{a}losses + {b}losses"),
}

# Maps each feature name to its (type, source column, window length).
RequestedFeatures = Mapping[str, tuple[str, str, int]]


def reach(feature_type: str, length: int) -> tuple[int, int]:
    """Return the number of preceding and following rows that a feature reads."""
    if feature_type == "differencing":
        return max(length, 0), max(-length, 0)
    return length - 1, 0


def in_window(
    df: DataFrame,
    window: WindowOrdering,
    series_cols: Sequence[str],
    features: RequestedFeatures,
) -> DataFrame:
    """Add the requested window features. They are null where any of ``series_cols`` is null."""
    sliding_exprs, tiled_by_length = {}, {}
    for name, (feature_type, source_col, length) in features.items():
        if feature_type in _STATISTICS and length >= LONG_WINDOW:
            tiled_by_length.setdefault(length, {})[name] = (
                feature_type,
                source_col,
                length,
            )
        else:
            sliding_exprs[name] = (
                f"IF({all_not_null(series_cols)}, {_sliding_window_expr(feature_type, source_col, length, window)}, NULL)"
            )
    df = with_expressions(df, sliding_exprs)
    if tiled_by_length:
        df = with_expressions(df, {"_position": f"row_number() {window.over()} - 1"})
    for length, tiled_features in tiled_by_length.items():
        df = _with_tiled_rolling_stats(df, window, series_cols, tiled_features, length)
    return df.drop("_position")


def _sliding_window_expr(
    feature_type: str, source_col: str, length: int, window: WindowOrdering
) -> str:
    value_expr = present(source_col)
    if feature_type == "differencing":
        return f"{value_expr} - lag({value_expr}, {length}) {window.over()}"
    over_clause = window.over(f"ROWS BETWEEN {length - 1} PRECEDING AND CURRENT ROW")
    agg_expr = _AGGREGATES[_STATISTICS[feature_type][0]].format(value_expr)
    return f"IF(count({value_expr}) {over_clause} = {length}, {agg_expr} {over_clause}, NULL)"


def _with_tiled_rolling_stats(
    df: DataFrame,
    window: WindowOrdering,
    series_cols: Sequence[str],
    features: RequestedFeatures,
    length: int,
) -> DataFrame:
    """Add rolling statistics at a per-row cost that is independent of the window length.

    Each series is split into tiles of ``length`` rows, so every window is a prefix of one tile
    (``a``) plus a suffix of the previous tile (``b``). Both are running aggregates, so nothing is
    subtracted and an extreme value causes no rounding error in later windows (van Herk 1992).
    """
    tile_spec = f"PARTITION BY {', '.join(quote_all([*window.partition, '_tile']))} ORDER BY _position"
    prefix_window = f"OVER ({tile_spec} NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    suffix_window = (
        f"OVER ({tile_spec} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    series_window = WindowOrdering(window.partition, ["_tile", "_position"]).over()
    source_cols = list(
        dict.fromkeys(source_col for _, source_col, _ in features.values())
    )
    suffix_aggs = {}
    partial_aggs = {}
    feature_exprs = {}
    for index, source_col in enumerate(source_cols):
        for name, template in _AGGREGATES.items():
            suffix_aggs[f"_rest{index}_{name}"] = (
                f"{template.format(present(source_col))} {suffix_window}"
            )
            partial_aggs[f"_a{index}_{name}"] = (
                f"{template.format(present(source_col))} {prefix_window}"
            )
            partial_aggs[f"_b{index}_{name}"] = (
                f"lag(_rest{index}_{name}, {length}) {series_window}"
            )
    for name, (feature_type, source_col, _) in features.items():
        a, b = (f"_{part}{source_cols.index(source_col)}_" for part in "ab")
        agg_name, merge_template = _STATISTICS[feature_type]
        feature_exprs[
            name
        ] = f"""CASE WHEN NOT {all_not_null(series_cols)} THEN NULL
            WHEN {a}count = {length} THEN {a}{agg_name}
            WHEN {a}count + {b}count = {length} THEN {merge_template.format(a=a, b=b, n=length)} END"""
    tiled_df = with_expressions(df, {"_tile": f"_position DIV {length}"})
    partials_df = with_expressions(
        with_expressions(tiled_df, suffix_aggs), partial_aggs
    )
    return partials_df.select(*quote_all(df.columns), *aliased_columns(feature_exprs))
