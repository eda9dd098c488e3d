"""DuckDB SQL fragments shared by the jobs' reference queries.

They express each rule as directly as possible and are not optimized for scale.
"""

from collections.abc import Iterable

TIME_ORDER = "ORDER BY obs_date NULLS LAST, row_id"
SERIES_WINDOW = f"PARTITION BY series_id, horizon {TIME_ORDER}"
SERIES_KEYS_NOT_NULL = "series_id IS NOT NULL AND horizon IS NOT NULL"
PEER_KEYS = ("market", "sector", "obs_date")

_ROLLING = {
    "rolling_mean": "avg({})",
    "rolling_std": "stddev_samp({})",
    "rolling_max": "max({})",
    "rolling_min": "min({})",
    "pos_cum": "sum(greatest({}, 0))",
    "neg_cum": "sum(least({}, 0))",
}


def format_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template per column, with ``{c}`` as its name and ``{x}`` as its finite value."""
    return separator.join(
        template.format(c=column, x=finite_sql(column)) for column in columns
    )


def finite_sql(column: str) -> str:
    """Return SQL that casts the column to double and replaces non-finite values with null."""
    return f"(CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END)"


def mean(expr: str) -> str:
    """Return SQL for the mean, which is exact when all values are equal."""
    return (
        f"(CASE WHEN min({expr}) = max({expr}) THEN min({expr}) ELSE avg({expr}) END)"
    )


def stddev(expr: str) -> str:
    """Return SQL for the sample standard deviation, exactly 0 when all values are equal."""
    is_constant = f"count({expr}) > 1 AND min({expr}) = max({expr})"
    return f"(CASE WHEN {is_constant} THEN 0 ELSE stddev_samp({expr}) END)"


def unpivot_sql(table: str, columns: Iterable[str]) -> str:
    """Return a subquery that unpivots to ``feature_name`` and finite ``x``, keeping all columns."""
    structs = format_per_column("{{'feature_name': '{c}', 'x': {x}}}", columns)
    return f"(SELECT *, unnest([{structs}], recursive := true) FROM {table})"


def difference_sql(
    column: str, lag: int, window: str = TIME_ORDER, condition: str = "true"
) -> str:
    """Return SQL for the difference from the value ``lag`` rows back, with its standard alias."""
    diff_expr = (
        f"{finite_sql(column)} - lag({finite_sql(column)}, {lag}) OVER ({window})"
    )
    return f"CASE WHEN {condition} THEN {diff_expr} END AS {column}_diff_{lag}"


def rolling_sql(
    column: str,
    statistics: str,
    window_size: int,
    window: str = TIME_ORDER,
    condition: str = "true",
) -> str:
    """Return SQL for space-separated ``statistics`` over full windows, with standard aliases."""
    x = finite_sql(column)
    over = f"OVER ({window} ROWS {window_size - 1} PRECEDING)"
    return ", ".join(
        f"CASE WHEN {condition} AND count({x}) {over} = {window_size} THEN {_ROLLING[name].format(x)} {over} "
        f"END AS {column}_{name}_{window_size}"
        for name in statistics.split()
    )


def among_peers(
    column: str, measures: str, keys: Iterable[str] = PEER_KEYS, suffix: str = ""
) -> str:
    """Return SQL for space-separated cross-sectional ``measures``, with standard aliases."""
    x = finite_sql(column)
    partition = f"PARTITION BY {', '.join(keys)}"
    over = f"OVER ({partition})"
    formulas = {
        "rank": f"rank() OVER ({partition} ORDER BY {x}) + (count(*) OVER ({partition}, {x}) - 1) / 2",
        "zscore": f"""CASE WHEN min({x}) {over} < max({x}) {over}
            THEN ({x} - avg({x}) {over}) / stddev_samp({x}) {over} END""",
        "corr_weighted": f"""CASE WHEN count(*) {over} = 1 THEN {x}
            ELSE (sum({x}) {over} - {x}) / (count(*) {over} - 1) END""",
    }
    all_not_null = format_per_column("{c} IS NOT NULL", [*keys, x], " AND ")
    return ", ".join(
        f"CASE WHEN {all_not_null} THEN {formulas[name]} END AS {column}_{name}{suffix}"
        for name in measures.split()
    )


def metrics_sql(target: str, prediction: str) -> str:
    """Return SQL for the ``scored_rows``, ``mse`` and ``r2`` aggregates."""
    mse = f"avg(({target} - {prediction}) ** 2)"
    return f"""count(*) AS scored_rows, {mse} AS mse, CASE
        WHEN count(*) = 1 THEN NULL
        WHEN min({target}) = max({target}) THEN ({mse} = 0)::DOUBLE
        ELSE 1 - {mse} / var_pop({target}) END AS r2"""
