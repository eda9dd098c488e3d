"""Rolling statistics over calendar days, for series with gaps or multiple rows per day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelcast.functions import aggregates
from panelcast.functions.scalar import (
    aliased_columns,
    all_not_null,
    present,
    quote,
    quote_all,
    with_expressions,
)
from panelcast.operators.chunks import Splitter
from panelcast.operators.lookup import salted_join
from panelcast.roles import require_numeric

# Aggregate expressions over raw values. Clamping uses ``IF`` because ``greatest`` skips nulls.
_STATISTICS = {
    "count": "count(_value)",
    "mean": "avg(_value)",
    "std": "stddev_samp(_value)",
    "max": "max(_value)",
    "min": "min(_value)",
    "pos_cum": "sum(IF(_value < 0, 0, _value))",
    "neg_cum": "sum(IF(_value > 0, 0, _value))",
}


def previous_days_window(series_cols: Sequence[str], date_col: str, days: int) -> str:
    """Build an ``OVER`` clause for rows of the same series dated 1 to ``days`` days earlier."""
    partition = (
        f"PARTITION BY {', '.join(quote_all(series_cols))}" if series_cols else ""
    )
    frame = f"RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING"
    return f"OVER ({partition} ORDER BY unix_date({quote(date_col)}) {frame})"


def add_rolling_stats(
    df: DataFrame, source_col: str, series_cols: Sequence[str], date_col: str, days: int
) -> DataFrame:
    """Add ``<source_col>_<statistic>_<days>d`` over finite values from a series' previous days.

    The statistics are ``count``, ``mean``, ``std``, ``max``, ``min``, ``pos_cum`` and
    ``neg_cum``. The window excludes the current row's date. If any series is too large for one
    task, rows are pre-aggregated by series and day, and the results are joined back.
    """
    require_numeric(df, [source_col])
    if days < 1:
        raise ValueError(f"the number of days must be positive, not {days}")
    keys = [*series_cols, date_col]
    window = previous_days_window(series_cols, date_col, days)
    values_df = with_expressions(
        df, {"_value": f"IF({all_not_null(keys)}, {present(source_col)}, NULL)"}
    )
    splitter = Splitter(df)
    if splitter.crowded(series_cols):
        values_df = salted_join(
            values_df,
            _pool_daily_stats(values_df, keys, window),
            splitter.crowded(keys),
        )
        stat_exprs = {name: f"_{name}" for name in _STATISTICS} | {
            "count": "coalesce(_count, 0)"
        }
    else:
        stat_exprs = {name: f"{expr} {window}" for name, expr in _STATISTICS.items()}
    output_exprs = {
        f"{source_col}_{name}_{days}d": expr for name, expr in stat_exprs.items()
    }
    return values_df.select(*quote_all(df.columns), *aliased_columns(output_exprs))


def _pool_daily_stats(
    values_df: DataFrame, keys: Sequence[str], window: str
) -> DataFrame:
    """Compute rolling statistics per series and day by merging the preceding daily aggregates."""
    daily_exprs = {f"day_{name}": expr for name, expr in _STATISTICS.items()}
    daily_exprs["day_mean"] = aggregates.mean("_value")
    daily_exprs["day_squares"] = (
        f"{aggregates.population_variance('_value')} * count(_value)"
    )
    daily_df = (
        values_df.where(all_not_null(keys))
        .groupBy(*quote_all(keys))
        .agg(*aliased_columns(daily_exprs))
    )
    rolling_exprs = {
        "_count": f"sum(day_count) {window}",
        "_mean": f"try_divide(sum(day_count * day_mean) {window}, sum(day_count) {window})",
        "_max": f"max(day_max) {window}",
        "_min": f"min(day_min) {window}",
        "_pos_cum": f"sum(day_pos_cum) {window}",
        "_neg_cum": f"sum(day_neg_cum) {window}",
        "_within": f"sum(day_squares) {window}",
        "_days": f"collect_list(IF(day_count > 0, struct(day_count, day_mean), NULL)) {window}",
    }
    add_between_day_squares = (
        "(total, day) -> total + day.day_count * pow(day.day_mean - _mean, 2)"
    )
    sum_of_squares = (
        f"IF(_min = _max, 0D, aggregate(_days, _within, {add_between_day_squares}))"
    )
    daily_df = daily_df.select(*quote_all(keys), *aliased_columns(rolling_exprs))
    std_expr = f"IF(_count > 1, sqrt({sum_of_squares} / (_count - 1)), NULL)"
    return with_expressions(daily_df, {"_std": std_expr}).drop("_within", "_days")
