"""Correlation-weighted peer means.

A peer's weight is one plus its correlation with the row's series: 2 for perfect correlation, 1 for
none and 0 for perfect anticorrelation. A correlation is the dot product of two centred, unit-norm
history vectors, so the weighted sum over all peers reduces to one dot product with a
cross-sectional sum. This avoids a pairwise self-join of the series.

A history vector is much larger than its row, and those of consecutive days mostly overlap. Only
arrays covering spans of consecutive days are therefore stored and shuffled, and each task expands
them into history vectors.
"""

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
from panelcast.operators.calendar_windows import previous_days_window
from panelcast.operators.chunks import Splitter, spread
from panelcast.operators.lookup import salted_join
from panelcast.operators.ordering import WindowOrdering
from panelcast.roles import require_numeric
from panelcast.settings import limit_codegen_method_size
from panelcast.sources.scratch import materialize

# A total weight below this is rounding error: every peer is perfectly anticorrelated.
_WEIGHT_EPSILON = 1e-9

# Struct fields for one day: its offset in the span, its value, and its history's mean and norm.
_DAY_FIELDS = ("_place", "_value", "_centre", "_length")


def add_correlated_peer_mean(
    df: DataFrame,
    source_col: str,
    series_cols: Sequence[str],
    group_cols: Sequence[str],
    date_col: str,
    days: int,
) -> DataFrame:
    """Add the correlation-weighted mean of the other series in the same group and on the same date.

    Correlations use only the ``days`` calendar days before the row. A series' daily value is the
    mean of its finite values, and missing days are imputed with the mean of its history. A series
    with fewer than two distinct values in its history is treated as uncorrelated with all others.

    Adds ``<source_col>_peer_count``, ``<source_col>_peer_correlation`` (averaged over the peers)
    and ``<source_col>_peer_weighted``. A series without peers keeps its own value. All three are
    null where a key is null or the series has no value on that date.
    """
    require_numeric(df, [source_col])
    limit_codegen_method_size(df.sparkSession)
    member_keys = list(dict.fromkeys([*series_cols, *group_cols]))
    span_keys = [*group_cols, "_span"]
    lags = range(1, days + 1)
    splitter = Splitter(df)
    spans_df = materialize(
        _build_span_arrays(splitter, source_col, member_keys, date_col, days)
    )

    sum_exprs = {"_members": "count(*)", "_total": "sum(_value)"}
    sum_exprs |= {f"_sum_{lag}": f"sum(_lag_{lag})" for lag in lags}
    sum_exprs |= {f"_weighted_{lag}": f"sum(_lag_{lag} * _value)" for lag in lags}
    section_sums_df = (
        _build_normalised_histories(spans_df, days)
        .groupBy(*quote_all(span_keys), "_place")
        .agg(*aliased_columns(sum_exprs))
    )
    sums_by_offset = f"map_from_entries(collect_list(struct(_place, struct({', '.join(sum_exprs)}))))"
    section_sums_df = section_sums_df.groupBy(*quote_all(span_keys)).agg(
        *aliased_columns({"_sections": sums_by_offset})
    )

    def dot_product_expr(prefix: str) -> str:
        return "(" + " + ".join(f"_lag_{lag} * {prefix}_{lag}" for lag in lags) + ")"

    peer_exprs = {
        "_peers": "_members - 1",
        "_correlations": f"{dot_product_expr('_sum')} - {dot_product_expr('_lag')}",
        "_pull": f"_total - _value + {dot_product_expr('_weighted')} - {dot_product_expr('_lag')} * _value",
    }
    total_weight = "(_peers + _correlations)"
    output_exprs = {
        f"{source_col}_peer_count": "_peers",
        f"{source_col}_peer_correlation": "try_divide(_correlations, _peers)",
        f"{source_col}_peer_weighted": (
            f"CASE WHEN _peers = 0 THEN _value "
            f"WHEN {total_weight} > {_WEIGHT_EPSILON}D THEN _pull / {total_weight} END"
        ),
    }
    joined_df = salted_join(
        spans_df, section_sums_df, Splitter(spans_df).crowded(span_keys)
    )
    day_fields = ", ".join(f"day.{name} AS {name}" for name in _DAY_FIELDS)
    days_with_sums = (
        f"transform(_days, day -> struct({day_fields}, _sections[day._place] AS _sums))"
    )
    joined_df = with_expressions(joined_df, {"_days": days_with_sums}).drop("_sections")
    histories_df = with_expressions(
        _build_normalised_histories(joined_df, days).select("*", "_sums.*"), peer_exprs
    )
    date_exprs = {date_col: f"date_from_unix_date(_span * {days} + _place)"}
    daily_df = histories_df.select(
        *quote_all(member_keys), *aliased_columns(date_exprs | output_exprs)
    )
    return salted_join(df, daily_df, splitter.crowded([*member_keys, date_col]))


def _build_span_arrays(
    splitter: Splitter,
    source_col: str,
    member_keys: Sequence[str],
    date_col: str,
    days: int,
) -> DataFrame:
    """Return one row per series and ``_span`` of ``days`` calendar days.

    ``_days`` lists the days that have a value. ``_values`` holds a value or null for every day of
    the previous and current spans.
    """
    daily_keys = [*member_keys, date_col]
    daily_df = (
        splitter.rows.where(
            f"{all_not_null(daily_keys)} AND {present(source_col)} IS NOT NULL"
        )
        .groupBy(*quote_all(daily_keys))
        .agg(*aliased_columns({"_value": aggregates.mean(present(source_col))}))
    )
    epoch_day = f"unix_date({quote(date_col)})"
    history_window = previous_days_window(member_keys, date_col, days)
    norm_expr = f"sqrt(var_pop(_value) {history_window} * count(*) {history_window})"
    history_exprs = {
        "_span": f"CAST(floor({epoch_day} / {days}) AS INT)",
        "_place": f"pmod({epoch_day}, {days})",
        "_centre": f"avg(_value) {history_window}",
        "_length": f"IF(min(_value) {history_window} < max(_value) {history_window}, {norm_expr}, NULL)",
    }
    spans_df = (
        with_expressions(
            spread(daily_df, member_keys, splitter.row_count), history_exprs
        )
        .groupBy(*quote_all(member_keys), "_span")
        .agg(
            *aliased_columns(
                {"_days": f"collect_list(struct({', '.join(_DAY_FIELDS)}))"}
            )
        )
    )
    value_at_offset = "get(_days, int(array_position(_days._place, place)) - 1)._value"
    current_values = {
        "_own": f"transform(sequence(0, {days - 1}), place -> {value_at_offset})"
    }
    span_window = WindowOrdering(member_keys, ["_span"]).over()
    null_padding = f"array_repeat(double(NULL), {days})"
    previous_values = f"IF(lag(_span) {span_window} = _span - 1, lag(_own) {span_window}, {null_padding})"
    combined_values = {"_values": f"concat({previous_values}, _own)"}
    return with_expressions(
        with_expressions(spans_df, current_values), combined_values
    ).drop("_own")


def _build_normalised_histories(spans_df: DataFrame, days: int) -> DataFrame:
    """Return ``_value`` and the centred, unit-norm history ``_lag_<n>`` for each series and day."""
    lag_exprs = {
        f"_lag_{n}": f"coalesce(try_divide(_values[_place + {days - n}] - _centre, _length), 0D)"
        for n in range(1, days + 1)
    }
    exploded_df = with_expressions(
        spans_df.selectExpr("*", "inline_outer(_days)"), lag_exprs
    )
    return exploded_df.drop("_days", "_values")
