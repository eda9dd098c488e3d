"""Prepare a panel for training: horizons, feature matrices, scaling, sequences and folds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelcast.functions import aggregates
from panelcast.functions.scalar import (
    array,
    aliased_columns,
    all_not_null,
    present,
    quote,
    quote_all,
    sort_key,
    with_expressions,
)
from panelcast.operators.chunks import Splitter
from panelcast.operators.lookup import Lookup
from panelcast.operators.ordering import (
    WindowOrdering,
    add_row_numbers,
    apply_chunked_windows,
)
from panelcast.roles import Roles, require_numeric
from panelcast.sources.scratch import materialize

DEFAULT_FOLDS = 3


def filter_labelled(df: DataFrame, roles: Roles) -> DataFrame:
    """Return the rows usable for training: those with a non-null horizon and a finite target."""
    return df.where(
        f"{quote(roles.horizon)} IS NOT NULL AND {present(roles.target)} IS NOT NULL"
    )


def trained_horizons(train_df: DataFrame, roles: Roles) -> Lookup:
    """Return a lookup of the horizons that have labelled rows to train a model on."""
    horizons_df = (
        filter_labelled(train_df, roles).select(quote(roles.horizon)).distinct()
    )
    return Lookup.compute(horizons_df, [roles.horizon])


def summarise_horizons(df: DataFrame, roles: Roles) -> DataFrame:
    """Count total and labelled rows per horizon, numbered from 1 by first appearance in time."""
    agg_exprs = {
        "_first": f"min({sort_key(roles.order)})",
        "row_count": "count(*)",
        "labelled_rows": f"count({present(roles.target)})",
    }
    horizon_col = quote(roles.horizon)
    horizons_df = (
        df.where(f"{horizon_col} IS NOT NULL")
        .groupBy(horizon_col)
        .agg(*aliased_columns(agg_exprs))
    )
    return add_row_numbers(materialize(horizons_df), ["_first"]).selectExpr(
        horizon_col,
        "CAST(row_pos + 1 AS INT) AS appearance",
        "row_count",
        "labelled_rows",
    )


def build_feature_matrix(df: DataFrame, roles: Roles) -> DataFrame:
    """Select the key, horizon, ``features`` array and target of the labelled rows.

    ``features`` contains every column without a role, with null for missing values.
    """
    features_expr = array(map(present, roles.inputs(df)))
    key_col, horizon_col, target_col = quote_all(
        [roles.key, roles.horizon, roles.target]
    )
    return filter_labelled(df, roles).selectExpr(
        key_col, horizon_col, f"{features_expr} AS features", target_col
    )


def step_width(input_count: int, num_steps: int) -> int:
    """Return the number of values per step when the inputs are split into equal-sized steps."""
    if num_steps < 1 or input_count % num_steps:
        raise ValueError(
            f"a sequence length of {num_steps} does not divide {input_count} features"
        )
    return input_count // num_steps


def reshape_to_steps(
    df: DataFrame, columns: Sequence[str], num_steps: int
) -> DataFrame:
    """Add ``step_values``: each row's ``columns``, in order, as ``num_steps`` equal-sized arrays."""
    width = step_width(len(columns), num_steps)
    value_exprs = [present(name) for name in columns]
    step_exprs = (
        array(value_exprs[start : start + width])
        for start in range(0, len(value_exprs), width)
    )
    return with_expressions(df, {"step_values": array(step_exprs)})


def look_back(
    df: DataFrame, roles: Roles, columns: Sequence[str], num_steps: int
) -> DataFrame:
    """Build a lookback sequence of ``num_steps`` rows ending at each row of a series.

    Drops duplicates, rows with a null time or series key, and rows without a full window.
    Adds ``step_values``, which holds the columns of each row in the window, oldest first, and
    ``first_time``, the time of the oldest row.
    """

    def add_lags(chunked_df: DataFrame, window: WindowOrdering) -> DataFrame:
        lag_exprs = (
            array(f"lag({present(name)}, {offset}) {window.over()}" for name in columns)
            for offset in reversed(range(num_steps))
        )
        first_time = f"lag({quote(roles.time)}, {num_steps - 1}) {window.over()}"
        return with_expressions(
            chunked_df, {"step_values": array(lag_exprs), "first_time": first_time}
        )

    require_numeric(df, columns)
    valid_df = df.where(all_not_null([*roles.series, roles.time]))
    splitter = Splitter(valid_df)
    split = splitter.plan(roles.series, roles.order, behind=num_steps - 1)
    if split.tied:
        valid_df = valid_df.dropDuplicates([roles.key])
        split = splitter.cut(
            split.groups, roles.order, behind=num_steps - 1, distinct=True
        )
    return apply_chunked_windows(valid_df, split, add_lags, distinct=True).where(
        "first_time IS NOT NULL"
    )


def assign_folds(
    df: DataFrame, roles: Roles, num_folds: int = DEFAULT_FOLDS, min_rows: int = 0
) -> DataFrame:
    """Split each horizon's rows, in time order, into contiguous folds of nearly equal size.

    Adds ``_row_pos`` and ``_fold``, both zero-based. Earlier folds take the remainder. Horizons
    with fewer than ``min_rows`` rows are dropped.
    """
    numbered_df = add_row_numbers(
        df, roles.order, [roles.horizon], "_row_pos", "_horizon_rows"
    )
    fold_starts = (
        f"{fold} * (_horizon_rows DIV {num_folds}) + least({fold}, _horizon_rows % {num_folds})"
        for fold in range(1, num_folds)
    )
    indicator_exprs = [
        "0",
        *(f"IF(_row_pos >= {start}, 1, 0)" for start in fold_starts),
    ]
    folds_df = with_expressions(numbered_df, {"_fold": " + ".join(indicator_exprs)})
    return folds_df.where(f"_horizon_rows >= {min_rows}").drop("_horizon_rows")


@dataclass(frozen=True)
class HorizonScaler:
    """Standardises columns by each horizon's training mean and population standard deviation."""

    columns: Sequence[str]
    statistics: Lookup

    @classmethod
    def fit(
        cls, train_df: DataFrame, horizon_col: str, columns: Sequence[str]
    ) -> "HorizonScaler":
        """Compute the statistics in one pass. Constant columns get a standard deviation of 1."""
        require_numeric(train_df, columns)
        values_df = with_expressions(
            train_df, {name: present(name) for name in columns}
        )
        scaling_expr = array(
            f"struct({aggregates.mean(name)} AS mean, "
            f"coalesce(sqrt(nullif({aggregates.population_variance(name)}, 0)), 1) AS deviation)"
            for name in quote_all(columns)
        )
        stats_df = values_df.groupBy(quote(horizon_col)).agg(
            *aliased_columns({"_scaling": scaling_expr})
        )
        return cls(columns, Lookup.compute(stats_df, [horizon_col]))

    def apply(self, df: DataFrame) -> DataFrame:
        """Scale the columns, dropping rows whose horizon was not seen in training."""
        scaled_exprs = {
            name: f"({present(name)} - _scaling[{index}].mean) / _scaling[{index}].deviation"
            for index, name in enumerate(self.columns)
        }
        return with_expressions(self.statistics.attach(df, "inner"), scaled_exprs).drop(
            "_scaling"
        )
