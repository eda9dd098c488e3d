"""Evaluation metrics for predictions, and a naive baseline forecast."""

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
from panelcast.operators.inputs import DEFAULT_FOLDS, assign_folds, filter_labelled
from panelcast.operators.lookup import Lookup
from panelcast.roles import Roles
from panelcast.sources.scratch import materialize


def score_predictions(
    df: DataFrame, target_col: str, prediction_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``scored_rows``, ``mse`` and ``r2`` per group, where both values are finite."""
    pairs_df = df.select(
        *quote_all(group_cols),
        *aliased_columns(
            {"_y": present(target_col), "_guess": present(prediction_col)}
        ),
    )
    metric_exprs = {
        "scored_rows": "count(*)",
        "mse": "avg((_y - _guess) * (_y - _guess))",
        "_variance": aggregates.population_variance("_y"),
    }
    scores_df = (
        pairs_df.where(all_not_null(["_y", "_guess"]))
        .groupBy(*quote_all(group_cols))
        .agg(*aliased_columns(metric_exprs))
    )
    return _with_r_squared(scores_df)


def error_moments(
    pairs_df: DataFrame, target_col: str, prediction_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate finite targets and predictions into per-group moments for ``score_moments``."""
    y_true = quote(target_col)
    y_pred = quote(prediction_col)
    moment_exprs = {
        "rows": "count(*)",
        "squared_error": f"sum(({y_true} - {y_pred}) * ({y_true} - {y_pred}))",
        "mean": aggregates.mean(y_true),
        "variance": aggregates.population_variance(y_true),
    }
    return pairs_df.groupBy(*quote_all(group_cols)).agg(*aliased_columns(moment_exprs))


def score_moments(moments_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll up finer-grained ``error_moments`` into the same metrics as ``score_predictions``."""
    pooled_mean_expr = (
        "IF(min(mean) = max(mean), min(mean), sum(rows * mean) / sum(rows))"
    )
    means_df = moments_df.groupBy(*quote_all(group_cols)).agg(
        *aliased_columns({"_centre": pooled_mean_expr})
    )
    metric_exprs = {
        "scored_rows": "sum(rows)",
        "mse": "sum(squared_error) / sum(rows)",
        "_variance": "sum(rows * (variance + (mean - _centre) * (mean - _centre))) / sum(rows)",
    }
    return _with_r_squared(
        moments_df.join(means_df, list(group_cols))
        .groupBy(*quote_all(group_cols))
        .agg(*aliased_columns(metric_exprs))
    )


def cross_validate_group_means(
    df: DataFrame, roles: Roles, num_folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Score the out-of-fold group mean baseline per horizon and fold.

    Groups without such a mean fall back to the horizon's out-of-fold mean. Horizons need at least
    two rows per fold. All rows of a group and fold share one prediction, so their error is
    computed from their moments without joining back to the rows.
    """
    horizon_col = quote(roles.horizon)
    group_cols = quote_all(name for name in roles.groups if name != roles.horizon)
    folds_df = assign_folds(
        filter_labelled(df, roles), roles, num_folds, min_rows=2 * num_folds
    )
    moment_exprs = {
        "_rows": "count(*)",
        "_total": "sum(_y)",
        "_low": "min(_y)",
        "_high": "max(_y)",
        "_squares": f"{aggregates.population_variance('_y')} * count(*)",
    }
    targets_df = with_expressions(
        folds_df, {"_y": present(roles.target), "fold": "_fold"}
    )
    group_stats_df = materialize(
        targets_df.groupBy(horizon_col, *group_cols, "fold").agg(
            *aliased_columns(moment_exprs)
        )
    )

    merge_exprs = {
        name: f"{agg_fn}({name})" for name, agg_fn in _MERGE_AGGREGATES.items()
    }
    fold_stats_df = group_stats_df.groupBy(horizon_col, "fold").agg(
        *aliased_columns(merge_exprs)
    )
    fold_mean_exprs = {
        "_fold_mean": _mean_expr(*_MERGE_AGGREGATES),
        "_fallback": _out_of_fold_mean_expr([horizon_col]),
    }
    fold_stats_df = fold_stats_df.select(
        horizon_col, "fold", *aliased_columns(fold_mean_exprs)
    )

    group_mean_expr = f"IF({all_not_null(roles.groups)}, {_out_of_fold_mean_expr([horizon_col, *group_cols])}, NULL)"
    group_stats_df = Lookup.compute(fold_stats_df, [roles.horizon, "fold"]).attach(
        group_stats_df
    )
    group_stats_df = with_expressions(
        group_stats_df,
        {
            "_mean": _mean_expr(*_MERGE_AGGREGATES),
            "_guess": f"coalesce({group_mean_expr}, _fallback)",
        },
    )
    metric_exprs = {
        "scored_rows": "sum(_rows)",
        "mse": "sum(_squares + _rows * pow(_mean - _guess, 2)) / sum(_rows)",
        "_variance": "sum(_squares + _rows * pow(_mean - _fold_mean, 2)) / sum(_rows)",
    }
    return _with_r_squared(
        group_stats_df.groupBy(horizon_col, "fold").agg(*aliased_columns(metric_exprs))
    )


# Maps each partial aggregate of the target to the SQL function that merges it across groups.
_MERGE_AGGREGATES = {"_rows": "sum", "_total": "sum", "_low": "min", "_high": "max"}


def _mean_expr(count_expr: str, sum_expr: str, min_expr: str, max_expr: str) -> str:
    return (
        f"IF({min_expr} = {max_expr}, {min_expr}, try_divide({sum_expr}, {count_expr}))"
    )


def _out_of_fold_mean_expr(partition_cols: Sequence[str]) -> str:
    """Build the out-of-fold mean expression for window partitions with one row per fold."""
    window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY fold ROWS BETWEEN"
    merge_templates = {
        "sum": "coalesce({}, 0) + coalesce({}, 0)",
        "min": "least({}, {})",
        "max": "greatest({}, {})",
    }
    merge_exprs = (
        merge_templates[agg_fn].format(
            f"{agg_fn}({name}) OVER ({window} UNBOUNDED PRECEDING AND 1 PRECEDING)",
            f"{agg_fn}({name}) OVER ({window} 1 FOLLOWING AND UNBOUNDED FOLLOWING)",
        )
        for name, agg_fn in _MERGE_AGGREGATES.items()
    )
    return _mean_expr(*merge_exprs)


def _with_r_squared(scores_df: DataFrame) -> DataFrame:
    r2 = aggregates.r_squared("scored_rows", "mse", "_variance")
    return with_expressions(scores_df, {"r2": r2}).drop("_variance")
