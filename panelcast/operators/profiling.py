"""Panel profiling before training: drift detection, feature screening and sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions import aggregates
from panelcast.functions.scalar import (
    array,
    aliased_columns,
    all_not_null,
    number,
    present,
    quote,
    quote_all,
    with_count_at_or_below,
    with_expressions,
)
from panelcast.operators.cleaning import FLAG_RATE
from panelcast.operators.features import Feature, add_features
from panelcast.operators.lookup import Lookup
from panelcast.operators.statistics import (
    feature_name,
    unpivot_values,
    summarise_values,
)
from panelcast.roles import Roles

# The relative rank error of a quantile sketch is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Quantiles stored per cross-section; percentiles have a resolution of 1 / (PERCENTILE_STEPS + 1).
PERCENTILE_STEPS = 255

# A distinct-count sketch is exact up to 2 ** COUNT_SKETCH_BITS, and within about 1% above that.
COUNT_SKETCH_BITS = 14

# Every input partition produces sketches, so each horizon's are pre-merged in this many tasks.
MERGE_TASKS = 256


def measure_drift(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare each column's missing rate, mean and standard deviation between train and test.

    ``mean_shift`` is measured in training standard deviations. ``rule_differs`` flags columns that
    would be imputed differently if each table were cleaned using its own statistics. The
    statistics of an empty table are null.
    """
    tables = {"train": train_df, "test": test_df}
    train_values_df, test_values_df = (
        unpivot_values(df, columns).withColumn("origin", F.lit(origin))
        for origin, df in tables.items()
    )
    metric_exprs = {
        "missing_rate": "(row_count - value_count) / row_count",
        "mean": "mean",
        "stddev": "stddev",
    }
    pivot_exprs = {
        f"{origin}_{name}": f"max({expr}) FILTER (WHERE origin = '{origin}')"
        for name, expr in metric_exprs.items()
        for origin in tables
    }
    flag_conditions = [
        f"coalesce({origin}_missing_rate, 0) >= {number(FLAG_RATE)}"
        for origin in tables
    ]
    feature_indices_df = train_df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id) AS feature"
    )
    return (
        summarise_values(train_values_df.union(test_values_df), ["origin"])
        .unionByName(feature_indices_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(*aliased_columns(pivot_exprs))
        .selectExpr(
            f"{feature_name(columns)} AS feature_name",
            *pivot_exprs,
            "try_divide(test_mean - train_mean, train_stddev) AS mean_shift",
            f"({flag_conditions[0]}) != ({flag_conditions[1]}) AS rule_differs",
        )
    )


def screen_features(df: DataFrame, roles: Roles) -> DataFrame:
    """Summarise each feature's rank correlation with the target within time steps, per horizon.

    Reports the mean and standard deviation of the correlation over the ``time_steps`` in which it
    is defined. Each feature is ranked among the rows where both it and the target are present.
    """
    horizon_col = quote(roles.horizon)
    time_col = quote(roles.time)
    df = with_expressions(
        df.where(f"{horizon_col} IS NOT NULL"), {"_y": present(roles.target)}
    )
    pairs_df = unpivot_values(df, roles.features, [roles.horizon, roles.time, "_y"])
    pairs_df = pairs_df.where(all_not_null([roles.time, "value", "_y"]))
    group_cols = [roles.horizon, "feature"]
    rank_features = [
        Feature("grouped_rank", source_col, by=group_cols)
        for source_col in ("value", "_y")
    ]
    stddev_product = "stddev_pop(value_rank) * stddev_pop(_y_rank)"
    correlations_df = (
        add_features(pairs_df, rank_features, roles.time, key="feature")
        .groupBy(horizon_col, "feature", time_col)
        .agg(
            F.expr(
                f"try_divide(covar_pop(value_rank, _y_rank), {stddev_product}) AS correlation"
            )
        )
        .drop(roles.time)
    )
    feature_index_expr = f"explode(sequence(0, {len(roles.features) - 1})) AS feature"
    placeholders_df = (
        df.select(horizon_col).distinct().selectExpr(horizon_col, feature_index_expr)
    )
    summary_exprs = {
        "time_steps": "count(correlation)",
        "mean_correlation": "avg(correlation)",
        "stddev_correlation": aggregates.sample_stddev("correlation"),
    }
    return (
        correlations_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy(horizon_col, "feature")
        .agg(*aliased_columns(summary_exprs))
        .selectExpr(
            horizon_col,
            f"{feature_name(roles.features)} AS feature_name",
            *summary_exprs,
        )
    )


def sketch_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute approximate percentiles of each column's finite values per group, in one pass."""
    probabilities = array(number(percentile / 100) for percentile in percentiles)
    sketch_exprs = {
        "value_count": "count(*)",
        "quantiles": f"percentile_approx(value, {probabilities}, {QUANTILE_ACCURACY})",
    }
    values_df = unpivot_values(df, columns, group_cols).where(
        all_not_null([*group_cols, "value"])
    )
    return (
        values_df.groupBy(*quote_all(group_cols), "feature")
        .agg(*aliased_columns(sketch_exprs))
        .selectExpr("*", "posexplode(quantiles) AS (place, quantile_value)")
        .selectExpr(
            *quote_all(group_cols),
            f"{feature_name(columns)} AS feature_name",
            f"{array(percentiles)}[place] AS percent_point",
            "value_count",
            "quantile_value",
        )
    )


def add_sketched_percentile(
    df: DataFrame, source_col: str, section_cols: Sequence[str]
) -> DataFrame:
    """Add ``<source_col>_percentile``, the cross-sectional percentile rank to within 0.005.

    Unlike an exact rank, this does not sort the rows and usually does not shuffle them. Each
    cross-section is reduced to a fixed number of quantiles, which are used to bucket its values.
    """
    probabilities = array(
        number((step + 1) / (PERCENTILE_STEPS + 1)) for step in range(PERCENTILE_STEPS)
    )
    sketch_expr = f"percentile_approx({present(source_col)}, {probabilities}, {QUANTILE_ACCURACY}) AS _quantiles"
    quantile_lookup = Lookup.compute(
        df.groupBy(*quote_all(section_cols)).agg(F.expr(sketch_expr)), section_cols
    )
    values_df = with_expressions(
        quantile_lookup.attach(df), {"_value": present(source_col)}
    )
    bucketed_df = with_count_at_or_below(
        values_df, "_place", "_quantiles", PERCENTILE_STEPS, "_value"
    )
    percentile_expr = f"IF({all_not_null([*section_cols, '_value'])}, (_place + 0.5D) / {PERCENTILE_STEPS + 1}, NULL)"
    return bucketed_df.select(
        *quote_all(df.columns),
        *aliased_columns({f"{source_col}_percentile": percentile_expr}),
    )


def sketch_cardinality(df: DataFrame, roles: Roles) -> DataFrame:
    """Count rows exactly and estimate distinct keys, series and cross-sections, per horizon.

    Theta sketches keep the smallest hashes, so row order and duplicates do not affect estimates.
    """
    columns_by_metric = {
        "key_count": [roles.key],
        "series_count": roles.series,
        "cross_section_count": [*roles.groups, roles.time],
    }
    partial_aggs = {"row_count": "count(*)"}
    final_aggs = {"row_count": "sum(row_count)"}
    for name, columns in columns_by_metric.items():
        hash_expr = f"IF({all_not_null(columns)}, xxhash64({', '.join(quote_all(columns))}), NULL)"
        partial_aggs[name] = f"theta_sketch_agg({hash_expr}, {COUNT_SKETCH_BITS})"
        final_aggs[name] = (
            f"theta_sketch_estimate(theta_union_agg({name}, {COUNT_SKETCH_BITS}))"
        )
    horizon_col = quote(roles.horizon)
    df = with_expressions(
        df.where(f"{horizon_col} IS NOT NULL"),
        {"_part": f"spark_partition_id() % {MERGE_TASKS}"},
    )
    return (
        df.groupBy(horizon_col, "_part")
        .agg(*aliased_columns(partial_aggs))
        .groupBy(horizon_col)
        .agg(*aliased_columns(final_aggs))
    )
