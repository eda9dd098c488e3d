"""Data quality checks for issues that would silently distort a forecast or drop rows from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from panelcast.functions.scalar import (
    array,
    aliased_columns,
    all_not_null,
    present,
    quote,
    quote_all,
)
from panelcast.operators.chunks import Splitter
from panelcast.operators.cleaning import fits_int32
from panelcast.operators.inputs import filter_labelled
from panelcast.operators.lookup import Lookup
from panelcast.operators.ordering import add_row_numbers
from panelcast.roles import Roles
from panelcast.sources.records import records_to_dataframe
from panelcast.sources.scratch import materialize

_SHARED_CHECKS = (
    "all_rows",
    "repeated_key",
    "key_in_both",
    "null_time",
    "null_group",
    "null_horizon",
    "integer_overflow",
    "restated",
)
CHECKS = {
    "train": (*_SHARED_CHECKS, "missing_target"),
    "test": (*_SHARED_CHECKS, "untrained_horizon", "not_after_train"),
}


def find_violations(train_df: DataFrame, test_df: DataFrame, roles: Roles) -> DataFrame:
    """Return one row per ``origin``, ``check_name`` and failing key, with its ``row_count``.

    A row is restated if a lower key has the same series, time and horizon. Overflow means that a
    ``LongType`` feature value would be lost when downcast to 32 bits.
    """
    roles.check(train_df)
    roles.check(test_df, needs_target=False)
    key_col, time_col, horizon_col = quote_all([roles.key, roles.time, roles.horizon])
    keys_df = materialize(_deduplicate_by_key(train_df, test_df, roles))
    trained_horizons_df = (
        filter_labelled(train_df, roles)
        .selectExpr(horizon_col, "true AS _trained")
        .distinct()
    )
    observation_cols = [*roles.series, roles.time]

    keys_df = Lookup.compute(trained_horizons_df, [roles.horizon]).attach(keys_df)
    keys_df = add_row_numbers(
        keys_df, [roles.key], ["origin", *observation_cols], position="_restatement"
    )
    keys_df = keys_df.withColumn(
        "_train_end", train_df.select(F.max(time_col)).scalar()
    )
    failure_conditions = {
        "repeated_key": "_copies > 1",
        "key_in_both": "_in_both",
        "null_time": f"{time_col} IS NULL",
        "null_group": "_no_group",
        "null_horizon": f"{horizon_col} IS NULL",
        "integer_overflow": "_overflows",
        "restated": f"{all_not_null(observation_cols)} AND _restatement > 0",
        "missing_target": "_unlabelled",
        "untrained_horizon": f"origin = 'test' AND {horizon_col} IS NOT NULL AND _trained IS NULL",
        "not_after_train": f"origin = 'test' AND {time_col} <= _train_end",
    }
    failed_checks_expr = array(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in failure_conditions.items()
    )
    row_count_expr = "_copies - IF(check_name = 'repeated_key', 1, 0)"
    return (
        keys_df.selectExpr(
            "origin", key_col, "_copies", f"explode({failed_checks_expr}) AS check_name"
        )
        .where("check_name IS NOT NULL")
        .selectExpr("origin", "check_name", key_col, f"{row_count_expr} AS row_count")
    )


def count_violations(
    violations_df: DataFrame, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Return the ``row_count`` for every check on both tables, including zero counts."""
    zero_counts = [
        {"origin": origin, "check_name": name, "row_count": 0}
        for origin, check_names in CHECKS.items()
        for name in check_names
    ]
    schema = "origin string, check_name string, row_count bigint"
    counts_df = records_to_dataframe(violations_df.sparkSession, zero_counts, schema)
    counts_df = counts_df.union(violations_df.select(*counts_df.columns))
    for origin, df in (("train", train_df), ("test", test_df)):
        counts_df = counts_df.union(df.selectExpr(f"'{origin}'", "'all_rows'", "1L"))
    return counts_df.groupBy("origin", "check_name").agg(
        F.sum("row_count").alias("row_count")
    )


def _deduplicate_by_key(
    train_df: DataFrame, test_df: DataFrame, roles: Roles
) -> DataFrame:
    """Reduce both tables to one row per origin and key, so hot keys cannot skew later steps."""

    def select_check_columns(
        df: DataFrame, origin: str, unlabelled_expr: str
    ) -> DataFrame:
        long_cols = [
            name for name in roles.features if df.schema[name].dataType == LongType()
        ]
        overflow_expr = " OR ".join(
            ["false", *(f"NOT {fits_int32(name)}" for name in quote_all(long_cols))]
        )
        flag_exprs = {
            "_no_group": f"NOT {all_not_null(roles.groups)}",
            "_overflows": overflow_expr,
            "_unlabelled": unlabelled_expr,
        }
        id_cols = dict.fromkeys([roles.key, *roles.series, roles.time])
        return df.select(
            F.lit(origin).alias("origin"),
            *quote_all(id_cols),
            *aliased_columns(flag_exprs),
        )

    combined_df = select_check_columns(
        train_df, "train", f"{present(roles.target)} IS NULL"
    )
    combined_df = combined_df.union(select_check_columns(test_df, "test", "false"))

    def origin_summary_expr(origin: str) -> str:
        origin_filter = f"FILTER (WHERE origin = '{origin}')"
        field_exprs = (
            f"any_value({name}) {origin_filter} AS {name}"
            for name in quote_all(combined_df.columns[2:])
        )
        return f"struct('{origin}' AS origin, count(*) {origin_filter} AS _copies, {', '.join(field_exprs)})"

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(quote(roles.key)).agg(
            *aliased_columns({"_sides": array(map(origin_summary_expr, CHECKS))})
        )

    keys_df = Splitter(combined_df).reduce_groups([roles.key], aggregate_by_key)
    in_both_expr = "_sides[0]._copies > 0 AND _sides[1]._copies > 0 AS _in_both"
    return keys_df.selectExpr(quote(roles.key), in_both_expr, "inline(_sides)").where(
        "_copies > 0"
    )
