"""Update stored features incrementally when rows arrive or change, avoiding a full recompute.

Both operators take a stored table with one row per key and return the rows to upsert into it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from panelcast.concurrency import map_concurrently
from panelcast.functions.scalar import (
    from_exact_json,
    aliased_columns,
    quote,
    quote_all,
    sort_key,
    text,
    to_exact_json,
    with_expressions,
)
from panelcast.operators.features import (
    Feature,
    add_features,
    get_required_columns,
    get_source_columns,
    get_total_window_extent,
    assign_unique_columns,
)
from panelcast.operators.lookup import Lookup
from panelcast.operators.ordering import take_per_group
from panelcast.sources.scratch import materialize
from panelcast.sources.table import DELETED_COL

IS_NEW_COL = "_is_new"


def compute_incremental_features(
    history_df: DataFrame,
    batch_df: DataFrame,
    features: Sequence[Feature],
    time_col: str,
    key_col: str,
) -> DataFrame:
    """Compute time-series features for a batch of new rows, using the history as window context.

    Only history rows within or near the batch's range in each series are used. The batch may
    contain exact duplicates of stored rows. Late-arriving rows also affect the stored rows that
    follow them, which are returned too; ``_is_new`` distinguishes batch rows from stored rows.
    """
    series_keys = _common_series_keys(features)
    lookback, lookahead = get_total_window_extent(features)
    columns = quote_all(get_required_columns(features, time_col, key_col))
    order_cols = [time_col, key_col]
    sort_expr = sort_key([time_col, key_col])
    batch_df = materialize(batch_df.select(*columns).dropDuplicates([key_col]))
    bounds_df = batch_df.groupBy(*quote_all(series_keys)).agg(
        *aliased_columns({"_first": f"min({sort_expr})", "_last": f"max({sort_expr})"})
    )
    stored_df = Lookup.compute(bounds_df, series_keys).attach(
        history_df.select(*columns), "inner"
    )
    # Compare against a literal so that predicate pushdown can skip older Parquet files.
    min_time = value_range(batch_df, time_col)[0]
    row_time = F.col(quote(time_col))
    recent_df = stored_df.where((row_time >= min_time) | row_time.isNull())

    def add_flags(df: DataFrame, is_new: bool, affected_expr: str) -> DataFrame:
        return df.selectExpr(
            *columns, f"{is_new} AS {IS_NEW_COL}", f"{affected_expr} AS _affected"
        )

    # Rows whose windows include a new row change, and recomputing them needs their full windows.
    before_df = take_per_group(
        stored_df.where(f"{sort_expr} < _first"),
        series_keys,
        order_cols,
        lookback + lookahead,
        last=True,
    )
    after_df = take_per_group(
        recent_df.where(f"{sort_expr} > _last"),
        series_keys,
        order_cols,
        lookback + lookahead,
        last=False,
    )
    between_df = recent_df.where(f"{sort_expr} > _first AND {sort_expr} < _last").join(
        batch_df, key_col, "left_anti"
    )
    input_df = (
        add_flags(batch_df, True, "true")
        .union(add_flags(between_df, False, "true"))
        .union(add_flags(before_df, False, f"_from_edge <= {lookahead}"))
        .union(add_flags(after_df, False, f"_from_edge <= {lookback}"))
    )
    features_df = add_features(materialize(input_df), features, time_col, key_col)
    return features_df.where("_affected").drop("_affected")


def refresh_features(
    stored_df: DataFrame,
    changes_df: DataFrame,
    features: Sequence[Feature],
    time_col: str,
    key_col: str,
) -> DataFrame:
    """Recompute the series and cross-sections containing the old or new version of a changed row.

    Args:
        stored_df: The stored features and the columns they are computed from.
        changes_df: The new state of each changed key, with ``_deleted`` true for a delete.

    Returns:
        The deletes, the changed rows, and any other rows whose feature values changed.
    """
    if set(get_source_columns(features)) != {feature.source for feature in features}:
        raise ValueError(
            "features that read other features cannot be refreshed in part"
        )
    scopes = list(dict.fromkeys(feature.scope(time_col) for feature in features))
    if not all(scopes):
        raise ValueError("a window over the whole table cannot be refreshed in part")
    source_cols = [
        name for name in stored_df.columns if name not in {f.name for f in features}
    ]
    changes_df = materialize(changes_df.select(*quote_all(source_cols), DELETED_COL))
    postimage_df = changes_df.where(f"NOT {DELETED_COL}").drop(DELETED_COL)
    preimage_df = stored_df.join(changes_df, key_col, "left_semi").select(
        *quote_all(source_cols)
    )
    versions_df = materialize(postimage_df.union(preimage_df))

    df = stored_df.withColumn(IS_NEW_COL, F.lit(False))
    df = df.unionByName(
        postimage_df.withColumn(IS_NEW_COL, F.lit(True)), allowMissingColumns=True
    )
    affected_flags = {scope: f"_touched_{index}" for index, scope in enumerate(scopes)}

    def find_affected_groups(scope: Sequence[str]) -> Lookup:
        groups_df = versions_df.selectExpr(
            *quote_all(scope), f"true AS {affected_flags[scope]}"
        )
        return Lookup.compute(groups_df.distinct(), scope)

    for lookup in map_concurrently(
        stored_df.sparkSession, find_affected_groups, scopes
    ).values():
        df = lookup.attach(df)
    df = df.where(" OR ".join([IS_NEW_COL, *affected_flags.values()]))
    superseded_df = changes_df.selectExpr(f"{quote(key_col)} AS _superseded")
    is_superseded = F.expr(f"{quote(key_col)} = _superseded AND NOT {IS_NEW_COL}")
    df = df.join(superseded_df, is_superseded, "left").where("_superseded IS NULL")
    # Features scan their input more than once, so materialize it and count rows during the write.
    observation = Observation()
    df = materialize(
        df.drop("_superseded").observe(observation, F.count("*").alias("rows"))
    )

    aliased_features = assign_unique_columns(features, prefix="_fresh_")
    update_exprs = {
        old.name: f"IF({affected_flags[old.scope(time_col)]}, {new.name}, {quote(old.name)})"
        for old, new in zip(features, aliased_features)
    }
    change_conditions = [
        IS_NEW_COL,
        *(f"NOT ({expr} <=> {quote(name)})" for name, expr in update_exprs.items()),
    ]
    df = add_features(
        df, aliased_features, time_col, key_col, row_count=observation.get["rows"]
    )
    upserts_df = with_expressions(
        df.where(" OR ".join(change_conditions)), {**update_exprs, DELETED_COL: "false"}
    )
    deletes_df = changes_df.where(DELETED_COL).select(quote(key_col), DELETED_COL)
    return upserts_df.select(*quote_all(stored_df.columns), DELETED_COL).unionByName(
        deletes_df, allowMissingColumns=True
    )


def value_range(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Return a column's minimum and maximum as literals, which are null if it has no values."""
    quoted_col = quote(column)
    dtype = df.schema[column].dataType.simpleString()
    bounds_json = df.selectExpr(
        to_exact_json(f"array(min({quoted_col}), max({quoted_col}))")
    ).first()[0]
    bounds = F.expr(from_exact_json(text(bounds_json), f"array<{dtype}>"))
    return bounds[0], bounds[1]


def _common_series_keys(features: Sequence[Feature]) -> list[str]:
    groupings = {feature.by if feature.runs_along_time else () for feature in features}
    if len(groupings) != 1 or not all(groupings):
        raise ValueError(
            "all features must run along time, within the same series columns"
        )
    return list(groupings.pop())
