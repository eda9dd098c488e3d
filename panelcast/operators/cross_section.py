"""Cross-sectional features, which compare rows that share the same group keys and time.

A feature is null if the row has a null group key or time, or if its source value is missing.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.scalar import (
    aliased_columns,
    all_not_null,
    present,
    quote_all,
    with_expressions,
)
from panelcast.operators.chunks import (
    IS_OVERLAP_COL,
    CHUNK_COL,
    SkewedGroups,
    Split,
    Splitter,
)

RANK = "grouped_rank"

# Output column suffix for each feature type.
SUFFIXES = {
    RANK: "rank",
    "grouped_zscore": "zscore",
    "grouped_correlation_weighted": "corr_weighted",
}

# Sum values in bands of magnitude and subtract a row's value only from its own band. Subtracting
# a very large value from a single total would cause catastrophic cancellation.
_MAGNITUDE_BANDS = {
    "small": "abs({value}) < 1e6",
    "large": "abs({value}) >= 1e6 AND abs({value}) < 1e12",
    "giant": "abs({value}) >= 1e12",
}
_BAND_VALUE_EXPRS = {
    name: f"IF({condition}, {{value}}, 0D)"
    for name, condition in _MAGNITUDE_BANDS.items()
}
_LEAVE_ONE_OUT_SUM = " + ".join(
    f"({{{name}}} - {expr})" for name, expr in _BAND_VALUE_EXPRS.items()
)

# SQL template for each feature, in terms of the row's value, its rank and the aggregates below.
_FORMULAS = {
    RANK: "{rank}",
    "grouped_zscore": "IF({low} < {high}, try_divide({value} - {mean}, {stddev}), NULL)",
    "grouped_correlation_weighted": "IF({rows} > 1, ("
    + _LEAVE_ONE_OUT_SUM
    + ") / ({rows} - 1), {value})",
}
_AGGREGATES = {
    "rows": "count(*)",
    "mean": "avg({value})",
    "stddev": "stddev_samp({value})",
    "low": "min({value})",
    "high": "max({value})",
    **{name: f"sum({expr})" for name, expr in _BAND_VALUE_EXPRS.items()},
}

# Rows that need no window result are salted across about this many small window partitions.
_SALT_COL = "_spread"
_SALT_WIDTH = 2**12

# Maps each feature name to its (feature type, source column).
RequestedFeatures = Mapping[str, tuple[str, str]]


def add_section_features(
    df: DataFrame, section_cols: Sequence[str], features: RequestedFeatures
) -> DataFrame:
    """Add cross-sectional features in one shuffle, for a table with no skewed sections."""
    feature_exprs = {
        name: _feature_expr(
            feature_type, section_cols, _window_terms(present(source), section_cols)
        )
        for name, (feature_type, source) in features.items()
    }
    return with_expressions(df, feature_exprs)


def add_skewed_section_features(
    df: DataFrame,
    splitter: Splitter,
    skewed: SkewedGroups,
    features: RequestedFeatures,
    id_cols: Sequence[str],
) -> DataFrame:
    """Add cross-sectional features when some sections are too large for one task.

    For ranks, skewed sections are split into ranges of the source value, which costs one shuffle
    per ranked column. The other features need only the section's aggregates.

    Args:
        splitter: A splitter over a DataFrame with the same sections and source values as ``df``.
        id_cols: Columns that identify a row. Exact duplicates are salted by input partition.
    """
    output_cols = [*df.columns, *features]
    salt = f"pmod(hash(spark_partition_id(), {', '.join(quote_all(id_cols))}), {_SALT_WIDTH})"
    df = with_expressions(df, {"_salt": salt})
    df = with_expressions(df, {_SALT_COL: f"IF({skewed.test}, _salt, 0)"})
    partition_cols = [*skewed.partition, _SALT_COL]
    for name, (feature_type, source) in features.items():
        if feature_type == RANK:
            rank_input = {"_ranked": present(source)}
            rank_splitter = splitter.with_columns(rank_input)
            split = rank_splitter.cut(skewed, ["_ranked"])
            partition_cols = [*split.partition, _SALT_COL]
            df = _with_rank(
                with_expressions(df.drop(CHUNK_COL), rank_input),
                rank_splitter.rows,
                split,
                name,
            )
    if agg_features := {
        name: spec for name, spec in features.items() if spec[0] != RANK
    }:
        df = _with_aggregates(df, splitter.rows, skewed, partition_cols, agg_features)
    return df.select(*quote_all(output_cols))


def _feature_expr(
    feature_type: str, section_cols: Sequence[str], terms: Mapping[str, str]
) -> str:
    is_valid = f"{all_not_null(section_cols)} AND {terms['value']} IS NOT NULL"
    return f"IF({is_valid}, {_FORMULAS[feature_type].format(**terms)}, NULL)"


def _window_terms(value: str, partition_cols: Sequence[str]) -> dict[str, str]:
    """Build window expressions for the formula terms. Tied values get their average rank."""
    window = f"PARTITION BY {', '.join(quote_all(partition_cols))}"
    terms = {
        n: f"{agg.format(value=value)} OVER ({window})"
        for n, agg in _AGGREGATES.items()
    }
    rank_window = f"OVER ({window} ORDER BY {value} NULLS LAST)"
    return {
        **terms,
        "value": value,
        "rank": f"(count(*) {rank_window} + rank() {rank_window}) / 2D",
    }


def _with_rank(
    df: DataFrame, source_df: DataFrame, split: Split, name: str
) -> DataFrame:
    """Add the rank within the chunk, offset by the row count of the section's preceding chunks."""
    is_tied = (
        f"{CHUNK_COL} IN ({', '.join(map(str, split.tied))})" if split.tied else "false"
    )
    df = split.assign(df) if split else df
    df = with_expressions(df, {_SALT_COL: f"IF({is_tied}, _salt, 0)"})
    terms = _window_terms("_ranked", [*split.partition, _SALT_COL])
    if split:
        df = with_expressions(df, {"_rank": terms["rank"]})
        df = df.withColumn("_sizes", split.chunk_sizes(source_df))
        terms["rank"] = (
            f"coalesce(_sizes.before, 0) + IF({is_tied}, (_sizes.chunk + 1) / 2D, _rank)"
        )
    df = with_expressions(
        df, {name: _feature_expr(RANK, split.groups.partition, terms)}
    )
    return df.drop(IS_OVERLAP_COL, "_rank", "_sizes")


def _with_aggregates(
    df: DataFrame,
    source_df: DataFrame,
    skewed: SkewedGroups,
    partition_cols: Sequence[str],
    features: RequestedFeatures,
) -> DataFrame:
    """Add features using broadcast aggregates for the few skewed sections and windows elsewhere."""
    agg_exprs, feature_exprs = {}, {}
    for index, (name, (feature_type, source)) in enumerate(features.items()):
        terms = _window_terms(present(source), partition_cols)
        for term, agg in _AGGREGATES.items():
            agg_exprs[f"_{term}_{index}"] = agg.format(value=present(source))
            terms[term] = f"coalesce(_{term}_{index}, {terms[term]})"
        feature_exprs[name] = _feature_expr(feature_type, skewed.partition, terms)
    stats_df = (
        source_df.where(skewed.test)
        .groupBy(*quote_all(skewed.partition))
        .agg(*aliased_columns(agg_exprs))
    )
    return with_expressions(
        df.join(F.broadcast(stats_df), [*skewed.partition], "left"), feature_exprs
    )
