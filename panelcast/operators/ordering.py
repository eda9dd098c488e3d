"""Row numbering and row-based windows over groups of any size, up to the whole table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.scalar import aliased_columns, quote_all, with_expressions
from panelcast.operators.chunks import (
    IS_OVERLAP_COL,
    CHUNK_COL,
    Split,
    Splitter,
    spread,
)
from panelcast.sources.scratch import materialize

COPY_ID_COL = "_copy"


@dataclass(frozen=True)
class WindowOrdering:
    """The partition and order columns of a window. Nulls sort last, or first if ``reverse``."""

    partition: Sequence[str]
    order: Sequence[str] = ()
    reverse: bool = False

    def over(self, frame: str = "") -> str:
        """Build the SQL ``OVER`` clause, with an optional window frame."""
        direction = "DESC NULLS FIRST" if self.reverse else "ASC NULLS LAST"
        clause_items = {
            "PARTITION BY": quote_all(self.partition),
            "ORDER BY": [f"{name} {direction}" for name in quote_all(self.order)],
        }
        clauses = [
            f"{keyword} {', '.join(items)}"
            for keyword, items in clause_items.items()
            if items
        ]
        return f"OVER ({' '.join(clauses)} {frame})"


def add_copy_id(df: DataFrame) -> DataFrame:
    """Add a unique ``_copy`` ID, materialized so that it stays stable across task retries."""
    return materialize(df.withColumn(COPY_ID_COL, F.monotonically_increasing_id()))


def take_per_group(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    limit: int,
    last: bool,
) -> DataFrame:
    """Return the first or last ``limit`` rows of each group, numbered from 1 in ``_from_edge``.

    Spark applies the per-group limit before the shuffle.
    """
    window = WindowOrdering(partition_cols, order_cols, reverse=last)
    numbered_df = with_expressions(df, {"_from_edge": f"row_number() {window.over()}"})
    return numbered_df.where(f"_from_edge <= {limit}")


def add_row_numbers(
    df: DataFrame,
    order_cols: Sequence[str],
    partition_cols: Sequence[str] = (),
    position: str = "row_pos",
    size: str | None = None,
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, and optionally the group's ``size``.

    Skewed groups are numbered per chunk, then offset by the row count of the preceding chunks.
    """
    columns = [name for name in df.columns if name not in (position, size)]
    split = Splitter(df).plan(partition_cols, order_cols)
    if split.tied:
        df = add_copy_id(df)
        split = Splitter(df).plan(partition_cols, [*order_cols, COPY_ID_COL])
    window = WindowOrdering(split.partition, split.order)
    position_expr = f"CAST(row_number() {window.over()} - 1 AS BIGINT)"
    size_expr = f"count(*) {window.over('ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING')}"
    numbered_df = with_expressions(
        _partition_by_chunk(df, split), {"_place": position_expr, "_total": size_expr}
    )
    position_expr, size_expr = "_place", "_total"
    if split:
        numbered_df = numbered_df.withColumn("_sizes", split.chunk_sizes(df))
        position_expr = "coalesce(_sizes.before, 0) + _place"
        size_expr = "coalesce(_sizes.whole, _total)"
    output_exprs = (
        {position: position_expr, size: size_expr}
        if size
        else {position: position_expr}
    )
    return numbered_df.select(*quote_all(columns), *aliased_columns(output_exprs))


def sort_rows(
    df: DataFrame, order_cols: Sequence[str], position: str = "row_pos"
) -> DataFrame:
    """Sort globally, nulls last, and add zero-based row numbers with a single shuffle."""
    return add_row_numbers(df, order_cols, position=position).sortWithinPartitions(
        *quote_all([position])
    )


def apply_chunked_windows(
    df: DataFrame,
    split: Split,
    window_fn: Callable[[DataFrame, WindowOrdering], DataFrame],
    tie_breakers: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Compute windows per chunk, matching the unchunked result, with one scan and one shuffle.

    The chunk overlap must cover the windows' lookback and lookahead. An aligned split keeps its
    ``_chunk`` column so that later windows can reuse the partitioning.

    Args:
        window_fn: Adds columns to a DataFrame, given the window to use.
        tie_breakers: Columns that break ties in the split's sort order.
        distinct: Keep only the first of each set of tied rows. Requires no extra shuffle.
    """
    window = WindowOrdering(
        split.partition, list(dict.fromkeys([*split.order, *tie_breakers]))
    )
    df = _partition_by_chunk(df, split)
    if distinct:
        is_first = f"row_number() {window.over()} = rank() {window.over()}"
        df = (
            with_expressions(df, {"_is_first": is_first})
            .where("_is_first")
            .drop("_is_first")
        )
    windowed_df = window_fn(df, window)
    if not split:
        return windowed_df
    non_overlap_df = windowed_df.where(f"{IS_OVERLAP_COL} = 0").drop(IS_OVERLAP_COL)
    return non_overlap_df if split.aligned else non_overlap_df.drop(CHUNK_COL)


def _partition_by_chunk(df: DataFrame, split: Split) -> DataFrame:
    """Assign chunks, if any, and repartition. Global chunks map to partitions in order."""
    chunked_df = split.assign(df) if split else df
    if split and not split.groups.partition:
        return chunked_df.repartitionById(split.chunk_count, CHUNK_COL)
    return spread(chunked_df, split.partition, split.row_count)
