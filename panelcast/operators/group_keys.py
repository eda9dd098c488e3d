"""Replace string columns used only as grouping keys with compact hashes."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from panelcast.functions.scalar import array, quote, quote_all, with_expressions


def hash_string_keys(
    rows: DataFrame, groups: Collection[str]
) -> tuple[DataFrame, int | None]:
    """Replace the string columns in ``groups`` with hashes, which are cheaper to shuffle and sort.

    Group membership and nulls are preserved: one scan checks all distinct strings for hash
    collisions, and the DataFrame is returned unchanged if it finds any. Collated string columns
    are never replaced.

    Returns:
        The DataFrame and its row count, or None for the count if no scan produced one.
    """
    string_cols = [
        name for name, dtype in rows.dtypes if name in groups and dtype == "string"
    ]
    if not string_cols:
        return rows, None
    counts_df = (
        rows.selectExpr(f"explode({array(quote_all(string_cols))}) AS text")
        .groupBy("text")
        .count()
    )
    counts_df = with_expressions(
        counts_df, {"alike": f"count(*) OVER (PARTITION BY {_hashed('text')})"}
    )
    row_count, has_collision = counts_df.selectExpr(
        f"sum(count) DIV {len(string_cols)}", "any(alike > 1)"
    ).first()
    if has_collision:
        return rows, row_count
    return (
        with_expressions(rows, {name: _hashed(name) for name in string_cols}),
        row_count,
    )


def _hashed(column: str) -> str:
    return f"IF({quote(column)} IS NULL, NULL, xxhash64({quote(column)}))"
