"""Assertions that compare tables with a floating-point tolerance, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet files and directories in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert list(map(_kind, actual.schema.types)) == list(
        map(_kind, expected.schema.types)
    )
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(
    actual: Iterable, expected: Iterable, tolerance: float = 1e-7
) -> None:
    """Assert that two collections contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def is_close(actual: object, expected: object, tolerance: float = 1e-7) -> bool:
    """Compare values with a float tolerance, recursing into lists and tuples. NaN equals NaN."""
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-11, abs_tol=tolerance
        )
    return actual == expected


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _kind(kind: pa.DataType) -> str:
    return f"list<{_kind(kind.value_type)}>" if pa.types.is_list(kind) else str(kind)


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first, using rounded floats only to break ties."""
    exact_values = [
        str(v) for v in row if v is not None and not isinstance(v, float | list)
    ]
    rounded_floats = [
        f"{v + 1.234e-7:.4f}" if isinstance(v, float) else "" for v in row
    ]
    return exact_values, rounded_floats
