"""Summary statistics, computed in a single pass for any number of columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelcast.functions import aggregates
from panelcast.functions.scalar import (
    array,
    finite_or_null,
    aliased_columns,
    quote_all,
    text,
)


@dataclass(frozen=True)
class Moments:
    """Summary statistics for one column. Null, NaN and infinite values count as missing."""

    row_count: int = 0
    value_count: int = 0
    mean: float | None = None
    stddev: float | None = None
    low: float | None = None
    high: float | None = None

    @property
    def missing_rate(self) -> float | None:
        """The fraction of rows with a missing value, or None for an empty table."""
        return (
            (self.row_count - self.value_count) / self.row_count
            if self.row_count
            else None
        )

    def bounds(self, num_stddevs: float) -> tuple[float, float] | None:
        """Return the mean -/+ ``num_stddevs`` sample standard deviations, or None if undefined."""
        if self.mean is None or self.stddev is None:
            return None
        return (
            self.mean - num_stddevs * self.stddev,
            self.mean + num_stddevs * self.stddev,
        )


def unpivot_values(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``feature`` (the column index) and ``value`` (finite or null).

    Aggregating in long format keeps the generated code small for any number of columns.
    """
    values_expr = array(f"CAST({name} AS DOUBLE)" for name in quote_all(columns))
    unpivoted_df = df.selectExpr(
        *quote_all(id_cols), f"posexplode({values_expr}) AS (feature, value)"
    )
    return unpivoted_df.selectExpr(
        *quote_all(id_cols), "feature", f"{finite_or_null('value')} AS value"
    )


def feature_name(columns: Sequence[str]) -> str:
    """Return SQL that maps the ``feature`` index from ``unpivot_values`` to its column name."""
    return f"{array(map(text, columns))}[feature]"


def summarise_values(
    unpivoted_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate unpivoted values into ``Moments`` fields per ``feature``. Supports streaming."""
    moment_exprs = {
        "row_count": "count(*)",
        "value_count": "count(value)",
        "mean": aggregates.mean("value"),
        "stddev": aggregates.sample_stddev("value"),
        "low": "min(value)",
        "high": "max(value)",
    }
    return unpivoted_df.groupBy(*quote_all(group_cols), "feature").agg(
        *aliased_columns(moment_exprs)
    )


def compute_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each column over the whole table."""
    moments = dict.fromkeys(columns, Moments())
    if columns:
        for feature_index, *fields in summarise_values(
            unpivot_values(df, columns)
        ).collect():
            moments[columns[feature_index]] = Moments(*fields)
    return moments
