"""Aggregate expressions that are exact for constant input.

The floating-point mean of identical values can be off by a rounding error. That turns a zero
deviation into a tiny nonzero one and makes any later division by it numerically unstable.
"""

from panelcast.functions.scalar import finite_or_null


def mean(value: str) -> str:
    """Build an expression for the mean, which is null if there are no values."""
    return f"IF(min({value}) = max({value}), min({value}), {finite_or_null(f'avg({value})')})"


def sample_stddev(value: str) -> str:
    """Build an expression for the sample standard deviation; null for fewer than two values."""
    is_constant = f"count({value}) > 1 AND min({value}) = max({value})"
    return f"IF({is_constant}, 0D, {finite_or_null(f'stddev_samp({value})')})"


def population_variance(value: str) -> str:
    """Build an expression for the population variance, which is null if there are no values."""
    return f"IF(min({value}) = max({value}), 0D, {finite_or_null(f'var_pop({value})')})"


def r_squared(row_count: str, mse: str, variance: str) -> str:
    """Build R-squared from a row count, a mean squared error and the targets' population variance.

    It is null for a single row. For constant targets it is 1 if the predictions are exact, else 0.
    """
    return (
        f"CASE WHEN {row_count} < 2 THEN NULL WHEN {variance} > 0 THEN 1 - {mse} / {variance} "
        f"WHEN {mse} = 0 THEN 1D ELSE 0D END"
    )
