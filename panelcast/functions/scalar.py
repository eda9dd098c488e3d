"""Scalar (row-level) SQL expression builders."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# The default JSON formats would drop the microseconds of a timestamp.
_EXACT_JSON = """map(
    'mode', 'FAILFAST',
    'timeZone', 'UTC',
    'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS',
    'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS'
)"""


def quote(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def quote_all(columns: Iterable[str]) -> list[str]:
    """Quote each column name as a SQL identifier."""
    return [quote(column) for column in columns]


def number(value: float | None) -> str:
    """Format ``value`` as a double literal without losing precision."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"


def text(value: str) -> str:
    """Format a string literal. Dollar signs are escaped to prevent ``${...}`` substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def array(items: Iterable[object]) -> str:
    """Build a SQL array from expressions."""
    return f"array({', '.join(map(str, items))})"


def to_exact_json(expression: str) -> str:
    """Serialize a struct or array to JSON that round-trips through ``from_exact_json``."""
    return f"to_json({expression}, {_EXACT_JSON})"


def from_exact_json(expression: str, schema: str) -> str:
    """Parse JSON with the given schema."""
    return f"from_json({expression}, {text(schema)}, {_EXACT_JSON})"


def finite_or_null(expression: str) -> str:
    """Cast an expression to double, returning null if it is null, NaN or infinite.

    One comparison is enough, because Spark orders NaN above infinity.
    """
    value = f"CAST({expression} AS DOUBLE)"
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def present(column: str) -> str:
    """Cast a column to double, normalizing NaN and infinite values to null."""
    return finite_or_null(quote(column))


def clip(expression: str, low: float, high: float) -> str:
    """Clamp a value to ``[low, high]``. Unlike ``greatest``, this preserves nulls."""
    return (
        f"CASE WHEN {expression} < {number(low)} THEN {number(low)} "
        f"WHEN {expression} > {number(high)} THEN {number(high)} ELSE {expression} END"
    )


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that all columns are non-null. It is always true if none are given."""
    return (
        "("
        + (" AND ".join(f"{name} IS NOT NULL" for name in quote_all(columns)) or "true")
        + ")"
    )


def sort_key(columns: Iterable[str]) -> str:
    """Build a struct that sorts like ``ORDER BY columns`` with nulls last."""
    fields = [
        f"'null{index}', {name} IS NULL, 'value{index}', {name}"
        for index, name in enumerate(quote_all(columns))
    ]
    return (
        f"named_struct({', '.join(fields)})" if fields else "named_struct('value', 0)"
    )


def utc_date(timestamp: str) -> str:
    """Extract the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    days = f"({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY}"
    return f"date_from_unix_date(CAST({days} AS INT))"


def aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a name-to-expression mapping into aliased columns for ``select`` and ``agg``."""
    return [
        F.expr(f"{expression} AS {quote(name)}")
        for name, expression in expressions.items()
    ]


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns. Every expression is evaluated against the input DataFrame."""
    if not expressions:
        return df
    return df.withColumns({name: F.expr(value) for name, value in expressions.items()})


def with_count_at_or_below(
    df: DataFrame, output_col: str, sorted_array: str, max_size: int, value: str
) -> DataFrame:
    """Add the count of elements in a sorted array that are <= ``value``, or 0 if it is null.

    This is a binary search over at most ``max_size`` elements. It is unrolled into one projection
    per step, which keeps it in whole-stage codegen, whereas a lambda would be interpreted.
    """
    offset, steps = "0", {}
    for bit in reversed(range(max_size.bit_length())):
        probe = f"get({sorted_array}, {offset} + {2**bit - 1})"
        steps[f"_search_{bit}"] = f"{offset} + IF({probe} <= {value}, {2**bit}, 0)"
        offset = f"_search_{bit}"
    return df.select("*", *aliased_columns({**steps, output_col: offset})).drop(*steps)
