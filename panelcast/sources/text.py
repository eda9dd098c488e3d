"""Strict parsing of tab-separated history files, so malformed lines never produce corrupt rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.scalar import (
    finite_or_null,
    aliased_columns,
    quote,
    quote_all,
    text,
)
from panelcast.settings import limit_codegen_method_size
from panelcast.sources.catalog import BYTES_PER_TRIGGER

# Placeholders that exporters write for a missing or non-finite number or date.
NULL_MARKERS = ("", "NA", "NaN", "inf", "-inf")

# The accepted format for each type. A cast alone would also allow signs, suffixes and times.
_TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "int": r"-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def stream_lines(spark: SparkSession, folder: str, line_sep: str = "\n") -> DataFrame:
    """Stream text files under a folder, recursively, as ``file_name`` and ``line_text`` rows."""
    reader = spark.readStream.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    lines = reader.text(folder, lineSep=line_sep, recursiveFileLookup=True)
    return lines.selectExpr("_metadata.file_path AS file_name", "value AS line_text")


def parse_lines(
    lines: DataFrame, column_types: Mapping[str, str], key_col: str
) -> DataFrame:
    """Parse tab-separated ``line_text`` into typed columns and add a ``status`` column.

    The status is the first match among ``header``, ``field_count``, ``bad_value``, ``no_key``
    and ``ok``. The typed columns are null unless it is ``ok``. String fields are not trimmed;
    other fields may be padded with spaces.
    """
    limit_codegen_method_size(lines.sparkSession)
    input_cols = quote_all(lines.columns)
    names = list(column_types)
    tab = text("\t")
    split_df = lines.selectExpr(*input_cols, f"split(line_text, {tab}, -1) AS _fields")
    text_exprs = {
        f"_text_{index}": _field_text_expr(f"get(_fields, {index})", dtype)
        for index, dtype in enumerate(column_types.values())
    }
    cast_exprs = {
        name: _safe_cast_expr(raw_col, column_types[name])
        for name, raw_col in zip(names, text_exprs)
    }
    typed_df = split_df.select("*", *aliased_columns(text_exprs)).select(
        "*", *aliased_columns(cast_exprs)
    )
    has_invalid_value = " OR ".join(
        f"({raw_col} IS NOT NULL AND {quote(name)} IS NULL)"
        for name, raw_col in zip(names, text_exprs)
    )
    status_expr = f"""
        CASE WHEN _fields[0] = {text(names[0])} THEN 'header'
             WHEN size(_fields) != {len(names)} THEN 'field_count'
             WHEN {has_invalid_value} THEN 'bad_value'
             WHEN {quote(key_col)} IS NULL THEN 'no_key'
             ELSE 'ok' END"""
    output_exprs = {name: f"IF(status = 'ok', {quote(name)}, NULL)" for name in names}
    return typed_df.select("*", *aliased_columns({"status": status_expr})).select(
        *input_cols, "status", *aliased_columns(output_exprs)
    )


def _field_text_expr(field: str, dtype: str) -> str:
    """Build a SQL expression for the field's text, with missing values converted to null."""
    if dtype == "string":
        return f"IF({field} = '', NULL, {field})"
    return f"IF(trim({field}) IN ({', '.join(map(text, NULL_MARKERS))}), NULL, trim({field}))"


def _safe_cast_expr(raw_col: str, dtype: str) -> str:
    """Build a SQL expression that casts text to ``dtype``, returning null for invalid values."""
    if dtype == "string":
        return raw_col
    cast_expr = f"try_cast({raw_col} AS {dtype})"
    anchored_pattern = text(rf"\A{_TYPE_PATTERNS[dtype]}\z")
    return f"IF({raw_col} RLIKE {anchored_pattern}, {finite_or_null(cast_expr) if dtype == 'double' else cast_expr}, NULL)"
