"""Helpers for handling arbitrarily named input columns alongside an operator's internal columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.scalar import quote


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col(quote(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def utf8(name: str) -> Column:
    """Cast a text column to binary, so Python can read it even if it is not valid UTF-8."""
    return text_or_empty(name).cast("binary")


def uniform(*values: Column) -> Column:
    """Hash the values to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / 2.0**52


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with internal columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, outputs: Mapping[str, Column]) -> DataFrame:
    """Expand the ``pack_row`` struct and append ``outputs``, replacing columns of the same name."""
    replaced = {name.lower() for name in outputs}
    passthrough = [
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    ]
    return df.select(
        *(F.col("row").getField(name).alias(name) for name in passthrough),
        *(value.alias(name) for name, value in outputs.items()),
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``id`` and keep the maximum row, by struct ordering, for each id.

    Uniqueness is checked on the id column first, so full rows are shuffled only if ids repeat.
    """
    df = df.where(F.col("id").isNotNull())
    if df.groupBy("id").count().where("count > 1").isEmpty():
        return df
    return (
        df.groupBy("id").agg(F.max(F.struct(*df.columns)).alias("row")).select("row.*")
    )
