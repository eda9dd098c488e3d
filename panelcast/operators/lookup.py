"""Many-to-one lookup joins that handle skewed join keys."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from panelcast.functions.scalar import quote, quote_all, with_expressions
from panelcast.operators.chunks import SkewedGroups, Splitter
from panelcast.settings import BROADCAST_BYTES
from panelcast.sources.scratch import materialize

_SALT_COL = "_salt"
MAX_SALTS = 1024

# Estimated per-row overhead in a broadcast table, and estimated size of a fixed-width value.
_ROW_BYTES = 48
_VALUE_BYTES = 8


class Lookup:
    """A materialized table with one row per key, broadcast only if it is small enough."""

    def __init__(self, materialized_df: DataFrame, join_keys: Sequence[str]):
        self.table = materialized_df
        self.keys = list(join_keys)

    @classmethod
    def compute(cls, df: DataFrame, join_keys: Sequence[str]) -> "Lookup":
        """Materialize a DataFrame as a lookup so that it can be sized and reused."""
        return cls(materialize(df), join_keys)

    @cached_property
    def is_small(self) -> bool:
        """Whether the table fits the broadcast threshold, estimated from its actual data."""
        size_expr = " + ".join(
            _size_in_bytes_expr(quote(f.name), f.dataType) for f in self.table.schema
        )
        total_bytes = self.table.selectExpr(
            f"sum({_ROW_BYTES}L + {size_expr})"
        ).first()[0]
        return (total_bytes or 0) <= BROADCAST_BYTES.get(self.table.sparkSession)

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup table to ``df``, whose columns stay first. Null keys never match."""
        if self.is_small:
            return _join(df, F.broadcast(self.table), self.keys, how)
        if df.isStreaming:
            return _join(df, self.table.hint("merge"), self.keys, how)
        return salted_join(df, self.table, Splitter(df).crowded(self.keys), how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, skewed_groups: SkewedGroups, how: str = "left"
) -> DataFrame:
    """Shuffle-join on the group columns, salting skewed keys to spread them across tasks.

    The salt comes from the input partition ID, so it also spreads exact duplicates and does not
    depend on the order in which a retried task reads its rows.
    """
    join_keys = list(skewed_groups.partition)
    if not skewed_groups:
        return _join(df, lookup_df.hint("merge"), join_keys, how)
    num_salts = min(
        MAX_SALTS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    df = with_expressions(
        df,
        {_SALT_COL: f"IF({skewed_groups.test}, spark_partition_id() % {num_salts}, 0)"},
    )
    lookup_df = with_expressions(
        lookup_df,
        {
            _SALT_COL: f"explode(sequence(0, IF({skewed_groups.test}, {num_salts - 1}, 0)))"
        },
    )
    return _join(df, lookup_df.hint("merge"), [*join_keys, _SALT_COL], how).drop(
        _SALT_COL
    )


def _join(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    joined_df = df.join(lookup_df, join_keys, how)
    return joined_df.select(
        *quote_all(dict.fromkeys([*df.columns, *joined_df.columns]))
    )


def _size_in_bytes_expr(value_expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(dtype, StringType | BinaryType):
        content_size = f"octet_length({value_expr})"
    elif isinstance(dtype, ArrayType):
        item_size = _size_in_bytes_expr("item", dtype.elementType)
        content_size = (
            f"aggregate({value_expr}, 0L, (total, item) -> total + {item_size})"
        )
    elif isinstance(dtype, StructType):
        content_size = " + ".join(
            _size_in_bytes_expr(f"{value_expr}.{quote(f.name)}", f.dataType)
            for f in dtype
        )
    else:
        return str(_VALUE_BYTES)
    return f"{_VALUE_BYTES} + coalesce({content_size}, 0)"
