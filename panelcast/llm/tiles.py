"""Tiled pairwise comparison for groups too large for one task. A tile is a pair of row blocks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F


class ResolvedRows(NamedTuple):
    """Predicate and block count for the rows in a group that need no comparison with each other."""

    test: Column
    blocks: Column


def group_into_tiles(
    df: DataFrame,
    group_cols: list[str],
    n_blocks: Column,
    resolved: ResolvedRows | None = None,
) -> GroupedData:
    """Hash-partition each group into ``n_blocks`` blocks by ``id``, with one tile per block pair.

    ``resolved`` rows go into additional blocks, which are paired only with the unresolved blocks.
    """
    block = F.pmod(F.xxhash64("id"), n_blocks)
    n_partners = n_blocks
    if resolved:
        resolved_block = n_blocks + F.pmod(F.xxhash64("id"), resolved.blocks)
        block = F.when(resolved.test, resolved_block).otherwise(block)
        n_partners = F.when(resolved.test, n_blocks).otherwise(
            n_blocks + resolved.blocks
        )
    exploded_df = df.where(n_partners > 0).withColumns(
        {"block": block, "other_block": F.explode(F.sequence(F.lit(0), n_partners - 1))}
    )
    left, right = F.col("block"), F.col("other_block")
    tiles_df = exploded_df.withColumns(
        {"low": F.least(left, right), "high": F.greatest(left, right)}
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # An explicit partition count stops AQE from coalescing by size, a poor proxy for tile cost.
    keys = [*group_cols, "low", "high"]
    return tiles_df.drop("other_block").repartition(n_partitions, *keys).groupBy(*keys)


def tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks. The second is empty for a diagonal tile."""
    is_low = tile["block"].to_numpy() == tile["low"].to_numpy()
    return np.flatnonzero(is_low), np.flatnonzero(~is_low)


def is_diagonal_tile(tile: pa.Table) -> bool:
    """Return whether a tile compares a block with itself rather than with another block."""
    return tile["low"][0] == tile["high"][0]
