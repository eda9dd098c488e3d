"""Near-duplicate detection for embeddings, using exact cosine similarity with early pruning.

Unit vectors are rotated onto their principal axes, so the leading dimensions are the most
informative about cosine similarity. Each tile of pairs computes partial dot products over those
dimensions first. By the Cauchy-Schwarz inequality, the remaining dimensions contribute at most the
product of the two suffix norms, so a pair is pruned as soon as its upper bound falls below the
threshold. Rotation preserves cosine similarity, so the axes affect performance but not the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.components import LINKS_SCHEMA, ExactDuplicates, LinkSummary
from panelcast.llm.frames import column, deduplicate_by_id
from panelcast.llm.tiles import group_into_tiles, is_diagonal_tile, tile_sides
from panelcast.llm.vectors import is_valid_vector, to_matrix, normalise_rows
from panelcast.operators.lookup import Lookup
from panelcast.session import ship_package

# Longer vectors are compared without rotation, which keeps the axes matrix under 34 MB.
MAX_ROTATED_DIMENSIONS = 2048

# Minimum values counted per vector when sizing blocks. This also bounds the pairs per task.
_MIN_VALUES = 64
_TILES_PER_PARTITION = 4

_STEPS = 4
_CHUNK_ROWS = 256
# Below this fraction of remaining candidate pairs, gathering them is cheaper than a matrix product.
_SPARSE_FRACTION = 0.05
_ROUNDING_TOLERANCE = 1e-9


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    block_rows: int = 2048,
    block_values: int = 2**21,
) -> DataFrame:
    """Link vectors with the same ``label`` whose cosine similarity is at least ``threshold``.

    Returns one row per vector: ``key``, ``n_links`` (number of directly linked vectors),
    ``component_id`` (smallest key in its connected component) and ``kept`` (whether it has that
    key). Similarity is computed in double precision. If ``label`` is None, all vectors are compared.

    Exact duplicates are compared only once. Each label is split into blocks of about ``block_rows``
    rows, and each task holds two blocks. Once there are enough blocks to keep every partition busy,
    they grow in size rather than in number, up to about ``block_values`` values each.

    A vector has no links if its label is null, or if it is null, empty, all zeros or contains a
    null or non-finite element. Vectors of different lengths are never linked. Keys must be
    integers. Rows with a null key are dropped, and duplicate keys are resolved by keeping the
    maximum row. Other columns are ignored, and empty input gives an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    spark = embeddings.sparkSession
    ship_package(spark)
    rows = embeddings.select(
        column(key).cast("long").alias("id"),
        (column(label) if label else F.lit(0)).alias("label"),
        column(vector).alias("vector"),
    )
    content = F.concat_ws(
        ":", F.col("vector").cast("string"), F.col("label").cast("string")
    )
    is_valid = is_valid_vector(F.col("vector")) & F.col("label").isNotNull()
    fingerprint = F.when(is_valid, F.unhex(F.sha2(content, 256)))
    duplicates = ExactDuplicates(
        deduplicate_by_id(rows).withColumn("fingerprint", fingerprint)
    )

    distinct = duplicates.representatives.withColumn("length", F.size("vector"))
    axes = spark.sparkContext.broadcast(principal_axes(distinct))
    group_keys = ["label", "length"]
    with_counts = Lookup.compute(
        distinct.groupBy(*group_keys).count(), group_keys
    ).attach(distinct)
    tiles = group_into_tiles(
        with_counts, group_keys, _block_count(spark, block_rows, block_values)
    )
    links = tiles.applyInArrow(
        lambda tile: _link_tile(tile, axes.value, threshold), LINKS_SCHEMA
    )
    return duplicates.grouped(links).select(
        F.col("id").alias(key),
        "n_links",
        "component_id",
        F.expr("id = component_id AS kept"),
    )


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Compute the principal axes of the normalised vectors with the most frequent ``length``.

    The axes are returned as matrix columns, in descending order of variance.
    """
    most_common = (
        vectors.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    )
    if most_common is None or most_common.length > MAX_ROTATED_DIMENSIONS:
        return np.empty((0, 0))
    length = most_common.length

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((length + 1, length))
        for batch in batches:
            unit_vectors = normalise_rows(to_matrix(batch["vector"]))
            moments += np.vstack(
                [unit_vectors.T @ unit_vectors, unit_vectors.sum(axis=0)]
            )
        yield pa.record_batch({"row": np.arange(length + 1), "sums": list(moments)})

    moment_sums = (
        vectors.where(F.col("length") == length)
        .select("vector")
        .mapInArrow(sum_moments, "row long, sums array<double>")
        .select("row", F.posexplode("sums"))
        .groupBy("row", "pos")
        .agg(F.sum("col").alias("sum"))
        .toArrow()
        .sort_by([("row", "ascending"), ("pos", "ascending")])
    )
    moments = (
        moment_sums["sum"].to_numpy().reshape(length + 1, length) / most_common["count"]
    )
    return np.linalg.eigh(moments[:-1] - np.outer(moments[-1], moments[-1]))[1][:, ::-1]


@dataclass(frozen=True)
class Patch:
    """A chunk of rotated unit vectors, split into segments of consecutive dimensions.

    Each step holds a segment, the suffix norm after it and the previous step's suffix norm. With
    the last column negated on one side, a single matrix product of two steps both adds the
    segment's dot product and replaces the upper bound on the remaining dimensions.
    """

    rows: np.ndarray
    steps: list[np.ndarray]

    @classmethod
    def of(cls, rotated: np.ndarray, rows: np.ndarray) -> "Patch":
        """Build a patch from the given row indices of ``rotated``."""
        segments = np.array_split(rotated[rows], _STEPS, axis=1)
        squared_norms = np.array([(segment**2).sum(axis=1) for segment in segments])
        suffix_norms = [
            np.sqrt(squared_norms[step + 1 :].sum(axis=0)) for step in range(_STEPS)
        ]
        prev_suffix_norms = [np.zeros(len(rows)), *suffix_norms]
        return cls(
            rows,
            list(map(np.column_stack, zip(segments, suffix_norms, prev_suffix_norms))),
        )

    def reaching(
        self, other: "Patch", threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find pairs across the two patches with cosine similarity of at least ``threshold``.

        Returns the row indices from this patch, those from ``other``, and their similarities.
        """
        steps = zip(
            self.steps,
            (np.hstack([step[:, :-1], -step[:, -1:]]) for step in other.steps),
        )
        for bounds in accumulate(
            left_step @ right_step.T for left_step, right_step in steps
        ):
            is_candidate = bounds >= threshold
            if np.count_nonzero(is_candidate) <= _SPARSE_FRACTION * is_candidate.size:
                break
        pairs = np.flatnonzero(
            np.triu(is_candidate, 1) if other is self else is_candidate
        )
        left, right = np.divmod(pairs, len(other.rows))
        bounds = bounds[left, right]
        for left_step, right_step in steps:
            if not len(bounds):
                break
            bounds += np.einsum("ij,ij->i", left_step[left], right_step[right])
            is_candidate = bounds >= threshold
            left = left[is_candidate]
            right = right[is_candidate]
            bounds = bounds[is_candidate]
        return self.rows[left], other.rows[right], bounds


def _block_count(spark: SparkSession, block_rows: int, block_values: int) -> Column:
    """Return the number of blocks for ``count`` vectors of a given ``length``.

    Each vector is shuffled once per block.
    """
    target_tiles = _TILES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    min_blocks = F.least(
        F.ceil(F.col("count") / block_rows), F.lit(math.isqrt(2 * target_tiles))
    )
    total_values = F.col("count") * F.greatest("length", F.lit(_MIN_VALUES))
    return F.greatest(min_blocks, F.ceil(total_values / block_values))


def _link_tile(tile: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    tile = tile.sort_by("id")
    vectors = to_matrix(tile["vector"])
    summary = LinkSummary(tile)
    rotated = (
        normalise_rows(vectors) @ axes
        if len(axes) == vectors.shape[1]
        else normalise_rows(vectors)
    )
    left_patches, right_patches = (
        [
            Patch.of(rotated, side[i : i + _CHUNK_ROWS])
            for i in range(0, len(side), _CHUNK_ROWS)
        ]
        for side in tile_sides(tile)
    )
    for index, left_patch in enumerate(left_patches):
        for right_patch in (
            left_patches[index:] if is_diagonal_tile(tile) else right_patches
        ):
            left, right, cosines = left_patch.reaching(
                right_patch, threshold - _ROUNDING_TOLERANCE
            )
            # Rotation adds rounding error, so recompute borderline pairs from the original vectors.
            borderline = cosines < threshold + _ROUNDING_TOLERANCE
            cosines[borderline] = _cosine_similarities(
                vectors[left[borderline]], vectors[right[borderline]]
            )
            summary.add(left[cosines >= threshold], right[cosines >= threshold])
    return summary.table()


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / np.sqrt(
        (left**2).sum(axis=1) * (right**2).sum(axis=1)
    )
