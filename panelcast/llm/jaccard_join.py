"""Exact metric-space self-join of texts on the Jaccard similarity of their word shingles.

1. Texts are deduplicated by shingle set and assigned to initial regions (``jaccard_seeds``).
2. A region too large for one task is partitioned into Voronoi cells around sampled pivots.
   Documents near a boundary are replicated across it as the triangle inequality requires. Cells are
   split recursively, with each level running as a Spark job over slices of the region.
3. Each task continues the recursion on its regions and compares the leaves exactly (``voronoi``).
   A large cell that pivots cannot split is treated as a ball of near duplicates. Its core is linked
   by the triangle inequality, so only its rim needs comparing, in tiles (``jaccard_balls``).
4. Tasks emit link counts and spanning star graphs instead of all pairs. These are merged into
   connected components.
"""

from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from panelcast.llm.components import LINKS_SCHEMA, ExactDuplicates, LinkSummary
from panelcast.llm.frames import column, deduplicate_by_id, utf8
from panelcast.llm.jaccard_balls import (
    BallCores,
    is_pivot_candidate,
    region_size_aggregates,
    tile_regions,
)
from panelcast.llm.jaccard_seeds import seed_regions
from panelcast.llm.shingles import from_arrow, shingle_set, to_arrow
from panelcast.llm.tiles import is_diagonal_tile, tile_sides
from panelcast.llm.voronoi import MAX_SHRINK_RATIO, Region, Similarity
from panelcast.llm.workers import prepare_text_workers
from panelcast.operators.lookup import Lookup
from panelcast.sources.scratch import materialize

_MEMBERS_SCHEMA = "region long, id long, copies long, shingles array<long>, marks array<long>, above long"


def near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
    task_shingles: int = 2**21,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per document: ``key``, ``n_shingles``, ``component_id`` (smallest key in its
    component) and ``n_links`` (number of directly linked documents, including exact duplicates).
    The similarity threshold is inclusive. Each task holds at most about ``task_shingles`` shingles
    of a region; this setting does not affect the result.

    Text that is null or has no words has no shingles and no links. Long texts are not truncated.
    Keys must be integers. Rows with a null key are dropped, and duplicate keys are resolved by
    keeping the maximum text. Other columns are ignored, and empty input gives an empty result.
    """
    prepare_text_workers(documents.sparkSession)
    texts = documents.select(
        column(key).cast("long").alias("id"), utf8(text).alias("text")
    )
    texts = deduplicate_by_id(texts)
    fingerprints = texts.select(
        "id", _size_and_fingerprint(F.col("text"), similarity).alias("set")
    )
    duplicates = ExactDuplicates(fingerprints.select("id", "set.*"))

    seeds = seed_regions(texts, duplicates.rows, similarity)
    candidates = Lookup.compute(
        seeds.join(duplicates.representatives.select("id", "copies"), "id"), ["id"]
    )
    shingled = candidates.attach(texts, "inner").withColumn(
        "shingles", similarity.sets(F.col("text"))
    )
    shingled = materialize(shingled.drop("text"))
    # Mark each row with its earlier regions so a pair is compared only in its first shared region.
    members = shingled.selectExpr(
        "*", "posexplode(regions) AS (place, region)"
    ).selectExpr(
        "region",
        "id",
        "copies",
        "shingles",
        "slice(regions, 1, place) AS marks",
        "NULL AS above",
    )

    regions = _split_large_regions(members, similarity, task_shingles)
    cores = BallCores(regions, similarity)
    tiles = tile_regions(cores.mark(regions), task_shingles)
    links = tiles.applyInArrow(lambda tile: _join_tile(tile, similarity), LINKS_SCHEMA)
    return duplicates.grouped(links.unionByName(cores.links())).select(
        F.col("id").alias(key), "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop near duplicates, keeping the rows with the smallest key in each group.

    Rows with a null key are also kept, and all columns are preserved.
    """
    groups = near_duplicate_groups(
        documents.select(column(key).alias("id"), column(text).alias("text")),
        similarity,
        "id",
    )
    keys_to_drop = groups.where("id != component_id").select(F.col("id").alias(key))
    return Lookup.compute(keys_to_drop, [key]).attach(documents, "left_anti")


def _size_and_fingerprint(text: Column, similarity: Similarity) -> Column:
    """Return the size of a text's shingle set and its 128-bit fingerprint (null if empty)."""
    result_type = pa.struct({"n_shingles": pa.int64(), "fingerprint": pa.binary()})

    @F.arrow_udf("n_shingles long, fingerprint binary")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        shingle_sets = (shingle_set(text.as_py(), similarity.words) for text in texts)
        return pa.array(
            [(len(s), xxh3_128_digest(s) if len(s) else None) for s in shingle_sets],
            result_type,
        )

    return fingerprint_texts(text)


def _split_large_regions(
    members: DataFrame, similarity: Similarity, max_load: int
) -> DataFrame:
    """Split regions until each one fits in a task or stops shrinking.

    Rows of regions that stop shrinking carry the region's ``load`` and ``documents`` totals.
    """
    finished = []
    while True:
        loads = members.groupBy("region").agg(
            *region_size_aggregates(), F.min("id").alias("first")
        )
        oversized = Lookup.compute(
            loads.where(f"load > {max_load} AND documents > 2"), ["region"]
        )
        members = oversized.attach(members)
        should_split = F.expr(
            f"load IS NOT NULL AND (above IS NULL OR load <= {MAX_SHRINK_RATIO} * above)"
        )
        finished.append(members.where(~should_split).drop("above", "first"))
        if oversized.table.isEmpty() or members.where(should_split).isEmpty():
            return reduce(DataFrame.unionByName, finished)
        members = materialize(
            _split_once(members.where(should_split), similarity, max_load)
        )


def _split_once(members: DataFrame, similarity: Similarity, max_load: int) -> DataFrame:
    """Partition regions into cells, replicating a region's pivot candidates to all its slices."""
    n_slices = F.ceil(F.col("load") / max_load)
    candidates = members.where(
        is_pivot_candidate() | (F.col("id") == F.col("first"))
    ).withColumns(
        {
            "candidate": F.lit(True),
            "slice": F.explode(F.sequence(F.lit(0), n_slices - 1)),
        }
    )
    sliced_members = members.withColumns(
        {"candidate": F.lit(False), "slice": F.pmod(F.xxhash64("id"), n_slices)}
    )
    slices = sliced_members.unionByName(candidates).groupBy("region", "slice")
    return slices.applyInArrow(
        lambda rows: _partition_slice(rows, similarity), _MEMBERS_SCHEMA
    )


def _partition_slice(rows: pa.Table, similarity: Similarity) -> pa.Table:
    candidates = from_arrow(rows.filter(rows["candidate"]).sort_by("id")["shingles"])
    rows = rows.filter(pc.invert(rows["candidate"]))
    cells = Region.of(rows).split(candidates, similarity) if len(rows) else []
    rows = rows.take(pa.array([row for cell in cells for row in cell.rows], pa.int64()))
    return pa.table(
        {
            "region": pa.array(
                [cell.name for cell in cells for _ in cell.rows], pa.int64()
            ),
            **{name: rows[name] for name in ("id", "copies", "shingles")},
            "marks": to_arrow([marks for cell in cells for marks in cell.marks]),
            "above": rows["load"],
        }
    )


def _join_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    tile = tile.sort_by("id")
    region = Region.of(tile)
    summary = LinkSummary(tile)
    if is_diagonal_tile(tile):
        for left, right in region.links(similarity):
            summary.add(left, right)
    else:
        left_side, right_side = map(region.take, tile_sides(tile))
        if left_side.sets and right_side.sets:
            summary.add(*left_side.compare(right_side, similarity))
    return summary.table()
