"""Metric balls of near duplicates: large regions of the Jaccard join that pivots cannot split.

By the triangle inequality, two documents within half the distance threshold of the same centre are
within the threshold of each other. These documents form the ball's *core*. Core links are counted
without pairwise comparison, and core documents share a mark so that every region skips those pairs.

Documents with a ball's most frequent mark are then compared only with the remaining documents, its
*rim*. The cost of a ball is therefore its size times the size of its rim, and a ball with no rim is
never sent to a tile.

The ``load`` and ``documents`` columns hold the ball's totals, and are null for other regions.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from panelcast.llm.frames import uniform
from panelcast.llm.tiles import ResolvedRows, group_into_tiles
from panelcast.llm.voronoi import PIVOT_CANDIDATES, Similarity
from panelcast.operators.lookup import Lookup

# Minimum load counted per document, in shingles. This also bounds the pairs per task.
_MIN_LOAD = 1024


def region_size_aggregates() -> list[Column]:
    """Return aggregate expressions for a group's total load and document count."""
    load = F.sum(F.greatest(F.size("shingles"), F.lit(_MIN_LOAD)))
    return [load.alias("load"), F.count("*").alias("documents")]


def is_pivot_candidate() -> Column:
    """Return a deterministic filter sampling about ``PIVOT_CANDIDATES`` rows per large region."""
    return uniform(F.col("region"), F.col("id")) * F.col("documents") < PIVOT_CANDIDATES


class BallCores:
    """Core membership for all balls. A document near several centres joins the largest ball."""

    def __init__(self, members: DataFrame, similarity: Similarity):
        balls = members.where("load IS NOT NULL")
        overlap = F.size(F.array_intersect("shingles", "centre")).cast("long")
        with_overlap = (
            _compute_centres(balls).attach(balls, "inner").withColumn("shared", overlap)
        )
        union_size = F.size("shingles") + F.size("centre") - F.col("shared")
        near_centre = with_overlap.where(
            similarity.reached(2 * F.col("shared") - union_size, union_size)
        )
        largest_ball = F.max_by("region", F.struct("documents", "region"))
        assignments = near_centre.groupBy("id", "copies").agg(
            F.xxhash64(F.lit("core"), largest_ball).alias("core")
        )
        self._documents = Lookup.compute(assignments, ["id"])

    def links(self) -> DataFrame:
        """Return the links within each core as ``LINKS_SCHEMA`` rows. Every core is a clique."""
        documents = self._documents.table
        cores = documents.groupBy("core").agg(
            F.min("id").alias("root"), F.sum("copies").alias("total")
        )
        linked = (
            Lookup.compute(cores, ["core"]).attach(documents).where("total > copies")
        )
        return linked.selectExpr("id", "root", "total - copies AS links")

    def mark(self, members: DataFrame) -> DataFrame:
        """Append each core document's core id to its ``marks``, in every region it belongs to."""
        cores = Lookup(self._documents.table.select("id", "core"), ["id"])
        marks = F.array_compact(F.array_append("marks", F.col("core")))
        return cores.attach(members).withColumn("marks", marks).drop("core")


def tile_regions(members: DataFrame, max_load: int) -> GroupedData:
    """Build one tile per small region, and tiles of about ``max_load`` for rim comparisons."""
    mark_sizes = (
        members.where("load IS NOT NULL")
        .select("region", "shingles", F.explode("marks").alias("mark"))
        .groupBy("region", "mark")
        .agg(*region_size_aggregates())
    )
    top_mark = F.max(F.struct("load", "documents", "mark")).alias("marked")
    members = Lookup.compute(
        mark_sizes.groupBy("region").agg(top_mark), ["region"]
    ).attach(members)

    def count_blocks(load: Column, n_documents: Column) -> Column:
        return F.coalesce(F.least(F.ceil(2 * load / max_load), n_documents), F.lit(1))

    marked_load = F.zeroifnull("marked.load")
    n_marked = F.zeroifnull("marked.documents")
    resolved = ResolvedRows(
        F.array_contains("marks", F.col("marked.mark")),
        count_blocks(marked_load, n_marked),
    )
    rim_blocks = count_blocks(
        F.col("load") - marked_load, F.col("documents") - n_marked
    )
    return group_into_tiles(members, ["region"], rim_blocks, resolved)


def _compute_centres(balls: DataFrame) -> Lookup:
    """Compute each ball's centre as the shingles found in a majority of its sampled documents.

    This approximates the original text that the near duplicates derive from. Any set is a valid
    centre; a better one only makes the core larger.
    """
    sample = balls.where(is_pivot_candidate()).select(
        "region",
        "shingles",
        F.count("*").over(Window.partitionBy("region")).alias("drawn"),
    )
    exploded = sample.select("region", "drawn", F.explode("shingles").alias("shingle"))
    majority_shingles = (
        exploded.groupBy(*exploded.columns).count().where("2 * count > drawn")
    )
    centres = majority_shingles.groupBy("region").agg(
        F.collect_list("shingle").alias("centre")
    )
    return Lookup.compute(centres, ["region"])
