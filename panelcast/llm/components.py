"""Cluster linked rows: exact deduplication, per-task link aggregation and connected components.

Tasks that compare rows never emit pairs. They emit one ``LINKS_SCHEMA`` row per linked row: its
``id``, the smallest id reachable from it within the task, and its link count within the task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.lookup import Lookup
from panelcast.sources.scratch import materialize

LINKS_SCHEMA = "id long, root long, links long"


class ExactDuplicates:
    """Groups rows by ``fingerprint`` so that only the smallest ``id`` in each group is compared."""

    def __init__(self, rows: DataFrame):
        """Find exact duplicates. Rows with a null fingerprint are never linked."""
        rows = materialize(rows)
        groups = rows.where("fingerprint IS NOT NULL").groupBy("fingerprint")
        groups = groups.agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        duplicates = Lookup.compute(groups.where("copies > 1"), ["fingerprint"])
        self.rows = duplicates.attach(rows).withColumns(
            {
                "first": F.coalesce("first", "id"),
                "copies": F.coalesce("copies", F.lit(1)),
            }
        )

    @property
    def representatives(self) -> DataFrame:
        """The row with the smallest id for each fingerprint, with the group size in ``copies``."""
        deduplicated = self.rows.where("id = first AND fingerprint IS NOT NULL")
        return deduplicated.drop("first", "fingerprint")

    def grouped(self, links: DataFrame) -> DataFrame:
        """Add ``n_links`` and ``component_id`` to all rows.

        ``links`` holds the representatives' links as ``LINKS_SCHEMA`` rows.
        """
        links = materialize(links)
        components = connected_components(links.selectExpr("id AS a", "root AS b"))
        totals = (
            links.groupBy("id")
            .agg(F.sum("links").alias("links"))
            .join(components, "id")
        )
        component_lookup = Lookup.compute(
            totals.withColumnRenamed("id", "first"), ["first"]
        )
        return component_lookup.attach(self.rows).withColumns(
            {
                "n_links": F.expr("coalesce(links, 0) + copies - 1"),
                "component_id": F.coalesce("component_id", "first"),
            }
        )


class LinkSummary:
    """Accumulates one task's links with union-find, using memory linear in the row count."""

    def __init__(self, rows: pa.Table):
        """``rows`` must have ``id`` and ``copies`` columns and be sorted by id."""
        self._ids = rows["id"].to_numpy()
        self._copies = rows["copies"].to_numpy()
        self._roots = np.arange(len(rows))
        self._links = np.zeros(len(rows), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the rows at these indices. Each pair must be added only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        roots = self._roots
        while (disjoint := roots[left] != roots[right]).any():
            left = roots[left[disjoint]]
            right = roots[right[disjoint]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots[:] = roots[roots]

    def table(self) -> pa.Table:
        """Return one ``LINKS_SCHEMA`` row for each row with at least one link."""
        summary = pa.table(
            {"id": self._ids, "root": self._ids[self._roots], "links": self._links}
        )
        return summary.filter(self._links > 0)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``id`` with the smallest id in its component, given edges from ``a`` to ``b``.

    Edges are undirected. Ids whose only edges are self-loops or have a null endpoint are excluded.
    """
    labels = materialize(_contract(edges, 0))
    component_ids = labels.groupBy("label").agg(F.min("id").alias("component_id"))
    return (
        Lookup.compute(component_ids, ["label"])
        .attach(labels)
        .select("id", "component_id")
    )


def _contract(edges: DataFrame, depth: int) -> DataFrame:
    """Label components by contracting nodes into their lowest-ranked neighbour until no edges remain.

    At depth 0, nodes are ranked by id, which collapses the star graphs that tasks emit. Each deeper
    level uses a new pseudorandom ranking, which shrinks even a long chain by a constant factor.
    """
    if depth:
        edges = materialize(edges.where("a != b").distinct())
        if edges.isEmpty():
            return edges.selectExpr("a AS id", "b AS label").limit(0)

    def with_rank(node: str) -> Column:
        rank = F.xxhash64(node, F.lit(depth)) if depth else F.col(node)
        return F.struct(rank.alias("rank"), F.col(node).alias("node"))

    endpoints = edges.where("a != b").select(
        F.explode(F.array("a", "b")).alias("id"),
        F.least(with_rank("a"), with_rank("b")).alias("first"),
    )
    parents = endpoints.groupBy("id").agg(
        F.min_by("first.node", "first.rank").alias("parent")
    )
    parents = Lookup.compute(parents, ["id"])
    with_a_parent = parents.attach(edges.where("a != b").selectExpr("a AS id", "b"))
    parent_edges = parents.attach(with_a_parent.selectExpr("b AS id", "parent AS a"))
    contracted = parent_edges.selectExpr(
        "least(a, parent) AS a", "greatest(a, parent) AS b"
    )
    parent_labels = _contract(contracted, depth + 1)
    labelled = parents.table.join(
        parent_labels.withColumnRenamed("id", "parent"), "parent", "left"
    )
    return labelled.select("id", F.coalesce("label", "parent").alias("label"))
