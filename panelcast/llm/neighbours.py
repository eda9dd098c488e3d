"""Approximate nearest neighbour search by inner product, using multiprobe p-stable LSH.

Rows are hash-partitioned by id into blocks, each with its own hash tables. A hot bucket, such as
that of a heavily duplicated vector, is therefore spread across all blocks and needs no size cap.
Query batches are replicated to every block. Each task merges the candidates from all tables, scores
them exactly on the original vectors, and emits only the top k per query.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.frames import column, deduplicate_by_id
from panelcast.llm.stable_hashing import LshSettings
from panelcast.llm.vectors import is_valid_vector, to_matrix
from panelcast.operators.lookup import Lookup
from panelcast.session import ship_package
from panelcast.sources.scratch import materialize

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"
_MIN_WIDTH = 0.25
_WIDTH_STEP = 1.08


@dataclass(frozen=True)
class NeighbourIndex:
    """Indexed vectors, their LSH settings, and the ``recall`` measured on sampled rows."""

    rows: DataFrame
    blocks: int
    block_values: int
    k: int
    hashing: LshSettings
    recall: float

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        k: int = 20,
        min_recall: float = 0.96,
        key: str = "vec_id",
        vector: str = "embedding",
        sample_rows: int = 128,
        block_values: int = 2**19,
    ) -> "NeighbourIndex":
        """Build an index with the smallest bucket width whose recall@k reaches ``min_recall``.

        Recall is measured against a brute-force search of all rows, using ``sample_rows`` of them
        as queries. Each task holds about ``block_values`` vector components from indexed rows and
        as many from queries.

        Vectors that are null, empty or zero, or have a null or non-finite component, are excluded.
        Keys must be integers. Rows with a null key are dropped, and duplicate keys keep the
        greatest row. Other columns are ignored, and empty input gives an empty index.
        """
        if k < 1 or not 0 <= min_recall <= 1:
            raise ValueError("k must be positive, and min_recall between 0 and 1")
        ship_package(embeddings.sparkSession)
        rows = _select_valid_vectors(embeddings, key, vector)
        norm = F.aggregate("vector", F.lit(0.0), F.hypot)
        n_values, max_norm = rows.agg(F.sum("length"), F.max(norm)).first()
        n_blocks = math.ceil((n_values or 1) / block_values)
        index = cls(
            rows,
            n_blocks,
            block_values,
            k,
            LshSettings(_MIN_WIDTH, max_norm or 1.0),
            1.0,
        )
        true_pairs = index._true_pairs(sample_rows)
        lsh = index.hashing
        while true_pairs:
            recall = np.concatenate([lsh.finds(*pair) for pair in true_pairs]).mean()
            if recall >= min_recall:
                return replace(index, hashing=lsh, recall=float(recall))
            lsh = replace(lsh, width=lsh.width * _WIDTH_STEP)
        return index

    def search(
        self, queries: DataFrame, key: str = "vec_id", vector: str = "embedding"
    ) -> DataFrame:
        """Return each query's approximate top ``k``: query_id, 1-based rank, vec_id, exact score.

        Rows with the query's own key or a different vector dimension are excluded. Ties are broken
        by ascending key. Queries with fewer than ``k`` candidates fall back to brute force, so they
        get ``k`` results if that many exist. Queries are filtered and deduplicated as in ``build``.
        """
        queries = _select_valid_vectors(queries, key, vector)
        results = materialize(self._nearest(queries, self.hashing.candidates))
        complete_ids = results.where(F.col("rank") == self.k).select("query_id")
        incomplete = materialize(
            queries.join(complete_ids.selectExpr("query_id AS id"), "id", "left_anti")
        )
        if incomplete.isEmpty():
            return results
        return results.join(complete_ids, "query_id", "left_semi").union(
            self._nearest(incomplete, _all_rows)
        )

    def _nearest(self, queries: DataFrame, selector: "_Candidates") -> DataFrame:
        """Search every (query batch, index block) pair and merge the results into a top k."""
        n_batches = math.ceil(
            (queries.agg(F.sum("length")).first()[0] or 1) / self.block_values
        )

        def assign_tiles(
            df: DataFrame, partition_col: str, replica_col: str
        ) -> DataFrame:
            counts = {"batch": n_batches, "block": self.blocks}
            return df.withColumns(
                {
                    "is_query": F.lit(partition_col == "batch"),
                    partition_col: F.pmod(
                        F.xxhash64("id"), F.lit(counts[partition_col])
                    ).cast("int"),
                    replica_col: F.explode(
                        F.sequence(F.lit(0), F.lit(counts[replica_col] - 1))
                    ),
                }
            )

        tile_keys = ["length", "batch", "block"]
        k = self.k
        n_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        tile_results = (
            assign_tiles(queries, "batch", "block")
            .unionByName(assign_tiles(self.rows, "block", "batch"))
            .repartition(n_partitions, *tile_keys)
            .groupBy(*tile_keys)
            .applyInArrow(
                lambda tile: _search_tile(tile, selector, k), _NEIGHBOURS_SCHEMA
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = tile_results.withColumn("rank", F.row_number().over(rank_window))
        return ranked.where(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _true_pairs(self, sample_rows: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return row-aligned (sampled query, exact neighbour) matrices per vector dimension."""
        sample = materialize(
            self.rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows)
        )
        queries = sample.selectExpr("id AS query_id", "vector AS query")
        ground_truth = self._nearest(sample, _all_rows).join(queries, "query_id")
        by_neighbour = ground_truth.groupBy(F.col("vec_id").alias("id")).agg(
            F.collect_list("query").alias("of")
        )
        neighbours = Lookup.compute(by_neighbour, ["id"]).attach(self.rows, "inner")
        pairs = neighbours.select(
            "length", F.explode("of").alias("query"), "vector"
        ).toArrow()
        by_dim = (
            pairs.filter(pc.field("length") == dim) for dim in pairs["length"].unique()
        )
        return [
            (to_matrix(group["query"]), to_matrix(group["vector"])) for group in by_dim
        ]


_CandidateSelector = Callable[[np.ndarray, np.ndarray], Iterable[np.ndarray]]


def _all_rows(rows: np.ndarray, queries: np.ndarray) -> Iterable[np.ndarray]:
    return repeat(np.arange(len(rows)), len(queries))


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    rows = df.select(
        column(key).cast("long").alias("id"), column(vector).alias("vector")
    )
    valid_rows = deduplicate_by_id(rows).where(is_valid_vector(F.col("vector")))
    return valid_rows.withColumn("length", F.size("vector"))


def _search_tile(tile: pa.Table, selector: _CandidateSelector, k: int) -> pa.Table:
    queries = tile.filter(tile["is_query"])
    rows = tile.filter(pc.invert(tile["is_query"])).sort_by("id")
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(rows):
        ids = rows["id"].to_numpy()
        vectors = to_matrix(rows["vector"])
        query_ids = queries["id"].to_numpy()
        query_vectors = to_matrix(queries["vector"])
        for query_id, query, candidates in zip(
            query_ids, query_vectors, selector(vectors, query_vectors)
        ):
            candidates = candidates[ids[candidates] != query_id]
            # Unlike matmul, einsum scores identical vectors identically regardless of row position.
            scores = np.einsum("ij,j->i", vectors.take(candidates, axis=0), query)
            if len(candidates) > k:
                top_k_mask = scores >= np.partition(scores, -k)[-k]
                candidates = candidates[top_k_mask]
                scores = scores[top_k_mask]
            top_k = np.argsort(-scores, kind="stable")[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
