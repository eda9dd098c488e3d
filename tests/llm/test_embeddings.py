"""Tests for embedding deduplication and nearest-neighbour search against brute-force results."""

import math
from collections import defaultdict

import numpy as np
import pytest

from panelcast.llm import embedding_dedup, jobs
from panelcast.llm.embedding_dedup import Patch, near_duplicate_vectors, principal_axes
from panelcast.llm.neighbours import NeighbourIndex
from panelcast.llm.stable_hashing import LshSettings, probing_sequence
from panelcast.llm.tiles import group_into_tiles
from panelcast.llm.vectors import normalise_rows
from tests.llm.corpus import create_jvm_dataframe, compute_components_and_degrees

SCHEMA = "vec_id long, embedding array<double>, label int, id string, score string"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [math.nan, 1.0],
    [-math.inf, 1.0],
]


def clustered(rng, num_vectors, dim=24):
    centres = rng.normal(size=(12, dim)) * np.linspace(3, 0.2, dim)
    noise = rng.normal(size=(num_vectors, dim)) * rng.uniform(
        0.1, 0.9, (num_vectors, 1)
    )
    return (centres[rng.integers(12, size=num_vectors)] + noise) * rng.uniform(
        0.3, 3, (num_vectors, 1)
    )


def brute_force_knn(vectors, query_id, k):
    query_vector = vectors[query_id]
    candidate_ids = (
        vec_id
        for vec_id, vector in vectors.items()
        if vec_id != query_id and len(vector) == len(query_vector)
    )
    return sorted(
        candidate_ids,
        key=lambda vec_id: (-math.sumprod(query_vector, vectors[vec_id]), vec_id),
    )[:k]


def validate_and_compute_recall(result_df, vectors, query_ids, k):
    """Validate the ranks, order and scores of the returned neighbours, then return recall@k."""
    actual = defaultdict(list)
    for row in sorted(result_df.collect()):
        assert row.rank == len(actual[row.query_id]) + 1 and row.vec_id != row.query_id
        assert row.score == pytest.approx(
            math.sumprod(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )
        actual[row.query_id].append((-row.score, row.vec_id))
    expected = {
        query_id: brute_force_knn(vectors, query_id, k) for query_id in query_ids
    }
    assert {q: len(neighbours) for q, neighbours in actual.items()} == {
        q: len(ids) for q, ids in expected.items() if ids
    }
    assert all(neighbours == sorted(set(neighbours)) for neighbours in actual.values())
    hits = sum(
        vec_id in expected[query_id]
        for query_id, neighbours in actual.items()
        for _, vec_id in neighbours
    )
    return hits / sum(map(len, expected.values()))


def test_near_duplicates_match_brute_force_within_each_label(spark):
    rng = np.random.default_rng(1)
    rows = list(zip(clustered(rng, 900).tolist(), rng.choice([1, 1, 1, 2, None], 900)))
    rows += [(rows[0][0], 1)] * 300 + [
        ([3.0, 4.0], 1),
        ([6.0, 8.1], 1),
        ([3.0, 4.0], 2),
        ([5.0], 1),
    ]
    valid_vectors = {
        vec_id: (np.array(v) / np.linalg.norm(v), label)
        for vec_id, (v, label) in enumerate(rows)
    }
    pairs = [
        (a, b)
        for a, (x, label) in valid_vectors.items()
        for b, (y, other_label) in valid_vectors.items()
        if a < b
        and label is not None
        and label == other_label
        and len(x) == len(y)
        and x @ y >= 0.93
    ]
    rows = [
        (vec_id, *row)
        for vec_id, row in enumerate(
            rows + [(vector, 1) for vector in INVALID_VECTORS * 2]
        )
    ]
    df = create_jvm_dataframe(spark, [*rows, rows[5], (None, rows[0][1], 1)], SCHEMA)
    components = compute_components_and_degrees(range(len(rows)), pairs)
    assert sorted(near_duplicate_vectors(df, block_rows=280).collect()) == [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, (component_id, degree) in components.items()
    ]


def test_block_size_grows_up_to_limit_for_large_label(spark, monkeypatch):
    vectors = clustered(np.random.default_rng(5), 600).tolist()
    df = create_jvm_dataframe(
        spark, [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)], SCHEMA
    )
    replication_factors = []

    def spy_group_into_tiles(*args):
        tiles = group_into_tiles(*args)
        replication_factors.append(
            sum(tile["count"] for tile in tiles.count().collect()) / len(vectors)
        )
        return tiles

    monkeypatch.setattr(embedding_dedup, "group_into_tiles", spy_group_into_tiles)
    default_df = near_duplicate_vectors(df, block_rows=10)
    capped_df = near_duplicate_vectors(df, block_rows=10, block_values=50 * 64)
    assert sorted(default_df.collect()) == sorted(capped_df.collect())
    assert replication_factors == [8, 12]


def test_cosine_threshold_is_inclusive(spark):
    vectors = [[1.0, 0.0], [4.0, 3.0], [4.0, -3.0000001]]
    df = create_jvm_dataframe(
        spark,
        [(vec_id, vector, vec_id) for vec_id, vector in enumerate(vectors)],
        SCHEMA,
    )
    result_df = near_duplicate_vectors(df, threshold=0.8, label=None)
    assert sorted(result_df.collect()) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]


def test_principal_axes_prune_most_pairs_after_leading_dimensions(spark):
    rng = np.random.default_rng(2)
    unit_vectors = normalise_rows(
        rng.normal(size=(400, 32)) * np.geomspace(0.01, 1, 32)
    )
    df = create_jvm_dataframe(
        spark,
        [(vector, 32) for vector in unit_vectors.tolist()],
        "vector array<double>, length int",
    )

    def compute_unpruned_fraction(rotated):
        leading_dims = Patch.of(rotated, np.arange(len(rotated))).steps[0]
        return np.mean(leading_dims @ leading_dims.T >= 0.93)

    assert (
        compute_unpruned_fraction(unit_vectors @ principal_axes(df))
        < 0.02
        < 0.9
        < compute_unpruned_fraction(unit_vectors)
    )


def test_sample_embeddings_match_brute_force_dedup_and_meet_recall_target(
    spark, small_data
):
    rows = jobs.read_table(spark, small_data, "embeddings").collect()
    vectors = {row.vec_id: row.embedding for row in rows}
    unit_vectors = normalise_rows(np.array(list(vectors.values())))
    similar_indices = zip(
        *np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= 0.93, 1))
    )
    pairs = [
        (rows[a].vec_id, rows[b].vec_id)
        for a, b in similar_indices
        if rows[a].label == rows[b].label
    ]
    actual = jobs.embedding_near_duplicates(spark, small_data).collect()
    assert {
        row.vec_id: (row.component_id, row.n_links) for row in actual
    } == compute_components_and_degrees(vectors, pairs)
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert (
        validate_and_compute_recall(
            jobs.embedding_neighbours(spark, small_data), vectors, query_ids, 20
        )
        >= 0.9
    )


def test_inner_product_recall_with_unequal_norms_across_many_blocks(spark):
    vectors = dict(enumerate(clustered(np.random.default_rng(3), 3_000).tolist()))
    vectors |= dict.fromkeys(range(3_000, 4_500), vectors[7])
    df = create_jvm_dataframe(spark, vectors.items(), SCHEMA)
    index = NeighbourIndex.build(df, k=10, block_values=3_000)
    result_df = index.search(df.where("vec_id % 25 = 0"))
    assert index.blocks > 30 and index.recall >= 0.96
    assert (
        validate_and_compute_recall(result_df, vectors, range(0, 4_500, 25), 10) >= 0.9
    )


def test_small_input_with_invalid_vectors_has_full_recall(spark):
    vectors = {
        0: [1.0, 0.0],
        1: [-5.0, 0.0],
        2: [2.0, 1.0],
        3: [2.0, 1.0],
        4: [2.0, -1.0],
        5: [1.0],
    }
    rows = [
        *vectors.items(),
        *enumerate(INVALID_VECTORS, 10),
        (2, vectors[2]),
        (None, [9.0, 9.0]),
    ]
    df = create_jvm_dataframe(spark, rows, SCHEMA)
    assert (
        validate_and_compute_recall(
            NeighbourIndex.build(df).search(df), vectors, vectors, 20
        )
        == 1
    )


def test_empty_input_returns_empty_results(spark):
    df = create_jvm_dataframe(spark, [], SCHEMA)
    assert near_duplicate_vectors(df).count() == 0
    assert NeighbourIndex.build(df).search(df).count() == 0


def test_multi_probe_lsh_starts_at_query_bucket_and_improves_recall():
    sequence = probing_sequence(10, 32)
    assert [np.flatnonzero(probe).tolist() for probe in sequence[:4]] == [
        [],
        [0],
        [1],
        [0, 1],
    ]
    assert (sequence + sequence[:, ::-1]).max() == 1 and len(
        np.unique(sequence, axis=0)
    ) == 32

    rng = np.random.default_rng(4)
    vectors = normalise_rows(rng.normal(size=(2_000, 32)))
    queries = vectors[:200] + rng.normal(scale=0.08, size=(200, 32))
    multi_probe = LshSettings(1.2)
    single_probe = LshSettings(1.2, probes=1)
    assert (
        single_probe.finds(queries, vectors[:200]).mean()
        < 0.75
        < 0.97
        < multi_probe.finds(queries, vectors[:200]).mean()
    )
    candidates = list(multi_probe.candidates(vectors, queries))
    assert [i in indices for i, indices in enumerate(candidates)] == multi_probe.finds(
        queries, vectors[:200]
    ).tolist()
    assert np.mean([len(indices) for indices in candidates]) < 0.05 * len(vectors)
