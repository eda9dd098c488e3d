"""Tests for the metric-space Jaccard similarity join against a brute-force comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from panelcast.llm import jaccard_balls, jaccard_join, jobs
from panelcast.llm.components import connected_components
from panelcast.llm.jaccard_join import near_duplicate_groups
from panelcast.llm.shingles import shingle_set
from panelcast.llm.voronoi import MAX_SHRINK_RATIO, Region, Similarity
from panelcast.settings import BROADCAST_BYTES
from tests.llm.corpus import (
    create_jvm_dataframe,
    compute_components_and_degrees,
    generate_text,
)

SCHEMA = "doc_id long, text string, component_id string, id string"


def reference_shingles(text, width=5):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_similar_pairs(shingles, percent=75):
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
    )
    return [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= percent * (len(shingles[a]) + len(shingles[b]) - n)
    ]


def assert_matches_all_pairs(result_df, texts):
    shingles = {doc_id: reference_shingles(text) for doc_id, text in texts.items()}
    components = compute_components_and_degrees(
        shingles, reference_similar_pairs(shingles)
    )
    assert sorted(result_df.collect()) == [
        (doc_id, len(shingles[doc_id]), *components[doc_id])
        for doc_id in sorted(shingles)
    ]


def generate_near_duplicates(rng, num_texts, num_words=120):
    """Generate texts that each apply small edits to one of the previous three."""
    versions = [generate_text(rng, num_words).split()]
    while len(versions) < num_texts:
        edited = list(rng.choice(versions[-3:]))
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(edited))
            edited[start : start + rng.randint(0, 3)] = generate_text(
                rng, rng.randint(1, 2)
            ).split()
        versions.append(edited)
    return list(map(" ".join, versions))


def build_region(texts, width=5):
    shingles = [shingle_set(text.encode(), width) for text in texts]
    return Region(
        0, np.arange(len(shingles)), shingles, [np.empty(0, np.int64)] * len(shingles)
    )


@pytest.mark.parametrize(
    ("width", "percent"), [(5, 75), (5, 90), (2, 50), (1, 80), (3, 100)]
)
def test_recursive_partitioning_finds_each_similar_pair_exactly_once(width, percent):
    rng = random.Random(percent)
    texts = (
        generate_near_duplicates(rng, 250)
        + generate_near_duplicates(rng, 60)
        + [generate_text(rng, 30) for _ in range(20)] * 2
    )
    rng.shuffle(texts)
    pair_batches = build_region(texts, width).links(Similarity(width, percent / 100))
    pairs = sorted(
        pair
        for left, right in pair_batches
        for pair in zip(left.tolist(), right.tolist())
    )
    assert pairs == reference_similar_pairs(
        {i: reference_shingles(text, width) for i, text in enumerate(texts)}, percent
    )


def test_only_boundary_documents_are_replicated():
    region = build_region(generate_near_duplicates(random.Random(1), 300))
    cells = region.split(region.sets[::10], Similarity())
    assert len(cells) > 5 and np.median([len(cell.rows) for cell in cells]) < 30
    assert sum(len(cell.rows) ** 2 for cell in cells) < MAX_SHRINK_RATIO * 300**2
    assert sum(len(marks) == 0 for cell in cells for marks in cell.marks) == 300
    assert 300 < sum(len(cell.rows) for cell in cells) < 900


@pytest.mark.parametrize("large", [False, True], ids=["in tasks", "split by Spark"])
def test_edge_case_corpus_matches_brute_force(spark, set_limit, large):
    rng = random.Random(2)
    shared_prefix = generate_text(rng, 80)
    base_text = generate_text(rng, 300)
    unique_words = [f"w{i}" for i in range(30_000)]
    texts = generate_near_duplicates(rng, 100) + [
        f"{base_text} {generate_text(rng, rng.randint(1, 60))}" for _ in range(50)
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.choice([3, 12, 40, 200]))}"
        for _ in range(30)
    ]
    texts += [base_text] * 90 + [
        None,
        None,
        "",
        " \t\n",
        "One  two",
        "one\x0btwo",
        "ÖNE two",
        "öne two",
    ]
    texts += [
        " ".join(unique_words[:end]) for end in (7, 8, 10, 30_000, 22_501, 22_500)
    ]
    texts += ["a a a a a a a a", "a a a a a", "a a a a", "one\u00a0two"]
    doc_ids = rng.sample(range(-500, 500), len(texts) - 2) + [2**63 - 1, -(2**63)]
    documents = dict(zip(doc_ids, texts))
    rows = [
        *documents.items(),
        (doc_ids[0], texts[0]),
        (doc_ids[1], None),
        (None, base_text),
    ]
    if large:
        set_limit(BROADCAST_BYTES, 4_000)
    result_df = near_duplicate_groups(
        create_jvm_dataframe(spark, rows, SCHEMA),
        task_shingles=40_000 if large else 2**21,
    )
    assert_matches_all_pairs(result_df, documents)


def test_dense_cluster_is_compared_only_with_boundary_documents(spark, monkeypatch):
    rng = random.Random(3)

    def generate_cluster(edit_counts):
        original = generate_text(rng, 150).split()
        for num_edits in edit_counts:
            words = list(original)
            for i in rng.sample(range(len(words)), num_edits):
                words[i] = generate_text(rng, 1)
            yield " ".join(words)

    # Two edits put a text at the edge of its cluster's core. The second cluster has only core texts.
    texts = [
        *generate_cluster([1] * 300 + [0, 2, 2, 2, 3, 3, 4, 4, 5, 6]),
        *generate_cluster([1] * 150),
    ]
    texts += texts[295:305] * 3
    rng.shuffle(texts)
    tile_sizes = []

    def spy_tile_regions(members, limit):
        tiles = jaccard_balls.tile_regions(members, limit)
        tile_sizes.extend(tile["count"] for tile in tiles.count().collect())
        return tiles

    monkeypatch.setattr(jaccard_join, "tile_regions", spy_tile_regions)
    result_df = near_duplicate_groups(
        create_jvm_dataframe(spark, enumerate(texts), SCHEMA), task_shingles=40_000
    )
    assert_matches_all_pairs(result_df, dict(enumerate(texts)))
    assert max(tile_sizes) < 60 and sum(tile_sizes) < 2 * len(texts)


def test_sample_documents_match_brute_force(spark, small_data):
    texts = dict(
        jobs.read_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_matches_all_pairs(jobs.document_near_duplicates(spark, small_data), texts)


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = [(i, i + 1) for i in range(60)] + [
        (5_000, leaf) for leaf in range(1_000, 1_300)
    ]
    result_df = connected_components(
        create_jvm_dataframe(
            spark, edges * 2 + [(9_000, 9_000), (None, 3)], "a long, b long"
        )
    )
    expected = compute_components_and_degrees(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(result_df.collect()) == sorted(
        (node, component_id) for node, (component_id, _) in expected.items()
    )


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        Similarity(threshold=0)
