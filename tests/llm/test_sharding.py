"""Test shard balance in the hash tree and key reassignment when the tree changes."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from panelcast.llm import jobs
from panelcast.llm.sharding import (
    Branch,
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_of,
    write_shards,
)
from tests.llm.corpus import create_jvm_dataframe, uses_python_worker

NUM_KEYS = 60_000


def tree(first_rack_shards, pinned=None):
    racks = [
        Branch("a1", first_rack_shards, pinned),
        Branch("a2", [Shard(2), Shard(3, 3)]),
    ]
    other_nodes = [Branch("b", [Branch("b1", [Shard(4, 2), Shard(5, 0)])]), Shard(6, 2)]
    return Branch("root", [Branch("a", racks), *other_nodes])


def count_shard_transitions(spark, old_tree, new_tree):
    shards_df = spark.range(NUM_KEYS).select(
        *(shard_of(F.col("id"), root) for root in (old_tree, new_tree))
    )
    return {
        (a, b): n
        for a, b, n in shards_df.toDF("a", "b").groupBy("a", "b").count().collect()
    }


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shares_match_weights_and_keys_move_only_to_upweighted_nodes(spark):
    transitions = count_shard_transitions(
        spark, tree([Shard(0), Shard(1)]), tree([Shard(0, 3), Shard(1)])
    )
    shares = Counter()
    for (_, new), count in transitions.items():
        shares[new] += 12 * count / NUM_KEYS
    assert dict(shares) == pytest.approx({0: 3, 1: 1, 2: 1, 3: 3, 4: 2, 6: 2}, rel=0.05)
    moved = {(old, new) for old, new in transitions if old != new}
    assert {new for _, new in moved} <= {0, 1, 2, 3}
    assert {new for old, new in moved if old in (2, 3)} <= {0, 1}
    assert {(old, new) for old, new in moved if old in (0, 1)} == {(1, 0)}


def test_adding_shard_to_pinned_rack_moves_keys_only_within_rack(spark):
    transitions = count_shard_transitions(
        spark,
        tree([Shard(0), Shard(1)]),
        tree([Shard(0), Shard(1), Shard(7)], pinned=2),
    )
    assert {(old, new) for old, new in transitions if old != new} == {(0, 7), (1, 7)}


@pytest.mark.parametrize("shards", [1, 12, 24, 25, 31])
def test_adding_shard_rebalances_keys_evenly(spark, shards):
    transitions = count_shard_transitions(
        spark, build_uniform_tree(shards), build_uniform_tree(shards + 1)
    )
    moved = {k: n for k, n in transitions.items() if k[0] != k[1]}
    assert set(moved) == {(old, shards) for old in range(shards)}
    expected_per_shard = pytest.approx(NUM_KEYS / (shards + 1), rel=0.07)
    assert sum(moved.values()) == expected_per_shard
    assert all(transitions[old, old] == expected_per_shard for old in range(shards))


@pytest.mark.parametrize(
    ("pinned", "heirs"), [(None, {1: 1, 2: 1, 3: 3, 4: 2, 6: 2}), (6, {1: 9})]
)
def test_vacating_shard_redistributes_only_its_keys_by_weight(spark, pinned, heirs):
    old_tree, new_tree = (
        tree([Shard(0, 5, vacant), Shard(1)], pinned) for vacant in (False, True)
    )
    moved = {
        k: n
        for k, n in count_shard_transitions(spark, old_tree, new_tree).items()
        if k[0] != k[1]
    }
    expected = {
        (0, target): NUM_KEYS * 5 / 14 * weight / 9 for target, weight in heirs.items()
    }
    assert moved == pytest.approx(expected, rel=0.07)


def test_edge_case_rows_get_contiguous_slots_and_round_trip(spark, tmp_path):
    keys = [None, None, 5, 5, 5, *range(100)]
    rows = [
        (key, [None, "", "x" * 100_000][i % 3], "old", i) for i, key in enumerate(keys)
    ]
    documents_df = create_jvm_dataframe(
        spark, rows, "doc_id long, text string, shard string, `amount.x` int"
    )
    assigned_df = assign_shards(documents_df, build_uniform_tree(5))
    assert assigned_df.columns == ["doc_id", "text", "amount.x", "shard", "slot"]
    write_shards(assigned_df, str(tmp_path / "shards"), rows_per_file=8)
    stored_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(row[:3] for row in stored_rows) == Counter(
        (*row[:2], row[3]) for row in rows
    )
    assert len({(row.doc_id, row.shard) for row in stored_rows}) == len(set(keys))
    assert_contiguous_slots(stored_rows)
    assert assign_shards(documents_df.limit(0), build_uniform_tree(5)).count() == 0


@pytest.mark.parametrize(
    "shards", [[], [Shard(0, 0)], [Shard(0, 1, True)], [Shard(1), Shard(1)]]
)
def test_rejects_invalid_tree(spark, shards):
    with pytest.raises(ValueError, match="distinct names and a shard"):
        shard_of(F.col("id"), Branch("root", shards))


def test_shards_sample_documents_without_python_workers(spark, medium_data):
    texts = dict(
        jobs.read_table(spark, medium_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    report_df = jobs.document_shards(spark, medium_data)
    rows = report_df.collect()
    assert not uses_python_worker(report_df)
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    )
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
    assert_contiguous_slots(rows)
