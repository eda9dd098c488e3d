"""Tests for source mixing against targets computed by hand or by iterative redistribution."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelcast.llm import jobs
from panelcast.llm.mixing import plan_mix, apply_mix, word_count
from tests.llm.corpus import create_jvm_dataframe, generate_text

SCHEMA = "doc_id long, text string, source string, size string, amount int"
WEIGHTS = [
    ("big", 2.0),
    ("big", 1.0),
    ("small", 6.0),
    (None, 1.0),
    ("absent", 9.0),
    ("mute", None),
]


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def sum_by_source(rows, value_fn):
    totals = Counter()
    for row in rows:
        totals[row.source] += value_fn(row)
    return totals


@pytest.fixture(scope="module")
def documents(spark):
    """Create documents for five sources with 8,000, 300, 1,600, 100 and zero words."""
    rng = random.Random(1)
    sizes = {
        "big": [20] * 200 + [4_000],
        "small": [100] * 3,
        None: [16] * 97,
        "mute": [100],
    }
    docs = [
        (generate_text(rng, size), source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    rows = [
        (doc_id, *doc)
        for doc_id, doc in enumerate(docs + [(None, "big"), (" \n", "blank")])
    ]
    rows += [(900, "\t" + generate_text(rng, 16), None)] * 2 + [
        (None, generate_text(rng, 16), None)
    ]
    return create_jvm_dataframe(spark, rows, SCHEMA)


def run_plan_mix(documents, **options):
    weights_df = create_jvm_dataframe(
        documents.sparkSession, WEIGHTS, "source string, weight double"
    )
    return plan_mix(documents, weights_df, word_count("text"), **options)


def test_each_source_is_sampled_to_exact_budget_in_hash_order(documents):
    plan_df = (
        run_plan_mix(documents)
        .withColumn("position", F.xxhash64(F.lit(0), "doc_id"))
        .cache()
    )
    rows = plan_df.collect()
    # "small" is capped at twice its size, and the remaining 9,400 words are split 3:1.
    targets = {"big": 7_050, "small": 600, None: 2_350, "mute": 0, "blank": 0}
    assert len(rows) == documents.count()
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert sum_by_source(rows, lambda row: row.taken) == targets
    for source in ("big", None):
        source_rows = sorted(
            (r for r in rows if r.source == source and r.size),
            key=lambda r: (r.position, -r.taken),
        )
        epochs = [row.taken / row.size for row in source_rows]
        assert epochs == sorted(epochs, reverse=True) and epochs[0] - epochs[-1] <= 1
        assert sum(doc_epochs % 1 > 0 for doc_epochs in epochs) <= 1

    sampled_rows = apply_mix(plan_df).collect()
    plan_df.unpersist()
    original_texts = {row.doc_id: row.text for row in rows}
    assert sum_by_source(sampled_rows, lambda row: words(row.text)) == {
        s: n for s, n in targets.items() if n
    }
    assert all(
        original_texts[row.doc_id].startswith(row.text) and row.epoch < 2
        for row in sampled_rows
    )


def test_whole_document_sampling_approximates_budget_regardless_of_partitioning(
    spark, documents
):
    rows = run_plan_mix(documents, whole_documents=True).collect()
    assert all(row.taken % max(row.size, 1) == 0 for row in rows)
    assert abs(sum_by_source(rows, lambda row: row.taken)[None] - 2_350) <= 8
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert Counter(
            run_plan_mix(documents.repartition(5), whole_documents=True).collect()
        ) == Counter(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_upsampling_is_capped_at_max_epochs(documents):
    rows = run_plan_mix(documents, total_ratio=50, max_epochs=3).collect()
    assert all(
        row.taken == (0 if row.source == "mute" else 3 * row.size) for row in rows
    )


def test_source_mix_job_matches_iterative_redistribution(spark, medium_data):
    documents = jobs.read_table(spark, medium_data, "documents").collect()
    sizes = sum_by_source(documents, lambda row: words(row.text))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while capped_sources := [
        s
        for s in weights
        if remaining_budget * weights[s] / sum(weights.values()) > 2 * sizes[s]
    ]:
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    targets |= {
        source: remaining_budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }

    rows = jobs.source_mix(spark, medium_data).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (row.doc_id, words(row.text), sizes[row.source]) for row in documents
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert dict(sum_by_source(rows, lambda row: row.taken)) == pytest.approx(
        targets, abs=0.5
    )
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
