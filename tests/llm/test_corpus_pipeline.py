"""Tests for each pipeline stage on a synthetic corpus with duplicates, junk text and PII."""

import hashlib
import random
from collections import Counter

import pytest

import corpus_pipeline
from panelcast.sources.scratch import materialize
from tests.llm.corpus import SYLLABLES, create_jvm_dataframe, generate_text

# The columns after the standard five deliberately collide with the operators' own column names.
SCHEMA = """doc_id long, text string, lang string, source string, n_chars long,
    row int, score int, pii int, size int, taken int, id int, ambiguous int"""


def run_stages(spark, documents_df):
    stage_dfs = []
    for _, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, "unused"))
        stage_dfs.append(documents_df)
    return stage_dfs


@pytest.fixture(scope="module")
def stages(spark):
    rng = random.Random(1)
    clean_docs = [(generate_text(rng, 80, lang), lang) for lang in list(SYLLABLES) * 15]
    edge_cases = {
        100: (None, "west"),
        101: ("", "west"),
        102: ("12 34 --", None),
        110: clean_docs[3],
        111: (clean_docs[7][0] + " the end", "west"),
        120: (generate_text(rng, 40) + " mail jo@site.example now", "west"),
        130: (generate_text(rng, 30_000, "north"), None),
        None: (generate_text(rng, 50), "west"),
    }
    rows = [
        (
            doc_id,
            text,
            lang,
            ["a", "b", None][(doc_id or 0) % 3],
            text and len(text) or None,
            *range(7),
        )
        for doc_id, (text, lang) in [
            *enumerate(clean_docs),
            (0, clean_docs[0]),
            *edge_cases.items(),
        ]
    ]
    documents_df = create_jvm_dataframe(spark, rows, SCHEMA)
    stage_dfs = run_stages(spark, documents_df)
    assert all(df.dtypes == documents_df.dtypes for df in stage_dfs[:-1])
    return [documents_df.collect(), *(df.collect() for df in stage_dfs)]


def test_language_filter_drops_only_texts_without_detected_language(stages):
    assert Counter(stages[1]) == Counter(
        row for row in stages[0] if row.doc_id not in (100, 101, 102)
    )


def test_deduplication_keeps_first_document_per_group(stages):
    assert Counter(stages[2]) == Counter(
        row for row in stages[1] if row.doc_id not in (110, 111)
    )


def test_redaction_changes_only_text_with_pii(stages):
    [redacted] = Counter(stages[3]) - Counter(stages[2])
    assert len(stages[3]) == len(stages[2]) and redacted.doc_id == 120
    assert redacted.text.endswith(" mail [EMAIL] now") and redacted.n_chars == len(
        redacted.text
    )


def test_mixing_upsamples_whole_rows(stages):
    input_counts = Counter(stages[3])
    mixed_counts = Counter(stages[4])
    assert all(count <= 2 * input_counts[row] for row, count in mixed_counts.items())
    assert all(
        mixed_counts[row] == 2 * count
        for row, count in input_counts.items()
        if row.source != "b"
    )


def test_every_mixed_row_is_encoded_losslessly(stages):
    digests = Counter(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in stages[4]
    )
    assert Counter((row.doc_id, row.decoded_sha256) for row in stages[5]) == digests
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in stages[5])


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_jvm_dataframe(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.count() == 0 and "token_ids" in result_df.columns
