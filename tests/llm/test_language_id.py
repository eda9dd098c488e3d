"""Tests for language identification, evaluated against held-out labels."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import jobs
from panelcast.llm.language_id import (
    fit_language_model,
    identify_languages,
    make_codewords,
)
from tests.llm.corpus import SYLLABLES, create_jvm_dataframe, generate_text


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 40, lang), lang) for lang in SYLLABLES for _ in range(30)
    ]
    rows += [
        (None, "west"),
        ("", "east"),
        (generate_text(rng, 40), None),
        rows[0],
        rows[0],
    ]
    return fit_language_model(
        create_jvm_dataframe(spark, rows, "text string, lang string"),
        rows_per_language=20,
    )


def test_predicts_language_of_held_out_documents(spark, medium_data):
    labels_df = jobs.read_table(spark, medium_data, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        jobs.document_languages(spark, medium_data).join(labels_df, "doc_id").collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == labels_df.count() and 0.2 < len(held_out) / len(rows) < 0.3
    assert np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.98
    assert np.mean([row.ambiguous for row in rows]) < 0.02
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(2)
    mixed_text = (
        generate_text(rng, 9_000, "north") + " " + generate_text(rng, 40_000, "south")
    )
    east_text = generate_text(rng, 12, "east")
    texts = [
        None,
        "",
        " 12 -- 3.4 \n☃",
        east_text,
        east_text,
        east_text.upper(),
        mixed_text,
    ]
    df = create_jvm_dataframe(
        spark,
        [(text, "old", 7) for text in texts],
        "text string, Score string, row int",
    )
    result_df = identify_languages(df, model)
    assert result_df.columns == ["text", "row", "lang_pred", "score", "ambiguous"]
    predictions = [row[2:] for row in result_df.collect()]
    assert predictions[:3] == [("und", 0.0, True)] * 3
    assert predictions[3] == predictions[4] == predictions[5]
    assert [(lang, ambiguous) for lang, _, ambiguous in predictions[5:]] == [
        ("east", False),
        ("south", False),
    ]
    assert identify_languages(df.limit(0), model).count() == 0


def test_even_language_mix_is_flagged_as_ambiguous(spark, model):
    rng = random.Random(3)
    north_text = generate_text(rng, 400, "north")[:2000]
    east_text = generate_text(rng, 400, "east")[:2000]
    df = create_jvm_dataframe(
        spark, [(north_text,), (f"{north_text} {east_text}",)], "text string"
    )
    monolingual, mixed = identify_languages(df, model, min_gap=1.0).collect()
    assert (
        mixed.ambiguous
        and not monolingual.ambiguous
        and mixed.score < 0.7 < monolingual.score
    )


def test_decoding_corrects_single_bit_error_and_ignores_zero_weight_bit(model):
    margins, _ = model.margins(
        pa.array([generate_text(random.Random(4), 50, "south").encode()])
    )
    south_index = model.languages.index("south")
    num_bits = model.codewords.shape[1]
    assert (
        model.distances(margins * (1 - 2 * np.eye(num_bits))).argmin(axis=1)
        == south_index
    ).all()
    margins[0, 0] *= -50
    masked_model = replace(
        model, loss_weights=model.loss_weights * (np.arange(num_bits) > 0)
    )
    assert (
        model.distances(margins).argmin()
        != south_index
        == masked_model.distances(margins).argmin()
    )


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (6, 16), (7, 12), (100, 20)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codewords = make_codewords(languages)
    hamming_distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert (
        hamming_distances.min() >= distance
        and (abs(codewords.sum(axis=0)) < languages).all()
    )


@pytest.mark.parametrize(
    ("label", "expected"), [(None, ("und", 0, True)), ("x", ("x", 1, False))]
)
def test_fits_with_zero_or_one_language(spark, label, expected):
    df = create_jvm_dataframe(
        spark, [("some words", label)], "text string, lang string"
    )
    assert identify_languages(df, fit_language_model(df)).first()[2:] == expected
