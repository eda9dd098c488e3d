"""Test PII detection against reference regexes and held-out sentences. All data is synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from panelcast.llm import jobs
from panelcast.llm.pii import default_pii_model, find_pii, fit_pii_model, redact_pii
from panelcast.llm.pii_examples import generate_example_sentences
from tests.llm.corpus import create_jvm_dataframe, get_physical_plan, uses_python_worker


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        16 <= len(extract_digits(value)) <= 19
        and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    "a",
    "b.c",
    "@",
    "@x.y",
    "_",
    ".",
    "-",
    " ",
    "+",
    "+1 (",
    ")",
    "😀",
    "\n",
    "1.",
    "25",
    "6",
]
FRAGMENTS += ["0000", "1.2.3.4", "4111 1111 1111 1111", "555", "٣"]


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return default_pii_model(spark)


def test_strict_spans_match_reference_patterns(spark, model):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(1_500)
    ]
    texts += [
        "a@b.c_d@e.f",
        "0" * 30 + "1.2.3.4",
        "9" * 30 + ".1.2.3.4",
        "1.2.3.256.1.2.3.4",
    ]
    for row in find_pii(
        create_jvm_dataframe(spark, zip(texts), "text string").repartition(4), model
    ).collect():
        assert sorted(span[:3] for span in row.pii if span.strict) == sorted(
            reference_spans(row.text)
        )


def test_model_is_accurate_and_calibrated_on_held_out_sentences(spark, model):
    sentences_df = generate_example_sentences(spark, 1_500, seed=99).repartition(4)
    rows = find_pii(sentences_df, model, trust_strict=False).collect()
    true_positives = [
        any(s[1:3] == tuple(row.spans[0]) for s in row.pii) for row in rows if row.spans
    ]
    false_positives = [bool(row.pii) for row in rows if not row.spans]
    assert np.mean(true_positives) > 0.96 and np.mean(false_positives) < 0.03
    scores_and_labels = np.array(
        [(span.probability, bool(row.spans)) for row in rows for span in row.pii]
    )
    assert scores_and_labels[:, 0].mean() == pytest.approx(
        scores_and_labels[:, 1].mean(), abs=0.02
    )


def test_redaction_uses_context_and_handles_edge_cases(spark, model):
    cases = [
        ("Please call 415-867-5309 today", "Please call [LOCAL_PHONE] today"),
        ("Your order 415-867-5309 has left", None),
        ("My SSN is 219-09-9999.", "My SSN is [NATIONAL_ID]."),
        ("IBAN DE89 3704 0044 0532 0130 00, thanks", "IBAN [IBAN], thanks"),
        ("ask jo [at] site [dot] example", "ask [SPELLED_EMAIL]"),
        ("On 2024-03-15 at 12:30:45 we sold 120 000 000 units of version 2.0.", None),
        (
            "\ufeff😀 +1 (415) 555-0100\ufeff é a@b.example",
            "\ufeff😀 [PHONE]\ufeff é [EMAIL]",
        ),
        ("me@10.0.0.1 and 10.0.0.2", "[EMAIL] and [IP]"),
        ("me@10.0.0.1 and 10.0.0.2", "[EMAIL] and [IP]"),
        ("7" * 100_000 + " " + "a" * 100_000 + " @ " + "1 " * 5_000, None),
        ("é x@y.example;" * 5_000, "é [EMAIL];" * 5_000),
        ("x@" + "y." * 50_000 + "z", "[EMAIL]"),
        ("", None),
        (None, None),
    ]
    df = create_jvm_dataframe(
        spark,
        [(text, 1, 2) for text, _ in cases],
        "text string, pii int, hit int, given int",
    )
    redacted_df = redact_pii(df, model)
    assert redacted_df.columns == ["text", "hit", "given", "pii"]
    assert [row.text for row in redacted_df.collect()] == [
        expected or text for text, expected in cases
    ]
    assert redact_pii(df.limit(0), model).count() == 0


def test_fit_rejects_too_few_candidates(spark):
    df = create_jvm_dataframe(
        spark,
        [(None, None), ("plain", [])],
        "text string, spans array<struct<start:int,end:int>>",
    )
    with pytest.raises(ValueError, match="too few candidates"):
        fit_pii_model(df)


def test_report_matches_reference_without_python_workers_or_shuffles(
    spark, medium_data
):
    texts = dict(
        jobs.read_table(spark, medium_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    report_df = jobs.document_pii(spark, medium_data)
    assert not uses_python_worker(report_df) and "Exchange" not in get_physical_plan(
        report_df
    )
    rows = report_df.collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.spans.startswith(serialized_spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        # On this data, the model only adds card numbers too close together for the reference regex.
        for _, start, end in re.findall(
            r"(\w+):(\d+):(\d+)", row.spans.removeprefix(serialized_spans)
        ):
            assert is_card(texts[row.doc_id][int(start) : int(end)])
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
