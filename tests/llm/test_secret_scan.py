"""Test secret scanning against reference regexes. All credentials are synthetic."""

import base64
import hashlib
import random
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import jobs
from panelcast.llm.secret_rules import (
    BASE58,
    BASE62,
    DEFAULT_RULES,
    GENERIC_RULES,
    Rule,
    is_bech32,
)
from panelcast.llm.secret_scan import Scanner, find_secrets
from panelcast.llm.spans import redact
from tests.llm.corpus import create_jvm_dataframe, get_physical_plan

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    "token",
    "SeCreT",
    "secre",
    "passwd",
    "api_key",
    "apiKey",
    "=",
    ": ",
    " ",
    '"',
    "'",
    "\n",
]
FRAGMENTS += ["AKIA", "akia", "QQ77QQ77", "0123456789ab", "x", "İ", "😀", "\u212a", "ß"]


def plain_scan(text):
    matches = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def encode_base_n(number, alphabet, length):
    return "".join(
        alphabet[number // len(alphabet) ** p % len(alphabet)] for p in range(length)
    )[::-1]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_prefilter_has_no_false_negatives(text):
    assert [span[:3] for span in Scanner(GENERIC_RULES).scan(text)] == plain_scan(text)


def test_validation_accepts_valid_tokens_and_rejects_corrupted_ones():
    body = "".join(random.Random(1).choices(BASE62, k=30))
    body_with_checksum = body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)
    wallet_key = bytes.fromhex("0488ade4") + bytes(9) + random.Random(2).randbytes(65)
    wallet_key += hashlib.sha256(hashlib.sha256(wallet_key).digest()).digest()[:4]
    header = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode()
    scanner = Scanner(DEFAULT_RULES)
    for kind, token in [
        ("github_token", f"ghp_{body_with_checksum}"),
        ("npm_token", f"npm_{body_with_checksum}"),
        ("wallet_key", encode_base_n(int.from_bytes(wallet_key), BASE58, 111)),
        ("web_token", f"{header}.e30.c2ln"),
    ]:
        assert scanner.scan(f"😀 {token}, more") == [(kind, 2, 2 + len(token), True)]
        assert (
            scanner.scan(token[:5] + ("x" if token[5] != "x" else "y") + token[6:])
            == []
        )


def test_bech32_accepts_standard_test_vectors():
    assert is_bech32("A12UEL5L") and is_bech32(
        "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    )
    assert not is_bech32("A12UEL5M")


def test_rule_requires_keywords_or_alphabet():
    with pytest.raises(ValueError, match="keywords or an alphabet"):
        Rule("anything", ".+")


def test_scan_and_redaction_handle_edge_cases(spark):
    texts = [None, "", "token=abc", "é " * 400_000 + "passwd: hunter22", "f" * 300_000]
    texts += ["see db://me:pw@host or token=" + "ab" * 12 + "!"] * 2
    df = create_jvm_dataframe(
        spark, [(text, 1) for text in texts], "text string, secrets int"
    )
    scanned_df = find_secrets(df).withColumn("clean", redact("text", "secrets"))
    assert "Exchange" not in get_physical_plan(scanned_df)
    result = scanned_df.collect()
    assert [[s[:3] for s in row.secrets] for row in result[:5]] == list(
        map(plain_scan, texts[:5])
    )
    assert [row.clean for row in result[:3]] == texts[:3]
    assert [row.clean for row in result[5:]] == [
        "see db[URL_PASSWORD]host or [ASSIGN]!"
    ] * 2
    assert find_secrets(df.limit(0)).count() == 0


def test_report_matches_reference_scan(spark, medium_data):
    texts = dict(
        jobs.read_table(spark, medium_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    report = jobs.document_secrets(spark, medium_data).collect()
    assert len(report) == len(texts) and any(row.spans for row in report)
    for row in report:
        spans = plain_scan(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(s[0] == kind for s in spans) for kind, *_ in REFERENCE_PATTERNS
        )
