"""Tests for byte-level BPE, using tiktoken as a reference and encode/decode round trips."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import jobs
from panelcast.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decode_ids, encode_texts
from tests.llm.corpus import create_jvm_dataframe, get_physical_plan, generate_text

FRAGMENTS = [
    "a",
    "aa",
    " ",
    "  ",
    "\n",
    "\r\n",
    "'s",
    "'LL",
    "the",
    "0",
    "é",
    "😀",
    "語",
    "=",
    "\x00",
]
FRAGMENTS += [
    "\x1c",
    "\x85",
    "\u00a0",
    "\u2028",
    "\u180e",
    "\ufeff",
    "\u0301",
    "½",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join), max_size=6)
)
def test_token_ids_match_tiktoken(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts, pa.binary()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_merges_match_tiktoken_for_all_length_buckets_and_oversized_pieces(
    vocabulary, expected_ids
):
    rng = random.Random(1)
    lengths = [*range(1, 40), 64, 65, 500, 1024, 1025, 3_000]
    texts = [char * length for char in "a =" for length in lengths]
    texts += [
        generate_text(rng, length).replace(" ", "")[:length] for length in lengths
    ]
    assert vocabulary.encode(pa.array(texts, pa.binary())).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_ties_merge_leftmost_pair_and_exact_tokens_skip_merging():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 258}
    ids = Vocabulary(ranks).encode(pa.array([b"aaa", b"xyz", b"xyzx"]))
    assert ids.to_pylist() == [[256, 97], [258], [120, 121, 122, 120]]
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary({b"a": 0})


def test_edge_case_texts_round_trip(spark, vocabulary, expected_ids):
    long_text = generate_text(random.Random(2), 250_000, "south")
    texts = [None, "", "twice", long_text, "twice", long_text[::-1], "<|endoftext|>"]
    df = create_jvm_dataframe(
        spark,
        [(text, 1, 2) for text in texts],
        "text string, token_ids int, decoded int",
    )
    round_trip_df = decode_ids(encode_texts(df.coalesce(1), vocabulary), vocabulary)
    assert "Exchange" not in get_physical_plan(round_trip_df)
    result = round_trip_df.toArrow()
    assert result["token_ids"].to_pylist() == [
        expected_ids(text or "") for text in texts
    ]
    assert result["decoded"].to_pylist() == [(text or "").encode() for text in texts]
    assert encode_texts(df.limit(0), vocabulary).count() == 0


def test_unknown_ids_decode_to_null(spark, vocabulary):
    id_lists = [[64], None, [], [64, -1], [64, None], [10**12], [64, 65]]
    decoded_df = decode_ids(
        create_jvm_dataframe(spark, zip(id_lists), "token_ids array<long>").coalesce(1),
        vocabulary,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"a",
        None,
        b"",
        None,
        None,
        None,
        b"ab",
    ]


def test_document_tokens_job_matches_tiktoken(spark, medium_data, expected_ids):
    expected = []
    for row in jobs.read_table(spark, medium_data, "documents").collect():
        ids = np.array(expected_ids(row.text), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest() for content in (ids, row.text.encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert sorted(jobs.document_tokens(spark, medium_data).collect()) == sorted(
        expected
    )
