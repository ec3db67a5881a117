"""Test byte-pair encoding against the ``tokenizers`` library and a naive BPE implementation."""

import hashlib
import json
import os
import struct
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gustline.llm.bpe import DEFAULT_TOKENIZER, bpe_round_trip, decode, encode
from gustline.llm.bpe_codec import Decoder, Encoder, Vocabulary, parse_vocabulary
from tests.llm.support import (
    assert_colliding_columns_preserved,
    create_documents_df,
    make_edge_case_docs,
    read_table_rows,
    with_colliding_columns,
)
from tests.support import assert_same_rows, physical_plan, records

SPEC = Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text()
REFERENCE_TOKENIZER = Tokenizer.from_str(SPEC)
VOCABULARY = parse_vocabulary(SPEC)
ENCODER = Encoder(VOCABULARY)
DECODER = Decoder(VOCABULARY)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "'LL",
    "'",
    "a",
    "the",
    "0",
    "é",
    "\x1c",
    "\x85",
    "\u00a0",
]
FRAGMENTS = [*EDGE_CASE_FRAGMENTS, *"stmdrvel!", "'re", "'ve", "'l", "\u3000", "😀"]


def reference_token_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def naive_bpe_merge(word: bytes, merges: list[tuple[bytes, bytes]]) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(tokens)) if p in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*EDGE_CASE_FRAGMENTS, *VOCABULARY.special])
        | st.text(max_size=8)
    )
)
def test_encode_matches_reference_tokenizer(fragments):
    text = "".join(fragments)
    assert ENCODER.encode([text]).to_pylist() == [reference_token_ids(text)]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from([*FRAGMENTS, *VOCABULARY.special])).map("".join))
)
def test_batch_encoding_respects_text_boundaries(texts):
    assert ENCODER.encode(texts).to_pylist() == [
        reference_token_ids(text) for text in texts
    ]


def test_unicode_character_classes_match_reference_tokenizer():
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    for start in range(0, len(code_points), 1000):
        text = "".join(
            f"{chr(code_point)}'s" for code_point in code_points[start : start + 1000]
        )
        assert ENCODER.encode([text]).to_pylist() == [reference_token_ids(text)]


@pytest.mark.parametrize("unit", ["a", "ab", "=", "0", " ", "漢", "ingtheer"])
def test_encodes_very_long_word(unit):
    assert ENCODER.encode([unit * 10_001]).to_pylist() == [
        reference_token_ids(unit * 10_001)
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(st.randoms(use_true_random=False), st.text("ab", max_size=40))
def test_backtracking_matches_naive_bpe_for_random_merges(rng, word):
    known_tokens, merges = [b"a", b"b"], []
    for _ in range(12):
        pair = rng.choice(known_tokens), rng.choice(known_tokens)
        if b"".join(pair) not in known_tokens:
            merges.append(pair)
            known_tokens.append(b"".join(pair))
    tokens = [*(bytes([byte]) for byte in range(256)), *known_tokens[2:]]
    encoder = Encoder(
        Vocabulary({token: i for i, token in enumerate(tokens)}, merges, {})
    )
    (ids,) = encoder.encode([word]).to_pylist()
    assert [tokens[i] for i in ids] == naive_bpe_merge(word.encode(), merges)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(90, 260) | st.integers(0, 50_300), max_size=12))
def test_decode_matches_reference_tokenizer(ids):
    actual = DECODER.decode(np.array(ids, np.int32), np.array([0, len(ids)]))
    assert actual == [REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)]


def test_query_matches_reference_tokenizer_without_shuffle(spark, sample_dir):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256((row["text"] or "").encode()).hexdigest(),
        }
        for row in read_table_rows(sample_dir)
        for ids in [reference_token_ids(row["text"])]
    ]
    result_df = bpe_round_trip(spark, sample_dir)
    assert "Exchange" not in physical_plan(result_df)
    assert_same_rows(result_df, expected)


def test_round_trip_handles_edge_cases_and_column_collisions(spark):
    docs_df = with_colliding_columns(
        create_documents_df(spark, make_edge_case_docs()), "token_ids", "decoded"
    )
    actual = records(decode(encode(docs_df, VOCABULARY), VOCABULARY))
    assert len(actual) == len(make_edge_case_docs())
    assert all(row["token_ids"] == reference_token_ids(row["text"]) for row in actual)
    assert all(row["decoded"] == (row["text"] or "") for row in actual)
    assert_colliding_columns_preserved(actual)


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([64, None, -1, 99_999, 65],)], "token_ids array<int>"
    )
    assert sorted(row.decoded for row in decode(ids_df, VOCABULARY).collect()) == [
        "",
        "ab",
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        parse_vocabulary(json.dumps(json.loads(SPEC) | {"normalizer": {"type": "NFC"}}))


def test_empty_input_returns_no_rows(spark):
    assert (
        decode(encode(create_documents_df(spark, []), VOCABULARY), VOCABULARY).collect()
        == []
    )
