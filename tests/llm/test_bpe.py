"""Tests for byte-pair encoding (BPE), using `tiktoken` comparisons and round trips."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableproof.llm.plans.tokens import encode_and_decode_documents
from tableproof.llm.tokens.bpe import decode_tokens, encode_texts
from tableproof.llm.tokens.merges import RankedVocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    create_documents_df,
    read_stored_rows,
)
from tests.llm.vocabularies import EDGE_CASE_TEXT_STRATEGY, library_encoder, vocabulary
from tests.support import assert_same_rows, get_executed_plan


@settings(max_examples=300)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), max_size=4))
def test_encoding_matches_tiktoken_and_round_trips(texts):
    ids = vocabulary().encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(
        map(library_encoder(vocabulary()).encode_ordinary, texts)
    )
    assert vocabulary().decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_across_unicode_versions():
    code_points = [
        code for code in range(0, 0x34000, 23) if not 0xD800 <= code < 0xE000
    ]
    text = "".join(f"{chr(code)}'s" for code in code_points)
    (ids,) = vocabulary().encode(pa.array([text])).to_pylist()
    assert ids == library_encoder(vocabulary()).encode_ordinary(text)


@pytest.mark.parametrize("seed", range(20))
def test_handles_arbitrary_rank_order_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    vocab = RankedVocabulary({token: rank for rank, token in enumerate(tokens)})
    words = ["".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(300)]
    expected = list(map(library_encoder(vocab).encode_ordinary, words))
    assert vocab.encode(pa.array(words)).to_pylist() == expected


@pytest.mark.parametrize("common_words", [0, 5, 1000])
def test_edge_case_rows_round_trip(spark, common_words):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "twice")] * 2]
    encoded_df = encode_texts(
        create_documents_df(spark, rows), vocabulary(), common_words=common_words
    )
    actual = collect_and_check_passthrough(decode_tokens(encoded_df, vocabulary()))
    assert len(actual) == len(rows)
    for row in actual:
        assert row.token_ids == library_encoder(vocabulary()).encode_ordinary(
            row.text or ""
        )
        assert bytes(row.decoded).decode() == (row.text or "")
    assert encode_texts(create_documents_df(spark, []), vocabulary()).collect() == []


def test_invalid_utf8_is_encoded_as_replacement_character(table):
    # The text is intentionally invalid UTF-8.
    invalid_df = table("text binary", b"a\xffb").selectExpr("string(text) AS text")
    (row,) = encode_texts(invalid_df, vocabulary(), decode=True).drop("text").collect()
    assert row == (
        library_encoder(vocabulary()).encode_ordinary("a\ufffdb"),
        "a\ufffdb".encode(),
    )


def test_decoding_handles_null_and_unknown_ids(table):
    known_id = vocabulary().ranks[b"a"]
    sequences_df = table(
        "token_ids array<bigint>", None, [], [known_id, None, -1, 10**12, known_id]
    )
    decoded_df = decode_tokens(sequences_df, vocabulary())
    assert [bytes(row.decoded).decode() for row in decoded_df.collect()] == [
        "",
        "",
        "a���a",
    ]
    assert "Exchange" not in get_executed_plan(decoded_df)


def test_sample_documents_match_tiktoken_and_round_trip(spark, sample_folder):
    expected = []
    for doc_id, text in read_stored_rows(sample_folder, "documents", "doc_id", "text"):
        ids = library_encoder(vocabulary()).encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(
        encode_and_decode_documents(spark, sample_folder).collect(), expected
    )
