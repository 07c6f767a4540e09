"""Tests for per-section token counts, checked against a brute-force reference."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tableproof.llm.plans.tokens import TOKENIZER_FILE, count_tokens_by_sentence
from tableproof.llm.tokens.attribution import (
    SENTENCE_PATTERN,
    BoundaryPolicy,
    concatenate_fields,
    count_tokens,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    create_documents_df,
    generate_text,
    read_stored_rows,
)
from tests.llm.vocabularies import (
    EDGE_CASE_TEXT_STRATEGY,
    NORMALISING_TOKENIZER_FILE,
    batch_tokenizer,
    encode_reference,
)
from tests.support import collect_by_key

SCHEMA = "text string, sections array<struct<name: string, start: int, end: int>>"


def brute_force_attribution(text, spans, policy):
    counts = [0] * len(spans)
    n_crossing = 0
    n_unattributed = 0
    for token_start, token_end in encode_reference(text).offsets:
        overlaps = {
            i: min(token_end, end) - max(token_start, start)
            for i, (start, end) in enumerate(spans)
        }
        overlapping = [i for i, overlap in overlaps.items() if overlap > 0]
        n_crossing = n_crossing + (len(overlapping) > 1)
        n_unattributed = n_unattributed + (not overlapping)
        if overlapping:
            section_by_policy = {"first": overlapping[0], "last": overlapping[-1]}
            counts[
                section_by_policy.get(policy.value, max(overlapping, key=overlaps.get))
            ] += 1
    return counts, n_crossing, n_unattributed


def outcome(row):
    return (
        [section.n_tokens for section in row.section_tokens],
        row.n_crossing,
        row.n_unattributed,
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, NORMALISING_TOKENIZER_FILE])
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), max_size=4))
def test_batch_token_ids_and_offsets_match_reference(name, texts):
    batch = pa.array(texts, pa.string())
    ids, starts, ends, offsets, _ = batch_tokenizer(name).encode_placed(batch)
    assert batch_tokenizer(name).encode(batch)[0].tolist() == ids.tolist()
    for i, text in enumerate(texts):
        token_slice = slice(offsets[i], offsets[i + 1])
        char_offset = len("".join(texts[:i]))
        expected = encode_reference(text, name)
        assert ids[token_slice].tolist() == expected.ids
        assert (
            list(
                zip(starts[token_slice] - char_offset, ends[token_slice] - char_offset)
            )
            == expected.offsets
        )


@pytest.mark.parametrize("crossing", BoundaryPolicy)
def test_boundary_policies_handle_mid_token_boundaries_and_gaps(table, crossing):
    rng, spans_by_text = random.Random(1), {}
    for text in [
        EDGE_CASE_TEXTS[5],
        EDGE_CASE_TEXTS[6],
        *(f"information {generate_text(seed, 8)}" for seed in range(30)),
    ]:
        boundaries = sorted(rng.sample(range(len(text) + 1), 15))
        spans_by_text[text] = [
            span for span in zip(boundaries, boundaries[1:]) if rng.random() < 0.8
        ]
    rows = [
        (text, [("s", *span) for span in reversed(spans)])
        for text, spans in spans_by_text.items()
    ]
    counts_df = count_tokens(
        table(SCHEMA, *rows), batch_tokenizer(), col("sections"), crossing
    )
    for row in counts_df.collect():
        assert outcome(row) == brute_force_attribution(
            row.text, spans_by_text[row.text], crossing
        )


def test_handles_null_overlapping_and_out_of_bounds_sections(table):
    invalid_sections = [
        ("late", 4, 99),
        ("early", -5, 7),
        None,
        ("open", 3, None),
        ("reversed", 13, 2),
    ]
    df = table(
        SCHEMA,
        ("one two three", invalid_sections),
        ("four five", None),
        (None, [("s", 0, 5)]),
    )
    rows_by_text = collect_by_key(
        count_tokens(df.coalesce(1), batch_tokenizer(), col("sections")), "text"
    )
    assert list(map(tuple, rows_by_text["one two three"].section_tokens)) == [
        ("early", 0, 7, 2),
        (None, 7, 7, 0),
        ("open", 7, 7, 0),
        ("late", 7, 13, 1),
        ("reversed", 13, 13, 0),
    ]
    assert outcome(rows_by_text["four five"]) == ([], 0, 2) and outcome(
        rows_by_text[None]
    ) == ([0], 0, 0)


def test_fields_are_tokenized_after_concatenation(table):
    fields_df = table(
        "a string, b string, `c.d` string", ("The infor", None, "mation age")
    )
    concatenated_df = concatenate_fields(fields_df, fields_df.columns, separator="")
    (row,) = count_tokens(concatenated_df, batch_tokenizer(), col("sections")).collect()
    assert [section.name for section in row.section_tokens] == fields_df.columns
    assert row.n_tokens == 3 and outcome(row) == ([2, 0, 1], 1, 0)


def test_sentence_token_counts_handle_edge_cases(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "One. Two!\n\nThree")] * 2]
    counts_df = count_tokens(
        create_documents_df(spark, rows), batch_tokenizer(), SENTENCE_PATTERN
    )
    actual = collect_and_check_passthrough(counts_df)
    assert len(actual) == len(rows)
    for row in actual:
        spans = [match.span() for match in SENTENCE_PATTERN.finditer(row.text or "")]
        assert outcome(row) == brute_force_attribution(
            row.text, spans, BoundaryPolicy.LARGEST_OVERLAP
        )
    assert (
        count_tokens(
            create_documents_df(spark, []), batch_tokenizer(), SENTENCE_PATTERN
        ).collect()
        == []
    )


def test_sentence_counts_sum_to_total_for_sample_documents(spark, sample_folder):
    rows_by_id = collect_by_key(
        count_tokens_by_sentence(spark, sample_folder), "doc_id"
    )
    for doc_id, text in read_stored_rows(sample_folder, "documents", "doc_id", "text"):
        row = rows_by_id.pop(doc_id)
        assert row.n_tokens == len(encode_reference(text)) == sum(outcome(row)[0])
    assert not rows_by_id
