"""Tests for benchmark decontamination, checked against brute-force n-gram matching."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tableproof.llm.decontamination.automaton import SuffixAutomaton
from tableproof.llm.decontamination.matching import MatchThresholds
from tableproof.llm.decontamination.removal import decontaminate
from tableproof.llm.plans.filtering import BENCHMARK_LEAKS_SQL, find_benchmark_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    create_documents_df,
)
from tests.support import assert_same_rows, get_executed_plan, collect_by_key, query

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_decontamination(text, items, thresholds):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        ngram_size = thresholds.width(len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for i in range(len(words) - ngram_size + 1 if item_words else 0):
            if tuple(words[i : i + ngram_size]) in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    clean_words = tuple(
        word for i, word in enumerate(words) if i not in matched_positions
    )
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
        clean_words,
    )


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_suffix_automaton_finds_longest_match_at_each_position(items, text):
    matches = SuffixAutomaton(item.encode() for item in items).longest_matches(
        text.encode()
    )
    for end, (_, length) in enumerate(matches, 1):
        match_lengths = [
            n for n in range(end + 1) for item in items if text[end - n : end] in item
        ]
        assert length == max(match_lengths, default=0)


def test_match_requires_ten_words_or_entire_short_item(spark, table):
    items_df = table(
        ITEMS_SCHEMA,
        (2, "a b c d e f g h i j k l"),
        (10, "Ünï two?"),
        (11, "j k l m n o"),
    )
    texts = [
        "Keep: A-b, c d e f g h i J k. End",
        "a b c d e f g h i",
        "Ünï (TWO) c d e f g h i j k l",
    ]
    result_df = decontaminate(
        create_documents_df(spark, enumerate(texts)).coalesce(1), items_df
    )
    rows_by_id = collect_by_key(result_df, "doc_id")
    assert [rows_by_id[0][name] for name in ("n_words", "n_hit", "longest_match")] == [
        13,
        11,
        11,
    ]
    assert (rows_by_id[0].clean_text, rows_by_id[0].leaked_spans) == (
        "Keep: . End",
        [(6, 28)],
    )
    assert (rows_by_id[1].n_hit, rows_by_id[1].clean_text) == (0, texts[1])
    assert (rows_by_id[2].item_ids, rows_by_id[2].clean_text) == (["10", "2"], "")
    assert "Exchange" not in get_executed_plan(
        decontaminate(table("text string", "a"), items_df)
    )


@pytest.mark.parametrize(
    ("limits", "shard_bytes"),
    [(MatchThresholds(), 1 << 20), (MatchThresholds(7, Fraction(2, 3)), 250)],
)
def test_overlapping_items_and_edge_cases_with_one_or_many_shards(
    spark, table, limits, shard_bytes
):
    def generate_phrase(num_words):
        return " ".join(rng.choices(["A", "b,", "é"], k=num_words))

    rng = random.Random(1)
    items = [(n % 20, generate_phrase(rng.randint(5, 16))) for n in range(25)]
    items += [
        (30, None),
        (31, "..."),
        (None, "word"),
        (32, "again the same"),
        (33, items[0][1]),
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(generate_phrase(80) for _ in range(40))]),
        *[(None, items[0][1])] * 2,
    ]
    result_df = decontaminate(
        create_documents_df(spark, rows),
        table(ITEMS_SCHEMA, *items, items[1]),
        limits,
        shard_bytes=shard_bytes,
    )
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            tuple(row.item_ids),
            tuple(tokenize_words(row.clean_text)),
        )
        for row in collect_and_check_passthrough(result_df)
    ) == Counter(
        (doc_id, *brute_force_decontamination(text, items, limits))
        for doc_id, text in rows
    )


def test_handles_empty_tables(spark, table):
    (row,) = decontaminate(
        create_documents_df(spark, [(1, "some text")]), table(ITEMS_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit, row.clean_text) == (2, 0, "some text")
    assert (
        decontaminate(
            create_documents_df(spark, []), table(ITEMS_SCHEMA, (1, "x"))
        ).collect()
        == []
    )


def test_sample_document_leaks_match_reference_sql(spark, sample_folder):
    actual = find_benchmark_leaks(spark, sample_folder).collect()
    assert any(row.contaminated for row in actual)
    assert_same_rows(actual, query(sample_folder, BENCHMARK_LEAKS_SQL))
