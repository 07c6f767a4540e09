"""Flag and remove document passages that overlap with a benchmark."""

from collections.abc import Iterable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tableproof.functions.expressions import alias_columns, quoted
from tableproof.llm.decontamination.matching import (
    MatchResult,
    ItemMatcher,
    MatchThresholds,
    split_normalised_words,
)
from tableproof.llm.support.frames import (
    Columns,
    add_columns,
    content_digest,
    join_by_text_digest,
    text_bytes,
)
from tableproof.llm.support.spans import SPANS_TYPE, merged, slices_outside_spans
from tableproof.llm.support.storage import checkpoint_result
from tableproof.llm.support.words import WordBatch
from tableproof.operators.frames import union_all

_RESULT_SCHEMA = f"""
    n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>,
    leaked_spans {SPANS_TYPE}, clean_text string
"""
# Aggregations that combine match results across benchmark shards.
_MATCH_AGGREGATIONS = {
    "longest_match": "max(longest_match)",
    "item_ids": "flatten(collect_list(item_ids))",
    "leaked_spans": "flatten(collect_list(leaked_spans))",
}


def decontaminate(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Add benchmark overlap details and decontaminated text to each document.

    Matching ignores ASCII case and punctuation. A word is a hit if it is part of a word sequence
    that also occurs in a single benchmark item and meets the `thresholds`. The added columns are
    `n_words`, `n_hit`, `longest_match` (in words, among matches ending in a hit), `item_ids`
    (sorted strings), `leaked_spans` (byte offsets) and `clean_text`.

    Null text yields zero words and an empty `clean_text`. Items with no words never match. Items
    with the same ID count as one; matches for a null ID are removed but not listed in `item_ids`.
    Duplicate documents are kept and get identical results.

    The benchmark is broadcast in shards of about `shard_bytes`, each needing roughly 100 times
    that much memory per task; documents are not shuffled. A larger benchmark gives the same
    result but requires one document scan per shard, plus one join with the combined matches.
    """
    items_df = benchmark_df.select(
        *alias_columns(
            item_id=f"string({quoted(item_id_column)})",
            text=text_bytes(item_text_column),
        )
    ).distinct()
    (total_bytes,) = items_df.selectExpr(
        "sum(length(text) + coalesce(octet_length(item_id), 0))"
    ).first()
    num_shards = ceil((total_bytes or 1) / shard_bytes)

    def build_matcher(shard: int) -> ItemMatcher:
        shard_items = items_df.filter(
            f"pmod(xxhash64(item_id, text), {num_shards}) = {shard}"
        ).toArrow()
        return ItemMatcher(
            shard_items["item_id"].to_pylist(),
            shard_items["text"].combine_chunks(),
            thresholds,
        )

    if num_shards > 1:
        matches_df = _find_matches_by_digest(
            documents_df, text_column, map(build_matcher, range(1, num_shards))
        )
        documents_df = join_by_text_digest(documents_df, text_column, matches_df)
    documents_df = _scan(
        documents_df, text_column, build_matcher(0), continued=num_shards > 1
    )
    original_text_expr = f"coalesce(string({quoted(text_column)}), '')"
    return documents_df.withColumn(
        "clean_text", expr(f"coalesce(clean_text, {original_text_expr})")
    )


def _find_matches_by_digest(
    documents_df: DataFrame, text_column: str, matchers: Iterable[ItemMatcher]
) -> DataFrame:
    """Aggregate matches across shards by text `digest`, loading one shard at a time."""
    texts_df = documents_df.select(*alias_columns(text=quoted(text_column)))
    shard_results = []
    for matcher in matchers:
        matches_df = _scan(texts_df, "text", matcher, continued=False).filter(
            "n_hit > 0"
        )
        keyed_df = matches_df.select(
            *alias_columns(digest=content_digest(text_bytes("text"))),
            *_MATCH_AGGREGATIONS,
        )
        shard_results.append(checkpoint_result(keyed_df.distinct()))
    return checkpoint_result(
        union_all(shard_results)
        .groupBy("digest")
        .agg(*alias_columns(**_MATCH_AGGREGATIONS))
    )


def _scan(
    documents_df: DataFrame, text_column: str, matcher: ItemMatcher, continued: bool
) -> DataFrame:
    """Scan the documents once and add the match columns. `clean_text` is null if unchanged."""
    broadcast_matcher = documents_df.sparkSession.sparkContext.broadcast(matcher)

    def scan_batch(texts: pa.Array, *previous_matches: pa.Array) -> Columns:
        words = split_normalised_words(texts)
        results = broadcast_matcher.value.find(words)
        if previous_matches:
            _merge_previous_matches(results, words, *previous_matches)
        return _build_result_columns(texts, words, results)

    previous_columns = _MATCH_AGGREGATIONS if continued else ()
    return add_columns(
        documents_df,
        [text_bytes(text_column), *previous_columns],
        scan_batch,
        _RESULT_SCHEMA,
    )


def _merge_previous_matches(
    results: dict[int, MatchResult],
    words: WordBatch,
    longest_matches: pa.Array,
    item_ids: pa.Array,
    spans: pa.Array,
) -> None:
    for doc_index in np.flatnonzero(longest_matches.fill_null(0).to_numpy()).tolist():
        result = results.setdefault(doc_index, MatchResult())
        result.longest = max(result.longest, longest_matches[doc_index].as_py())
        result.item_sets.add(frozenset(item_ids[doc_index].as_py()))
        byte_offsets = words.text_starts[doc_index] + np.column_stack(
            spans[doc_index].values.flatten()
        )
        result.spans += map(tuple, np.searchsorted(words.starts, byte_offsets).tolist())


def _build_result_columns(
    texts: pa.Array, words: WordBatch, results: dict[int, MatchResult]
) -> Columns:
    rows = [(0, 0, [], [], None)] * len(texts)
    for doc_index, result in results.items():
        word_spans, text_offset = merged(result.spans), words.text_starts[doc_index]
        byte_spans = [
            (words.starts[start] - text_offset, words.ends[end - 1] - text_offset)
            for start, end in word_spans
        ]
        rows[doc_index] = (
            sum(end - start for start, end in word_spans),
            result.longest,
            sorted(frozenset().union(*result.item_sets)),
            byte_spans,
            b"".join(
                slices_outside_spans(texts[doc_index].as_py(), byte_spans)
            ).decode(),
        )
    return [np.diff(words.offsets), *zip(*rows)]
