"""Exact substring deduplication: remove long substrings that occur more than once in a corpus.

Building a single suffix array for the whole corpus would be a sequential job (Lee et al.,
"Deduplicating training data makes language models better", ACL 2022). Instead, Spark shards the
corpus so that identical windows are always co-located, and builds one suffix array per shard:

1. Compute an anchor for each window from its bytes alone, and count anchors across the corpus.
   A window whose anchor occurs only once cannot be a duplicate.
2. Assign each remaining anchor a partition key (the `home` column) that identifies its region
   in the first text containing it. Similar texts therefore route whole passages to the same
   partition, and identical passages are sent only once.
3. Pack the key groups into shards and sort each shard's suffixes. Only this step decides what
   is a duplicate, so hashing affects how much data is sorted but never the result.

Skew is handled at two levels. An anchor shared by many texts gets its own partition key, and a
key that still has too many distinct passages is repartitioned by full-window hashes.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id, when

from tableproof.functions.expressions import alias_columns
from tableproof.llm.repeats.anchors import ANCHOR_RANGES_TYPE, find_anchor_ranges
from tableproof.llm.repeats.external import SpillWorkspace
from tableproof.llm.repeats.shards import split_into_passages, find_repeats_in_shards
from tableproof.llm.support.frames import (
    Columns,
    add_columns,
    content_digest,
    join_by_text_digest,
    map_partitions,
    map_sorted_partitions,
    text_bytes,
)
from tableproof.llm.support.spans import SPANS_TYPE, Span, merged, slices_outside_spans
from tableproof.llm.support.storage import (
    CheckpointStore,
    checkpoint_result,
    working_steps,
)
from tableproof.operators.joins import lookup_join

_REGION_BYTES = 4096


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and memory settings. These do not affect the result."""

    shard_bytes: int = 2 << 20
    # Per-task memory budget for sorting. Shards that exceed it spill to disk.
    memory_bytes: int = 256 << 20
    # Skew thresholds: the maximum ranges per anchor before it gets its own partition key, and
    # the maximum passages per key before they are repartitioned.
    crowded_anchor: int = 256
    crowded_home: int = 2048


def remove_repeated_substrings(
    documents: DataFrame,
    length: int = 200,
    text: str = "text",
    whole_characters: bool = True,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Add `repeated_spans` (UTF-8 byte offsets) and `kept` (the bytes outside those spans).

    A byte is removed if it belongs to a substring of `length` bytes that also occurs at another
    position, in the same document or a different one. All occurrences are removed, including
    overlapping ones, and matches never cross document boundaries. With `whole_characters`, spans
    are expanded to character boundaries so that `kept` is valid UTF-8.

    Null text is treated as empty, and text shorter than `length` is left unchanged. Rows are
    compared by text only, so IDs may be null or non-unique. A duplicate row counts as another
    occurrence.
    """
    if length < 2:
        raise ValueError(f"a repeat is at least two bytes long, not {length}")
    content = text_bytes(text)
    texts_df = documents.select(
        *alias_columns(digest=content_digest(content), text=content, copies="1L")
    )
    with working_steps(documents.sparkSession) as checkpoints:
        finder = _RepeatedSpanFinder(length, sharding, checkpoints)
        spans_df = checkpoint_result(finder.spans(texts_df, spacing=length // 2))
    annotated_df = join_by_text_digest(
        documents, text, spans_df.toDF("digest", "repeated_spans")
    )
    deduplicated_df = add_columns(
        annotated_df,
        [when(col("repeated_spans").isNotNull(), content), "repeated_spans"],
        lambda texts, spans: _remove_spans(texts, spans, whole_characters),
        f"repeated_spans {SPANS_TYPE}, kept binary",
    )
    return deduplicated_df.withColumn("kept", coalesce("kept", content))


@dataclass(frozen=True)
class _RepeatedSpanFinder:
    length: int
    sharding: ShardingConfig
    steps: CheckpointStore

    def spans(self, texts_df: DataFrame, spacing: int) -> DataFrame:
        """Return the unmerged `spans` of each text that contains repeats.

        Expects the columns `digest`, `text` and `copies`.
        """
        occurrences_df = self.steps.store(
            self._passages(texts_df, self._homes(texts_df, spacing))
        )
        passages_df = occurrences_df.groupBy("digest").agg(
            *alias_columns(home="first(home)", text="first(text)", copies="sum(copies)")
        )
        spans_df = self.steps.store(
            self._spans_of_passages(passages_df, may_split=spacing > 1)
        )
        shifted_spans_expr = "transform(spans, s -> struct(s.start + offset AS start, s.end + offset AS end))"
        return (
            lookup_join(
                occurrences_df.select("digest", "owner", "offset"),
                spans_df,
                "digest",
                "inner",
            )
            .groupBy(*alias_columns(digest="owner"))
            .agg(*alias_columns(spans=f"flatten(collect_list({shifted_spans_expr}))"))
        )

    def _homes(self, texts_df: DataFrame, spacing: int) -> DataFrame:
        """Assign a partition key (`home`) to each anchor range that may contain a repeat.

        Returns each distinct candidate text's `digest`, `copies` and ranges (`stretches`).
        """
        length = self.length
        anchored_df = add_columns(
            texts_df,
            ["text"],
            lambda texts: [find_anchor_ranges(texts, length, spacing)],
            f"stretches {ANCHOR_RANGES_TYPE}",
        )
        distinct_df = self.steps.store(
            anchored_df.groupBy("digest")
            .agg(*alias_columns(copies="sum(copies)", stretches="first(stretches)"))
            .withColumn("number", monotonically_increasing_id())
        )
        ranges_df = distinct_df.selectExpr(
            "number", "inline(stretches)", "copies > 1 AS copied"
        )
        partition_key_expr = (
            f"min_by(xxhash64(number, start div {_REGION_BYTES}), number)"
        )
        if spacing > 1:
            partition_key_expr = f"if(count(*) > {self.sharding.crowded_anchor}, anchor, {partition_key_expr})"
        anchors_df = ranges_df.groupBy("anchor").agg(
            *alias_columns(
                home=partition_key_expr,
                recurs="count(*) > 1 OR bool_or(copied OR periodic)",
            )
        )
        repeated_anchors_df = self.steps.store(
            anchors_df.filter("recurs").drop("recurs")
        )
        candidates_df = (
            lookup_join(
                ranges_df.drop("copied", "periodic"),
                repeated_anchors_df,
                "anchor",
                "inner",
            )
            .groupBy("number")
            .agg(
                *alias_columns(
                    stretches="sort_array(collect_list(struct(start, stop, home)))"
                )
            )
        )
        return self.steps.store(
            candidates_df.join(distinct_df.drop("stretches"), "number").drop("number")
        )

    def _passages(self, texts_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
        """Extract passages with their `digest`, `home` and `offset` in the source text (`owner`)."""
        length = self.length
        candidates_df = (
            texts_df.select("digest", "text")
            .dropDuplicates(["digest"])
            .join(ranges_df, "digest")
        )
        passages_df = map_partitions(
            candidates_df.select("text", "stretches", "digest", "copies"),
            lambda batches: split_into_passages(
                batches, length, _REGION_BYTES + length
            ),
            "owner binary, copies bigint, offset int, home bigint, text binary",
        )
        return passages_df.withColumn("digest", content_digest(col("text")))

    def _spans_of_passages(self, passages_df: DataFrame, may_split: bool) -> DataFrame:
        if not may_split:
            return self._sorted_spans(passages_df)
        hot_key_counts_df = (
            passages_df.groupBy("home")
            .count()
            .filter(f"count > {self.sharding.crowded_home}")
        )
        hot_keys_df = self.steps.store(hot_key_counts_df.select("home"))
        if hot_keys_df.isEmpty():
            return self._sorted_spans(passages_df)
        skewed_df = self.steps.store(
            lookup_join(passages_df, hot_keys_df, "home", "left_semi").drop("home")
        )
        non_skewed_spans_df = self._sorted_spans(
            lookup_join(passages_df, hot_keys_df, "home", "left_anti")
        )
        return non_skewed_spans_df.unionByName(self.spans(skewed_df, spacing=1))

    def _sorted_spans(self, passages_df: DataFrame) -> DataFrame:
        length = self.length
        shard_bytes = self.sharding.shard_bytes
        workspace = SpillWorkspace(self.steps.folder, self.sharding.memory_bytes)
        spans_df = map_sorted_partitions(
            passages_df.select("home", "digest", "text", "copies"),
            ["home"],
            lambda batches: find_repeats_in_shards(
                batches, length, shard_bytes, workspace
            ),
            "digest binary, start int, end int",
        )
        return spans_df.groupBy("digest").agg(
            *alias_columns(spans="collect_list(struct(start, end))")
        )


def _remove_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> Columns:
    """Return each text's merged spans and remaining bytes.

    Texts without spans are passed in as null and remain null.
    """
    rows = []
    for text, raw_spans in zip(texts.to_pylist(), spans.to_pylist()):
        merged_spans = merged((span["start"], span["end"]) for span in raw_spans or ())
        if whole_characters:
            merged_spans = merged(
                _expand_to_char_boundaries(text, *bounds) for bounds in merged_spans
            )
        rows.append(
            (
                merged_spans,
                (
                    b"".join(slices_outside_spans(text, merged_spans))
                    if merged_spans
                    else None
                ),
            )
        )
    return list(zip(*rows))


def _expand_to_char_boundaries(text: bytes, start: int, end: int) -> Span:
    while start > 0 and text[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(text) and text[end] & 0xC0 == 0x80:
        end += 1
    return start, end
