"""Encode a corpus with byte-level BPE and decode token ids.

Merges are applied to the distinct words of the corpus rather than to each document. Spark counts
word frequencies, tasks encode the most common words, and the resulting bounded lookup table is
broadcast. Only rare words are encoded on demand, batch by batch, by the tasks that read them.
"""

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from tableproof.functions.expressions import alias_columns, quoted
from tableproof.llm.support.arrays import python_values
from tableproof.llm.support.frames import (
    Columns,
    add_columns,
    iter_batch_slices,
    map_partitions,
    text_bytes,
)
from tableproof.llm.support.storage import working_steps
from tableproof.llm.support.words import MAX_CACHED_WORD_LENGTH
from tableproof.llm.tokens.merges import RankedVocabulary
from tableproof.llm.tokens.pieces import pretokenize
from tableproof.operators.joins import shuffle_partitions

_BLOCK_BYTES = 2 << 20
_WORD_COUNT_BATCH_BYTES = 8 << 20


def encode_texts(
    documents: DataFrame,
    vocabulary: RankedVocabulary,
    text_col: str = "text",
    decode: bool = False,
    common_words: int = 300_000,
) -> DataFrame:
    """Add a `token_ids` column that matches the output of `tiktoken`'s `encode_ordinary`.

    Null or empty texts produce no tokens, and duplicate rows are each encoded. Only word counts
    are shuffled. At most `common_words` words are broadcast; this limit never affects the ids.
    For round-trip checks, set `decode` to add the output of `decode_tokens` in the same task.
    """
    texts = documents.select(*alias_columns(text=text_bytes(text_col)))
    lookup = _encode_common_words(texts, vocabulary, common_words)
    vocab_bc = texts.sparkSession.sparkContext.broadcast(
        RankedVocabulary(vocabulary.ranks, lookup)
    )

    def encode_batch(text_batch: pa.Array) -> Columns:
        ids = vocab_bc.value.encode(text_batch)
        return [ids, vocab_bc.value.decode(ids)] if decode else [ids]

    schema = "token_ids array<int>" + (", decoded binary" if decode else "")
    return add_columns(
        documents, [text_bytes(text_col)], encode_batch, schema, _BLOCK_BYTES
    )


def decode_tokens(
    sequences: DataFrame, vocabulary: RankedVocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` column, which is binary because a truncated sequence may end mid-character.

    Null sequences decode to empty bytes. Null or out-of-vocabulary ids decode to U+FFFD.
    """
    vocab_bc = sequences.sparkSession.sparkContext.broadcast(
        RankedVocabulary(vocabulary.ranks)
    )
    return add_columns(
        sequences,
        [quoted(token_ids_col)],
        lambda ids: [vocab_bc.value.decode(ids)],
        "decoded binary",
    )


def _encode_common_words(
    texts: DataFrame, vocabulary: RankedVocabulary, max_words: int
) -> pa.Table:
    """Return a (`word`, `ids`) lookup table for the most frequent words.

    Uses the lowest frequency cutoff that selects at most `max_words` words.
    """
    spark = texts.sparkSession
    vocab_bc = spark.sparkContext.broadcast(RankedVocabulary(vocabulary.ranks))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for (text_batch,) in iter_batch_slices(batches, _WORD_COUNT_BATCH_BYTES):
            pieces, _ = pretokenize(text_batch)
            yield pieces.value_counts().flatten()

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for (words,) in iter_batch_slices(batches):
            yield words, vocab_bc.value.encode_pieces(python_values(words))

    with working_steps(spark) as checkpoints:
        word_counts = checkpoints.store(
            map_partitions(texts, count_words, "word binary, uses bigint")
            .filter(f"length(word) <= {MAX_CACHED_WORD_LENGTH}")
            .groupBy("word")
            .agg(*alias_columns(uses="sum(uses)"))
            .filter("uses > 1")
        )
        histogram = (
            word_counts.groupBy("uses")
            .count()
            .orderBy("uses", ascending=False)
            .take(max_words + 1)
        )
        running_totals = accumulate(n_words for _, n_words in histogram)
        cutoff = next(
            (
                freq
                for (freq, _), total in zip(histogram, running_totals)
                if total > max_words
            ),
            0,
        )
        common_words_df = word_counts.filter(f"uses > {cutoff}").select("word")
        repartitioned_df = common_words_df.repartition(
            shuffle_partitions(spark), "word"
        )
        return map_partitions(
            repartitioned_df, encode_words, "word binary, ids binary"
        ).toArrow()
