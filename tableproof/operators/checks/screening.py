"""Screen large child tables for orphan keys using a compact filter of the parent keys."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import IntegralType

from tableproof.functions.expressions import alias_columns, quoted
from tableproof.sources.scratch import materialize

# Three keys per 64-bit word and six bits per key give a false positive rate of about 0.2%.
_KEYS_PER_WORD = 3
_BITS_PER_KEY = 6

# Missing bits are merged into at most this many words so that they can be broadcast.
_BLOOM_FILTER_WORDS = 1 << 18


@dataclass(frozen=True)
class KeyMembershipFilter:
    """A membership filter stored as a table of 64-bit words. Each key sets bits in one word.

    A key is definitely absent if any of its bits is unset. Integer keys use a sparse bitmap with
    one bit per key, so there are no false positives and never more words than keys, regardless
    of the key range. Keys of other types are hashed into a blocked Bloom filter.
    """

    words: DataFrame
    word_of_key: str
    bits_of_key: str

    @classmethod
    def of(cls, df: DataFrame, key: str) -> Self:
        """Build a filter from the non-null values of the `key` column."""
        keys_df = _keys(df, key)
        if isinstance(keys_df.schema["key"].dataType, IntegralType):
            word_expr = "shiftright(key, 6)"
            mask_expr = _bit_mask("key")
        else:
            word_expr = f"pmod(xxhash64(key), {keys_df.count() // _KEYS_PER_WORD + 1})"
            bit_positions = [
                f"shiftright(xxhash64(1, key), {6 * index})"
                for index in range(_BITS_PER_KEY)
            ]
            mask_expr = " | ".join(map(_bit_mask, bit_positions))
        words_df = keys_df.groupBy(*alias_columns(word=word_expr)).agg(
            *alias_columns(bits=f"bit_or({mask_expr})")
        )
        return cls(materialize(words_df), word_expr, mask_expr)

    def absent_keys(self, df: DataFrame, key: str) -> DataFrame:
        """Return the non-null keys definitely absent from the filter, each with its `row_count`.

        Keys are pre-aggregated into words before the shuffle. Rows are then counted only for
        the few keys that have a bit missing from the filter.
        """
        probes_df = _keys(df, key).select(
            "*", *alias_columns(word=self.word_of_key, own=self.bits_of_key)
        )
        combined_df = probes_df.drop("key").unionByName(
            self.words, allowMissingColumns=True
        )
        bit_diff_df = combined_df.groupBy("word").agg(
            *alias_columns(missing="bit_or(own) & ~coalesce(bit_or(bits), 0)")
        )
        missing_bits_df = materialize(bit_diff_df.filter("missing <> 0"))
        bucket_key = alias_columns(fold=f"pmod(word, {_BLOOM_FILTER_WORDS})")
        prefilter_df = missing_bits_df.groupBy(*bucket_key).agg(
            *alias_columns(suspect="bit_or(missing)")
        )
        return (
            probes_df.select("*", *bucket_key)
            .join(broadcast(prefilter_df), "fold")
            .filter("own & suspect <> 0")
            .groupBy("key", "word", "own")
            .agg(*alias_columns(row_count="count(*)"))
            .join(missing_bits_df, "word")
            .filter("own & missing <> 0")
            .select(*alias_columns(**{key: "key"}), "row_count")
        )


def _keys(df: DataFrame, key: str) -> DataFrame:
    """Select non-null keys, casting integers to bigint because their hashes depend on width."""
    is_integer = isinstance(df.schema[key].dataType, IntegralType)
    key_expr = f"bigint({quoted(key)})" if is_integer else quoted(key)
    return df.select(*alias_columns(key=key_expr)).filter("key IS NOT NULL")


def _bit_mask(position: str) -> str:
    return f"shiftleft(1L, int({position} & 63))"
