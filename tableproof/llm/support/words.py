"""Split batches of texts into lowercase words."""

from collections.abc import Callable, Iterable
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa

from tableproof.llm.support.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    python_values,
)

Value = TypeVar("Value")

# Both separator sets are ASCII-only, so multibyte characters are never split.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

MAX_CACHED_WORD_LENGTH = 48


class WordBatch(NamedTuple):
    """The words in a batch of texts, in order."""

    values: pa.Array
    # The words of text `i` are `values[offsets[i]:offsets[i + 1]]`.
    offsets: np.ndarray
    # The byte range of each word, and the start of each text, in the concatenated texts.
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> WordBatch:
    """Split texts into non-empty words on spaces and `separators`, lowercasing ASCII letters."""
    data, text_starts = flatten_bytes(texts)
    table = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalized = data.tobytes().translate(table)
    in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_starts] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    values = binary_array(
        normalized.translate(None, b" "), lengths_to_offsets(ends - starts)
    )
    return WordBatch(
        values, np.searchsorted(starts, text_starts), starts, ends, text_starts
    )


class WordCache(Generic[Value]):
    """A bounded cache that memoizes a computed value for each distinct word.

    On overflow, the newest entries are evicted until the cache is half full. This retains the
    preloaded `known` entries and the frequent words, which tend to be seen early.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], Iterable[Value]],
        value_type: pa.DataType,
        known: Iterable[tuple[bytes, Value]] = (),
        capacity: int = 600_000,
    ) -> None:
        self._compute = compute
        self._value_type = value_type
        self._known = dict(known)
        self._capacity = max(capacity, 2 * len(self._known))

    def values_of(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing all cache misses in a single call."""
        encoded = words.dictionary_encode()
        distinct_words = python_values(encoded.dictionary)
        values = list(map(self._known.get, distinct_words))
        miss_indices = [i for i, value in enumerate(values) if value is None]
        for i, value in zip(
            miss_indices, self._compute([distinct_words[i] for i in miss_indices])
        ):
            values[i] = value
            if len(distinct_words[i]) <= MAX_CACHED_WORD_LENGTH:
                self._known[distinct_words[i]] = value
        if len(self._known) > self._capacity:
            for _ in range(len(self._known) - self._capacity // 2):
                self._known.popitem()
        return pa.array(values, self._value_type).take(encoded.indices)
