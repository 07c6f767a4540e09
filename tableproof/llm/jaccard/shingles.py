"""Word shingling and prefix filtering for Jaccard similarity."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tableproof.functions.numbers import ceil_div
from tableproof.llm.support.arrays import python_values
from tableproof.llm.support.words import WHITESPACE, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Extend the minimal prefix by one shingle per this many in the set. Similar sets then share
# correspondingly more prefix shingles, unlike sets that only share a phrase by coincidence.
_EXTRA_PREFIX_LENGTH = 32


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts match if the Jaccard similarity of their shingle sets is at least the threshold."""

    words: int = 5
    threshold: Fraction = Fraction(3, 4)

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and a threshold above 0 and up to 1"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles.

        Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than the
        shingle length yields one shingle, and a text without words yields none.
        """
        words = split_words(texts, WHITESPACE)
        encoded = words.values.dictionary_encode()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, python_values(encoded.dictionary)), np.uint64
        )
        pad_positions = np.repeat(words.offsets[1:], self.words - 1)
        padded = np.insert(hashes[encoded.indices.to_numpy()], pad_positions, 0)
        shingles = np.zeros(len(padded) - self.words + 1, np.uint64)
        for offset in range(self.words):
            shingles = (shingles ^ (shingles >> 29)) * _HASH_MULTIPLIER + padded[
                offset : offset + len(shingles)
            ]
        n_words = np.diff(words.offsets)
        starts = words.offsets[:-1] + np.arange(len(texts)) * (self.words - 1)
        ends = starts + np.maximum(n_words - self.words + 1, n_words > 0)
        return [_sorted_unique(shingles[start:end]) for start, end in zip(starts, ends)]

    def links(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets meet the threshold, given their overlap and summed sizes."""
        threshold = self.threshold
        return (
            overlap * threshold.denominator
            >= (total_size - overlap) * threshold.numerator
        )

    def least_overlap(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the minimum overlap between a set of this size and any similar set."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def least_overlap_sql(self, size: str) -> str:
        """Return `least_overlap` as a SQL expression."""
        return ceil_div(
            f"{size} * {self.threshold.numerator}", self.threshold.denominator
        )

    def prefix_length(self, size: int) -> int:
        """Return the number of leading shingles to index, under any fixed ordering."""
        return min(
            size, size - self.least_overlap(size) + 1 + size // _EXTRA_PREFIX_LENGTH
        )

    def least_shared_prefix_sql(self, size: str) -> str:
        """Return SQL for the minimum prefix overlap between a set and any similar set."""
        return f"1 + {self.least_overlap_sql(size)} div {_EXTRA_PREFIX_LENGTH}"


class ShingleFrequencyOrder:
    """A total order of shingles by ascending frequency, estimated from hash bucket counts.

    The join is exact under any order. This one keeps boilerplate out of the prefixes.
    """

    BITS = 20
    _SHIFT = np.uint64(64 - BITS)

    def __init__(self, counts: np.ndarray) -> None:
        self._ranks = np.empty(len(counts), np.uint32)
        self._ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts))

    @classmethod
    def counters(cls, shingles: np.ndarray) -> np.ndarray:
        """Return the counter index for each shingle."""
        return (shingles >> cls._SHIFT).view(np.int64)

    def first(self, shingles: np.ndarray, count: int) -> np.ndarray:
        """Return the `count` rarest shingles, with each one's counter index replaced by its rank."""
        ranks = self._ranks[self.counters(shingles)].astype(np.uint64) << self._SHIFT
        ordered = np.sort(ranks | (shingles & np.uint64((1 << int(self._SHIFT)) - 1)))
        return ordered[:count].view(np.int64)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    is_first = np.ones(len(ordered), bool)
    is_first[1:] = ordered[1:] != ordered[:-1]
    return ordered[is_first]
