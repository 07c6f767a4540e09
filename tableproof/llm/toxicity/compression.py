"""Compare the compressed sizes of text windows under two zstandard dictionaries."""

from dataclasses import dataclass
from functools import cached_property
from operator import sub

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tableproof.llm.support.arrays import list_array, offsets_to_row_indices
from tableproof.llm.support.words import NOT_ALPHANUMERIC, WordCache, split_words

# Per-window savings are capped at this many bytes.
MAX_COMPRESSION_SAVING = 8

# Words are short and often share prefixes, so allow short matches and use a deep match search.
_ZSTD_SEARCH_PARAMS = {
    "strategy": zstandard.STRATEGY_BTLAZY2,
    "min_match": 4,
    "search_log": 8,
}
_ZSTD_TABLE_PARAMS = {"window_log": 17, "hash_log": 15, "chain_log": 15}
# zstandard stores very short inputs uncompressed. Padding ensures that every window is compressed
# and adds the same overhead under both dictionaries.
_PADDING_BYTES = bytes(24)


def split_into_windows(texts: pa.Array, width: int) -> tuple[pa.Array, np.ndarray]:
    """Return consecutive windows of `width` lowercase words and each text's window offset."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    if width == 1:
        return words.values, words.offsets
    positions = (
        np.arange(len(words.values))
        - words.offsets[offsets_to_row_indices(words.offsets)]
    )
    window_starts = np.flatnonzero(positions % width == 0)
    grouped = list_array(words.values, np.append(window_starts, len(positions)))
    windows = pc.binary_join(grouped, pa.scalar(b" ", pa.large_binary()))
    return windows, np.searchsorted(window_starts, words.offsets)


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the raw samples if there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=48, d=6, f=18).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[-size:].rjust(8)


@dataclass(frozen=True)
class CompressionDictionaries:
    """The toxic and non-toxic dictionaries, and the window size they were trained with."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    def count_savings(self, texts: pa.Array) -> np.ndarray:
        """Return a cumulative histogram of compression savings for each text.

        Column 0 counts all windows. Column `n` counts those that compress at least `n` bytes
        smaller with the `toxic` dictionary than with the `ordinary` one.
        """
        windows, offsets = split_into_windows(texts, self.window_words)
        savings = (
            self._savings.values_of(windows).to_numpy().clip(0, MAX_COMPRESSION_SAVING)
        )
        n_bins = MAX_COMPRESSION_SAVING + 1
        histogram = np.bincount(
            offsets_to_row_indices(offsets) * n_bins + savings,
            minlength=len(texts) * n_bins,
        )
        return histogram.reshape(-1, n_bins)[:, ::-1].cumsum(axis=1)[:, ::-1]

    @cached_property
    def _savings(self) -> WordCache:
        ordinary = _build_compressor(self.ordinary)
        toxic = _build_compressor(self.toxic)

        def compute_savings(windows: list[bytes]) -> map:
            padded = [b" %b %b" % (window, _PADDING_BYTES) for window in windows]
            return map(
                sub,
                *(
                    map(len, map(compressor.compress, padded))
                    for compressor in (ordinary, toxic)
                )
            )

        return WordCache(compute_savings, pa.int64())


def _build_compressor(dictionary_data: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        **_ZSTD_SEARCH_PARAMS, **_ZSTD_TABLE_PARAMS, write_dict_id=False
    )
    dictionary = zstandard.ZstdCompressionDict(dictionary_data)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
