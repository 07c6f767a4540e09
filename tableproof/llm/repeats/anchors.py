"""Content-based keys that group identical text windows regardless of their surrounding text.

A window's anchor is the minimum hash of its substrings of a fixed, shorter length (winnowing:
Schleimer, Wilkerson and Aiken, SIGMOD 2003). Identical windows always share an anchor, and
adjacent windows usually do, so a text splits into a few ranges of windows with one anchor each.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tableproof.llm.support.arrays import flatten_bytes, list_array

ANCHOR_RANGES_TYPE = (
    "array<struct<anchor: bigint, start: int, stop: int, periodic: boolean>>"
)

_HASH_BASE = 0x9E3779B97F4A7C15
# Number of windows hashed per chunk, sized to keep the working set in the CPU cache.
_CHUNK_SIZE = 1 << 15


def find_anchor_ranges(texts: pa.Array, length: int, spacing: int) -> pa.Array:
    """Return the ranges of window start offsets that share an anchor, for each text.

    Each window of `length` bytes selects its anchor from `spacing` substrings, so a range covers
    about `spacing / 2` windows. With `spacing=1`, the anchor is the hash of the whole window.
    Two identical windows fall either in separate ranges or in a single range that is flagged
    `periodic` because its anchor occurs more than once.
    """
    data, text_starts = flatten_bytes(texts)
    text_lengths = np.diff(text_starts)
    window_counts = np.maximum(text_lengths - length + 1, 0)
    run_lengths = np.column_stack([window_counts, text_lengths - window_counts]).ravel()
    valid_mask = np.repeat(np.tile([True, False], len(text_lengths)), run_lengths)
    chunks = [
        np.zeros((4, 0), np.int64),
        *_find_chunk_anchor_ranges(data, valid_mask, length, spacing),
    ]
    anchors, starts, stops, periodic = np.hstack(chunks)
    offsets = np.searchsorted(starts, text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(offsets))
    anchor_ranges = pa.StructArray.from_arrays(
        [anchors, starts - base_offsets, stops - base_offsets, periodic > 0],
        ["anchor", "start", "stop", "periodic"],
    )
    return list_array(anchor_ranges, offsets)


def _find_chunk_anchor_ranges(
    data: np.ndarray, valid_mask: np.ndarray, length: int, spacing: int
) -> Iterator[np.ndarray]:
    """Yield the anchor ranges of each chunk.

    Valid anchors are odd. Windows that cross a text boundary get anchor 0 and are filtered out.
    """
    for base in range(0, len(data) - length + 1, _CHUNK_SIZE):
        hashes = (
            _rolling_hashes(
                data[base : base + _CHUNK_SIZE + length - 1], length - spacing + 1
            )
            | 1
        )
        min_hashes = _sliding_minimum(hashes, spacing)
        min_hashes = min_hashes * valid_mask[base : base + len(min_hashes)]
        starts = np.append(0, np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1)
        stops = np.append(starts[1:], len(min_hashes))
        anchor_exits_window = hashes[: len(min_hashes)] == min_hashes
        anchor_exits_window[stops - 1] = False
        periodic = np.logical_or.reduceat(anchor_exits_window, starts)
        anchors = min_hashes[starts].view(np.int64)
        yield np.stack([anchors, base + starts, base + stops, periodic])[
            :, anchors != 0
        ]


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each substring. Collisions only add extra text to a shard."""
    powers, inverses = _hash_base_powers(1 << len(data).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[1 : len(data) + 1], out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:-width]) * inverses[
        : len(data) - width + 1
    ]


@lru_cache(maxsize=32)
def _hash_base_powers(count: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(count, x, np.uint64))
        for x in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
