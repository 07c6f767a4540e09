"""Split texts into passages and find repeated substrings within each shard of passages."""

from array import array
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from tableproof.llm.repeats.external import (
    ExternalPriorityQueue,
    PagedArray,
    SpillWorkspace,
)
from tableproof.llm.repeats.suffix_sort import sort_suffixes
from tableproof.llm.support.arrays import (
    lengths_to_offsets,
    iter_python_rows,
    python_values,
    offsets_to_row_indices,
)
from tableproof.llm.support.frames import Columns, iter_batch_slices

# This byte never occurs in UTF-8, so a window inside a passage cannot match one that crosses a
# passage boundary.
_SEPARATOR = b"\xff"


def split_into_passages(
    batches: Iterator[pa.RecordBatch], length: int, max_windows: int
) -> Iterator[Columns]:
    """Extract the passages for each partition key from `(text, stretches, digest, copies)` rows.

    Adjacent anchor ranges with the same partition key (`home`) are merged into passages of up to
    `max_windows` windows. Yields `digest`, `copies`, `offset`, `home` and the passage bytes.
    """
    for texts, anchor_ranges, digests, copies in iter_batch_slices(batches):
        starts, stops, keys = (
            field.to_numpy() for field in anchor_ranges.flatten().flatten()
        )
        rows = offsets_to_row_indices(
            lengths_to_offsets(anchor_ranges.value_lengths().to_numpy())
        )
        can_merge = (
            (rows[1:] == rows[:-1])
            & (keys[1:] == keys[:-1])
            & (starts[1:] == stops[:-1])
        )
        is_first = np.append(True, ~can_merge)
        is_last = np.append(~can_merge, True)
        merged_ranges = np.column_stack(
            [rows[is_first], keys[is_first], starts[is_first], stops[is_last]]
        ).tolist()
        contents = python_values(texts)
        passages = [
            (
                row,
                offset,
                key,
                contents[row][offset : min(offset + max_windows, stop) + length - 1],
            )
            for row, key, start, stop in merged_ranges
            for offset in range(start, stop, max_windows)
        ]
        source_rows, *columns = map(list, zip(*passages))
        yield digests.take(source_rows), copies.take(source_rows), *columns


def find_repeats_in_shards(
    batches: Iterator[pa.RecordBatch],
    length: int,
    shard_bytes: int,
    workspace: SpillWorkspace,
) -> Iterator[Columns]:
    """Yield `(digest, start, end)` spans from `(home, digest, text, copies)` rows sorted by `home`."""
    for _, shard in groupby(
        _assign_shard_ids(iter_python_rows(batches), shard_bytes), itemgetter(0)
    ):
        yield from _find_repeats_in_shard((row[1:] for row in shard), length, workspace)


def _assign_shard_ids(rows: Iterable[tuple], shard_bytes: int) -> Iterator[tuple]:
    """Replace each partition key with a shard ID. Rows with the same key stay in the same shard."""
    shard_id, current_bytes = 0, 0
    for _, passages in groupby(rows, itemgetter(0)):
        for _, digest, text, copies in passages:
            current_bytes += len(text)
            yield shard_id, digest, text, copies
        if current_bytes >= shard_bytes:
            shard_id, current_bytes = shard_id + 1, 0


def _find_repeats_in_shard(
    passages: Iterable[tuple], length: int, workspace: SpillWorkspace
) -> Iterator[Columns]:
    digests, is_duplicate, boundaries = [], [], array("q", [0])

    def iter_passage_bytes() -> Iterator[np.ndarray]:
        for digest, text, copies in passages:
            digests.append(digest)
            is_duplicate.append(copies > 1)
            boundaries.append(boundaries[-1] + len(text) + len(_SEPARATOR))
            yield np.frombuffer(text + _SEPARATOR, np.uint8)

    text = PagedArray(iter_passage_bytes(), workspace)
    digests, is_duplicate = pa.array(digests), np.array(is_duplicate)
    starts = np.array(boundaries[:-1])
    sizes = np.diff(boundaries) - len(_SEPARATOR)
    # Duplicate passages are sorted only once. Every suffix would match its copy, so emit the
    # whole passage as a repeated span.
    yield digests.filter(is_duplicate), np.zeros(is_duplicate.sum(), np.int64), sizes[
        is_duplicate
    ]
    for positions in _find_repeated_positions(text, length, workspace):
        passage_ids = np.searchsorted(starts, positions, "right") - 1
        offsets = positions - starts[passage_ids]
        valid_mask = (offsets + length <= sizes[passage_ids]) & ~is_duplicate[
            passage_ids
        ]
        if valid_mask.any():
            passage_ids = passage_ids[valid_mask]
            offsets = offsets[valid_mask]
            has_gap = np.diff(positions[valid_mask]) > length
            is_first = np.append(True, has_gap)
            is_last = np.append(has_gap, True)
            yield digests.take(passage_ids[is_first]), offsets[is_first], offsets[
                is_last
            ] + length


def _find_repeated_positions(
    text: PagedArray, length: int, workspace: SpillWorkspace
) -> Iterator[np.ndarray]:
    """Return the sorted positions that share a `length`-byte prefix with a suffix array neighbour."""
    position_queue = ExternalPriorityQueue(
        np.arange(0, len(text) + workspace.batch_size, workspace.batch_size), workspace
    )
    last_position = 0
    for positions, lcps in sort_suffixes(text, length, workspace):
        matches_previous = lcps >= length
        is_repeated = np.append(False, matches_previous) | np.append(
            matches_previous, False
        )
        position_queue.push(np.append(last_position, positions)[None, is_repeated])
        last_position = positions[-1]
    return (tuples[0] for tuples in position_queue.drain())
