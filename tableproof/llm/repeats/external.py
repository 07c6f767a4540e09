"""Memory-bounded array and priority queue implementations that spill to disk."""

import uuid
import weakref
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from math import prod

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem

from tableproof.llm.support.arrays import lengths_to_offsets
from tableproof.llm.support.storage import open_location

# Per-array memory overhead in bytes. This adds up when a queue holds many small arrays.
_ARRAY_OVERHEAD = 160


@dataclass
class SpillWorkspace:
    """A task's memory budget and spill directory."""

    folder: str
    memory_bytes: int
    spilled_bytes: int = 0

    @property
    def buffer_bytes(self) -> int:
        """Memory budget per array or queue. A sort uses up to eight at a time."""
        return self.memory_bytes // 8

    @property
    def batch_size(self) -> int:
        """Number of elements processed per batch."""
        return max(4, self.memory_bytes // 4096)

    def spill(self, arrays: list[np.ndarray]) -> list["_Spilled"]:
        """Write arrays to a new spill file, which is deleted once all returned handles are released."""
        file = _SpillFile(f"{self.folder}/{uuid.uuid4().hex}.spill")
        with file.system.open_output_stream(file.path, buffer_size=1 << 16) as stream:
            for array in arrays:
                stream.write(np.ascontiguousarray(array))
        offsets = lengths_to_offsets(array.nbytes for array in arrays).tolist()
        self.spilled_bytes += offsets[-1]
        return [
            _Spilled(file, offset, array.dtype, array.shape)
            for offset, array in zip(offsets, arrays)
        ]


class _SpillFile:
    def __init__(self, location: str) -> None:
        self.system, self.path = open_location(location)
        weakref.finalize(self, self.system.delete_file, self.path)

    def read(self, offset: int, size: int) -> bytes | pa.Buffer:
        """Read a byte range. Locally mounted files are memory-mapped and loaded on access."""
        if isinstance(self.system, LocalFileSystem):
            return self._mapped.slice(offset, size)
        with self.system.open_input_file(self.path) as stream:
            return stream.read_at(size, offset)

    @cached_property
    def _mapped(self) -> pa.Buffer:
        with pa.memory_map(self.path) as mapped_file:
            return mapped_file.read_buffer()


@dataclass(frozen=True, slots=True)
class _Spilled:
    file: _SpillFile
    offset: int
    dtype: np.dtype
    shape: tuple[int, ...]


def _load_array(chunk: np.ndarray | _Spilled) -> np.ndarray:
    if isinstance(chunk, np.ndarray):
        return chunk
    content = chunk.file.read(chunk.offset, prod(chunk.shape) * chunk.dtype.itemsize)
    return np.frombuffer(content, chunk.dtype).reshape(chunk.shape)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers.

    Sorting keys bit-packed with their indices is much faster than a regular stable argsort.
    """
    index_bits = len(keys).bit_length()
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


class PagedArray:
    """Batches concatenated along their last axis, spilled in pages if they exceed the buffer."""

    def __init__(
        self, batches: Iterable[np.ndarray], workspace: SpillWorkspace
    ) -> None:
        self._batch_size = workspace.batch_size
        self._pages: list[np.ndarray | _Spilled] = []
        pending, pending_bytes = [], 0
        for batch in filter(np.size, batches):
            pending.append(batch)
            pending_bytes += batch.nbytes + _ARRAY_OVERHEAD
            if pending_bytes >= workspace.buffer_bytes:
                self._pages += workspace.spill([np.concatenate(pending, axis=-1)])
                pending, pending_bytes = [], 0
        if pending_bytes:
            remainder = [np.concatenate(pending, axis=-1)]
            self._pages += workspace.spill(remainder) if self._pages else remainder
        self._starts = lengths_to_offsets(page.shape[-1] for page in self._pages)

    def __len__(self) -> int:
        return int(self._starts[-1])

    def batches(self, backwards: bool = False) -> Iterator[np.ndarray]:
        """Yield all elements in batches, in reverse order if `backwards` is set."""
        step = -1 if backwards else 1
        for page in self._pages[::step]:
            values = _load_array(page)[..., ::step]
            for start in range(0, values.shape[-1], self._batch_size):
                yield values[..., start : start + self._batch_size]

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Gather elements of a 1-D array by index in a single pass over the relevant pages."""
        if len(self._pages) == 1:
            return _load_array(self._pages[0]).take(indices)
        result = np.empty(indices.size, self._pages[0].dtype)
        order = stable_argsort(indices.ravel())
        sorted_indices = indices.take(order)
        splits = np.searchsorted(sorted_indices, self._starts)
        for page_index in np.flatnonzero(splits[1:] > splits[:-1]).tolist():
            page_slice = slice(splits[page_index], splits[page_index + 1])
            page = _load_array(self._pages[page_index])
            result[order[page_slice]] = page.take(
                sorted_indices[page_slice] - self._starts[page_index]
            )
        return result.reshape(indices.shape)


class ExternalPriorityQueue:
    """A spillable priority queue of tuples, stored as array columns with keys in the first row.

    Tuples with equal keys are popped in FIFO order. `bounds` partitions the keys into buckets.
    Each bucket must either cover a single key, with any number of tuples, or hold about one
    batch. Pushed keys must be at least `floor`, which increases as buckets are popped.
    """

    def __init__(self, bounds: np.ndarray, workspace: SpillWorkspace) -> None:
        self.floor = int(bounds[0])
        self._bounds = bounds
        self._space = workspace
        self._on_disk: list[deque[_Spilled]] = [deque() for _ in bounds[1:]]
        self._in_memory: list[deque[np.ndarray]] = [deque() for _ in bounds[1:]]
        self._buffered = 0
        self._front = 0

    def push(self, tuples: np.ndarray) -> None:
        """Enqueue a batch. When the buffer is full, spill it to a single file, chunked by bucket."""
        if (tuples[0, 1:] < tuples[0, :-1]).any():
            tuples = tuples.take(stable_argsort(tuples[0]), axis=1)
        splits = np.searchsorted(tuples[0], self._bounds.astype(tuples.dtype))
        buckets = np.flatnonzero(splits[1:] > splits[:-1])
        for bucket, start, end in zip(
            buckets.tolist(), splits[buckets].tolist(), splits[buckets + 1].tolist()
        ):
            self._in_memory[bucket].append(tuples[:, start:end].copy())
        self._buffered += tuples.nbytes + len(buckets) * _ARRAY_OVERHEAD
        if self._buffered > self._space.buffer_bytes:
            self._write_run()

    def drain(self) -> Iterator[np.ndarray]:
        """Pop batches in key order until empty, including any pushed during iteration."""
        while self._front < len(self._on_disk):
            low, high = self._bounds[self._front : self._front + 2].tolist()
            if not (self._on_disk[self._front] or self._in_memory[self._front]):
                self._front += 1
            elif high == low + 1:
                self.floor = low
                yield self._pop(self._space.batch_size)
            else:
                self.floor, tuples = high, self._pop(np.inf)
                yield tuples.take(stable_argsort(tuples[0]), axis=1)

    def _pop(self, num_tuples: float) -> np.ndarray:
        on_disk = self._on_disk[self._front]
        in_memory = self._in_memory[self._front]
        chunks = []
        while num_tuples > 0 and (on_disk or in_memory):
            if on_disk:
                chunks.append(_load_array(on_disk.popleft()))
            else:
                chunks.append(in_memory.popleft())
                self._buffered -= chunks[-1].nbytes + _ARRAY_OVERHEAD
            num_tuples -= chunks[-1].shape[1]
        return np.concatenate(chunks, axis=1)

    def _write_run(self) -> None:
        buckets, chunks = [], []
        for bucket, buffered_chunks in enumerate(self._in_memory):
            if buffered_chunks:
                tuples = np.concatenate(buffered_chunks, axis=1)
                buffered_chunks.clear()
                for start in range(0, tuples.shape[1], self._space.batch_size):
                    buckets.append(bucket)
                    chunks.append(tuples[:, start : start + self._space.batch_size])
        for bucket, chunk in zip(buckets, self._space.spill(chunks)):
            self._on_disk[bucket].append(chunk)
        self._buffered = 0
