"""Convert between Arrow string or list arrays and flat NumPy arrays for vectorized processing.

In a `(values, offsets)` pair, row `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Keep slices small: intermediate arrays are tens of times larger than the input text.
SLICE_SIZE = 1 << 20


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    lengths = (
        lengths if isinstance(lengths, np.ndarray) else np.fromiter(lengths, np.int64)
    )
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def python_values(values: pa.Array) -> list:
    """Convert a flat array without nulls to a list. Several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def iter_python_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row as a Python tuple. Columns must be flat and contain no nulls."""
    for batch in batches:
        yield from zip(*map(python_values, batch.columns))


def slices(column: pa.Array, max_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices of a text or list column with at most `max_size` bytes or elements each.

    A row that exceeds `max_size` gets its own slice.
    """
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_func(column).fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
