"""Executor-side helpers for splitting Arrow batches by size and viewing their columns as flat NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bounds task memory: intermediate arrays are tens of times larger than the text in a batch.
BATCH_BYTES = 2 << 20


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``max_bytes`` in ``column``. An oversized row gets its own batch."""
    for batch in batches:
        start, offsets = 0, _byte_offsets(batch[column])
        while start < len(batch):
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return offsets.cumsum(out=offsets)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and the offsets that delimit each string."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying the bytes. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated numeric values of ``lists`` and the offsets that delimit each list."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def unflatten_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _byte_offsets(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        items = values.flatten()
        offsets = lengths_to_offsets(values.value_lengths().fill_null(0).to_numpy())
        return (
            offsets * items.type.byte_width
            if pa.types.is_primitive(items.type)
            else _byte_offsets(items)[offsets]
        )
    return lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
