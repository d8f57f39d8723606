"""Pack many rows of small integers into one Spark row, for shuffles otherwise dominated by per-row overhead.

A *packet* is a byte string with a row count followed by several varint-style *planes* per column. The first plane holds
the low-order bits of every value, and its top bit is a continuation flag for values that extend into the next plane.
Even a single-row packet is no larger than the unpacked row.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from floodrate.llm.batches import unflatten_bytes, flatten_bytes, lengths_to_offsets

_ROW_COUNT = np.dtype("<i4")

# The dtype and number of payload bits of each plane.
_PLANES = [(np.dtype(f"<i{size}"), 8 * size - 1) for size in (1, 1, 1, 2, 4)]


def pack(columns: Iterable[np.ndarray], offsets: np.ndarray) -> pa.Array:
    """Encode the rows between each pair of consecutive ``offsets`` as one packet. Values must be non-negative."""
    parts = [
        _to_binary_array(np.diff(offsets).astype(_ROW_COUNT), np.arange(len(offsets)))
    ]
    for values in columns:
        plane_offsets = offsets
        for dtype, bits in _PLANES:
            has_more = values >= 1 << bits
            parts.append(
                _to_binary_array(
                    values.astype(dtype) & (1 << bits) - 1
                    | has_more.astype(dtype) << bits,
                    plane_offsets,
                )
            )
            overflow_idx = np.flatnonzero(has_more)
            values = values[overflow_idx] >> bits
            plane_offsets = np.searchsorted(overflow_idx, plane_offsets)
    return pc.binary_join_element_wise(*parts, b"")


def unpack(packets: pa.Array, num_columns: int) -> list[np.ndarray]:
    """Decode and concatenate ``packets`` into ``num_columns`` arrays, skipping null packets."""
    data, offsets = flatten_bytes(packets.drop_null())
    cursors = offsets[:-1]

    def read(counts: np.ndarray | int, dtype: np.dtype) -> np.ndarray:
        """Read the next ``counts`` values from each packet."""
        nonlocal cursors
        starts, cursors = cursors, cursors + counts * dtype.itemsize
        slices = unflatten_bytes(
            data, np.append(np.stack([starts, cursors], axis=1), len(data))
        )
        return flatten_bytes(slices.take(np.arange(0, len(slices), 2)))[0].view(dtype)

    row_counts = read(1, _ROW_COUNT)
    return [_decode_column(read, row_counts) for _ in range(num_columns)]


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return unflatten_bytes(values.view(np.uint8), offsets * values.itemsize).cast(
        pa.binary()
    )


def _decode_column(
    read: Callable[[np.ndarray, np.dtype], np.ndarray],
    counts: np.ndarray,
    plane: int = 0,
) -> np.ndarray:
    dtype, bits = _PLANES[plane]
    encoded = read(counts, dtype)
    values = (encoded & (1 << bits) - 1).astype(np.int64)
    overflow_idx = np.flatnonzero(encoded < 0)
    if len(overflow_idx):
        values[overflow_idx] |= (
            _decode_column(
                read,
                np.diff(np.searchsorted(overflow_idx, lengths_to_offsets(counts))),
                plane + 1,
            )
            << bits
        )
    return values
