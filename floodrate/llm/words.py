"""Vectorized word hashing for batches of texts. Texts are tokenized on ASCII whitespace, with A to Z lowercased."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from floodrate.llm.batches import flatten_bytes

# Words up to this length use vectorized hashing, eight bytes at a time. The few longer ones are hashed individually.
_SHORT_WORD_BYTES = 32
_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes, and the offsets that delimit each text within it."""
    data, offsets = flatten_bytes(
        pc.ascii_lower(pc.binary_join_element_wise("", texts, " " * 7, " "))
    )
    is_whitespace = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
    starts, ends = (
        (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1).reshape(-1, 2).T
    )
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts

    def read_chunks(byte_offset: int, indices: np.ndarray | slice) -> np.ndarray:
        return uint64_view[starts[indices] + byte_offset] & _BYTE_MASKS.take(
            lengths[indices] - byte_offset, mode="clip"
        )

    hashes, pending = mix64(
        lengths.view(np.uint64) * _GOLDEN ^ read_chunks(0, slice(None))
    ), np.flatnonzero(lengths > 8)
    for byte_offset in range(8, _SHORT_WORD_BYTES, 8):
        hashes[pending] = mix64(hashes[pending] ^ read_chunks(byte_offset, pending))
        pending = pending[lengths[pending] > byte_offset + 8]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts[pending], ends[pending])
    ]
    return hashes, np.searchsorted(starts, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ values >> 30) * _FIRST_FACTOR
    values ^= values >> 27
    values *= _SECOND_FACTOR
    values ^= values >> 31
    return values
