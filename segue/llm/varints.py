"""Varint encoding (seven bits per byte) for rows of unsigned integers, to reduce shuffle size for small values."""

import numpy as np
import pyarrow as pa

from segue.llm.arrays import to_binary_array, from_binary_array, counts_to_offsets

_CONTINUATION_BIT = np.uint8(0x80)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    values = values.view(np.uint64)
    max_bytes = max(-(-int(values.max(initial=0)).bit_length() // 7), 1)
    encoded = np.empty((len(values), max_bytes), np.uint8)
    used_mask = np.ones((len(values), max_bytes), bool)
    lengths = np.ones(len(values), np.uint8)
    for byte_index in range(max_bytes):
        has_more = values > 0x7F
        encoded[:, byte_index] = (
            values.astype(np.uint8) & ~_CONTINUATION_BIT | has_more * _CONTINUATION_BIT
        )
        if byte_index + 1 < max_bytes:
            used_mask[:, byte_index + 1] = has_more
            lengths += has_more
            values = values >> np.uint64(7)
    return to_binary_array(encoded[used_mask], counts_to_offsets(lengths)[offsets])


def unpack(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = from_binary_array(rows)
    end_indices = np.flatnonzero(data < _CONTINUATION_BIT)
    lengths = np.diff(end_indices, prepend=-1)
    values = data[end_indices].astype(np.uint64)
    for bytes_read in range(1, lengths.max(initial=0)):
        pending = np.flatnonzero(lengths > bytes_read)
        values[pending] = (
            values[pending] << np.uint64(7)
            | data[end_indices[pending] - bytes_read] & ~_CONTINUATION_BIT
        )
    return values, np.searchsorted(end_indices, byte_offsets)


def pack_sorted(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Delta-encode each row, then :func:`pack` it. Rows must be non-empty and sorted in ascending order."""
    deltas = np.diff(values, prepend=np.uint64(0))
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return pack(deltas, offsets)


def unpack_sorted(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    deltas, offsets = unpack(rows)
    values = np.cumsum(deltas)
    values -= np.repeat(values[offsets[:-1]] - deltas[offsets[:-1]], np.diff(offsets))
    return values, offsets
