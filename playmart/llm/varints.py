"""Varint encoding (seven bits per byte) of lists of small integers as binary values."""

import numpy as np
import pyarrow as pa

from playmart.llm.arrays import sizes_to_offsets
from playmart.llm.batches import to_binary_array


def encode(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each list of non-negative ``values`` as binary. The high bit marks continuation."""
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    byte_offsets = sizes_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary_array(data, byte_offsets[offsets])


def decode(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a varint column into flattened values and list offsets."""
    lists = column.to_pylist()
    data = np.frombuffer(b"".join(lists), np.uint8)
    starts = np.flatnonzero(np.append(True, data < 128))
    offsets = np.searchsorted(
        starts, sizes_to_offsets([len(encoded) for encoded in lists])
    )
    values = (data[starts[:-1]] & 127).astype(np.int64)
    pending = np.flatnonzero(np.diff(starts) > 1)
    byte_idx = 1
    while len(pending):
        next_bytes = data[starts[pending] + byte_idx]
        values[pending] |= (next_bytes & 127).astype(np.int64) << 7 * byte_idx
        pending = pending[next_bytes > 127]
        byte_idx = byte_idx + 1
    return values, offsets


def encode_ascending(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Delta-encode non-empty ascending lists as varints."""
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return encode(deltas, offsets)


def decode_ascending(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_ascending`` into flattened values and list offsets."""
    deltas, offsets = decode(column)
    prefix_sums = sizes_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
