"""Encode NumPy arrays as compact binary cells, avoiding the overhead of one Spark row per value."""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

_TYPE_BYTES = 3

_LOW_BYTES = 5
_HASH_DTYPE = np.dtype([("low", f"V{_LOW_BYTES}"), ("high", f"V{8 - _LOW_BYTES}")])

# Maximum number of rows decoded at a time.
_SLICE_ROWS = 256


def pack(values: np.ndarray) -> bytes:
    """Compress a 1-D array. A byte shuffle first groups bytes by significance so that small values compress well."""
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return values.dtype.str.encode() + zstandard.compress(byte_planes.tobytes(), 1)


def unpack(cell: bytes) -> np.ndarray:
    dtype = np.dtype(cell[:_TYPE_BYTES].decode())
    byte_planes = np.frombuffer(
        zstandard.decompress(cell[_TYPE_BYTES:]), np.uint8
    ).reshape(dtype.itemsize, -1)
    return np.frombuffer(byte_planes.T.tobytes(), dtype)


def encode_cells(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode the values between each pair of consecutive bounds as one binary cell, with no per-cell overhead."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.tobytes())]
    )


def decode_cells(cells: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode all non-null cells into one concatenated array."""
    return np.frombuffer(
        b"".join(cells.drop_null().to_numpy(zero_copy_only=False)), dtype
    )


def encode_varint_cells(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Like :func:`encode_cells`, but store counts as varints: seven data bits and a continuation bit per byte."""
    widths = np.ones(len(values), np.int8)
    multibyte_indices = np.flatnonzero(values > 127)
    remaining = values[multibyte_indices] >> 7
    for shift in range(0, int(remaining.max(initial=0)).bit_length(), 7):
        widths[multibyte_indices] += remaining >> shift > 0
    starts = np.append(0, np.cumsum(widths, dtype=np.int64))
    data = np.empty(starts[-1], np.uint8)
    positions = starts[multibyte_indices]
    data[starts[:-1]] = values.astype(np.uint8)
    while len(positions):
        data[positions] |= 128
        data[positions + 1] = remaining.astype(np.uint8)
        pending = np.flatnonzero(remaining > 127)
        positions = positions[pending] + 1
        remaining = remaining[pending] >> 7
    return encode_cells(data, starts[bounds])


def decode_varint_cells(cells: pa.Array | pa.ChunkedArray) -> np.ndarray:
    data = decode_cells(cells, np.uint8)
    is_last = data < 128
    values = data[is_last].astype(np.int64)
    continuation_positions = np.flatnonzero(~is_last)
    # Most values fit in one byte, so loop only over multi-byte values, reading backwards from the last byte.
    ends = np.flatnonzero(is_last[continuation_positions + 1])
    positions = continuation_positions[ends]
    multibyte_indices = continuation_positions[ends] - ends
    while len(positions):
        values[multibyte_indices] = (
            values[multibyte_indices] << 7 | data[positions] & 127
        )
        pending = np.flatnonzero(~is_last[positions - 1])
        positions = positions[pending] - 1
        multibyte_indices = multibyte_indices[pending]
    return values


def encode_bitpacked_cells(
    counts: np.ndarray, bounds: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Bit-pack rows of up to three counts into one header byte each, with overflow cells for counts of 3 or more.

    The highest set bit of a header encodes the number of counts in the row.
    """
    headers = np.full(len(counts), 4 ** counts.shape[1], np.uint8)
    for index, column in enumerate(counts.T):
        headers |= np.minimum(column, 3).astype(np.uint8) << 2 * index
    overflow_indices = np.flatnonzero(counts >= 3)
    return encode_cells(headers, bounds), encode_varint_cells(
        counts.take(overflow_indices),
        np.searchsorted(overflow_indices, bounds * counts.shape[1]),
    )


def decode_bitpacked_cells(
    header_cells: pa.Array | pa.ChunkedArray, overflow_cells: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    headers = decode_cells(header_cells, np.uint8)
    codes = np.column_stack(
        [
            headers >> shift & 3
            for shift in range(0, int(headers[0]).bit_length() - 1, 2)
        ]
    )
    counts = codes.astype(np.int64)
    counts.put(np.flatnonzero(codes == 3), decode_varint_cells(overflow_cells))
    return counts


def encode_hash_cells(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Encode ascending 64-bit hashes as cells of raw low bytes and cells of delta-encoded high bytes."""
    high_bits = (hashes >> 8 * _LOW_BYTES).view(np.int64)
    deltas = np.diff(high_bits, prepend=0)
    deltas[bounds[:-1]] = high_bits[bounds[:-1]]
    return encode_cells(
        hashes.astype("<u8", copy=False).view(_HASH_DTYPE)["low"], bounds
    ), encode_varint_cells(deltas, bounds)


def decode_hash_cells(
    low_cells: pa.Array | pa.ChunkedArray, delta_cells: pa.Array | pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated hashes of all cells and the cell boundaries."""
    lengths = pc.binary_length(low_cells).to_numpy() // _LOW_BYTES
    prefix_sums = np.append(0, np.cumsum(decode_varint_cells(delta_cells)))
    bounds = np.append(0, np.cumsum(lengths))
    hashes = (
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], lengths) << 8 * _LOW_BYTES
    ).astype("<u8")
    hashes.view(_HASH_DTYPE)["low"] = decode_cells(low_cells, _HASH_DTYPE["low"])
    return hashes, bounds


def iter_groups(
    batches: Iterator[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[tuple[tuple, Iterator]]:
    """Group sorted batches by the integer ``key_columns``, yielding each key and its rows in small slices."""

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        key_changes = (
            np.flatnonzero(
                np.diff([batch[name].to_numpy() for name in key_columns]).any(axis=0)
            )
            + 1
        )
        bounds = np.union1d(
            key_changes, [*range(0, len(batch), _SLICE_ROWS), len(batch)]
        )
        return (
            batch.slice(start, stop - start)
            for start, stop in itertools.pairwise(bounds)
        )

    slices = itertools.chain.from_iterable(map(split_batch, batches))
    return itertools.groupby(
        slices, lambda batch: tuple(batch[name][0].as_py() for name in key_columns)
    )


def single_row_batch(schema: pa.Schema, *cells: object) -> pa.RecordBatch:
    return pa.record_batch([[cell] for cell in cells], schema)
