"""Helpers for ragged arrays stored as flat buffers, and for hashing sequences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_CACHE_CHUNK_ROWS = 1 << 14


def extend_hash(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Extend each 64-bit sequence hash by one symbol. The empty sequence has hash 0."""
    mixed = symbols.astype(np.uint64)
    mixed += 1
    mixed *= _STEP
    mixed += hashes
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def cache_sized_slices(num_rows: int) -> list[slice]:
    """Split rows into slices small enough to stay in the CPU cache between operations."""
    return [
        slice(start, start + _CACHE_CHUNK_ROWS)
        for start in range(0, num_rows, _CACHE_CHUNK_ROWS)
    ]


def hash_rows(symbols: np.ndarray) -> np.ndarray:
    """Hash each row of a matrix as a sequence."""
    hashes = np.zeros(len(symbols), np.uint64)
    for row_slice in cache_sized_slices(len(symbols)):
        for column in symbols[row_slice].T:
            hashes[row_slice] = extend_hash(hashes[row_slice], column)
    return hashes


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted uint64 hashes and their original indices.

    ``sort`` is several times faster than ``argsort``, so indices are packed into the low bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.min_scalar_type(len(hashes)))
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    hashes = hashes.take(order)
    if (hashes[1:] < hashes[:-1]).any():
        full_order = np.argsort(hashes, kind="stable")
        return hashes[full_order], order[full_order]
    return hashes, order


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened item."""
    return np.repeat(np.arange(len(lengths)), lengths)


def list_item_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each flattened item within its parent list."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always True."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning zero-based codes and the unique values."""
    encoded = pc.dictionary_encode(pa.array(values))
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``strings_to_buffers``. ``offsets`` are measured in elements of ``data``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_byte_planes(records: np.ndarray) -> bytes:
    """Byte-shuffle records for better compression: all first bytes, then all second bytes, etc."""
    return (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(len(records), -1)
        .T.tobytes()
    )


def from_byte_planes(planes: bytes, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(planes, np.uint8).reshape(dtype.itemsize, -1).T.tobytes(), dtype
    )
