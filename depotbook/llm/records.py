"""Compressed columnar encoding for shuffling many small records far more cheaply than as rows."""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from depotbook.llm.arrays import lengths_to_offsets, is_run_start
from depotbook.llm.tasks import hash_to_bucket

# Record count and column count. The header is followed by each column's width in bytes.
_HEADER = struct.Struct("<IH")


def pack_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Pack equal-length non-negative integer columns, compressing each byte plane separately."""
    widths = bytes(
        (int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns
    )
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        size=len(columns[0]) * sum(widths)
    )
    chunks = [_HEADER.pack(len(columns[0]), len(columns)), widths]
    for column, width in zip(columns, widths):
        raw = np.ascontiguousarray(column).view(np.uint8).reshape(-1, column.itemsize)
        for plane in raw[:, :width].T.copy():
            chunks.append(stream.compress(plane))
            chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, stream.flush()])


def unpacked(payloads: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode and concatenate ``pack_columns`` payloads.

    Returns a matrix with one row per column, and the record offsets of the payloads. Values are
    uint32 if they all fit; otherwise their bits are reinterpreted as int64.
    """
    payloads, decompress = payloads.to_pylist(), zstandard.ZstdDecompressor().decompress
    record_counts, (num_columns, *_) = zip(*map(_HEADER.unpack_from, payloads))
    offsets = lengths_to_offsets(record_counts)
    body_start = _HEADER.size + num_columns
    widths = [payload[_HEADER.size : body_start] for payload in payloads]
    dtype = np.dtype("<u4" if max(map(max, widths)) <= 4 else "<i8")
    raw = np.zeros((num_columns, offsets[-1], dtype.itemsize), np.uint8)
    for payload, col_widths, (start, stop) in zip(
        payloads, widths, pairwise(offsets.tolist())
    ):
        planes = np.frombuffer(decompress(payload[body_start:]), np.uint8).reshape(
            sum(col_widths), stop - start
        )
        plane_indices = (
            (column, byte)
            for column, width in enumerate(col_widths)
            for byte in range(width)
        )
        for (column, byte), plane in zip(plane_indices, planes):
            raw[column, start:stop, byte] = plane
    return raw.view(dtype)[:, :, 0], offsets


def iter_bucket_slices(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Yield the id of each non-empty bucket and its slice of the sorted ``keys``."""
    bucket_ids = hash_to_bucket(keys, buckets)
    for start, stop in pairwise([*np.flatnonzero(is_run_start(bucket_ids)), len(keys)]):
        yield int(bucket_ids[start]), slice(start, stop)
