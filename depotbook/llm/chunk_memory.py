"""Cache the token ids of short text chunks in fixed-size arrays.

A dict would use several times more memory, and its many small objects would leave the Python
worker's heap fragmented long after the job finished.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from depotbook.llm.arrays import (
    buffers_to_strings,
    strings_to_buffers,
    hash_rows,
    lengths_to_offsets,
)

# Cache only short chunks, which are the most likely to repeat.
_MAX_CHUNK_BYTES = 15
_MAX_CHUNK_IDS = 7


class ChunkCache:
    """A direct-mapped cache: each chunk hashes to one slot and evicts the previous entry.

    Slots store the full chunk as the key, so hash collisions cause misses but never wrong ids.
    """

    def __init__(self, id_dtype: np.dtype, num_slots: int = 1 << 20):
        self._chunks = np.zeros((num_slots, (_MAX_CHUNK_BYTES + 1) // 8), np.uint64)
        self._ids = np.zeros((num_slots, _MAX_CHUNK_IDS + 1), id_dtype)

    def ids_of(
        self, chunks: pa.Array, tokenize: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the packed token ids of each chunk, calling ``tokenize`` for cache misses."""
        keys, key_fits = _pad_rows(*strings_to_buffers(chunks), _MAX_CHUNK_BYTES)
        keys = keys.view(np.uint64)
        slots = (hash_rows(keys) % len(self._chunks)).astype(np.int64)
        is_hit = key_fits & (self._chunks.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        cached_ids = _unpad_rows(self._ids.take(slots[hits], axis=0))
        computed_ids = tokenize(chunks.take(misses))

        packed, offsets = strings_to_buffers(computed_ids)
        ids, ids_fit = _pad_rows(
            packed.view(self._ids.dtype), offsets // self._ids.itemsize, _MAX_CHUNK_IDS
        )
        cacheable = np.flatnonzero(key_fits[misses] & ids_fit)
        write_slots, first = np.unique(slots[misses[cacheable]], return_index=True)
        self._chunks[write_slots], self._ids[write_slots] = (
            keys[misses[cacheable[first]]],
            ids[cacheable[first]],
        )

        order = np.argsort(np.concatenate([hits, misses]), kind="stable")
        return pa.concat_arrays([cached_ids, computed_ids]).take(order)


def _pad_rows(
    items: np.ndarray, offsets: np.ndarray, max_len: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one zero-padded row per list, ending in its length, and a mask of lists that fit."""
    lengths = np.diff(offsets)
    padded = np.append(items, np.zeros(max_len + 1, items.dtype))
    rows = np.lib.stride_tricks.sliding_window_view(padded, max_len + 1)[offsets[:-1]]
    rows *= np.arange(max_len + 1) < lengths[:, None]
    rows[:, max_len] = np.minimum(lengths, max_len)
    return rows, lengths <= max_len


def _unpad_rows(rows: np.ndarray) -> pa.Array:
    lengths = rows[:, -1]
    return buffers_to_strings(
        rows[np.arange(rows.shape[1]) < lengths[:, None]], lengths_to_offsets(lengths)
    )
