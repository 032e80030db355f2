"""Vectorized lookups of hashed keys."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from depotbook.llm.arrays import sort_hashes, cache_sized_slices


class SortedHashArrays:
    """Lookup table that stores sorted 64-bit keys and their values in parallel arrays.

    Hashes are uniformly distributed, so an index on their leading bits locates a key within one
    or two probes.
    """

    def __init__(self, entries: pa.Table):
        batches = entries.to_batches()
        keys = [*(batch["key"].to_numpy() for batch in batches), [-1]]
        self._keys, sort_order = sort_hashes(np.concatenate(keys).view(np.uint64))
        positions = np.empty(len(sort_order), np.int32)
        positions[sort_order] = np.arange(len(sort_order), dtype=np.int32)
        del sort_order
        self._shift = 64 - max(len(entries).bit_length(), 1)
        self._directory = np.zeros((1 << (64 - self._shift)) + 1, np.int32)
        for chunk in cache_sized_slices(len(self._keys)):
            prefixes = (self._keys[chunk] >> self._shift).view(np.int64)
            self._directory[prefixes[0] + 1 : prefixes[-1] + 2] += np.bincount(
                prefixes - prefixes[0]
            )
        np.cumsum(self._directory, dtype=np.int32, out=self._directory)
        values = entries.drop_columns("key")
        fields = [(field.name, field.type.to_pandas_dtype()) for field in values.schema]
        self._values = np.zeros(len(self._keys), fields)
        for batch, batch_positions in zip(
            batches, np.split(positions, np.cumsum(list(map(len, keys))))
        ):
            for name in values.column_names:
                self._values[name][batch_positions] = batch[name].to_numpy()

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys that were found and each key's values (all zero if missing)."""
        positions = self._directory.take((keys >> self._shift).view(np.int64))
        probed_keys = self._keys.take(positions)
        pending = np.flatnonzero(probed_keys < keys)
        while len(pending):
            positions[pending] += 1
            probed_keys[pending] = self._keys.take(positions[pending])
            pending = pending[probed_keys[pending] < keys[pending]]
        found = probed_keys == keys
        return found, self._values.take(np.where(found, positions, -1))
