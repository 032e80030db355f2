"""Sampled suffixes of texts, sorted into front-coded runs.

A *window* is a substring of the minimum duplicate length. Its *seed* is its minimizer, the short
substring with the smallest hash, and its *anchor* is where the seed starts. Equal windows have the
same anchor offset, and adjacent windows usually share an anchor. It is therefore enough to sort the
suffixes that start at anchors, each truncated after its last window and stored with its left
context back to the start of its first window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from depotbook.llm.arrays import (
    buffers_to_strings,
    strings_to_buffers,
    from_byte_planes,
    hash_rows,
    lengths_to_offsets,
    is_run_start,
    list_parent_indices,
    list_item_positions,
    to_byte_planes,
)
from depotbook.llm.loser_tree import merge_runs
from depotbook.llm.tasks import slice_by_size

# A suffix's position, its byte counts before and after the anchor, and the length of the prefix it
# shares with its predecessor in a sorted run. A single window is bucketed by content, not by seed.
SUFFIX_HEADER_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("version", "<i4"),
        ("anchor", "<i4"),
        ("before", "<i2"),
        ("after", "<i2"),
        ("shared", "<i2"),
        ("single", "?"),
    ]
)

_WINDOWS_PER_BATCH = 1 << 16
_SUFFIXES_PER_BATCH = 1 << 14
_WORD_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def seed_bytes(window: int) -> int:
    return _WORD_BYTES * min(max(window // 32, 1), 3)


def position_ranks(headers: np.ndarray) -> np.ndarray:
    """Return the dense rank of each suffix, ordered by document, version and anchor."""
    columns = [headers[name] for name in ("anchor", "version", "doc")]
    order = np.lexsort(columns)
    ranks = np.empty(len(headers), np.int64)
    ranks[order] = np.cumsum(is_run_start(*(column[order] for column in columns)))
    return ranks


def build_sort_keys(*parts: np.ndarray) -> np.ndarray:
    """Build one composite binary sort key per row from byte matrices or integer arrays."""
    byte_matrices = (
        part if part.ndim == 2 else part.astype(">u4").view(np.uint8).reshape(-1, 4)
        for part in parts
    )
    matrix = np.hstack(list(byte_matrices))
    return matrix.view(f"S{matrix.shape[1]}").ravel()


def common_prefix_lengths(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the length of each row's longest common prefix (LCP) with the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    mismatches[1:, :-1] = rows[1:] != rows[:-1]
    return np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths, np.roll(lengths, 1))
    )


def bytes_before(
    data: np.ndarray, ends: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return the ``lengths`` bytes before each end offset, as rows left-padded with zeros."""
    rows = sliding_window_view(np.pad(data, (width, 0)), width)[ends]
    rows *= np.arange(width, 0, -1, dtype=np.int16) <= lengths[:, None]
    return rows


@dataclass(frozen=True)
class SortedRun:
    """Sorted suffixes: headers (``heads``), unshared bytes (``tails``), left context (``leads``)."""

    heads: np.ndarray
    tails: np.ndarray
    leads: np.ndarray

    @classmethod
    def unpacked(cls, runs: pa.Table | pa.RecordBatch) -> Iterator[SortedRun]:
        decompress = zstandard.ZstdDecompressor().decompress
        for packed_headers, packed_bytes in zip(
            runs["heads"].drop_null(), runs["bytes"].drop_null()
        ):
            headers = from_byte_planes(
                decompress(packed_headers.as_py()), SUFFIX_HEADER_DTYPE
            )
            data = np.frombuffer(decompress(packed_bytes.as_py()), np.uint8)
            yield cls(
                headers, *np.split(data, [(headers["after"] - headers["shared"]).sum()])
            )


@dataclass(frozen=True)
class Suffixes:
    """Suffix headers, with zero-padded rows of the bytes before and after each anchor."""

    heads: np.ndarray
    before: np.ndarray
    after: np.ndarray

    @classmethod
    def sample(cls, batch: pa.RecordBatch, window: int) -> Iterator[Suffixes]:
        """Yield suffixes covering every window in a batch of ``doc``, ``version`` and ``text``."""
        data, offsets = strings_to_buffers(batch["text"])
        doc_ids = batch["doc"].to_numpy()
        versions = batch["version"].to_numpy()
        boundaries = np.unique(np.concatenate([offsets, offsets - window + 1]))
        for start in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
            chunk = data[start : start + _WINDOWS_PER_BATCH + window - 1]
            anchors = _find_anchors(chunk, window)
            is_start = is_run_start(anchors)
            low, high = np.searchsorted(boundaries, [start, start + len(anchors)])
            is_start[boundaries[low:high] - start] = True
            first = np.flatnonzero(is_start)
            last = np.append(first[1:], len(anchors)) - 1
            doc_idx = np.searchsorted(offsets, start + first, side="right") - 1
            in_bounds = start + first + window <= offsets[doc_idx + 1]
            first = first[in_bounds]
            last = last[in_bounds]
            doc_idx = doc_idx[in_bounds]
            anchor_pos = anchors[first]
            headers = np.zeros(len(first), SUFFIX_HEADER_DTYPE)
            headers["doc"], headers["version"] = doc_ids[doc_idx], versions[doc_idx]
            headers["anchor"] = start + anchor_pos - offsets[doc_idx]
            headers["before"], headers["after"] = (
                anchor_pos - first,
                last + window - anchor_pos,
            )
            yield cls._cut(chunk, anchor_pos, headers, window)

    @classmethod
    def restored(cls, run: SortedRun, window: int) -> Suffixes:
        """Decode a front-coded run into suffixes."""
        headers, columns = run.heads, np.arange(window)
        in_bounds = columns < headers["after"][:, None]
        tail_mask = in_bounds & (columns >= headers["shared"][:, None])
        after = np.zeros(in_bounds.shape, np.uint8)
        after[tail_mask] = run.tails
        last_written = np.maximum.accumulate(
            tail_mask * np.arange(len(headers), dtype=np.int32)[:, None]
        )
        ends = lengths_to_offsets(headers["before"])[1:]
        before = bytes_before(
            run.leads, ends, headers["before"], window - seed_bytes(window)
        )
        return cls(headers, before, after[last_written, columns] * in_bounds)

    @classmethod
    def joined(cls, parts: Sequence[Suffixes]) -> Suffixes:
        return cls(
            *map(np.concatenate, zip(*((p.heads, p.before, p.after) for p in parts)))
        )

    @classmethod
    def _cut(
        cls, data: np.ndarray, anchor_pos: np.ndarray, headers: np.ndarray, window: int
    ) -> Suffixes:
        after = sliding_window_view(np.pad(data, (0, window)), window)[anchor_pos]
        after *= np.arange(window, dtype=np.int16) < headers["after"][:, None]
        before = bytes_before(
            data, anchor_pos, headers["before"], window - seed_bytes(window)
        )
        return cls(headers, before, after)

    def __len__(self) -> int:
        return len(self.heads)

    def __getitem__(self, rows: np.ndarray) -> Suffixes:
        return Suffixes(
            *(part.take(rows, 0) for part in (self.heads, self.before, self.after))
        )

    @property
    def window(self) -> int:
        return self.after.shape[1]

    def hashes(self) -> np.ndarray:
        """Return the hash that determines each suffix's bucket."""

        def hash_padded(rows: np.ndarray) -> np.ndarray:
            return hash_rows(
                np.pad(rows, ((0, 0), (0, -rows.shape[1] % _WORD_BYTES))).view("<u8")
            )

        hashes = hash_padded(self.after[:, : seed_bytes(self.window)])
        hashes[self.heads["single"]] = hash_padded(self.after[self.heads["single"]])
        return hashes.view(np.int64)

    def sorted_distinct(self) -> tuple[Suffixes, np.ndarray]:
        """Return each suffix's first occurrence, sorted, and the headers of later duplicates."""
        ranks = position_ranks(self.heads)
        keys = build_sort_keys(
            self.after, self.heads["after"], self.before, self.heads["before"]
        )
        order = np.lexsort((ranks, keys))
        is_first = is_run_start(keys[order])
        ranks = ranks[order]
        del keys
        is_duplicate = ranks > ranks[is_first][np.cumsum(is_first) - 1]
        return self[order[is_first]], self.heads[order[is_duplicate]]

    def single_windows(self) -> Iterator[Suffixes]:
        """Explode the suffixes into one suffix per window, anchored at the window's first byte."""
        context_width = self.before.shape[1]
        counts = (self.heads["before"] + self.heads["after"] - self.window + 1).astype(
            np.int64
        )
        for chunk in slice_by_size(counts, _SUFFIXES_PER_BATCH):
            row_idx = list_parent_indices(counts[chunk])
            headers = self.heads[chunk][row_idx]
            offset = headers["before"] - list_item_positions(counts[chunk])
            headers["anchor"] -= offset
            headers["before"], headers["after"], headers["single"] = (
                0,
                self.window,
                True,
            )
            data = np.hstack([self.before[chunk], self.after[chunk]]).ravel()
            yield self._cut(
                data,
                row_idx * (context_width + self.window) + context_width - offset,
                headers,
                self.window,
            )

    def front_coded(
        self, buckets: np.ndarray
    ) -> Iterator[dict[str, list | np.ndarray]]:
        """Encode these sorted suffixes as one compressed run per bucket, yielded in batches."""
        order = np.argsort(buckets, kind="stable")
        bounds = np.append(np.flatnonzero(is_run_start(buckets[order])), len(order))
        for chunk in slice_by_size(np.diff(bounds), _SUFFIXES_PER_BATCH):
            rows = order[bounds[chunk.start] : bounds[chunk.stop]]
            yield self[rows]._runs(buckets[rows])

    def _runs(self, buckets: np.ndarray) -> dict[str, list | np.ndarray]:
        run_starts = np.flatnonzero(is_run_start(buckets))
        headers = self.heads
        columns = np.arange(self.window, dtype=np.int16)
        headers["shared"] = common_prefix_lengths(self.after, headers["after"])
        headers["shared"][run_starts] = 0
        tail_mask = (columns >= headers["shared"][:, None]) & (
            columns < headers["after"][:, None]
        )
        lead_mask = columns[: self.before.shape[1]][::-1] < headers["before"][:, None]
        tails = self.after[tail_mask]
        tail_offsets = lengths_to_offsets(headers["after"] - headers["shared"])
        leads = self.before[lead_mask]
        lead_offsets = lengths_to_offsets(headers["before"])
        compress = zstandard.ZstdCompressor(level=3).compress
        runs = {"bucket": buckets[run_starts], "heads": [], "bytes": []}
        for start, stop in pairwise([*run_starts, len(headers)]):
            parts = (
                tails[tail_offsets[start] : tail_offsets[stop]],
                leads[lead_offsets[start] : lead_offsets[stop]],
            )
            runs["heads"].append(compress(to_byte_planes(headers[start:stop])))
            runs["bytes"].append(compress(b"".join(parts)))
        return runs


@dataclass(frozen=True)
class MergedRuns:
    """One bucket's part of the suffix array, with the left context of each suffix."""

    heads: np.ndarray
    leads: np.ndarray
    lead_ends: np.ndarray

    @classmethod
    def of(cls, runs: pa.Table) -> MergedRuns:
        all_headers = [np.zeros(0, SUFFIX_HEADER_DTYPE)]
        leads = [np.zeros(0, np.uint8)]
        entries = []
        count = 0
        for run in SortedRun.unpacked(runs):
            headers = run.heads
            tails = buffers_to_strings(
                run.tails, lengths_to_offsets(headers["after"] - headers["shared"])
            )
            encoded = (
                headers["shared"].tolist(),
                tails.to_numpy(zero_copy_only=False).tolist(),
            )
            entries.append(zip(range(count, count + len(headers)), *encoded))
            all_headers.append(headers)
            leads.append(run.leads.copy())
            count += len(headers)
        order, lcp = (np.array(values, np.int64) for values in merge_runs(entries))
        headers = np.concatenate(all_headers)
        lead_ends = lengths_to_offsets(headers["before"])[1:][order]
        headers = headers.take(order)
        headers["shared"] = lcp
        return cls(headers, np.concatenate(leads), lead_ends)


def _find_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return the position of each window's minimizer, choosing the leftmost on ties."""
    seed_len = seed_bytes(window)
    words = np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=1).copy()
    num_seeds = len(data) - seed_len + 1
    hashes = np.zeros(num_seeds, np.uint64)
    for start in range(0, seed_len, _WORD_BYTES):
        hashes ^= hashes >> 32
        hashes += words[start : start + num_seeds]
        hashes *= _HASH_MULTIPLIER
    hashes = hashes >> 32 << 32 | np.arange(num_seeds, dtype=np.uint64)
    covered = 1
    seeds_per_window = window - seed_len + 1
    while covered < seeds_per_window:
        step = min(covered, seeds_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return (hashes & 0xFFFFFFFF).view(np.int64)
