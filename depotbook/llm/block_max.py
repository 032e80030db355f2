"""Exact nearest neighbour search over sparse unit vectors, using a block-max inverted index.

Indexed vectors are partitioned into blocks, and the index stores each term's maximum weight per
block (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011). This gives
an upper bound on any score in a block. A query visits blocks in descending order of bound and stops
at the first that cannot improve its top-k. Queries are processed in vectorized batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from depotbook.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    list_parent_indices,
    list_item_positions,
)
from depotbook.llm.tasks import slice_by_size

# Similarities are quantized to multiples of 2**-30 so that rounding noise does not break ties.
_SCALE = float(1 << 30)
_CELLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SparseVectors:
    """Flattened sparse vectors: vector ``v`` has ``lengths[v]`` terms, with positive weights."""

    terms: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, indices: np.ndarray) -> SparseVectors:
        lengths = self.lengths[indices]
        entries = np.repeat(
            lengths_to_offsets(self.lengths)[indices], lengths
        ) + list_item_positions(lengths)
        return SparseVectors(self.terms[entries], self.weights[entries], lengths)

    def normalised(self) -> SparseVectors:
        vector_ids = list_parent_indices(self.lengths)
        norms = np.sqrt(np.bincount(vector_ids, self.weights**2))
        return SparseVectors(self.terms, self.weights / norms[vector_ids], self.lengths)


class BlockMaxIndex:
    """An inverted index of ``vectors``, with term ids in ``[0, term_count)``.

    A cell is a (term, block) pair. Only cells that have postings are stored.
    """

    def __init__(self, vectors: SparseVectors, term_count: int, block_size: int = 64):
        self._size = len(vectors)
        self._block_size = block_size
        self.blocks = max(-(-len(vectors) // block_size), 1)
        vector_ids = list_parent_indices(vectors.lengths)
        # Cluster vectors by their highest-weighted term to tighten the upper bounds.
        max_weights = np.zeros(len(vectors))
        top_terms = np.full(len(vectors), term_count)
        np.maximum.at(max_weights, vector_ids, vectors.weights)
        is_max = vectors.weights == max_weights[vector_ids]
        np.minimum.at(top_terms, vector_ids[is_max], vectors.terms[is_max])
        members = np.lexsort((-max_weights, top_terms))
        self._members = np.resize(members, (self.blocks, block_size))
        block_ids, slots = np.divmod(np.argsort(members)[vector_ids], block_size)
        cell_ids = vectors.terms * self.blocks + block_ids
        order = np.argsort(cell_ids, kind="stable")
        self._slots = slots[order].astype(np.int16)
        self._weights = vectors.weights[order]
        starts = np.flatnonzero(is_run_start(cell_ids[order]))
        self._cells = cell_ids[order[starts]]
        self._starts = np.append(starts, len(cell_ids))
        self._maxima = np.maximum.reduceat(self._weights, starts)
        self._first_cells = np.searchsorted(
            self._cells, np.arange(term_count + 1) * self.blocks
        )

    def search(self, queries: SparseVectors, k: int) -> Neighbours:
        """Return the ``k`` most similar vectors for each query, breaking ties by lowest index."""
        top_k = np.zeros((len(queries), k), np.int64)
        visits = 0
        nonempty = np.flatnonzero(queries.lengths)
        cell_counts = queries.lengths[nonempty] * max(self.blocks, self._block_size)
        for batch in slice_by_size(cell_counts, _CELLS_PER_BATCH):
            top_k[nonempty[batch]], batch_visits = self._best_ranks(
                queries[nonempty[batch]], k
            )
            visits += batch_visits
        scores, reverse_ids = np.divmod(top_k[:, ::-1], self._size + 1)
        return Neighbours(
            np.where(scores > 0, self._size - reverse_ids, -1), scores / _SCALE, visits
        )

    def _best_ranks(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, int]:
        """Return each query's top-k ranks in ascending order, and the number of blocks visited.

        A rank is an integer sort key that encodes the similarity, then the reversed vector index.
        """
        bounds = np.ceil(self._bounds(queries) * _SCALE)
        top_k = np.zeros((len(queries), k), np.int64)
        active = np.arange(len(queries))
        visits = 0
        for next_blocks in np.argsort(-bounds).T:
            thresholds = np.maximum(top_k[active, 0] // (self._size + 1), 1)
            active = active[bounds[active, next_blocks[active]] >= thresholds]
            if not len(active):
                break
            block_ids = next_blocks[active]
            scores = np.rint(
                self._similarities(queries[active], block_ids) * _SCALE
            ).astype(np.int64)
            ranks = scores * (self._size + 1) + self._size - self._members[block_ids]
            top_k[active] = np.sort(np.hstack([top_k[active], ranks]))[:, -k:]
            visits += len(active)
        return top_k, visits

    def _bounds(self, queries: SparseVectors) -> np.ndarray:
        """Compute an upper bound on each query's score in each block."""
        starts = self._first_cells[queries.terms]
        counts = self._first_cells[queries.terms + 1] - starts
        entries = list_parent_indices(counts)
        cells = starts[entries] + list_item_positions(counts)
        bins = (
            list_parent_indices(queries.lengths)[entries] * self.blocks
            + self._cells[cells] % self.blocks
        )
        products = queries.weights[entries] * self._maxima[cells]
        sums = np.bincount(bins, products, len(queries) * self.blocks)
        return sums.reshape(len(queries), self.blocks)

    def _similarities(
        self, queries: SparseVectors, block_ids: np.ndarray
    ) -> np.ndarray:
        """Score each query against every vector in its block, using the query terms' postings."""
        query_ids = list_parent_indices(queries.lengths)
        cell_ids = queries.terms * self.blocks + block_ids[query_ids]
        starts = self._starts[np.searchsorted(self._cells, cell_ids)]
        counts = (
            self._starts[np.searchsorted(self._cells, cell_ids, side="right")] - starts
        )
        entries = list_parent_indices(counts)
        postings = starts[entries] + list_item_positions(counts)
        bins = query_ids[entries] * self._block_size + self._slots[postings]
        products = queries.weights[entries] * self._weights[postings]
        sums = np.bincount(bins, products, len(queries) * self._block_size)
        return sums.reshape(len(queries), self._block_size)


@dataclass(frozen=True)
class Neighbours:
    """Search results with one row per query, nearest first.

    Rows are padded with index -1 and similarity 0 if too few vectors share a term with the query.
    """

    vectors: np.ndarray
    similarities: np.ndarray
    blocks_visited: int
