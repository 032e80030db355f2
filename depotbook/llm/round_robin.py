"""Deficit round robin over token queues, computable from any round without shared state.

In each round every queue is credited its quantum and sends as many whole tokens as it has credit
for. The rest, its deficit, is carried to the next round (Shreedhar and Varghese, "Efficient Fair
Queuing Using Deficit Round Robin", 1996). When a queue is exhausted the others share its quantum.

The number of tokens a queue has sent is therefore the floor of its cumulative credit, which is a
known function of the round. Each partition can compute its own starting deficits, so all
partitions run in parallel and produce the same schedule as a sequential loop.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from depotbook.llm.arrays import is_run_start, list_parent_indices, list_item_positions

# Maximum turns per round within a group. Computing a span's position takes one step per turn.
_INNER_TURNS = 64


@dataclass(frozen=True)
class ScheduledSpans:
    """Token spans: owning document, start offset in that document, length and output position."""

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    position: np.ndarray

    def cut_at_multiples(self, size: int) -> ScheduledSpans:
        first_window = self.position // size
        window_counts = (self.position + self.length - 1) // size - first_window + 1
        span_idx = list_parent_indices(window_counts)
        window = first_window[span_idx] + list_item_positions(window_counts)
        begin = np.maximum(self.position[span_idx], window * size)
        end = np.minimum((self.position + self.length)[span_idx], (window + 1) * size)
        start = self.start[span_idx] + begin - self.position[span_idx]
        return ScheduledSpans(self.owner[span_idx], start, end - begin, begin)


class DeficitRoundRobin:
    """Scheduler for queues holding ``totals`` tokens, served in proportion to ``weights``."""

    def __init__(self, totals: np.ndarray, weights: np.ndarray, round_tokens: int):
        self._totals = totals
        self._weights = weights
        self._round_tokens = round_tokens
        self._rounds = -(-int(totals.sum()) // round_tokens)
        # A queue's credit is its weight times virtual time, which speeds up as other queues drain.
        self._dry_at = totals / weights
        self._marks = np.concatenate([[0], np.unique(self._dry_at)])
        self._offered = np.minimum(totals, weights * self._marks[:-1, None]).sum(axis=1)
        self._busy = (weights * (self._dry_at > self._marks[:-1, None])).sum(axis=1)

    def turns(
        self, queue: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> ScheduledSpans:
        """Schedule documents, given each one's queue, token offset in it and token count."""
        # No full turn is shorter than the initial quantum, so these probes hit every turn.
        quantum = self._weights / self._weights.sum() * self._round_tokens
        stride = np.maximum(quantum.astype(np.int64) - 1, 1)[queue]
        probe_counts = (lengths - 1) // stride + 2
        owner = list_parent_indices(probe_counts)
        probe_offsets = offsets[owner] + np.minimum(
            list_item_positions(probe_counts) * stride[owner], lengths[owner] - 1
        )
        rounds = self._round_of(queue[owner], probe_offsets)
        is_new = is_run_start(owner, rounds)
        owner = owner[is_new]
        start_time = self._clock(rounds[is_new])
        end_time = self._clock(rounds[is_new] + 1)
        span_queue = queue[owner]
        begin = np.maximum(self._sent(span_queue, start_time), offsets[owner])
        end = np.minimum(self._sent(span_queue, end_time), (offsets + lengths)[owner])
        position = begin.copy()
        for other in range(len(self._totals)):
            position += (other != span_queue) * self._sent(
                other, np.where(other < span_queue, end_time, start_time)
            )
        return ScheduledSpans(owner, begin - offsets[owner], end - begin, position)

    def _clock(self, rounds: np.ndarray) -> np.ndarray:
        total_credit = rounds * self._round_tokens
        phase = np.searchsorted(self._offered, total_credit, side="right") - 1
        virtual_time = (
            self._marks[phase]
            + (total_credit - self._offered[phase]) / self._busy[phase]
        )
        virtual_time = np.minimum(virtual_time, self._marks[phase + 1])
        return np.where(rounds >= self._rounds, self._marks[-1], virtual_time)

    def _sent(self, queue: np.ndarray | int, virtual_time: np.ndarray) -> np.ndarray:
        credit = np.minimum(
            self._weights[queue] * virtual_time, self._totals[queue]
        ).astype(np.int64)
        return np.where(
            virtual_time >= self._dry_at[queue], self._totals[queue], credit
        )

    def _round_of(self, queue: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Binary search for the round that sends each token: the last to start with it queued."""
        rounds = np.zeros(len(offsets), np.int64)
        for bit in reversed(range(self._rounds.bit_length())):
            candidate = rounds + (1 << bit)
            rounds = np.where(
                self._sent(queue, self._clock(candidate)) <= offsets, candidate, rounds
            )
        return rounds


class NestedRoundRobin:
    """Hierarchical scheduler for any number of queues, split into groups at ``group_starts``.

    Each group is scheduled as a single queue whose tokens are the output of a round robin over its
    members. Every queue therefore keeps its own deficit, while the cost of positioning a span is
    only logarithmic in the number of queues.
    """

    def __init__(
        self,
        totals: np.ndarray,
        weights: np.ndarray,
        round_tokens: int,
        group_starts: np.ndarray,
    ):
        group_totals, group_weights = (
            np.add.reduceat(values, group_starts) for values in (totals, weights)
        )
        self._outer = DeficitRoundRobin(group_totals, group_weights, round_tokens)
        self._firsts, self._inner = group_starts, {}
        sizes = np.diff(group_starts, append=len(totals))
        for group in np.flatnonzero(sizes > 1):
            members = slice(group_starts[group], group_starts[group] + sizes[group])
            step = 1
            while step * _INNER_TURNS < sizes[group]:
                step *= _INNER_TURNS
            quantum = max(
                int(round_tokens * group_weights[group] / group_weights.sum()), 1
            )
            self._inner[group] = NestedRoundRobin(
                totals[members],
                weights[members],
                quantum,
                np.arange(0, sizes[group], step),
            )

    def turns(
        self, queue: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> ScheduledSpans:
        """Schedule documents, given each one's queue, token offset in it and token count."""
        group = np.searchsorted(self._firsts, queue, side="right") - 1
        is_nested = np.isin(group, list(self._inner))
        leaf_idx = np.flatnonzero(~is_nested)
        parts = [
            (leaf_idx, np.zeros_like(leaf_idx), lengths[leaf_idx], offsets[leaf_idx])
        ]
        for group_id in np.unique(group[is_nested]):
            doc_idx = np.flatnonzero(group == group_id)
            inner_queue = queue[doc_idx] - self._firsts[group_id]
            inner = self._inner[group_id].turns(
                inner_queue, offsets[doc_idx], lengths[doc_idx]
            )
            parts.append(
                (doc_idx[inner.owner], inner.start, inner.length, inner.position)
            )
        owner, start, length, position = map(np.concatenate, zip(*parts))
        order = np.argsort(owner, kind="stable")
        outer = self._outer.turns(group[owner[order]], position[order], length[order])
        span_idx = order[outer.owner]
        return ScheduledSpans(
            owner[span_idx], start[span_idx] + outer.start, outer.length, outer.position
        )
