"""K-way merge of sorted, front-coded string runs that never re-compares a known prefix.

Each node of the tournament tree stores the loser of its match and the length of its longest common
prefix (LCP) with the winner (Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting",
2017). Along the previous winner's path, all LCP lengths are relative to that winner, as is the
front coding of its successor. Of two strings, the one with the longer LCP is smaller, so bytes are
compared only on a tie, starting after the common prefix.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

# A front-coded string: (string id, LCP length with the previous string in the run, suffix bytes).
Entry = tuple[int, int, bytes]

_EXHAUSTED: Entry = (-1, -1, b"")


def merge_runs(runs: Sequence[Iterable[Entry]]) -> tuple[list[int], list[int]]:
    """Return the string ids in sorted order and each string's LCP length with its predecessor."""
    num_runs = len(runs)
    cursors = [iter(run) for run in runs]
    heads = [b""] * num_runs
    head_ids = [None] * num_runs
    # Every run starts with an implicit empty string, so any initial tournament is valid.
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    loser_lcps = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = winners[2 * node], winners[2 * node + 1]
    run, lcp = winners[1] if num_runs else 0, 0 if num_runs else -1
    sorted_ids, lcp_lengths = [], []
    while lcp >= 0:
        if head_ids[run] is not None:
            sorted_ids.append(head_ids[run])
            lcp_lengths.append(lcp)
        head_ids[run], lcp, suffix = next(cursors[run], _EXHAUSTED)
        heads[run] = heads[run][:lcp] + suffix
        node = (run + num_runs) >> 1
        while node:
            loser_lcp = loser_lcps[node]
            if loser_lcp > lcp:
                run, losers[node] = losers[node], run
                lcp, loser_lcps[node] = loser_lcp, lcp
            elif loser_lcp == lcp >= 0:
                current_suffix = heads[run][lcp:]
                loser_suffix = heads[losers[node]][lcp:]
                if current_suffix == loser_suffix:
                    loser_lcp += len(current_suffix)
                else:
                    if loser_suffix < current_suffix:
                        run, losers[node] = losers[node], run
                    for current_byte, loser_byte in zip(current_suffix, loser_suffix):
                        if current_byte != loser_byte:
                            break
                        loser_lcp += 1
                loser_lcps[node] = loser_lcp
            node >>= 1
    return sorted_ids, lcp_lengths
