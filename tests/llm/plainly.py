"""Naive reference implementations used to verify the text operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction
from math import log10

import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def fingerprint(text: str | None, shingle_size: int = 3) -> int:
    tokens = words(lowercase_ascii(text))
    shingles = [
        tokens[i : i + shingle_size]
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in bit_columns),
        2,
    )


def components(fingerprints: dict[int, int], max_distance: int = 3) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    labels = {}
    unvisited = dict(sorted(fingerprints.items()))
    while unvisited:
        root = next(iter(unvisited))
        frontier = [(root, unvisited.pop(root))]
        for node, bits in frontier:
            labels[node] = root
            neighbors = [
                other
                for other, other_bits in unvisited.items()
                if (bits ^ other_bits).bit_count() <= max_distance
            ]
            frontier += [(other, unvisited.pop(other)) for other in neighbors]
    return labels


def surface_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def repeated_spans(
    texts: dict[int, str | None], window_size: int
) -> dict[int, list[tuple[int, int]]]:
    seen, spans_by_doc = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        spans_by_doc[doc_id] = [match.span() for match in re.finditer(b"x+", mask)]
    return spans_by_doc


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, stop in reversed(spans):
        del data[start:stop]
    return bytes(data)


def deficit_round_robin(
    totals: list[int], weights: list[Fraction], round_tokens: int
) -> list[int]:
    """Return the queue index of each scheduled token, using one deficit counter per queue."""
    remaining = list(totals)
    deficits = [Fraction(0)] * len(totals)
    schedule = []
    while any(remaining):
        budget = Fraction(round_tokens)
        while budget and (
            active := [q for q in range(len(remaining)) if deficits[q] < remaining[q]]
        ):
            total_weight = sum(weights[q] for q in active)
            step = min(
                budget / total_weight,
                *((remaining[q] - deficits[q]) / weights[q] for q in active),
            )
            budget -= step * total_weight
            for queue in active:
                deficits[queue] += step * weights[queue]
        for queue, deficit in enumerate(deficits):
            schedule += [queue] * int(deficit)
            remaining[queue] -= int(deficit)
            deficits[queue] -= int(deficit)
    return schedule


class KneserNey:
    """Recursive interpolated modified Kneser-Ney model; None is the start and end token."""

    def __init__(self, texts: list[str | None], order: int, min_count: int):
        self.order = order
        raw_counts = Counter(
            tuple(tokens[end - n : end])
            for tokens in map(self._tokens, texts)
            for n in range(1, order + 1)
            for end in range(max(n, 2), len(tokens) + 1)
        )
        self.listed = {
            ngram for ngram, count in raw_counts.items() if count >= min_count
        }
        continuation_counts = defaultdict(list)
        for ngram, count in raw_counts.items():
            continuation_counts[ngram[1:]].append(1 if ngram in self.listed else count)
        self.followers = defaultdict(dict)
        for ngram, count in raw_counts.items():
            self.followers[ngram[:-1]][ngram[-1]] = sum(
                continuation_counts.get(ngram, [count])
            )
        self.discounts = [
            self._discounts(context_size) for context_size in range(order)
        ]

    def log_prob(self, text: str | None) -> float:
        tokens = self._tokens(text)
        return sum(
            log10(self.prob(tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i]))
            for i in range(1, len(tokens))
        )

    def prob(self, context: tuple, word: str | None) -> float:
        backoff_prob = (
            self.prob(context[1:], word)
            if context
            else 1 / (len(self.followers[()]) + 1)
        )
        counts = self.followers.get(context)
        if not counts:
            return backoff_prob
        discounted = {
            next_word: count - self.discounts[len(context)][min(count, 3) - 1]
            for next_word, count in counts.items()
            if (*context, next_word) in self.listed
        }
        total = sum(counts.values())
        return (
            discounted.get(word, 0) / total
            + (1 - sum(discounted.values()) / total) * backoff_prob
        )

    def _discounts(self, context_size: int) -> list[float]:
        n = Counter(
            count
            for context, counts in self.followers.items()
            if len(context) == context_size
            for count in counts.values()
        )
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return discounts
        return [0.5, 1, 1.5]

    @staticmethod
    def _tokens(text: str | None) -> list[str | None]:
        return [None, *words(lowercase_ascii(text)), None]
