"""Fuzzy hashing of 64-bit fingerprints with the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords, its *nearest*
codeword. The words one bit away from it decode to at most six distinct codewords, its *nearby*
codewords. So if two words differ in at most one bit, each one's nearest codeword is among the
other's nearby codewords.

A fingerprint is split into three segments. Three differing bits either leave one segment equal and
another off by at most one bit, or fall one into each segment and leave half of the third equal.
Each case has a hash table keyed by the exactly matching bits and the codewords of the segments that
may differ.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 3

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_NUM_NEARBY_CODEWORDS = 6

# Bit fields are (offset, width); hash tables are (exact-match field, fuzzy-match fields).
_SEGMENTS = ((0, 21), (21, 21), (42, 22))
_THIRD_SEGMENT_HALVES = ((42, 11), (53, 11))
_HASH_TABLE_SEGMENTS = (
    *(
        (exact_field, (fuzzy_field,))
        for exact_field, fuzzy_field in permutations(_SEGMENTS, 2)
    ),
    *((half, _SEGMENTS[:2]) for half in _THIRD_SEGMENT_HALVES),
)


def find_nearest_codeword(words: np.ndarray) -> np.ndarray:
    """Return the index of each word's nearest codeword."""
    return (words ^ _build_error_patterns()[_compute_syndromes(words)]) >> _CHECK_BITS


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per word. The nearest comes first and also pads unused slots."""
    return (
        find_nearest_codeword(words)[:, None]
        ^ _build_nearby_offsets()[_compute_syndromes(words)]
    )


def generate_fuzzy_keys(
    fingerprints: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate fuzzy hash keys as parallel arrays of (fingerprint index, key, is canonical key).

    A canonical key uses only nearest codewords. If two fingerprints are within ``MAX_DISTANCE``
    bits, one has a key that is a canonical key of the other. The relation is symmetric, so keys
    below a fingerprint's own canonical key are omitted.
    """
    results = []
    for table_idx, (exact_field, fuzzy_fields) in enumerate(_HASH_TABLE_SEGMENTS):
        keys = (
            _extract_bit_field(fingerprints, *exact_field) * len(_HASH_TABLE_SEGMENTS)
            + table_idx
        )[:, None]
        for segment in fuzzy_fields:
            codewords = find_nearby_codewords(
                _extract_bit_field(fingerprints, *segment)
            )
            keys = (keys[:, :, None] << _INDEX_BITS | codewords[:, None, :]).reshape(
                len(keys), -1
            )
        canonical_keys, keys = keys[:, :1], np.sort(keys)
        rows, cols = np.nonzero(
            (keys >= canonical_keys) & (np.diff(keys, prepend=-1) > 0)
        )
        results.append((rows, keys[rows, cols], (keys == canonical_keys)[rows, cols]))
    return tuple(map(np.concatenate, zip(*results)))


def _extract_bit_field(fingerprints: np.ndarray, offset: int, width: int) -> np.ndarray:
    return (fingerprints >> offset) & ((1 << width) - 1)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


@cache
def _build_error_patterns() -> np.ndarray:
    """Build a lookup table from each syndrome to its unique error pattern of at most three bits."""
    bits = [1 << position for position in range(_WORD_BITS)]
    patterns = np.array(
        [sum(subset) for weight in range(4) for subset in combinations(bits, weight)]
    )
    return patterns[np.argsort(_compute_syndromes(patterns))]


@cache
def _build_nearby_offsets() -> np.ndarray:
    """Build a lookup table of XOR offsets from the nearest codeword index to the nearby ones.

    The code is linear, so the offsets depend only on the syndrome.
    """
    offsets = np.zeros((len(_build_error_patterns()), _NUM_NEARBY_CODEWORDS), np.int64)
    for row, codewords in zip(
        offsets,
        find_nearest_codeword(
            _build_error_patterns()[:, None] ^ (1 << np.arange(_WORD_BITS))
        ),
    ):
        distinct = np.unique(codewords)
        row[: len(distinct)] = distinct
    return offsets
