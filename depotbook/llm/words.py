"""Dictionary encoding of the words in a batch of texts, using a per-batch vocabulary."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from depotbook.llm.arrays import (
    strings_to_buffers,
    factorize,
    lengths_to_offsets,
    list_parent_indices,
    list_item_positions,
)


@dataclass(frozen=True)
class EncodedWords:
    """Word ``i`` of the batch is ``vocabulary[codes[i]]``; text ``t`` has ``lengths[t]`` words."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts into words on ASCII whitespace."""
        return cls._listed(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> EncodedWords:
        """Encode each non-blank line as a single word."""
        return cls._listed(pc.split_pattern(texts, "\n"))

    @classmethod
    def letter_runs(cls, texts: pa.Array) -> EncodedWords:
        """Split texts into lowercased runs of letters and combining marks."""
        words = cls.of(texts)
        lowercased = pc.utf8_lower(words.vocabulary)
        runs = cls._listed(pc.split_pattern_regex(lowercased, r"[^\pL\pM]+"))
        counts = runs.lengths[words.codes]
        run_indices = np.repeat(
            lengths_to_offsets(runs.lengths)[words.codes], counts
        ) + list_item_positions(counts)
        return cls(runs.vocabulary, runs.codes[run_indices], words.count(runs.lengths))

    @classmethod
    def _listed(cls, word_lists: pa.ListArray) -> EncodedWords:
        encoded = pc.dictionary_encode(word_lists.flatten())
        codes = encoded.indices.to_numpy()
        trimmed_lengths = pc.binary_length(
            pc.ascii_trim_whitespace(encoded.dictionary)
        ).to_numpy()
        non_blank = (trimmed_lengths > 0)[codes]
        text_indices = list_parent_indices(pc.list_value_length(word_lists).to_numpy())[
            non_blank
        ]
        return cls(
            encoded.dictionary,
            codes[non_blank],
            np.bincount(text_indices, minlength=len(word_lists)),
        )

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return list_parent_indices(self.lengths)

    def count(self, weights: np.ndarray) -> np.ndarray:
        """Sum integer ``weights``, one per vocabulary entry, over the words of each text."""
        return np.diff(
            lengths_to_offsets(weights[self.codes])[lengths_to_offsets(self.lengths)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across batches."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, entries), np.uint64, len(entries))

    @cached_property
    def uses(self) -> TextWordPairs:
        vocabulary_size = max(len(self.vocabulary), 1)
        pair_ids, pairs = factorize(self.owner * vocabulary_size + self.codes)
        return TextWordPairs(
            pair_ids, *np.divmod(pairs, vocabulary_size), np.bincount(pair_ids)
        )

    def distinct(self) -> np.ndarray:
        """Count the distinct words in each text."""
        return np.bincount(self.uses.owner, minlength=len(self.lengths))


@dataclass(frozen=True)
class TextWordPairs:
    """Distinct (text, word) pairs ordered by text, and the pair id of each word occurrence."""

    numbers: np.ndarray
    owner: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class CodePoints:
    """The flattened code points of a string array, each with the index of its parent string."""

    points: np.ndarray
    owner: np.ndarray
    strings: int

    @classmethod
    def of(cls, strings: pa.Array) -> CodePoints:
        joined = strings_to_buffers(strings)[0].tobytes().decode()
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        return cls(
            points,
            list_parent_indices(pc.utf8_length(strings).to_numpy()),
            len(strings),
        )

    def count_listed(self, chars: str) -> np.ndarray:
        """Count the characters of each string that appear in ``chars``."""
        mask = np.isin(
            self.points, np.array(list(map(ord, chars)), "<u4"), kind="table"
        )
        return np.bincount(self.owner[mask], minlength=self.strings)

    def count_category(self, category: str) -> np.ndarray:
        """Count the characters of each string in a Unicode category, such as L or Lu."""
        chars = (
            char
            for char in self._present
            if unicodedata.category(char).startswith(category)
        )
        return self.count_listed("".join(chars))

    @cached_property
    def _present(self) -> str:
        return "".join(map(chr, np.flatnonzero(np.bincount(self.points))))
