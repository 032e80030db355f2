"""Surface-level text statistics shared by the quality rules and the quality classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from depotbook.llm.arrays import factorize
from depotbook.llm.words import CodePoints, EncodedWords

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3


class TextStatistics:
    """Statistics for a batch of texts. Each method returns one integer per text."""

    def __init__(self, texts: pa.Array):
        self.words = EncodedWords.of(texts)
        self.lines = EncodedWords.lines(texts)
        self.characters = CodePoints.of(self.words.vocabulary)
        self.word_sizes = pc.utf8_length(self.words.vocabulary).to_numpy()

    def word_chars(self) -> np.ndarray:
        return self.words.count(self.word_sizes)

    def symbols(self) -> np.ndarray:
        return self.words.count(self.characters.count_listed(SYMBOLS))

    def duplicate_lines(self) -> np.ndarray:
        """Count non-blank lines that duplicate an earlier line."""
        return self.lines.lengths - self.lines.distinct()

    def top_word_uses(self) -> np.ndarray:
        max_counts = np.zeros(len(self.words.lengths), np.int64)
        np.maximum.at(max_counts, self.words.uses.owner, self.words.uses.counts)
        return max_counts

    def repeated_words(self) -> np.ndarray:
        """Count words covered by an n-gram of size ``REPEAT_WINDOW`` that repeats in the text."""
        text_indices = self.words.owner
        pair_ids = self.words.uses.numbers
        last_offset = REPEAT_WINDOW - 1
        starts = np.flatnonzero(
            text_indices[:-last_offset] == text_indices[last_offset:]
        )
        ngram_ids = pair_ids[starts]
        for offset in range(1, REPEAT_WINDOW):
            ngram_ids, _ = factorize(
                ngram_ids * len(pair_ids) + pair_ids[starts + offset]
            )
            is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
            starts = starts[is_repeated]
            ngram_ids = ngram_ids[is_repeated]
        is_covered = np.zeros(len(text_indices), bool)
        for offset in range(REPEAT_WINDOW):
            is_covered[starts + offset] = True
        return np.bincount(text_indices[is_covered], minlength=len(self.words.lengths))
