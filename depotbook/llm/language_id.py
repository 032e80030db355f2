"""Language identification using bit-sliced Bloom filters of character n-grams.

All languages use the same hash functions, and each cell of the filter is a bit mask with one bit
per language. ANDing an n-gram's cells therefore tests its membership in all languages at once.
A text's hits are counted per language and corrected for that language's false-positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotbook.llm.arrays import extend_hash
from depotbook.llm.corpus import select_text
from depotbook.llm.tasks import (
    Columns,
    blocks,
    map_batches,
    map_texts,
    preaggregate_counts,
)
from depotbook.llm.words import CodePoints, EncodedWords
from depotbook.storage.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_MAX_NGRAM_LENGTH = 4
_CELL_BITS = 20
_NUM_PROBES = 3


def identify_languages(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Fit on the ``text`` and ``lang`` of ``training``, then predict a language for each document."""
    return LanguageBloomFilters.fit(training).predict(docs)


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Per-language Bloom filters stored in a single bit-sliced array.

    Attributes:
        languages: The language labels, in descending order of training text volume.
        cells: One bit mask per cell. With ``MAX_LANGUAGES`` languages this takes 64 MB.
        false_positives: The false-positive rate of each language's filter.
    """

    languages: tuple[str, ...]
    cells: np.ndarray
    false_positives: np.ndarray

    @classmethod
    def fit(
        cls, training: DataFrame, *, min_share: float = 2e-5, min_ratio: float = 0.25
    ) -> LanguageBloomFilters:
        """Count n-grams in rows with a non-null ``lang`` and insert those typical of each language.

        In a large corpus every language contains text from the others, so presence alone is not
        informative.

        Args:
            min_share: The minimum relative frequency of an n-gram within its language. Its
                reciprocal bounds the number of entries per language, regardless of corpus size.
            min_ratio: The minimum ratio of that frequency to the n-gram's highest in any language.
        """
        labelled = select_text(training, F.col("lang").cast("string")).filter(
            F.col("lang").isNotNull()
        )
        partial_counts = map_batches(
            labelled, _count_ngrams, "lang string, ngram long, count long"
        )
        counts = materialize(
            partial_counts.groupBy("ngram", "lang").agg(F.sum("count").alias("count"))
        )
        totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
        ranked = (
            totals.orderBy(F.desc("total"), "lang").limit(MAX_LANGUAGES + 1).toArrow()
        )
        if len(ranked) > MAX_LANGUAGES:
            raise ValueError(f"a filter has bits for at most {MAX_LANGUAGES} languages")
        indexed = ranked.append_column("bit", pa.array(range(len(ranked)), pa.int16()))
        lang_lookup = F.broadcast(training.sparkSession.createDataFrame(indexed))
        share = F.col("count") / F.col("total")
        frequent = counts.join(lang_lookup, "lang").filter(share >= min_share)
        with_max_share = frequent.withColumn(
            "highest", F.max(share).over(Window.partitionBy("ngram"))
        )
        members = with_max_share.filter(share >= min_ratio * F.col("highest")).select(
            "ngram", "bit"
        )
        return cls.of(tuple(ranked["lang"].to_pylist()), members.toArrow())

    @classmethod
    def of(cls, languages: tuple[str, ...], members: pa.Table) -> LanguageBloomFilters:
        """Build the filters, inserting each ``ngram`` in ``members`` for language index ``bit``."""
        cells = np.zeros((1 << _CELL_BITS, -(-len(languages) // 8)), np.uint8)
        byte, bit = np.divmod(members["bit"].to_numpy(), 8)
        for cell in _probe_indices(members["ngram"].to_numpy()):
            np.bitwise_or.at(cells, (cell, byte), (1 << bit).astype(np.uint8))
        fill_ratios = [
            _slice(cells, lang_idx).mean() for lang_idx in range(len(languages))
        ]
        return cls(languages, cells, np.array(fill_ratios) ** _NUM_PROBES)

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a bit mask per n-gram of the languages that may contain it."""
        return np.bitwise_and.reduce(
            [self.cells.take(cell, axis=0) for cell in _probe_indices(ngrams)]
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` (that language's share of corrected hits).

        Texts without letters get ``und`` with score 0, as do all texts if the model has no
        languages. Ties, such as when no language matches a text's letters, resolve to the language
        with the most training text.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        added_schema = "lang_pred string, score double"
        return map_texts(
            select_text(docs),
            lambda block: broadcast_model.value._decide(block["text"]),
            added_schema,
        )

    def corrected_hits(self, words: EncodedWords) -> np.ndarray:
        """Return an unbiased estimate of the number of matching n-grams per language and text."""
        ngrams, word_indices = _hash_char_ngrams(words.vocabulary)
        masks = self.masks(ngrams)
        vocab_size = len(words.vocabulary)
        ngrams_per_text = words.count(np.bincount(word_indices, minlength=vocab_size))
        hits = np.zeros((len(self.languages), len(ngrams_per_text)))
        for lang_idx, fp_rate in enumerate(self.false_positives):
            raw_hits = words.count(
                np.bincount(word_indices, _slice(masks, lang_idx), vocab_size).astype(
                    np.int64
                )
            )
            hits[lang_idx] = (raw_hits - fp_rate * ngrams_per_text) / max(
                1 - fp_rate, 1e-9
            )
        return hits

    def _decide(self, texts: pa.Array) -> Columns:
        words = EncodedWords.letter_runs(texts)
        hits = np.vstack(
            [np.maximum(self.corrected_hits(words), 0), np.zeros(len(texts))]
        )
        has_letter = (
            words.count(CodePoints.of(words.vocabulary).count_category("L")) > 0
        )
        best_idx = np.where(has_letter, hits.argmax(axis=0), len(self.languages))
        score = hits[best_idx, np.arange(len(texts))] / np.maximum(
            hits.sum(axis=0), 1e-9
        )
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            "score": score,
        }


def _probe_indices(ngrams: np.ndarray) -> Iterator[np.ndarray]:
    return (
        (ngrams >> probe * _CELL_BITS) & ((1 << _CELL_BITS) - 1)
        for probe in range(_NUM_PROBES)
    )


def _slice(masks: np.ndarray, lang_idx: int) -> np.ndarray:
    return (masks[:, lang_idx // 8] >> lang_idx % 8) & 1


def _hash_char_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the character n-gram hashes of the space-padded words and each n-gram's word index."""
    padded = CodePoints.of(
        pc.binary_join_element_wise(" ", vocabulary.cast(pa.string()), " ", "")
    )
    hashes = np.zeros(len(padded.points) + 1, np.uint64)
    results = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = extend_hash(hashes[:-1], padded.points[offset:])
        word_indices = padded.owner[offset:]
        within_word = (
            word_indices == padded.owner[: len(word_indices)]
            if offset
            else padded.points != ord(" ")
        )
        results.append((hashes[within_word].view(np.int64), word_indices[within_word]))
    return tuple(map(np.concatenate, zip(*results)))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def count_batch(rows: pa.RecordBatch) -> Iterator[Columns]:
        for block in blocks([rows]):
            words = EncodedWords.letter_runs(block["text"])
            ngrams, word_indices = _hash_char_ngrams(words.vocabulary)
            occurrences = np.bincount(words.codes, minlength=len(words.vocabulary))[
                word_indices
            ]
            yield {
                "ngram": ngrams[occurrences > 0],
                "count": occurrences[occurrences > 0],
            }

    def count_by_language() -> Iterator[pa.Table]:
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                lang_rows = batch.filter(pc.equal(batch["lang"], language))
                for counts in preaggregate_counts(count_batch(lang_rows), ["ngram"]):
                    yield counts.append_column("lang", pa.repeat(language, len(counts)))

    return preaggregate_counts(count_by_language(), ["lang", "ngram"])
