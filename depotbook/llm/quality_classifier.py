"""Quality scoring with regularised quadratic discriminant analysis of document statistics.

Each class is a Gaussian over the transformed statistics. Its covariance is shrunk towards the
pooled covariance and towards the identity, as in Friedman, "Regularized Discriminant Analysis"
(1989). Spark sums the moments of all labelled rows; only those sums are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from depotbook.llm.arrays import to_list_array
from depotbook.llm.corpus import normalize_binary_labels, select_text
from depotbook.llm.tasks import Columns, map_batches, map_texts
from depotbook.llm.text_statistics import TextStatistics
from depotbook.storage.scratch import materialize

FEATURES = (
    "words",
    "word_length",
    "letters",
    "capitals",
    "digits",
    "symbols",
    "stops_and_commas",
    "short_words",
    "words_without_letters",
    "distinct_words",
    "top_word",
    "repeated_words",
    "duplicate_lines",
)
_SHORT_WORD_LENGTH = 3


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = 0.02,
    shrinkage: float = 0.05,
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``) and assign every row a ``score`` from 0 to 1.

    The score is the probability of label 1 and depends only on the text, so duplicates get the same
    score. An empty text has all-zero features and is scored normally. Labels that are null or match
    no document are ignored. If either class has no examples, every score is the smoothed proportion
    of label 1, which is 0.5 when there are no labels.
    """
    features = materialize(extract_document_features(docs))
    examples = features.join(normalize_binary_labels(labels), "doc_id")
    return GaussianDiscriminant.fit(examples, pooling, shrinkage).score(features)


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``features`` array in ``FEATURES`` order.

    Features are transformed to be closer to normally distributed. Sizes are log-transformed, and
    proportions use the arcsine square root transform, which stabilises their variance near 0 and 1.
    """
    return map_texts(
        select_text(docs), _extract_block_features, "features array<double>"
    )


def _extract_block_features(block: pa.RecordBatch) -> Columns:
    def arcsine_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(numerator / np.maximum(denominator, 1)))

    stats = TextStatistics(block["text"])
    words = stats.words
    characters = stats.characters
    word_chars = stats.word_chars()
    letter_counts = characters.count_category("L")
    features = {
        "words": np.log1p(words.lengths),
        "word_length": np.log1p(word_chars / np.maximum(words.lengths, 1)),
        "letters": arcsine_ratio(words.count(letter_counts), word_chars),
        "capitals": arcsine_ratio(
            words.count(characters.count_category("Lu")), word_chars
        ),
        "digits": arcsine_ratio(
            words.count(characters.count_category("N")), word_chars
        ),
        "symbols": arcsine_ratio(stats.symbols(), word_chars),
        "stops_and_commas": arcsine_ratio(
            words.count(characters.count_listed(".,")), word_chars
        ),
        "short_words": arcsine_ratio(
            words.count(stats.word_sizes <= _SHORT_WORD_LENGTH), words.lengths
        ),
        "words_without_letters": arcsine_ratio(
            words.count(letter_counts == 0), words.lengths
        ),
        "distinct_words": arcsine_ratio(words.distinct(), words.lengths),
        "top_word": arcsine_ratio(stats.top_word_uses(), words.lengths),
        "repeated_words": arcsine_ratio(stats.repeated_words(), words.lengths),
        "duplicate_lines": arcsine_ratio(stats.duplicate_lines(), stats.lines.lengths),
    }
    matrix = np.column_stack([features[name] for name in FEATURES])
    return {
        "features": to_list_array(matrix.ravel(), np.full(len(matrix), len(FEATURES)))
    }


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian, with its covariance's Cholesky factor computed at fit time."""

    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's log density, up to a constant shared by both classes."""
        whitened = np.linalg.solve(self.factor, (samples - self.mean).T)
        return -0.5 * (whitened**2).sum(axis=0) - np.log(np.diag(self.factor)).sum()


@dataclass(frozen=True)
class GaussianDiscriminant:
    """The prior log odds of label 1, and the Gaussians of labels 0 and 1 if both were seen."""

    prior: float
    classes: tuple[Gaussian, ...]

    @classmethod
    def fit(
        cls, examples: DataFrame, pooling: float, shrinkage: float
    ) -> GaussianDiscriminant:
        """Fit the model to a DataFrame with ``features`` and ``label`` columns.

        Args:
            pooling: Weight of the pooled covariance in each class covariance, in [0, 1].
            shrinkage: Weight of the diagonal matrix of overall feature variances, in (0, 1].
        """
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError("pooling must be in [0, 1] and shrinkage in (0, 1]")
        moments = _compute_moments(examples)
        class_counts = moments[:, 0, 0]
        prior = float(np.log((class_counts[1] + 1) / (class_counts[0] + 1)))
        if not class_counts.all():
            return cls(prior, ())
        means, covariances = zip(*map(_mean_and_covariance, moments))
        pooled = np.average(covariances, axis=0, weights=class_counts)
        variances = np.diag(_mean_and_covariance(moments.sum(axis=0))[1])
        target = np.diag(np.where(variances > 1e-9, variances, 1))
        blended = (
            (1 - pooling) * class_cov + pooling * pooled for class_cov in covariances
        )
        factors = (
            np.linalg.cholesky((1 - shrinkage) * c + shrinkage * target)
            for c in blended
        )
        return cls(prior, tuple(map(Gaussian, means, factors)))

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        if not self.classes:
            return np.full(len(samples), self.prior)
        negative, positive = self.classes
        return (
            self.prior + positive.log_density(samples) - negative.log_density(samples)
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``log_odds`` per ``extract_document_features`` row."""

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                log_odds = self.log_odds(_to_feature_matrix(batch))
                score = np.exp(-np.logaddexp(0, -log_odds))
                yield {"doc_id": batch["doc_id"], "score": score, "log_odds": log_odds}

        return map_batches(
            features, score_batches, "doc_id long, score double, log_odds double"
        )


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["features"].flatten().to_numpy().reshape(-1, len(FEATURES))


def _compute_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of the augmented vectors ``[1, *features]`` for each label."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            samples, labels = (
                np.insert(_to_feature_matrix(batch), 0, 1, axis=1),
                batch["label"].to_numpy(),
            )
            sums = np.ravel(
                [x.T @ x for x in (samples[labels == 0], samples[labels == 1])]
            )
            yield {"cell": np.arange(len(sums)), "total": sums}

    partial_sums = map_batches(
        examples.select("features", "label"),
        compute_partial_sums,
        "cell int, total double",
    )
    moments = np.zeros((2, len(FEATURES) + 1, len(FEATURES) + 1))
    for cell, total in partial_sums.groupBy("cell").sum("total").collect():
        moments.flat[cell] = total
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
