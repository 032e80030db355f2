"""Toxicity scoring by k-nearest neighbours with TF-IDF cosine similarity.

Abuse usually amounts to a few words in a text on any topic, so neighbours over the full vocabulary
would only match on topic. The vocabulary is therefore limited to terms associated with the label,
selected by a likelihood-ratio test (Yang and Pedersen, "A Comparative Study on Feature Selection in
Text Categorization", 1997). Document frequencies come from the whole corpus, and the search is
exact. Cosine similarity cannot distinguish a single toxic word from sustained abuse, so vote
calibration also uses the number of matching words as a feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotbook.llm.arrays import extend_hash, to_list_array
from depotbook.llm.block_max import BlockMaxIndex, Neighbours, SparseVectors
from depotbook.llm.corpus import (
    DOC_KEY_COLUMNS,
    normalize_binary_labels,
    select_text_with_hash,
    doc_sort_key,
)
from depotbook.llm.tasks import Columns, map_batches, map_texts
from depotbook.llm.words import EncodedWords
from depotbook.storage.scratch import materialize

_STEM_LENGTH = 5
_MAX_TERM_LENGTH = 64
# Critical value of the likelihood-ratio statistic at p = 0.0001.
_MIN_EVIDENCE = 15.1
_MIN_ODDS_RATIO = 8
_CALIBRATION_FOLDS = 5
# Additive smoothing for each class's votes, and the L2 penalty towards the uncalibrated model.
_VOTE_SMOOTHING = 0.05
_RIDGE_PENALTY = 0.1


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    neighbours: int = 10,
    max_examples: int = 20_000,
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``) and assign every row a ``score`` from 0 to 1.

    The score depends only on the text. A text that shares no term with any example, such as an
    empty text, has no evidence and gets the calibrated baseline score for such texts. Similarity
    ties go to the smaller id. Labels that are null or match no document are ignored; if none
    remain, every score is 0.5.

    Args:
        neighbours: Number of examples that vote, each weighted by its squared cosine similarity.
        max_examples: Maximum number of labelled documents to use, sampled by a hash of their ids.
            A fifth are held out to calibrate the votes by logistic regression. The index is
            broadcast and has one entry per selected term in each training example.

    Returns:
        ``doc_id``, ``score``, the ``terms`` found in the text, and the ``evidence``: ``doc_id``,
        ``label`` and ``similarity`` of the examples that voted, nearest first.
    """
    sample = _sample_labelled_documents(docs, labels, max_examples)
    class_counts = dict(sample.filter("teaches").groupBy("label").count().collect())
    n_clean = class_counts.get(0, 0)
    n_toxic = class_counts.get(1, 0)
    vocabulary = _select_toxic_terms(sample.filter("teaches"), n_clean, n_toxic)
    term_counts = materialize(_count_terms(select_text_with_hash(docs), vocabulary))
    vectorizer = _TfidfVectorizer(
        vocabulary, _compute_idf(term_counts, len(vocabulary))
    )
    labelled = term_counts.join(
        F.broadcast(sample.drop("terms")), DOC_KEY_COLUMNS
    ).dropDuplicates(DOC_KEY_COLUMNS)
    labelled = labelled.toArrow().sort_by(
        [(name, "ascending") for name in DOC_KEY_COLUMNS]
    )
    examples = labelled.filter(labelled["teaches"])
    index = BlockMaxIndex(vectorizer.vectors(examples), len(vocabulary))
    coefs = np.array([1, 0, np.log((n_toxic + 1) / (n_clean + 1))])
    model = _KnnClassifier(
        vectorizer, index, examples.select(["doc_id", "label"]), neighbours, coefs
    )
    model = model.calibrated(labelled.filter(pc.invert(labelled["teaches"])))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(broadcast_model.value.judge, batches)

    evidence_type = "array<struct<doc_id long, label int, similarity double>>"
    schema = f"doc_id long, score double, terms array<string>, evidence {evidence_type}"
    return map_batches(term_counts, score_batches, schema)


def _add_stems(words: EncodedWords) -> EncodedWords:
    """Insert a stem (a prefix plus a hyphen) after each word so that inflections share a term."""
    vocabulary = pc.utf8_slice_codeunits(
        words.vocabulary.cast(pa.string()), 0, _MAX_TERM_LENGTH
    )
    prefixes = pc.utf8_slice_codeunits(vocabulary, 0, _STEM_LENGTH)
    terms = pa.concat_arrays(
        [vocabulary, pc.binary_join_element_wise(prefixes, "-", "")]
    )
    encoded = pc.dictionary_encode(terms)
    codes = encoded.indices.to_numpy().reshape(2, -1).T[words.codes].ravel()
    return EncodedWords(encoded.dictionary, codes, 2 * words.lengths)


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    """Sample up to ``size`` labelled documents with ``terms`` and a training flag, ``teaches``.

    Exact and near duplicates usually share the MinHash of their word bigrams. The sample is
    deduplicated on that signature and the label; otherwise every word of a heavily duplicated text
    would appear to be associated with its label.
    """

    def extract_features(batch: pa.RecordBatch) -> Columns:
        words = EncodedWords.letter_runs(batch["text"])
        hashes = words.hashes()[words.codes]
        next_hashes = np.where(
            np.diff(words.owner, append=-1) == 0, np.roll(hashes, -1), 0
        )
        signature = np.full(len(batch), np.iinfo(np.int64).max)
        np.minimum.at(
            signature, words.owner, extend_hash(hashes, next_hashes).view(np.int64)
        )
        terms = _add_stems(words)
        term_lists = to_list_array(
            terms.vocabulary.take(terms.uses.codes), terms.distinct()
        )
        return {"signature": signature, "terms": term_lists}

    hashed_docs = select_text_with_hash(docs)
    matched_labels = normalize_binary_labels(labels).join(
        hashed_docs.select("doc_id"), "doc_id", "semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    sample = hashed_docs.join(F.broadcast(sampled_labels), "doc_id")
    features = materialize(
        map_texts(sample, extract_features, "signature long, terms array<string>")
    )
    deduplicated = features.groupBy("signature", "label").agg(
        F.min_by(F.struct(*DOC_KEY_COLUMNS, "terms"), doc_sort_key()).alias("first")
    )
    is_training = F.pmod("signature", F.lit(_CALIBRATION_FOLDS)) != 0
    return materialize(
        deduplicated.select("first.*", "label", is_training.alias("teaches"))
    )


def _select_toxic_terms(examples: DataFrame, n_clean: int, n_toxic: int) -> pa.Array:
    """Return terms strongly and significantly associated with toxicity, most significant first."""

    def entropy(*counts: Column) -> Column:
        total = sum(counts)
        return sum(
            F.when(count > 0, count * F.log(total / count)).otherwise(0)
            for count in counts
        )

    doc_freqs = examples.select(F.explode("terms").alias("term"), "label").groupBy(
        "term"
    )
    doc_freqs = doc_freqs.agg(
        F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good")
    )
    toxic_freq = F.col("bad")
    clean_freq = F.col("good")
    cond_entropy = entropy(toxic_freq, clean_freq) + entropy(
        n_toxic - toxic_freq, n_clean - clean_freq
    )
    g_stat = 2 * (entropy(F.lit(n_toxic), F.lit(n_clean)) - cond_entropy)
    high_odds_ratio = toxic_freq * (
        n_clean - clean_freq
    ) > _MIN_ODDS_RATIO * clean_freq * (n_toxic - toxic_freq)
    selected = doc_freqs.filter(high_odds_ratio & (g_stat >= _MIN_EVIDENCE)).orderBy(
        g_stat.desc(), "term"
    )
    return pa.array(
        [row.term for row in selected.select("term").collect()], pa.string()
    )


def _count_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        terms = _add_stems(EncodedWords.letter_runs(batch["text"]))
        term_ids = pc.index_in(terms.vocabulary, vocabulary).fill_null(-1).to_numpy()
        codes = term_ids[terms.codes]
        matched_terms = EncodedWords(
            vocabulary, codes[codes >= 0], terms.count(term_ids >= 0)
        )
        pairs = matched_terms.uses
        lengths = matched_terms.distinct()
        word_or_stem_matches = (codes >= 0).reshape(-1, 2).any(axis=1)
        return {
            "terms": to_list_array(pairs.codes, lengths),
            "counts": to_list_array(pairs.counts, lengths),
            "mentions": np.bincount(
                terms.owner[::2][word_or_stem_matches], minlength=len(batch)
            ),
        }

    return map_texts(
        docs, count_batch, "terms array<int>, counts array<int>, mentions long"
    )


def _compute_idf(term_counts: DataFrame, vocabulary_size: int) -> np.ndarray:
    doc_freqs = np.zeros(vocabulary_size)
    for term_id, count in (
        term_counts.select(F.explode("terms")).groupBy("col").count().collect()
    ):
        doc_freqs[term_id] = count
    return np.log((1 + term_counts.count()) / (1 + doc_freqs)) + 1


@dataclass(frozen=True)
class _TfidfVectorizer:
    vocabulary: pa.Array
    inverse_frequencies: np.ndarray

    def vectors(self, term_counts: pa.Table | pa.RecordBatch) -> SparseVectors:
        terms = pc.list_flatten(term_counts["terms"]).to_numpy().astype(np.int64)
        log_tf = 1 + np.log(pc.list_flatten(term_counts["counts"]).to_numpy())
        lengths = pc.list_value_length(term_counts["terms"]).to_numpy()
        return SparseVectors(
            terms, log_tf * self.inverse_frequencies[terms], lengths
        ).normalised()


@dataclass(frozen=True)
class _KnnClassifier:
    """Indexed training examples and the coefficients that convert their votes to log odds."""

    space: _TfidfVectorizer
    index: BlockMaxIndex
    examples: pa.Table
    neighbours: int
    curve: np.ndarray

    def calibrated(self, holdout: pa.Table) -> _KnnClassifier:
        """Return a copy with calibration coefficients fitted on held-out labelled documents."""
        features = self._votes(self._nearest(holdout), holdout)
        labels = holdout["label"].to_numpy()
        # Using an upper bound on the Hessian of the loss guarantees that steps never overshoot.
        inv_hessian = np.linalg.inv(
            features.T @ features / 4 + _RIDGE_PENALTY * np.eye(len(self.curve))
        )
        coefs = self.curve
        for _ in range(2000):
            gradient = features.T @ (
                _sigmoid(features @ coefs) - labels
            ) + _RIDGE_PENALTY * (coefs - self.curve)
            coefs = coefs - inv_hessian @ gradient
        return replace(self, curve=coefs)

    def judge(self, term_counts: pa.RecordBatch) -> Columns:
        nearest = self._nearest(term_counts)
        is_match = nearest.vectors >= 0
        matches = self.examples.take(nearest.vectors[is_match])
        fields = [
            *(column.to_numpy() for column in matches.columns),
            nearest.similarities[is_match],
        ]
        evidence = pa.StructArray.from_arrays(fields, ["doc_id", "label", "similarity"])
        terms = self.space.vocabulary.take(term_counts["terms"].flatten())
        return {
            "doc_id": term_counts["doc_id"],
            "score": _sigmoid(self._votes(nearest, term_counts) @ self.curve),
            "terms": to_list_array(
                terms, pc.list_value_length(term_counts["terms"]).to_numpy()
            ),
            "evidence": to_list_array(evidence, is_match.sum(axis=1)),
        }

    def _nearest(self, term_counts: pa.Table | pa.RecordBatch) -> Neighbours:
        return self.index.search(self.space.vectors(term_counts), self.neighbours)

    def _votes(
        self, nearest: Neighbours, term_counts: pa.Table | pa.RecordBatch
    ) -> np.ndarray:
        """Build features per query: log toxic-to-clean vote ratio, log1p(mentions), intercept."""
        labels = np.append(self.examples["label"].to_numpy(), 0)[nearest.vectors]
        toxic, clean = (
            (nearest.similarities**2 * mask).sum(axis=1)
            for mask in (labels, 1 - labels)
        )
        log_ratio = np.log((toxic + _VOTE_SMOOTHING) / (clean + _VOTE_SMOOTHING))
        return np.column_stack(
            [log_ratio, np.log1p(term_counts["mentions"]), np.ones(len(log_ratio))]
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
