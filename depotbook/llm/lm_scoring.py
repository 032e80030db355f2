"""Text scoring with an n-gram model evaluated as a weighted backoff automaton.

Every n-gram of the model is a state, and so is the empty context. An arc leads from a context to
each n-gram that extends it, weighted with the log probability of the added word. A failure arc
leads from each n-gram to its suffix, weighted with its backoff, and is taken when no arc matches
the next word (Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical
Language Models", 2003). States are keyed by hash, and an arc's target is derived from that hash.

The model grows with the corpus, so no task holds all of it. Each block of texts is scored with a
sub-automaton containing every state its words can reach, however rare. The resulting path weights
are identical to those of the full automaton.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from depotbook.llm.arrays import extend_hash
from depotbook.llm.hash_arrays import SortedHashArrays
from depotbook.llm.kneser_ney import HOT_ENTRIES, KneserNeyModel, ModelBlock
from depotbook.llm.ngrams import TokenBlock
from depotbook.llm.tasks import Columns

_ROOT_STATE = 0
_TOKENS_PER_LANE = 32
_PSEUDOCOUNT = 0.5
_SCORE_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def score_documents(
    docs: DataFrame,
    training: DataFrame | Column,
    *,
    order: int = 3,
    min_count: int = 1,
    hot_entries: int = HOT_ENTRIES,
) -> DataFrame:
    """Fit a modified Kneser-Ney model on all of ``training`` and score every row of ``docs``.

    Text is split on ASCII whitespace, A-Z are lowercased, and an end-of-text token is appended. An
    empty text has only that token. Training rows are not deduplicated. If there are no training
    rows, all scores are 0.

    Args:
        training: A DataFrame of texts, or a filter condition on ``docs``, which avoids reading
            those rows twice.
        order: The maximum n-gram length.
        min_count: N-grams below this count are pruned, and their counts go to the next lower
            order. By default nothing is pruned.
        hot_entries: Approximate number of states a task holds in memory. Does not affect results.

    Returns:
        ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two
        log10 probabilities of the text: ``score`` under the model, and ``base_score`` under a
        unigram baseline with add-0.5 smoothing.
    """
    is_condition = isinstance(training, Column)
    if is_condition:
        docs, training = docs.filter(~training.eqNullSafe(True)), docs.filter(training)
    scores = KneserNeyModel.fit(training, order, min_count).map_texts(
        docs,
        _score_block,
        _SCORE_SCHEMA,
        hot_entries,
        with_training=is_condition,
        count_words=True,
    )
    return scores.drop("text_hash")


def _score_block(part: ModelBlock) -> Columns:
    states = part.arrays("shorter", "log_prob", "log_backoff")
    tokens = part.tokens
    weights = BackoffAutomaton(states, part.order, part.log_unknown).traverse(tokens)
    counts, word_spectrum = part.word_counts()
    log_total = np.log10(word_spectrum.total + _PSEUDOCOUNT * (word_spectrum.types + 1))
    doc_indices = tokens.owner[tokens.depth > 0]
    return {
        "n_tokens": np.bincount(doc_indices),
        "n_known": np.bincount(doc_indices, counts > 0),
        "train_tokens": np.full(doc_indices[-1] + 1, word_spectrum.total),
        "base_score": np.bincount(
            doc_indices, np.log10(counts + _PSEUDOCOUNT) - log_total
        ),
        "score": np.bincount(tokens.owner, weights),
    }


@dataclass(frozen=True)
class BackoffAutomaton:
    """Automaton whose states are keyed by hash and store their incoming weight and failure arc."""

    states: SortedHashArrays
    order: int
    log_unknown: float

    def traverse(self, tokens: TokenBlock) -> np.ndarray:
        """Compute the log probability of each token in a single stateful pass.

        The tokens are split into lanes that advance in lockstep. A state depends on at most the
        last ``order - 1`` tokens, so each lane starts that many tokens early to initialize its state.
        """
        starts = np.arange(0, len(tokens), _TOKENS_PER_LANE)
        keys = np.full(len(starts), _ROOT_STATE, np.uint64)
        lengths = np.zeros(len(starts), np.int32)
        weights = np.zeros((len(starts), _TOKENS_PER_LANE))
        for step in range(1 - self.order, _TOKENS_PER_LANE):
            positions = np.clip(starts + step, 0, len(tokens) - 1)
            is_doc_start = tokens.depth[positions] == 0
            keys[is_doc_start], lengths[is_doc_start] = _ROOT_STATE, 0
            keys, lengths, log_probs = self._advance(
                keys, lengths, tokens.ids[positions]
            )
            if step >= 0:
                weights[:, step] = np.where(is_doc_start, 0, log_probs)
        return weights.ravel()[: len(tokens)]

    def _advance(
        self, keys: np.ndarray, lengths: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Consume one word per lane and return the next state keys, lengths and summed arc weights.

        A highest-order state has only a zero-weight failure arc, which is followed immediately.
        """
        next_keys = extend_hash(keys, words)
        found, next_states = self.states.get(next_keys)
        is_max_order = lengths == self.order - 1
        log_probs = next_states["log_prob"].astype(float)
        next_keys = np.where(
            is_max_order, next_states["shorter"].view(np.uint64), next_keys
        )
        next_lengths = lengths + ~is_max_order
        unmatched = np.flatnonzero(~found)
        oov_lanes = unmatched[lengths[unmatched] == 0]
        backoff_lanes = unmatched[lengths[unmatched] > 0]
        next_keys[oov_lanes], next_lengths[oov_lanes], log_probs[oov_lanes] = (
            _ROOT_STATE,
            0,
            self.log_unknown,
        )
        if len(backoff_lanes):
            source_states = self.states.get(keys[backoff_lanes])[1]
            (
                next_keys[backoff_lanes],
                next_lengths[backoff_lanes],
                log_probs[backoff_lanes],
            ) = self._advance(
                source_states["shorter"].view(np.uint64),
                lengths[backoff_lanes] - 1,
                words[backoff_lanes],
            )
            log_probs[backoff_lanes] += source_states["log_backoff"]
        return next_keys, next_lengths, log_probs
