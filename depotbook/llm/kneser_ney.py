"""On-demand, distributed estimation of an interpolated modified Kneser-Ney language model.

Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). N-grams below a minimum count are pruned as in Siivola et al., "On Growing and
Pruning Kneser-Ney Smoothed N-Gram Models" (2007): their entire count goes to the next lower order,
so every distribution still sums to one. With a minimum count of 1, this is the standard model.

The full model is several times the size of its corpus, so it is never materialized. Instead, the
n-grams of each block of texts are shuffled into buckets, from the highest order down. Each bucket
aggregates the counts, passes sums over repeated n-grams to the next lower order, and replies to each
block with a few small integers per n-gram. Replies are sorted by key, so the keys can be omitted.
Each block then computes only the model entries that its own texts use.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotbook.llm.arrays import hash_rows
from depotbook.llm.corpus import select_text_with_hash
from depotbook.llm.hash_arrays import SortedHashArrays
from depotbook.llm.ngrams import (
    BOUNDARY_TOKEN,
    BlockedCorpus,
    NgramBucket,
    TokenBlock,
    factorize_keys,
    build_word_blocks,
)
from depotbook.llm.records import iter_bucket_slices, pack_columns, unpacked
from depotbook.llm.tasks import Columns, map_groups
from depotbook.operators.stacking import union_tables
from depotbook.storage.scratch import materialize, materialized, releasing_shuffles

# Discounts for counts of 1, 2 and 3+, used when an order has too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Default number of n-grams that a task holds in memory at a time.
HOT_ENTRIES = 2_000_000

# A block processes each order's replies in about this many chunks, to keep its arrays small.
_STEPS_PER_ORDER = 24
# Sentinel order for word counts keyed by the full word hash.
_WORDS = 0
# Each row is a reply to a block, sums for a bucket of the next lower order, or a bucket's spectrum.
_REPLY_SCHEMA = "n int, bucket long, block long, numbers binary, spectrum array<long>"


class _RepeatedNgramSums(NamedTuple):
    """Sums, for each n-gram, over its one-token extensions that occur more than once.

    All other occurrences of the n-gram belong to singleton extensions, so those need no shuffle.

    Attributes:
        saved: The sum of ``count - 1`` over unpruned left extensions, which end with the n-gram.
            Subtracting this from the n-gram's count gives its adjusted count.
        uses: The total count of right extensions, which start with the n-gram.
        lost: The total difference between the raw and adjusted counts of right extensions.
        pruned: The total count of pruned right extensions.
        once, twice, more: The number of unpruned right extensions with adjusted count 1, 2 or 3+.
    """

    saved: np.ndarray
    uses: np.ndarray
    lost: np.ndarray
    pruned: np.ndarray
    once: np.ndarray
    twice: np.ndarray
    more: np.ndarray


@dataclass(frozen=True)
class CountSpectrum:
    """Count-of-counts histogram of the adjusted counts for one n-gram order.

    ``figures`` has one row for pruned n-grams and one for unpruned n-grams. Each holds the total
    count, followed by the number of n-grams with counts of 1, 2, 3, 4 and 5+.
    """

    figures: np.ndarray

    @classmethod
    def of(cls, adjusted: np.ndarray, unpruned: np.ndarray) -> CountSpectrum:
        stats = np.zeros((2, 6), np.int64)
        for row, counts in zip(stats, (adjusted[~unpruned], adjusted[unpruned])):
            row[:] = counts.sum(), *np.bincount(np.minimum(counts, 5), minlength=6)[1:]
        return cls(stats)

    @property
    def total(self) -> int:
        return int(self.figures[:, 0].sum())

    @property
    def types(self) -> int:
        return int(self.figures[:, 1:].sum())

    @property
    def discounts(self) -> tuple[float, ...]:
        histogram = self.figures.sum(axis=0).tolist()
        if not all(histogram[1:5]):
            return FALLBACK_DISCOUNTS
        base = histogram[1] / (histogram[1] + 2 * histogram[2])
        discounts = tuple(
            k - (k + 1) * base * histogram[k + 1] / histogram[k] for k in (1, 2, 3)
        )
        return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS

    @property
    def unknown(self) -> float:
        """The uniform backoff probability of each unigram, including an out-of-vocabulary word."""
        unpruned_total, n1, n2, *n3_plus = self.figures[1].tolist()
        discounted_total = unpruned_total - np.dot(
            self.discounts, [n1, n2, sum(n3_plus)]
        )
        return (1 - discounted_total / (self.total or 1)) / (self.types + 1)


class ModelBlock:
    """A block of tokenized texts (``tokens``) with the model statistics for their n-grams."""

    def __init__(
        self,
        block: pa.Table,
        replies: pa.Table,
        spectra: list[CountSpectrum],
        min_count: int,
    ):
        self._block, self._answers = block, replies
        self._spectra = spectra
        self._min_count = min_count
        self.order = len(spectra) - 1
        self.tokens = TokenBlock.of(block)
        self.log_unknown = log10(spectra[1].unknown)

    def word_counts(self) -> tuple[np.ndarray, CountSpectrum]:
        """Return each predicted token's training count and the training vocabulary's spectrum."""
        word_indices = TokenBlock.of(self._block, wide=True).distinct(1).numbers
        counts = np.concatenate([counts for (counts,) in self._answered(_WORDS)])
        return counts[word_indices], self._spectra[_WORDS]

    def arrays(self, *value_cols: str) -> SortedHashArrays:
        """Build a lookup table of the block's unpruned n-grams in backoff form, using log10 values.

        ``value_cols`` may include ``shorter`` (the key of the n-gram's suffix), ``log_prob`` (of its
        last token given the others), ``log_backoff`` (its weight as a context) and ``gain``. A
        text's log probability is ``log_unknown`` for each token plus the gain of each n-gram in it.
        """
        levels = [entries.select(["key", *value_cols]) for entries in self._levels()]
        return SortedHashArrays(pa.concat_tables(levels))

    def _levels(self) -> Iterator[pa.Table]:
        """Yield the model entries of each order, lowest first, a few buckets at a time."""
        # Order 0 has a single entry for the empty context, which ends at every token position.
        entry_by_position = np.zeros(len(self.tokens), np.int32)
        lower_keys = np.zeros(1, np.int64)
        unigram_spectrum = self._spectra[1]
        stats = np.array([[unigram_spectrum.total], [1], [unigram_spectrum.unknown]])
        for n in range(1, self.order + 1):
            ngrams, offset = self.tokens.distinct(n), 0
            keys, (lower_total, lower_backoff, lower_prob) = (
                ngrams.keys.view(np.int64),
                stats,
            )
            stats = np.ones((3, len(keys) if n < self.order else 0))
            for chunk in self._answered(n):
                unpruned = np.flatnonzero(chunk[0] >= self._min_count)
                counts, *sums = chunk.take(unpruned, axis=1).astype(np.int64)
                indices = offset + unpruned
                offset = offset + chunk.shape[1]
                positions = ngrams.at.take(indices)
                context = entry_by_position.take(positions - 1)
                suffix = entry_by_position.take(positions)
                extension_sums = _RepeatedNgramSums(*sums) if sums else None
                adjusted = counts - extension_sums.saved if extension_sums else counts
                discounts = np.take(
                    self._spectra[n].discounts, adjusted - 1, mode="clip"
                )
                backoff_prob = lower_backoff.take(context) * lower_prob.take(suffix)
                prob = (adjusted - discounts) / lower_total.take(context) + backoff_prob
                backoff = np.ones(len(indices))
                if extension_sums:
                    total = counts - extension_sums.lost
                    is_context = (self.tokens.ids.take(positions) != BOUNDARY_TOKEN) | (
                        n == 1
                    )
                    backoff[is_context] = (
                        self._left_over(n, counts, extension_sums) / total
                    )[is_context]
                    for row, values in zip(stats, (total, backoff, prob)):
                        row[indices] = values
                weights = {
                    "log_prob": prob,
                    "log_backoff": backoff,
                    "gain": prob / backoff_prob * backoff,
                }
                log_weights = {
                    name: np.log10(weight).astype(np.float32)
                    for name, weight in weights.items()
                }
                yield pa.table(
                    {
                        "key": keys[indices],
                        "shorter": lower_keys.take(suffix),
                        **log_weights,
                    }
                )
            entry_by_position[ngrams.ends], lower_keys = ngrams.numbers, keys
            if n == 1:
                entry_by_position[self.tokens.depth == 0] = entry_by_position[-1]

    def _left_over(
        self, n: int, counts: np.ndarray, extension_sums: _RepeatedNgramSums
    ) -> np.ndarray:
        """Return the adjusted count mass that each n-gram's right extensions leave for backoff."""
        d1, d2, d3_plus = self._spectra[n + 1].discounts
        singleton_mass = (counts - extension_sums.uses) * (
            d1 if self._min_count == 1 else 1
        )
        discount_mass = (
            d1 * extension_sums.once
            + d2 * extension_sums.twice
            + d3_plus * extension_sums.more
        )
        return singleton_mass + extension_sums.pruned + discount_mass

    def _answered(self, n: int) -> Iterator[np.ndarray]:
        payloads = self._answers.filter(pc.equal(self._answers["n"], n)).sort_by(
            "bucket"
        )["numbers"]
        chunk_size = len(payloads) // _STEPS_PER_ORDER + 1
        return (
            unpacked(payloads.slice(start, chunk_size))[0]
            for start in range(0, len(payloads), chunk_size)
        )


class KneserNeyModel:
    """Lazily estimated Kneser-Ney model. Training counts are recomputed each time it is applied."""

    def __init__(self, training: DataFrame, order: int, min_count: int):
        self._training = training
        self._order = order
        self._min_count = min_count
        self._spectra: list[CountSpectrum] = []

    @classmethod
    def fit(cls, docs: DataFrame, order: int, min_count: int) -> KneserNeyModel:
        """Fit on all rows. Empty input gives an empty model that assigns every text probability 1."""
        if order < 1 or min_count < 1:
            raise ValueError("order and min_count must be at least 1")
        return cls(select_text_with_hash(docs), order, min_count)

    @property
    def log_unknown(self) -> float:
        """The log10 unigram probability of an out-of-vocabulary word."""
        if self._spectra:
            return log10(self._spectra[1].unknown)
        with self._counted(self._training.limit(0), HOT_ENTRIES):
            return self.log_unknown

    def map_texts(
        self,
        docs: DataFrame,
        compute: Callable[[ModelBlock], Columns],
        added_schema: str,
        max_entries: int,
        *,
        with_training: bool = False,
        count_words: bool = False,
    ) -> DataFrame:
        """Apply ``compute`` to each block and return its columns with ``doc_id`` and ``text_hash``.

        Args:
            added_schema: The DDL schema of the columns returned by ``compute``.
            max_entries: Approximate maximum n-grams per block. A longer text gets its own block.
            with_training: Whether to also return results for training rows, at little extra cost.
            count_words: Whether to make ``word_counts`` available on each block.
        """
        with self._counted(
            select_text_with_hash(docs), max_entries, with_training, count_words
        ) as count_results:
            corpus, replies = count_results
            block_inputs = union_tables(
                [
                    corpus.stored.filter("asks"),
                    replies.filter(F.col("block").isNotNull()),
                ]
            )
            process_block = partial(
                _apply_to_block, compute, self._spectra, self._min_count
            )
            assigned_pass = F.pmod(F.xxhash64("block"), F.lit(corpus.turns))
            schema = f"doc_id long, text_hash long, {added_schema}"
            return union_tables(
                materialize(
                    map_groups(
                        block_inputs.filter(assigned_pass == pass_idx),
                        ["block"],
                        process_block,
                        schema,
                    )
                )
                for pass_idx in range(corpus.turns)
            )

    @contextmanager
    def _counted(
        self,
        docs: DataFrame,
        max_entries: int,
        with_training: bool = False,
        count_words: bool = False,
    ) -> Iterator[tuple[BlockedCorpus, DataFrame]]:
        """Count n-grams and yield the blocked corpus and bucket replies, valid only in this context."""
        blocks = union_tables(
            build_word_blocks(df, max_entries // self._order, count_words).withColumns(
                {
                    "teaches": F.lit(is_training),
                    "asks": F.lit(with_training or not is_training),
                }
            )
            for df, is_training in ((self._training, True), (docs, False))
        ).withColumn("block", F.monotonically_increasing_id())
        with releasing_shuffles(docs.sparkSession), ExitStack() as stack:
            corpus, replies = (
                BlockedCorpus(stack.enter_context(materialized(blocks))),
                [],
            )
            for n in [*range(self._order, 0, -1), *[_WORDS] * count_words]:
                build_reply = partial(
                    _build_bucket_reply,
                    n,
                    self._order,
                    self._min_count,
                    corpus.buckets(n - 1),
                )
                is_sums_row = (F.col("n") == n) & F.col("block").isNull()
                higher_order_sums = [
                    reply.filter(is_sums_row)
                    for level, reply in replies
                    if level - 1 == n != _WORDS
                ]
                for bucket_ids, partial_counts in corpus.dealt(
                    max(n, 1), wide=n == _WORDS
                ):
                    bucket_inputs = union_tables(
                        [partial_counts, *higher_order_sums]
                    ).filter(F.col("bucket").between(bucket_ids[0], bucket_ids[-1]))
                    bucket_replies = materialized(
                        map_groups(
                            bucket_inputs, ["bucket"], build_reply, _REPLY_SCHEMA
                        )
                    )
                    replies.append((n, stack.enter_context(bucket_replies)))
            replies = union_tables(reply for _, reply in replies)
            self._spectra = _spectra(replies, self._order)
            yield corpus, replies.drop("spectrum")


def _build_bucket_reply(
    n: int, order: int, min_count: int, lower_buckets: int, met: pa.Table
) -> Columns:
    """Build a bucket's reply rows from the per-block counts and higher-order sums in ``met``."""
    partial_counts = met.filter(met["block"].is_valid())
    bucket = NgramBucket(partial_counts)
    bucket_id = met["bucket"][0].as_py()
    stats = bucket.counts[None]
    adjusted = bucket.counts
    if _WORDS < n < order:
        # Each sum is bounded by the n-gram's count, so the maximum count determines the dtype.
        dtype = np.uint32 if bucket.counts.max() < 2**31 else np.int64
        stats = np.zeros((1 + len(_RepeatedNgramSums._fields), len(bucket.keys)), dtype)
        stats[0] = bucket.counts
        _add_higher_order_sums(
            stats[1:], bucket.keys, met["numbers"].filter(met["block"].is_null())
        )
        adjusted = bucket.counts - _RepeatedNgramSums(*stats[1:]).saved
    unpruned = bucket.counts >= min_count
    rows = [
        (n, bucket_id, None, None, CountSpectrum.of(adjusted, unpruned).figures.ravel())
    ]
    source_blocks = zip(
        partial_counts["block"].to_pylist(),
        partial_counts["asks"].to_pylist(),
        bucket.by_sender(),
    )
    for block_id, needs_reply, indices in source_blocks:
        if needs_reply:
            rows.append(
                (
                    n,
                    bucket_id,
                    block_id,
                    pack_columns(stats.take(indices, axis=1)),
                    None,
                )
            )
    if n > 1:
        keys, sums = _sum_repeated_ngrams(bucket, adjusted, unpruned)
        for lower_bucket_id, key_slice in iter_bucket_slices(keys, lower_buckets):
            key_deltas = np.diff(keys[key_slice], prepend=np.uint64(0))
            rows.append(
                (
                    n - 1,
                    lower_bucket_id,
                    None,
                    pack_columns([key_deltas, *(col[key_slice] for col in sums)]),
                    None,
                )
            )
    return dict(
        zip(["n", "bucket", "block", "numbers", "spectrum"], map(list, zip(*rows)))
    )


def _add_higher_order_sums(
    sums: np.ndarray, keys: np.ndarray, payloads: pa.ChunkedArray
) -> None:
    for i in range(len(payloads)):
        columns, _ = unpacked(payloads.slice(i, 1))
        indices = np.searchsorted(keys, np.cumsum(columns[0].astype(np.uint64)))
        sums[:, indices] += columns[1:].astype(sums.dtype)


def _sum_repeated_ngrams(
    bucket: NgramBucket, adjusted: np.ndarray, unpruned: np.ndarray
) -> tuple[np.ndarray, _RepeatedNgramSums]:
    """Aggregate a bucket's repeated n-grams by context and suffix, returning sorted keys and sums."""
    repeated = np.flatnonzero(bucket.counts > 1)
    tokens = bucket.tokens[repeated]
    counts = bucket.counts[repeated]
    adjusted = adjusted[repeated]
    unpruned = unpruned[repeated]
    keys = np.concatenate([hash_rows(tokens[:, :-1]), hash_rows(tokens[:, 1:])])
    keys, _, codes = factorize_keys(keys)
    context, suffix = np.split(codes, 2)

    def group_sum(values: np.ndarray, by: np.ndarray = context) -> np.ndarray:
        return np.bincount(by, values, len(keys)).astype(np.int64)

    return keys, _RepeatedNgramSums(
        saved=group_sum((counts - 1) * unpruned, by=suffix),
        uses=group_sum(counts),
        lost=group_sum(counts - adjusted),
        pruned=group_sum(counts * ~unpruned),
        once=group_sum(unpruned & (adjusted == 1)),
        twice=group_sum(unpruned & (adjusted == 2)),
        more=group_sum(unpruned & (adjusted > 2)),
    )


def _spectra(replies: DataFrame, order: int) -> list[CountSpectrum]:
    stats = np.zeros((order + 1, 2, 6), np.int64)
    exploded = replies.select("n", F.posexplode("spectrum"))
    for n, position, total in exploded.groupBy("n", "pos").sum("col").collect():
        stats[n].flat[position] = total
    return list(map(CountSpectrum, stats))


def _apply_to_block(
    compute: Callable[[ModelBlock], Columns],
    spectra: list[CountSpectrum],
    min_count: int,
    met: pa.Table,
) -> Columns:
    block = met.filter(met["n"].is_null())
    model_block = ModelBlock(
        block, met.select(["n", "bucket", "numbers"]), spectra, min_count
    )
    rows = block["rows"][0].values
    return {
        field.name: values for field, values in zip(rows.type, rows.flatten())
    } | compute(model_block)
