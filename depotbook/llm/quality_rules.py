"""Document filtering by surface heuristics and by perplexity under a model trained on the corpus.

The model is a modified Kneser-Ney model stored in sorted hash arrays. It is trained on deduplicated
texts that pass the surface rules and have a low symbol-to-word ratio, so that low-quality text does
not skew the model and duplicates do not make valid text look like boilerplate. Each language gets
a perplexity band around its median. Texts above it are noise; texts below it carry little content.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotbook.llm.corpus import (
    DOC_KEY_COLUMNS,
    broadcast_if_small,
    select_text_with_hash,
    drop_rejected_and_deduplicate,
    select_rejected,
    doc_sort_key,
)
from depotbook.llm.kneser_ney import HOT_ENTRIES, KneserNeyModel, ModelBlock
from depotbook.llm.tasks import Columns, map_texts
from depotbook.llm.text_statistics import TextStatistics
from depotbook.operators.joins import flag_matches, lookup
from depotbook.storage.scratch import materialize

SURFACE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORDS_PER_SYMBOL = 10


def apply_quality_rules(
    docs: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    band: tuple[float, float] = (0.2, 1.3),
    order: int = 2,
    min_count: int = 1,
    hot_entries: int = HOT_ENTRIES,
) -> DataFrame:
    """Evaluate the surface and perplexity rules for every row of ``docs``.

    ``docs`` must also have a ``lang`` column; null is treated as a separate language. An empty text
    has no words and fails the surface rules. Band bounds are inclusive. A language with no training
    text has no band, so only the surface rules apply.

    Args:
        min_words: Minimum number of words in a text.
        max_repeat_percent: Maximum percentage of a text's words in repeated trigrams.
        band: Lower and upper bounds on log perplexity, as multiples of the language's median.
        order: Maximum n-gram order of the model.
        min_count: N-grams below this count are pruned and their counts go to the next lower
            order. By default nothing is pruned.
        hot_entries: Approximate number of n-grams a task holds at a time. Does not affect results.

    Returns:
        ``doc_id``, ``text_hash``, ``lang``, the ``SURFACE_COUNTS``, ``base_failed``,
        ``perplexity`` with its ``lower_band`` and ``upper_band``, and ``kept``.
    """
    is_too_short = F.col("n_words") < min_words
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    stats = materialize(
        surface_counts(docs).withColumn("base_failed", is_too_short | is_repetitive)
    )
    is_clean = ~F.col("base_failed") & (
        _WORDS_PER_SYMBOL * F.col("n_symbols") <= F.col("n_words")
    )
    training_keys = (
        stats.filter(is_clean)
        .groupBy("text_hash")
        .agg(F.min(doc_sort_key()).alias("first"))
    )
    training_flags = flag_matches(
        stats,
        training_keys.select("first.*"),
        DOC_KEY_COLUMNS,
        "kept",
        nulls_match=True,
    )
    texts = select_text_with_hash(docs)
    model = KneserNeyModel.fit(
        drop_rejected_and_deduplicate(texts, training_flags), order, min_count
    )

    gains = compute_text_gains(
        select_rejected(texts, training_flags), model, hot_entries, with_training=True
    )
    log_perplexity = -(model.log_unknown + F.col("total") / (F.col("n_words") + 1))
    scored = lookup(stats, gains, DOC_KEY_COLUMNS, nulls_match=True).withColumn(
        "surprise", log_perplexity
    )
    scored = materialize(scored)
    medians = _median_log_perplexity(
        scored.filter(is_clean).dropDuplicates(["text_hash", "lang"]), band
    )
    with_medians = lookup(
        scored, broadcast_if_small(materialize(medians)), ["lang"], nulls_match=True
    )
    lower, upper = (F.col("typical") * factor for factor in band)
    is_in_band = F.coalesce(F.col("surprise").between(lower, upper), F.lit(True))
    return with_medians.select(
        *stats.columns,
        F.pow(10, "surprise").alias("perplexity"),
        F.pow(10, lower).alias("lower_band"),
        F.pow(10, upper).alias("upper_band"),
        (~F.col("base_failed") & is_in_band).alias("kept"),
    )


def _median_log_perplexity(
    training_scores: DataFrame, band: tuple[float, float]
) -> DataFrame:
    """Compute the median document log perplexity per ``lang`` as ``typical``.

    Short texts that the model has memorised can outnumber the long texts containing most of a
    language's words. If the word-weighted median falls outside the band, it is used instead.
    """
    # Round to bound the number of distinct values, which an exact median must hold in memory.
    rounded = F.round("surprise", 3)
    median = F.median(rounded)
    weighted_median = F.percentile(rounded, 0.5, F.col("n_words") + 1)
    is_in_band = weighted_median.between(*(median * factor for factor in band))
    return training_scores.groupBy("lang").agg(
        F.when(is_in_band, median).otherwise(weighted_median).alias("typical")
    )


def surface_counts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``lang`` and the ``SURFACE_COUNTS`` for every row."""

    def compute_counts(block: pa.RecordBatch) -> Columns:
        stats = TextStatistics(block["text"])
        return {
            "n_words": stats.words.lengths,
            "word_chars": stats.word_chars(),
            "n_symbols": stats.symbols(),
            "n_dup_lines": stats.duplicate_lines(),
            "n_repeat_words": stats.repeated_words(),
        }

    counts_schema = ", ".join(f"{name} long" for name in SURFACE_COUNTS)
    return map_texts(
        select_text_with_hash(docs, F.col("lang").cast("string")),
        compute_counts,
        counts_schema,
    )


def compute_text_gains(
    texts: DataFrame,
    model: KneserNeyModel,
    hot_entries: int,
    *,
    with_training: bool = False,
) -> DataFrame:
    """Compute the ``total`` n-gram gain under the model for each document key.

    If ``with_training`` is set, the model's training documents are included as well.
    """
    gains = model.map_texts(
        texts,
        _compute_block_gains,
        "total double",
        hot_entries,
        with_training=with_training,
    )
    return gains.groupBy(*DOC_KEY_COLUMNS).agg(F.min("total").alias("total"))


def _compute_block_gains(part: ModelBlock) -> Columns:
    gain_lookup = part.arrays("gain")
    text_indices = part.tokens.owner
    total = np.zeros(text_indices[-1] + 1)
    for keys, ends in map(part.tokens.ngrams, range(1, part.order + 1)):
        total += np.bincount(
            text_indices[ends], gain_lookup.get(keys)[1]["gain"], len(total)
        )
    return {"total": total}
