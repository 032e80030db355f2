"""Set similarity self-join that avoids comparing every pair of sets."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotbook.operators.joins import lookup
from depotbook.operators.ordering import with_position
from depotbook.storage.scratch import materialize


def find_similar_sets(
    set_items: DataFrame, threshold: Decimal, min_size: int = 1
) -> DataFrame:
    """Return the ``owner`` and ``other`` pairs whose Jaccard ``similarity`` meets the threshold.

    ``set_items`` must have distinct ``owner`` and ``item`` rows. The result is exact and includes
    the number of ``shared`` items. Each set is sorted by ascending item frequency. Two sets can only
    meet the threshold if both have enough items from their first shared item onward, so candidate
    pairs come from rare items rather than frequent ones. These are the prefix and positional
    filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
    """
    numerator, denominator = threshold.as_integer_ratio()

    def meets_threshold(overlap: Column, total_size: Column) -> Column:
        return overlap * (denominator + numerator) >= total_size * numerator

    set_items = materialize(set_items)
    with_frequency = lookup(set_items, set_items.groupBy("item").count(), ["item"])
    ranked = with_position(with_frequency, ["count", "item"], ["owner"])
    ranked = ranked.filter(
        (F.col("group_size") >= min_size) & (F.col("count") > 1)
    ).select(
        "item",
        "owner",
        F.col("group_size").alias("size"),
        (F.col("group_size") - F.col("position") + 1).alias("left"),
    )

    size = F.col("size")
    other_size = F.col("other_size")
    smaller_set_prefixes = ranked.filter(meets_threshold(F.col("left"), 2 * size))
    larger_set_prefixes = ranked.filter(F.col("left") * denominator >= size * numerator)
    larger_set_prefixes = larger_set_prefixes.toDF(
        "item", "other", "other_size", "other_left"
    )
    is_ordered = (size < other_size) | (
        (size == other_size) & (F.col("owner") < F.col("other"))
    )
    candidates = (
        lookup(smaller_set_prefixes, larger_set_prefixes, ["item"], "inner")
        .filter(
            is_ordered
            & meets_threshold(F.least("left", "other_left"), size + other_size)
        )
        .select("owner", "other", (size + other_size).alias("both_sizes"))
        .distinct()
    )

    candidate_items = lookup(candidates, set_items, ["owner"], "inner")
    overlap = F.col("shared")
    total_size = F.col("both_sizes")
    return (
        lookup(candidate_items, set_items, {"owner": "other", "item": "item"}, "semi")
        .groupBy("owner", "other", "both_sizes")
        .agg(F.count("*").alias("shared"))
        .filter(meets_threshold(overlap, total_size))
        .select(
            "owner",
            "other",
            "shared",
            (overlap / (total_size - overlap)).alias("similarity"),
        )
    )
