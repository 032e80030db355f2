"""Similarity self-join that finds all text pairs within two edits without a cross join."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotbook.operators.joins import lookup

MAX_EDITS = 2


class _EditPattern(NamedTuple):
    """Two edited segment indices, the total length increase and the first segment's length change."""

    first: int
    second: int
    growth: int = 0
    shift: int = 0


def find_similar_texts(
    texts: DataFrame, group_cols: Sequence[str], num_segments: int = 6
) -> DataFrame:
    """Return each pair of similar texts in a group as ``text``, ``other`` and their edit ``distance``.

    ``texts`` must have distinct rows of ``group_cols`` and ``text``. When the shorter text of a
    pair is split into ``num_segments`` segments, two edits affect at most two of them, so the rest
    appear in the longer text at known offsets. Using a hash of those as the join key finds every
    pair, compares only texts that already share most segments, and generates a fixed number of
    keys regardless of text length. More segments mean more keys and fewer comparisons.
    """
    base_patterns = [
        _EditPattern(*indices)
        for indices in combinations(range(num_segments), MAX_EDITS)
    ]
    edited_patterns = [
        pattern._replace(growth=growth, shift=shift)
        for pattern in base_patterns
        for growth in range(MAX_EDITS + 1)
        for shift in (
            [0] if pattern.second == pattern.first + 1 else range(growth - 1, 2)
        )
    ]
    shorter = _with_signatures(texts, base_patterns, num_segments).withColumnRenamed(
        "text", "other"
    )
    # Force a sort-merge join: Spark's size estimate ignores the row explosion, so it would broadcast.
    longer = _with_signatures(texts, edited_patterns, num_segments).hint("merge")
    candidates = lookup(longer, shorter, ["signature", *group_cols], "inner")
    is_canonical_order = (F.length("text") > F.length("other")) | (
        F.col("text") > F.col("other")
    )
    return (
        candidates.filter(is_canonical_order)
        .select(*group_cols, "text", "other")
        .withColumn("distance", F.levenshtein("text", "other", MAX_EDITS))
        .filter(F.col("distance") > 0)
        .distinct()
    )


def _with_signatures(
    texts: DataFrame, patterns: Sequence[_EditPattern], num_segments: int
) -> DataFrame:
    """Return one row per text and edit pattern, with a ``signature`` hash of the unedited segments."""
    pattern_array = F.expr(
        f"array({', '.join(f'struct{tuple(pattern)}' for pattern in patterns)})"
    )
    text, (first, second, growth, shift) = F.col("text"), map(
        F.col, _EditPattern._fields
    )
    base_length = F.col("length") - growth

    def get_offset(segment: Column) -> Column:
        return (segment * base_length / num_segments).cast("int")

    unedited_parts = [
        F.left(text, get_offset(first)),
        F.substr(
            text,
            get_offset(first + 1) + shift + 1,
            get_offset(second) - get_offset(first + 1),
        ),
        F.right(text, base_length - get_offset(second + 1)),
    ]
    return texts.select(
        "*",
        F.length(text).alias("length"),
        F.inline(pattern_array).alias(*_EditPattern._fields),
    ).select(
        *texts.columns,
        F.xxhash64(base_length, first, second, *unedited_parts).alias("signature"),
    )
