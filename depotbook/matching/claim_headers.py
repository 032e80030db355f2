"""Schema matching for claim files whose senders use different column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.dates import cell_date
from depotbook.functions.money import parse_decimal
from depotbook.functions.text import lookup_value, plain_form
from depotbook.intake.consolidation import long_form, named_values
from depotbook.intake.kinds import CLAIMS
from depotbook.operators.joins import lookup
from depotbook.operators.picking import first_per_key
from depotbook.operators.stacking import union_tables, union_with_label
from depotbook.session import run_concurrently
from depotbook.sources import workbooks
from depotbook.sources.tables import Source, read_table
from depotbook.storage.scratch import materialize

# Weight per feature type. Matching value patterns alone narrowly pass the default threshold.
_FEATURE_WEIGHTS = {"shape": 0.6, "value": 0.2, "name": 0.2}


def claim_header_matching(
    spark: SparkSession, source: Source, *, threshold: float = 0.5
) -> DataFrame:
    """Map every header in the claim files to a ``proposed_column``.

    ``similarity`` ranges from 0 to 1 and measures the overlap of two headers' value patterns,
    values and name trigrams. Headers that occur in the same file never map to the same column.
    Each column is named after its most common header, and the distinct ``proposed_column`` and
    ``proposed_type`` values form the proposed schema.

    For each value pattern, the file with the most headers of that pattern supplies the cluster
    leaders. All other headers are compared with the leaders only. This repeats on unmatched headers
    until none remain, so one pass is enough if, for each pattern, some file has all its columns.
    """
    scanned = workbooks.scan_kind(read_table(spark, source, "workbook_files"), CLAIMS)
    cells = long_form(named_values(scanned))
    cells = materialize(cells.withColumn("shape", _value_pattern(F.col("value"))))
    file_headers = cells.select("path", "header").distinct()
    headers, features = run_concurrently(
        spark,
        [
            lambda: materialize(_profile_headers(cells)),
            lambda: materialize(_extract_header_features(cells)),
        ],
    )
    assignments = _cluster_headers(headers, features, file_headers, threshold)
    defaults = {"founder": F.col("header"), "similarity": F.lit(1.0)}
    matched = lookup(headers, assignments, ["header"])
    matched = materialize(
        matched.withColumns(
            {c: F.coalesce(c, default) for c, default in defaults.items()}
        )
    )
    canonical = first_per_key(matched, ["founder"], F.struct(-F.col("files"), "header"))
    columns = canonical.select("founder", "header", "value_type")
    mapping = lookup(
        matched,
        columns.toDF("founder", "proposed_column", "proposed_type"),
        ["founder"],
    )
    return mapping.select(
        "header", "proposed_column", "proposed_type", "similarity", "files", "cells"
    )


def _value_pattern(value: Column) -> Column:
    """Return a value's pattern: ``a`` for words, ``9`` for short and ``#`` for long digit runs."""
    pattern = value
    for regex, symbol in (
        (r"\p{L}+", "a"),
        (r"\d{5,}", "#"),
        (r"\d+", "9"),
        ("a[ a]+", "a a"),
    ):
        pattern = F.regexp_replace(pattern, regex, symbol)
    return (
        F.when(cell_date(value).isNotNull(), "date")
        .when(value.isin("TRUE", "FALSE"), "boolean")
        .otherwise(pattern)
    )


def _profile_headers(cells: DataFrame) -> DataFrame:
    """Return each header's file and cell counts, most common value pattern and inferred type."""
    pattern = F.col("shape")
    # A long run of digits without a fractional part is an identifier, not a number.
    as_digits = F.translate(pattern, "#", "9")
    value_type = (
        F.when(pattern.isin("date", "boolean"), pattern)
        .when(
            (pattern != "#") & parse_decimal(as_digits, "double").isNotNull(), "number"
        )
        .otherwise("text")
    )
    pattern_counts = cells.groupBy("header", "shape").count()
    top_patterns = first_per_key(
        pattern_counts, ["header"], F.struct(-F.col("count"), "shape")
    ).drop("count")
    header_counts = cells.groupBy("header").agg(
        F.count_distinct("path").alias("files"), F.count("*").alias("cells")
    )
    return lookup(header_counts, top_patterns, ["header"]).withColumn(
        "value_type", value_type
    )


def _extract_header_features(cells: DataFrame) -> DataFrame:
    """Return each header's value patterns, values and name trigrams, with weights summing to 1."""
    padded = F.concat(F.lit("^"), plain_form("header"), F.lit("$$"))
    trigrams = F.regexp_extract_all(padded, F.lit("(?=(...))"), 1)
    features = {
        "shape": cells.select("header", F.col("shape").alias("trait")),
        "value": cells.select("header", F.col("value").alias("trait")),
        "name": cells.select("header")
        .distinct()
        .withColumn("trait", F.explode(trigrams)),
    }
    counts = (
        union_with_label(features, "evidence")
        .groupBy("header", "evidence", "trait")
        .count()
    )
    totals = counts.groupBy("header", "evidence").agg(F.sum("count").alias("total"))
    weight = (
        lookup_value("evidence", _FEATURE_WEIGHTS) * F.col("count") / F.col("total")
    )
    return lookup(counts, totals, ["header", "evidence"]).select(
        "header", "evidence", "trait", weight.cast("decimal(18, 16)").alias("weight")
    )


def _cluster_headers(
    unassigned: DataFrame, traits: DataFrame, uses: DataFrame, threshold: float
) -> DataFrame:
    """Iteratively assign headers to a cluster leader (``founder``), with their ``similarity``."""
    assignments = []
    leaders = _select_cluster_leaders(unassigned, uses)
    while True:
        assignments.append(
            materialize(_found_columns(unassigned, leaders, traits, uses, threshold))
        )
        assigned = assignments[-1].select("header").union(leaders)
        unassigned = materialize(lookup(unassigned, assigned, ["header"], "anti"))
        if (
            unassigned.isEmpty()
            or (leaders := _select_cluster_leaders(unassigned, uses)).isEmpty()
        ):
            return union_tables(assignments)


def _select_cluster_leaders(headers: DataFrame, uses: DataFrame) -> DataFrame:
    """Select each value pattern's headers from the file that has the most of them.

    Ties go to the file whose headers are most common.
    """
    file_headers = lookup(uses, headers, ["header"], "inner")
    file_stats = file_headers.groupBy("shape", "path").agg(
        F.count("*").alias("n"), F.sum("files").alias("use")
    )
    top_files = first_per_key(
        file_stats, ["shape"], F.struct(-F.col("n"), -F.col("use"), "path")
    )
    return materialize(
        lookup(file_headers, top_files, ["path", "shape"], "semi").select("header")
    )


def _found_columns(
    headers: DataFrame,
    founders: DataFrame,
    traits: DataFrame,
    uses: DataFrame,
    threshold: float,
) -> DataFrame:
    """Return the leader (``founder``) and ``similarity`` of each header that is or matches one."""
    non_leaders = lookup(headers, founders, ["header"], "anti")
    leader_features = lookup(traits, founders, ["header"], "semi")
    leader_features = leader_features.withColumnsRenamed(
        {"header": "founder", "weight": "founder_weight"}
    )
    similarities = (
        lookup(
            lookup(traits, non_leaders, ["header"], "semi"),
            leader_features,
            ["evidence", "trait"],
            "inner",
        )
        .groupBy("header", "founder")
        .agg(
            F.sum(F.least("weight", "founder_weight"))
            .cast("double")
            .alias("similarity")
        )
        .filter(F.col("similarity") >= threshold)
    )
    self_matches = founders.selectExpr(
        "header", "header AS founder", "1.0D AS similarity"
    )
    candidates = materialize(self_matches.unionByName(similarities))

    # When several headers in one file match the same leader, keep only the best match.
    sort_key = F.struct(
        F.col("header") != F.col("founder"), -F.col("similarity"), "header", "founder"
    )
    file_candidates = lookup(uses, candidates, ["header"], "inner")
    best_matches = first_per_key(file_candidates, ["path", "founder"], sort_key)
    rejected = lookup(
        file_candidates, best_matches, ["path", "founder", "header"], "anti"
    )
    join_keys = ["header", "founder"]
    accepted = lookup(
        candidates, rejected.select(join_keys).distinct(), join_keys, "anti"
    )
    return first_per_key(accepted, ["header"], sort_key)
