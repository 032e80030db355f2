"""Entity resolution for customer codes that belong to the same shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.text import all_not_null, plain_form
from depotbook.operators.edit_distance import find_similar_texts
from depotbook.operators.graphs import connected_components
from depotbook.operators.joins import lookup
from depotbook.sources.tables import Source, read_table
from depotbook.storage.scratch import materialize


def _normalize_names(
    accounts: DataFrame, blocking_keys: list[str], min_length: int
) -> DataFrame:
    """Return distinct rows of blocking keys, normalized name (``text``) and customer code."""
    return (
        accounts.filter(all_not_null("customer_code", *blocking_keys))
        .select(
            *blocking_keys, plain_form("customer_name").alias("text"), "customer_code"
        )
        .filter(F.length("text") >= min_length)
        .distinct()
    )


def similar_customer_names(
    spark: SparkSession, source: Source, *, min_length: int = 6
) -> DataFrame:
    """Find pairs of codes in the same district whose names are within an edit distance of 2.

    Case, spacing and punctuation are ignored. Names shorter than ``min_length`` are excluded,
    because two edits are enough to make unrelated short names match.
    """
    blocking_keys = ["city", "district"]
    accounts = read_table(spark, source, "customer_accounts")
    names = materialize(_normalize_names(accounts, blocking_keys, min_length))
    name_counts = names.groupBy(*blocking_keys, "text").count()
    duplicates = name_counts.filter(F.col("count") > 1)
    exact_matches = duplicates.select(
        *blocking_keys, "text", F.col("text").alias("other"), F.lit(0).alias("distance")
    )
    matches = find_similar_texts(name_counts.drop("count"), blocking_keys).unionByName(
        exact_matches
    )

    other_names = names.withColumnsRenamed(
        {"text": "other", "customer_code": "other_code"}
    )
    code_pairs = lookup(matches, names, [*blocking_keys, "text"], "inner")
    code_pairs = lookup(code_pairs, other_names, [*blocking_keys, "other"], "inner")
    return (
        code_pairs.filter(F.col("customer_code") != F.col("other_code"))
        .groupBy(
            F.least("customer_code", "other_code").alias("code_a"),
            F.greatest("customer_code", "other_code").alias("code_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def duplicate_customer_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Return every customer code with the smallest code in its cluster and the cluster size.

    Codes with the same normalized name in the same city are treated as one shop, and a renamed
    customer connects the codes under both names. Each code is linked only to the smallest code with
    the same name, so the edge count is linear rather than quadratic for very common names.
    """
    accounts = read_table(spark, source, "customer_accounts").filter(
        all_not_null("customer_code")
    )
    names = _normalize_names(accounts, ["city"], 1)
    min_codes = names.groupBy("city", "text").agg(
        F.min("customer_code").alias("first_code")
    )
    edges = lookup(names, min_codes, ["city", "text"]).select(
        "customer_code", "first_code"
    )
    nodes = accounts.select(F.col("customer_code").alias("node")).distinct()
    clusters = connected_components(nodes, edges).toDF("customer_code", "master_code")
    cluster_sizes = clusters.groupBy("master_code").agg(
        F.count("*").alias("cluster_size")
    )
    return lookup(clusters, cluster_sizes, ["master_code"])
