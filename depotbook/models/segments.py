"""Customer segmentation by product category mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.operators.clustering import k_means
from depotbook.operators.joins import lookup
from depotbook.plans.categories import known_categories
from depotbook.plans.documents import goods_lines
from depotbook.sources.tables import Source, read_tables
from depotbook.storage.scratch import materialize


def customer_segments(
    spark: SparkSession, source: Source, *, segments: int = 5
) -> DataFrame:
    """Return each customer's ``segment`` and their profile's ``distance`` from its centroid.

    A profile holds each category's share of the customer's lines. Profiles are clustered by k-means.
    """
    invoices, categories = read_tables(spark, source, "invoice_lines", "sku_categories")
    lines = goods_lines(invoices, "customer_code").withColumnRenamed(
        "customer_code", "member"
    )
    categorized_lines = lookup(
        lines, known_categories(categories, "feature"), ["sku"], "inner"
    )
    category_counts = materialize(
        categorized_lines.groupBy("member", "feature").count()
    )
    totals = category_counts.groupBy("member").agg(F.sum("count").alias("lines"))
    share = (F.col("count") / F.col("lines")).alias("value")
    profiles = materialize(
        lookup(category_counts, totals, ["member"]).select("member", "feature", share)
    )
    assignments = lookup(totals, k_means(profiles, segments), ["member"])
    return assignments.toDF("customer_code", "lines", "segment", "distance")
