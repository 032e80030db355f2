"""Assortment analytics: product coverage, market basket rules and customer similarity."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotbook.operators.coverage import greedy_cover
from depotbook.operators.itemsets import association_rules
from depotbook.operators.joins import lookup
from depotbook.operators.set_similarity import find_similar_sets
from depotbook.plans.customers import smallest_attribute
from depotbook.plans.documents import goods_lines
from depotbook.sources.tables import Source, read_table, read_tables
from depotbook.storage.scratch import materialize


def _distinct_products_by(invoices: DataFrame, key_col: str) -> DataFrame:
    return goods_lines(invoices, key_col, "sku").select(key_col, "sku").distinct()


def must_stock_assortment(
    spark: SparkSession, source: Source, *, picks: int = 10
) -> DataFrame:
    """Select products for each outlet class by greedy maximum coverage of its customers.

    Each pick is the product bought by the most customers who bought none of the earlier picks.
    ``reach`` is the cumulative share of the class's buying customers covered.
    """
    invoices, accounts = read_tables(
        spark, source, "invoice_lines", "customer_accounts"
    )
    customer_classes = smallest_attribute(accounts, "party_class")
    purchases = lookup(
        _distinct_products_by(invoices, "customer_code"),
        customer_classes,
        ["customer_code"],
        "inner",
    )
    coverage = materialize(purchases.toDF("member", "option", "group"))
    group_sizes = coverage.groupBy("group").agg(
        F.count_distinct("member").alias("members")
    )
    covered_count = F.sum("added").over(Window.partitionBy("group").orderBy("pick"))
    return lookup(greedy_cover(coverage, picks), group_sizes, ["group"]).select(
        F.col("group").alias("party_class"),
        "pick",
        F.col("option").alias("sku"),
        F.col("added").alias("new_customers"),
        (covered_count / F.col("members")).alias("reach"),
    )


def basket_rules(
    spark: SparkSession,
    source: Source,
    *,
    min_baskets: int = 10,
    min_confidence: Decimal = Decimal("0.3"),
) -> DataFrame:
    """Mine invoices for cross-selling association rules with one or two antecedent products."""
    basket_items = _distinct_products_by(
        read_table(spark, source, "invoice_lines"), "invoice_no"
    )
    rules = association_rules(
        basket_items.toDF("basket", "item"), min_baskets, min_confidence
    )
    return rules.withColumnsRenamed(
        {"if_a": "if_sku_a", "if_b": "if_sku_b", "then": "then_sku"}
    )


def similar_assortments(
    spark: SparkSession,
    source: Source,
    *,
    threshold: Decimal = Decimal("0.6"),
    min_products: int = 5,
) -> DataFrame:
    """Find all customer pairs with similar product sets, such as outlets of the same chain.

    ``similarity`` is the Jaccard similarity of the two customers' sets of purchased products.
    """
    customer_products = _distinct_products_by(
        read_table(spark, source, "invoice_lines"), "customer_code"
    )
    return find_similar_sets(
        customer_products.toDF("owner", "item"), threshold, min_products
    ).select(
        F.least("owner", "other").alias("code_a"),
        F.greatest("owner", "other").alias("code_b"),
        "shared",
        "similarity",
    )
