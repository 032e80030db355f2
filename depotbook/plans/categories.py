"""Maintain category assignments for traded products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.text import all_not_null, not_blank, or_empty, trimmed
from depotbook.operators.joins import lookup
from depotbook.operators.ordering import with_position
from depotbook.operators.picking import first_per_key
from depotbook.operators.stacking import union_tables
from depotbook.plans.documents import return_totals, valid_invoices, valid_orders
from depotbook.sources.schemas import EXTRACTS
from depotbook.sources.tables import Source, Tables, open_tables, read_tables

WORKLIST_INPUTS = (*EXTRACTS, "wrong_lines", "sku_categories")
REFRESH_INPUTS = (*WORKLIST_INPUTS, "category_assignments")

_NAME_SOURCES = ["invoice", "return", "order"]


def traded_products(tables: Tables) -> DataFrame:
    """Return every SKU on a valid document, with its earliest name and that name's ``source``.

    Names from invoices take precedence over returns, and returns over orders.
    """
    return earliest_product_names(daily_product_occurrences(tables))


def daily_product_occurrences(tables: Tables) -> DataFrame:
    """Return the ``first`` occurrence of each traded SKU per ``report_date``, including its name."""
    invoices = tables["invoice_lines"]
    wrong_lines = tables["wrong_lines"]
    # Pair each source with its sort columns within an extract; return totals have no row order.
    sources = [
        (valid_invoices(invoices, wrong_lines), ["row_id"]),
        (
            return_totals(tables["return_lines"], wrong_lines),
            ["txn_date", "customer_code"],
        ),
        (valid_orders(tables["order_lines"], invoices, wrong_lines), ["row_id"]),
    ]
    occurrences = union_tables(
        df.select(
            "sku", "sku_name", F.lit(rank).alias("rank"), "report_date", *sort_cols
        )
        for rank, (df, sort_cols) in enumerate(sources)
    )
    sort_key = F.struct(
        "rank", "report_date", "row_id", "txn_date", "customer_code", "sku_name"
    )
    traded = occurrences.filter(all_not_null("sku"))
    return traded.groupBy("report_date", "sku").agg(F.min(sort_key).alias("first"))


def earliest_product_names(occurrences: DataFrame) -> DataFrame:
    """Aggregate ``daily_product_occurrences`` output into ``traded_products`` for those days."""
    return (
        occurrences.groupBy("sku")
        .agg(F.min("first").alias("first"))
        .select(
            "sku",
            or_empty("first.sku_name").alias("sku_name"),
            F.get(F.lit(_NAME_SOURCES), "first.rank").alias("source"),
        )
    )


def known_categories(categories: DataFrame, output_col: str = "category") -> DataFrame:
    """Return the minimum non-blank category, untrimmed, for each SKU that has one."""
    categorised = categories.filter(all_not_null("sku") & not_blank("category"))
    return categorised.groupBy("sku").agg(F.min("category").alias(output_col))


def filter_uncategorised(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the rows of ``products`` whose SKU has no category yet."""
    return lookup(products, known_categories(categories), ["sku"], "anti")


def deduplicate_assignments(assignments: DataFrame) -> DataFrame:
    """Return the first non-blank category entered per SKU, trimmed. Supports streaming input."""
    valid_assignments = assignments.filter(all_not_null("sku") & not_blank("category"))
    entries = valid_assignments.select(
        "sku", trimmed("category").alias("category"), "entry_id"
    )
    return first_per_key(entries, ["sku"], F.col("entry_id"))


def merge_categories(categories: DataFrame, assignments: DataFrame) -> DataFrame:
    """Upsert accepted assignments into the category table, recording each row's ``action``.

    Every existing row of an assigned SKU is ``updated`` and retains its other columns; new SKUs
    are ``inserted``; all remaining rows are ``kept``.
    """
    changes = assignments.select(
        "sku", F.struct("sku_name", "category").alias("_change")
    )
    updated = lookup(categories, changes, ["sku"]).withColumns(
        {
            "sku_name": F.coalesce("_change.sku_name", "sku_name"),
            "category": F.coalesce("_change.category", "category"),
            "action": F.when(F.col("_change").isNull(), "kept").otherwise("updated"),
        }
    )
    new_skus = lookup(assignments, categories.select("sku").distinct(), ["sku"], "anti")
    inserted = new_skus.withColumn("action", F.lit("inserted"))
    return updated.drop("_change").unionByName(inserted, allowMissingColumns=True)


def recategorised_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return every traded product with its category before and after the manual assignments."""
    tables = open_tables(spark, source, *REFRESH_INPUTS)
    existing_categories = known_categories(tables["sku_categories"], "category_before")
    products = lookup(traded_products(tables), existing_categories, ["sku"])
    return lookup(
        products, deduplicate_assignments(tables["category_assignments"]), ["sku"]
    ).select(
        *products.columns,
        F.coalesce("category_before", "category").alias("category_after"),
    )


def category_vocabulary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sorted pick list of existing categories and new, manually entered ones."""
    categories, assignments = read_tables(
        spark, source, "sku_categories", "category_assignments"
    )
    existing = categories.select("category", F.lit(1).alias("table_rows"))
    entered = assignments.select(
        trimmed("category").alias("category"), F.lit(0).alias("table_rows")
    )
    vocabulary = (
        existing.unionByName(entered)
        .filter(not_blank("category"))
        .groupBy("category")
        .agg(F.sum("table_rows").alias("table_rows"))
    )
    return with_position(vocabulary, ["category"]).select(
        "category", "position", (F.col("table_rows") == 0).alias("is_new"), "table_rows"
    )
