"""Streaming jobs that flag uncategorised products and apply the clerks' category assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.money import total
from depotbook.functions.text import all_not_null, not_blank, or_empty
from depotbook.operators.joins import lookup
from depotbook.plans.categories import (
    deduplicate_assignments,
    known_categories,
    filter_uncategorised,
)
from depotbook.plans.documents import goods_lines
from depotbook.sources.tables import Source, open_tables
from depotbook.storage.saved_table import VersionedTable
from depotbook.storage.scratch import output_folder
from depotbook.streaming.runner import CATCH_UP, Pace, read_stream, run_aggregation


def stream_uncategorised_alerts(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain ``uncategorised_products``, the table of invoiced products that have no category.

    Each product also gets one ``uncategorised_alerts`` record, in the micro-batch where it first
    appears. Once categorised, it is removed from ``uncategorised_products`` in the first
    micro-batch after a restart.
    """
    tables = open_tables(spark, source, "sku_categories")
    # Aggregate before joining to the categories, so the join processes each SKU only once.
    product_totals_df = (
        goods_lines(read_stream(tables, "invoice_lines", pace), "sku")
        .groupBy("sku")
        .agg(
            or_empty(F.min_by("sku_name", F.struct("report_date", "row_id"))).alias(
                "sku_name"
            ),
            F.min("report_date").alias("first_report_date"),
            F.count("*").alias("lines"),
            total("amount").cast("double").alias("amount"),
        )
    )
    output_root = output_folder(spark, out_dir)
    table_name = "uncategorised_products"
    products_table = VersionedTable(output_root / table_name, key=["sku"])
    alerts_table = VersionedTable(output_root / "uncategorised_alerts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        categories_df = tables["sku_categories"]
        existing_df = products_table.read_or_empty(batch_df.schema)
        categorised_df = lookup(
            existing_df, known_categories(categories_df), ["sku"], "semi"
        )
        products_table.upsert(
            filter_uncategorised(batch_df, categories_df), withdraw=categorised_df
        )
        alerts_df = products_table.read().select(
            "sku", "sku_name", F.current_timestamp().alias("raised_at")
        )
        alerts_table.append(
            lookup(
                alerts_df, alerts_table.read_or_empty(alerts_df.schema), ["sku"], "anti"
            )
        )

    run_aggregation(product_totals_df, process_batch, output_root, table_name, pace)
    return products_table.read_or_empty(product_totals_df.schema)


def stream_category_upsert(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert the clerks' category assignments into ``live_categories``, one row per SKU.

    The table is seeded from ``sku_categories``, and categories set there are never overwritten.
    For all other SKUs, the assignment entered first takes precedence, regardless of arrival order.
    """
    tables = open_tables(spark, source, "sku_categories")
    categories_df = tables["sku_categories"]
    assignments_df = deduplicate_assignments(
        read_stream(tables, "category_assignments", pace)
    )
    output_root = output_folder(spark, out_dir)
    table_name = "live_categories"
    live_table = VersionedTable(output_root / table_name, key=["sku"])
    if not live_table.exists():
        category = F.min(F.when(not_blank("category"), F.col("category")))
        seed_df = (
            categories_df.filter(all_not_null("sku"))
            .groupBy("sku")
            .agg(category.alias("category"))
        )
        live_table.replace(seed_df.withColumn("entry_id", F.lit(None).cast("long")))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        live_table.upsert(filter_uncategorised(batch_df, categories_df))

    run_aggregation(assignments_df, process_batch, output_root, table_name, pace)
    return live_table.read()
