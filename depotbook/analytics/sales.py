"""Net sales aggregated by organisational and market dimensions."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.dates import trunc_to_month
from depotbook.functions.lines import current_code
from depotbook.functions.money import (
    cast_decimals_to_double,
    safe_divide,
    deterministic_sum,
)
from depotbook.operators.joins import lookup
from depotbook.operators.picking import top_per_key
from depotbook.plans import layouts, sales
from depotbook.plans.customers import smallest_attribute
from depotbook.plans.documents import valid_invoices
from depotbook.sources.tables import Source, open_tables, read_tables
from depotbook.storage.scratch import materialize


def _monthly_ledger(spark: SparkSession, source: Source) -> DataFrame:
    tables = open_tables(
        spark, source, "invoice_lines", "return_lines", *sales.lookup_inputs()
    )
    return sales.net_invoiced(tables).withColumn("month", trunc_to_month("txn_date"))


def weekly_sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up the net invoiced ledger by month, week, branch, supervisor and rep.

    ``level`` is the number of grouping keys for a row, with 0 for the grand total. Lines are
    pre-aggregated at the finest grain so the rollup does not expand each one into six rows.
    """
    keys = ["month", "week", "branch", "supervisor", "rep_id"]
    measures = layouts.NET_INVOICED.measures
    sum_aggs = [deterministic_sum(name).alias(name) for name in measures]
    sum_aggs.append(F.sum("lines").alias("lines"))
    pre_aggregated = (
        _monthly_ledger(spark, source)
        .withColumn("lines", F.lit(1))
        .groupBy(keys)
        .agg(*sum_aggs)
    )
    level = (len(keys) - F.bit_count(F.grouping_id())).alias("level")
    return (
        pre_aggregated.rollup(keys)
        .agg(level, *sum_aggs)
        .select("level", *keys, "lines", *measures)
    )


def category_channel_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of monthly net sales and buying customers by category, channel and province.

    A rolled-up dimension is null and has its ``all_`` flag set.
    """
    dimension_flags = {
        "category": "all_categories",
        "channel": "all_channels",
        "province": "all_provinces",
    }
    subsets = [
        subset
        for size in range(len(dimension_flags) + 1)
        for subset in combinations(dimension_flags, size)
    ]
    buyer = F.when(F.col("net_value") > 0, F.col("customer_code"))
    return (
        _monthly_ledger(spark, source)
        .groupBy("month", *dimension_flags, buyer.alias("buyer"))
        .agg(deterministic_sum("net_value").alias("net_value"))
        .groupingSets(
            [["month", *subset] for subset in subsets], "month", *dimension_flags
        )
        .agg(
            *(
                (F.grouping(name) == 1).alias(flag)
                for name, flag in dimension_flags.items()
            ),
            deterministic_sum("net_value").alias("net_value"),
            F.count_distinct("buyer").alias("buying_customers"),
        )
    )


def top_products_per_branch(
    spark: SparkSession, source: Source, *, count: int = 10
) -> DataFrame:
    """Return the top-selling products per branch and month, mapping retired SKUs to current ones.

    ``share`` is the product's fraction of the branch's total sales for the month.
    """
    invoices, wrong_lines, accounts = read_tables(
        spark, source, "invoice_lines", "wrong_lines", "customer_accounts"
    )
    lines = valid_invoices(invoices, wrong_lines, "txn_date", "sku")
    product_sales = materialize(
        lookup(lines, smallest_attribute(accounts, "branch"), ["customer_code"])
        .groupBy(
            trunc_to_month("txn_date").alias("month"),
            "branch",
            current_code().alias("sku"),
        )
        .agg(F.sum("amount").alias("sales"))
    )
    keys = ["month", "branch"]
    top_products = top_per_key(product_sales, keys, [F.desc("sales"), "sku"], count)
    branch_totals = product_sales.groupBy(keys).agg(
        F.sum("sales").alias("branch_sales")
    )
    return cast_decimals_to_double(
        lookup(top_products, branch_totals, keys, nulls_match=True).select(
            *keys,
            "position",
            "sku",
            "sales",
            safe_divide("sales", "branch_sales").alias("share"),
        )
    )
