"""Fulfilment analytics: match orders to invoices and returns to sales."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.lines import current_code
from depotbook.functions.money import (
    cast_decimals_to_double,
    zero_if_null,
    safe_divide,
    with_vat,
)
from depotbook.functions.text import all_not_null, null_safe_not_equal
from depotbook.operators.as_of import with_latest_event
from depotbook.operators.joins import lookup
from depotbook.operators.stacking import union_tables
from depotbook.plans.documents import goods_lines, valid_invoices
from depotbook.rules import CANCELLED
from depotbook.sources.tables import Source, read_tables


def order_fill_rate(
    spark: SparkSession, source: Source, *, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Compare ordered and invoiced value per order and product.

    Only each order's latest extract is used. The outcome is ``full`` if the values match within
    the relative ``tolerance``, and otherwise ``short``, ``over``, ``unserved`` or ``unordered``.
    """
    orders, invoices, wrong_lines = read_tables(
        spark, source, "order_lines", "invoice_lines", "wrong_lines"
    )
    keys = ["order_no", "sku"]
    orders = orders.filter(all_not_null(*keys))
    latest_extracts = orders.groupBy("order_no").agg(
        F.max("report_date").alias("report_date")
    )
    active_orders = orders.filter(null_safe_not_equal("status", CANCELLED))
    active_orders = lookup(
        active_orders, latest_extracts, ["order_no", "report_date"], "semi"
    )
    invoiced_lines = valid_invoices(invoices, wrong_lines, *keys)
    union_inputs = [
        active_orders.select(*keys, zero_if_null("amount").alias("ordered")),
        invoiced_lines.select(*keys, F.col("amount").alias("served")),
    ]

    ordered_value = with_vat(F.sum("ordered"))
    served_value = zero_if_null(F.sum("served"))
    outcome = (
        F.when(F.sum("ordered").isNull(), "unordered")
        .when(F.sum("served").isNull(), "unserved")
        .when(served_value < ordered_value * F.lit(1 - tolerance), "short")
        .when(served_value > ordered_value * F.lit(1 + tolerance), "over")
        .otherwise("full")
    )
    return cast_decimals_to_double(
        union_tables(union_inputs)
        .groupBy(keys)
        .agg(
            ordered_value.alias("ordered_value"),
            served_value.alias("served_value"),
            safe_divide(served_value, ordered_value).alias("fill_rate"),
            outcome.alias("outcome"),
        )
    )


def returns_to_last_invoice(spark: SparkSession, source: Source) -> DataFrame:
    """As-of join each return line to the latest sale for the same customer and product, if any.

    Returns have no invoice reference, so the time from sale to return is only an estimate.
    """
    returns, invoices = read_tables(spark, source, "return_lines", "invoice_lines")
    returns_with_invoice = with_latest_event(
        returns.withColumn("product", current_code()),
        goods_lines(invoices).withColumn("product", current_code()),
        keys=["customer_code", "product"],
        day="txn_date",
        event=F.struct("row_id", "invoice_no", "txn_date"),
    )
    return returns_with_invoice.select(
        "row_id",
        "customer_code",
        "sku",
        "txn_date",
        F.col("latest.row_id").alias("invoice_row_id"),
        "latest.invoice_no",
        F.col("latest.txn_date").alias("invoice_date"),
        F.datediff("txn_date", "latest.txn_date").alias("days_since"),
    )
