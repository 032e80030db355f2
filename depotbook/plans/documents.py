"""Clean raw extracts into valid invoice lines, return totals and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.lines import is_goods_line, line_key, stock_kind
from depotbook.functions.money import (
    cast_decimals_to_double,
    zero_if_null,
    total,
    with_vat,
)
from depotbook.functions.text import all_not_null
from depotbook.operators.joins import lookup
from depotbook.plans.wrong_lines import WRONG_INVOICES, WRONG_RETURNS
from depotbook.rules import BAD_STOCK, DEFAULT_RULES, GOOD_STOCK, INVOICED, Rules
from depotbook.sources.tables import Source, read_tables
from depotbook.storage.scratch import materialize

LINE_COLUMNS = ("report_date", "txn_date", "customer_code", "sku", "sku_name")


def goods_lines(invoices: DataFrame, *required_cols: str) -> DataFrame:
    """Return the non-tax invoice lines that have no nulls in ``required_cols``."""
    lines = invoices.filter(is_goods_line())
    return lines.filter(all_not_null(*required_cols)) if required_cols else lines


def valid_invoices(
    invoices: DataFrame, wrong_lines: DataFrame | None, *required_cols: str
) -> DataFrame:
    """Return the ``goods_lines`` not listed in ``wrong_lines``, with null amounts set to 0."""
    lines = WRONG_INVOICES.unlisted(goods_lines(invoices, *required_cols), wrong_lines)
    return lines.withColumn("amount", zero_if_null("amount"))


def return_totals(
    returns: DataFrame, wrong_lines: DataFrame | None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum good-stock and bad-stock returns, including VAT, by extract, day, customer and product.

    Lines with a null grouping key or an unparseable facility are excluded. ``row_id`` is taken
    from the first line in each group.
    """
    keys = [
        *LINE_COLUMNS,
        *(["document_customer_name"] if rules.document_names else []),
    ]
    stock = stock_kind() if rules.parse_facilities else F.col("facility")
    complete_lines = returns.withColumn("stock", stock).filter(
        all_not_null(*keys, "stock")
    )
    return (
        WRONG_RETURNS.unlisted(complete_lines, wrong_lines)
        .groupBy(*keys)
        .agg(
            with_vat(total("amount", F.col("stock") == GOOD_STOCK)).alias(
                "good_returns"
            ),
            with_vat(total("amount", F.col("stock") == BAD_STOCK)).alias("bad_returns"),
            F.min("row_id").alias("row_id"),
        )
    )


def valid_orders(
    orders: DataFrame, invoices: DataFrame, wrong_lines: DataFrame | None
) -> DataFrame:
    """Return the invoiced order lines that are not withdrawn, with their ``value`` including VAT.

    An order line is withdrawn when the same day's extract bills it on an invoice line listed in
    ``wrong_lines``, even if it also appears on a valid invoice.
    """
    invoiced = _invoiced_orders(orders)
    if wrong_lines is None:
        return invoiced
    return _join_wrong_invoices(invoiced, invoices, wrong_lines, "anti")


def _invoiced_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("status") == INVOICED).withColumn(
        "value", with_vat("amount")
    )


def _join_wrong_invoices(
    orders: DataFrame, invoices: DataFrame, wrong_lines: DataFrame, how: str
) -> DataFrame:
    join_keys = {"order_key": line_key("order_no"), "report_date": F.col("report_date")}
    wrong_invoices = (
        WRONG_INVOICES.listed(goods_lines(invoices, "order_no"), wrong_lines)
        .withColumns(join_keys)
        .groupBy(*join_keys)
        .agg(F.min("invoice_no").alias("wrong_invoice_no"))
    )
    # Materialize the lookup table so Spark knows it is small; otherwise it shuffles all the orders.
    lookup_table = (
        wrong_invoices.select(*join_keys) if how == "anti" else wrong_invoices
    )
    return lookup(orders, materialize(lookup_table), join_keys, how)


def clean_invoice_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the invoice extracts, excluding tax lines and wrongly issued lines."""
    lines = valid_invoices(*read_tables(spark, source, "invoice_lines", "wrong_lines"))
    return cast_decimals_to_double(lines.select("row_id", *LINE_COLUMNS, "amount"))


def clean_return_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum good-stock and bad-stock returns with VAT, excluding wrongly issued lines."""
    totals = return_totals(*read_tables(spark, source, "return_lines", "wrong_lines"))
    return cast_decimals_to_double(
        totals.select(*LINE_COLUMNS, "good_returns", "bad_returns")
    )


def clean_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoiced order lines with VAT, excluding those on wrongly issued invoice lines."""
    lines = valid_orders(
        *read_tables(spark, source, "order_lines", "invoice_lines", "wrong_lines")
    )
    return cast_decimals_to_double(lines.select("row_id", *LINE_COLUMNS, "value"))


def withdrawn_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the invoiced order lines withdrawn by ``wrong_lines``, with the invoice responsible.

    These are the lines that ``clean_order_lines`` excludes. If a line was billed on several wrong
    invoices, ``wrong_invoice_no`` is the lowest invoice number.
    """
    orders, invoices, wrong_lines = read_tables(
        spark, source, "order_lines", "invoice_lines", "wrong_lines"
    )
    lines = _join_wrong_invoices(
        _invoiced_orders(orders), invoices, wrong_lines, "inner"
    )
    columns = ["row_id", *LINE_COLUMNS, "order_no", "wrong_invoice_no", "value"]
    return cast_decimals_to_double(lines.select(columns))
