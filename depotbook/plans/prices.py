"""Standard and van price lists, and the price lookups derived from them for other reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.money import (
    cast_decimals_to_double,
    zero_if_null,
    total,
    with_vat,
)
from depotbook.functions.text import all_not_null, null_safe_not_equal
from depotbook.operators.joins import lookup
from depotbook.rules import CASE, DEALER_CLASS, PIECE, SUBCASE, VAN_CHANNEL
from depotbook.sources.tables import Source, snapshot_key, read_tables

UNIT_COLUMNS = {CASE: "case_price", SUBCASE: "subcase_price", PIECE: "piece_price"}


def trade_prices(prices: DataFrame) -> DataFrame:
    """Filter out dealer prices and add a boolean ``van`` column for van-channel prices."""
    non_dealer_prices = prices.filter(
        null_safe_not_equal("customer_class", DEALER_CLASS)
    )
    return non_dealer_prices.withColumn("van", F.col("channel").eqNullSafe(VAN_CHANNEL))


def price_list(prices: DataFrame, *, van: bool = False) -> DataFrame:
    """Pivot prices to one row per SKU and name, with a VAT-inclusive price column per unit.

    Multiple prices for the same unit are summed, and a missing price defaults to 0. If the input
    contains daily snapshots, each snapshot gets its own price list.
    """
    entries = trade_prices(prices).filter(F.col("van") == van)
    unit_prices = (
        with_vat(total("price", F.col("uom") == unit)).alias(name)
        for unit, name in UNIT_COLUMNS.items()
    )
    valid_entries = entries.filter(all_not_null("sku", "sku_name", "uom"))
    return valid_entries.groupBy(*snapshot_key(prices), "sku", "sku_name").agg(
        *unit_prices
    )


def single_case_prices(prices: DataFrame) -> DataFrame:
    """Return one standard ``case_price`` per SKU, taken from the SKU name that sorts last.

    The ``names`` column counts the names the SKU is listed under.
    """
    return (
        price_list(prices)
        .groupBy(*snapshot_key(prices), "sku")
        .agg(
            F.count("*").alias("names"),
            F.max_by("case_price", "sku_name").alias("case_price"),
        )
    )


def lowest_prices(prices: DataFrame) -> DataFrame:
    """Return the minimum positive ``price`` before VAT per price list (``van``), SKU and unit."""
    positive_prices = trade_prices(prices).filter(F.col("price") > 0)
    return positive_prices.groupBy("van", "sku", "uom").agg(
        F.min("price").alias("price")
    )


def case_price_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Return exactly one standard case price per invoiced SKU, defaulting to 0."""
    invoices, prices = read_tables(spark, source, "invoice_lines", "price_entries")
    skus = invoices.select("sku").filter(all_not_null("sku")).distinct()
    sku_prices = lookup(skus, single_case_prices(prices), ["sku"])
    return cast_decimals_to_double(
        sku_prices.withColumns(
            {name: zero_if_null(name) for name in ("names", "case_price")}
        )
    )
