"""Product analytics: case-equivalent sellout, return rates and price compliance."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotbook.functions.dates import month_index, trunc_to_month
from depotbook.functions.lines import current_code
from depotbook.functions.money import (
    cast_decimals_to_double,
    safe_divide,
    deterministic_sum,
    total,
    with_vat,
)
from depotbook.functions.text import all_not_null
from depotbook.operators.joins import flag_matches, lookup
from depotbook.operators.stacking import union_tables
from depotbook.plans.documents import goods_lines, return_totals, valid_invoices
from depotbook.plans.prices import lowest_prices
from depotbook.plans.sellout import stock_movements
from depotbook.rules import CASE, VAN_CHANNEL
from depotbook.sources.tables import Source, read_tables


def sellout_case_equivalents(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly net sellout per product in case equivalents.

    Pieces and subcases are converted using the ratio of their standard price to the case price.
    Lines in a unit for which either price is missing are counted as ``unconverted_lines``.
    """
    invoices, returns, prices = read_tables(
        spark, source, "invoice_lines", "return_lines", "price_entries"
    )
    totals_by_uom = (
        stock_movements(invoices, returns)
        .filter(all_not_null("txn_date", "quantity", "sku"))
        .groupBy(trunc_to_month("txn_date").alias("month"), "sku", "uom")
        .agg(F.sum("quantity").alias("quantity"), F.count("*").alias("lines"))
    )
    is_case = F.col("uom") == CASE
    standard_prices = lowest_prices(prices).filter(~F.col("van"))
    case_prices = standard_prices.filter(is_case).select(
        "sku", F.col("price").alias("case_price")
    )
    conversion_prices = lookup(standard_prices, case_prices, ["sku"], "inner")
    conversion_factor = F.when(is_case, 1.0).otherwise(
        safe_divide("price", "case_price")
    )
    return (
        lookup(totals_by_uom, conversion_prices, ["sku", "uom"])
        .groupBy("month", "sku")
        .agg(
            deterministic_sum(F.col("quantity") * conversion_factor).alias("cases"),
            total("lines", conversion_factor.isNull()).alias("unconverted_lines"),
        )
    )


def product_return_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's monthly and rolling three-month returns as a share of its sales."""
    invoices, returns, wrong_lines = read_tables(
        spark, source, "invoice_lines", "return_lines", "wrong_lines"
    )
    sales_lines = valid_invoices(invoices, wrong_lines, "txn_date", "sku")
    monthly_totals = (
        union_tables(
            [
                sales_lines.withColumnRenamed("amount", "sales"),
                return_totals(returns, wrong_lines),
            ]
        )
        .groupBy(trunc_to_month("txn_date").alias("month"), current_code().alias("sku"))
        .agg(
            *(
                total(name).alias(name)
                for name in ("sales", "good_returns", "bad_returns")
            )
        )
    )

    def compute_return_rate(returned_value: Column, sales: Column) -> Column:
        return F.when(sales > 0, safe_divide(returned_value, sales))

    three_month_window = (
        Window.partitionBy("sku").orderBy(month_index("month")).rangeBetween(-2, 0)
    )
    returned_value = F.col("good_returns") + F.col("bad_returns")
    rates = {
        "return_rate": compute_return_rate(returned_value, F.col("sales")),
        "three_month_rate": compute_return_rate(
            F.sum(returned_value).over(three_month_window),
            F.sum("sales").over(three_month_window),
        ),
    }
    return cast_decimals_to_double(monthly_totals.withColumns(rates))


def price_compliance(
    spark: SparkSession,
    source: Source,
    *,
    floor: Decimal = Decimal("0.70"),
    ceiling: Decimal = Decimal("1.05"),
) -> DataFrame:
    """Find invoice lines billed below ``floor`` or above ``ceiling`` times their list price.

    Customers with any van-channel record use the van price list; all others use the standard list.
    """
    invoices, prices, accounts = read_tables(
        spark, source, "invoice_lines", "price_entries", "customer_accounts"
    )
    lines = goods_lines(invoices, "amount").filter(F.col("quantity") > 0)
    van_accounts = accounts.filter(F.col("channel") == VAN_CHANNEL)
    lines = flag_matches(lines, van_accounts, ["customer_code"], "van")
    join_keys = {"van": "van", "sku": current_code(), "uom": "uom"}
    # The cast keeps later multiplications within precision 38, beyond which Spark reduces scale.
    expected_amount = with_vat(
        (F.col("quantity") * F.col("price")).cast("decimal(30, 8)")
    )
    direction = F.when(
        F.col("amount") < F.col("expected") * F.lit(floor), "under"
    ).when(F.col("amount") > F.col("expected") * F.lit(ceiling), "over")
    return cast_decimals_to_double(
        lookup(lines, lowest_prices(prices), join_keys, "inner")
        .select(
            "row_id",
            "invoice_no",
            "sku",
            F.when(F.col("van"), "van").otherwise("standard").alias("price_list"),
            with_vat("price").alias("list_price"),
            expected_amount.alias("expected"),
            "amount",
        )
        .withColumn("direction", direction)
        .filter(all_not_null("direction"))
    )
