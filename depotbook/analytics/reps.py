"""Sales rep performance metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotbook.functions.dates import trunc_to_month
from depotbook.functions.money import (
    cast_decimals_to_double,
    zero_if_null,
    safe_divide,
    total,
)
from depotbook.functions.text import all_not_null
from depotbook.operators.joins import flag_matches, lookup
from depotbook.operators.ordering import with_position
from depotbook.plans.documents import valid_invoices
from depotbook.sources.tables import Source, read_tables


def month_to_date_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each rep's daily, month-to-date and prior month-to-date sales.

    Includes every day of any month in which the rep has a line. Late-arriving lines count
    toward their transaction date.
    """
    lines = valid_invoices(
        *read_tables(spark, source, "invoice_lines", "wrong_lines"), "txn_date"
    )
    sales_by_day = F.map_from_entries(
        F.collect_list(F.struct(F.dayofmonth("txn_date"), "sales"))
    )
    rep_window = Window.partitionBy("employee_id").orderBy("month")
    is_consecutive_month = F.lag("month").over(rep_window) == F.add_months("month", -1)
    rep_months = (
        lines.groupBy("employee_id", "txn_date")
        .agg(F.sum("amount").alias("sales"))
        .groupBy("employee_id", trunc_to_month("txn_date").alias("month"))
        .agg(sales_by_day.alias("by_day"))
        .withColumn(
            "before", F.when(is_consecutive_month, F.lag("by_day").over(rep_window))
        )
    )

    day_of_month = F.dayofmonth("txn_date")
    sales, prior_month_sales = (
        zero_if_null(F.try_element_at(map_col, day_of_month))
        for map_col in ("by_day", "before")
    )
    mtd_window = Window.partitionBy("employee_id", "month").orderBy("txn_date")
    return cast_decimals_to_double(
        rep_months.withColumn(
            "txn_date", F.explode(F.sequence("month", F.last_day("month")))
        ).select(
            "employee_id",
            "txn_date",
            sales.alias("sales"),
            F.sum(sales).over(mtd_window).alias("month_to_date"),
            F.sum(prior_month_sales).over(mtd_window).alias("previous_to_date"),
        )
    )


def rep_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Build a monthly scorecard per rep: sales, invoices, customers, products per invoice and rank.

    ``outside_sales`` covers customers not assigned to the rep in any account record. Reps with
    equal sales share a rank.
    """
    invoices, wrong_lines, accounts = read_tables(
        spark, source, "invoice_lines", "wrong_lines", "customer_accounts"
    )
    keys = ["month", "employee_id"]
    lines = valid_invoices(invoices, wrong_lines, "txn_date", "employee_id")
    lines = lines.withColumn("month", trunc_to_month("txn_date"))

    customer_sales = lines.groupBy(*keys, "customer_code").agg(
        F.sum("amount").alias("amount")
    )
    account_join_keys = {"customer_code": "customer_code", "rep_id": "employee_id"}
    sales_metrics = (
        flag_matches(customer_sales, accounts, account_join_keys, "assigned")
        .groupBy(keys)
        .agg(
            F.sum("amount").alias("sales"),
            F.count("customer_code").alias("customers"),
            total("amount", ~F.col("assigned")).alias("outside_sales"),
        )
    )
    invoice_metrics = (
        lines.filter(all_not_null("invoice_no"))
        .select(*keys, "invoice_no", "sku")
        .distinct()
        .groupBy(keys)
        .agg(
            F.count_distinct("invoice_no").alias("invoices"),
            F.count("sku").alias("products"),
        )
    )
    scorecards = with_position(
        lookup(sales_metrics, invoice_metrics, keys),
        [F.desc("sales"), *keys],
        ["month"],
    )
    ranks = scorecards.groupBy("month", "sales").agg(
        F.min("position").cast("int").alias("sales_rank")
    )
    return cast_decimals_to_double(
        lookup(scorecards, ranks, ["sales", "month"]).select(
            *keys,
            "sales",
            zero_if_null("invoices").alias("invoices"),
            "customers",
            safe_divide("products", "invoices").alias("products_per_invoice"),
            "outside_sales",
            "sales_rank",
        )
    )
