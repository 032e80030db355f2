"""Customer analytics: ABC classification, category reach and cohort retention."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.dates import month_index, trunc_to_month
from depotbook.functions.money import cast_decimals_to_double, zero_if_null, safe_divide
from depotbook.functions.text import all_not_null, not_blank
from depotbook.operators.joins import salted_cross_join, lookup
from depotbook.operators.ordering import with_running_totals
from depotbook.plans.customers import active_accounts
from depotbook.plans.documents import goods_lines, valid_invoices
from depotbook.sources.tables import Source, read_table, read_tables
from depotbook.storage.scratch import materialize


def customer_abc_classes(
    spark: SparkSession,
    source: Source,
    *,
    a_share: Decimal = Decimal("0.80"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Rank customers with positive sales and assign ABC classes by cumulative sales share.

    Only preceding customers count, so the one who crosses a threshold stays in the higher class.
    """
    invoices, wrong_lines = read_tables(spark, source, "invoice_lines", "wrong_lines")
    customers = (
        valid_invoices(invoices, wrong_lines, "customer_code")
        .groupBy("customer_code")
        .agg(F.sum("amount").alias("sales"), F.lit(1).alias("customers"))
        .filter(F.col("sales") > 0)
    )
    order_by = [F.desc("sales"), "customer_code"]
    ranked = with_running_totals(customers, ["sales", "customers"], order_by)
    preceding_sales = F.col("running_sales") - F.col("sales")
    total_sales = F.col("group_sales")
    abc_class = (
        F.when(preceding_sales < total_sales * F.lit(a_share), "A")
        .when(preceding_sales < total_sales * F.lit(b_share), "B")
        .otherwise("C")
    )
    return cast_decimals_to_double(
        ranked.select(
            "customer_code",
            "sales",
            F.col("running_customers").alias("position"),
            safe_divide("running_sales", total_sales).alias("cumulative_share"),
            abc_class.alias("abc_class"),
        )
    )


def _purchases(invoices: DataFrame) -> DataFrame:
    positive_lines = goods_lines(invoices, "txn_date").filter(F.col("amount") > 0)
    return positive_lines.withColumn("month", trunc_to_month("txn_date"))


def category_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monthly share of each branch's active customers that bought each category.

    Categories with no buyers in a branch are included, since those are the gaps to close.
    """
    invoices, accounts, categories = read_tables(
        spark, source, "invoice_lines", "customer_accounts", "sku_categories"
    )
    active_customers = (
        active_accounts(accounts).select("customer_code", "branch").dropna().distinct()
    )
    sku_categories = categories.filter(all_not_null("sku") & not_blank("category"))
    sku_categories = sku_categories.select("sku", "category").distinct()
    purchases = _purchases(invoices)

    category_purchases = lookup(purchases, sku_categories, ["sku"], "inner").select(
        "month", "customer_code", "category"
    )
    keys = ["month", "branch", "category"]
    buyer_counts = (
        lookup(
            category_purchases.distinct(), active_customers, ["customer_code"], "inner"
        )
        .groupBy(keys)
        .count()
    )

    branches = active_customers.groupBy("branch").agg(
        F.count("*").alias("active_customers")
    )
    grid = (
        salted_cross_join(branches, sku_categories.select("category").distinct())
        .withColumn("months", purchases.agg(F.collect_set("month")).scalar())
        .select(
            F.explode("months").alias("month"), "branch", "category", "active_customers"
        )
    )
    return lookup(grid, buyer_counts, keys).select(
        *grid.columns,
        zero_if_null("count").alias("buyers"),
        safe_divide(zero_if_null("count"), "active_customers").alias("reach"),
    )


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month.

    Lines dated after their extract are treated as data entry errors and excluded.
    """
    purchases = _purchases(read_table(spark, source, "invoice_lines"))
    buyer_counts = materialize(
        purchases.filter(
            all_not_null("customer_code") & (F.col("txn_date") <= F.col("report_date"))
        )
        .groupBy("customer_code")
        .agg(F.collect_set("month").alias("months"))
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
        .groupBy("cohort_month", "month")
        .count()
    )
    grid = (
        buyer_counts.filter(F.col("month") == F.col("cohort_month"))
        .select("cohort_month", F.col("count").alias("cohort_size"))
        .withColumn("latest", buyer_counts.agg(F.max("month")).scalar())
        .withColumn("span", month_index("latest") - month_index("cohort_month"))
        .withColumn("months_since", F.explode(F.sequence(F.lit(0), "span")))
        .withColumn("month", F.add_months("cohort_month", "months_since"))
    )
    return lookup(grid, buyer_counts, ["cohort_month", "month"]).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        zero_if_null("count").alias("buyers"),
        safe_divide(zero_if_null("count"), "cohort_size").alias("retention"),
    )
