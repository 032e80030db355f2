"""Tests for the customer master and the category table."""

import pytest
from depotbook.jobs.reports import customer_master_list
from depotbook.plans.categories import traded_products
from tests.building import TUESDAY, row_multiset, saved, tables


def test_customer_master_derives_coverage_from_status_and_writes_quality_checks(
    spark, out
):
    inputs = tables(
        spark,
        customer_accounts=[
            {"customer_code": "C1", "created_date": "3/7/2025"},
            {
                "customer_code": "C2",
                "status": "Blocked/On hold",
                "created_date": "12/01/2020",
            },
            {"customer_code": "C3", "status": "Approval On Hold"},
            {"customer_code": "C5", "status": None, "created_date": "02/30/2019"},
        ],
        customer_routes=[{}, {"route_code": "R1_FRI_WK1_WK3"}, {"customer_code": "C2"}],
        lookup_rows=[
            {
                "sheet": "account_groups",
                "row_no": 2,
                "cell_a": "Grocery",
                "cell_b": "A sample",
            },
            {
                "sheet": "account_groups",
                "row_no": 4,
                "cell_a": "Grocery",
                "cell_b": "Retail",
            },
        ],
    )
    columns = (
        "position",
        "customer_code",
        "account_group",
        "coverage_day",
        "freq",
        "freq_count",
    )
    assert row_multiset(
        customer_master_list(spark, inputs, out), *columns
    ) == row_multiset(
        [
            (1, "C2", "Retail", "NA", "NA", 0),
            (2, "C1", "Retail", "FRI", "F2", 1),
            (3, "C5", "H ACCT", None, None, 0),
        ]
    )
    fill_counts_df = spark.read.parquet(f"{out}/customer_master_list_fill_counts")
    fill_counts = dict(fill_counts_df.select("column_name", "filled").collect())
    assert (
        fill_counts["freq_count"],
        fill_counts["coverage_day"],
        fill_counts["supervisor"],
    ) == (3, 2, 0)
    invalid_dates_df = spark.read.parquet(f"{out}/unreadable_created_dates")
    assert row_multiset(invalid_dates_df, "created_date") == row_multiset(
        ["02/30/2019"]
    )


def test_product_name_precedence_is_invoices_then_returns_then_orders(spark):
    inputs = tables(
        spark,
        invoice_lines=[
            {"sku_name": "later", "report_date": TUESDAY},
            {"sku_name": None},
            {},
        ],
        return_lines=[{}, {"sku": "B", "sku_name": "returned", "report_date": TUESDAY}],
        order_lines=[{"sku": "B"}, {"sku": "C", "sku_name": "ordered"}, {"sku": None}],
    )
    assert row_multiset(traded_products(inputs)) == row_multiset(
        [("A", "", "invoice"), ("B", "returned", "return"), ("C", "ordered", "order")]
    )
