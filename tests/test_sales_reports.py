"""Tests for sales report and price list business rules, using hand-calculated expected values."""

from decimal import Decimal

import pytest

from depotbook import Rules
from depotbook.jobs.reports import net_invoiced_report
from depotbook.plans import documents, sales
from depotbook.plans.prices import price_list
from tests.building import FEBRUARY, MONDAY, TUESDAY, row_multiset, march, saved, tables


def test_net_invoiced_report_computes_daily_rows_and_totals(spark, out):
    inputs = tables(
        spark,
        invoice_lines=[
            {"amount": 224, "item_type": None},
            {"amount": 24, "item_type": "ITM_SALES_TAX"},
            {"invoice_no": "I2", "amount": 560},
            {"invoice_no": "I2", "sku": "B", "amount": 50},
            {"sku": "A_old", "amount": 112},
            {"amount": None},
            {"amount": 112, "txn_date": march(1)},
        ],
        return_lines=[
            {"facility": "Main FG", "amount": 30},
            {"facility": "Virtual Depot", "amount": 20},
            {"facility": "BO-FG Hub", "amount": 25},
            {"facility": "WH_FG", "amount": 10},
            {"sku_name": None},
            {"return_no": "T2"},
        ],
        wrong_lines=[
            {"invoice_key": "I2_A"},
            {"invoice_key": "I2_A", "return_key": "T2_A"},
        ],
    )
    measures = ("net_value", "good_returns", "bad_returns", "volume")
    assert row_multiset(
        net_invoiced_report(spark, inputs, out), "sku", "category", *measures
    ) == row_multiset(
        [
            ("A", "Snacks", 224, 0, 0, 2),
            ("B", None, 50, 0, 0, 0),
            ("A", None, 112, 0, 0, 1),
            ("A", "Snacks", 0, 0, 0, 0),
            ("A", "Snacks", -84, 56, 28, -0.75),
        ]
    )
    totals_df = saved(spark, out, "net_invoiced_report_totals")
    assert row_multiset(totals_df, "report_date", "row_count", *measures) == {
        (MONDAY, 5, 302, 56, 28, 2.25): 1
    }


def test_exclusions_match_on_full_line_key_and_report_month(spark):
    inputs = tables(
        spark,
        invoice_lines=[
            {"invoice_no": "I1", "sku": "A_B"},
            {"invoice_no": "I1_A", "sku": "B"},
            {"invoice_no": "I2"},
            {"invoice_no": None, "sku": None},
            {"invoice_no": "I3"},
        ],
        wrong_lines=[
            {"invoice_key": "I1_A_B"},
            {"invoice_key": "I2_A", "report_month": FEBRUARY},
            {"invoice_key": "_"},
            {"invoice_key": None, "return_key": "I3_A"},
        ],
    )
    assert row_multiset(
        documents.clean_invoice_lines(spark, inputs), "row_id"
    ) == row_multiset([3, 4, 5])


def test_excluded_invoice_line_removes_matching_order_line_on_same_date(spark):
    inputs = tables(
        spark,
        order_lines=[
            {},
            {"sku": "B"},
            {"report_date": TUESDAY},
            {"sku": "C", "status": "Open"},
        ],
        invoice_lines=[{"order_no": "S1"}, {"order_no": "S1", "invoice_no": "I2"}],
        wrong_lines=[{"invoice_key": "I1_A"}],
    )
    clean_df = documents.clean_order_lines(spark, inputs)
    assert row_multiset(clean_df, "row_id", "value") == row_multiset(
        [(2, 112), (3, 112)]
    )
    withdrawn_df = documents.withdrawn_order_lines(spark, inputs)
    assert row_multiset(withdrawn_df, "row_id", "wrong_invoice_no") == row_multiset(
        [(1, "I1")]
    )


def test_duplicate_lookup_keys_fan_out_and_null_keys_match(spark):
    inputs = tables(
        spark,
        invoice_lines=[{}, {"customer_code": "unknown", "sku": None}],
        customer_accounts=[{"branch": "North"}, {"branch": "South"}],
        sku_categories=[{}, {}, {"sku": None, "category": "Uncoded"}],
        lookup_rows=[
            {},
            {"row_no": 1, "cell_b": "FS"},
            {"cell_a": None, "cell_b": "Spare"},
        ],
    )
    assert row_multiset(
        sales.served_invoices(inputs), "branch", "category", "supervisor"
    ) == {
        ("North", "Snacks", "Lead"): 2,
        ("South", "Snacks", "Lead"): 2,
        (None, "Uncoded", "Spare"): 1,
    }


def test_prices_are_summed_into_mutually_exclusive_price_lists(spark):
    entries = [
        {"price": 100},
        {"price": 50, "channel": "BOOKING", "customer_class": "Retail"},
        {"price": 5, "uom": "Piece"},
        {"price": 200, "channel": "VAN(EXTRUCK)"},
        {"price": 999, "customer_class": "BEV Dealer"},
        {"sku": "B", "uom": "case"},
        {"sku": "C", "uom": None},
    ]
    prices_df = tables(spark, price_entries=entries)["price_entries"]
    columns = ("sku", "case_price", "subcase_price", "piece_price")
    assert row_multiset(price_list(prices_df), *columns) == row_multiset(
        [("A", 168, 0, Decimal("5.6")), ("B", 0, 0, 0)]
    )
    assert row_multiset(price_list(prices_df, van=True), *columns) == row_multiset(
        [("A", 224, 0, 0)]
    )


@pytest.mark.parametrize(
    ("switch", "given", "column", "usually", "switched"),
    [
        (
            {"exclude_listed": False},
            {"invoice_lines": [{}], "wrong_lines": [{"invoice_key": "I1_A"}]},
            "sku",
            [],
            ["A"],
        ),
        (
            {"fold_retired": False},
            {"invoice_lines": [{"sku": "A_old", "amount": 112}]},
            "volume",
            [1],
            [0],
        ),
        (
            {"parse_facilities": False},
            {"return_lines": [{"facility": "Main FG"}]},
            "good_returns",
            [112],
            [0],
        ),
        (
            {"document_names": True},
            {
                "return_lines": [
                    {"document_customer_name": name} for name in ("X", "Y", None)
                ]
            },
            "customer_name",
            ["Corner Shop"],
            ["X", "Y"],
        ),
        (
            {"single_price": True},
            {
                "invoice_lines": [{"amount": 112}],
                "price_entries": [{}, {"sku_name": "Z", "price": 50}],
            },
            "volume",
            [1, 2],
            [2],
        ),
    ],
)
def test_each_rule_flag_changes_net_invoiced_output(
    spark, switch, given, column, usually, switched
):
    inputs = tables(spark, **given)
    assert row_multiset(sales.net_invoiced(inputs), column) == row_multiset(usually)
    assert row_multiset(
        sales.net_invoiced(inputs, Rules(**switch)), column
    ) == row_multiset(switched)
