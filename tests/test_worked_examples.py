"""Test analytics and audits on small inputs, with hand-computed results for boundary cases."""

from datetime import date

from depotbook.analytics.customers import (
    category_reach,
    customer_abc_classes,
    customer_cohort_retention,
)
from depotbook.analytics.fulfilment import order_fill_rate, returns_to_last_invoice
from depotbook.analytics.products import (
    price_compliance,
    product_return_rates,
    sellout_case_equivalents,
)
from depotbook.analytics.reps import month_to_date_sales, rep_scorecard
from depotbook.analytics.routes import missed_route_calls, route_adherence
from depotbook.analytics.sales import (
    category_channel_cube,
    top_products_per_branch,
    weekly_sales_rollup,
)
from depotbook.audits.extracts import column_width_profile, daily_extract_checks
from depotbook.audits.lookups import repeated_lookup_keys, unmatched_codes
from depotbook.audits.wrong_lines import (
    invoice_reissue_chains,
    wrong_line_counts,
    wrong_line_impact,
)
from depotbook.matching.products import product_code_families
from depotbook.plans.categories import category_vocabulary, recategorised_products
from depotbook.plans.prices import case_price_lookup
from tests.building import (
    FEBRUARY,
    MARCH,
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    row_multiset,
    march,
    tables,
)


def test_order_is_fully_filled_from_99_through_101_percent(spark):
    invoiced = {
        "S1": 110.8799,
        "S2": 110.88,
        "S3": 113.12,
        "S4": 113.1201,
        "S6": 5,
        "S7": 5,
    }
    orders = [{"order_no": f"S{number}"} for number in range(1, 7)]
    orders.append({"order_no": "S6", "status": "Cancelled", "report_date": TUESDAY})
    lines = [
        {"order_no": order_no, "amount": amount}
        for order_no, amount in invoiced.items()
    ]
    rates_df = order_fill_rate(
        spark, tables(spark, order_lines=orders, invoice_lines=lines)
    )
    expected = ["short", "full", "full", "over", "unserved", "unordered", "unordered"]
    assert [row.outcome for row in rates_df.orderBy("order_no").collect()] == expected


def test_price_is_compliant_from_70_through_105_percent_of_channel_list_price(spark):
    amounts = (156.7999, 156.8, 235.2, 235.2001)
    lines = [{"quantity": 2, "amount": amount, "sku": "A_old"} for amount in amounts]
    inputs = tables(
        spark,
        invoice_lines=[*lines, {"customer_code": "V", "amount": 112}],
        price_entries=[
            {},
            {"price": 300},
            {"price": 0},
            {"price": 50, "channel": "VAN(EXTRUCK)"},
        ],
        customer_accounts=[{}, {"customer_code": "V", "channel": "VAN(EXTRUCK)"}],
    )
    flagged_df = price_compliance(spark, inputs)
    assert row_multiset(
        flagged_df, "row_id", "price_list", "expected", "direction"
    ) == row_multiset(
        [
            (1, "standard", 224, "under"),
            (4, "standard", 224, "over"),
            (5, "van", 56, "over"),
        ]
    )


def test_abc_class_changes_when_preceding_cumulative_share_reaches_threshold(spark):
    sales = {"C1": 50, "C2": 30, "C3": 10, "C4": 5, "C5": 5, "C6": 0, "C7": -9}
    lines = [
        {"customer_code": code, "amount": amount} for code, amount in sales.items()
    ]
    classes_df = customer_abc_classes(spark, tables(spark, invoice_lines=lines))
    expected = zip(sales, (0.5, 0.8, 0.9, 0.95, 1), "AABBC")
    assert row_multiset(
        classes_df, "customer_code", "cumulative_share", "abc_class"
    ) == row_multiset(list(expected))


def test_month_to_date_comparison_clamps_to_end_of_shorter_prior_month(spark):
    sales = {
        date(2026, 2, 27): 1,
        date(2026, 2, 28): 20,
        march(27): 300,
        march(31): 4000,
    }
    lines = [{"txn_date": day, "amount": amount} for day, amount in sales.items()]
    report_df = month_to_date_sales(spark, tables(spark, invoice_lines=lines))
    totals_by_date = {row.txn_date: row[2:] for row in report_df.collect()}
    assert len(totals_by_date) == 28 + 31 and totals_by_date[date(2026, 2, 28)] == (
        20,
        21,
        0,
    )
    assert [totals_by_date[march(day)] for day in (26, 27, 28, 30, 31)] == [
        (0, 0, 0),
        (300, 300, 1),
        (0, 300, 21),
        (0, 300, 21),
        (4000, 4300, 21),
    ]


def test_route_adherence_counts_each_visit_once_using_best_matching_route(spark):
    routes = [
        ("C1", "R9_MON_WK2"),
        ("C1", "R1_FRI_WKLY"),
        ("C2", "R1_MON_WK1_WK3"),
        ("C3", None),
    ]
    visits = [
        ("C1", MONDAY),
        ("C1", MONDAY),
        ("C1", TUESDAY),
        ("C2", MONDAY),
        ("C3", MONDAY),
    ]
    inputs = tables(
        spark,
        invoice_lines=[
            {"customer_code": code, "txn_date": day} for code, day in visits
        ],
        customer_routes=[
            {"customer_code": code, "route_code": route} for code, route in routes
        ],
    )
    assert row_multiset(route_adherence(spark, inputs)) == row_multiset(
        [(MARCH, "R1", 4, 1, 1, 1, 1, 0.25)]
    )


def test_category_reach_includes_categories_without_buyers(spark):
    inputs = tables(
        spark,
        invoice_lines=[{}, {}, {"customer_code": "C2", "sku": "B", "amount": 0}],
        customer_accounts=[
            {},
            {},
            {"customer_code": "C2"},
            {"customer_code": "C2", "branch": "South"},
        ],
        sku_categories=[{}, {"sku": "B", "category": "Candy"}],
    )
    assert row_multiset(category_reach(spark, inputs).drop("month")) == row_multiset(
        [
            ("North", "Snacks", 2, 1, 0.5),
            ("North", "Candy", 2, 0, 0),
            ("South", "Snacks", 1, 0, 0),
            ("South", "Candy", 1, 0, 0),
        ]
    )


def test_cohort_retention_includes_months_without_buyers(spark):
    january = date(2026, 1, 1)
    lines = [{"txn_date": january}, {"txn_date": january, "customer_code": "C2"}, {}]
    assert row_multiset(
        customer_cohort_retention(spark, tables(spark, invoice_lines=lines))
    ) == row_multiset(
        [(january, 0, 2, 2, 1), (january, 1, 2, 0, 0), (january, 2, 2, 1, 0.5)]
    )


def test_reps_with_equal_sales_share_a_rank(spark):
    lines = [{}, {}, {"sku": "B"}, {"invoice_no": "I2", "customer_code": None}]
    lines += [
        {"employee_id": "R2", "amount": 400},
        {"employee_id": "R3", "invoice_no": None},
    ]
    assert row_multiset(
        rep_scorecard(spark, tables(spark, invoice_lines=lines))
    ) == row_multiset(
        [
            (MARCH, "R1", 400, 2, 1, 1.5, 100, 1),
            (MARCH, "R2", 400, 1, 1, 1, 400, 1),
            (MARCH, "R3", 100, 0, 1, None, 100, 3),
        ]
    )


def test_top_ten_products_merge_retired_skus_and_report_share_of_branch_total(spark):
    lines = [{"sku": sku} for sku in [*"ABCDEFGHIJKLMNOPQRS", "S_old"]]
    lines.append({"customer_code": None, "amount": 0})
    top_df = top_products_per_branch(spark, tables(spark, invoice_lines=lines)).drop(
        "month"
    )
    tied_rows = [
        ("North", rank, sku, 100, 0.05) for rank, sku in enumerate("ABCDEFGHI", start=2)
    ]
    assert row_multiset(top_df) == row_multiset(
        [("North", 1, "S", 200, 0.1), *tied_rows, (None, 1, "A", 0, None)]
    )


def test_rollup_and_cube_distinguish_subtotals_from_null_dimensions(spark):
    inputs = tables(
        spark, invoice_lines=[{"amount": 224}], return_lines=[{"customer_code": "X"}]
    )
    rollup_rows = row_multiset(
        weekly_sales_rollup(spark, inputs), "level", "branch", "lines", "volume"
    )
    detail_rows = [
        (level, *row) for level in (3, 4, 5) for row in [("North", 1, 2), (None, 1, -1)]
    ]
    assert rollup_rows == row_multiset(
        [(level, None, 2, 1) for level in (0, 1, 2)] + detail_rows
    )
    cube_df = category_channel_cube(spark, inputs)
    assert row_multiset(
        cube_df, "channel", "all_channels", "net_value", "buying_customers"
    ) == {
        (None, True, 112, 1): 4,
        (None, False, 112, 1): 4,
    }


def test_pieces_convert_to_case_equivalents_by_price_ratio(spark):
    inputs = tables(
        spark,
        invoice_lines=[
            {"quantity": 2},
            {"uom": "Piece", "quantity": 6},
            {"uom": "Bundle"},
        ],
        return_lines=[
            {"uom": "Piece", "quantity": -1},
            {"return_type": "CUSTOMER_RETURN"},
        ],
        price_entries=[
            {},
            {"uom": "Piece", "price": 25},
            {"uom": "Piece", "price": 30},
        ],
    )
    assert row_multiset(sellout_case_equivalents(spark, inputs)) == row_multiset(
        [(MARCH, "A", 3.25, 1)]
    )


def test_return_rates_use_rolling_window_of_three_calendar_months(spark):
    sales = [
        {"txn_date": date(2025, 12, 31)},
        {"txn_date": date(2026, 1, 1), "amount": 448},
    ]
    inputs = tables(spark, invoice_lines=sales, return_lines=[{"sku": "A_old"}])
    latest_row = product_return_rates(spark, inputs).orderBy("month").collect()[-1]
    assert latest_row == (MARCH, "A", 0, 112, 0, None, 0.25)


def test_return_matches_latest_sale_on_or_before_return_date(spark):
    sales = [
        {},
        {"sku": "A_old"},
        {"item_type": "ITM_SALES_TAX"},
        {"txn_date": WEDNESDAY},
    ]
    returns = [{"txn_date": day} for day in (FEBRUARY, TUESDAY, WEDNESDAY)]
    inputs = tables(spark, invoice_lines=sales, return_lines=returns)
    matches = row_multiset(
        returns_to_last_invoice(spark, inputs), "row_id", "invoice_row_id", "days_since"
    )
    assert matches == row_multiset([(1, None, None), (2, 2, 1), (3, 4, 0)])


def test_counts_consecutive_missed_route_calls(spark):
    inputs = tables(
        spark,
        customer_routes=[
            {},
            {},
            {"route_code": "R1_TUE_WK3"},
            {"route_code": "R1_WED_WK2"},
        ],
        week_calendar=[{"txn_date": march(day)} for day in range(1, 32)],
        invoice_lines=[{"txn_date": march(day)} for day in (17, 18)],
    )
    assert row_multiset(missed_route_calls(spark, inputs)) == row_multiset(
        [("C1", 8, 1, 5, 2)]
    )


def test_wrong_line_audits_report_key_counts_and_removed_lines(spark):
    keys = [{"invoice_key": key} for key in ("I1_A", "I1_A", "I2_A", "i1_A")]
    inputs = tables(
        spark,
        invoice_lines=[
            {},
            {"amount": None},
            {"invoice_no": "I2", "report_date": FEBRUARY},
        ],
        return_lines=[{"amount": 7}],
        wrong_lines=[*keys, {"return_key": "T1_A", "logged_date": MONDAY}],
    )
    assert row_multiset(wrong_line_counts(spark, inputs)) == row_multiset(
        [(MARCH, 5, 1, 4, 1, 3, 1)]
    )
    assert row_multiset(
        wrong_line_impact(spark, inputs).drop("report_month")
    ) == row_multiset(
        [
            ("invoice", "I1_A", 2, 2, 100, 0, "applied"),
            ("invoice", "I2_A", 1, 0, 0, 1, "other_month"),
            ("invoice", "i1_A", 1, 0, 0, 0, "unmatched"),
            ("return", "T1_A", 1, 1, 7, 0, "applied"),
        ]
    )


def test_reissue_chains_resolve_final_invoice_or_flag_cycle(spark):
    edges = ["AB", "AC", "CD", "DD", "WX", "XY", "YX"]
    reissues = [
        {"document_no": old_no, "replacement_no": new_no} for old_no, new_no in edges
    ]
    resolved_rows = [("A", "D", 2, False), ("C", "D", 1, False), ("D", "D", 0, False)]
    cyclic_rows = [(document_no, None, None, True) for document_no in "WXY"]
    chains_df = invoice_reissue_chains(spark, tables(spark, wrong_lines=reissues))
    assert row_multiset(chains_df) == row_multiset(resolved_rows + cyclic_rows)


def test_lookup_audits_report_duplicate_and_unmatched_keys(spark):
    inputs = tables(
        spark,
        customer_accounts=[{"customer_code": None}] * 2,
        price_entries=[
            {},
            {},
            {"sku_name": "Other"},
            {"sku_name": "Van", "channel": "VAN(EXTRUCK)"},
        ],
        order_lines=[
            {"sku": "A_old", "report_date": TUESDAY},
            {"sku": None, "amount": None},
        ],
    )
    expected_duplicates = [
        ("customer_accounts", None, 2, 1),
        ("case_prices", "A", 2, 2),
    ]
    assert row_multiset(repeated_lookup_keys(spark, inputs)) == row_multiset(
        expected_duplicates
    )
    assert row_multiset(unmatched_codes(spark, inputs).drop("source")) == row_multiset(
        [
            ("customer_accounts", "C1", 2, 100, MONDAY),
            ("sku_categories", "A_old", 1, 100, TUESDAY),
        ]
    )


def test_daily_checks_flag_lines_over_seven_days_old_and_include_days_without_extracts(
    spark,
):
    inputs = tables(
        spark,
        invoice_lines=[{"txn_date": march(2)}],
        return_lines=[
            {"report_date": WEDNESDAY, "txn_date": march(3), "facility": "Virtual"}
        ],
    )
    assert row_multiset(
        daily_extract_checks(spark, inputs).drop("folder", "label")
    ) == row_multiset(
        [
            (MONDAY, 1, 0, 0, False, False, False, False),
            (TUESDAY, 0, 0, 0, False, False, False, False),
            (WEDNESDAY, 0, 1, 0, True, False, True, False),
        ]
    )


def test_column_widths_ignore_zero_values_and_trailing_decimal_zeros(spark):
    lines = [
        {"amount": 1200, "quantity": 0},
        {"amount": -0.25, "quantity": 0, "sku": " 7 "},
    ]
    profile_df = column_width_profile(spark, tables(spark, invoice_lines=lines))
    stats = {
        row[1]: row[2:]
        for row in profile_df.filter("table_name = 'invoice_lines'").collect()
    }
    assert (stats["amount"], stats["quantity"], stats["sku"]) == (
        (2, 7),
        (0, 2),
        (2, 5),
    )


def test_case_price_lookup_uses_last_sku_name_even_if_it_has_no_case_price(spark):
    prices = [
        {},
        {"sku_name": "Zest", "uom": "Piece"},
        {"sku": "B"},
        {"sku": "B", "price": 50},
    ]
    lines = [{"sku": sku} for sku in ("A", "B", "B_old")]
    lookup_df = case_price_lookup(
        spark, tables(spark, invoice_lines=lines, price_entries=prices)
    )
    assert row_multiset(lookup_df) == row_multiset(
        [("A", 2, 0), ("B", 1, 168), ("B_old", 0, 0)]
    )


def test_manual_assignments_are_trimmed_and_only_fill_missing_categories(spark):
    inputs = tables(
        spark,
        invoice_lines=[{}, {"sku": "B"}],
        sku_categories=[{}, {}, {"category": "Snacks "}],
        category_assignments=[
            {"sku": "A", "category": " Snacks"},
            {"sku": "B", "category": "Tea\t"},
        ],
    )
    expected_vocabulary = [
        ("Snacks", 1, False, 2),
        ("Snacks ", 2, False, 1),
        ("Tea", 3, True, 0),
    ]
    assert row_multiset(category_vocabulary(spark, inputs)) == row_multiset(
        expected_vocabulary
    )
    products_df = recategorised_products(spark, inputs).drop("sku_name", "source")
    assert row_multiset(products_df) == row_multiset(
        [("A", "Snacks", "Snacks"), ("B", None, "Tea")]
    )


def test_product_family_groups_retired_and_repacked_codes(spark):
    lines = [
        {"sku": "B_old", "item_code": None},
        {"sku": "B"},
        {"sku": None, "item_code": "Z"},
    ]
    families_df = product_code_families(spark, tables(spark, invoice_lines=lines))
    family_rows = [(code, "A", 3, 200) for code in ("A", "B", "B_old")]
    assert row_multiset(families_df) == row_multiset([*family_rows, ("Z", "Z", 1, 0)])
