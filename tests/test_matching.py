"""Tests for matching, invoice audits and assortments, against brute-force and known results."""

from itertools import combinations
from unittest.mock import patch

import pandas as pd
import pytest

from depotbook.analytics.assortment import must_stock_assortment
from depotbook.audits.invoices import duplicate_invoices, invoice_number_gaps
from depotbook.matching import claim_headers
from depotbook.matching.claim_headers import claim_header_matching
from depotbook.matching.customers import (
    duplicate_customer_clusters,
    similar_customer_names,
)
from tests.brute_force import edit_distance, greedy_picks
from tests.building import row_multiset, tables, workbook


@pytest.mark.parametrize("data", ["sample", "rough"])
def test_similar_names_match_brute_force_pairwise_comparison(spark, request, data):
    data_dir = request.getfixturevalue(data)
    accounts = pd.read_parquet(f"{data_dir}/customer_accounts.parquet")
    accounts = accounts.dropna(subset=["customer_code", "customer_name"])
    accounts["plain"] = accounts.customer_name.str.lower().str.replace(
        r"[\W_]", "", regex=True
    )
    distances = {}
    for _, block in accounts[accounts.plain.str.len() >= 6].groupby(
        ["city", "district"]
    ):
        for (a, name_a), (b, name_b) in combinations(
            sorted(zip(block.customer_code, block.plain)), 2
        ):
            if a != b and abs(len(name_a) - len(name_b)) <= 2:
                distances[a, b] = min(
                    edit_distance(name_a, name_b), distances.get((a, b), 3)
                )
    expected = [
        (*pair, distance) for pair, distance in distances.items() if distance <= 2
    ]
    assert row_multiset(similar_customer_names(spark, data_dir)) == row_multiset(
        expected
    )


def test_renamed_customer_links_duplicate_clusters_transitively(spark):
    records = [
        ("C3", "Old Mill", "Town"),
        ("C2", "OLD-MILL ", "Town"),
        ("C2", "New Mill", "Town"),
        ("C10", "new\tmill", "Town"),
        ("C4", "New Mill", "Village"),
        ("C5", "...", "Town"),
        ("C6", "!", "Town"),
        ("C7", "Old Mill", None),
        (None, "Old Mill", "Town"),
    ]
    accounts = [
        dict(zip(("customer_code", "customer_name", "city"), row)) for row in records
    ]
    clusters_df = duplicate_customer_clusters(
        spark, tables(spark, customer_accounts=accounts)
    )
    singletons = [(code, code, 1) for code in ("C4", "C5", "C6", "C7")]
    assert row_multiset(clusters_df) == row_multiset(
        [*singletons, *((code, "C10", 3) for code in ("C2", "C3", "C10"))]
    )


def test_duplicate_invoices_have_identical_line_sets(spark):
    items_by_invoice = {
        "I1": [("A", None), ("B", "Case")],
        "I2": [("B", "Case"), ("A", None), ("A", None)],
        "I3": [(None, "A"), ("B", "Case")],
        "I4": [("A", None)],
    }
    lines = [
        {"invoice_no": invoice_no, "sku": sku, "uom": uom}
        for invoice_no, items in items_by_invoice.items()
        for sku, uom in items
    ]
    inputs = tables(spark, invoice_lines=lines, wrong_lines=[{"invoice_key": "I2_B"}])
    duplicates_df = duplicate_invoices(spark, inputs).drop("customer_code", "txn_date")
    assert row_multiset(duplicates_df) == row_multiset([("I2", "I1", 2, 200, True)])


def test_invoice_number_gaps_handle_large_gaps_and_unusual_prefixes(spark):
    valid = ["A-B-1", "A-B-001", "A-B-2", f"A-B-{10**18 - 1}", "-1", "-3"]
    invalid = ["A-B-5 ", "A-B-5\n", f"A-B-{10**18}", "A-B-", "7", None]
    inputs = tables(
        spark, invoice_lines=[{"invoice_no": number} for number in valid + invalid]
    )
    gaps_df = invoice_number_gaps(spark, inputs).drop("previous_date", "next_date")
    assert row_multiset(gaps_df) == row_multiset(
        [("A-B", 3, 10**18 - 2, 10**18 - 4), ("", 2, 2, 1)]
    )


def test_must_stock_assortment_matches_greedy_max_coverage(spark, sample):
    lines = pd.read_parquet(f"{sample}/invoice_lines.parquet").query(
        "item_type != 'ITM_SALES_TAX'"
    )
    accounts = pd.read_parquet(f"{sample}/customer_accounts.parquet").dropna(
        subset="party_class"
    )
    lines["kind"] = lines.customer_code.map(
        accounts.groupby("customer_code").party_class.min()
    )
    purchases = lines[["kind", "sku", "customer_code"]].dropna().drop_duplicates()
    picks = greedy_picks(list(purchases.itertuples(index=False)), 10)
    customer_counts = purchases.groupby("kind").customer_code.nunique()

    def get_cumulative_coverage(kind, rank):
        return (
            sum(row[3] for row in picks if row[0] == kind and row[1] <= rank)
            / customer_counts[kind]
        )

    expected = [(*row, get_cumulative_coverage(*row[:2])) for row in picks]
    assert row_multiset(must_stock_assortment(spark, sample)) == row_multiset(expected)


def header_group_types(matches_df):
    groups = matches_df.toPandas().groupby(["proposed_column", "proposed_type"]).header
    return {frozenset(headers): value_type for (_, value_type), headers in groups}


def test_claim_headers_map_to_unified_schema(spark, sample):
    expected = {
        ("Amount", "AMOUNT", "Claim Amount"): "number",
        ("Quantity", "Quantity ", "Qty"): "number",
        ("Customer Code", "Account"): "text",
        ("Product Code", "SKU"): "text",
        ("Claim No",): "text",
        ("Claim Type",): "text",
        ("Claim Date",): "date",
        ("Approved",): "boolean",
    }
    columns = header_group_types(claim_header_matching(spark, sample))
    assert {
        headers: columns.get(frozenset(headers)) for headers in expected
    } == expected


def test_headers_from_same_file_are_never_merged(spark):
    sheets = [["Net", "Gross"], ["Net", "Gross"], ["NET value", "gross value"]]
    files = [
        {"path": str(index), "kind": "claims", "content": workbook(headers, [1.5, 2.5])}
        for index, headers in enumerate(sheets)
    ]
    columns = header_group_types(
        claim_header_matching(spark, tables(spark, workbook_files=files))
    )
    assert set(columns) == {
        frozenset({"Net", "NET value"}),
        frozenset({"Gross", "gross value"}),
    }


def test_columns_with_same_value_profile_are_scored_in_one_pass(spark):
    amount_headers = ["Net", "Gross", "Tax", "Freight", "Rebate", "Deposit"]
    files = [
        {"path": str(index), "kind": "claims", "content": workbook(headers, [1.5] * 6)}
        for index, headers in enumerate(
            [amount_headers, [f"{name} due" for name in amount_headers]]
        )
    ]
    with patch.object(
        claim_headers, "_found_columns", wraps=claim_headers._found_columns
    ) as spy:
        columns = header_group_types(
            claim_header_matching(spark, tables(spark, workbook_files=files))
        )
    assert set(columns) == {frozenset({name, f"{name} due"}) for name in amount_headers}
    assert spy.call_count == 1


def test_header_aliases_match_when_no_file_has_all_columns(spark):
    alias_pairs = [("Tax", "Tax due"), ("Freight", "Freight due")]
    non_alias_pairs = [
        pair
        for pair in combinations(["Net", "Gross", *sum(alias_pairs, ())], 2)
        if pair not in alias_pairs
    ]
    sheets = [("Net", "Gross"), *non_alias_pairs]
    files = [
        {
            "path": str(index),
            "kind": "claims",
            "content": workbook(list(headers), [1.5, 1.5]),
        }
        for index, headers in enumerate(sheets)
    ]
    columns = header_group_types(
        claim_header_matching(spark, tables(spark, workbook_files=files))
    )
    assert set(columns) == set(map(frozenset, [["Net"], ["Gross"], *alias_pairs]))
