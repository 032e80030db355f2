"""Tests for ingesting generated workbooks. The corrupt files are synthetic."""

from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from depotbook.intake import inspection, loose_headers, receipts
from depotbook.intake.kinds import INVOICE_EXTRACT, RECEIPTS
from depotbook.sources import workbooks
from depotbook.storage.files import Location
from depotbook.storage.saved_table import VersionedTable
from tests.building import (
    MARCH,
    MONDAY,
    TUESDAY,
    RawCell,
    row_multiset,
    saved,
    tables,
    workbook,
)
from tests.stopping import InjectedFailure, fail_when


def drive(spark, kind, files, hour=0):
    modified_at = datetime(2026, 3, 9, hour, tzinfo=UTC)
    file_rows = [
        {"path": path, "kind": kind, "content": content, "modified_at": modified_at}
        for path, content in files.items()
    ]
    return tables(spark, workbook_files=file_rows)


def test_cell_scan_decodes_all_cell_encodings(spark, out):
    shared_strings = (
        '<si><r><t xml:space="preserve">rich </t></r><r><t>text</t></r><rPh><t>x</t></rPh></si>',
        "<si><t>N/A</t></si>",
    )
    cases = [
        (" 007 ", ("text", " 007 ")),
        ("a_x000D_b_x005F_x0041_", ("text", "a\rb_x0041_")),
        (RawCell('t="s"><v>0</v>'), ("text", "rich text")),
        (RawCell('t="str"><f>A1&amp;"_"</f><v>I1_A</v>'), ("text", "I1_A")),
        (12345678.0, ("number", "12345678")),
        (1e21, ("number", "1000000000000000000000")),
        (RawCell("><v>1.4999999999999999E-7</v>"), ("number", "0.00000015")),
        (-0.0, ("number", "0")),
        (False, ("boolean", "FALSE")),
        (RawCell('s="2"><v>46090.75</v>'), ("date", "2026-03-09")),
        (RawCell('s="1"><v>59</v>'), ("date", "1900-02-28")),
        (RawCell('s="1"><v>1e9</v>'), ("number", "1000000000")),
        (RawCell('s="3"><v>2.5</v>'), ("number", "2.5")),
        (RawCell('s="4"><v>0.5</v>'), ("number", "0.5")),
        (RawCell('t="e"><v>#N/A</v>'), None),
        (RawCell('t="s"><v>1</v>'), None),
        (RawCell('s="1">'), None),
        ("", None),
        ("na", ("text", "na")),
    ]
    valid_workbook = workbook([], [raw for raw, _ in cases], shared=shared_strings)
    files = {
        "whole": valid_workbook,
        "mac": workbook(
            [RawCell('s="1"><v>1</v>')], properties='<workbookPr date1904="1"/>'
        ),
        "cut off": valid_workbook[:-40],
        "empty": b"",
        "dangling": workbook(["fine"], [RawCell('t="s"><v>5</v>')]),
    }
    cells_df = inspection.workbook_cell_scan(spark, drive(spark, "any", files), out)
    expected = [
        ("whole", 2, n, *parsed)
        for n, (_, parsed) in enumerate(cases, start=1)
        if parsed
    ]
    assert row_multiset(cells_df) == row_multiset(
        [*expected, ("mac", 1, 1, "date", "1904-01-02")]
    )
    unreadable_df = spark.read.parquet(f"{out}/unreadable_workbooks").filter(
        "reason LIKE 'unread%'"
    )
    assert row_multiset(unreadable_df, "path") == row_multiset(
        ["cut off", "empty", "dangling"]
    )


def invoice_sheet(*rows, omit_column=None):
    names = [name for name in reversed(INVOICE_EXTRACT.columns) if name != omit_column]
    headers = [INVOICE_EXTRACT.columns[name] for name in names]
    return workbook(
        [*headers, "Quantity"], *([*map(row.get, names), 99] for row in rows)
    )


def test_preview_limits_decoded_files_and_skips_empty_files(spark):
    files = {f"{n:03d}": workbook(["Amount"], *[[n]] * (n >= 9)) for n in range(200)}
    with patch.object(
        workbooks, "scan_sheets", wraps=workbooks.scan_sheets
    ) as scan_spy:
        preview_df = inspection.workbook_preview(spark, drive(spark, "claims", files))
    assert row_multiset(preview_df, "path") == row_multiset(
        [f"{n:03d}" for n in range(9, 14)]
    )
    assert sum(call.args[0].count() for call in scan_spy.call_args_list) == 20


def test_price_columns_are_resolved_per_file(spark):
    files = {
        "all": workbook(
            ["SKU CODE", "Case", "SKU PRICE REFERENCE", "Product Code"],
            ["x", 1, 2, "A"],
        ),
        "case": workbook(["Piece", "product_code", "Case"], [1, "B", 3]),
        "other": workbook(
            [None, "SKU CODE", "Unit Price"], [1, "C", -4.5], [1, "D", "TBA"]
        ),
        "codeless": workbook(["Item"], [6]),
        "priceless": workbook(["SKU CODE"], [7]),
    }
    prices_df = loose_headers.normalize_price_references(
        spark, drive(spark, "price_ref", files)
    )
    expected = [("A", 2), ("B", 3), ("C", -4.5), ("D", 0), (None, 6), ("7", 0)]
    assert row_multiset(prices_df, "sku", "price") == row_multiset(expected)


def test_claim_totals_use_leftmost_matching_header_alias(spark):
    files = {
        "a": workbook(
            [" claim AMOUNT ", "Amount", "CLAIM DATE"],
            [5, 99, MONDAY],
            ["TBA", 1, MONDAY],
        ),
        "b": workbook(["Claim Date", "Amount"], ["3/31/2026", 2.5], ["soon", 1]),
    }
    totals_df = loose_headers.claim_totals(spark, drive(spark, "claims", files))
    assert row_multiset(totals_df) == row_multiset(
        [(MARCH, None, 3, 1, 7.5), (None, None, 1, 0, 1)]
    )


def test_receipt_merge_handles_out_of_order_files_and_recovers_from_failure(spark, out):
    headers = list(RECEIPTS.columns.values())
    older = {
        "z": workbook(headers, [8000804101.0, "Confirmed", MONDAY], ["DN2", "Pending"])
    }
    newer_rows = [["8000804101", "Pending", TUESDAY], ["8000804101"], [None, "Pending"]]
    newer = {"a": workbook(headers, *newer_rows)}

    receipts.receipt_latest_status(spark, drive(spark, "receipts", newer, hour=5), out)
    with fail_when(VersionedTable, "append"), pytest.raises(InjectedFailure):
        receipts.receipt_latest_status(spark, drive(spark, "receipts", older), out)
    for _ in range(2):
        status_df = receipts.receipt_latest_status(
            spark, drive(spark, "receipts", older), out
        )
        assert row_multiset(status_df) == row_multiset(
            [
                ("8000804101", "a", None, None, MONDAY, 3),
                ("DN2", "z", "Pending", None, None, 1),
            ]
        )


def test_updated_receipt_file_replaces_its_previous_rows(spark, out):
    def merge_receipts(hour, **deliveries_by_path):
        headers = list(RECEIPTS.columns.values())
        files = {
            path: workbook(headers, *map(list, ids))
            for path, ids in deliveries_by_path.items()
        }
        status_df = receipts.receipt_latest_status(
            spark, drive(spark, "receipts", files, hour), out
        )
        return row_multiset(status_df, "delivery_no", "path", "sightings")

    initial = merge_receipts(1, a="X", b="XYZ")
    assert (
        merge_receipts(2, b="XYZ")
        == initial
        == row_multiset([("X", "b", 2), ("Y", "b", 1), ("Z", "b", 1)])
    )
    assert (
        merge_receipts(3, b="Z")
        == merge_receipts(0, b="XYZ")
        == row_multiset([("X", "a", 1), ("Z", "b", 1)])
    )


def test_read_files_builds_workbook_table_from_directory(spark, out):
    path = "2025/10.October/10.4.25/claims/file #1 100%.xlsx"
    Path(out, path).parent.mkdir(parents=True)
    Path(out, path).write_bytes(workbook(["Amount"], [1]))
    files_df = workbooks.read_files(Location(spark, out))
    metadata_df = files_df.select("path", "kind", workbooks.folder_date())
    assert row_multiset(metadata_df) == row_multiset(
        [(path, "claims", date(2025, 10, 4))]
    )
