"""Tests comparing sample workbook ingestion with a simpler, independent reference parser."""

import re
from collections import defaultdict
from contextlib import suppress
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from depotbook.intake import inspection, loose_headers, receipts
from depotbook.intake.kinds import INVOICE_EXTRACT, RECEIPTS
from depotbook.streaming.workbooks import stream_workbook_arrivals
from tests.brute_force import parse_sample_sheet
from tests.building import row_multiset

REQUIRED = {
    kind.name: list(kind.columns.values()) for kind in (INVOICE_EXTRACT, RECEIPTS)
}


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def files(folder):
    file_rows = (
        pq.read_table(f"{folder}/workbook_files.parquet").sort_by("path").to_pylist()
    )
    parsed_files = [
        SimpleNamespace(**file, sheet=parse_sample_sheet(file["content"]))
        for file in file_rows
    ]
    for file in parsed_files:
        values = {
            row_no: {column: value for column, (_, value) in cells.items()}
            for row_no, cells in (file.sheet or {}).items()
        }
        header_row, first_data_row = (5, 7) if file.kind == "wrong_log" else (1, 2)
        file.headers = values.get(header_row, {})
        file.rows = {
            row_no: row for row_no, row in values.items() if row_no >= first_data_row
        }
        file.complete = set(REQUIRED.get(file.kind, [])) <= set(file.headers.values())
    return parsed_files


def iter_records(files, kind):
    """Yield (file, row number, lookup by header) per data row of ``kind`` files with all required headers."""
    for file in files:
        for row_no, row in (
            file.rows.items() if file.kind == kind and file.complete else ()
        ):
            record = {
                header: row.get(column)
                for column, header in reversed(file.headers.items())
            }
            yield file, row_no, record.get


def day(text, formats=("%Y-%m-%d", "%m/%d/%Y")):
    for date_format in formats:
        with suppress(ValueError):
            return datetime.strptime(text or "", date_format).date()
    return None


def number(text):
    if re.fullmatch(r"-?\d+(\.\d+)?", text or ""):
        return Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return None


def test_cell_scan_matches_reference(spark, folder, files):
    expected = [
        (file.path, row_no, column, *cell)
        for file in files
        for row_no, cells in (file.sheet or {}).items()
        for column, cell in cells.items()
    ]
    assert row_multiset(inspection.workbook_cell_scan(spark, folder)) == row_multiset(
        expected
    )


def test_preview_matches_reference(spark, folder, files):
    expected = defaultdict(list)
    for file in files:
        for row_no, row in file.rows.items():
            cells = [row.get(column, "") for column in range(1, max(row) + 1)]
            expected[file.kind].append((file.path, row_no, cells))
    actual = sorted(map(tuple, inspection.workbook_preview(spark, folder).collect()))
    assert actual == [
        (kind, index + 1, *expected[kind][index])
        for kind in sorted(expected)
        for index in range(5)
    ]


def test_receipts_and_latest_status_match_reference(spark, folder, files):
    expected = []
    records_by_delivery = defaultdict(list)
    for file, row_no, get_value in iter_records(files, "receipts"):
        delivery_no, status, confirmed_date = map(get_value, REQUIRED["receipts"])
        expected.append((file.path, row_no, delivery_no, status, day(confirmed_date)))
        if delivery_no is not None:
            sort_key = file.modified_at, file.path, row_no
            records_by_delivery[delivery_no].append(
                (*sort_key, status, day(confirmed_date))
            )
    assert row_multiset(receipts.combine_goods_receipts(spark, folder)) == row_multiset(
        expected
    )

    expected_latest = []
    for delivery_no, records in records_by_delivery.items():
        _, path, _, status, confirmed_date = max(records)
        earliest_date = min(
            filter(None, (record[4] for record in records)), default=None
        )
        expected_latest.append(
            (delivery_no, path, status, confirmed_date, earliest_date, len(records))
        )
    assert row_multiset(receipts.receipt_latest_status(spark, folder)) == row_multiset(
        expected_latest
    )


def test_normalized_prices_match_reference(spark, folder, files):
    expected = []
    for file, row_no, get_value in iter_records(files, "price_ref"):
        headers = list(file.headers.values())
        code_header = next(
            (name for name in loose_headers.CODE_HEADERS if name in headers), None
        )
        candidates = [
            name for name in (*loose_headers.PRICE_HEADERS, *headers) if name in headers
        ]
        price_header = next((name for name in candidates if name != code_header), None)
        expected.append(
            (
                file.path,
                row_no,
                get_value(code_header),
                float(number(get_value(price_header)) or 0),
            )
        )
    assert row_multiset(
        loose_headers.normalize_price_references(spark, folder)
    ) == row_multiset(expected)


def test_claim_totals_match_reference(spark, folder, files):
    amounts_by_group = defaultdict(list)
    for _, _, get_value in iter_records(files, "claims"):
        claim_date = day(get_value("Claim Date"))
        amount = number(
            get_value("Amount") or get_value("AMOUNT") or get_value("Claim Amount")
        )
        amounts_by_group[
            claim_date and claim_date.replace(day=1), get_value("Claim Type")
        ].append(amount)
    totals = {
        row[:2]: row[2:] for row in loose_headers.claim_totals(spark, folder).collect()
    }
    assert totals == {
        group: (
            len(amounts),
            amounts.count(None),
            pytest.approx(float(sum(filter(None, amounts)))),
        )
        for group, amounts in amounts_by_group.items()
    }


def test_workbook_arrivals_match_reference(spark, folder, files):
    def get_expected_outcome(file):
        if file.sheet is None:
            return "unreadable", None
        status = "loaded" if file.rows else "empty"
        return status if file.complete else "missing_header", len(file.rows)

    expected = [(file.path, file.kind, *get_expected_outcome(file)) for file in files]
    assert row_multiset(stream_workbook_arrivals(spark, folder)) == row_multiset(
        expected
    )
