"""Tests for publishing job output: sort order, reruns and failure recovery."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from depotbook.jobs.history import invoice_extract_merge, order_status_history
from depotbook.jobs.reports import served_invoice_report
from depotbook.jobs.restatement import restate_after_corrections
from depotbook.jobs.statements import customer_statement_text
from depotbook.plans.documents import clean_invoice_lines
from depotbook.storage.saved_table import VersionedTable
from tests.building import (
    FEBRUARY,
    MARCH,
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    row_multiset,
    files_under,
    march,
    saved,
    tables,
)
from tests.stopping import InjectedFailure, fail_when


@pytest.mark.parametrize("extracts", [1, 200], ids=["one large day", "many small days"])
def test_report_rows_are_sorted_across_files_in_filename_order(
    spark, out, many_tasks, extracts
):
    lines = [
        {
            "report_date": report_date,
            "txn_date": day,
            "customer_code": code,
            "amount": amount,
        }
        for report_date in (MONDAY + timedelta(offset) for offset in range(extracts))
        for amount in range(10)
        for code in (None, "C2", "C10")
        for day in (TUESDAY, None, MONDAY)
    ]
    calendar = [{"txn_date": day} for day in (MONDAY, TUESDAY, None)]
    served_invoice_report(
        spark, tables(spark, invoice_lines=lines, week_calendar=calendar), out
    )

    files = sorted(
        Path(out, "served_invoice_report", f"report_date={MONDAY}").glob("*.parquet")
    )
    rows = [row for path in files for row in pq.ParquetFile(path).read().to_pylist()]
    assert (len(files) > 1) == (extracts == 1)
    assert [(row["txn_date"], row["customer_code"], row["value"]) for row in rows] == [
        (day, code, amount)
        for day in (MONDAY, TUESDAY, None)
        for code in ("C10", "C2", None)
        for amount in range(10)
    ]


def test_rerun_overwrites_only_selected_partitions_even_with_empty_results(spark, out):
    days = (MONDAY, TUESDAY, WEDNESDAY)
    lines = [{"report_date": day, "invoice_no": f"I{day.day}"} for day in days]
    served_invoice_report(spark, tables(spark, invoice_lines=lines), out)
    monday_files = files_under(f"{out}/served_invoice_report/report_date={MONDAY}")

    exclusions = [{"invoice_key": "I9_A"}, {"invoice_key": "I10_A"}]
    corrected_inputs = tables(spark, invoice_lines=lines, wrong_lines=exclusions)
    assert (
        served_invoice_report(spark, corrected_inputs, out, first=TUESDAY).count() == 1
    )

    published_df = spark.read.parquet(f"{out}/served_invoice_report")
    assert row_multiset(published_df, "report_date") == row_multiset(
        [MONDAY, WEDNESDAY]
    )
    assert (
        files_under(f"{out}/served_invoice_report/report_date={MONDAY}") == monday_files
    )
    totals_df = saved(spark, out, "served_invoice_report_totals")
    assert row_multiset(totals_df, "report_date", "value") == row_multiset(
        list(zip(days, (100, 0, 100)))
    )


@pytest.fixture
def two_days(spark):
    return tables(
        spark,
        invoice_lines=[{"sku": "B"}, {"report_date": TUESDAY, "item_code": "KNE1"}],
        order_lines=[{}],
        category_assignments=[{"sku": "B", "category": "Candy"}],
    )


def test_restatement_rewrites_only_affected_dates_even_after_failure(spark, out):
    report_dates = {
        "I1": MONDAY,
        "I2": MONDAY,
        "I3": TUESDAY,
        "I4": WEDNESDAY,
        "I5": WEDNESDAY,
    }
    lines = [
        {"invoice_no": invoice_no, "report_date": day}
        for invoice_no, day in report_dates.items()
    ]
    initial_exclusions = [{"invoice_key": "I5_A", "logged_date": None}]
    late_exclusions = [
        {"invoice_key": key, "logged_date": march(20)}
        for key in ("I1_A", "I3_A", "I5_A")
    ]
    initial_inputs = tables(spark, invoice_lines=lines, wrong_lines=initial_exclusions)
    assert restate_after_corrections(spark, initial_inputs, out).count() == 0
    wednesday_files = files_under(f"{out}/clean_invoice_lines/report_date={WEDNESDAY}")

    inputs = tables(
        spark, invoice_lines=lines, wrong_lines=initial_exclusions + late_exclusions
    )
    with fail_when(VersionedTable, "upsert"), pytest.raises(InjectedFailure):
        restate_after_corrections(spark, inputs, out)
    restated_df = restate_after_corrections(spark, inputs, out)
    assert row_multiset(restated_df) == row_multiset(
        [(MONDAY, 2, 200, 1, 100), (TUESDAY, 1, 100, 0, 0)]
    )
    assert (
        files_under(f"{out}/clean_invoice_lines/report_date={WEDNESDAY}")
        == wednesday_files
    )
    clean_df = clean_invoice_lines(spark, inputs)
    assert row_multiset(
        spark.read.parquet(f"{out}/clean_invoice_lines"), *clean_df.columns
    ) == row_multiset(clean_df)

    files_before_rerun = files_under(out)
    assert restate_after_corrections(spark, inputs, out).count() == 0
    assert files_under(out) == files_before_rerun


def test_changing_or_removing_exclusion_key_restates_its_date(spark, out):
    def restate(*keys):
        lines = [{"amount": 11}, {"invoice_no": "I2", "amount": 501}]
        exclusions = [{"invoice_key": key, "logged_date": march(20)} for key in keys]
        inputs = tables(spark, invoice_lines=lines, wrong_lines=exclusions)
        restated_rows = restate_after_corrections(spark, inputs, out).collect()
        return restated_rows, row_multiset(
            spark.read.parquet(f"{out}/clean_invoice_lines"), "amount"
        )

    assert restate("I1_A") == ([(MONDAY, 2, 512, 1, 501)], row_multiset([501]))
    assert restate("I2_A") == ([(MONDAY, 1, 501, 1, 11)], row_multiset([11]))
    assert restate() == ([], row_multiset([11, 501]))


def test_invoice_extract_merge_is_order_independent_and_idempotent(spark, out):
    lines = [
        {"sku": "A"},
        {"sku": "B"},
        {"invoice_no": None},
        {"invoice_no": "I2"},
        {"report_date": TUESDAY, "invoice_no": None},
        {"report_date": TUESDAY, "sku": "C"},
        {"report_date": WEDNESDAY, "sku": "A"},
        {"report_date": WEDNESDAY, "sku": "A"},
    ]
    inputs = tables(spark, invoice_lines=lines)
    for day in (TUESDAY, WEDNESDAY, MONDAY, WEDNESDAY, TUESDAY):
        merged_df = invoice_extract_merge(spark, inputs, out, first=day, last=day)
    expected = [(3, MONDAY), (4, MONDAY), (5, TUESDAY), (7, MONDAY), (8, MONDAY)]
    assert row_multiset(merged_df, "row_id", "first_report_date") == row_multiset(
        expected
    )
    assert set(inputs["invoice_lines"].columns) < set(
        saved(spark, out, "current_invoices").columns
    )


def test_late_order_extract_splits_validity_interval(spark, out):
    statuses = [(9, "Open"), (10, "Open"), (10, None), (11, "Open"), (20, "Open")]
    lines = [{"report_date": march(day), "status": status} for day, status in statuses]
    inputs = tables(spark, order_lines=[*lines, {"order_no": "S2"}])
    for start_day, end_day in ((9, 9), (11, 20), (10, 10), (11, 11)):
        history_df = order_status_history(
            spark, inputs, out, first=march(start_day), last=march(end_day)
        )
    assert row_multiset(history_df) == row_multiset(
        [
            ("S1", MONDAY, TUESDAY, "Open", False, 1),
            ("S1", TUESDAY, WEDNESDAY, None, False, 1),
            ("S1", WEDNESDAY, None, "Open", True, 2),
            ("S2", MONDAY, None, "Invoiced", True, 1),
        ]
    )


def test_statements_overwrite_previous_output_and_round_trip_through_csv(spark, out):
    customer_statement_text(
        spark, tables(spark, invoice_lines=[{"txn_date": FEBRUARY}]), out
    )
    # Synthetic customer codes that cover CSV quoting, escaping and whitespace edge cases.
    codes = [
        "",
        " 007 ",
        'say "hi", twice',
        "a\r\nb\rc\nd",
        "back\\",
        '\\"',
        "#1",
        '""',
    ]
    lines = [{"customer_code": code, "amount": 1234.5} for code in codes]
    statements_df = customer_statement_text(
        spark, tables(spark, return_lines=lines), out
    )
    assert row_multiset(statements_df) == row_multiset(
        [(MARCH, code, "-", "1,382.64", "(1,382.64)") for code in codes]
    )
