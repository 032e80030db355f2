"""Restate published report dates after late corrections."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.money import zero_if_null, deterministic_sum
from depotbook.operators.joins import lookup
from depotbook.operators.stacking import diff_rows, union_tables
from depotbook.plans.documents import valid_invoices
from depotbook.plans.layouts import ReportLayout
from depotbook.plans.wrong_lines import WRONG_INVOICES
from depotbook.sinks.reports import DatedReport
from depotbook.sources.tables import Source, Tables, open_tables
from depotbook.storage.scratch import materialized, output_folder

_COLUMNS = ("row_id", "txn_date", "customer_code", "sku", "sku_name", "amount")

PUBLISHED_LINES = ReportLayout(
    name="clean_invoice_lines",
    headers={name: name for name in _COLUMNS},
    order=("row_id",),
    measures=("amount",),
    headline="amount",
    period="report_date",
)


def get_valid_lines_as_of_report_date(
    invoices: DataFrame, wrong_lines: DataFrame
) -> DataFrame:
    """Return valid invoice lines, applying only corrections logged by each line's report date.

    A correction without a logged date is treated as known from the start.
    """
    first_logged = wrong_lines.groupBy(
        "report_month", F.col("invoice_key").alias("line_key")
    ).agg(F.min(F.coalesce("logged_date", "report_month")).alias("known_from"))
    lines = lookup(
        valid_invoices(invoices, None), first_logged, WRONG_INVOICES.line_keys()
    )
    return lines.filter(
        F.col("known_from").isNull() | (F.col("known_from") > F.col("report_date"))
    )


def restate_after_corrections(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Republish dates whose invoice lines were later logged as wrong, and summarize the changes.

    Dates missing from ``out_dir`` are first published as of their report date. A date is then
    rewritten only if applying all corrections changes its published lines, e.g. when a key is
    added, corrected or removed. Totals are written after the files, so if a run fails in between,
    the next run restates that date again. Returns the line count and amount, before and after,
    for each date that had a line removed.
    """
    tables = open_tables(spark, source, "invoice_lines", "wrong_lines")
    report = DatedReport(output_folder(spark, out_dir), PUBLISHED_LINES)

    def publish(lines: DataFrame, report_dates: Collection[date]) -> None:
        with materialized(PUBLISHED_LINES.shown(lines)) as df:
            report.publish(df, report_dates)

    dates = tables.report_dates(["invoice_lines"])
    if new_dates := dates.keys() - report.published_periods():
        publish(
            get_valid_lines_as_of_report_date(
                *_get_invoice_and_wrong_lines(tables.on(new_dates))
            ),
            new_dates,
        )
    old_totals = _get_report_totals(report, dates, "before")

    stale_dates = (
        _find_stale_days(tables, report.read_in_order(dates), old_totals)
        if dates
        else {}
    )
    if stale_dates:
        publish(
            valid_invoices(*_get_invoice_and_wrong_lines(tables.on(stale_dates))),
            stale_dates,
        )
    dates_with_removals = [
        day for day, has_removals in stale_dates.items() if has_removals
    ]
    return lookup(
        old_totals,
        _get_report_totals(report, dates_with_removals, "after"),
        ["report_date"],
        "inner",
    )


def _find_stale_days(
    tables: Tables, published: DataFrame, old_totals: DataFrame
) -> dict[date, bool]:
    """Map each date with stale files or totals to whether restating it removes any lines."""
    corrected = PUBLISHED_LINES.shown(
        valid_invoices(*_get_invoice_and_wrong_lines(tables))
    )
    line_diffs = diff_rows(
        *(df.select("report_date", "row_id") for df in (published, corrected))
    )
    expected_totals = corrected.groupBy("report_date").agg(
        F.count("*").alias("lines"), deterministic_sum("amount").alias("amount")
    )
    total_diffs = (
        lookup(old_totals, expected_totals, ["report_date"])
        .withColumn("gained", zero_if_null("lines") - F.col("lines_before"))
        .filter(
            (F.col("gained") != 0) | (zero_if_null("amount") != F.col("amount_before"))
        )
    )
    return dict(
        union_tables([line_diffs, total_diffs])
        .groupBy("report_date")
        .agg(F.min("gained") < 0)
        .collect()
    )


def _get_invoice_and_wrong_lines(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return tables["invoice_lines"], tables["wrong_lines"]


def _get_report_totals(
    report: DatedReport, dates: Collection[date], suffix: str
) -> DataFrame:
    return report.totals(dates).withColumnsRenamed(
        {"row_count": f"lines_{suffix}", "amount": f"amount_{suffix}"}
    )
