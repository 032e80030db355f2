"""Daily and month-end close jobs that use each period's customer, route and price snapshots."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depotbook.drive.categories import IMPORTED_TABLES_DIR, save_category_workbooks
from depotbook.drive.importing import (
    Imported,
    days_between,
    import_folders,
    month_ends_of,
)
from depotbook.drive.layout import DAY, MONTH_END, REFERENCE_FOLDER
from depotbook.functions.dates import date_array, is_in_dates
from depotbook.functions.money import zero_if_null
from depotbook.jobs import exports, runs
from depotbook.jobs.categories import category_refresh
from depotbook.jobs.progress import Progress
from depotbook.operators.joins import lookup
from depotbook.operators.ordering import with_position
from depotbook.operators.stacking import union_tables
from depotbook.plans import layouts
from depotbook.plans.customers import customer_master
from depotbook.plans.prices import price_list
from depotbook.rules import DEFAULT_RULES, Rules
from depotbook.session import run_concurrently
from depotbook.sinks.reports import DatedReport
from depotbook.sinks.workbooks import SHEET_ROWS, workbook_folder
from depotbook.sources.tables import Source, Tables
from depotbook.storage.files import Location
from depotbook.storage.saved_table import VersionedTable

_DAILY_LIST_LAYOUTS = (
    layouts.DAILY_CUSTOMER_MASTER,
    layouts.DAILY_STANDARD_PRICES,
    layouts.DAILY_VAN_PRICES,
)
_DAILY_REPORT_LAYOUTS = {book: book.layout for book in exports.DATED_REPORTS}
_DAILY_REPORT_LAYOUTS |= dict(zip(exports.LISTS, _DAILY_LIST_LAYOUTS))
_MONTHLY_PRICE_LAYOUTS = {
    book: replace(book.layout, period="report_date")
    for book in (exports.MONTH_END_STANDARD_PRICES, exports.MONTH_END_VAN_PRICES)
}
_MANIFEST_SCHEMA = (
    "report string, report_date date, row_count long, total double, volume double, "
    "filled_cells long"
)


def drive_close_run(
    spark: SparkSession,
    drive: Source,
    out_dir: str | None = None,
    *,
    first: date | None = None,
    last: date | None = None,
    rules: Rules = DEFAULT_RULES,
    lines_per_step: int = 100_000_000,
    resume: bool = True,
) -> DataFrame:
    """Run a drive's daily close from ``first`` through ``last``, exporting seven workbooks a day.

    Imports the daily extracts into ``tables``, then refreshes and saves the categories as in
    ``category_workbook_loop``. All seven reports are published per day from that day's customer,
    route and price snapshots, and exported as workbooks. Days that fail validation are skipped and
    recorded with their errors in the ``stopped_days`` table. Batching, restarts and reruns work as
    in ``daily_close_run``.

    Returns a manifest with each published report's ``row_count``, ``total``, ``volume`` and
    non-empty cell count (``filled_cells``).
    """
    out = workbook_folder(spark, out_dir)
    imported = import_folders(
        out / IMPORTED_TABLES_DIR, drive, days_between(first, last)
    )
    _save_import_errors(imported, DAY, out / "stopped_days")
    days = imported.periods(DAY)
    manifest = runs.saved_manifest(out)
    if REFERENCE_FOLDER not in imported.stopped:
        refreshed = category_refresh(
            spark, imported.daily, out.path, first=first, last=last
        )
        save_category_workbooks(imported, refreshed, out)
        tables = imported.daily.replacing(sku_categories=refreshed)
        progress = Progress(out, first, last, resume)
        for batch in progress.steps(
            dict.fromkeys(days, 0) | tables.report_dates(), lines_per_step
        ):
            _publish_daily_reports(
                tables.on(batch).with_own_copies(batch), out, batch, rules
            )
            exports.export_published(_DAILY_REPORT_LAYOUTS, out, batch, rules)
            manifest.upsert(
                union_tables(
                    _build_manifest_rows(out, layout, batch)
                    for layout in _DAILY_REPORT_LAYOUTS.values()
                )
            )
        progress.complete()
    schema = StructType.fromDDL(_MANIFEST_SCHEMA)
    return (
        manifest.read_or_empty(schema)
        .filter(is_in_dates("report_date", days))
        .select(schema.names)
    )


def drive_month_end_run(
    spark: SparkSession,
    drive: Source,
    out_dir: str | None = None,
    *,
    months: Sequence[date] | None = None,
    rules: Rules = DEFAULT_RULES,
    sheet_rows: int = SHEET_ROWS,
) -> DataFrame:
    """Run the month-end close on a drive's extracts, export the workbooks and return the ledger.

    Equivalent to ``month_end_run`` on each month-end extract's invoices, returns, customers and
    prices, with the current manually maintained sheets. The ledger and both price lists are written
    to the month's ``Partial/Exports``. Months that fail validation are skipped and recorded with
    their errors in the ``stopped_months`` table. ``months`` takes any date within each month to
    close, and defaults to all months.
    """
    out = workbook_folder(spark, out_dir)
    imported = import_folders(out / IMPORTED_TABLES_DIR, drive, month_ends_of(months))
    _save_import_errors(imported, MONTH_END, out / "stopped_months")
    periods = imported.periods(MONTH_END)
    tables = imported.month_end.with_own_copies(periods)
    list_jobs = _build_list_publish_jobs(
        dict(zip(_MONTHLY_PRICE_LAYOUTS.values(), _build_price_lists(tables))),
        out,
        periods,
    )
    publish_ledger = partial(runs.publish_month_end, tables, out, periods, rules)
    ledger, *_ = run_concurrently(spark, [publish_ledger, *list_jobs])
    export_layouts = {
        exports.MONTH_END_LEDGER: layouts.MONTH_END_LEDGER
    } | _MONTHLY_PRICE_LAYOUTS
    exports.export_published(export_layouts, out, periods, rules, sheet_rows)
    return ledger


def _publish_daily_reports(
    tables: Tables, out: Location, days: Collection[date], rules: Rules
) -> None:
    sort_keys = layouts.CUSTOMER_MASTER.sort_keys()
    customers = with_position(
        customer_master(tables, rules), sort_keys, ["report_date"]
    )
    list_jobs = _build_list_publish_jobs(
        dict(zip(_DAILY_LIST_LAYOUTS, [customers, *_build_price_lists(tables)])),
        out,
        days,
    )
    run_concurrently(
        out.spark, [*runs.dated_report_jobs(tables, out, days, rules), *list_jobs]
    )


def _build_price_lists(tables: Tables) -> list[DataFrame]:
    return [price_list(tables["price_entries"], van=van) for van in (False, True)]


def _build_list_publish_jobs(
    lists: Mapping[layouts.ReportLayout, DataFrame],
    out: Location,
    periods: Collection[date],
) -> list[partial]:
    return [
        partial(DatedReport(out, layout).publish, df, periods)
        for layout, df in lists.items()
    ]


def _build_manifest_rows(
    out: Location, layout: layouts.ReportLayout, days: Collection[date]
) -> DataFrame:
    """Build a report's manifest rows. Cell counts include the date column, except for lists."""
    report = DatedReport(out, layout)
    columns = [
        *layout.headers,
        *([] if layout in _DAILY_LIST_LAYOUTS else layout.periods),
    ]
    filled_count = sum(F.count_if(F.col(name).cast("string") != "") for name in columns)
    cell_counts = (
        report.read_in_order(days)
        .groupBy("report_date")
        .agg(filled_count.alias("filled_cells"))
    )
    return lookup(report.totals(days), cell_counts, ["report_date"]).select(
        F.lit(layout.name).alias("report"),
        "report_date",
        "row_count",
        F.col(layout.headline).alias("total"),
        *{"volume"}.intersection(layout.measures),
        zero_if_null("filled_cells").alias("filled_cells"),
    )


def _save_import_errors(imported: Imported, level: str, folder: Location) -> None:
    """Upsert the errors of failed periods and remove periods that now import successfully."""
    attempted = date_array(
        entry.period for entry in imported.chosen if entry.level == level
    )
    errors = imported.faults.filter(F.col("level") == level).drop("level")
    periods_to_clear = folder.spark.tvf.explode(attempted).toDF("period")
    VersionedTable(folder, key=["period"]).upsert(errors, withdraw=periods_to_clear)
