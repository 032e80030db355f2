"""Publish the seven reports, individually or several in a single pass over the extracts."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.jobs.categories import with_saved_categories
from depotbook.operators.ordering import with_position
from depotbook.operators.profiling import fill_counts
from depotbook.plans import customers, layouts, sales, sellout
from depotbook.plans.prices import price_list
from depotbook.rules import DEFAULT_RULES, Rules
from depotbook.session import run_concurrently
from depotbook.sinks.reports import DatedReport, publish
from depotbook.sources.tables import Source, Tables, open_tables
from depotbook.storage.files import Location
from depotbook.storage.scratch import materialized, output_folder


@dataclass(frozen=True)
class SalesReport:
    """A dated report of enriched facts of the given ``kinds``, built from ``extracts``."""

    layout: layouts.ReportLayout
    kinds: tuple[str, ...]
    extracts: tuple[str, ...]

    def run(
        self,
        tables: Tables,
        out_dir: str | None,
        first: date | None,
        last: date | None,
        rules: Rules,
    ) -> DataFrame:
        """Publish the report for each extract date from ``first`` to ``last``, inclusive."""
        out = output_folder(tables.spark, out_dir)
        tables = with_saved_categories(tables, out).between(first, last)
        dates = tables.report_dates(self.extracts)
        return publish_sales([self], tables.with_own_copies(dates), out, dates, rules)[
            0
        ]


LEDGER_EXTRACTS = ("invoice_lines", "return_lines")
NET_INVOICED = SalesReport(layouts.NET_INVOICED, ("invoice", "return"), LEDGER_EXTRACTS)
MONTH_END_LEDGER = SalesReport(
    layouts.MONTH_END_LEDGER, ("invoice", "return"), LEDGER_EXTRACTS
)
SERVED_INVOICES = SalesReport(layouts.SERVED_INVOICES, ("invoice",), ("invoice_lines",))
SALES_ORDERS = SalesReport(
    layouts.SALES_ORDERS, ("order",), ("order_lines", "invoice_lines")
)
SALES_REPORTS = (NET_INVOICED, SERVED_INVOICES, SALES_ORDERS)


def publish_sales(
    reports: Sequence[SalesReport],
    tables: Tables,
    out: Location,
    periods: Collection[date],
    rules: Rules,
) -> list[DataFrame]:
    """Overwrite the reports for ``periods``, enriching the facts once for all reports.

    The extracts in ``tables`` must already be filtered to ``periods``.
    """
    with described_rows(reports, tables, rules) as (report_dfs, is_sorted):
        jobs = (
            partial(
                DatedReport(out, report.layout).publish, df, periods, in_order=is_sorted
            )
            for report, df in zip(reports, report_dfs)
        )
        return run_concurrently(tables.spark, jobs)


@contextmanager
def described_rows(
    reports: Sequence[SalesReport], tables: Tables, rules: Rules
) -> Iterator[tuple[list[DataFrame], bool]]:
    """Yield one enriched DataFrame per report, and whether they are already sorted.

    The DataFrames are valid only inside the ``with`` block. When batching by range is worthwhile,
    all reports share one sort. Otherwise they read from a single unsorted scratch table.
    """
    kinds = dict.fromkeys(kind for report in reports for kind in report.kinds)

    def get_columns(report: SalesReport) -> set[str]:
        return {"report_date", "value", *report.layout.headers, *report.layout.order}

    def rename_columns(report: SalesReport, df: DataFrame) -> DataFrame:
        renames = {"value": report.layout.headline, "report_date": report.layout.period}
        return df.withColumnsRenamed(renames)

    if ranges := sales.report_ranges(tables, kinds):
        with sales.described_in_order(tables, kinds, ranges, rules) as read:
            yield [
                rename_columns(r, read(r.kinds, get_columns(r))) for r in reports
            ], True
        return
    facts = sales.build_enriched_facts(tables, kinds, rules)
    required_columns = {"kind"}.union(*map(get_columns, reports))
    facts = facts.select([name for name in facts.columns if name in required_columns])
    with materialized(facts, compact=True) as df:
        yield [
            rename_columns(r, df.filter(F.col("kind").isin(*r.kinds))) for r in reports
        ], False


def publish_sellout(
    tables: Tables, out: Location, dates: Collection[date], rules: Rules
) -> DataFrame:
    """Overwrite the sellout report for ``dates``. See ``publish_sales``."""
    return DatedReport(out, layouts.NET_SELLOUT).publish(
        sellout.net_sellout(tables, rules), dates
    )


def net_invoiced_report(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    first: date | None = None,
    last: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the ledger of sales and returns, with customer, category, week and volume."""
    tables = open_tables(
        spark, source, *NET_INVOICED.extracts, *sales.lookup_inputs(rules)
    )
    return NET_INVOICED.run(tables, out_dir, first, last, rules)


def served_invoice_report(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    first: date | None = None,
    last: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish invoiced sales before returns, with customer, category, week and volume."""
    tables = open_tables(
        spark, source, *SERVED_INVOICES.extracts, *sales.lookup_inputs(rules)
    )
    return SERVED_INVOICES.run(tables, out_dir, first, last, rules)


def sales_order_report(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    first: date | None = None,
    last: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish invoiced order lines with VAT, with customer, category, week and volume."""
    tables = open_tables(
        spark, source, *SALES_ORDERS.extracts, *sales.lookup_inputs(rules)
    )
    return SALES_ORDERS.run(tables, out_dir, first, last, rules)


def net_sellout_report(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    first: date | None = None,
    last: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish signed sales and return quantities for the distributor's own products.

    ``Rules(product_scope=None)`` keeps all products.
    """
    tables = open_tables(spark, source, *LEDGER_EXTRACTS).between(first, last)
    dates = tables.report_dates(LEDGER_EXTRACTS)
    return publish_sellout(tables, output_folder(spark, out_dir), dates, rules)


def standard_price_list(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Publish the VAT-inclusive standard prices per case, subcase and piece."""
    prices = price_list(open_tables(spark, source)["price_entries"])
    return _publish_list(prices, layouts.STANDARD_PRICES, output_folder(spark, out_dir))


def van_price_list(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Publish the VAT-inclusive van-selling prices per case, subcase and piece."""
    prices = price_list(open_tables(spark, source)["price_entries"], van=True)
    return _publish_list(prices, layouts.VAN_PRICES, output_folder(spark, out_dir))


def customer_master_list(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish one row per customer, numbered by ``position`` with the oldest account first.

    Also publishes the count of populated values per column, and the unparseable creation dates,
    which sort last.
    """
    tables = open_tables(spark, source, *customers.MASTER_INPUTS)
    layout = layouts.CUSTOMER_MASTER
    out = output_folder(spark, out_dir)
    numbered = with_position(
        customers.customer_master(tables, rules), layout.sort_keys()
    )
    outputs = {
        layout.name: numbered.select(*layout.headers, "position").orderBy("position"),
        f"{layout.name}_fill_counts": fill_counts(layout.shown(numbered)),
        "unreadable_created_dates": customers.unreadable_created_dates(
            tables["customer_accounts"]
        ),
    }
    written = run_concurrently(
        spark, (partial(publish, outputs[name], out / name) for name in outputs)
    )
    return written[0]


def _publish_list(
    df: DataFrame, layout: layouts.ReportLayout, out: Location
) -> DataFrame:
    return publish(layout.sorted(df), out / layout.name)
