"""The columns, sort order and totals of each published report."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotbook.functions.money import cast_decimals_to_double


@dataclass(frozen=True, eq=False)
class ReportLayout:
    """The output layout of a report.

    Attributes:
        name: The report name, also used as its directory in a job's output.
        headers: An ordered mapping from column names to spreadsheet headers.
        order: The sort columns, ascending with nulls last. Line-level reports use ``row_id`` as
            a final tiebreaker that is not output: it preserves the extract order and lets Spark
            spread the rows of a high-volume customer across many tasks.
        measures: The columns that are totalled.
        headline: The measure recorded as the report's total in the run manifest.
        period: The date column that the output is partitioned by, if any.
    """

    name: str
    headers: Mapping[str, str]
    order: tuple[str, ...]
    measures: tuple[str, ...]
    headline: str
    period: str | None = None

    @property
    def periods(self) -> list[str]:
        """The period column as a list, which is empty for an undated report."""
        return [self.period] if self.period else []

    def sort_keys(self) -> list[Column]:
        return [F.asc_nulls_last(name) for name in self.order]

    def shown(self, df: DataFrame) -> DataFrame:
        """Select the report's output columns and cast decimals to double."""
        return cast_decimals_to_double(df.select(*self.periods, *self.headers))

    def sorted(self, df: DataFrame) -> DataFrame:
        """Sort rows into report order, then apply ``shown``."""
        return self.shown(df.orderBy(*self.periods, *self.sort_keys()))


# The headers below must exactly match what the spreadsheet recipients expect.

NET_INVOICED = ReportLayout(
    name="net_invoiced_report",
    headers={
        "distributor": "RD Name",
        "txn_date": "Date",
        "week": "Week",
        "branch": "Branch Name",
        "rep_id": "Employee Code",
        "rep_name": "Employee Name",
        "key_account": "Channel",
        "customer_code": "Sold To Customer number",
        "customer_name": "Sold To Customer Name",
        "category": "Category",
        "sku": "Product Code",
        "sku_name": "Product Description",
        "volume": "Volume",
        "net_value": "Net Value",
        "good_returns": "Good Stock Returns",
        "bad_returns": "Bad Stock Returns",
        "party_class": "Channel_Classification",
        "district": "Brgy",
        "city": "Town",
        "province": "Province",
        "supervisor": "FS",
        "channel": "RTM Model",
    },
    order=("txn_date", "customer_code", "is_return", "row_id"),
    measures=("volume", "net_value", "good_returns", "bad_returns"),
    headline="net_value",
    period="report_date",
)

MONTH_END_LEDGER = replace(NET_INVOICED, name="month_end_ledger", period="report_month")

SERVED_INVOICES = ReportLayout(
    name="served_invoice_report",
    headers={
        "distributor": "RD Name",
        "txn_date": "Invoice Date",
        "week": "Week",
        "branch": "Branch Name",
        "rep_id": "Employee Code",
        "rep_name": "Employee Name",
        "key_account": "Channel",
        "customer_code": "Sold To Customer Number",
        "customer_name": "Sold To Customer Name",
        "category": "Category",
        "sku": "Product Code",
        "sku_name": "Product Description",
        "volume": "Volume",
        "value": "Value",
        "supervisor": "FS",
        "party_class": "Channel Type",
    },
    order=("txn_date", "customer_code", "row_id"),
    measures=("volume", "value"),
    headline="value",
    period="report_date",
)

SALES_ORDERS = replace(
    SERVED_INVOICES,
    name="sales_order_report",
    headers={**SERVED_INVOICES.headers, "txn_date": "SO Date"},
)

NET_SELLOUT = ReportLayout(
    name="net_sellout_report",
    headers={
        "document_no": "Document Number",
        "txn_date": "Transaction Date",
        "employee_id": "Employee ID",
        "customer_code": "Sold To Customer Number",
        "document_customer_name": "Sold To Customer Name",
        "sku": "Product Code",
        "sku_name": "Product/Item Description",
        "uom": "Product UOM",
        "quantity": "Quantity",
    },
    order=("txn_date", "is_return", "row_id"),
    measures=("quantity",),
    headline="quantity",
    period="report_date",
)

CUSTOMER_MASTER = ReportLayout(
    name="customer_master_list",
    headers={
        "branch": "BRANCH NAME",
        "account_group": "CDAM",
        "supervisor": "FS",
        "channel": "CHANNEL",
        "rep_id": "SALES REP ID",
        "rep_name": "SALES REP NAME",
        "customer_code": "CUSTOMER CODE",
        "customer_name": "CUSTOMER NAME",
        "district": "BARANGAY",
        "city": "CITY",
        "province": "PROVINCE",
        "status": "STATUS",
        "retail_environment": "RETAIL ENVIRONMENT",
        "party_class": "PARTY CLASSIFICATION DESCRIPTION",
        "coverage_day": "COVERAGE DAY",
        "coverage_weeks": "WKLY COVERAGE",
        "freq_count": "FREQ COUNT",
        "freq": "FREQ",
    },
    order=("created_on", "customer_code"),
    measures=("freq_count",),
    headline="freq_count",
)

STANDARD_PRICES = ReportLayout(
    name="standard_price_list",
    headers={
        "sku": "product_code",
        "sku_name": "product_description",
        "case_price": "Case",
        "subcase_price": "Subcase",
        "piece_price": "Piece",
    },
    order=("sku", "sku_name"),
    measures=("case_price",),
    headline="case_price",
)

VAN_PRICES = replace(STANDARD_PRICES, name="van_price_list")

# Daily snapshot variants of the three lists.
DAILY_CUSTOMER_MASTER = replace(
    CUSTOMER_MASTER,
    headers={**CUSTOMER_MASTER.headers, "position": "position"},
    order=("position",),
    period="report_date",
)
DAILY_STANDARD_PRICES = replace(STANDARD_PRICES, period="report_date")
DAILY_VAN_PRICES = replace(VAN_PRICES, period="report_date")
