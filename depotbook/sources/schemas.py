"""Schema definitions for the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
ID = LongType()
DECIMAL = DecimalType(18, 4)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "invoice_lines": _schema(
        row_id=ID,
        report_date=DATE,
        txn_date=DATE,
        invoice_no=TEXT,
        order_no=TEXT,
        employee_id=TEXT,
        customer_code=TEXT,
        document_customer_name=TEXT,
        sku=TEXT,
        item_code=TEXT,
        sku_name=TEXT,
        uom=TEXT,
        quantity=DECIMAL,
        amount=DECIMAL,
        item_type=TEXT,
    ),
    "return_lines": _schema(
        row_id=ID,
        report_date=DATE,
        txn_date=DATE,
        return_no=TEXT,
        employee_id=TEXT,
        customer_code=TEXT,
        document_customer_name=TEXT,
        sku=TEXT,
        sku_name=TEXT,
        facility=TEXT,
        amount=DECIMAL,
        uom=TEXT,
        quantity=DECIMAL,
        return_type=TEXT,
    ),
    "order_lines": _schema(
        row_id=ID,
        report_date=DATE,
        txn_date=DATE,
        order_no=TEXT,
        customer_code=TEXT,
        document_customer_name=TEXT,
        sku=TEXT,
        sku_name=TEXT,
        amount=DECIMAL,
        status=TEXT,
    ),
    "wrong_lines": _schema(
        report_month=DATE,
        logged_date=DATE,
        document_no=TEXT,
        replacement_no=TEXT,
        reason=TEXT,
        invoice_key=TEXT,
        return_key=TEXT,
    ),
    "customer_accounts": _schema(
        customer_code=TEXT,
        customer_name=TEXT,
        party_class=TEXT,
        key_account=TEXT,
        rep_id=TEXT,
        rep_name=TEXT,
        branch=TEXT,
        district=TEXT,
        city=TEXT,
        province=TEXT,
        channel=TEXT,
        status=TEXT,
        retail_environment=TEXT,
        created_date=TEXT,
    ),
    "customer_routes": _schema(customer_code=TEXT, route_code=TEXT),
    "price_entries": _schema(
        sku=TEXT,
        sku_name=TEXT,
        uom=TEXT,
        price=DECIMAL,
        customer_class=TEXT,
        channel=TEXT,
    ),
    "sku_categories": _schema(sku=TEXT, sku_name=TEXT, category=TEXT, remarks=TEXT),
    "category_assignments": _schema(
        entry_id=ID, report_date=DATE, sku=TEXT, category=TEXT
    ),
    "lookup_rows": _schema(sheet=TEXT, row_no=ID, cell_a=TEXT, cell_b=TEXT),
    "week_calendar": _schema(txn_date=DATE, week=IntegerType()),
    "workbook_files": _schema(
        path=TEXT, kind=TEXT, modified_at=TimestampType(), content=BinaryType()
    ),
    "drive_files": _schema(
        path=TEXT, modified_at=TimestampType(), content=BinaryType()
    ),
}

# Tables that arrive as one extract per ``report_date``.
EXTRACTS = ("invoice_lines", "return_lines", "order_lines")

# Tables exported in full every day. If present, ``report_date`` identifies each daily snapshot.
SNAPSHOTS = ("customer_accounts", "customer_routes", "price_entries")

# Manually maintained tables whose extra, user-added columns are preserved.
OPEN_SCHEMA_TABLES = ("sku_categories",)
