"""Builders for small test inputs. Each row specifies only the columns relevant to its test."""

from __future__ import annotations

import io
import os
import time
from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path
from uuid import uuid4
from xml.sax.saxutils import escape
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from depotbook import Tables
from depotbook.sources import workbooks
from depotbook.sources.schemas import DECIMAL, SCHEMAS
from depotbook.storage.files import Location
from depotbook.storage.saved_table import VersionedTable


def march(day: int) -> date:
    return date(2026, 3, day)


MONDAY = march(9)
TUESDAY = march(10)
WEDNESDAY = march(11)
MARCH, FEBRUARY = march(1), date(2026, 2, 1)

_LINE_DEFAULTS = {
    "report_date": MONDAY,
    "txn_date": MONDAY,
    "employee_id": "R1",
    "customer_code": "C1",
    "document_customer_name": "CORNER SHOP",
    "sku": "A",
    "sku_name": "Apple chips",
    "uom": "Case",
    "quantity": 1,
    "amount": 100,
}
_DEFAULTS = {
    "invoice_lines": {
        **_LINE_DEFAULTS,
        "invoice_no": "I1",
        "item_code": "A",
        "item_type": "ITEM",
    },
    "return_lines": {
        **_LINE_DEFAULTS,
        "return_no": "T1",
        "facility": "FG",
        "return_type": "VAN_UNLOAD",
    },
    "order_lines": {**_LINE_DEFAULTS, "order_no": "S1", "status": "Invoiced"},
    "wrong_lines": {"report_month": MARCH},
    "customer_accounts": {
        "customer_code": "C1",
        "customer_name": "Corner Shop",
        "party_class": "Grocery",
        "rep_id": "R1",
        "branch": "North",
        "city": "Town",
        "district": "Centre",
        "status": "Active/Approved",
        "created_date": "01/15/2024",
    },
    "customer_routes": {"customer_code": "C1", "route_code": "R1_MON_WKLY"},
    "price_entries": {
        "sku": "A",
        "sku_name": "Apple chips",
        "uom": "Case",
        "price": 100,
    },
    "sku_categories": {"sku": "A", "category": "Snacks"},
    "category_assignments": {"report_date": MONDAY},
    "lookup_rows": {
        "sheet": "field_supervisors",
        "row_no": 2,
        "cell_a": "R1",
        "cell_b": "Lead",
    },
    "week_calendar": {"week": 2},
    "workbook_files": {"modified_at": datetime(2026, 3, 9, tzinfo=UTC)},
    "drive_files": {"modified_at": datetime(2026, 3, 9, tzinfo=UTC)},
}
_DEFAULT_ROWS = {
    "customer_accounts": [{}],
    "customer_routes": [{}],
    "price_entries": [{}],
    "sku_categories": [{}],
    "lookup_rows": [{}],
    "week_calendar": [{"txn_date": day} for day in (MONDAY, TUESDAY, WEDNESDAY)],
}


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table, filling in defaults and sequential IDs where a row omits them."""
    decimal_cols = {field.name for field in SCHEMAS[name] if field.dataType == DECIMAL}
    records = []
    for row_id, row in enumerate(rows, start=1):
        assert row.keys() <= set(SCHEMAS[name].names)
        row = {"row_id": row_id, "entry_id": row_id, **_DEFAULTS[name], **row}
        decimals = {
            key: Decimal(str(row[key]))
            for key in decimal_cols
            if row.get(key) is not None
        }
        records.append(row | decimals)
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name]))


def tables(spark: SparkSession, **given: list[dict]) -> Tables:
    """Build all input tables from the given rows.

    Omitted tables default to one customer, one product, three calendar days and no lines.
    """
    dfs = {
        name: spark.createDataFrame(arrow_table(name, rows))
        for name, rows in given.items()
    }
    return Tables(spark, **_default_dataframes(spark) | dfs)


@cache
def _default_dataframes(spark: SparkSession) -> dict[str, DataFrame]:
    defaults = {
        name: arrow_table(name, _DEFAULT_ROWS.get(name, [])) for name in SCHEMAS
    }
    return {name: spark.createDataFrame(table) for name, table in defaults.items()}


def write_input_file(
    data_dir: Path, name: str, rows: list[dict] | pa.Table, days_old: int = 0
) -> None:
    """Atomically add a Parquet file to an input table, backdating its mtime by ``days_old``."""
    (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else arrow_table(name, rows)
    staging_path = data_dir / f"{name}.parquet" / ".arriving"
    pq.write_table(table, staging_path)
    os.utime(staging_path, (time.time(), time.time() - days_old * 24 * 60 * 60))
    staging_path.rename(staging_path.with_name(f"{uuid4().hex}.parquet"))


def row_multiset(rows: DataFrame | list, *columns: str) -> Counter:
    """Return rows as an unordered multiset of tuples, or of scalars if one column is given."""
    if isinstance(rows, DataFrame):
        collected = (rows.select(*columns) if columns else rows).collect()
        rows = [row[0] if len(columns) == 1 else tuple(row) for row in collected]
    return Counter(rows)


def saved(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return VersionedTable(Location(spark, out_dir) / name).read()


def files_under(directory: Path | str) -> set[Path]:
    return {path for path in Path(directory).rglob("*") if path.is_file()}


def write_files(directory: Path, files: dict[str, bytes]) -> None:
    for path, content in files.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(content)


def read_workbook_values(spark, directory):
    """Return typed cell values keyed by file path and row number."""
    parsers = {
        "text": str,
        "number": float,
        "date": date.fromisoformat,
        None: lambda _: None,
    }
    parsers["boolean"] = "TRUE".__eq__
    scanned = workbooks.scan_sheets(
        workbooks.read_files(Location(spark, directory)), no_value=()
    )
    sheets = {}
    for row in sorted(
        scanned.select("path", "row_no", "cells", "cell_types", "error").collect()
    ):
        assert row.error is None
        if row.row_no:
            values = [
                parsers[cell_type](text)
                for cell_type, text in zip(row.cell_types, row.cells)
            ]
            sheets.setdefault(row.path, {})[row.row_no] = values
    return sheets


class RawCell(str):
    """Raw XML attributes and content for a cell that a plain Python value cannot represent."""


_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_STYLES = """<numFmts>
<numFmt numFmtId="164" formatCode="mm/dd/yyyy\\ hh:mm"/>
<numFmt numFmtId="165" formatCode="0.0&quot; days&quot;;[Red]0.0"/>
<numFmt numFmtId="166" formatCode="[h]:mm"/>
</numFmts><cellXfs>
<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="166"/>
</cellXfs>"""


def workbook(*rows: list, shared: tuple[str, ...] = (), properties: str = "") -> bytes:
    """Build an .xlsx file with ``rows`` in its first tab, which is stored as ``sheet2.xml``."""

    def build_rels_xml(*targets: tuple[str, str]) -> str:
        relationships = (
            f'<Relationship Id="r{index}" Type="{_LINKS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(relationships)}</Relationships>"

    parts = {
        "_rels/.rels": build_rels_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}">{properties}<sheets>'
        '<sheet sheetId="2" r:id="r1"/><sheet sheetId="1" r:id="r0"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_rels_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": _sheet_xml([["another tab"]]),
        "xl/worksheets/sheet2.xml": _sheet_xml(rows),
        "xl/styles.xml": f'<styleSheet xmlns="{_MAIN}">{_STYLES}</styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN}">{"".join(shared)}</sst>',
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _sheet_xml(rows) -> str:
    xml = ""
    for row_no, row in enumerate(rows, start=1):
        cells = (
            f'<c r="{chr(ord("A") + index)}{row_no}" {_cell(value)}</c>'
            for index, value in enumerate(row)
            if value is not None
        )
        xml += f'<row r="{row_no}">{"".join(cells)}</row>' if row else ""
    return f'<worksheet xmlns="{_MAIN}"><sheetData>{xml}</sheetData></worksheet>'


def _cell(value: object) -> str:
    if isinstance(value, RawCell):
        return value
    if isinstance(value, str):
        return f't="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is>'
    if isinstance(value, bool):
        return f't="b"><v>{value:d}</v>'
    if isinstance(value, date):
        return f's="1"><v>{(value - date(1899, 12, 30)).days}</v>'
    return f"><v>{value!r}</v>"
