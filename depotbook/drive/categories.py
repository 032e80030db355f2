"""Category table maintenance, with spreadsheets as both input and output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.drive import layout
from depotbook.drive.importing import Imported, days_between, import_folders
from depotbook.functions.text import quoted
from depotbook.jobs.categories import WORKLIST, category_refresh
from depotbook.operators.joins import lookup
from depotbook.operators.ordering import with_position
from depotbook.operators.stacking import union_with_label
from depotbook.plans.categories import category_vocabulary
from depotbook.sinks.lists import export_lists, text_cells
from depotbook.sinks.workbooks import SHEET_ROWS, workbook_folder
from depotbook.sources import workbooks
from depotbook.sources.tables import Source
from depotbook.storage.files import Location

IMPORTED_TABLES_DIR = "tables"

_CATEGORY_WORKBOOK = f"{layout.REFERENCES}/{layout.CATEGORY.kind.name}"
_WORKLIST_WORKBOOK = f"{layout.REFERENCES}/{layout.WORKLIST.kind.name}"
_PICK_LIST_WORKBOOK = f"{layout.REFERENCES}/Categories to pick from"
_LEADING_COLUMNS = ("sku", "sku_name", "category")
_RESULT_SCHEMA = (
    "sku string, sku_name string, category string, further array<string>, action string"
)


def category_workbook_loop(
    spark: SparkSession,
    drive: Source,
    out_dir: str | None = None,
    *,
    sheet_rows: int = SHEET_ROWS,
) -> DataFrame:
    """Merge the drive's completed worklists into its category workbook, save it and read it back.

    Runs ``category_refresh`` over all importable days. Writes three workbooks to ``References`` in
    ``out_dir``: the updated ``CATEGORY`` with all columns preserved and new SKUs appended, a
    ``Worklist`` of unresolved SKUs, and the category pick list. Returns every saved row, with
    values from any extra columns in ``further``. If a manually maintained sheet fails validation,
    nothing is saved and the result is empty.
    """
    out = workbook_folder(spark, out_dir)
    imported = import_folders(
        out / IMPORTED_TABLES_DIR, drive, days_between(None, None)
    )
    if layout.REFERENCE_FOLDER in imported.stopped:
        return spark.createDataFrame([], _RESULT_SCHEMA)
    refreshed = category_refresh(spark, imported.daily, out.path)
    saved = save_category_workbooks(imported, refreshed, out, sheet_rows)
    workbook_rows = _read_category_workbook(imported, out, sheet_rows)
    # Empty rows cannot be read back from a sheet, but still count as saved.
    return lookup(
        saved.select("position", "action"), workbook_rows, ["position"]
    ).select(
        *_LEADING_COLUMNS, F.coalesce("further", F.array()).alias("further"), "action"
    )


def save_category_workbooks(
    imported: Imported,
    refreshed: DataFrame,
    out: Location,
    sheet_rows: int = SHEET_ROWS,
) -> DataFrame:
    """Export the refresh output in ``out`` and return each row's position and action."""
    spark = out.spark
    headers = imported.category_headers
    worklist_cols = layout.WORKLIST.kind.columns
    table = refreshed.select(
        "row_id", "sku", "action", text_cells(list(map(quoted, headers)))
    )
    table = with_position(table, [F.asc_nulls_last("row_id"), "sku"])
    worklist = spark.read.parquet((out / WORKLIST).path)
    vocabulary = category_vocabulary(spark, imported.daily)
    rows = {
        _CATEGORY_WORKBOOK: table.select("position", "cells"),
        _WORKLIST_WORKBOOK: worklist.select("sku", text_cells(["sku", "sku_name"])),
        _PICK_LIST_WORKBOOK: vocabulary.select("position", text_cells(["category"])),
    }
    book_headers = {
        _CATEGORY_WORKBOOK: list(headers.values()),
        _WORKLIST_WORKBOOK: [
            worklist_cols["sku"],
            "Product Description",
            worklist_cols["category"],
        ],
        _PICK_LIST_WORKBOOK: [worklist_cols["category"]],
    }
    books = {
        book: spark.range(1).withColumn("headers", F.lit(names))
        for book, names in book_headers.items()
    }
    sort_cols = ["position", "sku"]
    export_lists(
        union_with_label(books, "book"),
        union_with_label(rows, "book"),
        sort_cols,
        out,
        sheet_rows,
    )
    return table.select("position", "action")


def _read_category_workbook(
    imported: Imported, out: Location, sheet_rows: int
) -> DataFrame:
    """Read the saved category workbook, numbering rows across its part files in ``position``."""
    leading_headers = {
        name: imported.category_headers[name] for name in _LEADING_COLUMNS
    }

    def format_extra(header: Column, value: Column) -> Column:
        return F.when(
            ~header.isin(*leading_headers.values()), F.concat(header, F.lit("="), value)
        )

    files = workbooks.read_files(out, [f"{_CATEGORY_WORKBOOK}{{,_{'[0-9]' * 6}}}.xlsx"])
    file_index = F.coalesce(
        F.regexp_substr("path", F.lit("[0-9]+")).cast("long"), F.lit(0)
    )
    return workbooks.data_rows(workbooks.scan_sheets(files)).select(
        (file_index * (sheet_rows - 1) + F.col("row_no") - 1).alias("position"),
        *(
            workbooks.value_by_header(header).alias(name)
            for name, header in leading_headers.items()
        ),
        F.sort_array(
            F.array_compact(F.zip_with("headers", "cells", format_extra))
        ).alias("further"),
    )
