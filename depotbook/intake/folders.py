"""Consolidation of the spreadsheets in a filesystem folder into one workbook per month and kind."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotbook.functions.money import total
from depotbook.intake.consolidation import header_at
from depotbook.intake.kinds import CLAIMS, RECEIPTS, WRONG_LOG
from depotbook.intake.receipts import parse_receipt_rows
from depotbook.operators.joins import lookup
from depotbook.operators.stacking import union_tables
from depotbook.sinks.lists import cell, export_lists
from depotbook.sinks.reports import publish
from depotbook.sinks.workbooks import SHEET_ROWS, workbook_folder
from depotbook.sources import workbooks
from depotbook.sources.tables import InputError
from depotbook.storage.files import Location, escape_glob
from depotbook.storage.scratch import materialize

_SHEET_KINDS = (WRONG_LOG, RECEIPTS, CLAIMS)
_LINEAGE_COLUMNS = ["book", "path", "row_no"]


def consolidate_folder(
    spark: SparkSession,
    drive: str,
    out_dir: str | None = None,
    *,
    files: Sequence[str] | None = None,
    sheet_rows: int = SHEET_ROWS,
) -> DataFrame:
    """Consolidate wrong-line logs, goods receipts and claims into one workbook per month and kind.

    A file's month comes from the first two folders in its path, and its kind from its parent
    folder: ``wrong_log``, ``receipts`` or ``claims``. ``files`` restricts the job to the given
    paths under ``drive``. Rows are ordered by path and row number. Columns are aligned by header in
    order of first appearance, except for receipts, which have a fixed three-column schema.

    Workbooks are written to ``<month>/<kind> combined``, which is not an input kind, so ``out_dir``
    can safely be the input folder. Files that are unreadable or missing a header are listed in
    ``rejected_files``. Returns one summary row per month and kind.
    """
    root = Location(spark, drive)
    out = workbook_folder(spark, out_dir)
    for path in files or [""]:
        if not (root / path).exists():
            raise InputError(f"{(root / path).path} does not exist")
    input_files = workbooks.read_files(
        root, [escape_glob(path) for path in files or [""]]
    )
    input_files = input_files.filter(
        F.col("kind").isin([kind.name for kind in _SHEET_KINDS])
    )
    month = F.substring_index(workbooks.parent_folder(), "/", 2)
    name = F.when(F.col("kind") == RECEIPTS.name, "GRN_COMBINED").otherwise("COMBINED")
    book = F.concat_ws(
        "/", F.nullif(month, F.lit("")), F.concat("kind", F.lit(" combined")), name
    )
    scanned = materialize(
        workbooks.scan_sheets(input_files, _SHEET_KINDS).withColumn("book", book)
    )
    publish(workbooks.rejected_files(scanned), out / "rejected_files")

    is_receipt = F.col("kind") == RECEIPTS.name
    headers, aligned_rows = _align_by_header(scanned.filter(~is_receipt))
    rows = union_tables(
        [aligned_rows, _extract_receipt_cells(scanned.filter(is_receipt))]
    )
    default_headers = F.when(
        is_receipt, F.lit(list(RECEIPTS.columns.values()))
    ).otherwise(F.array())
    books = (
        workbooks.file_rows(scanned)
        .groupBy("book", month.alias("month_folder"), "kind")
        .agg(F.count("*").alias("files"), F.count("reason").alias("rejected"))
    )
    books = lookup(books, headers, ["book"]).withColumn(
        "headers", F.coalesce("headers", default_headers)
    )
    export_lists(books, rows, ["path", "row_no"], out, sheet_rows)

    counts = rows.groupBy("book").agg(
        F.count("*").alias("row_count"),
        total(F.array_size("cells")).alias("filled_cells"),
    )
    return (
        lookup(books, counts, ["book"])
        .fillna(0)
        .select(
            "month_folder",
            "kind",
            F.concat(name, F.lit(".xlsx")).alias("file_name"),
            "files",
            "rejected",
            F.sort_array("headers").alias("headers"),
            "row_count",
            "filled_cells",
        )
    )


def _extract_receipt_cells(scanned: DataFrame) -> DataFrame:
    cells = F.array(
        cell(0, "delivery_no"), cell(1, "status"), cell(2, "confirmed_date", "date")
    )
    return parse_receipt_rows(scanned).select(*_LINEAGE_COLUMNS, _filled(cells))


def _align_by_header(scanned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each workbook's merged ``headers`` and the data rows with ``cells`` aligned to them."""
    # A column exists in a file if it has a header (read from row 0) or at least one value.
    source_rows = scanned.filter((F.col("row_no") == 0) | F.col("is_data"))
    values = F.when(F.col("is_data"), F.col("cells")).otherwise(F.col("headers"))
    names = F.transform(
        values, lambda value, index: F.when(value.isNotNull(), header_at(index))
    )
    file_cols = source_rows.select(
        "book", "path", F.posexplode(names).alias("own_index", "header")
    )
    file_cols = materialize(file_cols.filter(F.col("header").isNotNull()).distinct())
    first_seen = file_cols.groupBy("book", "header").agg(
        F.min(F.struct("path", "own_index")).alias("first")
    )
    index = F.row_number().over(Window.partitionBy("book").orderBy("first")) - 1
    merged_cols = first_seen.withColumn("index", index)
    ordered_headers = F.sort_array(F.collect_list(F.struct("index", "header")))[
        "header"
    ]
    index_map = F.map_from_entries(
        F.collect_list(F.struct("own_index", "index"))
    ).alias("moves")
    file_mappings = (
        lookup(file_cols, merged_cols, ["book", "header"])
        .groupBy("path")
        .agg(index_map)
    )

    def remap_cell(value: Column, src_index: Column) -> Column:
        return cell(
            F.try_element_at("moves", src_index), value, F.get("cell_types", src_index)
        )

    rows = lookup(workbooks.data_rows(scanned), file_mappings, ["path"])
    cells = F.sort_array(F.transform("cells", remap_cell))
    headers = merged_cols.groupBy("book").agg(ordered_headers.alias("headers"))
    return headers, rows.select(*_LINEAGE_COLUMNS, _filled(cells))


def _filled(cells: Column) -> Column:
    return F.filter(cells, lambda entry: entry["value"].isNotNull()).alias("cells")
