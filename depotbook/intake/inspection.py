"""Queries for inspecting spreadsheets with an unknown layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.text import or_empty
from depotbook.intake.kinds import SHEET_KINDS
from depotbook.operators.joins import lookup
from depotbook.operators.picking import top_per_key
from depotbook.operators.stacking import union_tables
from depotbook.sinks.reports import publish
from depotbook.sources import workbooks
from depotbook.sources.tables import Source, read_table
from depotbook.storage.scratch import materialize, output_folder

_PREVIEW_GROWTH_FACTOR = 4


def workbook_cell_scan(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Return every non-null cell in every file, with its position and type.

    Unreadable files are skipped and listed in ``unreadable_workbooks``.
    """
    scanned = materialize(
        workbooks.scan_sheets(read_table(spark, source, "workbook_files"))
    )
    out = output_folder(spark, out_dir)
    publish(workbooks.rejected_files(scanned), out / "unreadable_workbooks")
    return (
        scanned.select("*", F.posexplode("cells").alias("index", "value"))
        .filter(F.col("value").isNotNull())
        .select(
            "path",
            "row_no",
            (F.col("index") + 1).alias("column_no"),
            F.get("cell_types", "index").alias("cell_type"),
            "value",
        )
    )


def workbook_preview(
    spark: SparkSession, source: Source, *, rows: int = 5
) -> DataFrame:
    """Return the first data rows for each kind of file, ordered by path and row number.

    Files are decoded in path order, in exponentially growing batches, until each kind has enough
    rows or runs out of files. Headers are not validated.
    """
    files = read_table(spark, source, "workbook_files")
    pending = files.select("kind", "path")
    scans = []
    batch_size = _PREVIEW_GROWTH_FACTOR
    while not scans or not pending.isEmpty():
        batch = materialize(
            top_per_key(pending, ["kind"], ["path"], batch_size).select("path")
        )
        # The range filter lets the scan skip reading the content of most other files.
        min_path, max_path = batch.agg(F.min("path"), F.max("path")).first()
        candidates = files.filter(F.col("path").between(min_path, max_path))
        scanned = workbooks.scan_sheets(
            lookup(candidates, batch, ["path"], "semi"), SHEET_KINDS
        )
        scans.append(materialize(scanned.filter("is_data")))
        complete_kinds = (
            union_tables(scans).groupBy("kind").count().filter(F.col("count") >= rows)
        )
        pending = lookup(
            lookup(pending, batch, ["path"], "anti"), complete_kinds, ["kind"], "anti"
        )
        batch_size *= _PREVIEW_GROWTH_FACTOR
    preview = top_per_key(union_tables(scans), ["kind"], ["path", "row_no"], rows)
    cells = F.transform("cells", or_empty).alias("cells")
    return preview.select("kind", "position", "path", "row_no", cells)
