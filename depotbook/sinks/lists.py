"""Export lists as spreadsheets whose columns are determined by the data."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotbook.functions.money import zero_if_null
from depotbook.functions.text import column
from depotbook.operators.joins import lookup
from depotbook.operators.ordering import Order, with_position
from depotbook.operators.stacking import union_tables
from depotbook.sinks import sheet_markup as markup
from depotbook.sinks.workbooks import SHEET_ROWS, write_lines
from depotbook.storage.files import Location
from depotbook.storage.scratch import materialize

MAX_SHEET_COLUMNS = 16_384

_FILE_KEY = ["book", "file_no"]


def cell(
    index: Column | int, value: Column | str, cell_type: Column | str = "text"
) -> Column:
    """Build a ``cells`` struct from a zero-based column index and the scanned value and type."""
    cell_struct = F.struct(F.lit(index), column(value), F.lit(cell_type))
    return cell_struct.cast("struct<index: int, value: string, type: string>")


def text_cells(values: Sequence[Column | str]) -> Column:
    """Build a row's ``cells`` array with ``values`` as text, starting at the first column."""
    return F.array(*(cell(index, value) for index, value in enumerate(values))).alias(
        "cells"
    )


def export_lists(
    workbooks: DataFrame,
    rows: DataFrame,
    order: Order,
    out: Location,
    sheet_rows: int = SHEET_ROWS,
    sheet_columns: int = MAX_SHEET_COLUMNS,
) -> DataFrame:
    """Write each workbook with its headers in row 1, followed by its data rows.

    A list that exceeds the sheet's row or column limit overflows into ``<book>_000001.xlsx`` and
    so on, each with its own headers. Stale overflow files from earlier runs are overwritten with
    files that have no data rows. Each file is written atomically.

    Args:
        workbooks: A small DataFrame with ``book`` (the path relative to ``out``, without the file
            extension) and a ``headers`` array.
        rows: A DataFrame with ``book``, a ``cells`` array in column order, and the sort columns
            used by ``order``.

    Returns:
        A DataFrame with the ``book``, ``path`` and ``row_count`` of each file.
    """
    rows_per_file = sheet_rows - 1
    file_no = F.col("file_no")
    band_count = F.greatest(F.ceil(F.array_size("headers") / sheet_columns), F.lit(1))
    workbooks = materialize(
        workbooks.select("book", "headers", band_count.alias("bands"))
    )
    band_index = F.explode(F.sequence(F.lit(0), F.col("bands") - 1))
    data_rows = (
        lookup(
            with_position(rows, order, ["book"]),
            workbooks.drop("headers"),
            ["book"],
            "inner",
        )
        .withColumn("band", band_index)
        .withColumn(
            "file_no", F.expr(f"(position - 1) DIV {rows_per_file} * bands + band")
        )
        .withColumn("sheet_row", (F.col("position") - 1) % rows_per_file + 2)
        .select(*_FILE_KEY, "band", "sheet_row", "cells")
    )
    target_files = union_tables(
        [
            data_rows.groupBy(_FILE_KEY).count(),
            _first_and_existing_files(workbooks, out),
        ]
    )
    row_counts = target_files.groupBy(_FILE_KEY).agg(
        zero_if_null(F.sum("count")).alias("row_count")
    )
    files = materialize(
        lookup(row_counts, workbooks, ["book"]).withColumn(
            "band", file_no % F.col("bands")
        )
    )

    header_cells = F.transform(
        "headers", lambda header, index: cell(index, header, "header")
    )
    sheet_parts = [
        {"sheet_row": F.lit(0), "xml": F.lit(markup.PLAIN_OPENING)},
        {"sheet_row": F.lit(1), "cells": header_cells},
        {"sheet_row": F.lit(sheet_rows + 1), "xml": F.lit(markup.SHEET_CLOSING)},
    ]
    lines = union_tables(
        [data_rows, *(files.withColumns(part).drop("headers") for part in sheet_parts)]
    )
    sorted_lines = lines.repartition(*_FILE_KEY).sortWithinPartitions(
        *_FILE_KEY, "sheet_row"
    )
    suffix = F.when(file_no > 0, F.format_string("_%06d", file_no)).otherwise("")
    path = markup.joined(F.col("book"), suffix, ".xlsx").alias("path")
    write_lines(
        sorted_lines.select(
            path, F.coalesce("xml", _row_xml(sheet_columns)).alias("xml")
        ),
        out,
    )
    return files.select("book", path, "row_count")


def _row_xml(sheet_columns: int) -> Column:
    """Render a row as XML, including only the cells in its file's column range (``band``)."""
    row_no = F.col("sheet_row").cast("string")

    def render_cell(cell_struct: Column) -> Column:
        index = (cell_struct["index"] - F.col("band") * sheet_columns).cast("int")
        xml = markup.typed_cell(
            index, row_no, cell_struct["value"], cell_struct["type"]
        )
        return F.when(index.between(0, sheet_columns - 1), xml)

    return markup.sheet_row(row_no, [F.transform("cells", render_cell)])


def _first_and_existing_files(workbooks: DataFrame, out: Location) -> DataFrame:
    files = []
    for (book,) in workbooks.select("book").collect():
        folder, name = posixpath.split(book)
        overflow_pattern = re.compile(rf"{re.escape(name)}_([0-9]{{6}})\.xlsx")
        matches = filter(None, map(overflow_pattern.fullmatch, (out / folder).names()))
        files += [
            {"book": book, "file_no": n}
            for n in (0, *(int(match[1]) for match in matches))
        ]
    schema = pa.schema({"book": pa.string(), "file_no": pa.int64()})
    return out.spark.createDataFrame(pa.Table.from_pylist(files, schema))
