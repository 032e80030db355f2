"""Round-trip tests for spreadsheet exports."""

from zipfile import ZipFile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from depotbook.plans.layouts import NET_INVOICED
from depotbook.sinks.lists import cell, export_lists
from depotbook.storage.files import Location
from tests.building import (
    row_multiset,
    read_workbook_values,
)

MONDAY_EXPORTS = "2026/03.March/3.9.26/Exports"
LEDGER = f"{MONDAY_EXPORTS}/Demo Net Invoiced_March 9, 2026"


def test_export_splits_files_when_row_or_column_limit_is_exceeded(spark, out):
    headers = [f"h{index}" for index in range(760)]
    workbooks_df = spark.range(1).select(
        F.lit("wide").alias("book"), F.lit(headers).alias("headers")
    )
    column_indices = (0, 25, 26, 701, 702, 749, 750)
    cells = F.array(
        *(cell(index, F.col("id") + index, "number") for index in column_indices)
    )
    rows_df = spark.range(3).withColumns({"book": F.lit("wide"), "cells": cells})
    export_lists(
        workbooks_df,
        rows_df,
        ["id"],
        Location(spark, out),
        sheet_rows=3,
        sheet_columns=750,
    )
    sheets = [
        list(sheet.values())
        for _, sheet in sorted(read_workbook_values(spark, out).items())
    ]
    actual = [
        (h, v)
        for header_row, *data in sheets
        for row in data
        for h, v in zip(header_row, row)
        if v is not None
    ]
    assert [len(sheet) for sheet in sheets] == [3, 3, 2, 2]
    assert row_multiset(actual) == row_multiset(
        [(f"h{index}", index + n) for index in column_indices for n in range(3)]
    )
