"""Streaming ingestion of spreadsheets from the shared drive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.intake.kinds import SHEET_KINDS
from depotbook.operators.joins import lookup
from depotbook.operators.picking import top_per_key
from depotbook.session import run_concurrently
from depotbook.sources import workbooks
from depotbook.sources.tables import Source, open_tables
from depotbook.storage.saved_table import VersionedTable
from depotbook.storage.scratch import materialized, output_folder
from depotbook.streaming.runner import CATCH_UP, Pace, read_stream, run_batches


def stream_workbook_arrivals(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Validate each incoming spreadsheet once and log the outcome in ``workbook_arrivals``.

    The outcome is ``unreadable``, ``missing_header``, ``empty`` or ``loaded``. Data rows of loaded
    files are appended to ``arrived_rows``, partitioned by kind. Rejected files are written to
    ``arrival_quarantine`` with the reason. Paths already in the ingestion log are skipped.
    """
    files = read_stream(open_tables(spark, source), "workbook_files", pace)
    out = output_folder(spark, out_dir)
    name = "workbook_arrivals"
    ingest_log = VersionedTable(out / name)
    loaded_rows = VersionedTable(out / "arrived_rows", partition_by=["kind"])
    quarantine = VersionedTable(out / "arrival_quarantine")

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        new_files = (
            lookup(batch, ingest_log.read(), ["path"], "anti")
            if ingest_log.exists()
            else batch
        )
        deduplicated = top_per_key(new_files, ["path"], ["modified_at"], 1).drop(
            "position"
        )
        with materialized(workbooks.scan_sheets(deduplicated, SHEET_KINDS)) as scanned:
            write_results(scanned, batch_id)

    def write_results(scanned: DataFrame, batch_id: int) -> None:
        rows = workbooks.data_rows(scanned).select(
            "kind", "path", "row_no", "headers", "cells"
        )
        appends = [(loaded_rows, rows), (quarantine, workbooks.rejected_files(scanned))]
        pending = [
            (table, df) for table, df in appends if not table.has_batch(batch_id)
        ]
        run_concurrently(
            spark, (partial(table.append, df, batch_id) for table, df in pending)
        )
        # Write the log last so that a replay of this batch treats the same files as new.
        ingest_log.append(_summarize_outcomes(scanned))

    run_batches(files, ingest_batch, out, name, pace)
    return ingest_log.read_or_empty(
        _summarize_outcomes(workbooks.scan_sheets(files, SHEET_KINDS)).schema
    )


def _summarize_outcomes(scanned: DataFrame) -> DataFrame:
    is_readable = F.count("error") == 0
    data_row_count = F.count_if("is_data")
    outcome = (
        F.when(~is_readable, "unreadable")
        .when(F.max(F.array_size("missing_headers")) > 0, "missing_header")
        .when(data_row_count == 0, "empty")
        .otherwise("loaded")
    )
    return scanned.groupBy("path", "kind").agg(
        outcome.alias("outcome"), F.when(is_readable, data_row_count).alias("data_rows")
    )
