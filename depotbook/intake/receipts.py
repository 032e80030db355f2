"""Ingest goods receipts, in which a delivery reappears each time its status changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depotbook.functions.text import all_not_null
from depotbook.intake.kinds import RECEIPTS
from depotbook.intake.landing import FILE_VERSION, typed_rows
from depotbook.operators.joins import lookup
from depotbook.operators.stacking import union_tables
from depotbook.session import run_concurrently
from depotbook.sinks.reports import publish
from depotbook.sources import workbooks
from depotbook.sources.schemas import DATE, TEXT
from depotbook.sources.tables import Source, read_table
from depotbook.storage.saved_table import VersionedTable
from depotbook.storage.scratch import materialize, output_folder

_RECEIPT_SCHEMA = (
    StructType()
    .add("delivery_no", TEXT)
    .add("status", TEXT)
    .add("confirmed_date", DATE)
)


def parse_receipt_rows(scanned: DataFrame) -> DataFrame:
    """Parse the delivery number, status and confirmation date from each scanned receipt row."""
    return typed_rows(scanned, RECEIPTS.values(), _RECEIPT_SCHEMA)


def combine_goods_receipts(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Union delivery number, status and confirmation date of all files into ``combined_receipts``.

    Files that are unreadable or lack any of these columns are listed in ``receipts_quarantine``.
    """
    files = read_table(spark, source, "workbook_files")
    scanned = materialize(workbooks.scan_kind(files, RECEIPTS))
    receipts = parse_receipt_rows(scanned).select("path", "row_no", *RECEIPTS.columns)
    out = output_folder(spark, out_dir)
    writes = [
        partial(publish, receipts, out / "combined_receipts"),
        partial(
            publish, workbooks.rejected_files(scanned), out / "receipts_quarantine"
        ),
    ]
    return run_concurrently(spark, writes)[0]


def receipt_latest_status(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Upsert receipt files into ``receipt_status``, one row per delivery, and return that table.

    The last row of the most recently modified file takes precedence, even if an older file is more
    complete. Processing is incremental: only new files are decoded, and only their deliveries are
    recomputed. Each is recomputed from its full stored history, so files can arrive out of order
    and are never double-counted. A newer version of a file replaces all of that file's rows, and
    deliveries with no remaining rows are deleted.
    """
    out = output_folder(spark, out_dir)
    history_table = VersionedTable(out / "receipt_sightings", key=["path"])
    status_table = VersionedTable(out / "receipt_status", key=["delivery_no"])
    file_log = VersionedTable(out / "receipt_files")

    files = read_table(spark, source, "workbook_files")
    if file_log.exists():
        watermarks = (
            file_log.read()
            .groupBy("path")
            .agg(F.max("modified_at").alias("known_as_of"))
        )
        is_new_version = F.coalesce(
            F.col("modified_at") > F.col("known_as_of"), F.lit(True)
        )
        files = (
            lookup(files, watermarks, ["path"])
            .filter(is_new_version)
            .drop("known_as_of")
        )
    scanned = materialize(workbooks.scan_kind(files, RECEIPTS))
    file_versions = workbooks.file_rows(scanned).select(*FILE_VERSION, "reason")
    incoming = parse_receipt_rows(scanned).filter(all_not_null("delivery_no"))
    incoming = incoming.select(*FILE_VERSION, "row_no", *RECEIPTS.columns)

    existing = history_table.read_or_empty(incoming.schema)
    changed_rows = union_tables(
        [incoming, lookup(existing, file_versions, ["path"], "semi")]
    )
    affected_keys = changed_rows.select("delivery_no").distinct()
    affected_rows = lookup(existing, affected_keys, ["delivery_no"], "semi")
    merged = union_tables(
        [lookup(affected_rows, file_versions, ["path"], "anti"), incoming]
    )
    # Write order matters: a retry after a partial failure must still find the superseded rows.
    status_table.upsert(_get_latest_status(merged), withdraw=affected_keys)
    history_table.upsert(incoming, withdraw=file_versions)
    file_log.append(file_versions)
    return status_table.read()


def _get_latest_status(history: DataFrame) -> DataFrame:
    status_record = F.struct("path", "status", "confirmed_date")
    return (
        history.groupBy("delivery_no")
        .agg(
            F.max_by(status_record, F.struct("modified_at", "path", "row_no")).alias(
                "latest"
            ),
            F.min("confirmed_date").alias("first_confirmed_date"),
            F.count("*").alias("sightings"),
        )
        .select("delivery_no", "latest.*", "first_confirmed_date", "sightings")
    )
