"""Merge daily extracts into the current invoices and order status history tables.

Both jobs upsert the given extracts into the table stored in ``out_dir``, rewriting only the
documents present in those extracts. Merges are idempotent and extracts can arrive out of order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotbook.functions.text import all_not_null
from depotbook.operators.joins import lookup
from depotbook.sources.tables import Source, open_tables
from depotbook.storage.saved_table import VersionedTable
from depotbook.storage.scratch import output_folder

# Lines without an invoice number cannot be resent, so they are keyed as one document per extract.
_INVOICE_KEY = ["invoice_no", "unnumbered_in"]


def invoice_extract_merge(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Upsert invoice extracts into ``current_invoices`` and return that table.

    Each invoice keeps only the lines from the latest extract containing it, so products removed
    from an amended invoice are dropped. ``first_report_date`` is when the invoice first appeared.
    """
    extracts = open_tables(spark, source).between(first, last)["invoice_lines"]
    table = VersionedTable(
        output_folder(spark, out_dir) / "current_invoices", key=_INVOICE_KEY
    )
    lines = extracts.withColumns(
        {
            "first_report_date": F.col("report_date"),
            "unnumbered_in": F.when(F.col("invoice_no").isNull(), F.col("report_date")),
            "arriving": F.lit(1),
        }
    )
    if table.exists():
        incoming_keys = lines.select(_INVOICE_KEY).distinct()
        existing = lookup(
            table.read(), incoming_keys, _INVOICE_KEY, "semi", nulls_match=True
        )
        lines = lines.unionByName(existing.withColumn("arriving", F.lit(0)))
    table.upsert(_get_latest_invoice_lines(lines))
    return table.read().select(
        "row_id",
        "report_date",
        "first_report_date",
        "invoice_no",
        "txn_date",
        "customer_code",
        "sku",
        "item_type",
        "quantity",
        "amount",
    )


def _get_latest_invoice_lines(lines: DataFrame) -> DataFrame:
    """Return each invoice's lines from its latest extract, preferring incoming rows on a tie."""
    recency = F.unix_date("report_date") * 2 + F.col("arriving")
    invoices = lines.groupBy(_INVOICE_KEY).agg(
        F.max(recency).alias("recency"),
        F.min("first_report_date").alias("first_report_date"),
    )
    join_keys = {**{name: name for name in _INVOICE_KEY}, "recency": recency}
    latest = lookup(
        lines.drop("first_report_date"), invoices, join_keys, "inner", nulls_match=True
    )
    return latest.drop("arriving")


def order_status_history(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Upsert order extracts into ``order_status_history`` (SCD Type 2) and return its periods.

    An order's status in an extract comes from its last line. A period runs from the first extract
    with a status (inclusive) to the first extract with a different one (exclusive). Stored periods
    also keep their ``extract_dates`` so that a late-arriving extract can split a period.
    """
    extracts = open_tables(spark, source).between(first, last)["order_lines"]
    table = VersionedTable(
        output_folder(spark, out_dir) / "order_status_history", key=["order_no"]
    )
    snapshots = (
        extracts.filter(all_not_null("order_no"))
        .groupBy("order_no", "report_date")
        .agg(F.max_by("status", "row_id").alias("status"))
    )
    if table.exists():
        existing_periods = lookup(table.read(), snapshots, ["order_no"], "semi")
        report_date = F.explode("extract_dates").alias("report_date")
        existing_snapshots = existing_periods.select("order_no", report_date, "status")
        retained = lookup(
            existing_snapshots, snapshots, ["order_no", "report_date"], "anti"
        )
        snapshots = snapshots.unionByName(retained)
    table.upsert(_build_status_periods(snapshots))
    return table.read().drop("extract_dates")


def _build_status_periods(snapshots: DataFrame) -> DataFrame:
    """Collapse runs of the same status into periods. Expects one row per order and extract date."""
    date_window = Window.partitionBy("order_no").orderBy("report_date")
    period_window = Window.partitionBy("order_no").orderBy("valid_from")
    status_changed = ~F.col("status").eqNullSafe(F.lag("status").over(date_window))
    return (
        snapshots.withColumn("changes", status_changed)
        .withColumn("period", F.count_if("changes").over(date_window))
        .groupBy("order_no", "period", "status")
        .agg(F.sort_array(F.collect_list("report_date")).alias("extract_dates"))
        .withColumn("valid_from", F.col("extract_dates")[0])
        .withColumn("valid_to", F.lead("valid_from").over(period_window))
        .select(
            "order_no",
            "valid_from",
            "valid_to",
            "status",
            F.col("valid_to").isNull().alias("is_current"),
            F.array_size("extract_dates").cast("long").alias("extracts"),
            "extract_dates",
        )
    )
