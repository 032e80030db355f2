"""Streaming jobs that enrich invoice lines, deduplicate them, or match them to orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.dates import is_in_dates
from depotbook.functions.text import all_not_null
from depotbook.operators.joins import lookup
from depotbook.operators.stacking import union_tables, union_with_label
from depotbook.plans import sales
from depotbook.plans.documents import goods_lines
from depotbook.plans.layouts import SERVED_INVOICES
from depotbook.rules import DEFAULT_RULES, INVOICED, Rules
from depotbook.sources.tables import Source, open_tables
from depotbook.storage.saved_table import VersionedTable
from depotbook.storage.scratch import materialized, output_folder
from depotbook.streaming.runner import (
    CATCH_UP,
    Pace,
    read_stream,
    run_batches,
    run_stream,
)


def stream_served_invoices(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Append incoming invoice lines to ``live_served_invoices``, partitioned by report date.

    Reuses the batch report's plan with a streaming invoice source. The query is stateless, and
    Spark's file sink writes each input row exactly once.
    """
    tables = open_tables(spark, source, *sales.lookup_inputs(rules))
    streaming_tables = tables.replacing(
        invoice_lines=read_stream(tables, "invoice_lines", pace)
    )
    report = SERVED_INVOICES.shown(sales.served_invoices(streaming_tables, rules))
    out = output_folder(spark, out_dir)
    name = "live_served_invoices"
    writer = report.hint("rebalance", "report_date").writeStream.partitionBy(
        "report_date"
    )
    run_stream(
        writer.format("parquet").option("path", (out / name).path), out, name, pace
    )
    return (
        spark.read.schema(report.schema)
        .parquet((out / name).path)
        .select(report.columns)
    )


def stream_invoice_dedupe(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Deduplicate invoice lines into ``distinct_invoice_lines``, with no limit on late arrivals.

    Lines are duplicates if they differ only in ``row_id`` and ``report_date``. Each batch is
    checked against the output table, since a state store would hold a second copy of every line.
    Duplicates share a date and invoice number, so a batch reads only the affected date partitions
    and is compared only with lines of the same invoices.
    """
    lines = read_stream(open_tables(spark, source), "invoice_lines", pace)
    lines = lines.drop("row_id", "report_date")
    out = output_folder(spark, out_dir)
    name = "distinct_invoice_lines"
    target = VersionedTable(out / name, partition_by=["txn_date"])

    def deduplicate_batch(batch: DataFrame, batch_id: int) -> None:
        if not target.exists():
            target.append(batch.distinct())
            return
        with materialized(
            batch.select("invoice_no", "txn_date").distinct()
        ) as invoice_keys:
            seen = _read_matching_lines(target.read(), invoice_keys)
            target.append(
                lookup(batch.distinct(), seen, batch.columns, "anti", nulls_match=True)
            )

    run_batches(lines, deduplicate_batch, out, name, pace)
    return target.read_or_empty(lines.schema)


def stream_order_invoice_match(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
    within_days: int = 7,
) -> DataFrame:
    """Match invoiced order lines to invoice lines dated up to ``within_days`` days later.

    Either side may arrive first. An unmatched order line is written to ``order_invoice_matches``
    with null invoice columns, and that row is replaced when a match arrives. Each batch reads only
    the date partitions that could contain a match.
    """
    tables = open_tables(spark, source)
    keys = ["order_no", "sku", "txn_date"]
    orders = read_stream(tables, "order_lines", pace).filter(
        F.col("status") == INVOICED
    )
    invoices = goods_lines(read_stream(tables, "invoice_lines", pace))
    sides = {
        "order": orders.select("row_id", *keys),
        "invoice": invoices.select("row_id", *keys, "invoice_no"),
    }
    lines = union_with_label(sides, "side").filter(all_not_null(*keys))

    out = output_folder(spark, out_dir)
    name = "order_invoice_matches"
    matches = VersionedTable(out / name, key=["order_row_id", "invoice_row_id"])
    history = VersionedTable(out / "matchable_lines", partition_by=["side", "txn_date"])

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        if history.has_batch(batch_id):
            return
        if history.exists():
            with materialized(
                _candidate_join_keys(batch, within_days)
            ) as candidate_keys:
                upsert_matches(
                    batch, _read_matching_lines(history.read(), candidate_keys)
                )
        else:
            upsert_matches(batch, history.read_or_empty(batch.schema))
        # Append last so that a replay of this batch sees the same history.
        history.append(batch, batch_id)

    def upsert_matches(batch: DataFrame, candidates: DataFrame) -> None:
        new_order_matches = _join_orders_to_invoices(
            _select_orders(batch), union_tables([candidates, batch]), within_days
        )
        late_matches = _join_orders_to_invoices(
            _select_orders(candidates), batch, within_days
        ).withColumn("late", F.lit(True))
        with materialized(union_tables([new_order_matches, late_matches])) as pairs:
            matched_order_ids = pairs.select("order_row_id").distinct()
            unmatched = lookup(
                _select_orders(batch), matched_order_ids, ["order_row_id"], "anti"
            )
            stale_rows = pairs.filter("late").withColumn("invoice_row_id", F.lit(None))
            matches.upsert(
                union_tables([pairs.drop("late"), unmatched]), withdraw=stale_rows
            )

    run_batches(lines, match_batch, out, name, pace)
    return matches.read_or_empty(
        _join_orders_to_invoices(_select_orders(lines), lines, within_days).schema
    )


def _select_orders(lines: DataFrame) -> DataFrame:
    orders = lines.filter(F.col("side") == "order").select(
        "row_id", "order_no", "sku", "txn_date"
    )
    return orders.withColumnsRenamed(
        {"row_id": "order_row_id", "txn_date": "order_date"}
    )


def _join_orders_to_invoices(
    orders: DataFrame, lines: DataFrame, max_days: int
) -> DataFrame:
    """Join each order line to its invoice lines in ``lines`` dated up to ``max_days`` days later.

    The invoice date is part of the join key, so no rows need filtering out afterwards. An inner
    join lets Spark split a skewed order's partition on either side.
    """
    exploded = orders.withColumn("days_to_invoice", _explode_day_offsets(max_days))
    invoice_date = F.date_add("order_date", "days_to_invoice")
    join_keys = {"order_no": "order_no", "sku": "sku", "txn_date": invoice_date}
    return lookup(
        exploded, lines.filter(F.col("side") == "invoice"), join_keys, "inner"
    ).select(
        "order_row_id",
        F.col("row_id").alias("invoice_row_id"),
        "order_no",
        "sku",
        "order_date",
        "invoice_no",
        "days_to_invoice",
    )


def _candidate_join_keys(batch: DataFrame, max_days: int) -> DataFrame:
    """Return every (order number, side, date) key that could match a line in the batch."""
    is_order = F.col("side") == "order"
    batch_keys = batch.select("order_no", "side", "txn_date").distinct()
    exploded = batch_keys.withColumn("apart", _explode_day_offsets(max_days))
    return exploded.select(
        "order_no",
        F.when(is_order, "invoice").otherwise("order").alias("side"),
        F.date_add(
            "txn_date", F.when(is_order, 1).otherwise(-1) * exploded.apart
        ).alias("txn_date"),
    )


def _explode_day_offsets(max_days: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(max_days)))


def _read_matching_lines(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the stored lines that match ``keys``, pruning partitions to the keys' dates."""
    dates = {day for (day,) in keys.select("txn_date").distinct().collect()}
    date_filter = is_in_dates("txn_date", dates - {None}) | (
        F.col("txn_date").isNull() & (None in dates)
    )
    return lookup(
        lines.filter(date_filter), keys, keys.columns, "semi", nulls_match=True
    )
