"""Streaming aggregations that handle late-arriving lines and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotbook.functions.dates import month_index, trunc_to_week
from depotbook.functions.money import cast_decimals_to_double, total
from depotbook.functions.text import all_not_null
from depotbook.operators.joins import flag_matches, lookup
from depotbook.operators.stacking import union_tables, union_with_label
from depotbook.plans.documents import goods_lines
from depotbook.plans.sellout import stock_movements
from depotbook.plans.wrong_lines import WRONG_INVOICES
from depotbook.sources.tables import Source, open_tables
from depotbook.storage.saved_table import VersionedTable
from depotbook.storage.scratch import materialized, output_folder
from depotbook.streaming.runner import (
    CATCH_UP,
    Pace,
    read_stream,
    run_batches,
    run_aggregation,
)

# Stored sums use a fixed type because repeated aggregation would widen the decimal precision.
_SUM_TYPE = "decimal(28, 4)"
_REP_MONTH_KEY = ["report_month", "employee_id"]
_LISTED_KEY = ["report_month", "line_key"]
_BUCKETS_PER_MONTH = 32


def stream_weekly_sellout(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain sold, returned and net quantities per week, SKU and unit in ``weekly_sellout``.

    A late line updates the week of its transaction date. Each batch upserts only changed totals.
    """
    tables = open_tables(spark, source)
    streams = (
        read_stream(tables, name, pace) for name in ("invoice_lines", "return_lines")
    )
    totals = cast_decimals_to_double(
        stock_movements(*streams)
        .filter(all_not_null("txn_date"))
        .groupBy(trunc_to_week("txn_date").alias("week_start"), "sku", "uom")
        .agg(
            total("quantity", ~F.col("is_return")).alias("sold"),
            (-total("quantity", F.col("is_return"))).alias("returned"),
            total("quantity").alias("net"),
            F.count("*").alias("lines"),
        )
    )
    out = output_folder(spark, out_dir)
    name = "weekly_sellout"
    target = VersionedTable(out / name, key=["week_start", "sku", "uom"])
    run_aggregation(
        totals, lambda updates, batch_id: target.upsert(updates), out, name, pace
    )
    return target.read_or_empty(totals.schema)


def stream_wrong_line_corrections(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain each rep's monthly sales and wrong-line exclusions in ``corrected_sales``.

    A wrong-line key may arrive before or after its lines. New lines are classified against all
    known keys, and a new key reclassifies matching historical lines from kept to removed. Lines and
    keys are bucketed by month and key hash, so a batch reads historical lines only from the buckets
    of its own keys.
    """
    tables = open_tables(spark, source)
    lines = goods_lines(read_stream(tables, "invoice_lines", pace))
    lines = lines.withColumns(WRONG_INVOICES.line_keys())
    streams_by_kind = {
        "line": lines.select(*_LISTED_KEY, "employee_id", "amount"),
        "key": WRONG_INVOICES.entries(read_stream(tables, "wrong_lines", pace)),
    }
    hash_bucket = F.pmod(F.hash("line_key"), F.lit(_BUCKETS_PER_MONTH))
    bucket = month_index("report_month") * _BUCKETS_PER_MONTH + hash_bucket
    events = union_with_label(streams_by_kind, "kind").withColumn("bucket", bucket)

    out = output_folder(spark, out_dir)
    name = "corrected_sales"
    totals = VersionedTable(out / name)
    history = VersionedTable(out / "correctable_lines", partition_by=["kind", "bucket"])

    def update_totals(batch: DataFrame, batch_id: int) -> None:
        if not totals.has_batch(batch_id):
            with materialized(
                batch.select("kind", "bucket", *_LISTED_KEY).distinct()
            ) as keys:
                deltas = _changes(
                    batch,
                    _filter_relevant_history(history.read_or_empty(batch.schema), keys),
                )
                current_totals = totals.read_or_empty(deltas.schema)
                totals.replace(
                    _sum_by_rep_month(union_tables([current_totals, deltas])), batch_id
                )
        # Append last so that a replay of this batch sees the same history.
        if not history.has_batch(batch_id):
            history.append(batch, batch_id)

    run_batches(events, update_totals, out, name, pace)
    return cast_decimals_to_double(
        totals.read_or_empty(_changes(events, events).schema)
    )


def _filter_relevant_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Return historical keys in the batch's buckets and historical lines matching its keys."""
    is_key = F.col("kind") == "key"
    bucket = F.col("bucket")
    buckets = batch.select(is_key.alias("of_key"), bucket).distinct().collect()
    keys = history.filter(is_key & bucket.isin([row.bucket for row in buckets]))
    lines = history.filter(
        ~is_key & bucket.isin([row.bucket for row in buckets if row.of_key])
    )
    return union_tables(
        [keys, lookup(lines, batch.filter(is_key), _LISTED_KEY, "semi")]
    )


def _changes(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the signed per-line deltas that a batch of lines and keys applies to rep totals."""
    is_key = F.col("kind") == "key"
    keys, old_keys = (df.filter(is_key).select(_LISTED_KEY) for df in (batch, history))
    new_keys = lookup(keys.distinct(), old_keys.distinct(), _LISTED_KEY, "anti")
    new_lines = flag_matches(
        batch.filter(~is_key), union_tables([old_keys, keys]), _LISTED_KEY, "listed"
    )
    reclassified_lines = lookup(history.filter(~is_key), new_keys, _LISTED_KEY, "semi")
    listed_flag = F.col("listed").cast("int")
    deltas = [
        new_lines.withColumns({"kept": 1 - listed_flag, "removed": listed_flag}),
        reclassified_lines.withColumns({"kept": F.lit(-1), "removed": F.lit(1)}),
    ]
    measures = (
        measure
        for status in ("kept", "removed")
        for measure in (
            F.col(status).cast("long").alias(f"{status}_lines"),
            (F.col(status) * F.col("amount")).cast(_SUM_TYPE).alias(f"{status}_amount"),
        )
    )
    return union_tables(deltas).select(*_REP_MONTH_KEY, *measures)


def _sum_by_rep_month(df: DataFrame) -> DataFrame:
    measures = df.drop(*_REP_MONTH_KEY).schema
    sums = (
        total(field.name).cast(field.dataType).alias(field.name) for field in measures
    )
    return df.groupBy(_REP_MONTH_KEY).agg(*sums)


def stream_buying_spells(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
    max_gap_days: int = 14,
) -> DataFrame:
    """Sessionize each customer's purchases into ``buying_spells``.

    A session ends when more than ``max_gap_days`` days pass between purchases. A late line may
    extend a session or merge two, so each batch recomputes its customers' sessions from their
    stored sessions and the batch's daily totals.
    """
    lines = read_stream(open_tables(spark, source), "invoice_lines", pace)
    lines = goods_lines(lines, "customer_code", "txn_date")
    lines = lines.select("customer_code", "txn_date", "amount")
    out = output_folder(spark, out_dir)
    name = "buying_spells"
    target = VersionedTable(out / name, key=["customer_code"])

    def upsert_sessions(batch: DataFrame, batch_id: int) -> None:
        if target.has_batch(batch_id):
            return
        sessions = _daily_sessions(batch)
        if target.exists():
            customers = batch.select("customer_code").distinct()
            sessions = union_tables(
                [sessions, lookup(target.read(), customers, ["customer_code"], "semi")]
            )
        target.upsert(_merge_sessions(sessions, max_gap_days), batch_id=batch_id)

    run_batches(lines, upsert_sessions, out, name, pace)
    return target.read_or_empty(_daily_sessions(lines).schema).select(
        "customer_code",
        F.array_min("days").alias("first_date"),
        F.array_max("days").alias("last_date"),
        F.array_size("days").cast("long").alias("buying_days"),
        "lines",
        F.col("amount").cast("double"),
    )


def _daily_sessions(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy("customer_code", "txn_date")
        .agg(
            F.count("*").alias("lines"), total("amount").cast(_SUM_TYPE).alias("amount")
        )
        .select("customer_code", F.array("txn_date").alias("days"), "lines", "amount")
    )


def _merge_sessions(sessions: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge sessions that overlap or are at most ``max_gap_days`` days apart.

    A customer has at most two input sessions per calendar day.
    """
    window = Window.partitionBy("customer_code").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    days = F.sort_array(F.array_distinct(F.flatten(F.collect_list("days"))))
    return (
        sessions.withColumns({"start": F.array_min("days"), "end": F.array_max("days")})
        .withColumn("after_pause", F.datediff("start", prev_max_end) > max_gap_days)
        .withColumn("spell", F.count_if("after_pause").over(window))
        .groupBy("customer_code", "spell")
        .agg(
            days.alias("days"),
            F.sum("lines").alias("lines"),
            F.sum("amount").cast(_SUM_TYPE).alias("amount"),
        )
        .drop("spell")
    )
