"""Approximate aggregations that use fixed-size sketches to avoid shuffling every row."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.dates import trunc_to_month
from depotbook.functions.money import total
from depotbook.functions.text import to_map_column
from depotbook.plans.documents import goods_lines
from depotbook.sources.tables import Source, open_tables, read_table
from depotbook.storage.saved_table import VersionedTable
from depotbook.storage.scratch import output_folder

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Tracking this many items keeps the count error below 0.04% of the total line count.
_MAX_ITEMS_TRACKED = 10_000


def approx_buying_accounts(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Estimate distinct buying customers per month and rep, per month, per rep and overall.

    HyperLogLog sketches per day and rep are stored in ``buyer_sketches`` and merged at each
    aggregation level, so a customer is counted once across days and reps.
    Sketches for extract dates ``first`` through ``last`` are upserted by ``report_date``,
    and the result covers all stored sketches.
    """
    invoices = open_tables(spark, source).between(first, last)["invoice_lines"]
    sketch_table = VersionedTable(
        output_folder(spark, out_dir) / "buyer_sketches", key=["report_date"]
    )
    # Hash the code first because the sketch ignores empty strings.
    buyer_sketch = F.hll_sketch_agg(F.xxhash64("customer_code"), _HLL_LG_CONFIG_K)
    sketch_table.upsert(
        goods_lines(invoices, "txn_date", "employee_id", "customer_code")
        .groupBy("report_date", "txn_date", "employee_id")
        .agg(F.count("*").alias("lines"), buyer_sketch.alias("buyers"))
    )
    merge_aggs = [
        F.sum("lines").alias("lines"),
        F.hll_union_agg("buyers").alias("buyers"),
    ]
    return (
        sketch_table.read()
        .groupBy(trunc_to_month("txn_date").alias("month"), "employee_id")
        .agg(*merge_aggs)
        .cube("month", "employee_id")
        .agg(*merge_aggs)
        .select(
            "month",
            "employee_id",
            "lines",
            F.hll_sketch_estimate("buyers").alias("customers"),
        )
    )


def approx_invoice_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the min, max and approximate p50, p90 and p99 of invoice value per month."""
    lines = goods_lines(
        read_table(spark, source, "invoice_lines"), "invoice_no", "txn_date"
    )
    quantiles = F.percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        lines.groupBy(trunc_to_month("txn_date").alias("month"), "invoice_no")
        .agg(total("amount").cast("double").alias("value"))
        .groupBy("month")
        .agg(
            F.count("*").alias("invoices"),
            F.min("value").alias("smallest"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("value").alias("largest"),
        )
    )


def approx_frequent_codes(
    spark: SparkSession, source: Source, *, share: float = 0.01
) -> DataFrame:
    """Estimate counts for the customers and products on at least ``share`` of a month's lines.

    The reporting threshold is 75% of ``share``, so that a slight underestimate does not drop
    a frequent code.
    """
    threshold = share * 0.75
    # At most 1 / threshold codes can qualify; reserve one extra slot for null.
    top_k = int(1 / threshold) + 1
    max_items_tracked = max(_MAX_ITEMS_TRACKED, 50 * top_k)
    top_k_aggs = {
        kind: F.expr(f"approx_top_k({code_col}, {top_k}, {max_items_tracked})")
        for kind, code_col in {"customer": "customer_code", "product": "sku"}.items()
    }
    return (
        goods_lines(read_table(spark, source, "invoice_lines"))
        .groupBy(trunc_to_month("report_date").alias("report_month"))
        .agg(
            to_map_column(top_k_aggs).alias("frequent"),
            F.count("*").alias("month_lines"),
        )
        .select(
            "report_month", F.explode("frequent").alias("kind", "codes"), "month_lines"
        )
        .select(
            "report_month",
            "kind",
            F.inline("codes").alias("code", "lines"),
            "month_lines",
        )
        .filter(
            F.col("code").isNotNull()
            & (F.col("lines") >= F.col("month_lines") * threshold)
        )
    )
