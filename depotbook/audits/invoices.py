"""Invoice-level audits: duplicate detection, sequence gaps and sampling for manual review."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.dates import trunc_to_month
from depotbook.functions.money import cast_decimals_to_double, total
from depotbook.functions.text import all_not_null
from depotbook.operators.joins import lookup
from depotbook.operators.ordering import with_position, with_previous
from depotbook.plans.documents import goods_lines
from depotbook.plans.wrong_lines import WRONG_INVOICES
from depotbook.sources.tables import Source, read_table, read_tables
from depotbook.storage.scratch import materialize

_INVOICE_KEY = ("invoice_no", "customer_code", "txn_date")
_CONTENT_COLUMNS = ("sku", "uom", "quantity", "amount")
_SEQUENCE_NUMBER_PATTERN = r"-\d{1,18}\z"


def _content_fingerprint() -> Column:
    """Aggregate an invoice's distinct lines into a 128-bit content fingerprint.

    Summing hashes is order-independent and allows partial aggregation across partitions.
    """
    hash_inputs = [
        expr
        for name in _CONTENT_COLUMNS
        for expr in (F.col(name).isNull(), F.col(name))
    ]
    hashes = (
        F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(20, 0)") for seed in (1, 2)
    )
    return F.array(*map(F.sum, hashes))


def duplicate_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate invoices with the same customer, date and distinct lines.

    The smallest invoice number in each group is treated as the original. ``logged`` indicates
    whether any line of the duplicate is already in ``wrong_lines``.
    """
    invoices, wrong_lines = read_tables(spark, source, "invoice_lines", "wrong_lines")
    invoice_summaries = materialize(
        WRONG_INVOICES.flagged(goods_lines(invoices, *_INVOICE_KEY), wrong_lines)
        .groupBy(*_INVOICE_KEY, *_CONTENT_COLUMNS)
        .agg(F.bool_or("listed").alias("listed"))
        .groupBy(*_INVOICE_KEY)
        .agg(
            _content_fingerprint().alias("fingerprint"),
            F.count("*").alias("line_count"),
            total("amount").alias("amount"),
            F.bool_or("listed").alias("logged"),
        )
    )
    dedup_keys = ["customer_code", "txn_date", "fingerprint"]
    originals = (
        invoice_summaries.groupBy(dedup_keys)
        .agg(F.min("invoice_no").alias("original_no"), F.count("*").alias("twins"))
        .filter(F.col("twins") > 1)
    )
    return cast_decimals_to_double(
        lookup(invoice_summaries, originals, dedup_keys, "inner")
        .filter(F.col("invoice_no") != F.col("original_no"))
        .select(*_INVOICE_KEY, "original_no", "line_count", "amount", "logged")
    )


def invoice_number_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find sequence gaps in each invoice series, with the invoice dates before and after each gap.

    Gaps suggest voided or lost invoices.
    """
    numeric_suffix = F.substring_index("invoice_no", "-", -1)
    series = F.left("invoice_no", F.length("invoice_no") - F.length(numeric_suffix) - 1)
    invoice_numbers = (
        read_table(spark, source, "invoice_lines")
        .filter(F.col("invoice_no").rlike(_SEQUENCE_NUMBER_PATTERN))
        .groupBy(series.alias("series"), numeric_suffix.cast("long").alias("number"))
        .agg(F.min("txn_date").alias("txn_date"))
    )
    numbers_with_previous = with_previous(
        invoice_numbers, F.struct("number", "txn_date"), ["number"], ["series"]
    )
    return numbers_with_previous.select(
        "series",
        (F.col("previous.number") + 1).alias("first_missing"),
        (F.col("number") - 1).alias("last_missing"),
        (F.col("number") - F.col("previous.number") - 1).alias("missing"),
        F.col("previous.txn_date").alias("previous_date"),
        F.col("txn_date").alias("next_date"),
    ).filter(F.col("missing") > 0)


def invoice_audit_sample(
    spark: SparkSession,
    source: Source,
    *,
    share: Decimal = Decimal("0.02"),
    seed: int = 1,
) -> DataFrame:
    """Draw a random sample of invoices, stratified by month and rep, with sampling weights.

    Each stratum contributes ``share`` of its invoices, rounded up. Invoices are ranked by a seeded
    hash of the invoice number, so the sample is reproducible for a given seed and selection
    probability does not depend on line count.
    """
    stratum_keys = ["report_month", "employee_id"]
    invoices = (
        read_table(spark, source, "invoice_lines")
        .filter(all_not_null("invoice_no"))
        .select(
            trunc_to_month("report_date").alias("report_month"),
            "employee_id",
            "invoice_no",
        )
        .distinct()
        .withColumn("lot", F.xxhash64(F.lit(seed), *stratum_keys, "invoice_no"))
    )
    stratum_size = F.col("group_size")
    sample_size = F.ceil(stratum_size * F.lit(share)).cast("long")
    return (
        with_position(invoices, ["lot", "invoice_no"], stratum_keys)
        .filter(F.col("position") <= sample_size)
        .select(
            *stratum_keys,
            "invoice_no",
            stratum_size.alias("stratum_size"),
            (stratum_size / sample_size).alias("weight"),
        )
    )
