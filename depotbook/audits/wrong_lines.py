"""Audits of the monthly lists of incorrectly issued lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.money import cast_decimals_to_double, total
from depotbook.functions.text import all_not_null
from depotbook.operators.graphs import resolve_chains
from depotbook.operators.joins import lookup
from depotbook.operators.stacking import union_tables, union_with_label
from depotbook.plans.documents import goods_lines
from depotbook.plans.wrong_lines import WRONG_INVOICES, WRONG_RETURNS
from depotbook.sources.tables import Source, read_table, read_tables


def wrong_line_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows, dated entries (``recorded``) and keys in each month's wrong-line list."""
    return (
        read_table(spark, source, "wrong_lines")
        .groupBy("report_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count("logged_date").alias("recorded"),
            F.count("invoice_key").alias("invoice_keys"),
            F.count("return_key").alias("return_keys"),
            F.count_distinct("invoice_key").alias("distinct_invoice_keys"),
            F.count_distinct("return_key").alias("distinct_return_keys"),
        )
    )


def wrong_line_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return the line count and amount removed by each wrong-line key.

    ``outcome`` is ``applied`` if the key removes a line, ``other_month`` if it only matches lines
    extracted outside the list's month, and ``unmatched`` if it matches no lines.
    """
    wrong_lines, invoices, returns = read_tables(
        spark, source, "wrong_lines", "invoice_lines", "return_lines"
    )
    documents = {WRONG_INVOICES: goods_lines(invoices), WRONG_RETURNS: returns}
    key_cols = ["report_month", "kind", "line_key"]
    entries = union_with_label(
        {spec.kind: spec.entries(wrong_lines) for spec in documents}, "kind"
    )
    entries = entries.groupBy(key_cols).agg(F.count("*").alias("entries"))
    lines_by_kind = {
        spec.kind: df.withColumns(spec.line_keys()) for spec, df in documents.items()
    }
    lines = union_with_label(lines_by_kind, "kind").select(
        "kind", "line_key", F.col("report_month").alias("extracted_in"), "amount"
    )
    matches = lookup(lines, entries.select(key_cols), ["kind", "line_key"], "inner")

    same_month = F.col("extracted_in") == F.col("report_month")
    outcome = (
        F.when(F.col("removed_lines") > 0, "applied")
        .when(F.col("other_month_lines") > 0, "other_month")
        .otherwise("unmatched")
    )
    return cast_decimals_to_double(
        union_tables([entries, matches])
        .groupBy(key_cols)
        .agg(
            F.sum("entries").alias("entries"),
            F.count_if(same_month).alias("removed_lines"),
            total("amount", same_month).alias("removed_amount"),
            F.count_if(~same_month).alias("other_month_lines"),
        )
        .withColumn("outcome", outcome)
    )


def invoice_reissue_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each incorrect document to its final replacement by following the reissue chain.

    Conflicting replacements resolve to the highest document number. If the chain contains a cycle,
    ``loops`` is true and ``final_no`` is null.
    """
    edges = (
        read_table(spark, source, "wrong_lines")
        .filter(all_not_null("document_no"))
        .groupBy(F.col("document_no").alias("node"))
        .agg(F.max(F.nullif("replacement_no", "document_no")).alias("successor"))
    )
    return resolve_chains(edges).select(
        F.col("node").alias("document_no"),
        F.col("end").alias("final_no"),
        F.col("hops").cast("int"),
        F.col("end").isNull().alias("loops"),
    )
