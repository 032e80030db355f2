"""Extract values from workbooks whose column headers vary by sender."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.dates import cell_date, trunc_to_month
from depotbook.functions.money import zero_if_null, parse_decimal, deterministic_sum
from depotbook.intake.kinds import CLAIMS, PRICE_SHEETS
from depotbook.sources import workbooks
from depotbook.sources.tables import Source, read_table

# Accepted headers for a price sheet's product code and price columns, in priority order.
CODE_HEADERS = ("Product Code", "product_code", "SKU CODE")
PRICE_HEADERS = ("SKU PRICE REFERENCE", "Case")


def normalize_price_references(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize each price sheet row to a product code and a numeric case price.

    If a sheet has no known price header, prices come from the first column with a header other
    than the code column. Missing or non-numeric prices default to 0.
    """
    scanned = workbooks.scan_kind(
        read_table(spark, source, "workbook_files"), PRICE_SHEETS
    )
    code_column = F.col("code_column")
    fallback_column = workbooks.leftmost_column(
        lambda header, column_no: header.isNotNull()
        & ~column_no.eqNullSafe(code_column)
    )
    sku = workbooks.value_in(code_column)
    price = workbooks.value_in(
        F.coalesce(workbooks.column_of(*PRICE_HEADERS), fallback_column)
    )
    return (
        workbooks.data_rows(scanned)
        .withColumn("code_column", workbooks.column_of(*CODE_HEADERS))
        .select("path", "row_no", sku.alias("sku"), price.alias("price"))
        .withColumn("price", zero_if_null(parse_decimal(F.col("price"), "double")))
    )


def claim_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate claims by month and type: count, count without a valid amount, and total amount."""
    scanned = workbooks.scan_kind(read_table(spark, source, "workbook_files"), CLAIMS)
    claims = workbooks.data_rows(scanned).select(
        _get_value_by_header("claim date").alias("claim_date"),
        _get_value_by_header("claim type").alias("claim_type"),
        _get_value_by_header("amount", "claim amount").alias("amount"),
    )
    month = trunc_to_month(cell_date(F.col("claim_date")))
    amount = parse_decimal(F.col("amount"), "double")
    return claims.groupBy(month.alias("month"), "claim_type").agg(
        F.count("*").alias("claims"),
        F.count_if(amount.isNull()).alias("without_amount"),
        deterministic_sum(amount).alias("amount"),
    )


def _get_value_by_header(*names: str) -> Column:
    """Return the value under the leftmost header in ``names``, ignoring case and padding."""
    pattern = rf"(?i)\A *({'|'.join(names)}) *\z"
    return workbooks.value_in(
        workbooks.leftmost_column(lambda header, _: header.rlike(pattern))
    )
