"""Export monthly customer statements as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.dates import trunc_to_month
from depotbook.functions.money import accounting_text, total, with_vat
from depotbook.functions.text import all_not_null, or_empty
from depotbook.operators.stacking import union_tables
from depotbook.plans.documents import goods_lines
from depotbook.sources.tables import Source, read_tables
from depotbook.storage.scratch import output_folder

# Use RFC 4180 quoting and disable trimming so that customer codes round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "quoteAll": True,
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def customer_statement_text(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write monthly sales, returns and net per customer in accounting format, and read them back.

    The CSV files go to ``customer_statements/month=<first day>``, overwriting previous output.
    """
    invoices, returns = read_tables(spark, source, "invoice_lines", "return_lines")
    keys = ("txn_date", "customer_code")
    sales_lines = goods_lines(invoices).select(*keys, F.col("amount").alias("sold"))
    return_lines = returns.select(*keys, F.col("amount").alias("returned"))
    sales = total("sold")
    credits = with_vat(total("returned"))
    statements = (
        union_tables([sales_lines, return_lines])
        .filter(all_not_null(*keys))
        .groupBy(trunc_to_month("txn_date").alias("month"), "customer_code")
        .agg(
            accounting_text(sales).alias("sales_text"),
            accounting_text(credits).alias("returns_text"),
            accounting_text(sales - credits).alias("net_text"),
        )
    )
    path = (output_folder(spark, out_dir) / "customer_statements").path
    writer = statements.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.options(**_CSV_OPTIONS).partitionBy("month").csv(path)
    written = spark.read.schema(statements.schema).options(**_CSV_OPTIONS).csv(path)
    # The CSV reader turns empty codes into nulls. No statement has a null code, so restore them.
    return written.select(statements.columns).withColumn(
        "customer_code", or_empty("customer_code")
    )
