"""Data quality checks for incoming daily extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.dates import day_folder, day_label
from depotbook.functions.text import any_row_matches
from depotbook.operators.joins import lookup
from depotbook.operators.profiling import column_widths
from depotbook.operators.stacking import union_with_label
from depotbook.rules import RETIRED_MARKER, VIRTUAL_FACILITY
from depotbook.sources.schemas import EXTRACTS
from depotbook.sources.tables import Source, open_tables


def daily_extract_checks(
    spark: SparkSession, source: Source, *, late_after: int = 7
) -> DataFrame:
    """Report row counts and data quality flags for every day from the first extract to the last.

    The flags indicate whether any row has a virtual facility, has a retired SKU, is dated more
    than ``late_after`` days before its extract, or has a null date or one after its extract.
    """
    tables = open_tables(spark, source, *EXTRACTS)
    lines = union_with_label({name: tables[name] for name in EXTRACTS}, "extract")
    lag_days = F.datediff("report_date", "txn_date")
    daily_stats = lines.groupBy("report_date").agg(
        *(
            F.count_if(F.col("extract") == name).alias(name.replace("_lines", "_rows"))
            for name in EXTRACTS
        ),
        any_row_matches(F.col("facility").contains(VIRTUAL_FACILITY)).alias(
            "any_virtual"
        ),
        any_row_matches(F.col("sku").contains(RETIRED_MARKER)).alias("any_retired"),
        any_row_matches(lag_days > late_after).alias("any_late"),
        any_row_matches(lag_days.isNull() | (lag_days < 0)).alias("any_misdated"),
    )
    date_spine = (
        daily_stats.agg(
            F.sequence(F.min("report_date"), F.max("report_date")).alias("days")
        )
        .select(F.explode("days").alias("report_date"))
        .withColumns(
            {"folder": day_folder("report_date"), "label": day_label("report_date")}
        )
    )
    return lookup(date_spine, daily_stats, ["report_date"]).fillna(0).fillna(False)


def column_width_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the required display width of each column in the three extracts."""
    tables = open_tables(spark, source, *EXTRACTS)
    widths = {name: column_widths(tables[name].drop("row_id")) for name in EXTRACTS}
    return union_with_label(widths, "table_name")
