"""Day-over-day snapshot diffs and month-end reconciliation of a drive's extracts."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.drive.importing import days_between, import_folders
from depotbook.drive.layout import DAY, MONTH_END
from depotbook.functions.dates import date_array, is_in_dates, trunc_to_month
from depotbook.functions.money import cast_decimals_to_double, total
from depotbook.operators.joins import lookup
from depotbook.operators.stacking import union_tables, union_with_label
from depotbook.plans.documents import goods_lines
from depotbook.sources.schemas import SCHEMAS, SNAPSHOTS
from depotbook.sources.tables import Source, Tables
from depotbook.storage.scratch import output_folder


def master_data_changes(
    spark: SparkSession, drive: Source, out_dir: str | None = None
) -> DataFrame:
    """Return the customers, routes and prices added, removed or changed between daily snapshots.

    Imports the drive's daily extracts into ``out_dir`` and compares each day with the previous
    successfully imported day. Rows for each code are compared on all columns, counting duplicates,
    so an update counts as one added and one removed row. ``changed_columns`` lists the columns
    whose distinct values differ.
    """
    imported = import_folders(
        output_folder(spark, out_dir), drive, days_between(None, None)
    )
    days = imported.periods(DAY)
    snapshots = imported.daily.with_own_copies(days)
    diffs = {
        name: diff_snapshots(snapshots[name], SCHEMAS[name].names, days)
        for name in SNAPSHOTS
    }
    changes = union_with_label(diffs, "source")
    date_cols = ["report_date", "previous_date"]
    return changes.select(*date_cols, *changes.drop(*date_cols).columns)


def diff_snapshots(
    snapshots: DataFrame, columns: list[str], days: list[date]
) -> DataFrame:
    """Diff the snapshots of consecutive ``days``, using the first of ``columns`` as the key."""
    earlier, later = (date_array(pair[i] for pair in pairwise(days)) for i in (0, 1))
    next_date = F.try_element_at(F.map_from_arrays(earlier, later), "report_date")
    prev_date = F.try_element_at(F.map_from_arrays(later, earlier), "report_date")
    sides = [
        snapshots.filter(prev_date.isNotNull()).withColumn("is_new", F.lit(True)),
        snapshots.withColumns({"report_date": next_date, "is_new": F.lit(False)}),
    ]
    row_counts = (
        union_tables(sides)
        .filter(F.col("report_date").isNotNull())
        .groupBy("report_date", *columns)
        .agg(
            F.count_if("is_new").alias("now"),
            F.count_if(~F.col("is_new")).alias("before"),
        )
        .withColumn("code", F.col(columns[0]))
    )
    key_cols = ["report_date", "code"]
    count_delta = F.col("now") - F.col("before")
    change_type = F.when(F.sum("before") == 0, "added").when(
        F.sum("now") == 0, "removed"
    )
    changes = row_counts.groupBy(key_cols).agg(
        change_type.otherwise("changed").alias("change"),
        total(count_delta, count_delta > 0).alias("rows_added"),
        total(-count_delta, count_delta < 0).alias("rows_removed"),
    )
    changes = changes.filter(F.col("rows_added") + F.col("rows_removed") > 0)

    updates = changes.filter(F.col("change") == "changed")
    values = F.map_from_arrays(
        F.lit(columns), F.array(*(F.col(c).cast("string") for c in columns))
    )
    column_diffs = (
        lookup(row_counts, updates, key_cols, "semi", nulls_match=True)
        .select(
            *key_cols, "now", "before", F.explode(values).alias("column_name", "value")
        )
        .groupBy(*key_cols, "column_name", "value")
        .agg(F.least(F.sum("now"), F.sum("before")).alias("on_both_days"))
        .filter(F.col("on_both_days") == 0)
        .groupBy(key_cols)
        .agg(F.sort_array(F.collect_set("column_name")).alias("changed_columns"))
    )
    return lookup(changes, column_diffs, key_cols, nulls_match=True).withColumns(
        {
            "changed_columns": F.coalesce("changed_columns", F.array()),
            "previous_date": prev_date,
        }
    )


def month_end_reconciliation(
    spark: SparkSession, drive: Source, out_dir: str | None = None
) -> DataFrame:
    """Find the invoices and returns that differ between the month-end and daily extracts.

    Imports the drive into ``out_dir``, skipping days that fail validation. Documents are compared
    by line count and exact amount, excluding tax lines and corrections.
    """
    imported = import_folders(output_folder(spark, out_dir), drive, lambda folder: True)
    sides = {
        "daily": _document_lines(imported.daily),
        "month": _document_lines(imported.month_end),
    }
    lines = union_with_label(sides, "side").filter(
        is_in_dates("report_month", imported.periods(MONTH_END))
    )

    def is_side(side: str) -> Column:
        return F.col("side") == side

    key_cols = ["report_month", "source", "document_no"]
    documents = lines.groupBy(key_cols).agg(
        *(F.count_if(is_side(side)).alias(f"{side}_lines") for side in sides),
        *(total("amount", is_side(side)).alias(f"{side}_amount") for side in sides),
    )
    side_totals = (F.struct(f"{side}_lines", f"{side}_amount") for side in sides)
    finding = (
        F.when(F.col("month_lines") == 0, "only_daily")
        .when(F.col("daily_lines") == 0, "only_month_end")
        .when(next(side_totals) != next(side_totals), "differs")
    )
    result = documents.select(
        *key_cols, finding.alias("finding"), *documents.drop(*key_cols).columns
    )
    return cast_decimals_to_double(result.filter(F.col("finding").isNotNull()))


def _document_lines(tables: Tables) -> DataFrame:
    documents = {
        "invoice": goods_lines(tables["invoice_lines"]).withColumnRenamed(
            "invoice_no", "number"
        ),
        "return": tables["return_lines"].withColumnRenamed("return_no", "number"),
    }
    month = trunc_to_month("report_date")
    document_no = F.col("number").alias("document_no")
    lines = union_with_label(documents, "source")
    return lines.select(month.alias("report_month"), "source", document_no, "amount")
