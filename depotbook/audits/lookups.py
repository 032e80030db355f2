"""Key uniqueness and referential integrity checks for manually maintained lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.lines import current_code
from depotbook.functions.money import cast_decimals_to_double, total
from depotbook.operators.joins import lookup
from depotbook.operators.profiling import repeated_keys
from depotbook.operators.stacking import union_with_label
from depotbook.plans.prices import price_list
from depotbook.plans.sheets import FIELD_SUPERVISORS
from depotbook.sources.schemas import EXTRACTS
from depotbook.sources.tables import Source, open_tables

# Join key from document lines to each master table.
MASTER_KEYS = {
    "customer_accounts": "customer_code",
    "sku_categories": "sku",
    "price_entries": "sku",
    "week_calendar": "txn_date",
}


def repeated_lookup_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate lookup keys, which cause join fan-out and inflate reported revenue.

    One variant means the rows are exact duplicates; more than one means they conflict.
    """
    tables = open_tables(spark, source, *MASTER_KEYS, "lookup_rows")
    case_prices = price_list(tables["price_entries"]).select("sku", "sku_name")
    duplicates_by_table = {
        "customer_accounts": repeated_keys(
            tables["customer_accounts"], "customer_code"
        ),
        "sku_categories": repeated_keys(tables["sku_categories"], "sku"),
        "week_calendar": repeated_keys(tables["week_calendar"], "txn_date"),
        "field_supervisors": repeated_keys(
            FIELD_SUPERVISORS.rows(tables["lookup_rows"]), "rep_id"
        ),
        "case_prices": repeated_keys(case_prices, "sku"),
    }
    return union_with_label(duplicates_by_table, "lookup")


def unmatched_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers, products and dates in the extracts that are missing from a master table.

    The extracts are scanned once and aggregated by code, so only distinct codes are joined.
    """
    tables = open_tables(spark, source, *EXTRACTS, *MASTER_KEYS)
    join_keys = {name: F.col(key) for name, key in MASTER_KEYS.items()}
    join_keys["price_entries"] = current_code()
    master_name = F.coalesce(
        *(F.when(F.col(name).isNotNull(), name) for name in join_keys)
    )
    code = F.coalesce(*(F.col(name).cast("string") for name in join_keys))
    referenced_codes = (
        union_with_label({name: tables[name] for name in EXTRACTS}, "source")
        .withColumns(join_keys)
        .groupingSets([["source", name] for name in join_keys], "source", *join_keys)
        .agg(
            master_name.alias("missing_from"),
            code.alias("code"),
            F.count("*").alias("lines"),
            total("amount").alias("amount"),
            F.min("report_date").alias("first_report_date"),
        )
        .filter(F.col("code").isNotNull())
        .drop(*join_keys)
    )
    codes_by_table = {
        name: tables[name].select(F.col(key).cast("string").alias("code"))
        for name, key in MASTER_KEYS.items()
    }
    master_codes = union_with_label(codes_by_table, "missing_from").distinct()
    return cast_decimals_to_double(
        lookup(referenced_codes, master_codes, ["missing_from", "code"], "anti")
    )
