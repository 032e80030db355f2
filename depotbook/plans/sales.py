"""The three sales reports, built by joining document lines to their dimension tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotbook.functions.dates import date_array
from depotbook.functions.lines import current_code
from depotbook.functions.money import cast_decimals_to_double, case_volume
from depotbook.functions.text import or_empty
from depotbook.operators.joins import lookup
from depotbook.operators.packed_lookup import lookup_packed
from depotbook.operators.packed_sort import Ranges
from depotbook.operators.sorted_lookup import Lookup, Reader, sorted_with_lookups
from depotbook.operators.stacking import union_tables, union_with_label
from depotbook.plans.documents import (
    LINE_COLUMNS,
    return_totals,
    valid_invoices,
    valid_orders,
)
from depotbook.plans.layouts import NET_INVOICED
from depotbook.plans.prices import price_list, single_case_prices
from depotbook.plans.sheets import FIELD_SUPERVISORS
from depotbook.rules import DEFAULT_RULES, Rules
from depotbook.sources.tables import Tables, snapshot_key

# Customer columns that no sales report uses.
_EXCLUDED_COLUMNS = ("status", "retail_environment", "created_date")
_EXTRACTS = {
    "invoice": "invoice_lines",
    "return": "return_lines",
    "order": "order_lines",
}
# The sales reports without returns use the same sort order as the net invoiced report.
_REPORT_ORDER = ("report_date", *NET_INVOICED.order)

_Join = Callable[[DataFrame, DataFrame, list[str]], DataFrame]
_null_safe_lookup = partial(lookup, nulls_match=True)


def lookup_inputs(rules: Rules = DEFAULT_RULES) -> list[str]:
    """Return the names of the inputs a sales report needs in addition to its extracts."""
    names = [
        "week_calendar",
        "sku_categories",
        "price_entries",
        "customer_accounts",
        "lookup_rows",
    ]
    return [*names, "wrong_lines"] if rules.exclude_listed else names


def invoice_facts(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Convert valid invoice lines to the common fact schema."""
    lines = valid_invoices(tables["invoice_lines"], _wrong_lines(tables, rules))
    return _select_fact_columns(_with_return_defaults(lines), F.col("amount"), rules)


def return_facts(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Convert return totals to the common fact schema, negating the value to offset sales."""
    totals = return_totals(tables["return_lines"], _wrong_lines(tables, rules), rules)
    value = -(F.col("good_returns") + F.col("bad_returns"))
    return _select_fact_columns(
        totals.withColumn("is_return", F.lit(True)), value, rules
    )


def order_facts(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Convert valid order lines to the common fact schema."""
    wrong_lines = _wrong_lines(tables, rules)
    lines = valid_orders(tables["order_lines"], tables["invoice_lines"], wrong_lines)
    return _select_fact_columns(_with_return_defaults(lines), F.col("value"), rules)


def enrich_facts(
    facts: DataFrame, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add week, category, customer, supervisor and the volume in cases to each fact.

    The lookup tables are manually maintained and joined as is: joins are null-safe, and duplicate
    keys fan out to multiple rows. Facts whose date is missing from the calendar are dropped.
    Categories are matched on the source SKU and prices on the display SKU.

    The calendar is joined first because it is the only join that drops rows. The wide customer
    table is joined late so that any earlier shuffles move narrow rows.
    """
    df = _with_product(
        _with_week(facts, tables),
        _build_product_lookup(tables, rules),
        rules,
        _null_safe_lookup,
    )
    df = _with_customer(
        _with_volume(df, rules),
        tables["customer_accounts"],
        tables,
        rules,
        _null_safe_lookup,
    )
    return _with_names(df, rules)


def build_enriched_facts(
    tables: Tables, kinds: Iterable[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Union the facts of the given kinds and enrich them in one pass.

    The ``kind`` column labels each row as ``invoice``, ``return`` or ``order``.
    """
    return enrich_facts(
        union_with_label(_facts_by_kind(tables, kinds, rules), "kind"), tables, rules
    )


def report_ranges(tables: Tables, kinds: Iterable[str]) -> Ranges | None:
    """Estimate the sort ``Ranges`` for ``kinds`` from the raw extracts, which are cheap to read."""
    extracts = (
        tables[_EXTRACTS[kind]].withColumn("is_return", F.lit(kind == "return"))
        for kind in kinds
    )
    return Ranges.of(
        union_tables(df.select(*_REPORT_ORDER) for df in extracts), _REPORT_ORDER
    )


@contextmanager
def described_in_order(
    tables: Tables, kinds: Iterable[str], ranges: Ranges, rules: Rules = DEFAULT_RULES
) -> Iterator[Reader]:
    """Yield a reader that returns the enriched facts for any of ``kinds`` in report order.

    The rows match those of ``build_enriched_facts``, and the reader is only valid inside the
    ``with`` block. Facts are shuffled once, without their dimension columns, regardless of the
    size of the dimension tables.
    """
    products = _build_product_lookup(tables, rules)
    customers = tables["customer_accounts"].drop(*_EXCLUDED_COLUMNS)

    def join_packed(keys: DataFrame, dimension: DataFrame, on: list[str]) -> DataFrame:
        return lookup_packed(keys, dimension, on, keys)

    def join_products(keys: DataFrame) -> DataFrame:
        return _with_product(keys, products, rules, join_packed)

    def join_customers(keys: DataFrame) -> DataFrame:
        return _with_customer(keys, customers, tables, rules, join_packed)

    lookups = {
        "product": Lookup(["sku", *snapshot_key(products)], join_products),
        "customer": Lookup(["customer_code", *snapshot_key(customers)], join_customers),
    }
    facts = _facts_by_kind(tables, kinds, rules)
    facts_with_week = {kind: _with_week(df, tables) for kind, df in facts.items()}
    with sorted_with_lookups(facts_with_week, ranges, lookups) as read_sorted:

        def read_enriched(
            selected_kinds: Collection[str], columns: Collection[str]
        ) -> DataFrame:
            df = read_sorted(
                selected_kinds,
                {*columns, "sku", "value", "case_price", "document_customer_name"},
            )
            df = _with_names(_with_volume(df, rules), rules)
            # Keep every column nullable so that large and small runs write the same schema.
            df = df.withColumn("volume", F.try_multiply("volume", F.lit(1.0)))
            return df.select([name for name in df.columns if name in columns])

        yield read_enriched


def net_invoiced(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build a single ledger with sales and returns as separate rows."""
    facts = invoice_facts(tables, rules).unionByName(return_facts(tables, rules))
    return enrich_facts(facts, tables, rules).withColumnRenamed("value", "net_value")


def served_invoices(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the report of invoiced sales before returns."""
    return enrich_facts(invoice_facts(tables, rules), tables, rules)


def sales_orders(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the report of invoiced order lines, dated by their last modification."""
    return enrich_facts(order_facts(tables, rules), tables, rules)


def _facts_by_kind(
    tables: Tables, kinds: Iterable[str], rules: Rules
) -> dict[str, DataFrame]:
    builders = {"invoice": invoice_facts, "return": return_facts, "order": order_facts}
    return {kind: builders[kind](tables, rules) for kind in kinds}


def _with_week(df: DataFrame, tables: Tables) -> DataFrame:
    return _null_safe_lookup(df, tables["week_calendar"], ["txn_date"], "inner")


def _with_product(
    df: DataFrame, products: DataFrame, rules: Rules, join: _Join
) -> DataFrame:
    """Add ``category`` and ``case_price``, preserving the source SKU."""
    display_sku = _display_code(rules)
    df = df.withColumns(
        {"retired_code": F.nullif(F.col("sku"), display_sku), "sku": display_sku}
    )
    return (
        join(df, products, ["sku", *snapshot_key(products)])
        .withColumn("sku", F.coalesce("retired_code", "sku"))
        .withColumn(
            "category", F.explode_outer(F.try_element_at("categories", or_empty("sku")))
        )
        .withColumn("case_price", F.explode_outer("case_prices"))
        .drop("retired_code", "categories", "case_prices")
    )


def _with_customer(
    df: DataFrame, accounts: DataFrame, tables: Tables, rules: Rules, join: _Join
) -> DataFrame:
    """Add the customer's account columns, ``supervisor`` and ``distributor``."""
    df = join(df, accounts, ["customer_code", *snapshot_key(accounts)])
    df = _null_safe_lookup(
        df, FIELD_SUPERVISORS.rows(tables["lookup_rows"]), ["rep_id"]
    )
    return df.withColumn("distributor", F.lit(rules.distributor))


def _with_volume(df: DataFrame, rules: Rules) -> DataFrame:
    volume = case_volume("value", "case_price")
    return df.withColumns({"sku": _display_code(rules), "volume": volume})


def _with_names(df: DataFrame, rules: Rules) -> DataFrame:
    if rules.document_names:
        return df.withColumn("customer_name", F.col("document_customer_name"))
    return df


def _build_product_lookup(tables: Tables, rules: Rules) -> DataFrame:
    """Build a lookup of ``case_prices`` and ``categories`` (by source SKU) per display SKU.

    Combining both in one table means the facts are shuffled by product at most once. The arrays
    are exploded after the join, so each fact fans out to one row per element.
    """
    build_prices = single_case_prices if rules.single_price else price_list
    prices = build_prices(tables["price_entries"])
    category_list = F.collect_list(F.struct("category"))["category"].alias("listed")
    categories_by_sku = tables["sku_categories"].groupBy("sku").agg(category_list)
    entry = F.struct(or_empty("sku").alias("written_as"), "listed").alias("entry")
    categories = categories_by_sku.select(_display_code(rules).alias("sku"), entry)
    if snapshot_key(prices):
        categories = categories.withColumn(
            "report_date", F.explode(date_array(tables.copy_days))
        )
    return (
        union_tables([categories, prices])
        .groupBy("sku", *snapshot_key(prices))
        .agg(
            F.map_from_entries(F.collect_list("entry")).alias("categories"),
            F.collect_list(F.col("case_price").cast("double")).alias("case_prices"),
        )
    )


def _display_code(rules: Rules) -> Column:
    return current_code() if rules.fold_retired else F.col("sku")


def _wrong_lines(tables: Tables, rules: Rules) -> DataFrame | None:
    return tables["wrong_lines"] if rules.exclude_listed else None


def _with_return_defaults(lines: DataFrame) -> DataFrame:
    defaults = {
        "good_returns": F.lit(0.0),
        "bad_returns": F.lit(0.0),
        "is_return": F.lit(False),
    }
    return lines.withColumns(defaults)


def _select_fact_columns(df: DataFrame, value: Column, rules: Rules) -> DataFrame:
    name_columns = ["document_customer_name"] if rules.document_names else []
    measures = [value.alias("value"), "good_returns", "bad_returns"]
    return cast_decimals_to_double(
        df.select("is_return", "row_id", *LINE_COLUMNS, *name_columns, *measures)
    )
