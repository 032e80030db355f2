"""Entity resolution for codes that refer to the same product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.lines import current_code
from depotbook.functions.money import cast_decimals_to_double, total
from depotbook.functions.text import all_not_null
from depotbook.operators.graphs import connected_components
from depotbook.operators.joins import lookup
from depotbook.plans.documents import goods_lines
from depotbook.sources.tables import Source, read_table
from depotbook.storage.scratch import materialize


def product_code_families(spark: SparkSession, source: Source) -> DataFrame:
    """Assign every product code to a family of related retired, repacked and current codes.

    Each invoice line links its SKU to its item code and to the SKU without its retirement marker.
    A family is identified by its smallest code, and ``family_sales`` is its all-time sales total.
    """
    sales = materialize(
        goods_lines(read_table(spark, source, "invoice_lines"))
        .groupBy("sku", "item_code")
        .agg(F.sum("amount").alias("sales"))
    )
    code_variants = F.array("sku", "item_code", current_code())
    edges = sales.select(
        "sku", "sales", F.posexplode(code_variants).alias("form", "node")
    )
    nodes = (
        edges.filter(all_not_null("node"))
        .groupBy("node")
        .agg(total("sales", F.col("form") == 0).alias("sales"))
    )
    members = connected_components(nodes, edges.select("sku", "node"))
    members = members.withColumnsRenamed({"node": "code", "component": "family_code"})
    families = members.groupBy("family_code").agg(
        F.count("*").alias("family_size"), F.sum("sales").alias("family_sales")
    )
    return cast_decimals_to_double(
        lookup(members.drop("sales"), families, ["family_code"])
    )
