"""Cluster-based product recommendations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.money import zero_if_null
from depotbook.operators.clustering import k_means
from depotbook.operators.joins import lookup
from depotbook.operators.ordering import with_position, with_previous
from depotbook.operators.picking import top_per_key
from depotbook.operators.stacking import union_tables
from depotbook.plans.documents import goods_lines
from depotbook.sources.tables import Source, read_table
from depotbook.storage.scratch import materialize

# Pseudo-count that shrinks scores towards the global purchase rate so small clusters do not overfit.
_PRIOR_CUSTOMERS = 20
# Clusters do not need to converge fully to produce good product rankings.
_CONVERGENCE_TOLERANCE = 0.02


def product_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    today: date = date(2026, 3, 1),
    count: int = 5,
    groups: int = 8,
) -> DataFrame:
    """Recommend the top ``count`` products that each customer had not purchased before ``today``.

    Customers are split into ``groups`` clusters by their distinct purchased products, ignoring
    order and quantity. Each cluster ranks all products by ``score``, the smoothed share of its
    members who purchased them. Customers get their cluster's highest-ranked unpurchased products.
    """
    invoices = read_table(spark, source, "invoice_lines")
    history = goods_lines(invoices, "customer_code", "sku").filter(
        F.col("txn_date") < today
    )
    purchases = materialize(history.select("customer_code", "sku").distinct())
    with_sku_counts = lookup(
        purchases, purchases.groupBy("customer_code").count(), ["customer_code"]
    )
    points = with_sku_counts.select("customer_code", "sku", 1 / F.sqrt("count"))
    points = materialize(points.toDF("member", "feature", "value"))
    members = k_means(points, groups, unsettled=_CONVERGENCE_TOLERANCE).drop("distance")
    members = members.withColumnRenamed("member", "customer_code")

    cluster_purchases = lookup(purchases, members, ["customer_code"])
    ranking = with_position(
        _score_products(cluster_purchases, members),
        [F.desc("score"), "sku"],
        ["cluster"],
    )
    ranking = materialize(
        ranking.withColumnRenamed("position", "place").drop("group_size")
    )
    top_ranks = _top_unpurchased_ranks(
        lookup(cluster_purchases, ranking, ["sku", "cluster"]), members, count
    )
    recommendations = lookup(top_ranks, ranking, ["place", "cluster"], "inner")
    return recommendations.select("customer_code", "position", "sku", "score")


def _score_products(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each product's smoothed purchase rate per ``cluster`` as ``score``."""
    cluster_sizes = [
        size for _, size in sorted(members.groupBy("cluster").count().collect())
    ]
    global_rates = purchases.groupBy("sku").agg(
        (F.count("*") / max(sum(cluster_sizes), 1)).alias("share")
    )
    grid = global_rates.select(
        "*", F.posexplode(F.lit(cluster_sizes or [0])).alias("cluster", "size")
    )
    score = (zero_if_null("count") + _PRIOR_CUSTOMERS * F.col("share")) / (
        F.col("size") + _PRIOR_CUSTOMERS
    )
    with_counts = lookup(
        grid, purchases.groupBy("sku", "cluster").count(), ["sku", "cluster"]
    )
    return with_counts.select("cluster", "sku", score.alias("score"))


def _top_unpurchased_ranks(
    purchased_ranks: DataFrame, members: DataFrame, count: int
) -> DataFrame:
    """Return each customer's top ``count`` unpurchased ranks, numbered by ``position``."""
    sentinels = members.withColumn("place", F.lit(2**62))
    ranks = union_tables([purchased_ranks.select(sentinels.columns), sentinels])
    with_previous_rank = with_previous(
        ranks, F.col("place"), ["place"], ["customer_code"]
    )
    gap_start = zero_if_null("previous") + 1
    gap_ranks = F.sequence(gap_start, F.least(F.col("place"), gap_start + count) - 1)
    gaps = with_previous_rank.filter(gap_start < F.col("place"))
    unpurchased_ranks = gaps.select(
        "customer_code", "cluster", F.explode(gap_ranks).alias("place")
    )
    return top_per_key(unpurchased_ranks, ["customer_code"], ["place"], count)
