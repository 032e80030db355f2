"""Graph algorithms whose iteration count grows logarithmically with path length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotbook.functions.money import zero_if_null
from depotbook.operators.joins import lookup
from depotbook.operators.stacking import union_tables
from depotbook.storage.scratch import materialize


def connected_components(nodes: DataFrame, input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node in its connected component.

    ``input_edges`` has two columns and is undirected. Iterations alternate the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    Each step is a min aggregation and a join, so adjacency lists are never collected.
    """
    non_self_edges = input_edges.toDF("one", "other").filter(
        F.col("one") != F.col("other")
    )
    oriented = non_self_edges.select(
        F.greatest("one", "other"), F.least("one", "other")
    ).toDF("high", "low")
    edges = materialize(oriented.distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    labelled = lookup(nodes, edges.toDF("node", "component"), ["node"])
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(edges, _min_neighbours(edges), {"node": "low"})
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = lookup(edges, _min_neighbours(edges), {"node": "high"})
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    is_branching = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_branching.alias("branching"))
        .filter("branching")
        .isEmpty()
    )


def resolve_chains(successors: DataFrame) -> DataFrame:
    """Return each ``node`` with its chain's ``end`` and ``hops``, or nulls if it leads to a cycle.

    ``successors`` has one row per ``node`` with a nullable ``successor``. Uses pointer jumping:
    each iteration extends an unresolved path with the path of its current end node, doubling its
    length. The unresolved path closest to a terminal node always resolves, so once an iteration
    makes no progress, all remaining paths lead to cycles.
    """
    paths = materialize(
        successors.select(
            "node",
            F.coalesce("successor", "node").alias("end"),
            F.col("successor").isNotNull().cast("long").alias("hops"),
            F.col("successor").isNull().alias("finished"),
        )
    )
    resolved = [paths.filter("finished")]
    unresolved = paths.filter(~F.col("finished"))
    previous_count = None
    unresolved_count = unresolved.count()
    while unresolved_count and unresolved_count != previous_count:
        all_paths = union_tables([*resolved, unresolved])
        extensions = all_paths.select(
            "node", F.struct("end", "hops", "finished").alias("onward")
        )
        paths = materialize(
            lookup(unresolved, extensions, {"node": "end"}).select(
                "node",
                F.coalesce("onward.end", "end").alias("end"),
                (F.col("hops") + zero_if_null("onward.hops")).alias("hops"),
                F.coalesce("onward.finished", F.lit(True)).alias("finished"),
            )
        )
        resolved.append(paths.filter("finished"))
        unresolved = paths.filter(~F.col("finished"))
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
    return union_tables([*resolved, unresolved.select("node")]).drop("finished")
