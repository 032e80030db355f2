"""K-means clustering of sparse points, with centroids stored as DataFrames.

Points and centroids are never converted to vectors, so there is no limit on the number of features.
Initial assignments come from a hash of each member and all sums are exact, so the result is
independent of partitioning.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotbook.operators.point_blocks import FIXED_POINT_SCALE, PointBlocks
from depotbook.storage.scratch import materialize


def k_means(
    points: DataFrame, num_clusters: int, num_runs: int = 3, unsettled: float = 0.005
) -> DataFrame:
    """Return each ``member`` with its zero-based ``cluster`` and its ``distance`` from the centroid.

    ``points`` has one ``value`` per ``member`` and ``feature``, and each point's norm must be at
    most 1. All ``num_runs`` runs iterate together until, in the lowest-cost run, the fraction of
    members closer to another centroid is at most ``unsettled``. Empty clusters are reseeded with
    the member farthest from its nearest centroid, so all are used given enough distinct points.
    """
    initial_clusters = (
        F.pmod(F.xxhash64("member", F.lit(run)), F.lit(num_clusters))
        for run in range(num_runs)
    )
    assignments = (
        points.select("member")
        .distinct()
        .withColumn("chosen", F.array(*initial_clusters))
    )
    sizes = Counter()
    for run, cluster, count in (
        _explode_runs(assignments).groupBy("run", "cluster").count().collect()
    ):
        sizes[run, cluster] = count
    blocks = PointBlocks(points)
    while True:
        distances = materialize(
            _with_centroid_distances(blocks, assignments, sizes, num_clusters, num_runs)
        )
        transitions = _collect_transitions(distances)
        costs = Counter()
        for transition in transitions:
            costs[transition.run] += transition.cost
        best_run = min(range(num_runs), key=costs.__getitem__)
        used_clusters = sorted(cluster for run, cluster in sizes if run == best_run)
        num_reassigned = sum(
            t.members
            for t in transitions
            if t.run == best_run and t.cluster != t.nearest
        )
        converged = num_reassigned <= unsettled * sum(
            sizes[best_run, cluster] for cluster in used_clusters
        )
        sizes, seeds = _plan_next_iteration(transitions, num_clusters)
        if converged and (len(used_clusters) == num_clusters or best_run not in seeds):
            cluster_id = (
                F.array_position(F.lit(used_clusters or [0]), F.col("cluster")) - 1
            ).cast("int")
            distance = F.sqrt(_assigned_squared_distance() / FIXED_POINT_SCALE).alias(
                "distance"
            )
            best_assignments = _explode_runs(distances).filter(F.col("run") == best_run)
            return best_assignments.select(
                "member", cluster_id.alias("cluster"), distance
            )
        next_clusters = (
            _choose_cluster(run, seeds.get(run)) for run in range(num_runs)
        )
        assignments = distances.select(
            "member", F.array(*next_clusters).alias("chosen")
        )


def _explode_runs(assignments: DataFrame) -> DataFrame:
    cluster_ids = F.col("chosen").cast("array<int>")
    return assignments.select("*", F.posexplode(cluster_ids).alias("run", "cluster"))


def _assigned_squared_distance() -> Column:
    return F.expr("gaps[run][cluster]")


def _nearest(run: Column | int) -> Column:
    squared_distances = F.get("gaps", run)
    return F.array_position(squared_distances, F.array_min(squared_distances)) - 1


def _choose_cluster(run: int, seed: tuple[object, int] | None) -> Column:
    if seed is None:
        return _nearest(run)
    member, cluster = seed
    return F.when(F.col("member") == member, cluster).otherwise(_nearest(run))


def _with_centroid_distances(
    blocks: PointBlocks,
    assignments: DataFrame,
    sizes: Counter,
    num_clusters: int,
    num_runs: int,
) -> DataFrame:
    """Add ``gaps``, the squared distance to each centroid per run (null for empty clusters)."""
    sizes_by_run = [
        [sizes[run, cluster] for cluster in range(num_clusters)]
        for run in range(num_runs)
    ]

    def get_run_distances(run: int) -> Column:
        indexed_sizes = enumerate(sizes_by_run[run], run * num_clusters)
        return F.array(
            *(
                F.expr(f"gaps[{n}]" if size else "bigint(NULL)")
                for n, size in indexed_sizes
            )
        )

    distances_by_run = F.array(*map(get_run_distances, range(num_runs)))
    return blocks.with_gaps(assignments, sizes_by_run).withColumn(
        "gaps", distances_by_run
    )


def _collect_transitions(distances: DataFrame) -> list:
    """Collect the member count, cost and farthest member per run, current and nearest cluster."""
    candidate = F.struct(F.array_min(F.get("gaps", "run")).alias("gap"), "member")
    grouped = _explode_runs(distances).groupBy(
        "run", "cluster", _nearest(F.col("run")).alias("nearest")
    )
    cost = F.sum(_assigned_squared_distance().cast("decimal(38, 0)")).alias("cost")
    return grouped.agg(
        F.count("*").alias("members"), cost, F.max(candidate).alias("worst")
    ).collect()


def _plan_next_iteration(
    transitions: list, num_clusters: int
) -> tuple[Counter, dict[int, tuple[object, int]]]:
    """Return the cluster sizes after reassignment and at most one empty-cluster seed per run."""
    sizes, seeds = Counter(), {}
    for transition in transitions:
        sizes[transition.run, transition.nearest] += transition.members
    for transition in sorted(
        transitions, key=lambda transition: transition.worst, reverse=True
    ):
        empty_clusters = [
            cluster
            for cluster in range(num_clusters)
            if not sizes[transition.run, cluster]
        ]
        can_reseed = (
            transition.worst.gap > 0 and sizes[transition.run, transition.nearest] > 1
        )
        if empty_clusters and can_reseed and transition.run not in seeds:
            seeds[transition.run] = transition.worst.member, empty_clusters[0]
            sizes[transition.run, transition.nearest] -= 1
            sizes[transition.run, empty_clusters[0]] += 1
    return sizes, seeds
