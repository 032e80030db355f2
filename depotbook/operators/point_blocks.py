"""Blockwise distances from sparse points to cluster centroids.

Points are partitioned into blocks by member once. In each iteration, a block sends its partial sums
per feature and cluster to the feature buckets, and receives centroid values for only its own
features. Each iteration thus shuffles compressed arrays, not a row per point, and has no hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import ArrayType, LongType, StructType

from depotbook.operators.joins import lookup
from depotbook.operators.parcels import pack, unpack
from depotbook.storage.scratch import materialize
from depotbook.storage.shipping import ship_library

# Squared distances are scaled by this factor and summed as integers.
FIXED_POINT_SCALE = 1e17

_POINTS_PER_BLOCK = 1_000_000
_MIN_POINTS_PER_BLOCK = 50_000
_BUCKETS_PER_BLOCK = 2


class PointBlocks:
    """Sparse points stored in blocks, built from ``member``, ``feature`` and ``value`` rows."""

    def __init__(self, points: DataFrame):
        ship_library(points.sparkSession)
        num_points = points.count()
        num_cores = points.sparkSession.sparkContext.defaultParallelism
        min_blocks = min(num_points // _MIN_POINTS_PER_BLOCK + 1, num_cores)
        num_blocks = max(math.ceil(num_points / _POINTS_PER_BLOCK), min_blocks)
        self._buckets = num_blocks * _BUCKETS_PER_BLOCK
        self._block = F.pmod(F.hash("member"), F.lit(num_blocks))
        self._gaps = StructType([points.schema["member"]]).add(
            "gaps", ArrayType(LongType())
        )
        features = points.select("feature").distinct()
        codes = materialize(
            features.withColumn("code", F.monotonically_increasing_id())
        )
        encoded = lookup(points, codes, ["feature"], "inner").withColumn(
            "block", self._block
        )
        grouped = encoded.drop("feature").groupBy("block")
        self._stored = materialize(
            grouped.applyInArrow(
                _pack_block, "block int, members binary, points binary"
            )
        )

    def with_gaps(
        self, assignments: DataFrame, cluster_sizes: Sequence[Sequence[int]]
    ) -> DataFrame:
        """Add ``gaps``: the squared distance to each centroid, ordered by run and then cluster.

        Distances are scaled by ``FIXED_POINT_SCALE``. ``assignments`` has each ``member`` with its
        ``chosen`` cluster per run, and ``cluster_sizes`` the member count by run and cluster.
        """
        cluster_sizes, buckets = np.array(cluster_sizes), self._buckets
        sums = self._beside_blocks(
            assignments.withColumn("block", self._block)
        ).applyInArrow(
            lambda block, group: _partial_sums(
                block, group, cluster_sizes.shape[1], buckets
            ),
            "block int, bucket int, parcel binary",
        )
        centroids = sums.groupBy("bucket").applyInArrow(
            lambda group: _compute_centroids(group, cluster_sizes.ravel()),
            "block int, bucket int, parcel binary, lengths array<long>",
        )
        return (
            self._beside_blocks(centroids)
            .applyInArrow(_gaps, self._gaps)
            .join(assignments, "member")
        )

    def _beside_blocks(self, df: DataFrame) -> PandasCogroupedOps:
        blocks = self._stored.toDF("number", "own_members", "own_points")
        return blocks.groupBy("number").cogroup(df.groupBy("block"))


def _pack_block(points: pa.Table) -> pa.Table:
    points = points.sort_by([("member", "ascending"), ("code", "ascending")])
    members = pc.dictionary_encode(points["member"].combine_chunks())
    indexed_points = points.select(["code", "value"]).append_column(
        "owner", members.indices
    )
    tables = {
        "members": pa.table({"member": members.dictionary}),
        "points": indexed_points,
    }
    return pa.table(
        {"block": points["block"][:1]}
        | {name: [pack(table)] for name, table in tables.items()}
    )


def _unpack_block(
    block: pa.Table,
) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's members, and each point's feature code, value and member index."""
    columns = (column.to_numpy() for column in unpack(block["own_points"][0]).columns)
    return unpack(block["own_members"][0])["member"], *columns


def _partial_sums(
    block: pa.Table, assignments: pa.Table, num_clusters: int, buckets: int
) -> pa.Table:
    """Sum the block's values by feature and slot (a run and cluster pair), one blob per bucket.

    As in ``deterministic_sum``, integer millionths and trillionths are summed, which is exact.
    """
    members, codes, values, member_indices = _unpack_block(block)
    labels = assignments["chosen"].take(
        pc.index_in(members, assignments["member"].combine_chunks())
    )
    labels = pc.list_flatten(labels).to_numpy().reshape(len(members), -1)
    remainder = (values - np.rint(values)) * 1e6
    columns = {
        "code": codes,
        "millionths": (np.rint(values) * 1e6 + np.rint(remainder)).astype(np.int64),
        "trillionths": np.rint((remainder - np.rint(remainder)) * 1e6).astype(np.int64),
    }
    run_sums = (
        pa.table(
            columns
            | {
                "slot": (run_labels[member_indices] + run * num_clusters).astype(
                    np.int32
                )
            }
        )
        .group_by(["code", "slot"], use_threads=False)
        .aggregate([("millionths", "sum"), ("trillionths", "sum")])
        for run, run_labels in enumerate(labels.T)
    )
    sums = pa.concat_tables(run_sums).combine_chunks()
    codes = sums["code"].to_numpy()
    order = np.lexsort((sums["slot"].to_numpy(), codes, codes % buckets))
    bucket_offsets = np.cumsum(np.bincount(codes % buckets, minlength=buckets))[:-1]
    return pa.table(
        {
            "block": pa.repeat(block["number"][0], buckets),
            "bucket": np.arange(buckets, dtype=np.int32),
            "parcel": [
                pack(sums.take(indices)) for indices in np.split(order, bucket_offsets)
            ],
        }
    )


def _compute_centroids(partial_sums: pa.Table, cluster_sizes: np.ndarray) -> pa.Table:
    """Return centroid values for each block's features, and the bucket's partial squared norms."""
    block_sums = [unpack(blob) for blob in partial_sums["parcel"]]
    sums = pa.concat_tables(block_sums)
    codes, feature_indices = np.unique(sums["code"].to_numpy(), return_inverse=True)
    flat_indices = feature_indices * len(cluster_sizes) + sums["slot"].to_numpy()
    millionths, trillionths = (
        np.bincount(
            flat_indices, sums[name].to_numpy(), len(codes) * len(cluster_sizes)
        ).reshape(-1, len(cluster_sizes))
        for name in ("millionths_sum", "trillionths_sum")
    )
    centroids = (millionths + trillionths / 1e6) / 1e6 / np.maximum(cluster_sizes, 1)
    block_features = map(
        np.unique,
        np.split(feature_indices, np.cumsum([len(table) for table in block_sums])[:-1]),
    )
    blobs = [
        pack(pa.table({"mean": centroids[indices].T.ravel()}))
        for indices in block_features
    ]
    squared_norms = [_fixed_point_square(centroids).sum(axis=0)] * len(block_sums)
    columns = {name: partial_sums[name] for name in ("block", "bucket")}
    return pa.table(columns | {"parcel": blobs, "lengths": squared_norms})


def _gaps(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Compute squared distances by correcting centroid squared norms for each member's features."""
    members, codes, values, member_indices = _unpack_block(block)
    squared_norms = (
        pc.list_flatten(answers["lengths"])
        .to_numpy()
        .reshape(len(answers), -1)
        .sum(axis=0)
    )
    chunks = (
        unpack(blob)["mean"].to_numpy() for blob in answers.sort_by("bucket")["parcel"]
    )
    chunks = [chunk.reshape(len(squared_norms), -1) for chunk in chunks]
    unique_codes, feature_indices = np.unique(codes, return_inverse=True)
    feature_indices = np.argsort(
        np.argsort(unique_codes % len(answers), kind="stable")
    )[feature_indices]
    starts = np.searchsorted(member_indices, np.arange(len(members)))
    distances = np.tile(squared_norms, (len(members), 1))
    for slot, slot_distances in enumerate(distances.T):
        centroid = np.concatenate([chunk[slot] for chunk in chunks])[feature_indices]
        slot_distances += np.add.reduceat(
            _fixed_point_square(values - centroid) - _fixed_point_square(centroid),
            starts,
        )
    offsets = np.arange(0, distances.size + 1, len(squared_norms), dtype=np.int32)
    return pa.table(
        {
            "member": members,
            "gaps": pa.ListArray.from_arrays(offsets, distances.ravel()),
        }
    )


def _fixed_point_square(values: np.ndarray) -> np.ndarray:
    return (values * values * FIXED_POINT_SCALE).astype(np.int64)
