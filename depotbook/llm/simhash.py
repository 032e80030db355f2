"""Near-duplicate detection by SimHash fingerprints and Golay-code fuzzy hashing.

Fingerprints are deduplicated first, so exact duplicates add no search cost. The distinct ones are
sorted by their fuzzy keys, and those that share a key are compared by Hamming distance. The keys
have no false negatives. Each task emits only a spanning forest of its edges, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from depotbook.llm.arrays import is_run_start, list_parent_indices, list_item_positions
from depotbook.llm.corpus import (
    DOC_KEY_COLUMNS,
    broadcast_if_small,
    select_text_with_hash,
    salted_join,
    doc_sort_key,
)
from depotbook.llm.golay import MAX_DISTANCE, generate_fuzzy_keys
from depotbook.llm.tasks import Columns, map_batches, map_texts, slice_by_size
from depotbook.operators.graphs import connected_components
from depotbook.storage.scratch import materialize, materialize_and_release

_SEED = 42
_HASHES_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 17
_SAMPLE_STRIDE = 32


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    slice_rows: int = 1024,
) -> DataFrame:
    """Cluster documents into connected components of similar fingerprints.

    Fingerprints are linked if they differ in at most ``max_distance`` bits, which may be 0 to 3.
    Texts with no words have fingerprint zero and so form one cluster. ``slice_rows`` only controls
    how hot keys are split across tasks.

    Returns:
        For each row, ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the smallest id
        in its cluster) and ``kept``, which is true for that document.
    """
    fingerprinted_df = materialize(fingerprint_documents(docs, shingle_words))
    distinct_df = materialize(
        fingerprinted_df.groupBy("fingerprint").agg(
            F.min(doc_sort_key()).alias("first")
        )
    )
    edges_df = find_near_duplicate_edges(
        distinct_df.select("fingerprint"), max_distance, slice_rows
    )
    components_df = materialize(
        connected_components(distinct_df.toDF("node", "first"), edges_df)
    )
    leaders_df = components_df.groupBy("component").agg(F.min("first").alias("leader"))
    labeled_df = salted_join(
        components_df.drop("first"), leaders_df, "component", spread_by="node"
    )
    clusters_df = labeled_df.select(F.col("node").alias("fingerprint"), "leader")
    return salted_join(
        fingerprinted_df, clusters_df, "fingerprint", spread_by="doc_id"
    ).select(
        *DOC_KEY_COLUMNS,
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("leader") == doc_sort_key()).alias("kept"),
    )


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the SimHash ``fingerprint`` as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in the
    XXH64 of over half the shingles, duplicates included. A text with too few words is treated as a
    single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(block: pa.RecordBatch) -> Columns:
        texts = block["text"].cast(pa.large_binary()).to_pylist()
        packed = b"".join(_compute_simhash(text, shingle_words) for text in texts)
        return {"fingerprint": np.frombuffer(packed, "<i8")}

    return map_texts(
        select_text_with_hash(docs), compute_fingerprints, "fingerprint long"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int = 3, slice_rows: int = 1024
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connectivity as all near-duplicate pairs."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys cover distances from 0 to {MAX_DISTANCE} bits")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for buckets in _iter_complete_buckets(batches):
            for left, right in _iter_candidate_pairs(buckets):
                is_match = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
                )
                is_match &= left != right
                yield _spanning_forest(left[is_match], right[is_match])

    partitioned_df = _buckets(fingerprints_df, slice_rows).repartition("bucket")
    sorted_df = partitioned_df.sortWithinPartitions("bucket", F.desc("is_home"))
    return materialize_and_release(
        map_batches(sorted_df, find_edges, "one long, other long")
    )


def _keys(fingerprints_df: DataFrame) -> DataFrame:
    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            row_idx, key, is_home = generate_fuzzy_keys(values)
            yield {"key": key, "is_home": is_home, "fingerprint": values[row_idx]}

    return map_batches(
        fingerprints_df, explode_keys, "key long, is_home boolean, fingerprint long"
    )


def _buckets(fingerprints_df: DataFrame, slice_rows: int) -> DataFrame:
    """Assign fingerprints to buckets of bounded size by fuzzy key.

    Hot keys, detected from a sample, are split into slices, and each pair of slices gets its own
    bucket. Sampling affects only where two fingerprints are compared, not whether they are.
    """
    sample_df = fingerprints_df.filter(
        F.pmod(F.hash("fingerprint"), F.lit(_SAMPLE_STRIDE)) == 0
    )
    required_slices = F.ceil(F.count("*") * _SAMPLE_STRIDE / slice_rows).alias("slices")
    hot_keys_df = materialize(
        _keys(sample_df).groupBy("key").agg(required_slices).filter("slices > 1")
    )
    num_slices = F.coalesce("slices", F.lit(1))
    keyed_df = _keys(fingerprints_df).join(
        broadcast_if_small(hot_keys_df), "key", "left"
    )
    slice_pairs_df = keyed_df.select(
        "*",
        F.pmod(F.xxhash64("fingerprint"), num_slices).alias("own"),
        F.explode(F.sequence(F.lit(0), num_slices - 1)).alias("met"),
    )
    bucket = F.xxhash64("key", F.least("own", "met"), F.greatest("own", "met"))
    return slice_pairs_df.select(bucket.alias("bucket"), "is_home", "fingerprint")


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables so that no bucket is split across tables."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        buckets = table["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        yield table[:last_bucket_start]
        pending = table[last_bucket_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _iter_candidate_pairs(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each fingerprint with the preceding ``is_home`` fingerprints in its bucket."""
    fingerprints = table["fingerprint"].to_numpy()
    is_start = is_run_start(table["bucket"].to_numpy())
    bucket = np.cumsum(is_start) - 1
    bucket_starts = np.flatnonzero(is_start)[bucket]
    home_counts = np.bincount(bucket, table["is_home"].to_numpy()).astype(np.int64)
    pair_counts = np.minimum(np.arange(len(table)) - bucket_starts, home_counts[bucket])
    for chunk in slice_by_size(pair_counts, _PAIRS_PER_BATCH):
        left_idx = chunk.start + list_parent_indices(pair_counts[chunk])
        yield fingerprints[left_idx], fingerprints[
            bucket_starts[left_idx] + list_item_positions(pair_counts[chunk])
        ]


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Return edges linking each node directly to the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = nodes != nodes[roots]
    return {"one": nodes[is_child], "other": nodes[roots][is_child]}
