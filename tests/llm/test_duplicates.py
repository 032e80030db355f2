"""Test exact deduplication with a persistent index, and near deduplication against brute force."""

import random
import re
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from depotbook.llm import golay
from depotbook.llm.corpus import salted_join
from depotbook.llm.exact_dedup import DigestIndex, text_digest
from depotbook.llm.queries import near_duplicates
from depotbook.llm.simhash import fingerprint_documents, find_near_duplicate_edges
from depotbook.operators.graphs import connected_components
from tests.building import row_multiset
from tests.llm import plainly
from tests.llm.writing import EDGE_CASE_TEXTS, collect_by_id, documents


def test_index_persists_across_batches_sessions_and_retries(spark, out):
    columns = ("doc_id", "keep_id", "group_size", "kept")
    first_df = DigestIndex(spark, out, buckets=4).add(
        documents(spark, {5: "a  b", 7: "a\nb", 9: "A b"})
    )
    assert row_multiset(first_df, *columns) == row_multiset(
        [(5, 5, 2, True), (7, 5, 2, False), (9, 9, 1, True)]
    )

    new_session = spark.newSession()
    for _ in range(2):
        index = DigestIndex(new_session, out)
        second_df = index.add(
            documents(new_session, {1: "a \t b", 2: " a b", 3: " a b"})
        )
        assert row_multiset(second_df, *columns) == row_multiset(
            [(1, 5, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
        )
    assert index.buckets == 4
    assert row_multiset(
        spark.read.parquet(f"{out}/entries"), "keep_id"
    ) == row_multiset([5, 9, 2])


def test_index_is_bucketed_sorted_and_not_shuffled(spark, out):
    index = DigestIndex(spark, out, buckets=4)
    index.add(documents(spark, {n: str(n) for n in range(99)}))
    file_digests = [
        pq.read_table(path)["digest"].to_pylist()
        for path in Path(out).rglob("*.parquet")
    ]
    assert len(file_digests) == 4 and all(
        digests == sorted(digests) for digests in file_digests
    )

    with index.registered() as table_name:
        digests_df = spark.range(9).select(text_digest(F.hex("id")).alias("digest"))
        unmatched_df = index.merge_join(digests_df, table_name, "anti")
        plan = unmatched_df._jdf.queryExecution().executedPlan().toString()
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)


def test_salted_join_spreads_hot_key_across_partitions(spark, many_tasks):
    skewed_df = spark.range(3000).withColumn("key", F.lit(1) + F.col("id") % 1)
    joined_df = salted_join(
        skewed_df, spark.range(5).toDF("key"), "key", spread_by="id"
    )
    partition_counts = row_multiset(joined_df.select(F.spark_partition_id()))
    assert partition_counts.total() == 3000 and max(partition_counts.values()) < 1600


def test_every_word_is_within_three_bits_of_its_codeword():
    words = np.arange(1 << 23)
    codewords = golay.find_nearest_codeword(words)
    assert (np.bincount(codewords) == 2048).all()
    sampled = words[::4099]
    for bit in range(23):
        assert (
            (
                golay.find_nearby_codewords(sampled)
                == codewords[sampled ^ 1 << bit][:, None]
            )
            .any(axis=1)
            .all()
        )


@pytest.mark.parametrize(
    "centre", [0, -1, 0x1234_5678_9ABC_DEF0, -0x6D2B_79F5_1C83_A047]
)
def test_fingerprints_within_three_bits_share_a_fuzzy_key(centre):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    indices, keys, is_nearest = golay.generate_fuzzy_keys(
        np.array(flip_masks, np.uint64).view(np.int64) ^ centre
    )
    is_centre = indices == 0
    is_match = np.isin(keys, keys[is_centre & is_nearest]) | (
        is_nearest & np.isin(keys, keys[is_centre])
    )
    assert len(set(indices[is_match])) == len(flip_masks)


@pytest.mark.parametrize("size", [1, 3])
def test_fingerprints_match_reference_on_edge_cases(spark, size):
    actual = collect_by_id(
        fingerprint_documents(documents(spark, enumerate(EDGE_CASE_TEXTS)), size),
        "fingerprint",
    )
    expected = [plainly.fingerprint(text, size) for text in EDGE_CASE_TEXTS]
    assert [actual[n] % 2**64 for n in range(len(EDGE_CASE_TEXTS))] == expected


@pytest.mark.parametrize(("distance", "slice_rows"), [(3, 1024), (3, 40), (1, 40)])
def test_components_match_brute_force_with_dense_cluster(spark, distance, slice_rows):
    rng = random.Random(4)
    fingerprints = {0x5A5A_5A5A_0000 ^ rng.getrandbits(13) for _ in range(900)}
    for _ in range(60):
        fingerprint = rng.getrandbits(63)
        for _ in range(8):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(63), rng.randint(1, 4))
            )
            fingerprints.add(fingerprint)
    nodes_df = spark.createDataFrame(pa.table({"fingerprint": sorted(fingerprints)}))
    edges_df = find_near_duplicate_edges(nodes_df, distance, slice_rows)
    actual = dict(connected_components(nodes_df.toDF("node"), edges_df).collect())
    assert actual == plainly.components(
        {value: value for value in fingerprints}, distance
    )
    assert slice_rows < 1024 or edges_df.count() < 9 * len(fingerprints)


def test_sample_near_duplicates_match_brute_force(spark, sample, labelled):
    fingerprints = {
        doc_id: plainly.fingerprint(text) for doc_id, text in labelled.text.items()
    }
    components = plainly.components(fingerprints)
    expected = [
        (n, f"{bits:016x}", components[n], components[n] == n)
        for n, bits in fingerprints.items()
    ]
    assert row_multiset(near_duplicates(spark, sample)) == row_multiset(expected)
