"""Exact substring deduplication with a sparse suffix array, built by a distributed merge sort.

Tasks sort the sampled suffixes of their texts and shuffle them, front-coded, to buckets chosen by
their first bytes. Each bucket merges its runs with a loser tree, which also yields the longest
common prefix (LCP) of adjacent suffixes, and uses those to find duplicates. Hashes only select
samples and buckets: every removal is based on a byte comparison, and no duplicate is missed.

Suffixes are deduplicated before the shuffle, so exact copies cannot skew a bucket. A hot seed with
many distinct contexts could, so its windows are shuffled individually, each bucketed by the hash
of its full content.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotbook.llm.arrays import factorize, is_run_start
from depotbook.llm.corpus import (
    broadcast_if_small,
    get_shuffle_partitions,
    text_bytes,
    text_or_empty,
)
from depotbook.llm.suffix_runs import (
    MergedRuns,
    SortedRun,
    Suffixes,
    bytes_before,
    common_prefix_lengths,
    position_ranks,
    seed_bytes,
    build_sort_keys,
)
from depotbook.llm.tasks import (
    Columns,
    hash_to_bucket,
    partition_into_buckets,
    batch_by_length,
    map_batches,
    map_groups,
)
from depotbook.storage.scratch import materialize_and_release

_SPAN_DTYPE = np.dtype(
    [("doc", "<i8"), ("version", "<i4"), ("start", "<i4"), ("stop", "<i4")]
)
_SUFFIXES_PER_RUN = 90_000
_TEXT_BYTES_PER_BUCKET = 5 << 20
_SAMPLE_STRIDE = 64
_HOT_SEED_THRESHOLD = 50_000
_MAX_HOT_SEEDS = 100_000


def find_repeated_spans(
    docs: DataFrame, *, min_bytes: int = 100, crowded_above: int = _HOT_SEED_THRESHOLD
) -> DataFrame:
    """Find all bytes covered by a substring of ``min_bytes`` that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Substrings
    never cross documents, may overlap and are matched against the original input. Shorter or empty
    texts are unaffected, and duplicate rows do not match each other. ``crowded_above`` is the
    number of distinct contexts above which a seed is spread over all buckets; it does not affect
    the result.

    Returns:
        For each row, ``doc_id``, ``n_bytes``, the maximal ``spans`` as byte offsets ``start`` and
        ``stop``, and ``kept``: the remaining bytes, which may include partial characters.
    """
    spans_df = _with_duplicate_spans(
        docs.select("doc_id", "text"), min_bytes, crowded_above
    )
    return spans_df.select(
        F.col("row.doc_id").cast("long").alias("doc_id"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        "spans",
        _text_without_spans(whole_characters=False).cast("binary").alias("kept"),
    )


def remove_repeated_spans(docs: DataFrame, *, min_bytes: int = 100) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from the ``text`` column of ``docs``.

    A character is removed only if all its bytes are duplicated. Rows whose entire text is removed
    are dropped. Rows with no duplicate spans are unchanged, even if their text is null.
    """
    spans_df = _with_duplicate_spans(docs, min_bytes, _HOT_SEED_THRESHOLD)
    has_no_spans = F.size("spans") == 0
    text = F.when(has_no_spans, F.col("row.text")).otherwise(
        _text_without_spans(whole_characters=True)
    )
    full_span = F.array(
        F.struct(F.lit(0).alias("start"), F.octet_length("text").alias("stop"))
    )
    deduped_df = spans_df.filter(F.col("spans") != full_span).select(
        F.col("row").withField("text", text)
    )
    return deduped_df.toDF("row").select("row.*")


def _with_duplicate_spans(
    docs: DataFrame, window: int, crowded_above: int
) -> DataFrame:
    """Return each ``row`` of ``docs`` as a struct, with its ``text`` and sorted ``spans``."""
    if not 16 <= window <= 4096:
        raise ValueError("min_bytes must be from 16 to 4096")
    keyed_df = docs.select(
        F.coalesce(docs["doc_id"].cast("long"), F.lit(2**63 - 1)).alias("doc"),
        F.hash(text_or_empty(docs)).alias("version"),
        text_or_empty(docs).alias("text"),
        F.struct("*").alias("row"),
    )
    spans_df = materialize_and_release(
        _merge_document_spans(
            _find_duplicate_spans(keyed_df.drop("row"), window, crowded_above)
        )
    )
    doc_spans_df = spans_df.groupBy("doc", "version").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")
    )
    joined_df = keyed_df.join(
        broadcast_if_small(doc_spans_df, spans_df.count()), ["doc", "version"], "left"
    )
    return joined_df.withColumn("spans", F.coalesce("spans", F.array()))


def _find_duplicate_spans(df: DataFrame, window: int, crowded_above: int) -> DataFrame:
    """Return possibly overlapping spans that together cover exactly the duplicated bytes."""
    spark = df.sparkSession
    buckets = max(
        text_bytes(df) // _TEXT_BYTES_PER_BUCKET, get_shuffle_partitions(spark)
    )
    hot_seeds = spark.sparkContext.broadcast(_find_hot_seeds(df, window, crowded_above))

    def build_runs(parts: Iterable[Suffixes], buckets: int) -> Iterator[Columns]:
        for suffix_batch in _batch_suffixes(parts, window):
            yield from emit_runs(*_sort_and_deduplicate(suffix_batch), buckets)

    def emit_runs(
        distinct: Suffixes, duplicates: np.ndarray, buckets: int
    ) -> Iterator[Columns]:
        hashes = distinct.hashes()
        is_hot = np.isin(hashes, hot_seeds.value) & ~distinct.heads["single"]
        if is_hot.any():
            yield from build_runs(
                distinct[np.flatnonzero(is_hot)].single_windows(), buckets
            )
            distinct = distinct[np.flatnonzero(~is_hot)]
            hashes = hashes[~is_hot]
        for runs in distinct.front_coded(hash_to_bucket(hashes, buckets)):
            yield runs | {"spans": pa.nulls(len(runs["bucket"]))}
        # Spans found by map-side deduplication are shuffled with the runs, to an arbitrary bucket.
        map_side_spans = _merge_span_array(
            _build_spans(duplicates, duplicates["before"], duplicates["after"])
        )
        bucket = int(map_side_spans["version"].sum()) % buckets
        yield {
            "bucket": [bucket],
            "heads": [None],
            "bytes": [None],
            "spans": [bytes(map_side_spans)],
        }

    def partition_runs(buckets: int) -> DataFrame:
        schema = "bucket long, heads binary, bytes binary, spans binary"
        return map_batches(
            df,
            lambda batches: build_runs(_sample_suffixes(batches, window), buckets),
            schema,
        )

    def repartition_runs(
        batches: Iterator[pa.RecordBatch], buckets: int
    ) -> Iterator[Columns]:
        for batch in batches:
            yield pa.table(batch.filter(batch["spans"].is_valid()))
            parts = (
                Suffixes.restored(run, window) for run in SortedRun.unpacked(batch)
            )
            yield from build_runs(parts, buckets)

    def merge_bucket(bucket: pa.Table) -> Columns:
        merged = MergedRuns.of(bucket)
        map_side_spans = np.frombuffer(
            b"".join(bucket["spans"].drop_null().to_pylist()), _SPAN_DTYPE
        )
        spans = np.concatenate(
            [map_side_spans, _find_bucket_duplicate_spans(merged, window)]
        )
        return {name: spans[name].copy() for name in _SPAN_DTYPE.names}

    bucketed_df = partition_into_buckets(partition_runs, repartition_runs, buckets)
    return map_groups(
        bucketed_df,
        ["bucket"],
        merge_bucket,
        "doc long, version int, start int, stop int",
    )


def _sample_suffixes(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Suffixes]:
    return (part for batch in batches for part in Suffixes.sample(batch, window))


def _batch_suffixes(parts: Iterable[Suffixes], window: int) -> Iterator[list[Suffixes]]:
    return batch_by_length(parts, _SUFFIXES_PER_RUN * 100 // max(window, 100))


def _sort_and_deduplicate(parts: list[Suffixes]) -> tuple[Suffixes, np.ndarray]:
    """Sort and deduplicate suffixes, clearing ``parts`` in place to free memory before sorting."""
    combined = Suffixes.joined(parts)
    parts.clear()
    return combined.sorted_distinct()


def _find_hot_seeds(df: DataFrame, window: int, threshold: int) -> np.ndarray:
    """Return hashes of the seeds with the most distinct contexts, based on a document sample."""

    def hash_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for suffix_batch in _batch_suffixes(_sample_suffixes(batches, window), window):
            yield {"seed": _sort_and_deduplicate(suffix_batch)[0].hashes()}

    sample_df = df.filter(F.pmod(F.hash("doc", "version"), F.lit(_SAMPLE_STRIDE)) == 0)
    counts_df = map_batches(sample_df, hash_seeds, "seed long").groupBy("seed").count()
    hot_seeds_df = counts_df.filter(
        F.col("count") * _SAMPLE_STRIDE > threshold
    ).orderBy(F.desc("count"))
    return np.array(
        [row.seed for row in hot_seeds_df.limit(_MAX_HOT_SEEDS).collect()], np.int64
    )


def _find_bucket_duplicate_spans(merged: MergedRuns, window: int) -> np.ndarray:
    """For each suffix with windows that also occur earlier, return the span covering them.

    Two windows that start ``offset`` bytes before their anchors are equal if the suffixes match
    that far backwards and for the remainder forwards. Each condition is a range in a sorted order.
    """
    seed_len = seed_bytes(window)
    matches_previous = merged.heads["shared"] >= seed_len
    candidates = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
    headers = merged.heads.take(candidates)
    before, after, lcp = (
        headers[name].copy() for name in ("before", "after", "shared")
    )
    reversed_context = bytes_before(
        merged.leads, merged.lead_ends[candidates], before, window - seed_len
    )[:, ::-1]
    left_order = np.argsort(build_sort_keys(reversed_context, before))
    left_lcp = common_prefix_lengths(reversed_context[left_order], before[left_order])
    left_ranks = np.argsort(left_order)
    ranks = position_ranks(headers)
    min_offset = np.full(len(headers), window)
    max_offset = np.full(len(headers), -1)
    for offset in range(window - seed_len + 1):
        eligible = np.flatnonzero((before >= offset) & (after >= window - offset))
        right_group = np.cumsum(lcp < window - offset)[eligible]
        left_group = np.cumsum(left_lcp < offset)[left_ranks[eligible]]
        content_ids, distinct = factorize(right_group * (len(headers) + 1) + left_group)
        min_ranks = np.full(len(distinct), len(headers))
        np.minimum.at(min_ranks, content_ids, ranks[eligible])
        duplicates = eligible[ranks[eligible] > min_ranks[content_ids]]
        min_offset[duplicates], max_offset[duplicates] = (
            np.minimum(min_offset[duplicates], offset),
            offset,
        )
    has_duplicate = max_offset >= 0
    return _build_spans(
        headers[has_duplicate],
        max_offset[has_duplicate],
        window - min_offset[has_duplicate],
    )


def _build_spans(
    headers: np.ndarray, before: np.ndarray, after: np.ndarray
) -> np.ndarray:
    spans = np.empty(len(headers), _SPAN_DTYPE)
    spans["doc"], spans["version"] = headers["doc"], headers["version"]
    spans["start"], spans["stop"] = (
        headers["anchor"] - before,
        headers["anchor"] + after,
    )
    return spans


def _merge_span_array(spans: np.ndarray) -> np.ndarray:
    """Merge an array of spans into the fewest spans that cover the same bytes."""
    spans = spans.take(np.lexsort((spans["start"], spans["version"], spans["doc"])))
    doc_offset = np.cumsum(is_run_start(spans["doc"], spans["version"])) << 32
    max_stop = np.maximum.accumulate(doc_offset + spans["stop"])
    is_start = doc_offset + spans["start"] > np.append(0, max_stop)[:-1]
    merged = spans[is_start]
    merged["stop"] = (max_stop - doc_offset)[np.roll(is_start, -1)]
    return merged


def _merge_document_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc", "version").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
    )
    run_id = F.count_if("opens").over(
        doc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    runs = flagged_df.withColumn("run", run_id).groupBy("doc", "version", "run")
    return runs.agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop(
        "run"
    )


def _text_without_spans(whole_characters: bool) -> Column:
    """Return the bytes of ``text`` outside its ``spans``, as a possibly invalid UTF-8 string."""

    def remove_spans(data: Column) -> Column:
        def align_offset(offset: Column, direction: int) -> Column:
            """Skip up to three UTF-8 continuation bytes if ``whole_characters`` is set."""
            aligned = offset + 3 * direction
            for distance in (2, 1, 0):
                byte = F.substring(data, offset + distance * direction + 1, 1)
                is_continuation = byte.between(F.lit(b"\x80"), F.lit(b"\xbf"))
                aligned = F.when(is_continuation, aligned).otherwise(
                    offset + distance * direction
                )
            return aligned if whole_characters else offset

        def slice_text(start: Column, stop: Column) -> Column:
            return F.substring(data, start + 1, stop - start).cast("string")

        starts = F.transform(
            F.array_prepend("spans.stop", 0), lambda pos: align_offset(pos, -1)
        )
        stops = F.transform("spans.start", lambda pos: align_offset(pos, 1))
        return F.array_join(
            F.zip_with(starts, F.array_append(stops, F.length(data)), slice_text), ""
        )

    # Bind the text as a lambda argument so it is cast to binary once, not once per slice.
    return F.transform(F.array(F.col("text").cast("binary")), remove_spans)[0]
