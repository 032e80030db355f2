"""Helpers for running vectorized code over Arrow batches on executors, in bounded-size blocks."""

from __future__ import annotations

import ctypes
import math
import platform
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from depotbook.storage.shipping import ship_library

BLOCK_BYTES = 2 << 20
# Maximum buckets per block. With more, the chunks would be too small to pack efficiently.
FAN_OUT = 16_384
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_PREAGGREGATE_ROWS = 1_500_000

Columns = Mapping[str, Any] | pa.Table
# Splits a partition's batches into a given number of buckets.
Partitioner = Callable[[Iterator[pa.RecordBatch], int], Iterable[Columns]]
Item = TypeVar("Item")


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's batches; it must yield the ``schema`` columns by name."""
    _prepare_session(rows.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(_iter_nonempty_batches(batches)):
            yield from _to_arrow_table(columns, arrow_schema).to_batches()
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    key: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    _prepare_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        result = _to_arrow_table(func(group), arrow_schema)
        release_memory()
        return result

    return rows.groupBy(*key).applyInArrow(process_group, schema)


def partition_into_buckets(
    partition_func: Callable[[int], DataFrame],
    repartition_func: Partitioner,
    buckets: int,
) -> DataFrame:
    """Partition packed data into any number of buckets, in as few passes as ``FAN_OUT`` allows.

    ``partition_func`` returns packed chunks for a given bucket count. Above ``FAN_OUT`` it is
    called with a smaller count, and ``repartition_func`` subdivides its output, sorted by
    ``bucket``. Both must use ``hash_to_bucket``.
    """
    levels = max(math.ceil(math.log(buckets, FAN_OUT)), 1)
    initial_count, *finer_counts = (
        round(buckets ** (level / levels)) for level in range(1, levels + 1)
    )
    bucketed_df = partition_func(initial_count)
    for count in finer_counts:
        sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket"
        )
        bucketed_df = map_batches(
            sorted_df, partial(repartition_func, buckets=count), bucketed_df.schema
        )
    return bucketed_df


def hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map 64-bit hashes to equal-width ranges, so that finer buckets subdivide coarser ones."""
    scaled = hashes.view(np.uint64) >> 32
    scaled *= buckets
    scaled >>= 32
    return scaled.view(np.int64)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    added_schema: str,
    consumed: Sequence[str] = ("text",),
) -> DataFrame:
    """Replace the ``consumed`` columns with those that ``func`` returns for each block of rows.

    Blocks are sized by the first of the consumed columns.
    """
    passthrough_fields = [field for field in docs.schema if field.name not in consumed]
    passthrough_names = [field.name for field in passthrough_fields]

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks(batches, consumed[0]):
            yield {name: block[name] for name in passthrough_names} | func(block)

    return map_batches(
        docs,
        process_blocks,
        StructType([*passthrough_fields, *StructType.fromDDL(added_schema)]),
    )


def blocks(
    batches: Iterable[pa.RecordBatch], size_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of whole rows, each with about ``BLOCK_BYTES`` of ``size_col``."""
    for batch in batches:
        for chunk in slice_by_size(
            pc.binary_length(batch[size_col]).to_numpy(), BLOCK_BYTES
        ):
            yield batch[chunk]


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices, each with a total size of at most ``limit`` plus one item."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = np.flatnonzero(np.diff(starts // limit, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*boundaries, len(sizes)])]


def batch_by_length(items: Iterable[Item], limit: int) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once their total length reaches ``limit``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += len(item)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if size:
        yield batch


def preaggregate_counts(
    parts: Iterable[Columns], key: Sequence[str]
) -> Iterator[pa.Table]:
    """Partially sum ``count`` by ``key`` before a shuffle, using a bounded buffer."""

    def sum_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(key, use_threads=False)
        return groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    buffer = []
    for part in parts:
        buffer.append(pa.table(part))
        if sum(map(len, buffer)) > _MAX_PREAGGREGATE_ROWS:
            buffer = [sum_counts(buffer)]
            if len(buffer[0]) > _MAX_PREAGGREGATE_ROWS // 2:
                yield buffer.pop()
    if buffer:
        yield sum_counts(buffer)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library, and cap Arrow batches at a few blocks unless already configured.

    Several off-heap copies of a batch are held while it is transferred to a Python worker.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * BLOCK_BYTES)


def _iter_nonempty_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches, releasing unused memory after each one."""
    for batch in batches:
        if batch.num_rows:
            yield batch
            release_memory()


def _to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return pa.table({name: columns[name] for name in schema.names}).cast(schema)


def release_memory() -> None:
    """Return freed memory to the OS, since a reused Python worker would stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def release_executor_memory(spark: SparkSession) -> None:
    """Request a GC on the executors to release heap and buffers left unused by earlier jobs.

    A JVM stays at its peak usage until a full GC, and colocated Python workers need that memory.
    Spark assigns tasks round-robin, so every idle executor gets one.
    """
    sc = spark.sparkContext
    cores = int(spark.conf.get("spark.executor.cores", "1"))
    is_local = sc.master.partition("[")[0] == "local"
    num_executors = 1 if is_local else math.ceil(sc.defaultParallelism / cores)
    collect_garbage = F.java_method(F.lit("java.lang.System"), F.lit("gc"))
    spark.range(num_executors, numPartitions=num_executors).select(
        collect_garbage
    ).collect()
