"""Shuffle report lines as compressed Parquet blobs.

Report lines repeat long names. Shuffled row by row, they take several times their size in a file,
and as much again when a sort spills. Instead, each task serializes all its rows for one
destination into a small Parquet blob (the ``parcel`` column), and Spark shuffles the blobs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from depotbook.storage.shipping import ship_library

BATCH_ROWS = 10_000
_BLOCK_BYTES = 64 << 20

Batches = Iterator[pa.RecordBatch]


def map_arrow_tables(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.Table]], schema: StructType
) -> DataFrame:
    """Apply ``func`` to each partition's batches, matching its output to ``schema`` by name."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(schema.toNullable())

    def map_partition(batches: Batches) -> Batches:
        for table in func(batch for batch in batches if len(batch)):
            yield from table.select(arrow_schema.names).cast(arrow_schema).to_batches()
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, schema.toNullable())


def pack(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    write_options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(
        table, sink, compression="zstd", compression_level=3, **write_options
    )
    return sink.getvalue().to_pybytes()


def unpack(parcel: pa.Scalar, columns: Sequence[str] | None = None) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(parcel.as_buffer())).read(
        columns, use_threads=False
    )


def unpack_batches(batches: Batches) -> Iterator[pa.Table]:
    """Deserialize each blob in the ``parcel`` column into an Arrow table."""
    return (unpack(blob) for batch in batches for blob in batch["parcel"])


def coalesce_tables(
    chunks: Iterable[pa.Table | pa.RecordBatch], target_bytes: float = _BLOCK_BYTES
) -> Iterator[pa.Table]:
    """Merge consecutive chunks into contiguous tables, flushing on reaching ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(pa.table(chunk))
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= target_bytes:
            yield _concat_and_clear(buffer)
            buffered_bytes = 0
    if buffer:
        yield _concat_and_clear(buffer)


def _concat_and_clear(tables: list[pa.Table]) -> pa.Table:
    """Concatenate and clear ``tables``, one column at a time to avoid holding two full copies."""
    names = tables[0].column_names
    columns = pa.concat_tables(tables).columns
    tables.clear()
    return pa.table({name: columns.pop(0).combine_chunks() for name in names})


def pack_runs(df: DataFrame, keys: Sequence[str], position_col: str) -> DataFrame:
    """Serialize each run of rows with equal keys and consecutive positions into a ``parcel`` blob.

    Each output row also holds the keys, which must be dates or numbers, and the run's first
    position. Intended for input that is already mostly sorted.
    """
    index_cols = [*keys, position_col]

    def serialize_runs(batches: Batches) -> Iterator[pa.Table]:
        for batch in map(pa.table, batches):
            is_boundary = np.diff(batch[position_col].to_numpy()) != 1
            for values in (batch[name].to_numpy() for name in keys):
                is_boundary |= values[1:] != values[:-1]
            starts, payload = [0, *np.flatnonzero(is_boundary) + 1], batch.drop_columns(
                index_cols
            )
            runs = [
                pack(payload[start:stop])
                for start, stop in pairwise([*starts, len(batch)])
            ]
            yield batch.select(index_cols).take(starts).append_column("parcel", [runs])

    schema = StructType([df.schema[name] for name in index_cols]).add(
        "parcel", "binary"
    )
    return map_arrow_tables(df, serialize_runs, schema)


def unpack_runs_in_order(
    runs: DataFrame, keys: Sequence[str], position_col: str, schema: StructType
) -> DataFrame:
    """Deserialize ``pack_runs`` output into rows partitioned by key and sorted by position.

    Only the blobs need sorting. Columns of ``schema`` missing from a blob are filled with nulls.
    """

    def deserialize_runs(batches: Batches) -> Iterator[pa.Table]:
        for batch in batches:
            for index, payload in enumerate(map(unpack, batch["parcel"])):
                columns = dict.fromkeys(schema.names, pa.nulls(len(payload)))
                columns |= {
                    name: pa.repeat(batch[name][index], len(payload)) for name in keys
                }
                columns[position_col] = batch[position_col][index].as_py() + np.arange(
                    len(payload)
                )
                yield pa.table(
                    columns | dict(zip(payload.column_names, payload.columns))
                )

    return map_arrow_tables(
        runs.repartition(*keys).sortWithinPartitions(*keys, position_col),
        deserialize_runs,
        schema,
    )
