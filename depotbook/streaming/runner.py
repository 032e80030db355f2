"""Helpers for reading input tables as streams and running checkpointed streaming queries."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from depotbook.sources.schemas import SCHEMAS
from depotbook.sources.tables import Tables
from depotbook.storage.files import Location

BatchHandler = Callable[[DataFrame, int], None]

_partition_setting_lock = Lock()

# By default Spark silently skips files modified more than a week before the newest one, which can
# include moved or restored files. A 100-year limit effectively disables that check.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace:
    """Batch size, trigger and state store settings for a streaming query.

    Attributes:
        files_per_batch: Maximum files per micro-batch. A larger backlog takes several batches.
        every: Trigger interval, such as ``"5 minutes"``. If set, the query runs until stopped.
            Otherwise it processes the available files and terminates.
        state_partitions: Number of state store partitions for aggregations; defaults to one per
            core. Cannot be changed after the query first starts.
    """

    files_per_batch: int = 1_000
    every: str | None = None
    state_partitions: int | None = None


CATCH_UP = Pace()


def read_stream(tables: Tables, name: str, pace: Pace) -> DataFrame:
    """Read the named input table as a Parquet file stream with its declared schema."""
    location = Location(tables.spark, tables.path(name))
    if location.names() or not location.exists():
        tables.require(name)
    path = location.path
    if location.is_file():
        # The file source requires a directory or a glob, so build a glob matching only this file.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(
            parent_dir, "{" + re.sub(r"([^\w. -])", r"\\\1", file_name) + "}"
        )
    reader = tables.spark.readStream.schema(SCHEMAS[name]).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    return reader.option("maxFilesPerTrigger", pace.files_per_batch).parquet(path)


def run_stream(writer: DataStreamWriter, out: Location, name: str, pace: Pace) -> None:
    """Run a streaming query checkpointed under ``out``, propagating any failure."""
    _await_and_stop(_start(writer, out, name, pace))


def run_batches(
    stream: DataFrame, handler: BatchHandler, out: Location, name: str, pace: Pace
) -> None:
    """Call ``handler`` with each micro-batch and its batch ID.

    An interrupted batch is replayed when the query restarts, so ``handler`` must be idempotent.
    """
    run_stream(stream.writeStream.foreachBatch(handler), out, name, pace)


def run_aggregation(
    totals: DataFrame, handler: BatchHandler, out: Location, name: str, pace: Pace
) -> None:
    """Run an aggregation like ``run_batches``, passing ``handler`` the groups each batch updated.

    Every state store partition is committed in every batch. A session tuned for line-level shuffles
    has far more partitions than the aggregates need, so the count is overridden at query start.
    """
    conf = out.spark.conf
    conf_key = "spark.sql.shuffle.partitions"
    writer = totals.writeStream.outputMode("update").foreachBatch(handler)
    with _partition_setting_lock:
        original_partitions = conf.get(conf_key)
        conf.set(
            conf_key, pace.state_partitions or out.spark.sparkContext.defaultParallelism
        )
        try:
            query = _start(writer, out, name, pace)
        finally:
            conf.set(conf_key, original_partitions)
    _await_and_stop(query)


def _start(
    writer: DataStreamWriter, out: Location, name: str, pace: Pace
) -> StreamingQuery:
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    checkpoint = out / "checkpoints" / name
    return (
        writer.option("checkpointLocation", checkpoint.path).trigger(**trigger).start()
    )


def _await_and_stop(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
