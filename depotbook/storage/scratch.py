"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from depotbook.storage.files import Location, ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Writer options for large tables.
COMPRESSION_OPTIONS = {"compression": "zstd"}
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> Location:
    """Return the cluster's configured checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary directory that is deleted
    at application exit.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(ScratchFolder(Location(spark, tempfile.gettempdir())).path)
        path = sc.getCheckpointDir()
    return Location(spark, path)


def output_folder(spark: SparkSession, out_dir: str | None) -> Location:
    """Return a job's output location: ``out_dir``, or a new path under the shared directory."""
    if out_dir is not None:
        return Location(spark, out_dir)
    return shared_folder(spark) / f"output-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table in the shared directory and read it back.

    This truncates the lineage like a checkpoint. Parquet also gives Spark accurate size statistics
    for broadcast decisions and allows column pruning downstream. The table is deleted at
    application exit.
    """
    return _write_and_read_back(rows, ScratchFolder(shared_folder(rows.sparkSession)))


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Materialize the small result of a large shuffle and delete the shuffle files immediately."""
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete each action's shuffle files as soon as it completes.

    Spark otherwise keeps shuffle files until the next garbage collection, so they accumulate on
    executor disks over the course of a job.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


@contextmanager
def materialized(rows: DataFrame, compact: bool = False) -> Iterator[DataFrame]:
    """Materialize ``rows`` until the context exits, so streams do not accumulate scratch tables.

    ``compact`` enables stronger compression. Use it only for data that is never joined, since the
    smaller file size could lead Spark to broadcast a table that does not fit in memory.
    """
    folder = ScratchFolder(shared_folder(rows.sparkSession))
    try:
        yield _write_and_read_back(
            rows, folder, **(COMPRESSION_OPTIONS if compact else {})
        )
    finally:
        folder.discard()


def _write_and_read_back(
    rows: DataFrame, folder: ScratchFolder, **options: str
) -> DataFrame:
    rows.write.mode("append").options(**options).parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)
