"""Exact deduplication against a persistent digest index, using only DataFrame operations.

The index is a Parquet table, bucketed and sorted by digest. Each batch is reduced to its distinct
digests and repartitioned to match the buckets, so a sort-merge anti join finds new digests without
shuffling the index, regardless of its size. Document text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_text_with_hash,
    salted_join,
    doc_sort_key,
    get_shuffle_partitions,
)
from depotbook.storage.files import Journal, Location, ScratchFolder
from depotbook.storage.scratch import materialize, shared_folder

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 of ``text`` after collapsing ASCII whitespace runs to one space."""
    return F.unhex(
        F.sha2(F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "), 256)
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find duplicates within ``docs`` by running ``DigestIndex.add`` on an empty temporary index."""
    spark = docs.sparkSession
    return DigestIndex(spark, ScratchFolder(shared_folder(spark)).path).add(docs)


class DigestIndex:
    """Persistent index that maps the digest of every text seen so far to its canonical document.

    Args:
        path: The index directory. It is created if missing and can be reopened by later sessions.
        buckets: The bucket count, used only for a new index. Defaults to the number of shuffle
            partitions. Each task handles one bucket, so allow one per few million expected texts.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._spark = spark
        self._folder = Location(spark, path)
        layout = Journal(self._folder / "layout")
        if not layout.has_entries():
            layout.record({"buckets": buckets or get_shuffle_partitions(spark)})
        self.buckets = layout.latest()["buckets"]

    def add(self, docs: DataFrame) -> DataFrame:
        """Insert a batch's new digests and return the canonical document for each row.

        An already indexed text keeps its canonical document. For a new text, the row with the
        smallest ``doc_id`` is kept. Null and empty texts are treated as equal. The operation is
        idempotent: rerunning a batch, even after a partial failure, returns the same result and
        inserts no duplicate entries. Concurrent calls are not supported.

        Returns:
            For each input row, ``doc_id``, ``text_hash``, ``digest``, ``keep_id``, ``kept`` and
            ``group_size`` (the number of rows in this batch with that text, including duplicates).
        """
        with_digest = select_text_with_hash(docs).select(
            *DOC_KEY_COLUMNS, text_digest(F.col("text")).alias("digest")
        )
        doc_digests = materialize(with_digest)
        groups = materialize(
            doc_digests.groupBy("digest").agg(
                F.min(doc_sort_key()).alias("first"), F.count("*").alias("group_size")
            )
        )
        with self.registered() as table_name:
            candidates = groups.select("digest", "first.doc_id", "first.text_hash")
            self.merge_join(candidates, table_name, "anti").write.insertInto(table_name)
            group_sizes = groups.select("digest", "group_size")
            canonical_docs = materialize(
                self.merge_join(group_sizes, table_name, "inner")
            )
        same_id = F.col("doc_id").eqNullSafe(F.col("keep_id"))
        is_canonical = same_id & (F.col("text_hash") == F.col("keep_hash"))
        joined = salted_join(doc_digests, canonical_docs, "digest", spread_by="doc_id")
        return joined.select(
            *DOC_KEY_COLUMNS,
            "digest",
            "keep_id",
            "group_size",
            is_canonical.alias("kept"),
        )

    def merge_join(self, digests: DataFrame, table_name: str, how: str) -> DataFrame:
        """Join distinct digests to the registered index with a bucketed sort-merge join."""
        index = self._spark.table(table_name).hint("merge")
        return digests.repartition(self.buckets, "digest").join(index, "digest", how)

    @contextmanager
    def registered(self) -> Iterator[str]:
        """Temporarily register the index in the catalog and yield its table name.

        This is needed because Spark reads bucketing metadata only from the catalog.
        """
        table_name = f"digest_index_{uuid4().hex}"
        location = (
            (self._folder / "entries")
            .qualified.replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self._spark.sql(
            f"CREATE TABLE {table_name} (digest BINARY, keep_id BIGINT, keep_hash BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")
