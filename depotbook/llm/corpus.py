"""Helpers for identifying documents and joining per-document results back to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.storage.scratch import materialize

DOC_KEY_COLUMNS = ["doc_id", "text_hash"]

# Broadcast threshold for tables with a few numeric columns, equivalent to about 64 MB.
MAX_BROADCAST_ROWS = 1_000_000


def text_or_empty(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def select_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``extra_cols`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        *extra_cols,
        text_or_empty(docs).alias("text"),
    )


def select_text_with_hash(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Like ``select_text``, but add a ``text_hash`` to distinguish rows that share an id."""
    return select_text(
        docs, F.xxhash64(text_or_empty(docs)).alias("text_hash"), *extra_cols
    )


def doc_sort_key() -> Column:
    """Return a sort key that orders documents by ascending id (nulls last), then by text hash."""
    return F.struct(F.col("doc_id").isNull().alias("nameless"), *DOC_KEY_COLUMNS)


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def normalize_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, ignoring other values and resolving conflicts to 1."""
    typed = labels.select(F.col("doc_id").cast("long"), F.col("label").try_cast("int"))
    valid = typed.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    return valid.groupBy("doc_id").agg(F.max("label").alias("label"))


def broadcast_if_small(df: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small; larger ones use a shuffle join.

    Pass ``size`` to override the row count when the rows contain arrays.
    """
    size = df.count() if size is None else size
    return F.broadcast(df) if size <= MAX_BROADCAST_ROWS else df


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner-join ``df`` to a ``lookup`` table that is unique on ``key``, salting to handle skew.

    The salt is derived from ``spread_by`` and distributes each key's rows across all partitions.
    Each lookup row is replicated only for the salt values that occur with its key.
    """
    salt = F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(df.sparkSession)))
    salted = df.withColumn("salt", salt)
    salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "salt"]).drop("salt")


def drop_rejected(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose document key has ``kept`` set to false in ``decisions``."""
    return _filter_by_doc_keys(docs, _get_rejected_keys(decisions), "anti")


def select_rejected(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``drop_rejected`` removes."""
    return _filter_by_doc_keys(docs, _get_rejected_keys(decisions), "semi")


def _get_rejected_keys(decisions: DataFrame) -> DataFrame:
    return materialize(
        decisions.filter(~F.col("kept")).select(*DOC_KEY_COLUMNS).distinct()
    )


def drop_rejected_and_deduplicate(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Like ``drop_rejected``, but also deduplicate rows with the same id and text."""
    key_stats = decisions.groupBy(*DOC_KEY_COLUMNS).agg(
        F.max("kept").alias("kept"), F.count("*").alias("n")
    )
    rejected_or_duplicate_keys = materialize(
        key_stats.filter(~F.col("kept") | (F.col("n") > 1))
    )
    unique_docs = _filter_by_doc_keys(docs, rejected_or_duplicate_keys, "anti")
    duplicate_docs = _filter_by_doc_keys(
        docs, rejected_or_duplicate_keys.filter("kept"), "semi"
    )
    deduplicated = duplicate_docs.groupBy(
        docs["doc_id"], F.xxhash64(text_or_empty(docs))
    ).agg(F.first(F.struct("*")).alias("row"))
    return unique_docs.union(deduplicated.select("row.*"))


def _filter_by_doc_keys(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    join_keys = broadcast_if_small(doc_keys.select(*DOC_KEY_COLUMNS))
    same_text = F.xxhash64(text_or_empty(docs)) == join_keys["text_hash"]
    return docs.join(
        join_keys, docs["doc_id"].eqNullSafe(join_keys["doc_id"]) & same_text, how
    )
