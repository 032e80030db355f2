"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the input
columns, and malformed rows are handled as described in ``depotbook.llm``. ``run`` checkpoints each
stage's output to Parquet, so executor loss or an interrupted run never recomputes a finished stage.
Stages with memory-intensive Python workers first release executor memory held by earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.llm.corpus import drop_rejected, drop_rejected_and_deduplicate
from depotbook.llm.exact_dedup import find_exact_duplicates
from depotbook.llm.quality_rules import apply_quality_rules
from depotbook.llm.queries import piece_report, read_documents
from depotbook.llm.simhash import find_near_duplicates
from depotbook.llm.suffix_dedup import remove_repeated_spans
from depotbook.llm.tasks import release_executor_memory
from depotbook.storage.files import Journal
from depotbook.storage.scratch import output_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    release_executor_memory(spark)
    return drop_rejected(docs, apply_quality_rules(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping the smallest id."""
    return drop_rejected_and_deduplicate(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the smallest id in each cluster."""
    return drop_rejected_and_deduplicate(
        docs, find_near_duplicates(docs, shingle_words=3, max_distance=3)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of 100+ bytes, drop emptied documents and recompute ``n_chars``."""
    release_executor_memory(spark)
    deduplicated = remove_repeated_spans(docs, min_bytes=100)
    if "n_chars" not in deduplicated.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(deduplicated.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per piece with its token ids."""
    release_executor_memory(spark)
    return piece_report(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Output is written under ``out_dir``, which defaults to a new directory in the shared folder.
    Rerunning with the same ``sf_dir`` and ``out_dir`` resumes after the last completed stage.
    """
    folder = output_folder(spark, out_dir)
    docs = read_documents(spark, sf_dir)
    journal = Journal(folder / "progress")
    progress = journal.latest() or {"input": sf_dir, "finished": {}}
    if progress["input"] != sf_dir:
        raise ValueError(f"{folder.path} holds a run over {progress['input']}")
    for name, stage in STAGES:
        if name not in progress["finished"]:
            attempt_dir = f"{name}/attempt-{len((folder / name).names()) + 1}"
            stage(spark, docs, sf_dir).write.parquet((folder / attempt_dir).path)
            progress["finished"][name] = attempt_dir
            journal.record(progress)
        docs = spark.read.parquet((folder / progress["finished"][name]).path)
    return docs
