"""Queries that run the text operators on a data folder containing ``documents`` and ``labels``.

Each returns a compact report, with digests in place of texts and token ids. Queries that train a
model hold out a fixed fraction of the documents for evaluation.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.llm.bpe import ByteBpe, encode_documents
from depotbook.llm.exact_dedup import find_exact_duplicates
from depotbook.llm.language_id import identify_languages
from depotbook.llm.lm_scoring import score_documents
from depotbook.llm.packing import pack_documents
from depotbook.llm.quality_classifier import classify_quality
from depotbook.llm.quality_rules import SURFACE_COUNTS, apply_quality_rules
from depotbook.llm.simhash import find_near_duplicates
from depotbook.llm.suffix_dedup import find_repeated_spans
from depotbook.llm.tokenizing import BlockTokenizer
from depotbook.llm.toxicity import score_toxicity

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
THRESHOLD = 0.3


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is labelled high quality, holding out 20%."""
    held_out = _is_in_fold(0, of=5)
    labels = _read_training_labels(spark, folder, "quality", held_out)
    return _scores_to_predictions(
        classify_quality(read_documents(spark, folder), labels), held_out
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    groups = find_exact_duplicates(read_documents(spark, folder))
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate cluster (Hamming distance at most 3)."""
    clusters = find_near_duplicates(
        read_documents(spark, folder), shingle_words=3, max_distance=3
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = ByteBpe.from_file(tokenizer_path(RANKS_FILE, tokenizer_dir))
    return encode_documents(
        read_documents(spark, folder), vocabulary, decoded=True
    ).select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of each document, holding out 25%."""
    docs = read_documents(spark, folder)
    held_out = _is_in_fold(2, of=4)
    predictions = identify_languages(docs, docs.filter(~held_out))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict and explain the probability that each document is labelled toxic, holding out 25%."""
    held_out = _is_in_fold(2, of=4)
    labels = _read_training_labels(spark, folder, "toxic", held_out)
    return _scores_to_predictions(
        score_toxicity(read_documents(spark, folder), labels), held_out
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into 1,024-token sequences."""
    return piece_report(read_documents(spark, folder), tokenizer_dir).drop("ids")


def piece_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 1,024-token sequences and return each piece with its ids and checksum."""
    tokenizer = BlockTokenizer.from_file(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    pieces = pack_documents(docs, tokenizer, sequence_tokens=1024, end_id=0)
    detail_cols = ["doc_tokens", "sequence_id", "offset", "source", "ids"]
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), *detail_cols
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's surface counts, perplexity and quality filter result."""
    result_cols = ["base_failed", "kept", "perplexity", "lower_band", "upper_band"]
    results = apply_quality_rules(read_documents(spark, folder))
    return results.select("doc_id", *SURFACE_COUNTS, *result_cols)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document's duplicate spans of 100+ bytes and hash the remaining text."""
    removed_bytes = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span.stop - span.start
    )
    return find_repeated_spans(read_documents(spark, folder), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under a trigram model, holding out 20%."""
    docs = read_documents(spark, folder)
    held_out = _is_in_fold(1, of=5)
    scores = score_documents(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def _is_in_fold(fold: int, of: int) -> Column:
    """Check fold membership by the CRC-32 of ``doc_id``; a null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out)
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _scores_to_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    detail_cols = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *detail_cols
    )
