"""Test both n-gram operators against a recursive Kneser-Ney reference implementation."""

import random
import zlib
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from depotbook.llm import arrays, ngrams, records, tasks
from depotbook.llm.corpus import select_text_with_hash
from depotbook.llm.hash_arrays import SortedHashArrays
from depotbook.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNeyModel
from depotbook.llm.lm_scoring import BackoffAutomaton, score_documents
from depotbook.llm.quality_rules import (
    SURFACE_COUNTS,
    apply_quality_rules,
    surface_counts,
    compute_text_gains,
)
from depotbook.llm.queries import language_model_scores, quality_verdicts
from depotbook.storage import scratch
from depotbook.storage.files import Location
from tests.building import row_multiset
from tests.llm import plainly
from tests.llm.writing import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose

TRAINING_TEXTS = [
    *(generate_prose(n, 10 * n) for n in range(30)),
    *EDGE_CASE_TEXTS,
    "ka lo",
    "ka lo",
    "ka " * 99,
]
EVAL_TEXTS = dict(
    enumerate(
        [*TRAINING_TEXTS[20:], generate_prose(77, 500), "never seen ka lo before"]
    )
)


@pytest.mark.parametrize("min_count", [1, 3])
def test_reference_probabilities_sum_to_one(min_count):
    reference = plainly.KneserNey(TRAINING_TEXTS, 3, min_count)
    assert tuple(reference.discounts[1]) != FALLBACK_DISCOUNTS
    for context in [(), (None,), ("ka", "lo"), ("unseen", "ka")]:
        words = [*reference.followers[()], "any other"]
        assert sum(reference.prob(context, word) for word in words) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "min_count", "hot_entries"),
    [(3, 1, 10**6), (3, 2, 0), (4, 2, 150), (1, 3, 20)],
)
def test_automaton_matches_reference_for_any_state_partitioning(
    spark, order, min_count, hot_entries
):
    reference = plainly.KneserNey(TRAINING_TEXTS, order, min_count)
    options = {"hot_entries": hot_entries}
    docs_df = documents(spark, EVAL_TEXTS)
    training_df = documents(spark, enumerate(TRAINING_TEXTS))
    scores_df = score_documents(
        docs_df, training_df, order=order, min_count=min_count, **options
    )
    expected = {n: reference.log_prob(text) for n, text in EVAL_TEXTS.items()}
    assert collect_by_id(scores_df, "score") == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("options", [{}, {"hot_entries": 150}])
def test_scores_include_singleton_ngrams(spark, options):
    reference = plainly.KneserNey(TRAINING_TEXTS, 3, 1)
    docs_df = documents(spark, EVAL_TEXTS)
    training_df = documents(spark, enumerate(TRAINING_TEXTS))
    scores_df = score_documents(docs_df, training_df, **options)
    expected = {n: reference.log_prob(text) for n, text in EVAL_TEXTS.items()}
    assert collect_by_id(scores_df, "score") == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize(("order", "min_count"), [(2, 1), (3, 3)])
def test_summed_gains_match_reference_for_any_model_partitioning(
    spark, monkeypatch, order, min_count
):
    monkeypatch.setattr(tasks, "FAN_OUT", 3)
    reference = plainly.KneserNey(TRAINING_TEXTS, order, min_count)
    model = KneserNeyModel.fit(
        documents(spark, enumerate(TRAINING_TEXTS)), order, min_count
    )
    expected = {
        n: reference.log_prob(text) - model.log_unknown * (len(plainly.words(text)) + 1)
        for n, text in EVAL_TEXTS.items()
    }
    for hot_entries in (0, 100, 10**6):
        gains_df = compute_text_gains(
            select_text_with_hash(documents(spark, EVAL_TEXTS)), model, hot_entries
        )
        assert collect_by_id(gains_df, "total") == pytest.approx(expected, abs=1e-3)


def test_ngram_counts_are_independent_of_bucket_size_and_fan_out(spark, monkeypatch):
    def collect_counts():
        counts_df = ngrams.count_ngrams(
            documents(spark, enumerate(TRAINING_TEXTS)), 3, 2
        )
        return row_multiset(
            counts_df.groupBy("n", "key", "context", "shorter", "count").sum("types")
        )

    expected = collect_counts()
    monkeypatch.setattr(tasks, "FAN_OUT", 2)
    monkeypatch.setattr(ngrams, "_TEXT_BYTES_PER_BUCKET", 1000)
    assert collect_counts() == expected


def test_training_rows_can_be_selected_by_predicate(spark):
    rows = [*enumerate(TRAINING_TEXTS), (None, "never seen ka lo before")]
    reference = plainly.KneserNey(TRAINING_TEXTS[::2], 3, 1)
    scores_df = score_documents(
        documents(spark, rows), F.col("doc_id") % 2 == 0, hot_entries=900
    )
    expected = {n: reference.log_prob(text) for n, text in rows}
    assert collect_by_id(scores_df, "score") == pytest.approx(expected, rel=1e-5)


def test_scores_match_reference_with_multiple_buckets(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "_TEXT_BYTES_PER_BUCKET", 5000)
    reference = plainly.KneserNey(TRAINING_TEXTS, 3, 1)
    docs_df = documents(spark, EVAL_TEXTS)
    training_df = documents(spark, enumerate(TRAINING_TEXTS))
    expected = {n: reference.log_prob(text) for n, text in EVAL_TEXTS.items()}
    assert collect_by_id(
        score_documents(docs_df, training_df), "score"
    ) == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("name", ["scores", "rules"])
def test_singleton_ngrams_use_bounded_scratch_space(spark, monkeypatch, tmp_path, name):
    rng = random.Random(1)
    words = [f"w{n}" for n in range(2000)]
    file_sizes = {}
    texts = [" ".join(rng.choices(words, k=1000)) for _ in range(200)]
    session = spark.newSession()
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        scratch,
        "shared_folder",
        lambda spark_session: Location(spark_session, str(tmp_path)),
    )

    def write_and_record_sizes(writer, *args):
        original_write(writer, *args)
        file_sizes.update(
            {file: file.stat().st_size for file in tmp_path.rglob("*.parquet")}
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_sizes)
    docs_df = documents(session, enumerate(texts))
    result_df = (
        score_documents(docs_df, docs_df)
        if name == "scores"
        else apply_quality_rules(docs_df)
    )
    assert result_df.count() == len(texts)
    assert 0 < sum(file_sizes.values()) < 2 * sum(map(len, texts))


def test_ngram_model_beats_unigram_baseline_on_held_out_text(spark, sample):
    scores = language_model_scores(spark, sample).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 1 for n in scores.doc_id
    ]
    held_out = scores[scores.held_out]
    assert held_out.base_score.sum() < held_out.score.sum() < 0


def test_surface_counts_match_reference_on_edge_cases(spark):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("aab  \n\r|é", k=n)) for n in range(150)),
    ]
    expected = [(n, *plainly.surface_counts(text)) for n, text in enumerate(texts)]
    counts_df = surface_counts(documents(spark, enumerate(texts)))
    assert row_multiset(counts_df, "doc_id", *SURFACE_COUNTS) == row_multiset(expected)


def test_surface_rules_at_threshold_boundaries(spark):
    def make_text(num_repeated, num_unique):
        return " ".join(["a"] * num_repeated + [f"w{n}" for n in range(num_unique)])

    docs_df = documents(
        spark,
        {
            0: make_text(0, 49),
            1: make_text(0, 50),
            2: make_text(30, 30),
            3: make_text(31, 30),
        },
    )
    assert collect_by_id(apply_quality_rules(docs_df), "base_failed") == {
        0: True,
        1: False,
        2: False,
        3: True,
    }


def test_singleton_word_has_lower_perplexity_than_unknown_word(spark):
    training_texts = [
        *(generate_prose(n) for n in range(20)),
        f"{generate_prose(20)} quay",
    ]
    # "xqzt" is synthetic junk. Both one-word documents are too short to be used for training.
    texts = dict(enumerate(["quay", "xqzt", *training_texts]))
    reference = plainly.KneserNey(training_texts, 2, 1)
    actual = collect_by_id(apply_quality_rules(documents(spark, texts)), "perplexity")
    expected = {
        n: 10 ** (-reference.log_prob(text) / (len(plainly.words(text)) + 1))
        for n, text in texts.items()
    }
    assert actual[0] < actual[1]
    assert actual == pytest.approx(expected, rel=1e-4)


def test_perplexity_band_is_per_language_and_keeps_duplicates(spark):
    rich_syllables = "ba de fi go hu ja ke li mo nu pa re si to vu wa xe yo"
    form_template = " ".join(f"field{n}" for n in range(200))
    rows = [(n, generate_prose(n), "plain") for n in range(150)]
    rows += [
        (n, generate_prose(n, 120, rich_syllables), "rich") for n in range(150, 250)
    ]
    rows += [(n, generate_prose(0), "plain") for n in range(250, 400)]
    # Synthetic outliers: templated forms and one document labelled with the wrong language.
    rows += [(n, f"{form_template} {n}", "plain") for n in range(1000, 1040)]
    rows += [(1040, generate_prose(1040, 120, rich_syllables), "plain")]
    verdicts = apply_quality_rules(
        documents(spark, rows), band=(0.2, 1.15), min_count=2
    ).collect()
    assert not any(row.base_failed for row in verdicts)
    assert {row.doc_id for row in verdicts if row.perplexity < row.lower_band} == {
        *range(1000, 1040)
    }
    assert {row.doc_id for row in verdicts if not row.kept} == {*range(1000, 1041)}


def test_quality_verdicts_agree_with_sample_labels(spark, sample, labelled):
    verdicts = (
        quality_verdicts(spark, sample).toPandas().set_index("doc_id").join(labelled)
    )
    assert verdicts[(verdicts.quality == 1) & ~verdicts.base_failed].kept.all()
    assert verdicts[verdicts.quality == 0].kept.mean() < 0.15


def test_known_text_needs_about_one_lookup_per_token():
    hashed_words = ngrams._hash_block_words(
        pa.record_batch({"doc_id": [1], "text": [generate_prose(1, 3000)]}), False
    )
    tokens = ngrams.TokenBlock.of(pa.table(ngrams._encode_word_block(hashed_words)))
    suffixes = {}
    suffix_keys = np.zeros(len(tokens), np.int64)
    for keys, ends in map(tokens.ngrams, (1, 2, 3)):
        suffixes.update(zip(keys.view(np.int64), suffix_keys[ends]))
        suffix_keys[ends] = keys.view(np.int64)
    weights = {
        "log_prob": -np.ones(len(suffixes)),
        "log_backoff": np.zeros(len(suffixes)),
    }
    entries = pa.table({"key": [*suffixes], "shorter": [*suffixes.values()], **weights})
    states = Mock(wraps=SortedHashArrays(entries))
    assert BackoffAutomaton(states, 3, -9).traverse(tokens).sum() == 1 - len(tokens)
    assert sum(len(call.args[0]) for call in states.get.call_args_list) < 1.2 * len(
        tokens
    )


@pytest.mark.parametrize("bits", [3, 12, 64])
def test_hashes_are_sorted_when_only_low_bits_differ(bits):
    hashes = np.random.default_rng(1).integers(2**bits, size=1000, dtype=np.uint64)
    sorted_hashes, sort_indices = arrays.sort_hashes(hashes)
    assert sorted_hashes.tolist() == sorted(hashes.tolist())
    assert sort_indices.tolist() == np.argsort(hashes, kind="stable").tolist()


@pytest.mark.parametrize("largest", [2**32 - 1, 2**32, 2**64 - 1])
def test_unpacks_parts_with_mixed_integer_widths(largest):
    parts = [[[0, 0], [1, 300]], [[], []], [[largest], [0]]]
    packed = pa.array(
        [records.pack_columns(np.array(part, np.uint64)) for part in parts]
    )
    columns, offsets = records.unpacked(packed)
    assert columns.astype(np.uint64).tolist() == [[0, 0, largest], [1, 300, 0]]
    assert offsets.tolist() == [0, 2, 2, 3]
