"""Test operators and pipeline stages on nulls, duplicates, long texts and column name conflicts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from depotbook.llm.bpe import encode_documents
from depotbook.llm.exact_dedup import find_exact_duplicates
from depotbook.llm.language_id import identify_languages
from depotbook.llm.lm_scoring import score_documents
from depotbook.llm.packing import pack_documents
from depotbook.llm.quality_classifier import classify_quality
from depotbook.llm.quality_rules import apply_quality_rules
from depotbook.llm.simhash import find_near_duplicates
from depotbook.llm.suffix_dedup import find_repeated_spans
from depotbook.llm.toxicity import score_toxicity
from tests.llm.writing import EDGE_CASE_TEXTS, documents, labels, generate_prose

NULL_TEXT = 0
EMPTY_TEXT = 1
REPEATED = 50
SHARED_ID = 51
LONG = 52
COPY = 53
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(REPEATED, generate_prose(1))] * 2,
    (SHARED_ID, generate_prose(2), None, None),
    (SHARED_ID, generate_prose(3)),
    (
        LONG,
        generate_prose(
            4, 450_000, "ba de fi go hu ja ke li mo nu pa re si to vu wa xe yo"
        )
        + "z" * 9000,
    ),
    (COPY, generate_prose(1)),
    (None, generate_prose(5)),
    (None, generate_prose(1)),
]
CONFLICTING_COLUMNS = (
    "text_hash kept score row first n digest keep_id fingerprint spans doc version salt ids start "
    "label features terms total key queue count"
).split()
STAGES = dict(corpus_pipeline.STAGES[:-1])

# Expected output of each operator for null or empty text.
NULL_TEXT_RESULTS = {
    "quality": {},
    "exact": {"keep_id": NULL_TEXT, "group_size": 2},
    "near": {"fingerprint": 0, "component_id": NULL_TEXT},
    "bpe": {"ids": b"", "decoded": ""},
    "language": {"lang_pred": "und", "score": 0},
    "toxicity": {"terms": [], "evidence": []},
    "packing": {"doc_tokens": 1},
    "rules": {"n_words": 0, "base_failed": True, "kept": False},
    "spans": {"n_bytes": 0, "spans": [], "kept": b""},
    "model": {"n_tokens": 1, "n_known": 1},
}


@pytest.fixture(scope="module")
def inputs(spark):
    """Return edge-case, empty and single all-null-row DataFrames, each with conflicting columns."""
    extra_columns = {
        name: F.lit("theirs") for name in [*CONFLICTING_COLUMNS, "odd.name"]
    }
    return [
        documents(spark, rows).withColumns(extra_columns)
        for rows in (ROWS, [], [(None,) * 4])
    ]


class TestOperators:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(spark, inputs, vocabulary, tokenizer, ahead):
        labels_df = labels(
            spark, [(REPEATED, 1), (REPEATED, 0), (3, 0), (4, None), (None, 1), (99, 1)]
        )
        operators = {
            "quality": lambda df: classify_quality(df, labels_df),
            "exact": find_exact_duplicates,
            "near": find_near_duplicates,
            "bpe": lambda df: encode_documents(df, vocabulary, decoded=True),
            "language": lambda df: identify_languages(df, df),
            "toxicity": lambda df: score_toxicity(df, labels_df),
            "packing": lambda df: (
                pack_documents(df, tokenizer)
                .filter("start = 0")
                .select("doc_id", "doc_tokens")
            ),
            "rules": apply_quality_rules,
            "spans": find_repeated_spans,
            "model": lambda df: score_documents(df, df),
        }
        return ahead(lambda name: [operators[name](df).toArrow() for df in inputs])

    @pytest.mark.parametrize("name", NULL_TEXT_RESULTS)
    def test_returns_expected_result_for_every_row(self, results, name):
        full, empty, nulls = results[name].result()
        assert (empty.num_rows, empty.schema.names) == (0, full.schema.names)
        assert nulls["doc_id"].to_pylist() == [None]
        rows = full.to_pylist()
        assert Counter(row["doc_id"] for row in rows) == Counter(row[0] for row in ROWS)
        assert not any("theirs" in row.values() for row in rows)
        first, second = (row for row in rows if row["doc_id"] == REPEATED)
        assert first == (
            pytest.approx(second) if name in ("quality", "model") else second
        )
        for row in rows:
            if row["doc_id"] in (NULL_TEXT, EMPTY_TEXT):
                assert {
                    column: row[column] for column in NULL_TEXT_RESULTS[name]
                } == NULL_TEXT_RESULTS[name]
            if name in ("quality", "language", "toxicity"):
                assert 0 <= row["score"] <= 1


class TestStages:
    DROPPED = {
        "quality_rules": range(len(EDGE_CASE_TEXTS)),
        "exact_dedup": [EMPTY_TEXT, REPEATED, COPY, None],
        "simhash_near_dedup": [EMPTY_TEXT, 2, REPEATED, COPY, None],
        "suffix_array_dedup": [COPY, None],
    }

    @pytest.fixture(scope="class")
    @staticmethod
    def results(spark, inputs, ahead):
        return ahead(
            lambda name: [STAGES[name](spark, df, "").toArrow() for df in inputs]
        )

    @pytest.mark.parametrize("name", STAGES)
    def test_drops_only_expected_rows_and_preserves_columns(self, results, name):
        full, empty, nulls = results[name].result()
        columns = ["doc_id", "text", "lang", "source", *CONFLICTING_COLUMNS, "odd.name"]
        assert (empty.num_rows, empty.schema.names, full.schema.names) == (
            0,
            columns,
            columns,
        )
        assert all(
            set(full[column].to_pylist()) == {"theirs"}
            for column in CONFLICTING_COLUMNS
        )
        assert nulls["text"].to_pylist() == [None] * (name != "quality_rules")
        retained_ids = Counter(full["doc_id"].to_pylist())
        assert retained_ids + Counter(self.DROPPED[name]) == Counter(
            row[0] for row in ROWS
        )
