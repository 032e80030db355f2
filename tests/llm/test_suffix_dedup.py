"""Test repeated spans against a sliding-window reference, and the k-way merge against sorting."""

import random
from hashlib import sha256
from os.path import commonprefix

import pytest

from depotbook.llm import tasks
from depotbook.llm.loser_tree import merge_runs
from depotbook.llm.queries import repeated_passages
from depotbook.llm.suffix_dedup import find_repeated_spans, remove_repeated_spans
from tests.building import row_multiset
from tests.llm import plainly
from tests.llm.writing import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose


def lcp_lengths(strings):
    return [len(commonprefix(pair)) for pair in zip([b"", *strings], strings)]


@pytest.mark.parametrize("count", [0, 1, 2, 5, 16, 37])
def test_merging_front_coded_runs_returns_sort_order_and_lcps(count):
    rng, strings, runs = random.Random(count), [], []
    for _ in range(count):
        sizes = [rng.randrange(7) for _ in range(rng.randrange(30))]
        run = sorted(bytes(rng.choices(b"\0ab", k=size)) for size in sizes)
        entries = enumerate(zip(run, lcp_lengths(run)), len(strings))
        runs.append([(index, lcp, string[lcp:]) for index, (string, lcp) in entries])
        strings += run
    order, lcps = merge_runs(runs)
    assert sorted(order) == list(range(len(strings)))
    assert [strings[index] for index in order] == sorted(strings)
    assert lcps == lcp_lengths(sorted(strings))


def make_overlapping_texts(size):
    """Generate periodic and random texts that share substrings with lengths around ``size``."""
    rng = random.Random(size)
    boilerplate = generate_prose(0)[: size + 30]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 16_000),
        "a" * 3 * size,
        "ab" * size,
        "\0" * (size + 1),
    ]
    for index in range(400):
        source_text = rng.choice(texts[len(EDGE_CASE_TEXTS) :])
        start = rng.randrange(len(source_text))
        parts = [
            source_text[
                start : start + rng.choice([size - 1, size, size + 1, 3 * size])
            ],
            "".join(rng.choices("aé\0", k=rng.randrange(size))),
            boilerplate * (index % 2),
            generate_prose(index, 5),
        ]
        texts.append("".join(rng.sample(parts, len(parts))))
    return dict(
        zip(rng.sample(range(-999, 999), len(texts) + 2), [*texts, *texts[11:13]])
    )


@pytest.mark.parametrize(
    ("size", "crowded_above", "fan_out"),
    [(100, 50_000, 99), (100, 1, 2), (16, 50_000, 3), (37, 100, 99), (300, 1, 99)],
)
def test_spans_match_reference_for_any_suffix_partitioning(
    spark, monkeypatch, size, crowded_above, fan_out
):
    monkeypatch.setattr(tasks, "FAN_OUT", fan_out)
    texts = make_overlapping_texts(size)
    spans_df = find_repeated_spans(
        documents(spark, texts), min_bytes=size, crowded_above=crowded_above
    )
    rows = spans_df.collect()
    expected = plainly.repeated_spans(texts, size)
    assert {row.doc_id: list(map(tuple, row.spans)) for row in rows} == expected
    assert all(
        row.kept == plainly.remove_spans(texts[row.doc_id], row.spans) for row in rows
    )


def test_span_removal_respects_utf8_character_boundaries(spark):
    passage = generate_prose(0)
    texts = {1: f"ä{passage}漢", 2: f"x Ĥ{passage}漣 y", 3: passage, 4: None, 5: ""}
    deduplicated_df = remove_repeated_spans(documents(spark, texts))
    assert collect_by_id(deduplicated_df, "text") == {
        1: texts[1],
        2: "x Ĥ漣 y",
        4: None,
        5: "",
    }


def test_removes_only_repeated_bytes_from_sample(spark, sample, labelled):
    expected = []
    for doc_id, spans in plainly.repeated_spans(labelled.text.to_dict(), 100).items():
        text = labelled.text[doc_id]
        size = len(text.encode())
        remaining = plainly.remove_spans(text, spans)
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining),
                len(spans),
                sha256(remaining).hexdigest(),
            )
        )
    assert row_multiset(repeated_passages(spark, sample)) == row_multiset(expected)
