"""Test BPE against tiktoken and tokenizers, and sequence packing against a sequential reference."""

import random
import tracemalloc
import zlib
from fractions import Fraction
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as some
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from depotbook.llm.bpe import SPLIT_PATTERN, ByteBpe, decode_documents, encode_documents
from depotbook.llm.chunk_memory import ChunkCache
from depotbook.llm.packing import assemble_sequences, pack_documents
from depotbook.llm.queries import (
    RANKS_FILE,
    TOKENIZER_FILE,
    packed_pieces,
    tokenizer_path,
)
from depotbook.llm.round_robin import DeficitRoundRobin
from depotbook.llm.tokenizing import BlockTokenizer
from depotbook.llm.transducer import MergeTransducer, Utf8StreamDecoder
from tests.building import row_multiset
from tests.llm import plainly
from tests.llm.writing import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose

TEST_CHARACTERS = "ab 's\n\t1.é\xa0\u2003漢\x1c\x85"
TOKENIZER_EDGE_CASES = [
    *(text or "" for text in EDGE_CASE_TEXTS),
    *(char * 700 for char in "a= \n0é"),
    *("".join(random.Random(n).choices(TEST_CHARACTERS, k=60)) for n in range(300)),
]


def reference_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def library_tokenizer(name):
    reference = Tokenizer.from_file(str(tokenizer_path(name)))
    reference.encode_special_tokens = True
    return reference


def reference_ids(texts, name=TOKENIZER_FILE):
    return [
        library_tokenizer(name).encode(text, add_special_tokens=False).ids
        for text in texts
    ]


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, labelled, name):
    vocabulary = ByteBpe.from_file(tokenizer_path(name))
    texts = [*TOKENIZER_EDGE_CASES, *labelled.text[:150]]
    encoded_df = encode_documents(documents(spark, enumerate(texts)), vocabulary)
    actual = collect_by_id(encoded_df, "ids")
    expected = list(map(reference_encoding(vocabulary.ranks).encode_ordinary, texts))
    assert [unpacked(actual[n]) for n in range(len(texts))] == expected
    assert collect_by_id(decode_documents(encoded_df, vocabulary), "text") == dict(
        enumerate(texts)
    )


@pytest.mark.parametrize("max_states", [5, 100_000])
def test_transducer_matches_tiktoken_with_random_merges_and_state_eviction(max_states):
    rng = random.Random(5)
    for _ in range(30):
        tokens = [b"a", b"b", b"c"]
        tokens += (b"".join(rng.choices(tokens, k=2)) for _ in range(25))
        unique_tokens = dict.fromkeys(
            [*(bytes([byte]) for byte in range(256)), *tokens]
        )
        ranks = {token: rank for rank, token in enumerate(unique_tokens)}
        transducer = MergeTransducer(ranks, max_states)
        reference = reference_encoding(ranks)
        for text in ("".join(rng.choices("aabc", k=70)) for _ in range(20)):
            assert unpacked(
                transducer.encode(text.encode())
            ) == reference.encode_ordinary(text)


def test_tokens_are_emitted_after_a_bounded_lookahead(vocabulary):
    transducer = MergeTransducer(vocabulary.ranks)
    for piece in (
        b"a" * 20_000,
        b"-" * 20_000,
        generate_prose(0, 5000).replace(" ", "").encode(),
    ):
        transducer.encode(piece)
    assert transducer.longest_lookahead() < 2 * max(map(len, vocabulary.ranks))


@settings(database=None, derandomize=True, max_examples=500, deadline=None)
@given(
    some.lists(
        some.lists(
            some.sampled_from(b"a\x80\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff")
        )
    )
)
def test_streaming_decode_matches_one_shot_decode(chunks):
    decoder = Utf8StreamDecoder()
    chunks = list(map(bytes, chunks))
    actual = "".join(map(decoder.feed, chunks)) + decoder.close()
    assert actual == b"".join(chunks).decode(errors="replace")


def test_multibyte_character_is_emitted_on_its_last_token(vocabulary):
    ids = unpacked(vocabulary.encode("📦"))
    *pending, last, unknown, flushed = vocabulary.decode_stream(
        [[token_id] for token_id in (*ids, 99_999)]
    )
    assert (
        pending
        and not any(pending)
        and (last, unknown, flushed) == ("📦", "\ufffd", "")
    )


def block_ids(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


def test_trailing_spaces_are_tokenized_independently_of_next_text():
    # Synthetic vocabulary: all single bytes plus one token for two spaces.
    tokens = [*sorted(ByteLevel.alphabet()), "ĠĠ"]
    reference = Tokenizer(
        BPE({token: n for n, token in enumerate(tokens)}, [("Ġ", "Ġ")])
    )
    reference.pre_tokenizer = ByteLevel(add_prefix_space=False)
    texts = ["a  ", "b ", " ", "c   d"]
    expected = [reference.encode(text).ids for text in texts]
    assert block_ids(BlockTokenizer(reference.to_str()), texts) == expected


@settings(deadline=None, max_examples=300)
@given(some.lists(some.text(TEST_CHARACTERS + "\0", max_size=24), max_size=8))
def test_cached_chunks_return_same_token_ids(tokenizer, texts):
    expected = reference_ids(texts)
    assert [block_ids(tokenizer, texts) for _ in range(2)] == [expected, expected]


@pytest.mark.parametrize("slots, asked_again", [(1, 5), (1 << 16, 3)])
def test_colliding_or_oversized_chunks_are_retokenized(slots, asked_again):
    ids = {b"a": [1], b"a\0": [70_000, 0], b"b" * 15: [2] * 7}
    ids |= {b"b" * 16: [3], b"b" * 15 + b"c": [4], b"d" * 8: [5] * 8}
    packed = {
        chunk: np.array(chunk_ids, "<u4").tobytes() for chunk, chunk_ids in ids.items()
    }
    miss_counts = []

    def tokenize(chunks):
        miss_counts.append(len(chunks))
        return pa.array(map(packed.get, chunks.to_pylist()), pa.large_binary())

    chunk_cache = ChunkCache(np.dtype("<u4"), slots)
    for _ in range(2):
        assert chunk_cache.ids_of(pa.array(list(packed)), tokenize).to_pylist() == list(
            packed.values()
        )
    assert miss_counts == [len(packed), asked_again]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_block_tokenizer_matches_tokenizers_library(name):
    ids, offsets = BlockTokenizer.from_file(tokenizer_path(name)).encode(
        pa.array(TOKENIZER_EDGE_CASES)
    )
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == reference_ids(TOKENIZER_EDGE_CASES, name)


@pytest.mark.parametrize(
    ("totals", "weights", "round_tokens"),
    [
        ([640, 256, 128], [5, 2, 1], 21),
        ([90, 700, 300, 1], [16, 8, 8, 32], 13),
        ([900, 9], [63, 1], 8),
    ],
)
def test_schedule_slices_match_sequential_deficit_round_robin(
    totals, weights, round_tokens
):
    schedule = DeficitRoundRobin(
        np.array(totals), np.array(weights, float), round_tokens
    )
    expected = plainly.deficit_round_robin(
        totals, list(map(Fraction, weights)), round_tokens
    )
    for queue, total in enumerate(totals):
        positions = []
        for offset in range(0, total, 37):
            turns = schedule.turns(
                *np.array([[queue], [offset], [min(37, total - offset)]])
            )
            positions += [
                start + n
                for start, size in zip(turns.position, turns.length)
                for n in range(size)
            ]
        assert positions == [
            position
            for position, scheduled_queue in enumerate(expected)
            if scheduled_queue == queue
        ]


def test_sample_is_packed_without_gaps_and_with_stable_source_mix(
    spark, sample, labelled
):
    pieces = (
        packed_pieces(spark, sample).toPandas().sort_values(["sequence_id", "offset"])
    )
    ends = 1024 * pieces.sequence_id + pieces.offset + pieces.length
    assert (ends == pieces.length.cumsum()).all()
    assert (pieces.offset + pieces.length).max() == 1024 and pieces.length.min() > 0
    mixtures = pieces.pivot_table("length", "sequence_id", "source", "sum").iloc[:-1]
    assert (mixtures - mixtures.mean()).abs().max(axis=None) < len(mixtures.columns)

    expected = dict(zip(labelled.index, reference_ids(labelled.text)))
    for doc_id, doc_pieces in pieces.groupby("doc_id"):
        ids = np.array([*expected[doc_id], 0], "<u4")
        assert (
            doc_pieces.start + doc_pieces.length == doc_pieces.length.cumsum()
        ).all()
        assert set(doc_pieces.doc_tokens) == {doc_pieces.length.sum()} == {len(ids)}
        assert list(doc_pieces.ids_crc32) == list(
            map(zlib.crc32, np.split(ids, doc_pieces.start[1:]))
        )


def test_configured_shares_hold_until_source_is_exhausted(spark, tokenizer, many_tasks):
    sources = ["web"] * 30 + ["books"] * 6 + [None] * 3 + ["a", "b"]
    docs_df = documents(
        spark,
        [(n, generate_prose(n), "xx", source) for n, source in enumerate(sources)],
    )
    options = {
        "sequence_tokens": 100,
        "shares": {"books": 0.5, None: 0.1},
        "max_queues": 3,
    }
    packed_df = pack_documents(docs_df, tokenizer, **options)
    pieces = packed_df.toPandas().fillna({"source": "none"})
    mixtures = pieces.pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    )
    exhausted_at = mixtures.books.sum() // 50
    assert mixtures.books[:exhausted_at].between(48, 52).all()
    assert mixtures.none[:exhausted_at].between(8, 12).all()
    assert mixtures.none[exhausted_at + 1 : exhausted_at + 9].between(18, 22).all()
    assert (mixtures.sum(axis=1)[:-1] == 100).all()
    assert row_multiset(
        pack_documents(docs_df.repartition(7), tokenizer, **options)
    ) == row_multiset(packed_df)


def test_per_sequence_shares_hold_with_1000_sources(spark, tokenizer):
    rows = [(n, " a b c" * 7, "xx", f"site{n % 1000}") for n in range(2000)]
    pieces = pack_documents(documents(spark, rows), tokenizer).toPandas()
    pieces = pieces.sort_values(["sequence_id", "offset"])
    ends = 1024 * pieces.sequence_id + pieces.offset + pieces.length
    assert (ends == pieces.length.cumsum()).all()
    mixtures = pieces.pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    )
    assert (mixtures.iloc[:-1] - 1024 / 1000).abs().max(axis=None) < 2

    assert pieces.groupby("source").doc_id.is_monotonic_increasing.all()
    ids_by_doc = pieces.groupby("doc_id").ids.agg(b"".join)
    assert list(map(unpacked, ids_by_doc)) == [
        [*reference_ids([" a b c" * 7])[0], 0]
    ] * len(rows)


@pytest.mark.parametrize(
    ("words", "lengths"), [(19, [16, 4]), (20, [16, 16]), (15, [16])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer, words, lengths
):
    pieces_df = pack_documents(
        documents(spark, {1: " a" * words}), tokenizer, sequence_tokens=16
    )
    sequences_df = assemble_sequences(pieces_df, sequence_tokens=16, pad_id=7).orderBy(
        "sequence_id"
    )
    actual = [unpacked(row.ids) for row in sequences_df.collect()]
    assert list(map(len, actual)) == lengths
    assert (
        sum(actual, [])
        == [*reference_ids([" a"])[0] * words, 0, *[7] * 16][: sum(lengths)]
    )


def test_tokenization_peak_memory_is_under_four_times_input_size(tokenizer):
    text = generate_prose(1, 500)
    texts, (expected,) = pa.array([text] * 1000), reference_ids([text])
    tokenizer.encode(texts[:1])
    tracemalloc.start()
    ids, offsets = tokenizer.encode(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert ids.tolist() == expected * len(texts)
    assert offsets.tolist() == [*range(0, len(ids) + 1, len(expected))]
    assert peak < 4 * texts.nbytes
