"""Word n-gram counting over a corpus.

Most n-grams occur once, so there are nearly as many as words, and one row per n-gram would be many
times larger than the input. Texts are stored as dictionary-encoded blocks instead. Each task counts
a block, hash-partitions the counts into buckets, and shuffles one compressed array per bucket. A
frequent n-gram thus costs one entry per block, and bucket sizes are balanced and bounded. Buckets
are processed in multiple passes, so only a fraction of the counts is on disk at any time.

Words are identified by a 32-bit hash, and an n-gram's key is a 64-bit hash of its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from depotbook.functions.money import total
from depotbook.llm import tasks
from depotbook.llm.arrays import (
    hash_rows,
    to_list_array,
    factorize,
    is_run_start,
    list_parent_indices,
    sort_hashes,
    cache_sized_slices,
)
from depotbook.llm.corpus import get_shuffle_partitions, select_text
from depotbook.llm.records import iter_bucket_slices, pack_columns, unpacked
from depotbook.llm.tasks import (
    Columns,
    blocks,
    hash_to_bucket,
    map_batches,
    map_groups,
    slice_by_size,
)
from depotbook.llm.words import EncodedWords
from depotbook.operators.stacking import union_tables
from depotbook.storage.scratch import materialize_and_release, materialized

BOUNDARY_TOKEN = 0

_TOKENS_PER_BLOCK = 1_500_000
_TEXT_BYTES_PER_BUCKET = 6 << 20
_TURNS = 4
_LOW_BITS_MASK = np.uint64(2**32 - 1)
_BLOCK_SCHEMA = "hashes binary, codes binary, lengths binary, text_bytes long, tokens long, types long"

# Maps an array of n-gram keys to a boolean selection mask.
NgramSelector = Callable[[np.ndarray], np.ndarray]


class DistinctNgrams(NamedTuple):
    """Sorted distinct n-gram ``keys``, with the end position of one occurrence of each in ``at``.

    For every occurrence, ``ends`` holds its end position and ``numbers`` its index into ``keys``.
    """

    keys: np.ndarray
    at: np.ndarray
    ends: np.ndarray
    numbers: np.ndarray


@dataclass(frozen=True)
class TokenBlock:
    """A block of dictionary-encoded texts, with ``BOUNDARY_TOKEN`` before and after each text.

    Token ``i`` is ``vocabulary[codes[i]]``, and text ``t`` has ``sizes[t]`` tokens. The leading
    boundary token is used only as context; all other tokens are predicted.
    """

    vocabulary: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, block: pa.Table | pa.RecordBatch, wide: bool = False) -> TokenBlock:
        """Decode one row of ``build_word_blocks``, keeping the full 64-bit hashes if ``wide``."""
        (xor_deltas,), (word_codes,), (lengths,) = (
            unpacked(block[name])[0] for name in ("hashes", "codes", "lengths")
        )
        hashes = np.bitwise_xor.accumulate(xor_deltas).astype(
            np.uint64 if wide else np.uint32
        )
        vocabulary = np.insert(
            np.maximum(hashes, BOUNDARY_TOKEN + 1), len(hashes), BOUNDARY_TOKEN
        )
        stops = np.cumsum(lengths, dtype=np.int64)
        codes = np.insert(
            word_codes, np.concatenate([stops - lengths, stops]), len(hashes)
        )
        return cls(vocabulary, codes, lengths.astype(np.int32) + 2)

    def __len__(self) -> int:
        return len(self.codes)

    @cached_property
    def ids(self) -> np.ndarray:
        return self.vocabulary[self.codes]

    @cached_property
    def depth(self) -> np.ndarray:
        """The zero-based position of each token within its text."""
        starts = np.cumsum(self.sizes, dtype=np.int32) - self.sizes
        return np.arange(len(self), dtype=np.int32) - np.repeat(starts, self.sizes)

    @cached_property
    def owner(self) -> np.ndarray:
        return list_parent_indices(self.sizes)

    def ngrams(
        self, n: int, selector: NgramSelector | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram occurrence's key and end position, filtered by ``selector`` if set."""
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(self.ids, (n - 1, 0)), n
        )
        keys, ends = [], []
        for chunk in cache_sized_slices(len(self)):
            hashes = hash_rows(windows[chunk])
            is_complete = self.depth[chunk] >= max(n - 1, 1)
            selected = np.flatnonzero(
                is_complete & selector(hashes) if selector else is_complete
            )
            keys.append(hashes.take(selected))
            ends.append(selected.astype(np.int32) + chunk.start)
        return np.concatenate(keys), np.concatenate(ends)

    def distinct(self, n: int, selector: NgramSelector | None = None) -> DistinctNgrams:
        """Deduplicate the output of ``ngrams`` by key."""
        if n == 1 and not selector:
            return self._distinct_words()
        keys, ends = self.ngrams(n, selector)
        keys, first_indices, inverse = factorize_keys(keys)
        return DistinctNgrams(keys, ends[first_indices], ends, inverse)

    def _distinct_words(self) -> DistinctNgrams:
        """Return distinct unigrams by hashing and sorting the vocabulary instead of every token."""
        keys, _, inverse = factorize_keys(hash_rows(self.vocabulary[:, None]))
        ends = np.arange(len(self), dtype=np.int32)[self.depth > 0]
        inverse = inverse[self.codes[ends]]
        positions = np.empty(len(keys), np.int32)
        positions[inverse] = ends
        return DistinctNgrams(keys, positions, ends, inverse)


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, one input index for each, and the inverse indices."""
    keys, order = sort_hashes(keys)
    is_first = is_run_start(keys)
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    run_starts = np.flatnonzero(is_first)
    return keys[run_starts], order[run_starts], inverse


def build_word_blocks(docs: DataFrame, tokens: int, wide: bool = False) -> DataFrame:
    """Encode texts into blocks of about ``tokens`` tokens, one row per block.

    Texts are never split, so a single long text can exceed the target size. Words are delimited by
    ASCII whitespace and ASCII-lowercased. Their hashes are truncated to 32 bits, or kept at 64 bits
    if ``wide``. Columns other than ``text`` are collected into the array column ``rows``.
    """
    passthrough_schema = docs.drop("text").schema.toNullable()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for block in blocks(batches):
            hashed = pa.concat_tables([*pending, _hash_block_words(block, wide)])
            *full_chunks, remainder = slice_by_size(
                hashed["tokens"].to_numpy(), max(tokens, 1)
            )
            yield from (_encode_word_block(hashed[chunk]) for chunk in full_chunks)
            pending = [hashed[remainder]]
        yield from map(_encode_word_block, pending)

    return map_batches(
        docs,
        encode_batches,
        StructType.fromDDL(_BLOCK_SCHEMA).add("rows", ArrayType(passthrough_schema)),
    )


def _hash_block_words(block: pa.RecordBatch, wide: bool) -> pa.Table:
    words = EncodedWords.of(pc.ascii_lower(block["text"]))
    hashes = words.hashes() if wide else words.hashes() & _LOW_BITS_MASK
    return pa.table(
        {
            "words": to_list_array(hashes[words.codes], words.lengths),
            "tokens": words.lengths + 2,
            "text_bytes": pc.binary_length(block["text"]),
            "rows": block.drop_columns(["text"]).to_struct_array(),
        }
    )


def _encode_word_block(hashed: pa.Table) -> Columns:
    codes, hashes = factorize(pc.list_flatten(hashed["words"]).to_numpy())
    # Sort for compression: frequent words get small codes, and adjacent hashes share leading bits.
    order = sort_hashes(hashes)[1]
    order = order[np.argsort(-np.bincount(codes)[order], kind="stable")]
    xor_deltas = hashes[order]
    token_counts = hashed["tokens"].to_numpy()
    xor_deltas[1:] ^= hashes[order[:-1]]
    return {
        "hashes": [pack_columns([xor_deltas])],
        "codes": [pack_columns([np.argsort(order).astype(np.uint32)[codes]])],
        "lengths": [pack_columns([token_counts - 2])],
        "text_bytes": [pc.sum(hashed["text_bytes"]).as_py()],
        "tokens": [token_counts.sum()],
        "types": [len(hashes)],
        "rows": to_list_array(hashed["rows"].combine_chunks(), [len(hashed)]),
    }


class BlockedCorpus:
    """Materialized ``build_word_blocks`` output and the hash partitioning of its n-grams.

    Each block has an id, ``block``, and two flags: ``teaches`` if its n-grams contribute to the
    counts, and ``asks`` if it needs lookup results for them.
    """

    def __init__(self, blocks_df: DataFrame):
        self.stored = blocks_df
        text_bytes, tokens, types = blocks_df.agg(
            *map(total, ["text_bytes", "tokens", "types"])
        ).first()
        self._filled = text_bytes // _TEXT_BYTES_PER_BUCKET
        self._filled_by_words = self._filled * types // max(tokens, 1)
        self.turns = min(self._filled // _TURNS + 1, _TURNS)

    def buckets(self, n: int) -> int:
        estimated_buckets = self._filled if n > 1 else self._filled_by_words
        return max(estimated_buckets, get_shuffle_partitions(self.stored.sparkSession))

    def dealt(self, n: int, wide: bool = False) -> Iterator[tuple[range, DataFrame]]:
        """Yield each pass's bucket range and its packed n-gram counts per block and bucket."""
        buckets = self.buckets(n)
        num_passes = max(self.turns if n > 1 else 1, -(-buckets // tasks.FAN_OUT))
        schema = "bucket long, block long, asks boolean, numbers binary"
        for start, stop in pairwise(
            buckets * i // num_passes for i in range(num_passes + 1)
        ):
            bucket_range = range(start, stop)
            partition_fn = partial(
                _partition_ngrams, n=n, wide=wide, buckets=buckets, due=bucket_range
            )
            yield bucket_range, map_batches(
                self.stored.drop("rows"), partition_fn, schema
            )


def _partition_ngrams(
    batches: Iterator[pa.RecordBatch], n: int, wide: bool, buckets: int, due: range
) -> Iterator[Columns]:
    def is_in_pass(keys: np.ndarray) -> np.ndarray:
        bucket_ids = hash_to_bucket(keys, buckets)
        return (bucket_ids >= due.start) & (bucket_ids < due.stop)

    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        tokens = TokenBlock.of(block, wide)
        keys, positions, _, inverse = tokens.distinct(
            n, is_in_pass if len(due) < buckets else None
        )
        counts, payloads = np.bincount(inverse) * block["teaches"][0].as_py(), {}
        ngram_tokens = np.stack(
            [tokens.ids.take(positions - lag) for lag in reversed(range(n))]
        )
        for bucket, bucket_slice in iter_bucket_slices(keys, buckets):
            order = bucket_slice.start + np.argsort(ngram_tokens[0, bucket_slice])
            words = ngram_tokens.take(order, axis=1)
            words[0][1:] = np.diff(words[0])
            payloads[bucket] = pack_columns([counts[order], *words])
        metadata = {
            name: pa.repeat(block[name][0], len(payloads)) for name in ("block", "asks")
        }
        yield {"bucket": list(payloads), "numbers": list(payloads.values()), **metadata}


class NgramBucket:
    """One bucket's distinct n-grams: sorted ``keys`` with their ``tokens`` and total ``counts``."""

    def __init__(self, bucket_rows: pa.Table):
        entries, self._offsets = unpacked(bucket_rows["numbers"])
        for deltas in np.split(entries[1], self._offsets[1:-1]):
            np.cumsum(deltas, dtype=deltas.dtype, out=deltas)
        self.keys, first_indices, self._numbers = factorize_keys(
            hash_rows(entries[1:].T)
        )
        self.tokens = entries[1:].take(first_indices, axis=1).T
        self.counts = np.bincount(self._numbers, entries[0]).astype(np.int64)

    def by_sender(self) -> Iterator[np.ndarray]:
        """Return, for each input row, the sorted indices of its n-grams in ``keys``."""
        return map(np.sort, np.split(self._numbers, self._offsets[1:-1]))


def count_ngrams(docs: DataFrame, order: int, min_count: int) -> DataFrame:
    """Materialize exact counts of all n-grams of up to ``order`` tokens in scratch tables.

    Returns:
        One row per n-gram seen at least ``min_count`` times: ``n``, ``key``, ``count``, the keys
        ``context`` (without its last token) and ``shorter`` (without its first), and ``types``,
        which is 1. Rarer n-grams are aggregated into rows with null keys, where ``types`` is the
        number of n-grams with that ``count``.
    """
    metadata = {
        "block": F.monotonically_increasing_id(),
        "teaches": F.lit(True),
        "asks": F.lit(False),
    }
    schema = "n int, key long, context long, shorter long, count long, types long"

    def aggregate_counts(bucketed: DataFrame) -> DataFrame:
        counts = map_groups(
            bucketed,
            ["bucket"],
            lambda group: _bucket_to_table(NgramBucket(group), min_count),
            schema,
        )
        return materialize_and_release(counts)

    with materialized(
        build_word_blocks(select_text(docs), _TOKENS_PER_BLOCK).withColumns(metadata)
    ) as blocks_df:
        corpus = BlockedCorpus(blocks_df)
        return union_tables(
            aggregate_counts(bucketed)
            for n in range(1, order + 1)
            for _, bucketed in corpus.dealt(n)
        )


def _bucket_to_table(bucket: NgramBucket, min_count: int) -> pa.Table:
    is_frequent = bucket.counts >= min_count
    tokens = bucket.tokens[is_frequent]
    key_tokens = {"key": tokens, "context": tokens[:, :-1], "shorter": tokens[:, 1:]}
    frequent_cols = {
        name: hash_rows(ids).view(np.int64) for name, ids in key_tokens.items()
    }
    frequent_cols |= {
        "count": bucket.counts[is_frequent],
        "types": np.ones(len(tokens), np.int64),
    }
    rare_cols = dict(
        zip(
            ("count", "types"),
            np.unique(bucket.counts[~is_frequent], return_counts=True),
        )
    )
    combined = pa.concat_tables(
        [pa.table(frequent_cols), pa.table(rare_cols)], promote_options="default"
    )
    return combined.append_column("n", pa.repeat(tokens.shape[1], len(combined)))
