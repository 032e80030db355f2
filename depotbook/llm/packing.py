"""Packing tokenized documents into sequences that each hold the target mixture of sources.

Each source is a queue of documents ordered by id. A distributed running total gives each document's
token offset in its queue, which is all a task needs to place the document's pieces under deficit
round robin scheduling. No source is ever collected into a single task, and the result does not
depend on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotbook.llm.arrays import (
    buffers_to_strings,
    strings_to_buffers,
    lengths_to_offsets,
)
from depotbook.llm.corpus import (
    DOC_KEY_COLUMNS,
    broadcast_if_small,
    select_text_with_hash,
)
from depotbook.llm.round_robin import NestedRoundRobin
from depotbook.llm.tasks import Columns, blocks, map_batches, map_texts
from depotbook.llm.tokenizing import BlockTokenizer
from depotbook.operators.joins import lookup
from depotbook.operators.ordering import with_running_totals
from depotbook.storage.scratch import materialize

_ID_BYTES = 4
# Fallback share when explicit shares sum to 1: other sources follow once those are exhausted.
_MIN_SHARE = 1e-12
_PIECE_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: BlockTokenizer,
    *,
    sequence_tokens: int = 1024,
    end_id: int = 0,
    shares: Mapping[str | None, float] | None = None,
    round_tokens: int | None = None,
    max_queues: int = 256,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split it into pieces of fixed-length sequences.

    Every token belongs to exactly one piece, and only the last sequence can be short. Until a
    source is exhausted, any run of sequences matches the target shares to within a few tokens. An
    exhausted source's share is redistributed proportionally. An empty text yields only ``end_id``,
    duplicate rows are each packed, and a null ``source`` is treated as a separate source.

    Args:
        shares: Target shares for selected sources, each above 0 and summing to at most 1. Other
            sources split the remainder by size, so by default no source is exhausted early.
        round_tokens: Tokens scheduled per round; defaults to one sequence. A longer round splits
            documents less often, but matches the target mixture only once per round.
        max_queues: Limit on top-level queues. Sources in ``shares`` always get one, followed by
            the largest. The rest share one extra slot per round via a nested deficit round robin.

    Returns:
        One row per piece: ``doc_id``, ``source``, its ``start`` and ``length`` within a document of
        ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` within that sequence, and its
        ``ids`` as little-endian 32-bit integers.
    """
    shares = dict(shares or {})
    if min(shares.values(), default=1) <= 0 or sum(shares.values()) > 1 + 1e-9:
        raise ValueError("shares must be above 0 and add up to at most 1")
    if min(sequence_tokens, round_tokens or 1) < 1:
        raise ValueError("a sequence and a round need room for at least one token")
    id_type = np.promote_types(tokenizer.id_type, np.min_scalar_type(end_id))
    tokenized = materialize(_tokenize(docs, tokenizer, end_id, id_type))
    sources = _rank_sources(tokenized, shares)
    token_counts = sources["tokens"].to_numpy()
    weights = _weights(sources, shares)
    group_starts = np.arange(min(max(max_queues, len(shares)) + 1, len(sources)))
    schedule_bc = docs.sparkSession.sparkContext.broadcast(
        NestedRoundRobin(
            token_counts, weights, round_tokens or sequence_tokens, group_starts
        )
    )
    queued = _assign_queues(tokenized, sources)
    order_by = [F.asc_nulls_last("doc_id"), "text_hash", "source", "row"]
    running_totals = with_running_totals(
        queued, ["doc_tokens"], order_by, within=["queue"]
    )
    queue_offset = (F.col("running_doc_tokens") - F.col("doc_tokens")).alias("before")

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks(batches, "ids"):
            queue_ids = block["queue"].to_numpy()
            offsets = block["before"].to_numpy()
            lengths = block["doc_tokens"].to_numpy()
            pieces = schedule_bc.value.turns(
                queue_ids, offsets, lengths
            ).cut_at_multiples(sequence_tokens)
            ids = strings_to_buffers(block["ids"])[0].view(id_type).astype("<u4")
            passthrough_cols = ("doc_id", "source", "doc_tokens")
            yield {
                name: block[name].take(pieces.owner) for name in passthrough_cols
            } | {
                "start": pieces.start,
                "length": pieces.length,
                "sequence_id": pieces.position // sequence_tokens,
                "offset": pieces.position % sequence_tokens,
                "ids": buffers_to_strings(ids, lengths_to_offsets(pieces.length)),
            }

    return map_batches(
        tokenized.join(running_totals.select("row", "queue", queue_offset), "row"),
        split_documents,
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, *, sequence_tokens: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate ``pack_documents`` pieces into ``sequence_id``, ``n_tokens`` and packed ``ids``.

    A short sequence is padded to ``sequence_tokens``, unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = F.when(
        F.bit_count("n_tokens") > 1, sequence_tokens - F.col("n_tokens")
    ).otherwise(0)
    pad_hex = F.lit(pad_id.to_bytes(_ID_BYTES, "little").hex())
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    ids = F.concat(concatenated, F.unhex(F.repeat(pad_hex, pad_length.cast("int"))))
    return sequences.select("sequence_id", "n_tokens", ids.alias("ids"))


def _tokenize(
    docs: DataFrame, tokenizer: BlockTokenizer, end_id: int, id_type: np.dtype
) -> DataFrame:
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_block(block: pa.RecordBatch) -> Columns:
        ids, offsets = tokenizer_bc.value.encode(block["text"])
        terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        lengths = np.diff(offsets) + 1
        return {
            "doc_tokens": lengths,
            "ids": buffers_to_strings(terminated_ids, lengths_to_offsets(lengths)),
        }

    texts = select_text_with_hash(docs, F.col("source").cast("string"))
    tokenized = map_texts(texts, tokenize_block, "doc_tokens long, ids binary")
    return tokenized.withColumn("row", F.monotonically_increasing_id())


def _rank_sources(tokenized: DataFrame, shares: dict[str | None, float]) -> pa.Table:
    """Total the ``tokens`` per ``source``, with those in ``shares`` first, then largest first."""
    has_share = F.col("source").isin(
        [source for source in shares if source is not None]
    )
    has_share = F.when(F.col("source").isNull(), None in shares).otherwise(has_share)
    source_totals = tokenized.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    return source_totals.orderBy(has_share.desc(), F.desc("tokens"), "source").toArrow()


def _assign_queues(tokenized: DataFrame, sources: pa.Table) -> DataFrame:
    """Add the ``queue`` index of each row's source and drop the token ids."""
    queues = pa.table({"source": sources["source"], "queue": np.arange(len(sources))})
    queues_df = broadcast_if_small(
        tokenized.sparkSession.createDataFrame(queues), len(queues)
    )
    joined = lookup(tokenized, queues_df, ["source"], nulls_match=True)
    return joined.select("row", *DOC_KEY_COLUMNS, "source", "doc_tokens", "queue")


def _weights(sources: pa.Table, shares: dict[str | None, float]) -> np.ndarray:
    """Return each source's explicit share, or else its size-proportional part of the remainder."""
    token_counts = sources["tokens"].to_numpy()
    explicit = np.array(
        [shares.get(source, 0) for source in sources["source"].to_pylist()], float
    )
    per_token = max(1 - explicit.sum(), _MIN_SHARE) / max(
        token_counts[explicit == 0].sum(), 1
    )
    return np.where(explicit > 0, explicit, token_counts * per_token)
