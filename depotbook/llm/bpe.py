"""Byte-level byte-pair encoding (BPE) and decoding of documents, using a token rank file.

No shuffle is required. The vocabulary is broadcast, and each Python worker reuses its lazily
built transducer across tasks.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotbook.llm.corpus import select_text
from depotbook.llm.tasks import Columns, map_texts
from depotbook.llm.transducer import MergeTransducer, Utf8StreamDecoder

# Pre-tokenize into contractions and runs of letters, digits, other symbols or whitespace.
# Merges never cross these boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_PIECES = 200_000
_MAX_CACHED_PIECE_LENGTH = 32
_IDS_PER_BATCH = 4096


class ByteBpe:
    """A byte-level BPE tokenizer. Token ids are always packed as little-endian uint32."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = dict(ranks)
        self._pattern = regex.compile(pattern)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a file with a Base64 token and its rank per line. Only the driver needs access."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    def encode(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self._pattern.findall(text)))

    def decode(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, "<u4")
        chunks = (
            ids[i : i + _IDS_PER_BATCH] for i in range(0, len(ids), _IDS_PER_BATCH)
        )
        return "".join(self.decode_stream(chunks))

    def decode_stream(self, chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Yield the decoded text for each chunk of ids, then flush any incomplete sequence."""
        decoder = Utf8StreamDecoder()
        unknown_id = len(self._tokens) - 1
        for ids in chunks:
            tokens = self._tokens[np.minimum(np.asarray(ids, np.int64), unknown_id)]
            yield decoder.feed(b"".join(tokens.tolist()))
        yield decoder.close()

    def __reduce__(self) -> tuple:
        return ByteBpe, (self.ranks, self._pattern.pattern)

    @cached_property
    def _pieces(self) -> _PieceIdCache:
        return _PieceIdCache(self.ranks)

    @cached_property
    def _tokens(self) -> np.ndarray:
        tokens = np.full(max(self.ranks.values()) + 2, "\ufffd".encode(), object)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        return tokens


class _PieceIdCache(dict):
    """A bounded cache of token ids for short pieces. Misses are encoded with the transducer."""

    def __init__(self, ranks: Mapping[bytes, int]):
        super().__init__()
        self._ranks = ranks
        self._transducer = MergeTransducer(ranks)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        # A piece in the vocabulary encodes as one token, even if no merge sequence produces it.
        rank = self._ranks.get(data)
        ids = (
            self._transducer.encode(data)
            if rank is None
            else rank.to_bytes(4, "little")
        )
        if len(self) < _MAX_CACHED_PIECES and len(data) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids


def encode_documents(
    docs: DataFrame, tokenizer: ByteBpe, *, decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and packed token ``ids`` for each row. Null or empty text has no tokens.

    Special tokens are not recognized and are encoded as ordinary text. If ``decoded`` is set, a
    ``decoded`` column holds the round-tripped text, computed in the same pass.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = [broadcast.value.encode(text) for text in batch["text"].to_pylist()]
        return {
            "ids": ids,
            "decoded": list(map(broadcast.value.decode, ids)) if decoded else None,
        }

    return map_texts(
        select_text(docs), encode_batch, "ids binary" + ", decoded string" * decoded
    )


def decode_documents(encoded: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode packed ``ids`` and return ``doc_id`` and ``text``. Null ids give an empty string.

    Out-of-vocabulary ids and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "text": [broadcast.value.decode(ids) for ids in batch["ids"].to_pylist()]
        }

    df = encoded.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids"))
    return map_texts(df, decode_batch, "text string", consumed=["ids"])
