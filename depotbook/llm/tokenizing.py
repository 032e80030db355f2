"""Batch tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from depotbook.llm.arrays import (
    buffers_to_strings,
    strings_to_buffers,
    lengths_to_offsets,
)
from depotbook.llm.chunk_memory import ChunkCache
from depotbook.llm.tasks import slice_by_size

# Limit the batch size: the library's memory usage is many times the size of its input.
_BYTES_PER_BATCH = 1 << 15
_CHUNKS_PER_RUN = 256
# The arrays used to split text into chunks are also many times the size of the input.
_BYTES_PER_SPLIT_BATCH = 1 << 19

# Possible first bytes of a UTF-8 whitespace character.
_MAY_START_WHITESPACE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


class BlockTokenizer:
    """Produces the same ids as ``tokenizers``, without special tokens, truncation or padding.

    Special token strings in the input are encoded as ordinary text. A plain byte-level tokenizer
    always splits before a word's leading space and between a letter and following punctuation, so
    texts are chunked at those boundaries and each chunk's ids are cached. Any other tokenizer
    encodes whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    @classmethod
    def from_file(cls, path: str | Path) -> BlockTokenizer:
        """Read the tokenizer file eagerly, so executors do not need access to it."""
        return cls(Path(path).read_text(encoding="utf-8"))

    @cached_property
    def id_type(self) -> np.dtype:
        """The smallest dtype (uint16 or uint32) that fits every token id."""
        return np.dtype("<u2" if len(self._token_bytes) <= 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._is_plain_byte_level:
            return self._library_ids(texts)
        ids = [np.empty(0, self.id_type)]
        lengths = [np.empty(0, np.int64)]
        for batch_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_SPLIT_BATCH
        ):
            batch_ids, offsets = self._chunk_ids(texts[batch_slice])
            ids.append(batch_ids)
            lengths.append(np.diff(offsets))
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))

    def __reduce__(self) -> tuple:
        return BlockTokenizer, (self._definition,)

    def _chunk_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = strings_to_buffers(texts)
        is_boundary = _find_safe_split_points(data, text_offsets)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = pc.dictionary_encode(buffers_to_strings(data, chunk_offsets))
        distinct_ids = self._memory.ids_of(chunks.dictionary, self._tokenize)
        packed_ids, offsets = strings_to_buffers(distinct_ids.take(chunks.indices))
        offsets = offsets[np.searchsorted(chunk_offsets, text_offsets)]
        return packed_ids.view(self.id_type), offsets // self.id_type.itemsize

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token ids of each chunk.

        The library is much faster on runs of chunks, so chunks stay concatenated at safe split
        points. Chunk boundaries are then recovered from the byte lengths of the tokens.
        """
        data, offsets = strings_to_buffers(chunks)
        is_run_boundary = ~_find_safe_split_points(data, offsets)[offsets]
        is_run_boundary[::_CHUNKS_PER_RUN] = True
        ids, _ = self._library_ids(buffers_to_strings(data, offsets[is_run_boundary]))
        return buffers_to_strings(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _library_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = texts.cast(pa.large_string())
        ids_per_text = []
        for batch_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH
        ):
            batch = texts[batch_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids_per_text += [
                np.array(encoding.ids, self.id_type) for encoding in encodings
            ]
        ids = np.concatenate([np.empty(0, self.id_type), *ids_per_text])
        return ids, lengths_to_offsets(np.fromiter(map(len, ids_per_text), np.int64))

    @cached_property
    def _memory(self) -> ChunkCache:
        return ChunkCache(self.id_type)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Default to a single thread, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Token lengths indexed by id. Byte-level tokens use one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    @cached_property
    def _is_plain_byte_level(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
            and isinstance(model, BPE)
            and not (
                model.continuing_subword_prefix
                or model.end_of_word_suffix
                or model.dropout
            )
            and None not in map(model.token_to_id, ByteLevel.alphabet())
        )


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag byte positions in concatenated texts where a plain byte-level tokenizer always splits."""
    is_safe = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    is_safe[space_positions] = ~_MAY_START_WHITESPACE[data[space_positions + 1]]
    # A text's trailing space is not the leading space of the next text's first word.
    is_safe[offsets - 1] = False
    punctuation_positions = np.flatnonzero(_IS_PUNCTUATION.take(data[1:])) + 1
    is_safe[punctuation_positions] = _IS_LETTER[data[punctuation_positions - 1]]
    return is_safe
