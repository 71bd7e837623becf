"""Blocks of tokenized documents and their n-grams, compactly serialized for use in Spark."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.words import (
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    extend_hashes,
    split_words,
)

BLOCK_DDL = "doc_ids array<long>, trains array<boolean>, word_hashes binary, tokens binary, size long"

# Code and arbitrary hash of the separator token, which ends one document and starts the next.
END = 0
_END_HASH = np.uint64(0x243F6A8885A308D3)
# An n-gram's key is a hash whose lowest bit is set only for unigrams.
SINGLE_TOKEN = np.uint64(1)


def encode_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Encode a batch of ``doc_id``, ``trains`` and ``text`` as a single row.

    Frequent words get shorter codes.
    """
    words = split_words(pc.ascii_lower(docs["text"]))
    by_frequency = np.argsort(-np.bincount(words.codes), kind="stable")
    codes = np.empty(len(by_frequency), np.int64)
    codes[by_frequency] = np.arange(1, len(codes) + 1)
    tokens = np.insert(codes[words.codes], words.bounds, END)
    hashes = np.insert(words.hashes()[by_frequency], END, _END_HASH)
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "trains": pa.ListArray.from_arrays([0, len(docs)], docs["trains"]),
            "word_hashes": to_binary_array(hashes, [0, len(hashes)]),
            "tokens": pack_varints(tokens, [0, len(tokens)]),
            "size": [len(tokens)],
        }
    )


@dataclass(frozen=True)
class Block:
    """Documents as a single token stream, with ``END`` at the start and after each document."""

    doc_ids: pa.Array
    trains: np.ndarray
    word_hashes: np.ndarray
    tokens: np.ndarray

    @classmethod
    def decode(cls, row: pa.RecordBatch) -> "Block":
        return cls(
            row["doc_ids"].flatten(),
            row["trains"].flatten().to_numpy(zero_copy_only=False),
            unpack_keys(row["word_hashes"]),
            unpack_varints(row["tokens"]),
        )

    @property
    def bounds(self) -> np.ndarray:
        """Document offsets into the token stream, not counting the leading ``END``."""
        return np.flatnonzero(self.tokens == END)

    def ngrams(self, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the end positions and keys of the n-grams of each length up to ``order``.

        ``END`` can only be an n-gram's first or last token, so n-grams never span documents.
        """
        unigram_keys = self.word_hashes[self.tokens] | SINGLE_TOKEN
        by_length = [(np.arange(len(unigram_keys)), unigram_keys)]
        for length in range(2, order + 1):
            ends, keys = by_length[-1]
            can_extend = (
                ends < len(unigram_keys) - 1
                if length == 2
                else self.tokens[ends] != END
            )
            ends = ends[can_extend] + 1
            by_length.append(
                (
                    ends,
                    extend_hashes(keys[can_extend], unigram_keys[ends]) & ~SINGLE_TOKEN,
                )
            )
        return by_length


def pack_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode values as base-128 varints, with one binary per pair of consecutive bounds."""
    offsets = sizes_to_offsets(
        1 + np.searchsorted(128 ** np.arange(1, 9), values, "right")
    )
    packed = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        packed[positions] = (values & 127) + 128 * has_more
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary_array(packed, offsets[bounds])


def unpack_varints(binaries: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of ``pack_varints`` into a flat integer array."""
    packed, _ = get_bytes_and_offsets(binaries)
    is_last = packed < 128
    starts = np.flatnonzero(np.roll(is_last, 1))
    values = (packed[starts] & 127).astype(np.int64)
    pending = np.flatnonzero(~is_last[starts])
    byte_index = 0
    while len(pending):
        byte_index += 1
        byte = packed[starts[pending] + byte_index]
        values[pending] += (byte & 127).astype(np.int64) << (7 * byte_index)
        pending = pending[byte > 127]
    return values


def unpack_keys(binaries: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode binary values into a flat array of 64-bit keys."""
    return get_bytes_and_offsets(binaries)[0].copy().view(np.uint64)
