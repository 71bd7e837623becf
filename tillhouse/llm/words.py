"""Word splitting utilities: a regex for Spark, and dictionary encoding for NumPy code in tasks.

A word is a sequence of characters other than ASCII whitespace. Words repeat often, so operators
run expensive computations once per distinct word in each chunk of a few megabytes of text.
"""

import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum bytes of text a task processes per chunk. A larger text gets a chunk of its own.
RUN_BYTES = 4 << 20


def sanitize_text(column_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column_name).cast("string")), F.lit(""))


def get_vocabulary_path(filename: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``, where each code is an index into ``distinct``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        words = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def without(self, drop_mask: pa.BooleanArray) -> "Words":
        """Return a copy without the distinct words flagged in ``drop_mask``."""
        keep_mask = ~drop_mask.to_numpy(zero_copy_only=False)
        code_mask = keep_mask[self.codes]
        codes = sizes_to_offsets(keep_mask)[self.codes[code_mask]]
        return Words(
            self.distinct.filter(keep_mask),
            codes,
            sizes_to_offsets(code_mask)[self.bounds],
        )


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts into dictionary-encoded words."""
    split_texts = pc.ascii_split_whitespace(texts)
    parts = split_texts.flatten()
    is_word = pc.binary_length(parts).to_numpy() > 0
    dict_array = parts.filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word)[split_texts.offsets.to_numpy()]
    return Words(dict_array.dictionary, dict_array.indices.to_numpy(), offsets)


def slice_by_bytes(texts: pa.Array, max_bytes: int = RUN_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totaling at most ``max_bytes``, or of one oversized text.

    Unused Arrow memory is released to the OS between slices. Workers are reused across tasks and
    would otherwise retain it on top of what NumPy or a later job allocates.
    """
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        pa.default_memory_pool().release_unused()
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def get_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``values`` at ``offsets``, given in elements, not bytes."""
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def extend_hashes(phrase_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine each phrase hash with the next word's hash to get the extended phrase's hash."""
    # The odd multipliers come from the SplitMix64 generator.
    mixed = phrase_hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(27))
