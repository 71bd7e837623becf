"""Pack tokenized documents into training sequences using bounded-space online best fit.

Each piece goes into the open sequence with the tightest fit, or opens a new one. The number of
open sequences is capped, and the fullest is closed first. See Csirik and Johnson, "Bounded Space
On-Line Bin Packing: Best Is Better than First" (Algorithmica, 2001).
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tokenizing import Encoder
from tillhouse.llm.words import (
    RUN_BYTES,
    to_binary_array,
    sizes_to_offsets,
    slice_by_bytes,
    sanitize_text,
)

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
# A sequence id stores the partition id in its high bits, shifted left by this amount.
_PARTITION_SHIFT = 36


class OpenBins:
    """Open sequences bucketed by free space, with a bitmask of the non-empty buckets."""

    def __init__(self, capacity: int, max_open: int, first_id: int = 0):
        self.capacity = capacity
        self._max_open = max_open
        self._next_id = first_id
        self._with_space: list[list[int]] = [[] for _ in range(capacity)]
        self._spaces = 0
        self._open = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence and return the sequence id and offset."""
        if fit_mask := self._spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            sequence_id = self._take(free_space)
        else:
            free_space = self.capacity
            sequence_id = self._next_id
            self._next_id += 1
        if free_space > length:
            if self._open == self._max_open:
                self._take(_lowest_set_bit(self._spaces))
            self._with_space[free_space - length].append(sequence_id)
            self._spaces |= 1 << (free_space - length)
            self._open += 1
        return sequence_id, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        sequence_ids = self._with_space[free_space]
        if len(sequence_ids) == 1:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return sequence_ids.pop()


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    capacity: int,
    max_open: int = 2_048,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack into sequences of ``capacity`` tokens.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the
    rest are full. The result has one row per piece: ``doc_id``, ``piece`` (zero-based), ``start``
    within the document, ``length``, ``ids`` (little-endian uint32), ``sequence_id`` and ``offset``.

    Each partition is packed independently in ``doc_id`` order, so there is no shuffle and task
    retries produce the same sequences. A null or empty text is encoded as just ``end_id``.
    Duplicate rows and null ids are all packed, but repeats of an id are deferred to the end of
    their batch so that a sequence rarely contains the same text twice. Empty input yields no
    pieces, and other columns are ignored. Ties go to the most recently used sequence.
    """
    if capacity < 1 or max_open < 1:
        raise ValueError("capacity and max_open must be positive")
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(
            capacity, max_open, TaskContext.get().partitionId() << _PARTITION_SHIFT
        )
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], 2 * RUN_BYTES):
                token_ids, bounds = encoder.encode(batch["text"][row_slice])
                ids_with_eos = np.insert(token_ids, bounds[1:], end_id)
                yield _place_pieces(
                    batch["doc_id"][row_slice], ids_with_eos, np.diff(bounds) + 1, bins
                )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .withColumn("ids", token_ids)
    )
    return sequences.selectExpr(
        "sequence_id", "ids", "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def _place_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, bins: OpenBins
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // bins.capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = np.arange(len(doc_index)) - sizes_to_offsets(piece_counts)[doc_index]
    end = (
        doc_lengths[doc_index]
        - (piece_counts[doc_index] - 1 - piece_index) * bins.capacity
    )
    length = np.minimum(end, bins.capacity)
    packing_order = np.argsort(
        _count_prior_occurrences(doc_ids)[doc_index], kind="stable"
    )
    placements = np.empty((len(doc_index), 2), np.int64)
    placements[packing_order] = list(map(bins.place, length[packing_order].tolist()))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": to_binary_array(token_ids, sizes_to_offsets(length)),
            "sequence_id": placements[:, 0],
            "offset": placements[:, 1],
        }
    )


def _count_prior_occurrences(doc_ids: pa.Array) -> np.ndarray:
    """Count the earlier occurrences of each id. The ids must be sorted."""
    codes = doc_ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
    return np.arange(len(codes)) - np.searchsorted(codes, codes)


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
