"""Score documents with a distributed n-gram model trained on the same corpus.

The model is unpruned, so it can be too large to broadcast. Instead, documents are tokenized into
blocks, and each block sends its distinct n-grams and their training counts to shards partitioned
by hash. Each shard sums the counts and returns the global totals to every requesting block. A
block then builds only the part of the backoff automaton reachable from its texts and uses it to
score them. A frequent n-gram is sent only once per block, which avoids skew across shards.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.automaton import NgramAutomaton, WittenBellSmoothing
from tillhouse.llm.frames import workspace
from tillhouse.llm.ngram_blocks import (
    BLOCK_DDL,
    SINGLE_TOKEN,
    Block,
    encode_block,
    pack_varints,
    unpack_keys,
    unpack_varints,
)
from tillhouse.llm.words import (
    RUN_BYTES,
    to_binary_array,
    get_bytes_and_offsets,
    slice_by_bytes,
    sanitize_text,
)
from tillhouse.operators.joins import union_all
from tillhouse.sources.scratch import materialize

_REQUEST_SCHEMA = "shard long, block long, keys binary, counts binary"
_RESPONSE_SCHEMA = "shard long, block long, counts binary, tokens long, types long"
_SCORE_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, unigram_score double, score double"


def score_documents(
    docs: DataFrame,
    trains: Column,
    smoothing: WittenBellSmoothing = WittenBellSmoothing(),
    *,
    block_bytes: int = RUN_BYTES,
    shard_ngrams: int = 2_000_000,
    passes: int = 3,
) -> DataFrame:
    """Train on the documents where ``trains`` is true, then score all documents.

    Tokens are ASCII-lowercased words followed by an end token. The result has ``doc_id``, a
    ``trained`` flag, ``n_tokens``, ``n_known`` (tokens seen in training), the log10 probability
    under the unigram model (``unigram_score``) and the full model (``score``), the full model's
    ``perplexity``, and ``train_tokens``. N-grams are identified by 63-bit hashes.

    A task holds ``block_bytes`` of text, or at most about ``shard_ngrams`` keys. The hash space is
    split into ``passes`` ranges that are counted sequentially, reducing peak shuffle disk usage.
    None of these three settings affects the scores.

    A null or empty text is just the end token, and long texts are never truncated. A null in
    ``trains`` is treated as false; with no training data, every score is 0. Duplicate rows are
    counted and scored separately. Empty input gives empty output. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(trains, F.lit(False)).alias("trains"),
        sanitize_text().alias("text"),
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                encode_block(batch[chunk])
                for chunk in slice_by_bytes(batch["text"], block_bytes)
            )

    with workspace(docs.sparkSession) as scratch:
        blocks = texts.mapInArrow(tokenize, BLOCK_DDL)
        blocks = scratch.store(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        max_ngrams = smoothing.order * (blocks.select(F.sum("size")).first()[0] or 1)
        shards_per_pass = ceil(max_ngrams / shard_ngrams / passes)
        responses = union_all(
            scratch.store(
                _lookup_global_counts(
                    blocks,
                    smoothing.order,
                    range(start, start + shards_per_pass),
                    shards_per_pass * passes,
                )
            )
            for start in range(0, shards_per_pass * passes, shards_per_pass)
        )
        tokens, types = (
            n or 0 for n in responses.select(F.sum("tokens"), F.sum("types")).first()
        )

        def score_group(block_row: pa.Table, block_responses: pa.Table) -> pa.Table:
            counts = unpack_varints(block_responses.sort_by("shard")["counts"])
            block = Block.decode(block_row.to_batches()[0])
            return _score_block(block, counts, tokens + types + 1, smoothing)

        cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
        scores = materialize(cogrouped.applyInArrow(score_group, _SCORE_SCHEMA))
    return scores.selectExpr(
        "*", "pow(10, -score / n_tokens) AS perplexity", f"{tokens}L AS train_tokens"
    )


def _lookup_global_counts(
    blocks: DataFrame, order: int, shards: range, n_shards: int
) -> DataFrame:
    """Look up corpus-wide counts for each block's n-grams that belong to the given shards."""

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield _build_count_requests(
                    batch.slice(row, 1), order, shards, n_shards
                )

    return (
        blocks.mapInArrow(generate_requests, _REQUEST_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_build_count_responses, _RESPONSE_SCHEMA)
    )


def _assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Partition keys into equal ranges, so responses sorted by shard align with sorted keys."""
    return ((keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).view(
        np.int64
    )


def _build_count_requests(
    block_row: pa.RecordBatch, order: int, shards: range, n_shards: int
) -> pa.RecordBatch:
    block = Block.decode(block_row)
    end_positions, keys = map(np.concatenate, zip(*block.ngrams(order)))
    shard_ids = _assign_shards(keys, n_shards)
    in_shard_range = (shard_ids >= shards.start) & (shard_ids < shards.stop)
    is_held_out = np.append(True, np.repeat(~block.trains, np.diff(block.bounds)))
    distinct_keys, counts = np.unique(keys[in_shard_range], return_counts=True)
    held_out_keys, held_out_counts = np.unique(
        keys[in_shard_range & is_held_out[end_positions]], return_counts=True
    )
    counts[np.searchsorted(distinct_keys, held_out_keys)] -= held_out_counts

    shard_ids = _assign_shards(distinct_keys, n_shards)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    offsets = np.append(starts, len(distinct_keys))
    return pa.record_batch(
        {
            "shard": shard_ids[starts],
            "block": pa.repeat(block_row["block"][0], len(starts)),
            "keys": to_binary_array(distinct_keys, offsets),
            "counts": pack_varints(counts, offsets),
        }
    )


def _build_count_responses(requests: pa.Table) -> pa.Table:
    """Return the global counts for each request, preserving its key order.

    The first response also carries the shard's total token and type counts.
    """
    keys, key_indices = np.unique(unpack_keys(requests["keys"]), return_inverse=True)
    totals = np.bincount(key_indices, unpack_varints(requests["counts"])).astype(
        np.int64
    )
    unigram_totals = totals[(keys & SINGLE_TOKEN) > 0]
    is_first = np.arange(len(requests)) == 0
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "counts": pack_varints(
                totals[key_indices], get_bytes_and_offsets(requests["keys"])[1] // 8
            ),
            "tokens": is_first * unigram_totals.sum(),
            "types": is_first * np.count_nonzero(unigram_totals),
        }
    )


def _score_block(
    block: Block, counts: np.ndarray, add_one_total: int, smoothing: WittenBellSmoothing
) -> pa.Table:
    automaton = NgramAutomaton(block, counts, add_one_total, smoothing)
    word_counts = automaton.word_counts[block.tokens]
    offsets = block.bounds

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[1:], offsets[:-1])

    return pa.table(
        {
            "doc_id": block.doc_ids,
            "trained": block.trains,
            "n_tokens": np.diff(offsets),
            "n_known": sum_per_document(np.sign(word_counts)),
            "unigram_score": sum_per_document(
                np.log10((word_counts + 1) / add_one_total)
            ),
            "score": sum_per_document(automaton.read(block.tokens)),
        }
    )
