"""Exact top-k inner product search using distributed histogram selection.

Queries and candidates are partitioned into blocks, and each pair of blocks forms a tile. In each
pass, tiles score all pairs and emit only score histograms. The aggregated counts identify the bin
containing each query's k-th score, and later passes subdivide that bin until it is one value wide.
A final pass selects scores at or above that threshold. The full score matrix is recomputed on each
pass rather than stored or shuffled, and neither input is broadcast or collected.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import workspace
from tillhouse.operators.ranking import top_n_per_key
from tillhouse.sources.scratch import materialize

# Number of queries scored per batch within a tile.
_STRIP_QUERIES = 64


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null or non-finite values become null."""

    def quantize_component(x: Column) -> Column:
        return F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale))

    return F.transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    block_rows: int = 4_096,
    bin_bits: int = 12,
) -> DataFrame:
    """Return the ``k`` highest-scoring candidates for each query.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. The output
    has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties are broken by ascending ID.
    If a query has fewer than ``k`` candidates, all are returned. ``skip_own`` excludes the
    candidate with the same ID as the query. Each histogram has ``2 ** bin_bits`` bins.

    Rows with a null ID, vector or component are dropped. Rows are deduplicated by ID, keeping the
    lexicographically smallest vector. Shorter vectors are zero-padded. Scores are exact, but
    clamped to the int64 range. The result is empty if either input is empty.
    """
    with workspace(queries.sparkSession) as scratch:
        queries, candidates = scratch.store(_prepare_vectors(queries)), scratch.store(
            _prepare_vectors(candidates)
        )
        query_blocks, query_norm = _get_block_count_and_width(queries, block_rows)
        candidate_blocks, candidate_norm = _get_block_count_and_width(
            candidates, block_rows
        )
        candidate_tiles = _partition_into_tiles(
            candidates, "column", candidate_blocks, "row", query_blocks
        )

        def map_tiles(
            windows: DataFrame, reducer: Callable, *output_columns: str
        ) -> DataFrame:
            query_tiles = _partition_into_tiles(
                windows, "row", query_blocks, "column", candidate_blocks
            )
            return query_tiles.cogroup(candidate_tiles).applyInArrow(
                lambda left, right: _process_tile(
                    left, right, skip_own, reducer, output_columns
                ),
                ", ".join(f"{name} long" for name in output_columns),
            )

        # Invariant: each query's k-th score is the ``wanted``-th highest in ``[low, high]``.
        shift = min(63, int(1.001 * query_norm * candidate_norm).bit_length()) + 1
        initial_window = {
            "low": -(2 ** (shift - 1)),
            "high": 2 ** (shift - 1) - 1,
            "wanted": k,
        }
        windows = queries.withColumns(
            {n: F.lit(x).cast("long") for n, x in initial_window.items()}
        )
        while shift:
            shift = max(shift - bin_bits, 0)
            histogram = partial(_histogram, shift=shift)
            bins = map_tiles(windows, histogram, "vec_id", "wanted", "bin", "count")
            windows = scratch.store(
                queries.join(_narrow_score_windows(bins, shift), "vec_id")
            )

        top_candidates = map_tiles(
            windows, _select_top_candidates, "query_id", "vec_id", "score"
        )
        ranked = top_n_per_key(
            top_candidates, ["query_id"], [F.desc("score"), "vec_id"], k
        )
        return materialize(
            ranked.selectExpr("query_id", "position AS rank", "vec_id", "score")
        )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr("CAST(vec_id AS long)", "CAST(vector AS array<long>)")
    valid_df = typed_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _get_block_count_and_width(df: DataFrame, block_rows: int) -> tuple[int, float]:
    """Return the number of blocks and the maximum L2 norm of the vectors."""
    norm = "sqrt(aggregate(vector, 0D, (total, x) -> total + pow(x, 2)))"
    count, max_norm = df.selectExpr("count(*)", f"coalesce(max({norm}), 0D)").first()
    return max(1, ceil(count / block_rows)), max_norm


def _partition_into_tiles(
    df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
) -> GroupedData:
    """Hash-partition vectors into blocks and replicate each across its row or column of tiles."""
    block_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    return (
        df.withColumn(block_col, block_id)
        .withColumn(replica_col, replica_id)
        .groupBy("row", "column")
    )


def _narrow_score_windows(bins: DataFrame, shift: int) -> DataFrame:
    """Narrow each query's window to the lowest bin with fewer than ``wanted`` scores above it."""
    totals = bins.groupBy("vec_id", "wanted", "bin").agg(F.sum("count").alias("count"))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("vec_id").orderBy(F.desc("bin"))
    )
    remaining = totals.withColumn(
        "wanted", F.col("wanted") - cumulative_count + F.col("count")
    )
    low = F.shiftleft(F.min("bin"), shift).alias("low")
    threshold_bins = (
        remaining.filter("wanted > 0")
        .groupBy("vec_id")
        .agg(low, F.min("wanted").alias("wanted"))
    )
    return threshold_bins.withColumn("high", F.col("low") + (2**shift - 1))


def _process_tile(
    queries: pa.Table,
    candidates: pa.Table,
    skip_own: bool,
    reducer: Callable,
    output_columns: tuple,
) -> pa.Table:
    results = [np.empty((len(output_columns), 0), np.int64)]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        ids = candidates["vec_id"].to_numpy()
        for windows, scores in _score_strips(queries, candidates):
            eligible = (ids != windows["vec_id"]) | (not skip_own)
            results.append(np.stack(reducer(windows, ids, scores, eligible)))
    return pa.table(dict(zip(output_columns, np.concatenate(results, axis=1))))


def _score_strips(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield each query batch's window columns and its scores against all candidates in the tile."""
    width = min(
        pc.max(pc.list_value_length(t["vector"])).as_py() for t in (queries, candidates)
    )
    right = _to_padded_matrix(candidates["vector"], width).T
    right_floats = right.astype(float)
    right_norms = np.linalg.norm(right_floats, axis=0)
    for start in range(0, len(queries), _STRIP_QUERIES):
        batch = queries.slice(start, _STRIP_QUERIES)
        left = _to_padded_matrix(batch["vector"], width)
        products = left.astype(float) @ right_floats
        # Doubles are exact below 2**53. Use arbitrary-precision integers where scores may exceed it.
        may_lose_precision = np.linalg.norm(left, axis=1).max() * right_norms >= 2.0**52
        products[:, may_lose_precision] = 0
        scores = products.astype(np.int64)
        if may_lose_precision.any():
            exact_scores = left.astype(object) @ right[:, may_lose_precision].astype(
                object
            )
            scores[:, may_lose_precision] = exact_scores.clip(-(2**63), 2**63 - 1)
        window_columns = ("vec_id", "low", "high", "wanted")
        yield {name: batch[name].to_numpy()[:, None] for name in window_columns}, scores


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = np.append(pc.list_flatten(vectors).to_numpy(), 0)
    indices = (np.cumsum(lengths) - lengths)[:, None] + np.arange(width)
    return values[np.where(np.arange(width) < lengths[:, None], indices, -1)]


def _histogram(
    windows: dict, ids: np.ndarray, scores: np.ndarray, eligible: np.ndarray, shift: int
) -> tuple:
    """Count a tile's scores per query and bin.

    Bins below the local k-th score are pruned, since they cannot contain the global k-th score.
    """
    first_bin = windows["low"] >> shift
    n_bins = int(((windows["high"] >> shift) - first_bin).max()) + 1
    in_window = eligible & (scores >= windows["low"]) & (scores <= windows["high"])
    flat_indices = (
        (scores >> shift) - first_bin + n_bins * np.arange(len(scores))[:, None]
    )
    counts = np.bincount(
        flat_indices[in_window], minlength=n_bins * len(scores)
    ).reshape(-1, n_bins)
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero((counts > 0) & (counts_above < windows["wanted"]))
    query_ids = windows["vec_id"][query_idx, 0]
    target_ranks = windows["wanted"][query_idx, 0]
    return (
        query_ids,
        target_ranks,
        first_bin[query_idx, 0] + bin_idx,
        counts[query_idx, bin_idx],
    )


def _select_top_candidates(
    windows: dict, ids: np.ndarray, scores: np.ndarray, eligible: np.ndarray
) -> tuple:
    """Select candidates above the k-th score, plus up to ``wanted`` ties in ascending ID order."""
    is_tied = eligible & (scores == windows["low"])
    is_selected_tie = is_tied & (is_tied.cumsum(axis=1) <= windows["wanted"])
    query_idx, candidate_idx = np.nonzero(
        is_selected_tie | (eligible & (scores > windows["low"]))
    )
    return (
        windows["vec_id"][query_idx, 0],
        ids[candidate_idx],
        scores[query_idx, candidate_idx],
    )
