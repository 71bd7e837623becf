"""Tests for exact top-k vector search against a brute-force reference."""

import random

import pytest

from tests.compare import assert_same_rows, sorted_rows, run_sql
from tests.llm.corpus import with_conflicting_columns, column
from tillhouse.llm import queries, sql
from tillhouse.llm.top_k import quantize, top_k

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    query_rows: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    def score(a: list[int], b: list[int]) -> int:
        return max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(a, b))))

    results = []
    for query_id, query in query_rows:
        scores = sorted(
            (-score(query, v), vec_id) for vec_id, v in candidates if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scores[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    ("largest", "count", "bin_bits"),
    [
        (0, 30, 12),
        (1, 300, 2),
        (1_000, 300, 6),
        (1_000, 4, 12),
        (2**29, 60, 16),
        (2**62, 60, 16),
    ],
)
def test_top_k_matches_brute_force_across_tiles_and_passes(
    spark, largest, count, bin_bits
):
    rng = random.Random(largest)
    rows = [
        (n - 9, [rng.randint(-largest, largest) for _ in range(4)])
        for n in range(count)
    ]
    query_df, candidate_df = (
        spark.createDataFrame(data, VECTOR_SCHEMA) for data in (rows[::2], rows)
    )
    result_df = top_k(query_df, candidate_df, 7, block_rows=70, bin_bits=bin_bits)
    assert sorted_rows(result_df) == brute_force_top_k(rows[::2], rows, 7)


def test_top_k_handles_ragged_duplicate_null_and_empty_input(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [-4]), (3, []), (4, [1, 1, 1, 9]), (5, [0, 5])]
    ignored_rows = [
        (1, [1, 2, 3]),
        (5, [7]),
        (6, None),
        (7, [1, None]),
        (None, [9, 9, 9]),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(valid_rows + ignored_rows, VECTOR_SCHEMA),
        "score",
        "row",
        "low",
    )
    assert sorted_rows(top_k(df, df, 3)) == brute_force_top_k(valid_rows, valid_rows, 3)
    single_id_df = df.filter("vec_id = 1")
    assert sorted_rows(top_k(single_id_df, single_id_df, 3, skip_own=False)) == [
        (1, 1, 1, 14)
    ]
    for query_df, candidate_df in (
        (single_id_df, single_id_df),
        (df.limit(0), df),
        (df, df.limit(0)),
    ):
        assert top_k(query_df, candidate_df, 3).count() == 0


def test_quantize_rounds_down_and_nulls_non_finite_values(spark):
    values = [0.3, -0.3, float("nan"), float("-inf"), None]
    df = spark.createDataFrame([(1, values), (2, None)], "n long, x array<float>")
    actual = column(df.withColumn("x", quantize("x", 1_024)), "x")
    assert actual == [[307, -308, None, None, None], None]


def test_nearest_vectors_match_reference_sql(spark, folder):
    assert_same_rows(
        queries.nearest_vectors(spark, folder), run_sql(sql.NEAREST_VECTORS, folder)
    )
