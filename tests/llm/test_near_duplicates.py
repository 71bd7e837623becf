"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.compare import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    with_conflicting_columns,
    column,
    documents,
    make_random_text,
    split_on_whitespace,
)
from tillhouse.llm import near_duplicates, queries
from tillhouse.llm.minhash import MinHashConfig
from tillhouse.llm.near_duplicates import drop_near_duplicates, group_near_duplicates


def brute_force_groups(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        words = tuple(split_on_whitespace(ascii_lower(text)))
        shingles[doc_id] = {words[i : i + 5] for i in range(max(len(words) - 4, 1))} - {
            ()
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    components = {doc_id: {doc_id} for doc_id in shingles}
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    for (a, b), overlap in overlaps.items():
        if (
            100 * overlap
            >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
            and b not in components[a]
        ):
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return sorted(
        (n, len(shingles[n]), min(components[n]), n == min(components[n]))
        for n in shingles
    )


def edited(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("chunk_nodes", [4, 256])
def test_matches_brute_force_for_chains_clusters_and_shared_passages(
    spark, chunk_nodes
):
    rng = random.Random(0)
    texts = [make_random_text(0, 120)]
    for _ in range(80):
        texts.append(edited(rng.choice(texts), rng, rng.choice([0, 1, 2, 2, 3])))
    texts += [
        edited(make_random_text(1, 130), rng, rng.choice([1, 2])) for _ in range(60)
    ]
    texts += [
        f"{make_random_text(2, 80)} {make_random_text(n, n - 8)}" for n in range(10, 50)
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    docs = documents(spark, rows)
    actual = group_near_duplicates(docs, MinHashConfig(0.85), chunk_nodes=chunk_nodes)
    assert sorted_rows(actual) == brute_force_groups(rows, 85)


def test_similarity_threshold_is_exact(spark):
    rows = []
    for n in range(200):
        # 170 of 200 shingles is exactly the 85% threshold; 169 falls just below it.
        words = make_random_text(n, 204).split()
        rows += [(2 * n, " ".join(words)), (2 * n + 1, " ".join(words[: 174 - n % 2]))]
    kept_flags = column(
        group_near_duplicates(documents(spark, rows), MinHashConfig(0.85)), "kept"
    )
    assert kept_flags == [True, False, True, True] * 100


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record how many candidate pairs each step verifies against their full shingle sets."""
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def count_and_confirm(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    return pair_counts


def test_large_group_needs_few_exact_comparisons(spark, compared):
    rng = random.Random(0)
    rows = [(n, edited(make_random_text(0, 300), rng, 1)) for n in range(1_500)]
    assert set(
        column(group_near_duplicates(documents(spark, rows)), "component_id")
    ) == {0}
    assert sum(compared) < 15 * len(rows)


def test_sketches_prune_long_text_pairs_below_threshold(spark, compared):
    rows = [
        (n, f"{make_random_text(0, 14_000)} {make_random_text(n, 2_000)}")
        for n in range(1, 31)
    ]
    # These two documents straddle a size boundary at which the bitmap width increases.
    rows += [(40, make_random_text(40, 16_000)), (41, make_random_text(40, 17_000))]
    kept_flags = column(group_near_duplicates(documents(spark, rows)), "kept")
    assert (kept_flags, sum(compared)) == ([True] * 31 + [False], 1)


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(0, 60_000)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS * 2,
                "one two three",
                "äö ÄÖ",
                long_text,
                f"{long_text} more",
            ]
        )
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "row", "size", "node", "kept"
    )
    assert sorted_rows(group_near_duplicates(docs)) == brute_force_groups(rows, 80)
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (None, "a b"),
        (7, "A b"),
        (7, "A b"),
        (7, "a  b"),
        (7, "c"),
        (9, "a b"),
        (None, "d"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (1, ""), (2, None)]), "row", "first"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    actual = Counter(
        (doc_id, *split_on_whitespace(ascii_lower(text)))
        for doc_id, text, *_ in deduplicated.collect()
    )
    assert actual == dict.fromkeys(
        [(1,), (2,), (7, "a", "b"), (7, "c"), (None, "d")], 1
    )


def test_rejects_similarity_threshold_too_low_for_signature():
    assert MinHashConfig(0.85).min_collisions == 81
    with pytest.raises(ValueError, match="similarity"):
        MinHashConfig(0.05)


def test_sample_groups_match_brute_force(spark, folder, sample_documents):
    rows = [(row["doc_id"], row["text"]) for row in sample_documents]
    assert sorted_rows(queries.duplicate_groups(spark, folder)) == brute_force_groups(
        rows, 85
    )
