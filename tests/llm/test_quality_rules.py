"""Test metrics against a reference, rules on synthetic low-quality text, and cascade ordering."""

import re
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    column,
    documents,
    make_random_text,
    collect_records,
    split_on_whitespace,
)
from tillhouse.llm import quality_rules as rules
from tillhouse.llm import queries

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEAN_TEXT = make_random_text(1, 60)


def compute_expected_metrics(text: str | None) -> list[int]:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


@pytest.mark.parametrize(
    ("rule", "junk"),
    [
        (rules.too_short, make_random_text(1, 9)),
        (rules.repeated_passages, f"a b c d e {make_random_text(1, 39)} a b c d e"),
        (rules.repeated_lines, "Read more\n" * 7 + CLEAN_TEXT),
        (rules.many_symbols, CLEAN_TEXT.replace(" ", "# ")),
        (rules.odd_word_length, CLEAN_TEXT.replace(" ", "", 55)),
        (rules.mostly_capitals, "SHOUTING ALL the TIME"),
        (rules.few_words_with_letters, CLEAN_TEXT.replace("w", "", 30)),
        (rules.one_dominant_word, CLEAN_TEXT.replace(" ", " buy ")),
        (rules.stuttered_words, "so so it it goes goes"),
        (rules.cut_off_lines, CLEAN_TEXT.replace(" ", "...\n")),
    ],
)
def test_rule_rejects_low_quality_text_and_accepts_clean_text(rule, junk):
    assert rule(rules.Measures(junk)) and not rule(rules.Measures(CLEAN_TEXT))


def test_accepts_text_exactly_at_length_and_repetition_thresholds():
    assert not rules.too_short(rules.Measures(make_random_text(1, 10)))
    assert not rules.repeated_passages(
        rules.Measures(f"a b c d e {make_random_text(1, 40)} a b c d e")
    )


def test_cascade_orders_rules_by_rejections_per_cost_and_short_circuits(spark):
    def slow_and_strict(metrics):
        time.sleep(0.02)
        return metrics.n_words < 8

    def fast_and_lenient(metrics):
        return metrics.n_words < 3

    def never_rejects(metrics):
        return False

    def raises_on_short_text(metrics):
        return 1 // (metrics.n_words >= 8) == 0

    docs = documents(spark, [(n, make_random_text(n, n)) for n in range(10)])
    profiles = rules.profile_rules(
        docs, [never_rejects, slow_and_strict, fast_and_lenient]
    )
    assert [profile.selectivity for profile in profiles] == [0, 0.8, 0.3]
    ordered_rules = rules.order_rules_by_efficiency(profiles)
    assert ordered_rules == [fast_and_lenient, slow_and_strict, never_rejects]
    rejected_by = column(
        rules.run_cascade(docs, [*ordered_rules, raises_on_short_text]), "rejected_by"
    )
    assert (
        rejected_by == ["fast_and_lenient"] * 3 + ["slow_and_strict"] * 5 + [None] * 2
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, CLEAN_TEXT),
        (50, CLEAN_TEXT),
        (None, make_random_text(2, 100_000, 12)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept", "n_words")
    actual = collect_records(
        rules.evaluate_quality(docs, report=METRIC_COLUMNS, sample_size=5)
    )
    assert [[row[name] for name in METRIC_COLUMNS] for row in actual] == [
        compute_expected_metrics(t) for _, t in rows
    ]
    assert [row["kept"] for row in actual] == [text == CLEAN_TEXT for _, text in rows]
    assert column(rules.run_cascade(docs, rules.RULES[::-1]), "kept") == [
        r["kept"] for r in actual
    ]
    assert rules.evaluate_quality(docs.limit(0)).count() == 0


def test_sample_quality_results_match_labels(spark, folder, sample_documents):
    actual = collect_records(queries.quality_verdicts(spark, folder))
    for row, document in zip(actual, sample_documents, strict=True):
        assert [row[name] for name in METRIC_COLUMNS] == compute_expected_metrics(
            document["text"]
        )
        assert not (row["base_failed"] and row["kept"])
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    labeled_results = [(actual[label["doc_id"]], label["quality"]) for label in labels]
    matches = [
        row["kept"] == bool(quality)
        for row, quality in labeled_results
        if not row["base_failed"]
    ]
    assert sum(matches) > 0.95 * len(matches)
