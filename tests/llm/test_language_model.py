"""Test automaton scores against a token-by-token implementation of the smoothing formula."""

import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    with_conflicting_columns,
    documents,
    make_random_text,
    collect_records,
    split_on_whitespace,
)
from tillhouse.llm import queries
from tillhouse.llm.automaton import WittenBellSmoothing
from tillhouse.llm.language_model import score_documents
from tillhouse.llm.ngram_blocks import pack_varints, unpack_varints

END = None


class ReferenceNgramModel:
    def __init__(self, texts: list[str | None], smoothing: WittenBellSmoothing):
        self.smoothing = smoothing
        ngrams = (ngram for text in texts for ngram in self.ngrams(text))
        self.counts = Counter(
            ngram[start:] for ngram in ngrams for start in range(len(ngram))
        )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.types = len(unigram_counts)

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = (END, *split_on_whitespace(ascii_lower(text)), END)
        stops = range(2, len(tokens) + 1)
        return [tokens[max(stop - self.smoothing.order, 0) : stop] for stop in stops]

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.tokens + self.types + 1)
        context_count = self.counts[ngram[:-1]]
        prior = self.smoothing.novelty * max(context_count, 1) ** self.smoothing.growth
        return (self.counts[ngram] + prior * self.probability(ngram[1:])) / (
            context_count + prior
        )

    def figures(self, text: str | None) -> list[float]:
        ngrams = self.ngrams(text)
        n_known = sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams)
        scores = (
            sum(log10(self.probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        )
        return [len(ngrams), n_known, self.tokens, *scores]


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_edge_case_scores_match_reference_across_blocks_and_shards(spark, order):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        *((n, make_random_text(n, n, 6)) for n in range(30, 70)),
    ]
    rows += [
        (70, "a b"),
        (70, "a b"),
        (71, make_random_text(0, 20_000, 30)),
        (None, make_random_text(1, 300, 8)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "trains", "block", "score"
    ).repartition(3)
    options = {"block_bytes": 900, "shard_ngrams": 9_000, "passes": 2}
    actual = collect_records(
        score_documents(
            docs, F.col("doc_id") % 3 > 0, WittenBellSmoothing(order), **options
        )
    )
    model = ReferenceNgramModel(
        [text for doc_id, text in rows if (doc_id or 0) % 3], WittenBellSmoothing(order)
    )
    for row, (_, text) in zip(actual, rows, strict=True):
        metric_columns = (
            "n_tokens",
            "n_known",
            "train_tokens",
            "unigram_score",
            "score",
        )
        assert [row[name] for name in metric_columns] == pytest.approx(
            model.figures(text), rel=1e-12
        )


def test_reference_probabilities_sum_to_one():
    model = ReferenceNgramModel(
        [make_random_text(n, 9, 4) for n in range(20)] + [""], WittenBellSmoothing()
    )
    for context in [
        (),
        (END,),
        ("w1",),
        (END, "w2"),
        ("w1", "w3"),
        ("w1", "new"),
        ("new", "w0"),
    ]:
        outcomes = ("w0", "w1", "w2", "w3", END, "unknown")
        assert sum(
            model.probability((*context, word)) for word in outcomes
        ) == pytest.approx(1)


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    rng = random.Random(0)

    def generate_random_walk() -> list[str]:
        return [
            f"w{position % 50}" for position in np.cumsum(rng.choices([1, 7], k=200))
        ]

    held_out = generate_random_walk()
    texts = [
        held_out,
        rng.sample(held_out, len(held_out)),
        *(generate_random_walk() for _ in range(100)),
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    ordered, shuffled, *_ = collect_records(score_documents(docs, F.col("doc_id") > 1))
    assert ordered["perplexity"] < 5 and shuffled["perplexity"] > 50


def test_handles_empty_training_set_and_empty_input(spark):
    [row] = collect_records(
        score_documents(documents(spark, [(1, "a b")]), F.lit(False))
    )
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["score"]) == (
        3,
        0,
        0,
        0,
    )
    assert score_documents(documents(spark, []), F.lit(True)).count() == 0


def test_varint_round_trip():
    values = np.array([0, 127, 128, 5, 16_383, 16_384, 2**56 - 1, 2**56, 2**63 - 1, 1])
    packed = pack_varints(values, [0, 3, 3, 10])
    assert unpack_varints(packed).tolist() == values.tolist()
    assert unpack_varints(packed[1:]).tolist() == values[3:].tolist()


def test_sample_scores_match_reference(spark, folder, sample_documents):
    held_out_mask = [
        zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2 for row in sample_documents
    ]
    texts = [row["text"] for row in sample_documents]
    model = ReferenceNgramModel(
        [text for text, is_held_out in zip(texts, held_out_mask) if not is_held_out],
        WittenBellSmoothing(),
    )
    actual = collect_records(queries.model_scores(spark, folder))
    assert [row["held_out"] for row in actual] == held_out_mask
    for row, text in zip(actual, texts):
        metric_columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
        assert [row[name] for name in metric_columns] == pytest.approx(
            model.figures(text), rel=1e-12
        )
