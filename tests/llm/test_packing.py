"""Test sequence packing against the reference tokenizer and a brute-force best-fit search."""

import random
import zlib
from collections import defaultdict
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    make_random_text,
    collect_records,
)
from tillhouse.llm import queries, tokenizing
from tillhouse.llm.packing import OpenBins, assemble_sequences, pack_documents
from tillhouse.llm.tokenizing import Encoder
from tillhouse.llm.words import get_vocabulary_path

FRAGMENTS = [
    *"  \n\t\x1c\x7f\x85\u00a0\u1680\u2003\u3000as'1.é😀©",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request) -> tuple[Encoder, Tokenizer]:
    path = get_vocabulary_path(request.param)
    return Encoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_token_ids_match_reference_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    token_ids, offsets = encoder.encode(pa.array(["passed over", *texts])[1:])
    actual = [part.tolist() for part in np.split(token_ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("remembered_bytes", [1, 100])
def test_token_ids_are_correct_with_small_word_cache(
    monkeypatch, ids_of, remembered_bytes
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", remembered_bytes)
    encoder = Encoder(
        Path(get_vocabulary_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    for text in (
        "",
        *(make_random_text(seed, 200, vocabulary=80) for seed in range(3)),
        "",
    ):
        assert [*encoder.encode(pa.array([text]))[0], 2] == ids_of(text)


@pytest.mark.parametrize("max_open", [1, 3, 50])
def test_bitset_best_fit_matches_brute_force(max_open):
    rng = random.Random(max_open)
    bins = OpenBins(100, max_open)
    free_space, next_bin_id = {}, 0
    for length in (rng.randint(1, 100) for _ in range(3_000)):
        candidates = [
            bin_id for bin_id in reversed(free_space) if free_space[bin_id] >= length
        ]
        best_bin = min(candidates, key=free_space.get, default=next_bin_id)
        next_bin_id += not candidates
        remaining = free_space.pop(best_bin, 100)
        assert bins.place(length) == (best_bin, 100 - remaining)
        if remaining > length:
            if len(free_space) == max_open:
                del free_space[min(reversed(free_space), key=free_space.get)]
            free_space[best_bin] = remaining - length


def test_edge_case_rows_round_trip_through_packing(spark, ids_of):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, make_random_text(0, 5_000)),
        (51, " a" * 15),
        (52, " a" * 16),
    ]
    rows += [(53, "twice"), (53, "twice"), (None, "no id")]
    docs = with_conflicting_columns(
        documents(spark, rows), "ids", "piece", "offset"
    ).repartition(3, "doc_id")
    pieces = pack_documents(
        docs, get_vocabulary_path("byte_bpe_50k.json"), end_id=2, capacity=16
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_records(assemble_sequences(pieces))
    }
    assert max(map(len, sequences.values())) == 4 * 16
    actual = defaultdict(list)
    expected = defaultdict(list)
    lengths = defaultdict(list)
    for row in collect_records(pieces, "doc_id", "piece"):
        token_ids = np.frombuffer(
            sequences[row["sequence_id"]], "<u4", row["length"], 4 * row["offset"]
        )
        actual[row["doc_id"]] += token_ids.tolist()
        lengths[row["doc_id"]].append(row["length"])
    for doc_id, text in rows:
        expected[doc_id] += ids_of(text)
    assert actual == expected and (lengths[51], lengths[52]) == ([16], [1, 16])
    assert queries.pack_training_documents(docs.limit(0)).count() == 0


def test_duplicate_documents_are_packed_into_different_sequences(spark):
    docs = documents(spark, [(doc_id, " a" * 99) for doc_id in range(50)] * 2).coalesce(
        1
    )
    pieces = collect_records(queries.pack_training_documents(docs))
    assert (
        len({(row["doc_id"], row["sequence_id"]) for row in pieces})
        == len(pieces)
        == 100
    )
    assert len({row["sequence_id"] for row in pieces}) == 10


def test_sample_sequences_are_contiguous_and_nearly_full(
    spark, folder, sample_documents, ids_of
):
    pieces = collect_records(
        queries.packed_pieces(spark, folder), "sequence_id", "offset"
    )
    tokens_by_doc = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4") for row in sample_documents
    }
    sequence_lengths = []
    for _, sequence_pieces in groupby(pieces, lambda row: row["sequence_id"]):
        sequence_lengths.append(0)
        for row in sequence_pieces:
            token_ids = tokens_by_doc[row["doc_id"]][row["start"] :][: row["length"]]
            assert (row["offset"], row["ids_crc32"]) == (
                sequence_lengths[-1],
                zlib.crc32(token_ids.tobytes()),
            )
            sequence_lengths[-1] += row["length"]
    assert (
        sum(sequence_lengths) == sum(map(len, tokens_by_doc.values()))
        and max(sequence_lengths) == 1_024
    )
    assert np.mean(sequence_lengths) > 0.98 * 1_024
