"""End-to-end pipeline tests using synthetic documents and a fake credential."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    make_random_text,
    collect_records,
    split_on_whitespace,
)
from tillhouse.llm.words import get_vocabulary_path


def test_each_stage_produces_expected_output(spark, tmp_path):
    rows = [(n, make_random_text(n, 100), "en", "ab"[n % 2]) for n in range(20)]
    rows += [
        (20, "1 2 3", "en", "a"),
        (21, None),
        (22, f"{make_random_text(0, 100)} more", "en", "b"),
    ]
    rows += [
        rows[1],
        (23, f"{make_random_text(23, 2_000)} token=m4deUpValue", None, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "size", "row", "secrets"
    )
    input_columns, stage_outputs = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(collect_records(docs))
    language_filtered, deduplicated, redacted, mixed, pieces = stage_outputs

    assert [row["doc_id"] for row in language_filtered] == [0, 1, *range(1, 20), 22, 23]
    assert [row["doc_id"] for row in deduplicated] == [*range(20), 23]
    assert redacted[:-1] == deduplicated[:-1] and redacted[-1]["text"].endswith(
        " token=[SECRET]"
    )
    assert all(row["n_chars"] == len(row["text"]) for row in redacted + mixed)
    words_per_source = Counter()
    for row in mixed:
        words_per_source[row["source"]] += len(split_on_whitespace(row["text"]))
    assert dict(words_per_source) == pytest.approx(
        {"a": 2_000, "b": 1_334, None: 2_668}, abs=10
    )
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    packed_token_ids = np.frombuffer(b"".join(row["ids"] for row in pieces), "<u4")
    assert sorted(packed_token_ids) == sorted(
        n for r in mixed for n in [*tokenizer.encode(r["text"]).ids, 2]
    )


@pytest.mark.parametrize("texts", [(), EDGE_CASE_TEXTS])
def test_handles_edge_case_and_empty_tables(spark, tmp_path, texts):
    rows = [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed_doc_ids = {
        row["doc_id"]
        for row in collect_records(corpus_pipeline.run(spark, str(tmp_path)))
    }
    assert packed_doc_ids == {
        doc_id for doc_id, text, _ in rows if any(map(str.isalpha, text or ""))
    }
