"""Tests for the DataFrame and text helpers shared by the operators."""

from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillhouse.llm.frames import with_struct_fields, workspace
from tillhouse.llm.words import slice_by_bytes, sanitize_text


def test_workspace_restores_settings_and_deletes_files_on_failure(spark, configure):
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false",
        "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    }
    configure(settings)
    with pytest.raises(InterruptedError), workspace(spark) as scratch:
        scratch.store(spark.range(1))
        raise InterruptedError
    assert {name: spark.conf.get(name) for name in settings} == settings
    assert not Path(scratch.location.removeprefix("file:")).exists()


def test_filter_on_struct_field_does_not_reevaluate_udf(spark):
    @F.arrow_udf("copy long")
    def wrap_in_struct(values: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([values], ["copy"])

    df = with_struct_fields(spark.range(3), wrap_in_struct("id")).filter("copy > 1")
    assert (
        df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    )
    assert df.collect() == [(2, 2)]


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # The input is intentionally invalid UTF-8.
    df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert df.select(sanitize_text()).first()[0] == "a�b"


def test_slice_by_bytes_batches_whole_texts_up_to_size_limit():
    texts = pa.array(["ab", "", "cd", "e", "longer", "f"])
    batches = [
        texts[batch_slice].to_pylist() for batch_slice in slice_by_bytes(texts, 4)
    ]
    assert batches == [["ab", "", "cd"], ["e"], ["longer"], ["f"]]
