"""DataFrame helpers shared by the text operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.words import RUN_BYTES
from tillhouse.sources.scratch import Scratch

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Provide scratch storage for a multi-step job that materializes each intermediate result.

    Shuffle files are not read again once a step is materialized, so within this context Spark
    deletes them eagerly instead of waiting for garbage collection. Arrow batch size is also capped.
    """
    original_conf = {
        key: spark.conf.get(key)
        for key in (_SHUFFLE_CLEANUP_KEY, _ARROW_BATCH_BYTES_KEY)
    }
    try:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        limit_arrow_batch_size(spark)
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at just under ``RUN_BYTES``. Results are unaffected.

    A task holds several copies of each Arrow batch, all in off-heap memory.
    """
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(RUN_BYTES * 15 // 16))


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    The struct is evaluated once per row, even if a downstream filter reads one of its fields.
    """
    temp_col = unique_column_name(df)
    df = df.withColumn(temp_col, F.explode(F.array(struct)))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
