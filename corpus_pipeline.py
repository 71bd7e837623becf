"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All
stages except the last return the ``documents`` columns. Stages whose results pass through Python
limit the session's Arrow batch size, so batches fit in memory when other stages have filled the
JVM heap.

Every stage processes texts of any length without truncation and returns empty output for empty
input. Extra columns, regardless of name, pass through all stages but the last, which ignores them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.frames import limit_arrow_batch_size, workspace
from tillhouse.llm.language_id import fit_language_model, filter_by_language_score
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.queries import (
    load_language_vocabulary,
    read_table,
    plan_training_mix,
    pack_training_documents,
)
from tillhouse.llm.secret_scan import scan_secrets
from tillhouse.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous or unknown.

    The model is trained on rows with a ``lang`` label, and unlabeled rows are scored the same way.
    If no row is labeled, all rows are dropped. Null texts, empty texts and texts with tied language
    scores are also dropped. Duplicate rows are either all kept or all dropped.
    """
    limit_arrow_batch_size(spark)
    return filter_by_language_score(
        docs, fit_language_model(docs, load_language_vocabulary())
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts at 80% shingle similarity, keeping the smallest ID in each group.

    Null and empty texts never match. Null IDs sort last, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder marking it as likely live or as an example.

    All rows are preserved, including duplicates. Null and empty texts are unchanged, null sources
    count as a single owner, and spans that overlap or share a start offset get one placeholder.
    """
    return _with_char_count(scan_secrets(docs).redacted())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of words.

    Null and empty texts are dropped. A null source is treated as its own source, ties go to the
    source that sorts first, and duplicate rows are counted separately.
    """
    return _with_char_count(plan_training_mix(docs).documents())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mixed documents and assign each piece to a sequence and offset.

    A null or empty text yields only the EOS token. Rows with null IDs are packed, as are duplicate
    rows, which rarely share a sequence. Best-fit ties go to the most recently used sequence.
    """
    limit_arrow_batch_size(spark)
    return pack_training_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("secret_scan", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and reading it back."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
