"""Queries that run each operator with its production settings on the tables in a folder.

The folder contains the ``documents``, ``pages`` and ``embeddings`` tables in Parquet format.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.extraction import extract_main_text
from tillhouse.llm.language_id import fit_language_model, identify_languages
from tillhouse.llm.language_model import score_documents
from tillhouse.llm.lattice import Vocabulary
from tillhouse.llm.minhash import MinHashConfig
from tillhouse.llm.mixing import Mix, plan_mix, round_robin_weights
from tillhouse.llm.near_duplicates import group_near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality_rules import evaluate_quality
from tillhouse.llm.top_k import quantize, top_k
from tillhouse.llm.url_filter import classify_urls, create_rule_table
from tillhouse.llm.words import get_vocabulary_path

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_language_vocabulary() -> Vocabulary:
    """Load the multilingual vocabulary used for language identification."""
    return Vocabulary.from_ranks(get_vocabulary_path("byte_bpe_multi_50k.tiktoken"))


def plan_training_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 1.5 times the corpus word count, with round-robin source weights 3, 1, 2."""
    return plan_mix(docs, round_robin_weights([3, 1, 2]), budget=1.5, max_epochs=2)


def pack_training_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences and add a checksum of each piece's token ids."""
    pieces = pack_documents(
        docs, get_vocabulary_path("byte_bpe_50k.json"), end_id=2, capacity=1_024
    )
    return pieces.selectExpr(
        *("doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"),
        *("sequence_id", "offset", "ids"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the training mix samples from each document."""
    return plan_training_mix(read_table(spark, folder, "documents")).shares()


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, a flag for short or repetitive text, and a ``kept`` flag."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = evaluate_quality(read_table(spark, folder, "documents"), report=metrics)
    base_failed_sql = (
        "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed"
    )
    return evaluated.selectExpr("doc_id", *metrics, base_failed_sql, "kept")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Determine whether each page's URL is allowed, based on a matching rule or its aliases."""
    return classify_urls(
        read_table(spark, folder, "pages"), create_rule_table(spark, URL_RULES)
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return pack_training_documents(read_table(spark, folder, "documents")).drop("ids")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every 100th embedding."""
    vectors = read_table(spark, folder, "embeddings")
    vectors = vectors.select("vec_id", quantize("embedding", 1_024).alias("vector"))
    return top_k(vectors.filter("vec_id % 100 = 0"), vectors, 10)


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 6/7 of the corpus."""
    scores = score_documents(
        read_table(spark, folder, "documents"), ~_is_held_out(folds=7)
    )
    return scores.selectExpr(
        *("doc_id", "NOT trained AS held_out", "n_tokens", "n_known", "train_tokens"),
        *("unigram_score AS base_score", "score", "perplexity"),
    )


def language_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _is_held_out(folds=4)
    )
    model = fit_language_model(docs.filter("NOT held_out"), load_language_vocabulary())
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group using a similarity threshold of 0.85."""
    return group_near_duplicates(
        read_table(spark, folder, "documents"), MinHashConfig(0.85)
    )


def _is_held_out(folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)
