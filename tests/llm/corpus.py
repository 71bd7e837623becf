"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " ",
        "\n\n",
        " \t\v\f\r ",
        "one",
        "One  TWO\tthree\r\n",
        "1 2 3 4 5 6",
        "\0",
    ),
    *("a\u00a0b\u2003c\x1cd\x85e", "ÄÖ äö İ ß 😀 😀 漢字", "a a a a a a a a a a a a"),
    "x\nx\n x\nx\r\n\n",
)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def make_random_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    """Generate random words so that texts with different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, row), n_chars=len(row[1] or "")) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns or require quoting."""
    return df.select(
        "*", *(F.lit("other").alias(n) for n in (*names, "_work", "_WORK_", "a.b"))
    )


def collect_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect rows as dicts, sorted by the given columns (default: the first) with nulls last."""
    table = df.toArrow()
    return table.sort_by(
        [(name, "ascending") for name in sort_columns or df.columns[:1]]
    ).to_pylist()


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in collect_records(df)]
