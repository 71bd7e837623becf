"""Raw column profiling and quarantine of rows that staging cannot parse."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.functions.parsing import (
    is_boolean_text,
    iso_date,
    parse_double,
    whole_dollars,
    whole_number,
)
from tillhouse.operators.joins import union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.raw import RawTables
from tillhouse.sources.warehouse import Snapshot, Warehouse
from tillhouse.tables import FACTORS, FEEDS, LOAD_METADATA, Table, columns_of_type

# The parsers that staging applies to required columns.
_REQUIRED_COLUMN_PARSERS = {
    "store_id": whole_number,
    "dept_id": whole_number,
    "store_date": iso_date,
    "weekly_sales": whole_dollars,
    "store_size": whole_number,
}
_ERROR_COLUMNS = columns_of_type("string", "bad_columns", "first_bad_value")


def quarantine_of(feed: Table) -> Table:
    """Return a feed's quarantine table definition: all raw columns plus the error columns."""
    return Table(f"{feed.name}_quarantine", feed.columns | _ERROR_COLUMNS)


def quarantine(warehouse: Warehouse, raw: RawTables) -> None:
    """Overwrite each feed's quarantine table with rows whose required columns fail to parse."""
    with warehouse.transaction() as tx:
        write_tasks = (
            partial(tx.replace, quarantine_of(feed), find_invalid_rows(raw.read(feed)))
            for feed in FEEDS.values()
        )
        run_concurrently(tx.spark, *write_tasks)


def list_quarantined_rows(snapshot: Snapshot) -> DataFrame:
    """Union the quarantined rows of all feeds, keeping their common columns."""
    return union_all(
        snapshot.read(quarantine_of(feed)).select(
            F.lit(feed.name).alias("table_name"),
            *_ERROR_COLUMNS,
            "store_id",
            *LOAD_METADATA,
        )
        for feed in FEEDS.values()
    )


def find_invalid_rows(raw: DataFrame) -> DataFrame:
    """Return a feed's invalid rows, with the invalid column names and the first invalid value."""
    invalid_conditions = {
        name: parser(name).isNull()
        for name, parser in _REQUIRED_COLUMN_PARSERS.items()
        if name in raw.columns
    }
    invalid_names = (
        F.when(is_invalid, name) for name, is_invalid in invalid_conditions.items()
    )
    invalid_values = (
        F.when(is_invalid, F.array(name))
        for name, is_invalid in invalid_conditions.items()
    )
    return raw.filter(F.greatest(*invalid_conditions.values())).withColumns(
        {
            "bad_columns": F.concat_ws(",", *invalid_names),
            "first_bad_value": F.coalesce(*invalid_values)[0],
        }
    )


def column_profile(raw: RawTables) -> DataFrame:
    """Count the null, blank, distinct and unparseable values in each string column of the feeds.

    Value counts are aggregated first, so each distinct value is validated only once per column.
    """
    value_counts_df = union_all(
        _value_counts(raw.read(feed), feed) for feed in FEEDS.values()
    )
    value, frequency = F.col("value"), F.col("copies")
    is_blank = F.trim(value) == ""
    return value_counts_df.groupBy("table_name", "column_name").agg(
        total(frequency).alias("row_count"),
        total(F.when(value.isNull(), frequency)).alias("null_count"),
        total(F.when(is_blank, frequency)).alias("blank_count"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).cast("bigint").alias("max_length"),
        total(F.when(~is_blank & _is_unparseable(), frequency)).alias("unreadable"),
    )


def _value_counts(df: DataFrame, feed: Table) -> DataFrame:
    columns = [name for name in feed.columns if name not in LOAD_METADATA]
    exploded_df = df.select(F.posexplode(F.array(*columns)).alias("place", "value"))
    counts_df = exploded_df.groupBy("place", "value").agg(F.count("*").alias("copies"))
    # Add a zero-count row per column so that an empty table's columns still appear in the profile.
    zero_counts_df = df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id)", "NULL", "0"
    )
    return counts_df.union(zero_counts_df).select(
        F.lit(feed.name).alias("table_name"),
        F.get(F.lit(columns), "place").alias("column_name"),
        "value",
        "copies",
    )


def _is_unparseable() -> Column:
    column_name = F.col("column_name")
    is_invalid = F.when(column_name.isin(*FACTORS), parse_double("value").isNull())
    for name, parser in _REQUIRED_COLUMN_PARSERS.items():
        is_invalid = is_invalid.when(column_name == name, parser("value").isNull())
    return is_invalid.when(column_name == "is_holiday", ~is_boolean_text("value"))
