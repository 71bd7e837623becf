"""Builders for small raw test tables. All data, including the malformed strings, is synthetic."""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tillhouse.sources.raw import RawTables
from tillhouse.tables import FEATURES_RAW, FEED_FACTORS, SALES_RAW, STORES_RAW, Table

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def load_timestamp(day_offset: float) -> datetime:
    """Return a load or run timestamp ``day_offset`` days after 2012-01-01 UTC."""
    return datetime(2012, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)


def week_end_date(week_offset: int) -> date:
    """Return the week-ending date ``week_offset`` weeks after 2010-01-01."""
    return date(2010, 1, 1) + timedelta(weeks=week_offset)


def make_sales_row(
    store,
    department,
    store_date,
    amount,
    holiday="FALSE",
    file="a.csv",
    loaded=load_timestamp(0),
) -> tuple:
    return (*map(_text, (store, department, store_date, amount, holiday)), file, loaded)


def feature(
    store, store_date, file="a.csv", loaded=load_timestamp(0), **factors
) -> tuple:
    return (
        *map(_text, (store, store_date, *map(factors.get, FEED_FACTORS))),
        "FALSE",
        file,
        loaded,
    )


def make_store_row(
    store, store_type, size, file="a.csv", loaded=load_timestamp(0)
) -> tuple:
    return (*map(_text, (store, store_type, size)), file, loaded)


def make_arrow_table(table: Table, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()
    )
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_raw_tables(spark: SparkSession, sales=(), features=(), stores=()) -> RawTables:
    rows_by_table = {
        SALES_RAW.name: sales,
        FEATURES_RAW.name: features,
        STORES_RAW.name: stores,
    }
    return RawTables(
        lambda table: make_dataframe(spark, table, rows_by_table[table.name])
    )


def write_tables(
    output_dir: Path, tables: Iterable[tuple[Table, Sequence[tuple]]]
) -> str:
    output_dir.mkdir(exist_ok=True)
    for table, rows in tables:
        pq.write_table(
            make_arrow_table(table, rows), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


_AMOUNTS = (
    "100",
    "100.49",
    "100.50",
    "110",
    "111",
    "-0.5",
    "0",
    "1e3",
    "9999",
    "$12",
    "",
    None,
)
_EDGE_CASE_VALUES = {
    "store_id": ("1", "1", " 1", "2", "002", "3.0", "77", "77", "-4", "S-12", "", None),
    "dept_id": ("1", "1", "1.4", "2", "2", "1e3", "NA", None),
    "store_date": (
        *(
            "2010-02-05",
            " 2010-02-05",
            "2010-02-13",
            "2011-02-04",
            "2011-02-11",
            "2012-04-06",
        ),
        *("2011-02-30", None),
    ),
    "weekly_sales": _AMOUNTS,
    "delta": _AMOUNTS,
    "is_holiday": (*["FALSE"] * 30, "true", " TRUE", "yes", "", None),
    "store_type": ("A", " A ", "a", "B", "\tB", "", None),
    "store_size": ("1000", "1000.4", "250000", "0", "-5", "NA", None),
    # The last two file names sort differently by code point than by UTF-16 code unit.
    "source_file_name": (
        None,
        "a.csv",
        "a.csv",
        "b.csv",
        "B.csv",
        "ｚ.csv",
        "\U0001d49c.csv",
    ),
    # Days 91 and 213 exactly match the timestamps of the sample runs.
    "load_ts": (
        None,
        *[load_timestamp(day) for day in (-700, -365, -100, 0, 0.5, 91, 92, 213, 400)]
        * 3,
    ),
    "run_ts": (
        load_timestamp(-365),
        load_timestamp(0),
        load_timestamp(0.25),
        load_timestamp(91),
    ),
    "store_choice": ("All", "All", "1", "77.0", "nan"),
    "dept_choice": ("All", "All", "1", " 2", "all"),
    "holiday_choice": ("All", "True", "False", "true"),
    "size_choice": ("All", "All", "1000", "0", ""),
} | dict.fromkeys(
    FEED_FACTORS, (*["3.5"] * 12, "3.50", "-1", "1e2", " 7 ", "2,5", "NA", "", None)
)
_EDGE_CASE_ROW_COUNTS = {
    SALES_RAW.name: 600,
    FEATURES_RAW.name: 120,
    STORES_RAW.name: 20,
}


def make_edge_case_rows(table: Table) -> list[tuple]:
    """Generate rows from a small pool of values so that ties, restatements and reversals occur."""
    choose = Random(table.name).choice
    return [
        tuple(
            choose(_EDGE_CASE_VALUES.get(name, [-row_number])) for name in table.columns
        )
        for row_number in range(1, 1 + _EDGE_CASE_ROW_COUNTS.get(table.name, 40))
    ]


def _text(value: object) -> str | None:
    return None if value is None else str(value)
