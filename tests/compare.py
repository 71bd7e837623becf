"""Helpers for comparing Spark and DuckDB results on the same input tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import DataFrame

from tillhouse.sources.warehouse import Warehouse


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual_table = _sort_table(result)
    expected_table = _sort_table(expected)
    assert (
        actual_table.schema == expected_table.schema
    ), f"{actual_table.schema}\nis not\n{expected_table.schema}"
    assert len(actual_table) == len(
        expected_table
    ), f"{len(actual_table)} rows instead of {len(expected_table)}"
    for name in actual_table.column_names:
        first_mismatch = np.flatnonzero(
            ~_values_match(actual_table[name], expected_table[name])
        )[:1]
        actual_row, expected_row = (
            table.take(first_mismatch).to_pylist()
            for table in (actual_table, expected_table)
        )
        assert not len(
            first_mismatch
        ), f"{name} differs: {actual_row} is not {expected_row}"


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples.

    Nulls sort last, and timestamps are returned as naive UTC datetimes.
    """
    table = _sort_table(df.select(*columns or "*"))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows_written(warehouse: Warehouse) -> dict[str, int]:
    """Return the number of rows written to each table by the latest commit."""
    current = warehouse.snapshot()
    previous = warehouse.snapshot(current.version - 1)
    root = warehouse.location.removeprefix("file:")
    added_folders = {
        name: {*current.folders_of(name)} - {*previous.folders_of(name)}
        for name in current.folders
    }
    return {
        name: sum(ds.dataset(Path(root, folder)).count_rows() for folder in folders)
        for name, folders in added_folders.items()
        if folders
    }


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, dtypes)))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_match(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        return both_null | np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-8, atol=1e-9
        )
    return both_null | pc.equal(actual, expected).fill_null(False).to_numpy()
