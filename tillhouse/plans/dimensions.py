"""Maintain the dimension tables: fully rebuild either one, or upsert the store dimension."""

from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.models import dimensions, staging
from tillhouse.quality.column_tests import record_tests
from tillhouse.sources.raw import RawTables
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import DATE_DIM, STORE_DIM, Table


def rebuild_date_dim(
    warehouse: Warehouse, raw: RawTables, run_ts: datetime
) -> DataFrame:
    """Overwrite the date dimension, record its column test results and return the stored table."""
    df = dimensions.build_date_rows(staging.stage_sales(raw.sales))
    return _rebuild_dimension(
        warehouse, DATE_DIM, dimensions.with_audit_timestamps(df, run_ts)
    )


def rebuild_store_dim(
    warehouse: Warehouse, raw: RawTables, run_ts: datetime
) -> DataFrame:
    """Overwrite the store dimension, record its column test results and return the stored table."""
    df = dimensions.build_store_rows(
        staging.parse_sales(raw.sales), staging.stage_stores(raw.stores)
    )
    return _rebuild_dimension(
        warehouse, STORE_DIM, dimensions.with_audit_timestamps(df, run_ts)
    )


def upsert_store_dim(warehouse: Warehouse, raw: RawTables, run_ts: datetime) -> None:
    """Upsert new and changed store-department rows. Unchanged rows keep their audit timestamps."""
    pairs = staging.get_store_dept_pairs(raw.sales)
    incoming = dimensions.build_store_rows(pairs, staging.stage_stores(raw.stores))
    with warehouse.transaction() as tx:
        tx.upsert(
            STORE_DIM, dimensions.store_changes(incoming, tx.read(STORE_DIM), run_ts)
        )


def _rebuild_dimension(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    with warehouse.transaction() as tx:
        stored = tx.replace(table, df)
        record_tests(tx, {table.name: stored})
    return stored
