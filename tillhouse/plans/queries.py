"""Entry points that run each batch job on a folder of input tables using a temporary warehouse.

Use them to inspect a job's output without modifying a real warehouse. Two-run jobs first
replay an earlier run on the raw rows loaded as of that time, then run on all rows.
"""

from collections.abc import Sequence
from contextlib import suppress
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models import corrections, fact, staging
from tillhouse.operators.joins import union_all
from tillhouse.plans import dimensions, merge, summary
from tillhouse.plans.corrections import CORRECTED_SALES, apply_corrections
from tillhouse.session import small_tasks
from tillhouse.sources.raw import RawTables, read_input
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    BUILD_RUNS,
    CORRECTIONS,
    FACT,
    LAYERS,
    LOAD_METADATA,
    SALES_RAW,
    STG_FEATURES,
    STG_SALES,
    STG_STORES,
    STORE_DIM,
)

RUN_TS = datetime(2012, 8, 1, tzinfo=UTC)
EARLIER_RUN_TS = datetime(2012, 4, 1, tzinfo=UTC)
EARLIER_DIMENSION_RUN_TS = datetime(2011, 1, 1, tzinfo=UTC)
REFRESH_TIMES = (EARLIER_RUN_TS, datetime(2012, 7, 1, tzinfo=UTC), RUN_TS)


class _SimulatedFailure(Exception):
    """Raised to abort a run deliberately and test restart behavior."""


def stage_department_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the latest sales row per store, department and week."""
    staged_df = staging.stage_sales(RawTables.in_folder(spark, folder).sales)
    return Warehouse.temporary(spark).publish(STG_SALES, staged_df)


def stage_features(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all weekly external factor rows, with typed keys and flags."""
    staged_df = staging.stage_features(RawTables.in_folder(spark, folder).features)
    return (
        Warehouse.temporary(spark).publish(STG_FEATURES, staged_df).drop(*LOAD_METADATA)
    )


def stage_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the latest row per store."""
    staged_df = staging.stage_stores(RawTables.in_folder(spark, folder).stores)
    return Warehouse.temporary(spark).publish(STG_STORES, staged_df)


def build_date_dim(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Rebuild and test the date dimension."""
    raw = RawTables.in_folder(spark, folder)
    return dimensions.rebuild_date_dim(Warehouse.temporary(spark), raw, run_ts)


def build_store_dim(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Rebuild and test the store dimension."""
    raw = RawTables.in_folder(spark, folder)
    return dimensions.rebuild_store_dim(Warehouse.temporary(spark), raw, run_ts)


def store_dim_upsert(
    spark: SparkSession,
    folder: str,
    earlier: datetime = EARLIER_DIMENSION_RUN_TS,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Return the SCD Type 1 store dimension after two upserts."""
    raw = RawTables.in_folder(spark, folder)
    warehouse = Warehouse.temporary(spark)
    dimensions.upsert_store_dim(warehouse, raw.as_of(earlier), earlier)
    dimensions.upsert_store_dim(warehouse, raw, run_ts)
    return warehouse.read(STORE_DIM)


def fact_initial_load(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return the fact table after its initial load."""
    warehouse = Warehouse.temporary(spark)
    merge.merge_fact(warehouse, RawTables.in_folder(spark, folder), run_ts)
    return warehouse.read(FACT)


def fact_incremental_merge(
    spark: SparkSession,
    folder: str,
    earlier: datetime = EARLIER_RUN_TS,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Return all fact versions after an initial load and an incremental merge."""
    raw, warehouse = _prepare_earlier_run(spark, folder, earlier)
    merge.merge_fact(warehouse, raw, run_ts)
    return warehouse.read(FACT)


def fact_merge_after_raw_purge(
    spark: SparkSession,
    folder: str,
    earlier: datetime = EARLIER_RUN_TS,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Return all fact versions after two runs, with processed raw sales purged between them."""
    raw, warehouse = _prepare_earlier_run(spark, folder, earlier)
    merge.merge_fact(warehouse, raw.purged(SALES_RAW, earlier), run_ts)
    return warehouse.read(FACT).select(*fact.CHANGE_SET_COLUMNS)


def fact_change_set(
    spark: SparkSession,
    folder: str,
    earlier: datetime = EARLIER_RUN_TS,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Preview the versions that the second run would insert and expire, without merging."""
    raw = RawTables.in_folder(spark, folder)
    current_df = fact.open_versions(
        fact.build_source_rows(*merge.get_fact_inputs(raw.as_of(earlier))), earlier
    )
    with small_tasks(spark):
        return materialize(merge.preview_merge(current_df, raw, run_ts, since=earlier))


def monthly_summary_upkeep(
    spark: SparkSession,
    folder: str,
    earlier: datetime = EARLIER_RUN_TS,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Build the monthly store summary after one merge and update it incrementally after the next."""
    raw, warehouse = _prepare_earlier_run(spark, folder, earlier)
    summary.refresh_monthly_summary(warehouse)
    merge.merge_fact(warehouse, raw, run_ts)
    summary.refresh_monthly_summary(warehouse)
    return warehouse.read(summary.MONTHLY_SUMMARY)


def apply_sales_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged sales with the ledger corrections applied."""
    warehouse = Warehouse.temporary(spark)
    ledger_df = read_input(spark, folder, CORRECTIONS)
    apply_corrections(warehouse, read_input(spark, folder, SALES_RAW), ledger_df)
    return warehouse.read(CORRECTED_SALES)


def unapplied_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger entries that are unparseable or have no matching sales row."""
    sales_keys_df = staging.get_sales_keys(
        read_input(spark, folder, SALES_RAW)
    ).distinct()
    return corrections.find_unapplied_entries(
        sales_keys_df, read_input(spark, folder, CORRECTIONS)
    )


def _prepare_earlier_run(
    spark: SparkSession, folder: str, earlier: datetime
) -> tuple[RawTables, Warehouse]:
    raw = RawTables.in_folder(spark, folder)
    warehouse = Warehouse.temporary(spark)
    merge.merge_fact(warehouse, raw.as_of(earlier), earlier)
    return raw, warehouse
