"""Entry points that run each data quality check directly on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import dimensions, staging
from tillhouse.plans.merge import merge_fact
from tillhouse.quality import deliveries, feeds, raw_values, series
from tillhouse.reports.star import RawStar
from tillhouse.session import small_tasks
from tillhouse.sources.raw import RawTables, read_input
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import BUILD_RUNS, FACT, STORE_DEPT_KEY


def quarantine_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return the raw rows with unparseable keys or required values."""
    warehouse = Warehouse.temporary(spark)
    raw_values.quarantine(warehouse, RawTables.in_folder(spark, folder))
    return raw_values.list_quarantined_rows(warehouse.snapshot())


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null, blank, distinct and unparseable values in every raw string column."""
    return raw_values.column_profile(RawTables.in_folder(spark, folder))


def duplicate_factor_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find store-week keys with more than one external factor row."""
    return feeds.duplicate_factor_keys(RawTables.in_folder(spark, folder))


def holiday_flag_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find dates with conflicting holiday flags in the feeds."""
    return feeds.holiday_flag_conflicts(RawTables.in_folder(spark, folder))


def unmatched_store_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find stores that have no row in the stores feed, no sales, or sales weeks without factors."""
    return feeds.unmatched_stores(RawTables.in_folder(spark, folder))


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw sales rows with fact rows for each source file."""
    return deliveries.reconcile_files(RawTables.in_folder(spark, folder))


def sales_rounding_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cents lost per month by storing sales in whole dollars."""
    with small_tasks(spark):
        return materialize(deliveries.rounding_loss(RawTables.in_folder(spark, folder)))


def store_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the store type and size changes, which the SCD Type 1 dimension does not track."""
    return feeds.store_changes(RawTables.in_folder(spark, folder))


def sales_feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize first-load and redelivery delays per sales month."""
    return deliveries.lateness(RawTables.in_folder(spark, folder))


def missing_sales_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in the weekly sales series of each store and department."""
    return series.missing_weeks(RawStar.in_folder(spark, folder))


def sales_outlier_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Find weekly sales outliers relative to the median for their store and department."""
    return series.outlier_weeks(RawStar.in_folder(spark, folder))


def fill_missing_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill the external factors for every store-week with sales."""
    return series.forward_fill_factors(RawStar.in_folder(spark, folder))
