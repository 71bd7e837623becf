"""Entry points that run each report directly against a folder of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.history import build_fact_history, build_restated_history
from tillhouse.plans.dimensions import rebuild_store_dim
from tillhouse.plans.merge import merge_fact
from tillhouse.plans.queries import EARLIER_RUN_TS, RUN_TS
from tillhouse.reports import dashboard, dataset, factors, kpis, sales
from tillhouse.reports.filters import CHOICE_COLUMNS, Filters
from tillhouse.reports.star import RawStar
from tillhouse.session import run_concurrently
from tillhouse.sources.raw import RawTables, read_input
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import BUILD_RUNS, DASHBOARD_REQUESTS, FACT, SALES_RAW, STORE_DIM


def report_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Return current facts enriched with both dimensions, numeric factors and calendar labels."""
    return dataset.dataset(RawStar.in_folder(spark, folder))


def report_filtered(
    spark: SparkSession, folder: str, store_id: int = 1, dept_id: int = 1
) -> DataFrame:
    """Filter the reporting dataset by up to four selections that together cover every filter."""
    star = RawStar.in_folder(spark, folder)
    min_size, max_size = star.trading_stores.selectExpr(
        "min(IF(store_size > 0, store_size, NULL))", "max(store_size)"
    ).first()
    selections = {
        1: Filters(store_id=store_id, is_holiday=True),
        2: Filters(dept_id=dept_id, is_holiday=False),
    }
    if min_size is not None:
        selections[3] = Filters(store_size=min_size)
    if max_size is not None:
        selections[4] = Filters(
            store_id, dept_id, is_holiday=False, store_size=max_size
        )
    return dataset.filter_by_selections(star, selections)


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the options for the store, department and store size filters."""
    return dataset.filter_options(RawStar.in_folder(spark, folder))


def kpi_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four KPIs as numbers and compact labels."""
    return kpis.overview(RawStar.in_folder(spark, folder))


def kpi_filter_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the KPIs for every filter combination."""
    cube = kpis.filter_cube(RawStar.in_folder(spark, folder))
    return Warehouse.temporary(spark).publish(kpis.KPI_CUBE, cube)


def kpi_per_request(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPIs for each request in ``dashboard_requests``."""
    cube = kpis.filter_cube(RawStar.in_folder(spark, folder))
    return kpis.lookup_request_kpis(cube, read_input(spark, folder, DASHBOARD_REQUESTS))


def sales_trend_by_holiday(spark: SparkSession, folder: str) -> DataFrame:
    """Return chain-wide weekly sales with a holiday label."""
    return sales.trend_by_holiday(RawStar.in_folder(spark, folder))


def sales_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Rank stores by total sales, highest first."""
    return sales.by_store(RawStar.in_folder(spark, folder))


def sales_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Rank departments by total sales, highest first."""
    return sales.by_department(RawStar.in_folder(spark, folder))


def sales_by_holiday(spark: SparkSession, folder: str) -> DataFrame:
    """Return total sales for holiday and non-holiday weeks."""
    return sales.by_holiday(RawStar.in_folder(spark, folder))


def sales_by_store_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return total sales and share of sales per store type."""
    return sales.by_store_type(RawStar.in_folder(spark, folder))


def sales_by_year_month_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return total sales by year, by calendar month and by date."""
    return sales.by_period(RawStar.in_folder(spark, folder))


def sales_by_type_and_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales per store type."""
    return sales.by_type_and_month(RawStar.in_folder(spark, folder))


def sales_by_size_and_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return total sales per store size and type."""
    return sales.by_size_and_type(RawStar.in_folder(spark, folder))


def factor_scatter_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return scatter points of weekly sales against fuel price, temperature, CPI and unemployment."""
    return factors.scatter_points(RawStar.in_folder(spark, folder))


def factor_binned_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the scatter points into twenty bins per series, without sampling."""
    return factors.binned_sales(RawStar.in_folder(spark, folder))


def factor_trendlines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a trend line and correlation for each scatter series."""
    return factors.trendlines(RawStar.in_folder(spark, folder))


def fuel_price_by_year_and_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean fuel price per year and store type."""
    return factors.fuel_price_by_year_and_type(RawStar.in_folder(spark, folder))


def markdown_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return spend per markdown type, and mean sales in weeks with and without the markdown."""
    return factors.markdown_impact(RawStar.in_folder(spark, folder))
