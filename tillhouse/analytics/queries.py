"""Analytics queries that run directly on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import rankings, summaries, trends
from tillhouse.reports.star import RawStar
from tillhouse.sources.warehouse import Warehouse


def rolling_sales_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly change, 13-week moving average and YTD sales per store and department."""
    return trends.rolling_sales(RawStar.in_folder(spark, folder))


def same_store_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute year-over-year growth per store and month, using weeks with sales in both years."""
    return trends.same_store_growth(RawStar.in_folder(spark, folder))


def holiday_lift_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each department's holiday sales lift over non-holiday weeks in the same stores."""
    return trends.holiday_lift(RawStar.in_folder(spark, folder))


def top_departments_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three departments by sales for each store and year."""
    return rankings.top_departments(RawStar.in_folder(spark, folder))


def sales_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all store-department pairs by sales, with their cumulative share of the total."""
    return rankings.concentration(RawStar.in_folder(spark, folder))


def store_space_productivity(spark: SparkSession, folder: str) -> DataFrame:
    """Rank stores within each store type by weekly sales per square foot."""
    return rankings.space_productivity(RawStar.in_folder(spark, folder))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of active stores, departments and store-department pairs.

    Counts are computed per month, per year and overall from persisted monthly sketches.
    """
    sketches_df = summaries.monthly_sketches(RawStar.in_folder(spark, folder))
    published_df = Warehouse.temporary(spark).publish(
        summaries.MONTHLY_SKETCHES, sketches_df
    )
    return summaries.estimate_distinct_counts_by_period(published_df)


def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of weekly sales per year and store type."""
    return summaries.sales_quantiles(RawStar.in_folder(spark, folder))


def scatter_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a small, deterministic fact sample for plotting, stratified by year and store type."""
    return summaries.stratified_sample(RawStar.in_folder(spark, folder))
