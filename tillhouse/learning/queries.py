"""Entry points that fit each statistical model directly on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning.forecast import backtest
from tillhouse.learning.regression import factor_regression
from tillhouse.learning.seasons import season_clusters
from tillhouse.learning.size_trend import robust_trendlines
from tillhouse.learning.store_types import predict_types
from tillhouse.learning.uplift import markdown_uplift
from tillhouse.learning.week_index import week_index
from tillhouse.reports.star import RawStar

TRAINED_UNTIL = date(2012, 3, 30)


def store_season_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group stores into four clusters by seasonal sales profile."""
    return season_clusters(RawStar.in_folder(spark, input_dir))


def like_for_like_week_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a weekly sales index adjusted for openings, closures and missing weeks."""
    return week_index(RawStar.in_folder(spark, input_dir))


def robust_size_trendline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Regress weekly sales on store size per type, robust to returns and data entry errors."""
    return robust_trendlines(RawStar.in_folder(spark, input_dir))


def sales_factor_regression(spark: SparkSession, input_dir: str) -> DataFrame:
    """Regress log sales jointly on holidays, markdowns and external factors."""
    return factor_regression(RawStar.in_folder(spark, input_dir))


def weekly_sales_forecast(
    spark: SparkSession, input_dir: str, trained_until: date = TRAINED_UNTIL
) -> DataFrame:
    """Return forecasts, actual sales and a simple baseline for weeks after ``trained_until``."""
    return backtest(RawStar.in_folder(spark, input_dir), trained_until)


def store_type_prediction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each store's type from its sales and return it alongside the known type."""
    return predict_types(RawStar.in_folder(spark, input_dir))


def markdown_uplift_estimate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the incremental sales caused by each markdown type in each department."""
    return markdown_uplift(RawStar.in_folder(spark, input_dir))
