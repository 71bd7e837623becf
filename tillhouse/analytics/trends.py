"""Time series analyses of sales per store and department.

Each series has one row per date, so the date range bounds the window partition size. Lag and
rolling windows use range frames in days, so missing weeks never extend the period they cover.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label, month_start
from tillhouse.functions.measures import ratio_if_positive
from tillhouse.reports.star import ROW_KEY, StarSchema
from tillhouse.tables import STORE_DEPT_KEY


def rolling_sales(star: StarSchema) -> DataFrame:
    """Return each fact row's week-over-week change, 13-week average and year-to-date sales."""
    rolling_window = _series_window().rangeBetween(-90, 0)
    ytd_window = _series_window(F.year("store_date")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return _with_epoch_day(star.sales).select(
        *ROW_KEY,
        "weekly_sales",
        F.try_subtract("weekly_sales", _lagged_sales(days=7)).alias("week_change"),
        F.avg("weekly_sales").over(rolling_window).alias("avg_13_weeks"),
        F.count("weekly_sales").over(rolling_window).alias("weeks_used"),
        F.coalesce(F.sum("weekly_sales").over(ytd_window), F.lit(0)).alias(
            "year_to_date"
        ),
    )


def same_store_growth(star: StarSchema) -> DataFrame:
    """Compute 52-week growth per store and month, where both periods have non-null sales."""
    comparable_sales = (
        _with_epoch_day(star.sales.filter("weekly_sales IS NOT NULL"))
        .withColumn("prior", _lagged_sales(days=364))
        .filter("prior IS NOT NULL")
    )
    monthly_totals = comparable_sales.groupBy(
        "store_id", month_start("store_date").alias("year_month")
    ).agg(
        F.count("*").alias("compared_rows"),
        F.sum("weekly_sales").alias("current_sales"),
        F.sum("prior").alias("prior_sales"),
    )
    prior_sales = F.col("prior_sales")
    return monthly_totals.withColumns(
        {
            "year_month": month_label("year_month"),
            "growth": ratio_if_positive(
                F.col("current_sales") - prior_sales, prior_sales
            ),
        }
    )


def holiday_lift(star: StarSchema) -> DataFrame:
    """Compare each department's holiday sales with the same stores' non-holiday baseline."""
    pair_stats = (
        star.with_holiday(star.sales.filter("weekly_sales IS NOT NULL"))
        .groupBy(*STORE_DEPT_KEY)
        .agg(
            F.expr("count_if(is_holiday) AS holiday_rows"),
            F.expr("sum(IF(is_holiday, weekly_sales, NULL)) AS holiday_sales"),
            F.expr("avg(IF(is_holiday, NULL, weekly_sales)) AS baseline"),
        )
    )
    return (
        pair_stats.filter("holiday_rows > 0 AND baseline IS NOT NULL")
        .groupBy("dept_id")
        .agg(
            F.count("*").alias("stores"),
            F.sum("holiday_rows").alias("holiday_rows"),
            F.sum("holiday_sales").alias("holiday_sales"),
            F.expr("sum(baseline * holiday_rows) AS expected_sales"),
        )
        .withColumn("lift", ratio_if_positive("holiday_sales", F.col("expected_sales")))
    )


def _with_epoch_day(sales: DataFrame) -> DataFrame:
    return sales.withColumn("day", F.unix_date("store_date"))


def _series_window(*extra_partition_cols: Column) -> WindowSpec:
    return Window.partitionBy(*STORE_DEPT_KEY, *extra_partition_cols).orderBy("day")


def _lagged_sales(days: int) -> Column:
    return F.max("weekly_sales").over(_series_window().rangeBetween(-days, -days))
