"""Total sales by date, store, department and store attributes.

Totals include negative amounts and are 0 when all amounts in a group are null. Breakdowns by a
store attribute exclude stores where that attribute is null.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    holiday_label,
    month_label,
    month_start,
    year_label,
)
from tillhouse.functions.measures import total_sales
from tillhouse.operators.ranking import add_row_number
from tillhouse.reports.star import StarSchema


def trend_by_holiday(star: StarSchema) -> DataFrame:
    """Return chain-wide weekly sales with a holiday label, numbered in date order."""
    # The unpartitioned window is safe because there is only one row per date.
    position = F.row_number().over(Window.orderBy("store_date")).cast("bigint")
    return _sales_by_date_and_holiday(star).withColumn("position", position)


def by_holiday(star: StarSchema) -> DataFrame:
    """Return total sales for holiday and non-holiday weeks."""
    return _roll_up_totals(_sales_by_date_and_holiday(star), "holiday_label")


def by_period(star: StarSchema) -> DataFrame:
    """Return sales by year, by month across all years, and by date, each numbered in calendar order."""
    levels = {
        "year": (year_label("store_date"), F.year("store_date")),
        "month": (F.monthname("store_date"), F.month("store_date")),
        "date": (F.col("store_date").cast("string"), F.unix_date("store_date")),
    }
    periods = F.array(
        *(
            F.struct(
                F.lit(level).alias("level"),
                period.alias("period"),
                sort_key.alias("place"),
            )
            for level, (period, sort_key) in levels.items()
        )
    )
    period_sales = _aggregate_sales(star, "store_date").select(
        F.inline(periods), "total_sales"
    )
    position = (
        F.row_number().over(Window.partitionBy("level").orderBy("place")).cast("bigint")
    )
    totals = _roll_up_totals(period_sales, "level", "period", "place")
    return totals.withColumn("position", position).drop("place")


def by_store(star: StarSchema) -> DataFrame:
    """Rank stores by total sales, highest first."""
    return _rank_by_sales(star, "store_id")


def by_department(star: StarSchema) -> DataFrame:
    """Rank departments by total sales across all stores, highest first."""
    return _rank_by_sales(star, "dept_id")


def by_store_type(star: StarSchema) -> DataFrame:
    """Return total sales and share of sales per store type."""
    type_totals = _roll_up_totals(
        star.with_store(_aggregate_sales(star, *star.store_key)), "store_type"
    )
    grand_total = type_totals.agg(F.sum("total_sales")).scalar()
    return type_totals.withColumn("share", F.try_divide("total_sales", grand_total))


def by_type_and_month(star: StarSchema) -> DataFrame:
    """Return monthly sales per store type."""
    by_store_month = star.sales.groupBy(
        *star.store_key, month_start("store_date").alias("month")
    )
    monthly_totals = by_store_month.agg(total_sales()).withColumn(
        "year_month", month_label("month")
    )
    keys = ("year_month", "store_type")
    return _roll_up_totals(star.with_store(monthly_totals), *keys).orderBy(*keys)


def by_size_and_type(star: StarSchema) -> DataFrame:
    """Return total sales per store size and type."""
    keys = ("store_size", "store_type")
    return _roll_up_totals(
        star.with_store(_aggregate_sales(star, *star.store_key)), *keys
    ).orderBy(*keys)


def _aggregate_sales(star: StarSchema, *keys: str) -> DataFrame:
    return star.sales.groupBy(*keys).agg(total_sales())


def _roll_up_totals(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.dropna(subset=keys).groupBy(*keys).agg(total_sales("total_sales"))


def _rank_by_sales(star: StarSchema, key: str) -> DataFrame:
    return add_row_number(
        _aggregate_sales(star, key), [F.desc("total_sales"), key]
    ).orderBy("position")


def _sales_by_date_and_holiday(star: StarSchema) -> DataFrame:
    date_totals = star.sales_by_date()
    return date_totals.select(
        "store_date", holiday_label().alias("holiday_label"), "total_sales"
    )
