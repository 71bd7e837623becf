"""The row-level reporting dataset and its filter options."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key, holiday_label, month_label
from tillhouse.models.dimensions import STORE_ATTRIBUTES
from tillhouse.operators.ranking import add_row_number
from tillhouse.reports.filters import Filters
from tillhouse.reports.star import StarSchema
from tillhouse.tables import FACT_KEY, FACTORS, STORE_DEPT_KEY

_COLUMNS = (
    *FACT_KEY,
    "store_date",
    "is_holiday",
    "weekly_sales",
    *FACTORS,
    *STORE_ATTRIBUTES,
)


def dataset(star: StarSchema) -> DataFrame:
    """Return current facts enriched with both dimensions, numeric factors and calendar labels."""
    report_df = _add_report_columns(star, star.with_holiday(star.sales))
    return report_df.select(
        *_COLUMNS,
        F.year("store_date").alias("year"),
        F.month("store_date").alias("month_num"),
        F.monthname("store_date").alias("month_name"),
        month_label("store_date").alias("year_month"),
        holiday_label().alias("holiday_label"),
    )


def filter_by_selections(
    star: StarSchema, selections: Mapping[int, Filters]
) -> DataFrame:
    """Return the rows matching each selection in a single pass, ordered by selection ID and date."""
    matching_ids = (
        F.when(filters.matches(), selection_id)
        for selection_id, filters in selections.items()
    )
    sizes = {filters.store_size for filters in selections.values()} - {None}
    matched_df = (
        star.with_size_among(star.with_holiday(star.sales), sizes)
        .withColumn("selection", F.explode(F.array(*matching_ids).cast("array<int>")))
        .filter("selection IS NOT NULL")
        .drop("store_size")
    )
    return (
        _add_report_columns(star, matched_df)
        .select("selection", *_COLUMNS)
        .orderBy("selection", "store_date", *STORE_DEPT_KEY)
    )


def filter_options(star: StarSchema) -> DataFrame:
    """Return the distinct store, department and store size options, numbered in ascending order."""
    store_depts = star.keys.selectExpr("store_id AS store", "dept_id AS department")
    ids = store_depts.unpivot([], store_depts.columns, "filter_name", "value")
    sizes = star.trading_stores.unpivot(
        [], "store_size", "filter_name", "value"
    ).dropna()
    options = add_row_number(ids.union(sizes).distinct(), ["value"], by=["filter_name"])
    return options.selectExpr(
        "filter_name", "string(value) AS option_value", "position"
    )


def _add_report_columns(star: StarSchema, df: DataFrame) -> DataFrame:
    return star.with_details(df, FACTORS).withColumn("date_id", date_key("store_date"))
