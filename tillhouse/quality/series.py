"""Gap detection, outlier detection and forward fill for the weekly time series.

Each window partition holds one series with one row per date, so its size is bounded by the
date range regardless of how many rows the feed has for that store or department.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import block_pushdown
from tillhouse.operators.timeline import as_of_join
from tillhouse.reports.star import ROW_KEY, STORE_WEEK_KEY, RawStar, StarSchema
from tillhouse.tables import EXTERNAL_FACTORS, STORE_DEPT_KEY


def missing_weeks(star: StarSchema) -> DataFrame:
    """Find gaps of more than a week between consecutive sales dates per store and department."""
    series_window = Window.partitionBy(*STORE_DEPT_KEY).orderBy("store_date")
    date_pairs_df = star.keys.distinct().select(
        *STORE_DEPT_KEY,
        F.col("store_date").alias("last_seen"),
        F.lead("store_date").over(series_window).alias("next_seen"),
    )
    gap_weeks = F.expr("(datediff(next_seen, last_seen) - 1) div 7")
    return date_pairs_df.withColumn("missing_weeks", gap_weeks).filter(
        "missing_weeks > 0"
    )


def outlier_weeks(star: StarSchema, threshold: float = 6) -> DataFrame:
    """Find sales more than ``threshold`` median absolute deviations from their series median."""
    series_window = Window.partitionBy(*STORE_DEPT_KEY)
    deviation = F.col("weekly_sales") - F.col("median_sales")
    median_abs_deviation = F.col("median_deviation")
    return (
        star.sales.select(*ROW_KEY, "weekly_sales")
        .filter("weekly_sales IS NOT NULL")
        .withColumn("median_sales", F.median("weekly_sales").over(series_window))
        .withColumn("median_deviation", F.median(F.abs(deviation)).over(series_window))
        .filter(
            (median_abs_deviation > 0)
            & (F.abs(deviation) > threshold * median_abs_deviation)
        )
        .withColumn("score", deviation / median_abs_deviation)
    )


def forward_fill_factors(star: RawStar) -> DataFrame:
    """Forward-fill external factors for each store-week with sales, adding their age in days."""
    readings_df = block_pushdown(star.factor_feed(EXTERNAL_FACTORS)).selectExpr(
        *STORE_WEEK_KEY,
        *(
            f"IF({name} IS NULL, NULL, struct({name} AS value, store_date AS date)) AS {name}"
            for name in EXTERNAL_FACTORS
        ),
    )
    store_weeks_df = star.keys.select(*STORE_WEEK_KEY).distinct()
    return as_of_join(
        store_weeks_df, readings_df, ["store_id"], "store_date"
    ).selectExpr(
        *STORE_WEEK_KEY,
        *(f"{name}.value AS {name}" for name in EXTERNAL_FACTORS),
        *(
            f"datediff(store_date, {name}.date) AS {name}_age"
            for name in EXTERNAL_FACTORS
        ),
    )
