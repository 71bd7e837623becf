"""Reports relating sales to external factors and markdowns.

Factors are recorded at store-week grain, so all summaries here start from one row per store and
week rather than from the department-level facts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import holiday_label, year_label
from tillhouse.functions.measures import (
    SALES_AGGREGATE_COLUMNS,
    sales_aggregates,
    total,
)
from tillhouse.operators.joins import join_lookup, block_pushdown
from tillhouse.reports.star import ROW_KEY, StarSchema
from tillhouse.tables import MARKDOWNS, EXTERNAL_FACTORS

NUM_BINS = 20


def scatter_points(star: StarSchema) -> DataFrame:
    """Return one point per fact and external factor, excluding null sales and null factor values."""
    sales = star.sales.filter("weekly_sales IS NOT NULL")
    points = _unpivot_factors(star.with_details(sales, EXTERNAL_FACTORS))
    return points.select("factor", *ROW_KEY, "factor_value", "weekly_sales", "series")


def binned_sales(star: StarSchema, bins: int = NUM_BINS) -> DataFrame:
    """Aggregate all scatter points into equal-width bins over each factor's range."""
    weekly_stats = _group_points_by_store_week(star)
    ranges = weekly_stats.groupBy("factor").agg(
        F.min("factor_value").alias("low"), F.max("factor_value").alias("high")
    )
    bin_expr = f"floor({bins} * (factor_value - low) / (high - low))"
    return (
        weekly_stats.join(
            F.broadcast(ranges), "factor"
        )  # Safe to broadcast: four factors, one row each.
        .withColumn(
            "bin", F.expr(f"int(IF(high = low, 0, least({bin_expr}, {bins - 1})))")
        )
        .groupBy("factor", "series", "bin")
        .agg(
            F.sum("points").alias("points"),
            _weighted_mean("factor_value", "points").alias("avg_factor"),
            (F.sum("sales") / F.sum("points")).alias("avg_sales"),
            F.min("min_sales").alias("min_sales"),
            F.max("max_sales").alias("max_sales"),
        )
    )


def trendlines(star: StarSchema) -> DataFrame:
    """Compute the least-squares fit and Pearson correlation for each scatter series.

    Sums of squares are centred on the series means for numerical stability with large values.
    """
    series_keys = ("factor", "series")
    weekly_stats = _group_points_by_store_week(star)
    means = weekly_stats.groupBy(*series_keys).agg(
        _weighted_mean("factor_value", "points").alias("mean_x"),
        (F.sum("sales") / F.sum("points")).alias("mean_y"),
    )
    centred = join_lookup(
        weekly_stats, means, series_keys, "inner", match_nulls=True
    ).selectExpr("*", "factor_value - mean_x AS x", "sales / points - mean_y AS y")
    moments = centred.groupBy(*series_keys).agg(
        F.sum("points").alias("points"),
        F.max("mean_x").alias("mean_x"),
        F.max("mean_y").alias("mean_y"),
        F.expr(
            "IF(min(factor_value) < max(factor_value), sum(points * x * x), NULL) AS xx"
        ),
        F.expr(
            "IF(min(min_sales) < max(max_sales), sum(points * (y * y + spread)), NULL) AS yy"
        ),
        F.expr("sum(points * x * y) AS xy"),
    )
    slope = F.try_divide("xy", "xx")
    return moments.select(
        *series_keys,
        "points",
        _finite_or_null(slope).alias("slope"),
        _finite_or_null(F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        _finite_or_null(F.try_divide("xy", F.sqrt("xx") * F.sqrt("yy"))).alias(
            "correlation"
        ),
    )


def fuel_price_by_year_and_type(star: StarSchema) -> DataFrame:
    """Return the mean fuel price per year and store type, weighted by fact row count."""
    return (
        star.typed_weeks(["fuel_price"], F.count("*").alias("fact_rows"))
        .filter("store_type IS NOT NULL")
        .groupBy(F.year("store_date").alias("year"), "store_type")
        .agg(_weighted_mean("fuel_price", "fact_rows").alias("avg_fuel_price"))
        .orderBy("year", "store_type")
    )


def markdown_impact(star: StarSchema) -> DataFrame:
    """Return spend per markdown type and holiday label, and mean sales with and without the markdown."""
    store_weeks = star.with_holiday(star.store_weeks(MARKDOWNS, *sales_aggregates()))
    markdowns = store_weeks.select(
        "is_holiday",
        *SALES_AGGREGATE_COLUMNS,
        F.posexplode(F.array(*MARKDOWNS)).alias("kind", "spent"),
    )
    is_active = F.coalesce(F.col("spent") > 0, F.lit(False))

    def mean_sales_if(condition: Column) -> Column:
        amounts, row_counts = (
            F.when(condition, F.col(name)) for name in ("total_sales", "valued_rows")
        )
        return F.try_divide(F.sum(amounts), F.sum(row_counts))

    return markdowns.groupBy(
        (F.col("kind") + 1).alias("markdown"), holiday_label().alias("holiday_label")
    ).agg(
        F.count_if(is_active).alias("active_store_weeks"),
        total(F.when(is_active, F.col("spent"))).alias("markdown_total"),
        mean_sales_if(is_active).alias("avg_sales_active"),
        mean_sales_if(~is_active).alias("avg_sales_inactive"),
    )


def _group_points_by_store_week(star: StarSchema) -> DataFrame:
    """Aggregate scatter points by store, week and factor, since each group shares one x value."""
    store_weeks = star.typed_weeks(
        EXTERNAL_FACTORS,
        F.count("weekly_sales").alias("points"),
        F.sum(F.col("weekly_sales").cast("double")).alias("sales"),
        F.var_pop("weekly_sales").alias("spread"),
        F.min("weekly_sales").alias("min_sales"),
        F.max("weekly_sales").alias("max_sales"),
    )
    return _unpivot_factors(block_pushdown(store_weeks.filter("points > 0")))


def _unpivot_factors(df: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null external factor and add the chart series label."""
    is_by_year = F.col("factor") == "temperature"
    series = F.when(is_by_year, year_label("store_date")).otherwise(F.col("store_type"))
    id_cols = [name for name in df.columns if name not in EXTERNAL_FACTORS]
    points = df.unpivot(id_cols, list(EXTERNAL_FACTORS), "factor", "factor_value")
    return points.filter("factor_value IS NOT NULL").withColumn("series", series)


def _weighted_mean(value: str, weight: str) -> Column:
    return F.expr(
        f"sum({value} * {weight}) / sum(IF({value} IS NOT NULL, {weight}, NULL))"
    )


def _finite_or_null(value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), value)
