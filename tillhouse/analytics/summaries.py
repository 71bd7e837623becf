"""Sketches and samples whose size is bounded regardless of the number of fact rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label, month_start
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import top_n_per_key
from tillhouse.reports.star import ROW_KEY, StarSchema
from tillhouse.tables import EXTERNAL_FACTORS, STORE_DEPT_KEY, Table, columns_of_type

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

_DISTINCT_COUNT_KEYS = {
    "stores": ("store_id",),
    "departments": ("dept_id",),
    "pairs": STORE_DEPT_KEY,
}
MONTHLY_SKETCHES = Table(
    "monthly_sketches",
    {"year_month": "string", "fact_rows": "bigint"}
    | columns_of_type("binary", *_DISTINCT_COUNT_KEYS),
)

# 2**14 buckets give distinct counts a standard error of 0.8 percent.
_SKETCH_BITS = 14
# The relative rank error of the quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def monthly_sketches(star: StarSchema) -> DataFrame:
    """Return monthly fact counts and HyperLogLog sketches of stores, departments and pairs."""
    # A day-of-month bitmask gives an exact count of each pair's distinct dates, despite duplicates.
    distinct_days = F.expr("bit_count(bit_or(shiftleft(1L, day(store_date))))")
    pair_counts = star.keys.groupBy(
        *STORE_DEPT_KEY, month_start("store_date").alias("year_month")
    ).agg(distinct_days.alias("fact_rows"))
    sketches = pair_counts.groupBy("year_month").agg(
        F.sum("fact_rows").alias("fact_rows"),
        *(
            F.hll_sketch_agg(F.xxhash64(*key_cols), _SKETCH_BITS).alias(name)
            for name, key_cols in _DISTINCT_COUNT_KEYS.items()
        ),
    )
    return sketches.withColumn("year_month", month_label("year_month"))


def estimate_distinct_counts(
    sketches: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Estimate distinct counts by merging ``monthly_sketches``, without rescanning the facts."""
    return sketches.groupBy(*group_cols).agg(
        F.sum("fact_rows").alias("fact_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_KEYS
        ),
    )


def estimate_distinct_counts_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, per year and overall."""
    periods_sql = (
        "stack(3, 'month', year_month, 'year', left(year_month, 4), 'all', 'all')"
    )
    return estimate_distinct_counts(
        sketches.selectExpr("*", f"{periods_sql} AS (level, period)"), "level", "period"
    )


def sales_quantiles(star: StarSchema) -> DataFrame:
    """Return approximate ``PERCENTILES`` of weekly sales per year and store type."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    group_stats = (
        star.with_details(_non_null_sales_with_year(star))
        .filter("store_type IS NOT NULL")
        .groupBy("year", "store_type")
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx("weekly_sales", fractions, _QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(PERCENTILES)), "values"))
    return group_stats.select("*", quantiles.alias("percentile", "sales_value")).select(
        "year", "store_type", "percentile", "row_count", "sales_value"
    )


def stratified_sample(star: StarSchema, size: int = 1000, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` fact rows per year and store type, with sampling weights.

    Each weight is the number of fact rows the sampled row represents. Rows with the smallest key
    hashes are selected, so the sample is independent of row order.
    """
    strata_cols = ("year", "store_type")
    sales = _non_null_sales_with_year(star)
    store_counts = star.with_store(sales.groupBy(*star.store_key, "year").count())
    weight = F.sum("count") / F.least(F.sum("count"), F.lit(size))
    weights = store_counts.groupBy(*strata_cols).agg(weight.alias("weight"))
    hashed = star.with_details(sales).withColumn(
        "lot", F.xxhash64(F.lit(seed), *ROW_KEY)
    )
    sampled = star.with_factors(
        top_n_per_key(hashed, strata_cols, ("lot", *ROW_KEY), size), EXTERNAL_FACTORS
    )
    return join_lookup(sampled, weights, strata_cols, match_nulls=True).select(
        *ROW_KEY, *strata_cols, "weekly_sales", *EXTERNAL_FACTORS, "weight"
    )


def _non_null_sales_with_year(star: StarSchema) -> DataFrame:
    return star.sales.filter("weekly_sales IS NOT NULL").withColumn(
        "year", F.year("store_date")
    )
