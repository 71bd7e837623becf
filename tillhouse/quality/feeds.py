"""Consistency checks within and across the source feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.models import staging
from tillhouse.models.dimensions import STORE_ATTRIBUTES
from tillhouse.sources.raw import RawTables
from tillhouse.tables import FACTOR_KEY, FACTORS


def duplicate_factor_keys(raw: RawTables) -> DataFrame:
    """Find duplicate store-week factor keys and count the fact rows a join fan-out would add."""
    features_df = staging.stage_features(raw.features).select(*FACTOR_KEY, *FACTORS)
    duplicates_df = (
        staging.filter_valid_keys(features_df, FACTOR_KEY)
        .groupBy(*FACTOR_KEY, *FACTORS)
        .agg(F.count("*").alias("copies"))
        .groupBy(*FACTOR_KEY)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("variants"))
        .filter("copies > 1")
    )
    sales_counts_df = (
        staging.get_sales_keys(raw.sales)
        .groupBy(*FACTOR_KEY)
        .agg(F.count_distinct("dept_id").alias("sales_rows"))
    )
    return (
        duplicates_df.join(sales_counts_df, list(FACTOR_KEY), "left")
        .fillna({"sales_rows": 0})
        .withColumn("surplus_rows", F.expr("sales_rows * (copies - 1)"))
    )


def holiday_flag_conflicts(raw: RawTables) -> DataFrame:
    """Find dates with conflicting holiday flags within or across the sales and factor feeds."""

    def count_holiday_flags(staged_df: DataFrame, prefix: str) -> DataFrame:
        return staged_df.groupBy("sales_date").agg(
            F.expr(f"count_if(is_holiday) AS {prefix}_true"),
            F.expr(f"count_if(NOT is_holiday) AS {prefix}_false"),
        )

    sales_counts_df = count_holiday_flags(staging.stage_sales(raw.sales), "sales")
    feature_counts_df = count_holiday_flags(
        staging.stage_features(raw.features), "feature"
    )
    return (
        sales_counts_df.join(feature_counts_df, "sales_date", "full")
        .fillna(0)
        .filter("sales_date IS NOT NULL")
        .filter("sales_true + feature_true > 0 AND sales_false + feature_false > 0")
        .withColumn("breaks_date_dim", F.expr("sales_true > 0 AND sales_false > 0"))
    )


def store_changes(raw: RawTables) -> DataFrame:
    """Return each load's changes to store type or size, which the SCD Type 1 dimension overwrites.

    Stores with a manually entered row have no changes, because no load supersedes that row. Rows
    are deduplicated per store and load, so the window size is bounded by the number of loads.
    """
    store_window = Window.partitionBy("store_id").orderBy("load_ts")
    stores_df = staging.filter_valid_keys(
        staging.parse_stores(raw.stores), ["store_id"]
    )
    history_df = staging.get_latest_stores(stores_df, ("store_id", "load_ts")).select(
        "store_id",
        F.col("load_ts").alias("changed_at"),
        F.struct(*STORE_ATTRIBUTES).alias("new"),
        F.lag(F.struct(*STORE_ATTRIBUTES)).over(store_window).alias("old"),
        F.first("load_ts").over(store_window).isNull().alias("is_hand_typed"),
    )
    return history_df.filter("old != new AND NOT is_hand_typed").selectExpr(
        "store_id",
        "changed_at",
        *(
            f"{version}.{name} AS {version}_{name}"
            for name in STORE_ATTRIBUTES
            for version in ("old", "new")
        ),
    )


def unmatched_stores(raw: RawTables) -> DataFrame:
    """Find stores that have no row in the stores feed, no sales, or sales weeks without factors."""
    sales_keys_df = staging.get_sales_keys(raw.sales).selectExpr(
        *FACTOR_KEY, "true AS is_sale"
    )
    factor_keys_df = staging.filter_valid_keys(
        staging.stage_features(raw.features).select(*FACTOR_KEY), FACTOR_KEY
    )
    store_weeks_df = (
        sales_keys_df.union(factor_keys_df.withColumn("is_sale", F.lit(False)))
        .groupBy(*FACTOR_KEY)
        .agg(F.expr("any(is_sale) AS sold"), F.expr("any(NOT is_sale) AS has_factors"))
    )
    coverage_df = store_weeks_df.groupBy("store_id").agg(
        F.expr("count_if(sold) AS sales_weeks"),
        F.expr("count_if(has_factors) AS factor_weeks"),
        F.expr("count_if(NOT has_factors) AS weeks_without_factors"),
        F.expr("count_if(NOT sold) AS weeks_without_sales"),
    )
    store_ids_df = (
        staging.parse_stores(raw.stores).select("store_id").distinct().dropna()
    )
    return (
        store_ids_df.withColumn("is_listed", F.lit(True))
        .join(coverage_df, "store_id", "full")
        .fillna(0)
        .fillna(False)
        .filter("NOT is_listed OR sales_weeks = 0 OR weeks_without_factors > 0")
    )
