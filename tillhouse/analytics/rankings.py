"""Store and department rankings that avoid sorting a whole store, type or chain in one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import ratio_if_positive, total_sales
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import add_running_totals, top_n_per_key
from tillhouse.reports.star import StarSchema
from tillhouse.sources.scratch import materialize
from tillhouse.tables import STORE_DEPT_KEY


def top_departments(star: StarSchema, count: int = 3) -> DataFrame:
    """Return the top departments per store and year, with their share of store sales."""
    store_year_key = ["store_id", "year"]
    dept_totals = star.sales.groupBy(
        *STORE_DEPT_KEY, F.year("store_date").alias("year")
    ).agg(total_sales())
    store_totals = dept_totals.groupBy(*store_year_key).agg(
        F.sum("total_sales").alias("store_sales")
    )
    top_depts = top_n_per_key(
        dept_totals, store_year_key, [F.desc("total_sales"), "dept_id"], count
    )
    share = ratio_if_positive("total_sales", F.col("store_sales"))
    return top_depts.join(store_totals, store_year_key).select(
        *store_year_key, "position", "dept_id", "total_sales", share.alias("share")
    )


def concentration(star: StarSchema) -> DataFrame:
    """Rank store-department pairs by descending sales, with their cumulative share."""
    ranked = add_running_totals(
        star.sales.groupBy(*STORE_DEPT_KEY).agg(total_sales()),
        [F.desc("total_sales"), *STORE_DEPT_KEY],
        {"position": F.lit(1), "running_sales": F.col("total_sales")},
    )
    share = ratio_if_positive("running_sales", F.col("running_sales_overall"))
    return ranked.select(
        *STORE_DEPT_KEY,
        "total_sales",
        "position",
        "running_sales",
        share.alias("running_share"),
    )


def space_productivity(star: StarSchema) -> DataFrame:
    """Return each store's weekly sales per square foot, with the rank and median by store type."""
    store_totals = (
        star.sales.filter("weekly_sales IS NOT NULL")
        .groupBy("store_id")
        .agg(F.count_distinct("store_date").alias("weeks"), total_sales())
    )
    stores = materialize(
        star.with_listing(store_totals)
        .filter("store_type IS NOT NULL AND store_size > 0")
        .select("store_id", "store_type", "store_size", "weeks", "total_sales")
        .withColumn(
            "sales_per_square_foot",
            F.expr("total_sales / (double(weeks) * store_size)"),
        )
    )
    # Aggregate tied stores into one row, which covers a range of ranks.
    rank_key = ("store_type", "sales_per_square_foot")
    ranks = add_running_totals(
        stores.groupBy(*rank_key).agg(F.count("*").alias("tied")),
        [F.desc("sales_per_square_foot")],
        {"stores": F.col("tied")},
        by=["store_type"],
    ).withColumn("rank_in_type", F.expr("stores - tied + 1"))
    middle_sum = _value_at_rank("(stores_overall + 1) div 2") + _value_at_rank(
        "stores_overall div 2 + 1"
    )
    medians = ranks.groupBy("store_type").agg((middle_sum / 2).alias("type_median"))
    return join_lookup(
        join_lookup(stores, medians, ["store_type"]),
        ranks.select(*rank_key, "rank_in_type"),
        rank_key,
    )


def _value_at_rank(rank_sql: str) -> Column:
    return F.expr(
        f"max(IF({rank_sql} BETWEEN rank_in_type AND stores, sales_per_square_foot, NULL))"
    )
