"""Dashboard KPIs: total sales, mean sales, store count and department count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.formatting import short_count, short_money
from tillhouse.functions.measures import (
    SALES_AGGREGATE_COLUMNS,
    mean_sales,
    merge_sales_aggregates,
    sales_aggregates,
    total,
)
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.reports.filters import parse_choices
from tillhouse.reports.star import StarSchema
from tillhouse.tables import STORE_DEPT_KEY, Table, columns_of_type

_FILTER_COLUMNS = columns_of_type("bigint", *STORE_DEPT_KEY) | {
    "is_holiday": "boolean",
    "store_size": "bigint",
}
_METRIC_COLUMNS = (
    columns_of_type("bigint", "fact_rows", "total_sales")
    | {"avg_weekly_sales": "double"}
    | columns_of_type("bigint", "stores", "departments")
)
KPI_CUBE = Table("kpi_cube", _FILTER_COLUMNS | _METRIC_COLUMNS)


def overview(star: StarSchema) -> DataFrame:
    """Return one row with the four KPIs and their compact labels, or no rows if there are no facts."""
    store_dept_totals = star.sales.groupBy(*STORE_DEPT_KEY).agg(*sales_aggregates())
    metrics = store_dept_totals.agg(
        *merge_sales_aggregates(),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("dept_id").alias("departments"),
    )
    formatters = {
        "total_sales": short_money,
        "avg_weekly_sales": short_money,
        "stores": short_count,
        "departments": short_count,
    }
    return (
        metrics.filter("fact_rows > 0")
        .withColumn("avg_weekly_sales", mean_sales())
        .select(
            *formatters,
            *(
                formatter(name).alias(f"{name}_text")
                for name, formatter in formatters.items()
            ),
        )
    )


def filter_cube(star: StarSchema) -> DataFrame:
    """Compute the KPIs for every filter combination with matching facts. Null means All.

    A plain cube with two distinct counts would expand each row 48 times. Each store-department pair
    has only one row per holiday and size combination, so row counts can replace distinct counts.
    """
    shared_keys = ["is_holiday", "store_size"]
    store_dept_cube = _build_store_dept_cube(star)
    has_store = F.col("store_id").isNotNull()
    has_dept = F.col("dept_id").isNotNull()
    subtotals = store_dept_cube.groupingSets(
        [["store_id", *shared_keys], ["dept_id", *shared_keys]],
        *STORE_DEPT_KEY,
        *shared_keys,
    ).agg(
        *merge_sales_aggregates(),
        F.when(has_store, 1).otherwise(F.count("*")).alias("stores"),
        F.when(has_dept, 1).otherwise(F.count("*")).alias("departments"),
    )
    grand_totals = subtotals.groupBy(*shared_keys).agg(
        *(F.lit(None).alias(name) for name in STORE_DEPT_KEY),
        *(
            total(F.when(has_store, F.col(name))).alias(name)
            for name in SALES_AGGREGATE_COLUMNS
        ),
        F.count("store_id").alias("stores"),
        F.count("dept_id").alias("departments"),
    )
    base_cells = store_dept_cube.withColumns(
        {"stores": F.lit(1), "departments": F.lit(1)}
    )
    cells = union_all([base_cells, subtotals, grand_totals])
    return KPI_CUBE.conform(cells.withColumn("avg_weekly_sales", mean_sales()))


def lookup_request_kpis(cube: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up the KPIs for each request's sidebar choices in a ``filter_cube``.

    Unmatched requests and those with an unparseable choice get zero counts and sales, and a null mean.
    """
    parsed_df = parse_choices(requests)
    joined_df = join_lookup(
        parsed_df,
        cube,
        list(_FILTER_COLUMNS),
        match_nulls=True,
        where=~F.col("unreadable"),
    )
    integer_cols = [
        name for name, dtype in _METRIC_COLUMNS.items() if dtype == "bigint"
    ]
    return joined_df.select("request_id", *_METRIC_COLUMNS).fillna(0, integer_cols)


def _build_store_dept_cube(star: StarSchema) -> DataFrame:
    """Aggregate sales per store and department for each matching holiday and size filter combination."""
    totals_by_holiday = (
        star.with_holiday(star.sales)
        .groupBy(*STORE_DEPT_KEY, "is_holiday")
        .agg(*sales_aggregates())
    )
    grouping_sets = [[*STORE_DEPT_KEY, "is_holiday"], [*STORE_DEPT_KEY]]
    cells = totals_by_holiday.groupingSets(
        grouping_sets, *STORE_DEPT_KEY, "is_holiday"
    ).agg(*merge_sales_aggregates())
    sizes = F.explode(F.expr("array_distinct(array(store_size, NULL))"))
    return star.with_store(cells).select(*cells.columns, sizes.alias("store_size"))
