"""Fixed-effects regression of sales on holidays, markdowns and external factors."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.learning.least_squares import column_pairs, solve_normal_equations
from tillhouse.reports.star import StarSchema
from tillhouse.tables import FACTORS, MARKDOWNS, EXTERNAL_FACTORS, STORE_DEPT_KEY

TERMS = (*EXTERNAL_FACTORS, "holiday", "markdown")

# Relative deviations from the series mean up to this size are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-13


def factor_regression(star: StarSchema) -> DataFrame:
    """Regress log sales on ``TERMS``, with one intercept per store-department pair.

    Demeaning each series eliminates the intercepts, leaving six equations regardless of the number
    of series. A series has one row per date, so the number of dates bounds each window partition.
    """
    total_markdown_sql = " + ".join(f"greatest({name}, 0)" for name in MARKDOWNS)
    sales_df = star.with_holiday(star.sales.filter("weekly_sales > 0"))
    training_df = (
        star.with_factors(sales_df, FACTORS)
        .dropna(subset=EXTERNAL_FACTORS)
        .selectExpr(
            *STORE_DEPT_KEY,
            *EXTERNAL_FACTORS,
            "double(is_holiday) AS holiday",
            f"log1p({total_markdown_sql}) AS markdown",
            "ln(weekly_sales) AS log_sales",
        )
    )
    columns = (*TERMS, "log_sales")
    series_window = Window.partitionBy(*STORE_DEPT_KEY)
    deviations_df = training_df.withColumns(
        {f"{c}_off": F.col(c) - F.avg(c).over(series_window) for c in columns}
    )
    demeaned_df = deviations_df.selectExpr(
        *(
            f"IF(abs({c}_off) > {_ROUNDING_TOLERANCE} * abs({c}), {c}_off, 0) AS {c}"
            for c in columns
        )
    )
    cross_product_exprs = (
        f"coalesce(sum({a} * {b}), 0)" for a, b in column_pairs(columns)
    )
    training_rows, *cross_products = demeaned_df.selectExpr(
        "count(*)", *cross_product_exprs
    ).first()
    coefficients, _, _ = solve_normal_equations(cross_products, len(TERMS))
    coefficients_table = pa.table({"term": TERMS, "coefficient": coefficients})
    coefficients_df = training_df.sparkSession.createDataFrame(coefficients_table)
    return coefficients_df.selectExpr("*", f"{training_rows}L AS training_rows").filter(
        "training_rows > 0"
    )
