"""Aggregate and ratio expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SALES_AGGREGATE_COLUMNS = ("fact_rows", "valued_rows", "total_sales")


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def ratio_if_positive(numerator: Column | str, denominator: Column) -> Column:
    """Return the ratio, or null for a non-positive denominator, where it would be misleading."""
    return F.try_divide(numerator, F.when(denominator > 0, denominator))


def total_sales(sales_col: str = "weekly_sales") -> Column:
    """Sum fact-level sales or subtotals as ``total_sales``."""
    return total(sales_col).alias("total_sales")


def sales_aggregates() -> list[Column]:
    """Return the additive aggregates used to derive counts, totals and means."""
    return [
        F.count("*").alias("fact_rows"),
        F.count("weekly_sales").alias("valued_rows"),
        total_sales(),
    ]


def merge_sales_aggregates() -> list[Column]:
    """Return expressions that roll up partial ``sales_aggregates``."""
    return [total(name).alias(name) for name in SALES_AGGREGATE_COLUMNS]


def mean_sales() -> Column:
    """Compute mean weekly sales from ``sales_aggregates``; null if there are no non-null sales."""
    return F.try_divide("total_sales", "valued_rows")
