"""Top-N rows, row numbers and running totals, without sorting a large group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import materialize

# Approximate maximum number of rows a single task should sort.
HOT_KEY_ROWS = 500_000
_HOT_KEY_SAMPLE_SIZE = 500


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered in ``position``. Null keys are included.

    For counts up to 1,000 Spark applies the limit in every map task, so a hot key sends only
    that many rows per task into the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", row_number).filter(F.col("position") <= count)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1).drop("position")


def has_hot_key(df: DataFrame, keys: Sequence[Column | str]) -> bool:
    """Estimate whether any key has at least ``HOT_KEY_ROWS`` rows. Used to choose a query plan."""
    fraction = min(_HOT_KEY_SAMPLE_SIZE / HOT_KEY_ROWS, 1.0)
    counts = df.sample(fraction, seed=0).groupBy(*keys).count()
    return not counts.filter(F.col("count") >= fraction * HOT_KEY_ROWS).isEmpty()


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``position`` column with the 1-based row number within each group."""
    return add_running_totals(df, order_by, {"position": F.lit(1)}, by).drop(
        "position_overall"
    )


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's running total per group, and the group total as ``<name>_overall``.

    ``order_by`` must have no ties within a group. Rows are range-partitioned in that order, and
    each partition's running total is offset by the totals of the preceding partitions. They are
    materialized first because Spark samples the range boundaries, which is nondeterministic.
    """
    group_cols = ("_whole", *by)
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumns(
            {"_whole": F.lit(True), "_range": F.spark_partition_id()}
        )
    )
    subtotals = partitioned.groupBy(*group_cols, "_range").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = subtotals.select(
        *by,
        "_range",
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(f"_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_overall") for name in measures),
    )
    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.col(f"_{name}") + F.sum(measures[name]).over(running_window)
        for name in measures
    }
    return (
        join_lookup(partitioned, offsets, (*by, "_range"), "inner", match_nulls=True)
        .withColumns(totals)
        .drop("_whole", "_range", *(f"_{name}" for name in measures))
    )
