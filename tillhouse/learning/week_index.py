"""Chain-wide weekly sales index, adjusted for openings, closures and missing weeks.

Log sales are fitted with two-way fixed effects, by store-department pair and by date. Demeaning
each series eliminates the former and leaves one equation per date, solved by the conjugate gradient
method. Only per-date vectors are collected to the driver, so the number of dates bounds their size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.reports.star import StarSchema
from tillhouse.session import small_tasks
from tillhouse.sources.scratch import Scratch
from tillhouse.tables import STORE_DEPT_KEY

# Convergence threshold for each date's mean residual in log sales.
_TOLERANCE = 1e-14
# Exact arithmetic needs at most one iteration per date. Allow twice that, plus this many, to
# account for floating-point error.
_SPARE_STEPS = 50


def week_index(star: StarSchema) -> DataFrame:
    """Return each date's sales index and its count of fact rows with positive sales.

    Indices are normalized to a geometric mean of 1 across dates connected by shared series. Each
    solver iteration makes one pass over the series' dates.
    """
    week_struct = F.expr(
        "struct(unix_date(store_date) AS day, ln(weekly_sales) AS log_sales)"
    )
    spark = star.sales.sparkSession
    with small_tasks(spark), Scratch(spark) as scratch:
        series_df = scratch.store(
            star.sales.filter("weekly_sales > 0")
            .groupBy(*STORE_DEPT_KEY)
            .agg(
                F.collect_list(week_struct).alias("weeks"),
                F.avg(week_struct["log_sales"]).alias("mean"),
            )
        )
        date_stats = (
            series_df.select("mean", F.inline("weeks"))
            .groupBy("day")
            .agg(
                F.count("*").alias("fact_rows"),
                F.expr("sum(log_sales - mean) AS surplus"),
            )
            .toArrow()
        )
        days, row_counts, demeaned_sums = (
            column.to_numpy() for column in date_stats.sort_by("day").columns
        )
        graph = _DateLinkGraph(series_df.select("weeks.day"), days)
        components = _label_connected_components(graph.lowest, len(days))
        effects = _solve_effects(graph.pooled, row_counts, demeaned_sums, components)
    effects -= _distribute_component_sums(effects, np.ones(len(days)), components)
    result_columns = {
        "store_date": pa.array(days, pa.date32()),
        "fact_rows": row_counts,
        "week_index": np.exp(effects),
    }
    return spark.createDataFrame(pa.table(result_columns))


@dataclass(frozen=True)
class _DateLinkGraph:
    """Implicit graph connecting dates that share a series.

    ``days`` must be sorted in ascending order. Every method call rescans all series.
    """

    series: DataFrame
    days: np.ndarray

    def pooled(self, values: np.ndarray) -> np.ndarray:
        """Average ``values`` over each series' dates, then sum those means for each date."""

        def compute_series_means(
            date_indices: np.ndarray, series_indices: np.ndarray
        ) -> np.ndarray:
            return (
                np.bincount(series_indices, values[date_indices])
                / np.bincount(series_indices)
            )[series_indices]

        return self._gather(compute_series_means, "sum")

    def lowest(self, labels: np.ndarray) -> np.ndarray:
        """Return, for each date, the minimum label among dates that share a series with it."""

        def compute_series_minima(
            date_indices: np.ndarray, series_indices: np.ndarray
        ) -> np.ndarray:
            series_starts = np.flatnonzero(np.diff(series_indices, prepend=-1))
            return np.minimum.reduceat(labels[date_indices], series_starts)[
                series_indices
            ]

        return self._gather(compute_series_minima, "min").astype(int)

    def _gather(self, batch_fn: Callable, agg_name: str) -> np.ndarray:
        """Compute a value per fact row with ``batch_fn`` and aggregate the values by date.

        ``batch_fn`` receives the date indices and series indices of a batch's fact rows.
        """
        days = self.days

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                date_indices = np.searchsorted(days, batch[0].flatten().to_numpy())
                values = batch_fn(
                    date_indices, batch[0].value_parent_indices().to_numpy()
                )
                yield pa.record_batch(
                    {"slot": date_indices, "value": values.astype(float)}
                )

        values_df = self.series.mapInArrow(map_batches, "slot bigint, value double")
        indices, values = (
            values_df.groupBy("slot").agg({"value": agg_name}).toArrow().columns
        )
        result = np.zeros(len(days))
        result[indices.to_numpy()] = values.to_numpy()
        return result


def _label_connected_components(
    min_neighbour_labels: Callable, num_dates: int
) -> np.ndarray:
    """Label each date with the index of the earliest date in its connected component."""
    labels = np.arange(num_dates)
    while not np.array_equal(new_labels := min_neighbour_labels(labels), labels):
        np.minimum.at(labels, labels.copy(), new_labels)
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
    return labels


def _solve_effects(
    sum_series_means: Callable,
    row_counts: np.ndarray,
    rhs: np.ndarray,
    components: np.ndarray,
) -> np.ndarray:
    """Solve ``row_counts * effects - sum_series_means(effects) = rhs`` by conjugate gradients."""
    effects = np.zeros(len(row_counts))
    direction = np.zeros(len(row_counts))
    residual, previous_sq_norm = rhs.copy(), np.inf
    for _ in range(2 * len(row_counts) + _SPARE_STEPS):
        # A component's residuals should sum to zero. Remove rounding drift, which no effect can fit.
        residual -= _distribute_component_sums(residual, row_counts, components)
        mean_residual = residual / row_counts
        if np.abs(mean_residual).max(initial=0) < _TOLERANCE:
            return effects
        sq_norm = residual @ mean_residual
        direction = mean_residual + sq_norm / previous_sq_norm * direction
        previous_sq_norm = sq_norm
        matvec = row_counts * direction - sum_series_means(direction)
        step_size = sq_norm / (direction @ matvec)
        effects += step_size * direction
        residual -= step_size * matvec
    raise ArithmeticError("the week index has stalled before converging")


def _distribute_component_sums(
    values: np.ndarray, weights: np.ndarray, components: np.ndarray
) -> np.ndarray:
    """Distribute each component's sum of ``values`` over its dates in proportion to ``weights``."""
    return (
        weights
        * np.bincount(components, values)[components]
        / np.bincount(components, weights)[components]
    )
