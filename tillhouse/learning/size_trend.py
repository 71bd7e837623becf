"""Least absolute deviations (LAD) regression of weekly sales on store size, per store type.

Points are aggregated into the cells of a logarithmic grid, and a line is fitted to the weighted
cell centroids. The minimum error on the centroids is a lower bound on the error of any line on the
raw points. Cells are then split along the previous candidate lines, which yields those lines' exact
errors and a refined fit, until a candidate is within tolerance of the bound (Park and Klabjan, "An
Aggregate and Iterative Disaggregate Algorithm with Proven Optimality in Machine Learning", 2016).
Convergence usually takes two passes over the points, and the grid bounds memory usage per task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup, block_pushdown, union_all
from tillhouse.reports.star import StarSchema
from tillhouse.sources.scratch import Scratch, materialize

# Maximum relative gap between a fitted line's error and the optimal error.
TOLERANCE = 0.0005

_CELLS_PER_LOG_UNIT = {"x": 16, "y": 48}
_SEARCH_STEPS = 250
_LINES_SCHEMA = "array<struct<intercept: double, slope: double>>"
_RESULT_SCHEMA = "store_type string, points bigint, intercept double, slope double, mean_abs_error double"


def robust_trendlines(star: StarSchema) -> DataFrame:
    """Return the point count, LAD line and mean absolute error for each store type."""
    sales = star.with_details(star.sales)
    converged_dfs = []
    with Scratch(sales.sparkSession) as scratch:
        points = scratch.store(
            sales.selectExpr(
                "store_type", "store_size AS x", "weekly_sales AS y"
            ).dropna()
        )
        candidates = scratch.store(
            points.select("store_type")
            .distinct()
            .withColumn("lines", F.array().cast(_LINES_SCHEMA))
        )
        while not (converged_dfs and candidates.isEmpty()):
            cells = _aggregate_grid_cells(points, candidates).groupBy("store_type")
            fits = materialize(
                cells.applyInPandas(_refit, f"{_RESULT_SCHEMA}, lines {_LINES_SCHEMA}")
            )
            converged_dfs.append(fits.where("lines IS NULL").drop("lines"))
            candidates = fits.where("lines IS NOT NULL").select("store_type", "lines")
    return union_all(converged_dfs)


def _aggregate_grid_cells(points: DataFrame, candidates: DataFrame) -> DataFrame:
    """Split grid cells along the candidate lines and return each cell's centroid and weight."""
    grid_keys = (
        F.expr(f"floor(sign({axis}) * log1p(abs(double({axis}))) * {cells})")
        for axis, cells in _CELLS_PER_LOG_UNIT.items()
    )
    above_line_flags = F.expr(
        "transform(lines, line -> y > line.intercept + line.slope * x)"
    )
    # Block pushdown, or each store type would be aggregated in its join partition by a single task.
    cells = (
        block_pushdown(join_lookup(points, candidates, ["store_type"], "inner"))
        .groupBy("store_type", *grid_keys, above_line_flags)
        .agg(F.count("*").alias("weight"), F.avg("x").alias("x"), F.avg("y").alias("y"))
    )
    return join_lookup(
        cells.select("store_type", "weight", "x", "y"), candidates, ["store_type"]
    )


def _refit(cells: pd.DataFrame) -> pd.DataFrame:
    """Return the best fit so far; `lines` is null if converged, or else gains a new candidate."""
    x, y, weights = (cells[name].to_numpy() for name in ("x", "y", "weight"))

    def mae(line: dict) -> float:
        return np.average(
            np.abs(y - line["intercept"] - line["slope"] * x), weights=weights
        )

    previous_lines = list(cells["lines"].iloc[0])
    candidate = _fit_lad_line(x, y, weights)
    best = min(previous_lines, key=mae, default=candidate)
    rounding_tol = 1e-13 * (np.abs(y).max() + abs(best["intercept"]))
    converged = (
        bool(previous_lines)
        and mae(best) <= (1 + TOLERANCE) * mae(candidate) + rounding_tol
    )
    if not converged and (
        candidate in previous_lines or not np.isfinite(mae(candidate))
    ):
        raise ArithmeticError("the trend line has stalled before converging")
    fit = {
        "store_type": cells["store_type"].iloc[0],
        "points": weights.sum(),
        "mean_abs_error": mae(best),
        "lines": None if converged else [*previous_lines, candidate],
    }
    return pd.DataFrame([fit | best])


def _fit_lad_line(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> dict:
    """Fit a weighted LAD line by ternary search on the slope.

    For a given slope, the optimal intercept is the weighted median of the residuals. The
    resulting loss is convex in the slope.
    """

    def l1_loss(slope: float) -> float:
        residuals = y - slope * (x - x[0])
        return weights @ np.abs(
            residuals - residuals[_weighted_median_index(residuals, weights)]
        )

    slope = 0.0
    if np.ptp(x) > 0:
        high = np.ptp(y) / np.diff(np.unique(x)).min()
        low = -high
        for _ in range(_SEARCH_STEPS):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            low, high = (low, right) if l1_loss(left) < l1_loss(right) else (left, high)
        # An optimal line passes through two data points, so pivoting on one gives the exact slope.
        pivot = _weighted_median_index(y - low * (x - x[0]), weights)
        nonzero_dx_mask = x != x[pivot]
        dx = x[nonzero_dx_mask] - x[pivot]
        slopes = (y[nonzero_dx_mask] - y[pivot]) / dx
        slope = slopes[
            _weighted_median_index(slopes, weights[nonzero_dx_mask] * np.abs(dx))
        ]
    residuals = y - slope * x
    return {
        "intercept": residuals[_weighted_median_index(residuals, weights)],
        "slope": slope,
    }


def _weighted_median_index(values: np.ndarray, weights: np.ndarray) -> int:
    order = np.argsort(values)
    cumulative_weights = np.cumsum(weights[order])
    return order[np.searchsorted(cumulative_weights, cumulative_weights[-1] / 2)]
