"""Estimate the sales uplift of each markdown type using difference-in-differences.

First-differencing each store-department series removes the store's fixed effect. Comparing that
difference with the same department's in other stores removes seasonal and holiday effects. The
remaining change in log sales is regressed on the changes in the markdown indicators. The estimate
is causal provided stores don't time their markdowns around store-specific demand shocks.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.learning.least_squares import column_pairs, solve_normal_equations
from tillhouse.operators.joins import join_lookup
from tillhouse.reports.star import StarSchema
from tillhouse.sources.scratch import materialize
from tillhouse.tables import MARKDOWNS, STORE_DEPT_KEY

_REGRESSION_COLUMNS = (*MARKDOWNS, "log_sales")
# Consecutive differences share a week, which inflates the variance of an estimate by 50%.
_OVERLAP_FACTOR = 1.5
# Pseudo-observation count for shrinking a department's residual variance towards the chain's.
_PRIOR_COMPARISONS = 10


def markdown_uplift(star: StarSchema) -> DataFrame:
    """Estimate uplift, returning one row per department and markdown type.

    ``uplift`` is the relative increase in sales while the markdown is active, and ``extra_sales``
    is the part of those weeks' ``active_sales`` attributable to it. Each department's estimate is
    shrunk towards the chain-wide estimate: ``own_weight`` increases with its precision and with
    the between-department variance. ``std_error`` includes that variance. ``basis`` is
    'department', 'chain' if the effect is not identifiable from the department's data, or null
    if it is not identifiable chain-wide.
    """
    fit_udf = F.pandas_udf(
        _fit_effects, "effect array<double>, variance array<double>, squares double"
    )
    fits_df = _compute_centered_moments(_steps(star)).withColumn("own", fit_udf("sums"))
    fits_df = materialize(
        fits_df.withColumn("freedom", F.expr("comparisons - size(own.effect)"))
    )
    effects_df = fits_df.select(
        "*", F.posexplode("sales").alias("kind", "active_sales")
    ).withColumns(
        {name: F.expr(f"own.{name}[kind]") for name in ("effect", "variance")}
    )
    chain_effects_df = effects_df.where("dept_id IS NULL AND freedom > 0").selectExpr(
        "kind",
        "effect AS chain_effect",
        "greatest(own.squares / freedom, 1e-18) AS chain_noise",
        f"{_OVERLAP_FACTOR} * chain_noise * variance AS chain_variance",
    )
    residual_var_sql = (
        f"(own.squares + {_PRIOR_COMPARISONS} * chain_noise)"
        f" / (greatest(freedom, 0) + {_PRIOR_COMPARISONS})"
    )
    dept_effects_df = join_lookup(
        effects_df.where("dept_id IS NOT NULL"), chain_effects_df, ["kind"]
    )
    dept_effects_df = dept_effects_df.withColumn(
        "variance", F.expr(f"{_OVERLAP_FACTOR} * {residual_var_sql} * variance")
    )
    shrunk_df = join_lookup(
        dept_effects_df, _estimate_effect_variances(dept_effects_df), ["kind"]
    ).selectExpr(
        "*",
        "coalesce(spread / (spread + variance), 0) AS own_weight",
        "chain_effect + coalesce(own_weight * (effect - chain_effect), 0) AS estimate",
        "sqrt((1 - own_weight) * (spread + (1 - own_weight) * chain_variance)) AS error",
    )
    return shrunk_df.selectExpr(
        "dept_id",
        "kind + 1 AS markdown",
        "nvl2(estimate, nvl2(variance, 'department', 'chain'), NULL) AS basis",
        "own_weight",
        "expm1(estimate) AS uplift",
        "exp(estimate) * error AS std_error",
        "active_sales",
        "-expm1(-estimate) * active_sales AS extra_sales",
    )


def _estimate_effect_variances(dept_effects_df: DataFrame) -> DataFrame:
    """Estimate the between-department effect variance per markdown type (DerSimonian-Laird)."""
    sums = dept_effects_df.groupBy("kind").agg(
        F.expr("count(variance) AS n"),
        F.expr("sum(1 / variance) AS weights"),
        F.expr("sum(pow(variance, -2)) AS squared_weights"),
        F.expr("sum(effect / variance) AS effects"),
        F.expr("sum(effect * effect / variance) AS squares"),
    )
    excess_dispersion_sql = "squares - effects * effects / weights - (n - 1)"
    between_var_sql = f"IF(n > 1, try_divide({excess_dispersion_sql}, weights - squared_weights / weights), 0)"
    return sums.selectExpr("kind", f"greatest({between_var_sql}, 0) AS spread")


def _steps(star: StarSchema) -> DataFrame:
    """Compute first differences of the markdown indicators and log sales within each series."""
    weekly_df = star.with_factors(
        star.sales.where("weekly_sales > 0"), MARKDOWNS
    ).selectExpr(
        *STORE_DEPT_KEY,
        "store_date",
        "weekly_sales",
        *(f"IF({name} > 0, 1, 0) AS {name}" for name in MARKDOWNS),
        "ln(weekly_sales) AS log_sales",
    )
    series_window = Window.partitionBy(*STORE_DEPT_KEY).orderBy("store_date")
    previous_row = F.lag(F.struct("store_date", *_REGRESSION_COLUMNS)).over(
        series_window
    )
    return weekly_df.withColumn("old", previous_row).selectExpr(
        "dept_id",
        "store_date",
        "old.store_date AS since",
        *(f"{name} - old.{name} AS {name}" for name in _REGRESSION_COLUMNS),
        *(f"{name} * weekly_sales AS {name}_sales" for name in MARKDOWNS),
    )


def _compute_centered_moments(diffs_df: DataFrame) -> DataFrame:
    """Sum cross products centered on peer-group means, per department and chain-wide.

    The chain-wide rollup row has a null ``dept_id``.
    """
    pairs = column_pairs(_REGRESSION_COLUMNS)
    sales_columns = [f"{name}_sales" for name in MARKDOWNS]
    peer_groups_df = diffs_df.groupBy("dept_id", "store_date", "since").agg(
        F.count("since").alias("peers"),
        *(
            F.expr(f"sum({name}) AS {name}")
            for name in (*_REGRESSION_COLUMNS, *sales_columns)
        ),
        *(F.expr(f"sum({a} * {b}) AS {a}_{b}") for a, b in pairs),
    )
    sums = (
        F.expr(f"sum(IF(peers > 1, {a}_{b} - {a} * {b} / peers, 0))") for a, b in pairs
    )
    return peer_groups_df.rollup("dept_id").agg(
        F.expr("sum(greatest(peers - 1, 0)) AS comparisons"),
        F.array(*sums).alias("sums"),
        F.array(*map(F.sum, sales_columns)).alias("sales"),
    )


def _fit_effects(sums: pd.Series) -> pd.DataFrame:
    """Estimate effects on log sales and their unscaled variances; null where not identifiable."""
    fits = []
    for cross_products in sums:
        effects, variances, residual_sum_squares = solve_normal_equations(
            cross_products, len(MARKDOWNS)
        )
        estimates = (
            np.where(np.isnan(variances), None, x).tolist()
            for x in (effects, variances)
        )
        fits.append([*estimates, residual_sum_squares])
    return pd.DataFrame(fits, columns=["effect", "variance", "squares"])
