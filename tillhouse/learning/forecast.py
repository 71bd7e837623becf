"""Forecast weekly sales per store and department.

Log sales are modeled as a series' recent level plus effects shared across series: holiday and
month effects per department, month effects per store, and a chain-wide effect for each combination
of markdowns, which are known in advance. Each effect is a regularized mean of the residuals from
the preceding effects, so training is a sequence of aggregations.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.reports.star import ROW_KEY, StarSchema
from tillhouse.session import small_tasks
from tillhouse.sources.scratch import Scratch, materialize
from tillhouse.tables import MARKDOWNS, STORE_DEPT_KEY

BASELINE_WEEKS = 13

_EFFECT_KEYS = (
    ("dept_id", "is_holiday"),
    ("markdowns",),
    ("store_id", "month"),
    ("dept_id", "month"),
)
# Shrink each effect towards zero by adding this many pseudo-observations with no effect.
_PRIOR_WEEKS = 2
# Half-life, in weeks, of the recency weights used to estimate the level.
_HALF_LIFE = 18
# Clip log sales to this distance from the series mean to limit the impact of returns and typos.
_MAX_DEVIATION = 0.9


@dataclass(frozen=True)
class SalesModel:
    """A fitted model with per-series ``levels`` and a lookup table for each of the ``effects``."""

    levels: DataFrame
    effects: dict[tuple[str, ...], DataFrame]

    @classmethod
    def fit(cls, sales: DataFrame) -> "SalesModel":
        """Fit the model on rows from ``get_observed_weeks``."""
        aggregates = materialize(_aggregate_series(sales))
        effects = {}
        for keys in _EFFECT_KEYS:
            effect = F.expr(
                f"sum(weeks * rest) / (sum(weeks) + {_PRIOR_WEEKS}) AS effect"
            )
            effects[keys] = materialize(aggregates.groupBy(*keys).agg(effect))
            residuals = {
                name: F.col(name) - F.col("effect") for name in ("rest", "recent_rest")
            }
            aggregates = (
                join_lookup(aggregates, effects[keys], keys)
                .withColumns(residuals)
                .drop("effect")
            )
        levels = aggregates.groupBy(*STORE_DEPT_KEY).agg(
            F.expr(
                "max(mean) + sum(recency * recent_rest) / (sum(recency) + 1) AS level"
            ),
            F.expr("sum(latest_sales) / sum(latest_weeks) AS baseline_sales"),
        )
        return cls(materialize(levels), effects)

    def predict(self, features: DataFrame) -> DataFrame:
        """Add baseline_sales and predicted_sales, dropping series not seen in training.

        The baseline is the mean of a series' most recent weeks. It is also the fallback prediction
        for a series that never had positive sales.
        """
        df = features.withColumn("month", F.month("store_date"))
        df = join_lookup(df, self.levels, STORE_DEPT_KEY, "inner")
        for keys, effect_df in self.effects.items():
            adjusted_level = F.expr("level + coalesce(effect, 0)")
            df = (
                join_lookup(df, effect_df, keys)
                .withColumn("level", adjusted_level)
                .drop("effect")
            )
        prediction = F.coalesce(F.round(F.exp("level"), 2), "baseline_sales")
        return df.withColumn("predicted_sales", prediction).drop("level", "month")


def get_observed_weeks(star: StarSchema) -> DataFrame:
    """Return non-null sales with is_holiday and a ``markdowns`` bitmask of active markdowns."""
    sales = star.with_holiday(star.sales.filter("weekly_sales IS NOT NULL"))
    bitmask_sql = " + ".join(
        f"IF({name} > 0, {1 << bit}, 0)" for bit, name in enumerate(MARKDOWNS)
    )
    return star.with_factors(sales, MARKDOWNS).selectExpr(
        *ROW_KEY, "is_holiday", f"{bitmask_sql} AS markdowns", "weekly_sales"
    )


def backtest(star: StarSchema, cutoff_date: date) -> DataFrame:
    """Train on data through the cutoff date, and return predicted and actual sales after it."""
    is_train = F.col("store_date") <= F.lit(cutoff_date.isoformat()).cast("date")
    spark = star.sales.sparkSession
    with small_tasks(spark), Scratch(spark) as scratch:
        sales = scratch.store(get_observed_weeks(star))
        test_df = sales.filter(~is_train).withColumnRenamed(
            "weekly_sales", "actual_sales"
        )
        predictions = SalesModel.fit(sales.filter(is_train)).predict(test_df)
        sales_cols = ("actual_sales", "baseline_sales", "predicted_sales")
        return materialize(predictions.select(*ROW_KEY, *sales_cols))


def _aggregate_series(sales: DataFrame) -> DataFrame:
    """Aggregate each series by month, holiday and markdowns. The date range bounds window size."""
    latest_first_window = Window.partitionBy(*STORE_DEPT_KEY).orderBy(
        F.desc("store_date")
    )
    full_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weekly_df = sales.withColumn("log_sales", F.ln("weekly_sales")).withColumns(
        {
            "age": F.row_number().over(latest_first_window),
            "mean": F.avg("log_sales").over(full_window),
        }
    )
    clipped_residual = (
        f"greatest(least(log_sales - mean, {_MAX_DEVIATION}), -{_MAX_DEVIATION})"
    )
    weighted_df = weekly_df.selectExpr(
        "*",
        "month(store_date) AS month",
        f"nvl2(log_sales, {clipped_residual}, NULL) AS rest",
        f"nvl2(log_sales, pow(0.5, age / {_HALF_LIFE}), NULL) AS recency",
    )
    return weighted_df.groupBy(*STORE_DEPT_KEY, "month", "is_holiday", "markdowns").agg(
        F.max("mean").alias("mean"),
        F.count("rest").alias("weeks"),
        F.avg("rest").alias("rest"),
        F.sum("recency").alias("recency"),
        F.expr("try_divide(sum(recency * rest), sum(recency)) AS recent_rest"),
        F.expr(f"count_if(age <= {BASELINE_WEEKS}) AS latest_weeks"),
        F.expr(
            f"sum(IF(age <= {BASELINE_WEEKS}, double(weekly_sales), 0)) AS latest_sales"
        ),
    )
