"""Rebuild the fact table's full version history from the raw tables without replaying runs.

Replaying past runs would scan the raw tables once per run. Instead, each raw row is assigned to
the first run in which it is visible. This gives validity intervals, measured in runs, for a week's
sales and for its store's factors, and each overlap between the two is a version. A single shuffle
co-locates both feeds by week, and the remaining steps run within those partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key
from tillhouse.functions.hashing import concat_columns
from tillhouse.models import staging
from tillhouse.models.fact import add_version_columns
from tillhouse.models.runs import BEFORE_ALL, NEVER, Runs, time_of
from tillhouse.operators.joins import union_all
from tillhouse.operators.ranking import first_per_key
from tillhouse.operators.sieve import broadcast_if_small
from tillhouse.sources.scratch import materialize
from tillhouse.tables import (
    FACT,
    FACTOR_KEY,
    FACTORS,
    LOAD_METADATA,
    SALES_KEY,
    partition_by_month,
)

# Salt large stores so that no (store, week) is a hot key: departments are hashed into buckets
# (``lane``), and factors are replicated to each. Within a bucket, factor rows have a null dept_id.
_DEPARTMENTS_PER_BUCKET = 256
_BUCKET_KEY = ("month", *FACTOR_KEY, "lane")
_SERIES_KEY = (*_BUCKET_KEY, "dept_id")


def build_fact_history(
    raw_sales: DataFrame, raw_features: DataFrame, runs: Runs
) -> DataFrame:
    """Build all fact versions, equivalent to merging each run in order."""
    return FACT.conform(
        intervals_to_fact_rows(build_version_intervals(raw_sales, raw_features, runs))
    )


def build_restated_history(
    raw_sales: DataFrame, raw_features: DataFrame, runs: Runs
) -> DataFrame:
    """Like ``build_fact_history``, but only for keys with more than one version."""
    intervals = build_version_intervals(raw_sales, raw_features, runs)
    return FACT.conform(
        intervals_to_fact_rows(intervals.filter("NOT (is_first AND is_current)"))
    )


def build_version_intervals(
    raw_sales: DataFrame, raw_features: DataFrame, runs: Runs
) -> DataFrame:
    """Return each version's key, measures, and opening and closing runs, range-partitioned by month."""
    overlaps = "sales_from < factors_until AND factors_from < sales_until"
    opens_version = "sales_from >= factors_from OR factors_changed"
    factor_intervals = F.flatten(
        F.collect_list(_factor_intervals()).over(Window.partitionBy(*_BUCKET_KEY))
    )
    versions = (
        _build_value_intervals(
            _get_latest_records_per_run(raw_sales, raw_features, runs)
        )
        .withColumn("factor_spans", factor_intervals)
        .filter("dept_id IS NOT NULL")
        .selectExpr(
            *(*SALES_KEY, "weekly_sales", "is_first"),
            *(
                "run AS sales_from",
                "next_run AS sales_until",
                "inline_outer(factor_spans)",
            ),
        )
        .filter(f"factors_from IS NULL OR ({overlaps} AND ({opens_version}))")
        .select("*", "factors.*")
        .drop("factors")
    )
    start = F.greatest("sales_from", "factors_from")
    end = F.least("sales_until", "next_factor_change")
    return versions.withColumns(
        {
            "date_id": date_key("sales_date"),
            "opened_by": start,
            "closed_by": end,
            "is_first": F.col("is_first") & (start == F.col("sales_from")),
            "is_current": end == NEVER,
        }
    )


def intervals_to_fact_rows(intervals: DataFrame) -> DataFrame:
    """Convert the output of ``build_version_intervals`` to fact table rows."""
    return add_version_columns(intervals, time_of("opened_by"), time_of("closed_by"))


def _get_latest_records_per_run(
    raw_sales: DataFrame, raw_features: DataFrame, runs: Runs
) -> DataFrame:
    """Return the latest record per series and run, among those first visible in that run."""
    sales = _assign_first_run(staging.parse_sales(raw_sales), SALES_KEY, runs)
    features = _assign_first_run(staging.stage_features(raw_features), FACTOR_KEY, runs)
    if staging.has_skewed_week(raw_sales, raw_features):
        sales = staging.get_latest_sales(sales, (*SALES_KEY, "run"))
        features = staging.get_latest_factors(features, (*FACTOR_KEY, "run"))
    factors = features.select(
        *FACTOR_KEY, "run", *LOAD_METADATA, F.struct(*FACTORS).alias("factors")
    )
    records = _assign_buckets(
        union_all([sales, factors]), staging.get_store_dept_pairs(raw_sales)
    )
    records = records.withColumn(
        "month", F.expr(partition_by_month("sales_date"))
    ).repartitionByRange(*_BUCKET_KEY)
    order = staging.latest_first_order("weekly_sales", "factors")
    return staging.with_correction(first_per_key(records, (*_SERIES_KEY, "run"), order))


def _assign_buckets(df: DataFrame, store_dept_pairs: DataFrame) -> DataFrame:
    """Bucket sales by department into ``lane`` and replicate factors to all of their store's buckets."""
    bucket_count = F.ceil(F.count_distinct("dept_id") / _DEPARTMENTS_PER_BUCKET).alias(
        "lanes"
    )
    large_stores = materialize(
        store_dept_pairs.groupBy("store_id").agg(bucket_count).filter("lanes > 1")
    )
    df = df.join(broadcast_if_small(large_stores), "store_id", "left").fillna(
        {"lanes": 1}
    )
    bucket_ids = "IF(dept_id IS NULL, sequence(0, lanes - 1), array(pmod(xxhash64(dept_id), lanes)))"
    return df.withColumn("lane", F.explode(F.expr(bucket_ids))).drop("lanes")


def _build_value_intervals(records: DataFrame) -> DataFrame:
    """Build the validity interval ``[run, next_run)`` for each value in a series.

    Nulls and empty strings hash identically. Factors that differ only in this way do not open a
    version, but still get their own interval because the next version must use their values.
    """
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy("run")
    factor_text = F.when(
        F.isnull("dept_id"), concat_columns(*(f"factors.{name}" for name in FACTORS))
    )
    factors_changed = factor_text != F.lag(
        factor_text, default="|" * (len(FACTORS) - 1)
    ).over(series_window)
    sales_changed = (
        ~F.lag("weekly_sales").over(series_window).eqNullSafe(F.col("weekly_sales"))
    )
    flagged_df = records.withColumns(
        {
            "overruled": _is_manually_overridden(series_window),
            "is_first": F.lag("run").over(series_window).isNull(),
            "changed": F.coalesce(factors_changed, sales_changed),
        }
    )
    effective_df = flagged_df.filter(
        "NOT overruled AND (is_first OR changed OR dept_id IS NULL)"
    )
    return effective_df.withColumns(
        {
            "next_run": F.lead("run", default=NEVER).over(series_window),
            "next_change": F.expr("lead(IF(changed, run, NULL)) IGNORE NULLS").over(
                series_window
            ),
        }
    )


def _factor_intervals() -> Column:
    """Return an array of validity intervals for a factor row, or null for a sales row.

    The first factor row also emits a leading interval for the runs before any factors arrived.
    """

    def build_interval_sql(start: str, end: str, next_change: str, factors: str) -> str:
        return (
            f"struct({start} AS factors_from, {end} AS factors_until, changed AS factors_changed, "
            f"{next_change} AS next_factor_change, {factors} AS factors)"
        )

    row_interval = build_interval_sql("run", "next_run", "next_change", "factors")
    leading_interval = build_interval_sql(
        f"{BEFORE_ALL}L", "run", "IF(changed, run, next_change)", "NULL"
    )
    intervals = F.expr(
        f"IF(is_first, array({leading_interval}, {row_interval}), array({row_interval}))"
    )
    return F.when(F.isnull("dept_id"), intervals)


def _assign_first_run(
    df: DataFrame, key_columns: Sequence[str], runs: Runs
) -> DataFrame:
    return staging.filter_valid_keys(runs.with_first_run(df, "load_ts"), key_columns)


def _is_manually_overridden(series_window: WindowSpec) -> Column:
    """Flag loaded rows that are overridden by a manually entered row (null ``load_ts``).

    A manual row is effective from the first run and is never replaced by a loaded row.
    """
    return (
        F.first("load_ts").over(series_window).isNull() & F.col("load_ts").isNotNull()
    )
