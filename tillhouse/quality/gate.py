"""Data quality gate for strict builds, which fail on issues that the default build tolerates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.functions.parsing import iso_date
from tillhouse.models import staging
from tillhouse.operators.joins import union_all
from tillhouse.sources.raw import RawTables
from tillhouse.tables import FACTOR_KEY, Table

BUILD_VERDICT = Table(
    "build_verdict",
    {"check_name": "string", "failures": "bigint", "may_publish": "boolean"},
)


def build_verdict(raw: RawTables) -> DataFrame:
    """Return each check's failure count, with ``may_publish`` true only if all checks pass."""
    count_dfs = [
        _count_malformed_dates(raw.sales, "malformed_sales_date"),
        _count_malformed_dates(raw.features, "malformed_factor_date"),
        _check_sales_grain(staging.stage_sales(raw.sales)),
        _check_factor_grain(staging.stage_features(raw.features)),
    ]
    checks_df = union_all(
        df.unpivot([], None, "check_name", "failures") for df in count_dfs
    )
    check_results = F.collect_list(F.struct("check_name", "failures"))
    summary_df = checks_df.agg(
        check_results.alias("checks"), F.expr("sum(failures) = 0 AS may_publish")
    )
    return summary_df.select(F.inline("checks"), "may_publish")


def _count_malformed_dates(raw: DataFrame, check_name: str) -> DataFrame:
    date_counts_df = raw.groupBy("store_date").agg(
        F.count("store_date").alias("copies")
    )
    return date_counts_df.agg(
        total(F.when(iso_date("store_date").isNull(), F.col("copies"))).alias(
            check_name
        )
    )


def _check_sales_grain(staged_sales_df: DataFrame) -> DataFrame:
    date_stats_df = staged_sales_df.groupBy("sales_date").agg(
        F.count_if(~staging.has_valid_key()).alias("unkeyed"),
        F.expr("min(is_holiday) != max(is_holiday) AS is_mixed"),
    )
    return date_stats_df.agg(
        total("unkeyed").alias("null_sales_key"),
        F.expr("count_if(is_mixed AND sales_date IS NOT NULL) AS mixed_holiday_date"),
    )


def _check_factor_grain(staged_features_df: DataFrame) -> DataFrame:
    keys_df = staging.filter_valid_keys(
        staged_features_df.select(*FACTOR_KEY), FACTOR_KEY
    )
    key_counts_df = keys_df.groupBy(*FACTOR_KEY).agg(F.count("*").alias("copies"))
    return key_counts_df.selectExpr("count_if(copies > 1) AS repeated_factor_key")
