"""Reconciliation and load latency checks for the sales feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label, month_start, utc_date
from tillhouse.functions.measures import total, total_sales
from tillhouse.functions.parsing import rounding_remainder_cents
from tillhouse.models import staging
from tillhouse.sources.raw import RawTables
from tillhouse.tables import SALES_KEY

# A week's sales are late if they are loaded more than this many days after the week ends.
MAX_DELAY_DAYS = 7


def reconcile_files(raw: RawTables) -> DataFrame:
    """Reconcile each source file's raw rows into invalid-key, superseded and fact rows."""
    loads_df = (
        staging.parse_sales(raw.sales)
        .groupBy("source_file_name", "load_ts")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(~staging.has_valid_key()).alias("bad_key_rows"),
            F.sum("weekly_sales").alias("raw_sales"),
        )
    )
    facts_df = (
        staging.stage_sales(raw.sales)
        .filter(staging.has_valid_key())
        .selectExpr("source_file_name", "1 AS fact_rows", "weekly_sales AS fact_sales")
    )
    superseded_count = total("raw_rows") - total("bad_key_rows") - total("fact_rows")
    return (
        loads_df.unionByName(facts_df, allowMissingColumns=True)
        .groupBy("source_file_name")
        .agg(
            total("raw_rows").alias("raw_rows"),
            F.count("load_ts").alias("loads"),
            total("bad_key_rows").alias("bad_key_rows"),
            superseded_count.alias("superseded_rows"),
            *(
                total(name).alias(name)
                for name in ("fact_rows", "raw_sales", "fact_sales")
            ),
        )
    )


def rounding_loss(raw: RawTables) -> DataFrame:
    """Compute the cents lost per month by rounding source amounts to whole dollars.

    This is the expected difference when reconciling the warehouse with accounting records. If
    duplicates tie on the staging sort order, the row with the highest amount in cents is used.
    """
    parsed_df = staging.parse_sales(
        raw.sales, rounding_remainder_cents("weekly_sales").alias("cents")
    )
    facts_df = staging.with_correction(
        staging.get_latest_sales(staging.filter_valid_keys(parsed_df), then=["cents"])
    )
    monthly_df = facts_df.groupBy(month_start("sales_date").alias("year_month")).agg(
        F.count("weekly_sales").alias("valued_rows"),
        F.expr("count_if(cents != 0) AS rounded_rows"),
        total_sales(),
        total("cents").alias("net_cents_lost"),
        total(F.abs("cents")).alias("gross_cents_moved"),
    )
    return monthly_df.withColumn("year_month", month_label("year_month"))


def lateness(raw: RawTables) -> DataFrame:
    """Summarize the delay in days until each sales key's first and last load, per sales month.

    Percentiles are exact. They are computed from a histogram of delays, whose size is bounded
    by the date range.
    """
    load_key = (*SALES_KEY, "load_ts")
    load_times_df = (
        staging.filter_valid_keys(
            staging.parse_sales(raw.sales).select(*load_key), load_key
        )
        .groupBy(*SALES_KEY)
        .agg(F.min("load_ts").alias("first_load"), F.max("load_ts").alias("last_load"))
    )
    delays_df = load_times_df.select(
        month_start("sales_date").alias("month"),
        F.expr("first_load != last_load AS came_again"),
        F.datediff(utc_date("first_load"), "sales_date").alias("first"),
        F.datediff(utc_date("last_load"), "sales_date").alias("last"),
    )
    histogram_df = (
        delays_df.unpivot(["month", "came_again"], ["first", "last"], "load", "delay")
        .groupBy("month", "load", "delay")
        .agg(F.count("*").alias("keys"), F.count_if("came_again").alias("redelivered"))
    )
    month_window = Window.partitionBy("month", "load")
    cumulative_df = histogram_df.withColumns(
        {
            "keys_so_far": F.sum("keys").over(month_window.orderBy("delay")),
            "all_keys": F.sum("keys").over(month_window),
        }
    )
    return cumulative_df.groupBy(month_label("month").alias("year_month")).agg(
        F.max("all_keys").alias("key_count"),
        F.expr("sum(IF(load = 'first', redelivered, 0)) AS redelivered_keys"),
        F.expr(
            f"sum(IF(load = 'first' AND delay > {MAX_DELAY_DAYS}, keys, 0)) AS late_keys"
        ),
        _percentile("first", 50).alias("median_first_delay"),
        _percentile("first", 99).alias("p99_first_delay"),
        _percentile("last", 99).alias("p99_last_delay"),
    )


def _percentile(load_label: str, percentile: int) -> Column:
    reaches_percentile = (
        f"load = '{load_label}' AND 100 * keys_so_far >= {percentile} * all_keys"
    )
    return F.expr(f"bigint(min(IF({reaches_percentile}, delay, NULL)))")
