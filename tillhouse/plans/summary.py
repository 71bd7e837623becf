"""A materialized summary of the current facts by store and month."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    date_from_key,
    from_micros,
    timestamp_literal,
    month_label,
    to_micros,
)
from tillhouse.functions.measures import SALES_AGGREGATE_COLUMNS, merge_sales_aggregates
from tillhouse.operators.changes import compute_net_change
from tillhouse.plans.merge import backfills, last_merge
from tillhouse.sources.facts import read_closed_versions, read_current_versions
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.tables import FACT, Table, columns_of_type

MONTHLY_SUMMARY = Table(
    "monthly_summary",
    {"store_id": "bigint", "year_month": "string"}
    | columns_of_type("bigint", *SALES_AGGREGATE_COLUMNS)
    | {"update_ts": "timestamp"},
    key=("store_id", "year_month"),
    partition="int(replace(year_month, '-'))",
)

_SUMMARY_WATERMARK_KEY = "summary_until"
_SUMMARY_BACKFILL_COUNT_KEY = "summary_backfills"


def refresh_monthly_summary(warehouse: Warehouse) -> None:
    """Refresh the summary by adding newly opened fact versions and subtracting newly closed ones.

    Only rows whose aggregates change are written, with ``update_ts`` set to the last merge time.
    The watermark is committed in the same transaction, so the refresh is idempotent. On the first
    run and after a backfill, the summary is rebuilt from all current facts.
    """
    with warehouse.transaction() as tx:
        merged_at = last_merge(tx)
        if merged_at is None:
            return
        if tx.marks.get(_SUMMARY_BACKFILL_COUNT_KEY) != backfills(tx):
            empty_df = FACT.empty(tx.spark)
            tx.replace(
                MONTHLY_SUMMARY,
                _compute_deltas(empty_df, read_current_versions(tx), merged_at),
            )
        elif (watermark := from_micros(tx.marks[_SUMMARY_WATERMARK_KEY])) != merged_at:
            _merge_deltas(tx, watermark, merged_at)
        tx.marks |= {
            _SUMMARY_WATERMARK_KEY: to_micros(merged_at),
            _SUMMARY_BACKFILL_COUNT_KEY: backfills(tx),
        }


def _merge_deltas(tx: Transaction, watermark: datetime, run_ts: datetime) -> None:
    is_new = F.col("vrsn_start_date") > timestamp_literal(watermark)
    closed_df = read_closed_versions(tx).filter(
        ~is_new & (F.col("vrsn_end_date") > timestamp_literal(watermark))
    )

    def apply_deltas(existing_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        grouped = existing_df.unionByName(deltas_df).groupBy(*MONTHLY_SUMMARY.key)
        return grouped.agg(
            *merge_sales_aggregates(), F.max("update_ts").alias("update_ts")
        )

    with Scratch(tx.spark) as scratch:
        deltas_df = scratch.store(
            _compute_deltas(closed_df, read_current_versions(tx).filter(is_new), run_ts)
        )
        tx.merge(MONTHLY_SUMMARY, deltas_df, apply_deltas)


def _compute_deltas(
    closed_df: DataFrame, opened_df: DataFrame, run_ts: datetime
) -> DataFrame:
    month_key = F.expr("date_id div 100 * 100 + 1 AS month")
    measure_exprs = dict(
        zip(SALES_AGGREGATE_COLUMNS, ("1", "nvl2(weekly_sales, 1, 0)", "weekly_sales"))
    )
    deltas_df = compute_net_change(
        closed_df, opened_df, ["store_id", month_key], measure_exprs
    )
    return deltas_df.withColumn("month", date_from_key("month")).select(
        "store_id",
        month_label("month").alias("year_month"),
        *SALES_AGGREGATE_COLUMNS,
        timestamp_literal(run_ts).alias("update_ts"),
    )
