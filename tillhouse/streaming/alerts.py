"""Raise an alert when a new load changes a week's reported sales by more than 10%.

Unlike the other jobs, this one depends on order: loads must arrive in ascending ``load_ts`` order,
with all rows of a load in the same batch. Otherwise, the job fails rather than raise false alerts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.models import staging
from tillhouse.operators.joins import union_all
from tillhouse.operators.ranking import first_per_key, has_hot_key
from tillhouse.sources.raw import RawTables
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Transaction
from tillhouse.streaming.runner import StreamJob
from tillhouse.tables import (
    STORE_DEPT_KEY,
    SALES_KEY,
    SALES_RAW,
    Table,
    partition_by_month,
    columns_of_type,
)

_LOAD_COLUMNS = columns_of_type("bigint", *STORE_DEPT_KEY) | {
    "sales_date": "date",
    "load_ts": "timestamp",
}

RESTATEMENT_ALERTS = Table(
    "restatement_alerts",
    _LOAD_COLUMNS
    | {"previous_load_ts": "timestamp"}
    | columns_of_type("bigint", "old_sales", "new_sales"),
)
_LAST_REPORTED = Table(
    "last_reported_sales",
    _LOAD_COLUMNS | {"weekly_sales": "bigint"},
    SALES_KEY,
    partition_by_month("sales_date"),
)


def raise_alerts(tx: Transaction, batch: RawTables) -> None:
    """Compare each load of a week with the previous one, whether in this batch or an older one."""
    with Scratch(tx.spark) as scratch:

        def alert_and_get_latest(
            reported_df: DataFrame, source_df: DataFrame
        ) -> DataFrame:
            history_df = scratch.store(_steps(reported_df, source_df))
            if not history_df.filter(
                "is_reported AND previous_load_ts IS NOT NULL"
            ).isEmpty():
                raise ValueError(
                    "a week has rows that were loaded no later than its last report"
                )
            restated_df = history_df.filter("previous_load_ts IS NOT NULL")
            restated_df = restated_df.withColumnRenamed("weekly_sales", "new_sales")
            tx.append(RESTATEMENT_ALERTS, restated_df.filter(_has_significant_change()))
            return history_df.filter("is_last")

        # Materialize the batch, or each of the merge's several scans would reread and reparse it.
        loads_df = scratch.store(
            staging.filter_valid_keys(
                staging.parse_sales(batch.sales), list(_LOAD_COLUMNS)
            )
        )
        tx.merge(_LAST_REPORTED, loads_df, alert_and_get_latest)


def _steps(reported_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Pair each load of a week with the previous one, in one shuffle unless there is a hot key."""
    if has_hot_key(source_df, SALES_KEY):
        source_df = staging.get_latest_sales(source_df, list(_LOAD_COLUMNS))
    loads_df = union_all(
        [source_df, reported_df.withColumn("is_reported", F.lit(True))]
    )
    loads_df = loads_df.fillna({"is_reported": False}).repartition(*SALES_KEY)
    # Deduplicate by key and load, so the number of loads bounds the size of the window below.
    loads_df = first_per_key(
        loads_df,
        (*_LOAD_COLUMNS, "is_reported"),
        staging.latest_first_order("weekly_sales"),
    )
    window = Window.partitionBy(*SALES_KEY).orderBy("load_ts", "is_reported")
    return _LAST_REPORTED.conform(loads_df, "is_reported").withColumns(
        {
            "previous_load_ts": F.lag("load_ts").over(window),
            "old_sales": F.lag("weekly_sales").over(window),
            "is_last": F.lead("load_ts").over(window).isNull(),
        }
    )


def _has_significant_change() -> Column:
    """Check if the amount changed to or from null, or by over 10%. Decimals prevent overflow."""
    old, new = (
        F.col(name).cast("decimal(19, 0)") for name in ("old_sales", "new_sales")
    )
    return (old.isNull() != new.isNull()) | (10 * F.abs(new - old) > F.abs(old))


RESTATEMENT_ALERTS_JOB = StreamJob(
    "restatement_alerts",
    (SALES_RAW,),
    raise_alerts,
    (_LAST_REPORTED,),
    needs_whole_loads=True,
)
