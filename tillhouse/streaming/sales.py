"""Streaming sales: the latest record per store, department and week, and weekly store totals."""

from tillhouse.sources.raw import RawTables
from tillhouse.sources.warehouse import Transaction
from tillhouse.streaming.runner import StreamJob
from tillhouse.streaming.state import keep_newest_sales, keep_sums, sales_table
from tillhouse.tables import SALES_RAW, Table, partition_by_month, columns_of_type

LATEST_SALES = sales_table("latest_sales")
WEEKLY_TOTALS = Table(
    "weekly_totals",
    {"store_id": "bigint", "sales_date": "date"}
    | columns_of_type("bigint", "departments", "valued_departments", "total_sales"),
    key=("store_id", "sales_date"),
    partition=partition_by_month("sales_date"),
)
_WEEKLY_TOTALS_STATE = sales_table("weekly_totals_sales")


def update_latest_sales(tx: Transaction, batch: RawTables) -> None:
    """Upsert a batch into ``LATEST_SALES``."""
    keep_newest_sales(tx, LATEST_SALES, batch.sales)


def update_weekly_totals(tx: Transaction, batch: RawTables) -> None:
    """Add the batch's upserted rows to the weekly totals and subtract the rows they supersede."""
    sum_exprs = {
        "departments": "1",
        "valued_departments": "nvl2(weekly_sales, 1, 0)",
        "total_sales": "weekly_sales",
    }
    keep_sums(
        tx,
        WEEKLY_TOTALS,
        keep_newest_sales(tx, _WEEKLY_TOTALS_STATE, batch.sales),
        sum_exprs,
    )


LATEST_SALES_JOB = StreamJob(
    "latest_sales", (SALES_RAW,), update_latest_sales, (LATEST_SALES,)
)
WEEKLY_TOTALS_JOB = StreamJob(
    "weekly_totals",
    (SALES_RAW,),
    update_weekly_totals,
    (WEEKLY_TOTALS, _WEEKLY_TOTALS_STATE),
)
