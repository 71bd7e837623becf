"""Monitor the sales feed with daily counts of rows, files, unparseable rows and late rows."""

from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.models import staging
from tillhouse.quality.deliveries import MAX_DELAY_DAYS
from tillhouse.sources.raw import RawTables
from tillhouse.sources.warehouse import Transaction
from tillhouse.streaming.runner import StreamJob
from tillhouse.streaming.state import add_up, keep_sums
from tillhouse.tables import SALES_RAW, Table, partition_by_month, columns_of_type

_COUNT_COLUMNS = ("row_count", "bad_key_rows", "bad_amount_rows", "late_rows")

DAILY_LOADS = Table(
    "daily_loads",
    {"load_day": "date"}
    | columns_of_type("bigint", "row_count", "files", *_COUNT_COLUMNS[1:]),
    key=("load_day",),
    partition=partition_by_month("load_day"),
)
# A file can span several batches, so an exact distinct file count requires per-file state.
_FILE_LOADS = Table(
    "daily_file_loads",
    {"load_day": "date", "source_file_name": "string"}
    | columns_of_type("bigint", *_COUNT_COLUMNS),
    key=("load_day", "source_file_name"),
    partition=partition_by_month("load_day"),
)


def update_daily_loads(tx: Transaction, batch: RawTables) -> None:
    """Update the per-file counts from a batch and roll the changes up into the daily counts."""
    loaded_df = batch.sales.filter("load_ts IS NOT NULL")
    parsed_df = staging.parse_sales(loaded_df).withColumn(
        "load_day", utc_date("load_ts")
    )
    count_flags = {
        "row_count": F.lit(True),
        "bad_key_rows": ~staging.has_valid_key(),
        "bad_amount_rows": F.col("weekly_sales").isNull(),
        "late_rows": F.datediff("load_day", "sales_date") > MAX_DELAY_DAYS,
    }
    increments_df = parsed_df.withColumns(
        {name: flag.cast("bigint") for name, flag in count_flags.items()}
    )
    sum_exprs = {"files": "nvl2(source_file_name, 1, 0)"} | {
        name: name for name in _COUNT_COLUMNS
    }
    keep_sums(tx, DAILY_LOADS, add_up(tx, _FILE_LOADS, increments_df), sum_exprs)


LOAD_MONITOR_JOB = StreamJob(
    "load_monitor", (SALES_RAW,), update_daily_loads, (DAILY_LOADS, _FILE_LOADS)
)
