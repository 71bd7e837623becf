"""Gold layer: the date dimension and the SCD Type 1 store dimension."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key, timestamp_literal
from tillhouse.operators.joins import join_lookup
from tillhouse.tables import STORE_DEPT_KEY

STORE_ATTRIBUTES = ("store_type", "store_size")


def build_date_rows(staged_sales: DataFrame) -> DataFrame:
    """Build date dimension rows from the distinct sales dates and holiday flags.

    A date with conflicting flags produces two rows so that the column tests can report it.
    Downstream readers collapse them into a single holiday row.
    """
    dates = staged_sales.select(
        F.col("sales_date").alias("store_date"), "is_holiday"
    ).distinct()
    return dates.select(
        date_key("store_date").alias("date_id"), "store_date", "is_holiday"
    )


def build_store_rows(sales: DataFrame, staged_stores: DataFrame) -> DataFrame:
    """Build one row per store and department with sales, adding store attributes if available."""
    store_dept_pairs = sales.select(*STORE_DEPT_KEY).distinct()
    return join_lookup(
        store_dept_pairs,
        staged_stores.select("store_id", *STORE_ATTRIBUTES),
        ["store_id"],
    )


def with_audit_timestamps(df: DataFrame, run_ts: datetime) -> DataFrame:
    """Set ``insert_date`` and ``update_date`` to ``run_ts`` for a full dimension rebuild."""
    return df.withColumns(
        {
            "insert_date": timestamp_literal(run_ts),
            "update_date": timestamp_literal(run_ts),
        }
    )


def store_changes(
    incoming: DataFrame, existing: DataFrame, run_ts: datetime
) -> DataFrame:
    """Return the rows to upsert: new store-department pairs and those with changed attributes.

    Updated rows keep their ``insert_date``. Attributes are compared with null-safe equality.
    """
    attributes = F.struct(*STORE_ATTRIBUTES)
    previous = existing.select(
        *STORE_DEPT_KEY, attributes.alias("before"), "insert_date"
    )
    return (
        incoming.join(previous, list(STORE_DEPT_KEY), "left")
        .filter(~attributes.eqNullSafe(F.col("before")))
        .select(
            *STORE_DEPT_KEY,
            *STORE_ATTRIBUTES,
            F.coalesce("insert_date", timestamp_literal(run_ts)).alias("insert_date"),
            timestamp_literal(run_ts).alias("update_date"),
        )
    )
