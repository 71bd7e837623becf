"""Apply manual adjustments from a ledger, generalizing the single built-in correction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import iso_date, whole_dollars, whole_number
from tillhouse.models.staging import has_valid_key, filter_valid_keys
from tillhouse.operators.joins import join_lookup, block_pushdown
from tillhouse.tables import CORRECTIONS, SALES_KEY

_LEDGER_ENTRY_COLUMNS = (*SALES_KEY, "delta")


def corrected_sales(staged_sales: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return sales with valid keys, adding the correction count, total delta and corrected amount."""
    weekly_corrections = (
        filter_valid_keys(
            _entries(ledger).select(*_LEDGER_ENTRY_COLUMNS), _LEDGER_ENTRY_COLUMNS
        )
        .groupBy(*SALES_KEY)
        .agg(F.count("*").alias("corrections"), F.sum("delta").alias("delta_total"))
    )
    sales = staged_sales.filter(has_valid_key()).select(
        *SALES_KEY, F.col("weekly_sales").alias("staged_sales")
    )
    return (
        sales.join(weekly_corrections, list(SALES_KEY), "left")
        .fillna(0, ["corrections", "delta_total"])
        .withColumn("weekly_sales", F.col("staged_sales") + F.col("delta_total"))
    )


def find_unapplied_entries(sales: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return unparseable or unmatched ledger entries with their raw values and a ``reason``.

    ``sales`` must have one row per key.
    """
    sales_keys = sales.select(*SALES_KEY, F.lit(True).alias("has_sales"))
    reason = F.when(~has_valid_key(_LEDGER_ENTRY_COLUMNS), "unreadable").when(
        F.col("has_sales").isNull(), "no sales"
    )
    return (
        join_lookup(block_pushdown(_entries(ledger)), sales_keys, SALES_KEY)
        .select("as_written.*", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def _entries(ledger: DataFrame) -> DataFrame:
    """Parse the ledger, deduplicating identical rows so that a resent entry counts once."""
    return ledger.distinct().select(
        whole_number("store_id").alias("store_id"),
        whole_number("dept_id").alias("dept_id"),
        iso_date("store_date").alias("sales_date"),
        whole_dollars("delta").alias("delta"),
        F.struct(*CORRECTIONS.columns).alias("as_written"),
    )
