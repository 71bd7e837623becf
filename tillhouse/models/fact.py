"""Gold layer: the weekly sales fact table, with full version history (SCD Type 2).

Each version holds the sales and external factors for one store, department and week. When the
record hash changes, a run opens a new version and closes the current one at the same timestamp.
All timestamps derive from the supplied run time, so reruns are deterministic.

In this module, ``sales`` holds staged sales, and ``factors`` has one row per store and week, so
joining it never fans out. ``enriched_sales`` holds staged sales already joined to their factors.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    date_key,
    date_from_key,
    timestamp_literal,
    format_utc_timestamp,
)
from tillhouse.functions.hashing import row_hash, concat_columns
from tillhouse.models.staging import has_valid_key
from tillhouse.operators.joins import join_lookup
from tillhouse.tables import (
    FACT,
    FACT_KEY,
    FACTOR_KEY,
    FACTORS,
    STORE_DEPT_KEY,
    SALES_KEY,
)

MEASURES = ("weekly_sales", *FACTORS)
VALIDITY_COLUMNS = ("vrsn_start_date", "vrsn_end_date", "is_current")
# Version columns, excluding factors and audit timestamps.
CHANGE_SET_COLUMNS = (
    "fact_row_id",
    *FACT_KEY,
    "weekly_sales",
    *VALIDITY_COLUMNS,
    "record_hash",
)


def record_hash() -> Column:
    """Return the hash of the key and measures, used for change detection."""
    return row_hash(*FACT_KEY, *MEASURES)


def row_id(start_col: str) -> Column:
    """Build a surrogate key from the fact key and version start time; null if the start is null."""
    return F.md5(
        F.concat(concat_columns(*FACT_KEY), F.lit("|"), format_utc_timestamp(start_col))
    )


def hashes() -> dict[str, Column]:
    """Return expressions that derive ``fact_row_id`` and ``record_hash`` from the other columns."""
    return {"fact_row_id": row_id("vrsn_start_date"), "record_hash": record_hash()}


def build_source_rows(sales: DataFrame, factors: DataFrame) -> DataFrame:
    """Build the merge source: sales with valid keys, left-joined to their factors."""
    enriched_sales = join_lookup(
        sales.filter(has_valid_key()), factors.select(*FACTOR_KEY, *FACTORS), FACTOR_KEY
    )
    return _add_source_columns(enriched_sales)


def add_version_columns(source: DataFrame, start: Column, end: Column) -> DataFrame:
    """Add SCD and hash columns to rows valid from ``start`` to ``end`` (null if still current)."""
    return source.withColumns(_scd_columns(start, end)).withColumns(hashes())


def open_versions(source: DataFrame, run_ts: datetime) -> DataFrame:
    """Convert source rows to current versions effective from ``run_ts``."""
    return add_version_columns(
        source, timestamp_literal(run_ts), F.expr("timestamp(NULL)")
    )


def build_initial_versions(enriched_sales: DataFrame, run_ts: datetime) -> DataFrame:
    """Build the versions for an initial load into an empty table."""
    return open_versions(
        _add_source_columns(enriched_sales.filter(has_valid_key())), run_ts
    )


def get_version_fingerprints(current: DataFrame) -> DataFrame:
    """Return each version's sales key and an ``old`` struct of the fields needed to track changes."""
    # Most rows are unchanged, so minimize shuffle size: convert the stored hash to binary, use the
    # start time instead of the row ID, and omit the factor strings.
    old_struct = "struct(weekly_sales, vrsn_start_date AS start, unhex(record_hash) AS digest) AS old"
    return current.select(
        *STORE_DEPT_KEY,
        date_from_key("date_id").alias("sales_date"),
        F.expr(old_struct),
    )


def build_new_versions(
    sales: DataFrame, factors: DataFrame, current: DataFrame, run_ts: datetime
) -> DataFrame:
    """Build versions for keys that are missing from ``current`` or whose record hash has changed.

    Columns such as ``old_fact_row_id`` describe the superseded version, if any. Keys missing from
    ``sales`` stay current, because purging old raw rows must not erase history.
    """
    joined_df = sales.join(get_version_fingerprints(current), list(SALES_KEY), "left")
    return _open_changed_versions(build_source_rows(joined_df, factors), run_ts)


def build_incremental_versions(
    enriched_sales: DataFrame, run_ts: datetime, carry: bool = False
) -> DataFrame:
    """Like ``build_new_versions``, but for sales already staged with ``get_version_fingerprints``.

    If ``carry`` is set, keys with no incoming sales carry forward their stored amount so that
    factor updates still apply to them.
    """
    eligible_sales = enriched_sales.filter(
        has_valid_key() & (F.col("is_given") | F.lit(carry))
    )
    amount = F.expr("IF(is_given, weekly_sales, old.weekly_sales)")
    return _open_changed_versions(
        _add_source_columns(eligible_sales.withColumn("weekly_sales", amount)), run_ts
    )


def merged(replaced: DataFrame, opened: DataFrame, run_ts: datetime) -> DataFrame:
    """Close the ``replaced`` versions at ``run_ts`` and union them with the newly ``opened`` ones."""
    closed = replaced.withColumns(
        _scd_columns(F.col("vrsn_start_date"), timestamp_literal(run_ts))
    )
    return FACT.conform(closed).union(FACT.conform(opened))


def build_change_set(opened: DataFrame) -> DataFrame:
    """Return ``change_type`` and ``CHANGE_SET_COLUMNS`` for each row written by merging ``opened``.

    Each version from ``build_new_versions`` is either 'new' or 'changed'. A 'changed' version also
    emits an 'expired' row for the version it replaces.
    """
    is_new = F.col("old_fact_row_id").isNull()
    new_version = F.struct(
        F.when(is_new, "new").otherwise("changed").alias("change_type"),
        *CHANGE_SET_COLUMNS,
    )
    expired_columns = {
        name: F.col(f"old_{name}")
        for name in ("fact_row_id", "weekly_sales", "record_hash")
    }
    expired_columns |= _scd_columns(F.col("old_start"), F.col("vrsn_start_date"))
    expired_version = F.struct(
        F.lit("expired").alias("change_type"),
        *(
            expired_columns.get(name, F.col(name)).alias(name)
            for name in CHANGE_SET_COLUMNS
        ),
    )
    changes = F.when(is_new, F.array(new_version)).otherwise(
        F.array(new_version, expired_version)
    )
    return opened.select(F.inline(changes))


def find_grain_violations(current: DataFrame) -> DataFrame:
    """Return the (store, department, month) groups that contain null or duplicate keys."""
    # Count distinct dates with a bitmask of days to avoid shuffling one row per key.
    monthly_counts = current.groupBy(
        *STORE_DEPT_KEY, F.expr("date_id div 100").alias("month")
    ).agg(
        F.expr("count(*) AS rows"),
        F.expr("bit_count(bit_or(shiftleft(1L, int(date_id % 100)))) AS dates"),
    )
    return monthly_counts.filter(
        F.expr("rows > dates") | ~has_valid_key((*STORE_DEPT_KEY, "month"))
    )


def as_of(versions: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions that were current at ``timestamp``."""
    as_of_ts = timestamp_literal(timestamp)
    end = F.col("vrsn_end_date")
    return versions.filter(
        (F.col("vrsn_start_date") <= as_of_ts) & (end.isNull() | (end > as_of_ts))
    )


def _add_source_columns(enriched_sales: DataFrame) -> DataFrame:
    return enriched_sales.withColumns(
        {"date_id": date_key("sales_date"), "is_current": F.lit(True)}
    )


def _open_changed_versions(source: DataFrame, run_ts: datetime) -> DataFrame:
    old_digest = F.col("old.digest")
    changed_df = source.filter(
        old_digest.isNull() | (F.unhex(record_hash()) != old_digest)
    )
    old_columns = {
        f"old_{name}": F.col(f"old.{name}") for name in ("weekly_sales", "start")
    }
    return open_versions(changed_df.withColumns(old_columns), run_ts).withColumns(
        {
            "old_fact_row_id": row_id("old_start"),
            "old_record_hash": F.lower(F.hex(old_digest)),
        }
    )


def _scd_columns(start: Column, end: Column) -> dict[str, Column]:
    return {
        "insert_ts": start,
        "update_ts": F.coalesce(end, start),
        "vrsn_start_date": start,
        "vrsn_end_date": end,
        "is_current": end.isNull(),
    }
