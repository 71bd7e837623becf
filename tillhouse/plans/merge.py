"""Maintain the SCD Type 2 fact table: initial load, incremental merges and history backfill."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_from_key, from_micros, to_micros
from tillhouse.models import fact, history, staging
from tillhouse.models.runs import Runs
from tillhouse.operators.joins import union_all
from tillhouse.operators.ranking import has_hot_key
from tillhouse.operators.sieve import KeyFilter, PartitionSplitter, RowFilter
from tillhouse.session import run_concurrently
from tillhouse.sources.checksums import checksums
from tillhouse.sources.facts import read_current_versions
from tillhouse.sources.raw import RawTables
from tillhouse.sources.scratch import Scratch, materialize
from tillhouse.sources.warehouse import Snapshot, Transaction, Warehouse
from tillhouse.tables import (
    FACT,
    FACT_QUARANTINE,
    FACTOR_KEY,
    FEATURES_RAW,
    PARTITION_COLUMN,
    SALES_KEY,
    SALES_RAW,
    STG_SALES,
    Table,
)

_LAST_MERGE_KEY = "last_merge"
_BACKFILL_COUNT_KEY = "backfills"
# The last run's high watermark (the latest raw load time it saw) and state checksum.
_MERGE_WATERMARK_KEY = "merge_seen_until"
_STATE_CHECKSUM_KEY = "merge_seal"
# 1 as long as no raw rows could have been purged, so every stored key still has raw sales.
_FULL_COVERAGE_KEY = "merge_saw_all_keys"


class GrainViolationError(RuntimeError):
    """A merge would leave a null key or duplicate current versions, so it isn't committed."""


def last_merge(snapshot: Snapshot) -> datetime | None:
    """Return the run timestamp of the latest merge, or None if there hasn't been one."""
    micros = snapshot.marks.get(_LAST_MERGE_KEY)
    return None if micros is None else from_micros(micros)


def backfills(snapshot: Snapshot) -> int:
    """Return the number of backfills. Each invalidates data derived from the fact history."""
    return snapshot.marks.get(_BACKFILL_COUNT_KEY, 0)


def get_fact_inputs(raw: RawTables) -> tuple[DataFrame, DataFrame]:
    """Return the staged sales and weekly factors for a run on these raw tables."""
    factors = staging.get_weekly_factors(staging.stage_features(raw.features))
    return staging.stage_valid_key_sales(raw.sales), factors


def preview_merge(
    current: DataFrame, raw: RawTables, run_ts: datetime, since: datetime | None = None
) -> DataFrame:
    """Return the versions a merge would open and close, without writing any table.

    If ``current`` reflects the raw rows loaded up to ``since``, only later loads' weeks can differ.
    """
    if since is not None:
        new_loads = raw.loaded_after(since)
        week_filter = KeyFilter(
            materialize(staging.store_weeks(new_loads.sales, new_loads.features))
        ).passing
        current = _to_date_id_filter(week_filter)(current)
        raw = _filter_raw_weeks(raw, week_filter)
    return fact.build_change_set(
        fact.build_new_versions(*get_fact_inputs(raw), current, run_ts)
    )


def merge_fact(warehouse: Warehouse, raw: RawTables, run_ts: datetime) -> None:
    """Run one fact table merge. Repeating the last committed run is a no-op."""
    with warehouse.transaction() as tx:
        if run_ts != last_merge(tx):
            merge_raw_rows(tx, raw, run_ts)


def replay_runs(
    warehouse: Warehouse, raw: RawTables, run_timestamps: Iterable[datetime]
) -> None:
    """Run merges in sequence, each on the raw rows loaded as of its timestamp."""
    for run_ts in run_timestamps:
        merge_fact(warehouse, raw.as_of(run_ts), run_ts)


def merge_raw_rows(tx: Transaction, raw: RawTables, run_ts: datetime) -> None:
    """Merge the raw rows into the fact table and quarantine sales with null keys.

    If the checksum shows that the only change since the last run is newer loads, just their weeks
    are compared. Any edit, purge or backdated row triggers a full comparison.
    """
    raw = raw.pinned(SALES_RAW, FEATURES_RAW)
    since = from_micros(tx.marks.get(_MERGE_WATERMARK_KEY, 0))
    raw_checksums = checksums([raw.sales, raw.features], since)
    if tx.partitions(FACT) and tx.marks.get(
        _STATE_CHECKSUM_KEY
    ) == _compute_state_checksum(tx, raw_checksums.earlier):
        new_loads = raw.loaded_after(since)
        has_full_coverage = bool(tx.marks.get(_FULL_COVERAGE_KEY))
        weeks = staging.store_weeks(new_loads.sales, new_loads.features)
        # With full coverage, the fact has each key's latest amount from earlier loads, so those
        # rows don't need restaging.
        candidates = raw.contending(SALES_RAW, since) if has_full_coverage else raw
        merge_rows = partial(
            _merge_raw_weeks, tx, candidates, weeks, run_ts, carry=has_full_coverage
        )
        null_key_sales = tx.read(FACT_QUARANTINE).union(
            staging.stage_null_key_sales(new_loads.sales)
        )
        null_key_sales = staging.get_latest_sales(null_key_sales)
    else:
        merge_rows = partial(_merge_all, tx, raw, run_ts)
        null_key_sales, has_full_coverage = staging.stage_null_key_sales(
            raw.sales
        ), not tx.partitions(FACT)
    run_concurrently(
        tx.spark, merge_rows, lambda: tx.replace(FACT_QUARANTINE, null_key_sales)
    )
    tx.marks |= {
        _MERGE_WATERMARK_KEY: raw_checksums.last_load or 0,
        _STATE_CHECKSUM_KEY: _compute_state_checksum(tx, raw_checksums.whole),
    }
    tx.marks[_FULL_COVERAGE_KEY] = int(has_full_coverage)


def merge_versions(
    tx: Transaction,
    sales: DataFrame,
    factors: DataFrame,
    run_ts: datetime,
    current: DataFrame | None = None,
) -> None:
    """Open a version for each new or changed week, and close the superseded versions.

    Only those versions are written. Sales are compared with ``current``, which defaults to all
    current versions. The latest ``factors`` row for each store-week is used.
    """
    current = read_current_versions(tx) if current is None else current
    fingerprints = (
        fact.get_version_fingerprints(current) if tx.partitions(FACT) else None
    )
    # Staged sales are already deduplicated, so the columns used to rank duplicates are left null.
    amounts = union_all(
        [STG_SALES.empty(tx.spark), sales.select(*SALES_KEY, "weekly_sales")]
    )
    merge_staged_versions(
        tx, staging.with_factors(amounts, factors, fingerprints), run_ts
    )


def merge_staged_versions(
    tx: Transaction, weeks: DataFrame, run_ts: datetime, carry: bool = False
) -> None:
    """Like ``merge_versions``, for sales already enriched with factors and any fact fingerprints.

    For ``carry``, see ``fact.build_incremental_versions``.
    """
    last_merge_ts = last_merge(tx)
    if last_merge_ts is not None and run_ts <= last_merge_ts:
        raise ValueError(
            f"the run time {run_ts} must be later than the last merge, {last_merge_ts}"
        )
    # Hashes don't compress, so they are computed after the shuffle.
    if tx.partitions(FACT):
        new_versions = fact.build_incremental_versions(weeks, run_ts, carry)
        new_versions = new_versions.withColumns(
            dict.fromkeys(fact.hashes(), F.expr("string(NULL)"))
        )
        with Scratch(tx.spark) as scratch:
            new_versions = scratch.store(FACT.conform(new_versions, "old_start"))
            resolve = partial(fact.merged, run_ts=run_ts)
            merge_result = tx.merge(
                FACT, new_versions, resolve, fact.hashes(), "old_start IS NOT NULL"
            )
        written = merge_result.written.filter("is_current")
    else:
        written = tx.replace(FACT, fact.build_initial_versions(weeks, run_ts))
    if violation_count := fact.find_grain_violations(written).count():
        raise GrainViolationError(
            f"keys are unfilled or current twice in {violation_count} months of a department"
        )
    tx.marks[_LAST_MERGE_KEY] = to_micros(run_ts)


def merge_weeks(
    tx: Transaction, weeks: DataFrame, sales: Table, features: Table, run_ts: datetime
) -> None:
    """Merge only the changed weeks from the ``sales`` and ``features`` staging tables.

    ``weeks`` holds their store_id and sales_date. For large sets, a few extra weeks (Bloom filter
    false positives) are compared too.
    """

    def read_staged(
        table: Table, months: Sequence[int], week_filter: RowFilter
    ) -> DataFrame:
        if table.partition:
            return tx.read(table, months, week_filter)
        return week_filter(tx.read(table).filter(F.expr(sales.partition).isin(months)))

    def read_versions(months: Sequence[int], week_filter: RowFilter) -> DataFrame:
        return read_current_versions(tx, months, _to_date_id_filter(week_filter))

    read_affected = PartitionSplitter(
        weeks, FACTOR_KEY, sales.partition, tx.partitions(FACT)
    ).concerned
    amounts, factors = (
        read_affected(partial(read_staged, table)) for table in (sales, features)
    )
    if not features.key and has_hot_key(tx.read(features), FACTOR_KEY):
        factors = staging.get_latest_factors(factors)
    merge_versions(tx, amounts, factors, run_ts, read_affected(read_versions))


def backfill_fact(warehouse: Warehouse, raw: RawTables, runs: Runs) -> None:
    """Overwrite the fact with the history ``runs`` would produce. Later merges continue from it."""
    intervals = history.build_version_intervals(raw.sales, raw.features, runs)
    # Intervals are already partitioned by month, so each task only separates its closed versions.
    intervals = intervals.withColumn(PARTITION_COLUMN, F.expr(FACT.partition))
    intervals = intervals.sortWithinPartitions(
        PARTITION_COLUMN, "store_id", "date_id", "dept_id"
    )
    with warehouse.transaction() as tx:
        tx.replace(FACT, history.intervals_to_fact_rows(intervals))
        tx.marks[_BACKFILL_COUNT_KEY] = backfills(tx) + 1
        if (last_run := runs.last()) is not None:
            tx.marks[_LAST_MERGE_KEY] = to_micros(last_run)


def _compute_state_checksum(snapshot: Snapshot, checksum: tuple) -> int:
    """Hash a raw checksum with the output tables' write state. Any later write invalidates it."""
    state = (checksum, snapshot.writes(FACT), snapshot.writes(FACT_QUARANTINE))
    return int.from_bytes(sha256(repr(state).encode()).digest()[:16])


def _merge_all(tx: Transaction, raw: RawTables, run_ts: datetime) -> None:
    if tx.partitions(FACT):
        # Skip weeks without raw sales: they don't change, and after a purge they are the majority.
        _merge_raw_weeks(
            tx, raw, staging.sales_weeks(staging.parse_sales(raw.sales)), run_ts
        )
    else:
        merge_staged_versions(tx, staging.stage_weeks(raw.sales, raw.features), run_ts)


def _merge_raw_weeks(
    tx: Transaction,
    raw: RawTables,
    weeks: DataFrame,
    run_ts: datetime,
    carry: bool = False,
) -> None:
    with Scratch(tx.spark) as scratch:
        week_filter = KeyFilter(scratch.store(weeks)).passing
        fingerprints = fact.get_version_fingerprints(
            read_current_versions(tx, sift=_to_date_id_filter(week_filter))
        )
        staged_weeks = staging.stage_weeks(
            raw.sales, raw.features, fingerprints, week_filter
        )
        merge_staged_versions(tx, staged_weeks, run_ts, carry)


def _filter_raw_weeks(raw: RawTables, week_filter: RowFilter) -> RawTables:
    return RawTables(lambda feed: staging.filter_weeks(raw.read(feed), week_filter))


def _to_date_id_filter(week_filter: RowFilter) -> RowFilter:
    """Adapt a filter on store_id and sales_date to fact versions, which use date_id."""
    sales_date = date_from_key("date_id")
    return lambda versions: week_filter(
        versions.withColumn("sales_date", sales_date)
    ).drop("sales_date")
