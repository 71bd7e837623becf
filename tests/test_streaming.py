"""Tests for streaming jobs, including out-of-order rows and failures before or after a commit."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, sorted_rows, rows_written
from tests.feeds import (
    make_arrow_table,
    week_end_date,
    make_store_row,
    load_timestamp,
    make_edge_case_rows,
    make_sales_row,
)
from tillhouse.catalog import STREAM_JOBS
from tillhouse.models import staging
from tillhouse.plans.merge import get_fact_inputs
from tillhouse.sources.raw import RawTables, input_location
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import alerts, monitor, sales
from tillhouse.tables import SALES_RAW, STORES_RAW


def write_feed_file(folder: Path, feed, file_index: int, rows: list[tuple]) -> None:
    feed_dir = Path(input_location(str(folder), feed))
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(feed, rows), feed_dir / f"{file_index}.parquet")


def run_out_of_order_stream(job, warehouse, folder: Path) -> None:
    for feed in job.feeds:
        for file_index in range(3):
            write_feed_file(
                folder, feed, file_index, make_edge_case_rows(feed)[file_index::3]
            )
    replace(job, compact_every=2).catch_up(warehouse, str(folder), max_files=1)
    assert warehouse.snapshot().version == 3


@pytest.fixture
def all_rows(spark, odd_folder) -> RawTables:
    return RawTables.in_folder(spark, odd_folder)


def test_latest_sales_match_batch_staging(warehouse, tmp_path, all_rows):
    run_out_of_order_stream(sales.LATEST_SALES_JOB, warehouse, tmp_path)
    assert_same_rows(
        warehouse.read(sales.LATEST_SALES),
        staging.stage_valid_key_sales(all_rows.sales),
    )


def test_stream_cleans_up_superseded_folders_after_compaction(
    warehouse, tmp_path, all_rows
):
    run_out_of_order_stream(
        replace(sales.LATEST_SALES_JOB, keep_commits=1), warehouse, tmp_path
    )
    assert warehouse.superseded_folders(keep=1) == []
    assert_same_rows(
        warehouse.read(sales.LATEST_SALES),
        staging.stage_valid_key_sales(all_rows.sales),
    )


def test_weekly_totals_aggregate_only_latest_sales(warehouse, tmp_path, all_rows):
    run_out_of_order_stream(sales.WEEKLY_TOTALS_JOB, warehouse, tmp_path)
    agg_exprs = map(
        F.expr, ("count(*)", "count(weekly_sales)", "sum(coalesce(weekly_sales, 0))")
    )
    expected_df = (
        staging.stage_valid_key_sales(all_rows.sales)
        .groupBy("store_id", "sales_date")
        .agg(*agg_exprs)
    )
    assert sorted_rows(warehouse.read(sales.WEEKLY_TOTALS)) == sorted_rows(expected_df)


def test_alert_state_persists_across_batches_and_restarts(warehouse, tmp_path):
    batches = [
        [(0, 100), (1, 110), (1, 5)],
        [(2, 122), (3, "NA")],
        [(4, None), (5, 0), (6, 0)],
    ]
    for file_index, loads in enumerate(batches):
        rows = [
            make_sales_row(1, 1, week_end_date(5), amount, loaded=load_timestamp(day))
            for day, amount in loads
        ]
        ignored_rows = [
            make_sales_row(1, 1, week_end_date(5), 9999, loaded=None),
            make_sales_row(None, 1, week_end_date(5), 10**file_index),
        ]
        write_feed_file(tmp_path, SALES_RAW, file_index, rows + ignored_rows)
        alerts.RESTATEMENT_ALERTS_JOB.catch_up(warehouse, str(tmp_path))
    alert_rows = sorted_rows(
        warehouse.read(alerts.RESTATEMENT_ALERTS), "old_sales", "new_sales"
    )
    assert alert_rows == [(110, 122), (122, None), (None, 0)]


def test_job_with_trigger_interval_stays_active(warehouse, tmp_path):
    write_feed_file(tmp_path, SALES_RAW, 0, [make_sales_row(2, 1, week_end_date(0), 5)])
    query = sales.LATEST_SALES_JOB.start(warehouse, str(tmp_path), interval="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert sorted_rows(warehouse.read(sales.LATEST_SALES), "weekly_sales") == [(5,)]


def test_missing_checkpoint_fails_job_instead_of_skipping_rows(warehouse, tmp_path):
    with warehouse.transaction() as tx:
        tx.marks["latest_sales_batch"] = 5
    write_feed_file(tmp_path, SALES_RAW, 0, [make_sales_row(1, 1, week_end_date(0), 5)])
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        sales.LATEST_SALES_JOB.catch_up(warehouse, str(tmp_path))


def test_batch_is_applied_exactly_once_on_failure_before_or_after_commit(
    warehouse, tmp_path, monkeypatch
):
    job = monitor.LOAD_MONITOR_JOB
    original_commit = Warehouse._commit

    def fail_after(func):
        def wrapper(*args):
            func(*args)
            raise InterruptedError

        return wrapper

    write_feed_file(
        tmp_path, SALES_RAW, 0, [make_sales_row(1, 1, week_end_date(0), 5)] * 2
    )
    with pytest.raises(StreamingQueryException):
        replace(job, apply=fail_after(job.apply)).catch_up(warehouse, str(tmp_path))
    assert warehouse.snapshot().version == 0
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "_commit", fail_after(original_commit))
        job.catch_up(warehouse, str(tmp_path))
    write_feed_file(tmp_path, SALES_RAW, 1, [make_sales_row(1, "NA", None, "NA")])
    job.catch_up(warehouse, str(tmp_path))
    assert sorted_rows(warehouse.read(monitor.DAILY_LOADS)) == [
        (load_timestamp(0).date(), 3, 1, 1, 1, 2)
    ]


def test_load_split_across_batches_is_rejected_without_alerting(warehouse, tmp_path):
    job = alerts.RESTATEMENT_ALERTS_JOB
    write_feed_file(
        tmp_path, SALES_RAW, 0, [make_sales_row(2, 1, week_end_date(0), 100)]
    )
    with pytest.raises(ValueError, match="takes no max_files"):
        job.catch_up(warehouse, str(tmp_path), max_files=1)
    job.catch_up(warehouse, str(tmp_path))
    write_feed_file(
        tmp_path, SALES_RAW, 1, [make_sales_row(2, 1, week_end_date(0), 500)]
    )
    with pytest.raises(StreamingQueryException, match="no later than its last report"):
        job.catch_up(warehouse, str(tmp_path))
    assert warehouse.read(alerts.RESTATEMENT_ALERTS).isEmpty()


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_single_row_batch_has_bounded_write_amplification(warehouse, tmp_path, name):
    initial_rows = {
        SALES_RAW.name: [
            make_sales_row(n, 1, week_end_date(0), 5, file=f"{n}.csv")
            for n in range(200)
        ],
        STORES_RAW.name: [make_store_row(n, "A", 10) for n in range(200)],
    }
    for feed in STREAM_JOBS[name].feeds:
        write_feed_file(tmp_path, feed, 0, initial_rows.get(feed.name, []))
    STREAM_JOBS[name].catch_up(warehouse, str(tmp_path))
    dept_id = 2 if name == "store_dim" else 1
    write_feed_file(
        tmp_path,
        SALES_RAW,
        1,
        [
            make_sales_row(
                7, dept_id, week_end_date(0), 50, "TRUE", loaded=load_timestamp(0.5)
            )
        ],
    )
    STREAM_JOBS[name].catch_up(warehouse, str(tmp_path))
    assert 0 < sum(rows_written(warehouse).values()) <= 7


def test_stream_uses_small_input_splits(spark, warehouse, tmp_path):
    split_size_key = "spark.sql.files.maxPartitionBytes"
    split_sizes = []

    def record_split_size(tx, batch):
        split_sizes.append(batch.sales.sparkSession.conf.get(split_size_key))

    spark.conf.unset(split_size_key)
    write_feed_file(
        tmp_path, SALES_RAW, 0, [make_sales_row(7, 1, week_end_date(1), 10)]
    )
    replace(sales.WEEKLY_TOTALS_JOB, apply=record_split_size).catch_up(
        warehouse, str(tmp_path)
    )
    assert split_sizes == ["16m"]
