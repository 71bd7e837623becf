"""Tests for the SCD Type 2 fact table: merges, merge failures and the monthly summary."""

from hashlib import md5

import pytest

from tests.compare import assert_same_rows, sorted_rows, rows_written
from tests.feeds import (
    feature,
    week_end_date,
    load_timestamp,
    make_raw_tables,
    make_sales_row,
)
from tillhouse.models import fact
from tillhouse.plans import merge, summary
from tillhouse.sources.facts import read_closed_versions, read_current_versions
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import FACT, FACT_QUARANTINE

JANUARY = week_end_date(1)
MARCH = week_end_date(10)
AUDIT_ERROR_COLUMNS = (
    "wrong_flags",
    "broken_spans",
    "needless_versions",
    "wrong_hashes",
)


def get_validity_intervals(versions_df) -> list[tuple]:
    """Return (department, amount, start day, end day) for each version, with zero-based days."""
    rows = sorted_rows(
        versions_df, "dept_id", "vrsn_start_date", "vrsn_end_date", "weekly_sales"
    )
    return [
        (dept, amount, start.day - 1, end and end.day - 1)
        for dept, start, end, amount in rows
    ]


@pytest.fixture(scope="module")
def three_runs(spark) -> Warehouse:
    """Merge three runs whose amounts change and revert, differ by cents, drop out or arrive late."""
    warehouse = Warehouse.temporary(spark)
    amounts_by_run = [
        {1: 10, 2: "20.10", 3: 30, 4: "NA"},
        {1: 11, 2: "20.40", 4: 40},
        {1: 10, 2: 20},
    ]
    for run_number, dept_amounts in enumerate(amounts_by_run, 1):
        sales = [
            make_sales_row(7, department, JANUARY, amount)
            for department, amount in dept_amounts.items()
        ]
        sales += [
            make_sales_row(7, 5, MARCH, 50),
            make_sales_row(7, "NA", MARCH, run_number),
        ]
        raw = make_raw_tables(
            spark, sales, [feature(7, MARCH, fuel_price="2.50", cpi="NA")] * 2
        )
        merge.merge_fact(warehouse, raw, load_timestamp(run_number))
    return warehouse


def test_new_version_is_created_only_when_values_change(three_runs):
    assert get_validity_intervals(three_runs.read(FACT)) == [
        (1, 10, 1, 2),
        (1, 11, 2, 3),
        (1, 10, 3, None),
        (2, 20, 1, None),
        (3, 30, 1, None),
        (4, None, 1, 2),
        (4, 40, 2, None),
        (5, 50, 1, None),
    ]


def test_hashes_are_md5_of_pipe_delimited_values(three_runs):
    hash_inputs = (
        "7|5|20100312|2012-01-02 00:00:00.000000",
        "7|5|20100312|50|2.50|||NA|||||",
    )
    actual = sorted_rows(
        three_runs.read(FACT).filter("dept_id = 5"), "fact_row_id", "record_hash"
    )
    assert actual == [tuple(md5(text.encode()).hexdigest() for text in hash_inputs)]


def test_closing_a_version_changes_only_three_columns(three_runs):
    original_df = three_runs.snapshot(1).read(FACT)
    as_of_df = fact.as_of(three_runs.read(FACT), load_timestamp(1))
    updated_columns = ("update_ts", "vrsn_end_date", "is_current")
    assert_same_rows(
        as_of_df.drop(*updated_columns), original_df.drop(*updated_columns)
    )


def test_closed_versions_are_stored_separately_and_unchanged_partitions_are_reused(
    three_runs,
):
    first_snapshot = three_runs.snapshot(1)
    latest_snapshot = three_runs.snapshot()
    assert (
        sorted_rows(read_current_versions(latest_snapshot), "is_current")
        == [(True,)] * 5
    )
    assert (
        sorted_rows(read_closed_versions(latest_snapshot), "is_current")
        == [(False,)] * 3
    )
    assert latest_snapshot.folders_of(FACT.name, [201003]) == first_snapshot.folders_of(
        FACT.name, [201003]
    )


def test_sales_with_null_keys_are_quarantined(three_runs):
    assert sorted_rows(three_runs.read(FACT_QUARANTINE), "dept_id", "weekly_sales") == [
        (None, 3)
    ]


def test_merge_skips_committed_run_and_rejects_earlier_timestamp(spark, three_runs):
    raw = make_raw_tables(spark, [make_sales_row(7, 1, JANUARY, 99)])
    merge.merge_fact(three_runs, raw, load_timestamp(3))
    with pytest.raises(ValueError, match="must be later"):
        merge.merge_fact(three_runs, raw, load_timestamp(2))
    assert three_runs.snapshot().version == 3


def test_merge_with_duplicate_keys_is_not_committed(spark, three_runs):
    sales_df, factors_df = merge.get_fact_inputs(
        make_raw_tables(spark, [make_sales_row(7, 9, JANUARY, 99)])
    )
    with pytest.raises(merge.GrainViolationError), three_runs.transaction() as tx:
        merge.merge_versions(
            tx, sales_df.union(sales_df), factors_df, load_timestamp(4)
        )
    assert three_runs.snapshot().version == 3


def test_monthly_summary_refreshes_incrementally_after_merges(spark, warehouse):
    for day, amount in ((1, 10), (2, "NA")):
        sales = [
            make_sales_row(7, 1, JANUARY, amount),
            make_sales_row(8, 1, JANUARY, 5),
            make_sales_row(7, 1, MARCH, 50),
        ]
        merge.merge_fact(warehouse, make_raw_tables(spark, sales), load_timestamp(day))
        summary.refresh_monthly_summary(warehouse)
    version = warehouse.snapshot().version
    summary.refresh_monthly_summary(warehouse)
    assert warehouse.snapshot().version == version
    actual = sorted_rows(warehouse.read(summary.MONTHLY_SUMMARY))
    assert [(*values, update_ts.day - 1) for *values, update_ts in actual] == [
        (7, "2010-01", 1, 0, 0, 2),
        (7, "2010-03", 1, 1, 50, 1),
        (8, "2010-01", 1, 1, 5, 1),
    ]


def test_restatement_writes_only_affected_versions_and_summary_row(spark, warehouse):
    sales = [
        make_sales_row(store, department, JANUARY, 10)
        for store in (7, 8)
        for department in range(50)
    ]
    merge.merge_fact(warehouse, make_raw_tables(spark, sales), load_timestamp(1))
    summary.refresh_monthly_summary(warehouse)
    restated_row = make_sales_row(7, 3, JANUARY, 17, loaded=load_timestamp(2))
    merge.merge_fact(
        warehouse, make_raw_tables(spark, [*sales, restated_row]), load_timestamp(2)
    )
    expected_counts = {"fact_table": 2, "fact_table_replaced": 1, "fact_quarantine": 0}
    assert rows_written(warehouse) == expected_counts
    summary.refresh_monthly_summary(warehouse)
    assert rows_written(warehouse) == {
        "monthly_summary": 1,
        "monthly_summary_replaced": 1,
    }
    assert sorted_rows(warehouse.read(summary.MONTHLY_SUMMARY), "total_sales") == [
        (500,),
        (507,),
    ]
    merged_df = warehouse.read(FACT)
    with warehouse.transaction() as tx:
        assert tx.compact(FACT) == [201001]
    assert_same_rows(warehouse.read(FACT), merged_df)
