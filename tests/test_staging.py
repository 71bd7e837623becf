"""Tests for staging deduplication and the dimensions built from staged rows."""

from datetime import date

from tests.compare import sorted_rows
from tests.feeds import (
    feature,
    week_end_date,
    make_store_row,
    load_timestamp,
    make_raw_tables,
    make_sales_row,
)
from tillhouse.models import dimensions, staging
from tillhouse.plans.dimensions import rebuild_date_dim, upsert_store_dim
from tillhouse.tables import STORE_DIM

WEEK = week_end_date(1)


def test_sales_deduplication_applies_tiebreakers_in_order(spark):
    winners_and_losers = [
        ({"amount": 1, "loaded": load_timestamp(2)}, {"amount": 9, "file": "z.csv"}),
        ({"amount": 1, "loaded": None}, {"amount": 9, "loaded": load_timestamp(99)}),
        ({"amount": 1, "file": "b.csv"}, {"amount": 9}),
        ({"amount": 1, "file": None}, {"amount": 9, "file": "z.csv"}),
        ({"amount": 1}, {"amount": -9, "holiday": "TRUE"}),
        ({"amount": 1}, {"amount": "NA", "holiday": "TRUE"}),
    ]
    rows = [
        make_sales_row(2, department, WEEK, **values)
        for department, duplicates in enumerate(winners_and_losers)
        for values in reversed(duplicates)
    ]
    rows += [
        make_sales_row(2, 9, WEEK, "1.4"),
        make_sales_row("002", "9.0", WEEK, "0.5", holiday="true"),
    ]
    staged_df = staging.stage_sales(make_raw_tables(spark, rows).sales)
    assert sorted_rows(staged_df, "weekly_sales", "is_holiday") == [(1, False)] * 6 + [
        (1, True)
    ]


def test_stage_sales_deduplicates_null_keys_and_applies_correction(spark):
    corrected_week = date(2010, 2, 5)
    rows = [
        make_sales_row("NA", 1, corrected_week, 5),
        make_sales_row(None, 1, corrected_week, 6),
        make_sales_row(1, 2, corrected_week, 7),
    ]
    raw = make_raw_tables(
        spark, rows + [make_sales_row(1, 1, corrected_week, "10.50")] * 2
    )
    assert sorted_rows(
        staging.stage_sales(raw.sales), "store_id", "dept_id", "weekly_sales"
    ) == [
        (1, 1, 2011),
        (1, 2, 7),
        (None, 1, 6),
    ]
    assert sorted_rows(staging.stage_null_key_sales(raw.sales), "weekly_sales") == [
        (6,)
    ]


def test_latest_store_record_is_kept_even_with_null_attributes(spark):
    rows = [
        make_store_row(7, "A", 100),
        make_store_row("007", None, "NA", loaded=load_timestamp(1)),
    ]
    rows += [make_store_row(8, " \tb ", 1.5)]
    staged_df = staging.stage_stores(make_raw_tables(spark, stores=rows).stores)
    actual = sorted_rows(staged_df, "store_id", "store_type", "store_size")
    assert actual == [(7, None, None), (8, "\tb", 2)]


def test_factors_remain_strings_and_are_deduplicated_per_week(spark):
    rows = [
        feature(1, WEEK, cpi="10"),
        feature(1, WEEK, cpi="9"),
        feature("NA", WEEK, cpi=" NA"),
    ]
    staged_df = staging.stage_features(make_raw_tables(spark, features=rows).features)
    assert sorted_rows(staged_df, "cpi") == [(" NA",), ("10",), ("9",)]
    assert sorted_rows(staging.get_weekly_factors(staged_df), "store_id", "cpi") == [
        (1, "9")
    ]


def test_null_store_id_does_not_join_to_store_records(spark):
    raw = make_raw_tables(
        spark, [make_sales_row("NA", 1, WEEK, 1)], stores=[make_store_row("NA", "A", 1)]
    )
    result_df = dimensions.build_store_rows(
        staging.stage_sales(raw.sales), staging.stage_stores(raw.stores)
    )
    assert sorted_rows(result_df) == [(None, 1, None, None)]


def test_upsert_sets_timestamps_only_on_new_and_changed_rows(spark, warehouse):
    def run_upsert(day: int, active_store_ids: list[int], stores: list[tuple]) -> None:
        sales = [make_sales_row(store, 1, WEEK, 1) for store in active_store_ids]
        upsert_store_dim(
            warehouse, make_raw_tables(spark, sales, stores=stores), load_timestamp(day)
        )

    run_upsert(
        0, [1, 2, 3, 4], [make_store_row(1, "A", 10), make_store_row(4, "C", 10)]
    )
    for day in (1, 2):
        run_upsert(
            day, [1, 2, 3, 5], [make_store_row(1, "a", 10), make_store_row(2, None, 10)]
        )
    actual = sorted_rows(warehouse.read(STORE_DIM).drop("dept_id", "store_size"))
    assert [
        (store, store_type, insert_ts.day, update_ts.day)
        for store, store_type, insert_ts, update_ts in actual
    ] == [
        (1, "a", 1, 2),
        (2, None, 1, 2),
        (3, None, 1, 1),
        (4, "C", 1, 1),
        (5, None, 2, 2),
    ]
