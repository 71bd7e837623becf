"""Tests for report metrics and filters against hand-calculated values."""

from dataclasses import replace

import pytest

from tests.compare import sorted_rows
from tests.feeds import (
    feature,
    week_end_date,
    make_store_row,
    make_raw_tables,
    make_sales_row,
)
from tillhouse.plans.dimensions import upsert_store_dim
from tillhouse.reports import dataset, factors, kpis, sales, sql
from tillhouse.reports.filters import Filters
from tillhouse.reports.star import RawStar


@pytest.fixture(scope="module")
def small(spark) -> RawStar:
    """Build a star schema with no store 3 record and a week 0 holiday set only by a null-store row."""
    week0, week1 = week_end_date(0), week_end_date(1)
    sales_rows = [
        make_sales_row(1, 1, week0, 1000),
        make_sales_row(1, 2, week0, "NA"),
        make_sales_row(1, 1, week1, 500),
    ]
    sales_rows += [
        make_sales_row(2, 1, week1, "NA"),
        make_sales_row(3, 1, week0, -300),
        make_sales_row(None, 1, week0, 7, "TRUE"),
    ]
    feature_rows = [feature(1, week0, fuel_price=2), feature(1, week1, fuel_price=5)]
    return RawStar(
        make_raw_tables(
            spark,
            sales_rows,
            feature_rows,
            [make_store_row(1, "A", 10), make_store_row(2, "a", 10)],
        )
    )


def test_kpis_ignore_null_amounts_but_count_their_stores(small):
    assert sorted_rows(kpis.overview(small)) == [
        (1200, 400.0, 3, 2, "$1.20K", "$400.00", "3", "2")
    ]


def test_any_holiday_flag_applies_to_whole_date_without_double_counting(small):
    assert sorted_rows(sales.by_holiday(small)) == [
        ("Holiday", 700),
        ("Non-Holiday", 500),
    ]
    filtered_star = replace(small, filters=Filters(store_id=3))
    assert sorted_rows(sales.by_holiday(filtered_star)) == [("Holiday", -300)]


def test_sales_by_store_type_excludes_unmatched_stores_and_defaults_to_zero(small):
    assert sorted_rows(sales.by_store_type(small)) == [("A", 1500, 1.0), ("a", 0, 0.0)]


def test_average_fuel_price_is_weighted_by_fact_row_count(small):
    actual = sorted_rows(factors.fuel_price_by_year_and_type(small))
    assert actual == [(2010, "A", 3.0), (2010, "a", None)]
