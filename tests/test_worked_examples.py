"""Reports, checks and analyses on a few made-up rows, with every figure worked out by hand."""

from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from tests.compare import sorted_rows
from tests.conftest import INPUTS
from tests.feeds import (
    feature,
    week_end_date,
    make_store_row,
    load_timestamp,
    make_sales_row,
    write_tables,
)
from tillhouse.analytics import queries as analytics
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality
from tillhouse.reports import queries as reports

NEW_YEAR = date(2010, 1, 1)
FEBRUARY = date(2010, 2, 12)
NEXT_JANUARY = date(2011, 1, 7)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on some rows of the input tables."""

    def on_rows(query, sales=(), features=(), stores=(), requests=(), runs=()):
        tables = zip(
            INPUTS, (sales, features, stores, (), requests, list(enumerate(runs)))
        )
        return query(spark, write_tables(tmp_path / query.__name__, tables))

    return on_rows


@pytest.fixture
def on_chain(run):
    """Stores 9 and 10 tie, store 11 isn't listed, and only the first week is a holiday."""
    sales = [
        *(
            make_sales_row(1, 1, NEW_YEAR, 100, "TRUE"),
            make_sales_row(1, 2, NEW_YEAR, 20),
            make_sales_row(1, 1, FEBRUARY, 30),
        ),
        *(
            make_sales_row("009", 1, FEBRUARY, 999, loaded=load_timestamp(-1)),
            make_sales_row(9, 1, FEBRUARY, 60),
        ),
        *(
            make_sales_row(10, 2, NEXT_JANUARY, 60),
            make_sales_row(10, 3, NEXT_JANUARY, "NA"),
        ),
        make_sales_row(11, 2, FEBRUARY, -10),
    ]
    features = [
        feature(1, NEW_YEAR, fuel_price=2, temperature=40, markdown1=500, markdown2=0),
        feature(1, FEBRUARY, fuel_price=3, temperature="NA", markdown2=-5),
        feature(9, FEBRUARY, fuel_price=4, markdown1=7),
        feature(11, FEBRUARY, fuel_price=2.25),
        feature(12, FEBRUARY, fuel_price=9, markdown1=9),
    ]
    stores = [
        make_store_row(1, "A", 900),
        make_store_row(9, " A", 5, loaded=load_timestamp(-1)),
        make_store_row(9, " A", 80),
    ]
    stores += [make_store_row(10, "a", "NA"), make_store_row(12, "B", 1)]
    return lambda query, **more: run(query, sales, features, stores, **more)


def series(*amounts, store=2, department=1) -> list[tuple]:
    return [
        make_sales_row(store, department, week_end_date(week), amount)
        for week, amount in enumerate(amounts)
    ]


def day(number: int) -> date:
    return date(2010, 12, 1) + timedelta(number)


def test_selections_and_their_options(on_chain):
    selected = sorted_rows(
        on_chain(reports.report_filtered), "selection", "weekly_sales"
    )
    assert selected == [(1, 20), (1, 100), (2, 30), (2, 60), (3, 60), (4, 30)]
    assert sorted_rows(
        on_chain(reports.filter_options), "filter_name", "position", "option_value"
    ) == [
        *(("department", 1, "1"), ("department", 2, "2"), ("department", 3, "3")),
        *(("store", 1, "1"), ("store", 2, "9"), ("store", 3, "10"), ("store", 4, "11")),
        *(("store_size", 1, "80"), ("store_size", 2, "900")),
    ]


def test_an_unknown_size_counts_only_under_all(on_chain):
    sizes = on_chain(reports.kpi_filter_cube).filter(
        "coalesce(store_id, dept_id) IS NULL"
    )
    assert sorted_rows(
        sizes.filter("is_holiday IS NULL").drop("store_id", "dept_id", "is_holiday")
    ) == [
        (80, 1, 60, 60, 1, 1),
        (900, 3, 150, 50, 1, 2),
        (None, 7, 260, approx(260 / 6), 4, 3),
    ]
    requests = [(1, "All", "2.0", "true", "All"), (2, "nan", "All", "All", "All")]
    requests += [(3, "10", "3", "All", "All"), (4, "All", "All", "True", "900")]
    assert sorted_rows(on_chain(reports.kpi_per_request, requests=requests)) == [
        *(
            (1, 2, 50, 25, 2, 1),
            (2, 0, 0, None, 0, 0),
            (3, 1, 0, None, 1, 1),
            (4, 2, 120, 60, 1, 2),
        )
    ]


def test_rankings_break_ties_by_id(on_chain):
    stores = [(1, 150, 1), (9, 60, 2), (10, 60, 3), (11, -10, 4)]
    assert sorted_rows(on_chain(reports.sales_by_store)) == stores
    assert sorted_rows(on_chain(reports.sales_by_department)) == [
        (1, 190, 1),
        (2, 70, 2),
        (3, 0, 3),
    ]


def test_sales_over_time(on_chain):
    assert sorted_rows(on_chain(reports.sales_trend_by_holiday)) == [
        (NEW_YEAR, "Holiday", 120, 1),
        (FEBRUARY, "Non-Holiday", 80, 2),
        (NEXT_JANUARY, "Non-Holiday", 60, 3),
    ]
    assert sorted_rows(on_chain(reports.sales_by_year_month_date))[2:] == [
        ("date", "2011-01-07", 60, 3),
        *(("month", "Feb", 80, 2), ("month", "Jan", 180, 1)),
        *(("year", "2010", 200, 1), ("year", "2011", 60, 2)),
    ]


def test_breakdowns_leave_out_unknown_types_and_sizes(on_chain):
    months = [("2010-01", "A", 120), ("2010-02", "A", 90), ("2011-01", "a", 60)]
    assert sorted_rows(on_chain(reports.sales_by_type_and_month)) == months
    assert sorted_rows(on_chain(reports.sales_by_size_and_type)) == [
        (80, "A", 60),
        (900, "A", 150),
    ]


def test_scatter_points_their_bins_and_their_lines(on_chain):
    points = on_chain(reports.factor_scatter_points)
    assert sorted_rows(points, "series", "weekly_sales", "factor_value") == [
        *(("2010", 20, 40), ("2010", 100, 40)),
        *(("A", 20, 2), ("A", 30, 3), ("A", 60, 4), ("A", 100, 2), (None, -10, 2.25)),
    ]
    assert sorted_rows(on_chain(reports.factor_binned_sales)) == [
        ("fuel_price", "A", 0, 2, 2, 60, 20, 100),
        ("fuel_price", "A", 10, 1, 3, 30, 30, 30),
        ("fuel_price", "A", 19, 1, 4, 60, 60, 60),
        ("fuel_price", None, 2, 1, 2.25, -10, -10, -10),
        ("temperature", "2010", 0, 2, 40, 60, 20, 100),
    ]
    # Around the means 2.75 and 52.5, the sums of xx, xy and yy are 2.75, -7.5 and 3875.
    line = (-7.5 / 2.75, 60, -7.5 / (2.75 * 3875) ** 0.5)
    assert sorted_rows(on_chain(reports.factor_trendlines)) == [
        ("fuel_price", "A", 4, *map(approx, line)),
        ("fuel_price", None, 1, None, None, None),
        ("temperature", "2010", 2, None, None, None),
    ]


def test_a_markdown_is_spent_once_per_store_and_week(on_chain):
    assert sorted_rows(on_chain(reports.markdown_impact))[:4] == [
        (1, "Holiday", 1, 500, 60, None),
        (1, "Non-Holiday", 1, 7, 60, approx(80 / 3)),
        (2, "Holiday", 0, 0, None, 60),
        (2, "Non-Holiday", 0, 0, None, 35),
    ]


def test_a_change_set_has_new_changed_and_expired_versions(run):
    sales = [
        *series(10, 20, 30),
        make_sales_row(2, 1, week_end_date(0), "10.4", loaded=load_timestamp(100)),
    ]
    sales += [
        make_sales_row(2, 1, week_end_date(week), 7, loaded=load_timestamp(100))
        for week in (1, 3)
    ]
    features = [feature(2, week_end_date(0), loaded=load_timestamp(100), cpi="")]
    features += [feature(2, week_end_date(2), loaded=load_timestamp(100), cpi=1)]
    changes = run(plans.fact_change_set, sales, features)
    end = datetime(2012, 8, 1)
    assert sorted_rows(
        changes, "date_id", "change_type", "weekly_sales", "vrsn_end_date"
    ) == [
        *((20100108, "changed", 7, None), (20100108, "expired", 20, end)),
        *((20100115, "changed", 30, None), (20100115, "expired", 30, end)),
        (20100122, "new", 7, None),
    ]


def test_the_profile_tells_null_blank_and_unreadable_apart(run):
    profile = run(
        quality.raw_column_profile,
        series("1", "1", " 1", "", "  ", None, "1,234", "😀"),
    )
    assert profile.count() == 20
    amounts = sorted_rows(profile.filter("column_name = 'weekly_sales'"))
    assert amounts == [("department_sales_raw", "weekly_sales", 8, 1, 2, 6, 5, 2)]


def test_the_feeds_against_one_another(run):
    sales = [
        *series(1, 1, 1),
        make_sales_row(2, 2, week_end_date(0), 1),
        make_sales_row(2, None, week_end_date(0), 1, "true"),
    ]
    sales += [
        make_sales_row(3, 1, week_end_date(3), 1, "TRUE"),
        make_sales_row(5, 1, week_end_date(1), 1, " TRUE"),
    ]
    features = [feature(2, week_end_date(0), cpi=cpi) for cpi in (None, None, "")]
    features += [
        feature(2, week_end_date(9)),
        feature(3, week_end_date(3)),
        feature(5, week_end_date(1)),
    ]
    feeds = (
        sales,
        features,
        [make_store_row(store, None, None) for store in (2, 4, 5)],
    )
    assert sorted_rows(run(quality.duplicate_factor_keys, *feeds)) == [
        (2, week_end_date(0), 3, 2, 2, 4)
    ]
    assert sorted_rows(run(quality.holiday_flag_conflicts, *feeds)) == [
        *((week_end_date(0), 1, 2, 0, 3, True), (week_end_date(3), 1, 0, 0, 1, False))
    ]
    assert sorted_rows(run(quality.unmatched_store_keys, *feeds)) == [
        *((2, True, 3, 2, 2, 1), (3, False, 1, 1, 0, 0), (4, True, 0, 0, 0, 0))
    ]


def test_a_delay_of_seven_days_is_not_late_and_percentiles_are_actual_delays(run):
    loads = [(1, -1), (2, 7.9), (2, 7.9), (3, 8), (3, 40), (4, 9)]
    sales = [
        make_sales_row(2, dept, load_timestamp(0).date(), 1, loaded=load_timestamp(at))
        for dept, at in loads
    ]
    assert sorted_rows(run(quality.sales_feed_lateness, sales)) == [
        ("2012-01", 4, 1, 2, 7, 9, 40)
    ]


def test_a_gap_starts_after_seven_days(run):
    sales = [make_sales_row(2, 1, day(number), "NA") for number in (0, 7, 15, 29, 44)]
    assert sorted_rows(run(quality.missing_sales_weeks, sales)) == [
        *(
            (2, 1, day(7), day(15), 1),
            (2, 1, day(15), day(29), 1),
            (2, 1, day(29), day(44), 2),
        )
    ]


def test_an_outlier_lies_more_than_six_deviations_out(run):
    # The median is 101, and the deviations are 1, 1, 1, 3, 12 and 13.
    sales = series(88, 100, 100, 102, 104, 113, "NA") + series(
        5, 5, 5, 900, department=2
    )
    assert sorted_rows(run(quality.sales_outlier_weeks, sales)) == [
        (2, 1, week_end_date(0), 88, 101, 2, -6.5)
    ]


def test_each_factor_is_carried_forward_by_itself(run):
    features = [
        feature(2, week_end_date(-1), cpi=7),
        feature(2, week_end_date(1), fuel_price=3, cpi="NA"),
    ]
    features += [feature(2, week_end_date(1), loaded=load_timestamp(-1), cpi=8)]
    features += [feature(3, week_end_date(0), fuel_price=9)]
    filled = run(quality.fill_missing_factors, series(1, 1, 1), features)
    assert sorted_rows(
        filled, "store_date", "fuel_price", "fuel_price_age", "cpi", "cpi_age"
    ) == [
        *(
            (week_end_date(0), None, None, 7, 7),
            (week_end_date(1), 3, 0, 7, 14),
            (week_end_date(2), 3, 7, 7, 21),
        )
    ]


def test_the_moving_average_reaches_back_ninety_days_and_not_ninety_one(run):
    amounts = {0: 10, 7: 30, 83: "NA", 90: 50, 91: 100}
    sales = [
        make_sales_row(2, 1, day(number), amount) for number, amount in amounts.items()
    ]
    assert [
        row[4:] for row in sorted_rows(run(analytics.rolling_sales_average, sales))
    ] == [
        *((None, 10, 1, 10), (20, 20, 2, 40)),
        *((None, 20, 2, 0), (None, 30, 3, 50), (None, 60, 3, 150)),
    ]


def test_growth_compares_weeks_exactly_364_days_apart(run):
    pairs = [
        (2, 1, 364, 100, 150),
        (2, 2, 365, 5, 5),
        (2, 3, 364, "NA", 9),
        (3, 1, 364, 0, 4),
    ]
    sales = [
        make_sales_row(store, dept, day(0), old) for store, dept, _, old, _ in pairs
    ]
    sales += [
        make_sales_row(store, dept, day(later), new)
        for store, dept, later, _, new in pairs
    ]
    assert sorted_rows(run(analytics.same_store_growth, sales)) == [
        *((2, "2011-11", 1, 150, 100, 0.5), (3, "2011-11", 1, 4, 0, None))
    ]


def test_holiday_lift_needs_ordinary_weeks_to_compare_with(run):
    sales = series(10, 30) + series(0, department=2)
    sales += [
        make_sales_row(*pair, FEBRUARY, 50, "TRUE") for pair in ((2, 1), (2, 2), (3, 1))
    ]
    lifts = sorted_rows(run(analytics.holiday_lift_by_department, sales))
    assert lifts == [(1, 1, 1, 50, 20, 2.5), (2, 1, 1, 50, 0, None)]


def test_shares_are_of_all_departments_including_those_with_returns(run):
    sales = [
        make_sales_row(2, dept, NEW_YEAR, amount)
        for dept, amount in enumerate([20, 60, 20, 20, -10])
    ]
    sales += [make_sales_row(3, 1, NEW_YEAR, -10)]
    assert sorted_rows(
        run(analytics.top_departments_per_store, sales).drop("year")
    ) == [
        *((2, 1, 1, 60, 60 / 110), (2, 2, 0, 20, 20 / 110), (2, 3, 2, 20, 20 / 110)),
        (3, 1, 1, -10, None),
    ]
    ranked = run(analytics.sales_concentration, sales)
    assert sorted_rows(ranked, "position", "dept_id", "running_share") == [
        *((1, 1, 0.6), (2, 0, 0.8), (3, 2, 1), (4, 3, 1.2), (5, 4, 1.1), (6, 1, 1))
    ]


def test_tied_stores_share_a_rank_and_an_even_count_has_a_mean_median(run):
    amounts = {2: (50, 30, "NA"), 3: (40,), 4: (20,), 5: (10,), 6: (99,)}
    sales = [
        row for store, weeks in amounts.items() for row in series(*weeks, store=store)
    ]
    stores = [make_store_row(store, "A", 0 if store == 6 else 10) for store in amounts]
    found = run(analytics.store_space_productivity, sales, stores=stores)
    assert sorted_rows(
        found, "store_id", "sales_per_square_foot", "type_median", "rank_in_type"
    ) == [*((2, 4, 3, 1), (3, 4, 3, 1), (4, 2, 3, 3), (5, 1, 3, 4))]
