"""Tests for the statistical models against brute force, simulated effects and holdout data."""

from datetime import date
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, sorted_rows, run_sql
from tests.feeds import (
    feature,
    week_end_date,
    make_store_row,
    make_raw_tables,
    make_sales_row,
)
from tillhouse.learning import queries, seasons, size_trend
from tillhouse.learning.forecast import backtest
from tillhouse.learning.regression import TERMS, factor_regression
from tillhouse.learning.seasons import season_clusters
from tillhouse.learning.size_trend import robust_trendlines
from tillhouse.learning.store_types import predict_types
from tillhouse.learning.uplift import markdown_uplift
from tillhouse.learning.week_index import week_index
from tillhouse.reports.sql import REPORT_DATASET
from tillhouse.reports.star import RawStar
from tillhouse.tables import MARKDOWNS, EXTERNAL_FACTORS, STORE_DEPT_KEY

INVALID_SALES = [
    make_sales_row(2, 99, week_end_date(0), "NA"),
    make_sales_row("NA", 1, week_end_date(0), 5),
    make_sales_row(2, 1, None, 5),
]


def read_facts(folder) -> pd.DataFrame:
    return run_sql(REPORT_DATASET, str(folder)).to_pandas()


def one_hot_encode(pdf: pd.DataFrame, *keys: str) -> np.ndarray:
    return pd.get_dummies(pdf.groupby([*keys]).ngroup()).to_numpy(float)


def make_monthly_sales(amounts: np.ndarray) -> list[tuple]:
    """Build sales rows from a store-by-month matrix of amounts. Store IDs start at 2."""
    return [
        make_sales_row(store + 2, 1, date(2011, month + 1, 1), amount)
        for (store, month), amount in np.ndenumerate(amounts)
    ]


def test_regression_matches_ols_with_series_fixed_effects(spark, sample_folder):
    pdf = (
        read_facts(sample_folder)
        .query("weekly_sales > 0")
        .dropna(subset=[*EXTERNAL_FACTORS])
    )
    pdf["holiday"] = pdf.is_holiday
    pdf["markdown"] = np.log1p(pdf[[*MARKDOWNS]].clip(lower=0).sum(axis=1))
    design = np.hstack(
        [pdf[[*TERMS]].to_numpy(float), one_hot_encode(pdf, *STORE_DEPT_KEY)]
    )
    expected = np.linalg.lstsq(design, np.log(pdf.weekly_sales))[0]
    actual = queries.sales_factor_regression(spark, sample_folder).collect()
    assert {row.term: row.coefficient for row in actual} == pytest.approx(
        dict(zip(TERMS, expected))
    )
    assert {row.training_rows for row in actual} == {len(pdf)}


def test_regression_handles_constant_and_collinear_terms(spark):
    sales = [
        make_sales_row(2, 1, week_end_date(week), 100 * 2**week) for week in range(7)
    ]
    features = [
        feature(
            2,
            week_end_date(week),
            fuel_price=week,
            cpi=week,
            temperature=0.1,
            unemployment=7.7,
        )
        for week in range(7)
    ]
    star = RawStar(make_raw_tables(spark, sales + INVALID_SALES, features))
    coefficients = dict(sorted_rows(factor_regression(star), "term", "coefficient"))
    assert coefficients.pop("fuel_price") + coefficients.pop("cpi") == pytest.approx(
        np.log(2)
    )
    assert list(coefficients.values()) == pytest.approx([0] * 4)


def test_week_index_matches_two_way_fixed_effects_fit(spark, sample_folder):
    pdf = read_facts(sample_folder).query("weekly_sales > 0")
    week_dummies = one_hot_encode(pdf, "store_date")
    design = np.hstack([week_dummies, one_hot_encode(pdf, *STORE_DEPT_KEY)])
    effects = np.linalg.lstsq(design, np.log(pdf.weekly_sales))[0][
        : week_dummies.shape[1]
    ]
    _, counts, index = zip(
        *sorted_rows(queries.like_for_like_week_index(spark, sample_folder))
    )
    assert counts == tuple(week_dummies.sum(axis=0))
    assert index == pytest.approx(np.exp(effects - effects.mean()), rel=1e-9)


def test_week_index_is_centred_per_connected_component(spark):
    series = [{0: 10, 1: 20}, {1: 500, 2: 1000}, {3: 10, 4: 90, 2: -5}, {5: 7}]
    sales = [
        make_sales_row(2, department, week_end_date(week), amount)
        for department, amount_by_week in enumerate(series)
        for week, amount in amount_by_week.items()
    ]
    actual = sorted_rows(
        week_index(RawStar(make_raw_tables(spark, sales + INVALID_SALES)))
    )
    assert [row[2] for row in actual] == pytest.approx([1 / 2, 1, 2, 1 / 3, 3, 1])


def test_week_index_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.learning.week_index._SPARE_STEPS", -3)
    with pytest.raises(ArithmeticError, match="stalled"):
        week_index(
            RawStar(
                make_raw_tables(
                    spark,
                    [make_sales_row(2, 1, week_end_date(n), 10**n) for n in (1, 2)],
                )
            )
        )


def test_size_trend_raises_on_non_convergence():
    cells_pdf = pd.DataFrame(
        {"store_type": "A", "x": [1.0, 2.0], "y": [1.0, np.nan], "weight": 1}
    )
    with pytest.raises(ArithmeticError, match="stalled"):
        size_trend._refit(cells_pdf.assign(lines=[[], []]))


def test_size_trend_matches_brute_force_least_absolute_deviations(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(100_000, 130_000, 30)
    x = np.repeat(sizes, 4)
    y = np.round(x / 10 + 50 * rng.standard_cauchy(len(x)))
    sales = [
        make_sales_row(10 + n // 4, n % 4, week_end_date(0), amount)
        for n, amount in enumerate(y)
    ]
    sales += [
        make_sales_row(2, 1, week_end_date(week), amount)
        for week, amount in enumerate([-5, 7, 9000])
    ]
    stores = [
        make_store_row(2, "b", 0),
        *(make_store_row(10 + n, "A", size) for n, size in enumerate(sizes)),
    ]
    star = RawStar(make_raw_tables(spark, sales + INVALID_SALES, stores=stores))
    (_, num_points, intercept, slope, mae), single_size_fit = sorted_rows(
        robust_trendlines(star)
    )
    min_mae = min(
        np.abs(y - y[i] - (y[j] - y[i]) / (x[j] - x[i]) * (x - x[i])).mean()
        for i, j in combinations(range(len(x)), 2)
        if x[i] != x[j]
    )
    assert num_points == len(x)
    assert mae == pytest.approx(np.abs(y - intercept - slope * x).mean(), rel=1e-9)
    assert mae <= 1.001 * min_mae
    assert single_size_fit == ("b", 3, 7.0, 0.0, pytest.approx(9005 / 3))


def test_season_clusters_match_brute_force_optimum(spark):
    amounts = np.random.default_rng(0).integers(50, 150, (7, 12))
    partial_year_sales = [make_sales_row(90, 1, week_end_date(0), 5)]
    star = RawStar(
        make_raw_tables(
            spark, make_monthly_sales(amounts) + partial_year_sales + INVALID_SALES
        )
    )
    profiles = amounts / amounts.mean(axis=1, keepdims=True)

    def inertia(labels: np.ndarray) -> float:
        clusters = (profiles[labels == label] for label in set(labels))
        return sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)

    stores, labels, distances = map(np.array, zip(*sorted_rows(season_clusters(star))))
    assert list(stores) == list(range(2, 9))
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4]
    min_inertia = min(
        inertia(np.array((0, *other_labels)))
        for other_labels in product(range(4), repeat=6)
    )
    assert (inertia(labels), distances @ distances) == pytest.approx(
        (min_inertia, min_inertia)
    )


def test_season_clusters_converge_on_all_stores_from_poor_initial_centroids(
    spark, monkeypatch
):
    monkeypatch.setattr(seasons, "_best_start", lambda _, candidates: candidates[0, :2])
    amounts = np.random.default_rng(1).integers(50, 150, (40, 12))
    star = RawStar(make_raw_tables(spark, make_monthly_sales(amounts)))
    _, labels, distances = map(np.array, zip(*sorted_rows(season_clusters(star))))
    profiles = amounts / amounts.mean(axis=1, keepdims=True)
    centroids = np.array(
        [profiles[labels == cluster_id].mean(axis=0) for cluster_id in (1, 2, 3, 4)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1)
    )


def test_small_outlier_cluster_is_detected_among_thousands_of_stores(spark):
    rng = np.random.default_rng(2)
    true_labels = np.append(rng.integers(3, size=5_000), [3, 3])
    peaks = np.eye(4, 12) * np.array([[300], [300], [300], [90_000]])
    amounts = (
        1_000 + peaks[true_labels] + rng.integers(-40, 40, (len(true_labels), 12))
    ).astype(int)
    actual = sorted_rows(
        season_clusters(RawStar(make_raw_tables(spark, make_monthly_sales(amounts))))
    )
    assert (
        len(
            {
                (label, cluster_id)
                for label, (_, cluster_id, _) in zip(true_labels, actual, strict=True)
            }
        )
        == 4
    )


def test_season_clusters_raise_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(seasons, "_best_start", lambda _, candidates: candidates[0])
    monkeypatch.setattr(seasons, "_NEGLIGIBLE", -1)
    with pytest.raises(ArithmeticError, match="stalled"):
        season_clusters(
            RawStar(
                make_raw_tables(spark, make_monthly_sales(np.eye(4, 12, dtype=int)))
            )
        )


def test_two_distinct_profiles_produce_two_clusters(spark):
    rising_sales = np.arange(1, 13)
    star = RawStar(
        make_raw_tables(
            spark,
            make_monthly_sales(
                np.array([rising_sales, rising_sales[::-1], 3 * rising_sales])
            ),
        )
    )
    assert sorted_rows(season_clusters(star), "store_id", "cluster_id") == [
        (2, 1),
        (3, 2),
        (4, 1),
    ]


def test_forecast_outperforms_baseline_on_holdout_weeks(spark, data_sets):
    pdf = (
        read_facts(data_sets / "sf0.01")
        .dropna(subset="weekly_sales")
        .sort_values("store_date")
    )
    is_train = pdf.store_date <= queries.TRAINED_UNTIL
    keys = [*STORE_DEPT_KEY]
    baseline = pdf[is_train].groupby(keys).tail(13).groupby(keys).weekly_sales.mean()
    holdout_pdf = pdf[~is_train].join(baseline.rename("baseline"), on=keys, how="inner")
    forecast_pdf = (
        queries.weekly_sales_forecast(spark, str(data_sets / "sf0.01"))
        .toArrow()
        .to_pandas()
    )
    joined_pdf = forecast_pdf.merge(holdout_pdf, on=[*keys, "store_date"])
    assert len(forecast_pdf) == len(holdout_pdf) == len(joined_pdf)
    assert np.allclose(
        joined_pdf[["actual_sales", "baseline_sales"]],
        joined_pdf[["weekly_sales", "baseline"]],
    )
    errors = (
        joined_pdf[["predicted_sales", "baseline"]]
        .sub(joined_pdf.actual_sales, axis=0)
        .abs()
    )
    assert errors.predicted_sales.sum(skipna=False) <= 0.8 * errors.baseline.sum()


def test_forecast_does_not_leak_future_sales(spark):
    def run_forecast(holdout_amount: int):
        train_sales = [
            make_sales_row(2, 1, week_end_date(week), 100 + week) for week in range(9)
        ]
        train_sales += [make_sales_row(2, 2, week_end_date(0), -5)]
        holdout_sales = [
            make_sales_row(2, department, week_end_date(20), holdout_amount)
            for department in (1, 2, 3)
        ]
        star = RawStar(
            make_raw_tables(spark, train_sales + holdout_sales + INVALID_SALES)
        )
        return backtest(star, week_end_date(10)).select("dept_id", "predicted_sales")

    predictions_df = run_forecast(1)
    assert_same_rows(run_forecast(1_000_000), predictions_df)
    assert sorted_rows(predictions_df) == [(1, pytest.approx(104, rel=0.05)), (2, -5)]


def test_forecast_predicts_higher_sales_in_planned_markdown_weeks(spark):
    sales = [
        make_sales_row(2, 1, week_end_date(week), 1500 if week % 2 else 1000)
        for week in range(100)
    ]
    features = [
        feature(2, week_end_date(week), markdown3=week % 2) for week in range(100)
    ]
    predictions_df = backtest(
        RawStar(make_raw_tables(spark, sales + INVALID_SALES, features)),
        week_end_date(97),
    )
    predicted_by_actual = dict(
        sorted_rows(predictions_df, "actual_sales", "predicted_sales")
    )
    assert predicted_by_actual == pytest.approx({1000: 1000, 1500: 1500}, rel=0.03)


def test_store_type_prediction_meets_accuracy_threshold(spark, data_sets):
    predictions = queries.store_type_prediction(
        spark, str(data_sets / "sf0.01")
    ).collect()
    is_correct = [
        row.known_type == row.predicted_type for row in predictions if row.known_type
    ]
    assert {row.predicted_type for row in predictions} == {"A", "B", "C"}
    assert len(is_correct) >= 50 and np.mean(is_correct) >= 0.7


@pytest.mark.parametrize(
    ("types", "predicted"),
    [("AAACCC", "A"), ("BAACCC", "A"), ("aAACCC", "A"), ("aAACCc", None)],
)
def test_leave_one_out_prediction_requires_five_other_labelled_stores(
    spark, types, predicted
):
    dept_counts = [9, 8, 9, 2, 3, 2]
    sales = [
        make_sales_row(s, d, week_end_date(0), 1000 * n)
        for s, n in enumerate(dept_counts)
        for d in range(n)
    ]
    stores = [
        make_store_row(store, store_type, 1) for store, store_type in enumerate(types)
    ]
    actual = sorted_rows(
        predict_types(
            RawStar(make_raw_tables(spark, sales + INVALID_SALES, stores=stores))
        )
    )
    assert actual[0] == (0, types[0] if types[0].isupper() else None, predicted)


def test_markdown_uplift_is_recovered_despite_seasonal_confounding(spark):
    rng = np.random.default_rng(0)
    sales, features = list(INVALID_SALES), []
    for store, week in product(range(2, 22), range(30)):
        is_high_season = week % 5 == 0
        active_flags = rng.random(2) < (0.8 if is_high_season else 0.2)
        markdown_spend = {
            name: 500 if is_active else "NA"
            for name, is_active in zip(MARKDOWNS, active_flags)
        }
        features.append(feature(store, week_end_date(week), **markdown_spend))
        baseline = 1000 * store * (2 if is_high_season else 1)
        uplifts = {1: 0.2, 2: 0.0} | ({3: 0.2} if store == 2 else {})
        for department, uplift in uplifts.items():
            amount = baseline * (1 + uplift * active_flags[0]) * rng.lognormal(0, 0.02)
            sales.append(
                make_sales_row(store, department, week_end_date(week), round(amount))
            )
    star = RawStar(make_raw_tables(spark, sales, features))
    estimates = {
        (row.dept_id, row.markdown): row for row in markdown_uplift(star).collect()
    }
    for key, true_uplift in {(1, 1): 0.2, (1, 2): 0, (2, 1): 0, (2, 2): 0}.items():
        assert estimates[key].basis == "department"
        assert (
            abs(estimates[key].uplift - true_uplift)
            < 4 * estimates[key].std_error
            < 0.02
        )
    assert estimates[1, 1].extra_sales == pytest.approx(
        estimates[1, 1].active_sales / 6, rel=0.05
    )
    assert (estimates[3, 1].basis, estimates[1, 3].basis, estimates[1, 3].uplift) == (
        "chain",
        None,
        None,
    )
    # Uplift varies by about 0.2 between departments, which limits precision for one without peers.
    assert estimates[3, 1].own_weight == 0 and estimates[3, 1].std_error > 0.1
    assert estimates[1, 1].own_weight > 0.99
