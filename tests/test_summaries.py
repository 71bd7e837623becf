"""Tests that compare sketch estimates and samples with exact results."""

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.feeds import make_edge_case_rows, make_raw_tables
from tillhouse.analytics import queries, summaries
from tillhouse.reports.sql import REPORT_DATASET
from tillhouse.reports.star import ROW_KEY, RawStar
from tillhouse.tables import STORE_DEPT_KEY, SALES_RAW


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, data_sets, odd_folder) -> str:
    return odd_folder if request.param == "odd" else str(data_sets / "sf0.01")


@pytest.fixture(scope="module")
def facts(folder) -> pd.DataFrame:
    return run_sql(REPORT_DATASET, folder).to_pandas()


def test_distinct_counts_are_within_five_percent(spark, folder, facts):
    facts_by_period = {("all", "all"): facts}
    facts_by_period |= {
        ("year", str(year)): period_df for year, period_df in facts.groupby("year")
    }
    facts_by_period |= {
        ("month", month): period_df for month, period_df in facts.groupby("year_month")
    }
    estimates = queries.approx_distinct_counts(spark, folder).collect()
    assert sorted(row[:2] for row in estimates) == sorted(facts_by_period)
    for row in estimates:
        period_df = facts_by_period[row[:2]]
        exact_counts = (
            period_df.store_id.nunique(),
            period_df.dept_id.nunique(),
            period_df.groupby([*STORE_DEPT_KEY]).ngroups,
        )
        assert row.fact_rows == len(period_df)
        assert (row.stores, row.departments, row.pairs) == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, folder, facts):
    sales_groups = (
        facts.dropna(subset="weekly_sales").groupby(["year", "store_type"]).weekly_sales
    )
    estimates = queries.approx_sales_quantiles(spark, folder).collect()
    assert len(estimates) == len(summaries.PERCENTILES) * sales_groups.ngroups
    for year, store_type, percentile, count, value in estimates:
        amounts = sales_groups.get_group((year, store_type))
        assert count == len(amounts) and value in amounts.values
        assert (amounts < value).mean() <= (percentile + 0.5) / 100
        assert (amounts <= value).mean() >= (percentile - 0.5) / 100


def test_sample_is_subset_of_facts_and_preserves_stratum_distributions(
    spark, folder, facts
):
    sample_df = queries.scatter_sample(spark, folder).toArrow().to_pandas()
    assert not sample_df.duplicated([*ROW_KEY]).any()
    assert len(sample_df.merge(facts, on=[*sample_df.columns.drop("weight")])) == len(
        sample_df
    )
    sample_strata, population_strata = (
        df.fillna({"store_type": "?"}).groupby(["year", "store_type"])
        for df in (sample_df, facts.dropna(subset="weekly_sales"))
    )
    for stratum, stratum_df in population_strata:
        stratum_sample_df = sample_strata.get_group(stratum)
        assert len(stratum_sample_df) == min(len(stratum_df), 1000)
        assert stratum_sample_df.weight.sum() == pytest.approx(len(stratum_df))
        for column in ("weekly_sales", "store_date"):
            values = np.unique(stratum_df[column])
            sample_cdf, population_cdf = (
                np.sort(df[column]).searchsorted(values, "right") / len(df)
                for df in (stratum_sample_df, stratum_df)
            )
            assert np.abs(sample_cdf - population_cdf).max() <= 0.08


def test_sample_is_independent_of_row_order(spark):
    rows = make_edge_case_rows(SALES_RAW)
    stars = (
        RawStar(make_raw_tables(spark, ordered_rows))
        for ordered_rows in (rows, rows[::-1])
    )
    assert_same_rows(*(summaries.stratified_sample(star, size=3) for star in stars))
