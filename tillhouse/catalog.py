"""Registry of the warehouse's tables, reports, data quality checks and streaming jobs."""

from tillhouse.analytics import rankings, summaries, trends
from tillhouse.learning.regression import factor_regression
from tillhouse.learning.seasons import season_clusters
from tillhouse.learning.size_trend import robust_trendlines
from tillhouse.learning.store_types import predict_types
from tillhouse.learning.uplift import markdown_uplift
from tillhouse.learning.week_index import week_index
from tillhouse.plans.build import BUILD_REPORT
from tillhouse.plans.corrections import CORRECTED_SALES, UNAPPLIED_CORRECTIONS
from tillhouse.plans.ingest import LOAD_HISTORY, REJECTED_LINES
from tillhouse.plans.summary import MONTHLY_SUMMARY
from tillhouse.quality import deliveries, feeds, raw_values, series
from tillhouse.quality.column_tests import TEST_RESULTS
from tillhouse.quality.gate import BUILD_VERDICT, build_verdict
from tillhouse.quality.versions import version_audit
from tillhouse.reports import dashboard, dataset, factors, kpis, sales, versions
from tillhouse.sources.warehouse import Snapshot
from tillhouse.streaming.alerts import RESTATEMENT_ALERTS, RESTATEMENT_ALERTS_JOB
from tillhouse.streaming.gold import DATE_DIM_JOB, FACT_VERSIONS_JOB, STORE_DIM_JOB
from tillhouse.streaming.monitor import DAILY_LOADS, LOAD_MONITOR_JOB
from tillhouse.streaming.sales import (
    LATEST_SALES,
    LATEST_SALES_JOB,
    WEEKLY_TOTALS,
    WEEKLY_TOTALS_JOB,
)
from tillhouse.tables import FACT_QUARANTINE, FEEDS, LAYERS

TABLES = (
    *FEEDS.values(),
    LOAD_HISTORY,
    REJECTED_LINES,
    *map(raw_values.quarantine_of, FEEDS.values()),
    *LAYERS["silver"],
    CORRECTED_SALES,
    UNAPPLIED_CORRECTIONS,
    *LAYERS["gold"],
    FACT_QUARANTINE,
    BUILD_VERDICT,
    BUILD_REPORT,
    TEST_RESULTS,
    MONTHLY_SUMMARY,
    summaries.MONTHLY_SKETCHES,
    kpis.KPI_CUBE,
    dashboard.DASHBOARD_PANELS,
    dashboard.SELECTION_PANELS,
    versions.VALIDATION_LOG,
    LATEST_SALES,
    WEEKLY_TOTALS,
    DAILY_LOADS,
    RESTATEMENT_ALERTS,
)

# Each report takes a ``StarSchema``.
REPORTS = {
    "dataset": dataset.dataset,
    "filter_options": dataset.filter_options,
    "panels": dashboard.panels,
    "kpis": kpis.overview,
    "kpi_cube": kpis.filter_cube,
    "trend": sales.trend_by_holiday,
    "by_holiday": sales.by_holiday,
    "by_period": sales.by_period,
    "by_store": sales.by_store,
    "by_department": sales.by_department,
    "by_store_type": sales.by_store_type,
    "by_type_and_month": sales.by_type_and_month,
    "by_size_and_type": sales.by_size_and_type,
    "scatter_points": factors.scatter_points,
    "scatter_bins": factors.binned_sales,
    "scatter_sample": summaries.stratified_sample,
    "trendlines": factors.trendlines,
    "fuel_prices": factors.fuel_price_by_year_and_type,
    "markdown_impact": factors.markdown_impact,
    "missing_weeks": series.missing_weeks,
    "outlier_weeks": series.outlier_weeks,
    "rolling_sales": trends.rolling_sales,
    "same_store_growth": trends.same_store_growth,
    "holiday_lift": trends.holiday_lift,
    "top_departments": rankings.top_departments,
    "concentration": rankings.concentration,
    "space_productivity": rankings.space_productivity,
    "sales_quantiles": summaries.sales_quantiles,
    "season_clusters": season_clusters,
    "week_index": week_index,
    "size_trendlines": robust_trendlines,
    "factor_regression": factor_regression,
    "predicted_types": predict_types,
    "markdown_uplift": markdown_uplift,
}

# Each report takes the full fact table, including closed versions.
VERSION_REPORTS = {
    "status": versions.fact_status,
    "restatements": versions.restatement_log,
    "audit": version_audit,
}

# Each check takes a ``RawTables``.
CHECKS = {
    "build_gate": build_verdict,
    "column_profile": raw_values.column_profile,
    "duplicate_factors": feeds.duplicate_factor_keys,
    "holiday_conflicts": feeds.holiday_flag_conflicts,
    "unmatched_stores": feeds.unmatched_stores,
    "reconciliation": deliveries.reconcile_files,
    "lateness": deliveries.lateness,
    "rounding_loss": deliveries.rounding_loss,
    "store_changes": feeds.store_changes,
}

STREAM_JOBS = {
    job.name: job
    for job in (
        LATEST_SALES_JOB,
        WEEKLY_TOTALS_JOB,
        DATE_DIM_JOB,
        STORE_DIM_JOB,
        FACT_VERSIONS_JOB,
        LOAD_MONITOR_JOB,
        RESTATEMENT_ALERTS_JOB,
    )
}


def create_views(snapshot: Snapshot) -> list[str]:
    """Register the snapshot's tables as temporary views and return their names."""
    existing_tables = list(filter(snapshot.has, TABLES))
    for table in existing_tables:
        snapshot.read(table).createOrReplaceTempView(table.name)
    return [table.name for table in existing_tables]
