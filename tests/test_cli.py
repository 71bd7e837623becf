"""End-to-end CLI tests using two nightly runs for a small retail chain."""

from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tests.feeds import (
    make_arrow_table,
    week_end_date,
    load_timestamp,
    make_sales_row,
    write_tables,
)
from tillhouse.cli import main
from tillhouse.tables import (
    BUILD_RUNS,
    CORRECTIONS,
    DASHBOARD_REQUESTS,
    FEATURES_RAW,
    SALES_RAW,
    STORES_RAW,
)

LANDING_FILES_BY_DATE = {
    "2030-01-01": {
        "stores/list.csv": "1,A,1000",
        "sales/week1.csv": "1,1,2012-07-06,100.40,FALSE\n1,2,2012-07-06,50,FALSE\nNA,1,,1,FALSE",
    },
    "2030-01-02": {
        "sales/week2.csv": "1,1,2012-07-06,120,FALSE\n2,1,2012-07-13,7,TRUE"
    },
}


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("chain")
    for run_ts, files in LANDING_FILES_BY_DATE.items():
        for name, lines in files.items():
            path = root / "landing" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(f"header\n{lines}\n")
        main(
            ["nightly", f"{root}/warehouse", f"{root}/landing", "--run-ts", run_ts],
            spark,
        )
    return root


@pytest.fixture
def ask(spark, chain, tmp_path):
    """Provide a helper that runs a CLI command on the warehouse and returns one sorted column."""

    def run_command(
        column_name: str, command: str, *args: str, root: Path = chain
    ) -> list:
        output_path = tmp_path / uuid4().hex
        main([command, f"{root}/warehouse", *args, "--output", str(output_path)], spark)
        return sorted(pq.read_table(output_path)[column_name].to_pylist())

    return run_command


def test_report_supports_filters_and_as_of_timestamp(ask):
    assert ask("total_sales", "report", "kpis") == [177]
    assert ask(
        "total_sales", "report", "kpis", "--department", "1", "--holiday", "false"
    ) == [120]
    assert ask("total_sales", "report", "kpis", "--as-of", "2030-01-01T12:00") == [150]


def test_forecast_runs_after_adopt_and_build(spark, ask, tmp_path):
    sales = [make_sales_row(2, 1, week_end_date(week), 100) for week in range(3)]
    folder = write_tables(
        tmp_path, [(SALES_RAW, sales), (FEATURES_RAW, []), (STORES_RAW, [])]
    )
    for _ in range(2):
        main(["adopt", f"{tmp_path}/warehouse", folder], spark)
    assert ask("raw_rows", "check", "reconciliation", root=tmp_path) == [3]
    assert ask("failed_tests", "build", root=tmp_path) == [0] * 6
    assert ask("predicted_sales", "forecast", str(week_end_date(1)), root=tmp_path) == [
        100
    ]


def test_sql_reads_tables_published_by_nightly_run(ask):
    assert ask(
        "value", "sql", "SELECT * FROM dashboard_panels WHERE panel = 'store'"
    ) == [7, 170]
    assert ask("total_sales", "sql", "SELECT * FROM monthly_summary") == [7, 170]
    facts_sql = "SELECT * FROM fact_table JOIN store_dim USING (store_id, dept_id)"
    assert ask("store_type", "sql", f"{facts_sql} WHERE NOT is_current") == ["A"]


def test_version_commands_report_history_and_changes(ask):
    assert ask("weekly_sales", "history", "1", "1") == ["$100.00", "$120.00"]
    assert ask("historical_fact_text", "counts") == ["1"]
    assert ask("sales_delta", "versions", "restatements") == [20]
    assert ask("change_type", "preview") == []


def test_invalid_rows_are_reported_and_fail_strict_build(ask):
    assert ask("bad_key_rows", "check", "reconciliation") == [0, 1]
    assert ask("bad_columns", "quarantine") == ["store_id,store_date"]
    with pytest.raises(
        SystemExit, match=r"nothing was published: null_sales_key \(1\)"
    ):
        ask("model", "build", "--strict")


def test_build_rerun_returns_report_without_committing(ask, chain):
    commits = sorted((chain / "warehouse" / "_commits").iterdir())
    assert ask("row_count", "build", "--run-ts", "2030-01-02") == [0, 1, 3, 3, 4, 4]
    assert sorted((chain / "warehouse" / "_commits").iterdir()) == commits


def test_unmatched_corrections_are_reported(ask, tmp_path):
    corrections = [(1, "1", "1", "2012-07-06", "5"), (2, "9", "1", "2012-07-06", "5")]
    write_tables(tmp_path, [(CORRECTIONS, corrections)])
    assert ask(
        "correction_id", "correct", f"{tmp_path}/{CORRECTIONS.name}.parquet"
    ) == [2]
    assert ask("weekly_sales", "sql", "SELECT * FROM corrected_sales") == [7, 50, 125]


def test_backfill_and_stream_populate_new_warehouse(spark, ask, tmp_path, odd_folder):
    runs_path = f"{write_tables(tmp_path, [(BUILD_RUNS, [(1, load_timestamp(0))])])}/{BUILD_RUNS.name}.parquet"
    main(["backfill", f"{tmp_path}/warehouse", runs_path, "--input", odd_folder], spark)
    assert ask("historical_rows", "versions", "status", root=tmp_path) == [0]
    sales_table = make_arrow_table(
        SALES_RAW, [make_sales_row(2, 1, week_end_date(0), 5)]
    )
    pq.write_to_dataset(sales_table, tmp_path / f"{SALES_RAW.name}.parquet")
    main(["stream", f"{tmp_path}/warehouse", "latest_sales", str(tmp_path)], spark)
    assert ask("weekly_sales", "sql", "SELECT * FROM latest_sales", root=tmp_path) == [
        5
    ]


def test_invalid_warehouse_path_raises(ask, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        ask("total_sales", "report", "kpis", root=tmp_path)
    with pytest.raises(LookupError, match="no raw tables"):
        ask("model", "build", root=tmp_path)


def test_selections_returns_panels_per_dashboard_request(ask, tmp_path):
    write_tables(tmp_path, [(DASHBOARD_REQUESTS, [(5, "2", "All", "True", "All")])])
    assert set(
        ask("value", "selections", f"{tmp_path}/dashboard_requests.parquet")
    ) == {1, 7}


def test_follow_ingests_external_raw_tables_by_load_time(ask, tmp_path):
    sales = [
        make_sales_row(2, day, week_end_date(0), 5, loaded=load_timestamp(day))
        for day in (0, 1)
    ]
    raw_path = write_tables(
        tmp_path / "raw", [(SALES_RAW, sales), (FEATURES_RAW, []), (STORES_RAW, [])]
    )
    for day in (0, 1):
        counts = ask(
            "row_count",
            "follow",
            raw_path,
            "--run-ts",
            str(load_timestamp(day)),
            root=tmp_path,
        )
        assert max(counts) == day + 1


def test_compaction_supersedes_folders_without_changing_reports(
    spark, chain, capsys, ask
):
    main(["compact", f"{chain}/warehouse"], spark)
    main(["superseded", f"{chain}/warehouse", "--keep", "1"], spark)
    assert f"{chain}/warehouse/fact_table/" in capsys.readouterr().out
    assert ask("total_sales", "report", "kpis") == [177]


@pytest.mark.parametrize("command", ["report", "check", "versions", "stream"])
def test_help_does_not_require_spark_session(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "one of those below" in capsys.readouterr().out
