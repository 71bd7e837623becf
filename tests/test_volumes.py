"""Tests for job shuffle volume, storage size and input split size, alongside correctness."""

from collections.abc import Callable
from uuid import uuid4

import pytest

from tests.compare import assert_same_rows, sorted_rows
from tests.feeds import (
    feature,
    week_end_date,
    load_timestamp,
    make_raw_tables,
    make_sales_row,
)
from tillhouse.learning import queries as learning
from tillhouse.models import fact, staging
from tillhouse.operators import ranking, sieve
from tillhouse.plans import merge, summary
from tillhouse.quality.queries import sales_rounding_loss
from tillhouse.session import small_tasks
from tillhouse.sources.facts import read_closed_versions, read_current_versions
from tillhouse.sources.raw import RawTables
from tillhouse.sources.scratch import Scratch
from tillhouse.streaming import alerts
from tillhouse.tables import FACT, FACT_QUARANTINE, STG_SALES, Table

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ROW_COUNT = 2_000
SALES = [
    make_sales_row(7, i % 50, week_end_date(i // 50), 10) for i in range(ROW_COUNT)
]
RESTATED_SALE = make_sales_row(7, 3, week_end_date(0), 17, loaded=load_timestamp(2))
ITEMS = Table(
    "items", {"id": "bigint", "name": "string"}, ("id",), "coalesce(id % 2, 0)"
)


@pytest.fixture(autouse=True)
def nothing_is_small(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sieve, "MAX_BROADCAST_KEYS", 10)


def count_shuffled_rows(spark, job: Callable[[], object]) -> int:
    """Run the job and return the total number of shuffle records written across its stages."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for info in job_infos for stage_id in info.stageIds}
    assert stage_ids
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def items(spark, name: str, row_count: int):
    return spark.range(row_count).selectExpr("nullif(id, 0) AS id", f"'{name}' AS name")


def upsert_updated_items(spark, warehouse) -> None:
    with warehouse.transaction() as tx:
        tx.upsert(ITEMS, items(spark, "new", 40))


def test_upsert_above_broadcast_limit_avoids_full_table_shuffle(spark, warehouse):
    warehouse.publish(ITEMS, items(spark, "old", ROW_COUNT))
    assert (
        count_shuffled_rows(spark, lambda: upsert_updated_items(spark, warehouse))
        < ROW_COUNT / 4
    )
    assert count_shuffled_rows(spark, warehouse.read(ITEMS).collect) < ROW_COUNT / 4
    expected = [
        (item_id, "new" if item_id < 40 else "old") for item_id in range(1, ROW_COUNT)
    ]
    assert sorted_rows(warehouse.read(ITEMS)) == [*expected, (None, "new")]


def test_incremental_merge_shuffles_only_affected_weeks(spark, warehouse):
    sales = [
        *SALES,
        make_sales_row(7, "NA", week_end_date(1), 1),
        make_sales_row(7, "NA", week_end_date(2), 2),
    ]
    merge.merge_fact(warehouse, make_raw_tables(spark, sales), load_timestamp(1))
    raw = make_raw_tables(
        spark,
        [
            *sales,
            RESTATED_SALE,
            make_sales_row(7, "NA", week_end_date(2), 3, loaded=load_timestamp(2)),
        ],
    )
    assert (
        count_shuffled_rows(
            spark, lambda: merge.merge_fact(warehouse, raw, load_timestamp(2))
        )
        < ROW_COUNT / 4
    )
    assert sorted_rows(
        read_closed_versions(warehouse.snapshot()), "dept_id", "date_id"
    ) == [(3, 20100101)]
    assert sorted_rows(warehouse.read(FACT_QUARANTINE), "weekly_sales") == [(1,), (3,)]


@pytest.mark.parametrize(
    "sales",
    [
        [make_sales_row(7, 0, week_end_date(0), 11)],
        [SALES[0], make_sales_row(7, 0, week_end_date(0), 11, loaded=None)],
        [SALES[0], make_sales_row(7, 0, week_end_date(0), 11, file="b.csv")],
    ],
    ids=["edited", "hand-typed", "backdated"],
)
def test_merge_detects_changes_to_earlier_loads(spark, warehouse, sales):
    merge.merge_fact(warehouse, make_raw_tables(spark, SALES[:1]), load_timestamp(1))
    merge.merge_fact(warehouse, make_raw_tables(spark, sales), load_timestamp(2))
    assert sorted_rows(read_current_versions(warehouse.snapshot()), "weekly_sales") == [
        (11,)
    ]


def test_factor_updates_apply_to_existing_facts_without_restaging_sales(
    spark, warehouse
):
    sales = [
        make_sales_row(7, dept_id, week_end_date(0), 10) for dept_id in range(ROW_COUNT)
    ]
    features = [
        feature(7, week_end_date(0), loaded=load_timestamp(day), cpi=day // 3)
        for day in (1, 2, 3)
    ]
    raw = make_raw_tables(spark, sales, features)
    merge.replay_runs(warehouse, raw, [load_timestamp(1)])
    assert (
        count_shuffled_rows(
            spark, lambda: merge.replay_runs(warehouse, raw, [load_timestamp(2)])
        )
        < 2.5 * ROW_COUNT
    )
    merge.replay_runs(warehouse, raw, [load_timestamp(3)])
    current_df = read_current_versions(warehouse.snapshot())
    assert sorted_rows(current_df, "weekly_sales", "cpi") == [(10, "1")] * ROW_COUNT


def test_factor_updates_skip_keys_with_purged_sales(spark, warehouse):
    merge.merge_fact(warehouse, make_raw_tables(spark, SALES[:2]), load_timestamp(1))
    raw_after_purge = make_raw_tables(
        spark,
        SALES[:1],
        [feature(7, week_end_date(0), loaded=load_timestamp(3), cpi=1)],
    )
    merge.replay_runs(
        warehouse, raw_after_purge, [load_timestamp(2), load_timestamp(3)]
    )
    current_df = read_current_versions(warehouse.snapshot())
    assert sorted_rows(current_df, "dept_id", "cpi") == [(0, "1"), (1, None)]


def test_new_version_hashes_are_computed_after_final_shuffle(
    spark, warehouse, monkeypatch
):
    hashes, original_laid_out = [], Table.laid_out

    def record_hashes(table, df):
        if table.name == FACT.name:
            hashes.extend(
                sorted_rows(df.filter("is_current"), "fact_row_id", "record_hash")
            )
        return original_laid_out(table, df)

    merge.merge_fact(warehouse, make_raw_tables(spark, SALES[:5]), load_timestamp(1))
    monkeypatch.setattr(Table, "laid_out", record_hashes)
    merge.merge_fact(
        warehouse,
        make_raw_tables(spark, [*SALES[:5], RESTATED_SALE]),
        load_timestamp(2),
    )
    assert hashes == [(None, None)]
    lengths_df = warehouse.read(FACT).selectExpr(
        "length(concat(fact_row_id, record_hash)) AS both"
    )
    assert sorted_rows(lengths_df) == [(64,)] * 6


def test_initial_load_shuffles_sales_once_after_staging(spark, warehouse):
    raw = make_raw_tables(
        spark,
        SALES,
        [feature(store, week_end_date(1), cpi=store) for store in (6, 7, None)],
    )
    assert (
        count_shuffled_rows(
            spark, lambda: merge.merge_fact(warehouse, raw, load_timestamp(1))
        )
        < 2.5 * ROW_COUNT
    )
    with_cpi_df = warehouse.read(FACT).filter("cpi IS NOT NULL")
    assert sorted_rows(with_cpi_df, "date_id", "cpi") == [(20100108, "7")] * 50


def test_stored_fact_row_is_smaller_than_its_hex_encoded_hashes(
    spark, warehouse, tmp_path
):
    sales = [
        make_sales_row(7, dept_id, week_end_date(0), 10) for dept_id in range(ROW_COUNT)
    ]
    merge.merge_fact(warehouse, make_raw_tables(spark, sales), load_timestamp(1))
    files = tmp_path.glob(f"*/{FACT.name}/**/*.parquet")
    assert 32 * ROW_COUNT < sum(file.stat().st_size for file in files) < 55 * ROW_COUNT


@pytest.fixture
def split_sizes(spark, monkeypatch) -> set[str]:
    """Record the input split size in effect at each ``Scratch.store`` call during a test."""
    sizes, original_store = set(), Scratch.store

    def record_split_size(scratch, df):
        sizes.add(spark.conf.get(MAX_PARTITION_BYTES_KEY))
        return original_store(scratch, df)

    spark.conf.unset(MAX_PARTITION_BYTES_KEY)
    monkeypatch.setattr(Scratch, "store", record_split_size)
    return sizes


def test_rounding_loss_uses_small_input_splits(spark, odd_folder, split_sizes):
    sales_rounding_loss(spark, odd_folder)
    assert split_sizes == {"16m"}


def test_small_tasks_resets_on_outermost_exit_and_respects_explicit_split_size(spark):
    session = spark.newSession()
    with small_tasks(session):
        with small_tasks(session):
            pass
        assert session.conf.get(MAX_PARTITION_BYTES_KEY) == "16m"
    assert session.conf.get(MAX_PARTITION_BYTES_KEY, None) is None
    session.conf.set(MAX_PARTITION_BYTES_KEY, "1m")
    with small_tasks(session):
        assert session.conf.get(MAX_PARTITION_BYTES_KEY) == "1m"
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == "1m"


def test_week_index_fitting_uses_small_input_splits(spark, odd_folder, split_sizes):
    learning.like_for_like_week_index(spark, odd_folder)
    assert split_sizes == {"16m"}


@pytest.mark.parametrize(("copies", "shuffles"), [(1, 1), (5 * ROW_COUNT, 2)])
def test_sales_are_staged_and_partitioned_in_one_shuffle_unless_skewed(
    spark, warehouse, monkeypatch, copies, shuffles
):
    monkeypatch.setattr(ranking, "HOT_KEY_ROWS", ROW_COUNT)
    raw_df = make_raw_tables(
        spark, [*SALES, make_sales_row("NA", 1, "NA", 5), *[RESTATED_SALE] * copies]
    ).sales
    staged_df = staging.stage_sales(raw_df, laid_out=True)
    shuffled_row_count = count_shuffled_rows(
        spark, lambda: warehouse.publish(STG_SALES, staged_df)
    )
    assert round(shuffled_row_count / ROW_COUNT) == shuffles
    assert_same_rows(warehouse.read(STG_SALES), staging.stage_sales(raw_df))


def test_merge_retains_purged_weeks_without_shuffling_them(spark, warehouse):
    merge.merge_fact(warehouse, make_raw_tables(spark, SALES), load_timestamp(1))
    raw = make_raw_tables(spark, [RESTATED_SALE])
    assert (
        count_shuffled_rows(
            spark, lambda: merge.merge_fact(warehouse, raw, load_timestamp(2))
        )
        < ROW_COUNT / 4
    )
    assert warehouse.read(FACT).count() == ROW_COUNT + 1


def test_incremental_merge_preview_matches_full_preview(spark, warehouse):
    raw = make_raw_tables(
        spark,
        [*SALES, RESTATED_SALE],
        [feature(7, week_end_date(3), loaded=load_timestamp(2), cpi=1)],
    )
    merge.replay_runs(warehouse, raw, [load_timestamp(1)])
    current_df = read_current_versions(warehouse.snapshot())
    changes_df = merge.preview_merge(
        current_df, raw, load_timestamp(2), since=load_timestamp(1)
    )
    assert count_shuffled_rows(spark, changes_df.collect) < ROW_COUNT / 4
    assert_same_rows(
        changes_df, merge.preview_merge(current_df, raw, load_timestamp(2))
    )


def test_forecast_training_uses_small_input_splits(spark, odd_folder, split_sizes):
    learning.weekly_sales_forecast(spark, odd_folder)
    assert split_sizes == {"16m"}


def test_merge_shuffles_each_source_and_target_row_once(spark, warehouse):
    reloaded_sales = [(*row[:-1], load_timestamp(2)) for row in SALES]
    raw = make_raw_tables(
        spark, SALES + reloaded_sales, [feature(7, week_end_date(1), cpi=1)]
    )
    assert (
        count_shuffled_rows(
            spark, lambda: merge.replay_runs(warehouse, raw, [load_timestamp(1)])
        )
        < 1.5 * ROW_COUNT
    )
    assert (
        count_shuffled_rows(
            spark, lambda: merge.replay_runs(warehouse, raw, [load_timestamp(2)])
        )
        < 2.5 * ROW_COUNT
    )
    assert warehouse.read(FACT).count() == ROW_COUNT


@pytest.mark.parametrize("hot_key_rows", [2, ranking.HOT_KEY_ROWS])
def test_merge_deduplicates_identically_with_and_without_skew_handling(
    spark, warehouse, odd_folder, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(ranking, "HOT_KEY_ROWS", hot_key_rows)
    raw = RawTables.in_folder(spark, odd_folder)
    compare_columns = (*FACT.key, "record_hash")
    for run_ts in (load_timestamp(-365), load_timestamp(400)):
        merge.replay_runs(warehouse, raw, [run_ts])
        expected_df = fact.open_versions(
            fact.build_source_rows(*merge.get_fact_inputs(raw.as_of(run_ts))), run_ts
        )
        current_df = read_current_versions(warehouse.snapshot())
        assert sorted_rows(current_df, *compare_columns) == sorted_rows(
            expected_df, *compare_columns
        )


def test_filtered_read_shuffles_only_potentially_replaced_rows(spark, warehouse):
    warehouse.publish(ITEMS, items(spark, "old", ROW_COUNT))
    upsert_updated_items(spark, warehouse)
    filtered_df = warehouse.snapshot().read(
        ITEMS, sift=lambda df: df.filter("id >= 30")
    )
    assert count_shuffled_rows(spark, filtered_df.collect) < ROW_COUNT / 4
    assert sorted_rows(filtered_df) == [
        (n, "new" if n < 40 else "old") for n in range(30, ROW_COUNT)
    ]


def test_merge_skips_target_lookup_for_known_inserts(spark, warehouse):
    new_sales = [
        make_sales_row(8, dept_id, week_end_date(1), 1, loaded=load_timestamp(2))
        for dept_id in range(ROW_COUNT // 4)
    ]
    new_sales = [
        (*row[:2], str(week_end_date(week)), *row[3:])
        for row in new_sales
        for week in range(4)
    ]
    raw = make_raw_tables(spark, [*SALES[:50], RESTATED_SALE, *new_sales])
    merge.replay_runs(warehouse, raw, [load_timestamp(1)])
    summary.refresh_monthly_summary(warehouse)
    assert (
        count_shuffled_rows(
            spark, lambda: merge.replay_runs(warehouse, raw, [load_timestamp(2)])
        )
        < 3 * ROW_COUNT
    )
    summary.refresh_monthly_summary(warehouse)
    totals = sorted_rows(
        warehouse.read(summary.MONTHLY_SUMMARY), "store_id", "total_sales"
    )
    assert totals == [(7, 507), (8, ROW_COUNT)]


def test_alerts_deduplicate_and_compare_loads_in_one_shuffle(spark, warehouse):
    with warehouse.transaction() as tx:
        batch = make_raw_tables(spark, [*SALES, RESTATED_SALE])
        assert (
            count_shuffled_rows(spark, lambda: alerts.raise_alerts(tx, batch))
            < 2.5 * ROW_COUNT
        )
        assert sorted_rows(
            tx.read(alerts.RESTATEMENT_ALERTS), "old_sales", "new_sales"
        ) == [(10, 17)]


def test_alerts_deduplicate_hot_keys_before_shuffle(spark, warehouse, monkeypatch):
    monkeypatch.setattr(ranking, "HOT_KEY_ROWS", ROW_COUNT // 4)
    with warehouse.transaction() as tx:
        batch = make_raw_tables(spark, [*SALES[:5], *[RESTATED_SALE] * ROW_COUNT])
        assert (
            count_shuffled_rows(spark, lambda: alerts.raise_alerts(tx, batch))
            < ROW_COUNT / 4
        )
        assert sorted_rows(
            tx.read(alerts.RESTATEMENT_ALERTS), "old_sales", "new_sales"
        ) == [(10, 17)]
