"""DuckDB reference SQL for the batch jobs. The tests compare ``queries`` against its results."""

from tillhouse.models.sql import (
    BACKFILLED_FACT,
    EARLIER_RUN_TS,
    FACT_AFTER_PURGE,
    FACT_KEY,
    HAS_KEY,
    MERGED_FACT,
    RUN_TS,
    rows_for_each_run,
    day,
    fact_versions,
    loaded_as_of,
    staged_sales,
    staged_stores,
    statement,
    store_rows,
    total,
    whole,
)
from tillhouse.quality.sql import COLUMN_TESTS

_AUDIT_COLUMNS = f"{RUN_TS} AS insert_date, {RUN_TS} AS update_date"
_EARLIER_DIMENSION_RUN_TS = "TIMESTAMP '2011-01-01'"
_REFRESH_RUNS = (
    f"(SELECT unnest([{EARLIER_RUN_TS}, TIMESTAMP '2012-07-01', {RUN_TS}]) AS run_ts)"
)
_REFRESHED_FACT = fact_versions(
    *(rows_for_each_run(table, _REFRESH_RUNS) for table in ("sales", "features"))
)
_CHANGE_SET_COLUMNS = f"""
    fact_row_id, {FACT_KEY}, weekly_sales,
    vrsn_start_date, vrsn_end_date, is_current, record_hash"""
_TYPED_CORRECTIONS = f"""(
    SELECT c AS written, {whole("c.store_id")} AS store_id, {whole("c.dept_id")} AS dept_id,
        {day("store_date")} AS sales_date, {whole("c.delta")} AS delta
    FROM (SELECT DISTINCT * FROM sales_corrections) c)"""


def _monthly_summary(sales_relation: str) -> str:
    return f"""(
        SELECT store_id, strftime(sales_date, '%Y-%m') AS year_month, count(*) AS fact_rows,
            count(weekly_sales) AS valued_rows, {total()} AS total_sales
        FROM {sales_relation} WHERE {HAS_KEY} GROUP BY ALL)"""


STAGE_DEPARTMENT_SALES = statement("FROM staged")

STAGE_FEATURES = statement("SELECT * EXCLUDE (source_file_name, load_ts) FROM features")

STAGE_STORES = statement(f"FROM {staged_stores('listings')}")

BUILD_DATE_DIM = statement(f"""
    SELECT strftime(sales_date, '%Y%m%d')::BIGINT AS date_id, sales_date AS store_date, is_holiday,
        {_AUDIT_COLUMNS}
    FROM staged GROUP BY sales_date, is_holiday""")

BUILD_STORE_DIM = statement(f"SELECT *, {_AUDIT_COLUMNS} FROM store_dim")

STORE_DIM_UPSERT = statement(f"""
    WITH earlier AS {
        store_rows(*(loaded_as_of(table, _EARLIER_DIMENSION_RUN_TS) for table in ("sales", "listings")))
    }
    SELECT d.*, IF(e.store_id IS NULL, {RUN_TS}, {_EARLIER_DIMENSION_RUN_TS}) AS insert_date,
        IF(e IS DISTINCT FROM d, {RUN_TS}, {_EARLIER_DIMENSION_RUN_TS}) AS update_date
    FROM store_dim d LEFT JOIN earlier e USING (store_id, dept_id)
    WHERE d.store_id IS NOT NULL AND d.dept_id IS NOT NULL""")

FACT_INITIAL_LOAD = statement(
    fact_versions(
        f"(SELECT *, {RUN_TS} AS run_ts FROM sales)",
        f"(SELECT *, {RUN_TS} AS run_ts FROM features)",
    )
)

FACT_INCREMENTAL_MERGE = statement(MERGED_FACT)

FACT_HISTORY_BACKFILL = statement(BACKFILLED_FACT)

FACT_MERGE_AFTER_RAW_PURGE = statement(
    f"SELECT {_CHANGE_SET_COLUMNS} FROM {FACT_AFTER_PURGE}"
)

FACT_MERGE_RESTART = statement(f"""
    WITH stages(stage, moment) AS (
        VALUES ('first', {EARLIER_RUN_TS}), ('stopped', {EARLIER_RUN_TS}),
            ('resumed', {RUN_TS}), ('repeated', {RUN_TS})),
    seen AS (
        SELECT *, is_current OR vrsn_end_date > moment AS stands
        FROM stages LEFT JOIN {MERGED_FACT} ON vrsn_start_date <= moment)
    SELECT stage, count(*) FILTER (stands) AS current_rows,
        count(*) FILTER (NOT stands) AS historical_rows,
        {total("IF(stands, weekly_sales, 0)")} AS current_sales,
        max(vrsn_start_date) AS last_update
    FROM seen GROUP BY stage""")

FACT_CHANGE_SET = statement(f"""
    SELECT CASE WHEN NOT is_current THEN 'expired'
                WHEN count(*) OVER (PARTITION BY {FACT_KEY}) > 1 THEN 'changed'
                ELSE 'new' END AS change_type, {_CHANGE_SET_COLUMNS}
    FROM {MERGED_FACT} WHERE update_ts = {RUN_TS}""")

MONTHLY_SUMMARY_UPKEEP = statement(f"""
    SELECT later.*, IF(earlier IS DISTINCT FROM later, {RUN_TS}, {EARLIER_RUN_TS}) AS update_ts
    FROM {_monthly_summary("staged")} later
    LEFT JOIN {_monthly_summary(staged_sales(loaded_as_of("sales", EARLIER_RUN_TS)))} earlier
        USING (store_id, year_month)""")

APPLY_SALES_CORRECTIONS = statement(f"""
    SELECT store_id, dept_id, sales_date, s.weekly_sales AS staged_sales,
        count(delta) AS corrections, {total("delta")} AS delta_total,
        s.weekly_sales + {total("delta")} AS weekly_sales
    FROM staged s LEFT JOIN {_TYPED_CORRECTIONS} USING (store_id, dept_id, sales_date)
    WHERE {HAS_KEY} GROUP BY 1, 2, 3, 4""")

UNAPPLIED_CORRECTIONS = statement(f"""
    SELECT written.*, IF({HAS_KEY} AND delta IS NOT NULL, 'no sales', 'unreadable') AS reason
    FROM {_TYPED_CORRECTIONS} LEFT JOIN staged USING (store_id, dept_id, sales_date)
    WHERE delta IS NULL OR is_holiday IS NULL""")

WAREHOUSE_BUILD = statement(f"""
    WITH models(model, layer, row_count) AS (
        SELECT 'stg_department_sales', 'silver', count(*) FROM staged
        UNION ALL SELECT 'stg_features', 'silver', count(*) FROM features
        UNION ALL SELECT 'stg_stores', 'silver', count(*) FROM {staged_stores("listings")}
        UNION ALL SELECT 'date_dim', 'gold', count(DISTINCT (sales_date, is_holiday)) FROM staged
        UNION ALL SELECT 'store_dim', 'gold', count(*) FROM store_dim
        UNION ALL SELECT 'fact_table', 'gold', count(*) FROM facts)
    SELECT model, layer, row_count, count(*) FILTER (NOT passed) AS failed_tests
    FROM models LEFT JOIN {COLUMN_TESTS} USING (model) GROUP BY ALL""")

INCREMENTAL_REFRESH = statement(f"""
    WITH seen AS {staged_sales(loaded_as_of("sales", RUN_TS))}
    SELECT model, store_id, dept_id, sales_date, date_id, weekly_sales, is_holiday, store_type,
        store_size, load_ts, update_date, fact_row_id, vrsn_start_date, vrsn_end_date, is_current,
        record_hash
    FROM (
        SELECT 'stg_department_sales' AS model, * FROM seen
        UNION ALL BY NAME SELECT 'stg_features' AS model, * EXCLUDE load_ts
        FROM {loaded_as_of("features", RUN_TS)}
        UNION ALL BY NAME SELECT 'stg_stores' AS model, *
        FROM {staged_stores(loaded_as_of("listings", RUN_TS))}
        UNION ALL BY NAME SELECT DISTINCT 'date_dim' AS model, is_holiday, {_AUDIT_COLUMNS},
            strftime(sales_date, '%Y%m%d')::BIGINT AS date_id
        FROM seen
        UNION ALL BY NAME SELECT 'store_dim' AS model, *, {_AUDIT_COLUMNS}
        FROM {store_rows("seen", loaded_as_of("listings", RUN_TS))}
        UNION ALL BY NAME SELECT 'fact_table' AS model, *
        FROM {_REFRESHED_FACT})""")

STRICT_BUILD_GATE = statement(f"""
    WITH checks(check_name, failures) AS (
        SELECT 'malformed_sales_date', count(store_date) - count({day("store_date")})
        FROM department_sales_raw
        UNION ALL SELECT 'malformed_factor_date', count(store_date) - count({day("store_date")})
        FROM fact_raw
        UNION ALL SELECT 'null_sales_key', count(*) FROM staged WHERE NOT ({HAS_KEY})
        UNION ALL SELECT 'mixed_holiday_date', count(sales_date)
        FROM (SELECT sales_date FROM staged GROUP BY ALL HAVING count(DISTINCT is_holiday) = 2)
        UNION ALL SELECT 'repeated_factor_key', count(*)
        FROM (SELECT store_id, sales_date FROM features GROUP BY ALL HAVING count(*) > 1)
        WHERE store_id IS NOT NULL AND sales_date IS NOT NULL)
    SELECT *, sum(failures) OVER () = 0 AS may_publish FROM checks""")
