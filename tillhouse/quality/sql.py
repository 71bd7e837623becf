"""DuckDB reference SQL for the quality checks. The tests compare ``queries`` against its results."""

from tillhouse.models.sql import (
    BACKFILLED_FACT,
    FACT_KEY,
    FACTORS,
    HAS_KEY,
    LATEST_FIRST_ORDER,
    day,
    format_columns,
    real,
    staged_stores,
    statement,
    total,
    to_utc,
    whole,
)

_EXTERNAL_FACTORS = "fuel_price, temperature, cpi, unemployment"
_FACTOR_AGE_TEMPLATE = "min(IF(f.@ IS NULL, NULL, w.store_date - f.store_date))::INT"


def _read(column: str) -> str:
    if column == "store_type":
        return column
    if column == "is_holiday":
        return f"IF(lower({column}) IN ('true', 'false'), {column}, NULL)"
    return (day if column == "store_date" else real if column in FACTORS else whole)(
        column
    )


def _invalid_rows(table: str, columns: str) -> str:
    invalid_conditions = {
        column: f"{_read(column)} IS NULL" for column in columns.split(", ")
    }
    name_exprs = ", ".join(
        f"IF({is_invalid}, '{column}', NULL)"
        for column, is_invalid in invalid_conditions.items()
    )
    when_clauses = " ".join(
        f"WHEN {is_invalid} THEN {column}"
        for column, is_invalid in invalid_conditions.items()
    )
    return f"""
        SELECT '{table}' AS table_name, concat_ws(',', {name_exprs}) AS bad_columns,
            CASE {when_clauses} END AS first_bad_value, store_id, source_file_name,
            {to_utc("r.load_ts")} AS load_ts
        FROM {table} r WHERE bad_columns != ''"""


def _column_profile(table: str, columns: str) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
            count(*) - count({column}) AS null_count,
            count(*) FILTER (trim({column}, ' ') = '') AS blank_count,
            count(DISTINCT {column}) AS distinct_values, max(length({column})) AS max_length,
            count(*) FILTER (trim({column}, ' ') != '' AND {_read(column)} IS NULL) AS unreadable
        FROM {table}""" for column in columns.split(", "))


COLUMN_TESTS = """(
    WITH dates AS (SELECT DISTINCT sales_date, is_holiday FROM staged),
    pairs AS (SELECT DISTINCT store_id, dept_id FROM staged),
    dated AS (FROM staged WHERE sales_date IS NOT NULL),
    tests(model, column_name, test_name, failures) AS (
        SELECT 'date_dim', 'date_id', 'unique', count(sales_date)
        FROM (SELECT sales_date FROM dates GROUP BY ALL HAVING count(*) > 1)
        UNION ALL SELECT 'date_dim', 'date_id', 'not_null', count(*) - count(sales_date) FROM dates
        UNION ALL
        SELECT 'date_dim', 'store_date', 'not_null', count(*) - count(sales_date) FROM dates
        UNION ALL SELECT 'store_dim', 'store_id', 'not_null', count(*) - count(store_id) FROM pairs
        UNION ALL SELECT 'store_dim', 'dept_id', 'not_null', count(*) - count(dept_id) FROM pairs
        UNION ALL SELECT 'fact_table', 'store_id', 'not_null', count(*) - count(store_id) FROM dated
        UNION ALL SELECT 'fact_table', 'dept_id', 'not_null', count(*) - count(dept_id) FROM dated
        UNION ALL SELECT 'fact_table', 'date_id', 'not_null', 0)
    SELECT *, failures = 0 AS passed FROM tests)"""

GOLD_COLUMN_TESTS = statement(COLUMN_TESTS)

FACT_VERSION_AUDIT = statement(f"""
    SELECT format('{{:04d}}-{{:02d}}', date_id // 10000, date_id // 100 % 100) AS year_month,
        {total("copies")} AS versions, count(*) AS key_count,
        count(*) FILTER (copies > 1) AS restated_keys,
        {format_columns("0::BIGINT AS @", "wrong_flags, broken_spans, needless_versions, wrong_hashes")}
    FROM (SELECT {FACT_KEY}, count(*) AS copies FROM {BACKFILLED_FACT} GROUP BY ALL)
    GROUP BY year_month""")

QUARANTINE_RAW_ROWS = f"""
    {_invalid_rows("department_sales_raw", "store_id, dept_id, store_date, weekly_sales")}
    UNION ALL {_invalid_rows("fact_raw", "store_id, store_date")}
    UNION ALL {_invalid_rows("stores_raw", "store_id, store_size")}"""

RAW_COLUMN_PROFILE = f"""
    {_column_profile("department_sales_raw", "store_id, dept_id, store_date, weekly_sales, is_holiday")}
    UNION ALL {_column_profile("fact_raw", f"store_id, store_date, {FACTORS}, is_holiday")}
    UNION ALL {_column_profile("stores_raw", "store_id, store_type, store_size")}"""

DUPLICATE_FACTOR_KEYS = statement(f"""
    WITH repeated AS (
        SELECT store_id, sales_date, count(*) AS copies, count(DISTINCT [{FACTORS}]) AS variants
        FROM features WHERE store_id IS NOT NULL AND sales_date IS NOT NULL
        GROUP BY ALL HAVING copies > 1)
    SELECT repeated.*, count(dept_id) AS sales_rows, count(dept_id) * (copies - 1) AS surplus_rows
    FROM repeated LEFT JOIN staged USING (store_id, sales_date) GROUP BY 1, 2, 3, 4""")

HOLIDAY_FLAG_CONFLICTS = statement("""
    WITH flags AS (
        SELECT sales_date, is_holiday, true AS is_sale FROM staged
        UNION ALL SELECT sales_date, is_holiday, false FROM features)
    SELECT sales_date,
        count(*) FILTER (is_sale AND is_holiday) AS sales_true,
        count(*) FILTER (is_sale AND NOT is_holiday) AS sales_false,
        count(*) FILTER (NOT is_sale AND is_holiday) AS feature_true,
        count(*) FILTER (NOT is_sale AND NOT is_holiday) AS feature_false,
        sales_true > 0 AND sales_false > 0 AS breaks_date_dim
    FROM flags WHERE sales_date IS NOT NULL
    GROUP BY sales_date HAVING count(DISTINCT is_holiday) = 2""")

UNMATCHED_STORE_KEYS = statement("""
    WITH dates AS (
        SELECT store_id, store_date, 'sales' AS feed FROM facts
        UNION SELECT store_id, sales_date, 'factors' FROM features WHERE sales_date IS NOT NULL
        UNION SELECT store_id, NULL, 'stores' FROM listings)
    SELECT store_id, bool_or(feed = 'stores') AS is_listed,
        count(*) FILTER (feed = 'sales') AS sales_weeks,
        count(*) FILTER (feed = 'factors') AS factor_weeks,
        count(DISTINCT store_date) - factor_weeks AS weeks_without_factors,
        count(DISTINCT store_date) - sales_weeks AS weeks_without_sales
    FROM dates WHERE store_id IS NOT NULL GROUP BY store_id
    HAVING NOT is_listed OR sales_weeks = 0 OR weeks_without_factors > 0""")

LAYER_RECONCILIATION = statement(f"""
    WITH delivered AS (
        SELECT source_file_name, count(*) AS raw_rows, count(DISTINCT load_ts) AS loads,
            count(*) FILTER (NOT ({HAS_KEY})) AS bad_key_rows, {total()} AS raw_sales
        FROM sales GROUP BY ALL),
    kept AS (
        SELECT source_file_name AS file, count(*) AS kept_rows, {total()} AS kept_sales
        FROM staged WHERE {HAS_KEY} GROUP BY ALL)
    SELECT source_file_name, raw_rows, loads, bad_key_rows,
        raw_rows - bad_key_rows - coalesce(kept_rows, 0) AS superseded_rows,
        coalesce(kept_rows, 0) AS fact_rows, raw_sales, coalesce(kept_sales, 0) AS fact_sales
    FROM delivered LEFT JOIN kept ON source_file_name IS NOT DISTINCT FROM file""")

SALES_ROUNDING_LOSS = statement(f"""
    WITH delivered AS (
        SELECT {whole("store_id")} AS store, {whole("dept_id")} AS dept, {day("store_date")} AS day,
            {whole("weekly_sales")} AS dollars, try_cast(weekly_sales AS DECIMAL(38, 18)) AS exact
        FROM department_sales_raw
        QUALIFY row_number() OVER (
            PARTITION BY store, dept, day
            ORDER BY {LATEST_FIRST_ORDER}, dollars DESC NULLS LAST,
                coalesce(upper(is_holiday) = 'TRUE', false) DESC, exact DESC) = 1),
    compared AS (
        SELECT *, 100 * (round(exact, 2) - dollars) AS cents
        FROM facts JOIN delivered ON (store_id, dept_id, store_date) = (store, dept, day))
    SELECT year_month, count(weekly_sales) AS valued_rows,
        count(*) FILTER (cents != 0) AS rounded_rows, {total()} AS total_sales,
        {total("cents")} AS net_cents_lost, {total("abs(cents)")} AS gross_cents_moved
    FROM compared GROUP BY year_month""")

STORE_ATTRIBUTE_CHANGES = statement(
    f"""
    WITH known AS (
        FROM (SELECT DISTINCT store_id, load_ts AS changed_at FROM listings)
        JOIN listings USING (store_id) WHERE load_ts IS NULL OR load_ts <= changed_at)
    SELECT store_id, changed_at,
        {format_columns("lag(@) OVER loads AS old_@, @ AS new_@", "store_type, store_size")}
    FROM {staged_stores("known", "changed_at,")}
    WINDOW loads AS (PARTITION BY store_id ORDER BY changed_at)
    QUALIFY row_number() OVER loads > 1
        AND (old_store_type, old_store_size) IS DISTINCT FROM (store_type, store_size)"""
)

SALES_FEED_LATENESS = statement(f"""
    WITH delays AS (
        SELECT sales_date, count(DISTINCT load_ts) AS loads,
            min(load_ts)::DATE - sales_date AS first_delay,
            max(load_ts)::DATE - sales_date AS last_delay
        FROM sales WHERE {HAS_KEY} AND load_ts IS NOT NULL GROUP BY store_id, dept_id, sales_date)
    SELECT strftime(sales_date, '%Y-%m') AS year_month, count(*) AS key_count,
        count(*) FILTER (loads > 1) AS redelivered_keys,
        count(*) FILTER (first_delay > 7) AS late_keys,
        list_sort(list(first_delay))[(50 * count(*) + 99) // 100] AS median_first_delay,
        list_sort(list(first_delay))[(99 * count(*) + 99) // 100] AS p99_first_delay,
        list_sort(list(last_delay))[(99 * count(*) + 99) // 100] AS p99_last_delay
    FROM delays GROUP BY year_month""")

MISSING_SALES_WEEKS = statement("""
    WITH neighbours AS (
        SELECT store_id, dept_id, store_date AS last_seen,
            lead(store_date) OVER (PARTITION BY store_id, dept_id ORDER BY store_date) AS next_seen
        FROM facts)
    SELECT *, len(range(7, next_seen - last_seen, 7)) AS missing_weeks
    FROM neighbours WHERE next_seen - last_seen > 7""")

SALES_OUTLIER_WEEKS = statement(
    """
    WITH centred AS (
        SELECT store_id, dept_id, store_date, weekly_sales,
            median(weekly_sales) OVER (PARTITION BY store_id, dept_id) AS median_sales
        FROM facts WHERE weekly_sales IS NOT NULL),
    spread AS (
        SELECT *, median(abs(weekly_sales - median_sales)) OVER (PARTITION BY store_id, dept_id)
            AS median_deviation
        FROM centred)
    SELECT *, (weekly_sales - median_sales) / median_deviation AS score FROM spread
    WHERE median_deviation > 0 AND abs(weekly_sales - median_sales) > 6 * median_deviation"""
)

FILL_MISSING_FACTORS = statement(f"""
    SELECT w.store_id, w.store_date,
        {format_columns("arg_max(f.@, f.store_date) FILTER (f.@ IS NOT NULL) AS @", _EXTERNAL_FACTORS)},
        {format_columns(f"{_FACTOR_AGE_TEMPLATE} AS @_age", _EXTERNAL_FACTORS)}
    FROM (SELECT DISTINCT store_id, store_date FROM facts) w
    LEFT JOIN factors f ON f.store_id = w.store_id AND f.store_date <= w.store_date
    GROUP BY w.store_id, w.store_date""")
