"""Reference implementations of the reports in DuckDB SQL, used by the tests to validate ``queries``."""

from tillhouse.models.sql import (
    BACKFILLED_FACT,
    BUILD_RUNS,
    FACT_AFTER_PURGE,
    FACT_KEY,
    FACTORS,
    MARKDOWNS,
    MERGED_FACT,
    UNPURGED_SALES,
    rows_for_each_run,
    format_columns,
    staged_sales,
    staged_stores,
    statement,
    store_rows,
    total,
    whole,
)

_MEASURES = f"weekly_sales, {FACTORS}"
_REPORT_COLUMNS = f"{FACT_KEY}, store_date, is_holiday, weekly_sales, {FACTORS}, store_type, store_size"
_KPIS = f"""
    {total()} AS total_sales, avg(weekly_sales) AS avg_weekly_sales,
    count(DISTINCT store_id) AS stores, count(DISTINCT dept_id) AS departments"""
_SELECTIONS = f"""(
    SELECT min(request_id) AS selection_id, store_choice, dept_choice, holiday_choice, size_choice,
        {whole("store_choice")} AS store, {whole("dept_choice")} AS dept,
        {whole("size_choice")} AS size
    FROM dashboard_requests GROUP BY ALL)"""
_IS_SELECTED = """
    (store_choice = 'All' OR store = store_id) AND (dept_choice = 'All' OR dept = dept_id)
    AND (size_choice = 'All' OR size = store_size)
    AND (holiday_choice = 'All' OR is_holiday = (holiday_choice = 'True'))"""
_SCATTER_POINTS = """(
    SELECT factor, store_id, dept_id, store_date, factor_value, weekly_sales,
        IF(factor = 'temperature', strftime(store_date, '%Y'), store_type) AS series
    FROM report UNPIVOT (factor_value FOR factor IN (fuel_price, temperature, cpi, unemployment))
    WHERE weekly_sales IS NOT NULL)"""


def _format_compact(value: str, default_format: str = "{:.0f}") -> str:
    when_clauses = " ".join(
        f"WHEN abs({value}) >= {scale} THEN format('{{:.2f}}{suffix}', {value}::DOUBLE / {scale})"
        for scale, suffix in (("1e9", "B"), ("1e6", "M"), ("1e3", "K"))
    )
    return f"coalesce(CASE {when_clauses} ELSE format('{default_format}', {value}::DOUBLE) END, '0')"


def _sales_by(keys: str) -> str:
    not_null_filter = format_columns("@ IS NOT NULL", keys, " AND ")
    return f"(SELECT {keys}, {total()} AS total_sales FROM report WHERE {not_null_filter} GROUP BY ALL)"


def _ranked_sales_by(keys: str, order_by: str) -> str:
    return f"SELECT *, row_number() OVER (ORDER BY {order_by}) AS position FROM {_sales_by(keys)}"


def _panel(name: str, *keys: str, value: str = total()) -> str:
    key1, key2 = (*keys, "NULL", "NULL")[:2]
    not_null_filter = "".join(f" AND {key} IS NOT NULL" for key in keys)
    return f"""
        SELECT selection_id, '{name}' AS panel, {key1}::VARCHAR AS key1, {key2}::VARCHAR AS key2,
            {value}::DOUBLE AS value
        FROM selected WHERE true {not_null_filter} GROUP BY ALL HAVING count(*) > 0"""


REPORT_DATASET = statement(
    f"SELECT {_REPORT_COLUMNS}, year, month_num, month_name, year_month, holiday_label FROM report"
)

REPORT_FILTERED = statement(f"""
    SELECT 1 AS selection, {_REPORT_COLUMNS} FROM report WHERE store_id = 1 AND is_holiday
    UNION ALL SELECT 2, {_REPORT_COLUMNS} FROM report WHERE dept_id = 1 AND NOT is_holiday
    UNION ALL SELECT 3, {_REPORT_COLUMNS} FROM report
    WHERE store_size = (SELECT min(store_size) FROM store_dim WHERE store_size > 0)
    UNION ALL SELECT 4, {_REPORT_COLUMNS} FROM report
    WHERE store_id = 1 AND dept_id = 1 AND NOT is_holiday
        AND store_size = (SELECT max(store_size) FROM store_dim)""")

FILTER_OPTIONS = statement("""
    WITH offered(filter_name, number) AS (
        SELECT 'store', store_id FROM facts UNION SELECT 'department', dept_id FROM facts
        UNION SELECT 'store_size', store_size FROM store_dim WHERE store_size IS NOT NULL)
    SELECT filter_name, number::VARCHAR AS option_value,
        row_number() OVER (PARTITION BY filter_name ORDER BY number) AS position
    FROM offered""")

_PANELS = " UNION ALL ".join(
    [
        _panel("total"),
        _panel("trend", "store_date", "holiday_label"),
        _panel("store", "store_id"),
        _panel("department", "dept_id"),
        _panel("holiday", "holiday_label"),
        _panel("type", "store_type"),
        _panel("year", "year"),
        _panel("month", "month_name"),
        _panel("date", "store_date"),
        _panel("type_month", "year_month", "store_type"),
        _panel("size", "store_size", "store_type"),
        _panel("average", value="avg(weekly_sales)"),
        _panel("fuel", "year", "store_type", value="avg(fuel_price)"),
        _panel("stores", value="count(DISTINCT store_id)"),
        _panel("departments", value="count(DISTINCT dept_id)"),
    ]
)

DASHBOARD_REFRESH = statement(f"""
    WITH selected AS (SELECT 0 AS selection_id, * FROM report)
    SELECT * EXCLUDE selection_id FROM ({_PANELS})""")

DASHBOARD_PER_SELECTION = statement(
    f"""
    WITH selected AS MATERIALIZED (FROM {_SELECTIONS} JOIN report ON {_IS_SELECTED}) {_PANELS}"""
)

DASHBOARD_AFTER_RAW_PURGE = statement(
    f"""
    WITH dates AS (
        SELECT strftime(sales_date, '%Y%m%d')::BIGINT AS date_id, bool_or(is_holiday) AS is_holiday
        FROM {staged_sales(UNPURGED_SALES)} GROUP BY ALL),
    pairs AS (SELECT *, true AS found FROM {store_rows(UNPURGED_SALES, "listings")})
    SELECT {FACT_KEY}, weekly_sales, is_holiday IS NOT NULL AS is_counted, is_holiday,
        found IS NOT NULL AS in_store_dim, store_type, store_size
    FROM {FACT_AFTER_PURGE}
    LEFT JOIN dates USING (date_id) LEFT JOIN pairs USING (store_id, dept_id) WHERE is_current"""
)

KPI_OVERVIEW = statement(f"""
    SELECT *, '$' || {_format_compact("total_sales", "{:,.2f}")} AS total_sales_text,
        '$' || {_format_compact("avg_weekly_sales", "{:,.2f}")} AS avg_weekly_sales_text,
        {_format_compact("stores")} AS stores_text, {_format_compact("departments")} AS departments_text
    FROM (SELECT {_KPIS} FROM facts HAVING count(*) > 0)""")

KPI_FILTER_CUBE = statement(f"""
    SELECT store_id, dept_id, is_holiday, store_size, count(*) AS fact_rows, {_KPIS}
    FROM report GROUP BY CUBE (store_id, dept_id, is_holiday, store_size)
    HAVING count(*) > 0 AND (store_size IS NOT NULL OR grouping(store_size) = 1)""")

KPI_PER_REQUEST = statement(f"""
    WITH answers AS (
        SELECT store_choice, dept_choice, holiday_choice, size_choice,
            count(store_id) AS fact_rows, {_KPIS}
        FROM {_SELECTIONS} LEFT JOIN report ON {_IS_SELECTED}
        GROUP BY ALL)
    SELECT request_id, fact_rows, total_sales, avg_weekly_sales, stores, departments
    FROM dashboard_requests NATURAL JOIN answers""")

SALES_TREND_BY_HOLIDAY = statement(
    _ranked_sales_by("store_date, holiday_label", "store_date")
)

SALES_BY_STORE = statement(_ranked_sales_by("store_id", "total_sales DESC, store_id"))

SALES_BY_DEPARTMENT = statement(
    _ranked_sales_by("dept_id", "total_sales DESC, dept_id")
)

SALES_BY_HOLIDAY = statement(_sales_by("holiday_label"))

SALES_BY_STORE_TYPE = statement(f"""
    SELECT *, total_sales / nullif(sum(total_sales) OVER (), 0) AS share
    FROM {_sales_by("store_type")}""")

SALES_BY_YEAR_MONTH_DATE = statement(f"""
    SELECT 'year' AS level, format('{{:04d}}', year) AS period, total_sales, position
    FROM ({_ranked_sales_by("year", "year")})
    UNION ALL SELECT 'month', month_name, total_sales, position
    FROM ({_ranked_sales_by("month_num, month_name", "month_num")})
    UNION ALL SELECT 'date', store_date::VARCHAR, total_sales, position
    FROM ({_ranked_sales_by("store_date", "store_date")})""")

SALES_BY_TYPE_AND_MONTH = statement(_sales_by("year_month, store_type"))

SALES_BY_SIZE_AND_TYPE = statement(_sales_by("store_size, store_type"))

FACTOR_SCATTER_POINTS = statement(_SCATTER_POINTS)

FACTOR_BINNED_SALES = statement(f"""
    WITH ranged AS (
        SELECT *, min(factor_value) OVER (PARTITION BY factor) AS low,
            max(factor_value) OVER (PARTITION BY factor) AS high
        FROM {_SCATTER_POINTS})
    SELECT factor, series,
        IF(high = low, 0, least(floor(20 * (factor_value - low) / (high - low)), 19))::INT AS bin,
        count(*) AS points, avg(factor_value) AS avg_factor, avg(weekly_sales) AS avg_sales,
        min(weekly_sales) AS min_sales, max(weekly_sales) AS max_sales
    FROM ranged GROUP BY ALL""")

FACTOR_TRENDLINES = statement(f"""
    WITH points AS (SELECT factor, series, factor_value AS x, weekly_sales AS y FROM {_SCATTER_POINTS})
    SELECT factor, series, count(*) AS points,
        IF(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
        IF(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
        IF(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
    FROM points GROUP BY ALL""")

FUEL_PRICE_BY_YEAR_AND_TYPE = statement("""
    SELECT year, store_type, avg(fuel_price) AS avg_fuel_price
    FROM report WHERE store_type IS NOT NULL GROUP BY ALL""")

MARKDOWN_IMPACT = statement(f"""
    WITH kinds AS (
        SELECT *, unnest([1, 2, 3, 4, 5]) AS markdown, unnest([{MARKDOWNS}]) AS spent,
            row_number() OVER (PARTITION BY store_id, store_date) = 1 AS is_first_of_week
        FROM report)
    SELECT markdown, holiday_label,
        count(*) FILTER (spent > 0 AND is_first_of_week) AS active_store_weeks,
        coalesce(sum(spent) FILTER (spent > 0 AND is_first_of_week), 0) AS markdown_total,
        avg(IF(spent > 0, weekly_sales, NULL)) AS avg_sales_active,
        avg(IF(spent > 0, NULL, weekly_sales)) AS avg_sales_inactive
    FROM kinds GROUP BY ALL""")

SCD_SUMMARY = statement(f"""
    WITH counts AS (
        SELECT (SELECT count(*) FROM store_dim) AS store_dim_rows,
            count(*) FILTER (is_current) AS current_fact_rows,
            count(*) FILTER (NOT is_current) AS historical_fact_rows
        FROM {MERGED_FACT})
    SELECT *, {format_columns(f"{_format_compact('@_rows')} AS @_text", "store_dim, current_fact, historical_fact")}
    FROM counts""")

FACT_HISTORY_SAMPLE = statement(
    f"""
    SELECT (row_number() OVER (ORDER BY date_id, vrsn_start_date))::INT AS position, {FACT_KEY},
        coalesce(format('${{:,}}.00', v.weekly_sales), '') AS weekly_sales,
        vrsn_start_date, vrsn_end_date, is_current
    FROM {BACKFILLED_FACT} v WHERE (store_id, dept_id) = (1, 1) QUALIFY position <= 50"""
)

SCHEDULED_BUILDS_VALIDATION = statement(f"""
    WITH stored AS (
        SELECT run_ts, {FACT_KEY}, weekly_sales AS amount, vrsn_start_date,
            IF(vrsn_end_date <= run_ts, vrsn_end_date, NULL) AS ended
        FROM {BUILD_RUNS} JOIN {BACKFILLED_FACT} ON vrsn_start_date <= run_ts),
    pairs AS (SELECT DISTINCT run_ts, store_id, dept_id FROM {rows_for_each_run("sales", BUILD_RUNS)}),
    listed AS (
        SELECT *,
            row_number() OVER (PARTITION BY run_ts ORDER BY date_id, vrsn_start_date) AS place,
            coalesce(format('${{:,}}.00', amount), '') AS weekly_sales, ended IS NULL AS is_current
        FROM stored WHERE (store_id, dept_id) = (1, 1) QUALIFY place <= 50)
    SELECT r.run_ts, (SELECT count(*) FROM pairs WHERE run_ts = r.run_ts) AS store_dim_rows,
        (SELECT count(*) - count(ended) FROM stored WHERE run_ts = r.run_ts) AS current_fact_rows,
        (SELECT count(ended) FROM stored WHERE run_ts = r.run_ts) AS historical_fact_rows,
        coalesce(place, 0)::INT AS position, {FACT_KEY}, weekly_sales, vrsn_start_date,
        ended AS vrsn_end_date, is_current
    FROM {BUILD_RUNS} r LEFT JOIN listed USING (run_ts)""")

FACT_RESTATEMENT_LOG = statement(f"""
    WITH steps AS (
        SELECT *, lag(v) OVER history AS old, (row_number() OVER history)::INT AS version_no,
            min(vrsn_start_date) OVER (PARTITION BY record_hash) < vrsn_start_date AS is_reversal
        FROM {BACKFILLED_FACT} v
        WINDOW history AS (PARTITION BY {FACT_KEY} ORDER BY vrsn_start_date))
    SELECT {FACT_KEY}, vrsn_start_date AS changed_at, version_no, old.weekly_sales AS old_sales,
        weekly_sales AS new_sales, new_sales - old_sales AS sales_delta,
        concat_ws(',', {format_columns("IF(concat(@) = concat(old.@), NULL, '@')", _MEASURES)})
            AS changed_columns,
        is_reversal
    FROM steps WHERE version_no > 1""")

SALES_AS_OF_EACH_RUN = statement(f"""
    WITH shown AS (
        SELECT run_ts, format('{{:04d}}-{{:02d}}', date_id // 10000, date_id // 100 % 100)
                AS year_month,
            count(*) AS fact_rows, {total()} AS total_sales
        FROM {BUILD_RUNS} JOIN {BACKFILLED_FACT}
            ON vrsn_start_date <= run_ts AND (is_current OR vrsn_end_date > run_ts)
        GROUP BY ALL)
    SELECT *, total_sales - lag(total_sales) OVER (PARTITION BY year_month ORDER BY run_ts)
        AS change_since_previous
    FROM shown""")

STORE_TYPE_OVERWRITE_IMPACT = statement(f"""
    WITH known AS (
        FROM (SELECT DISTINCT store_id, store_date FROM facts) JOIN listings USING (store_id)
        WHERE load_ts IS NULL OR load_ts::DATE <= store_date)
    SELECT past.store_type AS type_then, report.store_type AS type_now,
        count(DISTINCT store_id) AS stores, count(*) AS fact_rows, {total()} AS total_sales
    FROM report LEFT JOIN {staged_stores("known", "store_date,")} past USING (store_id, store_date)
    GROUP BY ALL""")
