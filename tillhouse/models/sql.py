"""Reference DuckDB SQL for the models, shared by the ``sql`` modules of the other packages.

Jobs never run this SQL. It defines their expected output as simply as possible, ignoring
performance, and the tests compare the two. Input tables are referenced by name; times are in UTC.
"""

NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
DATE_PATTERN = r" *[0-9]{4}-[0-9]{2}-[0-9]{2} *"

MARKDOWNS = "markdown1, markdown2, markdown3, markdown4, markdown5"
FACTORS = f"fuel_price, temperature, unemployment, cpi, {MARKDOWNS}"
FACT_KEY = "store_id, dept_id, date_id"
HAS_KEY = "store_id IS NOT NULL AND dept_id IS NOT NULL AND sales_date IS NOT NULL"
LATEST_FIRST_ORDER = "load_ts DESC NULLS FIRST, source_file_name DESC NULLS FIRST"

RUN_TS = "TIMESTAMP '2012-08-01'"
EARLIER_RUN_TS = "TIMESTAMP '2012-04-01'"


def format_columns(template: str, columns: str, separator: str = ", ") -> str:
    """Substitute each comma-separated column for ``@`` in the template and join the results."""
    return separator.join(
        template.replace("@", column) for column in columns.split(", ")
    )


def whole(text: str) -> str:
    decimal_value = f"try_cast(trim({text}, ' ') AS DECIMAL(38, 18))"
    return f"IF(regexp_full_match({text}, '{NUMBER_PATTERN}'), try_cast(round({decimal_value}) AS BIGINT), NULL)"


def real(text: str) -> str:
    value = f"try_cast(trim({text}, ' ') AS DOUBLE)"
    return f"IF(regexp_full_match({text}, '{NUMBER_PATTERN}') AND isfinite({value}), {value}, NULL)"


def day(text: str) -> str:
    value = f"try_cast(trim({text}, ' ') AS DATE)"
    return f"IF(regexp_full_match({text}, '{DATE_PATTERN}') AND year({value}) > 0, {value}, NULL)"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def total(amount: str = "weekly_sales") -> str:
    return f"coalesce(sum({amount}), 0)::BIGINT"


def loaded_as_of(relation: str, as_of_ts: str) -> str:
    return f"(FROM {relation} WHERE load_ts IS NULL OR load_ts <= {as_of_ts})"


def typed_sales(raw: str) -> str:
    return f"""(
        SELECT {whole("r.store_id")} AS store_id, {whole("r.dept_id")} AS dept_id,
            {day("store_date")} AS sales_date, {whole("r.weekly_sales")} AS weekly_sales,
            coalesce(upper(r.is_holiday) = 'TRUE', false) AS is_holiday,
            source_file_name, {to_utc("r.load_ts")} AS load_ts
        FROM {raw} r)"""


def typed_features(raw: str) -> str:
    return f"""(
        SELECT {whole("r.store_id")} AS store_id, {day("store_date")} AS sales_date,
            temperature, fuel_price, {MARKDOWNS}, cpi, unemployment,
            coalesce(upper(r.is_holiday) = 'TRUE', false) AS is_holiday,
            source_file_name, {to_utc("r.load_ts")} AS load_ts
        FROM {raw} r)"""


def typed_stores(raw: str) -> str:
    return f"""(
        SELECT {whole("r.store_id")} AS store_id, trim(r.store_type, ' ') AS store_type,
            {whole("r.store_size")} AS store_size, source_file_name, {to_utc("r.load_ts")} AS load_ts
        FROM {raw} r)"""


def staged_sales(sales: str, key_prefix: str = "") -> str:
    is_corrected = "store_id = 1 AND dept_id = 1 AND sales_date = DATE '2010-02-05'"
    latest = _deduplicate(
        sales, f"{key_prefix} store_id, dept_id, sales_date", "weekly_sales, is_holiday"
    )
    return f"""(
        SELECT * REPLACE (weekly_sales + IF({is_corrected}, 2000, 0) AS weekly_sales)
        FROM {latest})"""


def weekly_factors(features: str, key_prefix: str = "") -> str:
    return _deduplicate(features, f"{key_prefix} store_id, sales_date", FACTORS)


def staged_stores(stores: str, key_prefix: str = "") -> str:
    return _deduplicate(stores, f"{key_prefix} store_id", "store_size, store_type")


def store_rows(sales: str, stores: str) -> str:
    return f"""(
        SELECT store_id, dept_id, store_type, store_size
        FROM (SELECT DISTINCT store_id, dept_id FROM {sales})
        LEFT JOIN {staged_stores(stores)} USING (store_id))"""


def fact_versions(sales: str, features: str) -> str:
    """Build the fact table query from the typed rows visible to each run, tagged by ``run_ts``."""
    hash_inputs = format_columns(
        "coalesce(@::VARCHAR, '')", f"{FACT_KEY}, weekly_sales, {FACTORS}"
    )
    version_window = f"OVER (PARTITION BY {FACT_KEY} ORDER BY run_ts)"
    return f"""(
        WITH joined AS (
            SELECT run_ts, store_id, dept_id, strftime(sales_date, '%Y%m%d')::BIGINT AS date_id,
                weekly_sales, {FACTORS}
            FROM {staged_sales(sales, "run_ts,")}
            LEFT JOIN {weekly_factors(features, "run_ts,")} USING (run_ts, store_id, sales_date)
            WHERE {HAS_KEY}),
        hashed AS (SELECT *, md5(concat_ws('|', {hash_inputs})) AS record_hash FROM joined),
        opened AS (FROM hashed QUALIFY record_hash IS DISTINCT FROM lag(record_hash) {version_window}),
        spans AS (SELECT *, lead(run_ts) {version_window} AS end_ts FROM opened)
        SELECT md5(concat_ws('|', {FACT_KEY}, strftime(run_ts, '%Y-%m-%d %H:%M:%S.%f')))
                AS fact_row_id,
            {FACT_KEY}, weekly_sales, {FACTORS}, run_ts AS insert_ts,
            coalesce(end_ts, run_ts) AS update_ts, run_ts AS vrsn_start_date,
            end_ts AS vrsn_end_date, end_ts IS NULL AS is_current, record_hash
        FROM spans)"""


def rows_for_two_runs(relation: str, later_relation: str | None = None) -> str:
    """Build a query for the typed rows visible to the earlier and the later run."""
    return f"""(
        SELECT *, {EARLIER_RUN_TS} AS run_ts FROM {loaded_as_of(relation, EARLIER_RUN_TS)}
        UNION ALL SELECT *, {RUN_TS} FROM {later_relation or relation})"""


def rows_for_each_run(relation: str, runs: str) -> str:
    """Build a query for the typed rows visible to each run in the ``runs`` table."""
    return f"(FROM {relation} JOIN {runs} ON load_ts IS NULL OR load_ts <= run_ts)"


def statement(query: str) -> str:
    """Wrap ``query`` in a complete statement that defines the models as CTEs."""
    return f"WITH {_MODEL_CTES} SELECT * FROM ({query})"


def _deduplicate(relation: str, key: str, tiebreakers: str) -> str:
    order_by = (
        f"{LATEST_FIRST_ORDER}, {format_columns('@ DESC NULLS LAST', tiebreakers)}"
    )
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


BUILD_RUNS = f"(SELECT DISTINCT {to_utc('b.run_ts')} AS run_ts FROM build_runs b)"
MERGED_FACT = fact_versions(rows_for_two_runs("sales"), rows_for_two_runs("features"))
BACKFILLED_FACT = fact_versions(
    *(rows_for_each_run(relation, BUILD_RUNS) for relation in ("sales", "features"))
)
UNPURGED_SALES = f"(FROM sales WHERE load_ts > {EARLIER_RUN_TS})"
FACT_AFTER_PURGE = fact_versions(
    rows_for_two_runs("sales", UNPURGED_SALES), rows_for_two_runs("features")
)

_MODEL_CTES = f"""
    sales AS {typed_sales("department_sales_raw")},
    features AS {typed_features("fact_raw")},
    listings AS {typed_stores("stores_raw")},
    staged AS {staged_sales("sales")},
    store_dim AS {store_rows("sales", "listings")},
    factors AS (
        SELECT store_id, sales_date AS store_date, {format_columns(f"{real('f.@')} AS @", FACTORS)}
        FROM {weekly_factors("features")} f),
    facts AS (
        SELECT store_id, dept_id, strftime(sales_date, '%Y%m%d')::BIGINT AS date_id,
            sales_date AS store_date, flagged AS is_holiday, weekly_sales,
            year(sales_date)::INT AS year, month(sales_date)::INT AS month_num,
            strftime(sales_date, '%b') AS month_name, strftime(sales_date, '%Y-%m') AS year_month,
            IF(flagged, 'Holiday', 'Non-Holiday') AS holiday_label
        FROM (SELECT *, bool_or(is_holiday) OVER (PARTITION BY sales_date) AS flagged FROM staged)
        WHERE {HAS_KEY}),
    report AS (
        FROM facts
        LEFT JOIN factors USING (store_id, store_date)
        LEFT JOIN store_dim USING (store_id, dept_id))"""
