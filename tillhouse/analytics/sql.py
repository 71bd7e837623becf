"""DuckDB reference SQL for the exact analyses. Tests compare ``queries`` against these results."""

from tillhouse.models.sql import statement, total

ROLLING_SALES_AVERAGE = statement("""
    SELECT f.store_id, f.dept_id, f.store_date, f.weekly_sales,
        f.weekly_sales - prior.weekly_sales AS week_change,
        avg(f.weekly_sales) OVER recent AS avg_13_weeks,
        count(f.weekly_sales) OVER recent AS weeks_used,
        coalesce(sum(f.weekly_sales) OVER this_year, 0)::BIGINT AS year_to_date
    FROM facts f LEFT JOIN facts prior
        ON (f.store_id, f.dept_id, f.store_date - 7)
            = (prior.store_id, prior.dept_id, prior.store_date)
    WINDOW this_year AS (PARTITION BY f.store_id, f.dept_id, f.year ORDER BY f.store_date),
        recent AS (
            PARTITION BY f.store_id, f.dept_id ORDER BY f.store_date
            RANGE INTERVAL 90 DAYS PRECEDING)""")

SAME_STORE_GROWTH = statement(f"""
    SELECT f.store_id, f.year_month, count(*) AS compared_rows,
        {total("f.weekly_sales")} AS current_sales, {total("p.weekly_sales")} AS prior_sales,
        IF(prior_sales > 0, (current_sales - prior_sales) / prior_sales, NULL) AS growth
    FROM facts f JOIN facts p
        ON (f.store_id, f.dept_id, f.store_date - 364) = (p.store_id, p.dept_id, p.store_date)
    WHERE f.weekly_sales IS NOT NULL AND p.weekly_sales IS NOT NULL GROUP BY 1, 2""")

HOLIDAY_LIFT_BY_DEPARTMENT = statement(f"""
    WITH usual AS (
        SELECT store_id, dept_id, avg(weekly_sales) AS baseline
        FROM facts WHERE NOT is_holiday AND weekly_sales IS NOT NULL GROUP BY ALL)
    SELECT dept_id, count(DISTINCT store_id) AS stores, count(*) AS holiday_rows,
        {total()} AS holiday_sales, sum(baseline) AS expected_sales,
        IF(expected_sales > 0, holiday_sales / expected_sales, NULL) AS lift
    FROM facts JOIN usual USING (store_id, dept_id)
    WHERE is_holiday AND weekly_sales IS NOT NULL GROUP BY dept_id""")

TOP_DEPARTMENTS_PER_STORE = statement(
    f"""
    WITH totals AS (
        SELECT store_id, year, dept_id, {total()} AS total_sales FROM facts GROUP BY ALL)
    SELECT store_id, year,
        (row_number() OVER (store_year ORDER BY total_sales DESC, dept_id))::INT AS position,
        dept_id, total_sales,
        total_sales / nullif(greatest(sum(total_sales) OVER store_year, 0), 0) AS share
    FROM totals WINDOW store_year AS (PARTITION BY store_id, year) QUALIFY position <= 3"""
)

SALES_CONCENTRATION = statement(f"""
    WITH totals AS (SELECT store_id, dept_id, {total()} AS total_sales FROM facts GROUP BY ALL)
    SELECT *, row_number() OVER ranking AS position,
        (sum(total_sales) OVER ranking)::BIGINT AS running_sales,
        running_sales / nullif(greatest(sum(total_sales) OVER (), 0), 0) AS running_share
    FROM totals WINDOW ranking AS (ORDER BY total_sales DESC, store_id, dept_id)""")

STORE_SPACE_PRODUCTIVITY = statement(f"""
    WITH totals AS (
        SELECT store_id, store_type, store_size, count(DISTINCT store_date) AS weeks,
            {total()} AS total_sales,
            total_sales / (weeks::DOUBLE * store_size) AS sales_per_square_foot
        FROM report WHERE weekly_sales IS NOT NULL AND store_type IS NOT NULL AND store_size > 0
        GROUP BY 1, 2, 3)
    SELECT *, median(sales_per_square_foot) OVER (PARTITION BY store_type) AS type_median,
        rank() OVER (PARTITION BY store_type ORDER BY sales_per_square_foot DESC) AS rank_in_type
    FROM totals""")
