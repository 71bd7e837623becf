"""Compute all aggregate dashboard panels in one job and write them to one table.

The facts are pre-aggregated at two grains, each reading only a few columns: by date and store type,
and by store and department. Every panel is a rollup of one of these.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import holiday_label, month_label
from tillhouse.functions.measures import sales_aggregates, total_sales
from tillhouse.models.dimensions import STORE_ATTRIBUTES
from tillhouse.operators.joins import (
    join_lookup,
    join_lookup_by_range,
    block_pushdown,
    union_all,
)
from tillhouse.reports.filters import CHOICE_COLUMNS, Filters, parse_choices
from tillhouse.reports.star import StarSchema, StoredStar
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import STORE_DEPT_KEY, Table, columns_of_type

DASHBOARD_PANELS = Table(
    "dashboard_panels",
    columns_of_type("string", "panel", "key1", "key2") | {"value": "double"},
)
SELECTION_PANELS = Table(
    "selection_panels",
    {"selection_id": "bigint"}
    | columns_of_type("string", *CHOICE_COLUMNS)
    | DASHBOARD_PANELS.columns,
)

# Filter columns that are constant within a store-department pair.
_SCOPE_COLUMNS = (*STORE_DEPT_KEY, "store_size")


def refresh_dashboard(warehouse: Warehouse, filters: Filters = Filters()) -> DataFrame:
    """Publish the panels for one state of the warehouse, and return them as stored."""
    with warehouse.transaction() as tx:
        return tx.replace(DASHBOARD_PANELS, panels(StoredStar(tx, filters)))


def publish_selection_panels(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Publish the panels for each distinct selection in the requests and return the stored table.

    A selection is identified by its minimum request_id. Selections that match no facts have no panels.
    """
    selections = requests.groupBy(*CHOICE_COLUMNS).agg(
        F.min("request_id").alias("selection_id")
    )
    with warehouse.transaction() as tx:
        return tx.replace(
            SELECTION_PANELS, build_selection_panels(StoredStar(tx), selections)
        )


def panels(star: StarSchema) -> DataFrame:
    """Return one row per panel and group, with its value and its grouping keys as strings."""
    date_totals = _aggregate_by_date_and_type(
        star.with_details(star.sales, ["fuel_price"])
    )
    store_dept_totals = star.sales.groupBy(*STORE_DEPT_KEY).agg(total_sales())
    return _build_panels(
        star.with_holiday(date_totals), star.with_store(store_dept_totals)
    )


def build_selection_panels(star: StarSchema, selections: DataFrame) -> DataFrame:
    """Build the ``panels`` for each selection, given as a selection_id and its ``CHOICE_COLUMNS``.

    A scope combines the store, department and size filters. Each is a specific value or All, so a
    store-department pair matches at most eight scopes. Facts are aggregated per requested scope
    before joining to the selections. That join also adds the choice columns, which avoids
    shuffling the final panels.
    """
    selection_cols = ("selection_id", *CHOICE_COLUMNS)
    valid_selections = parse_choices(selections).filter("NOT unreadable")
    valid_selections = valid_selections.select(
        *selection_cols,
        F.struct(*_SCOPE_COLUMNS).alias("scope"),
        F.col("is_holiday").alias("holidays"),
    )

    def join_selections(df: DataFrame) -> DataFrame:
        matches_holiday = F.expr("holidays IS NULL OR holidays = is_holiday")
        return join_lookup(
            df, valid_selections, ["scope"], "inner", where=matches_holiday
        )

    amount = F.coalesce("weekly_sales", F.lit(0))
    is_holiday = F.col("is_holiday")
    store_depts = star.with_holiday(star.sales).groupBy(*STORE_DEPT_KEY)
    store_depts = store_depts.agg(
        F.sum(F.when(is_holiday, amount)).alias("holiday_sales"),
        F.sum(F.when(~is_holiday, amount)).alias("other_sales"),
    )
    store_depts = star.with_store(store_depts).withColumn(
        "scope", F.explode(_matching_scopes())
    )
    store_depts = block_pushdown(
        join_lookup(
            store_depts, valid_selections.select("scope"), ["scope"], "left_semi"
        )
    )
    unpivot_expr = (
        "stack(2, true, holiday_sales, false, other_sales) AS (is_holiday, total_sales)"
    )
    totals_by_holiday = store_depts.selectExpr("*", unpivot_expr).filter(
        "total_sales IS NOT NULL"
    )
    scopes = store_depts.groupBy(*STORE_DEPT_KEY, "store_type").agg(
        F.collect_set("scope").alias("scopes")
    )
    facts = join_lookup_by_range(
        star.with_factors(star.sales, ["fuel_price"]), scopes, STORE_DEPT_KEY
    )
    date_totals = _aggregate_by_date_and_type(
        facts.withColumn("scope", F.explode("scopes")), "scope"
    )
    # A scope has at most one row per date and store type, so a single task can compute its panels.
    date_totals = star.with_holiday(date_totals.repartition("scope"))
    return _build_panels(
        join_selections(date_totals),
        join_selections(totals_by_holiday),
        "scope",
        *selection_cols,
    ).drop("scope")


def _aggregate_by_date_and_type(facts: DataFrame, *group_cols: str) -> DataFrame:
    return facts.groupBy(*group_cols, "store_date", "store_type").agg(
        *sales_aggregates(),
        F.sum("fuel_price").alias("fuel_prices"),
        F.count("fuel_price").alias("priced_rows"),
    )


def _matching_scopes() -> Column:
    def build_scope(mask: int) -> Column:
        values = (
            F.when(F.lit(bool(mask >> i & 1)), F.col(name))
            for i, name in enumerate(_SCOPE_COLUMNS)
        )
        return F.struct(
            *(value.alias(name) for value, name in zip(values, _SCOPE_COLUMNS))
        )

    return F.array_distinct(F.array(*map(build_scope, range(2 ** len(_SCOPE_COLUMNS)))))


def _build_panels(
    date_totals: DataFrame, store_dept_totals: DataFrame, *group_cols: str
) -> DataFrame:
    """Build all panels from the aggregates by date and store type, and by store and department."""

    def roll_up(*keys: str) -> DataFrame:
        return store_dept_totals.groupBy(*group_cols, *keys).agg(
            total_sales("total_sales")
        )

    labels = {
        "holiday_label": holiday_label(),
        "year": F.year("store_date"),
        "month_name": F.monthname("store_date"),
        "year_month": month_label("store_date"),
    }
    by_date = (
        _panel_contribution("total"),
        _panel_contribution("average", divisor="valued_rows"),
        _panel_contribution("trend", "store_date", "holiday_label"),
        _panel_contribution("holiday", "holiday_label"),
        _panel_contribution("type", "store_type"),
        _panel_contribution("year", "year"),
        _panel_contribution("month", "month_name"),
        _panel_contribution("date", "store_date"),
        _panel_contribution("type_month", "year_month", "store_type"),
        _panel_contribution(
            "fuel", "year", "store_type", amount="fuel_prices", divisor="priced_rows"
        ),
    )
    by_store_dept = (
        (
            roll_up("store_id"),
            (
                _panel_contribution("store", "store_id"),
                _panel_contribution("stores", amount="1"),
            ),
        ),
        (
            roll_up("dept_id"),
            (
                _panel_contribution("department", "dept_id"),
                _panel_contribution("departments", amount="1"),
            ),
        ),
        (
            roll_up(*STORE_ATTRIBUTES),
            (_panel_contribution("size", "store_size", "store_type"),),
        ),
    )
    return _aggregate_contributions(
        [(date_totals.withColumns(labels), by_date)], group_cols
    ).union(_aggregate_contributions(by_store_dept, group_cols))


def _aggregate_contributions(
    sources: Iterable[tuple[DataFrame, Sequence[Column]]], group_cols: Sequence[str]
) -> DataFrame:
    """Explode each source row into its panel contributions and aggregate them by panel and keys."""
    contributions = union_all(
        df.select(*group_cols, F.inline(F.array(*structs))) for df, structs in sources
    )
    value = F.try_divide(F.sum("amount"), F.coalesce(F.sum("divisor"), F.lit(1)))
    return (
        contributions.filter("has_keys")
        .groupBy(*group_cols, "panel", "key1", "key2")
        .agg(value.alias("value"))
    )


def _panel_contribution(
    panel: str, *keys: str, amount: str = "total_sales", divisor: str = "NULL"
) -> Column:
    """Build a struct of a row's contribution to one panel group. Averages also need a divisor."""
    key1, key2 = (*keys, "NULL", "NULL")[:2]
    has_keys = " AND ".join(f"{key} IS NOT NULL" for key in keys) or "true"
    return F.expr(
        f"struct('{panel}' AS panel, string({key1}) AS key1, string({key2}) AS key2, "
        f"{has_keys} AS has_keys, double({amount}) AS amount, double({divisor}) AS divisor)"
    )
