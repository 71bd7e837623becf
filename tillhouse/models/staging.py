"""Silver layer: parse the raw strings and deduplicate to the latest row per key.

Rows are ranked by load time, then file name, both descending. A row missing either was entered
manually and takes precedence over loaded rows. Ties within a file are broken by value, so the
result never depends on row order, and deduplicating in stages gives the same result as one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.parsing import (
    parse_boolean,
    iso_date,
    whole_dollars,
    whole_number,
)
from tillhouse.operators.joins import block_pushdown, union_all
from tillhouse.operators.ranking import first_per_key, has_hot_key
from tillhouse.operators.sieve import RowFilter
from tillhouse.tables import (
    FACTOR_KEY,
    FACTORS,
    FEED_FACTORS,
    LOAD_METADATA,
    STORE_DEPT_KEY,
    PARTITION_COLUMN,
    SALES_KEY,
    STG_SALES,
)

# The only fixed correction: the sales key it applies to and the dollar amount it adds.
CORRECTION_PREDICATE = "store_id = 1 AND dept_id = 1 AND sales_date = DATE '2010-02-05'"
CORRECTION_AMOUNT = 2000


def parse_sales(raw: DataFrame, *extra_cols: Column) -> DataFrame:
    """Parse raw sales, with amounts in whole dollars. ``extra_cols`` are evaluated on ``raw``."""
    return raw.select(
        *_parse_sales_key(),
        whole_dollars("weekly_sales").alias("weekly_sales"),
        parse_boolean("is_holiday").alias("is_holiday"),
        *LOAD_METADATA,
        *extra_cols,
    )


def parse_stores(raw: DataFrame) -> DataFrame:
    """Parse raw store rows into typed columns and trim the store type."""
    return raw.select(
        whole_number("store_id").alias("store_id"),
        F.trim("store_type").alias("store_type"),
        whole_number("store_size").alias("store_size"),
        *LOAD_METADATA,
    )


def stage_sales(raw: DataFrame, *, laid_out: bool = False) -> DataFrame:
    """Return the latest row per store, department and week, with the fixed correction applied.

    Null counts as a key value. With ``laid_out``, rows are partitioned and sorted for writing,
    reusing the deduplication shuffle. A hot key must be deduplicated first, adding a shuffle.
    """
    if laid_out and not has_hot_key(raw, _parse_sales_key()):
        partition_cols = (PARTITION_COLUMN, *SALES_KEY)
        df = parse_sales(raw).withColumn(PARTITION_COLUMN, F.expr(STG_SALES.partition))
        df = get_latest_sales(df.repartitionByRange(*partition_cols), partition_cols)
        return with_correction(df).sortWithinPartitions(*partition_cols)
    df = block_pushdown(with_correction(get_latest_sales(parse_sales(raw))))
    return STG_SALES.laid_out(df) if laid_out else df


def stage_weeks(
    raw_sales: DataFrame,
    raw_features: DataFrame,
    stored: DataFrame | None = None,
    week_filter: RowFilter | None = None,
) -> DataFrame:
    """Combine ``stage_sales`` and ``with_factors`` in one shuffle, after applying ``week_filter``.

    A skewed week must be deduplicated first, which requires a second shuffle.
    """
    feeds = [
        filter_weeks(raw, week_filter) if week_filter else raw
        for raw in (raw_sales, raw_features)
    ]
    sales = parse_sales(feeds[0])
    features = stage_features(feeds[1])
    if has_skewed_week(raw_sales, raw_features):
        sales = get_latest_sales(sales)
        features = get_latest_factors(features)
    return with_correction(with_factors(sales, features, stored).filter("is_newest"))


def with_factors(
    sales: DataFrame, features: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Add each week's latest factors to typed sales and flag each key's latest row ``is_newest``.

    A single shuffle sorts each week's factors before its sales, so factor strings aren't shuffled
    once per department. The output is laid out for writing by month, store and week. If ``stored``
    is passed, rows get its ``old`` column instead, and keys found only in ``stored`` get a row
    with ``is_given`` set to false.
    """
    factors = features.withColumn("texts", F.struct(*FACTORS)).drop(
        *FACTORS, "is_holiday"
    )
    df = union_all(
        [
            sales.withColumn("is_given", F.lit(True)),
            filter_valid_keys(factors, FACTOR_KEY),
        ]
    )
    if stored is None:
        partition_cols = (PARTITION_COLUMN, *FACTOR_KEY)
        df = df.withColumn(
            PARTITION_COLUMN, F.expr(STG_SALES.partition)
        ).repartitionByRange(*partition_cols)
    else:
        partition_cols = FACTOR_KEY
        df = union_all([df, stored.withColumn("is_given", F.lit(False))])
    is_incoming = F.col("is_given")
    department = F.col("dept_id")
    dedup_order = latest_first_order("weekly_sales", "is_holiday", "texts")
    window = Window.partitionBy(*partition_cols).orderBy(
        is_incoming.isNotNull(), department, is_incoming, *dedup_order
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def has_sale_at(offset: int) -> Column:
        is_sale = F.lead(is_incoming, offset).over(window).eqNullSafe(True)
        return is_sale & F.lead(department, offset).over(window).eqNullSafe(department)

    new_cols = {
        "texts": F.first("texts").over(running_window),
        "is_newest": ~has_sale_at(-1),
        "stays": is_incoming,
    }
    if stored is not None:
        is_stored = (
            F.max(F.when(~is_incoming, department)).over(running_window) == department
        )
        new_cols["old"] = F.when(
            is_stored, F.last("old", ignorenulls=True).over(running_window)
        )
        new_cols["stays"] = is_incoming | (~is_incoming & ~has_sale_at(1))
    return (
        df.withColumns(new_cols)
        .filter("stays")
        .select("*", "texts.*")
        .drop("texts", "stays")
    )


def has_skewed_week(raw_sales: DataFrame, raw_features: DataFrame) -> bool:
    """Estimate whether any store-week has more raw rows than a single task should sort."""
    df = union_all(
        raw.select("store_id", "store_date") for raw in (raw_sales, raw_features)
    )
    return has_hot_key(df, [whole_number("store_id"), iso_date("store_date")])


def restage_sales(staged: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming typed rows into staged sales, keeping the latest row per key.

    The fixed correction is applied to incoming rows first, which preserves the deduplication order.
    """
    return get_latest_sales(staged.union(with_correction(incoming)))


def stage_features(raw: DataFrame) -> DataFrame:
    """Parse the key and holiday flag of every raw factor row, leaving the measures as strings."""
    return raw.select(
        whole_number("store_id").alias("store_id"),
        iso_date("store_date").alias("sales_date"),
        *FEED_FACTORS,
        parse_boolean("is_holiday").alias("is_holiday"),
        *LOAD_METADATA,
    )


def stage_stores(raw: DataFrame) -> DataFrame:
    """Return the latest row per store. Unparseable IDs collapse into one null-key row."""
    return get_latest_stores(parse_stores(raw))


def get_sales_keys(raw: DataFrame) -> DataFrame:
    """Return the valid raw sales keys, with duplicates, for jobs that need no deduplication."""
    return filter_valid_keys(parse_sales(raw).select(*SALES_KEY))


def get_store_dept_pairs(raw: DataFrame) -> DataFrame:
    """Return the valid store-department pairs in the raw sales, with duplicates."""
    return filter_valid_keys(parse_sales(raw).select(*STORE_DEPT_KEY), STORE_DEPT_KEY)


def sales_weeks(sales: DataFrame) -> DataFrame:
    """Return the distinct valid store-week keys in typed sales."""
    return filter_valid_keys(sales.select(*FACTOR_KEY).distinct(), FACTOR_KEY)


def store_weeks(raw_sales: DataFrame, raw_features: DataFrame) -> DataFrame:
    """Return the distinct valid store-week keys present in either feed."""
    parsed_feeds = (parse_sales(raw_sales), stage_features(raw_features))
    return filter_valid_keys(
        union_all(df.select(*FACTOR_KEY) for df in parsed_feeds).distinct(), FACTOR_KEY
    )


def filter_weeks(raw: DataFrame, week_filter: RowFilter) -> DataFrame:
    """Return the raw rows that pass ``week_filter``, parsing only store_id and sales_date."""
    df = raw.withColumnRenamed("store_id", "store_text").withColumns(
        {"store_id": whole_number("store_text"), "sales_date": iso_date("store_date")}
    )
    return (
        week_filter(block_pushdown(df))
        .withColumn("store_id", F.col("store_text"))
        .select(*raw.columns)
    )


def stage_valid_key_sales(raw: DataFrame) -> DataFrame:
    """Stage the sales rows with a complete key. Joining on that key needs no further shuffle."""
    return with_correction(get_latest_sales(filter_valid_keys(parse_sales(raw))))


def stage_null_key_sales(raw: DataFrame) -> DataFrame:
    """Stage only the sales rows with a null in their key."""
    return get_latest_sales(parse_sales(raw).filter(~has_valid_key()))


def get_weekly_factors(staged_features: DataFrame) -> DataFrame:
    """Return one row of factor strings per valid store-week, so joins never fan out sales."""
    return get_latest_factors(filter_valid_keys(staged_features, FACTOR_KEY)).drop(
        *LOAD_METADATA
    )


def get_latest_sales(
    sales: DataFrame, key: Sequence[str] = SALES_KEY, then: Sequence[str] = ()
) -> DataFrame:
    """Return the latest sales row per key; ties go to the highest amount, then to holidays."""
    return _deduplicate(sales, key, ("weekly_sales", "is_holiday", *then))


def get_latest_factors(
    features: DataFrame, key: Sequence[str] = FACTOR_KEY
) -> DataFrame:
    """Return the latest staged factor row per key; ties go to the greatest factor strings."""
    return _deduplicate(features.select(*key, *FACTORS, *LOAD_METADATA), key, FACTORS)


def get_latest_stores(
    stores: DataFrame, key: Sequence[str] = ("store_id",)
) -> DataFrame:
    """Return the latest typed store row per key; ties go to the greatest size, then type."""
    return _deduplicate(stores, key, ("store_size", "store_type"))


def latest_first_order(*tiebreakers: str) -> list[Column]:
    """Return the deduplication sort order. Within a file, sort by ``tiebreakers`` descending."""
    return [
        *map(F.desc_nulls_first, ("load_ts", "source_file_name")),
        *map(F.desc, tiebreakers),
    ]


def with_correction(sales: DataFrame) -> DataFrame:
    """Apply the fixed correction. Not idempotent: apply it only once per row."""
    corrected = F.expr(
        f"try_add(weekly_sales, IF({CORRECTION_PREDICATE}, {CORRECTION_AMOUNT}, 0))"
    )
    return sales.withColumn("weekly_sales", corrected)


def has_valid_key(key: Sequence[str] = SALES_KEY) -> Column:
    """Return a predicate that is true when every key column is non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in key))


def filter_valid_keys(df: DataFrame, key: Sequence[str] = SALES_KEY) -> DataFrame:
    """Filter newly parsed rows to those whose key columns all parsed successfully."""
    return block_pushdown(df).filter(has_valid_key(key))


def _parse_sales_key() -> list[Column]:
    return [
        whole_number("store_id").alias("store_id"),
        whole_number("dept_id").alias("dept_id"),
        iso_date("store_date").alias("sales_date"),
    ]


def _deduplicate(
    df: DataFrame, key: Sequence[str], tiebreakers: Sequence[str]
) -> DataFrame:
    order_by = latest_first_order(*tiebreakers)
    # Rows are loaded week by week, so with the date first they are nearly sorted already.
    return first_per_key(
        df, sorted(key, key=lambda name: name != "sales_date"), order_by
    )
