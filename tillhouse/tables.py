"""The declared tables of the warehouse, from the raw feeds to the star schema."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Internal partition column, added on write and not exposed to readers.
PARTITION_COLUMN = "part"


class SchemaError(ValueError):
    """Raised when a declared column is missing from a DataFrame or has the wrong type."""


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their SQL types, and storage layout.

    ``partition`` is an SQL expression that yields a bounded set of non-negative integers; an update
    reads only the affected partitions. ``laid_out`` sorts rows by ``key`` within each partition.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the declared columns in order, followed by ``extra_columns``.

        Raises ``SchemaError`` if a declared column is missing or has the wrong type.
        """
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{name} must be {dtype} but is {actual_types.get(name, 'missing')}"
            for name, dtype in self.columns.items()
            if actual_types.get(name) != dtype
        ]
        if mismatches:
            raise SchemaError(f"{self.name}: {'; '.join(mismatches)}")
        output_columns = [*self.columns, *extra_columns]
        return df if df.columns == output_columns else df.selectExpr(*output_columns)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimizer can prune from joins and unions."""
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        ]
        return spark.range(0).selectExpr(*null_exprs).limit(0)

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Add the partition column, then rebalance and sort the rows for writing.

        Rebalancing produces a few evenly sized files per partition and splits skewed partitions.
        Sorting enables data skipping for key lookups.
        """
        df = df.withColumn(PARTITION_COLUMN, F.expr(self.partition)).hint(
            "rebalance", PARTITION_COLUMN
        )
        return df.sortWithinPartitions(PARTITION_COLUMN, *self.key)


def columns_of_type(dtype: str, *names: str) -> dict[str, str]:
    """Map each column name to the given SQL type."""
    return dict.fromkeys(names, dtype)


def partition_by_month(date_column: str) -> str:
    """Return a ``yyyyMM`` partition expression for a date column, with 0 for null dates."""
    return f"coalesce(year({date_column}) * 100 + month({date_column}), 0)"


PARTITION_BY_STORE_BUCKET = "pmod(xxhash64(store_id), 16)"

MARKDOWNS = ("markdown1", "markdown2", "markdown3", "markdown4", "markdown5")
EXTERNAL_FACTORS = ("fuel_price", "temperature", "cpi", "unemployment")
# Factor column order in the fact table and in its record hash.
FACTORS = ("fuel_price", "temperature", "unemployment", "cpi", *MARKDOWNS)
# Factor column order in the source feed.
FEED_FACTORS = ("temperature", "fuel_price", *MARKDOWNS, "cpi", "unemployment")

STORE_DEPT_KEY = ("store_id", "dept_id")
SALES_KEY = (*STORE_DEPT_KEY, "sales_date")
FACTOR_KEY = ("store_id", "sales_date")
FACT_KEY = (*STORE_DEPT_KEY, "date_id")

LOAD_METADATA = {"source_file_name": "string", "load_ts": "timestamp"}

# Bronze: raw feeds as strings, with the full load history.

SALES_RAW = Table(
    "department_sales_raw",
    columns_of_type(
        "string", "store_id", "dept_id", "store_date", "weekly_sales", "is_holiday"
    )
    | LOAD_METADATA,
)
FEATURES_RAW = Table(
    "fact_raw",
    columns_of_type("string", "store_id", "store_date", *FEED_FACTORS, "is_holiday")
    | LOAD_METADATA,
)
STORES_RAW = Table(
    "stores_raw",
    columns_of_type("string", "store_id", "store_type", "store_size") | LOAD_METADATA,
)
FEEDS = {"sales": SALES_RAW, "features": FEATURES_RAW, "stores": STORES_RAW}

# Manually maintained inputs.

CORRECTIONS = Table(
    "sales_corrections",
    {"correction_id": "bigint"}
    | columns_of_type("string", "store_id", "dept_id", "store_date", "delta"),
)
DASHBOARD_REQUESTS = Table(
    "dashboard_requests",
    {"request_id": "bigint"}
    | columns_of_type(
        "string", "store_choice", "dept_choice", "holiday_choice", "size_choice"
    ),
)
BUILD_RUNS = Table("build_runs", {"run_id": "bigint", "run_ts": "timestamp"})

# Silver: typed columns, with sales and stores deduplicated by key.

STG_SALES = Table(
    "stg_department_sales",
    columns_of_type("bigint", *STORE_DEPT_KEY)
    | {"sales_date": "date", "weekly_sales": "bigint", "is_holiday": "boolean"}
    | LOAD_METADATA,
    key=SALES_KEY,
    partition=partition_by_month("sales_date"),
)
STG_FEATURES = Table(
    "stg_features",
    {"store_id": "bigint", "sales_date": "date"}
    | columns_of_type("string", *FEED_FACTORS)
    | {"is_holiday": "boolean"}
    | LOAD_METADATA,
)
STG_STORES = Table(
    "stg_stores",
    {"store_id": "bigint", "store_type": "string", "store_size": "bigint"}
    | LOAD_METADATA,
)

# Gold: the star schema.

DATE_DIM = Table(
    "date_dim",
    {"date_id": "bigint", "store_date": "date", "is_holiday": "boolean"}
    | columns_of_type("timestamp", "insert_date", "update_date"),
)
STORE_DIM = Table(
    "store_dim",
    columns_of_type("bigint", *STORE_DEPT_KEY)
    | {"store_type": "string", "store_size": "bigint"}
    | columns_of_type("timestamp", "insert_date", "update_date"),
    key=STORE_DEPT_KEY,
    partition=PARTITION_BY_STORE_BUCKET,
)
# Current versions are partitioned by month and closed versions have their own partition,
# so reports and merges skip history.
CLOSED_PARTITION = 0
FACT = Table(
    "fact_table",
    {"fact_row_id": "string"}
    | columns_of_type("bigint", *FACT_KEY, "weekly_sales")
    | columns_of_type("string", *FACTORS)
    | columns_of_type(
        "timestamp", "insert_ts", "update_ts", "vrsn_start_date", "vrsn_end_date"
    )
    | {"is_current": "boolean", "record_hash": "string"},
    key=FACT_KEY,
    partition=f"IF(is_current, date_id div 100, {CLOSED_PARTITION})",
)
FACT_QUARANTINE = Table("fact_quarantine", STG_SALES.columns)

# The models that a build publishes.
LAYERS = {
    "silver": (STG_SALES, STG_FEATURES, STG_STORES),
    "gold": (DATE_DIM, STORE_DIM, FACT),
}
