"""Readers for the three raw feeds and other Parquet input tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.parsing import whole_number
from tillhouse.sources.warehouse import Snapshot
from tillhouse.tables import (
    FEATURES_RAW,
    FEEDS,
    SALES_RAW,
    STORES_RAW,
    SchemaError,
    Table,
)


def input_location(folder: str, table: Table) -> str:
    """Return a table's path in an input folder. It may be a single file or a folder of files."""
    return f"{folder}/{table.name}.parquet"


def read_input(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(table.ddl).parquet(input_location(folder, table))


def validate_feed_schemas(spark: SparkSession, folder: str) -> None:
    """Raise ``SchemaError`` if a raw table lacks a column, which would otherwise read as null."""
    for table in FEEDS.values():
        actual_columns = spark.read.parquet(input_location(folder, table)).columns
        if missing := [name for name in table.columns if name not in actual_columns]:
            raise SchemaError(f"{table.name} lacks {', '.join(missing)}")


@dataclass(frozen=True)
class RawTables:
    """The raw feeds available to a job. Each feed is opened lazily."""

    read: Callable[[Table], DataFrame]

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "RawTables":
        return cls(lambda table: read_input(spark, folder, table))

    @classmethod
    def in_warehouse(cls, snapshot: Snapshot) -> "RawTables":
        """Return a warehouse's raw tables.

        Raises ``LookupError`` if there are none, since a build would then empty the dimensions.
        """
        if not any(map(snapshot.has, FEEDS.values())):
            raise LookupError(
                f"{snapshot.root.location} has no raw tables; load or adopt some"
            )
        return cls(snapshot.read)

    @classmethod
    def appended(cls, snapshot: Snapshot, since: Snapshot) -> "RawTables":
        """Return the rows loaded into a warehouse between two commits."""
        return cls(lambda table: snapshot.read_appended(table, since))

    @property
    def sales(self) -> DataFrame:
        return self.read(SALES_RAW)

    @property
    def features(self) -> DataFrame:
        return self.read(FEATURES_RAW)

    @property
    def stores(self) -> DataFrame:
        return self.read(STORES_RAW)

    def as_of(self, cutoff: datetime) -> "RawTables":
        """Return the feeds as of ``cutoff``. Rows with a null ``load_ts`` are always included."""
        return self._where(
            F.col("load_ts").isNull() | (F.col("load_ts") <= timestamp_literal(cutoff))
        )

    def loaded_between(self, start: datetime, end: datetime) -> "RawTables":
        """Return the rows loaded between ``start`` (exclusive) and ``end`` (inclusive)."""
        load_ts = F.col("load_ts")
        return self._where(
            (load_ts > timestamp_literal(start)) & (load_ts <= timestamp_literal(end))
        )

    def loaded_after(self, cutoff: datetime) -> "RawTables":
        """Return the rows loaded after ``cutoff``, the complement of ``as_of``."""
        return self._where(F.col("load_ts") > timestamp_literal(cutoff))

    def contending(self, feed: Table, cutoff: datetime) -> "RawTables":
        """Exclude the rows of ``feed`` that any load after ``cutoff`` would supersede."""
        load_ts = F.col("load_ts")
        filtered_df = self.read(feed).filter(
            load_ts.isNull() | (load_ts > timestamp_literal(cutoff))
        )
        return RawTables(
            lambda table: filtered_df if table == feed else self.read(table)
        )

    def pinned(self, *feeds: Table) -> "RawTables":
        """Pin ``feeds`` to their current files, ignoring any that arrive while a job is running."""
        dfs_by_name = {feed.name: self.read(feed) for feed in feeds}
        return RawTables(lambda table: dfs_by_name[table.name])

    def purged(self, feed: Table, cutoff: datetime) -> "RawTables":
        """Exclude the rows that ``feed`` already contained at ``cutoff``."""
        retained_df = self.read(feed).filter(
            F.col("load_ts") > timestamp_literal(cutoff)
        )
        return RawTables(
            lambda table: retained_df if table == feed else self.read(table)
        )

    def of_store(self, store_id: int) -> "RawTables":
        """Filter the feeds to one store, regardless of how its raw ID is formatted."""
        return self._where(whole_number("store_id") == store_id)

    def _where(self, condition: Column) -> "RawTables":
        return RawTables(lambda table: self.read(table).filter(condition))
