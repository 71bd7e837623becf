"""The star schema that all reports query: current facts and their dimensions.

Reports don't start from one wide join. They aggregate the narrow facts first and then join only
the dimensions they need, so far fewer rows are joined and a skewed store is reduced to one row.
The same report runs on a warehouse (``StoredStar``) or directly on raw feeds (``RawStar``).
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import total_sales
from tillhouse.functions.parsing import parse_double
from tillhouse.models import fact, staging
from tillhouse.models.dimensions import STORE_ATTRIBUTES
from tillhouse.operators.joins import join_lookup, join_lookup_by_range
from tillhouse.operators.ranking import first_per_key
from tillhouse.operators.sieve import broadcast_if_small
from tillhouse.reports.filters import Filters
from tillhouse.sources.facts import read_current_versions
from tillhouse.sources.raw import RawTables
from tillhouse.sources.warehouse import Snapshot
from tillhouse.tables import DATE_DIM, FACT, FACTORS, STORE_DEPT_KEY, STORE_DIM

ROW_KEY = (*STORE_DEPT_KEY, "store_date")
STORE_WEEK_KEY = ("store_id", "store_date")


class StarSchema(ABC):
    """The current facts that match ``filters``, with methods to join their dimensions."""

    filters: Filters
    # The join key for store attributes. Aggregate to this grain before joining.
    store_key: tuple[str, ...]

    @cached_property
    def sales(self) -> DataFrame:
        """One row per store_id, dept_id and store_date, with its weekly_sales."""
        return self._filtered(self._all_sales())

    @property
    def keys(self) -> DataFrame:
        """The keys of ``sales``, possibly with duplicates. Cheaper when amounts aren't needed."""
        return self.sales.select(*ROW_KEY)

    @cached_property
    def calendar(self) -> DataFrame:
        """One row per store_date, with is_holiday. A date with conflicting flags is a holiday."""
        return (
            self._flags()
            .groupBy("store_date")
            .agg(F.bool_or("is_holiday").alias("is_holiday"))
        )

    @property
    @abstractmethod
    def stores(self) -> DataFrame:
        """One row per store_id, with its latest store_type and store_size."""

    @property
    @abstractmethod
    def store_dim(self) -> DataFrame:
        """One row per ``store_key``, with its store_type and store_size."""

    @property
    def trading_stores(self) -> DataFrame:
        """The rows of ``store_dim`` that have sales, regardless of the filters."""
        return self.store_dim

    def with_holiday(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add is_holiday by joining the calendar on store_date."""
        # Safe to broadcast: four-digit years keep the calendar below 3.7 million five-byte rows.
        return df.join(F.broadcast(self.calendar), "store_date", how)

    def with_store(self, df: DataFrame) -> DataFrame:
        """Join store_type and store_size on ``store_key``. Both are null for unknown stores."""
        return join_lookup(df, self.store_dim, self.store_key)

    def with_listing(self, df: DataFrame) -> DataFrame:
        """Add the latest store_type and store_size to store-level rows."""
        return join_lookup(df, self.stores, ["store_id"])

    def with_size_among(self, df: DataFrame, sizes: Collection[int]) -> DataFrame:
        """Add store_size where it is in ``sizes``, and null otherwise.

        Few stores share a size, so this supports filtering by size without shuffling ``df``.
        """
        lookup_df = self.store_dim.filter(F.col("store_size").isin(list(sizes)))
        lookup_df = broadcast_if_small(lookup_df.select(*self.store_key, "store_size"))
        return df.join(lookup_df, list(self.store_key), "left")

    def sales_by_date(self) -> DataFrame:
        """Return total_sales and is_holiday for each store_date that has facts."""
        return self.with_holiday(self.sales.groupBy("store_date").agg(total_sales()))

    @abstractmethod
    def with_factors(self, df: DataFrame, factors: Sequence[str]) -> DataFrame:
        """Add ``factors`` as numeric columns. ``df`` must still have all columns of ``sales``."""

    @abstractmethod
    def with_details(self, df: DataFrame, factors: Sequence[str] = ()) -> DataFrame:
        """Add store attributes and factors in one join, never on the skewed store_id alone."""

    @abstractmethod
    def store_weeks(self, factors: Sequence[str], *measures: Column) -> DataFrame:
        """Aggregate ``sales`` by store and week, with ``factors`` as numeric columns."""

    @abstractmethod
    def typed_weeks(self, factors: Sequence[str], *measures: Column) -> DataFrame:
        """Aggregate like ``store_weeks``, but also group by the store attributes."""

    @abstractmethod
    def _all_sales(self) -> DataFrame:
        """Return ``sales`` before the filters are applied."""

    @abstractmethod
    def _flags(self) -> DataFrame:
        """Return rows with store_date and is_holiday."""

    def _filtered(self, df: DataFrame) -> DataFrame:
        filtered_df = df.filter(self.filters.matches(*STORE_DEPT_KEY))
        if self.filters.is_holiday is not None:
            filtered_df = self.with_holiday(filtered_df).filter(
                self.filters.matches("is_holiday")
            )
        if self.filters.store_size is not None:
            filtered_df = self.with_size_among(filtered_df, [self.filters.store_size])
            filtered_df = filtered_df.filter(self.filters.matches("store_size"))
        return filtered_df.drop("is_holiday", "store_size")


@dataclass(frozen=True)
class StoredStar(StarSchema):
    """A star schema over the gold tables of one warehouse commit. Factors are stored on the facts.

    ``as_of`` selects the fact versions that were current at that time; dimensions keep no history.
    Facts whose date is missing from the date dimension after a purge of raw sales are excluded
    from all reports. Facts with no match in the store dimension have null store attributes.
    """

    snapshot: Snapshot
    filters: Filters = Filters()
    as_of: datetime | None = None

    store_key = STORE_DEPT_KEY

    @cached_property
    def stores(self) -> DataFrame:
        latest_first = [F.desc(name) for name in ("update_date", *STORE_ATTRIBUTES)]
        stores_df = first_per_key(
            self.snapshot.read(STORE_DIM), ["store_id"], latest_first
        )
        return stores_df.select("store_id", *STORE_ATTRIBUTES)

    @cached_property
    def store_dim(self) -> DataFrame:
        return self.snapshot.read(STORE_DIM).select(*STORE_DEPT_KEY, *STORE_ATTRIBUTES)

    def with_factors(self, df: DataFrame, factors: Sequence[str]) -> DataFrame:
        return _parse_factors(df, factors)

    def with_details(self, df: DataFrame, factors: Sequence[str] = ()) -> DataFrame:
        return join_lookup_by_range(
            _parse_factors(df, factors), self.store_dim, STORE_DEPT_KEY
        )

    def store_weeks(self, factors: Sequence[str], *measures: Column) -> DataFrame:
        return _parse_factors(
            self.sales.groupBy(*STORE_WEEK_KEY, *factors).agg(*measures), factors
        )

    def typed_weeks(self, factors: Sequence[str], *measures: Column) -> DataFrame:
        grouped = self.with_details(self.sales).groupBy(
            *STORE_WEEK_KEY, *STORE_ATTRIBUTES, *factors
        )
        return _parse_factors(grouped.agg(*measures), factors)

    def _all_sales(self) -> DataFrame:
        if self.as_of is None:
            facts_df = read_current_versions(self.snapshot)
        else:
            facts_df = fact.as_of(self.snapshot.read(FACT), self.as_of)
        # Safe to broadcast: one row per date, like the calendar.
        dates_df = F.broadcast(self._flags().select("date_id", "store_date").distinct())
        return facts_df.join(dates_df, "date_id").select(
            *ROW_KEY, "weekly_sales", *FACTORS
        )

    def _flags(self) -> DataFrame:
        return self.snapshot.read(DATE_DIM)


@dataclass(frozen=True)
class RawStar(StarSchema):
    """The star schema a build would publish from raw feeds, computed on demand and never stored."""

    raw: RawTables
    filters: Filters = Filters()

    # A build gives all departments of a store the same attributes.
    store_key = ("store_id",)

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "RawStar":
        return cls(RawTables.in_folder(spark, folder))

    @property
    def keys(self) -> DataFrame:
        return self._filtered(
            _rename_sales_date(staging.get_sales_keys(self.raw.sales))
        )

    @cached_property
    def stores(self) -> DataFrame:
        return staging.stage_stores(self.raw.stores).select(
            "store_id", *STORE_ATTRIBUTES
        )

    @property
    def store_dim(self) -> DataFrame:
        return self.stores

    @property
    def trading_stores(self) -> DataFrame:
        store_ids_df = staging.parse_sales(self.raw.sales).select("store_id").distinct()
        return join_lookup(self.stores, store_ids_df, ["store_id"], "left_semi")

    def sales_by_date(self) -> DataFrame:
        if self.filters != Filters():
            return super().sales_by_date()
        # Totals and holiday flags come from the same rows, so compute both in one pass.
        amount = F.when(
            staging.has_valid_key(ROW_KEY), F.coalesce("weekly_sales", F.lit(0))
        )
        totals_df = self._staged.groupBy("store_date").agg(
            F.sum(amount).alias("total_sales"),
            F.bool_or("is_holiday").alias("is_holiday"),
        )
        return totals_df.filter("total_sales IS NOT NULL")

    def factor_feed(self, factors: Sequence[str]) -> DataFrame:
        """Return numeric ``factors`` for each store and week in the feed, with or without sales."""
        unparsed_df = _rename_sales_date(
            staging.get_weekly_factors(staging.stage_features(self.raw.features))
        )
        return _parse_factors(unparsed_df.select(*STORE_WEEK_KEY, *factors), factors)

    def with_factors(self, df: DataFrame, factors: Sequence[str]) -> DataFrame:
        return join_lookup(df, self.factor_feed(factors), STORE_WEEK_KEY)

    def with_details(self, df: DataFrame, factors: Sequence[str] = ()) -> DataFrame:
        weeks_df = self.with_store(df.select(*STORE_WEEK_KEY).distinct())
        return join_lookup(
            df,
            self.with_factors(weeks_df, factors) if factors else weeks_df,
            STORE_WEEK_KEY,
        )

    def store_weeks(self, factors: Sequence[str], *measures: Column) -> DataFrame:
        weeks_df = self.sales.groupBy(*STORE_WEEK_KEY).agg(*measures)
        return weeks_df.join(self.factor_feed(factors), list(STORE_WEEK_KEY), "left")

    def typed_weeks(self, factors: Sequence[str], *measures: Column) -> DataFrame:
        return self.with_store(self.store_weeks(factors, *measures))

    def _all_sales(self) -> DataFrame:
        return self._staged.filter(staging.has_valid_key(ROW_KEY)).select(
            *ROW_KEY, "weekly_sales"
        )

    def _flags(self) -> DataFrame:
        return self._staged

    @cached_property
    def _staged(self) -> DataFrame:
        return _rename_sales_date(staging.stage_sales(self.raw.sales))


def _rename_sales_date(staged_df: DataFrame) -> DataFrame:
    return staged_df.withColumnRenamed("sales_date", "store_date")


def _parse_factors(df: DataFrame, factors: Sequence[str]) -> DataFrame:
    return df.withColumns({name: parse_double(name) for name in factors})
