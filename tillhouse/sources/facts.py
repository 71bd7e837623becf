"""Readers for current and closed fact versions. Neither scans the other's partitions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillhouse.functions.measures import total
from tillhouse.operators.sieve import RowFilter
from tillhouse.sources.warehouse import Snapshot
from tillhouse.tables import CLOSED_PARTITION, FACT


def read_current_versions(
    snapshot: Snapshot,
    months: Iterable[int] | None = None,
    sift: RowFilter | None = None,
) -> DataFrame:
    """Read the current fact versions for ``months`` (``yyyyMM``), or for all months by default."""
    months = snapshot.partitions(FACT) if months is None else months
    return snapshot.read(
        FACT, [month for month in months if month != CLOSED_PARTITION], sift
    )


def count_current_versions(snapshot: Snapshot) -> DataFrame:
    """Return a single row with the ``row_count`` of the current fact versions."""
    months = [month for month in snapshot.partitions(FACT) if month != CLOSED_PARTITION]
    return snapshot.counts(FACT, partitions=months).select(
        total("row_count").alias("row_count")
    )


def read_closed_versions(snapshot: Snapshot) -> DataFrame:
    """Read the fact versions that have been superseded."""
    return snapshot.read(FACT, [CLOSED_PARTITION])
