"""Join and union helpers, mainly for joining lookup tables that grow with the data."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY_RANGE_SIZE = 256


def block_pushdown(df: DataFrame) -> DataFrame:
    """Return the same rows behind an optimization barrier that blocks pushdown.

    Catalyst inlines a computed column's expression into each filter it pushes down, which would
    parse raw strings twice. With the barrier they are parsed once, and because every branch of
    the query then shares an identical subplan, Spark runs its scan and shuffle only once.
    """
    return df.selectExpr("inline(array(struct(*)))")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join ``lookup`` on ``keys`` and the optional ``where`` condition, adding its non-key columns.

    Spark broadcasts the lookup if its measured size is small. Otherwise both sides are shuffled
    and AQE splits skewed partitions. That only applies to a join that reads both shuffles
    directly, so a barrier separates the lookup from its upstream aggregation or window.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    operator = "<=>" if match_nulls else "="
    conditions = [
        F.expr(f"{key} {operator} {alias}") for key, alias in key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    joined = df.join(
        block_pushdown(lookup.withColumnsRenamed(key_aliases)), conditions, how
    )
    return joined.drop(*key_aliases.values())


def join_lookup_by_range(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``join_lookup``, for a lookup with unique keys whose last key column is an integer.

    The join uses fixed-size buckets of that column. Adjacent rows stay together in the shuffle,
    which improves compression and lets each task partially aggregate them afterwards.
    """
    *leading_keys, range_key = keys
    bucket_id = F.expr(f"{range_key} div {_KEY_RANGE_SIZE}").alias("_range")
    entry = F.struct(
        range_key, F.struct(*(name for name in lookup.columns if name not in keys))
    )
    buckets = lookup.filter(F.isnotnull(range_key)).groupBy(*leading_keys, bucket_id)
    buckets = buckets.agg(F.map_from_entries(F.collect_list(entry)).alias("_entries"))
    joined = join_lookup(df.select("*", bucket_id), buckets, (*leading_keys, "_range"))
    enriched = joined.withColumn("_found", F.try_element_at("_entries", range_key))
    return enriched.select(*df.columns, "_found.*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
