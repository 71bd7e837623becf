"""Incremental maintenance of sums from changed rows, without rescanning unchanged ones."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_net_change(
    removed: DataFrame,
    added: DataFrame,
    keys: Sequence[Column | str],
    measures: Mapping[str, str],
) -> DataFrame:
    """Compute the net change per key in the sum of each SQL expression. Omit unchanged keys."""
    signed = removed.withColumn("sign", F.lit(-1)).unionByName(
        added.withColumn("sign", F.lit(1))
    )
    sums = (
        F.expr(f"coalesce(sum(sign * ({sql})), 0) AS {name}")
        for name, sql in measures.items()
    )
    return (
        signed.groupBy(*keys)
        .agg(*sums)
        .filter(" OR ".join(f"{name} != 0" for name in measures))
    )
