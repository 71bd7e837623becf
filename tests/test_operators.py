"""Tests for the generic operators against their plain Spark equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, sorted_rows
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import add_running_totals, top_n_per_key
from tillhouse.session import run_concurrently


@pytest.mark.parametrize("by", [(), ("kind",)])
def test_running_totals_accumulate_across_range_partitions(spark, configure, by):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).selectExpr(
        "id", "IF(id % 3 > 0, NULL, id % 4) AS kind", "hash(id) % 9 AS amount"
    )
    order_by = [F.desc("amount"), "id"]
    window = Window.partitionBy(*by)
    expected_df = df.select(
        "*",
        F.sum("amount").over(window).alias("so_far_overall"),
        F.sum("amount").over(window.orderBy(*order_by)).alias("so_far"),
    )
    assert_same_rows(
        add_running_totals(df, order_by, {"so_far": F.col("amount")}, by), expected_df
    )


def test_top_n_per_key_groups_null_keys(spark):
    df = spark.sql(
        "VALUES (NULL, 1), (NULL, 3), (NULL, 2), ('a', 5) AS rows(key, value)"
    )
    result_df = top_n_per_key(df, ["key"], [F.desc("value")], 2)
    assert sorted_rows(result_df) == [("a", 5, 1), (None, 2, 2), (None, 3, 1)]


@pytest.mark.parametrize(("match_nulls", "of_null"), [(False, None), (True, "none")])
def test_join_lookup_is_null_safe_only_when_requested(spark, match_nulls, of_null):
    df = spark.sql("VALUES (1), (2), (NULL) AS rows(key)")
    lookup_df = spark.sql("VALUES (1, 'one'), (NULL, 'none') AS lookup(key, name)")
    result_df = join_lookup(df, lookup_df, ["key"], match_nulls=match_nulls)
    assert sorted_rows(result_df) == [(1, "one"), (2, None), (None, of_null)]


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
