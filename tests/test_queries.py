"""Parity tests for each query against its reference SQL, on dirty and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from inspect import getmembers, isfunction

import pytest

from tests.compare import assert_same_rows, run_sql


def get_queries_with_sql():
    """Yield each public query with the same-named SQL statement from its package, or None."""
    for package in ("plans", "reports", "quality", "analytics", "learning"):
        queries = import_module(f"tillhouse.{package}.queries")
        sql_module = f"tillhouse.{package}.sql"
        statements = vars(import_module(sql_module)) if find_spec(sql_module) else {}
        for name, query in getmembers(queries, isfunction):
            if query.__module__ == queries.__name__ and not name.startswith("_"):
                yield query, statements.get(name.upper())


SQL_PARITY_CASES = [
    pytest.param(query, sql, id=query.__name__)
    for query, sql in get_queries_with_sql()
    if sql
]


@pytest.fixture(scope="module")
def runs(request, spark, sample_folder, empty_folder):
    """Run the selected tests' queries concurrently, since no single query saturates the cores."""
    folders = {"sample": sample_folder, "empty": empty_folder}

    def run_query(query, dataset_name: str):
        return query(spark, folders[dataset_name]).toArrow()

    tests = [item for item in request.session.items if item.module is request.module]
    cases = [
        (test.callspec.params["query"], test.callspec.params["tables"])
        for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "empty"])
@pytest.mark.parametrize(("query", "sql"), SQL_PARITY_CASES)
def test_query_matches_reference_sql(request, runs, query, sql, tables):
    expected = run_sql(sql, request.getfixturevalue(f"{tables}_folder"))
    assert len(expected) > 0 or tables == "empty"
    assert_same_rows(runs[query, tables].result(), expected)
