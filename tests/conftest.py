"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.feeds import make_arrow_table, make_edge_case_rows, write_tables
from tillhouse.session import get_session
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import BUILD_RUNS, CORRECTIONS, DASHBOARD_REQUESTS, FEEDS

INPUTS = (*FEEDS.values(), CORRECTIONS, DASHBOARD_REQUESTS, BUILD_RUNS)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        # Use a non-UTC zone to check that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "the warehouse"))


@pytest.fixture(scope="session")
def data_sets() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Write a dataset of a few hundred dirty rows with frequent key collisions."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), [(t, make_edge_case_rows(t)) for t in INPUTS]
    )


@pytest.fixture(scope="session")
def sample_folder(data_sets, tmp_path_factory) -> str:
    """Write a copy of the smallest sample dataset with the edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("sample")
    for table in INPUTS:
        filename = f"{table.name}.parquet"
        edge_cases = make_arrow_table(table, make_edge_case_rows(table))
        sample = pq.read_table(
            data_sets / "sf0.001" / filename, schema=edge_cases.schema
        )
        pq.write_table(pa.concat_tables([sample, edge_cases]), output_dir / filename)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), [(table, []) for table in INPUTS]
    )
