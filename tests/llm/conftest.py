"""Fixtures for loading sample tables and capturing physical query plans."""

import pyarrow.parquet as pq
import pytest

from tillhouse.sources.scratch import Scratch


@pytest.fixture(scope="session")
def folder(data_sets) -> str:
    return str(data_sets / "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(folder) -> list[dict]:
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame passed to ``Scratch.store`` during a test."""
    plans, original_store = [], Scratch.store

    def capture_plan_and_store(scratch, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(scratch, df)

    monkeypatch.setattr(Scratch, "store", capture_plan_and_store)
    return plans
