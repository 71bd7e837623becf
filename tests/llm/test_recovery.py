"""Results must not change when shuffle output is lost mid-step, as happens on executor loss."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest

from tests.llm.corpus import collect_records
from tillhouse.llm import queries
from tillhouse.sources.scratch import Scratch

# Spark aborts a stage after four attempts.
SHUFFLE_LOSSES_PER_STEP = 2


@pytest.fixture(scope="module")
def split_folder(spark, data_sets, tmp_path_factory) -> str:
    """Split the smallest tables into multiple files so a stage can lose a subset of its tasks."""
    folder = tmp_path_factory.mktemp("split")
    for name in ("documents", "embeddings", "pages"):
        df = queries.read_table(spark, str(data_sets / "sf0.001"), name)
        df.repartition(4).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def inject_shuffle_loss(spark, monkeypatch) -> list[int]:
    """Unregister all map output once a step's shuffle has some. Return the affected shuffle IDs."""
    sc = spark.sparkContext._jsc.sc()
    original_store = Scratch.store
    lost_shuffle_ids = []
    tracker = sc.env().mapOutputTracker()

    def drop_map_outputs(first_shuffle_id: int, done: Event) -> None:
        shuffle_id = first_shuffle_id
        while shuffle_id < first_shuffle_id + SHUFFLE_LOSSES_PER_STEP and not done.wait(
            0.002
        ):
            if tracker.getNumAvailableOutputs(shuffle_id):
                tracker.removeOutputsOnExecutor(sc.env().executorId())
                lost_shuffle_ids.append(shuffle_id)
                shuffle_id += 1

    def store_with_shuffle_loss(scratch, df):
        done = Event()
        with ThreadPoolExecutor(1) as pool:
            pool.submit(drop_map_outputs, sc.newShuffleId() + 1, done)
            try:
                return original_store(scratch, df)
            finally:
                done.set()

    monkeypatch.setattr(Scratch, "store", store_with_shuffle_loss)
    return lost_shuffle_ids


@pytest.mark.parametrize(
    "query",
    [
        *(queries.model_scores, queries.language_labels, queries.duplicate_groups),
    ],
)
def test_results_are_unchanged_after_shuffle_loss(
    spark, split_folder, monkeypatch, query
):
    def run_query() -> list[dict]:
        df = query(spark, split_folder)
        return collect_records(df, *df.columns[:2])

    baseline = run_query()
    lost_shuffle_ids = inject_shuffle_loss(spark, monkeypatch)
    assert run_query() == list(map(pytest.approx, baseline))
    assert lost_shuffle_ids and baseline
