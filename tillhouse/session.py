"""Spark session configuration and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# None of these settings affect results. Large runs need adaptive query execution to choose
# broadcast joins, split skewed joins and balance output file sizes.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    # Feeds arrive as many small files, and streaming jobs replan the same steps for each batch.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A sales row takes 7 bytes in Parquet, 24 in a shuffle and 180 in a sort. Spark sizes partitions by
# the first two, so with its defaults a single task would sort gigabytes.
_PARTITION_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
# Per session: the number of open ``small_tasks`` blocks, and the config keys set by the first.
_open_blocks: dict[SparkSession, tuple[int, list[str]]] = {}
_CONFIG_LOCK = Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce partition sizes so that each task can sort its rows in memory.

    Results are unaffected, and sizes set explicitly on the session are respected. Blocks may
    overlap across threads; the last to exit restores the session's configuration.
    """
    with _CONFIG_LOCK:
        unset_keys = [
            key for key in _PARTITION_SIZE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _PARTITION_SIZE_SETTINGS[key])
        ref_count, applied_keys = _open_blocks.get(spark, (0, []))
        _open_blocks[spark] = (ref_count + 1, applied_keys + unset_keys)
    try:
        yield
    finally:
        with _CONFIG_LOCK:
            ref_count, applied_keys = _open_blocks.pop(spark)
            if ref_count > 1:
                _open_blocks[spark] = (ref_count - 1, applied_keys)
            else:
                for key in applied_keys:
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results.

    This keeps one step's straggler tasks from leaving the cluster idle. If a step fails, its
    exception is raised after the others have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
