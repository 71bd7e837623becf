"""Scratch space in the cluster's shared checkpoint folder.

Intermediate results are written there as Parquet rather than cached on executors, so they survive
executor loss.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folder import Folder


class Scratch:
    """A new, empty temporary folder that all executors can access.

    It is deleted at the end of its ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession):
        self._shared = Folder(spark, _shared_location(spark))
        self._name = f"tillhouse-{uuid4().hex}"
        self._shared.make_temporary(self._name)
        self.location = f"{self._shared.location}/{self._name}"

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._shared.remove_temporary(self._name)

    def store(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize ``df``, truncating its lineage and giving Spark size statistics."""
        location = f"{self.location}/{uuid4().hex}"
        df.write.parquet(location)
        return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in scratch space that stays readable until the application exits."""
    return Scratch(df.sparkSession).store(df)


def _shared_location(spark: SparkSession) -> str:
    sc = spark.sparkContext
    location = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if location:
        return location
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    # Local mode runs in a single process, so all tasks can access its temporary folder.
    return f"file://{tempfile.gettempdir()}"
