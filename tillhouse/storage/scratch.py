"""Scratch space for intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import run_concurrently
from tillhouse.storage.folder import Folder


def new_work_folder(spark: SparkSession) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing has used yet.

    In local mode that setting may be missing. A temporary folder then stands in until the program ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tillhouse-{uuid4().hex}"


class ScratchSpace(Folder):
    """A dedicated folder for intermediate results that survive executor loss.

    When used as a context manager, the folder is deleted on exit. Otherwise it is kept so that
    the caller can read the results later.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_work_folder(spark))
        self._spark = spark

    def save(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize the DataFrame as Parquet and read it back, truncating its lineage."""
        path = self.path(uuid4().hex)
        df.write.parquet(path, partitionBy=partition_by)
        return self._spark.read.schema(df.schema).parquet(path)

    def save_all(self, *dfs: DataFrame) -> list[DataFrame]:
        """Materialize independent DataFrames concurrently."""
        return run_concurrently(self._spark, [partial(self.save, df) for df in dfs])

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *error) -> None:
        self._delete("")


def run_with_scratch(
    spark: SparkSession, job: Callable[[ScratchSpace], DataFrame]
) -> DataFrame:
    """Run a job with scratch space, materialize its result and delete its intermediate data."""
    with ScratchSpace(spark) as scratch:
        return ScratchSpace(spark).save(job(scratch))
