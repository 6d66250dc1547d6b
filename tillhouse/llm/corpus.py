"""Shared utilities for corpus operators: row keys, size-bounded batches and scratch storage."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from tillhouse.llm.arrays import lengths_to_offsets, run_offsets
from tillhouse.operators.frames import project
from tillhouse.operators.keys import with_dense_keys
from tillhouse.operators.lookup import SCAN_POSITION
from tillhouse.session import configured
from tillhouse.storage.scratch import ScratchSpace

SLICE_SIZE = 1 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class Workspace(ScratchSpace):
    """Scratch space that cleans up a step's shuffle files as soon as its result is materialized."""

    def save(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Save a result that is small relative to the corpus, using one partition per core to avoid small files."""
        return self.save_bulk(
            df.repartition(df.sparkSession.sparkContext.defaultParallelism),
            partition_by,
        )

    def save_bulk(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Save a large result without repartitioning, to avoid an extra shuffle."""
        limit_arrow_batch_size(df.sparkSession)
        with configured(
            df.sparkSession,
            {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
        ):
            return super().save(df, partition_by)

    def keep(self, df: DataFrame) -> DataFrame:
        """Save a small result to a separate directory that outlives this workspace."""
        return Workspace(df.sparkSession).save(df)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Spark's default is 64 MB, and an executor and its workers hold several copies of each batch.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "4m")


def with_row_key(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return a unique bigint ``key`` that follows id order, the id, the text and the original ``row`` as a struct.

    If a scan of the id column finds no nulls or duplicates, the ids are used as keys. Otherwise
    surrogate keys are assigned once and materialized in the shared checkpoint directory.
    """
    wrapped = df.select(struct("*").alias("row"))
    invalid_ids = (
        df.groupBy(id_column).count().filter(f"count > 1 OR {id_column} IS NULL")
    )
    if invalid_ids.isEmpty():
        keyed = project(wrapped, "row", key=f"CAST(row.{id_column} AS bigint)")
    else:
        rank_expr = f"struct(row.{id_column} IS NULL, row.{id_column}, md5(row.{text_column}), {SCAN_POSITION})"
        with ScratchSpace(df.sparkSession) as scratch:
            ranked = scratch.save(project(wrapped, "row", rank=rank_expr))
            keyed = with_dense_keys(
                ranked, "key", "rank", 0, ScratchSpace(df.sparkSession)
            )
    return keyed.select("key", f"row.{id_column}", f"row.{text_column}", "row")


def iter_slices(column: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split a string or list column evenly into row slices of about ``size`` bytes or elements each."""
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
    boundaries = run_offsets(
        offsets[:-1] * round(offsets[-1] / size) // (offsets[-1] + 1)
    ).tolist()
    return map(slice, boundaries, boundaries[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``size`` bytes of ``text``."""
    yield from (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], size)
    )
    _release_memory()


def make_batched_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, size: int = SLICE_SIZE
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of its input, to bound memory use per task."""

    def apply_in_slices(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            func(column[row_slice])
            for column in columns
            for row_slice in iter_slices(column, size)
        )
        _release_memory()

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_in_slices, return_type)


def as_numpy(df: DataFrame) -> list[np.ndarray]:
    """Collect each column to the driver as a NumPy array. Use only on DataFrames of bounded size."""
    return [column.to_numpy() for column in df.toArrow().columns]


def _release_memory() -> None:
    """Return unused memory to the OS. Spark reuses idle workers, which would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
