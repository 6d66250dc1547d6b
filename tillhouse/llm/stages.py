"""Run a pipeline of corpus stages, resuming an interrupted run after its last completed stage.

    <output>/1_<name>/<fingerprint>-<attempt>/   the stage's Parquet output

The fingerprint covers the source files and the names of the stages so far. Nothing is ever
overwritten or deleted: changed sources get a new fingerprint, and an interrupted stage a new attempt.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from hashlib import sha256
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import limit_arrow_batch_size
from tillhouse.sources.staging import compute_files_fingerprint, table_path
from tillhouse.storage.folder import Folder

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_SUCCESS_MARKER = "_FINISHED"


class StageResult(NamedTuple):
    """A stage's output path and row count, and whether the output was reused from an earlier run."""

    name: str
    path: str
    rows: int
    reused: bool


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    source_dir: str,
    output_dir: str,
    side_tables: Iterable[str] = (),
) -> list[StageResult]:
    """Run the stages in order on the ``documents`` table in ``source_dir``, persisting each stage's output.

    ``side_tables`` lists the other tables in that directory that the stages read. Changes to a
    stage's code are not detected; rename the stage or use a new output directory to force a rerun.
    """
    limit_arrow_batch_size(spark)
    folder, results = Folder(spark, output_dir), []
    path = table_path(source_dir, "documents")
    fingerprint = compute_files_fingerprint(
        spark, source_dir, ["documents", *side_tables]
    )
    for stage_number, (name, stage) in enumerate(stages, 1):
        fingerprint = sha256(f"{fingerprint} {name}".encode()).hexdigest()[:16]
        attempt_dir = _resolve_attempt_dir(
            folder, f"{stage_number}_{name}/{fingerprint}"
        )
        if not (reused := folder.exists(attempt_dir)):
            stage(spark, spark.read.parquet(path), source_dir).write.parquet(
                folder.path(attempt_dir)
            )
            folder.create_text(
                f"{attempt_dir}/{_SUCCESS_MARKER}",
                str(spark.read.parquet(folder.path(attempt_dir)).count()),
            )
        path = folder.path(attempt_dir)
        row_count = int(folder.read_text(f"{attempt_dir}/{_SUCCESS_MARKER}"))
        log.info(
            "%s: %d rows %s %s",
            name,
            row_count,
            "found in" if reused else "written to",
            path,
        )
        results.append(StageResult(name, path, row_count, reused))
    return results


def _resolve_attempt_dir(folder: Folder, prefix: str) -> str:
    attempt_dirs = (f"{prefix}-{attempt}" for attempt in count(1))
    return next(
        name
        for name in attempt_dirs
        if not folder.exists(name) or folder.exists(f"{name}/{_SUCCESS_MARKER}")
    )
