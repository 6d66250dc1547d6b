"""Ingest department files as they arrive in the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.ingest.load import ingest_files
from tillhouse.sources.landing import LandingFolder
from tillhouse.storage.store import TableStore
from tillhouse.streaming.runner import start


def ingest_stream(
    files: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Ingest a stream of packed files. Idempotency comes from the load log, not the streaming checkpoint."""

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_files(batch, store, _run_id(store, batch_id))

    return start(files, store, "landed_files", ingest_batch, every=trigger_interval)


def watch_folder(
    folder: LandingFolder, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Poll a landing folder on each trigger and ingest new or updated files.

    Spark's file source processes each path only once, so it would miss a new export that reuses a
    file name. A rate source is therefore used only to trigger micro-batches, each of which lists the folder.
    """
    trigger_stream = (
        store.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )

    def ingest_batch(_: DataFrame, batch_id: int) -> None:
        ingest_files(folder, store, _run_id(store, batch_id))

    return start(
        trigger_stream, store, "landing_folder", ingest_batch, every=trigger_interval
    )


def _run_id(store: TableStore, batch_id: int) -> str:
    # The query ID is stable across restarts but changes if the checkpoint is lost, which is when batch IDs repeat.
    return f"stream-{store.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id:08d}"
