"""Helpers for reading staged tables as streams and running batch jobs through ``foreachBatch``."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.frames import to_ddl
from tillhouse.session import configured
from tillhouse.sources.feeds import STAGED_TABLES
from tillhouse.sources.landing import LANDED_COLUMNS, LANDED_TABLE
from tillhouse.sources.staging import table_path
from tillhouse.storage.store import TableStore

_SCHEMAS = STAGED_TABLES | {LANDED_TABLE: LANDED_COLUMNS}
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``<folder>/<table_name>.parquet`` using the table's declared schema."""
    reader = spark.readStream.schema(to_ddl(_SCHEMAS[table_name]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(folder, table_name))


def start(
    stream: DataFrame,
    store: TableStore,
    checkpoint_name: str,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a streaming query that calls ``batch_handler`` with each micro-batch and its batch ID.

    Set ``large_state`` when state grows with the number of orders. State is then kept in RocksDB
    instead of on the heap, unless the session is already configured otherwise.
    """
    spark = stream.sparkSession
    conf_overrides = {
        key: value
        for key, value in _ROCKSDB_STATE_CONF.items()
        if large_state and not spark.conf.get(key, None)
    }
    checkpoint_path = store.folder.path(f"streams/{checkpoint_name}")
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # The query copies the session config at startup, so the overrides are only needed until then.
    with configured(spark, conf_overrides):
        return writer.foreachBatch(
            lambda batch, batch_id: batch_handler(
                _rebind_to_session(batch, store.spark), batch_id
            )
        ).start()


def _rebind_to_session(batch: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a micro-batch to ``spark``, since the stream's cloned session disables AQE and its skew handling."""
    view_name = f"batch_{uuid4().hex}"
    batch.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
