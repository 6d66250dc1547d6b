"""Find and clean up expired data that readers and writers no longer need."""

import json
import logging
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from tillhouse.operators.frames import literal_frame
from tillhouse.storage.folder import Folder
from tillhouse.storage.store import TableStore
from tillhouse.storage.table import AUDIT, LAYERS, Table

log = logging.getLogger(__name__)

GRACE_PERIOD = timedelta(days=7)

_FOLDER_COLUMNS = {"table_name": "string", "path": "string"}
EXPIRED_FOLDERS = Table(AUDIT, "expired_folders", _FOLDER_COLUMNS)


def find_expired_folders(
    store: TableStore, cutoff: datetime, tables: Iterable[Table] | None = None
) -> list[str]:
    """Return the data folders that were superseded, dropped or left uncommitted before the cutoff.

    Every version that was current at or after the cutoff retains all its folders, since readers
    may still use it. Folders with a file newer than the cutoff are skipped as possible in-progress writes.
    """
    if tables is None:
        table_dirs = [
            f"{layer}/{name}" for layer in LAYERS for name in store.folder.list(layer)
        ]
    else:
        table_dirs = [f"{table.layer}/{table.name}" for table in tables]
    return [
        folder
        for table_dir in table_dirs
        for folder in _find_expired_in_table(store.folder, table_dir, cutoff)
    ]


def run_retention(
    store: TableStore,
    run_at: datetime,
    grace_period: timedelta = GRACE_PERIOD,
    tables: Iterable[Table] | None = None,
) -> DataFrame:
    """Clean up folders that expired more than ``grace_period`` before ``run_at`` (UTC) and return a row for each.

    Tillhouse only deletes data written by the running job, so ``deleted`` is true only for folders
    created by this ``store`` instance, e.g. in a stream or other long-running job. The rest are
    recorded in the ``expired_folders`` table, to be deleted with the storage system's own tooling.
    """
    cutoff = run_at.replace(tzinfo=run_at.tzinfo or UTC) - grace_period
    results = [
        (
            ".".join(folder.split("/")[:2]),
            store.folder.path(folder),
            _try_delete_folder(store, folder),
        )
        for folder in find_expired_folders(store, cutoff, tables)
    ]
    report_df = literal_frame(
        store.spark, results, _FOLDER_COLUMNS | {"deleted": "boolean"}
    )
    recorded_folders = {tuple(row) for row in store.read(EXPIRED_FOLDERS).collect()}
    pending_deletion = {
        (name, path)
        for name, path in recorded_folders
        if store.folder.exists(path.removeprefix(store.folder.root))
    }
    pending_deletion |= {(name, path) for name, path, deleted in results if not deleted}
    if pending_deletion != recorded_folders:
        store.replace(
            EXPIRED_FOLDERS,
            literal_frame(store.spark, sorted(pending_deletion), _FOLDER_COLUMNS),
        )
    if pending_deletion:
        log.warning(
            "%d expired folders are still on disk; %s lists them",
            len(pending_deletion),
            EXPIRED_FOLDERS.name,
        )
    return report_df


def expire_immediately(store: TableStore, tables: Iterable[Table]) -> DataFrame:
    """Run retention with no grace period, for data that must be purged. The tables must have no concurrent writers."""
    return run_retention(store, datetime.max, timedelta(0), tables)


def _find_expired_in_table(
    root: Folder, table_dir: str, cutoff: datetime
) -> Iterator[str]:
    referenced_dirs = set()
    for name in reversed(
        [name for name in root.list(f"{table_dir}/_versions") if name.endswith(".json")]
    ):
        version_file = f"{table_dir}/_versions/{name}"
        referenced_dirs.update(
            json.loads(root.read_text(version_file))["folders"].values()
        )
        if root.modified_at(version_file) < cutoff:
            break
    for write_dir in (
        f"{table_dir}/{name}"
        for name in root.list(table_dir)
        if name.startswith("write=")
    ):
        if write_dir in referenced_dirs or root.modified_at(write_dir) >= cutoff:
            continue
        partition_dirs = {
            f"{write_dir}/{name}" for name in root.list(write_dir) if "=" in name
        }
        yield from (
            sorted(partition_dirs - referenced_dirs)
            if partition_dirs & referenced_dirs
            else [write_dir]
        )


def _try_delete_folder(store: TableStore, folder: str) -> bool:
    try:
        if deleted := store.remove_if_own(folder):
            log.info("Deleted %s", folder)
    except Py4JJavaError as error:
        log.warning("Could not delete %s: %s", folder, error.java_exception)
        return False
    return deleted
