"""Read files awaiting ingestion from a landing folder or from a table that stores their ``content``.

Paths have the form ``<drop>/<department>/<feed>_<n>.<extension>``, where a drop is one branch's delivery.
"""

import re
from collections.abc import Iterable
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import to_ddl, with_sql_columns, project
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.staging import table_path
from tillhouse.storage.folder import Folder

LANDED_TABLE = "landed_files"
LANDED_COLUMNS = {
    "file_id": "bigint",
    "path": "string",
    "landed_at": "timestamp_ntz",
    "content": "binary",
}

# Identifies a file in a folder. The id is stable across scans and changes when the file is modified.
SCANNED_FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_modification_time, _metadata.file_size)"

_FILE_NAME_EXPR = "substring_index(path, '/', -1)"
_FEED_NAME_PATTERN = rf"\A({'|'.join(FEEDS)})[-_. ()0-9]*(?:\.[^.]*)?\z"


def read_landed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read landed files packed into a single Parquet table, a layout suited to many small files."""
    return spark.read.schema(to_ddl(LANDED_COLUMNS)).parquet(
        table_path(folder, LANDED_TABLE)
    )


class LandingFolder(Folder):
    """A landing folder for department files, scanned recursively.

    A file name is its feed name followed only by digits and separators: ``user_job.csv``,
    ``order_data2.csv`` or ``order_data_20240101-20240630.csv``.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._spark = spark

    def listing(self) -> DataFrame:
        """List each file's ``file_id``, ``path``, ``landed_at``, ``size``, ``location`` and ``feed`` without opening it."""
        return self.packed().drop("content")

    def packed(self) -> DataFrame:
        """Return the listing with each file's full binary ``content``."""
        scan = (
            self._spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(escape_glob_paths([self.root]))
        )
        raw_files = project(
            scan,
            "content",
            location="path",
            changed="modificationTime",
            size="length",
            file_id=SCANNED_FILE_ID,
        )
        # Spark lists zero-byte files but returns no rows for them.
        scanned_paths = set(
            raw_files.select("location").toArrow()["location"].to_pylist()
        )
        empty_paths = [
            path
            for path in map(_normalize_uri, scan.inputFiles())
            if path not in scanned_paths
        ]
        if empty_paths:
            modified_times = pa.array(
                [self.modified_at(path.removeprefix(self.root)) for path in empty_paths]
            )
            empty_files = self._spark.createDataFrame(
                pa.table({"location": empty_paths, "changed": modified_times})
            )
            empty_files = project(
                empty_files,
                "*",
                content="X''",
                size="0L",
                file_id="xxhash64(location, changed)",
            )
            raw_files = raw_files.unionByName(empty_files)
        relative_path = f"substring(location, {len(self.root) + 2})"
        files = project(
            raw_files,
            "* EXCEPT (changed)",
            path=relative_path,
            landed_at="CAST(changed AS timestamp_ntz)",
        )
        return project(
            files,
            "*",
            feed=f"nullif(regexp_extract({_FILE_NAME_EXPR}, r'{_FEED_NAME_PATTERN}', 1), '')",
        )


def escape_glob_paths(locations: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that Spark's readers treat the paths literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location) for location in locations]


def with_path_metadata(files: DataFrame) -> DataFrame:
    """Add columns derived from the path: ``drop_name``, lowercase ``format`` and, if not already present, ``feed``."""
    if "feed" not in files.columns:
        files = project(
            files,
            "*",
            feed=f"nullif(regexp_extract({_FILE_NAME_EXPR}, r'(?s)(.*)_', 1), '')",
        )
    extension = rf"regexp_extract({_FILE_NAME_EXPR}, r'\.([^.]*)\z', 1)"
    return with_sql_columns(
        files,
        drop_name="substring_index(path, '/', 1)",
        format=f"nullif(lower({extension}), '')",
    )


def _normalize_uri(uri: str) -> str:
    return unquote(re.sub(r"\A([^/]+:)///", r"\1/", uri))
