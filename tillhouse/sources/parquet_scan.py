"""Read Parquet files of any size by row group. Files with matching column names and types share a scan."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.operators.frames import aliased_exprs, project, union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.cells import normalize_header, cast_cell
from tillhouse.sources.landing import SCANNED_FILE_ID, escape_glob_paths
from tillhouse.sources.scans import ListedFile, group_by_key
from tillhouse.storage.folder import Folder

_PARQUET_MAGIC = b"PAR1"
_UNSIGNED_TO_SPARK_TYPE = {8: "smallint", 16: "int", 32: "bigint", 64: "decimal(20,0)"}


class _StoredColumn(NamedTuple):
    """A column's quoted name and Spark type in a file. Spark reads nanosecond timestamps as bigint."""

    name: str
    kind: str
    in_nanoseconds: bool = False


@dataclass
class ParquetFile(ListedFile):
    row_count: int = 0
    stored: dict[str, _StoredColumn] = field(default_factory=dict)


def survey(spark: SparkSession, files: Sequence[ParquetFile]) -> None:
    """Read each file's footer, then scan the file to verify that the readable row count matches it."""
    run_concurrently(spark, [partial(_read_footer, spark, file) for file in files])
    if not (files := [file for file in files if not file.error]):
        return
    row_hashes = union_all(
        project(scan, "file_id", checksum="xxhash64(* EXCEPT (file_id))")
        for _, scan in _scan_by_schema(spark, files, True)
    )
    totals = row_hashes.groupBy("file_id").agg(
        *aliased_exprs(readable="count(*)", checksum="bit_xor(checksum)")
    )
    totals_by_file = {file_id: summary for file_id, *summary in totals.collect()}
    for file in files:
        readable_count, checksum = totals_by_file.get(file.file_id, (0, 0))
        file.digest += f"{checksum:+x}"
        if readable_count != file.row_count:
            file.error = f"only {readable_count} of {file.row_count} rows can be read"


def rows(spark: SparkSession, files: Sequence[ParquetFile]) -> DataFrame:
    """Read one feed's surveyed files as typed rows with ``file_id`` and ``row_no``."""
    return union_all(
        project(
            scan,
            "file_id",
            "row_no",
            **{name: _cast_column_expr(file, name) for name in file.columns},
        )
        for file, scan in _scan_by_schema(spark, files, False)
    )


def _read_footer(spark: SparkSession, file: ParquetFile) -> None:
    parent, _, name = file.location.rpartition("/")
    folder = Folder(spark, parent)
    trailer = folder.read_bytes(name, max(file.size - 8, 0))
    footer_offset = file.size - 8 - int.from_bytes(trailer[:4], "little")
    if footer_offset < len(_PARQUET_MAGIC) or not trailer.endswith(_PARQUET_MAGIC):
        file.error = "not a whole Parquet file"
        return
    footer = folder.read_bytes(name, footer_offset)
    try:
        metadata = pq.read_metadata(pa.BufferReader(_PARQUET_MAGIC + footer))
        int96_columns = {
            column.name for column in metadata.schema if column.physical_type == "INT96"
        }
        for column in metadata.schema.to_arrow_schema():
            if (
                declared_name := normalize_header(column.name)
            ) in file.columns.keys() - file.stored.keys():
                arrow_type = (
                    pa.timestamp("us", "UTC")
                    if column.name in int96_columns
                    else column.type
                )
                file.stored[declared_name] = _to_stored_column(
                    f"`{column.name.replace('`', '``')}`", arrow_type
                )
    except (pa.ArrowException, OSError, PySparkTypeError) as error:
        file.error = f"{type(error).__name__}: {error}"
    else:
        file.row_count, file.digest = metadata.num_rows, sha256(footer).hexdigest()


def _to_stored_column(name: str, kind: pa.DataType) -> _StoredColumn:
    if pa.types.is_unsigned_integer(kind):
        return _StoredColumn(name, _UNSIGNED_TO_SPARK_TYPE[kind.bit_width])
    if pa.types.is_timestamp(kind) and kind.unit == "ns":
        return _StoredColumn(name, "bigint", in_nanoseconds=True)
    return _StoredColumn(
        name,
        "int" if pa.types.is_null(kind) else from_arrow_type(kind, True).simpleString(),
    )


def _scan_by_schema(
    spark: SparkSession, files: Sequence[ParquetFile], ignore_corrupt: bool
) -> list[tuple[ParquetFile, DataFrame]]:
    """Group files by schema and return a representative file and a scan per group, using the declared column names."""
    scans = []
    for group in group_by_key(files, lambda file: frozenset(file.stored.items())):
        stored_columns = dict(sorted(group[0].stored.items()))
        schema = (
            ", ".join(
                f"{column.name} {column.kind}" for column in stored_columns.values()
            )
            or "_absent int"
        )
        reader = spark.read.schema(schema).option("ignoreCorruptFiles", ignore_corrupt)
        scan = reader.parquet(*escape_glob_paths(file.location for file in group))
        aliases = {
            declared_name: column.name
            for declared_name, column in stored_columns.items()
        }
        scans.append(
            (
                group[0],
                project(
                    scan,
                    file_id=SCANNED_FILE_ID,
                    row_no="_metadata.row_index",
                    **aliases,
                ),
            )
        )
    return scans


def _cast_column_expr(file: ParquetFile, name: str) -> str:
    """Return SQL that casts a stored column to its declared type. Only uncommon type pairs are cast via string."""
    target_type = file.columns[name]
    column = file.stored.get(name)
    if column is None:
        return f"CAST(NULL AS {target_type})"
    is_float = column.kind in ("float", "double")
    if column.in_nanoseconds or column.kind.startswith("timestamp"):
        timestamp_expr = (
            f"timestamp_micros({name} DIV 1000)" if column.in_nanoseconds else name
        )
        if target_type in ("date", "timestamp_ntz"):
            return f"CAST({timestamp_expr} AS {target_type})"
        string_expr = f"date_format({timestamp_expr}, 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
    elif (
        column.kind == target_type != "string"
        or column.kind == "double"
        and target_type.startswith("decimal")
    ):
        return f"try_cast({name} AS {target_type})"
    elif is_float:
        integer_expr = f"try_cast({name} AS bigint)"
        string_expr = f"CASE WHEN {name} = {integer_expr} THEN string({integer_expr}) WHEN NOT isnan({name}) THEN string({name}) END"
    else:
        string_expr = f"nullif(string({name}), '')"
    return cast_cell(string_expr, target_type, "'parquet'")
