"""Decode landed files of any supported format into rows with a common schema, in a single scan."""

from collections.abc import Collection, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tillhouse.operators.frames import (
    to_ddl,
    in_list_sql,
    project,
    repartition_if_small,
)
from tillhouse.sources import unpack
from tillhouse.sources.cells import column_name
from tillhouse.sources.csv_files import split_csv_record, with_csv_records
from tillhouse.sources.json_files import with_json_records

FORMATS = ("csv", "json", *unpack.GRID_READERS)
FILE_COLUMNS = ("file_id", "feed", "format", "landed_at")

# Serialize the module with each job, so executors need pyarrow but not this package.
cloudpickle.register_pickle_by_value(unpack)


def decode(
    files: DataFrame, formats: Collection[str] = FORMATS, carry: Sequence[str] = ()
) -> DataFrame:
    """Decode files in the given ``formats`` into one row per record, passing through the ``carry`` columns.

    ``files`` must include path metadata. Each output row has its index ``row_no``, normalized column
    ``names`` and string ``cells``. A file that has no data rows or is unreadable yields one row with
    a null ``row_no``; for an unreadable file, ``error`` holds the reason.
    """
    if unsupported := set(formats) - set(FORMATS):
        raise ValueError(f"Unsupported formats: {sorted(unsupported)}")
    files = files.filter(in_list_sql("format", formats)).selectExpr(
        *FILE_COLUMNS, *carry, "content"
    )
    if set(formats) & unpack.GRID_READERS.keys():
        unpacked_schema = to_ddl(dict(files.dtypes) | unpack.CHUNK_COLUMNS)
        files = repartition_if_small(files, "file_id").mapInArrow(
            unpack.unpack_batches, unpacked_schema
        )
    else:
        files = project(
            files,
            "*",
            **{
                name: f"CAST(NULL AS {data_type})"
                for name, data_type in unpack.CHUNK_COLUMNS.items()
            },
        )
    parsed_files = project(
        with_json_records(with_csv_records(files)),
        *FILE_COLUMNS,
        *carry,
        "repaired",
        error="CASE format WHEN 'csv' THEN csv_error WHEN 'json' THEN json_error ELSE error END",
        file_names=_normalize_headers_sql("coalesce(header, csv_header)"),
        parts=f"""coalesce(
            transform(csv_records, (record, place) -> {_record_struct("place", record="record")}),
            transform(json_records, found -> {_record_struct("found.row_no", headers="found.headers", texts="found.texts")}),
            transform(chunk, (texts, place) -> {_record_struct("first_row + place", texts="texts")})
        )""",
    )
    return project(
        parsed_files.selectExpr("* EXCEPT (parts)", "inline_outer(parts)"),
        "* EXCEPT (file_names, record, headers, texts)",
        names=f"coalesce(file_names, {_normalize_headers_sql('headers')})",
        cells=f"coalesce(texts, {split_csv_record('record')})",
    )


def _record_struct(
    row_no: str, record: str = "NULL", headers: str = "NULL", texts: str = "NULL"
) -> str:
    """Return SQL for a struct holding a raw CSV record or cell values. Without ``headers``, the file's headers apply."""
    return f"""named_struct(
        'row_no', bigint({row_no}), 'record', string({record}),
        'headers', CAST({headers} AS array<string>), 'texts', CAST({texts} AS array<string>)
    )"""


def _normalize_headers_sql(headers: str) -> str:
    return f"transform({headers}, text -> {column_name('text')})"
