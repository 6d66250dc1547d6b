"""Extract cell values from file formats that Spark cannot parse from a binary column.

This is the only Python code that runs on executors during ingestion. It emits raw strings; column
naming, type casting, routing and logging are left to Spark.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

# A header row followed by the data rows.
Grid = list[Sequence[str | None]]

CHUNK_ROWS = 20_000
CHUNK_COLUMNS = {
    "error": "string",
    "header": "array<string>",
    "first_row": "bigint",
    "chunk": "array<array<string>>",
}
_CHUNK_ARROW_TYPES = {
    "error": pa.string(),
    "header": pa.list_(pa.string()),
    "first_row": pa.int64(),
    "chunk": pa.list_(pa.list_(pa.string())),
}


class _FirstTableParser(HTMLParser):
    """Collects cell text from the first HTML table. A new cell or row implicitly closes the previous one."""

    def __init__(self):
        super().__init__()
        self.rows: list[list[list[str]]] | None = None
        self._depth = 0
        self._row = self._cell = None

    def handle_starttag(self, tag, attrs):
        if tag == "table" and (self._depth or self.rows is None):
            self.rows = self.rows or []
            self._depth += 1
        elif self._depth == 1 and tag == "tr":
            self._row = self._cell = None
        elif self._depth == 1 and tag in ("td", "th"):
            if self._row is None:
                self._row = []
                self.rows.append(self._row)
            self._cell = []
            self._row.append(self._cell)

    def handle_endtag(self, tag):
        if self._depth == 1 and tag in ("td", "th"):
            self._cell = None
        elif self._depth == 1 and tag in ("tr", "thead", "tbody", "tfoot", "table"):
            self._row = self._cell = None
        if self._depth and tag == "table":
            self._depth -= 1

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)


def html_grid(content: bytes) -> Grid:
    """Parse the first HTML table, stripping tags, decoding entities and collapsing ASCII whitespace."""
    parser = _FirstTableParser()
    parser.feed(content.decode("utf-8-sig"))
    parser.close()
    if parser.rows is None:
        raise ValueError("the page has no table")
    return [
        [re.sub(r"\s+", " ", "".join(cell), flags=re.ASCII).strip(" ") for cell in row]
        for row in parser.rows
    ]


def workbook_grid(content: bytes) -> Grid:
    """Parse the first sheet of an XLSX workbook. Numbers and dates are returned as their raw stored values."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:

        def read_xml_part(target: str) -> ElementTree.Element:
            return ElementTree.fromstring(
                archive.read(
                    posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
                )
            )

        relationships = list(read_xml_part("_rels/workbook.xml.rels"))
        first_sheet = read_xml_part("workbook.xml").find("{*}sheets/{*}sheet")
        rel_id = next(
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        sheet = read_xml_part(
            next(rel.get("Target") for rel in relationships if rel.get("Id") == rel_id)
        )
        string_tables = [
            read_xml_part(rel.get("Target"))
            for rel in relationships
            if rel.get("Type").endswith("/sharedStrings")
        ]
    shared = [
        _extract_rich_text(item)
        for string_table in string_tables
        for item in string_table
    ]
    rows = (
        _parse_sheet_row(row, shared) for row in sheet.iterfind("{*}sheetData/{*}row")
    )
    return [row for row in rows if row]


def _parse_sheet_row(row: ElementTree.Element, shared: list[str]) -> list[str | None]:
    values: list[str | None] = []
    for cell in row.iterfind("{*}c"):
        column_number = 0
        for letter in cell.get("r", "")[:3].rstrip("0123456789"):
            column_number = column_number * 26 + ord(letter) - ord("A") + 1
        values.extend([None] * (column_number - 1 - len(values)))
        cell_type = cell.get("t")
        value = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            value = "".join(map(_extract_rich_text, cell.iterfind("{*}is")))
        elif cell_type == "s" and value:
            value = shared[int(value)]
        values.append(None if cell_type == "e" else value)
    return values if any(text is not None for text in values) else []


def _extract_rich_text(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )


def parquet_grid(content: bytes) -> Grid:
    """Read a Parquet file as strings. Doubles use their shortest decimal form and timestamps include microseconds."""
    table = pq.ParquetFile(pa.BufferReader(content)).read(use_threads=False)
    return [
        table.column_names,
        *zip(*map(_column_to_strings, table.columns), strict=True),
    ]


def _column_to_strings(column: pa.ChunkedArray) -> Sequence[str | None]:
    if pa.types.is_nested(column.type):
        return [None if value is None else str(value) for value in column.to_pylist()]
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.timestamp("us"), safe=False)
    elif pa.types.is_floating(column.type):
        column = pc.if_else(pc.is_nan(column), None, column)
    return column.cast(pa.large_string()).to_numpy()


GRID_READERS = {"html": html_grid, "xlsx": workbook_grid, "parquet": parquet_grid}


def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each file's ``content`` with chunks of parsed rows, or with one ``error`` row if parsing fails.

    Files in other formats pass through with their content unchanged.
    """
    for batch in batches:
        has_reader = pc.is_in(batch["format"], pa.array(list(GRID_READERS)))
        passthrough_content = pc.if_else(has_reader, None, batch["content"])
        files = batch.drop_columns(["content"]).append_column(
            "content", passthrough_content
        )
        chunks, buffered_row_count = [], 0
        for file_index, (file_format, content) in enumerate(
            zip(batch["format"].to_pylist(), batch["content"], strict=True)
        ):
            if file_format not in GRID_READERS:
                chunks.append((file_index, None, None, None, None))
                continue
            for chunk in _parse_into_chunks(file_format, content.as_py()):
                chunks.append((file_index, *chunk))
                buffered_row_count += len(chunk[-1])
                if buffered_row_count >= CHUNK_ROWS:
                    yield _to_record_batch(files, chunks)
                    chunks, buffered_row_count = [], 0
        if chunks:
            yield _to_record_batch(files, chunks)


def _parse_into_chunks(kind: str, content: bytes) -> list[tuple]:
    try:
        header, *rows = GRID_READERS[kind](content) or [[]]
    except MemoryError:
        # Running out of memory is an executor failure, not a bad file, so let Spark retry the task.
        raise
    except Exception as error:
        return [
            (
                f"{type(error).__name__}: {error}" if content else "empty file",
                None,
                0,
                [],
            )
        ]
    return [
        (None, header, start, rows[start : start + CHUNK_ROWS])
        for start in range(0, len(rows) or 1, CHUNK_ROWS)
    ]


def _to_record_batch(files: pa.RecordBatch, chunks: list[tuple]) -> pa.RecordBatch:
    file_indices, *columns = zip(*chunks, strict=True)
    batch = files.take(list(file_indices))
    for (name, arrow_type), values in zip(
        _CHUNK_ARROW_TYPES.items(), columns, strict=True
    ):
        batch = batch.append_column(name, pa.array(values, arrow_type))
    return batch
