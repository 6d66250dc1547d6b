"""Simple single-process reference reader for landed files, used to verify ingestion results."""

import csv
import html
import io
import json
import re
import zipfile
from collections import Counter
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from tests.helpers import read_rows
from tillhouse.sources.feeds import FEEDS


@dataclass
class ParsedFile:
    file_id: int
    path: str
    landed_at: datetime
    feed: str | None
    format: str | None
    readable: bool = False
    tabbed: bool = False
    records: list = field(default_factory=list)

    @property
    def status(self):
        if self.feed not in FEEDS or self.format not in _READERS:
            return "skipped"
        return "loaded" if self.readable else "failed"

    @property
    def columns(self):
        return {name for record in self.records for name in record} - {"unnamed_0"}

    @property
    def staged_rows(self):
        if self.status != "loaded":
            return []
        schema = {**FEEDS[self.feed].columns, "unnamed_0": "bigint"}
        metadata = {
            "file_id": self.file_id,
            "loaded_at": self.landed_at,
            "repaired": self.tabbed,
        }
        return [
            {
                name: _cast_value(record.get(name), dtype)
                for name, dtype in schema.items()
            }
            | metadata
            for record in self.records
        ]


def read_files(folder):
    files = []
    for row in read_rows(folder, "landed_files"):
        name = row["path"].split("/")[-1]
        content = row.pop("content")
        file = ParsedFile(
            **row,
            feed=name.rpartition("_")[0] or None,
            format=name.split(".")[-1].lower() if "." in name else None,
        )
        if file.format in _READERS and content:
            try:
                records = _READERS[file.format](content)
            except (ValueError, OSError, zipfile.BadZipFile):
                pass
            else:
                file.readable, file.tabbed = (
                    True,
                    file.format == "csv" and _is_tab_delimited(content),
                )
                file.records = [
                    {
                        _normalize_header(key): None if value == "" else value
                        for key, value in r.items()
                    }
                    for r in records
                ]
        files.append(file)
    return files


def status_by_feed(folder):
    """Return each feed's file counts by status, row count, and landing time of its latest loaded file."""
    all_files = read_files(folder)
    expected = []
    for feed in FEEDS:
        files = [file for file in all_files if file.feed == feed]
        statuses = Counter(file.status for file in files)
        last_landed_at = max(
            (file.landed_at for file in files if file.status == "loaded"), default=None
        )
        row_count = sum(len(file.staged_rows) for file in files)
        expected.append(
            (
                feed,
                statuses["loaded"],
                statuses["failed"],
                statuses["skipped"],
                row_count,
                last_landed_at,
            )
        )
    return expected


def _normalize_header(header):
    return (
        re.sub("[^a-z0-9_]", "", header.lower().replace(" ", "_"))
        if header
        else "unnamed_0"
    )


def _cast_value(value, dtype):
    if value is None or dtype == "string" or isinstance(value, date):
        return value
    try:
        if dtype == "date":
            return (
                date.fromisoformat(value)
                if isinstance(value, str)
                else date(1899, 12, 30) + timedelta(int(value))
            )
        if dtype == "timestamp_ntz":
            return datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
        return (
            Decimal(str(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if dtype.startswith("decimal")
            else int(value)
        )
    except (ValueError, ArithmeticError):
        return None


def _grid_to_records(grid):
    header, *rows = grid
    return [
        {name: row[i] if i < len(row) else None for i, name in enumerate(header)}
        for row in rows
    ]


def _is_tab_delimited(content):
    header = content.split(b"\n")[0]
    return b"\t" in header and b"," not in header


def _read_csv(content):
    text = content.decode("utf-8-sig")
    if _is_tab_delimited(content):
        return _grid_to_records(
            [line.split("\t") for line in re.split("\r?\n", text) if line]
        )
    return _grid_to_records(list(csv.reader(io.StringIO(text, newline=""))))


def _read_json(content):
    document = json.loads(content)
    if isinstance(document, list):
        return document
    if not document or next(iter(document)).isdigit():
        return list(document.values())
    rows = {}
    for name, column in document.items():
        for key, value in (
            enumerate(column) if isinstance(column, list) else column.items()
        ):
            rows.setdefault(int(key), {})[name] = value
    return [rows[key] for key in sorted(rows)]


def _read_html(content):
    table = re.search("(?is)<table.*?</table>", content.decode())
    if not table:
        raise ValueError("no table")
    rows = [
        re.split(r"(?i)<t[dh]\b[^>]*>", row)[1:]
        for row in re.split("(?i)<tr>", table.group())[1:]
    ]
    return _grid_to_records(
        [
            [
                re.sub(
                    "[ \t\r\n]+", " ", html.unescape(re.sub("<[^>]*>", "", c))
                ).strip(" ")
                for c in row
            ]
            for row in rows
        ]
    )


def _read_xlsx(content):
    workbook = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.rpartition("/")[2]: workbook.read(name).decode()
        for name in workbook.namelist()
    }
    relationship_id = re.search('r:id="(.*?)"', parts["workbook.xml"]).group(1)
    sheet = re.search(
        f'Id="{relationship_id}"[^>]*Target="[^"]*/([^"/]*)"',
        parts["workbook.xml.rels"],
    ).group(1)
    shared_strings = re.findall("(?s)<si>(.*?)</si>", parts["sharedStrings.xml"])
    grid = []
    for row in re.findall("(?s)<row .*?</row>", parts[sheet]):
        cells = {}
        for column_letter, attributes, cell_xml in re.findall(
            r'(?s)<c r="([A-Z])\d+"([^>]*)>(.*?)</c>', row
        ):
            cell_xml = (
                shared_strings[int(cell_xml[3:-4])]
                if 't="s"' in attributes
                else cell_xml
            )
            text = html.unescape(re.sub("<[^>]*>", "", cell_xml))
            cells[ord(column_letter) - 65] = (
                text if "t=" in attributes else Decimal(text)
            )
        grid.append([cells.get(i) for i in range(max(cells) + 1)])
    return _grid_to_records(grid)


_READERS = {
    "csv": _read_csv,
    "json": _read_json,
    "html": _read_html,
    "xlsx": _read_xlsx,
    "parquet": lambda content: pq.read_table(io.BytesIO(content)).to_pylist(),
}
