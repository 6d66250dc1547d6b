"""Serialize small tables to each landing file format. Each table is given as a header and a list of rows."""

import csv
import io
import json
import zipfile
from html import escape

import pyarrow as pa
import pyarrow.parquet as pq

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

JSON_LAYOUTS = ("records", "numbered_records", "column_lists", "numbered_columns")


def as_csv(header, rows, line_end="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [["", *header], *([index, *row] for index, row in enumerate(rows))]
    )
    return buffer.getvalue().encode()


def as_json(header, rows, layout):
    records = [
        {
            name: value
            for name, value in zip(header, row, strict=True)
            if value is not None
        }
        for row in rows
    ]
    payload_by_layout = {
        "records": records,
        "numbered_records": dict(enumerate(records)),
        "column_lists": {
            name: [record.get(name) for record in records] for name in header
        },
        "numbered_columns": {
            name: {index: record.get(name) for index, record in enumerate(records)}
            for name in header
        },
    }
    return json.dumps(payload_by_layout[layout], indent=1).encode()


def as_html(header, rows):
    head = "".join(f"<th>{escape(name)}</th>" for name in header)
    body = "".join(
        f"<TR><th>{index}</th>"
        + "".join(f"<TD class=v><b>{escape(cell or '')}</b>" for cell in row)
        for index, row in enumerate(rows)
    )
    return f"<html><table><tr><th></th>{head}</tr>{body}</table><table><tr><td>second</td></tr></table>".encode()


def as_parquet(header, rows):
    buffer = io.BytesIO()
    pq.write_table(
        pa.table(
            {name: [row[index] for row in rows] for index, name in enumerate(header)}
        ),
        buffer,
    )
    return buffer.getvalue()


def as_workbook(header, rows, shared_strings=True):
    """Serialize a table to XLSX. The data is in the first sheet, but deliberately not in the part named sheet1."""
    string_table = []

    def render_cell(cell_ref, value):
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        string_table.append(f"<si>{text}</si>")
        if shared_strings:
            return f'<c r="{cell_ref}" t="s"><v>{len(string_table) - 1}</v></c>'
        return f'<c r="{cell_ref}" t="inlineStr"><is>{text}</is></c>'

    sheet_rows = [[None, *header], *([index, *row] for index, row in enumerate(rows))]
    sheet_data = ""
    for row_number, row in enumerate(sheet_rows, start=1):
        cells = "".join(
            render_cell(f"{chr(65 + column)}{row_number}", value)
            for column, value in enumerate(row)
        )
        sheet_data += f'<row r="{row_number}">{cells}</row>'
    relationships = {
        "a": ("worksheet", "worksheets/sheet1.xml"),
        "b": ("worksheet", "/xl/worksheets/data.xml"),
        "c": ("sharedStrings", "sharedStrings.xml"),
    }
    sheets = '<sheets><sheet r:id="b"/><sheet r:id="a"/></sheets>'
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{sheets}</workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        + "".join(
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in relationships.items()
        )
        + "</Relationships>",
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/data.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(string_table)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
