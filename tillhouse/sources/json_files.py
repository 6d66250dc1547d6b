"""Parse tabular JSON in any of four layouts, using built-in functions and no shuffle.

A document is a list of records, an object of records keyed by row number, or an object of
columns that are lists or are keyed by row number. Schema inference is avoided because it would
create a field for every row number.
"""

from pyspark.sql import DataFrame

from tillhouse.operators.frames import project
from tillhouse.sources.cells import decode_utf8


def with_json_records(files: DataFrame) -> DataFrame:
    """Add ``json_records`` for JSON files, or ``json_error`` on failure. Each record lists only its own fields."""
    decoded = project(
        files,
        "*",
        text=rf"""btrim({decode_utf8("if(format = 'json', content, NULL)")}, ' \t\r\n')""",
    )
    # Wrap the document in an array to detect trailing content, which would not parse as a single element.
    is_single_document = "json_array_length('[' || text || ']') = 1"
    parsed = project(
        decoded,
        "* EXCEPT (text)",
        is_list="startswith(text, '[')",
        members=f"if({is_single_document}, {_json_entries_expr('text')}, NULL)",
    )
    with_layout = project(
        parsed, "*", by_record=r"is_list OR get(members, 0).key RLIKE r'\A[0-9]+\z'"
    )
    is_tabular = "forall(members, m -> startswith(m.value, '{') OR NOT by_record AND startswith(m.value, '['))"
    error_expr = f"""CASE
        WHEN members IS NULL THEN 'not a whole JSON document'
        WHEN {is_tabular} IS NOT TRUE THEN 'not a table'
    END"""
    return project(
        project(with_layout, "*", json_error=error_expr),
        "* EXCEPT (is_list, members, by_record)",
        json_records=f"if(json_error IS NULL, if(by_record, {_records_sql()}, {_transpose_columns_expr()}), NULL)",
    )


def _records_sql() -> str:
    record = _let_expr(
        "fields",
        _json_entries_expr("member.value"),
        _record("place", "fields.key", "fields.value"),
    )
    return f"transform(members, (member, place) -> {record})"


def _transpose_columns_expr() -> str:
    """Return SQL that transposes columns into records by sorting cells by row key and splitting where it changes."""
    cell_lambda = "(entry, down) -> struct(entry.key, across, down, member.key AS header, entry.value)"
    columns = f"transform(members, (member, across) -> transform({_json_entries_expr('member.value')}, {cell_lambda}))"
    row_boundaries = "filter(sequence(0, size(cells)), at -> NOT get(cells, at - 1).key <=> get(cells, at).key)"
    row_no = "coalesce(try_cast(fields[0].key AS bigint), array_min(fields.down))"
    record = _record(row_no, "fields.header", "fields.value")
    row = _let_expr("fields", "slice(cells, cut + 1, cuts[place + 1] - cut)", record)
    rows = f"transform(array_remove(cuts, size(cells)), (cut, place) -> {row})"
    return _let_expr(
        "cells",
        f"sort_array(flatten({columns}))",
        _let_expr("cuts", row_boundaries, rows),
    )


def _record(row_no: str, headers: str, values: str) -> str:
    return f"named_struct('row_no', bigint({row_no}), 'headers', {headers}, 'texts', {values})"


def _let_expr(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``value`` to ``name`` within ``body``, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _json_entries_expr(json: str) -> str:
    """Return SQL for an object's key-value pairs or an array's index-value pairs. Nested values remain JSON strings."""
    entry_lambda = (
        "(item, position) -> named_struct('key', string(position), 'value', item)"
    )
    array_entries = f"transform(from_json({json}, 'array<string>'), {entry_lambda})"
    object_entries = f"map_entries(from_json({json}, 'map<string, string>'))"
    return f"CASE WHEN startswith({json}, '[') THEN {array_entries} WHEN startswith({json}, '{{') THEN {object_entries} END"
