"""SQL expression builders for decoded rows, stored as parallel string arrays of column ``names`` and ``cells``."""

import re

from tillhouse.functions.dates import ISO_DATE, parse_iso_date

ROW_INDEX_COLUMN = "unnamed_0"

INTEGER = "[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]{1,3})?"
TIMESTAMP = f"{ISO_DATE} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"

# Excel serial dates count days from this epoch, up to 9999-12-31.
_WORKBOOK_EPOCH = "1899-12-30"
_WORKBOOK_SERIAL_LIMIT = 2958466


def decode_utf8(content: str) -> str:
    """Build SQL that decodes bytes as UTF-8 and strips the byte order mark. Invalid UTF-8 yields null."""
    return f"try_validate_utf8(string(if(startswith({content}, X'EFBBBF'), substring({content}, 4), {content})))"


def column_name(header: str) -> str:
    """Build SQL that normalizes a header (``Order Id*`` to ``order_id``). Missing headers map to the row index."""
    normalized = f"regexp_replace(replace(lower({header}), ' ', '_'), '[^a-z0-9_]', '')"
    return f"if({header} <> '', {normalized}, '{ROW_INDEX_COLUMN}')"


def normalize_header(header: str | None) -> str:
    """Apply the rules of :func:`column_name` to a header known before the file's rows are read."""
    return (
        re.sub("[^a-z0-9_]", "", header.lower().replace(" ", "_"))
        if header
        else ROW_INDEX_COLUMN
    )


def cell_value_sql(name: str) -> str:
    """Build SQL that reads the first column with this name. A missing column or missing/empty cell yields null."""
    return f"nullif(get(cells, int(array_position(names, {name})) - 1), '')"


def cast_cell(text: str, data_type: str, file_format: str = "format") -> str:
    """Build SQL that casts a cell to ``data_type``, or null if invalid. ``file_format`` is a SQL expression."""
    if data_type == "string":
        return text
    if data_type == "date":
        return f"coalesce({parse_iso_date(text)}, date({_parse_native_timestamp(text, file_format)}))"
    if data_type == "timestamp_ntz":
        return f"coalesce(try_cast({_null_unless_matches(text, TIMESTAMP)} AS timestamp_ntz), {_parse_native_timestamp(text, file_format)})"
    if data_type.startswith("decimal"):
        return _parse_number(text, data_type)
    # Exports write integers as 3.0 when the column has nulls. Accept those, but reject fractions such as 3.5.
    decimal_sql = _parse_number(text, "decimal(38,18)")
    integral_sql = f"if({decimal_sql} = floor({decimal_sql}), {decimal_sql}, NULL)"
    return f"coalesce(try_cast({_null_unless_matches(text, INTEGER)} AS {data_type}), try_cast({integral_sql} AS {data_type}))"


def _null_unless_matches(text: str, pattern: str) -> str:
    return rf"if({text} RLIKE r'\A{pattern}\z', {text}, NULL)"


def _parse_number(text: str, data_type: str) -> str:
    return f"try_cast({_null_unless_matches(text, f' *{NUMBER_PATTERN} *')} AS {data_type})"


def _parse_native_timestamp(text: str, file_format: str) -> str:
    """Build SQL that parses a format's native timestamp: an Excel serial date or a Parquet timestamp."""
    days = f"double({_null_unless_matches(text, NUMBER_PATTERN)})"
    seconds = f"if({days} >= 0 AND {days} < {_WORKBOOK_SERIAL_LIMIT}, bigint(round({days} * 86400)), NULL)"
    workbook_timestamp = (
        f"TIMESTAMP_NTZ '{_WORKBOOK_EPOCH}' + {seconds} * INTERVAL 1 SECOND"
    )
    with_microseconds = _null_unless_matches(text, TIMESTAMP + r"\.[0-9]{6}")
    parquet_timestamp = f"try_cast({with_microseconds} AS timestamp_ntz)"
    return f"CASE {file_format} WHEN 'xlsx' THEN {workbook_timestamp} WHEN 'parquet' THEN {parquet_timestamp} END"
