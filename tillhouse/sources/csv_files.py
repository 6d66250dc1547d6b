"""Parse CSV files stored in a binary column, which Spark's CSV reader cannot read."""

from pyspark.sql import DataFrame

from tillhouse.operators.frames import project
from tillhouse.sources.cells import decode_utf8

# All quantifiers are possessive, which avoids backtracking and stack overflows on long cells.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = f"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
# An unclosed quote turns the rest of the file into a single malformed record.
_RECORD_OR_REMAINDER_PATTERN = rf"\G({_RECORD_PATTERN}|(?s:.++))(?:\r?\n|\z)"

NOT_TEXT = "not UTF-8 text"
EMPTY = "empty file"
CUT_OFF = "ends inside a quoted cell"


def with_csv_records(files: DataFrame) -> DataFrame:
    """Add ``csv_header`` and ``csv_records`` for CSV files, or ``csv_error`` on failure. Blank lines are skipped.

    A file whose header has a tab and no comma is flagged as ``repaired``: its lines are split on
    tabs, and quote characters are treated as literals.
    """
    decoded = project(files, "*", text=decode_utf8("if(format = 'csv', content, NULL)"))
    flagged = project(
        decoded, "*", repaired=r"text RLIKE r'\A[^,\t\n]*+\t[^,\n]*+(?:\n|\z)'"
    )
    records_expr = rf"if(repaired, split(text, r'\r?\n'), regexp_extract_all(text, r'{_RECORD_OR_REMAINDER_PATTERN}', 1))"
    validated = project(
        project(
            flagged, "* EXCEPT (text)", records=f"array_remove({records_expr}, '')"
        ),
        "*",
        csv_header=split_csv_record("get(records, 0)"),
        csv_error=f"""CASE
            WHEN records IS NULL THEN '{NOT_TEXT}'
            WHEN size(records) = 0 THEN '{EMPTY}'
            WHEN NOT repaired AND NOT {is_complete_record("element_at(records, -1)")} THEN '{CUT_OFF}'
        END""",
    )
    data_records_expr = "if(csv_error IS NULL, slice(records, 2, size(records)), NULL)"
    return project(validated, "* EXCEPT (records)", csv_records=data_records_expr)


def is_complete_record(text: str) -> str:
    """Return a SQL predicate that is true if the text has no unclosed quoted cell."""
    return rf"(({text}) RLIKE r'\A{_RECORD_PATTERN}\z')"


def split_csv_record(record: str) -> str:
    """Return SQL that splits a record into cells. The row must include the file's ``repaired`` column."""
    stripped_expr = (
        rf"""regexp_replace(raw, r'\A"({_QUOTED_CONTENT_PATTERN})"', '$1')"""
    )
    unquoted_expr = (
        f"""if(startswith(raw, '"'), replace({stripped_expr}, '""', '"'), raw)"""
    )
    return rf"""CASE
        WHEN repaired THEN split({record}, '\t')
        WHEN NOT contains({record}, '"') THEN split({record}, ',')
        ELSE transform(regexp_extract_all({record} || ',', r'\G({_CELL_PATTERN}),', 1), raw -> {unquoted_expr})
    END"""
