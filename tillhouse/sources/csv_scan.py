"""Read CSV files of any size in parallel, with one task per input split.

Spark's CSV reader cannot split a file with multiline cells, so such files are read as lines and
reassembled into records. To support this, the survey pass divides each split into *blocks* of
lines and determines which blocks start inside a quoted cell. A file is streamed by a single task
only if its header line has a bare carriage return, since its records may not end at line feeds.
"""

import csv
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from tillhouse.operators.frames import (
    literal_frame,
    with_sql_columns,
    aliased_exprs,
    project,
    union_all,
)
from tillhouse.sources.cells import normalize_header, cast_cell
from tillhouse.sources.csv_files import (
    CUT_OFF,
    EMPTY,
    NOT_TEXT,
    split_csv_record,
    is_complete_record,
)
from tillhouse.sources.landing import SCANNED_FILE_ID, escape_glob_paths
from tillhouse.sources.scans import ListedFile, group_by_key, assert_file_unchanged_expr

# Each task reads one split, so the low bits of this id are the row index within the split.
_LINE_INDEX_IN_SPLIT = f"monotonically_increasing_id() & {(1 << 33) - 1}"
# Column limit of Spark's CSV reader.
_MAX_COLUMNS = 20480
_BLOCK_LINES = 1 << 16
_BLOCK_COLUMNS = {
    "start": "bigint",
    "block": "bigint",
    "first_row": "bigint",
    "in_quotes": "boolean",
}


class _Block(NamedTuple):
    """A block of lines within the split at byte offset ``start``.

    ``first_row`` is the row number of the first record that starts in the block; the header is -1.
    """

    start: int
    block: int
    first_row: int
    in_quotes: bool


@dataclass
class CsvFile(ListedFile):
    names: list[str] = field(default_factory=list)
    options: dict[str, str | bool] = field(default_factory=dict)
    blocks: list[_Block] = field(default_factory=list)
    by_lines: bool = False

    @property
    def first_rows(self) -> dict[int, int]:
        """The first row number of each split, keyed by the split's byte offset."""
        return {
            block.start: block.first_row for block in self.blocks if block.block == 0
        }

    @property
    def positions(self) -> list[int | None]:
        """The 1-based header position of each feed column, or None if it is missing."""
        return [
            self.names.index(name) + 1 if name in self.names else None
            for name in self.columns
        ]


def survey(spark: SparkSession, files: Sequence[CsvFile]) -> None:
    """Scan the files as lines and populate their metadata in place from per-block summaries."""
    lines = with_sql_columns(_read_lines(spark, files), checksum="crc32(value)")
    mark_expr = "8 * place + 4 * int(line = '') + 2 * int(stays_open) + int(opens)"
    block_stats = lines.groupBy("file_id", "start", "block").agg(
        *aliased_exprs(
            lines="count(*)",
            filled="count_if(line <> '')",
            first_line="min_by(line, if(line <> '', place, NULL))",
            is_text="bool_and(is_valid_utf8(line))",
            irregular=r"bool_or(opens OR contains(line, '\r') OR line < '!' AND line RLIKE r'\A[\x00- ]+\z')",
            checksum="sum(checksum)",
            placed_checksum="sum(CAST(checksum * place AS decimal(20)))",
            marks=f"sort_array(collect_list(if(opens OR NOT stays_open OR line = '', int({mark_expr}), NULL)))",
        )
    )
    summaries = project(
        block_stats,
        "* EXCEPT (marks, first_line)",
        first_line="make_valid_utf8(first_line)",
        from_outside=_block_parse_state_sql(False),
        from_inside=_block_parse_state_sql(True),
    )
    blocks_by_file = {
        group[0].file_id: group
        for group in group_by_key(summaries.collect(), lambda block: block.file_id)
    }
    for file in files:
        _finalize_file_scan(
            spark,
            file,
            sorted(
                blocks_by_file.get(file.file_id, []),
                key=lambda block: (block.start, block.block),
            ),
        )


def rows(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Read one feed's surveyed files as typed rows with ``file_id`` and ``row_no``."""
    raw_rows = union_all(
        (
            _read_cells_from_lines(spark, group)
            if group[0].by_lines
            else _read_cells(spark, group)
        )
        for group in group_by_key(
            files, lambda file: (file.by_lines, str(file.options))
        )
    )
    cast_exprs = {
        name: cast_cell(name, data_type, "'csv'")
        for name, data_type in files[0].columns.items()
    }
    return project(raw_rows.filter("row_no >= 0"), "file_id", "row_no", **cast_exprs)


def _read_lines(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Read each ``line`` with its index in the block (``place``). ``value`` keeps any trailing carriage return."""
    text_df = spark.read.text(
        escape_glob_paths(file.location for file in files), lineSep="\n"
    )
    lines = project(
        text_df,
        "value",
        file_id=SCANNED_FILE_ID,
        start="_metadata.file_block_start",
        place=_LINE_INDEX_IN_SPLIT,
        line=_strip_carriage_return("value"),
    )
    return with_sql_columns(
        lines,
        block=f"place DIV {_BLOCK_LINES}",
        place=f"place % {_BLOCK_LINES}",
        # Whether the line ends inside a quoted cell when it starts outside one (opens) or inside one (stays_open).
        opens=f"""contains(line, '"') AND NOT {is_complete_record("line")}""",
        stays_open=f"""NOT (contains(line, '"') AND {is_complete_record("""'"' || line""")})""",
    )


def _strip_carriage_return(text: str) -> str:
    return rf"if(endswith({text}, '\r'), string(substring(binary({text}), 1, octet_length({text}) - 1)), {text})"


def _block_parse_state_sql(in_quotes: bool) -> str:
    """Return SQL for the number of ``records`` starting in a block and its final quote state, given the initial one.

    ``marks`` covers only lines that are blank or can change the quote state. From the lowest bit
    up, each mark packs ``opens``, ``stays_open``, a blank-line flag and the line index.
    """
    return f"""aggregate(
        marks,
        named_struct('inside', {int(in_quotes)}, 'place', -1L, 'continued', 0L),
        (seen, mark) -> named_struct(
            'inside', int(getbit(mark, seen.inside)),
            'place', mark DIV 8,
            'continued', seen.continued + seen.inside * (mark DIV 8 - seen.place - getbit(mark, 2))
        ),
        seen -> named_struct(
            'records', filled - seen.continued - seen.inside * (lines - 1 - seen.place),
            'in_quotes', seen.inside = 1
        )
    )"""


def _finalize_file_scan(
    spark: SparkSession, file: CsvFile, blocks: Sequence[Row]
) -> None:
    header = next((block.first_line for block in blocks if block.filled), "")
    file.repaired = "\t" in header and "," not in header
    line_count = record_count = checksum = weighted_checksum = 0
    in_quotes = False
    for block in blocks:
        file.blocks.append(
            _Block(block.start, block.block, record_count - 1, in_quotes)
        )
        checksum += block.checksum
        weighted_checksum += int(block.placed_checksum) + line_count * block.checksum
        parse_state = block.from_inside if in_quotes else block.from_outside
        records_started, in_quotes = (
            (block.filled, False) if file.repaired else parse_state
        )
        line_count = line_count + block.lines
        record_count = record_count + records_started
    file.digest = f"{file.size:x}-{checksum:x}-{weighted_checksum:x}"
    if not all(block.is_text for block in blocks):
        file.error = NOT_TEXT
    elif not record_count:
        file.error = EMPTY
    elif in_quotes:
        file.error = CUT_OFF
    else:
        file.options = {"sep": "\t", "quote": ""} if file.repaired else {"escape": '"'}
        file.options["multiLine"] = any(block.irregular for block in blocks)
        file.by_lines = file.options["multiLine"] and "\r" not in header
        file.names = [
            normalize_header(text) for text in _parse_headers(spark, file, header)
        ]


def _parse_headers(
    spark: SparkSession, file: CsvFile, first_line: str
) -> Sequence[str | None]:
    if file.repaired:
        return first_line.split("\t")
    try:
        return next(csv.reader([first_line], strict=True))
    except csv.Error:
        # The header spans multiple lines.
        cells = _scan_csv(spark, [file], _MAX_COLUMNS).first()
        return cells[: max(index for index, cell in enumerate(cells) if cell) + 1]


def _scan_csv(spark: SparkSession, files: Sequence[CsvFile], width: int) -> DataFrame:
    reader = spark.read.schema(
        ", ".join(f"cell_{index} string" for index in range(width))
    )
    return reader.options(**files[0].options).csv(
        escape_glob_paths(file.location for file in files)
    )


def _read_cells(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Read files by position in a single scan, then map positions to columns using each file's header."""
    column_names = list(files[0].columns)
    scan = _scan_csv(spark, files, max(len(file.names) for file in files))
    layouts = [
        (file.file_id, *split, file.positions)
        for file in files
        for split in file.first_rows.items()
    ]
    splits = literal_frame(
        spark,
        layouts,
        {
            "file_id": "bigint",
            "start": "bigint",
            "first_row": "bigint",
            "positions": "array<int>",
        },
    )
    indexed = project(
        scan,
        "*",
        file_id=SCANNED_FILE_ID,
        start="_metadata.file_block_start",
        place=_LINE_INDEX_IN_SPLIT,
    )
    cells = ", ".join(scan.columns)
    column_exprs = {
        name: f"nullif(elt(positions[{index}], {cells}), '')"
        for index, name in enumerate(column_names)
    }
    row_no = f"{assert_file_unchanged_expr('first_row')} + place"
    return project(
        indexed.join(splits, ["file_id", "start"], "left"),
        "file_id",
        row_no=row_no,
        **column_exprs,
    )


def _read_cells_from_lines(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Read cells like :func:`_read_cells`, but from text lines. Only multiline records are aggregated."""
    lines = _read_numbered_lines(spark, files)
    fragments = lines.filter("NOT is_whole").groupBy("file_id", "row_no")
    sorted_lines_expr = "sort_array(collect_list(struct(split, block, place, value)))"
    reassembled = fragments.agg(
        *aliased_exprs(value=rf"array_join({sorted_lines_expr}.value, '\n')")
    )
    records = with_sql_columns(
        lines.filter("is_whole").select(reassembled.columns).union(reassembled),
        record=_strip_carriage_return("value"),
    )
    layouts = literal_frame(
        spark,
        [(file.file_id, file.repaired, file.positions) for file in files],
        {"file_id": "bigint", "repaired": "boolean", "positions": "array<int>"},
    )
    parsed = with_sql_columns(
        records.join(layouts, "file_id", "left"), cells=split_csv_record("record")
    )
    column_exprs = {
        name: f"nullif(get(cells, positions[{index}] - 1), '')"
        for index, name in enumerate(files[0].columns)
    }
    return project(parsed, "file_id", "row_no", **column_exprs)


def _read_numbered_lines(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Read lines with their record's ``row_no`` and flag single-line records. Each task processes one split."""
    splits = [
        (file, blocks)
        for file in files
        for blocks in group_by_key(file.blocks, lambda block: block.start)
    ]
    block_metadata = literal_frame(
        spark,
        [
            (file.file_id, split_id, *block)
            for split_id, (file, blocks) in enumerate(splits)
            for block in blocks
        ],
        {"file_id": "bigint", "split": "int"} | _BLOCK_COLUMNS,
    )
    lines = with_sql_columns(
        _read_lines(spark, files).join(
            block_metadata, ["file_id", "start", "block"], "left"
        ),
        split=assert_file_unchanged_expr("split"),
        opens="false" if files[0].repaired else "opens",
        is_filled="line <> ''",
    )
    # Each line preserves the quote state, toggles it, or sets it regardless of the previous state.
    block_window = (
        "PARTITION BY split, block ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    repartitioned = lines.repartitionById(len(splits), "split")
    with_toggles = with_sql_columns(
        repartitioned,
        flips=f"count_if(opens AND NOT stays_open) OVER ({block_window} 1 PRECEDING)",
    )
    last_reset_expr = f"last(if(opens = stays_open, int(opens) + flips, NULL), true) OVER ({block_window} 1 PRECEDING)"
    flagged = with_sql_columns(
        with_toggles,
        continues=f"(coalesce({last_reset_expr}, int(in_quotes)) + flips) % 2 = 1",
    )
    return with_sql_columns(
        flagged,
        row_no=f"first_row - 1 + count_if(is_filled AND NOT continues) OVER ({block_window} CURRENT ROW)",
        is_whole="NOT (continues OR opens)",
    ).filter("is_filled OR continues")
