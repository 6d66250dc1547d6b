"""Tests for decoding each file format. All cell values and corrupt files are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests import exports
from tests.helpers import evaluate, make_landed_files
from tillhouse.sources import unpack
from tillhouse.sources.cells import column_name, cast_cell
from tillhouse.sources.decode import decode
from tillhouse.sources.landing import with_path_metadata

HEADER = ["a", "b", "c"]


def decode_contents(spark, contents):
    """Decode each file and return either its error message or its rows as dicts of non-empty cells."""
    results = dict(enumerate([] for _ in contents))
    for row in (
        decode(with_path_metadata(make_landed_files(spark, contents)))
        .orderBy("row_no")
        .toArrow()
        .to_pylist()
    ):
        if row["error"]:
            results[row["file_id"]] = row["error"]
        elif row["row_no"] is not None:
            cells = zip(row["names"], row["cells"])
            results[row["file_id"]].append(
                {name: cell for name, cell in cells if cell and name != "unnamed_0"}
            )
    return list(results.values())


def test_arbitrary_text_round_trips(spark):
    rng = random.Random(1)
    tokens = [
        ",",
        '"',
        '""',
        "\n",
        " ",
        "\t",
        "\\",
        "é",
        "😀",
        "x",
        "{",
        "[1]",
        "<",
        "&",
        "$1",
        "null",
    ]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(6))) or None for _ in HEADER]
        for _ in range(200)
    ]
    rows.append(['long "cell", ' * 50_000, None, "end"])
    contents = {
        "lf.csv": exports.as_csv(HEADER, rows),
        "crlf.csv": b"\xef\xbb\xbf" + exports.as_csv(HEADER, rows, "\r\n"),
        "p.parquet": exports.as_parquet(HEADER, rows),
        "shared.xlsx": exports.as_workbook(HEADER, rows),
        "inline.xlsx": exports.as_workbook(HEADER, rows, shared_strings=False),
        **{
            f"{layout}.json": exports.as_json(HEADER, rows, layout)
            for layout in exports.JSON_LAYOUTS
        },
    }
    expected = [{name: cell for name, cell in zip(HEADER, row) if cell} for row in rows]
    assert [
        name
        for name, actual in zip(contents, decode_contents(spark, contents))
        if actual != expected
    ] == []


def test_decodes_irregular_files(spark):
    cases = {
        "short.csv": (
            b'a,b\n1\n\n2,3,4\n5" disk,""\n6,7',
            [{"a": "1"}, {"a": "2", "b": "3"}, {"a": '5" disk'}, {"a": "6", "b": "7"}],
        ),
        "tabs.csv": (b'\ta\tb\r\n0\t"""x"", y\t\r\n', [{"a": '"""x"", y'}]),
        "header.csv": (b"a,b\n", []),
        "values.json": (
            b'[{"A": 1.5, "b": true}, {}]',
            [{"a": "1.5", "b": "true"}, {}],
        ),
        "mixed.json": (
            b'{"a": ["x", "y"], "b": {"1": "z", "10": "w"}}',
            [{"a": "x"}, {"a": "y", "b": "z"}, {"b": "w"}],
        ),
        "none.json": (b" [] ", []),
        "columns.json": (b'{"a": [], "b": {}}', []),
        "loose.html": (
            b'<!-- <table> --><TABLE><tr><th>A<th title="1>0">b'
            b"<tr><td> x\n &amp;&nbsp;<i>y</i> <td><table><tr><td>in</table>",
            [{"a": "x &\xa0y", "b": "in"}],
        ),
        "bare.html": (b"<table></table><table><tr><th>a<tr><td>1</table>", []),
    }
    assert decode_contents(
        spark, {name: content for name, (content, _) in cases.items()}
    ) == [rows for _, rows in cases.values()]


def test_unreadable_files_return_error_and_no_rows(spark):
    rows = [["1", "2", "3"]] * 9
    contents = {
        **{
            f"empty.{extension}": b""
            for extension in ("csv", "json", "html", "xlsx", "parquet")
        },
        **{
            f"latin.{extension}": b"<table>a\n\xe9"
            for extension in ("csv", "json", "html")
        },
        "cut.csv": b'a,b\n1,2\n3,"never\nclosed\n',
        "cut.json": exports.as_json(HEADER, rows, "records")[:-9],
        "twice.json": b'[{"a": 1}] [{"a": 2}]',
        "scalars.json": b'{"a": 1}',
        "page.html": b"<p>The export timed out.</p>",
        "cut.xlsx": exports.as_workbook(HEADER, rows)[:-40],
        "cut.parquet": exports.as_parquet(HEADER, rows)[:-9],
    }
    assert all(isinstance(result, str) for result in decode_contents(spark, contents))


def test_large_file_preserves_row_order_across_chunks(spark):
    numbers = [str(number) for number in range(2 * unpack.CHUNK_ROWS + 5)]
    (rows,) = decode_contents(
        spark,
        {"big.parquet": exports.as_parquet(["a"], [[number] for number in numbers])},
    )
    assert [row["a"] for row in rows] == numbers


def test_parquet_values_convert_to_castable_strings():
    row = [
        1.005,
        date(2024, 9, 8),
        datetime(2024, 9, 8, 14, 5),
        2**62 + 1,
        ["not", "a", "cell"],
        float("nan"),
    ]
    _, cells = unpack.parquet_grid(exports.as_parquet(list("abcdef"), [row]))
    assert cells == (
        "1.005",
        "2024-09-08",
        "2024-09-08 14:05:00.000000",
        str(2**62 + 1),
        "['not', 'a', 'cell']",
        None,
    )


def test_normalizes_headers(spark):
    headers = {
        "Order Id*": "order_id",
        "ORDER_ID": "order_id",
        "Unnamed: 0": "unnamed_0",
        "": "unnamed_0",
        "Größe 2": "gre_2",
    }
    assert evaluate(
        spark, column_name("text"), [(text,) for text in headers], text="string"
    ) == list(headers.values())


@pytest.mark.parametrize(
    ("kind", "file_format", "cases"),
    [
        (
            "decimal(10,2)",
            "csv",
            {"1.005": Decimal("1.01"), "-.5": Decimal("-0.5"), "1e2": 100, "1e-30": 0}
            | dict.fromkeys(["tbd", "nan", "１２", "1,5", "99999999.995", "1e400"]),
        ),
        (
            "int",
            "csv",
            {"-3": -3, "3.0": 3, "3.5": None, "2147483648": None, "true": None},
        ),
        (
            "bigint",
            "json",
            {str(2**63 - 1): 2**63 - 1, "4.1e+15": 41 * 10**14, str(2**63): None},
        ),
        (
            "date",
            "csv",
            {"2024-02-29": date(2024, 2, 29)}
            | dict.fromkeys(["2023-02-29", "45000", "2024-02-29 00:00:00"]),
        ),
        (
            "date",
            "xlsx",
            {
                "45000": date(2023, 3, 15),
                "45000.75": date(2023, 3, 15),
                "20240908": None,
                "1e99": None,
            },
        ),
        ("date", "parquet", {"2024-09-08 00:00:00.000000": date(2024, 9, 8)}),
        (
            "timestamp_ntz",
            "xlsx",
            {
                "2024-09-08 14:05:00": datetime(2024, 9, 8, 14, 5),
                "45000.5": datetime(2023, 3, 15, 12),
            }
            | dict.fromkeys(
                ["2024-09-08", "2024-09-08T14:05:00", "2024-09-08 25:00:00"]
            ),
        ),
    ],
)
def test_cast_cell_returns_null_for_invalid_values(spark, kind, file_format, cases):
    rows = [(text, file_format) for text in cases]
    assert evaluate(
        spark, cast_cell("text", kind), rows, text="string", format="string"
    ) == list(cases.values())
