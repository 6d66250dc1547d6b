"""Generate small source tables from edge-case values, so that every rule's corner cases are exercised often.

All names, streets, card numbers and corrupt files are synthetic test data.
"""

import random
from datetime import date, datetime
from decimal import Decimal

from tests import exports
from tillhouse.sources.feeds import FEEDS, STAGED_TABLES

_ROW_COUNTS = {
    "order_headers": 420,
    "line_prices": 500,
    "line_products": 900,
    "enterprise_orders": 300,
    "campaign_transactions": 400,
    "delivery_delays": 200,
    "customer_records": 130,
    "products": 70,
    "merchants": 25,
    "staff": 25,
    "campaigns": 40,
}
_LOAD_TIMES = [
    datetime(2020, 1, 1),
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 1, 1),
    datetime(2023, 3, 26, 2, 30),
    datetime(2023, 12, 25),
    datetime(2024, 1, 1),
    datetime(2024, 1, 1, 0, 0, 0, 1),
    datetime(2024, 1, 31),
    datetime(2024, 10, 1),
    datetime(2024, 11, 1, 15),
]
_DATES = [
    date(2020, 1, 1),
    date(2023, 1, 1),
    date(2023, 2, 28),
    date(2023, 3, 26),
    date(2024, 2, 29),
    date(2024, 11, 1),
]
_EDGE_CASE_DATES = [
    None,
    date(1970, 1, 1),
    date(2019, 12, 31),
    date(2024, 11, 2),
    date(2025, 12, 31),
    date(2026, 1, 1),
]
_STRING_VALUES = [
    None,
    "",
    " ",
    "Orla Venn",
    "orla venn ",
    'Zoë "Z", Ltd',
    "two\nlines",
    "<i>x</i> & y",
    "Unknown",
    "Unknown Campaign",
]
_ID_PREFIXES = {
    "user_id": "USER",
    "product_id": "PRODUCT",
    "merchant_id": "MERCHANT",
    "staff_id": "STAFF",
    "campaign_id": "CAMPAIGN",
}
_VALUES_BY_COLUMN = {
    "source": ["profile", "profile", "job", "job", "card", "card", "Profile"],
    "estimated_arrival": [
        *[
            None,
            "",
            "0days",
            "6days",
            "0000000001days",
            "3 days",
            "5DAYS",
            "-1days",
            "4days\n",
            "19000days",
            "2147483647days",
        ],
        *[
            "99999999999days",
            "2023-05-17",
            "2023-02-30",
            "2023-5-7",
            "2026-01-01",
            "2023-05-17 10:00:00",
        ],
    ],
    "transaction_date": _DATES * 4 + _EDGE_CASE_DATES,
    "quantity": [
        None,
        "",
        "1",
        "2",
        "3pcs",
        "0pcs",
        "few",
        "-2",
        "1.5kg",
        "３pcs",
        "2147483647",
        "2147483648",
        "0000000000007",
    ],
    "price": [
        None,
        *map(
            Decimal, ["0", "0.01", "0.02", "-0.03", "9.99", "10.00", "-25.50", "133.33"]
        ),
    ],
    "spend": [
        None,
        *map(Decimal, ["0", "-5.00", "0.01", "7.77", "250.00", "9999999999.99"]),
    ],
    "discount": [
        None,
        "",
        "8%",
        "8%%",
        "7.555pct",
        "up to 100.0",
        "100.001",
        "250%",
        "0005",
        "free gift",
        "3.x",
    ],
    "availed": [None, 0, 0, 1, 2, -1],
    "delay_in_days": [None, 0, 0, 1, 3, 4, 400, -1, -7, 2147483647],
    "credit_card_number": [None, *range(1001, 1080)],
    "registration_date": [None, datetime(2021, 3, 4, 5, 6, 7)],
    "creation_date": [None, datetime(2020, 2, 29, 23, 59, 59)],
}


def generate_tables(seed=11):
    rng = random.Random(seed)
    return {
        **{
            name: _generate_staged_rows(rng, name, num_rows)
            for name, num_rows in _ROW_COUNTS.items()
        },
        "landed_files": _files(rng),
    }


def _random_value(rng, column):
    if column == "order_id":
        number = rng.randrange(220)
        return rng.choice(
            [f"o{number}"] * 14 + ["busy", "busy", None, f"O{number}", f"o{number} "]
        )
    if column in _ID_PREFIXES:
        prefix = _ID_PREFIXES[column]
        number = rng.choice([*range(16), 2**63 - 1])
        malformed_ids = [
            None,
            prefix,
            f"{prefix}{number}\n",
            f" {prefix}{number}",
            f"{prefix.lower()}{number}",
            f"OLD9_{prefix}{number}_2",
        ]
        return rng.choice(
            [f"{prefix}{number}"] * 14
            + [f"{prefix}00{number}", f"{prefix}{2**63}", f"{prefix}７", *malformed_ids]
        )
    return rng.choice(_VALUES_BY_COLUMN.get(column, _STRING_VALUES))


def _generate_staged_rows(rng, table_name, num_rows):
    rows_by_key = {}
    for _ in range(num_rows):
        row = {
            column: _random_value(rng, column) for column in STAGED_TABLES[table_name]
        }
        row |= {
            "loaded_at": rng.choice(_LOAD_TIMES),
            "unnamed_0": rng.randrange(num_rows),
        }
        if table_name.startswith("line_"):
            # Use few distinct row indexes so that line_prices and line_products rows share join keys.
            row |= {
                "loaded_at": row["loaded_at"].replace(second=rng.randrange(60)),
                "unnamed_0": rng.randrange(3),
            }
        rows_by_key[row["loaded_at"], row["unnamed_0"]] = row
    distinct_rows = list(rows_by_key.values())
    return distinct_rows + rng.choices(distinct_rows, k=num_rows // 8)


def _files(rng):
    writers = [
        ("csv", exports.as_csv),
        (
            "CSV",
            lambda *table: b"\xef\xbb\xbf" + exports.as_csv(*table, line_end="\r\n"),
        ),
        *(
            ("json", lambda *table, layout=layout: exports.as_json(*table, layout))
            for layout in exports.JSON_LAYOUTS
        ),
        ("Html", exports.as_html),
        ("parquet", exports.as_parquet),
        ("xlsx", exports.as_workbook),
        ("xlsx", lambda *table: exports.as_workbook(*table, shared_strings=False)),
    ]
    content_by_path = {
        "north/marketing/campaign_data_tabs.csv": (
            b'\tCampaign Id*\tdiscount\tcampaign_name\r\n0\tCAMPAIGN1\t"8,5""\r\n1\t\t\t"x"\tmore\r\n'
        ),
        "north/marketing/rota_1.csv": b"desk,shift\n4,early\n4,early\n7,\n",
        "north/operations/order_data_77.pickle": b"not a table",
        "west/README": b"nothing else came from here",
    }
    for feed in FEEDS.values():
        for writer_index, (extension, writer) in enumerate(writers):
            columns = rng.sample(
                [*feed.columns, "checked_by"], len(feed.columns) + rng.randrange(2)
            )
            header = [
                rng.choice([name, name.upper(), name.replace("_", " ").title() + "*"])
                for name in columns
            ]
            rows = [
                [_cell(rng, name) for name in columns]
                for _ in range(rng.choice([0, 2, 4, 7]))
            ]
            content = writer(header, rows + rows[:1])
            if extension in ("json", "parquet", "xlsx") and rng.random() < 0.1:
                content = content[: len(content) // 2]
            path = f"{rng.choice(['north', 'south', 'east'])}/{feed.department}/{feed.name}_{writer_index}.{extension}"
            content_by_path[path] = b"" if rng.random() < 0.04 else content
    landing_times = [
        datetime(2024, 11, 1, 9),
        datetime(2024, 11, 1, 15),
        datetime(2024, 11, 1, 18),
    ]
    return [
        {
            "file_id": file_id,
            "path": path,
            "landed_at": rng.choice(landing_times),
            "content": content,
        }
        for file_id, (path, content) in enumerate(content_by_path.items())
    ]


def _cell(rng, column):
    value = "tbd" if rng.random() < 0.05 else _random_value(rng, column)
    return None if value is None else str(value)
