import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.helpers import evaluate
from tillhouse.functions import dates, delivery, ids, numbers
from tillhouse.functions.labels import label_by_thresholds


def round_exactly(value: Fraction, scale: int = 2) -> Decimal:
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(f"{'-' if value < 0 else ''}{unscaled}e-{scale}")


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (
            ids.parse_strict_id("text", "USER"),
            {"USER0042": 42, f"USER{2**63 - 1}": 2**63 - 1, "USER" + "0" * 30 + "7": 7}
            | dict.fromkeys(
                [
                    None,
                    "",
                    "USER",
                    "user1",
                    " USER1",
                    "USER1\n",
                    "USER1x",
                    "USER４２",
                    f"USER{2**63}",
                ]
            ),
        ),
        (
            ids.extract_embedded_id("text", "USER"),
            {"OLD7_USER12_3": 12, "USERUSER5": 5, "USER1\n": 1, "12": None},
        ),
        (
            ids.extract_embedded_id("text"),
            {
                "CAMPAIGN03110": 3110,
                "7": 7,
                "a1b2": 1,
                "none": None,
                f"{2**63}_1": None,
            },
        ),
        (
            numbers.parse_quantity("text"),
            {"4pcs": 4, "-2": 2, "1.5kg": 15, "0pcs": 0, "2147483647": 2147483647}
            | dict.fromkeys([None, "", "few", "３pcs", "2147483648"]),
        ),
        (
            numbers.parse_discount_percent("text"),
            {
                "8%": 8,
                "8%%": 8,
                "7.555pct": Decimal("7.56"),
                "up to 100.0": 100,
                "3.x": 3,
                "99.999": 100,
            }
            | dict.fromkeys([None, "free gift", "100.001", "250%", "9" * 50]),
        ),
        (
            dates.parse_arrival_date("text", "DATE '2024-02-27'"),
            {
                "3days": date(2024, 3, 1),
                "0days": date(2024, 2, 27),
                "2023-05-17": date(2023, 5, 17),
            }
            | dict.fromkeys(
                [
                    None,
                    "3 days",
                    "5DAYS",
                    "-1days",
                    "4days\n",
                    "2023-02-30",
                    "2023-5-7",
                    "2147483647days",
                ]
            ),
        ),
    ],
)
def test_string_parsers(spark, expression, cases):
    assert evaluate(
        spark, expression, [(text,) for text in cases], text="string"
    ) == list(cases.values())


def test_ratio_avoids_double_rounding_errors(spark):
    rng = random.Random(3)
    cases = [
        (
            Decimal(rng.randrange(-(10**9), 10**9)).scaleb(-2),
            rng.randrange(-(10**6), 10**6) or 1,
        )
        for _ in range(300)
    ]
    cases += [
        (Decimal("100.00"), 20001),
        (Decimal("-100.00"), 20001),
        (Decimal("0.01"), 2),
        (Decimal("-0.01"), 2),
    ]
    cases += [(Decimal("9" * 24), 7)]
    actual = evaluate(
        spark, numbers.ratio("a", "b"), cases, a=numbers.MONEY, b="bigint"
    )
    assert actual == [round_exactly(Fraction(a) / b) for a, b in cases]


def test_division_by_zero_is_null(spark):
    actual = evaluate(
        spark, numbers.percent("a", "b"), [(1, 0), (1, 3)], a="bigint", b="bigint"
    )
    assert actual == [None, Decimal("33.33")]


def test_mean_of_cents_avoids_64_bit_overflow(spark):
    cases = [
        (1, 2, 1),
        (-1, 2, 1),
        (1000, 3, 7),
        (-1001, 6, 3),
        (0, 1, 5),
        (29_999_999_998, 3, 3 * (2**31 - 1) - 1),
    ]
    expression = numbers.mean_of_cents("cents", "n", times="units")
    actual = evaluate(
        spark,
        expression,
        [*cases, (None, 0, 1)],
        cents="bigint",
        n="bigint",
        units="bigint",
    )
    assert actual == [
        *(round_exactly(Fraction(cents * units, 100 * n)) for cents, n, units in cases),
        None,
    ]


def test_delivery_measures(spark):
    measures = ", ".join(
        build_expr("delay")
        for build_expr in (
            delivery.delivery_status,
            delivery.processing_hours,
            delivery.is_on_time,
        )
    )
    assert evaluate(
        spark, f"struct({measures})", [(None,), (0,), (1,), (-2,)], delay="int"
    ) == [
        ("Delivered", 24, True),
        ("Delivered", 24, True),
        ("Delayed", 48, False),
        ("Unknown", -24, False),
    ]


def test_threshold_labels_include_boundary_and_use_default_for_null(spark):
    expression = label_by_thresholds("x >=", {"top": 3, "middle": 1}, "rest")
    assert evaluate(spark, expression, [(3,), (2,), (1,), (0,), (None,)], x="int") == [
        "top",
        "middle",
        "middle",
        "rest",
        "rest",
    ]
