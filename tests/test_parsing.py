"""Compare the string parsers with plain Python. Inputs are synthetic, many deliberately malformed."""

import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tradevet.functions import parsing
from tradevet.functions.money import exceeds_tolerance
from tradevet.functions.times import seconds_between


def parse_with_spark(spark, parser, values, data_type="STRING"):
    df = make_df(spark, [(value,) for value in values], f"text {data_type}")
    return dict(df.select("text", parser("text")).collect())


def test_strip_removes_exactly_unicode_whitespace(spark):
    characters = [chr(code) for code in [*range(0x3100), 0xFEFF, 0x1F4B6]]
    # Python treats four separator control characters as whitespace, but Unicode does not.
    whitespace = "".join(
        c for c in characters if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
    )
    inputs = [
        template.format(c)
        for c in characters
        for template in ("{0}a{0}b", "a{0}", "{0}")
    ] + [""]
    assert parse_with_spark(spark, parsing.strip_whitespace, inputs) == {
        text: text.strip(whitespace) for text in inputs
    }


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            parsing.as_text,
            {" a b\t": "a b", "  ": "", "N/A": "N/A", "NaN": "NaN"},
            [" nan\n"],
        ),
        (
            parsing.as_date,
            {
                "\xa02024-02-29\n": date(2024, 2, 29),
                "0001-01-01": date.min,
                "9999-12-31": date.max,
            },
            [
                "2023-02-29",
                "0000-01-01",
                "2024",
                "2024-1-1",
                "2024-01-01T00",
                "\uff12024-01-01",
            ],
        ),
        (
            parsing.as_timestamp,
            {
                "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
                " 2026-01-01T23:59:59.5": datetime(2026, 1, 1, 23, 59, 59, 500_000),
            },
            [
                "2026-01-01",
                "2026-01-01T24:00:00",
                "2026-01-01T10:00:60",
                "2026-01-01T10:00:00Z",
                "2026-01-01T10:00:00.",
                "2026-01-01T10:00:00.1234567",
                "2026-02-30T10:00:00",
            ],
        ),
        (
            parsing.as_flag,
            {" tRuE ": True, "FALSE": False},
            ["Y", "1", "t", "", "fal\u017fe"],
        ),
    ],
)
def test_only_documented_formats_are_parsed(cluster_like, reader, readable, unreadable):
    expected = {**readable, **dict.fromkeys([*unreadable, None])}
    assert parse_with_spark(cluster_like, reader, expected) == expected


def reference_number(text):
    is_number = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(), re.ASCII
    )
    return Decimal(text.strip()) if is_number else None


def reference_amount(text):
    number = reference_number(text)
    if number is None or number.copy_abs() >= Decimal("999999999999999999.995"):
        return None
    return number.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_amounts_and_signs_match_python_decimals(spark):
    rng = random.Random(3)
    inputs = [
        "".join(rng.choices("00159.eE+- ,", k=rng.randint(1, 8))) for _ in range(4000)
    ]
    inputs += [
        "0.005",
        "-0.005",
        "0.004",
        "-0.0",
        "NaN",
        "inf",
        "1d",
        "0x10",
        "",
        "(5)",
        "5 EUR",
    ]
    inputs += [
        "9" * 18 + ".994",
        "9" * 18 + ".995",
        "0" * 60 + "7",
        "1." + "4" * 5000,
        "9" * 5000,
    ]
    inputs += [
        "1e-999999999",
        "-1e999999999",
        "0e999",
        "1e-99999999999",
        "0." + "0" * 400 + "1e402",
    ]
    assert parse_with_spark(spark, parsing.as_amount, inputs) == {
        t: reference_amount(t) for t in inputs
    }
    is_non_positive = {
        t: reference_number(t) is not None and reference_number(t) <= 0 for t in inputs
    }
    assert (
        parse_with_spark(spark, parsing.is_zero_or_negative, inputs) == is_non_positive
    )


def test_parsers_accept_non_string_columns(spark):
    assert parse_with_spark(spark, parsing.as_amount, [2.5e7], "DOUBLE") == {
        2.5e7: 25_000_000
    }
    assert parse_with_spark(spark, parsing.as_date, [date.max], "DATE") == {
        date.max: date.max
    }


def test_tolerance_is_exact_at_its_boundary(spark):
    def is_out_of_tolerance(column):
        return exceeds_tolerance(
            F.col(column), F.lit(Decimal("-10000.00")), Decimal("0.0001")
        )

    expected = {
        Decimal("-10001.00"): False,
        Decimal("-10001.01"): True,
        Decimal("-9998.99"): True,
    }
    assert (
        parse_with_spark(spark, is_out_of_tolerance, expected, "DECIMAL(38,2)")
        == expected
    )


def test_seconds_are_rounded_down_and_ignore_daylight_saving(cluster_like):
    start = datetime(2026, 3, 8, 1)
    ends = [
        datetime(2026, 3, 8, 0, 59, 59, 999_999),
        datetime(2026, 3, 8, 4, 0, 0, 999_999),
    ]
    df = make_df(
        cluster_like, [(start, end) for end in ends], "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ"
    )
    assert [row[0] for row in df.select(seconds_between(df.a, df.b)).collect()] == [
        -1,
        10_800,
    ]
