"""Tests for column expressions: string parsing, PII masking, money arithmetic, date parts and strict JSON."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, parse_json

from smeltlake.catalog import RAW_CUSTOMERS
from smeltlake.functions import casts, json_text, masks, money, utc
from smeltlake.session import create_small_df
from tests.support import rows

# All email addresses, phone numbers and malformed strings are synthetic test data.
CASES = {
    "instant": (
        casts.parse_timestamp,
        {
            "2024-03-15": datetime(2024, 3, 15),
            " 2024-03-15 23:59:59 ": datetime(2024, 3, 15, 23, 59, 59),
            "2024-03-15T10:00:00.5Z": datetime(2024, 3, 15, 10, 0, 0, 500_000),
            "2024-03-15T23:00:00-05:30": datetime(2024, 3, 16, 4, 30),
            **dict.fromkeys(
                [
                    "2024",
                    "2024-3-15",
                    "2023-02-29",
                    "2024-03-15T24:00:00",
                    "2024-03-15Z",
                    "now",
                    "",
                    None,
                ]
            ),
            **dict.fromkeys(
                [
                    "2024-03-15 10:00",
                    "2024-03-15 10:00:00 UTC",
                    "2024-03-15T10:00:00.1234567",
                ]
            ),
            "2024-03-15\n": None,
        },
    ),
    "written day": (
        casts.parse_date,
        {"2024-03-15T23:00:00-05:00": date(2024, 3, 15), "2024-03-15T99:00:00": None},
    ),
    "number": (
        casts.parse_double,
        {
            " 1.5e2 ": 150.0,
            "-.5": -0.5,
            "+3.": 3.0,
            **dict.fromkeys(["1,5", "$3", "NaN", "Infinity", "1d", "٣", ""]),
        },
    ),
    "integer": (
        casts.parse_integer,
        {
            "12.75": 12,
            "-0.9": 0,
            " +7 ": 7,
            "-2147483648": -(2**31),
            "2147483648": None,
            "1e2": None,
            "": None,
        },
    ),
    "valid address": (
        lambda _: RAW_CUSTOMERS.rules[1].passes,
        {
            **dict.fromkeys(["a@b.c", " @ . ", "a@..b", "a@b..", "a@b.c\n"], True),
            **dict.fromkeys(
                ["a@b", "@b.c", "a@.c", "a@b.", "a@b@c.d", "a.b@c", "", None], False
            ),
        },
    ),
    "email mask": (
        masks.mask_email,
        {
            "joan@x.test": "jo***@x.test",
            "jo@x.test": "jo***@x.test",
            "j@x.test": "j@x.test",
            "😀é😀@x.y": "😀é***@x.y",
        },
    ),
    "strict email mask": (
        masks.mask_email_strictly,
        {
            "joa@x.test": "jo***@x.test",
            "jo@x.test": "***@x.test",
            "j@x.test": "***@x.test",
        },
    ),
    "phone mask": (
        masks.mask_phone,
        {
            "5550104567": "XXXXXX4567",
            "15550104567": "XXXXXX04567",
            "555-010-4567": "555-010-4567",
            None: None,
        },
    ),
    "strict phone mask": (
        masks.mask_phone_strictly,
        {
            "+1 (555) 010-4567": "XXXXXX4567",
            "0104567": "XXXXXX",
            "": "XXXXXX",
            None: None,
        },
    ),
    "day": (
        lambda text: utc.day(casts.parse_timestamp(text)),
        {
            "2024-03-15 23:59:59.999999": date(2024, 3, 15),
            "1969-12-31 23:59:59.5": date(1969, 12, 31),
        },
    ),
    "next midnight": (
        lambda text: utc.next_midnight_day(casts.parse_timestamp(text)),
        {
            "2024-03-15": date(2024, 3, 15),
            "2024-03-15 00:00:00.000001": date(2024, 3, 16),
        },
    ),
    "hour": (
        lambda text: utc.hour(casts.parse_timestamp(text)),
        {"2024-03-15": 0, "1969-12-31 23:59:59": 23},
    ),
    "weekend": (
        lambda text: utc.is_weekend(casts.parse_date(text)),
        {
            "2024-03-15": False,
            "2024-03-16": True,
            "2024-03-17": True,
            "2024-03-18": False,
        },
    ),
    "json kind": (
        lambda text: json_text.kind(parse_json(text)),
        {
            "1": "bigint",
            "1.0": "double",
            "1e2": "double",
            str(2**63): "double",
            '"1"': "string",
            "[{}]": "array",
        },
    ),
}
WELL_FORMED = [
    '{"a":1}',
    ' { "a" : 1 } ',
    '{"b":[{"a":2}],"a":1}',
    '{"a":1,"A":2}',
    '{"a":1,"c":"mistyped"}',
]
MALFORMED = [
    *[
        '{"a":1',
        '{"a":1}}',
        '{"a":1} x',
        '{"a":1}{"a":1}',
        '{"a":1},{"a":1}',
        '{"a":1}]',
        '{"a":1},"b":2',
    ],
    *[
        "{'a':1}",
        '{"a":1,}',
        '{"a":1,"c":NaN}',
        '{"a":1,"c":01}',
        '{"a":1,"c":tru}',
        '[{"a":1}]',
        "null",
        "1",
        "",
    ],
]


@pytest.mark.parametrize("case", CASES)
def test_text_functions(strained, case):
    function, expected = CASES[case]
    input_df = create_small_df(strained, [[text] for text in expected], "email string")
    assert (
        dict(rows(input_df.select("email", function(col("email")).alias("result"))))
        == expected
    )


def test_json_parsers_accept_exactly_one_well_formed_object(spark):
    input_df = create_small_df(
        spark, [[text] for text in WELL_FORMED + MALFORMED], "text string"
    )
    map_value = json_text.parse_strict_map("text")["a"]
    parsed_struct = json_text.parse_strict_struct("text", "a int, c int")
    actual_rows = rows(
        input_df.select(
            "text",
            map_value.cast("int").alias("member"),
            parsed_struct["a"].alias("field"),
        )
    )
    assert actual_rows == rows(
        [(text, 1, 1) for text in WELL_FORMED]
        + [(text, None, None) for text in MALFORMED]
    )


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        ([(1, "0.1")] * 1000, 100.0),
        ([(3, "0.1"), (-1, " 3e-1 ")], 0.0),
        ([(3, "0.000000001"), (-1, "0.000000003")], 0.0),
        ([(1, "99999999999.99"), (1, "0.000001"), (-1, "99999999999.99")], 1e-6),
        ([(1, "1e30"), (1, "0.07"), (-1, "1e30")], 0.07),
        ([(2**62, "4"), (0, "1e30"), (0, "1e400")], 2.0**64),
        ([(1, "1e-30"), (1, "1e-999999999")], 1e-30),
        ([(None, "1"), (1, None), (1, "1,5")], None),
    ],
    ids=[
        "tenths",
        "zero",
        "nine places",
        "billions",
        "absurd price",
        "absurd quantity",
        "tiny",
        "no amounts",
    ],
)
def test_money_total_avoids_floating_point_error(spark, lines, expected):
    amount = money.multiply_price(
        col("quantity"), col("price"), casts.parse_double("price")
    )
    assert (
        create_small_df(spark, lines, "quantity bigint, price string")
        .agg(money.total(amount))
        .first()[0]
        == expected
    )


def test_doubles_round_trip_through_band_encoding(spark):
    values = [
        19.99,
        0.0,
        -1e30,
        1e-30,
        5e-324,
        1.7e308,
        2.0**64,
        float("inf"),
        float("-inf"),
        None,
    ]
    restored = money.from_band(*money.to_band(money.from_double(col("value")))).alias(
        "restored"
    )
    actual_rows = (
        create_small_df(spark, zip(values), "value double")
        .select("value", restored)
        .collect()
    )
    assert [row.restored for row in actual_rows] == [row.value for row in actual_rows]
