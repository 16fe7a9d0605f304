"""Check that the fast and strict JSON object parsers return identical results on synthetic input."""

from __future__ import annotations

import random

from pyspark.sql.functions import col
from smeltlake.functions.json_text import parse_string_map, parse_strict_map
from smeltlake.session import create_small_df

NAMES = ('"a"', '"A"', r'"\u0061"', '""', '"_end"', '"_pair"', '"_complaint"')
STRINGS = ('""', '"Å 🙂"', r'"\"x\": 1.5\n"', '"12:00:00.5"', "'x'")
NUMBERS = (
    "7",
    "-0",
    "007",
    "1.50",
    "1e2",
    "9" * 18,
    "9" * 45,
    "12345678901234567890.12",
    "NaN",
)
OTHERS = ("true", "null", "[]", '{"b":1.0,"a":null}')


def lines(count: int) -> list[str]:
    rng = random.Random(3)
    values = (*STRINGS, *STRINGS, *NUMBERS, *OTHERS)

    def generate_line() -> str:
        members = (
            rng.choice([":", " :\t"]).join(map(rng.choice, (NAMES, values)))
            for _ in range(rng.randrange(4))
        )
        text = "{" + ",".join(members) + "}"
        offset = rng.randrange(len(text) + 1)
        return rng.choice(
            [
                text,
                text,
                text[:offset],
                text[:offset] + rng.choice('{}[],":x \r') + text[offset:],
            ]
        )

    return [
        *values,
        "{},{}",
        '{}],"_pair":[{}',
        *(generate_line() for _ in range(count)),
    ]


def test_fast_parser_matches_strict_parser(spark):
    input_df = create_small_df(spark, zip(lines(5000)), "line string")
    parsed_rows = input_df.select(
        "line",
        parse_string_map(col("line")),
        parse_strict_map("line", "map<string,string>"),
    ).collect()
    assert [line for line, fast, strict in parsed_rows if fast != strict] == []
    assert 1000 < sum(strict is None for *_, strict in parsed_rows) < 4000
