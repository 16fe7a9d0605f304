"""Small edge-case feeds with many nulls, ties, duplicates, skewed keys and malformed values.

All people, addresses, numbers and malformed payloads are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from smeltlake.sources import feeds

ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
MONTHS_AND_DAYS = ((1, 15), (5, 31), (6, 1), (9, 30), (10, 1), (11, 30), (12, 31))
DAYS = [
    datetime(2024, month, day, tzinfo=timezone.utc) for month, day in MONTHS_AND_DAYS
]
CUSTOMERS = [
    *["kiosk"] * 22,
    *(f"c{number}" for number in range(40)),
    "C1",
    " c1",
    "",
    "007",
    "ü",
    "😀",
    None,
]
NUMBERS = [
    "0",
    "0.1",
    "0.2",
    "33.34",
    " 25.00 ",
    "-5",
    "1.5e2",
    "5.",
    ".5",
    "+2500",
    "1,5",
    "$3",
    "NaN",
    "",
    None,
]
INTEGERS = [
    "30",
    " 41 ",
    "12.75",
    "-3",
    "+7",
    "2147483647",
    "2147483648",
    "1e2",
    "old",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    "2024-02-30",
    "2024-06-01T25:00:00",
    "2024",
    "01/06/2024",
    "2024-06-01 10:00",
    "",
    None,
]


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp on a five-minute grid, so boundary values and ties occur often."""
    return rng.choice(DAYS) + timedelta(
        minutes=5 * rng.randrange(8), microseconds=rng.choice([0, 0, 0, 1])
    )


def _maybe_null(rng: random.Random, value):
    return value if rng.random() < 0.94 else None


def _random_timestamp_text(rng: random.Random) -> str | None:
    timestamp = _random_timestamp(rng)
    valid_timestamps = [
        timestamp.isoformat().replace("+00:00", "Z"),
        timestamp.astimezone(timezone(timedelta(hours=-5, minutes=-30))).isoformat(),
        f" {timestamp:%Y-%m-%d %H:%M:%S} ",
        f"{timestamp:%Y-%m-%d}",
    ]
    return rng.choice(valid_timestamps if rng.random() < 0.88 else INVALID_TIMESTAMPS)


def _random_event(rng: random.Random) -> tuple:
    return (
        _maybe_null(rng, "flood" if rng.random() < 0.3 else f"e{rng.randrange(600)}"),
        rng.choice(
            [
                *["purchase"] * 5,
                "click",
                "view",
                "search",
                "error",
                "VIEW",
                " click",
                None,
            ]
        ),
        _random_timestamp_text(rng),
        rng.choice(NUMBERS),
        rng.choice(INTEGERS),
        rng.choice(CUSTOMERS),
        _maybe_null(rng, rng.choice(["endless", f"s{rng.randrange(80)}"])),
        rng.choice(
            [
                "https://shop.example/a",
                'quote " and \\ and\nbreak',
                "x" * 5000,
                "",
                None,
            ]
        ),
    )


def _random_order_change(rng: random.Random) -> tuple:
    return (
        rng.choice(
            [
                *["INSERT"] * 8,
                *["UPDATE"] * 12,
                *["DELETE"] * 3,
                "update",
                "INSERT ",
                "MERGE",
                None,
            ]
        ),
        _maybe_null(
            rng,
            (
                "restless"
                if rng.random() < 0.33
                else rng.choice(["", *(f"o{n}" for n in range(200))])
            ),
        ),
        rng.choice(CUSTOMERS),
        _maybe_null(rng, f"p{rng.randrange(60)}"),
        rng.choice([1, 1, 2, 3, 4, 40, 0, -2, None]),
        rng.choice(NUMBERS),
        rng.choice(
            [
                "pending",
                "pending",
                "completed",
                "completed",
                "refunded",
                "Completed",
                None,
            ]
        ),
        _maybe_null(rng, _random_timestamp(rng)),
        _maybe_null(rng, _random_timestamp(rng)),
    )


def _customer(rng: random.Random) -> tuple:
    edge_case_emails = [
        "a@x.test",
        "ab@x.test",
        " AB@X.TEST ",
        "😀😀😀@x.test",
        "a@b@x.test",
        "@x.test",
        "a@.x",
        "a@x.",
        None,
    ]
    edge_case_phones = [
        "+1-555-010-0001",
        "15550100001",
        "55501000025550100003",
        "0142",
        "٥٥٥٠١٠٠٠٠١",
        "",
        None,
    ]
    return (
        rng.choice(CUSTOMERS),
        (
            rng.choice(edge_case_emails)
            if rng.random() < 0.15
            else f"user{rng.randrange(2000)}@mail.test"
        ),
        (
            rng.choice(edge_case_phones)
            if rng.random() < 0.15
            else f"555010{rng.randrange(2000):04d}"
        ),
        _maybe_null(rng, "000-00-0000"),
        _maybe_null(rng, "1990-01-01"),
        rng.choice(
            [
                "2023-05-01",
                "2023-05-01T23:30:00-05:00",
                "2030-01-01",
                "0001-01-01",
                "2023-02-29",
                None,
            ]
        ),
        rng.choice(INTEGERS),
        rng.choice(NUMBERS),
        rng.choice(
            [
                "US",
                "US",
                "US",
                "us",
                " US",
                "Unknown",
                'Korea, "South"',
                "two\nlines",
                "Åland",
                "",
                None,
            ]
        ),
    )


def _random_json_text(rng: random.Random, payload: dict) -> str | None:
    shuffled = rng.sample(list(payload.items()), len(payload))
    text = json.dumps(
        {name: value for name, value in shuffled if rng.random() < 0.95},
        ensure_ascii=False,
    )
    malformed = [
        text[: len(text) // 2],
        text + text,
        text + "}",
        f"[{text}]",
        text.replace('"', "'"),
        "7",
        "",
        "  ",
        None,
    ]
    return rng.choice(malformed) if rng.random() < 0.12 else text


def _random_message(rng: random.Random, index: int) -> tuple:
    arrival = datetime(2024, 12, 28, 20, tzinfo=timezone.utc) + timedelta(
        minutes=15 * rng.randrange(150)
    )
    arrival += timedelta(microseconds=rng.choice([0, 0, 1, 900_000]))
    user_id = rng.choice(CUSTOMERS[:30])
    arrival_ms = int(arrival.timestamp()) * 1000
    payload = {
        "user_id": rng.choice([user_id] * 12 + [42, "", None]),
        "action": rng.choice(
            ["purchase", "purchase", "view", "view", "Purchase", True, None]
        ),
        "properties": rng.choice(
            [
                {"a": "é", "n": 5, "b": False, "z": None, "o": {"y": 1, "x": [2]}},
                {},
                "a",
                [1],
            ]
        ),
        "ts": rng.choice(
            [
                arrival_ms - 5000,
                arrival_ms - 5001,
                arrival_ms + 1,
                arrival_ms // 1000,
                str(arrival_ms),
                1.5,
                None,
            ]
        ),
        "USER_ID": "other",
    }
    text = _random_json_text(rng, payload)
    data = None if text is None else text.encode()
    if data and rng.random() < 0.05:
        data = rng.choice([data.replace("é".encode(), b"\xe9"), b"\xff\xfe" + data])
    return user_id, str(10**25 + index), arrival, data


def _random_partner_line(rng: random.Random) -> tuple:
    payload = {
        "event_id": "e",
        "event_timestamp": "t",
        "event_value": 2,
        "session_duration_seconds": 9,
    }
    schema_drift_cases = [
        {"event_id": 7},
        {"event_value": "2"},
        {"event_value": 2.5, "customer_id": None},
        {"session_duration_seconds": 3.0},
        {"session_duration_seconds": 2**63},
        {"Event_Id": "e", "unused": None},
        {"device": {"os": "x", "screen": {"width": 1}}, "tags": []},
        {"device": {"os": 1}, "mixed": {"hidden": 1}},
        {"mixed": True, "with.dot and space": ""},
    ]
    return (
        _random_json_text(
            rng,
            payload | rng.choice(schema_drift_cases) if rng.random() < 0.3 else payload,
        ),
    )


def _random_csv_file(rng: random.Random, file_id: int) -> tuple:
    samples = {
        "customer_id": ["c1", "007", " c2 "],
        "age": ["41", "-3", "+7"],
        "lifetime_value": ["1.5e2", "3", "99999999999999999999"],
        "signup_date": ["2024-02-29", "2023-01-01"],
        "date_of_birth": ["1990-01-01", "2023-02-29"],
        "marketing_opt_in": ["true", "FALSE"],
        "notes": [
            '"a, b"',
            '"say ""hi"""',
            '"two\r\nlines"',
            '"\n\n"',
            '5" disk',
            '""',
            '"' + "long, " * 3000 + '"',
        ],
        "Age": ["1"],
    }
    header = rng.choices(list(samples), k=rng.randint(2, 7))
    lines = [",".join(f'"{name}"' if rng.random() < 0.2 else name for name in header)]
    for _ in range(rng.randrange(7)):
        fields = [rng.choice([*samples[name], ""]) for name in header]
        lines.append(
            ",".join(
                rng.choice(
                    [fields, fields, fields, fields[:-1], [*fields, "surplus"], []]
                )
            )
        )
    line_ending = rng.choice(["\n", "\r\n"])
    text = (
        rng.choice(["", "\N{BYTE ORDER MARK}"])
        + line_ending.join(lines)
        + rng.choice([line_ending, ""])
    )
    return file_id, rng.choice([text] * 15 + ["", None])


def _build_feed_table(
    feed: feeds.Feed, records: list[tuple], rng: random.Random
) -> pa.Table:
    columns = feed.fields
    if feed.clock == "landed_at":
        files = [
            (f"file-{number}", rng.choice(DAYS) + timedelta(hours=rng.choice([0, 12])))
            for number in range(70)
        ]
        arrival_numbers = rng.sample(range(10 * len(records)), len(records))
        records = [
            (arrival_no, *rng.choice(files), *record)
            for arrival_no, record in zip(arrival_numbers, records, strict=True)
        ]
        columns = feeds.LANDING_COLUMNS + columns
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in columns])
    return pa.table(
        list(zip(*rng.sample(records, len(records)), strict=True)), schema=schema
    )


@cache
def tables() -> dict[str, pa.Table]:
    """Return all feed tables by name, generated from a fixed seed."""
    rng = random.Random(7)
    truncates = [
        ("TRUNCATE", key, *[None] * 6, updated_at)
        for key, updated_at in ((None, DAYS[1]), ("o1", DAYS[3]), (None, None))
    ]
    customers = [_customer(rng) for _ in range(200)]
    messages = [_random_message(rng, number) for number in range(300)]
    scoring_requests = [
        (
            number,
            rng.choice(CUSTOMERS),
            _random_timestamp(rng),
            rng.choice(["v1", "v1", "v1", "v2", "V2"]) if number else "v3",
            rng.choice(
                [
                    0.0,
                    0.5,
                    1.0,
                    1.5,
                    float("nan"),
                    None,
                    *(round(rng.random(), 3) for _ in range(12)),
                ]
            ),
            rng.choice([True, True, False, False, None]),
        )
        for number in range(400)
    ]
    records = {
        feeds.LANDING_EVENTS: [_random_event(rng) for _ in range(900)],
        feeds.CDC_ORDERS: [_random_order_change(rng) for _ in range(900)] + truncates,
        feeds.CRM_CUSTOMERS: customers + customers[:80],
        feeds.BUS_RECORDS: messages + messages[:30],
        feeds.EVENT_JSON_LINES: [_random_partner_line(rng) for _ in range(200)],
        feeds.CRM_CSV_FILES: [_random_csv_file(rng, number) for number in range(80)],
        feeds.SERVED_SCORES: scoring_requests + scoring_requests[:40],
        feeds.ERASURE_REQUESTS: [
            (n, key, DAYS[0])
            for n, key in enumerate(["kiosk", "c1", "c1", "", "nobody", None])
        ],
    }
    return {
        feed.name: _build_feed_table(feed, rows, rng) for feed, rows in records.items()
    }


def share(shard_index: int, num_shards: int) -> dict[str, pa.Table]:
    """Return one round-robin shard of every feed. Shards are zero-indexed and not ordered by time."""
    return {
        name: table.take(list(range(shard_index, len(table), num_shards)))
        for name, table in tables().items()
    }


def write_archive(
    archive_dir: Path, feed_tables: dict[str, pa.Table], part: int = 0
) -> str:
    """Write one Parquet part file per feed and return the archive path."""
    for name, table in feed_tables.items():
        (archive_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(table, archive_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(archive_dir)
