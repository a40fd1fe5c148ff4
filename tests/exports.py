"""Test exports derived from the smallest sample: one with edge cases and one with no events."""

from __future__ import annotations

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import (
    TABLES,
    timestamp_at,
    make_event,
    make_message,
    make_subscription,
)

# All data in this module is synthetic, including the corrupt values.
CITIES = [
    ("Dateline", -16.0, 179.99, "Pacific/Fiji"),
    ("Pole", 89.99, 10.0, "Mars/Olympus"),
    (' Padded, "quoted"\\ ', 10.0, 1.0, "Asia/Kathmandu"),
    ("Mirror\nline", 10.0, -1.0, None),
    ("", 40.0, -74.0, "America/New_York"),
    ("Twin", 50.0, 8.0, "Europe/Berlin"),
    ("Twin", 50.0, 8.0, None),
    (None, 10.0, 0.0, "UTC"),
    ("Nowhere", math.nan, 0.0, ""),
]
RAW_CITY_LINES = [
    ' "Quoted; padded" ;"10,0"; 1 ',
    'Stray "quote;1;2',
    '"Open;3;4',
    "Far;95;1e3",
    ";;",
    "x",
]
RAW_TIMES = [
    "2022-06-22 24:00:00",
    "2022-06-22T08:15:00",
    "2022-06-22 08:15:00.1234567891",
    "2022-06-22 08:15:00.9999999Z",
    "2022-03-13 02:30:00",
    " 2022-06-22 08:15:00",
    "2022-06-22 08:15:00+02:00",
    "2022-06-22",
]
POSITIONS = [(-16.0, 180.0), (89.998, 0.0), (10.0, 0.0), (40.0, -74.0), (50.0, 8.0)]
INVALID_POSITIONS = [
    (None, None),
    (None, 5.0),
    (math.nan, 5.0),
    (-999.0, 5.0),
    (0.0, math.inf),
]
USERS = [*range(1, 45), -7, 900_000_000_000_000_001, 900_000_000_000_000_002]
LAST_DAY = 52


def _random_position(rng: random.Random, user: int) -> tuple:
    if rng.random() < 0.04:
        return rng.choice(INVALID_POSITIONS)
    lat, lon = (
        rng.choice(POSITIONS)
        if rng.random() < 0.2
        else POSITIONS[user % len(POSITIONS)]
    )
    lat = lat + rng.randint(-2, 2) / 400
    lon = lon + rng.randint(-2, 2) / 400
    return min(lat, 90.0), lon - 360 if lon > 180 else lon


def _random_message(rng: random.Random, user: int, day: int) -> dict:
    """Generate a message, drawing IDs from a small range so they collide across users and days."""
    sent_at = timestamp_at(day - rng.choice([0, 0, 0, 2]), rng.randint(0, 6) / 2)
    friend = USERS[(USERS.index(user) + rng.choice([-3, -1, 0, 1, 3])) % len(USERS)]
    return make_message(
        user,
        day,
        (None, None) if 20 <= user < 30 else _random_position(rng, user),
        message_id=rng.randint(1, 9000) if rng.random() < 0.9 else None,
        message_ts=sent_at if rng.random() < 0.9 else None,
        message_to=(
            rng.choice(USERS) if user == 1 else rng.choice([friend, friend, 1, None])
        ),
    )


def _events(rng: random.Random) -> list[dict]:
    rows = []
    for user in USERS:
        for day in range(
            LAST_DAY - rng.choice([0, 3, 14, 35]), LAST_DAY + 1 - user % 3
        ):
            count = 12 if user == 1 else rng.randint(1, 4)
            rows += [_random_message(rng, user, day) for _ in range(count)]
        rows += [
            make_subscription(user, rng.randint(1, 7), rng.randint(1, 52))
            for _ in range(5)
        ]
    rows += [
        make_event("reaction", 3, reaction_from=actor)
        for actor in ("", " 3", "003", "3", None)
    ]
    rows += [
        make_event("registration", 4, user="4"),
        {**make_event(None, 5), "event": None},
        make_event(None, 5),
    ]
    # This timestamp falls in the DST gap of the test session's time zone.
    dst_gap_ts = dt.datetime(2022, 3, 13, 2, 30)
    rows += [
        make_message(user, -48, POSITIONS[3], message_ts=dst_gap_ts, message_to=9)
        for user in (3, 8)
    ]
    return rows + rng.sample(rows, 60)


def _generate_late_events(rng: random.Random, stored_events: list[dict]) -> list[dict]:
    rows = [
        _random_message(rng, rng.choice(USERS), rng.randint(40, 53)) for _ in range(250)
    ]
    rows += [
        *rng.sample(stored_events, 40),
        make_event("reaction", -200, reaction_from="5"),
    ]
    rows += rng.sample(rows, 60) + [make_message(None, 400)] * 4
    return [
        {**row, "received_at": timestamp_at(53, rng.randint(0, 150))} for row in rows
    ]


def write_awkward_export(sample: Path, target: Path) -> None:
    """Write the sample export with added edge cases.

    These cover ties, ID collisions, poles, the date line, unusual names and unknown time zones.
    """
    rng = random.Random(5)
    stored_events = _events(rng)
    extra_rows = {
        "geo_events": stored_events,
        "late_events": _generate_late_events(rng, stored_events),
        "raw_events": [
            make_message(1, 70 + n, message_ts=text) for n, text in enumerate(RAW_TIMES)
        ],
        "cities": [
            dict(zip(("city", "city_lat", "city_lon", "timezone"), row))
            for row in CITIES
        ],
        "city_lines": [
            {"line_no": 1000 + n, "line": line} for n, line in enumerate(RAW_CITY_LINES)
        ],
    }
    for name in TABLES:
        table = pq.read_table(sample / f"{name}.parquet")
        extra_table = pa.Table.from_pylist(extra_rows.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, extra_table]), target / f"{name}.parquet"
        )


def write_empty_export(sample: Path, target: Path) -> None:
    """Write the sample export with its lookup tables intact and its event tables empty."""
    for name in TABLES:
        table = pq.read_table(sample / f"{name}.parquet")
        output_table = table.slice(0, 0) if name.endswith("_events") else table
        pq.write_table(output_table, target / f"{name}.parquet")
