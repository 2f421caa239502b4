"""Small edge-case datasets. All values, including the corrupted text, are synthetic test data."""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import write_parquet

# Daylight saving time starts in Central Europe on this date: clocks skip from 02:00 to 03:00.
START = datetime(2025, 3, 30)

SMALL_CATALOGUE = """title,year,rating_score,rating_count,genres,countries,directors
A,1994,9.7,100,drama/crime,US,X
B,1994,9.1,90,drama/romance,US,Y
C,,8.0,10,comedy,,Z
D,2001,,10,comedy/anim,CN,Z
E,0,7.0,,,CN,
F,1989,0.0,5,drama/,CN,Q
G,1985,6.5,7, drama / romance,CN,Q
"H
two",2010,5.0,3,anim,CN,Q
I,2012,8.4,30,anim/comedy,,Q
J,1981,8.8,44,crime, ,W
K,5,6.0,2,drama,CN,V
"""

_TITLES = [
    *[
        None,
        "",
        " ",
        "\u3000",
        "Solo",
        " solo ",
        "SOLO",
        "a,b",
        'say "hi"',
        '"',
        "back\\",
        "two\nlines",
        "cr\r\nlf",
    ],
    *[
        "The Long Night",
        "the long night ",
        "The Long Fight",
        "The Long Nigh",
        "The Longg Night",
        "he Long Night",
    ],
    *[
        "The Lnog Night",
        "长夜漫漫无心睡眠",
        "长夜漫漫无意睡眠",
        "🎬🎬🎬🎬🎬🎬🎬🎬",
        "🎬🎬🎬🎬🎬🎬🎬🎬🎥",
        "～ wide",
    ],
    *[
        "\u00a0Édge\tof\x1fwords\u2003",
        "\ufeffmarked",
        "ab" * 90,
        "ab" * 50 + "x" + "ab" * 40,
        "#comment",
    ],
]
_GENRES = [
    "drama",
    "drama",
    "drama",
    "Drama",
    " drama ",
    "comedy",
    "crime",
    "",
    " ",
    "武侠",
    "\u3000war",
    "😀",
    "～",
]
_COUNTRIES = ["Aland", "Aland", "Borduria", " Borduria", "Carpania", "Évrazie", ""]
_DIRECTORS = ["Ann", "Ann", "Ann", "ann", " Bo ", "", *[f"D{i}" for i in range(120)]]
_YEARS = [None, 0, -5, 8, 9999, 1989, 1990, 1994, 1994, 1994, 1995, 2001, 2001]
_SCORES = [
    None,
    math.nan,
    math.inf,
    -1.0,
    0.0,
    0.1,
    7.0,
    7.25,
    7.125,
    8.005,
    9.7,
    9.7,
    10.0,
]
_BAD_NUMBERS = [
    *"N/A 7,5 NaN 1e3 +7 007 7. .5 7.0 ٧ 7d 0x1F".split(),
    " 7 ",
    "9" * 11,
    "9" * 20,
]

EDGE_CASE_PAYLOADS = [
    *[
        b"",
        b" ",
        b"garbage",
        b"\xffA",
        b'"\xed\xa0\x80"',
        b"\xef\xbb\xbf{}",
        b'{"unit": "\xb0C"}',
        b"\xef\xbb\xbf",
    ],
    *[
        b"5",
        b"null",
        b'"text"',
        b"NaN",
        b"[]",
        b"{}",
        b' [{"temperature": 20}] ',
        b"{'a': 1}",
        b'{"a": 1,}',
        b"{}{}",
    ],
    *[
        b"1 2",
        b"1,2",
        b"[1]]",
        b"01",
        b'{"a": "line\nbreak"}',
        b'{"a": tru}',
        b"{1: 2}",
        b'{"a": 1} x',
    ],
    b'{"temperature": null}',
    b'{"Temperature": 20}',
    b'{"temp\\u0065rature": 21.5, "timestamp": 1743300000}',
    b'{"temperature": 20, "temperature": "x", "humidity": "x", "humidity": 55, "timestamp": 0}',
    b'{"voltage": 5, "voltage": [1], "seq": 1.0, "device_id": 7}',
    b'{"temperature": NaN, "humidity": -Infinity, "voltage": "5.1", "seq": 9223372036854775808}',
    b'{"diag": {"temperature": 1, "temperature": [{"a": 1, "a": 2}]}, "humidity": 1e1, "seq": -3}',
    b'{"diag": {"temperature": 1, "device_id": "inner"}}',
    b'{"temperature": 22, "timestamp": 1743300000123, "seq": true, "device_id": "a", "device_id": "b \\"c\\""}',
    b'{"temperature": 23, "timestamp": 1743303599.9996, "device_id": "12"}',
    b'{"temperature": 24, "timestamp": 4102444800, "device_id": ""}',
]
_EDGE_CASE_TOPICS = [
    *[
        "edge/sensors",
        "edge/sensors/",
        "edge/sensors//telemetry",
        "edge/sensors/d1",
        "edge/sensors/+/#",
        "",
        "/",
    ],
    *[
        "edge/sensors2/d1",
        "Edge/Sensors/d1",
        "/edge/sensors/d1",
        "$SYS/up",
        "edge/sensors/d1/a/b/c",
        "edge",
    ],
]
_FILTERS = [
    *[
        "#",
        "+",
        "+/+",
        "+/#",
        "edge/#",
        "edge/#",
        "edge/sensors/+",
        "edge/sensors/+/#",
        "edge/+/+/telemetry",
        "/",
    ],
    *[
        "$SYS/#",
        "+/up",
        "edge/sensors//telemetry",
        "edge/sensor./#",
        "",
        "a/#/b",
        "a+",
        "edge#",
        "=",
        "edge/sensors",
    ],
]


def write_edge_case_datasets(data_dir: Path, seed: int = 0) -> Path:
    rng = random.Random(seed)
    lines = [
        "",
        " \t ",
        "\ufeff\ufeffa b",
        "a\ufeff b\u200bc",
        "a\u00a0b\u3000c\x1fd\x85e\u2028f",
        "A a, a",
        "😀 ～",
    ]
    datasets = {
        "movies": [(i * 3 - 50, *_generate_movie(rng)) for i in range(400)],
        "movie_csv": _generate_raw_movies(rng),
        "text_lines": [(i, rng.choice(lines)) for i in range(60)],
        "documents": [
            (
                i,
                rng.choice([None, *lines, "x\ny x"]),
                rng.choice([None, "en", "EN", "unknown"]),
            )
            for i in range(60)
        ],
        "sensor_messages": _generate_messages(rng),
        "sensor_readings": _generate_readings(rng),
        "devices": [
            *[(name, "north", 60.0, 1) for name in ("hot", "d1", "D1")],
            ("d2", "north", math.nan, 1),
            ("d3", None, 0.0, None),
            ("idle", "south", None, 0),
        ],
        "topic_filters": list(enumerate(_FILTERS)),
        "api_requests": _generate_requests(rng),
    }
    for name, rows in datasets.items():
        rng.shuffle(rows)
        write_parquet(data_dir / f"{name}.parquet", name, rows)
    return data_dir


def _generate_movie(rng: random.Random) -> tuple:
    def sample_tags(choices: list[str], max_tags: int) -> str | None:
        return (
            None
            if rng.random() < 0.1
            else "/".join(rng.choices(choices, k=rng.randint(0, max_tags)))
        )

    return (
        rng.choice(_TITLES),
        rng.choice(_YEARS),
        rng.choice(_SCORES),
        rng.choice([None, -1, 0, 5, 5, 1200, 2**40]),
        sample_tags(_GENRES, 4),
        sample_tags(_COUNTRIES, 3),
        sample_tags(_DIRECTORS, 2),
    )


def _generate_raw_movies(rng: random.Random) -> list[tuple]:
    header = "title,year,rating_score,rating_count,genres,countries,directors"
    records = [("only-header.csv", 0, header)]
    for file_name, error_rate, quoting in [
        ("clean.csv", 0, csv.QUOTE_MINIMAL),
        ("dirty.csv", 0.3, csv.QUOTE_ALL),
    ]:
        records.append((file_name, 0, "\ufeff" + header))
        for record_number in range(1, 150):
            fields = list(_generate_movie(rng))
            if rng.random() < error_rate:
                fields[rng.randint(1, 3)] = rng.choice(_BAD_NUMBERS)
            if rng.random() < error_rate / 2:
                fields = (fields * 2)[: rng.randint(0, 9)]
            buffer = io.StringIO()
            csv.writer(buffer, quoting=quoting).writerow(fields)
            records.append(
                (file_name, record_number, buffer.getvalue().removesuffix("\r\n"))
            )
    return [(2**33 + i, *record) for i, record in enumerate(records)]


def _generate_messages(rng: random.Random) -> list[tuple]:
    messages = [
        ("edge/sensors/gone/status", b"1", START - timedelta(days=days))
        for days in (3, 3, 5)
    ]
    messages += [
        ("edge/sensors/only-bad/telemetry", payload, START)
        for payload in (b"{", b'"\xe9"')
    ]
    for payload in EDGE_CASE_PAYLOADS * 2 + [None] * 300:
        device = rng.choice(["hot", "hot", "d1", "D1", "温室"])
        topic = (
            rng.choice(_EDGE_CASE_TOPICS)
            if rng.random() < 0.15
            else f"edge/sensors/{device}/telemetry"
        )
        reading = {
            "device_id": rng.choice([device, device, "other"]),
            "temperature": rng.choice([20.5, 30]),
            "timestamp": 1743300000.25 + 3000 * rng.randrange(3),
        }
        payload = json.dumps(reading).encode() if payload is None else payload
        messages.append(
            (
                topic,
                payload,
                START + timedelta(minutes=20 * rng.randrange(100), microseconds=1),
            )
        )
    return [
        (i * 7, topic, payload, i % 3, received_at)
        for i, (topic, payload, received_at) in enumerate(messages)
    ]


def _generate_readings(rng: random.Random) -> list[tuple]:
    readings = []
    for device, count in [
        ("hot", 400),
        ("d1", 120),
        ("D1", 60),
        ("d2", 60),
        ("d3", 40),
        ("stray", 1),
    ]:
        event_time = START - timedelta(hours=1)
        seq = 0
        temperature = 20.0
        voltage = 5.0
        for i in range(count):
            event_time += timedelta(
                seconds=rng.choice([0, 60, 60, 97.5, 300, 300, 1800, 1801])
            )
            seq = rng.choice([seq + 1] * 8 + [seq + 4, 1])
            if i % 100 < 70:
                temperature = round(20 + rng.random(), 1)
            voltage = rng.choice([voltage] * 6 + [4.4, 4.5, 4.55, 4.6, 5.0, 5.7])
            values = [
                seq,
                temperature,
                round(100 - 2 * temperature + rng.random(), 1),
                voltage,
                event_time,
            ]
            if rng.random() < 0.12:
                anomalous_value = rng.choice(
                    [None, math.nan, math.inf, -math.inf, -127.0, 255.0, 35.0, 0.0]
                )
                values[rng.randint(1, 3)] = anomalous_value
            if rng.random() < 0.03:
                values[0] = rng.choice([None, 0])
            if rng.random() < 0.04:
                values[4] = rng.choice(
                    [
                        None,
                        datetime(1970, 1, 1, 0, 1),
                        datetime(1969, 12, 31, 23, 52, 0, 5),
                    ]
                )
            for _ in range(rng.choice([1] * 8 + [2, 3])):
                readings.append(
                    (
                        device,
                        *values,
                        event_time
                        + timedelta(seconds=rng.choice([0, 0, 0, 0.25, -5, 7200])),
                    )
                )
                if rng.random() < 0.3:
                    values[1] = rng.choice([None, 21.3])
    rng.shuffle(readings)
    return [(2**35 - i, *reading) for i, reading in enumerate(readings)]


def _generate_requests(rng: random.Random) -> list[tuple]:
    requests = [
        (
            i * 11 % 301,
            START
            + timedelta(
                days=rng.choice([0, 0, 0, 1, 6, 7, 15]), seconds=rng.randrange(12) * 890
            ),
            rng.choice(
                [
                    "/api/visits",
                    "/api/visits",
                    "/api/count",
                    "/api/compute",
                    "/api/visits/",
                    "/API/count",
                ]
            ),
            rng.choice([None, "", *"abcdefgh"]),
            rng.choice([None, "unknown", "r1", "r2"]),
            rng.choice([None, None, None, "", "down"]),
        )
        for i in range(300)
    ]
    # Load-test requests spaced exactly two minutes apart, except for one gap that is a second longer.
    requests += [
        (
            first_id + step,
            START + timedelta(seconds=120 * step + (step > 24)),
            "/api/compute",
            client,
            "r1",
            None,
        )
        for first_id, client in [(1000, "tester"), (2000, None)]
        for step in range(44)
    ]
    return requests + requests[:20] + requests[:1] * 30 + requests[-5:]
