"""Small test inputs with many nulls, ties, duplicates and boundary values.

All data here, including the corrupted records, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from playledger.sources.layouts import EVENT_KEYS

TITLES = [
    "Dawn",
    "Dawn ",
    " Dawn",
    "dawn",
    "Dawn\t",
    "Down",
    "Caf\u00e9",
    "Cafe\u0301",
    "1:2",
    "\U0001f3b5",
    "\uffee",
]
TITLES += ["Tide", "Ember", "Moss", "", None]
ARTISTS = ["Ann", "Ann", "Ann  ", "ANN", "Bo", "Bo", " bo", "Cy", "\u00d6rn", "", None]
USER_IDS = ["1"] * 8 + [
    "2",
    "3",
    "7",
    "07",
    " 7 ",
    "+7",
    "-3",
    "7.0",
    "\t7",
    "2147483647",
    "2147483648",
    "x",
    "",
    None,
]
SESSION_IDS = ["1", "1", "1", "2", "2", "3", "-4", "02", "s-1", "", None]
AGENTS = [
    '"Fox/1 (Desk; x64)"',
    "Fox/2 ( Desk ) (Other)",
    "Owl",
    "/1 ()",
    "Elk/3 (Phone",
    "",
    None,
]
PAGES = ["NextSong"] * 12 + [
    "nextsong",
    "Home",
    "Plans",
    "Plans",
    "Checkout",
    "Checkout",
    "Subscribed",
    None,
]
# Edge cases: year end, New York's DST gap and overlap, a Sunday night and a pre-epoch timestamp.
STARTS = [
    datetime(2016, 12, 31, 23),
    datetime(2018, 3, 11, 1, 30),
    datetime(2018, 11, 4, 0, 30),
    datetime(2018, 10, 28, 23, 30),
    datetime(1969, 12, 31, 23, 30),
]
SECONDS = [
    0,
    0,
    0.001,
    49.999,
    50,
    100,
    1800,
    3600,
    5400.001,
    9000,
    86_400,
    2 * 86_400,
    7 * 86_400,
    28 * 86_400,
]
LENGTHS = [
    Decimal(text)
    for text in ("100", "100", "100.5", "101", "99.99999", "250", "0", "-1")
] + [None]


def generate_tables():
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    events = _with_duplicates(rng, [_random_event(rng) for _ in range(1500)])
    songs = _with_duplicates(rng, [_random_song(rng) for _ in range(110)])
    new_events = [
        _to_log_record(rng, event)
        for event in events[:60] + [_random_event(rng) for _ in range(240)]
    ]
    new_songs = songs[:20] + [_random_song(rng) for _ in range(60)]
    json_paths = [f"$.outer['a b'][1].{key}" for key in EVENT_KEYS]
    folders = [
        "song-data/A/B",
        "song-data/AB/C",
        "song-data/a/D",
        "song-data/B",
        "song-data",
    ]
    return {
        "event_staging": [{"id": 3 * i, **event} for i, event in enumerate(events)],
        "song_staging": [{"id": 2 * i, **song} for i, song in enumerate(songs)],
        "event_log_lines": _generate_log_lines(rng, "log-data", new_events),
        "app_log_lines": _generate_log_lines(
            rng,
            "app-data",
            [{"outer": {"a b": [0, event]}} for event in new_events[:80]],
        ),
        "app_jsonpaths": list(enumerate(json_paths, start=1)),
        "song_files": [
            (f"{rng.choice(folders)}/{i}.json", _serialize_with_noise(rng, song))
            for i, song in enumerate(new_songs)
        ],
        "load_errors": _generate_errors(
            rng, ["Too long", "Too long  ", "\u00e9" * 60, "", None]
        ),
        "load_error_details": _generate_errors(
            rng, ["x", "x  ", "\U0001f3b5" * 20, "", None]
        ),
    }


def _random_event(rng):
    timestamp = rng.choice(STARTS) + timedelta(seconds=rng.choice(SECONDS))
    return {
        "artist": rng.choice(ARTISTS),
        "auth": rng.choice(
            ["Logged In"] * 5 + ["Logged Out", "logged out", "Guest", None]
        ),
        "firstname": rng.choice(["Ada", "Max", "", None]),
        "gender": rng.choice(["F", "X", None]),
        "iteminsession": rng.choice(
            [0, 1, 2, 5, 9, 4095, 4096, 9000, 2**31 - 1, -1, None]
        ),
        "lastname": rng.choice(["Lee", "Roe", None]),
        "length": rng.choice(LENGTHS),
        "level": rng.choice(
            ["free"] * 4 + ["paid"] * 3 + ["Paid", "premium", "fr\u00e9e", "", None]
        ),
        "location": rng.choice(["Town, AA", "town, AA", "", None]),
        "method": "PUT",
        "page": rng.choice(PAGES),
        "registration": Decimal(1_540_919_166_796),
        "sessionid": rng.choice(SESSION_IDS),
        "song": rng.choice(TITLES),
        "status": "200",
        "ts": timestamp if rng.random() > 0.005 else None,
        "useragent": rng.choice(AGENTS),
        "userid": rng.choice(USER_IDS),
    }


def _random_song(rng):
    return {
        "song_id": rng.choice(
            [f"S{number}" for number in range(25)] + ["S" * 18, "S" * 19, "", None]
        ),
        "num_songs": 1,
        "title": rng.choice(TITLES),
        "artist_name": rng.choice(ARTISTS),
        "artist_latitude": rng.choice(
            [Decimal(text) for text in ("-0.5", "10", "90", "95", "100")] + [None]
        ),
        "year": rng.choice([0, 1989, 1999, 2000, 5, -1, 32767, 32768, None]),
        "duration": rng.choice([*LENGTHS, Decimal("9999.99999"), Decimal(10_000)]),
        "artist_id": rng.choice(
            [f"A{number}" for number in range(14)] + ["\u00e9" * 10, None]
        ),
        "artist_longitude": rng.choice(
            [Decimal(text) for text in ("-180", "19.99999", "7", "181", "1000")]
            + [None]
        ),
        "artist_location": rng.choice(["Town", "", None]),
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _to_log_record(rng, event):
    record = {key: event[key.lower()] for key in EVENT_KEYS}
    record["ts"] = event["ts"] and (event["ts"] - datetime(1970, 1, 1)) // timedelta(
        milliseconds=1
    )
    overrides = [{}] * 25 + [
        {"length": "n/a"},
        {"itemInSession": 2.5},
        {"userId": 39},
        {"userid": [True]},
    ]
    return {**record, **rng.choice([*overrides, {"location": "a" + "\u20ac" * 100}])}


def _serialize_with_noise(rng, record):
    text = json.dumps(
        record, default=rng.choice([str, float]), ensure_ascii=rng.random() < 0.5
    )
    return rng.choice(
        [text] * 80
        + ["", "  ", text[:-5], text + text, f"[{text}]", "null", text + ","]
    )


def _generate_log_lines(rng, folder, records):
    files = [
        f"{folder}/2018/11/2018-11-{day:02}-events.json{suffix}"
        for day in range(1, 11)
        for suffix in ("", ".1")
    ]
    lines = [
        (files[i % len(files)], i // len(files) + 1, _serialize_with_noise(rng, record))
        for i, record in enumerate(records)
    ]
    return [*lines, (f"{folder}/blank.json", 1, " ")]


def _generate_errors(rng, texts):
    files = [
        "store://drop/log-data/2018/10/2018-10-26-events.json",
        "store://drop/x",
        "short",
    ]
    return [
        (
            rng.randrange(12),
            rng.choice(files),
            rng.randrange(2),
            rng.choice(["ts", None]),
            rng.choice(texts),
        )
        for _ in range(50)
    ]
