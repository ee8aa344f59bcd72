"""A synthetic input batch small enough to verify the resulting star schema by hand."""

import json

from tests.support import write_files

ALPHA = {
    "song_id": "SO1",
    "title": "Alpha",
    "artist_id": "AR1",
    "artist_name": "Ann Band",
    "year": 1999,
}
SONGS = {
    "songs/A/A/1.json": {**ALPHA, "artist_latitude": 35.14968, "duration": 218.93179},
    "songs/A/B/2.json": {**ALPHA, "artist_latitude": 35.14968, "duration": 218.93179},
    "songs/AB/3.json": {
        **ALPHA,
        "song_id": "SO2",
        "title": "Beta",
        "artist_name": "Ann Band feat. Bo",
        "year": 0,
    },
    "songs/B/4.json": {
        "song_id": "SO3",
        "title": "Alpha",
        "artist_id": "AR2",
        "artist_name": "Cy",
        "year": 2005,
    },
}

KEYS = (
    "ts",
    "userId",
    "firstName",
    "level",
    "auth",
    "page",
    "song",
    "artist",
    "sessionId",
)
LOGS = {
    "log/2018/11/2018-11-01-events.json": [
        (
            1541106106796,
            "1",
            "Ada",
            "free",
            "Logged In",
            "NextSong",
            "Alpha",
            "Ann Band",
            10,
        ),
        (1541106106796, "", None, "free", "Logged Out", "Home", None, None, 11),
    ],
    "log/2018/later.json": [
        (
            1541116800000,
            "1",
            "Ada",
            "paid",
            "Logged In",
            "NextSong",
            "Beta",
            "Ann Band feat. Bo",
            12,
        ),
        (1541203200000, "2", "Ada", "free", "Logged In", "NextSong", "Alpha", "Cy", 13),
        (1541203200000, "2", "Ada", "paid", "Logged In", "Home", None, None, 13),
        (
            1541289600000,
            "3",
            "Max",
            "free",
            "Logged In",
            "NextSong",
            "alpha",
            "Ann Band",
            14,
        ),
        (1546214400000, "4", "Sam", "free", None, "NextSong", "Alpha", "Cy", 15),
    ],
}
ROW_COUNTS = {
    "song_staging": 4,
    "event_staging": 7,
    "songplays": 5,
    "users": 4,
    "songs": 3,
    "artists": 2,
    "time": 5,
}


def to_json_lines(events):
    return "".join(json.dumps(dict(zip(KEYS, event))) + "\n" for event in events)


def write_delivery(base_dir):
    """Write the input files and return the log and song path prefixes."""
    write_files(
        base_dir, {path: json.dumps(song, indent=2) for path, song in SONGS.items()}
    )
    write_files(
        base_dir, {path: to_json_lines(events) for path, events in LOGS.items()}
    )
    return f"{base_dir}/log", f"{base_dir}/songs"
