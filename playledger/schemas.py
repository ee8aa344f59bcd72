"""Columns, keys and constraints of the core warehouse tables. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Column widths, in UTF-8 bytes.
TEXT_BYTES = 256
ID_BYTES = 18
LEVEL_BYTES = 4


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to Spark types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """The schema, constraints and storage layout of a table.

    Attributes:
        columns: Column names and Spark types, in order.
        key: The primary key. It is audited rather than enforced, except with ``merged``.
        identity: The surrogate key column, generated on write. Values are unique but not consecutive.
        required: Columns that must not be null.
        max_bytes: Maximum byte lengths of string columns.
        extras: Metadata columns stored with each row, such as lineage; hidden by default.
        dated_by: The timestamp column whose date each file is sorted by, enabling Parquet data skipping.
        clustered: Whether rows are also clustered by that date and partitioned by month. This costs a
            shuffle per write, which is unnecessary for rows that arrive in time order. A large write
            may skip the shuffle; its files are then only sorted by date.
        merged: Whether writes upsert by primary key. Keys must be unique within a write.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    identity: str | None = None
    required: tuple[str, ...] = ()
    max_bytes: Mapping[str, int] = field(default_factory=dict)
    extras: Mapping[str, str] = field(default_factory=dict)
    dated_by: str | None = None
    clustered: bool = False
    merged: bool = False


_LINEAGE_COLUMNS = {"load_id": "bigint", "file_path": "string", "line_number": "bigint"}

EVENT_STAGING = TableSpec(
    "event_staging",
    {
        "id": "bigint",
        "artist": "string",
        "auth": "string",
        "firstname": "string",
        "gender": "string",
        "iteminsession": "int",
        "lastname": "string",
        "length": "decimal(18,5)",
        "level": "string",
        "location": "string",
        "method": "string",
        "page": "string",
        "registration": "decimal(18,0)",
        "sessionid": "string",
        "song": "string",
        "status": "string",
        "ts": "timestamp_ntz",
        "useragent": "string",
        "userid": "string",
    },
    key=("id",),
    identity="id",
    extras=_LINEAGE_COLUMNS,
    dated_by="ts",
)

SONG_STAGING = TableSpec(
    "song_staging",
    {
        "id": "bigint",
        "song_id": "string",
        "num_songs": "int",
        "title": "string",
        "artist_name": "string",
        "artist_latitude": "decimal(18,5)",
        "year": "int",
        "duration": "decimal(18,5)",
        "artist_id": "string",
        "artist_longitude": "decimal(18,5)",
        "artist_location": "string",
    },
    key=("id",),
    identity="id",
    extras=_LINEAGE_COLUMNS,
)

SONGPLAYS = TableSpec(
    "songplays",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "int",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "int",
        "location": "string",
        "user_agent": "string",
    },
    key=("songplay_id",),
    identity="songplay_id",
    required=("start_time", "user_id", "song_id", "artist_id"),
    max_bytes={"level": LEVEL_BYTES, "song_id": ID_BYTES, "artist_id": ID_BYTES},
    extras={"event_id": "bigint", "song_row_id": "bigint"},
    dated_by="start_time",
    clustered=True,
)

# Columns that identify a play independently of its surrogate key.
PLAY_NATURAL_KEY = ("start_time", "user_id", "session_id", "song_id")
# String columns whose values repeat across many plays.
LOW_CARDINALITY_COLUMNS = ("level", "location", "user_agent")

USERS = TableSpec(
    "users",
    {
        "user_id": "int",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    key=("user_id",),
    required=("user_id",),
    max_bytes={"level": LEVEL_BYTES},
    extras={"event_id": "bigint"},
)

SONGS = TableSpec(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "smallint",
        "duration": "decimal(9,5)",
    },
    key=("song_id",),
    required=("song_id",),
    max_bytes={"song_id": ID_BYTES, "artist_id": ID_BYTES},
    extras={"song_row_id": "bigint"},
)

ARTISTS = TableSpec(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "decimal(7,5)",
        "longitude": "decimal(8,5)",
    },
    key=("artist_id",),
    required=("artist_id",),
    max_bytes={"artist_id": ID_BYTES},
    extras={"song_row_id": "bigint"},
)

TIME = TableSpec(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "smallint",
        "day": "smallint",
        "week": "smallint",
        "month": "smallint",
        "year": "smallint",
        "weekday": "boolean",
    },
    key=("start_time",),
    required=("start_time",),
)

_FAILED_RECORD_COLUMNS = {
    "load_id": "bigint",
    "filename": "string",
    "line_number": "bigint",
    "column_name": "string",
}

LOAD_ERRORS = TableSpec(
    "load_errors", {**_FAILED_RECORD_COLUMNS, "err_reason": "string"}
)
LOAD_ERROR_DETAILS = TableSpec(
    "load_error_details", {**_FAILED_RECORD_COLUMNS, "value": "string"}
)

# Listed in the order a load commits them.
STAGING_TABLES = (SONG_STAGING, EVENT_STAGING)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
CORE_TABLES = STAGING_TABLES + STAR_TABLES
ERROR_TABLES = (LOAD_ERRORS, LOAD_ERROR_DETAILS)
