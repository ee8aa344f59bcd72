"""Mappings from JSON paths to staging columns."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playledger.schemas import EVENT_STAGING, SONG_STAGING, TableSpec
from playledger.sources import filesystem

# The JSON keys of a flat event record, in staging column order.
EVENT_KEYS = (
    "artist",
    "auth",
    "firstName",
    "gender",
    "itemInSession",
    "lastName",
    "length",
    "level",
    "location",
    "method",
    "page",
    "registration",
    "sessionId",
    "song",
    "status",
    "ts",
    "userAgent",
    "userId",
)

_PATH_SEGMENT_PATTERN = re.compile(
    r"\.(?P<plain>[^.\[\]'*\s]+)|\['(?P<quoted>[^']+)'\]|\[(?P<index>[0-9]{1,9})\]"
)


@dataclass(frozen=True)
class Layout:
    """Maps each non-identity column of a staging table to a JSON path.

    Attributes:
        paths: JSON paths in bracket notation, keyed by column name.
        whole_decimals: Stage lengths, durations and coordinates as whole numbers, to match
            historical data from a warehouse that declared them without a scale.
    """

    table: TableSpec
    paths: Mapping[str, str]
    whole_decimals: bool = False

    @classmethod
    def from_paths(cls, table: TableSpec, paths: Sequence[str]) -> Layout:
        """Map paths to non-identity columns by position. Requires exactly one well-formed path per column."""
        columns = _loaded_columns(table)
        if len(paths) != len(columns):
            raise ValueError(
                f"{table.name} needs {len(columns)} JSON paths, one per column, but got {len(paths)}."
            )
        return cls(table, dict(zip(columns, map(_to_bracket_notation, paths))))

    @classmethod
    def from_table(cls, table: TableSpec, paths_df: DataFrame) -> Layout:
        """Build a layout from a DataFrame of ``column_number`` (1-based) and ``json_path``."""
        expected = list(range(1, len(_loaded_columns(table)) + 1))
        rows = paths_df.orderBy("column_number").take(len(expected) + 1)
        if [row.column_number for row in rows] != expected:
            raise ValueError(
                f"{table.name} needs one JSON path for each column number from 1 to {len(expected)}."
            )
        return cls.from_paths(table, [row.json_path for row in rows])

    @classmethod
    def from_file(cls, table: TableSpec, spark: SparkSession, path: str) -> Layout:
        """Build a layout from a JSONPaths file of the form ``{"jsonpaths": ["$.a", ...]}``."""
        return cls.from_paths(
            table, json.loads(filesystem.read_text(spark, path))["jsonpaths"]
        )

    def steps(self, column: str) -> list[str | int]:
        """Split a column's JSON path into object keys and array indexes."""
        return [
            match["quoted"] or int(match["index"])
            for match in _PATH_SEGMENT_PATTERN.finditer(self.paths[column])
        ]

    @property
    def top_level_keys(self) -> list[str]:
        """The top-level JSON keys referenced by any column's path."""
        return sorted(
            {
                _PATH_SEGMENT_PATTERN.match(path, 1)["quoted"]
                for path in self.paths.values()
            }
            - {None}
        )

    @property
    def flat_keys(self) -> dict[str, str] | None:
        """The JSON key for each column if all are top-level and unique ignoring case (to form a struct), else None."""
        matches = {
            column: _PATH_SEGMENT_PATTERN.fullmatch(path, 1)
            for column, path in self.paths.items()
        }
        keys = {
            column: match["quoted"]
            for column, match in matches.items()
            if match and match["quoted"]
        }
        return (
            keys
            if len({key.lower() for key in keys.values()}) == len(matches)
            else None
        )


def _loaded_columns(table: TableSpec) -> list[str]:
    return [name for name in table.columns if name != table.identity]


def _to_bracket_notation(path: str) -> str:
    matches = list(_PATH_SEGMENT_PATTERN.finditer(path or ""))
    if not matches or path != "$" + "".join(match[0] for match in matches):
        raise ValueError(
            f"Malformed JSON path {path!r}: expected $ followed by .key, ['key'] or [index] steps."
        )
    return "$" + "".join(
        f"['{match['plain']}']" if match["plain"] else match[0] for match in matches
    )


EVENT_LAYOUT = Layout.from_paths(EVENT_STAGING, [f"$.{key}" for key in EVENT_KEYS])
SONG_LAYOUT = Layout.from_paths(
    SONG_STAGING, [f"$.{key}" for key in _loaded_columns(SONG_STAGING)]
)
