"""Persist small amounts of job state across application runs."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from playledger.sources import filesystem


@dataclass(frozen=True)
class Journal:
    """An append-only log of versioned, immutable JSON entries in a folder. The latest is the current state."""

    spark: SparkSession
    folder: str

    def latest(self) -> tuple[int, Any]:
        """Return the version and content of the latest entry, or ``(0, None)`` if the journal is empty.

        Versions are consecutive, so an exponential search finds the latest without listing the folder.
        """
        low, high = 0, 1
        while filesystem.exists(self.spark, self._path(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high)
                if filesystem.exists(self.spark, self._path(mid))
                else (low, mid)
            )
        return low, (
            json.loads(filesystem.read_text(self.spark, self._path(low)))
            if low
            else None
        )

    def add(self, entry: Any, after: int | None = None) -> int:
        """Append an entry and return its version. If ``after`` is given, fail if a newer version exists."""
        version = (self.latest()[0] if after is None else after) + 1
        filesystem.write_text_atomically(
            self.spark, self._path(version), json.dumps(entry)
        )
        return version

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
