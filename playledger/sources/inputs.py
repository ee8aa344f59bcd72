"""Read Parquet inputs from a folder with one file or subfolder per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playledger import schemas
from playledger.sources import filesystem
from playledger.sources.files import FILE_COLUMNS, LINE_COLUMNS, Source

INPUT_COLUMNS = {
    **{
        spec.name: spec.columns
        for spec in schemas.STAGING_TABLES + schemas.ERROR_TABLES
    },
    "event_log_lines": LINE_COLUMNS,
    "app_log_lines": LINE_COLUMNS,
    "app_jsonpaths": {"column_number": "bigint", "json_path": "string"},
    "song_files": FILE_COLUMNS,
}


@dataclass(frozen=True)
class Inputs:
    """Staged history, past load errors and new raw data, each stored as ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named input."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the named input with its declared schema."""
        reader = self.spark.read.schema(schemas.to_ddl(INPUT_COLUMNS[name]))
        return reader.parquet(filesystem.escape_glob(self.path(name)))

    @property
    def events(self) -> DataFrame:
        """The staged events."""
        return self.table("event_staging")

    @property
    def catalogue(self) -> DataFrame:
        """The staged song catalogue records."""
        return self.table("song_staging")

    @property
    def new_logs(self) -> Source:
        """The raw event logs that have not been loaded yet."""
        return Source(self.path("event_log_lines"), packed=True)

    @property
    def new_songs(self) -> Source:
        """The raw song catalogue files that have not been loaded yet."""
        return Source(self.path("song_files"), packed=True)
