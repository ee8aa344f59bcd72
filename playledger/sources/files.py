"""Read raw JSON files by path prefix, either line by line or as whole files."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.operators.sizes import (
    broadcast_if_small,
    estimated_bytes,
    repartition_if_small,
)
from playledger.schemas import TableSpec, to_ddl
from playledger.session import materialize_with_metrics
from playledger.sources import filesystem
from playledger.sources.table import Table

LINE_COLUMNS = {"file_path": "string", "line_number": "bigint", "line_text": "string"}
FILE_COLUMNS = {"file_path": "string", "file_text": "string"}
PACKED_SONG_FILES = TableSpec("packed_song_files", FILE_COLUMNS, key=("file_path",))

# A lone carriage return is whitespace within a record, but Spark treats it as a line separator by default.
LINE_BREAK = "\n"

# Broadcast threshold for file split metadata, enough for roughly 100 TB of logs.
MAX_BROADCAST_SPLIT_BYTES = 256 * 1024 * 1024
SMALL_FILE_SPLITS_PER_TASK = 256

_SPLIT_KEY = ["address", "split_start", "split_length", "task"]


@dataclass(frozen=True)
class Source:
    """A set of input files selected by path prefix.

    The prefix is a literal, case-sensitive string rather than a folder: ``songs/A`` includes ``songs/AB/``.

    Attributes:
        location: The base folder that paths are relative to or, if ``packed``, a Parquet archive of
            file paths and contents (``LINE_COLUMNS`` for logs, ``FILE_COLUMNS`` for songs).
            The folder of a ``PACKED_SONG_FILES`` table resolves to that table's latest version.
    """

    location: str
    prefix: str = ""
    packed: bool = False

    @classmethod
    def of(cls, source: Source | str) -> Source:
        """Convert a full path prefix, such as ``s3a://drop/log-data``, to an unpacked source if needed."""
        if isinstance(source, Source):
            return source
        folder, slash, _ = source.rstrip("/").rpartition("/")
        if folder.endswith(":/"):
            return cls(source)
        return cls(folder + slash or ".", source[len(folder + slash) :])

    def resolved(self, spark: SparkSession) -> Source:
        """Return a copy with a fully qualified URI, which resolves to the same files in any application."""
        return replace(self, location=filesystem.qualified_uri(spark, self.location))

    def below(self, prefix: str) -> Source:
        """Return a copy narrowed to a sub-prefix, treating the current prefix as a folder."""
        return replace(
            self,
            prefix=f"{self.prefix.rstrip('/')}/{prefix}" if self.prefix else prefix,
        )

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read one row of ``LINE_COLUMNS`` per line."""
        if self.packed:
            return self._unpack(spark, LINE_COLUMNS)
        return number_lines(
            with_splits(self._scan(spark, lineSep=LINE_BREAK)), self.location
        )

    def files(self, spark: SparkSession) -> DataFrame:
        """Read one row of ``FILE_COLUMNS`` per file. Spark skips zero-byte files in unpacked sources."""
        if self.packed:
            return self._unpack(spark, FILE_COLUMNS)
        text_df = self._scan(spark, wholetext=True)
        path = _relative_path(spark, self.location, F.col("_metadata.file_path"))
        return _coalesce_small_files(
            text_df.select(path.alias("file_path"), F.col("value").alias("file_text"))
        )

    @property
    def pattern(self) -> str:
        """The glob pattern matching the unpacked files and the folders containing them."""
        return (
            filesystem.escape_glob(f"{self.location.rstrip('/')}/{self.prefix}") + "*"
        )

    def _scan(self, spark: SparkSession, **options: str | bool) -> DataFrame:
        return spark.read.text(
            filesystem.expand_glob(spark, self.pattern),
            recursiveFileLookup=True,
            **options,
        )

    def _unpack(self, spark: SparkSession, columns: dict[str, str]) -> DataFrame:
        if (
            columns == FILE_COLUMNS
            and (table := Table(spark, self.location, PACKED_SONG_FILES)).exists()
        ):
            archive_df = table.read()
        else:
            archive_df = spark.read.schema(to_ddl(columns)).parquet(
                filesystem.escape_glob(self.location)
            )
        filtered_df = (
            archive_df.filter(F.col("file_path").startswith(self.prefix))
            if self.prefix
            else archive_df
        )
        partition_columns = [name for name in columns if not name.endswith("_text")]
        return repartition_if_small(
            filtered_df, estimated_bytes(archive_df), *partition_columns
        )


def with_splits(text_df: DataFrame) -> DataFrame:
    """Add file split metadata to each line of a batch or streaming text scan."""
    return text_df.selectExpr(
        "value AS line_text",
        "_metadata.file_path AS address",
        "_metadata.file_block_start AS split_start",
        "_metadata.file_block_length AS split_length",
    )


def number_lines(split_lines_df: DataFrame, folder: str) -> DataFrame:
    """Assign 1-based line numbers within each file, regardless of how many tasks read it.

    A first pass counts the lines in each split. A running total of those counts gives each split's
    starting line number, so the text is never shuffled or grouped by file.
    """
    position_columns = {
        "task": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    lines_df = _with_fixed_splits(split_lines_df).withColumns(position_columns)
    file_window = Window.partitionBy("address").orderBy("split_start")
    splits_df, metrics = materialize_with_metrics(
        lines_df.groupBy(_SPLIT_KEY)
        .agg(F.count("*").alias("n_lines"), F.max("position").alias("last_position"))
        .select(
            *_SPLIT_KEY,
            _relative_path(lines_df.sparkSession, folder, F.col("address")).alias(
                "file_path"
            ),
            (F.sum("n_lines").over(file_window) - F.col("last_position")).alias(
                "offset"
            ),
        ),
        n_bytes=F.sum(2 * F.octet_length("address") + 64),
    )
    splits_df = broadcast_if_small(
        splits_df, metrics["n_bytes"] or 0, MAX_BROADCAST_SPLIT_BYTES
    )
    offset = F.coalesce(
        "offset",
        F.raise_error("A file was split differently in the two passes over it."),
    )
    return lines_df.join(splits_df, _SPLIT_KEY, "left").select(
        "file_path", (F.col("position") + offset).alias("line_number"), "line_text"
    )


def _coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce partitions. Spark assigns only 32 tiny files per task, which would write a file per 32 records."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        max(parallelism, df.rdd.getNumPartitions() // SMALL_FILE_SPLITS_PER_TASK)
    )


def _with_fixed_splits(df: DataFrame) -> DataFrame:
    """Pin a scan's file splits across passes. Spark's split size depends on the executor count, which can change."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def _relative_path(spark: SparkSession, folder: str, file_uri: Column) -> Column:
    encoded_path = F.regexp_replace(file_uri, r"^[^:/]+:(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.substr(
        path, F.lit(len(filesystem.absolute_path(spark, folder).rstrip("/")) + 2)
    )
