"""Compact the catalogue's single-record files into a few large ones, so that later loads open fewer files."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.session import materialize_with_metrics
from playledger.sources.files import PACKED_SONG_FILES, Source
from playledger.sources.warehouse import Warehouse

TEXT_BYTES_PER_FILE = 256 * 1024 * 1024
MIN_WRITERS = 4


def pack_song_files(
    warehouse: Warehouse,
    source: Source | str,
    bytes_per_file: int = TEXT_BYTES_PER_FILE,
) -> Source:
    """Overwrite the compacted catalogue with the source's unmodified paths and contents, and return it as a source.

    The small files are read only once. Output is range-partitioned by path, so a large folder is
    spread over several files, and a load by prefix can skip unrelated files using their statistics.
    The returned source has the same path after every run and always reads the latest version.
    """
    total_bytes = F.sum(F.octet_length("file_path") + F.octet_length("file_text"))
    files, metrics = materialize_with_metrics(
        Source.of(source).files(warehouse.spark), n_bytes=total_bytes
    )
    n_files = max(MIN_WRITERS, ceil((metrics["n_bytes"] or 0) / bytes_per_file))
    table = warehouse.table(PACKED_SONG_FILES)
    table.replace(files.repartitionByRange(n_files, "file_path"))
    return Source(table.folder, packed=True)


def summarize_compacted_files(warehouse: Warehouse) -> DataFrame:
    """Summarize the compacted catalogue by top-level folder."""
    compacted = (
        warehouse.table(PACKED_SONG_FILES)
        .read()
        .withColumn("packed_in", F.input_file_name())
    )
    return compacted.groupBy(
        F.regexp_extract("file_path", "^[^/]*/([^/]*)/", 1).alias("folder")
    ).agg(
        F.count("*").alias("n_records"),
        F.sum(F.octet_length("file_text")).alias("n_bytes"),
        F.min("file_path").alias("first_path"),
        F.max("file_path").alias("last_path"),
        F.count_distinct("packed_in").alias("n_packed_files"),
    )
