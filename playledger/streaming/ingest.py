"""Streaming ingestion into the event staging table and the fact table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playledger.operators import star
from playledger.schemas import EVENT_STAGING, SONGPLAYS
from playledger.sources import files, records
from playledger.sources.files import Source
from playledger.sources.layouts import EVENT_LAYOUT, Layout
from playledger.sources.warehouse import Warehouse
from playledger.streaming import runner
from playledger.streaming.runner import MicroBatch


def load_events(
    warehouse: Warehouse,
    source: Source | str,
    layout: Layout = EVENT_LAYOUT,
    *,
    name: str = "logs",
    every: str | None = None,
    limit: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Stream new event log files into staging, loading each line exactly once and quarantining invalid lines.

    Files must appear atomically. Each source needs a unique ``name``, which identifies its checkpoint.
    """
    source = Source.of(source)

    def parse_batch(batch: MicroBatch) -> DataFrame:
        lines_df = (
            batch.rows
            if source.packed
            else files.number_lines(batch.rows, source.location)
        )
        return records.parse_events(lines_df, layout).withColumn(
            "load_id", F.lit(warehouse.new_load_id(batch.stream))
        )

    return runner.start(
        _read_line_stream(warehouse.spark, source, limit),
        warehouse.table(EVENT_STAGING),
        name,
        parse_batch,
        every,
    )


def read_event_stream(
    spark: SparkSession,
    source: Source | str,
    layout: Layout = EVENT_LAYOUT,
    limit: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream valid events directly from incoming logs, for live tables that should not wait for staging.

    These events bypass staging, so ``id`` is a content hash that serves as a deterministic tiebreaker.
    """
    lines_df = _read_line_stream(spark, Source.of(source), limit).selectExpr(
        "'' AS file_path", "0 AS line_number", "line_text"
    )
    events = records.filter_accepted(records.parse_events(lines_df, layout))
    return events.select(F.xxhash64(*layout.paths).alias("id"), *layout.paths)


def staged_by_file(warehouse: Warehouse) -> DataFrame:
    """Return the staged and rejected line counts and the event time range for each loaded log file."""
    staging_table = warehouse.table(EVENT_STAGING)
    staged_df = staging_table.read(extras=True).selectExpr(
        "file_path", "true AS staged", "ts"
    )
    rejected_df = staging_table.rejected().selectExpr("file_path", "false AS staged")
    return (
        staged_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            F.expr("count_if(staged) AS n_staged"),
            F.expr("count_if(NOT staged) AS n_rejected"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def extend_songplays(
    warehouse: Warehouse,
    events: DataFrame,
    catalogue: DataFrame,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Join a stream of staged events to a static catalogue and append the plays to the fact table."""
    fact_table = warehouse.table(SONGPLAYS)
    return runner.start(
        star.select_play_events(events),
        fact_table,
        "plays",
        lambda batch: star.join_catalogue(batch.rows, catalogue),
        every,
    )


def _read_line_stream(
    spark: SparkSession, source: Source, limit: Mapping[str, str] | None
) -> DataFrame:
    if source.packed:
        lines_df = runner.read_parquet_stream(
            spark, source.location, files.LINE_COLUMNS, limit
        )
        return lines_df.filter(F.col("file_path").startswith(source.prefix))
    return files.with_splits(
        runner.create_file_reader(spark, limit).text(
            source.pattern, lineSep=files.LINE_BREAK
        )
    )
