"""Entry points that run each streaming job over all available data in a folder of Parquet inputs.

Each function uses a new scratch warehouse and returns the stream's output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playledger.schemas import EVENT_STAGING, SONGPLAYS, TableSpec
from playledger.session import create_scratch_folder
from playledger.sources.files import Source
from playledger.sources.inputs import Inputs
from playledger.sources.table import Table
from playledger.sources.warehouse import Warehouse
from playledger.streaming import activity, ingest, runner, users


def stream_load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the new logs into staging in two chunks, restarting between them, and return a per-file summary."""
    lines_df = Inputs(spark, data_dir).new_logs.lines(spark)
    warehouse = Warehouse.scratch(spark)
    landing_dir = create_scratch_folder(spark, "inbox")
    in_first_chunk = F.xxhash64("file_path") < 0
    for name, chunk_df in {
        "first": lines_df.filter(in_first_chunk),
        "second": lines_df.filter(~in_first_chunk),
    }.items():
        chunk_df.write.parquet(f"{landing_dir}/{name}")
        ingest.load_events(
            warehouse, Source(landing_dir, packed=True)
        ).awaitTermination()
    return ingest.staged_by_file(warehouse)


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged events into the fact table and return the plays with their lineage columns."""
    job = partial(ingest.extend_songplays, catalogue=Inputs(spark, data_dir).catalogue)
    return (
        _stream_events(spark, data_dir, job, SONGPLAYS)
        .read(extras=True)
        .drop("songplay_id")
    )


def stream_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged events and return each user's current profile and tier."""
    return _stream_events(
        spark, data_dir, users.track_profiles, users.LIVE_USERS
    ).read()


def stream_listening_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged events and return each user's listening spells (gap-based sessions)."""
    return _stream_events(
        spark, data_dir, users.track_spells, users.LISTENING_SPELLS
    ).read()


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged events and return distinct event and play counts per hour and tier."""
    return _stream_events(
        spark, data_dir, activity.count_hourly, activity.HOURLY_ACTIVITY
    ).read()


def stream_trending_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged events and return the top ten tracks per 24-hour sliding window."""
    return _stream_events(
        spark, data_dir, activity.rank_trending, activity.TRENDING_TRACKS
    ).read()


def _stream_events(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[Warehouse, DataFrame], StreamingQuery],
    output: TableSpec,
) -> Table:
    warehouse = Warehouse.scratch(spark)
    events = runner.read_parquet_stream(
        spark, Inputs(spark, data_dir).path(EVENT_STAGING.name), EVENT_STAGING.columns
    )
    job(warehouse, events).awaitTermination()
    return warehouse.table(output)
