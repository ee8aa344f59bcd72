"""Entry points that run each load job end to end on a folder of Parquet inputs.

Every function runs in a new scratch warehouse and returns what it stored there, leaving the inputs
unmodified. To persist the tables, call the underlying job with your own ``Warehouse``.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators import star
from playledger.plans import erasure, etl, export, history, incremental, loads, packing
from playledger.quality import versions
from playledger.schemas import (
    ARTISTS,
    CORE_TABLES,
    EVENT_STAGING,
    SONG_STAGING,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    TIME,
    USERS,
    TableSpec,
)
from playledger.session import materialize, run_concurrently, create_scratch_folder
from playledger.sources import records
from playledger.sources.files import Source
from playledger.sources.inputs import Inputs
from playledger.sources.layouts import EVENT_LAYOUT, SONG_LAYOUT, Layout
from playledger.sources.table import Batch, Table
from playledger.sources.warehouse import Warehouse, summarize

LOG_FOLDER = "log-data"
SONG_FOLDER = "song-data"
RETENTION_CUTOFF = datetime(2018, 10, 1)


def full_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all new deliveries into an empty warehouse, and summarize its seven tables."""
    inputs, warehouse = _open(spark, data_dir)
    etl.run_etl(warehouse, inputs.new_logs, inputs.new_songs)
    return warehouse.summary()


def trial_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial of the full load on one day's log and one catalogue prefix, and summarize the seven tables."""
    inputs, warehouse = _open(spark, data_dir)
    logs = replace(inputs.new_logs, prefix=LOG_FOLDER)
    songs = replace(inputs.new_songs, prefix=SONG_FOLDER)
    etl.run_etl(warehouse, logs, songs, trial=True)
    return warehouse.summary()


def etl_append_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load on a populated warehouse without a reset, and report row counts before and after."""
    inputs, warehouse = _open(spark, data_dir)
    run_concurrently(
        spark,
        lambda: etl.import_staging(warehouse, inputs.events, inputs.catalogue),
        lambda: etl.populate_star(warehouse, inputs.events, inputs.catalogue),
    )
    counts_before = {
        spec.name: sum(batch.n_rows for batch in warehouse.table(spec).batches())
        for spec in CORE_TABLES
    }
    etl.run_etl(warehouse, inputs.new_logs, inputs.new_songs)
    rows_before = (
        _lookup_by_table_name(counts_before).cast("bigint").alias("rows_before")
    )
    return warehouse.summary().select(
        "table_name", rows_before, F.col("n_rows").alias("rows_after"), "n_keys"
    )


def etl_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure: interrupt a full load between writing and committing users, then resume from storage.

    The result shows which run committed each table.
    """
    inputs, interrupted_warehouse = _open(spark, data_dir)
    etl.run_etl(
        interrupted_warehouse,
        inputs.new_logs,
        inputs.new_songs,
        stop_after=SONGPLAYS.name,
    )
    interrupted_warehouse.table(USERS).write(
        star.build_user_candidates(interrupted_warehouse.table(EVENT_STAGING).read())
    )

    warehouse = Warehouse(spark, interrupted_warehouse.folder)
    etl.resume_etl(warehouse)
    committed_in_run = _lookup_by_table_name(etl.get_committed_runs(warehouse)).alias(
        "committed_in_run"
    )
    return warehouse.summary().select(
        "table_name", committed_in_run, "n_rows", "n_keys"
    )


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a warehouse containing the staged history, and list the columns of the now empty tables."""
    inputs, warehouse = _open(spark, data_dir)
    etl.import_staging(warehouse, inputs.events, inputs.catalogue)
    warehouse.reset()
    return warehouse.describe()


def load_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the new event logs, and return the staged rows with their source file and line number."""
    inputs, warehouse = _open(spark, data_dir)
    return _stage_logs(inputs, warehouse).drop("load_id")


def load_events_by_jsonpaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the app's nested logs using its JSONPath mapping, and return the staged rows."""
    inputs, warehouse = _open(spark, data_dir)
    layout = Layout.from_table(EVENT_STAGING, inputs.table("app_jsonpaths"))
    loads.load_events(
        warehouse, Source(inputs.path("app_log_lines"), packed=True), layout
    )
    return warehouse.table(EVENT_STAGING).read(extras=True).drop("load_id")


def load_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the new catalogue files, and return the staged rows with their source file."""
    inputs, warehouse = _open(spark, data_dir)
    return _stage_songs(inputs, warehouse).drop("load_id", "line_number")


def load_logs_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage only the log files with no invalid lines, and return load statistics for every file."""
    inputs, warehouse = _open(spark, data_dir)
    return loads.load_events_by_file(warehouse, inputs.new_logs)


def find_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every new record that a load would reject, with its location, value and reason."""
    inputs, warehouse = _open(spark, data_dir)
    return loads.validate_delivery(warehouse, inputs.new_logs, inputs.new_songs)


def populate_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the five star schema tables from the staged history, and summarize them."""
    inputs, warehouse = _open(spark, data_dir)
    etl.populate_star(warehouse, inputs.events, inputs.catalogue)
    return warehouse.summary(STAR_TABLES)


def count_star_rejections_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the five star schema tables from the staged history, and count rejected rows by table and cause."""
    inputs, warehouse = _open(spark, data_dir)
    etl.populate_star(warehouse, inputs.events, inputs.catalogue)
    return warehouse.set_aside(STAR_TABLES)


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the fact table: play events joined to the catalogue on title and artist name."""
    inputs, warehouse = _open(spark, data_dir)
    return warehouse.store(
        SONGPLAYS, star.songplay_candidates(inputs.events, inputs.catalogue)
    )


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the user dimension: each user's latest signed-in events."""
    inputs, warehouse = _open(spark, data_dir)
    return warehouse.store(USERS, star.build_user_candidates(inputs.events))


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the song dimension: the distinct catalogue records."""
    inputs, warehouse = _open(spark, data_dir)
    return warehouse.store(SONGS, star.build_song_candidates(inputs.catalogue))


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the artist dimension: one row per artist, taken from a single catalogue record."""
    inputs, warehouse = _open(spark, data_dir)
    return warehouse.store(ARTISTS, star.build_artist_candidates(inputs.catalogue))


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the time dimension: the calendar attributes of every event timestamp."""
    inputs, warehouse = _open(spark, data_dir)
    return warehouse.store(TIME, star.build_time_candidates(inputs.events))


def append_new_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append plays from the new logs to the historical fact table, and return the appended rows."""
    inputs, warehouse = _open(spark, data_dir)
    _, new_events = run_concurrently(
        spark,
        lambda: _store_plays(inputs, warehouse),
        lambda: _stage_logs(inputs, warehouse),
    )
    append_batch = incremental.append_new_plays(warehouse, new_events, inputs.catalogue)
    return warehouse.table(SONGPLAYS).read_batches([append_batch])


def backfill_late_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return historical plays whose songs first appear in the new catalogue files."""
    inputs, warehouse = _open(spark, data_dir)
    _, new_songs = run_concurrently(
        spark,
        lambda: _store_plays(inputs, warehouse),
        lambda: _stage_songs(inputs, warehouse),
    )
    backfill_batch = incremental.backfill_plays(
        warehouse, inputs.events, inputs.catalogue, new_songs
    )
    return (
        warehouse.table(SONGPLAYS)
        .read_batches([backfill_batch], extras=True)
        .drop("song_row_id", "songplay_id")
    )


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users from the new logs into the historical users, and report the merge action for each user."""
    inputs, warehouse = _open(spark, data_dir)
    _, new_events = run_concurrently(
        spark,
        lambda: incremental.merge_users(warehouse, inputs.events),
        lambda: _stage_logs(inputs, warehouse),
    )
    merge_batch = incremental.merge_users(warehouse, new_events)
    return incremental.build_merge_report(
        warehouse.table(incremental.CURRENT_USERS), merge_batch
    )


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new catalogue records into the historical songs, and report the merge action for each song."""
    inputs, warehouse = _open(spark, data_dir)
    _, new_songs = run_concurrently(
        spark,
        lambda: incremental.merge_songs(warehouse, inputs.catalogue, ["id"]),
        lambda: _stage_songs(inputs, warehouse),
    )
    merge_batch = incremental.merge_songs(warehouse, new_songs, ["file_path"])
    return incremental.build_merge_report(
        warehouse.table(incremental.CURRENT_SONGS), merge_batch
    )


def refresh_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the historical daily totals from the new logs, and flag the dates that were recomputed."""
    inputs, warehouse = _open(spark, data_dir)
    totals = warehouse.table(incremental.DAILY_TOTALS)
    _, new_events = run_concurrently(
        spark,
        lambda: totals.replace(incremental.daily_totals(inputs.events)),
        lambda: _stage_logs(inputs, warehouse),
    )
    refresh_batch = incremental.refresh_daily_totals(
        warehouse, new_events, archive=inputs.events
    )
    refreshed_dates = totals.read_batches([refresh_batch]).selectExpr(
        "event_date", "true AS refreshed"
    )
    return (
        totals.read()
        .join(refreshed_dates, "event_date", "left")
        .fillna({"refreshed": False})
    )


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each user's subscription level history as validity periods."""
    inputs, warehouse = _open(spark, data_dir)
    return warehouse.store(history.LEVEL_HISTORY, history.level_periods(inputs.events))


def compact_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the new catalogue files into a few large ones, and summarize the result by folder."""
    inputs, warehouse = _open(spark, data_dir)
    packing.pack_song_files(warehouse, inputs.new_songs)
    return packing.summarize_compacted_files(warehouse)


def catch_up_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the new files in several deliveries on top of the history, run one incremental load, and report changes."""
    inputs, warehouse = _open(spark, data_dir)
    etl.import_history(warehouse, inputs.events, inputs.catalogue)
    incremental.run_incremental_load(warehouse)
    snapshots = [
        (table, table.batches())
        for table in map(warehouse.table, incremental.INCREMENTAL_TABLES)
    ]

    _stage_in_two_deliveries(
        warehouse, records.files_to_records(inputs.new_songs.files(spark)), SONG_LAYOUT
    )
    _stage_in_two_deliveries(
        warehouse, records.lines_to_records(inputs.new_logs.lines(spark)), EVENT_LAYOUT
    )
    incremental.run_incremental_load(warehouse)
    return reduce(
        DataFrame.union, (_changes(table, batches) for table, batches in snapshots)
    )


def publish_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate, reset and reload a published warehouse, summarizing its catalog tables from a new session each time."""
    inputs, warehouse = _open(spark, data_dir)
    warehouse.publish(database := f"playledger_{uuid.uuid4().hex}")
    phases = {
        "filled": lambda: etl.import_history(
            warehouse, inputs.events, inputs.catalogue
        ),
        "reset": warehouse.reset,
        "reloaded": lambda: etl.run_etl(warehouse, inputs.new_logs, inputs.new_songs),
    }
    summaries = []
    try:
        for phase, job in phases.items():
            job()
            summaries.append(_summarize_catalog_tables(warehouse, database, phase))
    finally:
        # The catalog entries must not outlive the scratch warehouse.
        spark.sql(f"DROP DATABASE {database} CASCADE")
    return reduce(DataFrame.union, summaries)


def erase_users(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Erase users last seen before the cutoff from the stored history, and report deleted row counts per user."""
    inputs, warehouse = _open(spark, data_dir)
    etl.import_history(warehouse, inputs.events, inputs.catalogue)
    counts_before = materialize(erasure.count_rows_by_user(warehouse))
    inactive_users = materialize(
        erasure.last_seen_before(warehouse.table(EVENT_STAGING).read(), cutoff)
    )
    erasure.erase_users(warehouse, inactive_users)

    counts_after = erasure.count_rows_by_user(warehouse).toDF(
        "user_id", "events_left", "plays_left", "users_left"
    )
    user_counts = counts_before.join(counts_after, "user_id", "left").join(
        inactive_users.withColumn("erased", F.lit(True)), "user_id", "left"
    )
    return user_counts.fillna(0).selectExpr(
        "user_id",
        "erased IS NOT NULL AS erased",
        "event_staging - events_left AS n_events_removed",
        "songplays - plays_left AS n_songplays_removed",
        "users - users_left AS n_user_rows_removed",
        "events_left + plays_left + users_left AS n_left",
    )


def diff_star_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the history with and without the new deliveries, and list the keys that differ."""
    (inputs, old_warehouse), new_warehouse = _open(spark, data_dir), Warehouse.scratch(
        spark
    )

    def rebuild() -> None:
        etl.import_staging(new_warehouse, inputs.events, inputs.catalogue)
        etl.run_etl(new_warehouse, inputs.new_logs, inputs.new_songs)

    run_concurrently(
        spark,
        lambda: etl.populate_star(old_warehouse, inputs.events, inputs.catalogue),
        rebuild,
    )
    return versions.diff_star_tables(old_warehouse, new_warehouse)


def export_flat_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export denormalized historical plays by month, and return the rows read back from the export."""
    inputs, warehouse = _open(spark, data_dir)
    etl.populate_star(warehouse, inputs.events, inputs.catalogue)
    return export.export_flat_plays(warehouse, create_scratch_folder(spark, "export"))


def _open(spark: SparkSession, data_dir: str) -> tuple[Inputs, Warehouse]:
    return Inputs(spark, data_dir), Warehouse.scratch(spark)


def _summarize_catalog_tables(
    warehouse: Warehouse, database: str, phase: str
) -> DataFrame:
    """Summarize the seven catalog tables from a new session, with the row count across each table's data files."""
    reader_session = warehouse.spark.newSession()

    def summarize_table(spec: TableSpec) -> DataFrame:
        summary = summarize(reader_session.table(f"{database}.{spec.name}"), spec)
        n_rows_in_files = warehouse.table(spec).rows_in_files().count()
        return summary.selectExpr(
            f"'{phase}' AS phase", "*", f"{n_rows_in_files}L AS n_rows_in_files"
        )

    summaries = reduce(
        DataFrame.union,
        run_concurrently(
            reader_session, *(partial(summarize_table, spec) for spec in CORE_TABLES)
        ),
    )
    return warehouse.spark.createDataFrame(summaries.toArrow())


def _stage_in_two_deliveries(
    warehouse: Warehouse, raw_records: DataFrame, layout: Layout
) -> None:
    """Stage whole files as two loads in path order, splitting at the path with the smallest hash."""
    min_path, split_path = raw_records.selectExpr(
        "min(file_path)", "min_by(file_path, xxhash64(file_path))"
    ).first()
    in_first_delivery = (F.col("file_path") == min_path) | (
        F.col("file_path") < split_path
    )
    for delivery in (
        raw_records.filter(in_first_delivery),
        raw_records.filter(~in_first_delivery),
    ):
        loads.stage(warehouse, layout.table, records.parse(delivery, layout))


def _changes(table: Table, previous_batches: list[Batch]) -> DataFrame:
    previous_rows = table.read_version(previous_batches)
    updated_rows = table.changed_since(previous_batches)
    return summarize(table.read(), table.spec).select(
        "table_name",
        previous_rows.select(F.count("*")).scalar().alias("rows_before"),
        F.col("n_rows").alias("rows_after"),
        updated_rows.select(F.count("*")).scalar().alias("n_updated"),
        "n_nulls",
    )


def _store_plays(inputs: Inputs, warehouse: Warehouse) -> None:
    warehouse.table(SONGPLAYS).append(
        star.songplay_candidates(inputs.events, inputs.catalogue)
    )


def _stage_logs(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    return warehouse.table(EVENT_STAGING).read_batches(
        [loads.load_events(warehouse, inputs.new_logs)], extras=True
    )


def _stage_songs(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    return warehouse.table(SONG_STAGING).read_batches(
        [loads.load_songs(warehouse, inputs.new_songs)], extras=True
    )


def _lookup_by_table_name(values_by_table: dict) -> Column:
    return F.create_map(
        *(F.lit(item) for pair in values_by_table.items() for item in pair)
    )[F.col("table_name")]
