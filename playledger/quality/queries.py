"""Entry points that run the data quality checks on a directory of Parquet inputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playledger.operators import star
from playledger.quality import (
    accounts,
    deliveries,
    keys,
    load_errors,
    matching,
    staging,
)
from playledger.schemas import LOAD_ERROR_DETAILS, LOAD_ERRORS
from playledger.sources.inputs import Inputs
from playledger.sources.layouts import EVENT_LAYOUT, SONG_LAYOUT, Layout
from playledger.sources.records import files_to_records, lines_to_records
from playledger.sources.warehouse import Warehouse


def find_truncated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List string values in new deliveries that are truncated to the column width on load."""
    return _check_deliveries(Inputs(spark, data_dir), deliveries.truncated_values)


def source_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing keys and value types in new deliveries with the load layouts."""
    return _check_deliveries(Inputs(spark, data_dir), deliveries.key_usage)


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a compact report of rejected values and reasons for each past load."""
    inputs = Inputs(spark, data_dir)
    return load_errors.error_report(
        inputs.table(LOAD_ERRORS.name), inputs.table(LOAD_ERROR_DETAILS.name)
    )


def load_error_report_by_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each value rejected by past loads with its full file name and record-level reason."""
    inputs = Inputs(spark, data_dir)
    errors = inputs.table(LOAD_ERRORS.name)
    details = inputs.table(LOAD_ERROR_DETAILS.name)
    return load_errors.error_report(errors, details, per_record=True)


def load_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate past load errors by column and reason."""
    inputs = Inputs(spark, data_dir)
    return load_errors.error_causes(
        inputs.table(LOAD_ERRORS.name), inputs.table(LOAD_ERROR_DETAILS.name)
    )


def find_insert_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged values that violate the star schema's NOT NULL, integer id or width constraints."""
    inputs = Inputs(spark, data_dir)
    return staging.insert_violations(inputs.events, inputs.catalogue)


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both staging tables."""
    inputs = Inputs(spark, data_dir)
    return staging.profile(inputs.events, inputs.catalogue)


def session_item_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing events from gaps in each session's item sequence."""
    return staging.item_gaps(Inputs(spark, data_dir).events)


def dedupe_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staged events, then store and return the result."""
    return Warehouse.scratch(spark).store(
        staging.CLEAN_EVENTS, staging.distinct_events(Inputs(spark, data_dir).events)
    )


def audit_star_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate primary keys and orphan foreign keys in the star schema built from staging."""
    inputs = Inputs(spark, data_dir)
    return keys.key_problems(star.build_star_tables(inputs.events, inputs.catalogue))


def daily_play_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily play event counts with fact table row counts."""
    inputs = Inputs(spark, data_dir)
    return matching.daily_reconciliation(inputs.events, inputs.catalogue)


def unmatched_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List played tracks that have no catalogue match, with the likely reason."""
    inputs = Inputs(spark, data_dir)
    return matching.unmatched_tracks(inputs.events, inputs.catalogue)


def catalog_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate catalogue join keys that inflate play counts."""
    inputs = Inputs(spark, data_dir)
    return matching.fanout(inputs.events, inputs.catalogue)


def match_plays_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best catalogue match, if any, for each play event."""
    inputs = Inputs(spark, data_dir)
    return matching.best_song_per_play(inputs.events, inputs.catalogue)


def fuzzy_match_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the intended catalogue title for mistyped tracks."""
    inputs = Inputs(spark, data_dir)
    return matching.title_suggestions(inputs.events, inputs.catalogue)


def find_shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with plays in concurrent sessions."""
    return accounts.shared_accounts(Inputs(spark, data_dir).events)


def _check_deliveries(
    inputs: Inputs, check: Callable[[DataFrame, Layout], DataFrame]
) -> DataFrame:
    events = check(lines_to_records(inputs.new_logs.lines(inputs.spark)), EVENT_LAYOUT)
    songs = check(files_to_records(inputs.new_songs.files(inputs.spark)), SONG_LAYOUT)
    return events.selectExpr("'events' AS source", "*").unionByName(
        songs.selectExpr("'songs' AS source", "*")
    )
