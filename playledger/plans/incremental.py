"""Incrementally update stored tables from new deliveries, without reprocessing all of staging.

Each job is idempotent and makes a single commit. ``run_incremental_load`` runs them all on the rows
staged since its last run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.events import (
    TRACK_KEY,
    is_play,
    catalogue_track_key,
    event_track_key,
)
from playledger.functions.times import truncate_to_day
from playledger.operators import star
from playledger.operators.constraints import (
    REJECTION,
    conform,
    satisfies_constraints,
    filter_valid_rows,
)
from playledger.operators.days import collect_distinct_dates, on_days
from playledger.operators.joins import join_skewed, bloom_prefilter
from playledger.operators.ranking import first_per_group
from playledger.operators.sizes import is_small
from playledger.plans import progress
from playledger.schemas import (
    ARTISTS,
    EVENT_STAGING,
    PLAY_NATURAL_KEY,
    SONG_STAGING,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
    TableSpec,
)
from playledger.session import materialize, run_concurrently
from playledger.sources.table import Batch, Table
from playledger.sources.warehouse import Warehouse

ProgressMarkers = Mapping[str, int] | None

CURRENT_USERS = replace(
    USERS,
    name="current_users",
    columns={**USERS.columns, "as_of": "timestamp_ntz"},
    required=("user_id", "as_of"),
    extras={"action": "string"},
    merged=True,
)
CURRENT_SONGS = replace(
    SONGS,
    name="current_songs",
    extras={**SONGS.extras, "action": "string"},
    merged=True,
)
DAILY_TOTALS = TableSpec(
    "daily_totals",
    {
        "event_date": "date",
        "n_events": "bigint",
        "n_plays": "bigint",
        "n_users": "bigint",
    },
    key=("event_date",),
    merged=True,
)
INCREMENTAL_TABLES = (
    SONGPLAYS,
    CURRENT_USERS,
    CURRENT_SONGS,
    ARTISTS,
    TIME,
    DAILY_TOTALS,
)

EVENT_DEDUP_KEY = ["ts", "userid", "sessionid", "iteminsession", "page"]


def append_new_plays(
    warehouse: Warehouse,
    events: DataFrame,
    catalogue: DataFrame,
    marks: ProgressMarkers = None,
) -> Batch:
    """Append the plays in ``events`` to the fact table, skipping those that already exist.

    Existing plays are read only for the dates present in the events, however old those dates are.
    """
    fact_table = warehouse.table(SONGPLAYS).create()
    existing = fact_table.read(
        days=collect_distinct_dates(events.filter(is_play()), "ts")
    )
    return fact_table.append(
        _exclude_existing_rows(
            fact_table,
            star.songplay_candidates(events, catalogue),
            existing,
            PLAY_NATURAL_KEY,
        ),
        marks=marks,
    )


def backfill_plays(
    warehouse: Warehouse,
    events: DataFrame,
    catalogue: DataFrame,
    new_songs: DataFrame,
    marks: ProgressMarkers = None,
) -> Batch:
    """Backfill plays that had no match in ``catalogue`` but match one of the ``new_songs``.

    The new tracks are computed first. There are usually few enough to match in a single scan of the
    events, which never have to be rejoined to the full catalogue. If there are too many, a Bloom
    filter limits the shuffle to events that may match.
    """
    incoming_tracks = new_songs.groupBy(
        *catalogue_track_key(), "song_id", "artist_id"
    ).agg(F.min("id").alias("id"))
    new_tracks = materialize(
        incoming_tracks.join(
            catalogue.select(catalogue_track_key()).distinct(), TRACK_KEY, "left_anti"
        )
    )
    if not is_small(new_tracks):
        events = bloom_prefilter(
            events, event_track_key(), new_tracks.select(TRACK_KEY)
        )
    candidates = star.songplay_candidates(
        events, new_tracks.toDF("title", "artist_name", "song_id", "artist_id", "id")
    )
    fact_table = warehouse.table(SONGPLAYS).create()
    existing = fact_table.read(extras=True).join(new_tracks, "song_id", "left_semi")
    return fact_table.append(
        _exclude_existing_rows(
            fact_table, candidates, existing, ["event_id", "song_id", "artist_id"]
        ),
        marks=marks,
    )


def merge_users(
    warehouse: Warehouse, events: DataFrame, marks: ProgressMarkers = None
) -> Batch:
    """Upsert into ``current_users`` (one row per user). A late-arriving event never overwrites a newer one."""
    profiles = filter_valid_rows(star.select_user_events(events), CURRENT_USERS)
    order_by = [
        F.desc(name) for name in ("as_of", "level", "first_name", "last_name", "gender")
    ]
    table = warehouse.table(CURRENT_USERS).create()
    existing = table.read().selectExpr("user_id", "as_of AS stored_as_of")
    action = F.expr(
        "CASE WHEN stored_as_of IS NULL THEN 'inserted' WHEN as_of > stored_as_of THEN 'updated' END"
    )
    joined = first_per_group(profiles, ["user_id"], order_by).join(
        existing, "user_id", "left"
    )
    return table.append(
        joined.withColumn("action", action).dropna(subset="action"), marks=marks
    )


def merge_songs(
    warehouse: Warehouse,
    catalogue: DataFrame,
    newest_by: Sequence[str],
    marks: ProgressMarkers = None,
) -> Batch:
    """Upsert new and corrected songs into ``current_songs`` (one row per song).

    Uses the latest valid record for each song, ordered by the ``newest_by`` columns.
    """
    candidates = catalogue.withColumn("song_row_id", F.col("id"))
    latest = first_per_group(
        filter_valid_rows(candidates, CURRENT_SONGS),
        ["song_id"],
        [F.desc(name) for name in newest_by],
    )
    table = warehouse.table(CURRENT_SONGS).create()
    row_struct = F.struct(*CURRENT_SONGS.columns)
    existing = table.read().select("song_id", row_struct.alias("stored"))
    action = F.when(F.isnull("stored"), "inserted").when(
        row_struct != F.col("stored"), "updated"
    )
    changes = (
        latest.join(existing, "song_id", "left")
        .withColumn("action", action)
        .dropna(subset="action")
    )
    invalid_rows = candidates.filter(~satisfies_constraints(candidates, CURRENT_SONGS))
    return table.append(
        table.unless_set_aside(
            changes.unionByName(invalid_rows, allowMissingColumns=True)
        ),
        marks=marks,
    )


def add_new_artists(
    warehouse: Warehouse, catalogue: DataFrame, marks: ProgressMarkers = None
) -> Batch:
    """Insert artists from ``catalogue`` that are missing from the dimension. Existing artists are not updated."""
    table = warehouse.table(ARTISTS).create()
    candidates = star.build_artist_candidates(catalogue)
    return table.append(
        _exclude_existing_rows(table, candidates, table.read(), ARTISTS.key),
        marks=marks,
    )


def add_new_times(
    warehouse: Warehouse, events: DataFrame, marks: ProgressMarkers = None
) -> Batch:
    """Insert event timestamps that are missing from the time dimension. Only the affected dates are compared."""
    table = warehouse.table(TIME).create()
    existing = table.read(
        where=on_days("start_time", collect_distinct_dates(events, "ts"))
    )
    return table.append(
        _exclude_existing_rows(
            table, star.build_time_candidates(events), existing, TIME.key
        ),
        marks=marks,
    )


def build_merge_report(table: Table, merge_batch: Batch) -> DataFrame:
    """Return all rows of a merged table with the action the given merge took: 'inserted', 'updated' or 'kept'."""
    key_columns = list(table.spec.key)
    actions = table.read_batches([merge_batch], extras=True).select(
        *key_columns, "action"
    )
    return table.read().join(actions, key_columns, "left").fillna({"action": "kept"})


def daily_totals(events: DataFrame) -> DataFrame:
    """Count events, plays and distinct users per day, after deduplicating events."""
    deduplicated = events.select(EVENT_DEDUP_KEY).dropna(subset="ts").distinct()
    return deduplicated.groupBy(truncate_to_day("ts").alias("event_date")).agg(
        F.count("*").alias("n_events"),
        F.count_if(is_play()).alias("n_plays"),
        F.count_distinct(F.nullif("userid", F.lit(""))).alias("n_users"),
    )


def refresh_daily_totals(
    warehouse: Warehouse,
    new_events: DataFrame,
    archive: DataFrame | None = None,
    marks: ProgressMarkers = None,
) -> Batch:
    """Recompute and write totals for only the dates affected by newly staged events.

    Distinct counts are not additive, so each affected date is fully recomputed from event staging and,
    if given, from an ``archive`` of events stored outside the warehouse.
    """
    affected_dates = collect_distinct_dates(new_events, "ts")
    events = warehouse.table(EVENT_STAGING).read(days=affected_dates)
    if archive is not None:
        events = events.unionByName(archive.filter(on_days("ts", affected_dates)))
    return warehouse.table(DAILY_TOTALS).append(daily_totals(events), marks=marks)


def run_incremental_load(warehouse: Warehouse) -> None:
    """Update each of the ``INCREMENTAL_TABLES`` from its unprocessed staging rows, as one batch.

    Each table commits its watermark together with its rows, so an interrupted run is safe to restart.
    """
    event_staging = warehouse.table(EVENT_STAGING).create()
    song_staging = warehouse.table(SONG_STAGING).create()

    def process_new_rows(
        staging: Table, spec: TableSpec, job: Callable[..., Batch]
    ) -> None:
        if unprocessed := progress.read_unprocessed_rows(
            staging, warehouse.table(spec).create()
        ):
            new_rows, marks = unprocessed
            job(warehouse, new_rows, marks=marks)

    def update_fact_table() -> None:
        fact_table = warehouse.table(SONGPLAYS)
        processed_inputs = progress.read_processed_rows(
            event_staging, fact_table
        ), progress.read_processed_rows(song_staging, fact_table)
        process_new_rows(
            song_staging,
            SONGPLAYS,
            lambda _, new_songs, marks: backfill_plays(
                warehouse, *processed_inputs, new_songs, marks
            ),
        )
        process_new_rows(
            event_staging,
            SONGPLAYS,
            partial(
                append_new_plays,
                catalogue=progress.read_processed_rows(song_staging, fact_table),
            ),
        )

    run_concurrently(
        warehouse.spark,
        update_fact_table,
        partial(process_new_rows, event_staging, CURRENT_USERS, merge_users),
        partial(
            process_new_rows,
            song_staging,
            CURRENT_SONGS,
            partial(merge_songs, newest_by=["load_id", "file_path", "id"]),
        ),
        partial(process_new_rows, song_staging, ARTISTS, add_new_artists),
        partial(process_new_rows, event_staging, TIME, add_new_times),
        partial(process_new_rows, event_staging, DAILY_TOTALS, refresh_daily_totals),
    )


def _exclude_existing_rows(
    table: Table, candidates: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop candidates that are already stored or quarantined. New invalid rows are quarantined on write."""
    validated = conform(candidates, table.spec).withColumn("fits", F.isnull(REJECTION))
    existing_keys = existing.select(*keys, F.lit(True).alias("fits")).distinct()
    return table.unless_set_aside(
        join_skewed(validated, existing_keys, existing_keys.columns, "left_anti")
    )
