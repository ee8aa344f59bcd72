"""Resumable full load from JSON into staging, then from staging into the star schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators import star
from playledger.operators.sizes import split_scan_by_key, is_small
from playledger.plans import progress
from playledger.schemas import (
    CORE_TABLES,
    EVENT_STAGING,
    SONG_STAGING,
    SONGPLAYS,
    STAGING_TABLES,
    STAR_TABLES,
    TableSpec,
)
from playledger.session import run_concurrently, started_together
from playledger.sources import partitioning, records
from playledger.sources.files import Source
from playledger.sources.layouts import EVENT_LAYOUT, SONG_LAYOUT, Layout
from playledger.sources.table import Batch
from playledger.sources.warehouse import Warehouse

# Paths that a trial load reads under the two sources: one day's log and one catalogue prefix.
TRIAL_EVENT_PREFIX = "2018/11/2018-11-01-events.json"
TRIAL_SONG_PREFIX = "A"


class UnfinishedLoadError(RuntimeError):
    """Raised when a new load would restage an unfinished load's data or leave it incomplete."""


@dataclass(frozen=True)
class Load:
    """The metadata of a full load as stored in the warehouse, with everything a later run needs to resume it."""

    load_id: int
    run: int
    events: Source
    songs: Source
    event_paths: list[str]
    whole_decimals: bool
    strict: bool
    rebuild: bool


def run_etl(
    warehouse: Warehouse,
    events: Source | str,
    songs: Source | str,
    *,
    layout: Layout = EVENT_LAYOUT,
    trial: bool = False,
    strict: bool = False,
    rebuild: bool = False,
    stop_after: str | None = None,
) -> Load:
    """Stage the song files and event logs under two prefixes, then insert all staged rows into the star schema.

    Each table is committed independently. Rejected records and rows that violate a star table's
    constraints are quarantined with that table. An unfinished load is resumed rather than restarted,
    so a scheduler can simply retry, even with different settings for the pending tables.
    Changing the inputs of a committed table raises an error unless ``rebuild`` is set.

    Args:
        layout: The layout of the event logs. Its ``whole_decimals`` applies to the songs too.
        trial: Read only ``TRIAL_EVENT_PREFIX`` and ``TRIAL_SONG_PREFIX`` under the two prefixes.
        strict: Fail a table's load or insert on any invalid record, adding no rows to it.
        rebuild: Overwrite each table. The default is to append, so loading into a populated
            warehouse inserts the existing staging rows into the star schema again.
        stop_after: The last table to commit; ``resume_etl`` loads the rest.
    """
    table_names = [spec.name for spec in CORE_TABLES]
    specs = (
        CORE_TABLES[: table_names.index(stop_after) + 1] if stop_after else CORE_TABLES
    )
    events = Source.of(events).resolved(warehouse.spark)
    songs = Source.of(songs).resolved(warehouse.spark)
    if trial:
        events = events.below(TRIAL_EVENT_PREFIX)
        songs = songs.below(TRIAL_SONG_PREFIX)
    requested_load = Load(
        0,
        0,
        events,
        songs,
        list(layout.paths.values()),
        layout.whole_decimals,
        strict,
        rebuild,
    )
    load = get_unfinished_load(warehouse)
    if load and _can_resume(warehouse, load, requested_load):
        return _run_load(
            warehouse,
            replace(requested_load, load_id=load.load_id, run=load.run),
            specs,
        )
    if load and not rebuild:
        raise UnfinishedLoadError(
            f"Load {load.load_id} is half done with other sources; finish, rebuild or reset it."
        )
    return _run_load(
        warehouse, replace(requested_load, load_id=warehouse.new_load_id("etl")), specs
    )


def resume_etl(warehouse: Warehouse) -> Load | None:
    """Resume the latest load from the state stored in the warehouse; do nothing if it is complete.

    Committed tables are left unchanged. Output that was written but not committed is never read.
    """
    warehouse.refresh_catalog()
    load = get_unfinished_load(warehouse)
    return _run_load(warehouse, load, CORE_TABLES) if load else None


def get_unfinished_load(warehouse: Warehouse) -> Load | None:
    """Return the latest load if it has uncommitted tables, otherwise None."""
    entry = warehouse.journal("etl").latest()[1]
    if entry is None:
        return None
    load = Load(
        **{
            **entry,
            "events": Source(**entry["events"]),
            "songs": Source(**entry["songs"]),
        }
    )
    return load if _get_pending_tables(warehouse, load, CORE_TABLES) else None


def get_committed_runs(warehouse: Warehouse) -> dict[str, int | None]:
    """Map each table name to the run number that committed its latest load."""
    return {spec.name: warehouse.table(spec).marks().get("run") for spec in CORE_TABLES}


def populate_star(
    warehouse: Warehouse,
    events: DataFrame,
    catalogue: DataFrame,
    *,
    strict: bool = False,
    rebuild: bool = False,
) -> None:
    """Insert staged events and catalogue records into the five star tables, creating those that are missing."""
    write_table = partial(_write_star_table, warehouse, events, catalogue)
    _write_and_commit_tables(
        warehouse, STAR_TABLES, write_table, strict=strict, rebuild=rebuild
    )


def import_history(
    warehouse: Warehouse, events: DataFrame, catalogue: DataFrame
) -> None:
    """Backfill an empty warehouse with externally staged rows, preserving their ids, and build the star schema."""
    import_staging(warehouse, events, catalogue)
    _populate_star_from_staging(
        warehouse, STAR_TABLES, strict=False, rebuild=False, marks={}
    )


def import_staging(
    warehouse: Warehouse, events: DataFrame, catalogue: DataFrame
) -> None:
    """Append externally staged rows to the staging tables, preserving their ids."""
    if "userid" in events.columns:
        events = split_scan_by_key(events, "userid")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(EVENT_STAGING).append(events, keep_ids=True),
        lambda: warehouse.table(SONG_STAGING).append(catalogue, keep_ids=True),
    )


def _populate_star_from_staging(
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
    *,
    strict: bool,
    rebuild: bool,
    marks: dict[str, int],
) -> None:
    """Insert all staged rows, recording watermarks so that incremental jobs can continue from them."""
    events = warehouse.table(EVENT_STAGING)
    songs = warehouse.table(SONG_STAGING)
    marks = (
        marks
        | progress.get_latest_watermarks(events)
        | progress.get_latest_watermarks(songs)
    )
    write_table = partial(_write_star_table, warehouse, events.read(), songs.read())
    _write_and_commit_tables(
        warehouse, specs, write_table, strict=strict, rebuild=rebuild, marks=marks
    )


def _write_star_table(
    warehouse: Warehouse, events: DataFrame, catalogue: DataFrame, spec: TableSpec
) -> Batch:
    """Write a star table. Plays shuffled by a large catalogue join are not reshuffled unless they span many months."""
    needs_shuffle = spec is SONGPLAYS and (
        is_small(catalogue) or partitioning.spans_many_months(events, "ts")
    )
    return warehouse.table(spec).write(
        star.build_candidates(spec, events, catalogue), gather=needs_shuffle
    )


def _write_staging_table(warehouse: Warehouse, load: Load, spec: TableSpec) -> Batch:
    return warehouse.table(spec).write(_parse_source(warehouse, load, spec))


def _run_load(warehouse: Warehouse, load: Load, specs: Sequence[TableSpec]) -> Load:
    load = replace(load, run=load.run + 1)
    warehouse.journal("etl").add(asdict(load))
    options = {
        "strict": load.strict,
        "rebuild": load.rebuild,
        "marks": {"load": load.load_id, "run": load.run},
    }
    pending = _get_pending_tables(warehouse, load, specs)

    staging_tables = [spec for spec in pending if spec in STAGING_TABLES]
    _write_and_commit_tables(
        warehouse,
        staging_tables,
        partial(_write_staging_table, warehouse, load),
        **options,
    )
    if star_tables := [spec for spec in pending if spec in STAR_TABLES]:
        _populate_star_from_staging(warehouse, star_tables, **options)
    return load


def _can_resume(
    warehouse: Warehouse, unfinished_load: Load, requested_load: Load
) -> bool:
    """Return whether both loads have the same settings for every staging table that is already committed."""
    settings_by_table = {
        SONG_STAGING.name: ["songs"],
        EVENT_STAGING.name: ["events", "event_paths"],
    }
    pending = _get_pending_tables(warehouse, unfinished_load, STAGING_TABLES)
    return all(
        getattr(unfinished_load, setting) == getattr(requested_load, setting)
        for spec in STAGING_TABLES
        if spec not in pending
        for setting in (*settings_by_table[spec.name], "whole_decimals", "rebuild")
    )


def _get_pending_tables(
    warehouse: Warehouse, load: Load, specs: Sequence[TableSpec]
) -> list[TableSpec]:
    return [
        spec
        for spec in specs
        if warehouse.table(spec).marks().get("load") != load.load_id
    ]


def _parse_source(warehouse: Warehouse, load: Load, spec: TableSpec) -> DataFrame:
    if spec is SONG_STAGING:
        layout = replace(SONG_LAYOUT, whole_decimals=load.whole_decimals)
        parsed = records.parse_songs(load.songs.files(warehouse.spark), layout)
    else:
        layout = replace(
            Layout.from_paths(spec, load.event_paths),
            whole_decimals=load.whole_decimals,
        )
        parsed = records.parse_events(load.events.lines(warehouse.spark), layout)
    return parsed.withColumn("load_id", F.lit(load.load_id))


def _write_and_commit_tables(
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
    write_table: Callable[[TableSpec], Batch],
    *,
    strict: bool,
    rebuild: bool,
    marks: Mapping[str, int] | None = None,
) -> None:
    """Write independent tables concurrently and commit them in ``specs`` order as their writes complete."""
    with started_together(
        warehouse.spark, *(partial(write_table, spec) for spec in specs)
    ) as futures:
        for spec, future in zip(specs, futures):
            warehouse.table(spec).commit(
                future.result(), strict=strict, replace=rebuild, marks=marks
            )
