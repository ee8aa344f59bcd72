"""Command-line interface. Run ``python -m playledger <command>`` or pass this file to ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playledger import jobs
from playledger.models import queries as model_queries
from playledger.plans import erasure, etl, export, incremental, loads, packing
from playledger.plans import queries as plan_queries
from playledger.quality import queries as quality_queries
from playledger.quality import versions
from playledger.reports import queries as report_queries
from playledger.schemas import EVENT_STAGING
from playledger.session import build_session
from playledger.sources.files import Source
from playledger.sources.layouts import EVENT_LAYOUT, Layout
from playledger.sources.table import MissingTableError, RejectedRowsError
from playledger.sources.warehouse import Warehouse
from playledger.streaming import ingest
from playledger.streaming import queries as stream_queries

QUERIES = {
    name: function
    for module in (
        plan_queries,
        quality_queries,
        report_queries,
        stream_queries,
        model_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, and show or save its result if it has one."""
    options = _build_parser().parse_args(argv)
    spark = spark or build_session()
    try:
        if options.command == "query":
            result = QUERIES[options.name](spark, options.data_dir)
        else:
            result = options.run(Warehouse(spark, options.warehouse), options)
    except (
        FileNotFoundError,
        FileExistsError,
        MissingTableError,
        RejectedRowsError,
        etl.UnfinishedLoadError,
    ) as error:
        raise SystemExit(str(error)) from error
    if isinstance(result, DataFrame):
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(options.rows, truncate=False)


def _load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    song_source = (
        Source(options.song_archive, options.songs, packed=True)
        if options.song_archive
        else options.songs
    )
    flags = {name: getattr(options, name) for name in ("trial", "strict", "rebuild")}
    etl.run_etl(
        warehouse,
        options.events,
        song_source,
        layout=_resolve_layout(warehouse, options),
        **flags,
    )


def _reset(warehouse: Warehouse, _: argparse.Namespace) -> None:
    if obsolete_folders := warehouse.reset():
        print(
            "The dropped rows are out of reach. Expire these folders to free their space:",
            *obsolete_folders,
            sep="\n",
        )


def _stage_by_file(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return loads.load_events_by_file(
        warehouse, options.events, _resolve_layout(warehouse, options)
    )


def _update(warehouse: Warehouse, options: argparse.Namespace) -> None:
    if options.songs:
        loads.load_songs(warehouse, options.songs)
    if options.events:
        loads.load_events(
            warehouse, options.events, _resolve_layout(warehouse, options)
        )
    incremental.run_incremental_load(warehouse)


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    layout = _resolve_layout(warehouse, options)
    ingest.load_events(
        warehouse, options.events, layout, name=options.name, every=options.every
    ).awaitTermination()


def _live(warehouse: Warehouse, options: argparse.Namespace) -> None:
    events = ingest.read_event_stream(
        warehouse.spark, options.events, _resolve_layout(warehouse, options)
    )
    jobs.LIVE_TABLES[options.table](
        warehouse, events, every=options.every
    ).awaitTermination()


def _check(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return loads.validate_delivery(warehouse, options.events, options.songs)


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return warehouse.sql(options.text, jobs.DERIVED_TABLES)


def _report(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return jobs.REPORTS[options.name](warehouse)


def _build(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return jobs.BUILDS[options.table](warehouse)


def _predict(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return jobs.PREDICTIONS[options.what](warehouse, options.start)


def _publish(warehouse: Warehouse, options: argparse.Namespace) -> None:
    warehouse.publish(options.name)


def _erase(warehouse: Warehouse, options: argparse.Namespace) -> None:
    if options.users:
        users = warehouse.spark.read.parquet(options.users)
    else:
        users = erasure.last_seen_before(
            warehouse.table(EVENT_STAGING).read(), options.last_seen_before
        )
    if obsolete_folders := erasure.erase_users(warehouse, users, jobs.DERIVED_TABLES):
        print(
            "The erasure is complete only once these folders are expired:",
            *obsolete_folders,
            sep="\n",
        )


def _export(warehouse: Warehouse, options: argparse.Namespace) -> None:
    export.export_flat_plays(warehouse, options.folder)


def _diff(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return versions.diff_star_tables(
        warehouse, Warehouse(warehouse.spark, options.rebuilt)
    )


def _pack(warehouse: Warehouse, options: argparse.Namespace) -> None:
    print(packing.pack_song_files(warehouse, options.songs).location)


def _obsolete(warehouse: Warehouse, _: argparse.Namespace) -> None:
    print(*warehouse.obsolete_folders(), sep="\n")


def _resolve_layout(warehouse: Warehouse, options: argparse.Namespace) -> Layout:
    layout = (
        Layout.from_file(EVENT_STAGING, warehouse.spark, options.jsonpaths)
        if options.jsonpaths
        else EVENT_LAYOUT
    )
    return replace(layout, whole_decimals=getattr(options, "whole_decimals", False))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "playledger", description="A Spark warehouse for listening activity."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )
    layout_args = argparse.ArgumentParser(add_help=False)
    layout_args.add_argument(
        "--jsonpaths", help='a file {"jsonpaths": [...]} with one path per event column'
    )
    trigger_args = argparse.ArgumentParser(add_help=False)
    trigger_args.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    def add_command(
        name: str,
        description: str,
        handler: Callable,
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=description, description=description, parents=parents
        )
        command.add_argument("warehouse", help="the warehouse's folder")
        command.set_defaults(run=handler)
        return command

    add_command("reset", "drop and recreate the staging and star tables", _reset)

    load_parser = add_command(
        "load",
        "stage song files and event logs, then fill the star",
        _load,
        layout_args,
    )
    load_parser.add_argument(
        "--events", required=True, help="the path prefix of the event logs"
    )
    load_parser.add_argument(
        "--songs", required=True, help="the path prefix of the song files"
    )
    load_parser.add_argument(
        "--song-archive",
        help="take the songs from this output of 'pack'; --songs is a prefix within it",
    )
    load_parser.add_argument(
        "--trial",
        action="store_true",
        help="load one day's log and one catalogue prefix only",
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="let one bad record fail its table"
    )
    load_parser.add_argument(
        "--rebuild",
        action="store_true",
        help="replace the tables' rows instead of appending",
    )
    load_parser.add_argument(
        "--whole-decimals",
        action="store_true",
        help="stage lengths and coordinates as whole numbers",
    )

    add_command(
        "resume",
        "finish a load that stopped",
        lambda warehouse, _: etl.resume_etl(warehouse),
    )

    stage_parser = add_command(
        "stage",
        "stage each log file whole, or not at all if it has a bad line",
        _stage_by_file,
        layout_args,
        output_args,
    )
    stage_parser.add_argument(
        "--events", required=True, help="the path prefix of the event logs"
    )

    update_parser = add_command(
        "update",
        "stage a delivery, if given, and bring the incremental tables up to date",
        _update,
        layout_args,
    )
    update_parser.add_argument("--events", help="the path prefix of new event logs")
    update_parser.add_argument("--songs", help="the path prefix of new song files")

    stream_parser = add_command(
        "stream",
        "stage event logs as they appear, each line once",
        _stream,
        layout_args,
        trigger_args,
    )
    stream_parser.add_argument(
        "--events", required=True, help="the path prefix to watch"
    )
    stream_parser.add_argument(
        "--name",
        default="logs",
        help="the name under which this prefix's progress is kept",
    )

    live_parser = add_command(
        "live",
        "keep a live table current from event logs as they appear",
        _live,
        layout_args,
        trigger_args,
    )
    live_parser.add_argument("table", choices=jobs.LIVE_TABLES)
    live_parser.add_argument("--events", required=True, help="the path prefix to watch")

    check_parser = add_command(
        "check", "record what a load would reject, staging nothing", _check, output_args
    )
    check_parser.add_argument(
        "--events", required=True, help="the path prefix of the event logs"
    )
    check_parser.add_argument(
        "--songs", required=True, help="the path prefix of the song files"
    )

    pack_parser = add_command(
        "pack", "pack song files into an archive and print its folder", _pack
    )
    pack_parser.add_argument(
        "--songs", required=True, help="the path prefix of the song files"
    )

    sql_parser = add_command("sql", "run a query on the tables", _sql, output_args)
    sql_parser.add_argument("text")

    report_parser = add_command(
        "report", "run a standard report on the tables", _report, output_args
    )
    report_parser.add_argument(
        "name", choices=jobs.REPORTS, metavar="name", help=", ".join(jobs.REPORTS)
    )

    build_parser = add_command("build", "rebuild a derived table", _build, output_args)
    build_parser.add_argument("table", choices=jobs.BUILDS)

    predict_parser = add_command(
        "predict",
        "foretell from the staged events what comes after some time",
        _predict,
        output_args,
    )
    predict_parser.add_argument("what", choices=jobs.PREDICTIONS)
    predict_parser.add_argument(
        "--start", required=True, type=datetime.fromisoformat, help="that time, in UTC"
    )

    publish_parser = add_command(
        "publish", "keep the tables in Spark's catalog", _publish
    )
    publish_parser.add_argument(
        "name", help="the database under which other sessions find them"
    )

    erase_group = add_command(
        "erase", "take users' rows out of all tables", _erase
    ).add_mutually_exclusive_group(required=True)
    erase_group.add_argument("--users", help="a Parquet table with their user_id")
    erase_group.add_argument(
        "--last-seen-before",
        type=datetime.fromisoformat,
        help="everyone absent since this UTC time",
    )

    export_parser = add_command(
        "export", "write every play with its details as Parquet by month", _export
    )
    export_parser.add_argument("folder")

    diff_parser = add_command(
        "diff",
        "list the keys of the star that differ in another warehouse",
        _diff,
        output_args,
    )
    diff_parser.add_argument("rebuilt", help="the other warehouse's folder")

    add_command("obsolete", "list the folders that no table needs any more", _obsolete)

    query_parser = subparsers.add_parser(
        "query",
        help="run a named query on a folder of Parquet inputs",
        parents=[output_args],
    )
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help=", ".join(sorted(QUERIES))
    )
    query_parser.add_argument("data_dir")
    return parser


if __name__ == "__main__":
    main()
