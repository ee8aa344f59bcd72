"""Bulk loads of delivered JSON into the staging tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.text import is_blank
from playledger.operators.constraints import REJECTION
from playledger.operators.joins import join_skewed
from playledger.schemas import (
    ERROR_TABLES,
    EVENT_STAGING,
    LOAD_ERROR_DETAILS,
    LOAD_ERRORS,
    SONG_STAGING,
    STAGING_TABLES,
    TableSpec,
)
from playledger.session import materialize, run_concurrently
from playledger.sources import records
from playledger.sources.files import Source
from playledger.sources.layouts import EVENT_LAYOUT, SONG_LAYOUT, Layout
from playledger.sources.table import Batch
from playledger.sources.warehouse import Warehouse


def load(
    warehouse: Warehouse,
    source: Source | str,
    layout: Layout,
    *,
    whole_files: bool,
    strict: bool = False,
) -> Batch:
    """Append JSON records to the layout's staging table, quarantining rejected ones with file, line and reason.

    Args:
        whole_files: If True, parse each file as one (possibly multiline) record; otherwise one record per line.
        strict: If True, any invalid record fails the whole load and nothing is staged.
    """
    spark, source = warehouse.spark, Source.of(source)
    raw_records = (
        records.files_to_records(source.files(spark))
        if whole_files
        else records.lines_to_records(source.lines(spark))
    )
    return stage(
        warehouse, layout.table, records.parse(raw_records, layout), strict=strict
    )


def stage(
    warehouse: Warehouse, spec: TableSpec, parsed: DataFrame, *, strict: bool = False
) -> Batch:
    """Append parsed records to a staging table under a new load ID."""
    with_load_id = parsed.withColumn("load_id", F.lit(warehouse.new_load_id(spec.name)))
    return warehouse.table(spec).append(with_load_id, strict=strict)


def load_events(
    warehouse: Warehouse,
    source: Source | str,
    layout: Layout = EVENT_LAYOUT,
    *,
    strict: bool = False,
) -> Batch:
    """Load JSON Lines event logs into event staging. See ``load``."""
    return load(warehouse, source, layout, whole_files=False, strict=strict)


def load_songs(
    warehouse: Warehouse, source: Source | str, *, strict: bool = False
) -> Batch:
    """Load single-record catalogue files into song staging. See ``load``."""
    return load(warehouse, source, SONG_LAYOUT, whole_files=True, strict=strict)


def load_events_by_file(
    warehouse: Warehouse, source: Source | str, layout: Layout = EVENT_LAYOUT
) -> DataFrame:
    """Stage only the log files with no invalid lines, and return load statistics for every file.

    Each line is parsed once and materialized to scratch storage. The valid files and the rejected
    lines are then written in a single commit.
    """
    lines = (
        Source.of(source).lines(warehouse.spark).withColumnRenamed("line_text", "text")
    )
    # Keep blank lines for now so that files with only blank lines still appear in the report.
    is_blank_line = F.isnotnull(REJECTION) & is_blank(F.col(f"{REJECTION}.record"))
    parsed = materialize(
        records.parse(lines, layout).withColumn("is_record", ~is_blank_line)
    )
    rejected_line_number = F.when(
        F.col("is_record") & F.isnotnull(REJECTION), F.col("line_number")
    )
    file_stats = materialize(
        parsed.groupBy("file_path").agg(
            F.count_if("is_record").alias("n_records"),
            F.count(rejected_line_number).alias("n_rejected"),
            F.min(rejected_line_number).alias("first_bad_line"),
            (F.count(rejected_line_number) == 0).alias("loaded"),
        )
    )
    failed_files = file_stats.filter("NOT loaded").selectExpr(
        "file_path", "true AS is_good"
    )
    validated = parsed.filter("is_record").withColumn("is_good", F.isnull(REJECTION))
    stage(
        warehouse,
        layout.table,
        join_skewed(validated, failed_files, failed_files.columns, "left_anti"),
    )
    return file_stats.withColumn("n_staged", F.expr("IF(loaded, n_records, 0)"))


def validate_delivery(
    warehouse: Warehouse, event_source: Source | str, song_source: Source | str
) -> DataFrame:
    """Find the records that a load would reject and log them to both error tables. Nothing is staged."""
    spark = warehouse.spark
    event_rejections = _extract_rejections(
        records.parse_events(Source.of(event_source).lines(spark)), "events"
    )
    song_rejections = _extract_rejections(
        records.parse_songs(Source.of(song_source).files(spark)), "songs"
    )
    rejections = materialize(event_rejections.unionByName(song_rejections))
    with_load_id = rejections.withColumn(
        "load_id", F.lit(warehouse.new_load_id("check"))
    )
    writes = [
        partial(warehouse.table(spec).append, df)
        for spec, df in zip(ERROR_TABLES, _to_error_tables(with_load_id))
    ]
    run_concurrently(spark, *writes)
    return rejections


def read_load_errors(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Return the errors and error details of all validations and loads so far, for the load error reports."""
    errors, details = (warehouse.table(spec).create().read() for spec in ERROR_TABLES)
    for spec in STAGING_TABLES:
        staging = warehouse.table(spec)
        if staging.exists():
            staging_errors, staging_details = _to_error_tables(staging.rejected())
            errors = errors.unionByName(staging_errors)
            details = details.unionByName(staging_details)
    return errors, details


def get_record_outcomes(warehouse: Warehouse) -> DataFrame:
    """List every input record by file and line, with its identifying columns if ``staged``, else its raw text."""
    report_sources = {
        "events": (EVENT_STAGING, ["ts", "userid", "sessionid", "iteminsession"]),
        "songs": (SONG_STAGING, ["song_id", "title"]),
    }
    staged, rejected = [], []
    for source_name, (spec, columns) in report_sources.items():
        table = warehouse.table(spec)
        location_exprs = [f"'{source_name}' AS source", *records.LOCATION_COLUMNS]
        staged.append(
            table.read(extras=True).selectExpr(
                *location_exprs, "true AS staged", *columns
            )
        )
        rejected.append(
            table.rejected().selectExpr(
                *location_exprs, "false AS staged", "record AS rejected_text"
            )
        )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), staged + rejected
    )


def _extract_rejections(parsed: DataFrame, source_name: str) -> DataFrame:
    rejections = records.rejected(parsed).select(
        F.lit(source_name).alias("source"), *records.LOCATION_COLUMNS, f"{REJECTION}.*"
    )
    return rejections.drop("record")


def _to_error_tables(rejections: DataFrame) -> tuple[DataFrame, DataFrame]:
    renamed = rejections.withColumnRenamed("file_path", "filename")
    return renamed.select(*LOAD_ERRORS.columns), renamed.select(
        *LOAD_ERROR_DETAILS.columns
    )
