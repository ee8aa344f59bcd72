"""Export the star schema as one denormalized table of plays for external tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.codebook import Codebook
from playledger.operators.joins import join_salted, join_skewed
from playledger.operators.ranking import first_per_group
from playledger.schemas import (
    ARTISTS,
    LOW_CARDINALITY_COLUMNS,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
    TableSpec,
)
from playledger.sources import filesystem, partitioning
from playledger.sources.journal import Journal
from playledger.sources.warehouse import Warehouse

MONTH = "play_month"
# Columns that each dimension adds to a play.
DIMENSION_COLUMNS = (
    (USERS, ("first_name", "last_name", "gender", "level AS user_level")),
    (SONGS, ("title", "year AS release_year", "duration")),
    (
        ARTISTS,
        ("name AS artist_name", "location AS artist_location", "latitude", "longitude"),
    ),
    (TIME, ("hour", "day", "week", "month", "year", "weekday")),
)
RECORDING_KEY = (*SONGS.key, *ARTISTS.key)


def flat_plays(warehouse: Warehouse) -> DataFrame:
    """Return one row per play with its ``DIMENSION_COLUMNS``, which are null for unmatched keys.

    Each dimension is deduplicated by key, keeping the first row ordered by the selected columns, nulls last.

    To keep shuffled rows narrow, low-cardinality string columns are dictionary-encoded, and the wide
    song and artist attributes are combined beforehand and added to the plays in the last join.
    """
    plays = warehouse.table(SONGPLAYS).read()
    users, songs, artists, times = dimensions = [
        _read_deduplicated_dimension(warehouse, spec, exprs)
        for spec, exprs in DIMENSION_COLUMNS
    ]
    recordings = join_skewed(
        plays.select(*RECORDING_KEY).distinct(), songs, SONGS.key, "left"
    )
    recordings = join_skewed(recordings, artists, ARTISTS.key, "left")
    codebook = Codebook.of(plays, LOW_CARDINALITY_COLUMNS)
    denormalized = codebook.encode(plays)
    for dim, join_key in (
        (times, TIME.key),
        (users, USERS.key),
        (recordings, RECORDING_KEY),
    ):
        denormalized = join_salted(
            denormalized, dim, join_key, SONGPLAYS.identity, "left", sketched=plays
        )
    return codebook.decode(denormalized).select(
        *plays.columns, *(name for dim in dimensions for name in dim.columns[1:])
    )


def export_flat_plays(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Write ``flat_plays`` as Parquet partitioned by month, such as ``play_month=201811``, and read it back.

    The directory must be empty or hold a previous export. New partitions are staged first and then
    swapped in, so a failed write changes nothing, and rerunning recovers from an interrupted swap.
    Previous exports are archived under ``_history``, which Parquet readers skip.
    """
    spark = warehouse.spark
    journal = Journal(warehouse.spark, f"{output_dir}/_runs")
    if (names := filesystem.list_names(spark, output_dir)) and "_runs" not in names:
        raise FileExistsError(f"{output_dir} holds something other than an export.")
    run_id = journal.add({"warehouse": warehouse.folder})
    staging_dir = f"{output_dir}/_drafts/{run_id}"
    archive_dir = f"{output_dir}/_history/before-{run_id}"

    plays = flat_plays(warehouse)
    export_df = plays.withColumn(
        MONTH, F.expr("year(start_time) * 100 + month(start_time)")
    )
    if partitioning.spans_many_months(warehouse.table(SONGPLAYS).read(), "start_time"):
        export_df = export_df.hint("rebalance", MONTH)
    export_df.write.partitionBy(MONTH).parquet(
        staging_dir, compression=partitioning.COMPRESSION
    )
    for source, target in ((output_dir, archive_dir), (staging_dir, output_dir)):
        for name in filesystem.list_names(spark, source):
            if name.startswith(f"{MONTH}="):
                filesystem.move(spark, f"{source}/{name}", f"{target}/{name}")
    return (
        spark.read.schema(export_df.schema)
        .parquet(filesystem.escape_glob(output_dir))
        .drop(MONTH)
    )


def _read_deduplicated_dimension(
    warehouse: Warehouse, spec: TableSpec, select_exprs: tuple[str, ...]
) -> DataFrame:
    dimension = warehouse.table(spec).read().selectExpr(*spec.key, *select_exprs)
    return first_per_group(
        dimension, spec.key, [F.asc_nulls_last(name) for name in dimension.columns[1:]]
    )
