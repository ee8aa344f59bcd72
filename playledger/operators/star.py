"""Transformations that build the star schema from the two staging tables.

The ``*_candidates`` functions return a table's rows before validation, so that a write can
quarantine the invalid ones with a reason. The others return only valid rows, for querying
the star schema without storing it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.events import (
    TRACK_KEY,
    is_play,
    is_signed_in,
    catalogue_track_key,
    event_track_key,
)
from playledger.functions.times import is_weekday
from playledger.operators.codebook import Codebook
from playledger.operators.constraints import satisfies_constraints, filter_valid_rows
from playledger.operators.joins import find_hot_keys, join_salted, join_skewed
from playledger.operators.ranking import first_per_group, latest_with_ties
from playledger.operators.sizes import is_small, estimate_task_count
from playledger.schemas import (
    ARTISTS,
    LOW_CARDINALITY_COLUMNS,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
    TableSpec,
)

COPIES = "copies"
# Number of plays to sample first when only a few arbitrary matches are needed.
SAMPLE_PLAY_COUNT = 1000


def select_play_events(events: DataFrame) -> DataFrame:
    """Select play events using the fact table's column names, plus ``event_id`` and the track join key."""
    return events.filter(is_play()).select(
        *event_track_key(),
        F.expr("id AS event_id"),
        F.expr("ts AS start_time"),
        F.expr("userid AS user_id"),
        "level",
        F.expr("sessionid AS session_id"),
        "location",
        F.expr("useragent AS user_agent"),
    )


def join_catalogue(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Inner join the output of ``select_play_events`` to the catalogue on title and artist name.

    Duplicate catalogue records fan out plays, and unmatched plays are dropped. If the join needs a
    shuffle, low-cardinality string columns are dictionary-encoded to reduce its size.
    """
    codebook = Codebook.of(
        plays, () if is_small(catalogue) else LOW_CARDINALITY_COLUMNS
    )
    return codebook.decode(
        _join_on_track(
            codebook.encode(plays), _select_catalogue_tracks(catalogue), catalogue
        )
    )


def songplay_candidates(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per play event and matching catalogue record."""
    return join_catalogue(select_play_events(events), catalogue)


def select_user_events(events: DataFrame) -> DataFrame:
    """Select signed-in events using the user dimension's column names, plus ``event_id`` and the ``as_of`` time."""
    return events.filter(is_signed_in()).selectExpr(
        "userid AS user_id",
        "firstname AS first_name",
        "lastname AS last_name",
        "gender",
        "level",
        "ts AS as_of",
        "id AS event_id",
    )


def build_user_candidates(events: DataFrame) -> DataFrame:
    """Return the latest signed-in events per raw userid string, keeping ties. '7' and '07' are ranked separately."""
    return latest_with_ties(select_user_events(events), ["user_id"], "as_of").drop(
        "as_of"
    )


def build_song_candidates(catalogue: DataFrame) -> DataFrame:
    """Return the distinct song records. A song_id appears more than once if its records conflict."""
    return catalogue.groupBy(*SONGS.columns).agg(F.min("id").alias("song_row_id"))


def build_artist_candidates(catalogue: DataFrame) -> DataFrame:
    """Return one valid record per artist, plus the invalid records excluded from deduplication."""
    records = _select_artist_records(catalogue)
    is_valid = satisfies_constraints(records, ARTISTS)
    return _deduplicate_artists(records.filter(is_valid)).unionByName(
        records.filter(~is_valid)
    )


def build_time_candidates(events: DataFrame) -> DataFrame:
    """Return the distinct timestamps of all events with their date parts, using the ISO week but the calendar year."""
    times = _distinct_times(events)
    extractors = {
        "hour": F.hour,
        "day": F.dayofmonth,
        "week": F.weekofyear,
        "month": F.month,
        "year": F.year,
    }
    columns = {
        name: extract("start_time").cast("smallint")
        for name, extract in extractors.items()
    }
    return times.withColumns({**columns, "weekday": is_weekday("start_time")})


def build_candidates(
    spec: TableSpec, events: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Build the unvalidated rows for one of the five star tables."""
    builders = {
        SONGPLAYS.name: lambda: songplay_candidates(events, catalogue),
        USERS.name: lambda: build_user_candidates(events),
        SONGS.name: lambda: build_song_candidates(catalogue),
        ARTISTS.name: lambda: build_artist_candidates(catalogue),
        TIME.name: lambda: build_time_candidates(events),
    }
    return builders[spec.name]()


def build_songplays(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build the fact table. Its ids are unique, but stable only once it is stored."""
    plays = filter_valid_rows(
        _join_on_track(
            select_play_events(events), _select_catalogue_tracks(catalogue), catalogue
        ),
        SONGPLAYS,
    )
    return plays.withColumn("songplay_id", F.monotonically_increasing_id()).select(
        *SONGPLAYS.columns
    )


def some_songplays(events: DataFrame, catalogue: DataFrame, n: int) -> DataFrame:
    """Return n arbitrary fact rows without ids, or all rows if there are fewer. Plays are never shuffled.

    A large catalogue is semi-joined with a sample of plays to find n played records, falling back to all
    distinct played tracks if too few match. The records are then broadcast to an event scan that stops at n rows.
    """
    spark = events.sparkSession
    plays = filter_valid_rows(select_play_events(events), SONGPLAYS).dropna(
        subset=TRACK_KEY
    )
    tracks = filter_valid_rows(
        catalogue.select(*catalogue_track_key(), "song_id", "artist_id"), SONGPLAYS
    )
    if not is_small(catalogue):
        sampled_keys = spark.createDataFrame(
            plays.select(TRACK_KEY).limit(SAMPLE_PLAY_COUNT).toArrow()
        )
        matched = (
            tracks.join(F.broadcast(sampled_keys), TRACK_KEY, "left_semi")
            .limit(n)
            .toArrow()
        )
        if len(matched) < n:
            matched = (
                join_skewed(
                    tracks, plays.select(TRACK_KEY).distinct(), TRACK_KEY, "left_semi"
                )
                .limit(n)
                .toArrow()
            )
        tracks = spark.createDataFrame(matched)
    return (
        plays.join(F.broadcast(tracks), TRACK_KEY).drop(*TRACK_KEY, "event_id").limit(n)
    )


def users(events: DataFrame) -> DataFrame:
    """Build the user dimension."""
    return filter_valid_rows(build_user_candidates(events), USERS).select(
        *USERS.columns
    )


def songs(catalogue: DataFrame) -> DataFrame:
    """Build the song dimension."""
    return filter_valid_rows(build_song_candidates(catalogue), SONGS).select(
        *SONGS.columns
    )


def build_artist_dimension(catalogue: DataFrame) -> DataFrame:
    """Build the artist dimension."""
    return _deduplicate_artists(
        filter_valid_rows(_select_artist_records(catalogue), ARTISTS)
    ).select(*ARTISTS.columns)


def build_time_dimension(events: DataFrame) -> DataFrame:
    """Build the time dimension."""
    return filter_valid_rows(build_time_candidates(events), TIME)


def build_star_tables(events: DataFrame, catalogue: DataFrame) -> dict[str, DataFrame]:
    """Build all five star tables, keyed by table name."""
    return {
        SONGPLAYS.name: build_songplays(events, catalogue),
        USERS.name: users(events),
        SONGS.name: songs(catalogue),
        ARTISTS.name: build_artist_dimension(catalogue),
        TIME.name: build_time_dimension(events),
    }


def counted_plays(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build the fact table without ids, where each row represents ``copies`` identical rows.

    Duplicate catalogue records are aggregated before the join, so a popular track with many
    duplicates does not fan out its events.
    """
    return _join_on_track(
        filter_valid_rows(select_play_events(events), SONGPLAYS),
        _count_catalogue_tracks(catalogue),
        catalogue,
    )


def count_plays_by_song(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return ``song_id``, ``artist_id`` and ``copies`` of ``counted_plays``, aggregated by track before the shuffle."""
    plays = filter_valid_rows(select_play_events(events), SONGPLAYS).dropna(
        subset=TRACK_KEY
    )
    event_counts = plays.groupBy(TRACK_KEY).agg(F.count("*").alias("n_events"))
    matched = join_skewed(_count_catalogue_tracks(catalogue), event_counts, TRACK_KEY)
    return matched.selectExpr(
        "song_id", "artist_id", f"n_events * {COPIES} AS {COPIES}"
    )


def play_count(plays: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate expression that counts plays in either the fact table or ``counted_plays``."""
    weight = F.col(COPIES) if COPIES in plays.columns else F.lit(1)
    return F.sum(
        weight if condition is None else F.when(condition, weight).otherwise(0)
    )


def _join_on_track(
    plays: DataFrame, tracks: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Join on the track key. The catalogue grows with the data, so broadcast it if small and salt hot keys if not."""
    plays = plays.dropna(subset=TRACK_KEY)
    tracks = tracks.dropna(subset=TRACK_KEY)
    if is_small(catalogue):
        return plays.join(F.broadcast(tracks), TRACK_KEY).drop(*TRACK_KEY)
    return join_salted(plays, tracks, TRACK_KEY, "event_id").drop(*TRACK_KEY)


def _distinct_times(events: DataFrame) -> DataFrame:
    """Deduplicate event timestamps, hot keys first, using a partition count that scales with the input.

    Timestamps rarely repeat, but compress so well that Spark would otherwise hold many millions in one task.
    """
    times = events.selectExpr("ts AS start_time")
    time_hash = F.xxhash64("start_time")
    if is_small(events):
        return times.distinct()
    is_hot = time_hash.isin([row.item for row in find_hot_keys(times, time_hash)])
    deskewed = times.filter(~is_hot).union(times.filter(is_hot).distinct())
    return deskewed.repartition(estimate_task_count(events), "start_time").distinct()


def _select_catalogue_tracks(catalogue: DataFrame) -> DataFrame:
    return catalogue.select(
        *catalogue_track_key(), F.expr("id AS song_row_id"), "song_id", "artist_id"
    )


def _count_catalogue_tracks(catalogue: DataFrame) -> DataFrame:
    tracks = filter_valid_rows(
        catalogue.select(*catalogue_track_key(), "song_id", "artist_id"), SONGPLAYS
    )
    return tracks.groupBy(*tracks.columns).agg(F.count("*").alias(COPIES))


def _select_artist_records(catalogue: DataFrame) -> DataFrame:
    return catalogue.selectExpr(
        "artist_id",
        "artist_name AS name",
        "artist_location AS location",
        "artist_latitude AS latitude",
        "artist_longitude AS longitude",
        "song_id",
        "id AS song_row_id",
    )


def _deduplicate_artists(records: DataFrame) -> DataFrame:
    """Keep one record per artist, ordering only by data values so that reports by artist name are reproducible."""
    order_by = [
        F.asc_nulls_last(name)
        for name in ("song_id", "name", "location", "latitude", "longitude")
    ]
    return first_per_group(records, ["artist_id"], order_by)
