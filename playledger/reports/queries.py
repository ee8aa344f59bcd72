"""Entry points that run the reports on a directory of Parquet inputs, deriving the star schema from staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.operators import star
from playledger.reports import audience, estimates, headlines, music, sessions, usage
from playledger.schemas import EVENT_STAGING, SONG_STAGING
from playledger.sources.inputs import Inputs
from playledger.sources.warehouse import Warehouse, run_sql


def sample_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary plays as a preview of the fact table."""
    events, catalogue = _read_staging(spark, data_dir)
    return headlines.sample_plays(star.some_songplays(events, catalogue, 5))


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played songs with their artists."""
    events, catalogue = _read_staging(spark, data_dir)
    return headlines.top_songs(
        star.count_plays_by_song(events, catalogue),
        star.songs(catalogue),
        star.build_artist_dimension(catalogue),
    )


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played artists."""
    events, catalogue = _read_staging(spark, data_dir)
    return headlines.top_artists(
        star.count_plays_by_song(events, catalogue),
        star.build_artist_dimension(catalogue),
    )


def top_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five users with the most plays."""
    events, catalogue = _read_staging(spark, data_dir)
    return headlines.top_listeners(
        star.counted_plays(events, catalogue), star.users(events)
    )


def users_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each subscription tier."""
    return headlines.users_by_level(star.users(Inputs(spark, data_dir).events))


def warehouse_sql(
    spark: SparkSession,
    data_dir: str,
    text: str = usage.PLAYS_BY_GENDER_LEVEL_AND_DAY_KIND,
) -> DataFrame:
    """Run SQL against the staging and star schema tables. Defaults to plays by gender, tier and day type."""
    events, catalogue = _read_staging(spark, data_dir)
    tables = {
        EVENT_STAGING.name: events,
        SONG_STAGING.name: catalogue,
        **star.build_star_tables(events, catalogue),
    }
    return run_sql(spark, tables, text)


def avg_plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average number of plays per user in each tier."""
    return usage.average_plays_by_level(_read_counted_plays(spark, data_dir))


def plays_by_hour_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by hour for weekdays and weekends."""
    return usage.plays_by_hour_and_weekday(_read_counted_plays(spark, data_dir))


def plays_by_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by browser and platform."""
    return usage.plays_by_browser(_read_counted_plays(spark, data_dir))


def plays_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up play, listener and song counts by day, month and year, with a grand total."""
    return usage.calendar_rollup(_read_counted_plays(spark, data_dir))


def listener_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's listening activity."""
    return audience.listener_profiles(_read_counted_plays(spark, data_dir))


def active_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, trailing 7-day and trailing 28-day active user counts."""
    return audience.active_users(Inputs(spark, data_dir).events)


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for listener cohorts defined by the week of their first play."""
    return audience.cohort_retention(_read_counted_plays(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per logged session."""
    return sessions.summarize(Inputs(spark, data_dir).events)


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly conversion funnel from viewing plans through checkout to subscription."""
    return sessions.upgrade_funnel(Inputs(spark, data_dir).events)


def track_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skip rate of each track."""
    return sessions.skip_rates(Inputs(spark, data_dir).events)


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each song, return the five songs most often played in the same session."""
    return sessions.played_together(_read_counted_plays(spark, data_dir))


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten songs with their rank in the previous week."""
    return music.weekly_chart(_read_counted_plays(spark, data_dir))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played artists per listener location."""
    events, catalogue = _read_staging(spark, data_dir)
    return music.top_artists_by_location(
        star.counted_plays(events, catalogue), star.build_artist_dimension(catalogue)
    )


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalogue songs, played songs and plays per release decade."""
    events, catalogue = _read_staging(spark, data_dir)
    return music.plays_by_release_decade(
        star.count_plays_by_song(events, catalogue), star.songs(catalogue)
    )


def plays_by_artist_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by artist location on a ten-degree grid."""
    events, catalogue = _read_staging(spark, data_dir)
    return music.plays_by_artist_origin(
        star.counted_plays(events, catalogue), star.build_artist_dimension(catalogue)
    )


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store weekly listener sketches and use them to estimate each artist's distinct listeners."""
    sketches = estimates.weekly_listener_sketches(_read_counted_plays(spark, data_dir))
    return estimates.artist_listeners(
        Warehouse.scratch(spark).store(estimates.WEEKLY_LISTENERS, sketches)
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 session length for free and paying listeners."""
    return estimates.session_length_percentiles(Inputs(spark, data_dir).events)


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks with at least 0.2% of all plays, using a bounded-memory sketch."""
    return estimates.heavy_tracks(Inputs(spark, data_dir).events)


def _read_staging(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.events, inputs.catalogue


def _read_counted_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.counted_plays(*_read_staging(spark, data_dir))
