"""Listener activity and retention reports.

Each user's rows are aggregated to days or weeks before any window function or list collection, so
per-task data for even the most active user is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.events import has_user_and_time, is_signed_in
from playledger.functions.times import truncate_to_day, truncate_to_week
from playledger.operators.star import play_count

ACTIVITY_WINDOW_DAYS = (1, 7, 28)

# Gaps and islands: in a sorted array of days, date minus index identifies each run of consecutive days.
_LONGEST_STREAK = """
aggregate(
    transform(days, (day, place) -> unix_date(day) - place),
    struct(CAST(NULL AS int) AS run, 0L AS length, 0L AS longest),
    (so_far, run) -> struct(
        run,
        IF(run = so_far.run, so_far.length + 1, 1L) AS length,
        greatest(so_far.longest, so_far.length) AS longest),
    streaks -> greatest(streaks.longest, streaks.length))
"""


def listener_profiles(plays: DataFrame) -> DataFrame:
    """Summarize each user's plays, distinct songs and artists, activity, top artist and paid share."""
    dimensions = ["song_id", "artist_id", "day"]
    by_dimension = (
        plays.withColumn("day", truncate_to_day("start_time"))
        .groupingSets(
            [["user_id", dimension] for dimension in dimensions], "user_id", *dimensions
        )
        .agg(
            play_count(plays).alias("plays"),
            play_count(plays, F.col("level") == "paid").alias("paid"),
            F.min("start_time").alias("first_play"),
            F.max("start_time").alias("last_play"),
        )
    )
    # Aggregate again instead of using a window, since one user may have played much of the catalogue.
    return (
        by_dimension.groupBy("user_id")
        .agg(
            F.expr("sum(plays) FILTER (WHERE day IS NOT NULL) AS num_plays"),
            F.count("song_id").alias("num_songs"),
            F.count("artist_id").alias("num_artists"),
            F.min("first_play").alias("first_play"),
            F.max("last_play").alias("last_play"),
            F.count("day").alias("active_days"),
            F.sort_array(F.collect_list("day")).alias("days"),
            F.expr(
                "min(IF(artist_id IS NULL, NULL, struct(-plays, artist_id))).artist_id AS top_artist_id"
            ),
            F.expr("sum(paid) / sum(plays) AS paid_share"),
        )
        .withColumn("days", F.expr(_LONGEST_STREAK))
        .withColumnRenamed("days", "longest_streak")
    )


def active_users(events: DataFrame) -> DataFrame:
    """Return exact daily, trailing 7-day and trailing 28-day active user counts.

    Each user-day covers the dates until that user's next active day, up to 28 days (``reach``). Rows are
    aggregated by day and reach before exploding into dates, which avoids 28 copies of every user-day.
    """
    user_days = (
        events.filter(has_user_and_time() & is_signed_in())
        .select("userid", truncate_to_day("ts").alias("day"))
        .distinct()
    )
    gap_days = F.datediff(
        F.lead("day").over(Window.partitionBy("userid").orderBy("day")), "day"
    )
    intervals = user_days.select(
        "day", F.least(gap_days, F.lit(max(ACTIVITY_WINDOW_DAYS))).alias("reach")
    )
    return (
        intervals.groupBy("day", "reach")
        .agg(F.count("*").alias("users"))
        .selectExpr("day", "users", "explode(sequence(0, reach - 1)) AS age")
        .groupBy(F.expr("date_add(day, age) AS event_date"))
        .agg(
            *(
                F.expr(f"sum(IF(age < {days}, users, 0)) AS users_{days}d")
                for days in ACTIVITY_WINDOW_DAYS
            )
        )
        .filter("users_1d > 0")
    )


def cohort_retention(plays: DataFrame) -> DataFrame:
    """Compute weekly retention for listener cohorts defined by the week of their first play."""
    user_weeks = plays.select(
        "user_id", truncate_to_week("start_time").alias("week")
    ).distinct()
    cohort_counts = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            F.expr("CAST(datediff(week, cohort_week) div 7 AS int) AS weeks_since"),
        )
        .agg(F.count("*").alias("num_users"))
    )
    with_cohort_size = cohort_counts.withColumn(
        "cohort_size", F.max("num_users").over(Window.partitionBy("cohort_week"))
    )
    return with_cohort_size.withColumn("retention", F.expr("num_users / cohort_size"))
