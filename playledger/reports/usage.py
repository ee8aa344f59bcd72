"""Usage reports by time, subscription level and browser."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.text import parse_user_agent
from playledger.functions.times import truncate_to_day, is_weekday
from playledger.operators.star import play_count

# Pre-aggregate plays and user rows so that a shared account does not skew the join.
PLAYS_BY_GENDER_LEVEL_AND_DAY_KIND = """
SELECT gender, level, weekday, sum(plays * user_rows) AS num_plays, count(DISTINCT artist_id) AS num_artists
FROM (SELECT user_id, level, weekday, artist_id, count(*) AS plays
      FROM songplays JOIN time USING (start_time)
      GROUP BY ALL)
JOIN (SELECT user_id, gender, count(*) AS user_rows FROM users GROUP BY ALL) USING (user_id)
GROUP BY ALL
"""


def average_plays_by_level(plays: DataFrame) -> DataFrame:
    """Compute average plays per active user, grouped by subscription level at the time of the play."""
    return (
        plays.groupBy("level")
        .agg(*_play_and_user_aggregates(plays))
        .withColumn("avg_plays", F.expr("num_plays / num_users"))
    )


def plays_by_hour_and_weekday(plays: DataFrame) -> DataFrame:
    """Count plays and users by hour of day, with each hour's share of weekday or weekend plays."""
    hourly_df = plays.groupBy(
        F.hour("start_time").cast("smallint").alias("hour"),
        is_weekday("start_time").alias("weekday"),
    ).agg(*_play_and_user_aggregates(plays))
    return hourly_df.withColumn(
        "share",
        F.col("num_plays") / F.sum("num_plays").over(Window.partitionBy("weekday")),
    )


def plays_by_browser(plays: DataFrame) -> DataFrame:
    """Count plays, users and paid plays by browser and platform. User agents are parsed per user, not per play."""
    user_agents_df = plays.groupBy("user_agent", "user_id").agg(
        play_count(plays).alias("plays"),
        play_count(plays, F.col("level") == "paid").alias("paid"),
    )
    browser, platform = parse_user_agent(F.col("user_agent"))
    return user_agents_df.groupBy(
        browser.alias("browser"), platform.alias("platform")
    ).agg(
        F.sum("plays").alias("num_plays"),
        F.count_distinct("user_id").alias("num_users"),
        F.sum("paid").alias("paid_plays"),
    )


def calendar_rollup(plays: DataFrame) -> DataFrame:
    """Count plays and exact distinct users and songs by day, month, year and overall, per level and across levels.

    Plays are first aggregated to daily rows per user and per song. A row counts towards a period if
    its previous active date precedes the period, which turns eight distinct counts into simple sums.
    The number of calendar days bounds the size of each user's or song's window partition.
    """
    entity_keys = ["user_id", "song_id"]
    daily_df = (
        plays.withColumn("date", truncate_to_day("start_time"))
        .groupingSets(
            [["date", "level", key] for key in entity_keys],
            "date",
            "level",
            *entity_keys,
        )
        .agg(play_count(plays).alias("plays"))
    )
    previous_dates = {
        "previous_on_any_level": F.lag("date").over(
            Window.partitionBy(entity_keys).orderBy("date")
        ),
        "previous_on_level": F.lag("date").over(
            Window.partitionBy(*entity_keys, "level").orderBy("date")
        ),
    }
    levels_sql = (
        "stack(2, false, level, previous_on_level, true, NULL, previous_on_any_level)"
    )
    periods_sql = "stack(4, 'day', date, 'month', trunc(date, 'month'), 'year', trunc(date, 'year'), 'all', NULL)"
    is_first_in_period = "(previous IS NULL OR previous < start)"
    return (
        daily_df.repartition(*entity_keys)
        .withColumns(previous_dates)
        .selectExpr(
            "date",
            *entity_keys,
            "plays",
            f"{levels_sql} AS (all_levels, level, previous)",
        )
        .selectExpr("*", f"{periods_sql} AS (grain, start)")
        .groupBy("grain", "start", "all_levels", "level")
        .agg(
            F.expr("sum(plays) FILTER (WHERE user_id IS NOT NULL) AS num_plays"),
            F.expr(f"count(user_id) FILTER (WHERE {is_first_in_period}) AS num_users"),
            F.expr(f"count(song_id) FILTER (WHERE {is_first_in_period}) AS num_songs"),
        )
        .selectExpr(
            "grain",
            "CAST(year(start) AS smallint) AS year",
            "CAST(IF(grain = 'year', NULL, month(start)) AS smallint) AS month",
            "CAST(IF(grain = 'day', day(start), NULL) AS smallint) AS day",
            "* EXCEPT (grain, start)",
        )
    )


def _play_and_user_aggregates(plays: DataFrame) -> list[Column]:
    return [
        play_count(plays).alias("num_plays"),
        F.count_distinct("user_id").alias("num_users"),
    ]
