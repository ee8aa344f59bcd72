"""Forecast hourly play counts for the coming week."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.events import is_play
from playledger.functions.times import (
    truncate_to_day,
    truncate_to_hour,
    timestamp_literal,
    is_weekday,
    seconds_between,
)
from playledger.session import materialize

HORIZON_HOURS = 7 * 24
# Half-life of the exponential decay applied to past observations.
HALF_LIFE_HOURS = 4 * 7 * 24
LEVEL_HOURS = 2 * 7 * 24
# Weight of the day-of-week median when blended with the less noisy weekday/weekend median.
SAME_DAY_WEIGHT = 0.3


def hourly_plays(events: DataFrame, start: datetime) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` play counts for the week from ``start``, fitted on earlier plays.

    Weekly seasonality is the recency-weighted median of all comparable past hours, which is robust to
    spikes. To track growth, it is scaled by the ratio of observed to expected plays in the last two weeks.
    Days with no plays are treated as gaps in the logs and excluded. After the first aggregation
    there is one row per hour, regardless of the number of events.
    """
    if start != start.replace(minute=0, second=0, microsecond=0):
        raise ValueError("The forecast must start on the hour.")
    plays = events.filter(
        is_play()
        & (F.col("ts") < timestamp_literal(start + timedelta(hours=HORIZON_HOURS)))
    )
    counts = materialize(
        plays.groupBy(truncate_to_hour("ts").alias("hour_start")).agg(
            F.count("*").alias("actual")
        )
    )
    is_past = F.col("hour_start") < timestamp_literal(start)
    log_coverage = (
        counts.filter(is_past)
        .select(truncate_to_hour("hour_start", 24).alias("midnight"))
        .distinct()
    )
    log_coverage = log_coverage.selectExpr(
        "midnight", "explode(sequence(0, 23)) AS hour"
    )
    past_hours = log_coverage.select(
        F.timestamp_add("HOUR", "hour", "midnight").alias("hour_start")
    ).filter(is_past)
    horizon = events.sparkSession.range(HORIZON_HOURS, numPartitions=1)
    calendar = past_hours.union(
        horizon.select(F.timestamp_add("HOUR", "id", timestamp_literal(start)))
    )
    hours = calendar.join(counts, "hour_start", "left").fillna({"actual": 0})
    hours = hours.withColumns(
        {
            "day": truncate_to_day("hour_start"),
            "offset": (
                seconds_between(timestamp_literal(start), F.col("hour_start")) / 3600
            ).cast("long"),
            "observed": F.when(is_past, F.col("actual")),
        }
    )

    # percentile() requires integer frequencies; adding 1 gives even the oldest hour a nonzero weight.
    recency_weight = F.expr(f"1 + floor(pow(2, 30 + offset / {HALF_LIFE_HOURS}))")
    same_day, same_day_type, any_day = (
        F.percentile("observed", 0.5, recency_weight).over(
            Window.partitionBy(F.hour("hour_start"), *day_keys)
        )
        for day_keys in ([F.weekday("day")], [is_weekday("day")], [])
    )
    blend = SAME_DAY_WEIGHT * same_day + (1 - SAME_DAY_WEIGHT) * same_day_type
    seasonality = materialize(
        hours.withColumn("usual", F.coalesce(blend, same_day_type, any_day, F.lit(0.0)))
    )

    recent_hours = seasonality.filter(F.col("offset") >= -LEVEL_HOURS).dropna(
        subset="observed"
    )
    ratios = recent_hours.groupBy("day").agg(
        F.try_divide(F.sum("observed"), F.sum("usual")).alias("ratio")
    )
    level = F.coalesce(ratios.select(F.median("ratio")).scalar(), F.lit(1.0))
    return seasonality.filter("offset >= 0").select(
        "hour_start", "actual", (F.col("usual") * level).alias("forecast")
    )
