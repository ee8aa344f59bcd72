"""Detect shared accounts, which distort per-user metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.events import SESSION_KEY, has_session_and_time, is_play
from playledger.functions.times import EPOCH, timestamp_literal, seconds_between
from playledger.operators.joins import join_skewed
from playledger.operators.sequences import with_next
from playledger.session import materialize

SLICE_SECONDS = 1800


def shared_accounts(events: DataFrame) -> DataFrame:
    """Find accounts with concurrent playback, with peak sessions, first peak time, and overlap and playing durations.

    A play ends after its length or at the session's next play, whichever comes first. Concurrent sessions
    are counted with a sweep line over time slices, so no single task processes all of a high-volume account.
    """
    plays = events.filter(is_play() & has_session_and_time() & (F.col("length") > 0))
    plays = plays.groupBy(*SESSION_KEY, "ts").agg(F.max("length").alias("length"))
    plays = plays.withColumn(
        "second", seconds_between(timestamp_literal(EPOCH), F.col("ts"))
    )
    time_slice = F.expr(f"second div {SLICE_SECONDS}")
    deltas = materialize(
        with_next(plays, SESSION_KEY, ["second"], time_slice, "second")
        .withColumn("end", F.expr("least(second + length, next_second)"))
        .selectExpr(
            "userid",
            "inline(array((second, ts, 1 AS step), (end AS second, NULL AS ts, -1 AS step)))",
        )
        .groupBy("userid", "second")
        .agg(F.max("ts").alias("ts"), F.sum("step").alias("step"))
        .filter("step != 0")
        .withColumn("slice", time_slice)
    )

    user_window = Window.partitionBy("userid").orderBy("slice")
    slices = deltas.groupBy("userid", "slice").agg(
        F.sum("step").alias("net"), F.min("second").alias("first")
    )
    opening_count = F.sum("net").over(user_window) - F.col("net")
    next_slice_first_change = F.lead("first").over(user_window)
    slices = slices.select(
        "userid",
        "slice",
        opening_count.alias("carried"),
        next_slice_first_change.alias("resumed"),
    )

    slice_window = Window.partitionBy("userid", "slice").orderBy("second")
    intervals = join_skewed(deltas, slices, ["userid", "slice"]).select(
        "userid",
        "ts",
        (F.col("carried") + F.sum("step").over(slice_window)).alias("playing"),
        (
            F.coalesce(F.lead("second").over(slice_window), "resumed") - F.col("second")
        ).alias("seconds"),
    )
    account_stats = intervals.groupBy("userid").agg(
        F.max("playing").alias("peak_sessions"),
        F.expr("min(struct(-playing, isnull(ts), ts)).ts AS peak_at"),
        F.expr(
            "CAST(sum(seconds) FILTER (WHERE playing > 1) AS decimal(28,6)) AS overlap_seconds"
        ),
        F.expr(
            "CAST(sum(seconds) FILTER (WHERE playing > 0) AS decimal(28,6)) AS playing_seconds"
        ),
    )
    return account_stats.filter("peak_sessions > 1")
