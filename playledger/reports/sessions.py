"""Session reports: summaries, upgrade funnel, skip rates and song co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.events import (
    SESSION_KEY,
    TRACK_KEY,
    has_session_and_time,
    is_play,
)
from playledger.functions.times import (
    truncate_to_hour,
    seconds_between,
    truncate_to_week,
)
from playledger.operators.cooccurrence import top_cooccurring_items
from playledger.operators.joins import join_skewed
from playledger.operators.ranking import first_per_group
from playledger.operators.sequences import with_next

MIN_SHARED_SESSIONS = 2


def summarize(events: DataFrame) -> DataFrame:
    """Return each session's start and end, event and play counts, total track time, and entry and exit pages."""
    page_view = F.struct("ts", "id", "page")
    track_seconds = F.when(
        is_play() & (F.col("length") > 0), F.col("length")
    ).otherwise(0)
    return (
        events.filter(has_session_and_time())
        .groupBy(SESSION_KEY)
        .agg(
            F.min("ts").alias("started"),
            F.max("ts").alias("ended"),
            F.count("*").alias("n_events"),
            F.count_if(is_play()).alias("n_plays"),
            F.sum(track_seconds).alias("track_seconds"),
            F.min(page_view)["page"].alias("first_page"),
            F.max(page_view)["page"].alias("last_page"),
        )
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count sessions per week in which a free user viewed the plans, then checked out, then subscribed.

    A subscription follows a session's earliest checkout if and only if it follows any of its checkouts,
    so each step can be computed as an aggregate without sorting the session.
    """
    funnel_events = events.filter(
        has_session_and_time() & F.col("page").isin("Plans", "Checkout", "Subscribed")
    )
    funnel_sessions = (
        funnel_events.groupBy(SESSION_KEY)
        .agg(
            F.expr(
                "min(ts) FILTER (WHERE page = 'Plans' AND level = 'free') AS entered"
            ),
            F.expr("max(ts) FILTER (WHERE page = 'Subscribed') AS last_subscribed"),
        )
        .dropna(subset="entered")
    )
    is_checkout = F.expr("page = 'Checkout' AND ts >= entered")
    return (
        join_skewed(
            funnel_events.select(*SESSION_KEY, "page", "ts"),
            funnel_sessions,
            SESSION_KEY,
        )
        .groupBy(*SESSION_KEY, "entered")
        .agg(
            F.bool_or(is_checkout).alias("checked_out"),
            F.bool_or(is_checkout & F.expr("ts <= last_subscribed")).alias(
                "subscribed"
            ),
        )
        .groupBy(truncate_to_week("entered").alias("week_start"))
        .agg(
            F.count("*").alias("n_entered"),
            F.count_if("checked_out").alias("n_checked_out"),
            F.count_if("subscribed").alias("n_subscribed"),
        )
        .withColumn("conversion", F.expr("n_subscribed / n_entered"))
    )


def skip_rates(events: DataFrame) -> DataFrame:
    """Compute each track's skip rate. A play is skipped if the session's next play starts before its midpoint."""
    plays = events.filter(is_play() & has_session_and_time()).select(
        *SESSION_KEY, "ts", "id", *TRACK_KEY, "length"
    )
    deduplicated = first_per_group(plays, [*SESSION_KEY, "ts"], ["id"]).drop("id")
    with_next_ts = with_next(
        deduplicated, SESSION_KEY, ["ts"], truncate_to_hour("ts"), "ts"
    ).dropna(subset=[*TRACK_KEY, "next_ts"])
    is_skipped = seconds_between(F.col("ts"), F.col("next_ts")) * 2 < F.col("length")
    return (
        with_next_ts.filter("length > 0")
        .groupBy(TRACK_KEY)
        .agg(F.count("*").alias("n_judged"), F.count_if(is_skipped).alias("n_skipped"))
        .withColumn("skip_rate", F.expr("n_skipped / n_judged"))
    )


def played_together(plays: DataFrame, n: int = 5) -> DataFrame:
    """Return each song's top n co-occurring songs by shared session count. Long sessions are not truncated."""
    basket_items = plays.dropna(subset="session_id").selectExpr(
        "shiftleft(CAST(user_id AS bigint), 32) | (session_id & 4294967295) AS basket",
        "song_id AS item",
    )
    top_pairs = top_cooccurring_items(basket_items, n, MIN_SHARED_SESSIONS)
    return top_pairs.toDF(
        "song_id", "pair_rank", "other_song_id", "n_sessions", "jaccard"
    )
