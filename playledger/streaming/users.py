"""Per-user streaming tables: current profiles and listening spells (gap-based sessions)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playledger.functions.events import has_user_and_time, is_play, is_signed_in
from playledger.functions.times import (
    EPOCH,
    truncate_to_day,
    timestamp_literal,
    seconds_between,
)
from playledger.operators.days import (
    collect_distinct_dates,
    overlaps_days,
    with_adjacent_days,
)
from playledger.operators.joins import join_skewed
from playledger.schemas import TableSpec
from playledger.sources.table import REMOVED
from playledger.sources.warehouse import Warehouse
from playledger.streaming import runner
from playledger.streaming.runner import MicroBatch

LIVE_USERS = TableSpec(
    "live_users",
    {
        "userid": "string",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
        "as_of": "timestamp_ntz",
        "first_seen": "timestamp_ntz",
        "n_events": "bigint",
    },
    key=("userid",),
    merged=True,
)
LISTENING_SPELLS = TableSpec(
    "listening_spells",
    {
        "userid": "string",
        "started": "timestamp_ntz",
        "ended": "timestamp_ntz",
        "n_plays": "bigint",
    },
    key=("userid", "started"),
    extras={"first_day": "date", "last_day": "date"},
    dated_by="started",
    clustered=True,
    merged=True,
)

SPELL_GAP = timedelta(minutes=30)


def track_profiles(
    warehouse: Warehouse, events: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each user's latest profile from staged events into ``live_users``.

    Late events are counted but never overwrite a newer profile. The state holds one row per user,
    and each micro-batch writes only the users that changed.
    """
    profile = F.expr(
        "struct(ts AS as_of, id, firstname AS first_name, lastname AS last_name, gender, level)"
    )
    users_df = (
        events.filter(has_user_and_time() & is_signed_in())
        .groupBy("userid")
        .agg(
            F.max(profile).alias("latest"),
            F.min("ts").alias("first_seen"),
            F.count("*").alias("n_events"),
        )
        .select("userid", "latest.*", "first_seen", "n_events")
    )
    return runner.start(
        users_df,
        warehouse.table(LIVE_USERS),
        "profiles",
        lambda batch: batch.rows,
        every,
    )


def track_spells(
    warehouse: Warehouse, events: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Start a stream that sessionizes each user's plays into ``listening_spells``, split at gaps over ``SPELL_GAP``.

    A late play can merge stored spells, which are then replaced. ``session_window`` would drop plays
    older than its watermark, and would sort all of a shared account's plays in one task.
    """
    table = warehouse.table(LISTENING_SPELLS)

    def compute_updates(batch: MicroBatch) -> DataFrame:
        partials_df = _build_partial_spells(batch.rows)
        if table.batches():
            date_filter = overlaps_days(
                "first_day",
                "last_day",
                with_adjacent_days(collect_distinct_dates(batch.rows, "ts")),
            )
            # Safe to push down: the time range of a spell or its tombstone only grows, so later versions also match.
            stored_df = table.read(where=date_filter).withColumn("stored", F.lit(True))
            batch_users_df = partials_df.select("userid").distinct()
            partials_df = partials_df.unionByName(
                join_skewed(stored_df, batch_users_df, ["userid"], "left_semi")
            )
        return _merge_partial_spells(partials_df).withColumns(
            {
                "first_day": truncate_to_day("started"),
                "last_day": truncate_to_day("ended"),
            }
        )

    plays_df = events.filter(is_play() & has_user_and_time()).select("userid", "ts")
    return runner.start(plays_df, table, "spells", compute_updates, every)


def _build_partial_spells(plays_df: DataFrame) -> DataFrame:
    """Pre-aggregate plays into partial spells by user and ``SPELL_GAP``-sized time slot.

    A user's plays within one slot always belong to the same spell, giving at most 48 partial spells per day.
    """
    slot = F.floor(
        seconds_between(timestamp_literal(EPOCH), F.col("ts"))
        / int(SPELL_GAP.total_seconds())
    )
    return (
        plays_df.groupBy("userid", slot.alias("slot"))
        .agg(
            F.min("ts").alias("started"),
            F.max("ts").alias("ended"),
            F.count("*").alias("n_plays"),
        )
        .select(*LISTENING_SPELLS.columns, F.lit(False).alias("stored"))
    )


def _merge_partial_spells(partials_df: DataFrame) -> DataFrame:
    """Merge partial spells, returning new or updated spells and tombstones for the stored spells they absorb."""
    user_window = Window.partitionBy("userid").orderBy("started", "stored")
    max_previous_end = F.max("ended").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_spell_start = F.coalesce(
        F.col("started") - max_previous_end > F.lit(SPELL_GAP), F.lit(True)
    )
    numbered_df = partials_df.withColumn("opens", is_spell_start).withColumn(
        "spell", F.count_if("opens").over(user_window)
    )
    spells_df = numbered_df.groupBy("userid", "spell").agg(
        F.min("started").alias("first"),
        F.max("ended").alias("ended"),
        F.sum("n_plays").alias("n_plays"),
        F.every("stored").alias("unchanged"),
        F.expr("collect_list(started) FILTER (WHERE stored) AS stored_starts"),
    )
    return (
        spells_df.filter("NOT unchanged")
        .selectExpr("*", "explode(array_union(array(first), stored_starts)) AS started")
        .selectExpr(*LISTENING_SPELLS.columns, f"started != first AS {REMOVED}")
    )
