"""Service-wide streaming aggregates: hourly counts and trending tracks.

Each job first appends the data it needs from a micro-batch to a date-partitioned state table, then
upserts the affected output rows. Both steps take effect exactly once per batch, wherever a failure
occurs. Only the affected dates of the state table are scanned, and only rows that share a key with
the batch are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playledger.functions.events import TRACK_KEY, is_play, event_track_key
from playledger.functions.times import truncate_to_hour
from playledger.operators.days import collect_distinct_dates, with_adjacent_days
from playledger.operators.joins import join_skewed
from playledger.operators.ranking import top_per_group
from playledger.operators.sizes import broadcast_if_small
from playledger.schemas import EVENT_STAGING, TableSpec
from playledger.session import materialize, materialize_with_metrics
from playledger.sources.warehouse import Warehouse
from playledger.streaming import runner
from playledger.streaming.runner import MicroBatch

HOURLY_ACTIVITY = TableSpec(
    "hourly_activity",
    {
        "hour_start": "timestamp_ntz",
        "level": "string",
        "n_events": "bigint",
        "n_plays": "bigint",
    },
    key=("hour_start", "level"),
    merged=True,
)
TRENDING_TRACKS = TableSpec(
    "trending_tracks",
    {
        "window_start": "timestamp_ntz",
        "track_rank": "int",
        "song": "string",
        "artist": "string",
        "n_plays": "bigint",
    },
    key=("window_start", "track_rank"),
    merged=True,
)

WINDOW_HOURS = 24
SLIDE_HOURS = 6
# Broadcast threshold for a micro-batch's key hashes, enough for four million keys.
MAX_BROADCAST_KEY_BYTES = 64 * 1024 * 1024

_EVENT_DEDUP_KEY = ("ts", "userid", "sessionid", "iteminsession", "page", "level")
_SEEN_EVENTS = TableSpec(
    "seen_events",
    {
        **{name: EVENT_STAGING.columns[name] for name in _EVENT_DEDUP_KEY},
        "first_batch": "bigint",
    },
    dated_by="ts",
    clustered=True,
)
_SLOT_PLAYS = TableSpec(
    "slot_plays",
    {
        "slot": "timestamp_ntz",
        "song": "string",
        "artist": "string",
        "n_plays": "bigint",
    },
    dated_by="slot",
    clustered=True,
)


def count_hourly(
    warehouse: Warehouse, events: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates ``hourly_activity``, deduplicating events however late they are redelivered."""
    table = warehouse.table(HOURLY_ACTIVITY)
    key = list(HOURLY_ACTIVITY.key)

    def compute_updates(batch: MicroBatch) -> DataFrame:
        state_table = batch.memory(_SEEN_EVENTS).create()
        incoming_df = materialize(batch.rows.distinct())
        days = collect_distinct_dates(incoming_df, "ts")
        if state_table.batches():
            seen_df = _filter_by_key_hash(
                state_table.read(days=days), incoming_df, _EVENT_DEDUP_KEY
            )
            incoming_df = join_skewed(
                incoming_df, seen_df, _EVENT_DEDUP_KEY, "left_anti"
            )
        batch.append_once(
            state_table, incoming_df.withColumn("first_batch", F.lit(batch.number))
        )

        new_df = state_table.read(days=days, where=F.col("first_batch") == batch.number)
        increments_df = new_df.groupBy(
            truncate_to_hour("ts").alias("hour_start"), "level"
        ).agg(F.count("*"), F.count_if(is_play()))
        totals_df = join_skewed(
            increments_df.toDF(*key, "more_events", "more_plays"),
            table.read(),
            key,
            "left",
        )
        return totals_df.selectExpr(
            *key,
            "zeroifnull(n_events) + more_events AS n_events",
            "zeroifnull(n_plays) + more_plays AS n_plays",
        )

    return runner.start(
        events.dropna(subset="ts").select(*_EVENT_DEDUP_KEY),
        table,
        "hours",
        compute_updates,
        every,
    )


def rank_trending(
    warehouse: Warehouse, events: DataFrame, n: int = 10, *, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates ``trending_tracks`` with the n most played tracks per 24-hour sliding window.

    Windows slide by six hours. Plays are pre-aggregated per six-hour slot, and only those counts are exploded
    into the four overlapping windows. Counts never decrease, so a window's new top n can only come from its
    previous top n and the tracks in the batch.
    """
    table = warehouse.table(TRENDING_TRACKS)
    window_track_key = ["window_start", *TRACK_KEY]

    def compute_updates(batch: MicroBatch) -> DataFrame:
        state_table = batch.memory(_SLOT_PLAYS)
        incoming_df = materialize(
            batch.rows.groupBy("slot", *TRACK_KEY).agg(F.count("*").alias("n_plays"))
        )
        batch.append_once(state_table, incoming_df)
        candidates_df = affected_df = _sum_plays_by_window(incoming_df)
        if table.batches():
            slot_plays_df = _filter_by_key_hash(
                state_table.read(
                    days=with_adjacent_days(collect_distinct_dates(incoming_df, "slot"))
                ),
                incoming_df,
                TRACK_KEY,
            )
            totals_df = _sum_plays_by_window(slot_plays_df).join(
                affected_df, window_track_key, "left_semi"
            )
            previous_top_df = (
                table.read()
                .join(affected_df.select("window_start").distinct(), "window_start")
                .drop("track_rank")
            )
            candidates_df = (
                totals_df.unionByName(previous_top_df)
                .groupBy(window_track_key)
                .agg(F.max("n_plays").alias("n_plays"))
            )
        return top_per_group(
            candidates_df,
            ["window_start"],
            [F.desc("n_plays"), *TRACK_KEY],
            n,
            "track_rank",
        )

    plays_df = events.filter(is_play()).dropna(subset=["ts", *TRACK_KEY])
    stream_df = plays_df.select(
        truncate_to_hour("ts", SLIDE_HOURS).alias("slot"), *event_track_key()
    )
    return runner.start(stream_df, table, "trending", compute_updates, every)


def _sum_plays_by_window(slot_plays_df: DataFrame) -> DataFrame:
    window_starts = ", ".join(
        f"slot - INTERVAL {hours} HOURS"
        for hours in range(0, WINDOW_HOURS, SLIDE_HOURS)
    )
    windowed_df = slot_plays_df.selectExpr(
        "*", f"explode(array({window_starts})) AS window_start"
    )
    return windowed_df.groupBy("window_start", *TRACK_KEY).agg(
        F.sum("n_plays").alias("n_plays")
    )


def _filter_by_key_hash(
    stored_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join stored rows to incoming rows on key hash. A small batch's hashes are broadcast to avoid a shuffle."""
    key_hash = F.xxhash64(*keys)
    hashes_df, metrics = materialize_with_metrics(
        incoming_df.select(key_hash.alias("key_hash")).distinct(), n=F.count("*")
    )
    hashes_df = broadcast_if_small(
        hashes_df, 16 * metrics["n"], MAX_BROADCAST_KEY_BYTES
    )
    return stored_df.join(hashes_df, key_hash == F.col("key_hash"), "left_semi")
