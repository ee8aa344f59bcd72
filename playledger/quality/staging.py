"""Data quality checks and event deduplication for the staging tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.events import is_play, is_signed_in
from playledger.functions.text import has_text
from playledger.operators.constraints import column_rules, first_rejection
from playledger.schemas import (
    ARTISTS,
    EVENT_STAGING,
    SONG_STAGING,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
    TableSpec,
)
from playledger.session import single_row_df

CLEAN_EVENTS = TableSpec(
    "clean_events", {**EVENT_STAGING.columns, "n_copies": "bigint"}, key=("id",)
)

ITEMS_PER_BLOCK = 4096


def insert_violations(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Report every staged value that violates a constraint on its target star schema column.

    Uses the same constraints that are enforced on write. Rows are checked regardless of whether they
    match a song or are a user's latest record.
    """
    all_rows = F.lit(True)
    is_user_event = is_play() | is_signed_in()
    event_mappings = [
        ("ts", TIME, "start_time", all_rows),
        ("userid", USERS, "user_id", is_user_event),
        ("level", USERS, "level", is_user_event),
        ("sessionid", SONGPLAYS, "session_id", is_play()),
    ]
    song_mappings = [
        ("song_id", SONGS, "song_id", all_rows),
        ("year", SONGS, "year", all_rows),
        ("duration", SONGS, "duration", all_rows),
        ("artist_id", ARTISTS, "artist_id", all_rows),
        ("artist_latitude", ARTISTS, "latitude", all_rows),
        ("artist_longitude", ARTISTS, "longitude", all_rows),
    ]
    event_violations = _find_violations(events, EVENT_STAGING.name, event_mappings)
    return event_violations.unionByName(
        _find_violations(catalogue, SONG_STAGING.name, song_mappings)
    )


def profile(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Profile each staging column: null, exact distinct, top value and empty string counts, and max byte length."""
    return profile_table(events, EVENT_STAGING.name).unionByName(
        profile_table(catalogue, SONG_STAGING.name)
    )


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Profile any table in one scan. Partial aggregation means a frequent value is shuffled only once per task."""
    string_df = df.selectExpr(
        *(f"CAST(`{name}` AS string) AS `{name}`" for name in df.columns)
    )
    value_counts = (
        string_df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count row per column so that an empty table still reports all its columns.
    zero_counts = single_row_df(df.sparkSession).select(
        F.explode(F.lit(df.columns)), F.lit(None), F.lit(0)
    )
    is_string = F.col("column_name").isin(
        [name for name, data_type in df.dtypes if data_type == "string"]
    )
    return (
        value_counts.union(zero_counts)
        .groupBy(F.lit(table_name).alias("table_name"), "column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS n_nulls"),
            F.count("value").alias("n_distinct"),
            F.expr("max(IF(value IS NULL, 0, count)) AS top_count"),
            F.when(is_string, F.expr("sum(IF(value = '', count, 0))")).alias("n_empty"),
            F.when(is_string, F.max(F.octet_length("value"))).alias("max_bytes"),
        )
    )


def item_gaps(events: DataFrame) -> DataFrame:
    """Return the ranges of item numbers missing from each session, which indicate lost events.

    Item numbers are collected in bounded blocks so that long sessions are distributed across tasks.
    """
    numbered_events = events.filter(
        has_text("sessionid") & (F.col("iteminsession") >= 0)
    )
    blocks = numbered_events.groupBy(
        "sessionid", F.expr(f"iteminsession div {ITEMS_PER_BLOCK} AS block")
    ).agg(F.sort_array(F.collect_set("iteminsession")).alias("items"))
    previous_block_max = F.lag(F.array_max("items"), 1, -1).over(
        Window.partitionBy("sessionid").orderBy("block")
    )
    return (
        blocks.select(
            "sessionid",
            "items",
            F.array_prepend("items", previous_block_max).alias("previous"),
        )
        .selectExpr(
            "sessionid", "inline(arrays_zip(previous, items)) AS (previous, item)"
        )
        .filter("item - 1 > previous")
        .selectExpr(
            "sessionid",
            "previous + 1 AS first_missing",
            "item - 1 AS last_missing",
            "item - 1L - previous AS n_missing",
        )
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """Deduplicate events on every column except id, keeping the first one loaded and adding ``n_copies``."""
    dedupe_columns = [name for name in EVENT_STAGING.columns if name != "id"]
    deduplicated = events.groupBy(dedupe_columns).agg(
        F.min("id").alias("id"), F.count("*").alias("n_copies")
    )
    return deduplicated.select(*CLEAN_EVENTS.columns)


def _find_violations(
    df: DataFrame, table_name: str, mappings: list[tuple[str, TableSpec, str, Column]]
) -> DataFrame:
    dtypes = dict(df.dtypes)
    violations = {}
    for source, spec, target, condition in mappings:
        rejection = first_rejection(column_rules(spec, target, source, dtypes[source]))
        violations[source] = F.when(condition, rejection["problem"])
    checked = df.withColumns({"table_name": F.lit(table_name), **violations})
    return checked.unpivot(
        ["table_name", "id"], list(violations), "column_name", "problem"
    ).dropna(subset="problem")
