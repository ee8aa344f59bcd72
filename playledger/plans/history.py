"""SCD Type 2 history of users' subscription tiers. The user dimension keeps only the latest tier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.events import has_user_and_time, is_signed_in
from playledger.functions.times import truncate_to_hour
from playledger.operators.sequences import with_next, with_previous
from playledger.schemas import TableSpec

LEVEL_HISTORY = TableSpec(
    "user_level_history",
    {
        "userid": "string",
        "level": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
    key=("userid", "valid_from"),
)


def level_periods(events: DataFrame) -> DataFrame:
    """Return each user's continuous periods on the free or paid tier, without gaps or overlaps.

    Late-arriving events are ordered by event time. If a user's events share a timestamp, the last one loaded is used.
    """
    valid_events = events.filter(
        has_user_and_time() & is_signed_in() & F.col("level").isin("free", "paid")
    )
    deduplicated = valid_events.groupBy("userid", "ts").agg(
        F.max_by(F.col("level") == "paid", "id").alias("paid")
    )
    lagged = with_previous(
        deduplicated, ["userid"], ["ts"], truncate_to_hour("ts"), "paid"
    )
    changes = lagged.filter("paid IS DISTINCT FROM previous_paid").drop("previous_paid")
    return with_next(
        changes, ["userid"], ["ts"], truncate_to_hour("ts"), "ts"
    ).selectExpr(
        "userid",
        "IF(paid, 'paid', 'free') AS level",
        "ts AS valid_from",
        "next_ts AS valid_to",
        "next_ts IS NULL AS is_current",
    )
